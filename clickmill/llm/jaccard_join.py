"""Group near-duplicate documents by the exact Jaccard similarity of their word shingles.

1. Count shingles across the corpus. Documents with too many unique shingles cannot match and are
   pruned; the rest are reduced to the shingles that they share with another document.
2. Assign each set to a *cell* (hash bucket) by its minimum shared shingle hash, which most
   near-duplicates have in common. T-occurrence search links the sets within each cell.
3. Apply prefix filtering: two similar sets always overlap in their *prefixes*, the rarest shingles
   of each. If a prefix shingle still spans several components, replicate the sets of the smaller
   components to the cells of the larger ones and search there, so no link is missed.

A large duplicate cluster spans many cells, but is connected in step 2 and is not replicated in step
3. The cost is quadratic only among sets that share prefixes but are not connected.

`similarity_join` runs the same steps on the distinct sets, but returns every link.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from itertools import islice, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from clickmill.llm.blocks import (
    Block,
    Blocks,
    ShuffleMessages,
    Records,
    block_bytes,
    frequencies,
    prompt_shuffle_cleanup,
)
from clickmill.llm.cargo import BODY, ORIGIN, Columns
from clickmill.llm.components import connected_components, with_components
from clickmill.llm.divide_skip import InvertedIndex
from clickmill.llm.hashing import mix, window_hashes
from clickmill.llm.ragged import bounds_of, distinct, from_binary
from clickmill.llm.words import Words
from clickmill.operators.lookup import Lookup, attach
from clickmill.sources.dataset import create_local_dataframe
from clickmill.sources.scratch import materialize_and_clean_up, materialize

# Sets with the same minimum shingle are salted across cells in groups of about this size.
_TILE_SETS = 512

_LINKS_PER_BATCH = 65_536

# `address` packs the block number into the high 32 bits and the row index into the low 32 bits.
# `node` is the address of the block's first row with the same set. The last four columns are only
# populated for rows that are nodes and may have a match.
_SETS = (
    "address long, node long, n_shingles long,"
    " cell int, second_cell int, shared binary, prefix array<long>"
)


class SimilarityJoin(NamedTuple):
    """Each document's equivalence class (identical shingle sets) and the links between classes."""

    members: DataFrame
    links: DataFrame


def near_duplicate_groups(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return one row per document with `doc_id`, `n_shingles`, `component_id` and `kept`.

    A document's shingle set is its distinct n-grams of `width` words after ASCII lowercasing; a
    shorter text is a single shingle. Two documents are linked if their Jaccard similarity is at
    least `threshold`. `component_id` is the smallest id in the connected component, and `kept`
    flags exactly one row per component, which has that id.

    Texts that are null or have no words never match; long texts are not truncated. Repeated rows
    are duplicates, and only one is kept; a shared id does not create a link. Null ids sort last, so
    `component_id` is null only if every id in the component is null. Other columns are ignored.
    Empty input returns an empty result.
    """
    blocks = Blocks.deal(docs.select("doc_id", "text"))
    return _compute_duplicate_groups(blocks, width, threshold).drop("address")


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return the rows that `near_duplicate_groups` flags as `kept`, with all columns unchanged."""
    blocks = Blocks.deal(docs)
    groups = _compute_duplicate_groups(blocks.carrying("doc_id"), width, threshold)
    row_index_bytes = F.unhex(F.lpad(F.hex(F.col("address") % 2**32), 8, "0"))
    dropped = (
        groups.filter(~F.col("kept"))
        .groupBy(F.shiftright("address", 32).cast("int").alias("to"))
        .agg(F.lit(0).alias("sender"), F.listagg(row_index_bytes).alias("dropped"))
    )
    return blocks.finish(
        _select_retained_rows,
        f"{BODY} binary",
        ShuffleMessages(dropped, {"dropped": ">u4"}),
    )


def similarity_join(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> SimilarityJoin:
    """Return the links behind `near_duplicate_groups`, without expanding exact duplicates into pairs.

    Documents with identical sets form a class, identified by its smallest id. `members` has one row
    per document: `doc_id`, `n_shingles`, `class_id`, and `n_links`, the number of other rows that it
    matches directly, including exact duplicates. `links` has one row per pair of similar classes:
    `class_id`, `other_id` (>= `class_id`), `n_common` shingles and `similarity`. A cluster of n
    distinct near-duplicates can produce n * (n - 1) / 2 links, which grouping alone does not need.

    A text that is null or has no words forms a singleton class with no links, and long texts are not
    truncated. Repeated rows are duplicates. Null ids sort last, and two classes share an id only if
    ids repeat or are null. Other columns are ignored. Empty input returns empty results.
    """
    spark = docs.sparkSession
    exact_threshold = _exact_threshold(width, threshold)
    blocks = Blocks.deal(docs.select("doc_id", "text"))
    with prompt_shuffle_cleanup(spark):
        rows = _build_set_table(blocks, width, exact_threshold)
        sets = rows.filter(F.col("cell").isNotNull())
        duplicates = _find_duplicate_sets(sets)
        members = with_components(
            rows.select("doc_id", "n_shingles", "node"), duplicates
        )
        members = materialize(
            members.drop("node").withColumnRenamed("component", "a"), "members"
        )
        classes = members.groupBy("a").agg(
            F.min("doc_id").alias("a_id"), F.count("*").alias("a_copies")
        )
        left = Lookup.computed(classes, ["a"])
        right = Lookup(left.table.toDF("b", "b_id", "b_copies"), ("b",), left.n_bytes)
        distinct_sets = sets.join(duplicates, "node", "left_anti")
        within_cell = distinct_sets.withColumns(
            {"task": F.col("cell"), "component": F.col("node")}
        )
        cross_cell = _assign_search_tasks(
            distinct_sets,
            create_local_dataframe(spark, [], "node long, component long"),
            exact_threshold,
        )
        pairs = [
            _find_similar_pairs(df, exact_threshold, blocks.n_tasks)
            for df in (within_cell, cross_cell)
        ]
        links = materialize(pairs[0].union(pairs[1]).distinct(), "links")
        links = materialize(attach(links, left, right), "named-links")
    return SimilarityJoin(_count_links(members, left, links), _order_pairs_by_id(links))


def _find_duplicate_sets(sets: DataFrame) -> DataFrame:
    """Map each duplicate `node` to the smallest node with an identical set, as `component`."""
    fully_shared = sets.filter(F.length("shared") == 8 * F.col("n_shingles"))
    digests = materialize(
        fully_shared.select("node", F.md5("shared").alias("digest")), "digests"
    )
    canonical_nodes = digests.groupBy("digest").agg(F.min("node").alias("component"))
    labeled = attach(digests, Lookup.computed(canonical_nodes, ["digest"]))
    return materialize(
        labeled.filter("node != component").select("node", "component"), "copies"
    )


def _count_links(members: DataFrame, classes: Lookup, links: DataFrame) -> DataFrame:
    symmetric_links = links.select("a", "b_copies").union(links.select("b", "a_copies"))
    match_counts = symmetric_links.groupBy("a").agg(
        F.sum("b_copies").alias("n_partners")
    )
    link_counts = classes.table.join(match_counts, "a", "left").selectExpr(
        "a", "a_id AS class_id", "coalesce(n_partners, 0) + a_copies - 1 AS n_links"
    )
    return attach(members, Lookup.computed(link_counts, ["a"])).drop("a")


def _order_pairs_by_id(links: DataFrame) -> DataFrame:
    larger_id = F.when(
        ~F.isnull("a_id") & ~F.isnull("b_id"), F.greatest("a_id", "b_id")
    )
    return links.select(
        F.least("a_id", "b_id").alias("class_id"),
        larger_id.alias("other_id"),
        "n_common",
        "similarity",
    )


def _select_retained_rows(block: Block, received: Records) -> Columns:
    rows = np.delete(np.arange(len(block.rows)), received["dropped"])
    return {ORIGIN: rows, BODY: block.rows[BODY].take(rows)}


def _exact_threshold(width: int, threshold: float) -> Fraction:
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "shingles need a word or more, and the threshold must be in (0, 1]"
        )
    return Fraction(threshold).limit_denominator(10**6)


def _build_set_table(blocks: Blocks, width: int, threshold: Fraction) -> DataFrame:
    """Materialize a table of the documents with the columns in the `_SETS` schema."""
    counts = blocks.tally("count", lambda block, _: _shingle_sets(width, block)[0])
    cell_bytes = block_bytes(blocks.cargo.source.sparkSession)
    describe = partial(_describe_sets, width, threshold, cell_bytes)
    return materialize(blocks.finish(describe, _SETS, counts), "shingle-sets")


def _compute_duplicate_groups(
    blocks: Blocks, width: int, threshold: float
) -> DataFrame:
    spark = blocks.cargo.source.sparkSession
    exact_threshold = _exact_threshold(width, threshold)

    def build_groups() -> DataFrame:
        rows = _build_set_table(blocks, width, exact_threshold)
        sets = rows.filter(F.col("cell").isNotNull())
        cells = F.explode(F.array_distinct(F.array("cell", "second_cell")))
        within_cell = sets.withColumns({"task": cells, "component": F.col("node")})
        links = materialize(
            _find_component_links(within_cell, exact_threshold, blocks.n_tasks), "links"
        )
        cross_cell = _assign_search_tasks(
            sets, connected_components(links), exact_threshold
        )
        links = links.union(
            _find_component_links(cross_cell, exact_threshold, blocks.n_tasks)
        )
        return _assign_component_ids(rows, connected_components(links))

    with prompt_shuffle_cleanup(spark):
        return materialize_and_clean_up(spark, "near-duplicates", build_groups)


def _shingle_sets(width: int, block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Return each document's sorted shingle hashes as a flat array, with the document offsets."""
    words = Words.of(block.rows[BODY], lower=True)
    word_hashes, bounds = words.hashes(), words.bounds
    shingles = mix(window_hashes(word_hashes, width))
    sets = [
        (
            distinct(shingles[start : end - width + 1])
            if end - start >= width
            else mix(
                window_hashes(word_hashes[start:end], end - start, seed=end - start)
            )
        )
        for start, end in pairwise(bounds.tolist())
    ]
    return np.concatenate(sets), bounds_of([*map(len, sets)])


def _describe_sets(
    width: int, threshold: Fraction, cell_bytes: int, block: Block, received: Records
) -> Columns:
    shingles, bounds = _shingle_sets(width, block)
    counts = frequencies(block, shingles, received["count"])
    is_shared, sizes = counts > 1, np.diff(bounds)
    shingles, counts, bounds = (
        shingles[is_shared],
        counts[is_shared],
        bounds_of(is_shared)[bounds],
    )
    min_overlaps = -(-sizes * threshold.numerator // threshold.denominator)
    prefix_lengths = np.where(sizes > 0, np.diff(bounds) - min_overlaps + 1, 0)

    def assign_cell(set_bytes: bytes, position: int) -> tuple[int, bool]:
        """Return a set's cell, keyed by the shingle at `position`, and whether that key is salted."""
        count = int(counts[position])
        n_salts = (
            1
            + count // _TILE_SETS
            + (count << len(set_bytes).bit_length()) // cell_bytes
        )
        salt = xxh3_64_intdigest(set_bytes, int(shingles[position])) % n_salts
        return (
            xxh3_64_intdigest(shingles[position].tobytes(), salt) % block.n_blocks,
            n_salts > 1,
        )

    addresses = (block.number << 32) + np.arange(len(sizes))
    nodes, first_rows = addresses.copy(), {}
    cells, second_cells, shared, prefixes = ([None] * len(sizes) for _ in range(4))
    for row in np.flatnonzero(prefix_lengths > 0):
        start, end = bounds[row : row + 2]
        set_bytes = shingles[start:end].tobytes()
        if end - start == sizes[row] and first_rows.setdefault(set_bytes, row) != row:
            nodes[row] = addresses[first_rows[set_bytes]]
            continue
        prefix_indices = np.argsort(counts[start:end], kind="stable")[
            : prefix_lengths[row]
        ]
        shared[row], prefixes[row] = set_bytes, shingles[start + prefix_indices].view(
            np.int64
        )
        cells[row], is_salted = assign_cell(set_bytes, start)
        # A second cell, keyed by the maximum shingle, reconnects large clusters split by salting.
        second_cells[row] = (
            assign_cell(set_bytes, end - 1)[0] if is_salted else cells[row]
        )
    return {
        "address": addresses,
        "node": nodes,
        "n_shingles": sizes,
        "cell": cells,
        "second_cell": second_cells,
        "shared": shared,
        "prefix": prefixes,
    }


def _find_component_links(
    sets: DataFrame, threshold: Fraction, n_tasks: int
) -> DataFrame:
    """Return links `(a, b)` that connect the components of all similar sets within each `task`."""

    def find_links(task_sets: pa.Table) -> pa.Table:
        task_sets, index = _build_inverted_index(task_sets)
        pairs = np.array(
            [*index.spanning_links(threshold, task_sets["component"].to_numpy())], int
        )
        return pa.table(
            [*task_sets["node"].to_numpy()[pairs.reshape(-1, 2).T]], ["a", "b"]
        )

    return _group_by_task(sets, n_tasks).applyInArrow(find_links, "a long, b long")


def _find_similar_pairs(
    sets: DataFrame, threshold: Fraction, n_tasks: int
) -> DataFrame:
    """Return all similar pairs `a < b` within each `task`, emitted in batches of bounded size."""

    def find_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task_sets, index = _build_inverted_index(pa.Table.from_batches(list(batches)))
        nodes = task_sets["node"].to_numpy()
        sizes = task_sets["n_shingles"].to_numpy()
        links = index.all_links(threshold, nodes)
        while link_batch := list(islice(links, _LINKS_PER_BATCH)):
            left, right, n_common = np.array(link_batch, np.int64).T
            a, b = np.sort([nodes[left], nodes[right]], axis=0)
            similarity = n_common / (sizes[left] + sizes[right] - n_common)
            yield pa.record_batch(
                {"a": a, "b": b, "n_common": n_common, "similarity": similarity}
            )

    schema = "a long, b long, n_common long, similarity double"
    return _group_by_task(sets, n_tasks).applyInArrow(find_pairs, schema)


def _group_by_task(sets: DataFrame, n_tasks: int) -> GroupedData:
    projected = sets.select("task", "node", "component", "n_shingles", "shared")
    return projected.repartitionById(n_tasks, "task").groupBy("task")


def _build_inverted_index(sets: pa.Table) -> tuple[pa.Table, InvertedIndex]:
    """Return a task's sets sorted by ascending size, and an inverted index over them."""
    sets = sets.sort_by([("n_shingles", "ascending"), ("node", "ascending")])
    return sets, InvertedIndex(
        *from_binary(sets["shared"], np.uint64), sets["n_shingles"].to_numpy()
    )


def _assign_search_tasks(
    sets: DataFrame, components: DataFrame, threshold: Fraction
) -> DataFrame:
    """Assign sets to tasks so that any two similar sets from different components share a `task`."""
    postings = _cross_component_postings(sets, components, threshold)
    cell_bounds = postings.groupBy("shingle", F.col("cell").alias("host")).agg(
        *_posting_bounds()
    )
    probes = (
        postings.filter(_may_have_candidate())
        .drop("top_rank", "least_size", "top_reach")
        .join(cell_bounds, "shingle")
        .filter(_may_have_candidate() & (F.col("host") != F.col("cell")))
        .select("host", "node", "rank.component", "n_shingles")
    )
    probes = materialize(probes.distinct(), "visitors")
    # Salt target cells (`host`) that get more probes than one task can handle; `shift` is the salt.
    load = F.sum(8 * F.col("n_shingles") + 64) / block_bytes(sets.sparkSession)
    salt_counts = Lookup.computed(
        probes.groupBy("host").agg(F.ceil(load).alias("shifts")), ["host"]
    )
    targets = postings.select(
        F.col("cell").alias("host"), "node", "rank.component"
    ).distinct()
    salted_probes = attach(probes.drop("n_shingles"), salt_counts)
    salted_probes = salted_probes.withColumn(
        "shift", F.pmod(F.xxhash64("node"), "shifts")
    )
    all_salts = F.explode(F.sequence(F.lit(0), F.col("shifts") - 1))
    candidates = salted_probes.unionByName(
        attach(targets, salt_counts).withColumn("shift", all_salts)
    )
    # Cells with the same salt get consecutive task ids, since hash collisions would cause skew.
    task = F.col("host") + F.shiftrightunsigned(F.hash("shift"), 2)
    tasks = candidates.select(task.alias("task"), "node", "component")
    return tasks.join(sets.select("node", "n_shingles", "shared"), "node")


def _cross_component_postings(
    sets: DataFrame, components: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return one row per set and prefix shingle, for shingles in several components' prefixes.

    `rank` orders the components by size. `reach` is the maximum size of a matching set, assuming
    that this is the rarest shingle the two sets share.
    """
    component_sizes = Lookup.computed(
        components.groupBy("component").count(), ["component"]
    )
    labeled = with_components(sets, attach(components, component_sizes)).fillna(
        {"count": 1}
    )
    numer, denom = threshold.as_integer_ratio()
    max_overlap = F.expr(
        f"(n_shingles * {numer} + {denom - 1}) div {denom} + n_prefix - 1 - place"
    )
    postings = labeled.select(
        "node",
        "cell",
        "n_shingles",
        F.struct("count", "component").alias("rank"),
        F.size("prefix").alias("n_prefix"),
        F.posexplode("prefix").alias("place", "shingle"),
    )
    max_match_size = F.ceil(max_overlap * (numer + denom) / numer) - F.col("n_shingles")
    postings = postings.withColumn("reach", max_match_size).drop("n_prefix", "place")
    spanning_shingles = (
        postings.groupBy("shingle")
        .agg(
            F.min("rank.component").alias("low"), F.max("rank.component").alias("high")
        )
        .filter("low != high")
        .select("shingle", F.lit(True).alias("is_open"))
    )
    source = sets.select("node", F.explode("prefix").alias("shingle"))
    flagged = attach(
        postings, Lookup.computed(spanning_shingles, ["shingle"]), source=source
    )
    postings = materialize(flagged.filter("is_open").drop("is_open"), "postings")
    bounds = postings.groupBy("shingle").agg(*_posting_bounds())
    bounds = bounds.select("shingle", "top_rank.*", "least_size", "top_reach")
    with_bounds = attach(postings, Lookup.computed(bounds, ["shingle"]))
    top_rank = F.struct("count", "component")
    return with_bounds.withColumn("top_rank", top_rank).drop("count", "component")


def _posting_bounds() -> list[Column]:
    return [
        F.max("rank").alias("top_rank"),
        F.min("n_shingles").alias("least_size"),
        F.max("reach").alias("top_reach"),
    ]


def _may_have_candidate() -> Column:
    """Check whether the `_posting_bounds` columns allow a match in a higher-ranked component."""
    return F.expr("rank < top_rank AND n_shingles <= top_reach AND least_size <= reach")


def _assign_component_ids(rows: DataFrame, components: DataFrame) -> DataFrame:
    rows = with_components(
        rows.select("doc_id", "n_shingles", "address", "node"), components
    )
    rows = materialize(rows, "members")
    first_doc = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "address"))
    canonical_docs = (
        rows.groupBy("component")
        .agg(first_doc.alias("first"), F.count("*").alias("count"))
        .filter(F.col("count") > 1)
        .selectExpr(
            "component", "first.doc_id AS first_id", "first.address AS first_address"
        )
    )
    return attach(rows, Lookup.computed(canonical_docs, ["component"])).select(
        "doc_id",
        "n_shingles",
        F.coalesce("first_id", "doc_id").alias("component_id"),
        (F.coalesce("first_address", "address") == F.col("address")).alias("kept"),
        "address",
    )
