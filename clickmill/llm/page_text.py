"""Extract the main text of web pages by diffing each page against its nearest same-host neighbour.

Pages with adjacent URLs share a template, so the lines in their longest common subsequence (LCS)
are removed. Markup handles the cases a diff cannot: boilerplate is removed even if its text varies
between pages, and text marked up as an article is kept even if the neighbour quotes it.

Pages are paired within range partitions of the URL order, so a large host is spread over many
tasks. Pairing shuffles line hashes rather than the text.
"""

from collections.abc import Iterator
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from clickmill.llm.cargo import Columns, map_column, passthrough_struct
from clickmill.llm.html_lines import FURNITURE, UNMARKED, read_lines
from clickmill.llm.neighbours import with_next
from clickmill.operators.lookup import Lookup, attach
from clickmill.sources.scratch import materialize

# Per-line metadata. A page's outline is an array of these records.
_OUTLINE = np.dtype([("hash", "<u8"), ("n_chars", "<u4"), ("kind", "U1")])

# If less than this fraction of a page's text is unique to it, the neighbour is treated as a
# duplicate rather than as a page with the same template.
_MIN_OWN_SHARE = 0.1

_PAGES_PER_TASK = 200_000
_URL = r"(?s)^\s*(?:[A-Za-z][A-Za-z0-9+.-]*://|//)?(?:[^/?#@]*@)?([^/?#]*)([^?#]*)"
_DIFFERENCES = "page long, nearness int, neighbour long, deleted binary"


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Replace each page's `html` with its main `text` and `n_chars`. Also requires a `url` column.

    The text contains the page's remaining blocks in order, one per line, with character references
    decoded and whitespace collapsed. The nearest neighbour is the previous or next page of the same
    host in path order, whichever shares the longer path prefix. Ties are broken by page hash.

    Extraction uses only markup if a page has a null URL, is the only page on its host, or has only
    duplicates as neighbours. Null or empty HTML yields empty text, and long pages are not
    truncated. Duplicate rows get identical results. Other columns pass through unless they share a
    name with an output column. Empty input returns an empty DataFrame.
    """
    keyed_df = pages.select(
        passthrough_struct(pages, "html", "text", "n_chars").alias("given"),
        F.lower(F.regexp_extract("url", _URL, 1)).alias("host"),
        F.regexp_extract("url", _URL, 2).alias("path"),
        F.xxhash64("url", "html").alias("page"),
        "html",
    )
    added_schema = "lines array<string>, has_unmarked boolean, outline binary"
    parsed_df = map_column(keyed_df, "html", lambda: _parse_pages, added_schema)
    parsed_df = materialize(
        parsed_df.withColumn("serial", F.monotonically_increasing_id()), "pages"
    )
    # The diff only removes unmarked lines, so pages without any can bypass the join.
    has_unmarked = F.col("has_unmarked")
    diff_lookup = Lookup.computed(_nearest_differences(parsed_df), ["page"])
    diffed_df = attach(parsed_df.filter(has_unmarked), diff_lookup).unionByName(
        parsed_df.filter(~has_unmarked), allowMissingColumns=True
    )

    def should_keep_line(_: Column, index: Column) -> Column:
        return ~F.substring("deleted", index + 1, 1).eqNullSafe(F.lit(b"\x01"))

    text = F.array_join(F.filter("lines", should_keep_line), "\n").alias("text")
    return diffed_df.select("given.*", text).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def align(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a boolean mask for each input marking the elements of a longest common subsequence.

    Uses Hirschberg's divide-and-conquer algorithm, which needs only linear memory.
    """
    left_mask = np.zeros(len(left), bool)
    right_mask = np.zeros(len(right), bool)
    common = set(left.tolist()).intersection(right.tolist())
    stack = [
        [np.flatnonzero([x in common for x in side.tolist()]) for side in (left, right)]
    ]
    while stack:
        a, b = stack.pop()
        for _ in ("start", "end"):
            is_equal = left[a[: len(b)]] == right[b[: len(a)]]
            n_equal = len(is_equal) if is_equal.all() else is_equal.argmin()
            left_mask[a[:n_equal]] = right_mask[b[:n_equal]] = True
            a, b = a[n_equal:][::-1], b[n_equal:][::-1]
        if len(a) == 1:
            matches = b[right[b] == left[a]]
            left_mask[a], right_mask[matches[:1]] = len(matches) > 0, True
        elif len(a) and len(b):
            first_half, second_half = np.array_split(a, 2)
            forward = _common_lengths(left[first_half], right[b])
            backward = _common_lengths(left[second_half[::-1]], right[b[::-1]])
            split_idx = np.argmax(forward + backward[::-1])
            stack += [(first_half, b[:split_idx]), (second_half, b[split_idx:])]
    return left_mask, right_mask


def _common_lengths(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the LCS length between `left` and each prefix of `right`."""
    lengths = np.zeros(len(right) + 1, np.int32)
    for value in left:
        extended = lengths[:-1] + (right == value)
        lengths[1:] = np.maximum.accumulate(np.maximum(lengths[1:], extended))
    return lengths


def _parse_pages(pages: pa.Array) -> Columns:
    """Parse each page into its non-boilerplate lines and an outline of all its lines."""
    columns = {"lines": [], "has_unmarked": [], "outline": []}
    for html in pages.to_pylist():
        lines = read_lines(html.decode(errors="replace"))
        outline = [
            (xxh3_64_intdigest(text.encode()), len(text), kind) for text, kind in lines
        ]
        columns["outline"].append(np.array(outline, _OUTLINE).tobytes())
        columns["lines"].append([text for text, kind in lines if kind != FURNITURE])
        columns["has_unmarked"].append(any(kind == UNMARKED for _, kind in lines))
    return columns


def _nearest_differences(parsed_df: DataFrame) -> DataFrame:
    """Return a deletion mask, one byte per stored line, for each page whose diff removes lines."""
    sort_cols = ["host", "path", "page", "serial"]
    outlines_df = parsed_df.filter(F.col("host") != "").select(*sort_cols, "outline")
    pairs_df = with_next(
        outlines_df, sort_cols, ["host", "path", "page", "outline"], _PAGES_PER_TASK
    )
    nearest = F.max(F.struct("nearness", "neighbour", "deleted"))
    return (
        pairs_df.filter("host = next.host")
        .mapInArrow(_diff_page_pairs, _DIFFERENCES)
        .groupBy("page")
        .agg(nearest.alias("nearest"))
        .select("page", "nearest.deleted")
        .dropna()
    )


def _diff_page_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Align each pair of pages once and derive both pages' diffs from that alignment."""
    types = [pa.int64(), pa.int32(), pa.int64(), pa.binary()]
    for batch in batches:
        diffs = []
        for row in batch.to_pylist():
            pair = row, row["next"]
            prefix_length = len(commonprefix([page["path"] for page in pair]))
            outlines = [np.frombuffer(page["outline"], _OUTLINE) for page in pair]
            lcs_masks = align(*(outline["hash"] for outline in outlines))
            for page, neighbour, outline, is_shared in zip(
                pair, pair[::-1], outlines, lcs_masks
            ):
                is_stored = outline["kind"] != FURNITURE
                lines = outline[is_stored]
                is_shared = is_shared[is_stored]
                if (
                    lines["n_chars"][~is_shared].sum()
                    >= _MIN_OWN_SHARE * lines["n_chars"].sum()
                ):
                    is_deleted = is_shared & (lines["kind"] == UNMARKED)
                    deletion_mask = is_deleted.tobytes() if is_deleted.any() else None
                    diffs.append(
                        (page["page"], prefix_length, neighbour["page"], deletion_mask)
                    )
        if diffs:
            names = ["page", "nearness", "neighbour", "deleted"]
            yield pa.record_batch([*map(pa.array, zip(*diffs), types)], names)
