"""Remove boilerplate lines using a sharded minimal perfect hash index.

The index covers the distinct 128-bit hashes of repeated lines. Within each shard, a perfect hash
maps a line to its slot in three arrays: a fingerprint that rejects unindexed lines, a document
count, and the id of the document that retains the line. No join on lines is needed.

If the measured index size is small enough, it is broadcast and probed locally in each partition.
Otherwise, each block of documents shuffles its probes to the shards. Both give the same results.
"""

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from clickmill.llm.blocks import (
    Block,
    Blocks,
    ShuffleMessages,
    Records,
    block_bytes,
    message_schema,
)
from clickmill.llm.cargo import BODY, PackedTable, Columns, split_batches
from clickmill.llm.perfect_hash import PerfectHash
from clickmill.llm.ragged import distinct
from clickmill.operators.lookup import broadcast_limit
from clickmill.sources.scratch import materialize_and_clean_up, materialize

_NULL_ID = -(2**63)
_BYTES_PER_PROBE = 16

_SHARD_FIELDS = {
    "words": np.uint64,
    "levels": np.int64,
    "fingerprints": np.uint64,
    "counts": np.uint32,
    "keepers": np.int64,
}
_RESULT = f"{BODY} binary, n_lines long, n_dropped long"


def drop_common_lines(
    docs: DataFrame, min_chars: int = 20, min_docs: int = 3
) -> DataFrame:
    """Drop lines found in at least `min_docs` documents, except from the one with the largest id.

    Texts are split on line feeds. Lines are compared after trimming ASCII whitespace and ASCII
    lowercasing, and are always retained if the result is shorter than `min_chars` characters.
    Returns every row with its filtered `text`, `n_lines` (before filtering) and `n_dropped`.

    Duplicate rows count as separate documents, and all rows tied for the largest id retain the
    line. Null ids sort first. A null or empty text counts as one empty line and is unchanged; long
    texts are not truncated. Other columns pass through unless they share a name with an output
    column. Empty input returns an empty result.
    """
    return LineIndex.build(docs, min_chars).drop_lines(docs, min_docs)


@dataclass(frozen=True)
class LineIndex:
    """A materialized index of lines found in two or more documents, one row of arrays per shard."""

    shards: DataFrame
    n_shards: int
    min_chars: int

    @classmethod
    def build(cls, docs: DataFrame, min_chars: int = 20) -> "LineIndex":
        """Compute each line's document frequency and index the lines found in multiple documents."""
        spark, n_shards = docs.sparkSession, 1

        def build_shards() -> DataFrame:
            nonlocal n_shards
            texts = PackedTable(docs, "text").pack("doc_id").select("doc_id", BODY)
            partial_counts = texts.mapInArrow(
                partial(_count_lines, min_chars),
                "high long, low long, count long, keeper long",
            )
            lines = materialize(partial_counts, "line-counts")
            # Size shards by potential probe volume, since probes outnumber index entries.
            min_shards = math.ceil(
                lines.count() * _BYTES_PER_PROBE / block_bytes(spark)
            )
            n_shards = max(min_shards, spark.sparkContext.defaultParallelism)
            return (
                lines.groupBy("high", "low")
                .agg(F.sum("count").alias("count"), F.max("keeper").alias("keeper"))
                .filter(F.col("count") > 1)
                .withColumn("shard", F.pmod("high", F.lit(n_shards)))
                .groupBy("shard")
                .applyInArrow(_build_shard, message_schema(_SHARD_FIELDS))
            )

        shards = materialize_and_clean_up(spark, "line-index", build_shards)
        return cls(shards, n_shards, min_chars)

    def drop_lines(self, docs: DataFrame, min_docs: int = 3) -> DataFrame:
        """Apply the index to any set of documents. See `drop_common_lines` for the semantics."""
        if min_docs < 2:
            raise ValueError("a common line is in at least two documents")
        n_bytes = (
            self.shards.agg(F.sum(sum(map(F.length, _SHARD_FIELDS)))).first()[0] or 0
        )
        if n_bytes <= broadcast_limit(docs.sparkSession):
            return self._probe_in_place(docs, min_docs)
        return self._probe_by_mail(docs, min_docs)

    def _probe_in_place(self, docs: DataFrame, min_docs: int) -> DataFrame:
        arrays = {
            row.to: {
                name: np.frombuffer(row[name], dtype)
                for name, dtype in _SHARD_FIELDS.items()
            }
            for row in self.shards.collect()
        }
        shards = docs.sparkSession.sparkContext.broadcast(arrays)
        packed = PackedTable(docs, "text")
        min_chars = self.min_chars
        n_shards = self.n_shards
        build_output = packed.builder(_RESULT)

        def filter_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in split_batches(batches):
                lines = _Lines(batch, min_chars, n_shards)
                entries = _probe_all(shards.value, lines)
                yield from build_output(
                    pa.table(batch), lines.drop(entries, min_docs)
                ).to_batches()

        return packed.unpack(
            packed.pack("doc_id").mapInArrow(filter_lines, packed.schema(_RESULT))
        )

    def _probe_by_mail(self, docs: DataFrame, min_docs: int) -> DataFrame:
        parse_lines = partial(_Lines, min_chars=self.min_chars, n_shards=self.n_shards)

        def build_probes(block: Block, _: Records) -> Records:
            lines = parse_lines(block.rows)
            return {"to": lines.shards, "high": lines.high, "low": lines.low}

        def probe_shard(received: Records) -> Records:
            return {
                "to": received["sender"],
                **_probe(received, received["high"], received["low"]),
            }

        def filter_lines(block: Block, entries: Records) -> Columns:
            return parse_lines(block.rows).drop(entries, min_docs)

        blocks = Blocks.deal(docs)
        probes = blocks.send(build_probes, {"high": np.uint64, "low": np.uint64})
        index = ShuffleMessages(self.shards, _SHARD_FIELDS)
        responses = blocks.relay(
            probe_shard, {"count": np.uint32, "keeper": np.int64}, probes, index
        )
        return blocks.finish(filter_lines, _RESULT, responses)


class _Lines:
    """A document batch's lines and the distinct hashes of those meeting `min_chars`, in shard order."""

    def __init__(
        self, packed: pa.Table | pa.RecordBatch, min_chars: int, n_shards: int
    ) -> None:
        self.doc_ids = packed["doc_id"].fill_null(_NULL_ID).to_numpy()
        self.lines = [text.split(b"\n") for text in packed[BODY].to_pylist()]
        hash_to_id: dict[bytes, int] = {}
        postings = []
        for row, lines in enumerate(self.lines):
            for line_no, line in enumerate(lines):
                key = line.strip().lower()
                if (
                    len(key) >= 4 * min_chars
                    or len(key.decode(errors="replace")) >= min_chars
                ):
                    postings += (
                        row,
                        line_no,
                        hash_to_id.setdefault(xxh3_128_digest(key), len(hash_to_id)),
                    )
        self.rows, self.places, hash_ids = np.array(postings, np.int64).reshape(-1, 3).T
        high, low = np.frombuffer(b"".join(hash_to_id), "<u8").reshape(-1, 2).T
        shards = high.astype(np.int64) % n_shards
        order = np.argsort(shards, kind="stable")
        self.high = high[order]
        self.low = low[order]
        self.shards = shards[order]
        self.hashes = np.argsort(order)[hash_ids]

    def drop(self, entries: Records, min_docs: int) -> Columns:
        """Remove common lines from the texts, given the index entry for each distinct hash."""
        is_common = entries["count"][self.hashes] >= min_docs
        drop_mask = is_common & (
            entries["keeper"][self.hashes] != self.doc_ids[self.rows]
        )
        for row, line_no in zip(
            self.rows[drop_mask].tolist(), self.places[drop_mask].tolist()
        ):
            self.lines[row][line_no] = None
        return {
            BODY: [
                b"\n".join(line for line in lines if line is not None)
                for lines in self.lines
            ],
            "n_lines": [*map(len, self.lines)],
            "n_dropped": np.bincount(self.rows[drop_mask], minlength=len(self.lines)),
        }


def _count_lines(
    min_chars: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the document count and largest document id for each distinct line in each batch."""
    for batch in split_batches(batches):
        lines = _Lines(batch, min_chars, n_shards=1)
        hash_ids, rows = np.divmod(
            distinct(lines.hashes * len(batch) + lines.rows), len(batch)
        )
        max_doc_ids = np.full(len(lines.high), _NULL_ID)
        np.maximum.at(max_doc_ids, hash_ids, lines.doc_ids[rows])
        hash_columns = {
            "high": lines.high.view(np.int64),
            "low": lines.low.view(np.int64),
        }
        yield pa.record_batch(
            {**hash_columns, "count": np.bincount(hash_ids), "keeper": max_doc_ids}
        )


def _build_shard(lines: pa.Table) -> pa.Table:
    high, low = (lines[name].to_numpy().view(np.uint64) for name in ("high", "low"))
    perfect_hash = PerfectHash.build(high, low)
    slot_order = np.argsort(perfect_hash.slots(high, low))
    arrays = {
        **perfect_hash._asdict(),
        "fingerprints": low[slot_order],
        "counts": np.minimum(lines["count"].to_numpy(), 2**32 - 1)[slot_order],
        "keepers": lines["keeper"].to_numpy()[slot_order],
    }
    shard_id = lines["shard"][:1].cast(pa.int32())
    columns = {
        name: [arrays[name].astype(dtype).tobytes()]
        for name, dtype in _SHARD_FIELDS.items()
    }
    return pa.table({"to": shard_id, "sender": shard_id, **columns})


def _probe(shard: Records, high: np.ndarray, low: np.ndarray) -> Records:
    """Look up each hash's document count and retaining document id. A miss has a count of 0."""
    slots = PerfectHash(shard["words"], shard["levels"]).slots(high, low)
    hits = np.flatnonzero(slots >= 0)
    hits = hits[shard["fingerprints"][slots[hits]] == low[hits]]
    entries = _empty_probe_result(len(high))
    entries["count"][hits] = shard["counts"][slots[hits]]
    entries["keeper"][hits] = shard["keepers"][slots[hits]]
    return entries


def _probe_all(shards: Mapping[int, Records], lines: _Lines) -> Records:
    entries = _empty_probe_result(len(lines.high))
    for shard_id in shards.keys() & lines.shards.tolist():
        span = slice(*np.searchsorted(lines.shards, [shard_id, shard_id + 1]))
        for name, values in _probe(
            shards[shard_id], lines.high[span], lines.low[span]
        ).items():
            entries[name][span] = values
    return entries


def _empty_probe_result(n_hashes: int) -> Records:
    return {
        "count": np.zeros(n_hashes, np.uint32),
        "keeper": np.zeros(n_hashes, np.int64),
    }
