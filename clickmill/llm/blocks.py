"""Corpus-wide aggregation using message passing between document blocks and key shards.

Documents are shuffled once into blocks of a few megabytes. Each block deduplicates its keys and
sends them, as packed arrays, to the shards that own them; the responses are then cogrouped with
the block. Spark reuses the document shuffle, so the text is shuffled once regardless of the number
of exchanges, and even a hot key is sent to its shard only once per block.

Every step is a pure function of its input, so Spark can recompute any part after executor loss.
"""

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pyarrow as pa
from numpy.typing import DTypeLike
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clickmill.llm.cargo import BODY, PackedTable, Columns
from clickmill.llm.hashing import bucket
from clickmill.llm.ragged import from_binary, run_start_mask, to_binary

# Input bytes a Python worker processes at a time. Peak memory can be up to 30 times this size.
BLOCK_BYTES_SETTING = "spark.clickmill.llm.blockBytes"
_DEFAULT_BLOCK_BYTES = 8 * 2**20
_ROW_OVERHEAD_BYTES = 64

# If the block count exceeds both this and the shuffle partition count, tasks run multiple blocks.
_MAX_TASKS = 100_000

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

Fields = Mapping[str, DTypeLike]

# Equal-length arrays keyed by field name. Outgoing records also have "to", incoming ones "sender".
Records = Mapping[str, np.ndarray]


def block_bytes(spark: SparkSession) -> int:
    """Return the session's configured block size in bytes."""
    return int(spark.conf.get(BLOCK_BYTES_SETTING, str(_DEFAULT_BLOCK_BYTES)))


@contextmanager
def prompt_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete shuffle files after each write instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        if previous_value != "true":
            spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


class Block:
    """One block of documents within a task, sorted deterministically by id (nulls last) and text."""

    def __init__(self, block_id: int, n_blocks: int, rows: pa.Table) -> None:
        self.number, self.n_blocks = block_id, n_blocks
        self.rows = rows.sort_by([("doc_id", "ascending"), (BODY, "ascending")])

    def ids(self, fill_value: int) -> np.ndarray:
        """Return the document ids, replacing nulls with `fill_value`."""
        return self.rows["doc_id"].fill_null(fill_value).to_numpy()

    def texts(self) -> list[bytes]:
        """Return the document texts as UTF-8 bytes."""
        return self.rows[BODY].to_pylist()


@dataclass(frozen=True)
class ShuffleMessages:
    """Records to shuffle: one row per (`to`, `sender`) pair, with one packed array per field."""

    rows: DataFrame
    fields: Fields


@dataclass(frozen=True)
class Blocks:
    """Documents hash-partitioned evenly into `count` blocks, regardless of source or similarity."""

    cargo: PackedTable
    count: int
    n_tasks: int

    @classmethod
    def deal(cls, docs: DataFrame) -> "Blocks":
        """Scan the documents once to compute their size, then choose the block and task counts."""
        spark = docs.sparkSession
        packed_table = PackedTable(docs, "text")
        packed_df = packed_table.pack("doc_id")
        n_bytes = (
            packed_df.agg(F.sum(F.length(BODY) + _ROW_OVERHEAD_BYTES)).first()[0] or 0
        )
        n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        full_blocks = n_bytes / block_bytes(spark)
        # Spread a small corpus across the shuffle partitions too, but avoid tiny blocks.
        n_blocks = max(
            math.ceil(full_blocks), min(n_partitions, math.ceil(32 * full_blocks)), 1
        )
        n_tasks = min(n_blocks, max(n_partitions, _MAX_TASKS))
        return cls(packed_table, n_blocks, n_tasks)

    def carrying(self, *columns: str) -> "Blocks":
        """Return the same blocks with only `columns` and `text` selected."""
        return replace(
            self, cargo=PackedTable(self.cargo.source.select(*columns, "text"), "text")
        )

    def send(
        self,
        map_fn: Callable[[Block, Records], Records],
        fields: Fields,
        *inputs: ShuffleMessages,
    ) -> ShuffleMessages:
        """Apply `map_fn` to each block and its incoming records to produce outgoing messages."""

        def process_block(block: Block, received: Records) -> pa.Table:
            return _pack(map_fn(block, received), block.number, fields)

        return ShuffleMessages(
            self._visit(process_block, message_schema(fields), inputs), fields
        )

    def relay(
        self,
        reduce_fn: Callable[[Records], Records],
        fields: Fields,
        *inputs: ShuffleMessages,
    ) -> ShuffleMessages:
        """Apply `reduce_fn` to each shard's incoming records to produce outgoing messages."""
        input_fields = _fields(inputs)

        def process_shard(key: tuple[pa.Scalar, ...], messages: pa.Table) -> pa.Table:
            return _pack(
                reduce_fn(_unpack_messages(messages, input_fields)),
                key[0].as_py(),
                fields,
            )

        grouped = self._deliver(inputs).groupBy("to")
        return ShuffleMessages(
            grouped.applyInArrow(process_shard, message_schema(fields)), fields
        )

    def finish(
        self,
        compute_fn: Callable[[Block, Records], Columns],
        added_schema: str,
        *inputs: ShuffleMessages,
    ) -> DataFrame:
        """Add the `added_schema` columns, computed from each block and its incoming records."""
        build_output = self.cargo.builder(added_schema)

        def process_block(block: Block, received: Records) -> pa.Table:
            return build_output(block.rows, compute_fn(block, received))

        return self.cargo.unpack(
            self._visit(process_block, self.cargo.schema(added_schema), inputs)
        )

    def tally(
        self,
        count_field: str,
        key_fn: Callable[[Block, Records], np.ndarray],
        *inputs: ShuffleMessages,
    ) -> ShuffleMessages:
        """Count hashed keys across all blocks. Pass the result's `count_field` to `frequencies`."""

        def count_keys(block: Block, received: Records) -> Records:
            codes, counts = np.unique(
                _encode_keys(block, key_fn(block, received)), return_counts=True
            )
            return {"to": codes >> 32, "code": codes, "count": counts}

        def merge_counts(received: Records) -> Records:
            _, inverse = np.unique(received["code"], return_inverse=True)
            totals = np.minimum(np.bincount(inverse, received["count"]), 2**32 - 1)
            return {"to": received["sender"], count_field: totals[inverse]}

        partial_counts = self.send(
            count_keys, {"code": np.uint32, "count": np.uint32}, *inputs
        )
        return self.relay(merge_counts, {count_field: np.uint32}, partial_counts)

    def _deliver(self, inputs: Sequence[ShuffleMessages]) -> DataFrame:
        # Shuffle each input separately so Spark can reuse the exchange when several steps read it.
        shuffled_dfs = [
            messages.rows.repartitionById(self.n_tasks, "to") for messages in inputs
        ]
        if len(shuffled_dfs) == 1:
            return shuffled_dfs[0]
        union_df = reduce(
            lambda a, b: a.unionByName(b, allowMissingColumns=True), shuffled_dfs
        )
        return union_df.repartitionById(self.n_tasks, "to")

    def _visit(
        self,
        block_fn: Callable[[Block, Records], pa.Table],
        schema: StructType | str,
        inputs: Sequence[ShuffleMessages],
    ) -> DataFrame:
        n_blocks = self.count
        input_fields = _fields(inputs)
        block_id = F.pmod(F.xxhash64("doc_id", BODY), F.lit(n_blocks)).cast("int")
        blocks_df = self.cargo.pack("doc_id").withColumn("block", block_id)
        grouped = blocks_df.repartitionById(self.n_tasks, "block").groupBy("block")

        def process_group(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
            return block_fn(Block(key[0].as_py(), n_blocks, rows), {})

        def process_cogroup(
            key: tuple[pa.Scalar, ...], rows: pa.Table, messages: pa.Table
        ) -> pa.Table:
            return block_fn(
                Block(key[0].as_py(), n_blocks, rows),
                _unpack_messages(messages, input_fields),
            )

        if not inputs:
            return grouped.applyInArrow(process_group, schema)
        return grouped.cogroup(self._deliver(inputs).groupBy("to")).applyInArrow(
            process_cogroup, schema
        )


def frequencies(block: Block, keys: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """Return each key's corpus-wide count. `keys` must match what the block gave `Blocks.tally`.

    Shards identify keys by 32 bits, so hash collisions occasionally inflate a count. Counts are
    never underestimated, and all blocks get the same count for a key.
    """
    return totals[np.unique(_encode_keys(block, keys), return_inverse=True)[1]]


def message_schema(fields: Fields) -> str:
    """Return the DDL schema of `ShuffleMessages.rows`."""
    return ", ".join(["to int", "sender int", *(f"`{name}` binary" for name in fields)])


def _encode_keys(block: Block, keys: np.ndarray) -> np.ndarray:
    """Pack each key's shard id into the high 32 bits and its id within the shard into the low 32."""
    return bucket(keys, block.n_blocks) << 32 | keys.astype(np.uint32)


def _fields(inputs: Sequence[ShuffleMessages]) -> Fields:
    return {
        name: dtype for messages in inputs for name, dtype in messages.fields.items()
    }


def _pack(records: Records, sender: int, fields: Fields) -> pa.Table:
    """Pack records into one row per destination, preserving their order within each row."""
    order = np.argsort(records["to"], kind="stable")
    dest_ids = records["to"][order].astype(np.int32)
    starts = np.flatnonzero(run_start_mask(dest_ids))
    offsets = np.append(starts, len(dest_ids))
    packed = {
        name: to_binary(records[name][order].astype(dtype, copy=False), offsets)
        for name, dtype in fields.items()
    }
    return pa.table(
        {
            "to": dest_ids[starts],
            "sender": np.full(len(starts), sender, np.int32),
            **packed,
        }
    )


def _unpack_messages(messages: pa.Table, fields: Fields) -> Records:
    """Unpack messages into records sorted by sender. "sender" is aligned with the first field."""
    messages, records = messages.sort_by("sender"), {}
    for name, dtype in fields.items():
        records[name], offsets = from_binary(messages[name], dtype)
        if "sender" not in records:
            records["sender"] = np.repeat(
                messages["sender"].to_numpy(), np.diff(offsets)
            )
    return records
