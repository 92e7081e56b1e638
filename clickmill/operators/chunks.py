"""Multi-key grouping of shuffled rows, computed on Arrow chunks within each task.

Window functions sort and copy all rows once per set of keys. Here Spark sorts the rows once by
the shuffle key, and finer groups are hash-grouped within chunks that never split a shuffle key.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType, StructType

from clickmill.operators.batches import map_batches

_CHUNK_ROWS = 30_000


class Chunk:
    """An ordered batch of rows. Rows masked out by `is_member` only supply carry-over values."""

    def __init__(self, batch: pa.RecordBatch, is_member: pa.Array | None = None):
        self.batch = batch
        self.rows = batch
        self.members = slice(None)
        if is_member is not None and is_member.false_count:
            self.rows = batch.filter(is_member)
            self.members = np.flatnonzero(is_member)
        self._numbers = {(): (np.zeros(len(batch), np.intp), 1)}

    def groups(self, keys: Sequence[str]) -> "Groups":
        """Group rows by `keys`, treating null as a value. Group IDs are cached per key prefix."""
        return Groups(self, keys, *self._numbered(tuple(dict.fromkeys(keys))))

    def _numbered(self, keys: tuple[str, ...]) -> tuple[np.ndarray, int]:
        if keys not in self._numbers:
            values = self.batch[keys[0]]
            if len(keys) > 1:
                (outer, _), (inner, n_inner) = self._numbered(
                    keys[:-1]
                ), self._numbered(keys[-1:])
                values = pa.array(outer * n_inner + inner)
            encoded = values.dictionary_encode(null_encoding="encode")
            self._numbers[keys] = np.asarray(encoded.indices, np.intp), len(
                encoded.dictionary
            )
        return self._numbers[keys]


class Groups:
    """A grouping of a chunk's `rows`, with each row's group ID in `ids`."""

    def __init__(
        self, chunk: Chunk, keys: Sequence[str], ids: np.ndarray, n_groups: int
    ):
        self._chunk = chunk
        self._keys = keys
        self._all_ids = ids
        self._n_groups = n_groups
        self.rows = chunk.rows
        self.ids = ids[chunk.members]

    def counts(self, target: str | None = None) -> np.ndarray:
        """Count the rows in each group, or the non-null values of `target` if given."""
        ids = self.ids[self._is_valid(target)] if target else self.ids
        return np.bincount(ids, minlength=self._n_groups)

    def distinct_counts(self, target: str) -> np.ndarray:
        """Count the distinct non-null target values in each group."""
        indices = (
            self._chunk.groups([*self._keys, target])
            .ends(first=False)
            .drop_null()
            .to_numpy()
        )
        indices = indices[self._is_valid(target)[indices]]
        return np.bincount(self.ids[indices], minlength=self._n_groups)

    def sums(self, target: str) -> np.ndarray:
        """Sum an integer target column per group, returning 0 for groups with no values."""
        sums = np.zeros(self._n_groups, np.int64)
        np.add.at(sums, self.ids, np.asarray(self.rows[target].fill_null(0), np.int64))
        return sums

    def ends(self, first: bool) -> pa.Array:
        """Return the index of each group's first or last row, or null if the group is empty."""
        sentinel = len(self.ids) if first else -1
        indices = np.full(self._n_groups, sentinel)
        (np.minimum if first else np.maximum).at(
            indices, self.ids, np.arange(len(self.ids))
        )
        return pa.array(indices, mask=indices == sentinel)

    def positions(self) -> np.ndarray:
        """Return each row's zero-based row number within its group."""
        sizes = self.counts()
        positions = np.empty(len(self.ids), np.int64)
        positions[self._sorted] = np.arange(len(self.ids)) - (
            sizes.cumsum() - sizes
        ).repeat(sizes)
        return positions

    def neighbours(self, forward: bool) -> pa.Array:
        """For each row, return the index of the next or previous row in its group, or null."""
        order = self._sorted[:: 1 if forward else -1]
        indices = np.full(len(self.ids), -1)
        indices[order[:-1]] = np.where(np.diff(self.ids[order]) == 0, order[1:], -1)
        return pa.array(indices, mask=indices < 0)

    def carried(self, name: str) -> pa.Array:
        """Propagate each group's single non-null value of column `name`, if any, to its rows."""
        values = self._chunk.batch[name]
        indices = np.full(self._n_groups, -1)
        non_null_indices = np.flatnonzero(values.is_valid())
        indices[self._all_ids[non_null_indices]] = non_null_indices
        return values.take(pa.array(indices, mask=indices < 0)).take(self.ids)

    @cached_property
    def _sorted(self) -> np.ndarray:
        return np.argsort(
            self.ids.astype(np.min_scalar_type(self._n_groups)), kind="stable"
        )

    def _is_valid(self, target: str) -> np.ndarray:
        return np.asarray(self.rows[target].is_valid())


@dataclass(frozen=True)
class Kernel(ABC):
    """The executor-side part of a feature, which computes `data_type` values for each chunk."""

    target: str | None
    data_type: DataType

    @abstractmethod
    def values(self, groups: Groups, carry_over: pa.Array | None) -> pa.Array:
        """Compute the feature value for each row.

        If any key is sliced, `carry_over` holds the state from the other slices of the row's key.
        """

    def summary(self, groups: Groups) -> pa.Array:
        """Compute the feature's partial aggregate (`summary`) per group, if it defines one."""
        raise NotImplementedError


class Count(Kernel):
    """Count of rows, or of non-null target values, per group."""

    def values(self, groups: Groups, carry_over: pa.Array | None) -> pa.Array:
        return self.summary(groups).take(groups.ids)

    def summary(self, groups: Groups) -> pa.Array:
        return pa.array(groups.counts(self.target))


class DistinctCount(Kernel):
    """Count of distinct non-null target values per group."""

    def values(self, groups: Groups, carry_over: pa.Array | None) -> pa.Array:
        return pa.array(groups.distinct_counts(self.target)[groups.ids])


class Mean(Kernel):
    """Mean of the non-null target values per group."""

    def values(self, groups: Groups, carry_over: pa.Array | None) -> pa.Array:
        sums = groups.sums(self.target)
        counts = groups.counts(self.target)
        return pa.array(sums / counts.clip(1), mask=counts == 0).take(groups.ids)

    def summary(self, groups: Groups) -> pa.Array:
        partials = groups.sums(self.target), groups.counts(self.target)
        return pa.StructArray.from_arrays(partials, ["sum", "count"])


class Position(Kernel):
    """Zero-based row number within the group."""

    def values(self, groups: Groups, carry_over: pa.Array | None) -> pa.Array:
        local = pa.array(groups.positions())
        return local if carry_over is None else pc.add(local, carry_over.fill_null(0))

    def summary(self, groups: Groups) -> pa.Array:
        return pa.array(groups.counts())


@dataclass(frozen=True)
class Shift(Kernel):
    """Lead or lag of the target within the group."""

    forward: bool

    def values(self, groups: Groups, carry_over: pa.Array | None) -> pa.Array:
        indices = groups.neighbours(self.forward)
        local = groups.rows[self.target].take(indices)
        return (
            local
            if carry_over is None
            else pc.if_else(indices.is_valid(), local, carry_over)
        )

    def summary(self, groups: Groups) -> pa.Array:
        return groups.rows[self.target].take(groups.ends(first=self.forward))


def map_chunks(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    func: Callable[[pa.RecordBatch], Iterable[Mapping[str, pa.Array]]],
    schema: StructType,
) -> DataFrame:
    """Apply `func` to batches of complete key groups, each sorted by `order`.

    `rows` must be partitioned by `keys`, with hot keys sliced. Schema columns missing from the
    output of `func` are filled with nulls.
    """
    schema, n_rows = schema.toNullable(), _CHUNK_ROWS
    fields = to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in _rebatch_by_key(batches, keys, n_rows):
            for columns in func(chunk):
                nulls = pa.nulls(len(next(iter(columns.values()))))
                arrays = [
                    columns.get(field.name, nulls).cast(field.type) for field in fields
                ]
                yield pa.record_batch(arrays, schema=fields)

    return map_batches(
        rows.sortWithinPartitions(*keys, *order), process_partition, schema
    )


def _rebatch_by_key(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str], n_rows: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted input to roughly `n_rows` rows or more, splitting only at key boundaries."""
    buffer, n_buffered = [], 0
    for batch in filter(len, batches):
        if n_buffered + len(batch) >= n_rows and (
            boundary := _last_key_start(batch, keys)
        ):
            yield _concat_batches([*buffer, batch[:boundary]])
            buffer = []
            n_buffered = 0
            batch = batch[boundary:]
        elif n_buffered >= n_rows and _last_key_start(
            _concat_batches([buffer[-1][-1:], batch[:1]]), keys
        ):
            yield _concat_batches(buffer)
            buffer, n_buffered = [], 0
        buffer.append(batch)
        n_buffered += len(batch)
    if buffer:
        yield _concat_batches(buffer)


def _last_key_start(batch: pa.RecordBatch, keys: Sequence[str]) -> int:
    """Return the start index of the last key group in a sorted batch."""
    cols = batch.select(keys).columns
    masks = [
        pc.equal(c, c[-1]).fill_null(False) if c[-1].is_valid else c.is_null()
        for c in cols
    ]
    return int(np.all([*map(np.asarray, masks)], axis=0).argmax())


def _concat_batches(batches: Sequence[pa.RecordBatch]) -> pa.RecordBatch:
    columns = zip(*(batch.columns for batch in batches))
    return pa.record_batch(
        [pa.concat_arrays(parts) for parts in columns], batches[0].schema.names
    )
