"""Skew-aware many-to-one joins against lookup tables.

All joins are null-safe: null keys match each other.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, BinaryType, StringType

from clickmill.operators.slices import SLICE, Slices
from clickmill.sources.scratch import materialize

# Lookups up to this measured size are broadcast; larger ones use a salted shuffle join.
BROADCAST_BYTES_SETTING = "spark.clickmill.maxBroadcastBytes"
_DEFAULT_BROADCAST_BYTES = 32 * 2**20

_BYTES_PER_FIELD = 8


def broadcast_limit(spark: SparkSession) -> int:
    """Return the broadcast size threshold in bytes."""
    return int(spark.conf.get(BROADCAST_BYTES_SETTING, str(_DEFAULT_BROADCAST_BYTES)))


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join on `keys` with null-safe equality, keeping the key columns from the left side."""
    aliases = {key: f"_right_{key}" for key in keys}
    conditions = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def salted_join(
    df: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    source: DataFrame | None = None,
) -> DataFrame:
    """Left-join a table of any size that is unique on `keys`, salting hot keys to reduce skew.

    If given, `source` is used to detect hot keys. It should hold the same rows as `df` but be
    cheaper to read.
    """
    source = df if source is None else source
    slices = Slices.plan(source, keys, _row_identity_columns(source))
    if not slices.any_hot:
        return null_safe_join(df, table, keys)
    return null_safe_join(
        slices.assign(df), slices.replicate(table), [*keys, SLICE]
    ).drop(SLICE)


def _row_identity_columns(df: DataFrame) -> list[str]:
    """Return columns that distinguish rows within a key: an ID column, else all atomic columns."""
    id_columns = [
        name for name in ("row_id", "click_id", "line_no") if name in df.columns
    ]
    return id_columns[:1] or [
        f.name for f in df.schema if isinstance(f.dataType, AtomicType)
    ]


def row_bytes(table: DataFrame) -> Column:
    """Estimate each row's in-memory size in bytes, including variable-length values."""
    size = F.lit(_BYTES_PER_FIELD * len(table.columns)).cast("long")
    for field in table.schema:
        if isinstance(field.dataType, (StringType, BinaryType)):
            size += F.coalesce(F.octet_length(field.name), F.lit(0))
        elif not isinstance(field.dataType, AtomicType):
            raise TypeError(f"a lookup cannot hold the nested column {field.name}")
    return size


@dataclass(frozen=True)
class Lookup:
    """A materialized table and its measured size. Has one row per key, or one row if keyless."""

    table: DataFrame
    keys: tuple[str, ...]
    n_bytes: int

    @classmethod
    def stored(cls, table: DataFrame, keys: Sequence[str]) -> "Lookup":
        """Create a lookup from a table that is cheap to rescan, measuring its size."""
        n_bytes = table.agg(F.sum(row_bytes(table))).first()[0] if keys else 0
        return cls(table, tuple(keys), n_bytes or 0)

    @classmethod
    def computed(cls, table: DataFrame, keys: Sequence[str]) -> "Lookup":
        """Create a lookup by materializing `table` and measuring its size."""
        return cls.stored(materialize(table, "lookup"), keys)

    @property
    def is_small(self) -> bool:
        """Whether the table is small enough to broadcast."""
        return self.n_bytes <= broadcast_limit(self.table.sparkSession)


def attach(
    df: DataFrame, *lookups: Lookup, source: DataFrame | None = None
) -> DataFrame:
    """Left-join the value columns of each lookup onto `df`. Unmatched keys get nulls.

    Large lookups are joined first, so rows are shuffled while they are still narrow. If `df` is
    expensive to compute, pass `source` (see `salted_join`).
    """
    result = df
    source = df if source is None else source
    for lookup in sorted(lookups, key=lambda lookup: lookup.is_small):
        table = lookup.table
        if not lookup.keys:
            result = result.withColumns(
                {c: table.select(c).scalar() for c in table.columns}
            )
        elif lookup.is_small:
            result = null_safe_join(result, F.broadcast(table), lookup.keys)
        else:
            result = salted_join(result, table, lookup.keys, source)
    return result
