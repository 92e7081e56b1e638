"""Row numbers, running totals, lead/lag values and ranks, per key or over a whole table."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from clickmill.functions.keys import Keys, as_keys, sort_key
from clickmill.operators.chunks import Kernel, Position, Shift
from clickmill.operators.lookup import null_safe_join
from clickmill.operators.slices import SLICE, Slices
from clickmill.operators.windows import (
    IS_INPUT,
    OrderedFeature,
    slice_summary_window,
    add_features,
)


def _sum_before(value: Column, window: WindowSpec) -> Column:
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(F.sum(value).over(preceding), F.lit(0))


@dataclass(frozen=True, kw_only=True)
class RunningTotal(OrderedFeature):
    """Sum of the target over the key's preceding rows, or their count if there is no target."""

    def summary(self) -> Column:
        return F.sum(self.value)

    def carry(self, summary: Column, window: WindowSpec) -> Column:
        return _sum_before(summary, window)

    def column(self, window: WindowSpec, carry_over: Column | None) -> Column:
        local_sum = _sum_before(F.when(F.col(IS_INPUT), self.value), window)
        return (
            local_sum
            if carry_over is None
            else local_sum + F.coalesce(carry_over, F.lit(0))
        )

    def kernel(self, schema: StructType) -> Kernel | None:
        return None if self.target else Position(None, LongType())


@dataclass(frozen=True, kw_only=True)
class Neighbour(OrderedFeature):
    """Lead or lag of the target per key (null if no such row), post-processed by `finish`."""

    forward: bool
    finish: Callable[[Column], Column] | None = None

    def _shifted(self, value: Column, window: WindowSpec) -> Column:
        return (F.lead(value) if self.forward else F.lag(value)).over(window)

    def summary(self) -> Column:
        if self.target == self.order[0]:
            return (F.min if self.forward else F.max)(self.value)
        return (F.min_by if self.forward else F.max_by)(
            self.value, sort_key(self.order)
        )

    def carry(self, summary: Column, window: WindowSpec) -> Column:
        return self._shifted(summary, window)

    def column(self, window: WindowSpec, carry_over: Column | None) -> Column:
        shifted = self._shifted(self.value, window)
        if carry_over is not None:
            is_in_slice = self._shifted(F.col(IS_INPUT), window)
            shifted = F.when(is_in_slice, shifted).otherwise(carry_over)
        return self.finished(shifted)

    def kernel(self, schema: StructType) -> Kernel | None:
        if self.target in (None, self.order[0]):
            return None
        return Shift(self.target, schema[self.target].dataType, self.forward)

    def finished(self, value: Column) -> Column:
        return self.finish(value) if self.finish else value


def add_position(df: DataFrame, name: str, order: Keys, keys: Keys = ()) -> DataFrame:
    """Add a zero-based row number, per key or globally. `order` must define a total order.

    Without keys, the result is also sorted within and across partitions.
    """
    return add_features(
        df, [RunningTotal(name=name, keys=as_keys(keys), order=as_keys(order))]
    )


def add_mean_rank(
    df: DataFrame,
    name: str,
    value_column: str,
    keys: Keys,
    id_columns: Sequence[str],
    source: DataFrame | None = None,
) -> DataFrame:
    """Rank values per key in ascending order from 1. Ties get their mean rank; nulls stay null.

    Hot keys are range-partitioned by value. Each boundary value gets its own bucket, and every
    heavily tied value is a boundary. Its rank follows from the bucket size, so its rows need not
    be co-located and are salted across all tasks by `id_columns`, as are nulls. If given, `source`
    is used to size the buckets. It should hold the same rows as `df` but be cheaper to read.
    """
    keys = as_keys(keys)
    source = df if source is None else source
    slices = Slices.plan(source, keys, [value_column])
    has_value = F.col(value_column).isNotNull()
    if not slices.any_hot:
        return df.withColumn(
            name, F.when(has_value, _local_mean_rank(value_column, keys))
        )

    def assign_buckets(input_df: DataFrame) -> DataFrame:
        """Assign even bucket IDs to ranges and odd IDs to the boundary values between them."""
        bucket_id = 2 * F.col(SLICE) - slices.is_on_cut.cast("int")
        return slices.assign(input_df).withColumn(SLICE, bucket_id)

    bucket_stats = (
        assign_buckets(source.filter(slices.is_hot))
        .groupBy(*keys, SLICE)
        .agg(F.count(value_column).alias("_size"))
        .withColumn("_below", _sum_before(F.col("_size"), slice_summary_window(keys)))
    )
    is_tie = F.col(SLICE) % 2 == 1
    salt = F.pmod(F.xxhash64(*id_columns), F.lit(slices.n_tasks))
    local_rank = _local_mean_rank(value_column, [SLICE, "_salt", *keys])
    rank_in_bucket = F.when(is_tie, (F.col("_size") + 1) / 2).otherwise(local_rank)
    # Safe to broadcast: two buckets per boundary, and the number of boundaries is bounded.
    return (
        null_safe_join(assign_buckets(df), F.broadcast(bucket_stats), [*keys, SLICE])
        .withColumn("_salt", F.when(is_tie, salt))
        .withColumn(
            name, F.when(has_value, F.coalesce("_below", F.lit(0)) + rank_in_bucket)
        )
        .select(*df.columns, name)
    )


def _local_mean_rank(value_column: str, partition_columns: Sequence[str]) -> Column:
    window = Window.partitionBy(*partition_columns).orderBy(
        F.asc_nulls_last(value_column)
    )
    return (F.rank().over(window) + F.count(value_column).over(window)) / 2
