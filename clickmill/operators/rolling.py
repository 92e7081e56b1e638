"""Sliding window statistics per key: over the last n rows, a time range, or the next hour."""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from clickmill.functions.keys import Keys, as_keys, key_name
from clickmill.functions.reducers import (
    ADDITIVE_REDUCERS,
    REDUCERS,
    Scope,
    SequenceReducer,
    reducer_name,
)
from clickmill.operators.ordering import RunningTotal
from clickmill.operators.slices import SLICE, Slices
from clickmill.operators.windows import (
    Feature,
    GroupFeature,
    add_sliced_features,
    is_integral,
)
from clickmill.schema import LOG_ORDER, TIME_ORDER

SPAN_REDUCERS = (*ADDITIVE_REDUCERS, "min", "max")

# Block length for hot keys, in window frames. Longer blocks duplicate fewer boundary rows.
_FRAMES_PER_BLOCK = 16

# Up to this many rows, rescanning the frame for each row is cheaper than a second window.
_SHORT_FRAME = 100


def _moving_scope(
    between: Callable[[int, int], WindowSpec], start: int, end: int
) -> Scope:
    """Return a scope that aggregates over a sliding frame, which Spark rescans for every row."""
    return lambda aggregate: aggregate.over(between(start, end))


def _moving_total_scope(
    between: Callable[[int, int], WindowSpec], start: int, end: int
) -> Scope:
    """Return a scope for sliding integer sums and counts, in O(1) per row using prefix sums."""

    def subtract_prefix_sums(aggregate: Column) -> Column:
        total_before_start = aggregate.over(
            between(Window.unboundedPreceding, start - 1)
        )
        total_at_end = aggregate.over(between(Window.unboundedPreceding, end))
        return total_at_end - F.coalesce(total_before_start, F.lit(0))

    return subtract_prefix_sums


def _moving_extreme(
    value: Column, reducer: str, window: WindowSpec, size: int
) -> Column:
    """Compute the 'min' or 'max' of the last `size` rows using square root decomposition."""
    agg_fn, combine_fn = (F.min, F.least) if reducer == "min" else (F.max, F.greatest)
    segment_size = math.isqrt(size)
    segment_extreme = agg_fn(value).over(window.rowsBetween(1 - segment_size, 0))
    offsets = [*range(0, size - segment_size, segment_size), size - segment_size]
    return combine_fn(
        *[F.lag(segment_extreme, offset).over(window) for offset in offsets]
    )


def _integer_variance(value: Column, scope: Scope) -> Column:
    """Compute the sample variance from sums, using decimals to avoid rounding errors."""
    exact = value.cast("decimal(19, 0)")
    n = scope(F.count(value))
    total = scope(F.sum(exact))
    sum_sq = scope(F.sum(exact * exact))
    return F.try_divide((n * sum_sq - total * total).cast("double"), n * (n - 1))


def _assign_overlapping_blocks(
    df: DataFrame, axis: str, start: int, end: int
) -> DataFrame:
    """Assign each row a `_block` along `axis` and replicate it to blocks whose frames include it.

    `_is_own` is false on the replicas, which only serve as window input for adjacent blocks.
    """
    block_size = _FRAMES_PER_BLOCK * (max(end, 0) - min(start, 0) + 1)

    def get_block_id(offset: int) -> Column:
        return F.floor((F.col(axis) - offset) / block_size)

    block_ids = F.sequence(get_block_id(max(end, 0)), get_block_id(min(start, 0)))
    replicated_df = df.withColumn("_block", F.explode(block_ids))
    return replicated_df.withColumn("_is_own", F.col("_block") == get_block_id(0))


@dataclass(frozen=True)
class RollingStat:
    """An aggregate of `target` over a key's last `size` rows, including the current row.

    The result is null unless the frame has `min_periods` non-null values (default: `size`).
    """

    target: str
    reducer: str | SequenceReducer
    size: int = 3600
    min_periods: int | None = None

    def __post_init__(self) -> None:
        if self.size < 1:
            raise ValueError("a rolling window needs at least one row")

    def name(self, keys: Keys) -> str:
        """Return the output column name, e.g. `app_rolling100_is_attributed_mean`."""
        reducer = reducer_name(self.reducer, tuple(REDUCERS))
        return key_name(keys, f"rolling{self.size}", self.target, reducer)

    def column(self, window: WindowSpec, is_integral: bool) -> Column:
        """Build the statistic over an ordered window whose partitions contain complete frames."""
        value = F.col(self.target)
        frame = (window.rowsBetween, 1 - self.size, 0)
        if isinstance(self.reducer, SequenceReducer):
            result = self.reducer.reduce(_moving_scope(*frame)(F.collect_list(value)))
        elif self.reducer in ADDITIVE_REDUCERS and is_integral:
            result = REDUCERS[self.reducer](value, _moving_total_scope(*frame))
        elif self.reducer in ("var", "std") and is_integral:
            variance = _integer_variance(value, _moving_total_scope(*frame))
            result = variance if self.reducer == "var" else F.sqrt(variance)
        elif self.reducer in ("min", "max") and self.size > _SHORT_FRAME:
            result = _moving_extreme(value, self.reducer, window, self.size)
        else:
            result = REDUCERS[self.reducer](value, _moving_scope(*frame))
        min_count = self.size if self.min_periods is None else max(self.min_periods, 1)
        return F.when(_moving_total_scope(*frame)(F.count(value)) >= min_count, result)


def add_rolling(
    df: DataFrame,
    keys: Keys,
    stats: Sequence[RollingStat],
    order: Sequence[str] = TIME_ORDER,
) -> DataFrame:
    """Append rolling statistics over each key's latest rows."""
    history_df, window = _with_history(
        df, keys, order, max(stat.size for stat in stats) - 1
    )
    columns = {s.name(keys): s.column(window, is_integral(df, s.target)) for s in stats}
    return (
        history_df.withColumns(columns).filter("_is_own").select(*df.columns, *columns)
    )


def add_rolling_gaps(
    df: DataFrame, keys: Keys, reducers: Sequence[str | SequenceReducer], size: int
) -> DataFrame:
    """Append `{keys}_rolling{size}_gap_{reducer}` over each key's latest inter-click gaps.

    Equivalent to `add_rolling` on `gaps.prev_delta` with no fill value, but in a single shuffle.
    """
    history_df, window = _with_history(df, keys, TIME_ORDER, size)
    gaps_df = history_df.withColumn("_gap", F.col("t") - F.lag("t").over(window))
    stats = [RollingStat("gap", reducer, size) for reducer in reducers]
    columns = {
        stat.name(keys): replace(stat, target="_gap")
        .column(window, True)
        .cast("double")
        for stat in stats
    }
    return gaps_df.withColumns(columns).filter("_is_own").select(*df.columns, *columns)


def _with_history(
    df: DataFrame, keys: Keys, order: Sequence[str], n_preceding: int
) -> tuple[DataFrame, WindowSpec]:
    """Return a DataFrame and window that let each `_is_own` row look back `n_preceding` rows.

    Rows of a hot key are numbered and split into blocks, each padded with a copy of the rows
    immediately before it. Other keys are not split.
    """
    keys = as_keys(keys)
    slices = Slices.plan(df, keys, order)
    flagged_df = df.withColumn("_is_own", F.lit(True))
    if not slices.any_hot:
        return slices.spread(flagged_df), Window.partitionBy(*keys).orderBy(*order)
    position = RunningTotal(name="_position", keys=keys, order=tuple(order))
    numbered_df = add_sliced_features(df.filter(slices.is_hot), [position], slices)
    partition_id = (F.col("_block") % slices.n_tasks).cast("int")
    blocks_df = _assign_overlapping_blocks(
        numbered_df, "_position", -n_preceding, 0
    ).withColumn(SLICE, partition_id)
    combined_df = flagged_df.filter(~slices.is_hot).unionByName(
        blocks_df, allowMissingColumns=True
    )
    return slices.spread(combined_df), Window.partitionBy(
        *keys, SLICE, "_block"
    ).orderBy(*order)


@dataclass(frozen=True, kw_only=True)
class SpanStat(GroupFeature):
    """A per-key aggregate over the range frame from `start` to `end` on integer column `axis`."""

    axis: str
    start: int
    end: int
    reducer: str

    @property
    def grain(self) -> tuple[str, ...]:
        return (*self.keys, self.axis)

    def column(self, window: WindowSpec, value: Column, is_integral: bool) -> Column:
        return self._merge(window, value, value.isNotNull().cast("long"), is_integral)

    def table(self, rows: DataFrame) -> DataFrame:
        """Compute the feature per grain, pre-aggregating by axis value to bound the block size."""
        partial_agg = {"min": F.min, "max": F.max, "count": F.count}.get(
            self.reducer, F.sum
        )
        partials_df = rows.groupBy(*self.grain).agg(
            partial_agg(self.value).alias("_partial"),
            F.count(self.value).alias("_count"),
        )
        window = Window.partitionBy(*self.keys, "_block")
        is_int = is_integral(rows, self.target)
        return (
            _assign_overlapping_blocks(partials_df, self.axis, self.start, self.end)
            .withColumn(
                self.name,
                self._merge(window, F.col("_partial"), F.col("_count"), is_int),
            )
            .filter("_is_own")
            .select(*self.grain, self.name)
        )

    def _merge(
        self, window: WindowSpec, partial: Column, count: Column, is_int: bool
    ) -> Column:
        frame = (window.orderBy(self.axis).rangeBetween, self.start, self.end)
        if self.reducer not in ADDITIVE_REDUCERS:
            return REDUCERS[self.reducer](partial, _moving_scope(*frame))
        n = F.coalesce(_moving_total_scope(*frame)(F.sum(count)), F.lit(0))
        if self.reducer == "count":
            return n
        total = (_moving_total_scope if is_int else _moving_scope)(*frame)(
            F.sum(partial)
        )
        return (
            F.try_divide(total, n) if self.reducer == "mean" else F.when(n > 0, total)
        )


def span_stat(
    keys: Keys, seconds: int, target: str | None = None, reducer: str = "count"
) -> Feature:
    """Define `{keys}_rolling{seconds}s_[{target}_]{reducer}` over a trailing time window.

    The window includes all rows with the click's timestamp and excludes those exactly `seconds`
    before it. Without a target, the feature counts rows.
    """
    suffixes = [f"rolling{seconds}s", target, reducer_name(reducer, SPAN_REDUCERS)]
    return SpanStat(
        name=key_name(keys, *filter(None, suffixes)),
        keys=as_keys(keys),
        order=TIME_ORDER,
        target=target,
        axis="t",
        start=1 - seconds,
        end=0,
        reducer=reducer,
    )


def next_hour_count(keys: Keys, rollover: bool = False) -> Feature:
    """Define `{keys}_nextcount`, the key's click count in the clock hour after each click.

    Counts are partitioned by day of the month, so hour 23 always gets 0. With `rollover`, the
    feature is named `{keys}_nextcount_rollover` and continues across midnight.
    """
    name = key_name(keys, "nextcount")
    next_hour = {"order": LOG_ORDER, "start": 1, "end": 1, "reducer": "count"}
    if rollover:
        return SpanStat(
            name=f"{name}_rollover", keys=as_keys(keys), axis="epoch_hour", **next_hour
        )
    return SpanStat(name=name, keys=(*as_keys(keys), "day"), axis="hour", **next_hour)
