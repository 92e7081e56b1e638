"""Group aggregate features: counts, distinct counts, moments and order statistics.

The factory functions only define features; `windows.add_features` computes them together.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructType

from clickmill.functions.keys import Keys, as_keys, key_name, sort_key
from clickmill.functions.reducers import REDUCERS, GroupReducer, Scope, reducer_name
from clickmill.operators.chunks import Count, DistinctCount, Kernel, Mean
from clickmill.operators.lookup import null_safe_join
from clickmill.operators.ordering import RunningTotal
from clickmill.operators.windows import Feature, GroupFeature, add_features, whole
from clickmill.schema import LOG_ORDER
from clickmill.sources.scratch import materialize

_FIRST_LAST_AGGREGATES = {"first": F.min_by, "last": F.max_by}

# For each reducer, the function that merges its partial aggregates into the final result.
_MERGE_AGGREGATES = {
    "count": F.sum,
    "size": F.sum,
    "sum": F.sum,
    "min": F.min,
    "max": F.max,
}

GROUP_REDUCERS = (*REDUCERS, *_FIRST_LAST_AGGREGATES, "cumcount")


@dataclass(frozen=True, kw_only=True)
class GroupStat(GroupFeature):
    """An aggregate of the target column over all rows with the same key."""

    reducer: str | GroupReducer
    coarse: bool = False

    @property
    def by_lookup(self) -> bool:
        return self.coarse or not self.keys or isinstance(self.reducer, GroupReducer)

    @property
    def ignores_repeats(self) -> bool:
        # A window over `collect_set` would copy the group's whole set into each of its rows.
        return self.reducer == "nunique" and self.target not in self.keys

    def _reduce(self, value: Column, scope: Scope) -> Column:
        if self.reducer in _FIRST_LAST_AGGREGATES:
            order_key = F.when(value.isNotNull(), sort_key(self.order))
            return scope(_FIRST_LAST_AGGREGATES[self.reducer](value, order_key))
        return REDUCERS[self.reducer](value, scope)

    def aggregate(self) -> Column | None:
        if self.reducer == "median" or isinstance(self.reducer, GroupReducer):
            return None
        if self.reducer == "nunique":
            return F.count_distinct(self.value)
        return self._reduce(self.value, lambda aggregate: aggregate)

    def summary(self) -> Column | None:
        if self.reducer == "mean":
            return F.struct(
                F.sum(self.value).alias("sum"), F.count(self.value).alias("count")
            )
        return self.aggregate() if self.reducer in _MERGE_AGGREGATES else None

    def merge(self, summary: Column, window: WindowSpec) -> Column:
        if self.reducer == "mean":
            return F.try_divide(
                *[F.sum(summary[field]).over(window) for field in ("sum", "count")]
            )
        return _MERGE_AGGREGATES[self.reducer](summary).over(window)

    def table(self, df: DataFrame) -> DataFrame:
        if self.reducer == "median":
            return exact_medians(df, self.keys, self.target, self.name)
        if not isinstance(self.reducer, GroupReducer):
            return super().table(df)
        counts = _frequencies(df, self.keys, self.target)
        aggregated = (
            counts.filter(F.col("_value").isNotNull())
            .groupBy(*self.keys)
            .agg(self.reducer.reduce(F.col("_value"), F.col("_count")).alias(self.name))
        )
        return null_safe_join(
            counts.select(*self.keys).distinct(), aggregated, self.keys
        )

    def column(self, window: WindowSpec, value: Column, is_integral: bool) -> Column:
        if self.ignores_repeats:
            return F.count(value).over(whole(window))
        if self.reducer == "median":
            return F.percentile(value, 0.5).over(whole(window))
        return self._reduce(value, lambda aggregate: aggregate.over(whole(window)))

    def kernel(self, schema: StructType) -> Kernel | None:
        if self.ignores_repeats:
            return DistinctCount(self.target, LongType())
        # Exclude long columns, since their sum could silently overflow in NumPy.
        if (
            self.reducer == "mean"
            and self.target
            and schema[self.target].dataType != LongType()
        ):
            return Mean(self.target, DoubleType())
        return Count(self.target, LongType()) if self.reducer == "count" else None


def count_encode(keys: Keys, coarse: bool = False) -> Feature:
    """Define the count encoding `{keys}_ce`: the number of rows with the same key.

    Set `coarse` for low-cardinality keys such as (app, channel) to join the counts from a small
    lookup table and avoid shuffling the input. The result is the same either way.
    """
    return GroupStat(
        name=key_name(keys, "ce"),
        keys=as_keys(keys),
        order=LOG_ORDER,
        reducer="count",
        coarse=coarse,
    )


def group_stat(
    keys: Keys, target: str, reducer: str | GroupReducer, coarse: bool = False
) -> Feature:
    """Define `{keys}_{target}_{reducer}`: the target aggregated over rows with the same key.

    `reducer` is one of `GROUP_REDUCERS` or a custom `GroupReducer`. 'first' and 'last' follow log
    order and ignore nulls. 'cumcount' is the zero-based row number per key in log order, and uses
    `target` only in the feature name. See `count_encode` for `coarse`.
    """
    name = key_name(keys, target, reducer_name(reducer, GROUP_REDUCERS))
    if reducer == "cumcount":
        return RunningTotal(name=name, keys=as_keys(keys), order=LOG_ORDER)
    return GroupStat(
        name=name,
        keys=as_keys(keys),
        order=LOG_ORDER,
        target=target,
        reducer="median" if reducer == "quantile" else reducer,
        coarse=coarse,
    )


def exact_medians(
    df: DataFrame, keys: Sequence[str], target: str, name: str
) -> DataFrame:
    """Return one row per key with the exact median of its non-null target values.

    Finds the middle values from cumulative frequencies, so it scales to groups of any size.
    """
    kwargs = {"keys": tuple(keys), "order": ("_value",), "target": "_count"}
    cumulative = add_features(
        _frequencies(df, keys, target),
        [
            RunningTotal(name="_below", **kwargs),
            GroupStat(name="_total", reducer="sum", **kwargs),
        ],
    )
    midpoint = F.col("_total") / 2
    spans_midpoint = (F.col("_below") <= midpoint) & (
        F.col("_below") + F.col("_count") >= midpoint
    )
    return cumulative.groupBy(*keys).agg(
        F.avg(F.when(spans_midpoint, F.col("_value"))).alias(name)
    )


def _frequencies(df: DataFrame, keys: Sequence[str], target: str) -> DataFrame:
    """Return `_value` and `_count` per key and distinct target value. Nulls have a count of 0."""
    counts = df.groupBy(*keys, F.col(target).alias("_value")).agg(
        F.count(target).alias("_count")
    )
    return materialize(counts, "frequencies")
