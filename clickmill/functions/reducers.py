"""Aggregate functions (reducers) that match the pandas functions of the same name.

As in pandas, all except 'size' skip nulls, and 'quantile' is the median.

Each built-in reducer supports both `groupBy` and windows by wrapping its aggregates in `scope`,
which either returns the aggregate unchanged or applies it over a window.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from clickmill.functions.arrays import array_median

Scope = Callable[[Column], Column]
Reducer = Callable[[Column, Scope], Column]

# Skewness below this magnitude is treated as floating-point error in a symmetric group.
_SKEW_NOISE = 1e-6


def _simple_reducer(agg_fn: Callable[[Column], Column]) -> Reducer:
    return lambda value, scope: scope(agg_fn(value))


def _mean(value: Column, scope: Scope) -> Column:
    return F.try_divide(scope(F.sum(value)), scope(F.count(value)))


def _has_multiple_values(value: Column, scope: Scope) -> Column:
    return scope(F.min(value)) < scope(F.max(value))


def _variance(value: Column, scope: Scope) -> Column:
    """Sample variance, set to 0 for constant groups: merging partial moments adds rounding error."""
    variance = F.when(
        _has_multiple_values(value, scope), scope(F.var_samp(value))
    ).otherwise(0.0)
    return F.when(scope(F.count(value)) >= 2, variance)


def _skew(value: Column, scope: Scope) -> Column:
    """Bias-corrected sample skewness; Spark's `skewness` is the population statistic."""
    n = scope(F.count(value)).cast("double")
    skew = F.try_divide(scope(F.skewness(value)) * F.sqrt(n * (n - 1)), n - 2)
    is_skewed = _has_multiple_values(value, scope) & (F.abs(skew) >= _SKEW_NOISE)
    return F.when(n >= 3, F.when(is_skewed, skew).otherwise(0.0))


def _kurtosis(value: Column, scope: Scope) -> Column:
    """Bias-corrected excess kurtosis; Spark's `kurtosis` is the population statistic."""
    n = scope(F.count(value)).cast("double")
    corrected = F.try_divide(
        ((n + 1) * scope(F.kurtosis(value)) + 6) * (n - 1), (n - 2) * (n - 3)
    )
    return F.when(
        n >= 4, F.when(_has_multiple_values(value, scope), corrected).otherwise(0.0)
    )


def _standard_error(value: Column, scope: Scope) -> Column:
    return F.sqrt(F.try_divide(_variance(value, scope), scope(F.count(value))))


def _median(value: Column, scope: Scope) -> Column:
    return array_median(scope(F.collect_list(value)))


REDUCERS: dict[str, Reducer] = {
    "count": _simple_reducer(F.count),
    "size": lambda _, scope: scope(F.count("*")),
    "sum": _simple_reducer(F.sum),
    "prod": _simple_reducer(F.product),
    "min": _simple_reducer(F.min),
    "max": _simple_reducer(F.max),
    "mean": _mean,
    "var": _variance,
    "std": lambda value, scope: F.sqrt(_variance(value, scope)),
    "sem": _standard_error,
    "skew": _skew,
    "kurt": _kurtosis,
    # These collect their values in memory. Operators use them only on bounded windows and
    # have distributed implementations for whole groups.
    "nunique": lambda value, scope: F.size(scope(F.collect_set(value))).cast("long"),
    "median": _median,
    "quantile": _median,
}

# Reducers based only on sums and counts, so they can be computed by subtracting running totals.
ADDITIVE_REDUCERS = ("count", "sum", "mean")


@dataclass(frozen=True)
class GroupReducer:
    """A user-defined reducer for whole groups.

    `reduce(value, count)` aggregates over one row per distinct non-null value in the group, with
    that value's frequency, so a hot key's rows are never shuffled to a single task. It may be a
    Spark expression or a Series-to-scalar `pandas_udf`; the latter requires the group's distinct
    values to fit in memory, as category codes do.
    """

    name: str
    reduce: Callable[[Column, Column], Column]


@dataclass(frozen=True)
class SequenceReducer:
    """A user-defined reducer for rolling windows.

    `reduce(values)` receives an array of the window's non-null values, oldest first. It may be a
    Spark expression or a scalar `pandas_udf`.
    """

    name: str
    reduce: Callable[[Column], Column]


def reducer_name(
    reducer: str | GroupReducer | SequenceReducer, supported: tuple[str, ...]
) -> str:
    """Return the reducer's name for use in column names; built-ins must be in `supported`."""
    if not isinstance(reducer, str):
        return reducer.name
    if reducer not in supported:
        raise ValueError(
            f"unknown reducer {reducer!r}; choose from {', '.join(sorted(supported))}"
        )
    return reducer
