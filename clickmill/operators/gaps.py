"""Time gap features: seconds between a click and the next or previous click with the same key.

All functions take a log from `log.combine_logs`. In log order, late-arriving rows produce negative
gaps; in time order, gaps are never negative.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickmill.functions.keys import Keys, as_keys, key_name
from clickmill.operators.groups import exact_medians
from clickmill.operators.lookup import null_safe_join
from clickmill.operators.ordering import Neighbour
from clickmill.operators.slices import SLICE, Slices
from clickmill.operators.windows import Feature, add_features, add_sliced_features
from clickmill.schema import LOG_ORDER, TIME_ORDER
from clickmill.sources.scratch import materialize

# Sentinel values that the trained models expect for missing adjacent clicks: the epoch second
# imputed for a missing next click, the threshold above which a gap is censored by the end of the
# log, the gap when there is no adjacent click, and the delta of a key's first click.
END_OF_TIME = 3_000_000_000
CENSORING_THRESHOLD = 1_000_000_000
NO_GAP = -1
FIRST_DELTA = 10_000_000_000


def _round_to_float32(seconds: Column) -> Column:
    """Round integer seconds to the nearest 32-bit float.

    The optimizer treats a long-to-float cast as lossless and removes it if a cast to double
    follows. Casting to double first preserves the rounding.
    """
    return seconds.cast("double").cast("float")


def seconds_until(next_time: Column) -> Column:
    """Return the seconds until epoch second `next_time`, or until `END_OF_TIME` if it is null."""
    return _round_to_float32(F.coalesce(next_time, F.lit(END_OF_TIME)) - F.col("t"))


def seconds_since(previous_time: Column) -> Column:
    """Return the seconds since epoch second `previous_time`, or `NO_GAP` if it is null."""
    return _round_to_float32(F.coalesce(F.col("t") - previous_time, F.lit(NO_GAP)))


def next_click(keys: Keys, order: Sequence[str] = LOG_ORDER) -> Feature:
    """Define `{keys}_nextClick`: seconds to the key's next row or `END_OF_TIME`, as a float."""
    return Neighbour(
        **_gap(keys, "nextClick", order), forward=True, finish=seconds_until
    )


def prev_click(keys: Keys, order: Sequence[str] = LOG_ORDER) -> Feature:
    """Define `{keys}_prevClick`: seconds since the key's previous row, or `NO_GAP`, as a float."""
    return Neighbour(
        **_gap(keys, "prevClick", order), forward=False, finish=seconds_since
    )


def prev_delta(keys: Keys, first: int | None = FIRST_DELTA) -> Feature:
    """Define `{keys}_delta`: seconds since the key's previous row in time order, else `first`."""

    def compute_delta(previous_time: Column) -> Column:
        return F.coalesce(F.col("t") - previous_time, F.lit(first)).cast("double")

    return Neighbour(
        **_gap(keys, "delta", TIME_ORDER), forward=False, finish=compute_delta
    )


def add_next_click(log: DataFrame, keys: Keys) -> DataFrame:
    """Add the `next_click` feature, computed in log order."""
    return add_features(log, [next_click(keys)])


def add_next_click_median(log: DataFrame, keys: Keys) -> DataFrame:
    """Add `{keys}_nextClick2`: the gap to the next row in time order, as a float.

    Missing or censored gaps are imputed with the median of the key's other gaps, falling back to
    `NO_GAP`.
    """

    def uncensored_gap(next_time: Column) -> Column:
        gap = next_time - F.col("t")
        return F.when(gap <= CENSORING_THRESHOLD, gap)

    gap = Neighbour(
        **_gap(keys, "nextClick2", TIME_ORDER), forward=True, finish=uncensored_gap
    )
    return _add_median_filled(log, gap).withColumn(
        gap.name, F.col(gap.name).cast("float")
    )


def add_next_gap_median(log: DataFrame, keys: Keys) -> DataFrame:
    """Add `{keys}_td2`: the gap to the next row in log order, with no censoring threshold.

    A key's last row is imputed with the key's median gap; single-row keys get `NO_GAP`.
    """
    gap = Neighbour(
        **_gap(keys, "td2", LOG_ORDER),
        forward=True,
        finish=lambda next_time: next_time - F.col("t"),
    )
    return _add_median_filled(log, gap)


def add_next_click_shift(log: DataFrame, keys: Keys) -> DataFrame:
    """Add `{keys}_nextClick_shift`: `next_click` lagged by one log row, regardless of key."""
    gap = next_click(keys)
    lagged_gap = Neighbour(
        name=f"{gap.name}_shift", keys=(), order=LOG_ORDER, target="_gap", forward=False
    )
    gaps = materialize(add_features(log, [gap.named("_gap")]), "gaps")
    return add_features(gaps, [lagged_gap]).drop("_gap")


def add_censoring(
    df: DataFrame, gap_columns: Sequence[str], threshold: float = CENSORING_THRESHOLD
) -> DataFrame:
    """Add `n_censored`, the number of gaps in each row that exceed `threshold`, and `status`.

    The status is 'observed' if no gap is censored, 'censored' if all are, and 'mixed' otherwise.
    """
    flags = [
        F.when(F.col(gap).cast("double") > threshold, 1).otherwise(0)
        for gap in gap_columns
    ]
    count = F.col("n_censored")
    status = (
        F.when(count == 0, "observed")
        .when(count == len(flags), "censored")
        .otherwise("mixed")
    )
    return df.withColumn("n_censored", sum(flags, F.lit(0))).withColumn(
        "status", status
    )


def _gap(keys: Keys, suffix: str, order: Sequence[str]) -> dict:
    return {
        "name": key_name(keys, suffix),
        "keys": as_keys(keys),
        "order": tuple(order),
        "target": "t",
    }


def _add_median_filled(log: DataFrame, gap: Feature) -> DataFrame:
    """Add a gap feature and impute its nulls with the per-key median, reusing the gap's shuffle."""
    slices = Slices.plan(log, gap.keys, gap.order)
    gaps = add_sliced_features(log, [gap], slices)
    if slices.any_hot:
        # Safe to broadcast: one row per hot key, and the number of hot keys is bounded.
        hot_medians = exact_medians(
            gaps.filter(slices.is_hot), gap.keys, gap.name, "_hot_median"
        )
        gaps = null_safe_join(gaps, F.broadcast(hot_medians), gap.keys)
        unsliced_gap = F.when(F.col(SLICE) < 0, F.col(gap.name))
        local_median = F.median(unsliced_gap).over(Window.partitionBy(*gap.keys, SLICE))
        median = F.coalesce("_hot_median", local_median)
    else:
        median = F.median(gap.name).over(Window.partitionBy(*gap.keys))
    return gaps.select(
        *log.columns, F.coalesce(gap.name, median, F.lit(NO_GAP)).alias(gap.name)
    )
