"""Approximate counts and ranks from bounded-size sketches, for when exact ones are too costly."""

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StringType

from clickmill.functions.arrays import constant_array, count_below
from clickmill.functions.keys import Keys, as_keys, key_name
from clickmill.operators.blending import INPUT_NO, combine_inputs
from clickmill.operators.gaps import CENSORING_THRESHOLD, prev_delta
from clickmill.operators.lookup import Lookup, attach
from clickmill.operators.windows import add_features
from clickmill.schema import LABEL
from clickmill.sources.dataset import collect_file_names

# 2^14 registers give distinct counts a standard error of 0.8%, in at most 16 KiB per key.
_HLL_PRECISION = 14

# Number of evenly spaced quantiles that summarize a distribution. They are merged from finer grids
# computed per group of partitions, each with a relative error of at most 1 / _QUANTILE_ACCURACY.
# Percentile ranks read from the merged grid have an error of at most 0.0004.
_GRID_SIZE = 2000
_PART_GRID_SIZE = 10_000
_QUANTILE_ACCURACY = 10_000
_PARTS = 128


@dataclass(frozen=True)
class CountSketch:
    """A count-min sketch (Cormode and Muthukrishnan, 2005), stored as a table of counters.

    It never underestimates. With n rows, the probability of overestimating by more than n/100000
    is at most (100000 / width) ** depth, which is 0.7% by default.
    """

    keys: tuple[str, ...]
    width: int = 2**19
    depth: int = 3

    def _cells(self) -> list[Column]:
        # Hashing skips nulls, so null flags are needed to distinguish (1, null) from (null, 1).
        hash_inputs = [
            column for key in self.keys for column in (F.col(key), F.isnull(key))
        ]
        return [
            F.pmod(F.xxhash64(F.lit(layer), *hash_inputs), F.lit(self.width))
            for layer in range(self.depth)
        ]

    def summarize(self, df: DataFrame) -> DataFrame:
        """Build at most `width * depth` counters. Merge sketches by summing the counts per cell."""
        cells_df = df.select(
            F.posexplode(F.array(*self._cells())).alias("layer", "cell")
        )
        return cells_df.groupBy("layer", "cell").count()

    def add_estimate(self, df: DataFrame, counters_df: DataFrame) -> DataFrame:
        """Append `{keys}_ce`, the estimated size of the row's group, from stored counters."""
        cells = {f"_cell{layer}": cell for layer, cell in enumerate(self._cells())}
        lookups = []
        for layer, name in enumerate(cells):
            layer_df = counters_df.filter(F.col("layer") == layer).select(
                "cell", "count"
            )
            lookups.append(Lookup.stored(layer_df.toDF(name, f"{name}_count"), [name]))
        counts = [F.coalesce(f"{name}_count", F.lit(0)) for name in cells]
        estimate = F.array_min(F.array(*counts)).alias(key_name(self.keys, "ce"))
        return attach(df.withColumns(cells), *lookups).select(*df.columns, estimate)


def distinct_summaries(df: DataFrame, keys: Keys, target: str) -> DataFrame:
    """Compute `n_rows` and a mergeable HyperLogLog `sketch` of the target for each key."""
    return df.groupBy(*as_keys(keys)).agg(
        F.count("*").alias("n_rows"),
        F.hll_sketch_agg(target, _HLL_PRECISION).alias("sketch"),
    )


def estimate_distinct(summaries_df: DataFrame, keys: Keys, name: str) -> DataFrame:
    """Merge `distinct_summaries` per key into `n_rows` and an estimated distinct count."""
    return summaries_df.groupBy(*as_keys(keys)).agg(
        F.sum("n_rows").alias("n_rows"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias(name),
    )


def estimate_gap_medians(clicks_df: DataFrame, keys: Keys, by: Keys) -> DataFrame:
    """Aggregate each key's inter-click gaps into `n_gaps` and `median_gap` per `by` group."""
    gaps_df = add_features(clicks_df, [prev_delta(keys, first=None).named("_gap")])
    uncensored_gap = F.when(F.col("_gap") <= CENSORING_THRESHOLD, F.col("_gap"))
    return gaps_df.groupBy(*as_keys(by)).agg(
        F.count(uncensored_gap).alias("n_gaps"),
        F.percentile_approx(uncensored_gap, 0.5, _QUANTILE_ACCURACY).alias(
            "median_gap"
        ),
    )


def estimate_rank_blend(scores_df: DataFrame) -> DataFrame:
    """Approximate `blending.rank_blend`, deriving ranks from input quantiles to avoid a sort.

    Each `file_name` is one input. Inputs are ordered by name and share a single scan.
    """
    names = collect_file_names(scores_df)
    pos = F.array_position(
        constant_array(json.dumps(names), StringType()), F.col("file_name")
    )
    stacked_df = scores_df.dropna(subset="file_name").withColumn(
        INPUT_NO, (pos - 1).cast("int")
    )
    summary_df = _quantile_grids(stacked_df, [INPUT_NO], LABEL).select(
        INPUT_NO, "grid", F.col("n_values") / F.col("n_rows")
    )
    grids = [None] * len(names)
    scored_fractions = [0.0] * len(names)
    for input_index, grid, fraction in summary_df.collect():
        grids[input_index], scored_fractions[input_index] = grid, fraction
    grid = constant_array(json.dumps(grids), ArrayType(DoubleType()))[F.col(INPUT_NO)]
    scored_fraction = constant_array(json.dumps(scored_fractions), DoubleType())[
        F.col(INPUT_NO)
    ]
    rank = _share_below(grid, F.col(LABEL)) * scored_fraction
    return combine_inputs(
        stacked_df.withColumn("_rank", rank), len(names), F.avg("_rank")
    )


def estimate_auc(scored_df: DataFrame, keys: Keys) -> DataFrame:
    """Compute class counts and `auc` per key, estimated to within 0.001 from class quantiles."""

    def get_class_value(label: int, name: str) -> Column:
        return F.first(F.when(F.col(LABEL) == label, F.col(name)), ignorenulls=True)

    grids_df = _quantile_grids(scored_df, [*as_keys(keys), LABEL], "score")
    summary_df = grids_df.groupBy(*as_keys(keys)).agg(
        F.coalesce(get_class_value(1, "n_values"), F.lit(0)).alias("n_positive"),
        F.coalesce(get_class_value(0, "n_values"), F.lit(0)).alias("n_negative"),
        get_class_value(1, "grid").alias("_positives"),
        get_class_value(0, "grid").alias("_negatives"),
    )
    rank_sum = F.aggregate(
        "_positives",
        F.lit(0.0),
        lambda acc, score: acc + _share_below(F.col("_negatives"), score),
    )
    auc = F.when(F.col("n_negative") > 0, rank_sum / _GRID_SIZE)
    return summary_df.withColumn("auc", auc).drop("_positives", "_negatives")


def _quantile_grids(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Compute `n_rows`, the non-null count `n_values` and a `grid` of quantiles for each key.

    Aggregation runs in two stages, so no single task merges the summaries of all partitions.
    """

    def build_midpoints(size: int) -> Column:
        return constant_array(
            json.dumps([(i + 0.5) / size for i in range(size)]), DoubleType()
        )

    grid = F.percentile_approx(
        value_col, build_midpoints(_PART_GRID_SIZE), _QUANTILE_ACCURACY
    )
    partials_df = df.groupBy(
        *keys, (F.spark_partition_id() % _PARTS).alias("_part")
    ).agg(
        F.count("*").alias("n_rows"),
        F.count(value_col).alias("n_values"),
        grid.alias("grid"),
    )
    quantiles_df = partials_df.select(
        *keys, "n_rows", "n_values", F.posexplode_outer("grid")
    )
    is_first = F.coalesce("pos", F.lit(0)) == 0
    return quantiles_df.groupBy(*keys).agg(
        *[
            F.sum(F.when(is_first, F.col(name))).alias(name)
            for name in ("n_rows", "n_values")
        ],
        F.percentile("col", build_midpoints(_GRID_SIZE), F.col("n_values")).alias(
            "grid"
        ),
    )


def _share_below(grid: Column, value: Column) -> Column:
    """Return the fraction of the distribution below `value`, counting ties as half."""
    n_below, n_at_most = (
        count_below(grid, value, _GRID_SIZE, ties) for ties in (False, True)
    )
    return (n_below + n_at_most) / (2 * _GRID_SIZE)
