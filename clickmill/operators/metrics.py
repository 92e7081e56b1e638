"""Exact classification metrics, computed for multiple models or segments at once."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickmill.functions.keys import Keys, as_keys
from clickmill.functions.scores import is_correct, log_loss
from clickmill.operators.ordering import RunningTotal
from clickmill.operators.windows import add_features
from clickmill.schema import LABEL
from clickmill.sources.scratch import materialize


def label_scores(scores: DataFrame, clicks: DataFrame) -> DataFrame:
    """Join scores to labelled clicks on `row_id`, dropping null scores and unmatched IDs."""
    return scores.filter(F.col("score").isNotNull()).join(clicks, "row_id")


def classification_metrics(scored: DataFrame, keys: Keys = ()) -> DataFrame:
    """Compute `n_rows`, `n_positive`, `auc`, `accuracy` and `log_loss` per key.

    Null scores are ignored. AUC is the probability that a positive scores higher than a negative,
    with ties counting half, and is null if either class is missing. Rows are pre-aggregated by
    score, so ties add no cost, and a running total gives the number of negatives below each score.
    """
    keys = as_keys(keys)
    counts = (
        scored.filter(F.col("score").isNotNull())
        .groupBy(*keys, "score")
        .agg(
            *[F.count_if(F.col(LABEL) == label).alias(f"_n{label}") for label in (0, 1)]
        )
    )
    negatives_below = RunningTotal(
        name="_beaten", keys=keys, order=("score",), target="_n0"
    )
    cumulative = add_features(materialize(counts, "score-counts"), [negatives_below])

    negatives, positives = F.col("_n0"), F.col("_n1")
    n_rows = F.sum(negatives + positives)
    u_statistic = F.sum(positives * (F.col("_beaten") + negatives / 2))
    means = {}
    for name, metric in {"accuracy": is_correct, "log_loss": log_loss}.items():
        neg_val, pos_val = (
            metric(F.col("score"), F.lit(label)).cast("double") for label in (0, 1)
        )
        means[name] = F.sum(negatives * neg_val + positives * pos_val) / n_rows
    return cumulative.groupBy(*keys).agg(
        F.coalesce(n_rows, F.lit(0)).alias("n_rows"),
        F.coalesce(F.sum(positives), F.lit(0)).alias("n_positive"),
        F.try_divide(
            u_statistic, F.sum(positives).cast("double") * F.sum(negatives)
        ).alias("auc"),
        *[mean.alias(name) for name, mean in means.items()],
    )


def metrics_by_hour_set(
    scored: DataFrame, keys: Keys, hour_sets: Mapping[str, Sequence[int]]
) -> DataFrame:
    """Compute `classification_metrics` per key and `hour_set`. The hour sets may overlap."""
    hour = F.hour("click_time")
    names = [F.when(hour.isin(*hours), name) for name, hours in hour_sets.items()]
    exploded = scored.withColumn("hour_set", F.explode(F.array(*names))).dropna(
        subset="hour_set"
    )
    return classification_metrics(exploded, [*as_keys(keys), "hour_set"])


def feature_aucs(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute the univariate `auc` of each numeric `feature`. AUCs below 0.5 are not inverted."""
    values = df.select(LABEL, *[F.col(name).cast("double") for name in features])
    scored = values.unpivot(LABEL, list(features), "feature", "score")
    names = df.sparkSession.range(1).select(
        F.explode(F.lit(list(features))).alias("feature")
    )
    aucs = classification_metrics(scored, "feature").select("feature", "auc")
    return names.join(aucs, "feature", "left")
