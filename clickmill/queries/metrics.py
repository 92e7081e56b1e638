"""Queries that compute evaluation metrics for models, epochs, blends and individual features."""

from pyspark.sql import DataFrame, SparkSession

from clickmill import defaults
from clickmill.models.schedule import replay_schedule
from clickmill.operators.blending import pair_blend_metrics
from clickmill.operators.gaps import next_click
from clickmill.operators.groups import count_encode, group_stat
from clickmill.operators.log import split_rows
from clickmill.operators.metrics import (
    classification_metrics,
    feature_aucs,
    label_scores,
    metrics_by_hour_set,
)
from clickmill.operators.sketches import estimate_auc
from clickmill.operators.windows import add_features
from clickmill.plans.ingest import read_log
from clickmill.queries.common import LOG_SQL, next_click_sql
from clickmill.schema import TRAIN
from clickmill.sources.dataset import read_input


def _read_holdout_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and deduplicate the holdout scores, then join them to their labels."""
    scores = read_input(spark, data_dir, "holdout_scores").distinct()
    return label_scores(scores, read_input(spark, data_dir, "train_log"))


def _read_epoch_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    scores = read_input(spark, data_dir, "epoch_scores")
    return label_scores(scores, read_input(spark, data_dir, "train_log"))


def _labelled_sql(scores_table: str) -> str:
    return f"""labelled AS (
    SELECT DISTINCT {scores_table}.*, is_attributed, hour(click_time) AS hour
    FROM {scores_table} JOIN train_log USING (row_id) WHERE score IS NOT NULL)"""


def _mean_rank_sql(score_column: str, keys: str) -> str:
    window_spec = f"(PARTITION BY {keys} ORDER BY {score_column})"
    return f"(rank() OVER {window_spec} + count(*) OVER {window_spec}) / 2"


def _metrics_sql(table: str, keys: str) -> str:
    """Build SQL for per-key metrics, computing AUC from the rank sum of the positive class."""
    return f"""(
    SELECT {keys}, count(*) AS n_rows, sum(is_attributed)::BIGINT AS n_positive,
           (sum(mean_rank * is_attributed) - n_positive * (n_positive + 1) / 2)
               / nullif(n_positive * (n_rows - n_positive), 0) AS auc,
           avg(((score > 0.5) = (is_attributed = 1))::INT) AS accuracy,
           avg(-ln(if(is_attributed = 1, clipped, 1 - clipped))) AS log_loss
    FROM (SELECT *, {_mean_rank_sql("score", keys)} AS mean_rank,
                 least(greatest(score, 1e-7), 1 - 1e-7) AS clipped FROM {table})
    GROUP BY {keys})"""


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact AUC, accuracy and log loss on the holdout set."""
    return classification_metrics(_read_holdout_scores(spark, data_dir), "model")


CLASSIFICATION_REPORT_SQL = f"""
WITH {_labelled_sql("holdout_scores")} SELECT * FROM {_metrics_sql("labelled", "model")}
"""


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each model's holdout AUC to within 0.002 using a sketch of its scores."""
    return estimate_auc(_read_holdout_scores(spark, data_dir), "model")


def auc_by_hour_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact AUC on each of the three validation hour sets."""
    metrics = metrics_by_hour_set(
        _read_holdout_scores(spark, data_dir), "model", defaults.HOUR_SETS
    )
    return metrics.select("model", "hour_set", "n_rows", "n_positive", "auc")


AUC_BY_HOUR_SET_SQL = f"""
WITH {_labelled_sql("holdout_scores")}, members AS (
    SELECT *, unnest(['all', if(hour = 4, 'first', 'rest')]) AS hour_set
    FROM labelled WHERE hour IN (4, 5, 6, 9, 10, 11, 13, 14, 15)
)
SELECT model, hour_set, n_rows, n_positive, auc FROM {_metrics_sql("members", "model, hour_set")}
"""


def blend_holdout_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute holdout AUC for each model and pairwise rank blend to guide blend selection."""
    metrics = pair_blend_metrics(_read_holdout_scores(spark, data_dir))
    return metrics.select("model_a", "model_b", "n_rows", "auc")


BLEND_HOLDOUT_AUC_SQL = f"""
WITH {_labelled_sql("holdout_scores")}, blends AS (
    SELECT a.model AS model_a, b.model AS model_b, a.is_attributed,
           {_mean_rank_sql("a.score", "a.model, b.model")}
           + {_mean_rank_sql("b.score", "a.model, b.model")} AS score
    FROM labelled a JOIN labelled b ON a.row_id = b.row_id AND a.model <= b.model
)
SELECT model_a, model_b, n_rows, auc FROM {_metrics_sql("blends", "model_a, model_b")}
"""


def epoch_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute validation loss, accuracy and AUC for every epoch of each training run."""
    metrics = classification_metrics(
        _read_epoch_scores(spark, data_dir), ("run_name", "epoch")
    )
    renames = {"log_loss": "val_loss", "accuracy": "val_accuracy", "auc": "val_auc"}
    return metrics.select("run_name", "epoch", "n_rows", *renames).withColumnsRenamed(
        renames
    )


EPOCH_METRICS_SQL = f"""
WITH {_labelled_sql("epoch_scores")}
SELECT run_name, epoch, n_rows, log_loss AS val_loss, accuracy AS val_accuracy, auc AS val_auc
FROM {_metrics_sql("labelled", "run_name, epoch")}
"""


def training_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay checkpointing, learning rate reduction and early stopping for each training run."""
    return replay_schedule(_read_epoch_scores(spark, data_dir))


TRAINING_SCHEDULE_SQL = f"""
WITH RECURSIVE losses AS (
    SELECT run_name, epoch, val_loss, row_number() OVER run AS step,
           (val_loss < min(val_loss) OVER (run ROWS UNBOUNDED PRECEDING EXCLUDE CURRENT ROW))
               IS NOT FALSE AS saved
    FROM ({EPOCH_METRICS_SQL}) WINDOW run AS (PARTITION BY run_name ORDER BY epoch)
), walk(run_name, step, rate_best, rate_wait, n_rate_cuts, stop_best, stop_wait) AS (
    SELECT DISTINCT run_name, 0::BIGINT, 'inf'::DOUBLE, 0, 0, 'inf'::DOUBLE, 0 FROM losses
    UNION ALL
    SELECT walk.run_name, losses.step,
           if(val_loss < rate_best - 1e-4, val_loss, rate_best),
           if(val_loss < rate_best - 1e-4 OR rate_wait = 9, 0, rate_wait + 1),
           n_rate_cuts + (val_loss >= rate_best - 1e-4 AND rate_wait = 9)::INT,
           if(val_loss < stop_best - 1e-5, val_loss, stop_best),
           if(val_loss < stop_best - 1e-5, 0, stop_wait + 1)
    FROM walk JOIN losses ON losses.run_name = walk.run_name AND losses.step = walk.step + 1
    WHERE stop_wait < 15
)
SELECT run_name, epoch, val_loss, n_rate_cuts, saved, stop_wait = 15 AS stopped
FROM losses JOIN walk USING (run_name, step)
"""


def feature_auc_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the univariate AUC of five candidate features against the conversion label."""
    candidates = [
        count_encode(("ip", "app")),
        count_encode(("app", "channel"), coarse=True),
        group_stat("ip", "app", "nunique"),
        group_stat("ip", "os", "cumcount"),
        next_click(("ip", "app")),
    ]
    train = split_rows(add_features(read_log(spark, data_dir), candidates), TRAIN)
    return feature_aucs(train, [feature.name for feature in candidates])


FEATURE_AUC_SCREEN_SQL = f"""
WITH {LOG_SQL}, candidates AS (
    SELECT is_attributed, count(*) OVER (PARTITION BY ip, app) AS ip_app_ce,
           count(*) OVER (PARTITION BY app, channel) AS app_channel_ce,
           count(DISTINCT app) OVER (PARTITION BY ip) AS ip_app_nunique,
           row_number() OVER (PARTITION BY ip ORDER BY pos) - 1 AS ip_os_cumcount,
           {next_click_sql("ip, app")}::DOUBLE AS ip_app_nextClick
    FROM log QUALIFY split = 'train'
), scored AS (UNPIVOT candidates ON COLUMNS(* EXCLUDE is_attributed) INTO NAME feature VALUE score)
SELECT feature, auc
FROM unnest(['ip_app_ce', 'app_channel_ce', 'ip_app_nunique', 'ip_os_cumcount', 'ip_app_nextClick'])
    AS screened(feature)
LEFT JOIN {_metrics_sql("scored", "feature")} USING (feature)
"""
