"""Output helpers and SQL fragments shared by the queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmill.operators.windows import Feature, add_features
from clickmill.plans.ingest import read_log


def select_per_click(df: DataFrame, *columns: str) -> DataFrame:
    """Select `split`, `row_id` and `columns`, with lowercase names as in all query results."""
    return df.select(
        "split", "row_id", *[F.col(name).alias(name.lower()) for name in columns]
    )


def select_added_columns(log: DataFrame, transformed_df: DataFrame) -> DataFrame:
    """Apply `select_per_click` to the columns that an operator added to the log."""
    return select_per_click(
        transformed_df,
        *[name for name in transformed_df.columns if name not in log.columns],
    )


def compute_log_features(
    spark: SparkSession, data_dir: str, *features: Feature
) -> DataFrame:
    """Compute the given features for every click in both logs."""
    log = read_log(spark, data_dir)
    return select_added_columns(log, add_features(log, features))


def lowercase_columns(df: DataFrame) -> DataFrame:
    """Convert all column names to lowercase."""
    return df.toDF(*[name.lower() for name in df.columns])


CLICK_COLUMNS_SQL = "ip, app, device, os, channel, click_time"

# `log` CTE: the union of both logs, with `pos` as the row position in log order.
LOG_SQL = """
log AS (
    SELECT *, hour(click_time)::INT AS hour, hour(click_time)::INT AS click_hour,
           day(click_time)::INT AS day, epoch(click_time)::BIGINT AS t,
           row_number() OVER (ORDER BY split DESC, row_id) - 1 AS pos
    FROM (SELECT 'train' AS split, * FROM train_log
          UNION ALL BY NAME SELECT 'test' AS split, * FROM supplement_log)
)"""

# `folds` CTE: the labelled clicks in the four cross-validation folds, with no hour filter.
FOLDS_SQL = """
bounds(fold, train_end, valid_end) AS (VALUES
    (0, TIMESTAMP '2017-11-09 04:00:00', TIMESTAMP '2017-11-09 09:00:00'),
    (1, TIMESTAMP '2017-11-09 09:00:00', TIMESTAMP '2017-11-09 13:00:00'),
    (2, TIMESTAMP '2017-11-09 13:00:00', TIMESTAMP '2017-11-09 15:30:00'),
    (3, TIMESTAMP '2017-11-09 15:30:00', TIMESTAMP '2017-11-09 16:00:00')
), folds AS (
    SELECT fold, if(click_time <= train_end, 'train', 'valid') AS role, train_log.*,
           hour(click_time)::INT AS hour, day(click_time)::INT AS day,
           epoch(click_time)::BIGINT AS t
    FROM train_log JOIN bounds ON click_time < valid_end
)"""


def next_click_sql(keys: str, order_by: str = "pos") -> str:
    """Return SQL for the seconds until the next click with the same key."""
    next_time = f"lead(t, 1, 3000000000) OVER (PARTITION BY {keys} ORDER BY {order_by})"
    return f"({next_time} - t)::FLOAT"


def crossed_sql(keys: str) -> str:
    """Return SQL that concatenates the key columns into a feature cross string."""
    return " || ".join(
        f"coalesce({key}::VARCHAR, 'nan') || '_'" for key in keys.split(", ")
    )


def click_match_sql(left: str, right: str) -> str:
    """Return a null-safe SQL join condition on the click key columns."""
    key_columns = CLICK_COLUMNS_SQL.split(", ")
    return " AND ".join(
        f"{left}.{name} IS NOT DISTINCT FROM {right}.{name}" for name in key_columns
    )
