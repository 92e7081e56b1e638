"""Streaming jobs, each backfilled from a stored table in batches with a restart between them."""

from pyspark.sql import DataFrame, SparkSession

from clickmill.models.scoring import SuppliedNetwork
from clickmill.operators.matching import first_scores
from clickmill.queries.common import (
    CLICK_COLUMNS_SQL,
    LOG_SQL,
    lowercase_columns,
    next_click_sql,
)
from clickmill.queries.matching import KEEP_FIRST_SQL, REQUEST_ANSWERS_SQL
from clickmill.queries.networks import BATCH_PREDICT_SQL
from clickmill.sources.dataset import read_input
from clickmill.sources.scratch import create_scratch_folder
from clickmill.streaming.appends import DatePartitionedClickTable, StreamingScorer
from clickmill.streaming.firsts import ClickDeduplicator, RequestScoreLookup
from clickmill.streaming.sequences import StreamingNextClick, StreamingPrevClick
from clickmill.streaming.totals import (
    DistinctCounts,
    HourlyCounts,
    StreamingTargetEncoder,
)


def stream_log_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append incoming click files exactly once to a date-partitioned table."""
    job = DatePartitionedClickTable(spark, create_scratch_folder(spark, "stream"))
    return job.backfill(read_input(spark, data_dir, "train_log"))


STREAM_LOG_APPEND_SQL = f"""
SELECT row_id, {CLICK_COLUMNS_SQL}, is_attributed, click_time::DATE AS click_date,
       hour(click_time)::INT AS hour, day(click_time)::INT AS day
FROM train_log
"""


def stream_prev_click(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each incoming click's running count and time since the visitor's previous click."""
    job = StreamingPrevClick(
        spark, create_scratch_folder(spark, "stream"), ("ip", "device", "os"), "app"
    )
    return lowercase_columns(job.backfill(read_input(spark, data_dir, "train_log")))


STREAM_PREV_CLICK_SQL = f"""
WITH {LOG_SQL}
SELECT row_id, coalesce(t - lag(t) OVER visitor, -1)::FLOAT AS ip_device_os_prevclick,
       row_number() OVER visitor - 1 AS ip_device_os_app_cumcount
FROM log WHERE split = 'train' WINDOW visitor AS (PARTITION BY ip, device, os ORDER BY row_id)
"""


def stream_next_click(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the next-click feature, updating each key's last row when its next click arrives."""
    job = StreamingNextClick(
        spark, create_scratch_folder(spark, "stream"), ("ip", "app", "channel")
    )
    return lowercase_columns(job.backfill(read_input(spark, data_dir, "train_log")))


STREAM_NEXT_CLICK_SQL = f"""
WITH {LOG_SQL}
SELECT row_id, {next_click_sql("ip, app, channel")} AS ip_app_channel_nextclick
FROM log WHERE split = 'train'
"""


def stream_hourly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally count clicks and conversions per IP in hourly tumbling windows."""
    job = HourlyCounts(spark, create_scratch_folder(spark, "stream"), "ip")
    return job.backfill(read_input(spark, data_dir, "train_log"))


STREAM_HOURLY_COUNTS_SQL = """
SELECT ip, date_trunc('hour', click_time) AS hour_start, count(*) AS n_clicks,
       sum(is_attributed)::BIGINT AS n_attributed
FROM train_log GROUP BY ALL
"""


def stream_group_nunique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain exact distinct counts of apps, channels, devices and days per IP."""
    target_columns = ("app", "channel", "device", "day")
    job = DistinctCounts(
        spark, create_scratch_folder(spark, "stream"), "ip", target_columns
    )
    return job.backfill(read_input(spark, data_dir, "train_log"))


STREAM_GROUP_NUNIQUE_SQL = """
SELECT ip, count(*) AS ip_ce, count(DISTINCT app) AS ip_app_nunique,
       count(DISTINCT channel) AS ip_channel_nunique, count(DISTINCT device) AS ip_device_nunique,
       count(DISTINCT day(click_time)) AS ip_day_nunique
FROM train_log GROUP BY ip
"""


def stream_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate incoming clicks, keeping the first occurrence of each."""
    job = ClickDeduplicator(spark, create_scratch_folder(spark, "stream"))
    return job.backfill(read_input(spark, data_dir, "train_log"))


STREAM_KEEP_FIRST_SQL = f"SELECT * EXCLUDE n_dropped FROM ({KEEP_FIRST_SQL})"


def stream_target_encoder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the target encoding (conversion rate) of app and channel as labelled clicks arrive."""
    job = StreamingTargetEncoder(
        spark, create_scratch_folder(spark, "stream"), ("app", "channel")
    )
    return job.backfill(read_input(spark, data_dir, "train_log"))


STREAM_TARGET_ENCODER_SQL = """
WITH counts AS (
    SELECT app, channel, count(*) AS n_clicks, sum(is_attributed)::BIGINT AS n_attributed,
           count(*) <= 1000 AS pooled
    FROM train_log GROUP BY app, channel
)
SELECT *,
       if(pooled, sum(n_attributed) OVER pool / sum(n_clicks) OVER pool, n_attributed / n_clicks)
           AS app_channel_te,
       sum(n_attributed) OVER () / sum(n_clicks) OVER () AS prior
FROM counts WINDOW pool AS (PARTITION BY pooled)
"""


def stream_scores_to_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up incoming score requests in the scored supplement log, emitting each ID once."""
    supplement_dfs = (
        read_input(spark, data_dir, t) for t in ("supplement_log", "supplement_scores")
    )
    job = RequestScoreLookup(
        spark, create_scratch_folder(spark, "stream"), first_scores(*supplement_dfs)
    )
    return job.backfill(read_input(spark, data_dir, "score_requests"))


STREAM_SCORES_TO_IDS_SQL = REQUEST_ANSWERS_SQL


def stream_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score incoming unlabelled clicks with a network built from supplied weights."""
    network = SuppliedNetwork.from_table(read_input(spark, data_dir, "net_weights"))
    job = StreamingScorer(
        spark, create_scratch_folder(spark, "stream"), network.transform
    )
    return job.backfill(read_input(spark, data_dir, "supplement_log"))


STREAM_PREDICT_SQL = BATCH_PREDICT_SQL
