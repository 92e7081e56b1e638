"""Queries that populate the feature store and build feature matrices."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmill.functions.keys import key_name
from clickmill.operators.gaps import next_click
from clickmill.operators.groups import count_encode, group_stat
from clickmill.operators.log import combine_logs
from clickmill.operators.windows import add_features
from clickmill.plans.features import (
    IncrementalFeatures,
    build_feature,
    build_unsplit_feature,
    build_missing_features,
    summarize_gaps,
)
from clickmill.plans.ingest import read_log
from clickmill.plans.matrix import (
    MODEL_INPUTS,
    NEXT_CLICK_FEATURES,
    load_or_assemble_matrix,
    load_or_build_model_matrix,
)
from clickmill.queries.common import (
    CLICK_COLUMNS_SQL,
    LOG_SQL,
    lowercase_columns,
    next_click_sql,
    select_per_click,
)
from clickmill.schema import LABEL, TEST
from clickmill.sources import feature_files
from clickmill.sources.dataset import read_input
from clickmill.sources.feature_store import FeatureStore
from clickmill.sources.scratch import create_scratch_folder


def build_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute seconds to the next click per IP and app, and store the feature by split."""
    store_dir = create_scratch_folder(spark, "features")
    return lowercase_columns(
        build_feature(read_log(spark, data_dir), ("ip", "app"), store_dir)
    )


BUILD_FEATURES_SQL = f"""
WITH {LOG_SQL} SELECT split, row_id, {next_click_sql("ip, app")} AS ip_app_nextclick FROM log
"""


def build_features_train_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an unsplit feature counting clicks with a non-null channel per IP, day and hour."""
    train = read_input(spark, data_dir, "train_log")
    store_dir = create_scratch_folder(spark, "features")
    return build_unsplit_feature(
        train, ("ip", "day", "hour"), "channel", "count", store_dir
    )


BUILD_FEATURES_TRAIN_ONLY_SQL = """
SELECT row_id, count(channel) OVER (PARTITION BY ip, day(click_time), hour(click_time))
           AS ip_day_hour_channel_count
FROM train_log
"""


def _add_share(log: DataFrame, keys: Sequence[str], target: str) -> DataFrame:
    counts = [
        count_encode([*keys, target]).named("_part"),
        count_encode(keys).named("_whole"),
    ]
    share = (F.col("_part") / F.col("_whole")).alias(key_name(keys, target, "share"))
    return add_features(log, counts).select(*log.columns, share)


def custom_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each channel's share of an IP's clicks using a custom feature function."""
    store_dir = create_scratch_folder(spark, "features")
    return build_feature(
        read_log(spark, data_dir), "ip", store_dir, _add_share, target="channel"
    )


CUSTOM_FEATURE_SQL = f"""
WITH {LOG_SQL}
SELECT split, row_id,
       count(*) OVER (PARTITION BY ip, channel) / count(*) OVER (PARTITION BY ip)
           AS ip_channel_share
FROM log
"""


def feature_store_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt and resume a build of the seven next-click features, then summarize them."""
    log = read_log(spark, data_dir)
    store_dir = create_scratch_folder(spark, "features")
    build_missing_features(
        log, NEXT_CLICK_FEATURES, FeatureStore(spark, store_dir), stop_after=3
    )
    reopened_store = FeatureStore(spark, store_dir)
    build_missing_features(log, NEXT_CLICK_FEATURES, reopened_store)
    return summarize_gaps(
        reopened_store, [feature.name for feature in NEXT_CLICK_FEATURES]
    )


_STACKED_GAPS_SQL = " UNION ALL ".join(
    f"SELECT split, '{gap.name}' AS feature, {next_click_sql(', '.join(gap.keys))} AS gap FROM log"
    for gap in NEXT_CLICK_FEATURES
)

FEATURE_STORE_RESUME_SQL = f"""
WITH {LOG_SQL}, gaps AS ({_STACKED_GAPS_SQL})
SELECT split, feature, count(*) AS n_rows, count(*) FILTER (gap > 1e9) AS n_censored,
       sum(if(gap > 1e9, 0, gap::BIGINT))::BIGINT AS gap_sum
FROM gaps GROUP BY ALL
"""


def feature_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store four features for the training log, then incrementally merge in the supplement."""
    group_keys = ("ip", "app")
    features = [
        count_encode(group_keys),
        group_stat(group_keys, "os", "nunique"),
        group_stat(group_keys, "os", "cumcount"),
        next_click(group_keys),
    ]
    store = IncrementalFeatures(
        spark, create_scratch_folder(spark, "refreshed"), features
    )
    store.merge(combine_logs(train=read_input(spark, data_dir, "train_log")))
    store.merge(combine_logs(test=read_input(spark, data_dir, "supplement_log")))
    return lowercase_columns(store.read())


_FOUR_FEATURES_SQL = f"""{{
    'ip_app_ce': count(*) OVER (PARTITION BY ip, app),
    'ip_app_os_nunique': count(DISTINCT os) OVER (PARTITION BY ip, app),
    'ip_app_os_cumcount': row_number() OVER (PARTITION BY ip, app ORDER BY pos) - 1,
    'ip_app_nextclick': {next_click_sql("ip, app")}
}}"""

FEATURE_REFRESH_SQL = f"""
WITH {LOG_SQL},
at_first AS (SELECT split, row_id, {_FOUR_FEATURES_SQL} AS old FROM log WHERE split = 'train'),
at_last AS (SELECT split, row_id, {_FOUR_FEATURES_SQL} AS new FROM log)
SELECT split, row_id, new.*,
       CASE WHEN split = 'test' THEN 'inserted' WHEN old = new THEN 'kept' ELSE 'updated' END
           AS outcome
FROM at_last LEFT JOIN at_first USING (split, row_id)
"""


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the 26 model inputs for every click in both logs and save them for reuse."""
    matrix = load_or_build_model_matrix(
        spark, create_scratch_folder(spark, "matrix"), read_log(spark, data_dir)
    )
    return select_per_click(matrix, LABEL, *MODEL_INPUTS)


FEATURE_MATRIX_SQL = f"""
WITH {LOG_SQL}
SELECT split, row_id, is_attributed, app, device, os, channel, hour,
    count(*) OVER (PARTITION BY app, channel) AS app_channel_ce,
    count(*) OVER (PARTITION BY ip, app) AS ip_app_ce,
    avg(hour) OVER (PARTITION BY ip, app, channel) AS ip_app_channel_hour_mean,
    {next_click_sql("ip, app, channel")} AS ip_app_channel_nextclick,
    {next_click_sql("ip, app, device, os, channel")} AS ip_app_device_os_channel_nextclick,
    {next_click_sql("ip, app, device, os")} AS ip_app_device_os_nextclick,
    {next_click_sql("ip, app")} AS ip_app_nextclick,
    count(DISTINCT app) OVER (PARTITION BY ip) AS ip_app_nunique,
    count(*) OVER (PARTITION BY ip, app, os) AS ip_app_os_ce,
    count(DISTINCT os) OVER (PARTITION BY ip, app) AS ip_app_os_nunique,
    count(DISTINCT channel) OVER (PARTITION BY ip) AS ip_channel_nunique,
    count(*) OVER (PARTITION BY ip, day, hour) AS ip_day_hour_ce,
    count(DISTINCT day) OVER (PARTITION BY ip) AS ip_day_nunique,
    count(DISTINCT hour) OVER (PARTITION BY ip, day) AS ip_day_hour_nunique,
    count(DISTINCT device) OVER (PARTITION BY ip) AS ip_device_nunique,
    row_number() OVER (PARTITION BY ip, device, os ORDER BY pos) - 1 AS ip_device_os_app_cumcount,
    {next_click_sql("ip")} AS ip_nextclick,
    {next_click_sql("ip, os, device")} AS ip_os_device_nextclick,
    {next_click_sql("app, device, channel")} AS app_device_channel_nextclick,
    row_number() OVER (PARTITION BY ip ORDER BY pos) - 1 AS ip_os_cumcount,
    count(DISTINCT app) OVER (PARTITION BY ip, os, device) AS ip_os_device_app_nunique
FROM log
"""


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store two features, then join all stored test features onto the supplement log."""
    store = FeatureStore(spark, create_scratch_folder(spark, "features"))
    build_missing_features(
        read_log(spark, data_dir), [count_encode("ip"), next_click("ip")], store
    )
    return lowercase_columns(
        store.attach(read_input(spark, data_dir, "supplement_log"), TEST)
    )


ASSEMBLE_FEATURES_SQL = f"""
WITH {LOG_SQL}
SELECT row_id, click_id, {CLICK_COLUMNS_SQL}, count(*) OVER (PARTITION BY ip) AS ip_ce,
       {next_click_sql("ip")} AS ip_nextclick
FROM log QUALIFY split = 'test'
"""


def assemble_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join keyless feature files onto the supplement by row position and save the result."""
    supplement = read_input(spark, data_dir, "supplement_log")
    lines = read_input(spark, data_dir, "feature_lines")
    feature_names = ["ip_app_dwell", "channel_bid"]
    matrix = load_or_assemble_matrix(
        supplement, lines, TEST, create_scratch_folder(spark, "matrix"), feature_names
    )
    return matrix.select(*supplement.columns, "hour", "day", *feature_names)


ASSEMBLE_MATRIX_SQL = f"""
WITH clicks AS (SELECT *, row_number() OVER (ORDER BY row_id) AS k FROM supplement_log),
lines AS (
    SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY line_pos) AS k FROM feature_lines
)
SELECT row_id, click_id, {CLICK_COLUMNS_SQL}, hour(click_time)::INT AS hour,
       day(click_time)::INT AS day, dwell.value AS ip_app_dwell, bid.value AS channel_bid
FROM clicks
LEFT JOIN lines dwell ON dwell.k = clicks.k AND dwell.file_name = 'test_ip_app_dwell.csv'
LEFT JOIN lines bid ON bid.k = clicks.k AND bid.file_name = 'test_channel_bid.csv'
"""


def feature_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List keyless feature files with metadata parsed from their names and a completeness flag."""
    tables = ("feature_lines", "train_log", "supplement_log")
    return feature_files.build_catalog(
        *[read_input(spark, data_dir, table) for table in tables]
    )


FEATURE_CATALOG_SQL = r"""
WITH files AS (
    SELECT file_name, regexp_replace(file_name, '\.csv$', '') AS stem, count(*) AS n_lines,
           count(*) - count(value) AS n_null
    FROM feature_lines GROUP BY file_name
)
SELECT file_name,
       CASE WHEN stem ^@ 'train_' THEN 'train' WHEN stem ^@ 'test_' THEN 'test' END AS split,
       stem[coalesce(len(split) + 2, 1):] AS feature,
       replace(regexp_replace(stem, '(^|_)[^_]*$', ''), '_', ',') AS key_tokens, n_lines, n_null,
       n_lines = if(split = 'test', (SELECT count(*) FROM supplement_log),
                    (SELECT count(*) FROM train_log)) AS complete
FROM files
"""
