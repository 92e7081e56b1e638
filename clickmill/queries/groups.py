"""Queries for group aggregate features and feature crosses."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmill.functions import keys
from clickmill.functions.reducers import GroupReducer
from clickmill.operators import groups
from clickmill.operators.groups import group_stat
from clickmill.operators.log import add_crosses
from clickmill.operators.windows import add_features
from clickmill.plans.folds import FOLD_COUNTS
from clickmill.plans.ingest import read_log
from clickmill.queries.common import (
    LOG_SQL,
    select_added_columns,
    crossed_sql,
    compute_log_features,
)


def count_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count-encode each click's IP and app combination."""
    return compute_log_features(spark, data_dir, groups.count_encode(("ip", "app")))


COUNT_ENCODE_SQL = f"""
WITH {LOG_SQL} SELECT split, row_id, count(*) OVER (PARTITION BY ip, app) AS ip_app_ce FROM log
"""


def multi_count_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count-encode five key combinations with a single shuffle of the log."""
    return compute_log_features(spark, data_dir, *FOLD_COUNTS)


MULTI_COUNT_ENCODE_SQL = f"""
WITH {LOG_SQL}
SELECT split, row_id, count(*) OVER (PARTITION BY ip, day, hour) AS ip_day_hour_ce,
       count(*) OVER (PARTITION BY ip, app) AS ip_app_ce,
       count(*) OVER (PARTITION BY ip, app, os) AS ip_app_os_ce,
       count(*) OVER (PARTITION BY ip, device) AS ip_device_ce,
       count(*) OVER (PARTITION BY app, channel) AS app_channel_ce
FROM log
"""


def group_nunique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact distinct counts of channels per IP and IPs per app for each click."""
    return compute_log_features(
        spark,
        data_dir,
        group_stat("ip", "channel", "nunique"),
        group_stat("app", "ip", "nunique", coarse=True),
    )


GROUP_NUNIQUE_SQL = f"""
WITH {LOG_SQL}
SELECT split, row_id, count(DISTINCT channel) OVER (PARTITION BY ip) AS ip_channel_nunique,
       count(DISTINCT ip) OVER (PARTITION BY app) AS app_ip_nunique
FROM log
"""


def group_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean click hour within each click's (ip, app, channel) group."""
    return compute_log_features(
        spark, data_dir, group_stat(("ip", "app", "channel"), "hour", "mean")
    )


GROUP_MEAN_SQL = f"""
WITH {LOG_SQL}
SELECT split, row_id, avg(hour) OVER (PARTITION BY ip, app, channel) AS ip_app_channel_hour_mean
FROM log
"""


def cumcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the preceding clicks from the same visitor, in input order."""
    return compute_log_features(
        spark, data_dir, group_stat(("ip", "device", "os"), "app", "cumcount")
    )


CUMCOUNT_SQL = f"""
WITH {LOG_SQL}
SELECT split, row_id,
       row_number() OVER (PARTITION BY ip, device, os ORDER BY pos) - 1 AS ip_device_os_app_cumcount
FROM log
"""


def group_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sum, variance, stddev and skewness of the click hour per IP and app."""
    moments = [
        group_stat(("ip", "app"), "hour", stat)
        for stat in ("sum", "var", "std", "skew")
    ]
    return compute_log_features(spark, data_dir, *moments)


GROUP_MOMENTS_SQL = f"""
WITH {LOG_SQL},
centred AS (SELECT *, hour - avg(hour) OVER (PARTITION BY ip, app) AS deviation FROM log),
moments AS (
    SELECT ip, app, count(*) AS n, sum(hour)::BIGINT AS total, avg(deviation ** 2) AS m2,
           if(n > 1, m2 * n / (n - 1), NULL) AS variance,
           if(m2 > 0, avg(deviation ** 3) / m2 ** 1.5 * sqrt(n * (n - 1)) / (n - 2), 0) AS skew
    FROM centred GROUP BY ip, app
)
SELECT split, row_id, total AS ip_app_hour_sum, variance AS ip_app_hour_var,
       sqrt(variance) AS ip_app_hour_std,
       CASE WHEN n < 3 THEN NULL WHEN abs(skew) < 1e-6 THEN 0 ELSE skew END AS ip_app_hour_skew
FROM log JOIN moments USING (ip, app)
"""


def group_order_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each visitor's min, median and max click hour, and first and last channel."""
    visitor_keys = ("ip", "device", "os")
    hour_stats = [
        group_stat(visitor_keys, "hour", stat) for stat in ("min", "median", "max")
    ]
    channel_stats = [
        group_stat(visitor_keys, "channel", stat) for stat in ("first", "last")
    ]
    return compute_log_features(spark, data_dir, *hour_stats, *channel_stats)


GROUP_ORDER_STATS_SQL = f"""
WITH {LOG_SQL}
SELECT split, row_id, min(hour) OVER visitor AS ip_device_os_hour_min,
       median(hour) OVER visitor AS ip_device_os_hour_median,
       max(hour) OVER visitor AS ip_device_os_hour_max,
       arg_min(channel, pos) OVER visitor AS ip_device_os_channel_first,
       arg_max(channel, pos) OVER visitor AS ip_device_os_channel_last
FROM log WINDOW visitor AS (PARTITION BY ip, device, os)
"""


def _entropy(value: Column, count: Column) -> Column:
    total = F.sum(count)
    entropy = F.log(total) - F.sum(count * F.log(count)) / total
    return F.when(F.count(value) == 1, 0.0).otherwise(entropy)


def custom_aggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the entropy of each IP's OS distribution using a custom group reducer."""
    return compute_log_features(
        spark, data_dir, group_stat("ip", "os", GroupReducer("entropy", _entropy))
    )


CUSTOM_AGGREGATE_SQL = f"""
WITH {LOG_SQL}, shares AS (
    SELECT ip, count(*) / sum(count(*)) OVER (PARTITION BY ip) AS p
    FROM log WHERE os IS NOT NULL GROUP BY ip, os
), entropies AS (SELECT ip, sum(p * ln(1 / p)) AS ip_os_entropy FROM shares GROUP BY ip)
SELECT split, row_id, ip_os_entropy FROM log LEFT JOIN entropies USING (ip)
"""


def cross_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross app and OS into a single categorical string column and add its count encoding."""
    log = read_log(spark, data_dir)
    key_columns = ("app", "os")
    encoded_df = add_features(log, [groups.count_encode(key_columns, coarse=True)])
    return select_added_columns(log, add_crosses(encoded_df, [key_columns]))


CROSS_COLUMNS_SQL = f"""
WITH {LOG_SQL}
SELECT split, row_id, count(*) OVER (PARTITION BY app, os) AS app_os_ce,
       {crossed_sql("app, os")} AS app_os
FROM log
"""


def hash_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and hash bucket for each (ip, app, device, os) key."""
    key_columns = ("ip", "app", "device", "os")
    counts_df = (
        read_log(spark, data_dir)
        .groupBy(*key_columns)
        .agg(F.count("*").alias("n_rows"))
    )
    crossed_key = keys.crossed(key_columns)
    return counts_df.select(
        crossed_key.alias(keys.key_name(key_columns)),
        "n_rows",
        keys.hash_bucket(crossed_key).alias("bucket"),
    )
