"""Queries for time gaps between clicks and per-key rolling window statistics."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmill.functions.reducers import SequenceReducer
from clickmill.operators import gaps, rolling
from clickmill.operators.log import combine_logs
from clickmill.operators.rolling import (
    RollingStat,
    add_rolling,
    add_rolling_gaps,
    span_stat,
)
from clickmill.operators.windows import add_features
from clickmill.plans.ingest import read_log
from clickmill.plans.matrix import NEXT_CLICK_FEATURES
from clickmill.queries.common import (
    LOG_SQL,
    select_added_columns,
    compute_log_features,
    next_click_sql,
)
from clickmill.schema import LABEL, TIME_ORDER
from clickmill.sources.dataset import read_input

_VISITOR_APP_KEYS = ("ip", "app", "device", "os")


def next_click(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute seconds to the next click per visitor and app, in input order."""
    return compute_log_features(spark, data_dir, gaps.next_click(_VISITOR_APP_KEYS))


NEXT_CLICK_SQL = f"""
WITH {LOG_SQL}
SELECT split, row_id, {next_click_sql("ip, app, device, os")} AS ip_app_device_os_nextclick FROM log
"""


def next_click_time_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute next-click gaps by event time, so late-arriving rows cannot make them negative."""
    return compute_log_features(
        spark, data_dir, gaps.next_click(("app", "device", "channel"), TIME_ORDER)
    )


NEXT_CLICK_TIME_ORDER_SQL = f"""
WITH {LOG_SQL}
SELECT split, row_id,
       {next_click_sql("app, device, channel", "t, pos")} AS app_device_channel_nextclick
FROM log
"""


def next_click_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute next-click gaps by event time, imputing censored gaps with the per-key median."""
    log = read_log(spark, data_dir)
    return select_added_columns(log, gaps.add_next_click_median(log, ("ip", "app")))


NEXT_CLICK_MEDIAN_SQL = f"""
WITH {LOG_SQL}, gaps AS (
    SELECT *, lead(t) OVER (PARTITION BY ip, app ORDER BY t, pos) - t AS gap,
           if(gap <= 1000000000, gap, NULL) AS usable
    FROM log
)
SELECT split, row_id,
       coalesce(usable, median(usable) OVER (PARTITION BY ip, app), -1)::FLOAT AS ip_app_nextclick2
FROM gaps
"""


def next_gap_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute next-click gaps in input order, imputing each key's last gap with its median."""
    log = read_log(spark, data_dir)
    return select_added_columns(
        log, gaps.add_next_gap_median(log, ("ip", "device", "os"))
    )


NEXT_GAP_MEDIAN_SQL = f"""
WITH {LOG_SQL}, gaps AS (
    SELECT *, lead(t) OVER (PARTITION BY ip, device, os ORDER BY pos) - t AS gap FROM log
)
SELECT split, row_id,
       coalesce(gap, median(gap) OVER (PARTITION BY ip, device, os), -1) AS ip_device_os_td2
FROM gaps
"""


def prev_click(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute seconds since the previous click per visitor and app, in input order."""
    return compute_log_features(spark, data_dir, gaps.prev_click(_VISITOR_APP_KEYS))


PREV_CLICK_SQL = f"""
WITH {LOG_SQL}
SELECT split, row_id,
       coalesce(t - lag(t) OVER (PARTITION BY ip, app, device, os ORDER BY pos), -1)::FLOAT
           AS ip_app_device_os_prevclick
FROM log
"""


def prev_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute seconds since the previous click per app and channel, in event-time order."""
    return compute_log_features(spark, data_dir, gaps.prev_delta(("app", "channel")))


PREV_DELTA_SQL = f"""
WITH {LOG_SQL}
SELECT split, row_id,
       coalesce(t - lag(t) OVER (PARTITION BY app, channel ORDER BY t, pos), 1e10)
           AS app_channel_delta
FROM log
"""


def next_click_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the next-click gap lagged by one row across the entire log."""
    log = read_log(spark, data_dir).select("split", *TIME_ORDER, *_VISITOR_APP_KEYS)
    return select_added_columns(log, gaps.add_next_click_shift(log, _VISITOR_APP_KEYS))


NEXT_CLICK_SHIFT_SQL = f"""
WITH {LOG_SQL}, gaps AS (SELECT *, {next_click_sql("ip, app, device, os")} AS gap FROM log)
SELECT split, row_id, lag(gap) OVER (ORDER BY pos) AS ip_app_device_os_nextclick_shift FROM gaps
"""


def censored_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify supplement clicks by whether all, some or none of their gaps are right-censored."""
    log = combine_logs(test=read_input(spark, data_dir, "supplement_log"))
    gap_columns = [feature.name for feature in NEXT_CLICK_FEATURES]
    censoring_df = gaps.add_censoring(
        add_features(log, NEXT_CLICK_FEATURES), gap_columns
    )
    return censoring_df.select("row_id", "n_censored", "status")


_SEVEN_GAPS_SQL = ", ".join(
    next_click_sql(", ".join(gap.keys)) for gap in NEXT_CLICK_FEATURES
)

CENSORED_ROWS_SQL = f"""
WITH {LOG_SQL}, clicks AS (SELECT row_id, [{_SEVEN_GAPS_SQL}] AS gaps FROM log WHERE split = 'test')
SELECT row_id, len([gap FOR gap IN gaps IF gap > 1e9])::INT AS n_censored,
       CASE n_censored WHEN 0 THEN 'observed' WHEN 7 THEN 'censored' ELSE 'mixed' END AS status
FROM clicks
"""


def next_hour_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clicks from the same IP in the next clock hour, with and without day rollover."""
    counts = [rolling.next_hour_count("ip", rollover) for rollover in (False, True)]
    return compute_log_features(spark, data_dir, *counts)


NEXT_HOUR_COUNT_SQL = f"""
WITH {LOG_SQL},
in_day AS (SELECT ip, day, hour - 1 AS hour, count(*) AS n FROM log GROUP BY ALL),
in_calendar AS (SELECT ip, t // 3600 - 1 AS before, count(*) AS n FROM log GROUP BY ALL)
SELECT split, row_id, coalesce(in_day.n, 0) AS ip_nextcount,
       coalesce(in_calendar.n, 0) AS ip_nextcount_rollover
FROM log LEFT JOIN in_day USING (ip, day, hour)
LEFT JOIN in_calendar ON in_calendar.ip = log.ip AND before = t // 3600
"""


def rolling_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each app's conversion rate over rolling windows of 3600 and 100 clicks."""
    log = combine_logs(read_input(spark, data_dir, "train_log"))
    rates = [RollingStat(LABEL, "mean", window_size) for window_size in (3600, 100)]
    return select_added_columns(log, add_rolling(log, "app", rates)).drop("split")


ROLLING_MEAN_SQL = """
SELECT row_id,
       if(count(*) OVER long = 3600, avg(is_attributed) OVER long, NULL)
           AS app_rolling3600_is_attributed_mean,
       if(count(*) OVER short = 100, avg(is_attributed) OVER short, NULL)
           AS app_rolling100_is_attributed_mean
FROM train_log
WINDOW long AS (PARTITION BY app ORDER BY click_time, row_id ROWS 3599 PRECEDING),
       short AS (PARTITION BY app ORDER BY click_time, row_id ROWS 99 PRECEDING)
"""


def rolling_order_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the min, median and max gap per IP over a rolling window of five clicks."""
    log = read_log(spark, data_dir)
    return select_added_columns(
        log, add_rolling_gaps(log, "ip", ("min", "median", "max"), size=5)
    )


ROLLING_ORDER_STATS_SQL = f"""
WITH {LOG_SQL},
gaps AS (SELECT *, (t - lag(t) OVER (PARTITION BY ip ORDER BY t, pos))::DOUBLE AS gap FROM log)
SELECT split, row_id,
       if(count(gap) OVER five = 5, min(gap) OVER five, NULL) AS ip_rolling5_gap_min,
       if(count(gap) OVER five = 5, median(gap) OVER five, NULL) AS ip_rolling5_gap_median,
       if(count(gap) OVER five = 5, max(gap) OVER five, NULL) AS ip_rolling5_gap_max
FROM gaps WINDOW five AS (PARTITION BY ip ORDER BY t, pos ROWS 4 PRECEDING)
"""


def rolling_stat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure app burstiness as the gap mean, stddev and max over a rolling 3600-click window."""
    log = read_log(spark, data_dir)
    return select_added_columns(
        log, add_rolling_gaps(log, "app", ("mean", "std", "max"), size=3600)
    )


ROLLING_STAT_SQL = f"""
WITH {LOG_SQL},
gaps AS (SELECT *, (t - lag(t) OVER (PARTITION BY app ORDER BY t, pos))::DOUBLE AS gap FROM log)
SELECT split, row_id,
       if(count(gap) OVER latest = 3600, avg(gap) OVER latest, NULL) AS app_rolling3600_gap_mean,
       if(count(gap) OVER latest = 3600, stddev(gap) OVER latest, NULL) AS app_rolling3600_gap_std,
       if(count(gap) OVER latest = 3600, max(gap) OVER latest, NULL) AS app_rolling3600_gap_max
FROM gaps WINDOW latest AS (PARTITION BY app ORDER BY t, pos ROWS 3599 PRECEDING)
"""


def rolling_hour_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each IP's click count and conversion rate over a trailing 3600-second window."""
    log = combine_logs(read_input(spark, data_dir, "train_log"))
    stats = [span_stat("ip", 3600), span_stat("ip", 3600, LABEL, "mean")]
    return select_added_columns(log, add_features(log, stats)).drop("split")


ROLLING_HOUR_STATS_SQL = """
SELECT row_id, count(*) OVER span AS ip_rolling3600s_count,
       avg(is_attributed) OVER span AS ip_rolling3600s_is_attributed_mean
FROM train_log
WINDOW span AS (PARTITION BY ip ORDER BY click_time RANGE INTERVAL 3599 SECONDS PRECEDING)
"""


def _count_switches(values: Column) -> Column:
    changed_values = F.filter(
        values, lambda value, index: value != F.get(values, index - 1)
    )
    return F.size(changed_values)


def custom_rolling_aggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count app switches per IP over a rolling window of ten clicks, using a custom reducer."""
    log = read_log(spark, data_dir)
    switch_count = RollingStat("app", SequenceReducer("switches", _count_switches), 10)
    return select_added_columns(log, add_rolling(log, "ip", [switch_count]))


CUSTOM_ROLLING_AGGREGATE_SQL = f"""
WITH {LOG_SQL}, steps AS (
    SELECT *, (app <> lag(app) OVER (PARTITION BY ip ORDER BY t, pos))::INT AS switched FROM log
)
SELECT split, row_id,
       if(count(switched) OVER nine = 9, sum(switched) OVER nine, NULL)::INT
           AS ip_rolling10_app_switches
FROM steps WINDOW nine AS (PARTITION BY ip ORDER BY t, pos ROWS 8 PRECEDING)
"""
