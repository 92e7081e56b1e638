"""Queries that load, combine, filter and export click logs."""

from pyspark.sql import DataFrame, SparkSession

from clickmill import defaults
from clickmill.operators import log as log_ops
from clickmill.plans.ingest import (
    CsvClickTable,
    export_in_time_order,
    ingest_feather_logs,
    read_log,
)
from clickmill.queries.common import CLICK_COLUMNS_SQL, LOG_SQL, select_per_click
from clickmill.schema import LABEL, SUPPLEMENT_LOG, TRAIN_LOG
from clickmill.session import map_concurrently
from clickmill.sources.csv import read_csv, write_csv
from clickmill.sources.dataset import read_input
from clickmill.sources.feather import write_feather
from clickmill.sources.scratch import create_scratch_folder


def _load_csv_lines(spark: SparkSession, data_dir: str) -> CsvClickTable:
    table = CsvClickTable(spark, create_scratch_folder(spark, "csv-clicks"))
    table.load_lines(read_input(spark, data_dir, "csv_lines"))
    return table


_CHECKED_LINES_SQL = """
headers AS (
    SELECT file_name, min(line_no) AS header_no,
           string_split(coalesce(arg_min_null(line, line_no), ''), ',') AS names
    FROM csv_lines GROUP BY file_name
), texts AS (
    SELECT file_name, line_no, line, names, string_split(line, ',') AS fields,
           fields[list_position(names, 'ip')] AS ip,
           fields[list_position(names, 'app')] AS app,
           fields[list_position(names, 'device')] AS device,
           fields[list_position(names, 'os')] AS os,
           fields[list_position(names, 'channel')] AS channel,
           fields[list_position(names, 'click_time')] AS time_text,
           fields[list_position(names, 'is_attributed')] AS is_attributed,
           try_strptime(time_text, '%Y-%m-%d %H:%M:%S') AS click_time
    FROM csv_lines JOIN headers USING (file_name) WHERE line_no > header_no AND line <> ''
), checked AS (
    SELECT *, CASE
        WHEN list_sort([name FOR name IN names IF name IN
                ('ip', 'app', 'device', 'os', 'channel', 'click_time', 'is_attributed')])
             <> ['app', 'channel', 'click_time', 'device', 'ip', 'is_attributed', 'os']
             THEN 'header'
        WHEN len(fields) <> len(names) THEN 'field_count'
        WHEN ip !~ '^[0-9]+$' OR try_cast(ip AS DOUBLE) > 4294967295 THEN 'ip'
        WHEN app !~ '^[0-9]+$' OR try_cast(app AS DOUBLE) > 65535 THEN 'app'
        WHEN device !~ '^[0-9]*$' OR try_cast(device AS DOUBLE) > 65535 THEN 'device'
        WHEN os !~ '^[0-9]*$' OR try_cast(os AS DOUBLE) > 65535 THEN 'os'
        WHEN channel !~ '^[0-9]*$' OR try_cast(channel AS DOUBLE) > 65535 THEN 'channel'
        WHEN strftime(click_time, '%Y-%m-%d %H:%M:%S') IS DISTINCT FROM time_text
             OR year(click_time) < 1 THEN 'click_time'
        WHEN is_attributed NOT IN ('0', '1') THEN 'is_attributed' END AS reason
    FROM texts
)"""


def csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid lines from the raw CSV exports into a typed click table."""
    return _load_csv_lines(spark, data_dir).clicks()


CSV_INGEST_SQL = f"""
WITH {_CHECKED_LINES_SQL}
SELECT file_name, line_no, try_cast(ip AS BIGINT) AS ip, try_cast(app AS INT) AS app,
       try_cast(device AS INT) AS device, try_cast(os AS INT) AS os,
       try_cast(channel AS INT) AS channel, click_time,
       try_cast(is_attributed AS INT) AS is_attributed,
       hour(click_time)::INT AS hour, day(click_time)::INT AS day
FROM checked WHERE reason IS NULL
"""


def csv_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw CSV lines that fail schema validation, each with its first error."""
    return _load_csv_lines(spark, data_dir).quarantine()


CSV_QUARANTINE_SQL = f"""
WITH {_CHECKED_LINES_SQL}
SELECT file_name, line_no, reason, line FROM checked WHERE reason IS NOT NULL
"""


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the training log as CSV with a header and read it back with an explicit schema."""
    path = f"{create_scratch_folder(spark, 'csv-log')}/train.csv"
    write_csv(read_input(spark, data_dir, "train_log"), path)
    return read_csv(spark, path, TRAIN_LOG)


CSV_SCAN_SQL = (
    f"SELECT row_id, {CLICK_COLUMNS_SQL}, attributed_time, is_attributed FROM train_log"
)


def row_ordinal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the supplement as CSV in input order and read it back with positional row IDs."""
    path = f"{create_scratch_folder(spark, 'csv-log')}/supplement.csv"
    write_csv(read_input(spark, data_dir, "supplement_log").orderBy("row_id"), path)
    return read_csv(spark, path, SUPPLEMENT_LOG, number_rows=True)


ROW_ORDINAL_SQL = f"""
SELECT row_number() OVER (ORDER BY row_id) - 1 AS row_id, click_id, {CLICK_COLUMNS_SQL}
FROM supplement_log
"""


def feather_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export both logs to Feather with unsigned integer types and ingest them into one table."""
    scratch_dir = create_scratch_folder(spark, "feather")

    def export_table(table: str) -> str:
        write_feather(
            read_input(spark, data_dir, table), f"{scratch_dir}/{table}", min_files=4
        )
        return f"{scratch_dir}/{table}"

    paths = map_concurrently(spark, export_table, ["train_log", "supplement_log"])
    return ingest_feather_logs(spark, *paths, f"{scratch_dir}/clicks")


FEATHER_INGEST_SQL = f"""
WITH {LOG_SQL}
SELECT split, row_id, click_id, {CLICK_COLUMNS_SQL}, attributed_time, is_attributed FROM log
"""


def combined_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of both logs with consecutive row ordinals and derived time columns."""
    indexed_log = log_ops.add_ordinals(read_log(spark, data_dir))
    return select_per_click(
        indexed_log, "ordinal", "split_ordinal", "hour", "day", "t", LABEL
    )


COMBINED_LOG_SQL = f"""
WITH {LOG_SQL}
SELECT split, row_id, pos AS ordinal,
       row_number() OVER (PARTITION BY split ORDER BY row_id) - 1 AS split_ordinal,
       hour, day, t, is_attributed
FROM log
"""


def time_sorted_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export both logs as a single dataset sorted by event time."""
    path = f"{create_scratch_folder(spark, 'export')}/clicks"
    return export_in_time_order(read_log(spark, data_dir), path)


TIME_SORTED_EXPORT_SQL = f"""
WITH {LOG_SQL}
SELECT split, row_id, row_number() OVER (ORDER BY t, pos) - 1 AS time_ordinal, {CLICK_COLUMNS_SQL}
FROM log
"""


def range_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter labelled clicks to the IP range and recent period used for training."""
    train = read_input(spark, data_dir, "train_log")
    recent_clicks = log_ops.filter_clicks(
        train, defaults.MAX_TRAINING_IP, defaults.RECENT_PERIOD_START
    )
    return log_ops.add_click_hour(recent_clicks)


RANGE_FILTER_SQL = f"""
SELECT row_id, {CLICK_COLUMNS_SQL}, is_attributed, hour(click_time)::INT AS click_hour
FROM train_log WHERE ip <= 126413 AND click_time >= TIMESTAMP '2017-11-07 16:00:00'
"""


def hour_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter labelled clicks to the hours of the day covered by score requests."""
    train = read_input(spark, data_dir, "train_log")
    return log_ops.add_click_hour(
        log_ops.filter_clicks(train, hours=defaults.VALIDATION_HOURS)
    )


HOUR_FILTER_SQL = f"""
SELECT row_id, {CLICK_COLUMNS_SQL}, is_attributed, hour(click_time)::INT AS click_hour
FROM train_log WHERE click_hour IN (4, 5, 6, 9, 10, 11, 13, 14, 15)
"""


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each categorical value per split to identify rare and unseen values."""
    clicks = log_ops.add_click_hour(read_log(spark, data_dir))
    return log_ops.value_counts(clicks, ["ip", *defaults.CATEGORY_COLUMNS])


VALUE_COUNTS_SQL = f"""
WITH {LOG_SQL}, cells AS (
    SELECT split, unnest(['ip', 'app', 'device', 'os', 'channel', 'click_hour']) AS column_name,
           unnest([ip, app, device, os, channel, click_hour]) AS code
    FROM log
)
SELECT column_name, code, count(*) FILTER (split = 'train') AS n_train,
       count(*) FILTER (split = 'test') AS n_test
FROM cells GROUP BY ALL
"""
