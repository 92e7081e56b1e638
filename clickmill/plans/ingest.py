"""Jobs that ingest click logs into tables and export them."""

from pathlib import PurePosixPath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmill.operators.log import combine_logs
from clickmill.operators.lookup import Lookup, attach
from clickmill.operators.ordering import add_position
from clickmill.schema import (
    CLICK_KEY,
    LABEL,
    SUPPLEMENT_LOG,
    TABLE_SCHEMAS,
    TEST,
    TIME_ORDER,
    TRAIN,
    TRAIN_LOG,
)
from clickmill.sources.click_lines import (
    validate_lines,
    read_headers,
    select_rejected_lines,
    select_valid_clicks,
)
from clickmill.sources.csv import read_csv, read_lines
from clickmill.sources.dataset import input_path, read_input
from clickmill.sources.feather import read_feather
from clickmill.sources.tables import (
    CommitLog,
    SnapshotTable,
    part_path,
    read_table,
    write_parts,
    write_table,
)


def read_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the training log followed by the supplement log as one combined log."""
    return combine_logs(
        read_input(spark, data_dir, "train_log"),
        read_input(spark, data_dir, "supplement_log"),
    )


class CsvClickTable:
    """A typed click table loaded from raw CSV exports, with a quarantine for invalid lines.

    Each load atomically commits its clicks, rejected lines and source file names. Loads are
    idempotent: a file whose name is already recorded is skipped.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._loads = CommitLog(spark, folder)

    def load_folder(self, csv_folder: str) -> None:
        """Load a folder of CSV files with header rows."""
        self.load_lines(read_lines(self._spark, csv_folder))

    def load_lines(self, lines_df: DataFrame) -> None:
        """Load raw CSV lines from a DataFrame with `file_name`, `line_no` and `line` columns."""
        headers_df = read_headers(lines_df)
        is_first_load = not self._loads.finished()
        if not is_first_load:
            headers_df = headers_df.join(self._read("files"), "file_name", "left_anti")
        new_files = Lookup.computed(headers_df, ["file_name"])
        if not is_first_load and new_files.table.isEmpty():
            return
        validated_df = validate_lines(attach(lines_df, new_files))
        parts = {
            "clicks": select_valid_clicks(validated_df),
            "quarantine": select_rejected_lines(validated_df),
        }
        part_expr = F.when(F.col("reason").isNull(), "clicks").otherwise("quarantine")
        with self._loads.commit() as path:
            write_parts(
                validated_df,
                path,
                part_expr,
                {name: df.schema for name, df in parts.items()},
            )
            write_table(new_files.table.select("file_name"), part_path(path, "files"))

    def clicks(self) -> DataFrame:
        """Return the valid, typed click records from all loads."""
        return self._read("clicks")

    def quarantine(self) -> DataFrame:
        """Return the rejected lines from all loads, each with its first validation error."""
        return self._read("quarantine")

    def _read(self, part: str) -> DataFrame:
        return read_table(
            self._spark, *[part_path(folder, part) for folder in self._loads.folders()]
        )


def import_table(
    spark: SparkSession,
    path: str,
    data_dir: str,
    table_name: str,
    add_row_ids: bool = False,
) -> None:
    """Import a trusted CSV or Feather file as a new table in `data_dir`.

    The file is read as CSV if any of its suffixes is '.csv', and as Feather otherwise.
    Set `add_row_ids` for a log that has no `row_id` and relies on row order.
    """
    reader = read_csv if ".csv" in PurePosixPath(path).suffixes else read_feather
    reader(spark, path, TABLE_SCHEMAS[table_name], add_row_ids).write.parquet(
        input_path(data_dir, table_name)
    )


def ingest_feather_logs(
    spark: SparkSession,
    train_path: str,
    test_path: str,
    folder: str,
    add_row_ids: bool = False,
) -> DataFrame:
    """Ingest the training and test Feather logs into one table partitioned by `split`.

    Set `add_row_ids` for files that have no `row_id` and rely on row order.
    """
    log = combine_logs(
        read_feather(spark, train_path, TRAIN_LOG, add_row_ids),
        read_feather(spark, test_path, SUPPLEMENT_LOG, add_row_ids),
    )
    columns = ["split", "row_id", "click_id", *CLICK_KEY, "attributed_time", LABEL]
    table = SnapshotTable(spark, folder)
    table.replace_partitions(log.select(*columns), ["split"], [[TRAIN], [TEST]])
    return table.read()


def export_in_time_order(log: DataFrame, path: str) -> DataFrame:
    """Export a combined log to new Parquet files, sorted by time when read in file name order.

    Adds `time_ordinal` and keeps `split` and `row_id` so the input order can be restored.
    Assigning row numbers already sorts the data, so only one shuffle is needed.
    """
    sorted_df = add_position(log, "time_ordinal", TIME_ORDER)
    write_table(sorted_df.select("split", "row_id", "time_ordinal", *CLICK_KEY), path)
    return read_table(log.sparkSession, path)
