"""Read and validate the input tables of a data folder using their declared schemas."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from clickmill.schema import TABLE_SCHEMAS
from clickmill.sources import files

# Each file adds a column or literal to the query plan, so exceeding this limit is an error.
_MAX_FILES = 10_000

# Keep scan partitions small: a click takes 8 bytes in Parquet but over 100 in shuffle memory.
_SCAN_BYTES = 16 * 2**20
_SCAN_BYTES_SETTING = "spark.sql.files.maxPartitionBytes"


def input_path(data_dir: str, table: str) -> str:
    """Return the path of an input table, which may be a Parquet file or folder."""
    return f"{data_dir}/{table}.parquet"


def read_input(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table listed in `schema.TABLE_SCHEMAS` with its declared schema."""
    return read_with_small_partitions(
        spark, input_path(data_dir, table), TABLE_SCHEMAS[table]
    )


def read_with_small_partitions(
    spark: SparkSession, path: str, schema: StructType
) -> DataFrame:
    """Read a narrow Parquet table with a capped partition size, so larger inputs get more tasks.

    Spark splits files using the `maxPartitionBytes` of the session that opened them. Scanning in a
    separate session leaves the caller's config unchanged; the result still belongs to `spark`.
    """
    df = spark.read.schema(schema).parquet(path)
    max_partition_bytes = (
        spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
    if max_partition_bytes <= _SCAN_BYTES or files.size(spark, path) <= _SCAN_BYTES:
        return df
    scan_session = spark.newSession()
    for key, value in spark.conf.getAll.items() - scan_session.conf.getAll.items():
        scan_session.conf.set(key, value)
    scan_session.conf.set(_SCAN_BYTES_SETTING, str(_SCAN_BYTES))
    return df.limit(0).union(scan_session.read.schema(schema).parquet(path))


def validate_inputs(spark: SparkSession, data_dir: str) -> None:
    """Raise if an existing input table lacks a declared column, which Spark would read as nulls."""
    for table, schema in TABLE_SCHEMAS.items():
        path = input_path(data_dir, table)
        if files.exists(spark, path):
            require_columns(spark.read.parquet(path).columns, schema.names, path)


def require_columns(actual: Iterable[str], required: Iterable[str], where: str) -> None:
    """Raise a ValueError listing any required columns that are missing."""
    missing = sorted(set(required) - set(actual))
    if missing:
        raise ValueError(f"{where} lacks the column(s) {', '.join(missing)}")


def collect_file_names(rows: DataFrame, max_files: int = _MAX_FILES) -> list[str]:
    """Collect the sorted, distinct, non-null `file_name` values, raising if over `max_files`."""
    file_rows = rows.select("file_name").dropna().distinct().take(max_files + 1)
    if len(file_rows) > max_files:
        raise ValueError(
            f"the rows come from over {max_files} files; select those that you need"
        )
    return sorted(row.file_name for row in file_rows)


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], columns: str
) -> DataFrame:
    """Create a small local DataFrame with a DDL schema string. Reading it launches no tasks."""
    schema = StructType.fromDDL(columns)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
