"""I/O for CSV with headers: typed reads of trusted files, raw line reads, and score files."""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from clickmill.operators.lookup import Lookup, attach
from clickmill.operators.ordering import RunningTotal
from clickmill.operators.windows import add_features
from clickmill.schema import SCORE_FILE
from clickmill.sources import files
from clickmill.sources.dataset import require_columns
from clickmill.sources.scratch import materialize

_OPTIONS = {"header": True, "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]"}


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    number_rows: bool = False,
) -> DataFrame:
    """Read a CSV file, or a folder of files with identical headers, failing on malformed values.

    Schema columns are matched to the header by name, in any order; other columns are dropped.
    Without a schema, types are inferred at the cost of an extra pass. With `number_rows`, `row_id`
    is generated instead of read, counting from 0 across the files in name order.
    """
    reader = spark.read.options(**_OPTIONS, mode="FAILFAST", enforceSchema=False)
    if schema is None:
        df = reader.csv(path, inferSchema=True)
    else:
        required_columns = [
            name for name in schema.names if not (number_rows and name == "row_id")
        ]
        header = reader.csv(path).columns
        require_columns(header, required_columns, path)
        fields = [
            schema[n] if n in required_columns else StructField(n, StringType())
            for n in header
        ]
        df = reader.schema(StructType(fields)).csv(path).select(*required_columns)
    if number_rows:
        return _numbered(df, "row_id", per_file=False).select("row_id", *df.columns)
    return df


def write_csv(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write CSV part files with headers to a staging folder, then rename it to `path`.

    `path` must not exist. Timestamps include fractional seconds only when they are nonzero.
    """
    spark = df.sparkSession
    if files.exists(spark, path):
        raise FileExistsError(path)
    staging_path = f"{path.rstrip('/')}.unfinished-{uuid.uuid4().hex[:8]}"
    timestamp_casts = {
        n: F.col(n).cast("string") for n, dtype in df.dtypes if dtype == "timestamp_ntz"
    }
    df.withColumns(timestamp_casts).write.options(**_OPTIONS).partitionBy(
        *partition_by
    ).csv(staging_path)
    files.rename(spark, staging_path, path)


def read_scores(spark: SparkSession, path: str) -> DataFrame:
    """Read a score file with `click_id` and `is_attributed` columns."""
    return read_csv(spark, path, SCORE_FILE)


def write_scores(scores_df: DataFrame, path: str) -> None:
    """Write scores sorted by `click_id`. Reading the part files by name preserves that order."""
    write_csv(scores_df.select(*SCORE_FILE.names).orderBy("click_id"), path)


def score_file_path(folder: str, run_name: str, seed: int) -> str:
    """Return the score file path for a run and seed."""
    return f"{folder}/{run_name}_{seed}.csv"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a text file or folder as rows of `file_name`, zero-based `line_no` and `line`."""
    lines_df = _numbered(spark.read.text(path), "line_no", per_file=True)
    return lines_df.select(
        F.col("_file").alias("file_name"), "line_no", F.col("value").alias("line")
    )


def _numbered(scan_df: DataFrame, index_column: str, per_file: bool) -> DataFrame:
    """Add `_file` and a zero-based row index, in storage order, to a file scan.

    Large files are read as parallel blocks. A row's index is its position within its block plus
    the row count of all preceding blocks, which avoids shuffling the rows themselves.
    """
    block_keys = {
        "_file": F.url_decode(
            F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B"))
        ),
        "_block": F.col("_metadata.file_block_start"),
    }
    df = materialize(
        scan_df.withColumns(
            {**block_keys, index_column: F.monotonically_increasing_id()}
        ),
        "rows",
    )
    blocks_df = df.groupBy(*block_keys).agg(
        F.count("*").alias("_size"), F.min(index_column).alias("_first")
    )
    keys, order = (("_file",), ("_block",)) if per_file else ((), tuple(block_keys))
    row_offset = RunningTotal(name="_earlier", keys=keys, order=order, target="_size")
    offset_lookup = Lookup.computed(
        add_features(materialize(blocks_df, "blocks"), [row_offset]), list(block_keys)
    )
    row_index = F.col(index_column) - F.col("_first") + F.col("_earlier")
    return attach(df, offset_lookup).select(
        *scan_df.columns, "_file", row_index.alias(index_column)
    )
