"""Feature files without a join key: one value per line, matched to log rows by position.

The files are represented as a DataFrame of `file_name`, `line_pos` and `value`. A file is named
`train_{feature}.csv`, `test_{feature}.csv`, or `{feature}.csv` if it is unsplit.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmill.operators.ordering import add_position
from clickmill.schema import TEST, TRAIN
from clickmill.sources.csv import read_lines
from clickmill.sources.dataset import collect_file_names


def read_feature_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder of single-column CSV files with headers. Empty or "" lines become null."""
    text = F.when(~F.col("line").isin("", '""'), F.col("line"))
    lines_df = read_lines(spark, folder).filter(F.col("line_no") > 0)
    return lines_df.select(
        "file_name",
        F.col("line_no").alias("line_pos"),
        text.cast("double").alias("value"),
    )


def build_catalog(
    lines_df: DataFrame, train_df: DataFrame, test_df: DataFrame
) -> DataFrame:
    """Return each file's parsed name, line and null counts, and whether it has a line per log row."""
    stem = F.regexp_replace("file_name", r"\.csv\z", "")
    prefix_pattern = rf"\A({TRAIN}|{TEST})_"
    split = F.nullif(F.regexp_extract(stem, prefix_pattern, 1), F.lit(""))
    tokens = F.split(stem, "_")
    expected_count = F.when(split == TEST, _row_count(test_df)).otherwise(
        _row_count(train_df)
    )
    counts_df = lines_df.groupBy("file_name").agg(
        F.count("*").alias("n_lines"),
        F.count_if(F.col("value").isNull()).alias("n_null"),
    )
    return counts_df.select(
        "file_name",
        split.alias("split"),
        F.regexp_replace(stem, prefix_pattern, "").alias("feature"),
        F.array_join(F.slice(tokens, 1, F.size(tokens) - 1), ",").alias("key_tokens"),
        "n_lines",
        "n_null",
        (F.col("n_lines") == expected_count).alias("complete"),
    )


def attach_by_position(
    clicks_df: DataFrame,
    lines_df: DataFrame,
    split: str,
    expected_features: Sequence[str] = (),
) -> DataFrame:
    """Add one column per feature file of a split, joining lines to rows by position.

    Rows past the end of a file get null, and an expected feature with no file is null for all
    rows. The files are pivoted into one wide table first, so the clicks are joined only once.
    """
    prefix, suffix = f"{split}_", ".csv"
    file_name = F.col("file_name")
    lines_df = lines_df.filter(
        file_name.startswith(prefix) & file_name.endswith(suffix)
    )
    available_features = [
        name.removeprefix(prefix).removesuffix(suffix)
        for name in collect_file_names(lines_df)
    ]
    features = list(dict.fromkeys([*expected_features, *available_features]))
    if not features:
        return clicks_df
    pivot_exprs = [
        F.max(F.when(file_name == prefix + feature + suffix, F.col("value"))).alias(
            column
        )
        for feature, column in zip(
            features, _resolve_name_collisions(features, clicks_df.columns)
        )
    ]
    indexed_lines_df = add_position(lines_df, "_position", "line_pos", "file_name")
    pivoted_df = indexed_lines_df.groupBy("_position").agg(*pivot_exprs)
    indexed_clicks_df = add_position(clicks_df, "_position", "row_id")
    return indexed_clicks_df.join(pivoted_df, "_position", "left").drop("_position")


def _row_count(df: DataFrame) -> Column:
    return df.agg(F.count("*")).scalar()


def _resolve_name_collisions(
    names: Sequence[str], existing_names: Sequence[str]
) -> list[str]:
    """Make names unique by appending '_file' until there is no case-insensitive collision."""
    used_names = {"", *(name.lower() for name in existing_names)}
    unique_names = []
    for name in names:
        while name.lower() in used_names:
            name += "_file"
        used_names.add(name.lower())
        unique_names.append(name)
    return unique_names
