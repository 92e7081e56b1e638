"""Jobs that encode categorical columns for neural networks and save the results.

Each job writes `clicks` (the encoded rows), `vocabulary` and column metadata under its output
folder.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, NumericType, StructField

from clickmill import defaults
from clickmill.encoders.vocabulary import Vocabulary, categorical_columns
from clickmill.operators.log import add_click_hour, split_rows
from clickmill.schema import LABEL, TRAIN
from clickmill.session import map_concurrently
from clickmill.sources.dataset import create_local_dataframe
from clickmill.sources.tables import SnapshotTable


def store_embedding_inputs(
    log: DataFrame,
    folder: str,
    embedding_dims: Mapping[str, int] = defaults.EMBEDDING_WIDTHS,
    pool_up_to: int | Mapping[str, int] = defaults.RARE_VALUE_THRESHOLD,
) -> tuple[DataFrame, Vocabulary]:
    """Pool rare values and ordinal-encode categories with a vocabulary fitted on training rows."""
    clicks_df = _select_categories(log, list(embedding_dims))
    vocabulary = Vocabulary.fit(
        split_rows(clicks_df, TRAIN), list(embedding_dims), pool_up_to
    )
    sizes_df = create_local_dataframe(
        log.sparkSession,
        [
            (column.name, column.size, embedding_dims[column.name])
            for column in vocabulary.categories
        ],
        "column_name string, cardinality long, width int",
    )
    return (
        _store_encoded_inputs(
            folder, vocabulary.encode(clicks_df), vocabulary, embeddings=sizes_df
        ),
        vocabulary,
    )


def store_one_hot_inputs(
    log: DataFrame,
    folder: str,
    columns: Sequence[str] = defaults.CATEGORY_COLUMNS,
    pool_up_to: int | Mapping[str, int] | None = None,
) -> tuple[DataFrame, Vocabulary]:
    """One-hot encode both logs using their combined vocabulary.

    If `pool_up_to` is set, values that are rare in the training log are pooled first.
    """
    clicks_df = _select_categories(log, columns)
    count_filter = None if pool_up_to is None else F.col("split") == TRAIN
    vocabulary = Vocabulary.fit(clicks_df, columns, pool_up_to, count_filter)
    encoded_df = vocabulary.one_hot(clicks_df).withColumn(
        "width", F.lit(vocabulary.width)
    )
    return (
        _store_encoded_inputs(
            folder, encoded_df, vocabulary, indicators=vocabulary.indicators()
        ),
        vocabulary,
    )


def store_one_hot_by_type(df: DataFrame, folder: str) -> DataFrame:
    """One-hot encode the string and categorical columns of `df`, passing the others through.

    Returns one row per output column: `column_name`, `ordinal`, `source` and `n_nonzero`. For
    columns that are neither numeric nor boolean, `n_nonzero` is the non-null count.
    """
    encoded_columns = categorical_columns(df)
    passthrough_schema = df.drop(*encoded_columns).schema
    summary_dfs = []
    if encoded_columns:
        vocabulary = Vocabulary.fit(df, encoded_columns)
        indicators_df = vocabulary.indicators()
        stored_df = _store_encoded_inputs(
            folder, vocabulary.one_hot(df), vocabulary, indicators=indicators_df
        )
        summary_dfs.append(
            indicators_df.select(
                "name", F.col("slot") + len(passthrough_schema), "source", "count"
            )
        )
    else:
        stored_df = _store_encoded_inputs(folder, df, None)
    if passthrough_schema:
        column_stats = [
            F.struct(
                F.lit(field.name),
                F.lit(ordinal),
                F.lit(field.name),
                _count_nonzero(field),
            )
            for ordinal, field in enumerate(passthrough_schema)
        ]
        summary_dfs.append(
            stored_df.agg(F.array(*column_stats).alias("facts")).select(
                F.inline("facts")
            )
        )
    return reduce(DataFrame.union, summary_dfs).toDF(
        "column_name", "ordinal", "source", "n_nonzero"
    )


def _count_nonzero(field: StructField) -> Column:
    if isinstance(field.dataType, (NumericType, BooleanType)):
        return F.count_if(F.col(field.name).cast("boolean"))
    return F.count(field.name)


def _select_categories(log: DataFrame, columns: Sequence[str]) -> DataFrame:
    return add_click_hour(log).select("split", "row_id", "click_time", LABEL, *columns)


def _store_encoded_inputs(
    folder: str,
    encoded_df: DataFrame,
    vocabulary: Vocabulary | None,
    **metadata_tables: DataFrame,
) -> DataFrame:
    spark = encoded_df.sparkSession
    if vocabulary:
        vocabulary.save(f"{folder}/vocabulary")
    tables = {"clicks": encoded_df, **metadata_tables}

    def write_snapshot(name: str) -> None:
        partition_by = ["split"] if "split" in tables[name].columns else []
        SnapshotTable(spark, f"{folder}/{name}").replace(tables[name], partition_by)

    map_concurrently(spark, write_snapshot, tables)
    return SnapshotTable(spark, f"{folder}/clicks").read()
