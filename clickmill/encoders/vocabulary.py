"""Categorical vocabularies: rare-value pooling, dense indexing and one-hot encoding."""

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from itertools import accumulate

from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from clickmill.operators.lookup import Lookup, attach, row_bytes
from clickmill.operators.ordering import add_position
from clickmill.operators.windows import is_integral
from clickmill.sources import files
from clickmill.sources.dataset import create_local_dataframe
from clickmill.sources.scratch import materialize
from clickmill.sources.tables import CommitLog, read_table, write_table

# Placeholder for pooled values, also used as the index of values a vocabulary cannot encode.
OTHER = -1

_CATEGORICAL = "categorical"
_MAX_INDICATOR_COLUMNS = 2000


@dataclass(frozen=True)
class CategoryMetadata:
    """Vocabulary metadata for one categorical column."""

    name: str
    is_text: bool
    size: int = 0
    has_pool: bool = False
    n_bytes: int = 0


@dataclass(frozen=True)
class Vocabulary:
    """A per-column mapping from values to zero-based indices, assigned in ascending order.

    Integers sort numerically and all other types as strings. If rare values are pooled, the pool
    is an extra entry at index 0 that also covers unseen values.

    `entries` has `column_no`, the value as `number` or `text` (both null for the pool), `count` and
    `index`. It can be arbitrarily large: it is never collected, and is broadcast only if small.
    """

    categories: tuple[CategoryMetadata, ...]
    entries: DataFrame

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        columns: Sequence[str],
        rare_threshold: int | Mapping[str, int] | None = None,
        count_condition: Column | None = None,
    ) -> "Vocabulary":
        """Build a vocabulary from the columns' non-null values in a single pass.

        If `rare_threshold` is set (globally or per column), nulls and values that occur at most
        that many times are pooled. If `count_condition` is set, only matching rows are counted.
        """
        entries = count_values(df, columns, count_condition)
        if rare_threshold is None:
            entries = entries.filter(_has_value())
        else:
            entries = _pool_rare_values(entries, columns, rare_threshold)
        entries = materialize(entries, "values")
        summary_df = entries.groupBy("column_no").agg(
            F.count("*"), F.bool_or(~_has_value()), F.sum(row_bytes(entries))
        )
        column_stats = {column_no: stats for column_no, *stats in summary_df.collect()}
        categories = tuple(
            CategoryMetadata(
                name, not is_integral(df, name), *column_stats.get(column_no, ())
            )
            for column_no, name in enumerate(columns)
        )
        indexed_df = add_position(entries, "index", ["number", "text"], "column_no")
        return cls(categories, materialize(indexed_df, "vocabulary"))

    @property
    def width(self) -> int:
        """The total number of one-hot indicators across all columns."""
        return sum(category.size for category in self.categories)

    @property
    def offsets(self) -> list[int]:
        """The index of each column's first indicator."""
        return list(
            accumulate((category.size for category in self.categories[:-1]), initial=0)
        )

    @property
    def slot_columns(self) -> list[str]:
        """The output column names of `one_hot`."""
        return [f"{category.name}_slot" for category in self.categories]

    def collapse(self, df: DataFrame) -> DataFrame:
        """Replace pooled and out-of-vocabulary values with `OTHER`."""
        replacements = {}
        for name in (category.name for category in self.categories):
            known_value = F.when(F.col(_index_column(name)).isNotNull(), F.col(name))
            replacements[name] = F.coalesce(
                known_value, F.lit(OTHER).cast(df.schema[name].dataType)
            )
        return self._looked_up(df).withColumns(replacements).select(*df.columns)

    def encode(self, df: DataFrame) -> DataFrame:
        """Replace each value with its index, falling back to the pool index, then to `OTHER`."""
        dtypes = dict(df.dtypes)
        indices = {
            category.name: F.coalesce(_index_or_other(category), F.lit(OTHER)).cast(
                "int" if dtypes[category.name] == "int" else "long"
            )
            for category in self.categories
        }
        return self._looked_up(df).withColumns(indices).select(*df.columns)

    def one_hot(self, df: DataFrame) -> DataFrame:
        """Replace each column with `{column}_slot`: the index of its active indicator, or null.

        This sparse format keeps the input's column count regardless of the number of indicators.
        """
        slots = {
            slot: (_index_or_other(category) + offset).cast("int")
            for category, offset, slot in zip(
                self.categories, self.offsets, self.slot_columns
            )
        }
        passthrough_cols = df.drop(
            *[category.name for category in self.categories]
        ).columns
        return self._looked_up(df).withColumns(slots).select(*passthrough_cols, *slots)

    def indicators(self) -> DataFrame:
        """Return each indicator's `slot`, `name` ({column}_{value}), `source` and row `count`."""
        source = F.lit([category.name for category in self.categories])[
            F.col("column_no")
        ]
        value = F.coalesce("text", F.col("number").cast("string"), F.lit(str(OTHER)))
        slot = F.lit(self.offsets)[F.col("column_no")] + F.col("index")
        return self.entries.select(
            slot.cast("int").alias("slot"),
            F.concat_ws("_", source, value).alias("name"),
            source.alias("source"),
            "count",
        )

    def slots_to_columns(self, encoded_df: DataFrame) -> DataFrame:
        """Expand the output of `one_hot` into named 0/1 columns; raise if there are too many."""
        if self.width > _MAX_INDICATOR_COLUMNS:
            raise ValueError(
                f"{self.width} indicators are too many columns; use slots_to_vector"
            )
        indicator_cols = [
            F.col(f"{row.source}_slot")
            .eqNullSafe(row.slot)
            .cast("tinyint")
            .alias(row.name)
            for row in sorted(self.indicators().collect())
        ]
        return encoded_df.select("*", *indicator_cols).drop(*self.slot_columns)

    def slots_to_vector(
        self, encoded_df: DataFrame, output_col: str = "features"
    ) -> DataFrame:
        """Assemble the output of `one_hot` into a sparse MLlib vector of size `width`."""
        levels = {}
        for category, offset, slot in zip(
            self.categories, self.offsets, self.slot_columns
        ):
            if category.size:
                # Map null to an extra last level, which OneHotEncoder drops.
                level = F.coalesce(F.col(slot) - offset, F.lit(category.size))
                levels[f"_{slot}"] = as_nominal(level, f"_{slot}", category.size + 1)
        vector_cols = [f"{level}_vector" for level in levels]
        df = encoded_df.select("*", *levels.values())
        df = (
            OneHotEncoder(inputCols=list(levels), outputCols=vector_cols)
            .fit(df)
            .transform(df)
        )
        df = VectorAssembler(inputCols=vector_cols, outputCol=output_col).transform(df)
        return df.drop(*self.slot_columns, *levels, *vector_cols)

    def save(self, directory: str) -> None:
        """Save the vocabulary to `directory`, replacing any previous version."""
        spark = self.entries.sparkSession
        with CommitLog(spark, directory).commit() as path:
            write_table(self.entries, f"{path}/entries")
            files.write_json(
                spark, f"{path}/columns.json", [asdict(c) for c in self.categories]
            )

    @classmethod
    def load(cls, spark: SparkSession, directory: str) -> "Vocabulary":
        """Load the latest saved vocabulary from `directory`."""
        path = CommitLog(spark, directory).latest()
        categories = [
            CategoryMetadata(**metadata)
            for metadata in files.read_json(spark, f"{path}/columns.json")
        ]
        return cls(tuple(categories), read_table(spark, f"{path}/entries"))

    def _looked_up(self, df: DataFrame) -> DataFrame:
        lookups = []
        for column_no, category in enumerate(self.categories):
            value = F.col("text" if category.is_text else "number")
            lookup_df = self.entries.filter(F.col("column_no") == column_no).select(
                value.alias(category.name),
                F.col("index").alias(_index_column(category.name)),
            )
            lookups.append(Lookup(lookup_df, (category.name,), category.n_bytes))
        return attach(df, *lookups)


def count_values(
    df: DataFrame, columns: Sequence[str], count_condition: Column | None = None
) -> DataFrame:
    """Count values of all columns in one pass. Return `column_no`, `number`, `text` and `count`."""
    value_structs = []
    for column_no, name in enumerate(columns):
        is_integer = is_integral(df, name)
        value_structs.append(
            F.struct(
                F.lit(column_no).alias("column_no"),
                (F.col(name) if is_integer else F.lit(None))
                .cast("long")
                .alias("number"),
                (F.lit(None) if is_integer else F.col(name))
                .cast("string")
                .alias("text"),
            )
        )
    is_counted = F.lit(True) if count_condition is None else count_condition
    return (
        df.select(is_counted.alias("_counted"), F.inline(F.array(*value_structs)))
        .groupBy("column_no", "number", "text")
        .agg(F.count_if("_counted").alias("count"))
    )


def embedding_sizes(
    train_df: DataFrame, widths: Mapping[str, int], rare_threshold: int
) -> DataFrame:
    """Return each column's cardinality before and after rare-value pooling, and embedding width."""
    is_frequent = _has_value() & (F.col("count") > rare_threshold)
    cardinality_df = (
        count_values(train_df, list(widths))
        .groupBy("column_no")
        .agg(
            F.count_if(_has_value()).alias("cardinality"),
            (F.count_if(is_frequent) + F.bool_or(~is_frequent).cast("int")).alias(
                "pooled_cardinality"
            ),
        )
    )
    widths_df = create_local_dataframe(
        train_df.sparkSession,
        [(column_no, *column) for column_no, column in enumerate(widths.items())],
        "column_no int, column_name string, width int",
    )
    sizes_df = widths_df.join(cardinality_df, "column_no", "left").fillna(0)
    return sizes_df.select("column_name", "cardinality", "pooled_cardinality", "width")


def as_nominal(level: Column, name: str, n_levels: int) -> Column:
    """Attach MLlib nominal attribute metadata to a column of zero-based category levels."""
    metadata = {"ml_attr": {"type": "nominal", "name": name, "num_vals": n_levels}}
    return level.cast("double").alias(name, metadata=metadata)


def declare_categorical(df: DataFrame, *columns: str) -> DataFrame:
    """Mark numeric columns as categorical in the schema metadata."""
    for name in columns:
        df = df.withMetadata(name, {**df.schema[name].metadata, _CATEGORICAL: True})
    return df


def categorical_columns(df: DataFrame) -> list[str]:
    """Return the names of string columns and columns marked as categorical."""
    return [
        field.name
        for field in df.schema
        if isinstance(field.dataType, StringType) or field.metadata.get(_CATEGORICAL)
    ]


def _has_value() -> Column:
    return F.col("number").isNotNull() | F.col("text").isNotNull()


def _index_column(name: str) -> str:
    return f"_{name}_index"


def _index_or_other(category: CategoryMetadata) -> Column:
    return F.coalesce(
        _index_column(category.name), F.lit(0 if category.has_pool else None)
    )


def _pool_rare_values(
    counts_df: DataFrame, columns: Sequence[str], threshold: int | Mapping[str, int]
) -> DataFrame:
    thresholds = [
        threshold if isinstance(threshold, int) else threshold[name] for name in columns
    ]
    is_frequent = F.col("count") > F.lit(thresholds)[F.col("column_no")]
    values = [
        F.when(is_frequent, F.col(name)).alias(name) for name in ("number", "text")
    ]
    return counts_df.groupBy("column_no", *values).agg(F.sum("count").alias("count"))
