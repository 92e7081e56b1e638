"""Model input definitions and jobs that build, save and load feature matrices."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from clickmill import defaults
from clickmill.encoders.target import add_target_encodings, fit_target_encoders
from clickmill.functions.clock import hour_and_day
from clickmill.models.imputation import impute_censored_gaps
from clickmill.operators.gaps import CENSORING_THRESHOLD, next_click
from clickmill.operators.groups import count_encode, group_stat
from clickmill.operators.log import split_rows
from clickmill.operators.windows import add_features
from clickmill.schema import LABEL, TEST, TRAIN
from clickmill.sources.feature_files import attach_by_position
from clickmill.sources.feature_store import FeatureStore
from clickmill.sources.scratch import scratch_scope
from clickmill.sources.tables import SnapshotTable

# Non-feature columns, kept for assigning folds and matching scoring requests.
_BASE_COLUMNS = ("split", "row_id", "ip", "click_time", LABEL)

# Conversion model inputs: five nominal categorical columns and 21 derived features. `ip` is too
# high-cardinality to use directly, but all except two features group by it and share one shuffle.
CATEGORY_INPUTS = ("app", "device", "os", "channel", "hour")
MODEL_FEATURES = (
    count_encode(("app", "channel"), coarse=True),
    count_encode(("ip", "app")),
    group_stat(("ip", "app", "channel"), "hour", "mean"),
    next_click(("ip", "app", "channel")),
    next_click(("ip", "app", "device", "os", "channel")),
    next_click(("ip", "app", "device", "os")),
    next_click(("ip", "app")),
    group_stat("ip", "app", "nunique"),
    count_encode(("ip", "app", "os")),
    group_stat(("ip", "app"), "os", "nunique"),
    group_stat("ip", "channel", "nunique"),
    count_encode(("ip", "day", "hour")),
    group_stat("ip", "day", "nunique"),
    group_stat(("ip", "day"), "hour", "nunique"),
    group_stat("ip", "device", "nunique"),
    group_stat(("ip", "device", "os"), "app", "cumcount"),
    next_click("ip"),
    next_click(("ip", "os", "device")),
    next_click(("app", "device", "channel")),
    group_stat("ip", "os", "cumcount"),
    group_stat(("ip", "os", "device"), "app", "nunique"),
)
MODEL_INPUTS = (*CATEGORY_INPUTS, *(feature.name for feature in MODEL_FEATURES))
NEXT_CLICK_FEATURES = tuple(f for f in MODEL_FEATURES if f.name.endswith("_nextClick"))

# Nested input sets for ablation of all derived features and of the three most recently added.
_LATEST_INPUTS = (
    "ip_day_hour_nunique",
    "app_device_channel_nextClick",
    "ip_os_device_nextClick",
)
INPUT_SETS = {
    "raw": CATEGORY_INPUTS,
    "earlier": tuple(name for name in MODEL_INPUTS if name not in _LATEST_INPUTS),
    "all": MODEL_INPUTS,
}

# The alternative seven-input matrix: four target encodings and three derived features.
ENCODED_KEYS = (("ip",), ("app", "channel"), ("device", "os"), ("app", "os"))
ENCODED_MATRIX_FEATURES = (
    next_click(("ip", "app", "device", "os")).named("nextClick"),
    group_stat(("ip", "day", "hour"), "channel", "count"),
    group_stat("ip", "app", "nunique"),
)


def build_model_matrix(log: DataFrame) -> DataFrame:
    """Build the 26 model inputs for each click, keeping its identifiers, timestamp and label."""
    required_columns = {*_BASE_COLUMNS, *CATEGORY_INPUTS}.union(
        *(feature.inputs for feature in MODEL_FEATURES)
    )
    clicks_df = log.drop(*(set(log.columns) - required_columns))
    return add_features(clicks_df, MODEL_FEATURES, vectorized=True).select(
        *_BASE_COLUMNS, *MODEL_INPUTS
    )


def load_or_build_model_matrix(
    spark: SparkSession, folder: str, log: DataFrame | None = None
) -> DataFrame:
    """Load the train and test matrices from `folder`, building them from `log` if missing."""
    if log is None:
        return SnapshotTable(spark, folder).read()
    return _saved(spark, folder, lambda: build_model_matrix(log), ["split"])


def load_or_build_store_matrix(
    log: DataFrame, store: FeatureStore, folder: str
) -> DataFrame:
    """Load the matrix from `folder`, or build it by joining all stored features to both logs.

    Use this to train on features that were built individually.
    """

    def build_matrix() -> DataFrame:
        clicks_df = log.select(*_BASE_COLUMNS, *CATEGORY_INPUTS)
        features = store.features()
        train_df, test_df = (
            store.attach(split_rows(clicks_df, s), s, features) for s in (TRAIN, TEST)
        )
        return train_df.unionByName(test_df)

    return _saved(log.sparkSession, folder, build_matrix, ["split"])


def load_or_build_imputed_matrix(
    spark: SparkSession,
    matrix_folder: str,
    folder: str,
    threshold: float = CENSORING_THRESHOLD,
) -> DataFrame:
    """Load the imputed matrix from `folder`, building it if missing.

    It is built by imputing the censored gaps in the test split of the matrix in `matrix_folder`.
    """

    def impute() -> DataFrame:
        matrix = load_or_build_model_matrix(spark, matrix_folder)
        test_df = impute_censored_gaps(
            split_rows(matrix, TEST), CATEGORY_INPUTS, threshold
        )
        return split_rows(matrix, TRAIN).unionByName(test_df.drop("n_censored"))

    return _saved(spark, folder, impute, ["split"])


def get_input_columns(matrix: DataFrame) -> list[str]:
    """Return the names of the matrix's model input columns."""
    return matrix.drop(*_BASE_COLUMNS).columns


def load_or_assemble_matrix(
    clicks_df: DataFrame,
    lines_df: DataFrame,
    split: str,
    folder: str,
    expected: Sequence[str] = (),
) -> DataFrame:
    """Load the matrix from `folder`, or build it by joining a split's feature files by position."""
    base_df = clicks_df.drop("attributed_time").withColumns(hour_and_day())
    return _saved(
        clicks_df.sparkSession,
        folder,
        lambda: attach_by_position(base_df, lines_df, split, expected),
    )


def build_target_encoded_matrix(
    log: DataFrame, threshold: int = defaults.TARGET_ENCODING_THRESHOLD
) -> DataFrame:
    """Build the seven-input matrix.

    Target encoders are fitted on the training split only; the other features use both splits.
    """
    encoders = fit_target_encoders(split_rows(log, TRAIN), ENCODED_KEYS, threshold)
    matrix = add_target_encodings(
        add_features(log, ENCODED_MATRIX_FEATURES), encoders, source=log
    )
    input_columns = [column.name for column in (*encoders, *ENCODED_MATRIX_FEATURES)]
    return matrix.select("split", "row_id", *input_columns)


def _saved(
    spark: SparkSession,
    folder: str,
    build_fn: Callable[[], DataFrame],
    partition_by: Sequence[str] = (),
) -> DataFrame:
    table = SnapshotTable(spark, folder)
    if not table.exists():
        with scratch_scope(spark):
            table.replace(build_fn(), partition_by)
    return table.read()
