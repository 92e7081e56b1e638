"""Jobs that compute features and persist them in a feature store."""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmill.functions.keys import Keys, as_keys
from clickmill.functions.reducers import GroupReducer
from clickmill.operators.gaps import CENSORING_THRESHOLD, add_next_click
from clickmill.operators.groups import group_stat
from clickmill.operators.log import combine_logs
from clickmill.operators.lookup import Lookup, attach
from clickmill.operators.matching import request_ids
from clickmill.operators.slices import task_count
from clickmill.operators.windows import Feature, add_features, get_shared_keys
from clickmill.schema import LOG_ORDER, TEST
from clickmill.sources.dataset import require_columns
from clickmill.sources.feature_store import FeatureStore
from clickmill.sources.scratch import materialize, scratch_scope
from clickmill.sources.tables import BATCH_COLUMN, UpsertTable

# Called as transform(log, keys) or transform(log, keys, target). Returns the log with exactly one
# new column, whose name is used as the feature name in the store.
FeatureTransform = Callable[..., DataFrame]


def build_feature(
    log: DataFrame,
    keys: Keys,
    store_folder: str,
    transform: FeatureTransform = add_next_click,
    target: str | None = None,
) -> DataFrame:
    """Compute one feature over a combined log, write it per split and return the stored rows."""
    targets = [] if target is None else [target]
    require_columns(log.columns, [*as_keys(keys), *targets], "the log")
    transformed_df = transform(log, as_keys(keys), *targets)
    new_columns = [name for name in transformed_df.columns if name not in log.columns]
    if len(new_columns) != 1:
        raise ValueError(
            f"a feature rule must append exactly one column, not {new_columns}"
        )
    store = FeatureStore(log.sparkSession, store_folder)
    store.write_splits(transformed_df, new_columns)
    return store.read_splits(new_columns[0])


def build_unsplit_feature(
    train_df: DataFrame,
    keys: Keys,
    target: str,
    reducer: str | GroupReducer,
    store_folder: str,
) -> DataFrame:
    """Aggregate `target` by key over the training log only, then store and return the feature."""
    log = combine_logs(train_df)
    require_columns(log.columns, [*as_keys(keys), target], "the log")
    feature = group_stat(keys, target, reducer)
    store = FeatureStore(log.sparkSession, store_folder)
    store.write_unsplit(add_features(log, [feature]), feature.name)
    return store.read(feature.name)


def build_missing_features(
    log: DataFrame,
    features: Sequence[Feature],
    store: FeatureStore,
    stop_after: int | None = None,
    per_step: int = 8,
) -> list[str]:
    """Build the features missing from the store and return their names.

    Features are built in batches of up to `per_step`. Each batch shares its shuffles and is written
    before the next starts, which limits the work lost on failure. `stop_after` caps the number of
    features built; a later run resumes with the rest.
    """
    missing = [feature for feature in features if not store.has(feature.name)][
        :stop_after
    ]
    for start in range(0, len(missing), per_step):
        batch = missing[start : start + per_step]
        with scratch_scope(log.sparkSession):
            store.write_splits(
                add_features(log, batch), [feature.name for feature in batch]
            )
    return [feature.name for feature in missing]


def summarize_gaps(store: FeatureStore, feature_names: Sequence[str]) -> DataFrame:
    """Return the row count, censored count and sum of uncensored gaps per split and feature."""
    gap_dfs = [
        store.read_splits(name).select(
            "split", F.lit(name).alias("feature"), F.col(name).cast("long").alias("gap")
        )
        for name in feature_names
    ]
    is_censored = F.col("gap") > CENSORING_THRESHOLD
    return (
        reduce(DataFrame.unionByName, gap_dfs)
        .groupBy("split", "feature")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(is_censored).alias("n_censored"),
            F.sum(F.when(is_censored, 0).otherwise(F.col("gap"))).alias("gap_sum"),
        )
    )


def store_request_ids(
    supplement_df: DataFrame, requests_df: DataFrame, store_folder: str
) -> DataFrame:
    """Store the mapping from supplement rows to request IDs as `test_click_id`."""
    store = FeatureStore(supplement_df.sparkSession, store_folder)
    store.write_map(request_ids(supplement_df, requests_df), "click_id", TEST)
    return store.read("click_id", TEST)


class IncrementalFeatures:
    """An incrementally updated feature table, equivalent to a full recompute over all logs.

    A merge recomputes only the groups with new rows and upserts only the rows that changed. Merges
    are atomic, and input rows that are already stored are ignored.
    """

    def __init__(self, spark: SparkSession, folder: str, features: Sequence[Feature]):
        self._table = UpsertTable(spark, folder, LOG_ORDER, bucketed=False)
        self._features = list(features)
        self._names = [feature.name for feature in features]
        self._inputs = [
            "split",
            *sorted(set().union(*[feature.inputs for feature in features])),
        ]
        self._keys = get_shared_keys(features)
        if not self._keys:
            raise ValueError(
                "features that are refreshed together must share a key column"
            )

    def merge(self, log: DataFrame) -> bool:
        """Merge the new rows of a combined log and return whether the table changed."""
        with scratch_scope(log.sparkSession):
            return self._merge(log.select(*self._inputs))

    def _merge(self, incoming_df: DataFrame) -> bool:
        batch_id = self._table.next_batch_id()
        if batch_id == 0:
            changes_df = add_features(incoming_df, self._features).withColumn(
                "outcome", F.lit("kept")
            )
        else:
            new_df = materialize(self._unseen(incoming_df), "new-rows")
            if new_df.isEmpty():
                return False
            changes_df = self._changes(new_df)
        self._table.upsert(
            changes_df.select(*self._inputs, *self._names, "outcome"), batch_id
        )
        return True

    def read(self) -> DataFrame:
        """Return each row's features and last merge outcome: 'inserted', 'updated' or 'kept'."""
        is_latest_batch = F.col(BATCH_COLUMN) == self._table.next_batch_id() - 1
        outcome = F.when(is_latest_batch, F.col("outcome")).otherwise("kept")
        latest_df = self._latest(self._table.versions())
        return latest_df.select(
            "split", "row_id", *self._names, outcome.alias("outcome")
        )

    def _unseen(self, incoming_df: DataFrame) -> DataFrame:
        """Return incoming rows not yet stored, anti-joining only against their `log_no` range."""
        min_log_no, max_log_no = incoming_df.agg(
            F.min("log_no"), F.max("log_no")
        ).first()
        stored_df = self._table.versions().filter(
            F.col("log_no").between(min_log_no, max_log_no)
        )
        return incoming_df.join(stored_df, list(LOG_ORDER), "left_anti")

    def _latest(self, versions_df: DataFrame) -> DataFrame:
        """Return the latest version of each row.

        A row's versions are in different files, so map-side aggregation would not help.
        """
        n_tasks = task_count(versions_df.sparkSession, self._table.versions().count())
        return self._table.latest(versions_df.repartition(n_tasks, *LOG_ORDER))

    def _changes(self, new_df: DataFrame) -> DataFrame:
        affected_keys_df = (
            new_df.select(*self._keys).distinct().withColumn("_has_grown", F.lit(True))
        )
        flagged_df = attach(
            self._table.versions(), Lookup.computed(affected_keys_df, self._keys)
        )
        existing_df = self._latest(flagged_df.filter("_has_grown")).select(
            *self._inputs, F.struct(*self._names).alias("_before")
        )
        affected_df = materialize(existing_df, "affected-rows").unionByName(
            new_df, allowMissingColumns=True
        )
        outcome = F.when(F.col("_before").isNull(), "inserted").otherwise("updated")
        return (
            add_features(affected_df, self._features)
            .filter(~F.col("_before").eqNullSafe(F.struct(*self._names)))
            .withColumn("outcome", outcome)
        )
