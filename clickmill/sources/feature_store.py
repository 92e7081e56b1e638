"""File-based feature store with one table of `row_id` and value per feature and split."""

import re
from collections import Counter
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmill.schema import TEST, TRAIN
from clickmill.session import map_concurrently
from clickmill.sources import files
from clickmill.sources.csv import write_csv
from clickmill.sources.scratch import materialize, scratch_scope
from clickmill.sources.tables import (
    CommitLog,
    SnapshotTable,
    part_path,
    read_table,
    write_parts,
    write_table,
)

SPLITS = (TRAIN, TEST)


class FeatureStore:
    """Feature tables named `train_{feature}` and `test_{feature}`, or `{feature}` if unsplit.

    Writing a feature overwrites only that feature. Both splits are committed atomically, so an
    interrupted write leaves them unchanged. A *map* is a single-split table that may hold multiple
    rows per click; it is read and joined only when requested by name.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder

    def has(self, feature: str) -> bool:
        """Return whether the feature has been committed for both splits."""
        return bool(self._commits(feature).finished())

    def features(self) -> list[str]:
        """List the features that have been committed for both splits."""
        return [
            *filter(self.has, files.list_names(self._spark, f"{self._folder}/split"))
        ]

    def write_splits(self, log_df: DataFrame, features: Sequence[str]) -> None:
        """Write feature columns of a combined log for both splits, computing them only once."""

        def write_feature(feature: str) -> None:
            with self._commits(feature).commit() as path:
                for split in SPLITS:
                    split_df = features_df.filter(F.col("split") == split).select(
                        "row_id", feature
                    )
                    write_table(split_df, part_path(path, _table_name(feature, split)))

        features_df = log_df.select("split", "row_id", *features)
        if len(features) == 1:
            self._write_in_one_pass(features_df, features[0])
            return
        with scratch_scope(self._spark):
            features_df = materialize(features_df, "features")
            map_concurrently(self._spark, write_feature, features)

    def write_unsplit(self, df: DataFrame, feature: str) -> None:
        """Write a feature column that applies only to the labelled log."""
        self._single(feature, None).replace(df.select("row_id", feature))

    def write_map(self, df: DataFrame, name: str, split: str) -> None:
        """Write a map table with any number of values per click for one split."""
        self._single(name, split).replace(df.select("row_id", name))

    def read(self, feature: str, split: str | None = None) -> DataFrame:
        """Read `row_id` and a feature or map for one split. Omit `split` for an unsplit feature."""
        if split and self.has(feature):
            path = part_path(
                self._commits(feature).latest(), _table_name(feature, split)
            )
            return read_table(self._spark, path)
        return self._single(feature, split).read()

    def read_splits(self, feature: str) -> DataFrame:
        """Read `split`, `row_id` and the feature for both splits from the same commit."""
        commit_path = self._commits(feature).latest()
        tables = (
            read_table(self._spark, part_path(commit_path, f"{s}_{feature}"))
            for s in SPLITS
        )
        split_dfs = [
            df.select(F.lit(s).alias("split"), "*") for s, df in zip(SPLITS, tables)
        ]
        return reduce(DataFrame.unionByName, split_dfs)

    def attach(
        self, clicks_df: DataFrame, split: str, features: Sequence[str] | None = None
    ) -> DataFrame:
        """Left-join stored features (default: all) to a split's clicks, raising on name collisions.

        Every join uses `row_id` as the join key, so the clicks are shuffled only once.
        """
        features = self.features() if features is None else features
        name_counts = Counter(name.lower() for name in (*clicks_df.columns, *features))
        if duplicates := [name for name in features if name_counts[name.lower()] > 1]:
            raise ValueError(f"the name(s) {', '.join(duplicates)} would occur twice")
        for feature in features:
            clicks_df = clicks_df.join(self.read(feature, split), "row_id", "left")
        return clicks_df

    def export(self, feature: str, split: str | None, folder: str) -> str:
        """Export a feature's values, without keys, as CSV part files with headers.

        Values are sorted by `row_id` across the part files in name order, and nulls are written
        as "". Returns the output path, which ends in the table name plus ".csv".
        """
        path = f"{folder}/{_table_name(feature, split)}.csv"
        value = F.coalesce(F.col(feature).cast("string"), F.lit("")).alias(feature)
        write_csv(self.read(feature, split).orderBy("row_id").select(value), path)
        return path

    def _write_in_one_pass(self, df: DataFrame, feature: str) -> None:
        """Write both splits of a feature in a single pass.

        Each task sorts its rows by split, which is cheap for the small tasks that compute them.
        """
        schemas = {
            _table_name(feature, split): df.drop("split").schema for split in SPLITS
        }
        with self._commits(feature).commit() as path:
            write_parts(df, path, F.concat("split", F.lit(f"_{feature}")), schemas)

    def _commits(self, feature: str) -> CommitLog:
        return CommitLog(self._spark, f"{self._folder}/split/{feature}")

    def _single(self, feature: str, split: str | None) -> SnapshotTable:
        subfolder = "maps" if split else "unsplit"
        return SnapshotTable(
            self._spark, f"{self._folder}/{subfolder}/{_table_name(feature, split)}"
        )


def _table_name(feature: str, split: str | None) -> str:
    if not re.fullmatch(r"[\w-]+", feature):
        raise ValueError(
            f"{feature!r} cannot name a stored feature; use letters, digits, _ and -"
        )
    return f"{split}_{feature}" if split else feature
