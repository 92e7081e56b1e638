"""Parquet tables with atomic commits.

Each commit is written to a new numbered directory and becomes visible only once its commit marker
exists. A job that fails mid-write therefore leaves the previous state readable, on both HDFS and
object stores. Nothing is ever deleted; `superseded` lists the paths a retention policy may remove.
"""

import logging
import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clickmill.session import map_concurrently
from clickmill.sources import files
from clickmill.sources.dataset import read_with_small_partitions

_LOGGER = logging.getLogger(__name__)

BATCH_COLUMN = "batch_id"

# Bucket count for a new UpsertTable. Defaults to the number of shuffle partitions.
BUCKETS_SETTING = "spark.clickmill.keyBuckets"

_BUCKET_COLUMN = "key_bucket"
_MANIFEST_FILE = "_manifest.json"
_COMMIT_MARKER = ".done"
_SCHEMA_FILE = "_schema.json"


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write a new Parquet table with a schema file, which preserves the schema even if empty."""
    df.write.partitionBy(*partition_by).parquet(path)
    files.write_json(df.sparkSession, f"{path}/{_SCHEMA_FILE}", df.schema.jsonValue())


def write_parts(
    df: DataFrame, base_dir: str, part_col: Column, schemas: Mapping[str, StructType]
) -> None:
    """Write one table per entry of `schemas` in a single pass, routing rows by `part_col`."""
    df.withColumn("part", part_col).write.partitionBy("part").parquet(base_dir)
    spark = df.sparkSession
    for name, schema in schemas.items():
        files.write_json(
            spark, f"{part_path(base_dir, name)}/{_SCHEMA_FILE}", schema.jsonValue()
        )


def part_path(base_dir: str, name: str) -> str:
    """Return the path of a table written by `write_parts`."""
    return f"{base_dir}/part={name}"


def read_table(spark: SparkSession, *paths: str) -> DataFrame:
    """Read tables written by this module, with the columns in their original order."""
    schema = StructType.fromJson(files.read_json(spark, f"{paths[-1]}/{_SCHEMA_FILE}"))
    if len(paths) == 1:
        return read_with_small_partitions(spark, paths[0], schema).to(
            schema.toNullable()
        )
    return spark.read.schema(schema).parquet(*paths).to(schema.toNullable())


@dataclass(frozen=True)
class CommitLog:
    """Tracks the numbered commits in a directory. Assumes a single writer at a time."""

    spark: SparkSession
    folder: str

    def finished(self) -> dict[int, str]:
        """Map the ID of each completed commit to its directory, in ascending ID order."""
        return {
            int(
                name.split("-")[1]
            ): f"{self.folder}/{name.removesuffix(_COMMIT_MARKER)}"
            for name in files.list_names(self.spark, self.folder)
            if name.startswith("commit-") and name.endswith(_COMMIT_MARKER)
        }

    def next_number(self) -> int:
        """Return the ID following the latest completed commit."""
        return max(self.finished(), default=-1) + 1

    def folders(self) -> list[str]:
        """Return the completed commit directories, oldest first. Raise if there are none."""
        commit_dirs = self.finished()
        if not commit_dirs:
            raise FileNotFoundError(f"nothing is stored in {self.folder}")
        return list(commit_dirs.values())

    def latest(self) -> str:
        """Return the directory of the latest completed commit."""
        return self.folders()[-1]

    @contextmanager
    def commit(self, commit_id: int | None = None) -> Iterator[str]:
        """Yield a new directory to write to, and commit it if the block exits without an error."""
        commit_id = self.next_number() if commit_id is None else commit_id
        path = f"{self.folder}/commit-{commit_id:010d}-{uuid.uuid4().hex[:8]}"
        yield path
        files.write_bytes(self.spark, path + _COMMIT_MARKER, b"")
        _LOGGER.info("stored %s", path)


class SnapshotTable:
    """A table that is fully replaced by each write."""

    def __init__(self, spark: SparkSession, table_dir: str):
        self._commits = CommitLog(spark, table_dir)

    def exists(self) -> bool:
        """Return whether any snapshot has been committed."""
        return bool(self._commits.finished())

    def replace(self, df: DataFrame, partition_by: Sequence[str] = ()) -> None:
        """Replace the table contents with `df`, which may be derived from the current snapshot."""
        with self._commits.commit() as path:
            write_table(df, path, partition_by)

    def replace_partitions(
        self, df: DataFrame, partition_by: Sequence[str], partitions: Iterable[Sequence]
    ) -> None:
        """Like `replace`, for data that is cheap to filter and has a few known `partitions`.

        Partitions are specified by their values, which must be numbers or plain words. Each is
        written directly to its own directory, avoiding the per-task sort of a partitioned write.
        """

        def write_partition(values: Sequence) -> None:
            part_df, part_dir = df, path
            for name, value in zip(partition_by, values, strict=True):
                part_df = part_df.filter(F.col(name) == value)
                part_dir = f"{part_dir}/{name}={value}"
            part_df.drop(*partition_by).write.parquet(part_dir)

        with self._commits.commit() as path:
            map_concurrently(df.sparkSession, write_partition, partitions)
            files.write_json(
                df.sparkSession, f"{path}/{_SCHEMA_FILE}", df.schema.jsonValue()
            )

    def read(self) -> DataFrame:
        """Read the latest committed snapshot."""
        return read_table(self._commits.spark, self._commits.latest())

    def superseded(self) -> list[str]:
        """Return the directories of older snapshots, which new readers no longer use."""
        return list(self._commits.finished().values())[:-1]


class AppendTable:
    """An append-only table of numbered batches. Replayed batches are ignored."""

    def __init__(self, spark: SparkSession, table_dir: str):
        self._commits = CommitLog(spark, table_dir)

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Append a batch idempotently. Can be passed to `foreachBatch`."""
        if batch_id in self._commits.finished():
            _consume_batch(df)
            return
        with self._commits.commit(batch_id) as path:
            write_table(df, path)

    def read(self) -> DataFrame:
        """Read all committed batches."""
        return read_table(self._commits.spark, *self._commits.folders())


class UpsertTable:
    """A keyed merge-on-read table, upserted in numbered batches. Replayed batches are ignored.

    Keys are hashed into buckets. A batch writes only its changed rows, plus a manifest listing the
    batches in each bucket, and readers select the latest version of each key. Each write compacts
    only the buckets that have accumulated `compact_every` batches.

    Bucketing benefits small batches. A table created with `bucketed=False` has a single bucket,
    and its batches are written without a shuffle.
    """

    def __init__(
        self,
        spark: SparkSession,
        table_dir: str,
        keys: Sequence[str],
        compact_every: int = 16,
        bucketed: bool = True,
    ):
        self._spark = spark
        self._changes = CommitLog(spark, f"{table_dir}/changes")
        self._keys = tuple(keys)
        self._compact_every = compact_every
        self._bucketed = bucketed

    def next_batch_id(self) -> int:
        """Return the ID following the latest committed batch, or 0 for a new table."""
        return self._changes.next_number()

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Idempotently upsert a batch whose keys are unique. Can be passed to `foreachBatch`."""
        commit_dirs = self._changes.finished()
        if batch_id in commit_dirs:
            _consume_batch(df)
            return
        df = df.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("long"))
        if commit_dirs:
            state = self._state(commit_dirs, batch_id)
            to_compact = {
                i
                for i, ids in enumerate(state.buckets)
                if len(ids) >= self._compact_every
            }
            df = (
                df.unionByName(self.latest(state.read(to_compact)))
                if to_compact
                else df
            )
            buckets = [
                [] if i in to_compact else ids for i, ids in enumerate(state.buckets)
            ]
        else:
            buckets = [
                []
                for _ in range(_bucket_count(df.sparkSession) if self._bucketed else 1)
            ]
        bucketed_df = df.withColumn(_BUCKET_COLUMN, self._bucket(len(buckets)))
        if len(buckets) > 1:
            bucketed_df = bucketed_df.repartitionById(len(buckets), _BUCKET_COLUMN)
        with self._changes.commit(batch_id) as path:
            bucketed_df.write.partitionBy(_BUCKET_COLUMN).parquet(path)
            for bucket_id in _list_written_buckets(self._spark, path):
                buckets[bucket_id].append(batch_id)
            manifest = {"schema": df.schema.jsonValue(), "buckets": buckets}
            files.write_json(self._spark, f"{path}/{_MANIFEST_FILE}", manifest)

    def versions(
        self, as_of: int | None = None, near: DataFrame | None = None
    ) -> DataFrame:
        """Return unmerged row versions, with their `batch_id`, up to and including batch `as_of`.

        If `near` is given, the scan is pruned to the buckets containing its keys.
        """
        state = self._state(self._changes.finished(), as_of)
        if near is None:
            return state.read(range(len(state.buckets)))
        keys_df = near.select(
            *[F.col(key).cast(state.schema[key].dataType) for key in self._keys]
        )
        bucket_rows = (
            keys_df.select(self._bucket(len(state.buckets))).distinct().collect()
        )
        return state.read(bucket_id for (bucket_id,) in bucket_rows)

    def latest(self, versions_df: DataFrame) -> DataFrame:
        """Return the latest row per key in `versions_df`, which may be pre-filtered by key."""
        value_cols = [name for name in versions_df.columns if name not in self._keys]
        latest_values = [
            F.max_by(name, BATCH_COLUMN).alias(name) for name in value_cols
        ]
        return (
            versions_df.groupBy(*self._keys)
            .agg(*latest_values)
            .select(*versions_df.columns)
        )

    def read(self) -> DataFrame:
        """Read the current row for every key."""
        return self.latest(self.versions()).drop(BATCH_COLUMN)

    def superseded(self) -> list[str]:
        """Return bucket directories not needed by new readers or a replay of the last batch."""
        commit_dirs = self._changes.finished()
        states = [
            self._state(commit_dirs, batch_id) for batch_id in list(commit_dirs)[-2:]
        ]
        live_paths = {
            path for state in states for path in state.paths(range(len(state.buckets)))
        }
        all_paths = [
            f"{commit_dir}/{_BUCKET_COLUMN}={bucket_id}"
            for commit_dir in commit_dirs.values()
            for bucket_id in _list_written_buckets(self._spark, commit_dir)
        ]
        return [path for path in all_paths if path not in live_paths]

    def _bucket(self, n_buckets: int) -> Column:
        return F.pmod(F.xxhash64(*self._keys), F.lit(n_buckets)).cast("int")

    def _state(self, commit_dirs: dict[int, str], as_of: int | None) -> "_BucketState":
        batch_ids = [
            batch_id for batch_id in commit_dirs if as_of is None or batch_id <= as_of
        ]
        if not batch_ids:
            raise FileNotFoundError(f"nothing is stored in {self._changes.folder}")
        manifest = files.read_json(
            self._spark, f"{commit_dirs[batch_ids[-1]]}/{_MANIFEST_FILE}"
        )
        schema = StructType.fromJson(manifest["schema"])
        return _BucketState(self._spark, schema, manifest["buckets"], commit_dirs)


@dataclass(frozen=True)
class _BucketState:
    """A snapshot of the batch IDs in each bucket, with the commit directory of every batch."""

    spark: SparkSession
    schema: StructType
    buckets: list[list[int]]
    folders: dict[int, str]

    def paths(self, bucket_ids: Iterable[int]) -> list[str]:
        return [
            f"{self.folders[batch_id]}/{_BUCKET_COLUMN}={i}"
            for i in bucket_ids
            for batch_id in self.buckets[i]
        ]

    def read(self, bucket_ids: Iterable[int]) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(*self.paths(bucket_ids))


def _bucket_count(spark: SparkSession) -> int:
    return int(
        spark.conf.get(BUCKETS_SETTING, spark.conf.get("spark.sql.shuffle.partitions"))
    )


def _list_written_buckets(spark: SparkSession, commit_dir: str) -> list[int]:
    entries = (name.partition("=") for name in files.list_names(spark, commit_dir))
    return [
        int(bucket_id) for column, _, bucket_id in entries if column == _BUCKET_COLUMN
    ]


def _consume_batch(df: DataFrame) -> None:
    """Write a replayed batch to the noop sink; stateful streams only save state if it executes."""
    df.write.format("noop").mode("append").save()
