"""Intermediate tables in the cluster's shared checkpoint folder.

A materialized table survives executor loss, truncates lineage, and supports cheap counts and
column pruning. Neither caching nor RDD checkpointing provides all of these.
"""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from clickmill.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Folders created by `create_scratch_folder` in the innermost active scope.
_SCOPE: ContextVar[list[str] | None] = ContextVar("scratch_scope", default=None)


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    return f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/scratch"


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty shared folder that is deleted when its scope or the application exits."""
    folder = f"{_get_scratch_root(spark)}/clickmill-{label}-{uuid.uuid4().hex}"
    files.make_folder(spark, folder, temporary=True)
    if (scope_folders := _SCOPE.get()) is not None:
        scope_folders.append(folder)
    return folder


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch tables created inside the `with` block when it exits.

    Results that depend on them must be written or collected inside the block. Scopes can be nested.
    """
    scope_folders: list[str] = []
    token = _SCOPE.set(scope_folders)
    try:
        yield
    finally:
        _SCOPE.reset(token)
        for folder in scope_folders:
            files.remove_temporary(spark, folder)


def enable_checkpoints(spark: SparkSession) -> None:
    """Ensure a checkpoint directory is set, so MLlib's iterative algorithms truncate lineage."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(_get_scratch_root(spark))


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write `rows` to a scratch table and read it back, so it is computed only once."""
    return _write(rows, create_scratch_folder(rows.sparkSession, label))


def materialize_and_clean_up(
    spark: SparkSession, label: str, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of `compute`, then delete its intermediate scratch tables."""
    folder = create_scratch_folder(spark, label)
    with scratch_scope(spark):
        return _write(compute(), folder)


def _write(rows: DataFrame, folder: str) -> DataFrame:
    rows.write.parquet(f"{folder}/rows", compression="zstd")
    return rows.sparkSession.read.schema(rows.schema).parquet(f"{folder}/rows")


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for the duration of the `with` block; lost partitions are recomputed.

    Used for short-lived DataFrames in loops and streaming micro-batches.
    """
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
