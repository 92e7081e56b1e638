"""Shared support for streaming jobs: checkpointing, triggers and backfills from a stored table."""

from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from clickmill.operators.slices import task_count

_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_STREAM_START_LOCK = Lock()


def read_parquet_stream(
    spark: SparkSession,
    input_dir: str,
    schema: StructType,
    max_batch_bytes: int | None = 64 * 2**30,
) -> DataFrame:
    """Stream Parquet files from `input_dir` and its subdirectories, using an explicit schema.

    A backlog is read oldest file first, in batches of about `max_batch_bytes` (None for no limit).
    """
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    if max_batch_bytes:
        reader = reader.option("maxBytesPerTrigger", max_batch_bytes)
    return reader.parquet(input_dir)


class StreamJob(ABC):
    """Base class for streaming jobs that store their output and checkpoint in one directory.

    A new job on the same directory resumes from the checkpoint with exactly-once semantics.
    If set, `order` names the column by which batches must arrive in ascending order.
    """

    order: str | None = None

    def __init__(self, spark: SparkSession, job_dir: str):
        self.spark = spark
        self.folder = job_dir
        self.output = f"{job_dir}/output"

    @abstractmethod
    def writer(self, stream: DataFrame) -> DataStreamWriter:
        """Apply the job's transformations and configure its sink."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output so far."""

    def start(
        self, stream: DataFrame, n_partitions: int | None = None, **trigger: str | bool
    ) -> StreamingQuery:
        """Start the query with an optional trigger, such as `processingTime="1 minute"`.

        The first run fixes the shuffle partition count at `n_partitions` or the session default.
        Unbounded state outgrows the heap, so it uses RocksDB unless the session overrides that.
        """
        settings = {
            name: self.spark.conf.get(name, default)
            for name, default in _STATE_SETTINGS.items()
        }
        if n_partitions:
            settings["spark.sql.shuffle.partitions"] = str(n_partitions)
        writer = self.writer(stream).option(
            "checkpointLocation", f"{self.folder}/progress"
        )
        with _override_startup_settings(self.spark, settings):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, stream: DataFrame, n_partitions: int | None = None) -> None:
        """Process all data that has arrived since the last run, then stop."""
        self.start(stream, n_partitions, availableNow=True).awaitTermination()

    def backfill(self, df: DataFrame, deliveries: int = 3) -> DataFrame:
        """Backfill a new job from a stored table in `deliveries` batches and return the result.

        Rows are split into ascending ranges of `order` if it is set, and by hash otherwise. Batches
        are written to `{job_dir}/inbox`, which can then receive live data. The job stops after each
        batch and resumes from its checkpoint for the next.
        """
        input_dir = f"{self.folder}/inbox"
        n_partitions = task_count(self.spark, df.count())
        batch_col = F.pmod(F.xxhash64(*df.columns), F.lit(deliveries))
        if self.order:
            probabilities = [i / deliveries for i in range(1, deliveries)]
            bounds = df.approxQuantile(self.order, probabilities, relativeError=0.01)
            batch_col = sum(
                [(F.col(self.order) > bound).cast("int") for bound in bounds], F.lit(0)
            )
        for i in range(deliveries):
            df.filter(batch_col == i).write.parquet(f"{input_dir}/backfill-{i}")
            stream = read_parquet_stream(
                self.spark, input_dir, df.schema, max_batch_bytes=None
            )
            self.catch_up(stream, n_partitions)
        return self.result()


@contextmanager
def _override_startup_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings, which a streaming query copies at startup."""
    with _STREAM_START_LOCK:
        original_settings = {name: spark.conf.get(name, None) for name in settings}
        try:
            for name, value in settings.items():
                spark.conf.set(name, value)
            yield
        finally:
            for name, value in original_settings.items():
                if value is None:
                    spark.conf.unset(name)
                else:
                    spark.conf.set(name, value)
