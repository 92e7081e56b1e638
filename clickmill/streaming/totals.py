"""Running totals per key, upserted into a stored table after each batch.

These are streaming aggregations: Spark partially aggregates each batch before the shuffle, so hot
keys cause no skew, and only updated keys are written. Batches may arrive in any order.
"""

from abc import abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from clickmill import defaults
from clickmill.encoders.target import TargetEncoder, label_counts
from clickmill.functions.clock import hour_and_day, hour_start
from clickmill.functions.keys import Keys, as_keys, key_name
from clickmill.sources.tables import UpsertTable
from clickmill.streaming.job import StreamJob

# Low-cardinality click columns, with at most 65,536 distinct values each.
_BOUNDED_COLUMNS = ("app", "device", "os", "channel", "hour", "day", "is_attributed")


class KeyedAggregation(StreamJob):
    """A streaming aggregation by `keys` whose changed rows are upserted."""

    def __init__(self, spark: SparkSession, job_dir: str, keys: Keys):
        super().__init__(spark, job_dir)
        self.keys = as_keys(keys)
        self._table = UpsertTable(spark, self.output, self.keys)

    @abstractmethod
    def totals(self, stream: DataFrame) -> DataFrame:
        """Aggregate the stream by `keys`."""

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return (
            self.totals(stream)
            .writeStream.outputMode("update")
            .foreachBatch(self._table.upsert)
        )

    def result(self) -> DataFrame:
        return self._table.read()


class HourlyCounts(KeyedAggregation):
    """Counts clicks and conversions per key and clock hour."""

    def __init__(self, spark: SparkSession, job_dir: str, keys: Keys):
        super().__init__(spark, job_dir, [*as_keys(keys), "hour_start"])

    def totals(self, stream: DataFrame) -> DataFrame:
        return label_counts(
            stream.withColumn("hour_start", hour_start("click_time")), self.keys
        )


class DistinctCounts(KeyedAggregation):
    """Computes the click count and exact distinct counts of categorical columns per key.

    State holds every distinct value per key, so `target_cols` must have bounded cardinality, such
    as apps, channels or days. ID columns are not supported.
    """

    def __init__(
        self, spark: SparkSession, job_dir: str, keys: Keys, target_cols: Sequence[str]
    ):
        if unbounded := sorted(set(target_cols) - set(_BOUNDED_COLUMNS)):
            raise ValueError(
                f"{', '.join(unbounded)}: choose from {', '.join(_BOUNDED_COLUMNS)}"
            )
        super().__init__(spark, job_dir, keys)
        self._targets = tuple(target_cols)

    def totals(self, stream: DataFrame) -> DataFrame:
        distinct_counts = [
            F.size(F.collect_set(target))
            .cast("long")
            .alias(key_name(self.keys, target, "nunique"))
            for target in self._targets
        ]
        click_count = F.count("*").alias(key_name(self.keys, "ce"))
        return (
            stream.withColumns(hour_and_day())
            .groupBy(*self.keys)
            .agg(click_count, *distinct_counts)
        )


class StreamingTargetEncoder(KeyedAggregation):
    """Maintains the label counts for a target encoder.

    Only counts are stored: the pooled rate and the prior change with every batch, so they are
    computed when the encoder is requested.
    """

    def __init__(
        self,
        spark: SparkSession,
        job_dir: str,
        keys: Keys,
        threshold: int = defaults.TARGET_ENCODING_THRESHOLD,
    ):
        super().__init__(spark, job_dir, keys)
        self._threshold = threshold

    def totals(self, stream: DataFrame) -> DataFrame:
        return label_counts(stream, self.keys)

    def encoder(self) -> TargetEncoder:
        """Return an encoder equivalent to one fitted on all clicks processed so far."""
        return TargetEncoder.from_counts(super().result(), self.keys, self._threshold)

    def result(self) -> DataFrame:
        return self.encoder().table()
