"""Incrementally updated features that depend on a key's previous and next clicks.

Each batch must have higher `row_id` values than all earlier batches. Batches are processed with
the regular batch operators, which split hot keys across tasks; a per-key stateful function would
have to process all of a key's clicks in one task. A state table stores each key's click count and
last click between batches, and each batch reads only the buckets containing its keys.
"""

from abc import abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from clickmill.functions.keys import Keys, as_keys
from clickmill.operators.gaps import (
    next_click,
    prev_click,
    seconds_since,
    seconds_until,
)
from clickmill.operators.groups import group_stat
from clickmill.operators.log import combine_logs
from clickmill.operators.lookup import Lookup, attach, null_safe_join
from clickmill.operators.windows import add_features
from clickmill.sources.scratch import cached
from clickmill.sources.tables import AppendTable, UpsertTable
from clickmill.streaming.job import StreamJob

_STATE_COLUMNS = ("n_clicks", "last_row_id", "last_t")


class SequenceJob(StreamJob):
    """Base class for jobs that depend on per-key state from earlier batches."""

    order = "row_id"

    def __init__(self, spark: SparkSession, job_dir: str, keys: Keys):
        super().__init__(spark, job_dir)
        self.keys = as_keys(keys)
        self._memory = UpsertTable(spark, f"{job_dir}/last_clicks", self.keys)

    @abstractmethod
    def store(
        self, clicks_df: DataFrame, seen_keys_df: DataFrame, batch_id: int
    ) -> None:
        """Write the batch's output.

        `seen_keys_df` has one row per batch key seen in an earlier batch, with `earlier_n_clicks`,
        `earlier_last_row_id`, `earlier_last_t` and `first_t` (its first click time in this batch).
        """

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return stream.writeStream.foreachBatch(self.process)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process one batch. State is read as of the previous batch, so replays are idempotent."""
        clicks_df = combine_logs(batch_df)
        with cached(self._per_key(clicks_df, batch_id)) as key_stats_df:
            seen_keys_df = key_stats_df.filter(F.col("earlier_n_clicks").isNotNull())
            if not seen_keys_df.filter(
                F.col("first_row_id") <= F.col("earlier_last_row_id")
            ).isEmpty():
                raise ValueError(
                    f"batch {batch_id} has a row_id below that of an earlier batch"
                )
            self.store(clicks_df, seen_keys_df, batch_id)
            total = F.col("n_clicks") + F.coalesce("earlier_n_clicks", F.lit(0))
            state_df = key_stats_df.withColumn("n_clicks", total).select(
                *self.keys, *_STATE_COLUMNS
            )
            self._memory.upsert(state_df, batch_id)

    def _per_key(self, clicks_df: DataFrame, batch_id: int) -> DataFrame:
        current_df = clicks_df.groupBy(*self.keys).agg(
            F.count("*").alias("n_clicks"),
            F.min("row_id").alias("first_row_id"),
            F.min_by("t", "row_id").alias("first_t"),
            F.max("row_id").alias("last_row_id"),
            F.max_by("t", "row_id").alias("last_t"),
        )
        if batch_id == 0:
            return current_df.withColumns(
                {f"earlier_{name}": F.lit(None).cast("long") for name in _STATE_COLUMNS}
            )
        versions_df = self._memory.versions(as_of=batch_id - 1, near=clicks_df)
        matched_df = null_safe_join(
            versions_df, current_df.select(*self.keys), self.keys, "left_semi"
        )
        previous_state_df = self._memory.latest(matched_df).select(
            *self.keys,
            *[F.col(name).alias(f"earlier_{name}") for name in _STATE_COLUMNS],
        )
        return null_safe_join(current_df, previous_state_df, self.keys)


class StreamingPrevClick(SequenceJob):
    """Appends each click's seconds since its key's previous click, and the key's running count."""

    def __init__(self, spark: SparkSession, job_dir: str, keys: Keys, count_col: str):
        super().__init__(spark, job_dir, keys)
        self._gap = prev_click(keys)
        self._count = group_stat(keys, count_col, "cumcount")
        self._table = AppendTable(spark, self.output)

    def store(
        self, clicks_df: DataFrame, seen_keys_df: DataFrame, batch_id: int
    ) -> None:
        previous_state_df = seen_keys_df.select(
            *self.keys, "earlier_n_clicks", "earlier_last_t"
        )
        in_batch_df = add_features(clicks_df, [self._gap, self._count])
        gap = F.col(self._gap.name)
        count = F.col(self._count.name)
        cross_batch_gap = seconds_since(F.col("earlier_last_t"))
        features_df = attach(
            in_batch_df, Lookup.stored(previous_state_df, self.keys), source=clicks_df
        ).select(
            "row_id",
            F.when(count == 0, cross_batch_gap).otherwise(gap).alias(self._gap.name),
            (count + F.coalesce("earlier_n_clicks", F.lit(0))).alias(self._count.name),
        )
        self._table.append(features_df, batch_id)

    def result(self) -> DataFrame:
        return self._table.read()


class StreamingNextClick(SequenceJob):
    """Maintains each click's time to its key's next click, updating it when that click arrives."""

    def __init__(self, spark: SparkSession, job_dir: str, keys: Keys):
        super().__init__(spark, job_dir, keys)
        self._gap = next_click(keys)
        self._table = UpsertTable(spark, self.output, ["row_id"])

    def store(
        self, clicks_df: DataFrame, seen_keys_df: DataFrame, batch_id: int
    ) -> None:
        inserts_df = add_features(clicks_df, [self._gap]).select(
            "row_id", self._gap.name
        )
        updates_df = seen_keys_df.withColumn("t", F.col("earlier_last_t")).select(
            F.col("earlier_last_row_id").alias("row_id"),
            seconds_until(F.col("first_t")).alias(self._gap.name),
        )
        self._table.upsert(inserts_df.unionByName(updates_df), batch_id)

    def result(self) -> DataFrame:
        return self._table.read()
