"""Deduplicating jobs that process each key once, in the batch where it first appears."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from clickmill.operators.lookup import null_safe_join
from clickmill.operators.matching import answer_requests
from clickmill.schema import CLICK_KEY
from clickmill.sources.scratch import cached, create_scratch_folder
from clickmill.sources.tables import AppendTable, UpsertTable
from clickmill.streaming.job import StreamJob


def deduplicate_stream(
    stream: DataFrame, keys: Sequence[str], order_by: Column
) -> DataStreamWriter:
    """Return a writer that emits the row with the lowest `order_by` from each key's first batch.

    `dropDuplicates` would keep an arbitrary row and send all duplicates of a key to one task,
    whereas an aggregation combines them before the shuffle. The aggregation emits every key that a
    batch updates, and a key is new if all its rows have the same batch timestamp.
    """
    first_values = [
        F.min_by(name, order_by).alias(name)
        for name in stream.columns
        if name not in keys
    ]
    is_new = F.min("_batch_time") == F.max("_batch_time")
    updated_df = (
        stream.withColumn("_batch_time", F.current_timestamp())
        .groupBy(*keys)
        .agg(is_new.alias("_is_new"), *first_values)
    )
    return (
        updated_df.filter("_is_new")
        .select(*stream.columns)
        .writeStream.outputMode("update")
    )


class ClickDeduplicator(StreamJob):
    """Deduplicates clicks, keeping the first. Batches must arrive in ascending `row_id` order."""

    order = "row_id"

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        dedup_writer = deduplicate_stream(
            stream.drop("attributed_time"), CLICK_KEY, F.col("row_id")
        )
        return dedup_writer.foreachBatch(AppendTable(self.spark, self.output).append)

    def result(self) -> DataFrame:
        return AppendTable(self.spark, self.output).read()


class RequestScoreLookup(StreamJob):
    """Looks up each requested ID once in `scores_df`, as produced by `matching.first_scores`."""

    def __init__(self, spark: SparkSession, job_dir: str, scores_df: DataFrame):
        super().__init__(spark, job_dir)
        self._answers = UpsertTable(
            spark, create_scratch_folder(spark, "answers"), CLICK_KEY
        )
        self._answers.upsert(scores_df, batch_id=0)
        self._table = AppendTable(spark, self.output)

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return deduplicate_stream(stream, ["click_id"], F.col("click_id")).foreachBatch(
            self._answer
        )

    def result(self) -> DataFrame:
        return self._table.read()

    def _answer(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df) as requests_df:
            # The semi join lets Spark broadcast a small batch's keys instead of shuffling the scores.
            keys_df = requests_df.select(*CLICK_KEY).distinct()
            scores_df = null_safe_join(
                self._answers.versions(near=requests_df),
                keys_df,
                CLICK_KEY,
                "left_semi",
            )
            self._table.append(answer_requests(requests_df, scores_df), batch_id)
