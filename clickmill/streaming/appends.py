"""Stateless jobs that append each click exactly once using Spark's transactional file sink."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from clickmill.functions.clock import hour_and_day
from clickmill.operators.log import add_click_hour
from clickmill.schema import TRAIN_LOG
from clickmill.streaming.job import StreamJob


class DatePartitionedClickTable(StreamJob):
    """Appends labelled clicks, including late data, to a table partitioned by `click_date`."""

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        partitioned_writer = _add_date_columns(stream).writeStream.partitionBy(
            "click_date"
        )
        return partitioned_writer.format("parquet").option("path", self.output)

    def result(self) -> DataFrame:
        schema = _add_date_columns(self.spark.createDataFrame([], TRAIN_LOG)).schema
        return self.spark.read.schema(schema).parquet(self.output).select(*schema.names)


class StreamingScorer(StreamJob):
    """Appends each click's `score`, a column added by `model` (e.g. `SuppliedNetwork.transform`)."""

    def __init__(
        self, spark: SparkSession, job_dir: str, model: Callable[[DataFrame], DataFrame]
    ):
        super().__init__(spark, job_dir)
        self._model = model

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        scores_df = self._model(add_click_hour(stream)).select("row_id", "score")
        return scores_df.writeStream.format("parquet").option("path", self.output)

    def result(self) -> DataFrame:
        return self.spark.read.schema("row_id long, score double").parquet(self.output)


def _add_date_columns(clicks_df: DataFrame) -> DataFrame:
    date_cols = {"click_date": F.col("click_time").cast("date"), **hour_and_day()}
    return clicks_df.drop("attributed_time").withColumns(date_cols)
