"""Class-balanced samples and training batches of the labelled log."""

from pyspark.sql import DataFrame, SparkSession

from clickmill.operators import sampling
from clickmill.schema import LABEL
from clickmill.sources.dataset import read_input


def _read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "train_log").select("row_id", LABEL)


def balanced_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a class-balanced sample of clicks, with replacement, for each of three epochs."""
    sampled_df = sampling.balanced_sample(_read_labels(spark, data_dir), epochs=3)
    return sampled_df.select("epoch", LABEL, "draw", "row_id")


def stratified_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a validation sample with exactly the same number of distinct clicks per class."""
    sampled_df = sampling.stratified_sample(_read_labels(spark, data_dir), shrink=True)
    return sampled_df.select(LABEL, "draw", "row_id")


def minibatch_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle all labelled clicks and assign them to numbered mini-batches."""
    batched_df = sampling.assign_batches(_read_labels(spark, data_dir))
    return batched_df.select("batch", "slot", "row_id", LABEL)
