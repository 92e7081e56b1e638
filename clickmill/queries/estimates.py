"""Approximate counts and medians over the logs, computed from bounded-size sketches."""

from pyspark.sql import DataFrame, SparkSession

from clickmill.operators import sketches
from clickmill.plans.ingest import read_log
from clickmill.queries.common import select_added_columns
from clickmill.sources.scratch import create_scratch_folder
from clickmill.sources.tables import SnapshotTable


def approx_count_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each click's (ip, app, os) count from a saved count sketch."""
    log = read_log(spark, data_dir)
    sketch = sketches.CountSketch(("ip", "app", "os"))
    sketch_table = SnapshotTable(spark, create_scratch_folder(spark, "count-sketch"))
    sketch_table.replace(sketch.summarize(log))
    return select_added_columns(log, sketch.add_estimate(log, sketch_table.read()))


def approx_group_nunique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct IP count per (app, channel) by merging saved per-split sketches."""
    log = read_log(spark, data_dir)
    group_keys = ("app", "channel")
    sketch_table = SnapshotTable(
        spark, create_scratch_folder(spark, "distinct-sketches")
    )
    sketch_table.replace(
        sketches.distinct_summaries(log, ("split", *group_keys), "ip"), ["split"]
    )
    return sketches.estimate_distinct(
        sketch_table.read(), group_keys, "app_channel_ip_nunique"
    )


def approx_gap_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each app's median gap between clicks from the same IP, for imputing missing gaps."""
    return sketches.estimate_gap_medians(
        read_log(spark, data_dir), ("ip", "app"), by="app"
    )
