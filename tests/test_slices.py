"""Skewed keys are distributed across tasks without affecting the results."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickmill.operators.lookup import Lookup, attach, null_safe_join, salted_join
from clickmill.operators.ordering import add_mean_rank, add_position
from clickmill.operators.slices import SLICE, TASK_ROWS_SETTING, Slices, task_count
from clickmill.schema import CLICK_KEY, LOG_ORDER, TIME_ORDER
from tests.compare import (
    assert_close,
    assert_same_rows,
    to_sorted_pandas,
    physical_plan,
)


@pytest.mark.parametrize("keys", [("ip",), CLICK_KEY, ()])
@pytest.mark.parametrize("order", [LOG_ORDER, TIME_ORDER])
def test_slices_are_small_and_preserve_sort_order(odd_log, keys, order):
    pdf = to_sorted_pandas(
        Slices.plan(odd_log, keys, order).assign(odd_log), *order
    ).assign(table=0)
    assert pdf.groupby(["table", *keys], dropna=False).size().max() > len(pdf) / 7
    assert pdf.groupby([*keys, SLICE], dropna=False).size().max() < len(pdf) / 16
    for _, hot_key_pdf in pdf.dropna(subset=SLICE).groupby(
        ["table", *keys], dropna=False
    ):
        assert hot_key_pdf[SLICE].is_monotonic_increasing


def test_uniform_keys_are_not_split(strained):
    df = strained.range(5000).select((F.col("id") % 100).alias("key"), "id")
    assert not Slices.plan(df, ["key"], ["id"]).any_hot


def test_task_count_scales_with_row_count_and_respects_row_limit(spark):
    row_counts = (10, 10**9, 10**12, 10**14)
    task_counts = [task_count(spark, n_rows) for n_rows in row_counts]
    assert task_counts == sorted(set(task_counts))
    assert all(
        n_rows / n_tasks <= 20_000_000
        for n_rows, n_tasks in zip(row_counts, task_counts)
    )


def test_all_keys_above_row_limit_are_split(spark):
    session = spark.newSession()
    session.conf.set(TASK_ROWS_SETTING, "40")
    df = session.range(5000).select((F.col("id") % 100).alias("key"), "id")
    assert len(Slices.plan(df, ["key"], ["id"]).cuts) == 100


def test_salted_join_applies_salt_and_matches_unsalted_join(odd_log):
    join_keys = ["app", "device"]
    lookup_df = (
        odd_log.groupBy(F.col("app").cast("long"), "device").count().where("app != 3")
    )
    clicks_df = odd_log.select(*LOG_ORDER, *join_keys)
    salted_df = salted_join(clicks_df, lookup_df, join_keys)
    assert SLICE in physical_plan(salted_df)
    assert_same_rows(salted_df, null_safe_join(clicks_df, lookup_df, join_keys))


def test_lookup_is_broadcast_only_within_size_threshold(spark, strained):
    for session, is_broadcast in [(spark, True), (strained, False)]:
        df = session.range(500).toDF("row_id")
        lookup = Lookup.computed(df.withColumn("text", F.lit("four")), ["row_id"])
        assert lookup.n_bytes == 500 * 20
        assert (
            "BroadcastHashJoin" in physical_plan(attach(df, lookup))
        ) == is_broadcast


def test_add_position_sorts_strings_in_byte_order(strained):
    texts = [
        f'{prefix}"{n}\\'
        for prefix in ("", "a", "Z", "\N{SNOWMAN}")
        for n in range(200)
    ]
    df = strained.createDataFrame([(text,) for text in texts], "text string")
    numbered_pdf = to_sorted_pandas(add_position(df, "position", "text"), "position")
    assert list(numbered_pdf.position) == list(range(len(texts)))
    assert list(numbered_pdf.text) == sorted(texts, key=str.encode)


def test_mean_rank_matches_pandas_with_many_ties_and_nulls(strained):
    rng = np.random.default_rng(0)
    values = [
        *rng.random(900).tolist(),
        *[0.5] * 700,
        *[None] * 500,
        *[0.0, -0.0] * 200,
    ]
    rows = [(n, n % 30 == 0, value) for n, value in enumerate(values)]
    df = strained.createDataFrame(rows, "id long, key boolean, v double")
    ranked_pdf = to_sorted_pandas(
        add_mean_rank(df, "mean_rank", "v", "key", ["id"]), "id"
    )
    assert_close(ranked_pdf.mean_rank, ranked_pdf.groupby("key").v.rank())


def test_partitions_of_uniform_keys_are_not_coalesced_beyond_row_limit(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "200")
    session.conf.set(TASK_ROWS_SETTING, "100")
    df = session.range(20_000).withColumn("key", F.col("id"))
    partitioned_df = Slices.plan(df, ["key"], ["id"]).spread(df)
    assert (
        max(
            size
            for _, size in partitioned_df.groupBy(F.spark_partition_id())
            .count()
            .collect()
        )
        < 200
    )
