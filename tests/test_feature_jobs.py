"""Test the persisted output and rerun behaviour of the feature, matrix and fold jobs."""

from pathlib import Path

import pandas as pd
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from clickmill.defaults import CROSS_VALIDATION_BOUNDS, HOLDOUT_BOUNDS
from clickmill.operators.folds import expanding_folds
from clickmill.operators.gaps import next_click
from clickmill.operators.groups import count_encode, group_stat
from clickmill.operators.log import split_rows
from clickmill.operators.windows import add_features
from clickmill.plans.features import (
    IncrementalFeatures,
    build_feature,
    build_unsplit_feature,
    build_missing_features,
)
from clickmill.plans.ingest import read_log
from clickmill.plans.matrix import load_or_assemble_matrix, load_or_build_model_matrix
from clickmill.sources.dataset import read_input
from clickmill.sources.feature_store import FeatureStore
from tests.compare import (
    assert_close,
    assert_same_rows,
    executed_plans,
    to_sorted_pandas,
)
from tests.faults import SimulatedCrash, stop_before_commit


@pytest.fixture(scope="module")
def log(spark, odd_dir):
    return read_log(spark, odd_dir)


@pytest.fixture(scope="module")
def train(spark, odd_dir):
    return read_input(spark, odd_dir, "train_log")


def make_unreadable(df):
    """Return a DataFrame with the same schema that raises an error when evaluated."""
    return df.where(F.assert_true(F.col("row_id") == 1).isNull())


def test_rerun_overwrites_only_the_target_feature(spark, log, tmp_path):
    ip_feature_files = build_feature(log, "ip", str(tmp_path)).inputFiles()
    build_feature(log, ("ip", "app"), str(tmp_path))
    subset_df = log.where("app = 3")
    assert (
        build_feature(subset_df, ("ip", "app"), str(tmp_path)).count()
        == subset_df.count()
    )
    store = FeatureStore(spark, str(tmp_path))
    assert store.features() == ["ip_app_nextClick", "ip_nextClick"]
    assert any(tmp_path.glob("**/part=train_ip_app_nextClick/*.parquet"))
    assert sorted(store.read_splits("ip_nextClick").inputFiles()) == sorted(
        ip_feature_files
    )


def test_interrupted_rerun_preserves_committed_values_in_both_splits(
    spark, log, tmp_path
):
    store = FeatureStore(spark, str(tmp_path))
    store.write_splits(log.withColumn("version", F.lit(1)), ["version"])
    with stop_before_commit("version"), pytest.raises(SimulatedCrash):
        store.write_splits(log.withColumn("version", F.lit(2)), ["version"])
    assert len([*tmp_path.glob("**/*.done")]) == 1
    stored_df = store.read_splits("version").select("split", "version").distinct()
    assert sorted(stored_df.collect()) == [("test", 1), ("train", 1)]


def test_attach_keeps_one_row_per_click_and_rejects_duplicate_columns(
    spark, log, tmp_path
):
    store = FeatureStore(spark, str(tmp_path))
    clicks_df = split_rows(log, "test").select("row_id")
    store.write_splits(log.withColumn("bid", F.lit(1)), ["bid"])
    store.write_map(
        clicks_df.withColumn("click_id", F.explode(F.lit([7, 8]))), "click_id", "test"
    )
    assert_same_rows(
        store.attach(clicks_df, "test"), clicks_df.withColumn("bid", F.lit(1))
    )
    assert (
        store.attach(clicks_df, "test", ["click_id"]).count() == 2 * clicks_df.count()
    )
    with pytest.raises(ValueError, match="bid would occur twice"):
        store.attach(clicks_df.withColumn("BID", F.lit(0)), "test")


def test_export_writes_one_line_per_click_in_row_order(spark, log, tmp_path):
    store = FeatureStore(spark, f"{tmp_path}/store")
    store.write_splits(log, ["os"])
    path = Path(store.export("os", "train", str(tmp_path)))
    exported = pd.concat(map(pd.read_csv, sorted(path.glob("part-*"))))
    assert (path.name, list(exported)) == (
        "train_os.csv",
        ["os"],
    ) and exported.os.hasnans
    assert_close(exported.os, to_sorted_pandas(split_rows(log, "train"), "row_id").os)


@pytest.mark.parametrize(
    ("keys", "target", "reducer"),
    [("id", "os", "mean"), ("ip", "so", "mean"), ("ip", "os", "avg")],
)
def test_unknown_column_or_reducer_raises_before_writing(
    train, tmp_path, keys, target, reducer
):
    with pytest.raises(ValueError):
        build_unsplit_feature(train, keys, target, reducer, str(tmp_path))
    assert not any(tmp_path.iterdir())


def test_restart_builds_only_missing_and_uncommitted_features(spark, log, tmp_path):
    features = [next_click("ip"), count_encode("ip"), count_encode("os")]
    store = FeatureStore(spark, str(tmp_path))
    with stop_before_commit("ip_ce"), pytest.raises(SimulatedCrash):
        build_missing_features(log, features, store, per_step=1)
    assert store.features() == ["ip_nextClick"]
    assert build_missing_features(log, features, store) == ["ip_ce", "os_ce"]
    assert build_missing_features(make_unreadable(log), features, store) == []
    assert store.read_splits("ip_ce").count() == log.count()


def test_incremental_features_match_full_rebuild_after_crash_and_replay(
    odd_log, tmp_path
):
    features = [group_stat("ip", "os", "nunique"), next_click(("ip", "device"))]
    store = IncrementalFeatures(odd_log.sparkSession, str(tmp_path), features)
    store.merge(split_rows(odd_log, "train"))
    before_crash = store.read().toArrow()
    with stop_before_commit("changes"), pytest.raises(SimulatedCrash):
        store.merge(odd_log)
    assert_same_rows(store.read(), before_crash)

    assert store.merge(odd_log.where("row_id % 2 = 0"))
    assert store.merge(odd_log)
    merged = store.read().toArrow()
    assert not store.merge(odd_log)
    assert_same_rows(store.read(), merged)
    actual = merged.drop_columns("outcome")
    assert_same_rows(
        actual, add_features(odd_log, features).select(*actual.column_names)
    )


def test_saved_matrices_are_read_instead_of_rebuilt(
    spark, log, train, odd_dir, tmp_path
):
    with pytest.raises(PySparkException):
        load_or_build_model_matrix(spark, f"{tmp_path}/a", make_unreadable(log))
    matrix_df = load_or_build_model_matrix(spark, f"{tmp_path}/a", log)
    assert "attributed_time" not in matrix_df.columns
    assert_same_rows(
        load_or_build_model_matrix(spark, f"{tmp_path}/a", make_unreadable(log)),
        matrix_df,
    )

    lines_df = read_input(spark, odd_dir, "feature_lines")
    matrix_df = load_or_assemble_matrix(train, lines_df, "train", f"{tmp_path}/b")
    assert matrix_df.columns[-3:] == ["hour", "day", "channel_bid"]
    assert_same_rows(
        load_or_assemble_matrix(
            make_unreadable(train), lines_df, "train", f"{tmp_path}/b"
        ),
        matrix_df,
    )


@pytest.mark.parametrize("bounds", [HOLDOUT_BOUNDS[:1], HOLDOUT_BOUNDS[::-1]])
def test_fold_bounds_must_be_ascending(bounds):
    with pytest.raises(ValueError, match="ascending"):
        expanding_folds(bounds)


def test_merge_computes_and_writes_features_with_one_shuffle(spark, log, tmp_path):
    store = IncrementalFeatures(spark, str(tmp_path), [next_click("ip")])
    write_plan = executed_plans(spark, lambda: store.merge(log))[-1]
    assert write_plan.split("Initial Plan")[0].count("Exchange") == 1
    assert store.read().count() == log.count()
