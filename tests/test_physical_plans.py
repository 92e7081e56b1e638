"""Test the physical plan properties that job performance depends on."""

import re

import pytest

from clickmill.operators.windows import add_features
from clickmill.plans.ingest import read_log
from clickmill.plans.matrix import MODEL_FEATURES, build_model_matrix
from clickmill.queries import (
    blends,
    encodings,
    gaps,
    groups,
    logs,
    matching,
    metrics,
    samples,
)
from clickmill.sources.scratch import materialize
from tests.compare import physical_plan


def test_model_matrix_uses_two_shuffles_and_eight_sorts(spark, odd_dir):
    plan = physical_plan(build_model_matrix(read_log(spark, odd_dir)))
    assert plan.count("Exchange hashpartitioning") == 2
    assert plan.count("Sort [") == 8
    assert "collect_set" not in plan


def test_hot_keys_use_hash_aggregation(odd_log):
    assert "SortAggregate" not in physical_plan(build_model_matrix(odd_log))


def test_hot_keys_add_one_scan_per_shuffle_group_and_few_exchanges(odd_log):
    """Both shuffle groups have hot keys. The coarse count is excluded because it uses a lookup."""
    window_features = [
        feature for feature in MODEL_FEATURES if feature.name != "app_channel_ce"
    ]
    plan = physical_plan(add_features(materialize(odd_log, "log"), window_features))
    assert plan.count("FileScan") == 3
    assert plan.count("Exchange") <= 8


def test_range_filter_is_pushed_down_to_scan(spark, odd_dir):
    pushed_filters = physical_plan(logs.range_filter(spark, odd_dir)).split(
        "PushedFilters"
    )[1]
    assert "LessThanOrEqual(ip,126413)" in pushed_filters


def test_feature_scan_prunes_unused_columns(spark, odd_dir):
    schemas = re.findall(
        r"ReadSchema: (\S+)", physical_plan(groups.count_encode(spark, odd_dir))
    )
    assert set(schemas) == {"struct<row_id:bigint,ip:bigint,app:int>"}


@pytest.mark.parametrize(
    "query",
    [
        logs.combined_log,
        gaps.next_click_shift,
        gaps.rolling_mean,
        matching.ids_to_log_one_to_one,
        encodings.empirical_encode,
        samples.minibatch_assign,
        blends.rank_normalize,
        metrics.classification_report,
    ],
)
def test_plan_avoids_unpartitioned_windows_cross_joins_and_python_udfs(
    strained, odd_dir, query
):
    plan = physical_plan(query(strained, odd_dir))
    assert not re.search(r"Sort .*\n.*Exchange SinglePartition", plan)
    assert not re.search("CartesianProduct|NestedLoopJoin|EvalPython", plan)
