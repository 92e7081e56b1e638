"""Check reports against hand-computed results for five clicks, and verify encoding job outputs."""

from datetime import datetime

import pandas as pd
import pytest

from clickmill.plans.ingest import read_log
from clickmill.plans.network_inputs import (
    store_embedding_inputs,
    store_one_hot_by_type,
    store_one_hot_inputs,
)
from clickmill.queries import blends, encodings, features, metrics
from clickmill.schema import TABLE_SCHEMAS
from clickmill.sources.dataset import read_input
from clickmill.sources.tables import SnapshotTable
from tests import odd_tables
from tests.compare import assert_same_rows


def at(hour: int, second: int = 0) -> datetime:
    return datetime(2017, 11, 9, hour, 0, second)


# row_id, ip, app, device, os, channel, click_time, attributed_time, is_attributed
CLICKS = [
    (1, 1, 3, None, 9, 1, at(4), None, 0),
    (2, 1, 3, 1, 10, 1, at(4, 10), None, 1),
    (3, 1, 20, 1, None, 1, at(5), None, 0),
    (4, 0, 3, 1, 9, 2, at(5), None, 1),
    (5, 2, 3, 1, 9, 1, at(7), None, 0),
]
RUNS = {
    "A": {1: 0.1, 2: 0.2, 3: 0.3},
    "B": {1: 0.9, 2: 0.5, 3: None},
    "a": {1: 0.1, 2: 0.7, 8: 0.3, 9: 0.3},
}
MODELS = {
    "a": [(1, 0.2), (2, 0.2), (2, 0.2), (3, 0.1), (4, 0.9), (5, 0.95), (9, 0.5)],
    "b": [(1, 0.8), (2, 0.9), (3, None), (4, 0.1)],
}
FILES = {
    "train_ip_app_ce.csv": [1, None, 2, 3, 4],
    "test_bid.csv": [1],
    "Train.csv": [0] * 5,
}
TABLES = {
    "train_log": CLICKS,
    "supplement_log": [(1, 70, 0, 3, 1, 9, 2, at(8)), (2, 71, 0, 7, 1, 9, 1, at(8))],
    "score_requests": [(click_id, 0, 3, 1, 9, 2, at(8)) for click_id in (1, 2, 2, 3)],
    "run_scores": [
        (key, name, score) for name, run in RUNS.items() for key, score in run.items()
    ],
    "holdout_scores": [
        (key, name, score) for name, scores in MODELS.items() for key, score in scores
    ],
    "feature_lines": [
        (name, *line) for name, values in FILES.items() for line in enumerate(values)
    ],
}

EXPECTED = {
    features.feature_catalog: [
        ("Train.csv", None, "Train", "", 5, 0, True),
        ("test_bid.csv", "test", "bid", "test", 1, 0, False),
        ("train_ip_app_ce.csv", "train", "ip_app_ce", "train,ip,app", 5, 1, True),
    ],
    blends.score_file_check: [
        ("A", 3, 0, 0, 0, True),
        ("B", 3, 1, 0, 0, False),
        ("a", 4, 0, 1, 2, False),
    ],
    # IDs 1 and 2 tie in the first blend, at 1/3 + 2/3.
    blends.blend_of_blends: [
        (1, (1.5 / 3 + 1 / 4) / 2),
        (2, (1.5 / 3 + 4 / 4) / 2),
        (3, None),
    ],
    metrics.auc_by_hour_set: [
        ("a", "all", 4, 2, 3.5 / 4),
        ("a", "first", 2, 1, 0.5),
        ("a", "rest", 2, 1, 1.0),
        ("b", "all", 3, 2, 0.5),
        ("b", "first", 2, 1, 1.0),
        ("b", "rest", 1, 1, None),
    ],
    # Clicks 1, 2 and 4 are scored by both models, with rank sums of 3.5, 4.5 and 4.
    metrics.blend_holdout_auc: [
        ("a", "a", 5, 3.5 / 6),
        ("a", "b", 3, 1.0),
        ("b", "b", 3, 0.5),
    ],
    metrics.feature_auc_screen: [
        ("app_channel_ce", 3 / 6),
        ("ip_app_ce", 5 / 6),
        ("ip_app_nextClick", 4 / 6),
        ("ip_app_nunique", 4 / 6),
        ("ip_os_cumcount", 3 / 6),
    ],
    encodings.one_hot_auto: [
        ("app_device_20_1_", 4, "app_device", 1),
        ("app_device_3_1_", 5, "app_device", 3),
        ("app_device_3_nan_", 6, "app_device", 1),
        ("ip", 0, "ip", 4),
        ("is_attributed", 1, "is_attributed", 2),
        ("os_10", 3, "os", 1),
        ("os_9", 2, "os", 3),
    ],
}


def write(tables: dict[str, list[tuple]], folder) -> str:
    pdfs_by_table = {
        name: pd.DataFrame(rows, columns=TABLE_SCHEMAS[name].names, dtype=object)
        for name, rows in tables.items()
    }
    return odd_tables.write(pdfs_by_table, folder)


@pytest.fixture(scope="module")
def worked_dir(tmp_path_factory) -> str:
    return write(TABLES, tmp_path_factory.mktemp("worked"))


@pytest.fixture(scope="module")
def results(ahead, spark, worked_dir):
    return ahead(lambda query: sorted(query(spark, worked_dir).collect()))


@pytest.mark.parametrize("query", EXPECTED)
def test_report_matches_hand_computed_result(results, query):
    assert [*map(tuple, results[query].result())] == [
        *map(pytest.approx, EXPECTED[query])
    ]


def test_embeddings_pool_rare_categories_with_at_most_100_rows(spark, tmp_path):
    """Channel 2 has 100 rows and is pooled; os 10 and hour 5 have 101 and are not."""
    input_dir = write(
        {"train_log": CLICKS + [CLICKS[1]] * 100 + [CLICKS[3]] * 99}, tmp_path
    )
    assert sorted(encodings.embedding_spec(spark, input_dir).collect()) == [
        ("app", 2, 2, 20),
        ("channel", 2, 2, 20),
        ("click_hour", 3, 3, 3),
        ("device", 1, 2, 20),
        ("os", 2, 3, 20),
    ]


@pytest.mark.parametrize(
    ("pool_up_to", "names"),
    [(None, "app_3 app_7 app_20 os_9 os_10"), (1, "app_-1 app_3 os_-1 os_9")],
)
def test_indicator_names_are_stored_in_order(
    spark, worked_dir, tmp_path, pool_up_to, names
):
    store_one_hot_inputs(
        read_log(spark, worked_dir), str(tmp_path), ["app", "os"], pool_up_to
    )
    indicators_df = (
        SnapshotTable(spark, f"{tmp_path}/indicators").read().select("slot", "name")
    )
    assert sorted(indicators_df.collect()) == [*enumerate(names.split())]


def test_embedding_vocabulary_sizes_and_dimensions_are_stored(
    spark, worked_dir, tmp_path
):
    store_embedding_inputs(read_log(spark, worked_dir), str(tmp_path), pool_up_to=1)
    assert sorted(SnapshotTable(spark, f"{tmp_path}/embeddings").read().collect()) == [
        ("app", 2, 20),
        ("channel", 2, 20),
        ("click_hour", 3, 3),
        ("device", 2, 20),
        ("os", 2, 20),
    ]


def test_one_hot_encoding_passes_through_non_categorical_columns(
    spark, worked_dir, tmp_path
):
    input_df = read_input(spark, worked_dir, "train_log").selectExpr(
        "click_time", "ip = 1 AS is_one"
    )
    expected_passthrough = [
        ("click_time", 0, "click_time", 5),
        ("is_one", 1, "is_one", 3),
    ]
    assert (
        sorted(store_one_hot_by_type(input_df, f"{tmp_path}/plain").collect())
        == expected_passthrough
    )
    assert_same_rows(SnapshotTable(spark, f"{tmp_path}/plain/clicks").read(), input_df)
    metadata_df = store_one_hot_by_type(
        input_df.selectExpr("*", "'x' AS tag"), f"{tmp_path}/tagged"
    )
    assert sorted(metadata_df.collect()) == [
        *expected_passthrough,
        ("tag_x", 2, "tag", 5),
    ]
