"""Test encoders against hand-computed results, before and after a save/load round trip."""

import pytest
from clickmill.encoders.vocabulary import Vocabulary
from tests.compare import to_sorted_pandas


@pytest.fixture(scope="module")
def train(spark):
    clicks = [
        (1, 9, 0),
        (1, 9, 0),
        (2, 9, 1),
        (1, 20, 1),
        (1, 9, 0),
        (2, 20, 0),
        (3, 30, 1),
    ]
    return spark.createDataFrame(clicks, "ip long, app int, is_attributed int")


@pytest.fixture(scope="module")
def later(spark):
    clicks = [(1, 9), (2, 20), (3, 30), (4, 40), (5, None)]
    return spark.createDataFrame(clicks, "ip long, app int")


def test_saved_vocabulary_collapses_rare_values_by_column_threshold(
    spark, train, later, tmp_path
):
    Vocabulary.fit(train, ["ip", "app"], {"ip": 2, "app": 1}).save(str(tmp_path))
    vocabulary = Vocabulary.load(spark, str(tmp_path))
    df = later.withColumn("id", later.ip)
    collapsed, encoded = (
        to_sorted_pandas(f(df), "id") for f in (vocabulary.collapse, vocabulary.encode)
    )
    assert (list(collapsed.ip), list(collapsed.app)) == (
        [1, -1, -1, -1, -1],
        [9, 20, -1, -1, -1],
    )
    assert (list(encoded.ip), list(encoded.app)) == ([1, 0, 0, 0, 0], [1, 2, 0, 0, 0])
    names = to_sorted_pandas(vocabulary.indicators(), "slot").name
    assert list(names) == ["ip_-1", "ip_1", "app_-1", "app_9", "app_20"]


def test_one_hot_columns_match_one_hot_vector(train, later):
    vocabulary = Vocabulary.fit(train, ["app"])
    slots_df = vocabulary.one_hot(later)
    columns = to_sorted_pandas(vocabulary.slots_to_columns(slots_df), "ip").drop(
        columns="ip"
    )
    vectors = vocabulary.slots_to_vector(slots_df).orderBy("ip").collect()
    expected = [[1, 0, 0], [0, 1, 0], [0, 0, 1], [0, 0, 0], [0, 0, 0]]
    assert list(columns) == ["app_9", "app_20", "app_30"]
    assert (
        columns.to_numpy().tolist()
        == [list(row.features) for row in vectors]
        == expected
    )
