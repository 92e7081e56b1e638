"""Test vectorized features against their window function equivalents."""

from unittest.mock import patch

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pandas.testing import assert_frame_equal

from clickmill.operators import chunks, windows
from clickmill.operators.gaps import prev_click
from clickmill.operators.groups import group_stat
from clickmill.plans.ingest import read_log
from clickmill.plans.matrix import MODEL_FEATURES, build_model_matrix
from clickmill.schema import LOG_ORDER
from tests.compare import physical_plan


@pytest.mark.parametrize(
    "session", ["spark", "strained"], ids=["whole keys", "hot keys"]
)
def test_vectorized_features_match_window_functions(request, session, odd_dir):
    log_df = read_log(request.getfixturevalue(session), odd_dir)
    features = [
        *MODEL_FEATURES,
        prev_click(("ip", "app")),
        group_stat("ip", "os", "count"),
    ]
    with patch.object(windows, "is_small", return_value=False):
        with patch.object(chunks, "_CHUNK_ROWS", 10):
            results = [
                windows.add_features(log_df, features, vectorize)
                for vectorize in (True, False)
            ]
    assert "MapInArrow" in physical_plan(results[0])
    sort_keys = [(name, "ascending") for name in LOG_ORDER]
    actual, expected = (df.toArrow().sort_by(sort_keys).to_pandas() for df in results)
    assert_frame_equal(actual, expected, check_exact=True)


def test_large_matrix_is_sorted_once_per_shuffle(spark, odd_dir):
    with patch.object(windows, "is_small", return_value=False):
        plan = physical_plan(build_model_matrix(read_log(spark, odd_dir)))
    assert plan.count("Exchange hashpartitioning") == plan.count("Sort [") == 2
    assert "Window" not in plan


@settings(deadline=None)
@given(st.lists(st.none() | st.integers(0, 5)), st.integers(1, 6), st.integers(1, 9))
def test_rebatching_bounds_chunk_size_without_splitting_keys(
    keys, batch_rows, chunk_rows
):
    table = pa.table({"key": pa.array(keys, pa.int64())}).sort_by("key")
    rebatched = chunks._rebatch_by_key(
        table.to_batches(batch_rows), ["key"], chunk_rows
    )
    parts = [chunk["key"].to_pylist() for chunk in rebatched]
    assert sum(parts, []) == table["key"].to_pylist()
    assert sum(len(set(part)) for part in parts) == len(set(keys))
    assert all(
        len(part) <= chunk_rows + batch_rows + max(map(part.count, part))
        for part in parts
    )
