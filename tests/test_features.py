"""Test per-click features against hand-computed results and pandas."""

from datetime import datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from clickmill.functions.reducers import REDUCERS, GroupReducer, SequenceReducer
from clickmill.operators import gaps
from clickmill.operators.groups import GROUP_REDUCERS, count_encode, group_stat
from clickmill.operators.log import combine_logs
from clickmill.operators.rolling import (
    SPAN_REDUCERS,
    RollingStat,
    add_rolling,
    next_hour_count,
    span_stat,
)
from clickmill.operators.windows import add_features
from clickmill.schema import LOG_ORDER, TIME_ORDER
from tests.compare import assert_close, to_sorted_pandas


@pytest.fixture(scope="module")
def example(spark):
    """Build a small click log that covers ordering edge cases.

    Rows 1 and 3 share a timestamp, row 4 is past midnight, row 5 arrives late and row 6 is the
    only click for its IP.
    """
    clicks = [
        (0, 1, 10, datetime(2017, 11, 8, 22, 59, 50)),
        (1, 1, 10, datetime(2017, 11, 8, 23, 0, 0)),
        (2, 2, 10, datetime(2017, 11, 8, 23, 0, 0)),
        (3, 1, 20, datetime(2017, 11, 8, 23, 0, 0)),
        (4, 1, 10, datetime(2017, 11, 9, 0, 0, 20)),
        (5, 2, 20, datetime(2017, 11, 8, 22, 59, 30)),
        (6, 3, 30, datetime(2017, 11, 9, 0, 1, 0)),
    ]
    schema = "row_id long, ip long, app int, click_time timestamp_ntz"
    return combine_logs(spark.createDataFrame(clicks, schema))


def test_features_match_hand_computed_values(example):
    sentinel_gaps = [
        np.float32(3_000_000_000 - t) for t in (1510185620, 1510181970, 1510185660)
    ]
    expected = {
        gaps.next_click("ip"): [10, 0, -30, 3620, *sentinel_gaps],
        gaps.prev_click("ip"): [-1, 10, -1, 0, 3620, -30, -1],
        gaps.prev_delta("ip"): [1e10, 10, 30, 0, 3620, 1e10, 1e10],
        count_encode("ip"): [4, 4, 2, 4, 4, 2, 1],
        count_encode(()): [7, 7, 7, 7, 7, 7, 7],
        group_stat("ip", "app", "cumcount"): [0, 1, 0, 2, 3, 1, 0],
        group_stat("ip", "app", "nunique"): [2, 2, 2, 2, 2, 2, 1],
        group_stat("ip", "ip", "nunique"): [1, 1, 1, 1, 1, 1, 1],
        next_hour_count("ip"): [2, 0, 0, 0, 0, 1, 0],
        next_hour_count("ip", rollover=True): [2, 1, 0, 1, 0, 1, 0],
    }
    result = to_sorted_pandas(add_features(example, list(expected)), "row_id")
    for feature, values in expected.items():
        assert list(result[feature.name]) == values, feature.name


def test_median_imputation_matches_hand_computed_values(example):
    imputed_df = gaps.add_next_gap_median(
        gaps.add_next_click_median(example, "ip"), "ip"
    )
    result = to_sorted_pandas(imputed_df, "row_id")
    assert list(result.ip_nextClick2) == [10, 0, 30, 3620, 10, 30, -1]
    assert list(result.ip_td2) == [10, 0, -30, 3620, 10, -30, -1]


@pytest.mark.parametrize("coarse", [False, True])
def test_group_reducers_match_pandas(odd_log, odd_frame, coarse):
    targets = {"prod": "is_attributed"}
    features = {
        reducer: group_stat(
            ("ip", "device"), targets.get(reducer, "channel"), reducer, coarse
        )
        for reducer in GROUP_REDUCERS
    }
    result = to_sorted_pandas(
        add_features(odd_log, list(features.values())), *LOG_ORDER
    )
    groups = odd_frame.groupby(["ip", "device"], dropna=False)
    for reducer, feature in features.items():
        options = {"min_count": 1} if reducer in ("sum", "prod") else {}
        pandas_reducer = pd.Series.kurt if reducer == "kurt" else reducer
        expected = groups[targets.get(reducer, "channel")].transform(
            pandas_reducer, **options
        )
        assert_close(result[feature.name], expected)


@pytest.mark.parametrize(("size", "min_periods"), [(1, None), (4, None), (130, 3)])
def test_rolling_reducers_match_pandas(odd_log, odd_frame, size, min_periods):
    stats = [RollingStat("os", reducer, size, min_periods) for reducer in REDUCERS]
    result = to_sorted_pandas(add_rolling(odd_log, "ip", stats), *LOG_ORDER)
    windows = (
        odd_frame.sort_values(list(TIME_ORDER))
        .groupby("ip")
        .os.rolling(size, min_periods)
    )
    reference_reducers = {
        "count": lambda values: len(values),
        "nunique": lambda values: len(set(values)),
        "prod": np.prod,
        "skew": _skew,
        "kurt": _kurtosis,
        "quantile": np.median,
        "std": _sample_stddev,
        "sem": lambda values: _sample_stddev(values) / np.sqrt(len(values)),
    }
    for stat in stats:
        if reduce_fn := reference_reducers.get(stat.reducer):
            expected = windows.apply(
                lambda x, f: f(x[~np.isnan(x)]), raw=True, args=(reduce_fn,)
            )
        elif stat.reducer == "size":
            expected = windows.apply(len, raw=True)
        else:
            expected = windows.agg(stat.reducer)
        assert_close(result[stat.name("ip")], expected.droplevel(0).sort_index(), 1e-6)


def _sample_stddev(values: np.ndarray) -> float:
    return values.std(ddof=1) if len(values) > 1 else np.nan


def _kurtosis(values: np.ndarray) -> float:
    return pd.Series(values).kurt()


def _skew(values: np.ndarray) -> float:
    n, centred = len(values), values - values.mean()
    if n < 3 or not centred.any():
        return np.nan if n < 3 else 0.0
    return (
        (centred**3).mean()
        / (centred**2).mean() ** 1.5
        * np.sqrt(n * (n - 1))
        / (n - 2)
    )


def test_span_reducers_match_brute_force(odd_log, odd_frame):
    features = {
        reducer: span_stat("app", 600, "os", reducer) for reducer in SPAN_REDUCERS
    }
    result = to_sorted_pandas(
        add_features(odd_log, list(features.values())), *LOG_ORDER
    )
    non_null = odd_frame.dropna(subset="os")
    apps, times, values = (non_null[name].to_numpy() for name in ("app", "t", "os"))
    spans = [
        values[(apps == app) & (times > t - 600) & (times <= t)]
        for app, t in zip(odd_frame.app, odd_frame.t)
    ]
    assert_close(result[features.pop("count").name], list(map(len, spans)))
    for reducer, feature in features.items():
        expected = [getattr(span, reducer)() if len(span) else np.nan for span in spans]
        assert_close(result[feature.name], expected)


def test_supports_pandas_udfs_as_reducers(odd_log, odd_frame):
    @F.pandas_udf("double")
    def weighted_mean(values: pd.Series, counts: pd.Series) -> float:
        return np.average(values, weights=counts)

    @F.pandas_udf("double")
    def window_delta(windows: pd.Series) -> pd.Series:
        return windows.map(lambda values: float(values[-1] - values[0]))

    means_df = add_features(
        odd_log, [group_stat("ip", "os", GroupReducer("own", weighted_mean))]
    )
    assert_close(
        to_sorted_pandas(means_df, *LOG_ORDER).ip_os_own,
        odd_frame.groupby("ip").os.transform("mean"),
    )
    deltas_df = add_rolling(
        odd_log, "ip", [RollingStat("app", SequenceReducer("rise", window_delta), 3)]
    )
    expected = (
        odd_frame.sort_values(list(TIME_ORDER)).groupby("ip").app.diff(2).sort_index()
    )
    assert_close(to_sorted_pandas(deltas_df, *LOG_ORDER).ip_rolling3_app_rise, expected)


def test_invalid_features_raise_descriptive_errors(example):
    with pytest.raises(ValueError, match="unknown reducer 'avg'"):
        group_stat("ip", "app", "avg")
    with pytest.raises(ValueError, match="lacks the column.* os"):
        add_features(example, [count_encode("os")])
    with pytest.raises(ValueError, match="new and distinct"):
        add_features(example, [count_encode("ip").named("app")])
