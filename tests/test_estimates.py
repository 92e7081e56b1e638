"""Test that approximate queries stay within their error bounds and hashes are reproducible."""

import math

import numpy as np
import pytest
import xxhash

from clickmill.operators.sketches import CountSketch
from clickmill.queries import blends, estimates, groups, metrics
from clickmill.schema import LOG_ORDER
from tests.compare import to_sorted_pandas, sql_to_sorted_pandas


def test_approx_counts_never_undercount_and_rarely_exceed_error_bound(
    strained, odd_dir, odd_frame
):
    keys = ["ip", "app", "os"]
    joined = odd_frame.merge(
        to_sorted_pandas(estimates.approx_count_encode(strained, odd_dir)),
        validate="1:1",
    )
    overcount = joined.ip_app_os_ce - joined.groupby(keys, dropna=False).ip.transform(
        "size"
    )
    assert len(joined) == len(odd_frame)
    assert overcount.min() >= 0
    assert (
        overcount[~joined.duplicated(keys)] <= math.ceil(len(joined) / 100_000)
    ).mean() >= 0.99


def test_count_sketch_respects_size_and_error_bounds_under_collisions(
    odd_log, odd_frame
):
    sketch = CountSketch(("ip", "os"), width=256, depth=3)
    counters_df = sketch.summarize(odd_log)
    estimated = to_sorted_pandas(
        sketch.add_estimate(odd_log, counters_df), *LOG_ORDER
    ).ip_os_ce
    overcount = estimated - odd_frame.groupby(["ip", "os"], dropna=False).ip.transform(
        "size"
    )
    assert counters_df.count() <= 3 * 256
    assert overcount.min() >= 0
    assert (overcount <= 5 * len(odd_frame) / 256).mean() >= 0.99


def test_merged_sketches_estimate_distinct_ip_counts(spark, small_dir):
    keys = ("app", "channel")
    exact = sql_to_sorted_pandas(
        """SELECT app, channel, count(*) AS n_rows, count(DISTINCT ip) AS n_ips
           FROM (FROM train_log UNION ALL BY NAME FROM supplement_log) GROUP BY ALL""",
        small_dir,
        *keys,
    )
    result = to_sorted_pandas(estimates.approx_group_nunique(spark, small_dir), *keys)
    assert result[[*keys, "n_rows"]].equals(exact[[*keys, "n_rows"]])
    error = (result.app_channel_ip_nunique - exact.n_ips).abs()
    assert (error <= np.maximum(1, 0.05 * exact.n_ips)).all()


def test_approx_gap_median_is_within_rank_tolerance(strained, odd_dir, odd_frame):
    gaps = odd_frame.sort_values("t").groupby(["ip", "app"]).t.diff().sort_index()
    result = to_sorted_pandas(estimates.approx_gap_median(strained, odd_dir), "app")
    assert list(result.app) == sorted(set(odd_frame.app))
    for app, n_gaps, median in result.itertuples(index=False):
        app_gaps = gaps[(odd_frame.app == app) & (gaps <= 10**9)]
        assert n_gaps == len(app_gaps)
        assert min((app_gaps <= median).mean(), (app_gaps >= median).mean()) >= 0.49


@pytest.mark.parametrize("tables", ["odd_dir", "small_dir"])
def test_approx_rank_blend_matches_exact_within_tolerance(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    result = to_sorted_pandas(blends.approx_rank_blend(spark, data_dir), "click_id")
    exact = sql_to_sorted_pandas(blends.RANK_BLEND_SQL, data_dir, "click_id")
    assert list(result.click_id) == list(exact.click_id)
    np.testing.assert_allclose(
        result.is_attributed, exact.is_attributed, rtol=0, atol=0.002
    )


def test_approx_rank_blend_reads_all_score_files_in_one_scan(spark, small_dir, capsys):
    blends.approx_rank_blend(spark, small_dir).explain()
    assert capsys.readouterr().out.count("FileScan") == 1


@pytest.mark.parametrize("tables", ["odd_dir", "small_dir"])
def test_approx_auc_matches_exact_within_tolerance(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    result = to_sorted_pandas(metrics.approx_roc_auc(spark, data_dir), "model")
    exact = sql_to_sorted_pandas(metrics.CLASSIFICATION_REPORT_SQL, data_dir, "model")
    assert list(result.n_positive) == list(exact.n_positive)
    assert list(result.n_negative) == list(exact.n_rows - exact.n_positive)
    np.testing.assert_allclose(result.auc, exact.auc, rtol=0, atol=0.002)


def test_hash_buckets_depend_only_on_key_string(spark, odd_dir, odd_frame):
    codes = odd_frame[["ip", "app", "device", "os"]].map(lambda code: f"{code:.0f}_")
    result = to_sorted_pandas(groups.hash_bucket(spark, odd_dir)).set_index(
        "ip_app_device_os"
    )
    assert result.n_rows.to_dict() == codes.sum(axis=1).value_counts().to_dict()
    assert list(result.bucket) == [
        xxhash.xxh64_intdigest(key, seed=42) % 2**26 for key in result.index
    ]


@pytest.mark.parametrize(
    "query",
    [
        estimates.approx_count_encode,
        estimates.approx_group_nunique,
        estimates.approx_gap_median,
        blends.approx_rank_blend,
        metrics.approx_roc_auc,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []
