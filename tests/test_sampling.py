"""Test that samples and shuffles are exactly sized, uniform and independent of storage layout."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from clickmill.queries import samples
from tests.compare import to_sorted_pandas, sql_to_sorted_pandas


@pytest.fixture(scope="module")
def labels(odd_dir) -> pd.Series:
    return (
        sql_to_sorted_pandas("FROM train_log", odd_dir, "row_id")
        .set_index("row_id")
        .is_attributed
    )


@pytest.fixture(scope="module")
def clicks(strained):
    label = (F.col("id") % 400 == 0).cast("int")
    return strained.range(20_000).select(
        F.col("id").alias("row_id"), label.alias("is_attributed")
    )


def assert_uniform(counts: pd.Series) -> None:
    """Assert that the chi-squared statistic is within five standard deviations of its mean."""
    chi_squared = ((counts - counts.mean()) ** 2 / counts.mean()).sum()
    dof = len(counts) - 1
    assert abs(chi_squared - dof) < 5 * np.sqrt(2 * dof)


def test_balanced_sample_is_uniform_and_resampled_each_epoch(strained, odd_dir, labels):
    sample = to_sorted_pandas(
        samples.balanced_sample(strained, odd_dir), "epoch", "is_attributed", "draw"
    )
    assert list(sample.draw) == list(range(20_000)) * 6
    assert list(sample.is_attributed) == list(labels[sample.row_id])
    for label, rows in sample.groupby("is_attributed"):
        assert_uniform(
            rows.row_id.value_counts().reindex(
                labels.index[labels == label], fill_value=0
            )
        )
    first_epoch, second_epoch, _ = sample.row_id.to_numpy().reshape(3, -1)
    assert (first_epoch == second_epoch).mean() < 0.01


def test_stratified_sample_includes_entire_minority_class(strained, odd_dir, labels):
    sample = to_sorted_pandas(
        samples.stratified_sample(strained, odd_dir), "is_attributed", "draw"
    )
    assert list(sample.draw) == list(range(labels.sum())) * 2
    assert sample.row_id.is_unique
    assert list(sample.is_attributed) == list(labels[sample.row_id])
    negative_ids = labels.index[labels == 0]
    positions = negative_ids.get_indexer(sample.row_id[sample.is_attributed == 0])
    assert_uniform(pd.Series(positions * 20 // len(negative_ids)).value_counts())


def test_minibatches_are_full_and_uncorrelated_with_input_order(
    strained, odd_dir, labels
):
    batched = to_sorted_pandas(
        samples.minibatch_assign(strained, odd_dir), "batch", "slot"
    )
    assert list(zip(batched.batch, batched.slot)) == [
        divmod(n, 1024) for n in range(len(labels))
    ]
    assert sorted(batched.row_id) == list(labels.index)
    assert list(batched.is_attributed) == list(labels[batched.row_id])
    assert abs(np.corrcoef(batched.index, batched.row_id.rank())[0, 1]) < 0.05


@pytest.mark.parametrize(
    "query",
    [samples.balanced_sample, samples.stratified_sample, samples.minibatch_assign],
)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []
