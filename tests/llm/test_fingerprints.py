"""Test MinHash similarity estimates against exact Jaccard similarities."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickmill.llm.fingerprints import MinHash, add_fingerprints
from clickmill.sources.dataset import create_local_dataframe
from tests.compare import physical_plan
from tests.llm.corpus import assert_preserves_extra_columns, documents, generate_text


def estimate_similarities(spark, pairs, minhash: MinHash = MinHash()) -> np.ndarray:
    df = create_local_dataframe(spark, pairs, "a string, b string")
    fingerprints = df.select(
        F.transform(F.array("a", "b"), minhash.fingerprint).alias("both")
    )
    pair = F.col("both")
    return np.array(
        fingerprints.select(minhash.likeness(pair[0], pair[1])).collect()
    ).ravel()


def make_overlapping_texts(seed: int, n_shingles: int, shift: int) -> tuple[str, str]:
    """Return two texts with Jaccard similarity (n_shingles - shift) / (n_shingles + shift)."""
    words = [f"s{seed}w{i}" for i in range(n_shingles + 4 + shift)]
    return " ".join(words[: n_shingles + 4]), " ".join(words[shift:])


@pytest.mark.parametrize("bits", [1, 4])
def test_estimates_are_unbiased_across_bin_occupancies(spark, bits):
    cases = [(3, 1), (12, 4), (90, 10), (90, 60), (1500, 500)]
    pairs = [
        make_overlapping_texts(seed, *case) for case in cases for seed in range(300)
    ]
    estimates = estimate_similarities(spark, pairs, MinHash(bits=bits)).reshape(
        len(cases), -1
    )
    exact = [(size - shift) / (size + shift) for size, shift in cases]
    np.testing.assert_allclose(estimates.mean(axis=1), exact, atol=0.03)
    # With few shingles, an occasional bin collision causes outliers, so bound the 90th percentile.
    errors = np.quantile(np.abs(estimates.T - exact), 0.9, axis=0)
    assert errors.max() < 2.1 * 0.5 / np.sqrt(MinHash.n_bins) / (1 - 2**-bits)


def test_unrelated_short_texts_have_near_zero_similarity(spark):
    estimates = estimate_similarities(spark, [(f"a{i}", f"b{i}") for i in range(200)])
    assert estimates.min() == 0 and estimates.max() < 0.08


def test_text_is_normalized_and_not_truncated(spark):
    prefix = generate_text(1, 30_000)
    equivalent = [
        ("One two\tthree", " one  TWO\nthree "),
        (None, ""),
        ("", " \n"),
        (prefix, prefix),
    ]
    different = [
        ("", "word"),
        (
            f"{prefix} {generate_text(2, 30_000)}",
            f"{prefix} {generate_text(3, 30_000)}",
        ),
    ]
    estimates = estimate_similarities(spark, equivalent + different)
    assert estimates[:4].tolist() == [1] * 4
    np.testing.assert_allclose(estimates[4:], [0, 1 / 3], atol=0.1)


def test_every_row_gets_packed_fingerprint_without_udfs(spark):
    docs = documents(spark, [(1, "a b"), (1, "a b"), (None, None)]).repartition(2)
    result = add_fingerprints(docs)
    fingerprints = [row.fingerprint for row in result.collect()]
    assert [len(bytes.fromhex(fp)) for fp in fingerprints] == [128] * 3 and len(
        set(fingerprints)
    ) == 2
    assert not any(
        keyword in physical_plan(result) for keyword in ("Python", "Pandas", "Arrow")
    )
    assert (
        result.select(MinHash().likeness(F.col("fingerprint"), F.lit(None))).first()[0]
        is None
    )


def test_extra_columns_empty_tables_and_invalid_settings(spark):
    assert_preserves_extra_columns(
        add_fingerprints, documents(spark, [(1, "a b")]), "fingerprint"
    )
    assert add_fingerprints(documents(spark, [])).collect() == []
    with pytest.raises(ValueError, match="power of two"):
        MinHash(n_bins=100)
