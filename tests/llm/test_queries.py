"""Test corpus queries on the sample tables against SQL or Python reference implementations."""

import zlib
from collections import Counter
from hashlib import sha256

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from clickmill.llm import queries
from clickmill.llm.byte_pairs import TOKEN
from clickmill.llm.stages import read_table
from tests.compare import assert_same_rows
from tests.llm import test_suffix_dedup
from tests.llm.corpus import row_multiset, load_reference_tokenizer


@pytest.fixture(scope="module")
def texts(spark, tiny_dir) -> dict[int, str]:
    return dict(
        read_table(spark, tiny_dir, "documents").select("doc_id", "text").collect()
    )


@pytest.fixture(scope="module")
def token_ids(texts) -> dict[int, np.ndarray]:
    encodings = load_reference_tokenizer().encode_batch(
        [*texts.values()], add_special_tokens=False
    )
    return {
        doc_id: np.array(encoding.ids, TOKEN)
        for doc_id, encoding in zip(texts, encodings)
    }


@pytest.mark.parametrize(
    "name", ["phrase_dedup", "line_dedup", "jaccard_groups", "vector_groups"]
)
def test_query_matches_reference_sql(spark, tiny_dir, name):
    with duckdb.connect() as connection:
        for table in ("documents", "embeddings"):
            connection.read_parquet(f"{tiny_dir}/{table}.parquet").create_view(table)
        expected = pa.table(
            connection.sql(getattr(queries, f"{name.upper()}_SQL")).arrow()
        )
    assert_same_rows(getattr(queries, name)(spark, tiny_dir), expected)


def test_span_dedup_hashes_retained_bytes(spark, tiny_dir, texts):
    expected = Counter(
        (*counts, len(spans), sha256(retained).hexdigest())
        for *counts, spans, retained in test_suffix_dedup.brute_force_span_removal(
            [*texts.items()], 200
        )
    )
    assert row_multiset(queries.span_dedup(spark, tiny_dir)) == expected


def test_token_round_trip_hashes_ids_and_text(spark, tiny_dir, texts, token_ids):
    expected = Counter(
        (
            doc_id,
            len(ids),
            sha256(ids).hexdigest(),
            sha256(texts[doc_id].encode()).hexdigest(),
        )
        for doc_id, ids in token_ids.items()
    )
    assert row_multiset(queries.token_round_trip(spark, tiny_dir)) == expected


def test_packing_checksums_all_tokens_and_has_high_utilization(
    spark, tiny_dir, token_ids
):
    chunks = queries.sequence_packing(spark, tiny_dir).collect()
    for chunk in chunks:
        ids = np.append(token_ids[chunk.doc_id], 2).astype(TOKEN)
        assert chunk.ids_crc32 == zlib.crc32(
            ids[chunk.start : chunk.start + chunk.length]
        )
    n_tokens = sum(len(ids) + 1 for ids in token_ids.values())
    assert sum(chunk.length for chunk in chunks) == n_tokens
    assert len({chunk.sequence_id for chunk in chunks}) < 1.03 * n_tokens / 1024
