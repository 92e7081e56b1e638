"""Test BPE encoding and decoding against the tokenizers library."""

import json
import random
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from clickmill.llm.bpe import read_tables
from clickmill.llm.byte_pairs import TOKEN, Codec
from clickmill.sources.dataset import create_local_dataframe
from tests.llm.corpus import (
    assert_preserves_extra_columns,
    row_multiset,
    documents,
    load_reference_tokenizer,
    edge_case_rows,
)

REFERENCE_TOKENIZER = load_reference_tokenizer()
CODEC = Codec(read_tables(json.loads(REFERENCE_TOKENIZER.to_str())))

# Fragments that exercise pre-tokenization boundaries when concatenated.
EDGE_CASE_FRAGMENTS = [
    *" '\n\tstmd1.é²語😀  \x85\x1c\x00́՘",
    *"re ve ll 's 'S   <|endoftext|> <| the".split(" "),
]


def assert_matches_reference_tokenizer(texts: list[str]):
    ids, offsets = CODEC.encode(pa.array(texts, pa.string()).cast(pa.binary()))
    expected = [
        REFERENCE_TOKENIZER.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == expected
    assert CODEC.decode(ids, offsets) == texts


@settings(max_examples=400, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=12).map("".join),
        max_size=6,
    )
)
def test_word_boundaries_match_reference(texts):
    assert_matches_reference_tokenizer(texts)


@settings(deadline=None)
@given(st.lists(st.text(), max_size=4))
def test_any_unicode_text_round_trips(texts):
    assert_matches_reference_tokenizer(texts)


def test_merges_match_reference_across_word_lengths():
    rng = random.Random(0)
    lengths = [*range(90, 104), 1000, 20_000]
    alphabets = ["a", " ", "=-", "0123456789", "etaoinshr", "é語a"]
    texts = [
        "".join(rng.choices(alphabet, k=n)) for alphabet in alphabets for n in lengths
    ]
    assert_matches_reference_tokenizer(texts)


@settings(deadline=None)
@given(st.lists(st.integers(0, 300) | st.integers(50_200, 50_300)))
def test_decoding_arbitrary_ids_matches_reference(ids):
    decoded = CODEC.decode(np.array(ids, TOKEN), np.array([0, len(ids)]))
    assert decoded == [REFERENCE_TOKENIZER.decode(ids, skip_special_tokens=False)]


def test_edge_case_rows_round_trip(spark, tokenizer):
    expected = Counter()
    for doc_id, text in edge_case_rows():
        ids = REFERENCE_TOKENIZER.encode(text or "", add_special_tokens=False).ids
        expected[doc_id, np.array(ids, TOKEN).tobytes(), len(ids), text or ""] += 1
    assert (
        row_multiset(
            tokenizer.decode(tokenizer.encode(documents(spark, edge_case_rows())))
        )
        == expected
    )


def test_extra_columns_null_ids_and_empty_tables(spark, tokenizer):
    assert_preserves_extra_columns(
        tokenizer.encode, documents(spark, [(1, "a b")]), "n_tokens"
    )
    null_ids_df = create_local_dataframe(spark, [(None,)], "token_ids binary")
    assert_preserves_extra_columns(tokenizer.decode, null_ids_df, "text")
    assert tokenizer.decode(null_ids_df).collect() == [(None, "")]
    assert tokenizer.decode(tokenizer.encode(documents(spark, []))).collect() == []


def test_rejects_unsupported_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        read_tables(
            {**json.loads(REFERENCE_TOKENIZER.to_str()), "normalizer": {"type": "NFC"}}
        )
