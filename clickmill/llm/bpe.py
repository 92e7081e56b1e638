"""Shuffle-free byte-level BPE encoding and decoding for DataFrames.

Token ids are stored in `token_ids`, a binary column of little-endian unsigned 32-bit integers,
which is the format training data loaders read. The ids match those of the `tokenizers` library.
"""

import json
import sys
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import cache, partial
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Regex
from tokenizers.normalizers import Replace

from clickmill.llm.byte_pairs import LETTER, NUMBER, OTHER, SPACE, TOKEN, Codec
from clickmill.llm.cargo import BODY, Columns, map_column
from clickmill.llm.ragged import from_binary, to_binary
from clickmill.sources import files

# Bytes that map to themselves in a vocabulary file. The rest map to U+0100 onwards, in order.
_PRINTABLE_BYTES = frozenset(
    [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
)


@dataclass(frozen=True)
class Tokenizer:
    """A BPE tokenizer backed by a broadcast vocabulary whose size is independent of the data."""

    tables: Broadcast

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Tokenizer":
        """Read a `tokenizers` JSON file from a local path or a URI that Spark can open.

        Its truncation, padding and post-processor settings are ignored.
        """
        content = (
            files.read_bytes(spark, path) if "://" in path else Path(path).read_bytes()
        )
        return cls(spark.sparkContext.broadcast(read_tables(json.loads(content))))

    def encode(self, docs: DataFrame) -> DataFrame:
        """Tokenize `text`, replacing it with `token_ids` and `n_tokens`.

        Special tokens are not added, but any that appear in the text map to their ids. Null and
        empty texts produce no tokens, and long texts are not truncated. Rows are encoded
        independently, so duplicates and nulls in other columns have no effect. Those columns pass
        through unless an output column has the same name. Empty input produces empty output.
        """
        return self.apply(docs, "text", _encode, "token_ids binary, n_tokens long")

    def decode(self, df: DataFrame) -> DataFrame:
        """Decode `token_ids`, including special tokens, adding or replacing the `text` column.

        Null decodes to an empty string, unknown ids are skipped, and incomplete UTF-8 sequences
        become U+FFFD.
        """
        return self.apply(df, "token_ids", _decode, f"{BODY} binary, text string")

    def apply(
        self,
        df: DataFrame,
        input_col: str,
        compute_fn: Callable[[Codec, pa.Array], Columns],
        added_schema: str,
    ) -> DataFrame:
        """Compute new columns from batches of `input_col`, creating one codec per task."""
        tables = self.tables
        return map_column(
            df,
            input_col,
            lambda: partial(compute_fn, Codec(tables.value)),
            added_schema,
        )


def read_tables(config: Mapping[str, Any]) -> dict[str, Any]:
    """Build the lookup tables for a `Codec` from a parsed tokenizer file."""
    _check_supported(config)
    vocabulary, merges = config["model"]["vocab"], config["model"]["merges"]
    merges = [merge.split(" ") if isinstance(merge, str) else merge for merge in merges]
    placeholders = iter(range(0x100, 0x200))
    alphabet = [
        chr(byte if byte in _PRINTABLE_BYTES else next(placeholders))
        for byte in range(256)
    ]
    unicode_to_byte = {ord(char): byte for byte, char in enumerate(alphabet)}
    special_tokens = {
        token["content"].encode(): token["id"] for token in config["added_tokens"]
    }
    id_to_bytes = {
        token_id: token_bytes for token_bytes, token_id in special_tokens.items()
    }
    for token_text, token_id in vocabulary.items():
        if token_id not in id_to_bytes:
            id_to_bytes[token_id] = token_text.translate(unicode_to_byte).encode(
                "latin-1"
            )
    return {
        "classes": _character_classes(),
        "special": special_tokens,
        "byte_ids": np.array([vocabulary[char] for char in alphabet], np.int32),
        "pairs": np.array(
            [vocabulary[a] << 32 | vocabulary[b] for a, b in merges], np.int64
        ),
        "merged": np.array([vocabulary[a + b] for a, b in merges], np.int32),
        "spellings": [
            id_to_bytes.get(token_id, b"") for token_id in range(max(id_to_bytes) + 1)
        ],
    }


def _check_supported(config: Mapping[str, Any]) -> None:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    if (
        (model.get("type", "BPE"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or config.get("normalizer")
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
        or any(model.get(option) for option in model_options)
        or any(
            token[option]
            for token in config["added_tokens"]
            for option in token_options
        )
    ):
        raise ValueError("only plain byte-level BPE without a normalizer is supported")


@cache
def _character_classes() -> np.ndarray:
    """Return the character class of every Unicode code point.

    Classes come from the `tokenizers` library because Python uses a different Unicode version.
    """
    code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
    chars = (
        code_points[(code_points < 0xD800) | (code_points > 0xDFFF)]
        .tobytes()
        .decode("utf-32-le")
    )
    classes = np.full(len(code_points), OTHER, np.uint8)
    for pattern, char_class in ((r"\p{L}", LETTER), (r"\p{N}", NUMBER), (r"\s", SPACE)):
        matching_chars = Replace(Regex(f"[^{pattern}]+"), "").normalize_str(chars)
        classes[np.frombuffer(matching_chars.encode("utf-32-le"), "<u4")] = char_class
    return classes


def _encode(codec: Codec, texts: pa.Array) -> Columns:
    token_ids, offsets = codec.encode(texts)
    return {"token_ids": to_binary(token_ids, offsets), "n_tokens": np.diff(offsets)}


def _decode(codec: Codec, packed: pa.Array) -> Columns:
    return {BODY: packed, "text": codec.decode(*from_binary(packed, TOKEN))}
