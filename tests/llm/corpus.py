"""Synthetic documents with duplicates, shared passages and edge cases."""

import datetime
import os
import random
from collections import Counter
from collections.abc import Callable, Iterable, Sequence

import tokenizers
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmill.llm.stages import TOKENIZER_FILE
from clickmill.sources.dataset import create_local_dataframe

Row = tuple[int | None, str | None]

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "block body c0 carried given host length_ node origin page rank salt to a.b".split()
)


def generate_text(seed: int, n_words: int, words_per_line: int = 12) -> str:
    """Generate lines of random words, some with uppercase or non-ASCII characters."""
    rng = random.Random(seed)
    syllables = "ba do ki lu me no Ra sé tü vi 語 ze".split()
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    return "\n".join(
        " ".join(words[i : i + words_per_line])
        for i in range(0, n_words, words_per_line)
    )


def mutate_text(text: str, seed: int, n_edits: int) -> str:
    """Replace random words, drawing from a tiny vocabulary so that edits often coincide."""
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = rng.choice(["xo", "qi"])
    return " ".join(words)


def edge_case_rows() -> list[Row]:
    """Return about a hundred edge-case documents, not sorted by ID."""
    passage = generate_text(1, 70)
    original = generate_text(2, 160)
    texts = [generate_text(seed, 5 + seed * 7 % 120) for seed in range(10, 40)]
    texts += [
        f"{generate_text(seed, 25)}\n{passage}\n{generate_text(-seed, 9)}"
        for seed in range(40, 60)
    ]
    texts += [mutate_text(original, seed, seed % 7) for seed in range(35)]
    texts += [original.upper(), original.replace(" ", " \t").replace("\n", " \r\n\x0b")]
    texts += [
        None,
        None,
        "",
        "",
        " \n\t",
        "one",
        "ONE",
        "one two",
        "nul\x00byte \x1c\x85 " * 20,
    ]
    texts += [
        "a" * 700,
        "la " * 300,
        "la " * 14,
        f"{generate_text(3, 60)} again {generate_text(3, 60)}",
    ]
    texts.append(f"{generate_text(4, 30_000)}\n{passage}")
    ids = random.Random(0).sample(range(-50, 400), len(texts))
    rows: list[Row] = [*zip(ids, texts)]
    rows += [rows[3], rows[3], (rows[5][0], generate_text(5, 40)), (2**62, texts[8])]
    return rows + [
        (None, texts[9]),
        (None, generate_text(6, 50)),
        (None, generate_text(6, 50)),
        (None, None),
    ]


def documents(spark: SparkSession, rows: Iterable[Row]) -> DataFrame:
    """Create a DataFrame with `doc_id` and `text` columns."""
    return create_local_dataframe(spark, rows, "doc_id long, text string")


def row_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect rows into a multiset for order-independent comparison."""
    return Counter(tuple(row) for row in df.select(*columns or ["*"]).collect())


def add_extra_columns(df: DataFrame) -> DataFrame:
    """Add columns with conflicting names and with types that are hard to preserve."""
    values = [
        F.lit(None).cast("string"),
        F.lit(datetime.datetime(2020, 1, 2, 3, 4)),
        F.lit([1.5, None]),
        F.struct(F.lit("x").alias("text")),
        F.create_map(F.lit("key"), F.lit(7)),
    ]
    return df.withColumns(
        {name: values[i % len(values)] for i, name in enumerate(CONFLICTING_COLUMNS)}
    )


def assert_preserves_extra_columns(
    operator: Callable[[DataFrame], DataFrame], df: DataFrame, output_col: str
):
    """Assert that extra columns are preserved and `output_col` is replaced case-insensitively."""
    input_df = add_extra_columns(df).withColumn(output_col.upper(), F.lit("stale"))
    result_df = operator(input_df)
    assert [name.lower() for name in result_df.columns].count(output_col) == 1
    expected = input_df.first()
    actual_rows = result_df.collect()
    assert actual_rows and all(row[output_col] != "stale" for row in actual_rows)
    assert all(
        row[name] == expected[name]
        for row in actual_rows
        for name in CONFLICTING_COLUMNS
    )


def label_components(n_nodes: int, edges: Iterable[tuple[int, int]]) -> list[int]:
    """Return the connected component label of each node."""
    labels = list(range(n_nodes))
    for a, b in edges:
        if labels[a] != labels[b]:
            labels = [labels[a] if label == labels[b] else label for label in labels]
    return labels


def min_component_ids(
    ids: Sequence[int | None], labels: Sequence[int]
) -> list[int | None]:
    """Return the smallest non-null ID in each node's component, or None if there is none."""
    id_labels = [
        (node_id, label) for node_id, label in zip(ids, labels) if node_id is not None
    ]
    return [
        min((node_id for node_id, other in id_labels if other == label), default=None)
        for label in labels
    ]


def load_reference_tokenizer() -> tokenizers.Tokenizer:
    """Load the standard vocabulary with `tokenizers`, the reference for expected token IDs."""
    return tokenizers.Tokenizer.from_file(
        f"{os.environ['TOKENIZER_DIR']}/{TOKENIZER_FILE}"
    )
