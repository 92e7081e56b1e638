"""Per-stage and end-to-end tests for the corpus pipeline."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from clickmill.llm.byte_pairs import TOKEN
from clickmill.llm.stages import read_table
from clickmill.sources.dataset import create_local_dataframe
from clickmill.sources.scratch import materialize
from tests.llm.corpus import (
    documents,
    load_reference_tokenizer,
    generate_text,
    add_extra_columns,
)
from tests.llm.test_quality import generate_corrupted_text

FOOTER = generate_text(1, 9)
PASSAGE = generate_text(2, 60, 60)
ORIGINAL = generate_text(3, 300, 300)
CLEAN_DOCS = {
    doc_id: generate_text(doc_id, 20 + doc_id) for doc_id in range(100, 200)
} | {99: generate_text(4, 30_000)}
INJECTED_DOCS = {
    **{doc_id: generate_corrupted_text(doc_id, 60) for doc_id in range(200, 240)},
    **{doc_id: f"{generate_text(doc_id, 40)}\n{FOOTER}" for doc_id in (300, 301, 302)},
    400: ORIGINAL,
    401: f"{ORIGINAL} and a little more",
    500: f"{PASSAGE} {generate_text(500, 90)}",
    501: f"{generate_text(501, 90)} {PASSAGE}",
    502: PASSAGE,
}
EDGE_CASE_ROWS = [
    (600, None),
    (601, ""),
    (None, generate_text(5, 50)),
    (100, CLEAN_DOCS[100]),
]


def write_corpus(spark, data_dir, rows) -> str:
    docs = documents(spark, rows).withColumn("n_chars", F.length("text").cast("long"))
    extra_cols = {
        name: F.lit("own")
        for name in ("score", "predicted", "n_lines", "n_words", "piece")
    }
    add_extra_columns(docs).withColumns(extra_cols).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    labels = [(doc_id, int(doc_id not in range(200, 240))) for doc_id, _ in rows]
    create_local_dataframe(spark, labels, "doc_id long, quality int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return str(data_dir)


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory) -> dict:
    """Return the input DataFrame and each stage's output, keyed by stage name."""
    rows = [*CLEAN_DOCS.items(), *INJECTED_DOCS.items(), *EDGE_CASE_ROWS]
    data_dir = write_corpus(spark, tmp_path_factory.mktemp("corpus"), rows)
    docs = read_table(spark, data_dir, "documents")
    stage_outputs = {"input": docs}
    for name, stage in corpus_pipeline.STAGES:
        docs = stage_outputs[name] = materialize(stage(spark, docs, data_dir), name)
    return stage_outputs


def test_each_stage_changes_only_its_injected_cases(results):
    expected = Counter([*CLEAN_DOCS.items(), *INJECTED_DOCS.items(), *EDGE_CASE_ROWS])
    changes = {
        "quality_classifier": (range(200, 240), {}),
        "line_dedup": (
            [300, 301],
            {300: generate_text(300, 40), 301: generate_text(301, 40)},
        ),
        "jaccard_join": ([401, 100], {}),
        "substring_dedup": ([501, 502], {501: generate_text(501, 90)}),
    }
    extra_values = results["input"].first()[3:]
    for name, (removed_ids, updated_docs) in changes.items():
        expected -= Counter(
            (doc_id, (CLEAN_DOCS | INJECTED_DOCS)[doc_id]) for doc_id in removed_ids
        )
        expected += Counter(updated_docs.items())
        rows = results[name].collect()
        assert results[name].dtypes == results["input"].dtypes
        assert Counter(row[:2] for row in rows) == expected, name
        assert all(
            (row.n_chars or 0) == len(row.text or "") and row[3:] == extra_values
            for row in rows
        )


def test_packed_tokens_decode_to_deduplicated_text(results):
    ids_by_doc = defaultdict(list)
    reference_tokenizer = load_reference_tokenizer()
    for chunk in results["best_fit_packing"].orderBy("piece").collect():
        ids_by_doc[chunk.doc_id] += np.frombuffer(chunk.token_ids, TOKEN).tolist()
    expected = {
        row.doc_id: row.text or "" for row in results["substring_dedup"].collect()
    }
    assert {
        doc_id: reference_tokenizer.decode(ids[:-1])
        for doc_id, ids in ids_by_doc.items()
    } == expected


def test_empty_corpus_produces_no_chunks(spark, tmp_path):
    chunks = corpus_pipeline.run(spark, write_corpus(spark, tmp_path, []))
    assert chunks.collect() == [] and "sequence_id" in chunks.columns
