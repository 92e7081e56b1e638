"""Tests for the quality classifier's solver, accuracy and edge cases."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickmill.llm import queries
from clickmill.llm.quality import (
    QualityModel,
    QualitySettings,
    dual_coordinate_descent,
    labelled_examples,
)
from clickmill.llm.stages import is_held_out, read_table
from clickmill.sources.dataset import create_local_dataframe
from tests.compare import to_sorted_pandas, rank_auc
from tests.llm.corpus import (
    assert_preserves_extra_columns,
    row_multiset,
    documents,
    generate_text,
)

EXAMPLES = "doc_id long, text string, label int"


def generate_corrupted_text(seed: int, n_words: int) -> str:
    """Generate synthetic low-quality text by repeating words or appending symbols to them."""
    corrupt_word = (
        (lambda word: f"{word}###") if seed % 2 else (lambda word: f"{word} " * 6)
    )
    return " ".join(map(corrupt_word, generate_text(seed, n_words).split()))


@pytest.fixture(scope="module")
def model(cramped) -> QualityModel:
    """Fit a model across multiple shards on training data that includes edge cases."""
    rows = [(seed, generate_text(seed, 10 + seed), 1) for seed in range(200)]
    rows += [
        (seed, generate_corrupted_text(seed, seed - 190), 0) for seed in range(200, 260)
    ]
    rows += [
        (None, None, 1),
        (1, "", 0),
        (2, "unlabelled", None),
        (3, "other", 7),
        rows[0],
    ]
    return QualityModel.fit(create_local_dataframe(cramped, rows, EXAMPLES))


@pytest.mark.parametrize(("cost", "expected"), [(10, [0.5, -1]), (0.1, [0.25, -0.1])])
def test_solver_converges_to_analytical_optimum(cost, expected):
    vectors = [
        (np.array([index]), np.array([value]))
        for index, value in [(0, 2), (0, 4), (1, 1)]
    ]
    settings = QualitySettings(cost=cost, tolerance=1e-9, max_epochs=1000)
    np.testing.assert_allclose(
        dual_coordinate_descent(vectors, [1, 1, -1], 2, settings), expected
    )


def test_classifies_unseen_texts_without_truncation(spark, model):
    clean = [generate_text(seed, 80) for seed in range(300, 320)] + [
        generate_text(1000, 30_000)
    ]
    corrupted = [generate_corrupted_text(seed, 80) for seed in range(320, 340)]
    texts = [*clean, *corrupted, f"{clean[-1]} {corrupted[0]} {corrupted[1]}"]
    scored = to_sorted_pandas(model.score(documents(spark, enumerate(texts))), "doc_id")
    assert scored.predicted.tolist()[:-1] == [1] * len(clean) + [0] * len(corrupted)
    assert scored.score.iloc[-1] < scored.score[len(clean) - 1]


def test_scores_depend_only_on_text_and_match_after_reload(spark, model, tmp_path):
    docs = documents(
        spark, [(1, None), (2, ""), (3, "ba do"), (3, "ba do"), (None, "ba do")]
    )
    scores = [row.score for row in model.score(docs).collect()]
    assert scores[0] == scores[1] and len(set(scores[2:])) == 1 and 0 < min(scores) < 1
    model.save(spark, f"{tmp_path}/model")
    assert row_multiset(
        QualityModel.load(spark, f"{tmp_path}/model").score(docs)
    ) == row_multiset(model.score(docs))


@pytest.mark.parametrize(("labels", "predicted"), [([], 1), ([0], 0)])
def test_predicts_constant_with_fewer_than_two_classes(spark, labels, predicted):
    fitted = QualityModel.fit(
        create_local_dataframe(
            spark, [(1, "ba do", label) for label in labels], EXAMPLES
        )
    )
    assert fitted.score(documents(spark, [(5, "ki lu")])).first().predicted == predicted


def test_null_duplicate_and_conflicting_labels(spark):
    docs = documents(spark, [(1, "a"), (2, "b"), (3, "c"), (4, "d"), (None, "e")])
    label_rows = [
        (1, 1),
        (1, 1),
        (1, None),
        (2, 0),
        (2, 1),
        (3, None),
        (None, 1),
        (9, 0),
    ]
    labels = create_local_dataframe(spark, label_rows, "doc_id long, quality int")
    assert labelled_examples(docs, labels).collect() == [(1, "a", 1)]


def test_extra_columns_and_empty_tables(spark, model):
    assert_preserves_extra_columns(model.score, documents(spark, [(1, "a b")]), "score")
    assert model.score(documents(spark, [])).collect() == []


def test_held_out_predictions_are_accurate_without_label_leakage(
    spark, small_dir, tmp_path
):
    labels = read_table(spark, small_dir, "labels")
    scores = queries.quality_scores(spark, small_dir)
    held_out = to_sorted_pandas(
        scores.where("held_out").join(labels, "doc_id"), "doc_id"
    )
    assert (held_out.predicted == held_out.quality).mean() > 0.93
    assert rank_auc(held_out.quality, held_out.score) > 0.85

    read_table(spark, small_dir, "documents").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    flipped = F.when(is_held_out(), 1 - F.col("quality")).otherwise(F.col("quality"))
    labels.withColumn("quality", flipped).write.parquet(f"{tmp_path}/labels.parquet")
    rescored = queries.quality_scores(spark, str(tmp_path))
    np.testing.assert_allclose(
        to_sorted_pandas(rescored, "doc_id").score,
        to_sorted_pandas(scores, "doc_id").score,
    )
