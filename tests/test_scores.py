"""Test classification metrics against hand-computed results and MLlib."""

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F
from clickmill.operators.metrics import classification_metrics
from clickmill.schema import LABEL, SCORE_FILE
from clickmill.sources.csv import write_scores


@pytest.fixture(scope="module")
def runs(spark):
    scores = [0.1, 0.4, 0.4, 0.9], [0.3, 0.2, 0.8, 0.5]
    return [spark.createDataFrame(enumerate(values), SCORE_FILE) for values in scores]


def test_auc_gives_ties_half_credit_and_score_at_threshold_predicts_negative(runs):
    label = (F.col("click_id") >= 2).cast("int").alias(LABEL)
    for scores_df, expected_auc in zip(runs, (0.875, 1.0)):
        result = classification_metrics(
            scores_df.select(F.col(LABEL).alias("score"), label)
        ).first()
        assert (result.auc, result.accuracy) == (expected_auc, 0.75)


def test_auc_matches_mllib_without_binning(odd_log):
    scored_df = odd_log.dropna(subset=LABEL).withColumn(
        "score", F.col("app") % 4 / 4 + F.col("hour")
    )
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="score", labelCol=LABEL, numBins=0
    )
    assert classification_metrics(scored_df).first().auc == pytest.approx(
        evaluator.evaluate(scored_df)
    )
