"""Test neural network gradients, scoring, the training schedule and training run outputs."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from clickmill.models import scoring
from clickmill.models.network_training import NetworkSettings, NetworkTrainer
from clickmill.models.networks import EmbeddingNetwork, SparseNetwork
from clickmill.models.schedule import TrainingSchedule
from clickmill.plans.ingest import read_log
from clickmill.plans.networks import run_embedding_network
from clickmill.schema import LABEL
from tests.compare import assert_same_rows, to_sorted_pandas, rank_auc


@pytest.mark.parametrize(
    "network", [SparseNetwork(5, 3), EmbeddingNetwork((5, 5), (2, 3), 3)]
)
def test_gradients_match_finite_differences(network):
    rng = np.random.default_rng(0)
    weights = network.initial_weights(rng)
    inputs = rng.integers(0, 5, (30, 2))
    labels = rng.integers(0, 2, 30)

    def compute_loss(name: str, index: tuple, step: float) -> float:
        perturbed = weights[name].copy()
        perturbed[index] += step
        scores = network.predict({**weights, name: perturbed}, inputs)
        return -np.log(np.where(labels == 1, scores, 1 - scores)).mean()

    gradients = network.gradients(weights, inputs, labels)
    for name, values in weights.items():
        for index in np.ndindex(values.shape):
            expected = (
                compute_loss(name, index, 1e-7) - compute_loss(name, index, -1e-7)
            ) / 2e-7
            assert gradients[name][index] == pytest.approx(expected, abs=1e-7)


def test_improvements_below_min_delta_are_checkpointed_but_do_not_delay_early_stopping():
    schedule, decisions = TrainingSchedule(), []
    for epoch in range(16):
        schedule.observe(0.5 - epoch * 1e-7)
        decisions.append((schedule.saved, schedule.n_rate_cuts, schedule.stopped))
    assert decisions == [(True, 0, False)] * 10 + [(True, 1, False)] * 5 + [
        (True, 1, True)
    ]


def test_preprocessing_hook_applies_to_training_validation_and_scoring(
    spark, odd_dir, tmp_path
):
    clicks_df = read_log(spark, odd_dir).where(f"{LABEL} IS NOT NULL AND app < 40")
    clicks_df = clicks_df.withColumn("shifted", F.col("app") + 1000)
    settings = NetworkSettings(epochs=1, sample_size=100, valid_size=100)
    runs = []
    hooks = {
        "app": pd.DataFrame.to_numpy,
        "shifted": lambda batch: batch.to_numpy() - 1000,
    }
    for column, hook in hooks.items():
        run_dir = f"{tmp_path}/{column}"
        trainer = NetworkTrainer(
            spark, SparseNetwork(40), [column], run_dir, settings, hook
        )
        runs.append((trainer.fit(clicks_df, clicks_df), trainer.transform(clicks_df)))
    for expected, actual in zip(*runs):
        assert_same_rows(actual, expected)


def test_supplied_weights_load_fully_or_raise_above_size_limit(spark, monkeypatch):
    rows = [("ip", 2**33, [2.0]), ("ip", -1, [0.0]), ("output", 0, [1.0])]
    weights_df = spark.createDataFrame(
        rows, "input_name string, code long, weights array<double>"
    )
    network = scoring.SuppliedNetwork.from_table(weights_df, ["ip"])
    scores = network.predict(network.preprocess(pd.DataFrame({"ip": [2**33, 5]})))
    assert scores == pytest.approx([1 / (1 + np.exp(-2)), 0.5])
    monkeypatch.setattr(scoring, "_MAX_WEIGHTS", 2)
    with pytest.raises(ValueError, match="too many"):
        scoring.SuppliedNetwork.from_table(weights_df, ["ip"])


def test_run_report_covers_all_validation_rows(spark, odd_dir, tmp_path):
    settings = NetworkSettings(epochs=2, sample_size=300)
    run = run_embedding_network(
        read_log(spark, odd_dir), str(tmp_path), settings=settings
    )
    (history,), (report,) = (
        map(pd.read_csv, tmp_path.glob(f"report/*/{name}.csv/part-*"))
        for name in ("history", "validation")
    )
    validation = to_sorted_pandas(run.scores.where("split = 'valid'"))
    assert list(history.epoch) == [0, 1]
    assert report.n_rows[0] == len(validation)
    assert report.auc[0] == pytest.approx(rank_auc(validation[LABEL], validation.score))
