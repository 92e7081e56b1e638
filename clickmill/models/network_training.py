"""Data-parallel neural network training on a fresh class-balanced sample each epoch.

Spark draws the samples and partitions each epoch's rows across a few workers. Every worker runs
Adam (Kingma and Ba, 2015) over its own shuffled mini-batches from the same initial state, and the
results are averaged (local SGD; Stich, 2019). Only weights leave the executors, and task retries
are deterministic.
"""

import io
import logging
import pickle
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmill import defaults
from clickmill.functions.scores import DECISION_THRESHOLD, SCORE_CLIP, log_loss
from clickmill.models.networks import Network, Weights
from clickmill.models.schedule import LR_DECAY_FACTOR, TrainingSchedule
from clickmill.models.scoring import add_scores
from clickmill.operators.metrics import classification_metrics
from clickmill.operators.sampling import balanced_sample, class_sizes, stratified_sample
from clickmill.schema import LABEL
from clickmill.sources import files
from clickmill.sources.dataset import create_local_dataframe
from clickmill.sources.scratch import materialize, create_scratch_folder
from clickmill.sources.tables import CommitLog, read_table, write_table

_LOGGER = logging.getLogger(__name__)

# Weights are sent to every task and collected from every worker, so their size is capped.
_MAX_WEIGHT_BYTES = 64 * 2**20

_HISTORY = "epoch int, loss double, accuracy double, val_loss double, learning_rate double, saved boolean"
_EPOCH_SCORES = f"{LABEL} int, score double, epoch int"


@dataclass(frozen=True)
class NetworkSettings:
    """Settings for a training run. `sample_size` and `valid_size` are per class."""

    epochs: int = 50
    sample_size: int = defaults.SAMPLE_SIZE
    valid_size: int = defaults.SAMPLE_SIZE
    batch_size: int = defaults.BATCH_SIZE
    learning_rate: float = 0.003
    workers: int = 4
    seed: int = defaults.SAMPLING_SEED


@dataclass(frozen=True)
class _Adam:
    """Adam optimizer state: the weights and the first and second moment estimates."""

    weights: Weights
    mean: Weights
    square: Weights
    n_steps: int = 0

    @classmethod
    def start(cls, weights: Weights) -> "_Adam":
        zeros = {name: np.zeros_like(values) for name, values in weights.items()}
        return cls(weights, zeros, zeros)

    @classmethod
    def average(cls, states: Sequence["_Adam"]) -> "_Adam":
        fields = zip(*[(state.weights, state.mean, state.square) for state in states])
        means = [
            {k: np.mean([w[k] for w in field], axis=0) for k in field[0]}
            for field in fields
        ]
        return cls(*means, max(state.n_steps for state in states))

    def step(self, gradients: Weights, lr: float) -> "_Adam":
        beta1 = 0.9
        beta2 = 0.999
        n_steps = self.n_steps + 1
        step_size = lr * np.sqrt(1 - beta2**n_steps) / (1 - beta1**n_steps)
        weights, m, v = {}, {}, {}
        for name, gradient in gradients.items():
            m[name] = beta1 * self.mean[name] + (1 - beta1) * gradient
            v[name] = beta2 * self.square[name] + (1 - beta2) * gradient**2
            weights[name] = self.weights[name] - step_size * m[name] / (
                np.sqrt(v[name]) + 1e-8
            )
        return _Adam(weights, m, v, n_steps)


class NetworkTrainer:
    """Trains `network` on the `inputs` columns and checkpoints its best weights to `folder`.

    `preprocess` runs on the executors and converts each batch of those columns to the network's
    input during training, validation and scoring.
    """

    def __init__(
        self,
        spark: SparkSession,
        network: Network,
        inputs: Sequence[str],
        folder: str,
        settings: NetworkSettings = NetworkSettings(),
        preprocess: Callable[[pd.DataFrame], np.ndarray] = pd.DataFrame.to_numpy,
    ):
        self._preprocess = preprocess
        self._spark = spark
        self._network = network
        self._inputs = list(inputs)
        self._saved = CommitLog(spark, folder)
        self._settings = settings

    def fit(self, train_df: DataFrame, val_df: DataFrame) -> DataFrame:
        """Train with early stopping and return one row of history per epoch.

        If either dataset is missing a class, no epochs run and the initial weights are kept.
        """
        weights = self._network.initial_weights(
            np.random.default_rng(self._settings.seed)
        )
        if sum(values.nbytes for values in weights.values()) > _MAX_WEIGHT_BYTES:
            raise ValueError(
                "the network is too large to train by averaging; pool more values"
            )
        self._save(weights)
        scratch_dir = create_scratch_folder(self._spark, "network")
        files.make_folder(self._spark, f"{scratch_dir}/scores")
        train_df, val_df = (
            df.select("row_id", LABEL, *self._inputs) for df in (train_df, val_df)
        )
        history = []
        if len(class_sizes(train_df)) == len(class_sizes(val_df)) == 2:
            history = self._run_epochs(
                _Adam.start(weights), train_df, val_df, scratch_dir
            )

        scores_df = self._spark.read.schema(_EPOCH_SCORES).parquet(
            f"{scratch_dir}/scores"
        )
        metrics_df = classification_metrics(scores_df, "epoch").withColumnsRenamed(
            {"n_rows": "n_valid", "accuracy": "val_accuracy", "auc": "val_auc"}
        )
        history_df = create_local_dataframe(self._spark, history, _HISTORY).join(
            metrics_df, "epoch"
        )
        metric_cols = ["loss", "accuracy", "val_loss", "val_accuracy", "val_auc"]
        return history_df.select(
            "epoch", "n_valid", *metric_cols, "learning_rate", "saved"
        )

    def transform(self, rows: DataFrame) -> DataFrame:
        """Append a `score` column computed with the best saved weights."""
        content = files.read_bytes(self._spark, f"{self._saved.latest()}/weights.npz")
        return self._score(rows, dict(np.load(io.BytesIO(content))))

    def _run_epochs(
        self, state: _Adam, train_df: DataFrame, val_df: DataFrame, scratch_dir: str
    ) -> list:
        settings = self._settings
        schedule = TrainingSchedule()
        history = []
        balanced_df = balanced_sample(
            train_df, settings.epochs, settings.sample_size, settings.seed
        )
        write_table(balanced_df.drop("row_id"), f"{scratch_dir}/samples", ["epoch"])
        samples_df = read_table(self._spark, f"{scratch_dir}/samples")
        holdout_df = stratified_sample(
            val_df, settings.valid_size, settings.seed, shrink=True
        )
        holdout_df = materialize(holdout_df, "validation-sample")

        for epoch in range(settings.epochs):
            lr = settings.learning_rate * LR_DECAY_FACTOR**schedule.n_rate_cuts
            epoch_df = samples_df.where(F.col("epoch") == epoch)
            state, loss, accuracy = self._train_epoch(state, epoch_df, lr)
            val_loss = self._validate(
                state.weights, holdout_df, f"{scratch_dir}/scores/epoch={epoch}"
            )
            schedule.observe(val_loss)
            _LOGGER.info(
                "epoch %d: loss %.5f, validation loss %.5f", epoch, loss, val_loss
            )
            history.append((epoch, loss, accuracy, val_loss, lr, schedule.saved))
            if schedule.saved:
                self._save(state.weights)
            if schedule.stopped:
                break
        return history

    def _train_epoch(self, state: _Adam, epoch_df: DataFrame, lr: float) -> tuple:
        """Train one epoch and return the averaged state, mean training loss and accuracy."""
        network = self._network
        inputs = self._inputs
        settings = self._settings
        preprocess = self._preprocess

        def train_worker(rows: pd.DataFrame) -> pd.DataFrame:
            return _train_partition(
                network, state, rows, inputs, preprocess, lr, settings
            )

        results = (
            epoch_df.withColumn("worker", F.col("draw") % settings.workers)
            .repartitionById(settings.workers, "worker")
            .groupBy("worker")
            .applyInPandas(
                train_worker,
                "state binary, rows long, positives long, loss double, hits long",
            )
            .collect()
        )
        n_rows, n_positives, loss, n_correct = (
            sum(column) for column in list(zip(*results))[1:]
        )
        if not n_positives == n_rows - n_positives == settings.sample_size:
            raise RuntimeError(
                f"unbalanced sample: {n_positives} positives in {n_rows} rows"
            )
        states = [_Adam(**pickle.loads(result.state)) for result in results]
        return _Adam.average(states), loss / n_rows, n_correct / n_rows

    def _validate(self, weights: Weights, holdout_df: DataFrame, path: str) -> float:
        """Write the epoch's validation scores for computing AUC later and return their log loss."""
        scores_df = self._score(holdout_df, weights).select(LABEL, "score")
        scores_df.write.parquet(path)
        stored_df = self._spark.read.schema(scores_df.schema).parquet(path)
        return stored_df.agg(F.avg(log_loss(F.col("score"), F.col(LABEL)))).first()[0]

    def _score(self, rows: DataFrame, weights: Weights) -> DataFrame:
        model = partial(self._network.predict, weights)
        return add_scores(rows, self._inputs, model, self._preprocess)

    def _save(self, weights: Weights) -> None:
        buffer = io.BytesIO()
        np.savez(buffer, **weights)
        with self._saved.commit() as path:
            files.write_bytes(self._spark, f"{path}/weights.npz", buffer.getvalue())


def _train_partition(
    network: Network,
    state: _Adam,
    rows: pd.DataFrame,
    inputs: list[str],
    preprocess: Callable[[pd.DataFrame], np.ndarray],
    lr: float,
    settings: NetworkSettings,
) -> pd.DataFrame:
    """Train on one worker's partition of an epoch, scoring each batch before its gradient step."""
    rows = rows.sort_values([LABEL, "draw"])
    rng = np.random.default_rng(
        [settings.seed, rows.epoch.iloc[0], rows.worker.iloc[0]]
    )
    rows = rows.iloc[rng.permutation(len(rows))]
    raw_features = rows[inputs]
    labels = rows[LABEL].to_numpy()
    scores = np.empty(len(rows))
    for start in range(0, len(rows), settings.batch_size):
        batch = slice(start, start + settings.batch_size)
        features = preprocess(raw_features.iloc[batch])
        scores[batch] = network.predict(state.weights, features)
        state = state.step(
            network.gradients(state.weights, features, labels[batch]), lr
        )
    true_class_probs = np.where(labels == 1, scores, 1 - scores).clip(
        SCORE_CLIP, 1 - SCORE_CLIP
    )
    result = {
        "state": pickle.dumps(vars(state)),
        "rows": len(rows),
        "positives": labels.sum(),
        "loss": -np.log(true_class_probs).sum(),
        "hits": ((scores > DECISION_THRESHOLD) == (labels == 1)).sum(),
    }
    return pd.DataFrame([result])
