"""Jobs that train a neural network from the combined log and score validation and test clicks.

Each run's folder contains the encoded `inputs` with their vocabulary, the best `weights`, and a
`report` with the training history and final metrics on the full validation set.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickmill import defaults
from clickmill.models.network_training import NetworkSettings, NetworkTrainer
from clickmill.models.networks import EmbeddingNetwork, Network, SparseNetwork
from clickmill.operators.folds import Fold, expanding_folds
from clickmill.operators.log import split_rows
from clickmill.operators.metrics import classification_metrics
from clickmill.plans.network_inputs import store_embedding_inputs, store_one_hot_inputs
from clickmill.schema import LABEL, TEST, TRAIN, VALID
from clickmill.sources.csv import read_csv, write_csv
from clickmill.sources.tables import CommitLog, SnapshotTable

(HOLDOUT_FOLD,) = expanding_folds(defaults.HOLDOUT_BOUNDS)


@dataclass(frozen=True)
class NetworkRun:
    """Training results: per-epoch `history`, and validation/test `scores` from the best weights."""

    history: DataFrame
    scores: DataFrame

    def store_scores(self, folder: str) -> None:
        """Write the scores to a table partitioned by `split`, overwriting any existing scores."""
        SnapshotTable(self.scores.sparkSession, folder).replace(self.scores, ["split"])


def run_sparse_network(
    log: DataFrame,
    folder: str,
    fold: Fold = HOLDOUT_FOLD,
    settings: NetworkSettings = NetworkSettings(),
    pool_up_to: int = defaults.RARE_VALUE_THRESHOLD,
) -> NetworkRun:
    """Train a network on one-hot encoded categories, with rare values pooled."""
    clicks_df, vocabulary = store_one_hot_inputs(
        log, f"{folder}/inputs", pool_up_to=pool_up_to
    )
    network = SparseNetwork(vocabulary.width)
    return run_network(
        network, clicks_df, vocabulary.slot_columns, folder, fold, settings
    )


def run_embedding_network(
    log: DataFrame,
    folder: str,
    fold: Fold = HOLDOUT_FOLD,
    settings: NetworkSettings = NetworkSettings(),
    pool_up_to: int = defaults.RARE_VALUE_THRESHOLD,
) -> NetworkRun:
    """Train a network that learns categorical embeddings, with rare values pooled."""
    embedding_dims = defaults.EMBEDDING_WIDTHS
    clicks_df, vocabulary = store_embedding_inputs(
        log, f"{folder}/inputs", embedding_dims, pool_up_to
    )
    cardinalities = tuple(category.size for category in vocabulary.categories)
    network = EmbeddingNetwork(cardinalities, tuple(embedding_dims.values()))
    return run_network(network, clicks_df, list(embedding_dims), folder, fold, settings)


def run_network(
    network: Network,
    clicks_df: DataFrame,
    input_columns: Sequence[str],
    folder: str,
    fold: Fold = HOLDOUT_FOLD,
    settings: NetworkSettings = NetworkSettings(),
) -> NetworkRun:
    """Train `network` on the encoded `input_columns` of the fold's training rows."""
    spark = clicks_df.sparkSession
    labelled_df = split_rows(clicks_df, TRAIN)
    validation_df = labelled_df.filter(fold.is_valid).withColumn("split", F.lit(VALID))
    trainer = NetworkTrainer(
        spark, network, input_columns, f"{folder}/weights", settings
    )
    history_df = trainer.fit(labelled_df.filter(fold.is_train), validation_df)
    with CommitLog(spark, f"{folder}/report").commit() as report_path:
        write_csv(
            history_df.coalesce(1).sortWithinPartitions("epoch"),
            f"{report_path}/history.csv",
        )
        write_csv(
            classification_metrics(trainer.transform(validation_df)),
            f"{report_path}/validation.csv",
        )
    scored_df = trainer.transform(
        validation_df.unionByName(split_rows(clicks_df, TEST))
    )
    return NetworkRun(
        history=read_csv(spark, f"{report_path}/history.csv", history_df.schema),
        scores=scored_df.select("split", "row_id", LABEL, "score"),
    )
