"""Queries that train neural networks on class-balanced samples and run batch inference."""

from pyspark.sql import DataFrame, SparkSession

from clickmill.models.scoring import SuppliedNetwork
from clickmill.operators.log import add_click_hour
from clickmill.plans.ingest import read_log
from clickmill.plans.networks import run_embedding_network, run_sparse_network
from clickmill.sources.dataset import read_input
from clickmill.sources.scratch import create_scratch_folder


def balanced_net_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a network on a new class-balanced sample each epoch and return its history."""
    return run_sparse_network(
        read_log(spark, data_dir), create_scratch_folder(spark, "run")
    ).history


def sparse_net_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a network on one-hot inputs and score the holdout and unlabelled clicks."""
    return run_sparse_network(
        read_log(spark, data_dir), create_scratch_folder(spark, "run")
    ).scores


def embedding_net_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a network with categorical embeddings and score the holdout and unlabelled clicks."""
    return run_embedding_network(
        read_log(spark, data_dir), create_scratch_folder(spark, "run")
    ).scores


def batch_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the supplement log with a user-supplied network and preprocessing step."""
    network = SuppliedNetwork.from_table(read_input(spark, data_dir, "net_weights"))
    clicks = add_click_hour(read_input(spark, data_dir, "supplement_log"))
    return network.transform(clicks).select("row_id", "score")


BATCH_PREDICT_SQL = """
WITH cells AS (
    SELECT row_id, unnest(['app', 'device', 'os', 'channel', 'click_hour']) AS input_name,
           unnest([app, device, os, channel, hour(click_time)]) AS code
    FROM supplement_log
), elements AS (
    SELECT input_name, code, generate_subscripts(weights, 1) AS unit, unnest(weights) AS weight
    FROM net_weights
), known AS (
    SELECT row_id, input_name, if(weights IS NULL, -1, code) AS code
    FROM cells LEFT JOIN net_weights USING (input_name, code)
), hidden AS (
    SELECT row_id, unit, greatest(sum(weight), 0) AS activation
    FROM known JOIN elements USING (input_name, code) GROUP BY ALL
), logits AS (
    SELECT row_id, sum(activation * weight) AS z FROM hidden JOIN elements USING (unit)
    WHERE input_name = 'output' AND code = 0 GROUP BY row_id
)
SELECT row_id, 1 / (1 + exp(-coalesce(z, 0))) AS score
FROM supplement_log LEFT JOIN logits USING (row_id)
"""
