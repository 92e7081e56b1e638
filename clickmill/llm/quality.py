"""A text quality classifier: a support vector machine on naive Bayes features (NBSVM).

Binary n-gram features are scaled by their log-count ratio between the classes (Wang and Manning,
"Baselines and bigrams", 2012), and a linear hinge-loss model is fitted to them by dual coordinate
descent (Hsieh et al., "A dual coordinate descent method for large-scale linear SVM", 2008).

Training uses all labelled rows. They are partitioned into shards that each fit in one task, a model
is trained per shard, and the weights are averaged. Feature hashing keeps the model size fixed.
"""

import math
import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmill.llm.blocks import block_bytes, prompt_shuffle_cleanup
from clickmill.llm.cargo import BODY, Columns, map_column
from clickmill.llm.hashing import bucket, mix, window_hashes, window_starts
from clickmill.llm.ragged import distinct, from_binary, run_start_mask, to_binary
from clickmill.llm.words import Words
from clickmill.operators.lookup import Lookup, attach
from clickmill.sources.scratch import materialize, scratch_scope

# Feature layout: hashed word n-grams, hashed word-shape n-grams, a blank-text indicator, the bias.
_WORD_FEATURES, _WORD_WIDTHS = 2**18, (1, 2)
_SHAPE_FEATURES, _SHAPE_WIDTHS = 2**16, (1, 2, 4)
_NO_WORDS = _WORD_FEATURES + _SHAPE_FEATURES
_BIAS = _NO_WORDS + 1
_N_FEATURES = _BIAS + 1

# A word's shape also encodes whether it ends an n-gram of this size seen earlier in the text.
_REPEAT_NGRAM_SIZE = 4

_BLOCKS_PER_SHARD = 4


@dataclass(frozen=True)
class QualitySettings:
    """Training hyperparameters: hinge-loss `cost`, count `smoothing` and stopping criteria."""

    cost: float = 1.0
    smoothing: float = 1.0
    tolerance: float = 0.1
    max_epochs: int = 50
    seed: int = 0


@dataclass(frozen=True)
class QualityModel:
    """A trained classifier, holding the log-count ratio and weight of every feature."""

    ratios: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(
        cls, examples: DataFrame, settings: QualitySettings = QualitySettings()
    ) -> "QualityModel":
        """Train on the `text` of the rows whose `label` is 0 or 1; other rows are ignored.

        `doc_id` is only used to spread duplicate texts across shards, and rows are not
        deduplicated. If only one class is present, the model predicts that class; with no training
        examples, it scores everything 0.5.
        """
        spark = examples.sparkSession
        labelled_df = examples.select("doc_id", "text", F.col("label").cast("int"))
        labelled_df = labelled_df.filter("label IN (0, 1)")
        with scratch_scope(spark), prompt_shuffle_cleanup(spark):
            features_df = map_column(
                labelled_df, "text", lambda: _encode, "features binary"
            )
            features_df = materialize(features_df, "examples")
            counts_df = features_df.mapInArrow(
                _count, "feature long, bad long, good long"
            )
            neg_counts, pos_counts = _sum_by_feature(counts_df)
            ratios = _log_count_ratios(neg_counts, pos_counts, settings.smoothing)
            n_bytes = 4 * (neg_counts.sum() + pos_counts.sum()) + 256 * (
                neg_counts[_BIAS] + pos_counts[_BIAS]
            )
            n_shards = max(
                math.ceil(n_bytes / (_BLOCKS_PER_SHARD * block_bytes(spark))), 1
            )
            shard_id = F.pmod(F.xxhash64("doc_id", "features"), F.lit(n_shards)).cast(
                "int"
            )
            sharded_df = features_df.withColumn("shard", shard_id).repartitionById(
                n_shards, "shard"
            )
            ratios_bc = spark.sparkContext.broadcast(ratios)
            weights_df = sharded_df.groupBy("shard").applyInArrow(
                lambda shard: _train_shard(shard, ratios_bc.value, settings),
                "feature long, weight double",
            )
            return cls(ratios, _sum_by_feature(weights_df)[0] / n_shards)

    def score(self, docs: DataFrame) -> DataFrame:
        """Add a `score` in [0, 1] for each full `text`, and `predicted` (1 if `score` >= 0.5).

        The score is a logistic function of the margin, not a calibrated probability. It depends
        only on the text, so duplicate rows score the same and nulls in other columns have no
        effect. Null text is scored as empty text. Other columns pass through unless they share a
        name with an output column. Empty input returns an empty DataFrame.
        """
        model_bc = docs.sparkSession.sparkContext.broadcast((self.ratios, self.weights))

        def make_scorer() -> Callable[[pa.Array], Columns]:
            return partial(_score, *model_bc.value)

        scored_df = map_column(
            docs, "text", make_scorer, f"{BODY} binary, score double"
        )
        return scored_df.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as a new Parquet table."""
        arrays = {
            "feature": np.arange(_N_FEATURES),
            "ratio": self.ratios,
            "weight": self.weights,
        }
        spark.createDataFrame(pa.table(arrays)).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "QualityModel":
        """Load a model written by `save`."""
        return cls(
            *_sum_by_feature(
                spark.read.parquet(path).select("feature", "ratio", "weight")
            )
        )


def labelled_examples(
    docs: DataFrame, labels: DataFrame, label_col: str = "quality"
) -> DataFrame:
    """Join `docs` to `labels` and return `doc_id`, `text` and `label` (taken from `label_col`).

    Null ids, null labels and ids with conflicting labels are ignored.
    """
    valid_labels_df = (
        labels.filter(F.col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg(F.min(label_col).alias("label"), F.max(label_col).alias("highest"))
        .filter("label = highest")
        .drop("highest")
    )
    joined_df = attach(
        docs.select("doc_id", "text"), Lookup.computed(valid_labels_df, ["doc_id"])
    )
    return joined_df.filter(F.col("label").isNotNull())


def dual_coordinate_descent(
    vectors: list[tuple[np.ndarray, np.ndarray]],
    labels: list[int],
    n_features: int,
    settings: QualitySettings,
) -> np.ndarray:
    """Return the weights w that minimise ||w||^2 / 2 + cost * sum(max(0, 1 - y * dot(w, x))).

    Each x is a sparse vector given as (indices, values), and its label y is -1 or 1.
    """
    weights = np.zeros(n_features)
    duals = [0.0] * len(vectors)
    squared_norms = [float(values @ values) for _, values in vectors]
    rng = np.random.default_rng(settings.seed)
    for _ in range(settings.max_epochs):
        max_gradient = 0.0
        for row in rng.permutation(len(vectors)).tolist():
            indices, values = vectors[row]
            gradient = labels[row] * float(weights.take(indices) @ values) - 1
            dual = min(
                max(duals[row] - gradient / squared_norms[row], 0.0), settings.cost
            )
            if dual != duals[row]:
                weights[indices] += (dual - duals[row]) * labels[row] * values
                duals[row], max_gradient = dual, max(max_gradient, abs(gradient))
        if max_gradient < settings.tolerance:
            break
    return weights


def _features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct feature indices, with the bias last, and their bounds."""
    words = Words.of(texts)
    word_hashes, bounds = words.hashes(), words.bounds
    text_offsets = np.arange(len(bounds)) * _N_FEATURES
    word_offsets = np.repeat(text_offsets[:-1], np.diff(bounds))
    shapes = Words.of(_word_shapes(texts)).hashes()
    shapes = mix(
        shapes + _repetition_features(word_hashes + word_offsets.astype(np.uint64))
    )
    key_arrays = [
        text_offsets[:-1] + _BIAS,
        text_offsets[:-1][np.diff(bounds) == 0] + _NO_WORDS,
    ]
    for tokens, widths, feature_offset, n_buckets in (
        (word_hashes, _WORD_WIDTHS, 0, _WORD_FEATURES),
        (shapes, _SHAPE_WIDTHS, _WORD_FEATURES, _SHAPE_FEATURES),
    ):
        for width in widths:
            starts = window_starts(bounds, width)
            features = feature_offset + bucket(
                window_hashes(tokens, width)[starts], n_buckets
            )
            key_arrays.append(distinct(word_offsets[starts] + features))
    keys = distinct(np.concatenate(key_arrays))
    return keys % _N_FEATURES, np.searchsorted(keys, text_offsets)


def _word_shapes(texts: pa.Array) -> pa.Array:
    """Collapse runs of uppercase letters to "A", other letters to "a" and digits to "0"."""
    shape_table = np.arange(256, dtype=np.uint8)
    shape_table[128:] = ord("a")
    for char_class in (string.ascii_lowercase, string.ascii_uppercase, string.digits):
        shape_table[[*char_class.encode()]] = ord(char_class[0])
    content, bounds = from_binary(texts)
    shapes = shape_table.take(content)
    keep_mask = run_start_mask(shapes) | (
        (shapes != ord("a")) & (shapes != ord("A")) & (shapes != ord("0"))
    )
    keep_mask[bounds[bounds < len(content)]] = True
    positions = np.flatnonzero(keep_mask)
    return to_binary(shapes[positions], np.searchsorted(positions, bounds))


def _repetition_features(word_hashes: np.ndarray) -> np.ndarray:
    """Flag each word: 2 if it repeats the previous word, 1 if it ends a repeated n-gram, else 0.

    Hashes must be salted per text so that no two texts share any.
    """
    flags = np.zeros(len(word_hashes), np.uint64)
    ngram_flags = flags[_REPEAT_NGRAM_SIZE - 1 :]
    ngram_flags[:] = 1
    ngram_flags[
        np.unique(window_hashes(word_hashes, _REPEAT_NGRAM_SIZE), return_index=True)[1]
    ] = 0
    flags[~run_start_mask(word_hashes)] = 2
    return flags


def _scale(ratios: np.ndarray, features: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return the features' ratios, L2-normalised per text so long texts carry no extra weight."""
    values = ratios.astype(np.float32)[features]
    norms = np.sqrt(np.add.reduceat(values**2, bounds[:-1]))
    values /= np.repeat(np.maximum(norms, 1e-6), np.diff(bounds))
    values[bounds[1:] - 1] = 1
    return values


def _encode(texts: pa.Array) -> Columns:
    features, bounds = _features(texts)
    return {"features": to_binary(features.astype(np.int32), bounds)}


def _score(ratios: np.ndarray, weights: np.ndarray, texts: pa.Array) -> Columns:
    features, bounds = _features(texts)
    margins = np.add.reduceat(
        weights[features] * _scale(ratios, features, bounds), bounds[:-1]
    )
    return {BODY: texts, "score": (1 + np.tanh(margins)) / 2}


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute each feature's document frequency per class within a partition."""
    counts = np.zeros((2, _N_FEATURES), np.int64)
    for batch in batches:
        features, bounds = from_binary(batch["features"], np.int32)
        for label, (start, end) in zip(batch["label"].to_pylist(), pairwise(bounds)):
            counts[label][features[start:end]] += 1
    nonzero_idx = np.flatnonzero(counts.any(axis=0))
    yield pa.record_batch(
        [nonzero_idx, *counts[:, nonzero_idx]], ["feature", "bad", "good"]
    )


def _sum_by_feature(df: DataFrame) -> np.ndarray:
    """Group by `feature`, sum each subsequent column and collect one dense array per column."""
    totals = df.groupBy("feature").sum(*df.columns[1:]).toArrow()
    dense = np.zeros((len(df.columns) - 1, _N_FEATURES))
    dense[:, totals["feature"].to_numpy()] = [
        column.to_numpy() for column in totals.columns[1:]
    ]
    return dense


def _log_count_ratios(
    neg_counts: np.ndarray, pos_counts: np.ndarray, smoothing: float
) -> np.ndarray:
    """Compute log-count ratios, smoothed in proportion to class totals so unseen features get 0."""
    if not (neg_counts.any() and pos_counts.any()):
        return np.zeros(_N_FEATURES)
    prior = 2 * smoothing / (neg_counts.sum() + pos_counts.sum())
    ratios = np.log(
        (pos_counts / pos_counts.sum() + prior)
        / (neg_counts / neg_counts.sum() + prior)
    )
    ratios[_BIAS] = 0
    return ratios


def _train_shard(
    shard: pa.Table, ratios: np.ndarray, settings: QualitySettings
) -> pa.Table:
    shard = shard.sort_by([("features", "ascending"), ("label", "ascending")])
    features, bounds = from_binary(shard["features"], np.int32)
    values = _scale(ratios, features, bounds)
    vectors = [
        (features[start:end], values[start:end]) for start, end in pairwise(bounds)
    ]
    labels = (2 * shard["label"].to_numpy() - 1).tolist()
    weights = dual_coordinate_descent(vectors, labels, _N_FEATURES, settings)
    nonzero_idx = np.flatnonzero(weights)
    return pa.table({"feature": nonzero_idx, "weight": weights[nonzero_idx]})
