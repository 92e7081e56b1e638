"""Score rows on the executors with a caller-supplied model."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Any

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickmill import defaults

_OUTPUT = "output"
_FALLBACK_CODE = -1

# The network is sent to every task, so networks with more weights than this are rejected.
_MAX_WEIGHTS = 2**23


def add_scores(
    rows: DataFrame,
    inputs: Sequence[str],
    model: Callable[[Any], np.ndarray],
    preprocess: Callable[[pd.DataFrame], Any] | None = None,
) -> DataFrame:
    """Append a `score` column to a batch or streaming DataFrame, without a shuffle.

    Each Arrow batch of the input columns is passed as a pandas DataFrame through `preprocess`, if
    given, and then to `model`, which returns one score per row.
    """

    @F.pandas_udf("double")
    def score(batch: pd.DataFrame) -> pd.Series:
        return pd.Series(model(preprocess(batch) if preprocess else batch))

    return rows.withColumn("score", score(F.struct(*inputs)))


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute 1 / (1 + exp(-x)) without overflow."""
    return np.exp(-np.logaddexp(0.0, -logits))


@dataclass(frozen=True)
class SuppliedNetwork:
    """A pretrained network: sums one embedding per input, then applies ReLU and an output layer.

    Its `preprocess` and `predict` methods are the two callbacks for `add_scores`.
    """

    inputs: tuple[str, ...]
    codes: tuple[np.ndarray, ...]
    vectors: tuple[np.ndarray, ...]
    output: np.ndarray

    @classmethod
    def from_table(
        cls, weights: DataFrame, inputs: Sequence[str] = defaults.CATEGORY_COLUMNS
    ) -> "SuppliedNetwork":
        """Load a network from a table with `input_name`, `code` and `weights` columns.

        Code -1 is the fallback for null and unknown codes; missing rows default to zeros. All rows
        for the selected inputs are collected to the driver after a size check.
        """
        valid_df = weights.where(F.col("input_name").isin(*inputs, _OUTPUT)).dropna(
            subset="code"
        )
        n_weights = valid_df.agg(F.sum(F.size("weights"))).first()[0] or 0
        if n_weights > _MAX_WEIGHTS:
            raise ValueError(f"{n_weights} weights are too many to send to every task")
        tables = {name: {} for name in (*inputs, _OUTPUT)}
        zeros = [0.0]
        for row in valid_df.dropDuplicates(["input_name", "code"]).collect():
            tables[row.input_name][row.code] = row.weights
            zeros = [0.0] * len(row.weights)
        output_weights = tables.pop(_OUTPUT).get(0, zeros)
        return cls(
            inputs=tuple(inputs),
            codes=tuple(
                np.array(list(table), dtype=np.int64) for table in tables.values()
            ),
            vectors=tuple(
                np.array([*table.values(), table.get(_FALLBACK_CODE, zeros)])
                for table in tables.values()
            ),
            output=np.array(output_weights),
        )

    def preprocess(self, batch: pd.DataFrame) -> list[np.ndarray]:
        """Map each input's codes to indices into `vectors`; -1 selects the last (fallback) row."""
        return [
            pd.Index(codes).get_indexer(batch[c])
            for c, codes in zip(self.inputs, self.codes)
        ]

    def predict(self, indices: list[np.ndarray]) -> np.ndarray:
        """Return the scores. Avoids matrix multiplication, whose rounding depends on the batch."""
        hidden = sum(embeddings[idx] for embeddings, idx in zip(self.vectors, indices))
        return sigmoid((np.maximum(hidden, 0.0) * self.output).sum(axis=1))

    def transform(self, rows: DataFrame) -> DataFrame:
        """Append a `score` column to a batch or streaming DataFrame with the input columns."""
        return add_scores(rows, self.inputs, self.predict, self.preprocess)
