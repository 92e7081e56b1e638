"""Exact near-duplicate detection for embeddings using tiled comparison in principal-axis order.

Exact duplicates are merged first. The distinct vectors of each label are partitioned into tiles
along the first principal axis, and each vector is compared only with tiles close enough on that
axis to meet the similarity threshold. Dot products between two tiles are accumulated a few
dimensions at a time, highest energy first. The remaining dimensions contribute at most the product
of the two suffix norms (Cauchy-Schwarz), so most pairs are pruned early.

Each tile comparison emits per-vector link counts and a spanning forest, never the full pair list.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from clickmill.functions.arrays import constant_array, let
from clickmill.llm.blocks import block_bytes
from clickmill.llm.components import connected_components, merge_labels, with_components
from clickmill.operators.lookup import Lookup, attach
from clickmill.sources.scratch import materialize_and_clean_up, materialize

# Only vectors with the same group key are compared. The key plus both hashes identifies a vector.
_GROUP = ["label", "n_dims"]
_IDENTITY = [*_GROUP, "hash", "second_hash"]

_BINS_PER_UNIT = 256
_LEADING_DIMS = 16
_PANEL_ROWS = 512

# Tolerance on the pruning bounds, so that rounding error never prunes a matching pair.
_SLACK = 1e-9


def embedding_groups(
    vectors: DataFrame, threshold: float = 0.98, label: str | None = "label"
) -> DataFrame:
    """Group near-duplicates, returning `vec_id`, `n_links`, `component_id` and `kept` per row.

    Two rows are linked if they have the same `label` (not checked when `label` is None) and the
    cosine similarity of their `embedding`s is at least `threshold` in double precision. `n_links`
    is the number of directly linked rows, `component_id` is the smallest id in the connected
    component, and `kept` is true if that is the row's own id.

    A row has no links if its label is null, or its vector is null, empty, zero, or has a null or
    non-finite element. Vectors of different lengths are not compared. Duplicate rows are linked to
    each other and get identical results. Null ids sort last. Other columns are ignored.
    Empty input returns an empty DataFrame.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be in (0, 1]")
    vector = F.col("embedding")
    label_col = F.col(label) if label else F.lit(0)
    # With no match, array_contains returns null if the array has a null. NaN sorts above infinity.
    has_no_nulls = F.array_contains(vector, math.inf).isNotNull()
    max_abs = _max_abs(vector)
    is_valid = (
        label_col.isNotNull() & has_no_nulls & (max_abs > 0) & (max_abs < math.inf)
    )
    rows = vectors.select(
        F.col("vec_id").cast("long"),
        label_col.alias("label"),
        F.when(is_valid, F.size(vector)).alias("n_dims"),
        F.xxhash64(vector).alias("hash"),
        F.xxhash64(F.lit(1), vector).alias("second_hash"),
        vector,
    )
    valid_rows = rows.filter(F.col("n_dims").isNotNull())
    linked = materialize_and_clean_up(
        vectors.sparkSession,
        "vector-groups",
        partial(_link_similar_vectors, valid_rows, threshold),
    )
    rows = attach(rows.drop("embedding"), Lookup.stored(linked, _IDENTITY))
    component_id = F.coalesce("component_id", "vec_id")
    return rows.select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
    )


def _link_similar_vectors(rows: DataFrame, threshold: float) -> DataFrame:
    """Return `n_links` and `component_id` for each distinct vector with at least one link."""
    deduplicated = rows.groupBy(*_IDENTITY, "embedding").agg(
        F.count("*").alias("copies"), F.min("vec_id").alias("first_id")
    )
    points = materialize(
        deduplicated.withColumn("node", F.monotonically_increasing_id()), "vectors"
    )
    axes = principal_axes(points)
    broadcast_axes = rows.sparkSession.sparkContext.broadcast(axes)
    tile_results = (
        _tile_pairs(points, axes, threshold)
        .groupBy(*_GROUP, "low_tile", "high_tile")
        .applyInArrow(
            lambda tiles: _compare_tiles(tiles, broadcast_axes.value, threshold),
            "node long, root long, n_partners long",
        )
    )
    tile_results = materialize(tile_results, "tile-reports")
    edges = tile_results.filter("node != root").selectExpr("node AS a", "root AS b")
    neighbor_counts = tile_results.groupBy("node").agg(
        F.sum("n_partners").alias("n_partners")
    )
    linked = (
        with_components(points.drop("embedding"), connected_components(edges))
        .join(neighbor_counts, "node", "left")
        .withColumn("n_links", F.expr("coalesce(n_partners, 0) + copies - 1"))
        .filter("n_links > 0")
    )
    linked = materialize(linked, "linked-vectors")
    component_ids = linked.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    result = attach(linked, Lookup.computed(component_ids, ["component"]))
    return result.select(*_IDENTITY, "n_links", "component_id")


def principal_axes(points: DataFrame) -> np.ndarray:
    """Return the unit vectors' principal axes as orthonormal columns, highest energy first.

    The basis is computed for the most common `embedding` length; other vectors are not rotated.
    """
    n_dims = points.agg(F.mode(F.size("embedding"), deterministic=True)).first()[0] or 1

    def sum_second_moments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        moments = np.zeros((n_dims, n_dims))
        for batch in batches:
            vectors = _to_scaled_matrix(batch["embedding"], n_dims)
            unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
            moments += unit_vectors.T @ unit_vectors
        yield pa.record_batch(
            {"cell": np.arange(moments.size), "moment": moments.ravel()}
        )

    embeddings = points.select("embedding").filter(F.size("embedding") == n_dims)
    sums = (
        embeddings.mapInArrow(sum_second_moments, "cell long, moment double")
        .groupBy("cell")
        .sum("moment")
    )
    cells, totals = (column.to_numpy() for column in sums.toArrow().columns)
    moments = np.bincount(cells, totals, n_dims**2).reshape(n_dims, n_dims)
    return np.linalg.eigh(moments).eigenvectors[:, ::-1].copy()


def _tile_pairs(points: DataFrame, axes: np.ndarray, threshold: float) -> DataFrame:
    """Replicate each vector once per tile that may contain a neighbor, including its own tile.

    Tiles are derived from a histogram along the first axis. A large bin spans multiple tiles.
    """
    bin_index = F.floor(_first_coordinate(axes) * _BINS_PER_UNIT)
    binned = points.select(
        *_GROUP, "node", "copies", "embedding", bin_index.alias("bin")
    )
    radius = math.ceil(math.sqrt(2 - 2 * threshold + _SLACK) * _BINS_PER_UNIT) + 1
    bin_window = Window.partitionBy(*_GROUP).orderBy("bin")

    def cumulative_count(offset: int) -> Column:
        frame = bin_window.rangeBetween(Window.unboundedPreceding, offset)
        return F.coalesce(F.sum("count").over(frame), F.lit(0))

    histogram = binned.groupBy(*_GROUP, "bin").count()
    histogram = histogram.withColumns(
        {
            "before": cumulative_count(-1),
            "nearest": cumulative_count(-radius - 1),
            "end": cumulative_count(radius),
        }
    )
    rows_per_tile = F.ceil(
        block_bytes(points.sparkSession) / (8 * F.col("n_dims") + 64)
    )

    def to_tile(rank: Column) -> Column:
        return F.floor(rank / rows_per_tile)

    tiled = attach(binned, Lookup.computed(histogram, [*_GROUP, "bin"])).withColumns(
        {
            "tile": to_tile(F.col("before") + F.pmod(F.xxhash64("node"), "count")),
            "other": F.explode(
                F.sequence(to_tile(F.col("nearest")), to_tile(F.col("end") - 1))
            ),
        }
    )
    return tiled.select(
        *_GROUP,
        F.least("tile", "other").alias("low_tile"),
        F.greatest("tile", "other").alias("high_tile"),
        (F.col("tile") <= F.col("other")).alias("in_low"),
        (F.col("tile") >= F.col("other")).alias("in_high"),
        "node",
        "copies",
        "embedding",
    )


def _first_coordinate(axes: np.ndarray) -> Column:
    """Project the normalized embedding onto the first axis."""
    axis = constant_array(str(axes[:, 0].tolist()), DoubleType())

    def dot(left: Column, right: Column) -> Column:
        products = F.zip_with(left, right, lambda a, b: a * b)
        return F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)

    def project(vector: Column) -> Column:
        projection = F.when(F.size(vector) == len(axes), dot(vector, axis)).otherwise(
            vector[0]
        )
        return projection / F.sqrt(dot(vector, vector))

    embedding = F.col("embedding").cast("array<double>")
    return let(
        let(
            _max_abs(embedding),
            lambda scale: F.transform(embedding, lambda x: x / scale),
        ),
        project,
    )


def _max_abs(vector: Column) -> Column:
    return F.greatest(F.array_max(vector), -F.array_min(vector))


def _to_scaled_matrix(embeddings: pa.Array, n_dims: int) -> np.ndarray:
    """Convert embeddings to matrix rows, each scaled by a power of two so squaring cannot overflow."""
    vectors = embeddings.flatten().cast(pa.float64()).to_numpy().reshape(-1, n_dims)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _compare_tiles(tiles: pa.Table, axes: np.ndarray, threshold: float) -> pa.Table:
    """Return the local component root and neighbor count of each vector linked in a tile pair.

    Neighbor counts include each neighbor's exact duplicates.
    """
    vectors = _to_scaled_matrix(
        tiles["embedding"].combine_chunks(), tiles["n_dims"][0].as_py()
    )
    staged_vectors = _StagedVectors(vectors, axes, threshold)
    nodes = tiles["node"].to_numpy()
    copies = tiles["copies"].to_numpy()
    low, high = (
        np.flatnonzero(tiles[side].to_numpy()) for side in ("in_low", "in_high")
    )
    is_same_tile = tiles["low_tile"][0] == tiles["high_tile"][0]
    labels = np.arange(len(nodes))
    neighbor_counts = np.zeros(len(nodes), np.int64)
    for row, column in product(
        range(0, len(low), _PANEL_ROWS), range(0, len(high), _PANEL_ROWS)
    ):
        if is_same_tile and row > column:
            continue
        left, right = staged_vectors.links(
            low[row:][:_PANEL_ROWS], high[column:][:_PANEL_ROWS]
        )
        if is_same_tile:
            left, right = left[left < right], right[left < right]
        np.add.at(neighbor_counts, left, copies[right])
        np.add.at(neighbor_counts, right, copies[left])
        merge_labels(labels, left, right)
    result = pa.table(
        {"node": nodes, "root": nodes[labels], "n_partners": neighbor_counts}
    )
    return result.filter(neighbor_counts > 0)


class _StagedVectors:
    """Rotated unit vectors split by dimension into stages, with suffix norms for early pruning."""

    def __init__(self, vectors: np.ndarray, axes: np.ndarray, threshold: float) -> None:
        self._vectors = vectors
        self._threshold = threshold
        self._norms = np.linalg.norm(vectors, axis=1)
        n_dims = vectors.shape[1]
        unit_vectors = vectors / self._norms[:, None]
        rotated = unit_vectors @ axes if n_dims == len(axes) else unit_vectors
        self._stages, start = [], 0
        while start < n_dims:
            end = max(2 * start, _LEADING_DIMS)
            suffix_norms = np.linalg.norm(rotated[:, end:], axis=1)
            self._stages.append((rotated[:, start:end].copy(), suffix_norms))
            start = end

    def links(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the index pairs from two row panels whose cosine similarity meets the threshold."""
        products = 0.0
        for stage, suffix_norms in self._stages:
            products += stage[left] @ stage[right].T
            is_candidate = (
                products + np.outer(suffix_norms[left], suffix_norms[right])
                >= self._threshold - _SLACK
            )
            rows = is_candidate.any(axis=1)
            columns = is_candidate.any(axis=0)
            left = left[rows]
            right = right[columns]
            products = products[rows][:, columns]
            if not len(left):
                return left, right
        # Verify candidates on the unrotated vectors to avoid rounding error from the rotation.
        cosines = self._vectors[left] @ self._vectors[right].T
        cosines /= np.outer(self._norms[left], self._norms[right])
        rows, columns = np.nonzero(cosines >= self._threshold)
        return left[rows], right[columns]
