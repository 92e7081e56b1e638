"""Connected components of a graph given as an edge list with node ids of type long."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickmill.llm.blocks import block_bytes
from clickmill.operators.lookup import Lookup, attach
from clickmill.sources.scratch import materialize

_BYTES_PER_EDGE = 16


def connected_components(links: DataFrame, seed: int = 0) -> DataFrame:
    """Label each `node` in the edge list `(a, b)` with its `component`, the id of a member node.

    Each round contracts every node into its minimum-hash neighbour, unless its own hash is lower.
    This shrinks any graph, including chains and stars, by a constant factor on average. Rounds
    repeat until the edge count fits in one block. All steps pre-aggregate or salt hub nodes.
    """
    links = materialize(links.select("a", "b"), "links")
    if links.count() * _BYTES_PER_EDGE <= block_bytes(links.sparkSession):
        grouped = (
            links.withColumn("block", F.lit(0))
            .repartitionById(1, "block")
            .groupBy("block")
        )
        return materialize(
            grouped.applyInArrow(_label_components, "node long, component long"),
            "components",
        )
    bidirectional = links.union(links.select("b", "a"))
    min_priority = F.min(F.least(_priority("a", seed), _priority("b", seed)))
    parents = bidirectional.groupBy("a").agg(min_priority["node"].alias("parent"))
    parents = Lookup.computed(parents, ["a"])
    src_mapped = attach(links, parents).select(
        F.col("b").alias("a"), F.col("parent").alias("b")
    )
    mapped = attach(src_mapped, parents, source=links.toDF("b", "a")).filter(
        "b != parent"
    )
    reduced = mapped.select(
        F.least("b", "parent").alias("a"), F.greatest("b", "parent").alias("b")
    )
    parent_labels = connected_components(reduced.distinct(), seed + 1).toDF(
        "parent", "component"
    )
    node_labels = attach(
        parents.table, Lookup.stored(parent_labels, ["parent"])
    ).select(
        F.col("a").alias("node"), F.coalesce("component", "parent").alias("component")
    )
    return materialize(node_labels, "components")


def with_components(df: DataFrame, components: DataFrame) -> DataFrame:
    """Add the `component` of each row's `node`. An isolated node is its own component."""
    joined = df.join(components, "node", "left")
    return joined.withColumn("component", F.coalesce("component", "node"))


def merge_labels(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union the components of each index pair in place, labelling each by its minimum index."""
    while (is_disjoint := labels[left] != labels[right]).any():
        left = labels[left[is_disjoint]]
        right = labels[right[is_disjoint]]
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots := labels[labels], labels):
            labels[:] = roots


def _priority(column: str, seed: int) -> Column:
    return F.struct(
        F.xxhash64(column, F.lit(seed)).alias("hash"), F.col(column).alias("node")
    )


def _label_components(links: pa.Table) -> pa.Table:
    nodes, indices = np.unique(
        [links["a"].to_numpy(), links["b"].to_numpy()], return_inverse=True
    )
    labels = np.arange(len(nodes))
    merge_labels(labels, *indices.reshape(2, -1))
    return pa.table({"node": nodes, "component": nodes[labels]})
