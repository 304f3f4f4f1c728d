"""Connected components of an undirected graph.

Uses the alternating large-star/small-star algorithm from Kiveris et al., "Connected Components in
MapReduce and Beyond" (2014), which needs few iterations even for long paths. Each step is an
aggregate and a join, so a high-degree node does not overload a single task. Between iterations,
each task contracts the edges in its own partition, which eliminates most iterations.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    when,
)

from oddsledger.functions.batches import Batches, coalesce_batches
from oddsledger.session import checkpoint, rows_per_task, materialize


def label_components(
    node_count: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the minimum node in each node's component, given local edges and 0-based node IDs."""
    root = np.arange(node_count)
    while (unmerged := root[left] != root[right]).any():
        left = root[left[unmerged]]
        right = root[right[unmerged]]
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while (root[root] != root).any():
            root = root[root]
    return root


def _contract_links(edges: DataFrame, num_partitions: int) -> DataFrame:
    """Contract each bounded chunk of edges into stars rooted at its components' minimum nodes."""
    chunk_rows = rows_per_task(edges.sparkSession)

    def to_stars(batches: Batches) -> Iterator[pa.RecordBatch]:
        for chunk in coalesce_batches(batches, chunk_rows):
            endpoints = pa.concat_arrays(chunk.columns)
            node_ids = endpoints.unique().sort()
            indices = pc.index_in(endpoints, node_ids).to_numpy()
            root = label_components(len(node_ids), *np.split(indices, 2))
            leaves = np.flatnonzero(root != np.arange(len(node_ids)))
            yield pa.record_batch(
                [node_ids.take(leaves), node_ids.take(root[leaves])], chunk.schema
            )

    partitioned = edges.repartitionByRange(num_partitions, "low", "high")
    return checkpoint(partitioned.mapInArrow(to_stars, edges.schema))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbors to the minimum of the node and its neighbors."""
    min_neighbors = edges.groupBy(col("high").alias("node")).agg(
        F.min("low").alias("lowest")
    )
    # Materialize so Spark can split skewed keys (high-degree nodes). Its skew join optimization
    # only applies when both sides are plain tables.
    joined = edges.join(materialize(min_neighbors), col("low") == col("node"), "left")
    return joined.select("high", coalesce("lowest", "low").alias("low")).distinct()


def _small_star_step(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbors to the minimum among them."""
    joined = edges.join(edges.groupBy("high").agg(F.min("low").alias("lowest")), "high")
    node = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    return joined.select(node.alias("high"), col("lowest").alias("low")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node is either a root or a leaf of exactly one root."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_leaf)")
    violates_star = bool_or("is_leaf") & (count("*") > 1)
    return (
        endpoints.groupBy("node")
        .agg(violates_star.alias("in_a_chain"))
        .filter("in_a_chain")
        .isEmpty()
    )


def find_component_roots(pairs: DataFrame) -> DataFrame:
    """Map each non-root node in the two-column edge list to its component's minimum node."""
    left, right = pairs.columns
    ordered = pairs.select(
        greatest(left, right).alias("high"), least(left, right).alias("low")
    )
    edges = checkpoint(ordered.filter("high <> low").distinct())
    num_partitions = edges.count() // rows_per_task(edges.sparkSession) + 1
    edges = _contract_links(edges, num_partitions)
    while not _is_star_forest(edges):
        edges = _contract_links(_small_star_step(_large_star(edges)), num_partitions)
    return edges


def connected_components(nodes: DataFrame, pairs: DataFrame) -> DataFrame:
    """Add ``group_id``, the minimum node reachable through ``pairs``, and ``group_size``.

    ``nodes`` has one string column of distinct IDs, and ``pairs`` has two ID columns.
    """
    (node_col,) = nodes.columns
    roots = find_component_roots(pairs).toDF(node_col, "group_id")
    sizes = roots.groupBy("group_id").agg((count("*") + 1).alias("group_size"))
    return (
        nodes.join(roots, node_col, "left")
        .withColumn("group_id", coalesce("group_id", node_col))
        .join(sizes, "group_id", "left")
        .select(
            node_col, "group_id", coalesce("group_size", lit(1)).alias("group_size")
        )
    )
