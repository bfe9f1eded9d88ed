"""Connected components using union-find within partitions and graph contraction across them."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from tidehouse.llm.tasks import Batches, map_partitions
from tidehouse.session import Materializer

EDGES_PER_TASK = 1_000_000


def union_find(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct nodes of an edge list and the smallest node in each one's component."""
    nodes, endpoints = np.unique(np.stack([left, right]), return_inverse=True)
    parent = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return nodes, nodes[parent]


def connected_components(
    edges: DataFrame, materialize: Materializer, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each ``node`` of the (``left``, ``right``) edges to its ``root``, the smallest node in its component.

    Edges are repartitioned evenly regardless of node degree, and each task reduces its partition to a spanning
    forest. Each node takes its smallest local root as its parent, and paths are compressed. The edges left between
    trees form a much smaller graph, which is solved recursively. ``materialize`` truncates lineage at each step.
    """
    edges = materialize(
        edges.select("left", "right").filter(col("left") != col("right")).distinct()
    )
    num_tasks = 1 + edges.count() // links_per_task
    forests = materialize(
        map_partitions(
            edges.repartition(num_tasks), _build_spanning_forest, "node long, root long"
        )
    )
    if num_tasks == 1:
        return forests
    trees = _compress_paths(
        forests.groupBy("node").agg(F.min("root").alias("root")), materialize
    )
    local_edges = forests.select(col("node").alias("left"), col("root").alias("right"))
    contracted = replace_with_roots(
        replace_with_roots(local_edges, "left", trees), "right", trees
    )
    return materialize(
        replace_with_roots(
            trees, "root", connected_components(contracted, materialize, links_per_task)
        )
    )


def replace_with_roots(df: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    """Replace the nodes in a column with their roots. Nodes without a root are left unchanged."""
    root_lookup = roots.select(col("node").alias(column), col("root").alias("_root"))
    return (
        df.join(root_lookup, column, "left")
        .withColumn(column, coalesce("_root", column))
        .select(*df.columns)
    )


def _build_spanning_forest(batches: Batches) -> Batches:
    if batch_list := list(batches):
        edges = pa.Table.from_batches(batch_list)
        yield pa.record_batch(
            list(union_find(edges["left"].to_numpy(), edges["right"].to_numpy())),
            ["node", "root"],
        )


def _compress_paths(parents: DataFrame, materialize: Materializer) -> DataFrame:
    """Apply pointer jumping until every node points directly at the root of its tree."""
    parents = materialize(parents)
    while True:
        updated = materialize(
            replace_with_roots(
                parents.withColumn("before", col("root")), "root", parents
            )
        )
        parents = updated.drop("before")
        if updated.filter(col("root") != col("before")).isEmpty():
            return parents
