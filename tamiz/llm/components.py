"""Connected components by repeated local contraction.

Each task finds the components of its own partition of edges. Every node is assigned its smallest root
across all tasks, and the edges between these roots form a smaller graph, which is contracted
recursively. The number of edges per task is bounded regardless of component size or node degree.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tamiz.llm.rows import prepare_join_side
from tamiz.session import stage_as_parquet

EDGES_PER_TASK = 500_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each `node` in the edge list (`a`, `b`) with its `component`, identified by the smallest node in it."""
    edges = stage_as_parquet(
        edges.selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
    )
    num_partitions = math.ceil(edges.count() / edges_per_task)
    if num_partitions <= 1:
        return prepare_join_side(
            edges.coalesce(1).mapInArrow(_contract_edges, "node long, component long")
        )
    local_roots = edges.repartitionByRange(num_partitions, "a", "b").mapInArrow(
        _contract_edges, "node long, component long"
    )
    parents = prepare_join_side(
        local_roots.groupBy("node").agg(F.min("component").alias("component"))
    )
    contracted_edges = (
        relabel_nodes(relabel_nodes(edges, "a", parents), "b", parents)
        .filter("a != b")
        .distinct()
    )
    return prepare_join_side(
        relabel_nodes(
            parents, "component", connected_components(contracted_edges, edges_per_task)
        )
    )


def relabel_nodes(df: DataFrame, column: str, components: DataFrame) -> DataFrame:
    """Replace the nodes in `column` with their component ids. Unmatched nodes are left unchanged."""
    labels = components.select(
        F.col("node").alias(column), F.col("component").alias("new_label")
    )
    return (
        df.join(labels, column, "left")
        .withColumn(column, F.coalesce("new_label", column))
        .select(*df.columns)
    )


def find_local_components(
    a: np.ndarray, b: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct nodes of an in-memory edge list and the smallest node in the component of each."""
    nodes, endpoints = np.unique(np.stack([a, b]), return_inverse=True)
    roots = np.arange(len(nodes))
    while (roots[endpoints[0]] != roots[endpoints[1]]).any():
        np.minimum.at(roots, roots[endpoints].max(axis=0), roots[endpoints].min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return nodes, nodes[roots]


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if batches := list(batches):
        edges = pa.Table.from_batches(batches)
        components = find_local_components(edges["a"].to_numpy(), edges["b"].to_numpy())
        yield pa.record_batch(list(components), names=["node", "component"])
