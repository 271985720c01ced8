"""Distributed connected components for graphs too large for a single machine.

Large-star and small-star steps alternate until every component is a star rooted at its smallest
node. The small-star step merges all connected edges within a task, which eliminates most
iterations. The edge count never grows, and each iteration is materialized to shared storage.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    greatest,
    least,
    posexplode,
)

from holdfast.llm.tasks import iter_complete_groups
from holdfast.operators.joins import lookup
from holdfast.runtime import materialize

EDGE_SCHEMA = "node long, parent long"


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Map each `node` in `edges` (node, parent) to its `root`, the smallest node in its component.

    Roots have no row of their own. Edge direction, self-loops and duplicate edges do not affect
    the result. Nulls are not allowed.
    """
    edges = edges.select(
        greatest("node", "parent").alias("node"),
        least("node", "parent").alias("parent"),
    )
    while True:
        by_node = edges.repartition("node").sortWithinPartitions("node")
        edges = materialize(by_node.mapInArrow(_small_star_step, EDGE_SCHEMA))
        if _is_star_forest(edges):
            return edges.withColumnRenamed("parent", "root")
        edges = _large_star_step(edges)


def compute_star_edges(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce edges to a star forest linking each non-root node to its component's smallest node."""
    nodes, endpoints = np.unique(np.stack([src, dst]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    root = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(root[root], root):
            root = root[root]
        endpoints = root[endpoints]
    has_parent = root != np.arange(len(nodes))
    return nodes[has_parent], nodes[root[has_parent]]


def _small_star_step(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for nodes, parents in iter_complete_groups(batches):
        yield pa.record_batch(
            list(compute_star_edges(nodes, parents)), ["node", "parent"]
        )


def _large_star_step(edges: DataFrame) -> DataFrame:
    """Repoint each edge to its parent's smallest parent. High-degree parents are salted."""
    grandparents = edges.groupBy("node").agg(F.min("parent").alias("above"))
    joined = lookup(
        edges,
        grandparents.withColumnRenamed("node", "parent"),
        on="parent",
        spread_by="node",
    )
    return joined.select("node", coalesce("above", "parent").alias("parent"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return True if no node has multiple parents, or both a parent and a child."""
    endpoints = edges.select(
        posexplode(array("node", "parent")).alias("is_parent", "end")
    )
    roles = count_if(col("is_parent") == 0) + F.max("is_parent")
    return (
        endpoints.groupBy("end")
        .agg(roles.alias("roles"))
        .filter(col("roles") > 1)
        .count()
        == 0
    )
