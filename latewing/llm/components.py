"""Distributed connected components for graphs too large for a single task."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from latewing.llm.arrays import coalesce_batches
from latewing.llm.shuffles import configure_executors, settle, salted_join

EDGE_SCHEMA = "node long, root long"

_BYTES_PER_CONTRACTION = 16 << 20


def contract_to_stars(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce the edges to a star forest, linking each node to the smallest node in its component."""
    nodes, endpoints = np.unique(np.stack([src, dst]), return_inverse=True)
    parent = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while (parent != (grandparent := parent[parent])).any():
            parent = grandparent
        endpoints = parent[endpoints]
    is_child = nodes != nodes[parent]
    return nodes[is_child], nodes[parent[is_child]]


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to ``root``, the smallest node in its component. Roots are omitted.

    ``edges`` has two bigint columns. Each iteration hooks every node onto its smallest neighbour and
    replaces edge endpoints with their parents (Liu and Tarjan, 2019), so even long chains converge
    in a few iterations. Each task also contracts the edges in its partition locally.
    """
    configure_executors(edges.sparkSession)
    while True:
        edges = settle(
            _orient_edges(edges)
            .distinct()
            .mapInArrow(_contract_batches, EDGE_SCHEMA)
            .distinct()
        )
        if _is_star_forest(edges):
            return edges
        parents = edges.groupBy("node").agg(F.min("root").alias("parent"))
        edges_with_parents = salted_join(edges, parents, "node", spread_by="root")
        edges_with_parents = salted_join(
            edges_with_parents, parents.toDF("root", "above"), "root", spread_by="node"
        )
        is_parent_edge = F.col("root") == F.col("parent")
        edges = edges_with_parents.select(
            F.when(is_parent_edge, F.col("node"))
            .otherwise(F.col("parent"))
            .alias("node"),
            F.coalesce("above", "root").alias("root"),
        )


def _orient_edges(edges: DataFrame) -> DataFrame:
    endpoint_cols = edges.columns
    return edges.select(
        F.greatest(*endpoint_cols).alias("node"), F.least(*endpoint_cols).alias("root")
    )


def _contract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in coalesce_batches(batches, _BYTES_PER_CONTRACTION):
        endpoints = (column.to_numpy() for column in batch.columns)
        yield pa.record_batch(list(contract_to_stars(*endpoints)), ["node", "root"])


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("root", "node")).alias("is_child", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.max("is_child").alias("is_child"), F.count("*").alias("n")
    )
    return degrees.filter("is_child = 1 AND n > 1").isEmpty()
