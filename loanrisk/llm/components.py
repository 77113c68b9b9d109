"""Connected components of an edge list."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
)

from loanrisk.llm.batches import map_partitions
from loanrisk.llm.skew import salted_join
from loanrisk.workspace import checkpoint

EDGE_SCHEMA = "node bigint, root bigint"


def connected_components(
    edges: DataFrame, links_per_task: int = 1_000_000
) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its connected component.

    ``edges`` has the same two columns and is treated as undirected. Roots get no row of their own.

    Each iteration contracts edges within partitions of bounded size, then redirects every edge to
    its root's root: the small-star and large-star steps of Kiveris et al. (2014). Neither step adds
    edges, and the number of iterations is logarithmic in the length of the longest path. Every
    iteration is checkpointed.
    """
    oriented_edges = edges.filter(col("node") != col("root")).select(
        greatest("node", "root").alias("node"), least("node", "root").alias("root")
    )
    edges = checkpoint(oriented_edges)
    while (num_partitions := math.ceil(edges.count() / links_per_task)) > 1:
        # Range partitioning co-locates a node's edges but can still split a high-degree node.
        partitioned = edges.repartitionByRange(num_partitions, "node", "root")
        edges = checkpoint(map_partitions(partitioned, _contract, EDGE_SCHEMA))
        if _is_star_forest(edges):
            return edges
        edges = checkpoint(_compress_paths(edges))
    return checkpoint(map_partitions(edges.coalesce(1), _contract, EDGE_SCHEMA))


def to_star_edges(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a minimal edge list connecting each node to the smallest node in its component."""
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    roots = merge_roots(
        np.arange(len(nodes)), endpoints[: len(left)], endpoints[len(left) :]
    )
    non_roots = np.flatnonzero(roots != np.arange(len(nodes)))
    return nodes[non_roots], nodes[roots[non_roots]]


def merge_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the union-find ``roots``, indexed by node, after adding the given edges."""
    roots = roots.copy()
    while (needs_merge := roots[left] != roots[right]).any():
        left = roots[left[needs_merge]]
        right = roots[right[needs_merge]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots


def _contract(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    if batch_list := list(batches):
        edges = pa.Table.from_batches(batch_list)
        yield to_star_edges(edges["node"].to_numpy(), edges["root"].to_numpy())


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every non-root node appears in exactly one edge."""
    endpoints = edges.select(posexplode(array("node", "root")).alias("side", "end"))
    degrees = endpoints.groupBy("end").agg(
        F.min("side").alias("side"), count("*").alias("times")
    )
    return degrees.filter((col("side") == 0) & (col("times") > 1)).isEmpty()


def _compress_paths(edges: DataFrame) -> DataFrame:
    parents = edges.groupBy("node").agg(F.min("root")).toDF("root", "above")
    joined = salted_join(edges, parents, "root", "left")
    return joined.select("node", coalesce("above", "root").alias("root"))
