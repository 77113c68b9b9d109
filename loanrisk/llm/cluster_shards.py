"""Partition vectors into overlapping clusters, then into shards that fit in one task.

Oversized cells are split recursively around centroids fitted on a sample. Each vector is assigned
to its nearest centroid, and also to the next nearest ones if their cells could contain a match.

Dense groups of near-duplicates cannot be split. Vectors within half the threshold angle of their
centroid (the core) all match each other, so they form a *clique* and need no comparison. A cell
that stays oversized is hash-partitioned into tiles, and every pair of tiles is compared unless
both belong to the same clique.
"""

import math
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sort_array,
    transform,
    try_divide,
    when,
    xxhash64,
)

from loanrisk.llm.checkpoints import settle
from loanrisk.llm.pruned_graph import refine_centroids, steps, widen_cosine_threshold
from loanrisk.operators.small_tables import prepare_lookup

MAX_CENTRES, SAMPLE_PER_CENTRE = 1024, 16
SHARDS_PER_TASK = 8
NO_CLIQUE = 0

# Stop splitting a cell that retains more than this fraction of its parent's non-core vectors.
MAX_RETAINED_FRACTION = 0.9

# Well above the floating-point rounding error of a cosine similarity.
_TOLERANCE = 1e-9


class Sharding(NamedTuple):
    """Sharding settings: minimum cosine similarity, vectors per shard, and cells per vector."""

    threshold: float
    capacity: int
    overlap: int

    def with_cells(self, nodes: DataFrame) -> DataFrame:
        """Add each ``node``'s sorted ``cells`` within its ``space``, and its ``clique``.

        Each level is checkpointed without vectors, which are joined back only for cells that need
        another split.
        """
        members = nodes.selectExpr(
            "node", "vector", "space AS cell", "false AS is_core"
        )
        members = members.withColumn("loose_before", lit(math.inf))
        leaves = []
        non_core_count = count_if(~col("is_core"))
        can_split = (non_core_count > self.capacity) & (
            non_core_count <= MAX_RETAINED_FRACTION * F.max("loose_before")
        )
        while True:
            oversized_cells = prepare_lookup(
                members.groupBy("cell")
                .agg(
                    count("*").alias("size"),
                    non_core_count.alias("loose"),
                    can_split.alias("splits"),
                )
                .filter(col("size") > self.capacity)
            )
            with_sizes = members.join(oversized_cells, "cell", "left")
            clique = when(col("is_core") & col("size").isNotNull(), col("cell"))
            leaves.append(
                with_sizes.filter("splits IS NOT TRUE").select("node", "cell", clique)
            )
            if oversized_cells.filter("splits").isEmpty():
                break
            to_split = with_sizes.filter("splits")
            if "vector" not in to_split.columns:
                to_split = to_split.join(nodes.select("node", "vector"), "node")
            members = settle(self._split(to_split))
        assignments = (
            reduce(DataFrame.union, leaves)
            .toDF("node", "cell", "clique")
            .groupBy("node")
            .agg(
                sort_array(collect_list("cell")).alias("cells"),
                coalesce(F.min("clique"), lit(NO_CLIQUE)).alias("clique"),
            )
        )
        return nodes.join(assignments, "node")

    def shards(self, assigned_nodes: DataFrame) -> DataFrame:
        """Return a row per node and ``cell`` with its ``tile`` and tiles to compare (``meets``)."""
        members = assigned_nodes.withColumn("cell", explode("cells"))
        in_clique = col("clique") != NO_CLIQUE
        cell_window = Window.partitionBy("cell")
        num_tiles = ceil(col("count") / self.capacity)
        tile_ranges = (
            members.groupBy("cell", "clique")
            .count()
            .select(
                "cell",
                "clique",
                (
                    F.sum(num_tiles).over(cell_window.orderBy("clique")) - num_tiles
                ).alias("first"),
                num_tiles.alias("tiles"),
                F.sum(num_tiles).over(cell_window).alias("all_tiles"),
                F.sum("count").over(cell_window).alias("size"),
            )
            .filter(col("size") > self.capacity)
        )
        first_tile = col("first")
        num_skipped = when(in_clique, col("tiles")).otherwise(0)
        tiles_to_compare = transform(
            array_repeat(lit(0), (col("all_tiles") - num_skipped).cast("int")),
            lambda _, tile: when(tile < first_tile, tile).otherwise(tile + num_skipped),
        )
        return members.join(
            prepare_lookup(tile_ranges), ["cell", "clique"], "left"
        ).select(
            *members.columns,
            coalesce(first_tile + pmod(xxhash64("key"), "tiles"), lit(0)).alias("tile"),
            coalesce(tiles_to_compare, array(lit(0).cast("long"))).alias("meets"),
        )

    def _split(self, members: DataFrame) -> DataFrame:
        """Assign members to child cells, salting large cells to spread them across tasks."""
        num_centroids = ceil(col("loose") * 2 * self.overlap / self.capacity)
        members = members.withColumns(
            {
                "wanted": least(
                    greatest(num_centroids, lit(4 * self.overlap)), lit(MAX_CENTRES)
                ),
                "lots": ceil(col("size") / (SHARDS_PER_TASK * self.capacity)),
                "draw": pmod(xxhash64("cell", "vector"), lit(2**53)),
            }
        )
        # Stratify by core membership so that near-duplicates do not dominate the sample.
        stratum_size = when(col("is_core"), col("size") - col("loose")).otherwise(
            col("loose")
        )
        sample_fraction = try_divide(SAMPLE_PER_CENTRE * col("wanted"), stratum_size)
        sample = members.filter(col("draw") / 2**53 < sample_fraction)

        def fit_centroids(table: pa.Table) -> pa.Table:
            centroids = self._centres(
                to_unit_vectors(table.sort_by("draw")), table["wanted"][0].as_py()
            )
            return pa.table(
                [table["cell"][:1], table["lots"][:1], [centroids.tobytes()]],
                parent_columns,
            )

        def assign_cells(table: pa.Table, parent: pa.Table) -> pa.Table:
            if not len(table):
                return pa.table({})
            points = to_unit_vectors(table)
            centroids = np.frombuffer(parent["centres"][0].as_py()).reshape(
                -1, points.shape[1]
            )
            indices, child_ids, is_core = self._nearest(points, centroids)
            assigned = table.drop_columns(["vector", "lot"]).take(indices)
            return assigned.append_column("child", [child_ids]).append_column(
                "is_core", [is_core]
            )

        parent_columns = ["parent", "parent_lots", "centres"]
        parents = (
            sample.groupBy("cell")
            .applyInArrow(
                fit_centroids, "parent bigint, parent_lots bigint, centres binary"
            )
            .selectExpr(
                "parent",
                "explode(sequence(0, parent_lots - 1)) AS parent_lot",
                "centres",
            )
        )
        salted = members.selectExpr(
            "node", "vector", "cell", "loose", "draw % lots AS lot"
        )
        schema = (
            salted.drop("vector", "lot")
            .schema.add("child", "long")
            .add("is_core", "boolean")
        )
        return (
            salted.groupBy("cell", "lot")
            .cogroup(parents.groupBy("parent", "parent_lot"))
            .applyInArrow(assign_cells, schema.toNullable())
            .withColumn("cell", xxhash64("cell", "child"))
            .selectExpr("node", "cell", "is_core", "loose AS loose_before")
        )

    def _centres(self, points: np.ndarray, max_centroids: int) -> np.ndarray:
        """Fit centroids from seeds spaced well over the threshold angle apart.

        The spacing ensures that a group of near-duplicates gets only one centroid.
        """
        max_similarity = widen_cosine_threshold(self.threshold, 0.75 * self.overlap)
        seed_indices = []
        is_candidate = np.ones(len(points), bool)
        while len(seed_indices) < max_centroids and is_candidate.any():
            seed_indices.append(is_candidate.argmax())
            is_candidate &= points @ points[seed_indices[-1]] < max_similarity
        return refine_centroids(points, points[seed_indices])

    def _nearest(self, points: np.ndarray, centroids: np.ndarray) -> list[np.ndarray]:
        """Return the point index, centroid index and core flag of each assignment, as arrays."""
        max_distance = math.sqrt(2 - 2 * self.threshold)
        core_threshold = widen_cosine_threshold(self.threshold, 0.5) + _TOLERANCE
        centroid_distances = np.sqrt(np.maximum(2 - 2 * centroids @ centroids.T, 0))
        assignments = []
        for indices in steps(len(points)):
            scores = points[indices] @ centroids.T
            nearest = np.argsort(-scores, axis=1)[:, : self.overlap]
            scores = np.take_along_axis(scores, nearest, axis=1)
            is_assigned = (
                scores[:, :1] - scores
                <= max_distance * centroid_distances[nearest[:, :1], nearest]
            )
            assignments.append(
                (
                    indices[np.nonzero(is_assigned)[0]],
                    nearest[is_assigned],
                    scores[is_assigned] >= core_threshold,
                )
            )
        return [np.concatenate(column) for column in zip(*assignments)]


def to_unit_vectors(table: pa.Table) -> np.ndarray:
    """L2-normalise equal-dimension vectors in float64, rescaling to avoid overflow or underflow."""
    values = table["vector"].combine_chunks().flatten().cast(pa.float64())
    matrix = values.to_numpy().reshape(len(table), -1)
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
