"""Approximate nearest neighbour search by cosine similarity, based on SRS (Sun et al., 2014).

Unit vectors are projected onto a few Gaussian directions. For two vectors at distance d, their
squared projected distance is d^2 times a chi-square variable. Each query traverses a kd-tree of
the projections, nearest leaf first, and verifies candidates against the original vectors. It
terminates once anything closer than its k-th best result has probably been visited already.

The top levels of the tree partition the table into cells, and each task builds one cell's subtree.
A query searches its own cell first, and then only the cells within its search radius.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    ceil,
    coalesce,
    col,
    dense_rank,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from loanrisk.llm.batches import flatten_lists, map_partitions, slice_by_size
from loanrisk.llm.kd_tree import KdTree, compute_tree_depth
from loanrisk.llm.skew import hash_sample
from loanrisk.operators.small_tables import literal_table
from loanrisk.workspace import checkpoint

MAX_CELL_DEPTH = 12
SAMPLE_PER_CELL = 64
LEAF_SIZE = 128
QUERY_BATCH_SIZE = 512

# Well above the rounding error of a cosine. Near-ties are kept until they are scored exactly.
_TOLERANCE = 1e-9

_NEIGHBOUR_SCHEMA = "query_id bigint, vec_id bigint, score double"


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 5,
    *,
    confidence: float = 0.99,
    dimensions: int = 12,
    rows_per_task: int = 8192,
    seed: int = 0,
) -> DataFrame:
    """Return each query's k nearest vectors as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. Each true neighbour
    is found with probability at least ``confidence``, and 1 makes the search exact. The score is
    the cosine similarity of the original vectors in double precision. Cell boundaries are fitted
    on a sample of up to 64 projections for each of up to 4,096 cells; all rows are searched.

    - Rows with a null id, or a null, empty, zero or non-finite vector, are excluded.
    - Shorter vectors are zero-padded, and long ones are never truncated.
    - Ties are broken by the smaller id. A query never matches a row with its own id.
    - Duplicate rows are separate candidates. Queries are deduplicated by id, keeping the greatest
      vector.
    - With fewer than k candidates all are returned, so an empty table gives an empty result.
    """
    spark = vectors.sparkSession
    # Among identical vectors, only the k + 1 smallest ids can reach the top k of any query.
    duplicate_rank = dense_rank().over(Window.partitionBy("vector").orderBy("vec_id"))
    candidates = (
        _filter_valid_vectors(vectors)
        .withColumn("copy", duplicate_rank)
        .filter(col("copy") <= k + 1)
    )
    candidates = checkpoint(candidates.drop("copy"))
    unique_queries = (
        _filter_valid_vectors(queries)
        .groupBy("vec_id")
        .agg(F.max("vector"))
        .toDF("query_id", "vector")
    )
    unique_queries = checkpoint(unique_queries)
    row_count, width = candidates.agg(F.count("*"), F.max(size("vector"))).first()
    query_width = unique_queries.agg(F.max(size("vector"))).first()[0]
    if not width or not query_width:
        return _rank_top_k(literal_table(spark, [], _NEIGHBOUR_SCHEMA), k)

    space = ProjectedSpace(max(width, query_width), dimensions, confidence, seed)
    cells = _fit_cells(
        candidates,
        space,
        min(compute_tree_depth(row_count, rows_per_task), MAX_CELL_DEPTH),
    )

    @arrow_udf("bigint")
    def assign_cell(batch: pa.Array) -> pa.Array:
        return pa.array(cells.leaf_of(space.project(space.read(batch))))

    @arrow_udf("array<bigint>")
    def find_nearby_cells(batch: pa.Array, min_scores: pa.Array) -> pa.Array:
        points = space.project(space.read(batch))
        squared_radii = space.squared_radius(min_scores.to_numpy())
        nearby_cells = []
        for batch_slice in _query_batch_slices(len(points)):
            in_radius = (
                cells.squared_gaps(points[batch_slice])
                <= squared_radii[batch_slice, None]
            )
            in_radius[np.arange(len(in_radius)), cells.leaf_of(points[batch_slice])] = (
                False
            )
            nearby_cells.extend(map(np.flatnonzero, in_radius))
        return pa.array(nearby_cells, pa.list_(pa.int64()))

    index = checkpoint(candidates.withColumn("cell", assign_cell("vector")))
    initial_probes = unique_queries.withColumns(
        {"floor": lit(-math.inf), "cell": assign_cell("vector")}
    )
    initial_matches = checkpoint(
        _rank_top_k(_search_cells(index, initial_probes, space, k, rows_per_task), k)
    )
    min_scores = initial_matches.filter(col("rank") == k).select(
        "query_id", col("score").alias("floor")
    )
    nearby_probes = (
        unique_queries.join(min_scores, "query_id", "left")
        .withColumn("floor", coalesce("floor", lit(-math.inf)))
        .withColumn("cell", explode(find_nearby_cells("vector", "floor")))
    )
    nearby_matches = _search_cells(index, nearby_probes, space, k, rows_per_task)
    return _rank_top_k(initial_matches.drop("rank").unionByName(nearby_matches), k)


def compute_recall(approximate: DataFrame, exact: DataFrame) -> float:
    """Return the fraction of exact neighbours that were found, or 1 if there are none."""
    join_keys = ["query_id", "vec_id"]
    exact_count = exact.count()
    return (
        exact.join(approximate, join_keys, "left_semi").count() / exact_count
        if exact_count
        else 1.0
    )


class ProjectedSpace:
    """A random projection with its early-termination criterion and per-task search."""

    def __init__(
        self, width: int, dimensions: int, confidence: float, seed: int
    ) -> None:
        self.directions = np.random.default_rng(seed).standard_normal(
            (width, dimensions)
        )
        self.stretch = chi_square_quantile(confidence, dimensions)

    def read(self, vectors: pa.Array) -> np.ndarray:
        """Convert vectors to a matrix, scaling each by a power of two so squares cannot overflow."""
        values, offsets = flatten_lists(vectors)
        matrix = np.zeros((len(vectors), len(self.directions)))
        matrix[np.arange(matrix.shape[1]) < np.diff(offsets)[:, None]] = (
            values.to_numpy()
        )
        return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])

    def project(self, matrix: np.ndarray) -> np.ndarray:
        """Normalise each row and project it onto the random directions."""
        return _normalize_rows(matrix) @ self.directions

    def squared_radius(self, cosines: np.ndarray) -> np.ndarray:
        """Return the squared search radius in projected space for each minimum cosine."""
        return self.stretch * (2 - 2 * cosines + _TOLERANCE)

    def search(self, index: pa.Table, queries: pa.Table, k: int) -> pa.Table:
        """Return each query's top k matches in ``index`` that meet its minimum score, ``floor``."""
        ids = index["vec_id"].to_numpy()
        query_ids = queries["query_id"].to_numpy()
        vectors = self.read(index["vector"].combine_chunks())
        query_vectors = self.read(queries["vector"].combine_chunks())
        tree_search = _BatchedTreeSearch(self, ids, vectors)
        min_scores = queries["floor"].to_numpy()
        results = []
        for batch_slice in _query_batch_slices(len(query_vectors)):
            query_idx, vector_idx = tree_search.shortlist(
                query_ids[batch_slice],
                query_vectors[batch_slice],
                min_scores[batch_slice],
                k,
            )
            query_idx += batch_slice.start
            scores = _rowwise_cosines(query_vectors, query_idx, vectors, vector_idx)
            order = np.lexsort((ids[vector_idx], -scores, query_idx))
            top_k = order[
                np.arange(len(order))
                - np.searchsorted(query_idx[order], query_idx[order])
                < k
            ]
            columns = [
                query_ids[query_idx[top_k]],
                ids[vector_idx[top_k]],
                scores[top_k],
            ]
            results.append(pa.table(columns, ["query_id", "vec_id", "score"]))
        return pa.concat_tables(results)


class _BatchedTreeSearch:
    """Searches a kd-tree of projected vectors for a batch of queries at a time."""

    def __init__(
        self, space: ProjectedSpace, ids: np.ndarray, vectors: np.ndarray
    ) -> None:
        self.space, self.ids = space, ids
        self.units = _normalize_rows(vectors)
        self.points = space.project(vectors)
        self.tree = KdTree(self.points, compute_tree_depth(len(ids), LEAF_SIZE))
        self.members = dict(_group_indices_by_value(self.tree.leaf_of(self.points)))

    def shortlist(
        self, query_ids: np.ndarray, queries: np.ndarray, min_scores: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the query and vector indices of each query's top k matches, including ties."""
        unit_queries = _normalize_rows(queries)
        points = self.space.project(queries)
        squared_gaps = self.tree.squared_gaps(points)
        leaf_order = np.argsort(squared_gaps, axis=1, kind="stable")
        top_scores = np.repeat(min_scores[:, None], k, axis=1)
        candidates = [(np.empty(0, int), np.empty(0, int), np.empty(0))]
        # Each query visits its nearest leaf, then the next one, two, four and so on.
        # Queries that visit the same leaf in the same round are processed together.
        for round_idx in range(self.tree.depth + 1):
            leaves = leaf_order[:, 2**round_idx // 2 : 2**round_idx]
            squared_radii = self.space.squared_radius(top_scores[:, :1])
            active_queries, leaf_positions = np.nonzero(
                np.take_along_axis(squared_gaps, leaves, axis=1) <= squared_radii
            )
            if not len(active_queries):
                break
            for leaf, probe_idx in _group_indices_by_value(
                leaves[active_queries, leaf_positions]
            ):
                query_idx = active_queries[probe_idx]
                vector_idx = self.members.get(leaf, np.empty(0, int))
                squared_distances = _squared_distances(
                    points[query_idx], self.points[vector_idx]
                )
                is_candidate = squared_distances <= self.space.squared_radius(
                    top_scores[query_idx, :1]
                )
                is_candidate &= query_ids[query_idx, None] != self.ids[vector_idx]
                vector_idx = vector_idx[is_candidate.any(axis=0)]
                is_candidate = is_candidate[:, is_candidate.any(axis=0)]
                cosines = np.where(
                    is_candidate,
                    unit_queries[query_idx] @ self.units[vector_idx].T,
                    -np.inf,
                )
                top_scores[query_idx] = np.partition(
                    np.hstack([top_scores[query_idx], cosines]), -k, axis=1
                )[:, -k:]
                row, column = np.nonzero(
                    is_candidate & (cosines >= top_scores[query_idx, :1] - _TOLERANCE)
                )
                candidates.append(
                    (query_idx[row], vector_idx[column], cosines[row, column])
                )
        query_idx, vector_idx, cosines = map(np.concatenate, zip(*candidates))
        in_top_k = cosines >= top_scores[query_idx, 0] - _TOLERANCE
        return query_idx[in_top_k], vector_idx[in_top_k]


def chi_square_quantile(probability: float, degrees: int) -> float:
    """Return the chi-square quantile (inverse CDF) for the given degrees of freedom."""
    if not 0 < probability <= 1:
        raise ValueError("The probability must be above 0 and at most 1")
    if probability == 1:
        return math.inf

    def cdf(value: float) -> float:
        orders = (degrees / 2 + n for n in range(int(value) + 100))
        log_terms = (
            n * math.log(value / 2) - value / 2 - math.lgamma(n + 1) for n in orders
        )
        return sum(map(math.exp, log_terms))

    low, high = 0.0, 4.0 * degrees + 100
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if cdf(middle) < probability else (low, middle)
    return high


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    vector = col("vector")
    is_finite = forall(vector, lambda value: F.abs(value) < math.inf)
    return df.select(
        col("vec_id").cast("long").alias("vec_id"),
        col("embedding").cast("array<double>").alias("vector"),
    ).filter(
        col("vec_id").isNotNull() & is_finite & exists(vector, lambda value: value != 0)
    )


def _fit_cells(vectors: DataFrame, space: ProjectedSpace, depth: int) -> KdTree:
    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            yield [list(space.project(space.read(batch["vector"])))]

    sample = hash_sample(
        vectors, xxhash64("vec_id", "vector"), SAMPLE_PER_CELL * 2**depth
    )
    points = map_partitions(sample, project, "point array<double>").toArrow()["point"]
    values = points.combine_chunks().flatten().to_numpy()
    return KdTree(values.reshape(-1, space.directions.shape[1]), depth)


def _search_cells(
    index: DataFrame,
    probes: DataFrame,
    space: ProjectedSpace,
    k: int,
    rows_per_task: int,
) -> DataFrame:
    """Cogroup vectors and queries by cell and search each. Skewed cells are salted on either side."""
    probes = checkpoint(probes)

    def count_salts(df: DataFrame, output_column: str) -> DataFrame:
        return df.groupBy("cell").agg(
            ceil(F.count("*") / (2 * rows_per_task)).alias(output_column)
        )

    # Safe to broadcast: one row per cell, so at most 4,096 rows.
    salt_counts = broadcast(
        count_salts(index, "parts").join(count_salts(probes, "blocks"), "cell")
    )

    def salt_and_replicate(
        df: DataFrame, id_column: str, salt_column: str, replica_column: str
    ) -> DataFrame:
        return (
            df.join(salt_counts, "cell")
            .withColumn(salt_column, pmod(xxhash64(id_column, "vector"), salt_column))
            .withColumn(
                replica_column, explode(sequence(lit(0), col(replica_column) - 1))
            )
        )

    def search(cell_vectors: pa.Table, cell_queries: pa.Table) -> pa.Table:
        if cell_vectors.num_rows and cell_queries.num_rows:
            return space.search(cell_vectors, cell_queries, k)
        empty_ids = np.empty(0, np.int64)
        return pa.table(
            {"query_id": empty_ids, "vec_id": empty_ids, "score": np.empty(0)}
        )

    group_keys = ["cell", "parts", "blocks"]
    return (
        salt_and_replicate(index, "vec_id", "parts", "blocks")
        .groupBy(*group_keys)
        .cogroup(
            salt_and_replicate(probes, "query_id", "blocks", "parts").groupBy(
                *group_keys
            )
        )
        .applyInArrow(search, _NEIGHBOUR_SCHEMA)
    )


def _rank_top_k(matches: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return matches.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def _rowwise_cosines(
    left: np.ndarray, left_idx: np.ndarray, right: np.ndarray, right_idx: np.ndarray
) -> np.ndarray:
    """Compute cosines row by row so equal vectors score identically; a matrix product may not."""
    scores = []
    for pairs in slice_by_size(
        np.arange(len(left_idx)), np.full(len(left_idx), left[0].nbytes)
    ):
        a = left[left_idx[pairs]]
        b = right[right_idx[pairs]]
        scores.append(
            (a * b).sum(axis=1)
            / (np.linalg.norm(a, axis=1) * np.linalg.norm(b, axis=1))
        )
    return np.concatenate(scores)


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left**2).sum(axis=1)[:, None] + (right**2).sum(axis=1) - 2 * left @ right.T


def _group_indices_by_value(values: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Return each distinct value with the indices at which it occurs."""
    order = np.argsort(values, kind="stable")
    distinct, group_starts = np.unique(values[order], return_index=True)
    return zip(distinct.tolist(), np.split(order, group_starts[1:]))


def _query_batch_slices(count: int) -> list[slice]:
    return [
        slice(start, start + QUERY_BATCH_SIZE)
        for start in range(0, count, QUERY_BATCH_SIZE)
    ]
