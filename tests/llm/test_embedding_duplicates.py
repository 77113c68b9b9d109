"""Tests for embedding near-duplicate detection against a brute-force all-pairs comparison."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, size

from loanrisk.llm import plans
from loanrisk.llm.cluster_shards import Sharding
from loanrisk.llm.embedding_duplicates import find_embedding_duplicates
from loanrisk.llm.pruned_graph import RangeSearch, build_graph, robust_prune
from loanrisk.operators.small_tables import literal_table
from tests.llm.support import smallest_reachable
from tests.support import assert_same_rows, collect_by_key, data_folder, duckdb_rows

VECTOR_SCHEMA = "vec_id bigint, embedding array<double>, label int"


def l2_normalize(points):
    return points / np.linalg.norm(points, axis=1, keepdims=True)


def random_clusters(rng, *cluster_specs, dimensions=32):
    """Return shuffled vectors drawn from one Gaussian cluster per (count, spread) pair."""
    clusters = [
        rng.normal(size=dimensions) + spread * rng.normal(size=(count, dimensions))
        for count, spread in cluster_specs
    ]
    return rng.permutation(np.concatenate(clusters))


def brute_force_components(points, labels):
    """Return each vector's degree and connected component ID in the exact similarity graph."""
    adjacency = (l2_normalize(points) @ l2_normalize(points).T >= 0.98) & (
        labels[:, None] == labels
    )
    roots = smallest_reachable(
        range(len(points)), np.argwhere(np.triu(adjacency, 1)).tolist()
    )
    return adjacency.sum(axis=1) - 1, np.array(
        [roots[node] for node in range(len(points))]
    )


def run_duplicate_search(spark, points, labels, **kwargs):
    rows = zip(range(len(points)), points.tolist(), labels.tolist())
    result_df = find_embedding_duplicates(
        literal_table(spark, rows, VECTOR_SCHEMA), **kwargs
    )
    return result_df.toArrow().sort_by("vec_id").to_pandas()


def test_sharded_search_approximates_brute_force_with_dense_clusters_and_duplicates(
    spark,
):
    rng = np.random.default_rng(1)
    cluster_specs = [
        (900, 0.04),
        (300, 0.14),
        *[(2, 0.13)] * 400,
        *[(6, 0.1)] * 50,
        *[(1, 0)] * 700,
    ]
    points = random_clusters(rng, *cluster_specs)
    points = np.concatenate([points, points[:60], points[[7] * 300]])
    labels = (rng.random(len(points)) < 0.1).astype(int)
    result = run_duplicate_search(spark, points, labels, shard_rows=200, min_recall=0)
    degrees, components = brute_force_components(points, labels)
    assert (result.n_links <= degrees).all()
    assert (components[result.component_id] == components).all()
    assert (result.n_links / degrees)[degrees > 0].mean() >= 0.98
    assert (result.n_links == degrees)[degrees > 500].all()
    assert (result.component_id == components).mean() >= 0.99
    assert (result.kept == (result.vec_id == result.component_id)).all()
    assert result.audited_recall.min() >= 0.98


def test_search_retries_with_higher_effort_when_recall_audit_fails(spark, caplog):
    points = random_clusters(np.random.default_rng(2), *[(2, 0.13)] * 400)
    labels = np.zeros(len(points), int)
    result = run_duplicate_search(
        spark, points, labels, shard_rows=300, overlap=1, min_recall=0.95
    )
    degrees, _ = brute_force_components(points, labels)
    assert "At effort 1 the search found only" in caplog.text
    assert result.n_links.sum() / degrees.sum() == pytest.approx(
        result.audited_recall[0]
    )
    assert result.audited_recall[0] >= 0.95


def test_dense_cluster_is_split_into_tiles_with_few_cross_tile_comparisons(spark):
    points = random_clusters(np.random.default_rng(3), (3000, 0.04), *[(1, 0)] * 40)
    rows = ((i, vector, 1) for i, vector in enumerate(points.tolist()))
    nodes_df = literal_table(
        spark, rows, "node bigint, vector array<double>, space bigint"
    )
    sharding = Sharding(0.98, capacity=100, overlap=2)
    shards_df = sharding.shards(
        sharding.with_cells(nodes_df.withColumn("key", nodes_df.node)).checkpoint()
    )
    tile_stats = (
        shards_df.groupBy("cell", "tile")
        .agg(F.count("*"), F.sum(size("meets")))
        .collect()
    )
    assert max(row[2] for row in tile_stats) < 150
    assert sum(row[3] for row in tile_stats) < 2 * len(points)


def test_oversized_cells_are_split_again_and_similar_pairs_stay_colocated(
    spark, monkeypatch
):
    monkeypatch.setattr("loanrisk.llm.cluster_shards.MAX_CENTRES", 8)
    points = random_clusters(np.random.default_rng(5), *[(2, 0.05)] * 750)
    rows = ((i, vector, 1) for i, vector in enumerate(points.tolist()))
    nodes_df = literal_table(
        spark, rows, "node bigint, vector array<double>, space bigint"
    )
    assigned_df = Sharding(0.98, capacity=100, overlap=2).with_cells(nodes_df)
    cells_by_node = {
        row.node: set(row.cells)
        for row in assigned_df.select("node", "cells").collect()
    }
    pairs = np.argwhere(
        np.triu(l2_normalize(points) @ l2_normalize(points).T >= 0.98, 1)
    )
    assert len(cells_by_node) == len(points)
    assert (
        max(
            Counter(cell for cells in cells_by_node.values() for cell in cells).values()
        )
        <= 100
    )
    assert (
        np.mean(
            [bool(cells_by_node[left] & cells_by_node[right]) for left, right in pairs]
        )
        >= 0.97
    )


def test_invalid_rows_are_unmatched_and_similarity_is_scale_invariant(spark):
    def make_vector(cosine, magnitude=1.0):
        return [magnitude * cosine, magnitude * math.sqrt(1 - cosine**2)]

    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 0.0],
    ]
    rows = [(i, vector, 1) for i, vector in enumerate(invalid_vectors * 2, 100)]
    rows += [
        (None, make_vector(1), 1),
        (120, make_vector(1), None),
        (121, make_vector(1), None),
        (122, make_vector(1), 2),
    ]
    rows += [(123, [1.0, 0.0, 0.0], 1), (124, make_vector(0.98 - 1e-9), 2)]
    expected = [(vec_id, 0, vec_id, True) for vec_id, *_ in rows]
    rows += [
        (1, make_vector(1, 1e300), 1),
        *[(2, make_vector(0.98 + 1e-9, 1e-300), 1)] * 2,
        (3, make_vector(0.94), 1),
    ]
    rows += [(4, [1.0] * 50_000, 1), (5, [2.0] * 49_999 + [0.0], 1)]
    expected += [(1, 2, 1, True), *[(2, 3, 1, False)] * 2, (3, 2, 1, False)]
    expected += [(4, 1, 4, True), (5, 1, 4, False)]
    conflicting_columns = dict.fromkeys(
        "node vector cell space key count root kept".split(), lit("x")
    )
    vectors_df = literal_table(spark, rows, VECTOR_SCHEMA).withColumns(
        conflicting_columns
    )
    assert_same_rows(
        find_embedding_duplicates(vectors_df).drop("audited_recall").collect(), expected
    )


def test_empty_input_returns_no_groups(spark):
    assert (
        find_embedding_duplicates(literal_table(spark, [], VECTOR_SCHEMA)).count() == 0
    )


def test_groups_match_brute_force_on_shared_dataset(spark):
    data_dir = data_folder("sf0.01")
    ids, points, labels = zip(
        *duckdb_rows(data_dir, "FROM embeddings ORDER BY vec_id")[1]
    )
    degrees, components = brute_force_components(np.array(points), np.array(labels))
    rows_by_id = collect_by_key(
        plans.embedding_duplicate_groups(spark, data_dir), "vec_id"
    )
    assert [rows_by_id[vec_id][1:3] for vec_id in ids] == [
        (degree, ids[root]) for degree, root in zip(degrees, components)
    ]


def test_pruning_keeps_one_neighbour_per_direction():
    angles = np.array([0, 0.1, 0.2, 0.3, -0.25])
    points = np.column_stack([np.cos(angles), np.sin(angles)])
    neighbours = robust_prune(
        points, np.array([0]), np.array([[3, 4, 5, 2, 1]]), degree=3
    )
    assert neighbours.tolist() == [[1, 4, 5]]


def test_range_search_from_medoids_has_high_recall_for_unindexed_queries():
    rng = np.random.default_rng(4)
    points = l2_normalize(
        random_clusters(rng, (500, 0.05), *[(1, 0)] * 1000, dimensions=64)
    ).astype(np.float32)
    queries = l2_normalize(points[:250] + 0.015 * rng.normal(size=(250, 64))).astype(
        np.float32
    )
    neighbours = build_graph(points, degree=16, beam=24)
    index = RangeSearch(
        points, np.nonzero(neighbours < 1500)[0], neighbours[neighbours < 1500], beam=24
    )
    actual = index.within(queries, 0.98, None)
    expected = queries @ points.T >= 0.98
    assert not (actual & ~expected).any()
    assert (actual == expected).all(axis=1).mean() >= 0.95
