"""Tests for nearest neighbour search against a brute-force reference."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import lit

from loanrisk.llm import plans
from loanrisk.llm.kd_tree import KdTree
from loanrisk.llm.nearest_neighbours import (
    chi_square_quantile,
    find_nearest_neighbours,
    compute_recall,
)
from loanrisk.operators.small_tables import literal_table
from loanrisk.sources.inputs import read_table
from tests.support import assert_same_rows, data_folder

RESULT_SCHEMA = "query_id bigint, rank int, vec_id bigint, score double"


def make_vectors_df(spark, rows):
    return literal_table(
        spark, rows, "vec_id bigint, embedding array<double>"
    ).coalesce(2)


def brute_force_neighbours(ids, matrix, query_ids, k):
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    for query_id in query_ids:
        scores = (unit_vectors * unit_vectors[ids.index(query_id)]).sum(axis=1).tolist()
        top_k = sorted(
            (-score, vec_id) for score, vec_id in zip(scores, ids) if vec_id != query_id
        )[:k]
        yield from (
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(top_k, 1)
        )


def test_chi_square_quantiles_match_reference_values():
    quantiles = [
        chi_square_quantile(*case) for case in [(0.95, 1), (0.5, 2), (0.99, 12), (1, 3)]
    ]
    assert quantiles == pytest.approx(
        [3.8415, 2 * math.log(2), 26.217, math.inf], abs=1e-3
    )


def test_kd_tree_box_distance_is_a_lower_bound_and_prunes_distant_leaves():
    points = np.random.default_rng(0).standard_normal((500, 3))
    tree = KdTree(points, 5)
    lower_bounds = tree.squared_gaps(points)[:, tree.leaf_of(points)]
    assert (lower_bounds <= ((points[:, None] - points) ** 2).sum(axis=2)).all()
    assert (lower_bounds > 0.1).mean() > 0.7
    assert set(np.bincount(tree.leaf_of(points))) == {15, 16}


def test_recall_on_shared_dataset(spark):
    data_dir = data_folder("sf0.1")
    ids, vectors = zip(
        *read_table(spark, data_dir, "embeddings")
        .select("vec_id", "embedding")
        .collect()
    )
    expected = list(
        brute_force_neighbours(
            ids, np.array(vectors), [vec_id for vec_id in ids if vec_id % 50 == 0], 5
        )
    )
    actual = plans.embedding_neighbours(spark, data_dir).collect()
    assert len(actual) == len(expected)
    assert (
        compute_recall(
            *(literal_table(spark, rows, RESULT_SCHEMA) for rows in (actual, expected))
        )
        >= 0.97
    )
    scores = {(query_id, vec_id): score for query_id, _, vec_id, score in expected}
    assert all(
        abs(scores.get((row[0], row[2]), row.score) - row.score) < 1e-14
        for row in actual
    )


@pytest.mark.parametrize("confidence", [1, 0.99])
def test_recall_across_many_cells_with_skewed_vectors(spark, confidence):
    rng = np.random.default_rng(1)
    matrix = np.repeat(rng.standard_normal((20, 16)), 30, axis=0)
    matrix += 0.2 * rng.standard_normal(matrix.shape)
    matrix[::3] = matrix[0] * 2.0 ** (np.arange(200)[:, None] % 90)
    vectors_df = make_vectors_df(spark, enumerate(matrix.tolist()))
    queries_df = vectors_df.filter("vec_id % 4 = 0")
    actual = find_nearest_neighbours(
        vectors_df, queries_df, 3, confidence=confidence, rows_per_task=20
    ).collect()
    expected = list(
        brute_force_neighbours(list(range(600)), matrix, range(0, 600, 4), 3)
    )
    if confidence == 1:
        assert_same_rows(actual, expected)
    assert len(
        {row[0::2] for row in actual} & {row[0::2] for row in expected}
    ) >= 0.97 * len(expected)


def test_handles_invalid_vectors_ties_and_fewer_than_k_candidates(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (3, [1e300]),
        (2, [1e-300, 0.0]),
        (4, [-3.0, 4.0]),
    ]
    rows += [(4, [-3.0, 4.0]), (None, [1.0, 0.0]), *enumerate(invalid_vectors, 10)]
    vectors_df = make_vectors_df(spark, rows).withColumns(
        dict.fromkeys(["score", "vector", "cell"], lit(7))
    )
    result_df = find_nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id = 1 OR vec_id >= 10")
    )
    assert_same_rows(
        result_df.collect(),
        [(1, 1, 2, 1.0), (1, 2, 3, 1.0), (1, 3, 4, -0.6), (1, 4, 4, -0.6)],
    )
    empty_result_df = find_nearest_neighbours(vectors_df.limit(0), vectors_df)
    assert (empty_result_df.count(), empty_result_df.dtypes) == (0, result_df.dtypes)
    single_vector_df = vectors_df.filter("vec_id = 3")
    assert find_nearest_neighbours(single_vector_df, single_vector_df).count() == 0


def test_distinguishes_high_dimensional_vectors_by_last_component(spark):
    vectors_df = make_vectors_df(
        spark, enumerate([0.01] * 30_000 + [last] for last in (9.0, -9.0, 8.0))
    )
    neighbours = (
        find_nearest_neighbours(vectors_df, vectors_df.filter("vec_id = 0"))
        .orderBy("rank")
        .collect()
    )
    assert [(row.vec_id, row.score > 0) for row in neighbours] == [
        (2, True),
        (1, False),
    ]
