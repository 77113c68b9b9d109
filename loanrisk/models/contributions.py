"""Per-feature contributions to a loan's log-odds of default, as exact Shapley values (TreeSHAP).

The value of a feature subset is the ensemble's output when splits on those features follow the
loan, and all other splits average both branches, weighted by training row counts (Lundberg et al.,
2020). This value is a sum over leaves. Each leaf's term depends only on which of its few path
conditions the loan satisfies, so its Shapley values are precomputed for every combination.
Explaining a loan then takes one lookup per leaf and no shuffle.
"""

import math
from collections.abc import Iterator, Sequence
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    lit,
    posexplode,
    sort_array,
    struct,
    zip_with,
)

from loanrisk.functions.numeric import nested_literal
from loanrisk.models.boosting import PdModel

# The margin (summed tree output) of MLlib's GBT classifier is half the log-odds.
_LOG_ODDS_PER_MARGIN = 2


class SplitCondition(NamedTuple):
    """A feature's ``(low, high]`` interval on a tree path, and the fraction of rows that pass."""

    low: float = -math.inf
    high: float = math.inf
    share: float = 1.0


class Leaf(NamedTuple):
    """A leaf's log-odds value and its path conditions, keyed by feature index."""

    value: float
    conditions: dict[int, SplitCondition]

    def shapley_table(self) -> np.ndarray:
        """Return Shapley values indexed by condition and by bitmask of satisfied conditions.

        If each other feature is present with probability t, a feature's marginal contribution is a
        polynomial in t. Its Shapley value is the mean of that polynomial over t (Owen, 1972),
        which Gaussian quadrature computes exactly.
        """
        count = len(self.conditions)
        fractions = np.array(
            [condition.share for condition in self.conditions.values()]
        )[:, None]
        deltas = (np.arange(2**count) >> np.arange(count)[:, None] & 1) - fractions
        points, weights = _gauss_quadrature((count + 1) // 2)
        factors = fractions[..., None] + deltas[..., None] * points
        products = np.where(
            np.eye(count, dtype=bool)[..., None, None], 1, factors
        ).prod(axis=1)
        return self.value * deltas * (products @ weights)


def explain(model: PdModel, loans: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
    """Return one row per loan and feature, with its log-odds ``contribution`` and rank.

    A loan's contributions plus ``base_value``, the mean over the training rows, sum to the log-odds
    of its ``predicted_pd``. Rank 1 increases the PD the most; ties are broken by feature name.
    """
    all_leaves = list(leaves(model))
    base = sum(
        leaf.value * math.prod(c.share for c in leaf.conditions.values())
        for leaf in all_leaves
    )
    scored = model.encoder.with_scores(model.score(loans), "_inputs")
    by_feature = zip_with(
        _shapley_contributions(all_leaves, col("_inputs")),
        nested_literal(model.encoder.inputs, "array<string>"),
        lambda value, name: struct((-value).alias("lowered"), name.alias("feature")),
    )
    ranked = posexplode(sort_array(by_feature)).alias("_place", "_input")
    return scored.select(*keep_cols, "predicted_pd", ranked).select(
        *keep_cols,
        "_input.feature",
        (0.0 - col("_input.lowered")).alias("contribution"),
        (col("_place") + 1).alias("contribution_rank"),
        lit(base).alias("base_value"),
        "predicted_pd",
    )


def leaves(model: PdModel) -> Iterator[Leaf]:
    """Yield the leaves of every tree in the model."""
    nodes = {(tree_id, node.id): node for tree_id, node in model.nodes().collect()}

    def traverse(
        tree_id: int, node_id: int, scale: float, path: dict[int, SplitCondition]
    ) -> Iterator[Leaf]:
        node = nodes[tree_id, node_id]
        if node.leftChild < 0:
            yield Leaf(scale * node.prediction, path)
            return
        index, (threshold,) = (
            node.split.featureIndex,
            node.split.leftCategoriesOrThreshold,
        )
        low, high, fraction = path.get(index, SplitCondition())
        child_bounds = (low, min(high, threshold)), (max(low, threshold), high)
        for child, bounds in zip((node.leftChild, node.rightChild), child_bounds):
            condition = SplitCondition(
                *bounds, fraction * nodes[tree_id, child].rawCount / node.rawCount
            )
            yield from traverse(tree_id, child, scale, path | {index: condition})

    for tree_id, weight in enumerate(model.trees.treeWeights):
        yield from traverse(tree_id, 0, _LOG_ODDS_PER_MARGIN * weight, {})


def _shapley_contributions(all_leaves: Sequence[Leaf], features: Column) -> Column:
    # Use plain tuples and arrays so that executors do not need this package installed.
    leaf_tables = [
        (
            [(index, c.low, c.high) for index, c in leaf.conditions.items()],
            leaf.shapley_table(),
        )
        for leaf in all_leaves
        if leaf.conditions
    ]

    @arrow_udf("array<double>")
    def compute_shapley_values(batch: pa.Array) -> pa.Array:
        values = np.ascontiguousarray(
            batch.flatten().to_numpy().reshape(len(batch), -1).T
        )
        sums = np.zeros_like(values)
        for path, table in leaf_tables:
            bitmasks = np.zeros(len(batch), np.uint16)
            for index, low, high in reversed(path):
                bitmasks += bitmasks + ((values[index] > low) & (values[index] <= high))
            lookup_indices = bitmasks.astype(np.intp)
            for (index, _, _), contributions in zip(path, table):
                sums[index] += contributions.take(lookup_indices)
        return pa.ListArray.from_arrays(
            np.arange(len(batch) + 1) * len(sums), sums.T.ravel()
        )

    return compute_shapley_values(features)


@cache
def _gauss_quadrature(count: int) -> tuple[np.ndarray, np.ndarray]:
    """Return Gauss-Legendre points and weights on [0, 1], exact below degree ``2 * count``."""
    points, weights = np.polynomial.legendre.leggauss(count)
    return (points + 1) / 2, weights / 2
