"""Feature drift between training loans and new loans, using the population stability index (PSI).

As a rule of thumb, a PSI below 0.1 indicates little drift, and one above 0.25 calls for retraining.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    expr,
    greatest,
    lit,
    ln,
    posexplode,
    rint,
    when,
)

from loanrisk.functions.numeric import nested_literal
from loanrisk.models.features import CATEGORIES, model_input
from loanrisk.operators.quantiles import quantiles_by_measure
from loanrisk.operators.small_tables import materialize, prepare_lookup

DECILES = {f"cut_{k}": k / 10 for k in range(1, 10)}

# Round before comparing so that floating-point error in a ratio cannot change its bin.
DECIMAL_PLACES = 9

# Floor on a bin's fraction of either dataset, since the logarithm is undefined for an empty bin.
MIN_SHARE = 0.0001


def input_drift(
    baseline: DataFrame, current: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Return the row counts per feature and ``bin``, along with each feature's ``psi``.

    ``book_rows`` counts ``baseline`` and ``delivery_rows`` counts ``current``. Each category is its
    own bin. A numeric value's bin is the number of distinct baseline deciles below it. The PSI is
    null if either dataset is empty. Only aggregated counts are shuffled, not loan rows.
    """
    cuts = decile_cuts(baseline, [name for name in features if name not in CATEGORIES])
    feature_cols = [
        (_round_value(model_input(name)) if name in cuts else model_input(name)).alias(
            name
        )
        for name in features
    ]
    loans = baseline.select(lit(True).alias("in_book"), *feature_cols)
    loans = loans.union(current.select(lit(False), *feature_cols))
    bins = (
        _assign_bin(name, cuts[name]) if name in cuts else col(name)
        for name in features
    )
    feature_name = nested_literal(list(features), "array<string>")[col("index")]
    counts = materialize(
        loans.select("in_book", posexplode(array(*bins)).alias("index", "bin"))
        .groupBy(feature_name.alias("feature"), "bin")
        .agg(
            count_if("in_book").alias("book_rows"),
            count_if(~col("in_book")).alias("delivery_rows"),
        )
    )
    count_cols = ("book_rows", "delivery_rows")
    totals = (
        counts.filter(col("feature") == features[0])
        .agg(*map(F.sum, count_cols))
        .first()
    )
    if not all(totals):
        return counts.withColumn("psi", lit(None).cast("double"))
    p, q = (
        greatest(col(c) / total, lit(MIN_SHARE)) for c, total in zip(count_cols, totals)
    )
    psi_by_feature = counts.groupBy("feature").agg(
        F.sum((q - p) * ln(q / p)).alias("psi")
    )
    return counts.join(prepare_lookup(psi_by_feature), "feature")


def decile_cuts(loans: DataFrame, features: Sequence[str]) -> dict[str, list[float]]:
    """Return the sorted, distinct decile cut points of each numeric feature."""
    feature_values = loans.select(*(model_input(name).alias(name) for name in features))
    deciles = quantiles_by_measure(
        feature_values, [], features, DECILES, nearest_rank=True
    )
    # Rounding preserves order, so it can be deferred until after the deciles are computed.
    rows = deciles.select(
        "measure", *(_round_value(col(name)) for name in DECILES)
    ).collect()
    return {name: [] for name in features} | {
        name: sorted(set(cuts)) for name, *cuts in rows
    }


def _round_value(value: Column) -> Column:
    """Round to ``DECIMAL_PLACES``. Integer values, the common case, skip the decimal arithmetic."""
    return when(value == rint(value), value).otherwise(F.round(value, DECIMAL_PLACES))


def _assign_bin(name: str, cuts: Sequence[float]) -> Column:
    indicator_terms = "".join(f" + int({name} > {cut!r}D)" for cut in cuts)
    return expr(f"string(0{indicator_terms})")
