"""Labelled datasets and train/test splitting for the default and recovery models."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, pmod, when, xxhash64

from loanrisk.functions.loans import is_defaulted, is_labelled, is_loss, recovery

SEED = 42
HOLDOUT_SHARE = 0.2

# Loan ids are hashed into this many buckets, and the lowest buckets form the holdout set.
HASH_BUCKETS = 2**16


def default_outcomes(loans: DataFrame) -> DataFrame:
    """Return the labelled loans for the default model, with ``is_default`` as 0 or 1."""
    return loans.filter(is_labelled()).withColumn(
        "is_default", is_defaulted().cast("int")
    )


def recovery_outcomes(loans: DataFrame) -> DataFrame:
    """Return the defaulted loans with known payments, with their ``recovery_rate``."""
    labelled = loans.filter(is_loss() & col("total_pymnt").isNotNull())
    return labelled.withColumn("recovery_rate", recovery())


def with_holdout(
    loans: DataFrame,
    stratum: str | None = None,
    fraction: float = HOLDOUT_SHARE,
    seed: int = SEED,
) -> DataFrame:
    """Add ``is_test``, true for ``fraction`` of the loan ids in each class of a 0/1 ``stratum``.

    The split hashes the id, so a loan's rows stay together and row order has no effect. A fixed
    cutoff would match the fraction only in expectation. Instead, the cutoff is chosen so that the
    actual id count is closest to it, which needs only per-bucket counts, not a sort of the loans.
    """
    bucket = pmod(xxhash64("id", lit(seed)), lit(HASH_BUCKETS))
    class_col = col(stratum) if stratum else lit(0)
    ids = loans.select("id", class_col.alias("class")).distinct()
    buckets = ids.groupBy("class", bucket.alias("lot")).agg(count("*").alias("size"))

    window = Window.partitionBy("class")
    midpoint = F.sum("size").over(window.orderBy("lot")) - col("size") / 2
    flagged = buckets.withColumn(
        "is_held", midpoint < fraction * F.sum("size").over(window)
    )
    class_cutoffs = dict(
        flagged.filter("is_held").groupBy("class").max("lot").collect()
    )

    cutoff = when(class_col == 0, class_cutoffs.get(0, -1)).otherwise(
        class_cutoffs.get(1, -1)
    )
    return loans.withColumn("is_test", bucket <= cutoff)
