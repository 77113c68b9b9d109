"""Portfolio concentration by the Herfindahl-Hirschman index (HHI), the sum of squared shares.

The three reports weight loans differently: by funded amount, requested amount and loan count.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, try_divide, when

from loanrisk.functions.numeric import or_zero
from loanrisk.operators.segments import (
    SEGMENT_KEYS,
    unpivot_dimensions,
    percent_of_total,
    rank,
    report_total,
    fill_missing_groups,
)
from loanrisk.operators.totals import Measures


def concentration_summary(
    loans: DataFrame,
    dimensions: Sequence[str] = ("grade", "purpose", "term", "home_ownership"),
) -> DataFrame:
    """Summarize funded exposure concentration in one row per dimension, with shares as fractions.

    Loans with a null segment are excluded from the groups but included in the share denominator.
    """
    exposure = or_zero(Measures.of(loans).sum("funded_amnt"))
    shares = (
        unpivot_dimensions(loans, *dimensions)
        .groupBy(*SEGMENT_KEYS)
        .agg(try_divide(exposure, report_total(exposure, "dimension")).alias("share"))
        .dropna(subset="segment")
        .withColumn("place", rank("share", "segment", "dimension"))
    )
    share, n_groups = col("share"), count("*")
    hhi = F.sum(share * share)
    uniform_hhi = try_divide(lit(1), n_groups)
    report = shares.groupBy("dimension").agg(
        n_groups.alias("n_groups"),
        hhi.alias("hhi"),
        try_divide(hhi - uniform_hhi, 1 - uniform_hhi).alias("hhi_normalized"),
        try_divide(lit(1), hhi).alias("effective_n"),
        F.sum(when(col("place") <= 3, share)).alias("top_three_share"),
        F.max(share).alias("max_single_share"),
    )
    return fill_missing_groups(report, "dimension", dimensions, ["n_groups"])


def concentration_by_amount(
    loans: DataFrame, dimensions: Sequence[str] = ("grade", "purpose", "term", "state")
) -> DataFrame:
    """Compute each segment's percentage of the requested amount and its HHI contribution."""
    measures = Measures.of(loans)
    report = (
        unpivot_dimensions(loans, *dimensions)
        .groupBy(*SEGMENT_KEYS)
        .agg(
            measures.count().alias("loan_count"),
            measures.sum("loan_amnt").alias("total_amount"),
            percent_of_total(measures.sum("loan_amnt"), "dimension").alias("pct"),
        )
    )
    return _with_hhi_contribution(report)


def concentration_by_count(
    loans: DataFrame, dimensions: Sequence[str] = ("grade", "purpose")
) -> DataFrame:
    """Compute each segment's percentage of the loan count and its HHI contribution."""
    measures = Measures.of(loans)
    segments = unpivot_dimensions(loans, *dimensions).groupBy(*SEGMENT_KEYS)
    share = percent_of_total(measures.count(), "dimension")
    return _with_hhi_contribution(segments.agg(share.alias("pct")))


def _with_hhi_contribution(shares: DataFrame) -> DataFrame:
    renamed = shares.withColumnRenamed("dimension", "segment_type")
    return renamed.withColumn("hhi_contrib", col("pct") * col("pct"))
