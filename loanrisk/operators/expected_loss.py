"""Expected loss (EL) per loan group, estimated from its history as PD x LGD x exposure.

PD is computed over mature loans, LGD over defaulted loans and exposure over either mature or all
loans. Conditional aggregates compute all three in a single scan, without a join.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, try_divide, when

from loanrisk.functions.loans import is_defaulted, is_loss, is_mature
from loanrisk.functions.numeric import RATE_PLACES, or_zero, quoted_rate, ratio_or_zero
from loanrisk.operators.segments import (
    SEGMENT_KEYS,
    unpivot_dimensions,
    report_total,
    top_segments,
)
from loanrisk.operators.totals import Measures

# Fallback rates for loans whose grade has no history to estimate from.
FALLBACK_PD = 0.20
FALLBACK_LGD = 0.46


def loss_history(
    loans: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Aggregate counts, exposure and observed rates per group. Rates with no history are null."""
    measures = Measures.of(loans)
    mature_count = measures.count(is_mature())
    default_count = measures.count(is_defaulted())
    return loans.groupBy(*keys).agg(
        measures.count().alias("n_loans"),
        mature_count.alias("mature_loans"),
        default_count.alias("defaulted_loans"),
        measures.count(is_loss()).alias("loss_loans"),
        measures.sum("funded_amnt").alias("total_ead"),
        measures.mean("funded_amnt").alias("avg_ead"),
        try_divide(default_count, mature_count).alias("pd"),
        measures.mean("lgd").alias("lgd"),
        measures.mean("recovery").alias("recovery"),
        *extra_aggs,
    )


def grade_pools(loans: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate the portfolio to one row per grade, with non-null PD and LGD.

    Rates with no history use their fallback value. Ungraded loans always use both fallbacks.
    """
    is_graded = col("grade").isNotNull()
    return loss_history(loans, ["grade"], *extra_aggs).withColumns(
        {
            "pd": coalesce(when(is_graded, col("pd")), lit(FALLBACK_PD)),
            "lgd": coalesce(when(is_graded, col("lgd")), lit(FALLBACK_LGD)),
            "total_ead": or_zero("total_ead"),
        }
    )


def historical_rates(loans: DataFrame) -> DataFrame:
    """Return the PD and LGD used to provision each grade, with the underlying counts."""
    return grade_pools(loans).select(
        "grade",
        "n_loans",
        "mature_loans",
        "defaulted_loans",
        "pd",
        "lgd",
        "total_ead",
        (col("pd") * col("lgd") * col("total_ead")).alias("total_el"),
    )


def quoted_history(
    loans: DataFrame,
    keys: Sequence[str],
    *extra_aggs: Column,
    places: int = RATE_PLACES,
) -> DataFrame:
    """Return loss history with rounded rates, for groups with non-null keys and at least one loss.

    ``el_rate`` is the product of the rounded rates, so it can be reproduced from the report.
    """
    history = loss_history(loans.dropna(subset=list(keys)), keys, *extra_aggs)
    rounded_rates = {
        rate: quoted_rate(col(rate), places) for rate in ("pd", "lgd", "recovery")
    }
    return (
        history.filter(col("loss_loans") > 0)
        .withColumns(rounded_rates)
        .withColumn("el_rate", col("pd") * col("lgd"))
    )


def to_percentages(*rates: str) -> list[Column]:
    """Multiply the named rate columns by 100 and add a '_pct' suffix to their names."""
    return [(col(rate) * 100).alias(f"{rate}_pct") for rate in rates]


def el_by_grade(loans: DataFrame, places: int = RATE_PLACES) -> DataFrame:
    """Compute expected loss per grade on the exposure of mature loans."""
    return quoted_history(loans.filter(is_mature()), ["grade"], places=places).select(
        "grade",
        col("n_loans").alias("loan_count"),
        col("defaulted_loans").alias("defaulted"),
        col("total_ead").alias("total_exposure"),
        *to_percentages("pd", "lgd", "recovery"),
        "avg_ead",
        _expected_loss("avg_ead").alias("expected_loss_per_loan"),
        _expected_loss("total_ead").alias("total_expected_loss"),
        *to_percentages("el_rate"),
    )


def el_at_quoted_rate(loans: DataFrame, places: int = RATE_PLACES) -> DataFrame:
    """Like ``el_by_grade``, but also round the loss rate to ``places`` before applying it."""
    history = quoted_history(loans.filter(is_mature()), ["grade"], places=places)
    return history.withColumn("el_rate", quoted_rate(col("el_rate"), places)).select(
        "grade",
        col("n_loans").alias("loan_count"),
        *to_percentages("pd", "lgd"),
        "avg_ead",
        col("total_ead").alias("total_exposure"),
        _expected_loss("avg_ead").alias("el_per_loan"),
        _expected_loss("total_ead").alias("total_el"),
        (col("el_rate") * 100).alias("portfolio_loss_rate_pct"),
    )


def risk_rates_by_grade(loans: DataFrame, pd_places: int = 6) -> DataFrame:
    """Return PD, LGD and loss rate percentages per grade, with higher PD precision for plotting."""
    history = loss_history(loans.filter(is_mature()).dropna(subset="grade"), ["grade"])
    pd = quoted_rate(col("pd"), pd_places)
    lgd = quoted_rate(col("lgd"))
    return (
        history.filter(col("loss_loans") > 0)
        .withColumns({"pd": pd, "lgd": lgd, "el_rate": pd * lgd})
        .select("grade", *to_percentages("pd", "lgd", "el_rate"))
    )


def el_whole_book(loans: DataFrame) -> DataFrame:
    """Compute expected loss per grade on all loans, including open ones.

    ``el_share`` is a grade's expected loss divided by the total exposure of all returned grades,
    so the column sums to the portfolio loss rate.
    """
    total_el = _expected_loss("total_ead")
    return quoted_history(loans, ["grade"]).select(
        "grade",
        col("n_loans").alias("loan_count"),
        "total_ead",
        "avg_ead",
        "pd",
        "lgd",
        "el_rate",
        _expected_loss("avg_ead").alias("el_per_loan"),
        total_el.alias("total_el"),
        ratio_or_zero(total_el, report_total("total_ead")).alias("el_share"),
        (col("el_rate") - col("pd")).alias("el_rate_less_pd"),
    )


def el_by_segment(
    loans: DataFrame, top_purposes: int = 10, tiers: str = "tier"
) -> DataFrame:
    """Compute expected loss on mature loans by tier, term and highest-loss purposes.

    Each segment uses its own rates. Set ``tiers`` to 'ranked_tier' for labels that sort by risk.
    """
    segments = unpivot_dimensions(loans.filter(is_mature()), tiers, "term", "purpose")
    report = quoted_history(segments, SEGMENT_KEYS).select(
        *SEGMENT_KEYS,
        col("n_loans").alias("loan_count"),
        col("total_ead").alias("total_exposure"),
        *to_percentages("pd", "lgd", "el_rate"),
        _expected_loss("total_ead").alias("total_expected_loss"),
    )
    return top_segments(report, "purpose", top_purposes, "total_expected_loss")


def _expected_loss(exposure_col: str) -> Column:
    return col("el_rate") * col(exposure_col)
