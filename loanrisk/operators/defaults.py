"""Historical default rates: the share of mature loans that defaulted.

Open loans are excluded because their outcome is not yet known.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import avg, coalesce, col, count, lit, trunc, when

from loanrisk.functions.loans import fico, is_defaulted, is_mature
from loanrisk.functions.numeric import bucket, percent
from loanrisk.operators.segments import (
    SEGMENT_KEYS,
    aggregate_with_total,
    unpivot_dimensions,
    rank,
    unpivot,
    top_rows,
)
from loanrisk.operators.totals import Measures

# Seven 30-point FICO bands starting at 640, plus one below and one above. The conventional
# labels use 20-point steps, so reports also include the actual bounds.
FICO_BAND_START = 640
FICO_BAND_WIDTH = 30
FICO_BANDS = 7
FICO_BAND_LABELS = (
    "Below 640",
    "640-660",
    "660-680",
    "680-700",
    "700-720",
    "720-740",
    "740-760",
    "760-780",
    "780+",
)

# Start and width of the ten buckets used for the default rate curves.
CURVE_BUCKETS = 10
DTI_START, DTI_WIDTH = 0, 5
FICO_START, FICO_WIDTH = 640, 21

MIN_MONTHS_TO_SMOOTH = 6


def default_rate_by(
    loans: DataFrame,
    keys: Sequence[Column | str],
    *extra_aggs: Column,
    min_loans: int = 0,
) -> DataFrame:
    """Aggregate mature loans by ``keys``: count, defaults, default rate and ``extra_aggs``."""
    measures = Measures.of(loans)
    groups = loans.filter(is_mature()).groupBy(*keys)
    report = groups.agg(*_outcomes(measures, "total_loans", "defaulted"), *extra_aggs)
    return report.filter(col("total_loans") >= min_loans)


def default_rate_by_grade(loans: DataFrame) -> DataFrame:
    """Compute default rate and borrower averages per grade, plus an overall ``is_total`` row."""
    measures = Measures.of(loans)
    return aggregate_with_total(
        loans.filter(is_mature()),
        "grade",
        *_outcomes(measures, "total_mature_loans", "defaulted_loans"),
        measures.mean("loan_amnt").alias("avg_loan_amount"),
        measures.mean("int_rate").alias("avg_interest_rate"),
        measures.mean("fico_midpoint").alias("avg_fico_score"),
        measures.mean("annual_inc").alias("avg_annual_income"),
        measures.mean("dti").alias("avg_dti"),
        measures.mean("emp_length").alias("avg_emp_length_years"),
        measures.mean("credit_history_months").alias("avg_credit_history_months"),
    )


def default_rate_by_segment(
    loans: DataFrame,
    dimensions: Sequence[str] = (
        "term",
        "home_ownership",
        "verification_status",
        "issue_year",
    ),
) -> DataFrame:
    """Compute default rates for each value of the given dimensions in a single scan."""
    measures = Measures.of(loans)
    return default_rate_by(
        unpivot_dimensions(loans, *dimensions),
        SEGMENT_KEYS,
        measures.mean("loan_amnt").alias("avg_loan_amount"),
        measures.mean("int_rate").alias("avg_int_rate"),
        measures.mean("annual_inc").alias("avg_annual_income"),
        measures.mean("dti").alias("avg_dti"),
    )


def default_rate_by_purpose(loans: DataFrame, min_loans: int = 0) -> DataFrame:
    """Compute default rate and averages per purpose with at least ``min_loans`` mature loans."""
    measures = Measures.of(loans)
    return default_rate_by(
        loans,
        ["purpose"],
        measures.mean("int_rate").alias("avg_int_rate"),
        measures.mean("loan_amnt").alias("avg_loan_amount"),
        measures.mean("dti").alias("avg_dti"),
        min_loans=min_loans,
    )


def riskiest_purposes(
    loans: DataFrame, min_loans: int = 1_000, top: int = 15
) -> DataFrame:
    """Return the top purposes by default rate among those meeting ``min_loans``, ranked from 1."""
    purposes = default_rate_by_purpose(loans, min_loans)
    return top_rows(purposes, top, "default_rate_pct", "purpose").select(
        "purpose",
        rank("default_rate_pct", "purpose").alias("risk_rank"),
        *purposes.columns[1:],
    )


def default_rate_by_fico_band(loans: DataFrame) -> DataFrame:
    """Compute default rate per FICO band. Null scores get a separate row with the lowest label."""
    bucket_expr = bucket(fico(), FICO_BAND_START, FICO_BAND_WIDTH, FICO_BANDS)
    report = default_rate_by(loans, [bucket_expr.alias("fico_bucket")])
    band = col("fico_bucket")
    upper_bound = FICO_BAND_START + band * FICO_BAND_WIDTH
    return report.select(
        band,
        lit(list(FICO_BAND_LABELS))[coalesce(band, lit(0))].alias("fico_range_label"),
        when(band > 0, upper_bound - FICO_BAND_WIDTH).alias("fico_low"),
        when(band <= FICO_BANDS, upper_bound).alias("fico_high"),
        *report.columns[1:],
    )


def default_rate_by_bucket(loans: DataFrame) -> DataFrame:
    """Compute default rates for equal-width buckets of debt-to-income ratio and FICO score."""
    bucket_exprs = {
        "dti": bucket(col("dti"), DTI_START, DTI_WIDTH, CURVE_BUCKETS),
        "fico": bucket(fico(), FICO_START, FICO_WIDTH, CURVE_BUCKETS),
    }
    is_dti = col("measure") == "dti"
    has_value = when(is_dti, col("dti")).otherwise(col("fico_range_low")).isNotNull()
    bucketed = unpivot(loans, bucket_exprs, "measure", "bucket").filter(has_value)
    report = default_rate_by(bucketed, ["measure", "bucket"])
    width = when(is_dti, DTI_WIDTH).otherwise(FICO_WIDTH)
    upper_bound = when(is_dti, DTI_START).otherwise(FICO_START) + col("bucket") * width
    bounds = [
        (upper_bound - width).alias("bucket_low"),
        upper_bound.alias("bucket_high"),
    ]
    return report.select("measure", "bucket", *bounds, *report.columns[2:])


def default_rate_by_vintage(loans: DataFrame, min_loans: int = 100) -> DataFrame:
    """Compute the default rate for each issue month with at least ``min_loans`` mature loans."""
    month = trunc("issue_d", "month").alias("issue_month")
    return default_rate_by(loans.dropna(subset="issue_d"), [month], min_loans=min_loans)


def vintage_default_trend(loans: DataFrame, min_loans: int = 50) -> DataFrame:
    """Compute the default rate per issue month and its centered three-row moving average.

    The moving average is null if the series has fewer than ``MIN_MONTHS_TO_SMOOTH`` months.
    """
    month_window = Window.orderBy("issue_month")
    n_months = count("*").over(
        month_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    moving_avg = avg("default_rate_pct").over(month_window.rowsBetween(-1, 1))
    return default_rate_by_vintage(loans, min_loans).withColumn(
        "moving_avg_pct", when(n_months >= MIN_MONTHS_TO_SMOOTH, moving_avg)
    )


def _outcomes(
    measures: Measures, mature_alias: str, defaulted_alias: str
) -> list[Column]:
    mature_count = measures.count()
    defaulted_count = measures.count(is_defaulted())
    return [
        mature_count.alias(mature_alias),
        defaulted_count.alias(defaulted_alias),
        percent(defaulted_count, mature_count).alias("default_rate_pct"),
    ]
