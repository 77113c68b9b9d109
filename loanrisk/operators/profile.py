"""Portfolio composition reports: volume, pricing and borrower metrics by grade, product and time.

Every report takes the loan table and counts all rows, including duplicates. Strings are grouped
without normalisation, nulls form their own group unless stated otherwise, and means ignore nulls.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    countDistinct,
    date_format,
    percentile_approx,
    trunc,
    when,
)

from loanrisk.functions.loans import fico, measure
from loanrisk.functions.numeric import bucket, percent
from loanrisk.operators.quantiles import describe, exact_quantiles
from loanrisk.operators.segments import (
    SEGMENT_KEYS,
    aggregate_with_total,
    unpivot_dimensions,
    percent_of_total,
    combine_reports,
    unpivot,
    top_rows,
)
from loanrisk.operators.totals import Measures

# Bucket width (in dollars) and number of buckets for each histogram.
AMOUNT_WIDTH, AMOUNT_BUCKETS = 2_000, 20
INCOME_WIDTH, INCOME_BUCKETS = 20_000, 15

# Borrowers with at least this many credit inquiries in six months are flagged as a risk.
HIGH_INQUIRY_THRESHOLD = 3

SPREAD_QUANTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}
SPREAD_MEASURES = (
    "int_rate",
    "dti",
    "annual_inc",
    "positive_income",
    "fico_range_low",
    "fico_range_high",
    "fico_midpoint",
)


def portfolio_snapshot(loans: DataFrame) -> DataFrame:
    """Summarise portfolio size, amounts, pricing, borrowers and issue date range in one row."""
    totals = loans.agg(
        F.count("*").alias("total_loans"),
        *_loan_amounts(Measures.of(loans)),
        F.sum("funded_amnt").alias("total_funded_amount"),
        avg("funded_amnt").alias("avg_funded_amount"),
        avg("int_rate").alias("avg_interest_rate"),
        F.min("int_rate").alias("min_interest_rate"),
        F.max("int_rate").alias("max_interest_rate"),
        avg("annual_inc").alias("avg_annual_income"),
        avg("dti").alias("avg_dti"),
        avg(fico()).alias("avg_fico_score"),
        F.min("issue_d").alias("earliest_issue_date"),
        F.max("issue_d").alias("latest_issue_date"),
    )
    # Compute distinct counts separately, reading only these columns. In a single aggregation with
    # the totals, Spark would keep every partial sum for each distinct value.
    distinct_counts = loans.agg(
        countDistinct("grade").alias("num_grades"),
        countDistinct("purpose").alias("num_purposes"),
        countDistinct("zip_code").alias("num_zip_regions"),
    )
    return combine_reports([], totals, distinct_counts).select(
        "total_loans",
        "num_grades",
        "num_purposes",
        *totals.columns[1:],
        "num_zip_regions",
    )


def portfolio_by_grade(loans: DataFrame, with_total: bool = False) -> DataFrame:
    """Summarise volume, pricing and borrower averages per grade, with an optional total row."""
    measures = Measures.of(loans)
    count = measures.count().alias("total_loans")
    aggs = [
        *_loan_amounts(measures),
        measures.sum("funded_amnt").alias("total_funded"),
        measures.mean("funded_amnt").alias("avg_funded_amount"),
        measures.mean("int_rate").alias("avg_interest_rate"),
        measures.mean("fico_midpoint").alias("avg_fico_score"),
        measures.mean("fico_range_low").alias("avg_fico_low"),
        measures.mean("fico_range_high").alias("avg_fico_high"),
        measures.mean("annual_inc").alias("avg_annual_income"),
        measures.mean("dti").alias("avg_dti"),
        measures.mean("emp_length").alias("avg_emp_length_years"),
        measures.mean("credit_history_months").alias("avg_credit_history_months"),
    ]
    if with_total:
        level_cols = ["is_total"]
        report = aggregate_with_total(loans, "grade", count, *aggs)
    else:
        level_cols = []
        report = loans.groupBy("grade").agg(count, *aggs)
    share = percent_of_total(col("total_loans"), *level_cols).alias("pct_of_portfolio")
    return report.select(
        *level_cols, "grade", "total_loans", share, *report.columns[-len(aggs) :]
    )


def portfolio_by_segment(
    loans: DataFrame,
    dimensions: Sequence[str] = ("term", "home_ownership", "loan_status"),
) -> DataFrame:
    """Summarise volume, pricing and borrower averages by each dimension in a single scan."""
    measures = Measures.of(loans)
    segments = unpivot_dimensions(loans, *dimensions).groupBy(*SEGMENT_KEYS)
    return segments.agg(
        measures.count().alias("total_loans"),
        percent_of_total(measures.count(), "dimension").alias("pct_of_portfolio"),
        *_loan_amounts(measures),
        measures.mean("funded_amnt").alias("avg_funded_amount"),
        measures.mean("int_rate").alias("avg_int_rate"),
        measures.mean("fico_midpoint").alias("avg_fico"),
        measures.mean("annual_inc").alias("avg_annual_income"),
        measures.mean("dti").alias("avg_dti"),
    )


def portfolio_by_grade_term(loans: DataFrame) -> DataFrame:
    """Summarise volume and pricing by grade and term."""
    measures = Measures.of(loans)
    return loans.groupBy("grade", "term").agg(
        measures.count().alias("total_loans"),
        *_loan_amounts(measures),
        measures.mean("int_rate").alias("avg_int_rate"),
    )


def portfolio_by_emp_length(loans: DataFrame) -> DataFrame:
    """Summarise loan size and pricing by employment length, excluding nulls."""
    measures = Measures.of(loans)
    return (
        loans.dropna(subset="emp_length")
        .groupBy("emp_length")
        .agg(*_size_and_pricing(measures))
    )


def funded_histogram(
    loans: DataFrame, width: int = AMOUNT_WIDTH, buckets: int = AMOUNT_BUCKETS
) -> DataFrame:
    """Count loans per funded amount bucket. Null amounts get their own bucket."""
    measures = Measures.of(loans)
    bucket_id = bucket(col("funded_amnt"), 0, width, buckets).alias("bucket")
    counts = loans.groupBy(bucket_id).agg(measures.count().alias("loan_count"))
    return counts.select("bucket", *_bucket_bounds("amount", width), "loan_count")


def income_histogram(
    loans: DataFrame, width: int = INCOME_WIDTH, buckets: int = INCOME_BUCKETS
) -> DataFrame:
    """Summarise loan size, pricing and DTI by bucket, for incomes below ``width * buckets``."""
    measures = Measures.of(loans)
    income = col("annual_inc")
    report = (
        loans.filter(income < width * buckets)
        .groupBy(bucket(income, 0, width, buckets).alias("bucket"))
        .agg(*_size_and_pricing(measures), measures.mean("dti").alias("avg_dti"))
    )
    return report.select(
        "bucket", *_bucket_bounds("income", width), *report.columns[1:]
    )


def issuance_trend(loans: DataFrame) -> DataFrame:
    """Aggregate loan issuance by month and by year, with ``grain`` identifying the level."""
    measures = Measures.of(loans)
    period_starts = {grain: trunc("issue_d", grain) for grain in ("month", "year")}
    periods = (
        unpivot(loans.dropna(subset="issue_d"), period_starts, "grain", "issue_period")
        .groupBy("grain", "issue_period")
        .agg(
            measures.count().alias("loans_issued"),
            measures.sum("loan_amnt").alias("total_amount"),
            measures.mean("loan_amnt").alias("avg_amount"),
            measures.sum("funded_amnt").alias("total_funded"),
            measures.mean("int_rate").alias("avg_int_rate"),
        )
    )
    month, year = (
        date_format("issue_period", pattern) for pattern in ("yyyy-MM", "yyyy")
    )
    label = when(col("grain") == "month", month).otherwise(year)
    return periods.withColumn("issue_period", label)


def grade_distributions(
    loans: DataFrame, measures: Sequence[str] = SPREAD_MEASURES
) -> DataFrame:
    """Compute exact distribution statistics, with one row per grade and measure."""
    values = loans.select("grade", *(measure(name).alias(name) for name in measures))
    report = describe(values, ["grade"], measures, SPREAD_QUANTILES)
    return report.withColumnRenamed("row_count", "loan_count")


def approx_grade_quantiles(loans: DataFrame, accuracy: int = 4_000) -> DataFrame:
    """Estimate quantiles per grade in one pass, with relative rank error up to ``1 / accuracy``."""
    columns = {name: measure(name) for name in ("int_rate", "dti", "annual_inc", "lgd")}
    values = unpivot(loans, columns, "measure", "value")
    estimates = percentile_approx("value", list(SPREAD_QUANTILES.values()), accuracy)
    return (
        values.dropna(subset="value")
        .groupBy("grade", "measure")
        .agg(
            F.count("*").alias("value_count"),
            *(
                estimates[index].alias(name)
                for index, name in enumerate(SPREAD_QUANTILES)
            ),
        )
    )


def delinquency_by_grade(loans: DataFrame) -> DataFrame:
    """Count borrowers per grade with a delinquency in the previous two years."""
    measures = Measures.of(loans)
    return loans.groupBy("grade").agg(
        measures.count().alias("total_loans"), *_delinquency(measures)
    )


def inquiries_by_grade(
    loans: DataFrame, quantiles: DataFrame, *extra_aggs: Column
) -> DataFrame:
    """Count borrowers per grade with a high number of recent credit inquiries.

    ``quantiles`` provides the ``p75`` of inquiries per grade. ``extra_aggs`` adds more aggregates.
    """
    measures = Measures.of(loans)
    high_inquiry_count = measures.count(col("inq_last_6mths") >= HIGH_INQUIRY_THRESHOLD)
    report = loans.groupBy("grade").agg(
        measures.count().alias("total_loans"),
        *extra_aggs,
        measures.mean("inq_last_6mths").alias("avg_inquiries"),
        high_inquiry_count.alias("high_inquiry_count"),
        percent(high_inquiry_count, measures.count()).alias("high_inquiry_pct"),
    )
    return combine_reports(["grade"], report, quantiles.select("grade", "p75")).select(
        *report.columns[:-2], col("p75").alias("p75_inquiries"), *report.columns[-2:]
    )


def credit_flags_by_grade(loans: DataFrame) -> DataFrame:
    """Return the columns of ``delinquency_by_grade`` and ``inquiries_by_grade`` in one report."""
    quantiles = exact_quantiles(loans, ["grade"], "inq_last_6mths", {"p75": 0.75})
    return inquiries_by_grade(loans, quantiles, *_delinquency(Measures.of(loans)))


def verification_by_grade(loans: DataFrame) -> DataFrame:
    """Break down each grade's loans by income verification status."""
    measures = Measures.of(loans)
    return loans.groupBy("grade", "verification_status").agg(
        measures.count().alias("loan_count"),
        percent_of_total(measures.count(), "grade").alias("pct_within_grade"),
    )


def top_purposes(loans: DataFrame, top: int = 15) -> DataFrame:
    """Summarise volume, pricing and borrower averages for the top purposes by loan count."""
    measures = Measures.of(loans)
    purposes = loans.groupBy("purpose").agg(
        measures.count().alias("total_loans"),
        measures.sum("loan_amnt").alias("total_loan_amount"),
        measures.sum("funded_amnt").alias("total_funded"),
        measures.mean("loan_amnt").alias("avg_loan_amount"),
        measures.mean("int_rate").alias("avg_interest_rate"),
        measures.mean("fico_midpoint").alias("avg_fico"),
        measures.mean("annual_inc").alias("avg_annual_income"),
    )
    return top_rows(purposes, top, "total_loans", "purpose")


def purpose_mix(loans: DataFrame, top: int = 10) -> DataFrame:
    """Return the most common non-null purposes, each with its share of their combined count."""
    report = top_purposes(loans.dropna(subset="purpose"), top)
    return report.withColumn("pct_of_shown", percent_of_total(col("total_loans")))


def _loan_amounts(measures: Measures) -> list[Column]:
    return [
        measures.sum("loan_amnt").alias("total_loan_amount"),
        measures.mean("loan_amnt").alias("avg_loan_amount"),
    ]


def _size_and_pricing(measures: Measures) -> list[Column]:
    return [
        measures.count().alias("loan_count"),
        measures.mean("funded_amnt").alias("avg_funded"),
        measures.mean("int_rate").alias("avg_int_rate"),
    ]


def _delinquency(measures: Measures) -> list[Column]:
    delinquent_count = measures.count(col("delinq_2yrs") > 0)
    return [
        delinquent_count.alias("loans_with_delinq"),
        percent(delinquent_count, measures.count()).alias("delinq_rate_pct"),
        measures.mean("delinq_2yrs").alias("avg_delinq_count"),
    ]


def _bucket_bounds(prefix: str, width: int) -> list[Column]:
    high = col("bucket") * width
    return [(high - width).alias(f"{prefix}_low"), high.alias(f"{prefix}_high")]
