"""Sets of summary tables for the BI tool, the dashboard and the printed charts."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from loanrisk.jobs.book import Book
from loanrisk.operators import (
    concentration,
    defaults,
    expected_loss,
    geography,
    profile,
    recovery,
)
from loanrisk.operators.segments import combine_reports, drop_total_row

Table = Callable[[Book], DataFrame]


class TableSet(NamedTuple):
    """Table builders by name, with the groupings and distributions to precompute for them."""

    groupings: Sequence[str]
    spreads: Sequence[str]
    tables: dict[str, Table]


def default_rate_by_grade(book: Book) -> DataFrame:
    """Return the default rate per grade, excluding the total row."""
    return drop_total_row(defaults.default_rate_by_grade(book.by("product")))


def lgd_by_grade(book: Book) -> DataFrame:
    """Return LGD and its quartiles per grade, excluding the total row."""
    return recovery.lgd_with_quartiles(book.by("product"), book.spread("recovery"))


def concentration_by_count(book: Book) -> DataFrame:
    """Return the share of the loan count for each grade and each purpose."""
    by_grade = concentration.concentration_by_count(book.by("product"), ["grade"])
    return by_grade.union(
        concentration.concentration_by_count(book.by("household"), ["purpose"])
    )


def _make_report_table(
    report: Callable[..., DataFrame], grouping: str, **options: int
) -> Table:
    return lambda book: report(book.by(grouping), **options)


def _make_dimension_table(
    report: Callable[..., DataFrame], grouping: str, dimension: str
) -> Table:
    """Return a builder that reports on one dimension and names the segment column after it."""

    def build_table(book: Book) -> DataFrame:
        df = report(book.by(grouping), dimensions=[dimension])
        return df.drop("dimension", "segment_type").withColumnRenamed(
            "segment", dimension
        )

    return build_table


def _make_issuance_table(grain: str) -> Table:
    def build_table(book: Book) -> DataFrame:
        periods = profile.issuance_trend(book.by("month")).filter(col("grain") == grain)
        return periods.drop("grain").withColumnRenamed("issue_period", f"issue_{grain}")

    return build_table


def _make_default_curve_table(measure: str) -> Table:
    def build_table(book: Book) -> DataFrame:
        buckets = defaults.default_rate_by_bucket(book.by("credit"))
        return buckets.filter(col("measure") == measure).drop("measure")

    return build_table


def _make_distribution_table(measure: str) -> Table:
    return lambda book: book.spread(measure)


def _make_non_null_distribution_table(measure: str) -> Table:
    """Return a builder for a measure's distribution, counting only loans where it is not null."""

    def build_table(book: Book) -> DataFrame:
        non_null = book.spread(measure).filter(col("value_count") > 0)
        return non_null.withColumn("loan_count", col("value_count")).drop("value_count")

    return build_table


def _fico_distribution(book: Book) -> DataFrame:
    """Return the FICO midpoint distribution, with the mean and extreme of each range bound."""
    low = book.spread("fico_range_low").selectExpr(
        "grade", "mean_value AS avg_fico_low", "min_value AS min_fico_low"
    )
    high = book.spread("fico_range_high").selectExpr(
        "grade", "mean_value AS avg_fico_high", "max_value AS max_fico_high"
    )
    return combine_reports(["grade"], book.spread("fico_midpoint"), low, high)


def _inquiries_by_grade(book: Book) -> DataFrame:
    return profile.inquiries_by_grade(book.by("flags"), book.spread("inq_last_6mths"))


def _recoveries_by_grade(book: Book) -> DataFrame:
    return lgd_by_grade(book).select(
        "grade", "total_defaulted", "avg_recovery_rate", "p25_recovery", "p75_recovery"
    )


def _default_rate_by_year(book: Book) -> DataFrame:
    by_year = _make_dimension_table(
        defaults.default_rate_by_segment, "month", "issue_year"
    )(book)
    return by_year.dropna(subset="issue_year")


def _riskiest_stated_purposes(book: Book) -> DataFrame:
    with_purpose = book.by("household").dropna(subset="purpose")
    return defaults.riskiest_purposes(with_purpose, min_loans=100, top=12)


_FICO_MEASURES = ("fico_midpoint", "fico_range_low", "fico_range_high")
_by_amount = concentration.concentration_by_amount
_default_rates = defaults.default_rate_by_segment
_volumes = profile.portfolio_by_segment

BI = TableSet(
    groupings=("product", "household", "month", "zip", "flags"),
    spreads=(
        "int_rate",
        "dti",
        "annual_inc",
        "inq_last_6mths",
        "recovery",
        *_FICO_MEASURES,
    ),
    tables={
        "portfolio_by_grade": _make_report_table(profile.portfolio_by_grade, "product"),
        "portfolio_by_term": _make_dimension_table(_volumes, "product", "term"),
        "portfolio_by_grade_term": _make_report_table(
            profile.portfolio_by_grade_term, "product"
        ),
        "loan_status": _make_dimension_table(_volumes, "product", "loan_status"),
        "default_by_grade": default_rate_by_grade,
        "default_by_term": _make_dimension_table(_default_rates, "product", "term"),
        "default_by_purpose": _make_report_table(
            defaults.default_rate_by_purpose, "household"
        ),
        "default_by_home_ownership": _make_dimension_table(
            _default_rates, "household", "home_ownership"
        ),
        "lgd_by_grade": lgd_by_grade,
        "lgd_by_term": _make_dimension_table(
            recovery.lgd_by_segment, "product", "term"
        ),
        "expected_loss": _make_report_table(expected_loss.el_by_grade, "product"),
        "concentration_grade": _make_dimension_table(_by_amount, "product", "grade"),
        "concentration_purpose": _make_dimension_table(
            _by_amount, "household", "purpose"
        ),
        "concentration_state": _make_dimension_table(_by_amount, "zip", "state"),
        "concentration_term": _make_dimension_table(_by_amount, "product", "term"),
        "int_rate_by_grade": _make_distribution_table("int_rate"),
        "fico_by_grade": _fico_distribution,
        "dti_by_grade": _make_distribution_table("dti"),
        "income_by_grade": _make_distribution_table("annual_inc"),
        "issuance_by_month": _make_issuance_table("month"),
        "issuance_by_year": _make_issuance_table("year"),
        "verification_by_grade": _make_report_table(
            profile.verification_by_grade, "product"
        ),
        "zip_summary": _make_report_table(geography.zip_summary, "zip"),
        "delinquency_by_grade": _make_report_table(
            profile.delinquency_by_grade, "flags"
        ),
        "inquiry_by_grade": _inquiries_by_grade,
        "census_enrichment": _make_report_table(geography.census_enrichment, "zip"),
    },
)

DASHBOARD = TableSet(
    groupings=("product", "household", "month", "state_and_tenure", "size", "credit"),
    spreads=("int_rate", "recovery"),
    tables={
        "portfolio_summary": _make_report_table(profile.portfolio_by_grade, "product"),
        "grade_distribution": _make_report_table(profile.portfolio_by_grade, "product"),
        "loan_status_distribution": _make_dimension_table(
            _volumes, "product", "loan_status"
        ),
        "term_distribution": _make_dimension_table(_volumes, "product", "term"),
        "home_ownership_distribution": _make_dimension_table(
            _volumes, "household", "home_ownership"
        ),
        "purpose_distribution": _make_report_table(profile.top_purposes, "household"),
        "state_distribution": _make_report_table(
            geography.top_states, "state_and_tenure"
        ),
        "funded_amount_distribution": _make_report_table(
            profile.funded_histogram, "size"
        ),
        "income_distribution": _make_report_table(profile.income_histogram, "size"),
        "emp_length_distribution": _make_report_table(
            profile.portfolio_by_emp_length, "state_and_tenure"
        ),
        "issuance_trend": _make_issuance_table("month"),
        "int_rate_by_grade": _make_non_null_distribution_table("int_rate"),
        "default_rates_by_grade": default_rate_by_grade,
        "default_rates_over_time": _make_report_table(
            defaults.default_rate_by_vintage, "month"
        ),
        "default_by_purpose": _make_report_table(
            defaults.default_rate_by_purpose, "household", min_loans=100
        ),
        "default_by_home_ownership": _make_dimension_table(
            _default_rates, "household", "home_ownership"
        ),
        "default_by_dti_bucket": _make_default_curve_table("dti"),
        "default_by_fico_bucket": _make_default_curve_table("fico"),
        "lgd_by_grade": lgd_by_grade,
        "el_by_grade": _make_report_table(expected_loss.el_whole_book, "product"),
        "concentration_metrics": concentration_by_count,
    },
)

CHARTS = TableSet(
    groupings=("product", "household", "month"),
    spreads=("int_rate", "dti", "positive_income", "recovery", *_FICO_MEASURES),
    tables={
        "portfolio_composition": _make_report_table(
            profile.portfolio_by_grade, "product"
        ),
        "loan_status_distribution": _make_dimension_table(
            _volumes, "product", "loan_status"
        ),
        "portfolio_by_term": _make_dimension_table(_volumes, "product", "term"),
        "portfolio_by_purpose": _make_report_table(profile.purpose_mix, "household"),
        "default_rate_by_grade": default_rate_by_grade,
        "default_rate_by_term": _make_dimension_table(
            _default_rates, "product", "term"
        ),
        "default_rate_by_purpose": _riskiest_stated_purposes,
        "default_rate_by_year": _default_rate_by_year,
        "lgd_by_grade": lgd_by_grade,
        "recovery_rate_by_grade": _recoveries_by_grade,
        "expected_loss_by_grade": _make_report_table(
            expected_loss.el_at_quoted_rate, "product", places=6
        ),
        "risk_metrics_combined": _make_report_table(
            expected_loss.risk_rates_by_grade, "product"
        ),
        "interest_rate_by_grade": _make_non_null_distribution_table("int_rate"),
        "fico_by_grade": _fico_distribution,
        "dti_by_grade": _make_non_null_distribution_table("dti"),
        "income_by_grade": _make_non_null_distribution_table("positive_income"),
        "monthly_issuance": _make_issuance_table("month"),
        "vintage_default_rate": _make_report_table(
            defaults.vintage_default_trend, "month"
        ),
    },
)
