"""Default rate, recovery and expected loss reports."""

from pyspark.sql import DataFrame, SparkSession

from loanrisk.jobs import provisioning
from loanrisk.jobs.outputs import Outputs
from loanrisk.operators import (
    defaults,
    expected_loss,
    geography,
    provisions,
    recovery,
    timing,
)
from loanrisk.sources.inputs import read_loans, read_scored_loans


def default_rate_by_grade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the default rate and borrower profile of closed loans, by grade and overall."""
    return defaults.default_rate_by_grade(read_loans(spark, data_dir))


def default_rate_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the default rate by term, home ownership, verification status and issue year."""
    return defaults.default_rate_by_segment(read_loans(spark, data_dir))


def default_rate_by_purpose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the loan purposes with the highest default rates (minimum 1,000 closed loans)."""
    return defaults.riskiest_purposes(read_loans(spark, data_dir))


def default_rate_by_fico_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the default rate by FICO score band."""
    return defaults.default_rate_by_fico_band(read_loans(spark, data_dir))


def default_rate_by_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute default rate curves over debt-to-income and credit score buckets."""
    return defaults.default_rate_by_bucket(read_loans(spark, data_dir))


def vintage_default_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute raw and smoothed default rates by monthly vintage."""
    return defaults.vintage_default_trend(read_loans(spark, data_dir))


def default_rate_by_income_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare default rates between regions with declining and growing income."""
    return geography.default_rate_by_income_growth(read_loans(spark, data_dir))


def geographic_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 ZIP prefixes with the highest loss rates."""
    return geography.geographic_risk(read_loans(spark, data_dir))


def lgd_by_grade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute loss given default (LGD) and its quartiles, by grade and overall."""
    return recovery.lgd_by_grade(read_loans(spark, data_dir))


def lgd_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute LGD by tier, term and main loan purposes."""
    return recovery.lgd_by_segment(read_loans(spark, data_dir))


def recovery_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucket defaulted loans by the share of principal repaid."""
    return recovery.recovery_distribution(read_loans(spark, data_dir))


def historical_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the PD and LGD used to provision each grade, including fallback values."""
    return expected_loss.historical_rates(read_loans(spark, data_dir))


def risk_rates_by_grade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each grade's PD, LGD and loss rate as percentages."""
    return expected_loss.risk_rates_by_grade(read_loans(spark, data_dir))


def el_by_grade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute expected loss by grade on the exposure of closed loans."""
    return expected_loss.el_by_grade(read_loans(spark, data_dir))


def el_whole_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute expected loss by grade on all loans, both open and closed."""
    return expected_loss.el_whole_book(read_loans(spark, data_dir))


def el_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute expected loss by tier, term and high-loss purpose from each segment's own history."""
    return expected_loss.el_by_segment(read_loans(spark, data_dir))


def historical_expected_loss(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute loan-level provisions from each grade's rates, and export them with summaries."""
    loans = read_loans(spark, data_dir)
    return provisioning.historical_expected_loss(loans, Outputs.at(spark, out_dir))


def default_timing_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute default and repayment timing curves by grade and term, including open loans."""
    return timing.timing_curves(read_loans(spark, data_dir))


def staged_loss_provisions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Provision 12-month losses on performing loans, lifetime on seriously delinquent ones."""
    loans = read_loans(spark, data_dir)
    return provisioning.staged_loss_provisions(loans, Outputs.at(spark, out_dir))


def el_model_vs_historical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare model-based and historical expected loss for a purchased portfolio."""
    loan_provisions = provisions.provision_scored_loans(
        read_scored_loans(spark, data_dir)
    )
    return provisions.model_vs_historical(loan_provisions)


def scored_el_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a purchased portfolio's model-based expected loss by term and purpose."""
    loan_provisions = provisions.provision_scored_loans(
        read_scored_loans(spark, data_dir)
    )
    return provisions.by_term_and_purpose(
        provisions.totals(loan_provisions, ["term", "purpose"])
    )
