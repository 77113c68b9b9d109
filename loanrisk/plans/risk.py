"""Concentration risk, risk-adjusted return and stress tests."""

from pyspark.sql import DataFrame, SparkSession

from loanrisk.jobs import reporting
from loanrisk.jobs.outputs import Outputs
from loanrisk.operators import concentration, scorecard, stress
from loanrisk.operators.cleaning import parse_tape
from loanrisk.operators.deliveries import VERSION_ORDER, latest_versions
from loanrisk.operators.expected_loss import grade_pools
from loanrisk.sources.inputs import (
    read_loans,
    read_scored_loans,
    read_stress_scenarios,
    read_tape,
)


def concentration_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize exposure concentration by grade, purpose, term and home ownership."""
    return concentration.concentration_summary(read_loans(spark, data_dir))


def amount_weighted_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each segment's contribution to concentration, weighted by loan amount."""
    return concentration.concentration_by_amount(read_loans(spark, data_dir))


def concentration_by_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the contribution of each grade and purpose to concentration by loan count."""
    return concentration.concentration_by_count(read_loans(spark, data_dir))


def raroc_by_grade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute risk-adjusted return on capital (RAROC) by grade."""
    return scorecard.raroc_by_grade(scorecard.risk_pools(read_loans(spark, data_dir)))


def status_migration_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each grade's loans into paid, current, delinquent and defaulted."""
    return scorecard.status_migration_matrix(read_loans(spark, data_dir))


def status_roll_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute roll rates by grade from each loan's stored status to its latest delivered status."""
    parsed_df = parse_tape(read_tape(spark, data_dir), VERSION_ORDER)
    latest_status_df = latest_versions(parsed_df, ["id", "loan_status"])
    return scorecard.status_roll_rates(read_loans(spark, data_dir), latest_status_df)


def stress_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute grade-level and portfolio losses under each standard stress scenario."""
    return stress.stress_test(grade_pools(read_loans(spark, data_dir)))


def what_if_stress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the incremental portfolio loss under each analyst-defined scenario."""
    scenarios = read_stress_scenarios(spark, data_dir)
    return stress.what_if_stress(read_loans(spark, data_dir), scenarios)


def reverse_stress_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each analyst-defined scenario's probability from the downturn with equal loss."""
    scenarios = read_stress_scenarios(spark, data_dir)
    return stress.reverse_stress_test(read_scored_loans(spark, data_dir), scenarios)


def risk_scorecard(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the risk reports and return a single-row summary of portfolio quality."""
    return reporting.risk_scorecard(
        read_loans(spark, data_dir), Outputs.at(spark, out_dir)
    )
