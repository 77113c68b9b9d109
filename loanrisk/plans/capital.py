"""Tail losses and economic capital under the one-factor model."""

from pyspark.sql import DataFrame, SparkSession

from loanrisk.jobs import capital as capital_job
from loanrisk.jobs.outputs import Outputs
from loanrisk.operators import capital
from loanrisk.operators.expected_loss import grade_pools
from loanrisk.operators.small_tables import materialize
from loanrisk.sources.inputs import read_factor_scenarios, read_loans, read_scored_loans


def exposure_pools(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the capital model's inputs: each grade's rates, correlation and exposure."""
    return capital.exposure_pools(grade_pools(read_loans(spark, data_dir)))


def segment_capital(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each risk tier's analytic loss at the 99.9% confidence level."""
    return capital.segment_capital(grade_pools(read_loans(spark, data_dir)))


def portfolio_analytic_var(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the portfolio's 99.9% value at risk analytically, without scenarios."""
    return capital.analytic_var(grade_pools(read_loans(spark, data_dir)))


def scenario_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the portfolio loss under each systematic factor scenario."""
    pools = grade_pools(read_loans(spark, data_dir))
    return capital.scenario_losses(pools, read_factor_scenarios(spark, data_dir))


def loss_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute loss percentiles, both as amounts and relative to exposure."""
    pools = materialize(grade_pools(read_loans(spark, data_dir)))
    losses = capital.scenario_losses(pools, read_factor_scenarios(spark, data_dir))
    return capital.loss_percentiles(pools, capital.loss_quantiles(losses))


def loss_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of the loss distribution, whose tail drives the capital requirement."""
    return capital.loss_histogram(scenario_losses(spark, data_dir))


def portfolio_capital(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute and export the portfolio's value at risk, expected shortfall and economic capital."""
    loans = read_loans(spark, data_dir)
    scenarios = read_factor_scenarios(spark, data_dir)
    return capital_job.portfolio_capital(loans, scenarios, Outputs.at(spark, out_dir))


def capital_results_json(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the capital job and return the metrics from the JSON it exports for dashboards."""
    outputs = Outputs.at(spark, out_dir)
    portfolio_capital(spark, data_dir, outputs.root)
    return capital_job.read_capital_results(outputs)


def simulate_default_losses(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Simulate defaults per grade and factor scenario, and export the resulting tail losses."""
    loans = read_loans(spark, data_dir)
    scenarios = read_factor_scenarios(spark, data_dir)
    return capital_job.simulate_default_losses(
        loans, scenarios, Outputs.at(spark, out_dir)
    )


def downturn_loan_pd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each purchased loan's downturn PD and loss at the 99.9% confidence level."""
    return capital.downturn_loan_pd(read_scored_loans(spark, data_dir))


def loan_level_tail_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a purchased portfolio's tail losses from loan-level scores."""
    scenarios = read_factor_scenarios(spark, data_dir)
    return capital.loan_level_tail_risk(read_scored_loans(spark, data_dir), scenarios)
