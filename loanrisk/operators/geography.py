"""Geographic distribution of borrowers, and how local income relates to pricing and losses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, lit, when

from loanrisk.functions.numeric import RATE_PLACES, quoted_rate
from loanrisk.operators.defaults import default_rate_by
from loanrisk.operators.expected_loss import to_percentages, quoted_history
from loanrisk.operators.segments import top_rows
from loanrisk.operators.totals import Measures

# Annual income growth bands as (exclusive upper bound, label), plus the open-ended top band.
GROWTH_BANDS = (
    (-0.05, "Strong Decline (< -5%)"),
    (-0.02, "Moderate Decline (-5% to -2%)"),
    (0.0, "Slight Decline (-2% to 0%)"),
    (0.02, "Slight Growth (0% to 2%)"),
    (0.05, "Moderate Growth (2% to 5%)"),
)
TOP_GROWTH_BAND = "Strong Growth (> 5%)"


def top_states(loans: DataFrame, top: int = 20) -> DataFrame:
    """Return the top states by loan count, with the total funded amount for each."""
    measures = Measures.of(loans)
    states = (
        loans.dropna(subset="addr_state")
        .groupBy("addr_state")
        .agg(
            measures.count().alias("loan_count"),
            measures.sum("funded_amnt").alias("total_funded"),
        )
    )
    return top_rows(states, top, "loan_count", "addr_state")


def zip_summary(loans: DataFrame, top: int = 500) -> DataFrame:
    """Summarise volume, pricing, borrowers and local income for the top ZIP prefixes by count."""
    measures = Measures.of(loans)
    by_zip = loans.dropna(subset="zip_code").groupBy("zip_code")
    report = by_zip.agg(
        measures.count().alias("total_loans"),
        measures.sum("loan_amnt").alias("total_amount"),
        measures.mean("loan_amnt").alias("avg_amount"),
        measures.mean("int_rate").alias("avg_int_rate"),
        measures.mean("fico_midpoint").alias("avg_fico"),
        measures.mean("annual_inc").alias("avg_income"),
        measures.mean("median_income_2024").alias("avg_census_income"),
        measures.mean("income_growth_23_24").alias("avg_income_growth"),
    )
    return top_rows(report, top, "total_loans", "zip_code")


def census_enrichment(loans: DataFrame, min_loans: int = 100) -> DataFrame:
    """Summarise census data, pricing and credit scores for ZIP prefixes with known income."""
    measures = Measures.of(loans)
    return (
        loans.filter(col("zip_code").isNotNull() & (col("median_income_2024") > 0))
        .groupBy("zip_code")
        .agg(
            measures.count().alias("loan_count"),
            measures.mean("median_income_2024").alias("avg_median_income"),
            measures.mean("housing_cost_2024").alias("avg_housing_cost"),
            measures.mean("income_growth_22_23").alias("avg_growth_22_23"),
            measures.mean("income_growth_23_24").alias("avg_growth_23_24"),
            measures.mean("int_rate").alias("avg_int_rate"),
            measures.mean("fico_midpoint").alias("avg_fico"),
        )
        .filter(col("loan_count") >= min_loans)
    )


def geographic_risk(
    loans: DataFrame, min_mature: int = 500, min_losses: int = 100, top: int = 20
) -> DataFrame:
    """Return the top ZIP prefixes by loss rate among those meeting the minimum sample sizes."""
    history = quoted_history(
        loans,
        ["zip_code"],
        avg("median_income_2024").alias("avg_median_income"),
        avg("income_growth_22_23").alias("avg_income_growth_22_23"),
        avg("income_growth_23_24").alias("avg_income_growth_23_24"),
    )
    has_min_sample = (col("mature_loans") >= min_mature) & (
        col("loss_loans") >= min_losses
    )
    # A product of two rounded rates has twice their decimals. Round to that so equal rates tie.
    loss_rate = F.round("el_rate", 2 * RATE_PLACES)
    return top_rows(history.filter(has_min_sample), top, loss_rate, "zip_code").select(
        "zip_code",
        col("mature_loans").alias("loan_count"),
        *to_percentages("pd", "lgd", "el_rate"),
        "avg_median_income",
        "avg_income_growth_22_23",
        "avg_income_growth_23_24",
    )


def default_rate_by_income_growth(loans: DataFrame, min_loans: int = 500) -> DataFrame:
    """Average default rates of ZIP prefixes meeting ``min_loans``, by 2023-24 income growth."""
    zip_rates = default_rate_by(
        loans.dropna(subset="zip_code"),
        ["zip_code"],
        avg("median_income_2024").alias("income"),
        quoted_rate(avg("income_growth_23_24")).alias("growth"),
        min_loans=min_loans,
    )
    bands = (when(col("growth") < bound, label) for bound, label in GROWTH_BANDS)
    return (
        zip_rates.dropna(subset="growth")
        .groupBy(coalesce(*bands, lit(TOP_GROWTH_BAND)).alias("income_growth_bucket"))
        .agg(
            count("*").alias("num_zip_regions"),
            F.sum("total_loans").alias("total_loans"),
            avg("default_rate_pct").alias("avg_default_rate_pct"),
            avg("income").alias("avg_median_income"),
        )
    )
