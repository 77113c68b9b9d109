"""Portfolio health reports: RAROC, loan status breakdowns, and the quality scorecard."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    lit,
    try_divide,
    when,
)

from loanrisk.functions.loans import (
    CURRENT,
    DEFAULTED,
    DELINQUENT,
    NEAR_PRIME,
    PRIME,
    REPAID,
    SUBPRIME,
    fico,
    has_status,
    in_tier,
)
from loanrisk.functions.numeric import or_zero, percent, ratio_or_zero
from loanrisk.operators.expected_loss import grade_pools
from loanrisk.operators.segments import percent_of_total
from loanrisk.operators.totals import Measures

# Capital as a multiple of expected loss, as (exclusive PD upper bound, multiple) pairs.
# TOP_CAPITAL_MULTIPLE applies at or above the last bound.
CAPITAL_MULTIPLES = ((0.1, 2.5), (0.2, 3.0), (0.3, 3.5))
TOP_CAPITAL_MULTIPLE = 4.0

# Criteria for the scorecard's risk indicators.
HIGH_RISK_PURPOSES = ("small_business", "medical", "moving")
LOW_FICO = 660
HIGH_DTI = 25

LOAN_STATES = {
    "fully_paid": REPAID,
    "current": CURRENT,
    "delinquent": DELINQUENT,
    "default": DEFAULTED,
}


def risk_pools(loans: DataFrame) -> DataFrame:
    """Return ``grade_pools`` with each grade's mean interest rate and risk indicators."""
    high_risk_amount = when(
        col("purpose").isin(*HIGH_RISK_PURPOSES), col("funded_amnt")
    )
    return grade_pools(
        loans,
        avg("int_rate").alias("avg_int_rate"),
        F.sum(high_risk_amount).alias("risky_ead"),
        count_if(fico() < LOW_FICO).alias("low_fico"),
        count_if(col("dti") > HIGH_DTI).alias("high_dti"),
    )


def raroc_by_grade(pools: DataFrame) -> DataFrame:
    """Compute RAROC per grade of ``risk_pools``: (interest - expected loss) / capital."""
    graded_pools = pools.dropna(subset="grade")
    pd, exposure = col("pd"), col("total_ead")
    income = col("avg_int_rate") / 100 * exposure
    loss = pd * col("lgd") * exposure
    multiple_cases = (
        when(pd < bound, multiple) for bound, multiple in CAPITAL_MULTIPLES
    )
    multiple = coalesce(*multiple_cases, lit(TOP_CAPITAL_MULTIPLE))
    net_income = income - loss
    capital = loss * multiple
    return graded_pools.select(
        "grade", "n_loans", "total_ead", "avg_int_rate", "pd", "lgd"
    ).withColumns(
        {
            "interest_income": income,
            "expected_loss": loss,
            "net_income": net_income,
            "ul_factor": multiple,
            "economic_capital": capital,
            "raroc": ratio_or_zero(net_income, capital),
            "spread_over_el_bps": ratio_or_zero(10_000 * net_income, exposure),
        }
    )


def loans_by_status(loans: DataFrame) -> DataFrame:
    """Count loans by raw ``loan_status`` value."""
    return loans.groupBy("loan_status").agg(
        Measures.of(loans).count().alias("total_loans")
    )


def status_migration_matrix(loans: DataFrame) -> DataFrame:
    """Compute the percentage of each grade's loans in each of ``LOAN_STATES``.

    Loans with any other status are excluded.
    """
    measures = Measures.of(loans)
    known_statuses = [
        status for statuses in LOAN_STATES.values() for status in statuses
    ]
    state_pcts = [
        percent(measures.count(has_status(*statuses)), measures.count()).alias(
            f"{state}_pct"
        )
        for state, statuses in LOAN_STATES.items()
    ]
    eligible_loans = loans.filter(
        col("grade").isNotNull() & has_status(*known_statuses)
    )
    return eligible_loans.groupBy("grade").agg(
        measures.count().alias("loan_count"), *state_pcts
    )


def status_roll_rates(loans: DataFrame, status_updates: DataFrame) -> DataFrame:
    """Compute roll rates between states per grade, given one row per id in ``status_updates``.

    The denominator is the number of loans in the grade and starting state that have an update.
    Duplicate loans are aggregated before the join, so a skewed id contributes only a few rows.
    """
    state_cases = (
        when(has_status(*statuses), name.replace("_", " ").title())
        for name, statuses in LOAN_STATES.items()
    )
    state = coalesce(*state_cases, lit("Other"))
    previous_states = loans.groupBy("id", "grade", state.alias("from_state")).agg(
        count("*").alias("rows"), F.sum("funded_amnt").alias("funded")
    )
    transitions = (
        previous_states.join(
            status_updates.select("id", state.alias("to_state")), "id", "left"
        )
        .groupBy("grade", "from_state", "to_state")
        .agg(
            F.sum("rows").alias("loan_count"),
            or_zero(F.sum("funded")).alias("total_ead"),
        )
    )
    n_reported = when(col("to_state").isNotNull(), col("loan_count"))
    rates = transitions.withColumn(
        "roll_rate_pct", percent_of_total(n_reported, "grade", "from_state")
    )
    return rates.fillna({"to_state": "Not reported"})


def portfolio_quality(pools: DataFrame) -> DataFrame:
    """Summarize ``risk_pools`` in one row: exposure-weighted rates, tier mix, risk indicators."""
    ead = col("total_ead")
    total_loans = F.sum("n_loans")

    def exposure_share(amount: Column) -> Column:
        return try_divide(or_zero(F.sum(amount)), F.sum(ead))

    pd = exposure_share(col("pd") * ead)
    lgd = exposure_share(col("lgd") * ead)
    return pools.agg(
        coalesce(total_loans, lit(0)).alias("total_loans"),
        or_zero(F.sum(ead)).alias("total_exposure"),
        pd.alias("wavg_pd"),
        lgd.alias("wavg_lgd"),
        (pd * lgd).alias("wavg_el_rate"),
        exposure_share(when(in_tier(PRIME), ead)).alias("prime_share"),
        exposure_share(when(in_tier(NEAR_PRIME), ead)).alias("near_prime_share"),
        exposure_share(when(in_tier(SUBPRIME), ead)).alias("subprime_share"),
        exposure_share(col("risky_ead")).alias("high_risk_purpose_share"),
        try_divide(F.sum("low_fico"), total_loans).alias("low_fico_share"),
        try_divide(F.sum("high_dti"), total_loans).alias("high_dti_share"),
    )
