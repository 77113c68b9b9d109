"""Expected loss under stress scenarios that scale PD and LGD.

A scenario table has a unique ``scenario`` name, a ``pd_shock`` and an ``lgd_shock``.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    inline,
    lit,
    pmod,
    sequence,
    struct,
    try_divide,
    when,
)

from loanrisk.functions.normal import with_normal_cdf
from loanrisk.functions.numeric import clip, nested_literal, or_zero, ratio_or_zero
from loanrisk.operators.capital import scored_exposures
from loanrisk.operators.expected_loss import quoted_history
from loanrisk.operators.loss_curve import LossCurve
from loanrisk.operators.segments import expand_for_total, report_total
from loanrisk.operators.shocked_losses import shocked_losses
from loanrisk.operators.small_tables import literal_table, collect_within_limit

SCENARIO_SCHEMA = "scenario string, pd_shock double, lgd_shock double"

# Standard scenarios as (name, PD multiplier, LGD multiplier).
STANDARD_SCENARIOS = (
    ("Baseline", 1.0, 1.0),
    ("Mild Recession", 1.3, 1.1),
    ("Moderate Recession", 1.8, 1.2),
    ("Severe Recession", 2.5, 1.35),
    ("Stagflation", 2.0, 1.25),
)

# Maximum number of scenarios inlined in the query plan as literals. Larger tables are joined in
# blocks of about this size.
SCENARIOS_PER_BLOCK = 10_000

# Systematic factor values beyond this bound have a tail probability below 1e-15.
FACTOR_SEARCH_BOUND = 8


def stress_test(pools: DataFrame, scenarios: DataFrame | None = None) -> DataFrame:
    """Compute expected loss on ``grade_pools`` by scenario and grade, plus ``is_total`` rows.

    Shocked rates are clipped to [0, 1]. Ungraded loans are included only in the totals.
    ``scenarios`` defaults to ``STANDARD_SCENARIOS``.
    """
    spark = pools.sparkSession
    if scenarios is None:
        scenarios = literal_table(spark, STANDARD_SCENARIOS, SCENARIO_SCHEMA)
    # Add an empty pool so an empty portfolio still gets total rows. It does not affect the sums.
    empty_pool = literal_table(spark, [(0, 0.0)], "n_loans bigint, total_ead double")
    pools = pools.unionByName(empty_pool, allowMissingColumns=True)

    ead = col("total_ead")
    loan_count = col("n_loans")
    pd = clip(col("pd") * col("pd_shock"))
    lgd = clip(col("lgd") * col("lgd_shock"))
    loss = pd * lgd * ead
    baseline_loss = clip(col("pd")) * clip(col("lgd")) * ead
    return (
        expand_for_total(_cross_join_scenarios(pools, scenarios), "grade")
        .filter(col("is_total") | col("grade").isNotNull())
        .groupBy("scenario", "is_total", "grade")
        .agg(
            F.sum(ead).alias("total_ead"),
            try_divide(F.sum(pd * loan_count), F.sum(loan_count)).alias("pd_shocked"),
            try_divide(F.sum(lgd * loan_count), F.sum(loan_count)).alias("lgd_shocked"),
            or_zero(F.sum(loss)).alias("el"),
            ratio_or_zero(F.sum(loss), F.sum(ead)).alias("el_rate"),
            when(col("is_total"), or_zero(F.sum(loss - baseline_loss))).alias(
                "el_increase"
            ),
        )
    )


def what_if_stress(loans: DataFrame, scenarios: DataFrame) -> DataFrame:
    """Apply each scenario to each grade's quoted rates and compute the portfolio loss increase.

    Shocked rates are capped at 1 but have no floor, so a negative LGD stays negative.
    """
    ead = col("total_ead")
    pd = clip(col("pd") * col("pd_shock"), low=float("-inf"))
    lgd = clip(col("lgd") * col("lgd_shock"), low=float("-inf"))
    shocked = _cross_join_scenarios(quoted_history(loans, ["grade"]), scenarios).select(
        "scenario",
        "grade",
        pd.alias("stressed_pd"),
        lgd.alias("stressed_lgd"),
        (col("el_rate") * ead).alias("baseline_el"),
        (pd * lgd * ead).alias("stressed_el"),
    )
    baseline = report_total("baseline_el", "scenario")
    increase = report_total("stressed_el", "scenario") - baseline
    return shocked.withColumns(
        {
            "total_increase": increase,
            "total_increase_pct": ratio_or_zero(100 * increase, baseline),
        }
    )


def reverse_stress_test(scored_loans: DataFrame, scenarios: DataFrame) -> DataFrame:
    """Solve for the systematic factor that produces each scenario's loss on a scored portfolio.

    ``implied_factor`` is that value in the one-factor model, and ``exceedance_probability`` is the
    probability of a worse one. Both are null if no factor within ``FACTOR_SEARCH_BOUND`` produces
    the loss.
    """
    exposures = scored_exposures(scored_loans)
    factor = LossCurve.fit(exposures, FACTOR_SEARCH_BOUND).factor_at(col("stressed_el"))
    implied_factors = shocked_losses(exposures, scenarios).withColumn(
        "implied_factor", factor
    )
    return with_normal_cdf(
        implied_factors, "exceedance_probability", col("implied_factor")
    )


def _cross_join_scenarios(pools: DataFrame, scenarios: DataFrame) -> DataFrame:
    """Cross join the loan pools with each scenario's name and shocks."""
    shocks = scenarios.select("scenario", "pd_shock", "lgd_shock")
    if (rows := collect_within_limit(shocks, SCENARIOS_PER_BLOCK)) is not None:
        records = [row.asDict() for row in rows]
        shocks_literal = nested_literal(records, f"array<struct<{SCENARIO_SCHEMA}>>")
        return pools.select("*", inline(shocks_literal))
    n_blocks = math.ceil(shocks.count() / SCENARIOS_PER_BLOCK)
    block_id = pmod(F.hash("scenario"), lit(n_blocks)).alias("_block")
    blocks = shocks.groupBy(block_id).agg(collect_list(struct("*")).alias("_shocks"))
    replicated = pools.withColumn(
        "_block", explode(sequence(lit(0), lit(n_blocks - 1)))
    )
    return replicated.join(blocks, "_block").select(*pools.columns, inline("_shocks"))
