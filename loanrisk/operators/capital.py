"""Economic capital under the one-factor model: portfolio losses in an economic downturn.

Borrowers share one standard normal systematic factor, with asset correlation ``rho``; a negative
factor is a downturn. A scenario's loss is the expected loss conditional on its factor, which
assumes that idiosyncratic risk is diversified away. This understates tail risk for small
portfolios, so ``simulated_defaults`` samples default counts instead.
"""

from collections.abc import Mapping, Sequence
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    floor,
    inline,
    least,
    lit,
    sqrt,
    stddev_pop,
    struct,
    try_divide,
    when,
    xxhash64,
)

from loanrisk.functions.binomial import binomial
from loanrisk.functions.loans import asset_correlation, tier_name
from loanrisk.functions.normal import (
    clip_probability,
    with_normal_cdf,
    with_normal_quantile,
)
from loanrisk.functions.numeric import clip, or_zero
from loanrisk.operators.loss_curve import LossCurve
from loanrisk.operators.quantiles import quantile_values
from loanrisk.operators.segments import combine_reports, fill_missing_groups
from loanrisk.operators.small_tables import literal_table

# Capital covers annual losses at the 99.9% confidence level.
CONFIDENCE = 0.999

# Quantile levels for value at risk (VaR) and for the loss percentile table.
VAR_LEVELS = {"var_95": 0.95, "var_99": 0.99, "var_995": 0.995, "var_999": 0.999}
LOSS_LEVELS = (0.01, 0.05, 0.1, 0.25, 0.5, 0.75, 0.9, 0.95, 0.99, 0.995, 0.999)


def downturn_factor(confidence: float = CONFIDENCE) -> float:
    """Return the ``1 - confidence`` quantile of the systematic factor."""
    return -NormalDist().inv_cdf(confidence)


def with_conditional_pd(
    df: DataFrame, pd_col: str, rho_col: str, factor: float | Column
) -> DataFrame:
    """Add ``conditional_pd``, the probability of default given the systematic factor."""
    output_col = "conditional_pd"
    threshold = (col(output_col) - factor * sqrt(rho_col)) / sqrt(1 - col(rho_col))
    return with_normal_cdf(
        with_normal_quantile(df, output_col, col(pd_col)), output_col, threshold
    )


def downturn_loan_pd(scored: DataFrame, confidence: float = CONFIDENCE) -> DataFrame:
    """Compute each scored loan's conditional PD and expected loss in a severe downturn."""
    loans = scored.withColumn("rho", asset_correlation())
    loss = col("conditional_pd") * clip(1 - col("recovery_score")) * col("funded_amnt")
    return with_conditional_pd(
        loans, "pd_score", "rho", downturn_factor(confidence)
    ).select(
        "id", "grade", "pd_score", "rho", "conditional_pd", loss.alias("conditional_el")
    )


def scored_exposures(scored: DataFrame) -> DataFrame:
    """Return grade, PD, LGD and EAD for funded loans with both a PD and a recovery score."""
    valid = scored.filter(col("funded_amnt") > 0).dropna(
        subset=["pd_score", "recovery_score"]
    )
    return valid.select(
        "grade",
        clip_probability(col("pd_score")).alias("pd"),
        clip(1 - col("recovery_score")).alias("lgd"),
        col("funded_amnt").alias("ead"),
    )


def exposure_pools(pools: DataFrame) -> DataFrame:
    """Add risk tier and asset correlation to ``grade_pools``, dropping null grades."""
    return pools.dropna(subset="grade").select(
        "grade",
        tier_name().alias("risk_segment"),
        "pd",
        "lgd",
        asset_correlation().alias("rho"),
        "n_loans",
        "total_ead",
        "avg_ead",
    )


def segment_capital(pools: DataFrame, confidence: float = CONFIDENCE) -> DataFrame:
    """Compute closed-form VaR and unexpected loss for each risk tier of ``grade_pools``."""
    tiers = (
        exposure_pools(pools)
        .dropna(subset="risk_segment")
        .groupBy("risk_segment")
        .agg(
            F.sum("n_loans").alias("n_loans"),
            F.sum("total_ead").alias("total_exposure"),
            _exposure_weighted_mean(col("pd")).alias("avg_pd"),
            _exposure_weighted_mean(col("lgd")).alias("avg_lgd"),
            F.max("rho").alias("asset_correlation"),
        )
    )
    stressed = with_conditional_pd(
        tiers, "avg_pd", "asset_correlation", downturn_factor(confidence)
    )
    exposure = col("total_exposure")
    lgd = col("avg_lgd")
    el_rate = col("avg_pd") * lgd
    var_rate = col("conditional_pd") * lgd
    return stressed.select(
        *tiers.columns,
        (el_rate * exposure).alias("expected_loss"),
        el_rate.alias("el_rate"),
        (var_rate * exposure).alias("var_999"),
        var_rate.alias("var_999_rate"),
        ((var_rate - el_rate) * exposure).alias("unexpected_loss"),
        (var_rate - el_rate).alias("ul_rate"),
    )


def analytic_var(pools: DataFrame, confidence: float = CONFIDENCE) -> DataFrame:
    """Compute closed-form VaR, treating ``grade_pools`` as one pool with exposure-weighted rates.

    This is a cross-check on the scenario-based VaR, not the sum of the per-tier values.
    """
    known_exposure = when(col("avg_ead").isNotNull(), col("total_ead"))
    portfolio = pools.agg(
        coalesce(F.sum("n_loans"), lit(0)).alias("total_loans"),
        F.sum(known_exposure).alias("total_exposure"),
        _exposure_weighted_mean(col("pd")).alias("avg_pd"),
        _exposure_weighted_mean(col("lgd")).alias("avg_lgd"),
        _exposure_weighted_mean(asset_correlation()).alias("avg_rho"),
    )
    loss = col("total_exposure") * col("avg_lgd") * col("conditional_pd")
    stressed = with_conditional_pd(
        portfolio, "avg_pd", "avg_rho", downturn_factor(confidence)
    )
    return stressed.select(*portfolio.columns, loss.alias("analytic_var"))


def scenario_losses(pools: DataFrame, scenarios: DataFrame) -> DataFrame:
    """Compute the loss of ``grade_pools`` under each scenario, excluding null grades."""
    exposures = pools.dropna(subset="grade").withColumnRenamed("total_ead", "ead")
    return LossCurve.fit(exposures).revalue(scenarios.select("scenario_id", "factor"))


def simulated_defaults(
    pools: DataFrame, scenarios: DataFrame, seed: int = 42
) -> DataFrame:
    """Simulate the default count and resulting loss for each scenario and grade.

    ``pools`` is ``grade_pools`` with a ``funded_loans`` count. Unlike a scenario's expected loss,
    the samples include idiosyncratic risk, which matters in a small portfolio. Each random draw
    depends only on the seed, scenario and grade.
    """
    funded_pools = pools.dropna(subset=["grade", "avg_ead"]).select(
        "grade",
        col("funded_loans").alias("n_loans"),
        "pd",
        asset_correlation().alias("rho"),
        "avg_ead",
        "lgd",
    )
    exploded_pools = inline(funded_pools.agg(collect_list(struct("*"))).scalar())
    scenario_pools = scenarios.select("scenario_id", "factor", exploded_pools)
    random_key = xxhash64(lit(seed), "scenario_id", "grade")
    loss = col("n_defaults") * col("avg_ead") * col("lgd")
    return (
        with_conditional_pd(scenario_pools, "pd", "rho", col("factor"))
        .withColumn(
            "n_defaults", binomial(col("n_loans"), col("conditional_pd"), random_key)
        )
        .select(
            "scenario_id",
            "grade",
            "n_loans",
            "conditional_pd",
            "n_defaults",
            loss.alias("loss"),
        )
    )


def loss_quantiles(
    losses: DataFrame, levels: Sequence[float] = LOSS_LEVELS
) -> dict[float, float | None]:
    """Map each level to its exact loss quantile, or to None if there are no scenarios."""
    return dict(zip(levels, quantile_values(losses, "loss", levels)))


def tail_risk(losses: DataFrame, quantiles: Mapping[float, float | None]) -> DataFrame:
    """Return one row with the loss mean and standard deviation, VaR and expected shortfall."""
    var_cols = {
        name: lit(quantiles[level]).cast("double") for name, level in VAR_LEVELS.items()
    }
    loss = col("loss")
    return losses.agg(
        count("*").alias("n_scenarios"),
        avg(loss).alias("expected_loss"),
        stddev_pop(loss).alias("loss_std"),
        *(amount.alias(name) for name, amount in var_cols.items()),
        avg(when(loss >= var_cols["var_999"], loss)).alias("expected_shortfall"),
    )


def capital_summary(portfolio: DataFrame, tail_metrics: DataFrame) -> DataFrame:
    """Combine the ``analytic_var`` and ``tail_risk`` results and derive capital and loss rates."""
    value_at_risk = col("var_999")
    exposure = col("total_exposure")
    unexpected_loss = value_at_risk - col("expected_loss")
    return combine_reports([], portfolio, tail_metrics).select(
        "n_scenarios",
        *portfolio.drop("analytic_var").columns,
        *tail_metrics.drop("n_scenarios").columns,
        unexpected_loss.alias("unexpected_loss"),
        value_at_risk.alias("economic_capital"),
        "analytic_var",
        try_divide("expected_loss", exposure).alias("el_rate"),
        try_divide(value_at_risk, exposure).alias("var_999_rate"),
        try_divide("expected_shortfall", exposure).alias("es_rate"),
        try_divide(unexpected_loss, exposure).alias("ul_rate"),
    )


def loss_percentiles(
    pools: DataFrame, quantiles: Mapping[float, float | None]
) -> DataFrame:
    """Tabulate ``loss_quantiles`` as amounts and as fractions of total exposure."""
    schema = "level double, loss_amount double"
    return literal_table(pools.sparkSession, quantiles.items(), schema).select(
        F.round(col("level") * 100, 10).alias("percentile_pct"),
        "loss_amount",
        try_divide("loss_amount", pools.agg(F.sum("total_ead")).scalar()).alias(
            "loss_rate"
        ),
    )


def loss_histogram(losses: DataFrame, bins: int = 80) -> DataFrame:
    """Build an equal-width histogram, including empty bins. No rows if all losses are equal."""
    n_scenarios, min_loss, max_loss = losses.agg(
        count("*"), or_zero(F.min("loss")), or_zero(F.max("loss"))
    ).first()
    width = lit((max_loss - min_loss) / bins)
    bin_no = least(floor(try_divide(col("loss") - min_loss, width)) + 1, lit(bins))
    bin_counts = losses.groupBy(bin_no.cast("int").alias("bin_no")).agg(
        count("*").alias("scenario_count")
    )
    lower_bound = min_loss + (col("bin_no") - 1) * width
    return (
        fill_missing_groups(
            bin_counts, "bin_no", range(1, bins + 1), ["scenario_count"]
        )
        .filter(width > 0)
        .select(
            "bin_no",
            lower_bound.alias("loss_low"),
            (lower_bound + width).alias("loss_high"),
            "scenario_count",
            try_divide("scenario_count", n_scenarios * width).alias("density"),
        )
    )


def loan_level_tail_risk(scored: DataFrame, scenarios: DataFrame) -> DataFrame:
    """Compute VaR and expected shortfall from loan-level scores rather than grade averages."""
    exposures = scored_exposures(scored)
    losses = LossCurve.fit(exposures).revalue(scenarios)
    portfolio = exposures.agg(
        count("*").alias("n_loans"), or_zero(F.sum("ead")).alias("total_exposure")
    )
    tail_metrics = tail_risk(losses, loss_quantiles(losses, tuple(VAR_LEVELS.values())))
    return combine_reports([], portfolio, tail_metrics.drop("loss_std"))


def _exposure_weighted_mean(rate: Column) -> Column:
    return try_divide(F.sum(rate * col("total_ead")), F.sum("total_ead"))
