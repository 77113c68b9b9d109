"""Capital job: compute scenario losses and tail risk metrics from one scan of the loan book."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    inline,
    lit,
    posexplode,
    struct,
    try_divide,
)

from loanrisk.concurrency import run_together
from loanrisk.jobs.outputs import CAPITAL_RESULTS, Outputs
from loanrisk.operators import capital
from loanrisk.operators.expected_loss import grade_pools
from loanrisk.operators.small_tables import materialize
from loanrisk.sources import exports

# Column-to-field mappings for the dashboard JSON, and metrics also exported as a share of exposure.
_JSON_FIELD_NAMES = {
    "n_scenarios": "n_simulations",
    "var_999": "var_99.9",
    "expected_shortfall": "expected_shortfall_99.9",
}
_POOL_FIELD_NAMES = {"total_ead": "ead", "rho": "correlation"}
_TIER_FIELD_NAMES = {"var_999": "var_99.9%", "var_999_rate": "var_99.9%_rate"}
_RATE_FIELD_NAMES = {
    "var_95": "var_95.0%_rate",
    "var_99": "var_99.0%_rate",
    "var_995": "var_99.5%_rate",
    "loss_std": "loss_std_rate",
    "analytic_var": "analytical_var_99.9%_rate",
}

# Fields that dashboards depend on: top-level metrics, then the label and metrics of each list.
_SUMMARY_FIELDS = (
    *(
        "total_loans",
        "total_exposure",
        "avg_pd",
        "avg_lgd",
        "expected_loss",
        "loss_std",
        "var_99",
    ),
    *(
        "unexpected_loss",
        "economic_capital",
        *_JSON_FIELD_NAMES.values(),
        *_RATE_FIELD_NAMES.values(),
    ),
)
_LIST_FIELDS = {
    "grade_results": ("grade", "pd", "lgd", "n_loans", *_POOL_FIELD_NAMES.values()),
    "segment_results": (
        *(
            "risk_segment",
            "n_loans",
            "total_exposure",
            "avg_pd",
            "avg_lgd",
            "asset_correlation",
        ),
        *(
            "expected_loss",
            "el_rate",
            *_TIER_FIELD_NAMES.values(),
            "unexpected_loss",
            "ul_rate",
        ),
    ),
    "loss_histogram": ("bin_no", "loss_low", "loss_high", "scenario_count", "density"),
}


def portfolio_capital(
    loans: DataFrame, scenarios: DataFrame, out: Outputs
) -> DataFrame:
    """Write the summary, the loss percentiles and a JSON document of all results.

    Returns the summary row.
    """
    pools = materialize(grade_pools(loans))
    losses = capital.scenario_losses(pools, scenarios)
    write_reports = partial(_write_loss_reports, pools, losses, out.folder("capital"))
    summary_df, histogram_df = run_together(
        out.spark, [write_reports, partial(capital.loss_histogram, losses)]
    )
    sections = {
        "grade_results": capital.exposure_pools(pools).withColumnsRenamed(
            _POOL_FIELD_NAMES
        ),
        "segment_results": capital.segment_capital(pools).withColumnsRenamed(
            _TIER_FIELD_NAMES
        ),
        "loss_histogram": histogram_df,
    }
    extra_cols = {
        rate: try_divide(amount, "total_exposure")
        for amount, rate in _RATE_FIELD_NAMES.items()
    }
    extra_cols |= {name: exports.as_records(df) for name, df in sections.items()}
    document_df = summary_df.withColumns(extra_cols).withColumnsRenamed(
        _JSON_FIELD_NAMES
    )
    exports.write_json_document(document_df, out.document(CAPITAL_RESULTS))
    return summary_df


def read_capital_results(out: Outputs) -> DataFrame:
    """Read the capital job's JSON document and unpivot it to one row per metric."""

    def build_double_ddl(names: Sequence[str]) -> str:
        return ", ".join(f"`{name}` double" for name in names)

    section_schemas = (
        f"{section} array<struct<{label} string, {build_double_ddl(names)}>>"
        for section, (label, *names) in _LIST_FIELDS.items()
    )
    schema = ", ".join([build_double_ddl(_SUMMARY_FIELDS), *section_schemas])
    document_df = exports.read_json_document(
        out.spark, out.document(CAPITAL_RESULTS), schema
    )

    def unpivot_section(
        section: str, df: DataFrame, label: Column, names: Sequence[str]
    ) -> DataFrame:
        return df.select(
            lit(section).alias("section"),
            (col("pos") + 1).alias("item_no"),
            label.cast("string").alias("label"),
            inline(
                exports.to_name_value_array({name: col("col")[name] for name in names})
            ),
        )

    summary_df = document_df.select(lit(-1).alias("pos"), struct("*").alias("col"))
    metrics_df = unpivot_section("summary", summary_df, lit(None), _SUMMARY_FIELDS)
    for section, (label, *names) in _LIST_FIELDS.items():
        items_df = document_df.select(posexplode(section))
        metrics_df = metrics_df.union(
            unpivot_section(section, items_df, col("col")[label], names)
        )
    return metrics_df


def simulate_default_losses(
    loans: DataFrame, scenarios: DataFrame, out: Outputs
) -> DataFrame:
    """Save and return simulated defaults, and write their loss summary and percentiles."""
    pools = materialize(grade_pools(loans, count("funded_amnt").alias("funded_loans")))
    folder = out.folder("simulated_capital")
    draws_df = exports.materialize_rows(
        capital.simulated_defaults(pools, scenarios), folder, "draws"
    )
    # Add a zero-loss row per scenario so that all scenarios appear even with no funded loans.
    zero_loss_df = scenarios.select("scenario_id", lit(0.0).alias("loss"))
    by_scenario = (
        draws_df.select(zero_loss_df.columns).union(zero_loss_df).groupBy("scenario_id")
    )
    losses = exports.materialize_rows(
        by_scenario.agg(F.sum("loss").alias("loss")), folder, "losses"
    )
    _write_loss_reports(pools, losses, folder)
    return draws_df


def _write_loss_reports(pools: DataFrame, losses: DataFrame, folder: str) -> DataFrame:
    """Write the scenario loss summary and percentiles, and return the summary."""
    quantiles = capital.loss_quantiles(losses)
    tail_risk_df = capital.tail_risk(losses, quantiles)
    summary_df = materialize(
        capital.capital_summary(capital.analytic_var(pools), tail_risk_df)
    )
    reports = {
        "summary": summary_df,
        "loss_percentiles": capital.loss_percentiles(pools, quantiles),
    }
    exports.write_reports(pools.sparkSession, reports, folder)
    return summary_df
