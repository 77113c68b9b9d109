"""Portfolio loss from loan-level rates under each scenario's PD and LGD multipliers.

The loss on an exposure is ``ead * min(1, pd * pd_shock) * min(1, lgd * lgd_shock)``. The two caps
prevent factoring the shocks out of the sum, so both rates are bucketed (the ``*_strip`` columns):

* A cell is a (PD bucket, LGD bucket) pair. In most cells, a scenario caps each rate for all loans
  or for none, so the loss follows from four pre-aggregated sums. The number of cells is fixed.
* Only each rate's boundary bucket, where the cap starts to apply, is joined at loan level.

The result is exact, and avoids collecting either table or cross joining the two.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    collect_list,
    floor,
    least,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
)

from loanrisk.functions.numeric import or_zero

# Buckets per rate, plus an extra one for a rate of exactly 1. The cells total less than 1 MB.
STRIPS = 128

_RATES = ("pd", "lgd")


def shocked_losses(exposures: DataFrame, scenarios: DataFrame) -> DataFrame:
    """Compute ``stressed_el`` per ``scenario``. Exposures must have pd and lgd in [0, 1]."""
    loans = exposures.select(
        "ead",
        *_RATES,
        *(floor(col(rate) * STRIPS).alias(f"{rate}_strip") for rate in _RATES),
    )
    shocks = scenarios.select(
        "scenario", "pd_shock", "lgd_shock", *map(_cap_bucket, _RATES)
    )
    loss = aggregate("cells", lit(0.0), _add_cell_loss).alias("loss")
    cell_losses = shocks.withColumn("cells", _aggregate_cells(loans).scalar()).select(
        "scenario", loss
    )
    joined = cell_losses.join(_losses_at_caps(loans, shocks), "scenario", "left")
    return joined.select(
        "scenario", (col("loss") + or_zero("at_caps")).alias("stressed_el")
    )


def _cap_bucket(rate: str) -> Column:
    """Return the bucket where the shocked rate crosses 1, or ``STRIPS + 1`` if it never does."""
    shock = col(f"{rate}_shock")
    return (
        when(shock > 1, floor(STRIPS / shock))
        .otherwise(STRIPS + 1)
        .alias(f"{rate}_cap")
    )


def _aggregate_cells(loans: DataFrame) -> DataFrame:
    """Aggregate loans into one array of non-empty cells, each with its buckets and four sums."""
    ead = col("ead")
    pd = col("pd")
    lgd = col("lgd")
    cells = loans.groupBy("pd_strip", "lgd_strip").agg(
        F.sum(ead).alias("ead"),
        F.sum(ead * pd).alias("ead_pd"),
        F.sum(ead * lgd).alias("ead_lgd"),
        F.sum(ead * pd * lgd).alias("ead_pd_lgd"),
    )
    return cells.agg(sort_array(collect_list(struct("*"))))


def _add_cell_loss(total: Column, cell: Column) -> Column:
    """Add a cell's scenario loss to the running total, skipping cells in a boundary bucket."""
    pd_offset, lgd_offset = (
        cell[f"{rate}_strip"] - col(f"{rate}_cap") for rate in _RATES
    )
    return total + (
        when((pd_offset == 0) | (lgd_offset == 0), 0.0)
        .when((pd_offset > 0) & (lgd_offset > 0), cell["ead"])
        .when(pd_offset > 0, cell["ead_lgd"] * col("lgd_shock"))
        .when(lgd_offset > 0, cell["ead_pd"] * col("pd_shock"))
        .otherwise(cell["ead_pd_lgd"] * col("pd_shock") * col("lgd_shock"))
    )


def _losses_at_caps(loans: DataFrame, shocks: DataFrame) -> DataFrame:
    """Sum the loan-level losses in each scenario's PD and LGD boundary buckets."""
    loans = loans.select(
        "*", posexplode(array("pd_strip", "lgd_strip")).alias("rate", "strip")
    )
    caps = shocks.select(
        "*", posexplode(array("pd_cap", "lgd_cap")).alias("rate", "strip")
    )
    pd, lgd = (least(col(rate) * col(f"{rate}_shock"), lit(1.0)) for rate in _RATES)
    # A loan in both boundary buckets matches the scenario twice; keep only the PD match.
    matched = loans.join(caps, ["rate", "strip"]).filter(
        "rate = 0 OR pd_strip != pd_cap"
    )
    return matched.groupBy("scenario").agg(
        F.sum(col("ead") * pd * lgd).alias("at_caps")
    )
