"""Default and repayment timing curves, and the staged provisions derived from them.

A default rate over closed loans overstates the risk of an unseasoned portfolio, because defaults
occur early. These curves treat open loans as right-censored, and default and repayment as
competing risks (the Aalen-Johansen estimator, 1978).

Loans are scanned once and counted by curve and age. All window functions run over those counts.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    desc,
    element_at,
    greatest,
    inline,
    lag,
    lit,
    months_between,
    product,
    row_number,
    struct,
    trunc,
    try_divide,
    when,
)

from loanrisk.functions.loans import REPAID, has_status, is_defaulted
from loanrisk.functions.numeric import clip, or_zero
from loanrisk.functions.parsing import parse_month
from loanrisk.operators.provisions import provision_loans
from loanrisk.operators.small_tables import prepare_lookup

CURVE_KEYS = ("grade", "term")

# Active loan statuses by impairment stage: performing, significantly increased risk, and impaired.
STAGES = {
    1: ("Issued", "Current", "In Grace Period", "Late (16-30 days)"),
    2: ("Late (31-120 days)",),
    3: ("Default",),
}
PERFORMING_HORIZON_MONTHS = 12

_AGE_COLUMN = "months_on_book"


def months_on_book() -> Column:
    """Return calendar months from issue to last payment; 0 if negative or a date is unknown."""
    months = months_between(parse_month(col("last_pymnt_d")), trunc("issue_d", "month"))
    return greatest(months.cast("int"), lit(0))


def timing_curves(loans: DataFrame) -> DataFrame:
    """Compute outcome counts, survival and cumulative incidence by grade, term and age.

    Loans without an issue date are excluded. ``at_risk`` counts the loans that reached the age;
    ``n_defaulted``, ``n_paid`` and ``n_open`` count those last observed at that age.
    ``survival``, ``cum_default`` and ``cum_paid`` are the probabilities that a loan is still
    active, has defaulted or has been repaid by that age. They sum to 1.
    """
    counts = (
        loans.filter(col("issue_d").isNotNull())
        .groupBy(*CURVE_KEYS, months_on_book().alias(_AGE_COLUMN))
        .agg(
            count("*").alias("n_loans"),
            count_if(is_defaulted()).alias("n_defaulted"),
            count_if(has_status(*REPAID)).alias("n_paid"),
        )
    )
    window = Window.partitionBy(*CURVE_KEYS)
    age_window = window.orderBy(_AGE_COLUMN)
    n_closed = col("n_defaulted") + col("n_paid")

    def cumulative_incidence(count_col: str) -> Column:
        return F.sum(col(count_col) / col("at_risk") * col("reached")).over(age_window)

    return (
        counts.withColumn(
            "at_risk", F.sum("n_loans").over(window.orderBy(desc(_AGE_COLUMN)))
        )
        .withColumn("survival", product(1 - n_closed / col("at_risk")).over(age_window))
        .withColumn("reached", _previous_survival())
        .select(
            *(*CURVE_KEYS, _AGE_COLUMN, "at_risk", "n_defaulted", "n_paid"),
            (col("n_loans") - n_closed).alias("n_open"),
            "survival",
            cumulative_incidence("n_defaulted").alias("cum_default"),
            cumulative_incidence("n_paid").alias("cum_paid"),
        )
    )


def forward_pds(curves: DataFrame) -> DataFrame:
    """Compute ``pd_12_months`` and ``pd_lifetime`` given survival to each age, including 0."""
    window = Window.partitionBy(*CURVE_KEYS)
    prev_survival = col("reached")
    point = struct(
        _AGE_COLUMN,
        (col("n_defaulted") / col("at_risk") * prev_survival).alias("chance"),
    )
    # If a curve starts after age 0, prepend an age-0 row with zero default probability.
    origin = struct(lit(0).alias(_AGE_COLUMN), lit(0.0).alias("chance"))
    needs_origin = (row_number().over(window.orderBy(_AGE_COLUMN)) == 1) & (
        col(_AGE_COLUMN) > 0
    )
    horizon_window = window.orderBy(_AGE_COLUMN).rangeBetween(
        0, PERFORMING_HORIZON_MONTHS - 1
    )
    return (
        curves.withColumn("reached", _previous_survival())
        .withColumn(
            "ages", when(needs_origin, array(origin, point)).otherwise(array(point))
        )
        .select(*CURVE_KEYS, "reached", inline("ages"))
        .select(
            *CURVE_KEYS,
            _AGE_COLUMN,
            clip(F.sum("chance").over(horizon_window) / prev_survival).alias(
                "pd_12_months"
            ),
            clip(
                F.sum("chance").over(window.orderBy(desc(_AGE_COLUMN))) / prev_survival
            ).alias("pd_lifetime"),
        )
    )


def staged_provisions(loans: DataFrame) -> DataFrame:
    """Compute each active loan's ``stage``, age and ``provision`` at its grade's historical LGD.

    Stage 1 uses the 12-month PD and stage 2 the lifetime PD. Both come from the curve for the
    loan's grade and term, and fall back to 0 if there is no curve. Stage 3 uses a PD of 1.
    """
    stage = coalesce(
        *(when(has_status(*statuses), n) for n, statuses in STAGES.items())
    )
    staged = provision_loans(loans).withColumns(
        {"stage": stage, _AGE_COLUMN: months_on_book()}
    )
    join_key = struct(*CURVE_KEYS, _AGE_COLUMN)
    pds = (
        forward_pds(timing_curves(loans))
        .withColumn("point", join_key)
        .drop(*CURVE_KEYS, _AGE_COLUMN)
    )
    pd_by_stage = array(or_zero("pd_12_months"), or_zero("pd_lifetime"), lit(1.0))
    return (
        staged.filter(
            has_status(*(status for statuses in STAGES.values() for status in statuses))
        )
        .withColumn("point", join_key)
        .join(prepare_lookup(pds), "point", "left")
        .withColumn("pd", element_at(pd_by_stage, col("stage")))
        .select("id", *CURVE_KEYS, "stage", _AGE_COLUMN, "pd", "lgd", "ead")
        .withColumn("provision", col("pd") * col("lgd") * col("ead"))
    )


def provisions_by_stage(staged_loans: DataFrame) -> DataFrame:
    """Aggregate loan count, exposure, provision and coverage ratio by stage and grade."""
    exposure = or_zero(F.sum("ead"))
    provision = or_zero(F.sum("provision"))
    return staged_loans.groupBy("stage", "grade").agg(
        count("*").alias("n_loans"),
        exposure.alias("total_ead"),
        provision.alias("total_provision"),
        try_divide(provision, exposure).alias("coverage"),
    )


def _previous_survival() -> Column:
    """Return the survival probability from the curve's previous row, or 1 for its first row."""
    return lag("survival", default=1.0).over(
        Window.partitionBy(*CURVE_KEYS).orderBy(_AGE_COLUMN)
    )
