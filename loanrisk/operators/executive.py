"""Headline metrics for the executive risk report, derived from the detailed reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, lit, try_divide, when

from loanrisk.functions.numeric import or_zero
from loanrisk.operators.segments import combine_reports

# Herfindahl-Hirschman index (HHI) labels as (exclusive lower bound, label), plus the default label.
HHI_LABELS = ((2500, "Highly Concentrated"), (1500, "Moderately Concentrated"))
LOW_HHI_LABEL = "Well Diversified"


def headline_figures(
    portfolio: DataFrame,
    default_rates: DataFrame,
    expected_loss: DataFrame,
    lgd: DataFrame,
    concentration: DataFrame,
) -> DataFrame:
    """Summarise four per-grade reports and the count-based concentration report in one row.

    The first three reports must include a total row. ``avg_int_rate`` and ``avg_lgd`` weight all
    grades equally, so small high-risk grades skew them upwards; ``loan_avg_int_rate`` is the mean
    over loans. ``total_hhi`` is the sum of ``grade_hhi`` and ``purpose_hhi``, both also returned.
    """
    is_total = col("is_total")

    def total_row_value(column: str) -> Column:
        return F.max(when(is_total, col(column)))

    def hhi(dimension: str) -> Column:
        return F.sum(when(col("segment_type") == dimension, col("hhi_contrib")))

    mature = total_row_value("total_mature_loans")
    defaults = total_row_value("defaulted_loans")
    summary = combine_reports(
        [],
        portfolio.agg(
            total_row_value("total_loans").alias("total_loans"),
            total_row_value("total_funded").alias("total_funded"),
            avg(when(~is_total, col("avg_interest_rate"))).alias("avg_int_rate"),
            total_row_value("avg_interest_rate").alias("loan_avg_int_rate"),
        ),
        default_rates.agg(
            mature.alias("total_mature"),
            defaults.alias("total_defaults"),
            or_zero(try_divide(defaults, mature)).alias("default_rate"),
        ),
        expected_loss.agg(
            or_zero(total_row_value("total_el")).alias("total_el"),
            or_zero(total_row_value("el_share")).alias("el_share"),
        ),
        lgd.agg(or_zero(avg("avg_lgd")).alias("avg_lgd")),
        concentration.agg(
            hhi("grade").alias("grade_hhi"), hhi("purpose").alias("purpose_hhi")
        ),
    )
    total_hhi = col("grade_hhi") + col("purpose_hhi")
    labels = (when(total_hhi > bound, label) for bound, label in HHI_LABELS)
    return summary.withColumns(
        {"total_hhi": total_hhi, "hhi_label": coalesce(*labels, lit(LOW_HHI_LABEL))}
    )


def with_book_total(el_report: DataFrame) -> DataFrame:
    """Append a total row, flagged by ``is_total``, to the output of ``el_whole_book``."""
    loss_rate = try_divide(F.sum("total_el"), F.sum("total_ead"))
    total_row = el_report.agg(
        lit(True).alias("is_total"),
        F.sum("loan_count").alias("loan_count"),
        F.sum("total_ead").alias("total_ead"),
        loss_rate.alias("el_rate"),
        F.sum("total_el").alias("total_el"),
        loss_rate.alias("el_share"),
    )
    grade_rows = el_report.select(lit(False).alias("is_total"), "*")
    return grade_rows.unionByName(total_row, allowMissingColumns=True)
