"""Pre-aggregated views of the loan book, so that any number of reports needs only a few scans."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from loanrisk.concurrency import run_together
from loanrisk.operators import defaults, profile
from loanrisk.operators.small_tables import materialize
from loanrisk.operators.totals import pre_aggregate
from loanrisk.schema import CENSUS_MEASURES


def _build_grouping_keys(*columns: str, **bucket_exprs: str) -> dict[str, str]:
    return {name: name for name in columns} | bucket_exprs


def _bucket_floor(column: str, width: int, num_buckets: int) -> str:
    """Build SQL for the lower bound of the column's bucket, with underflow and overflow buckets."""
    out_of_range = f"WHEN {column} < 0 THEN -1 WHEN {column} >= {width * num_buckets} THEN {num_buckets}"
    return f"CASE {out_of_range} ELSE floor({column} / {width}) END * {width}"


# Groupings available for pre-aggregation. Each has at most a few thousand groups in practice.
GROUPINGS = {
    "product": _build_grouping_keys(
        "grade",
        "term",
        "verification_status",
        "loan_status",
        funded_amnt="sign(funded_amnt)",
    ),
    "household": _build_grouping_keys("purpose", "home_ownership", "loan_status"),
    "month": _build_grouping_keys("issue_d", "loan_status"),
    "zip": _build_grouping_keys(
        "zip_code", median_income_2024="sign(median_income_2024)"
    ),
    "state_and_tenure": _build_grouping_keys("addr_state", "emp_length"),
    "flags": _build_grouping_keys("grade", "delinq_2yrs", "inq_last_6mths"),
    "size": _build_grouping_keys(
        funded_amnt=_bucket_floor(
            "funded_amnt", profile.AMOUNT_WIDTH, profile.AMOUNT_BUCKETS
        ),
        annual_inc=_bucket_floor(
            "annual_inc", profile.INCOME_WIDTH, profile.INCOME_BUCKETS
        ),
    ),
    "credit": _build_grouping_keys(
        "fico_range_low",
        "fico_range_high",
        "loan_status",
        dti=_bucket_floor("dti", defaults.DTI_WIDTH, defaults.CURVE_BUCKETS),
    ),
}

# Measures summed by default, and extra measures needed only by one grouping's reports.
MEASURES = (
    "loan_amnt",
    "funded_amnt",
    "int_rate",
    "annual_inc",
    "dti",
    "emp_length",
    "credit_history_months",
    "fico_range_low",
    "fico_range_high",
    "fico_midpoint",
    "recovery",
    "lgd",
    "loss_amount",
)
EXTRA_MEASURES = {"zip": CENSUS_MEASURES, "flags": ("delinq_2yrs", "inq_last_6mths")}


@dataclass(frozen=True)
class Book:
    """Loans with precomputed aggregates. Falls back to loan-level data if one is missing."""

    loans: DataFrame
    condensed: Mapping[str, DataFrame] = field(default_factory=dict)
    distributions: Mapping[str, DataFrame] = field(default_factory=dict)

    @classmethod
    def prepared(
        cls,
        loans: DataFrame,
        groupings: Sequence[str],
        distribution_measures: Sequence[str] = (),
        measures: Sequence[str] = MEASURES,
    ) -> "Book":
        """Pre-aggregate ``measures`` by the named ``GROUPINGS``.

        Also computes per-grade distributions for ``distribution_measures``.
        """
        extra_measures = (
            name for grouping in groupings for name in EXTRA_MEASURES.get(grouping, ())
        )
        keys, measures = {name: GROUPINGS[name] for name in groupings}, [
            *measures,
            *extra_measures,
        ]
        return cls(
            loans,
            *run_together(
                loans.sparkSession,
                [
                    lambda: pre_aggregate(loans, keys, measures),
                    lambda: _compute_distributions(loans, distribution_measures),
                ],
            ),
        )

    def by(self, grouping: str) -> DataFrame:
        """Return the grouping's pre-aggregated DataFrame, or the loans if there is none.

        Callers must filter and group only by this grouping's keys.
        """
        return self.condensed.get(grouping, self.loans)

    def spread(self, measure: str) -> DataFrame:
        """Return the ``grade_distributions`` rows for one measure."""
        if measure in self.distributions:
            return self.distributions[measure]
        return profile.grade_distributions(self.loans, [measure]).drop("measure")


def _compute_distributions(
    loans: DataFrame, measures: Sequence[str]
) -> dict[str, DataFrame]:
    if not measures:
        return {}
    stats_df = materialize(profile.grade_distributions(loans, measures))
    return {
        name: stats_df.filter(col("measure") == name).drop("measure")
        for name in measures
    }
