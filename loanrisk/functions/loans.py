"""Loan status and risk tier definitions, and the per-loan measures shared by all reports."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, substring, try_divide, when, year

# Values of loan_status. Matching is case- and whitespace-sensitive.
FULLY_PAID = "Fully Paid"
REPAID = (FULLY_PAID, "Does not meet the credit policy. Status:Fully Paid")
CURRENT = ("Current", "In Grace Period")
DELINQUENT = ("Late (16-30 days)", "Late (31-120 days)")
DEFAULTED = (
    "Charged Off",
    "Default",
    "Does not meet the credit policy. Status:Charged Off",
)


class Tier(NamedTuple):
    """A risk tier: grades that are reported together and share an asset correlation."""

    name: str
    title: str
    grades: tuple[str, ...]
    correlation: float

    @property
    def label(self) -> str:
        """The display label used in reports."""
        return f"{self.name} ({self.title})"


# Risk tiers with their asset correlations, and the fallback correlation for unmapped grades.
PRIME = Tier("A-B", "Prime", ("A", "B"), 0.15)
NEAR_PRIME = Tier("C-D", "Near-Prime", ("C", "D"), 0.20)
SUBPRIME = Tier("E-G", "Subprime", ("E", "F", "G"), 0.25)
TIERS = (PRIME, NEAR_PRIME, SUBPRIME)
UNTIERED_CORRELATION = 0.20


def has_status(*statuses: str) -> Column:
    """Check whether the loan has one of the given statuses."""
    return col("loan_status").isin(*statuses)


def is_defaulted() -> Column:
    """Check whether the loan is in default or charged off."""
    return has_status(*DEFAULTED)


def is_mature() -> Column:
    """Check whether the loan is repaid or defaulted. Default rates are based on these loans."""
    return has_status(*DEFAULTED, *REPAID)


def is_labelled() -> Column:
    """Check whether the loan has a training label for the default model.

    Includes all mature loans except repaid loans that do not meet the credit policy.
    """
    return has_status(*DEFAULTED, FULLY_PAID)


def is_loss() -> Column:
    """Check whether the loan was funded and defaulted. Recovery and LGD use only these loans."""
    return is_defaulted() & (col("funded_amnt") > 0)


def recovery() -> Column:
    """Return the recovery rate (total payments / funded amount). Interest can take it above 1."""
    return try_divide("total_pymnt", "funded_amnt")


def lgd() -> Column:
    """Return the realised loss given default (LGD), unclipped."""
    return 1 - recovery()


def fico() -> Column:
    """Return the midpoint of the borrower's FICO score range."""
    return (col("fico_range_low") + col("fico_range_high")) / 2


def in_tier(tier: Tier) -> Column:
    """Check whether the loan's grade belongs to the tier."""
    return col("grade").isin(*tier.grades)


def tier_name() -> Column:
    """Return the tier name, e.g. 'A-B', or null for an unmapped grade."""
    return coalesce(*(when(in_tier(tier), tier.name) for tier in TIERS))


def tier_label() -> Column:
    """Return the tier's display label, e.g. 'A-B (Prime)', or null for an unmapped grade."""
    return coalesce(*(when(in_tier(tier), tier.label) for tier in TIERS))


def ranked_tier_label() -> Column:
    """The grade's tier so written that tiers sort by risk, as in '1_Prime (A-B)'."""
    labels = (
        f"{rank}_{tier.title} ({tier.name})" for rank, tier in enumerate(TIERS, 1)
    )
    return coalesce(*(when(in_tier(tier), label) for tier, label in zip(TIERS, labels)))


def asset_correlation() -> Column:
    """Return the asset correlation (sensitivity to systematic risk) for the loan's grade."""
    tier_correlations = (when(in_tier(tier), tier.correlation) for tier in TIERS)
    return coalesce(*tier_correlations, lit(UNTIERED_CORRELATION))


def measure(name: str) -> Column:
    """Resolve a report measure to a derived expression or the loan column of that name.

    Loss measures are null for loans that do not satisfy ``is_loss``.
    """
    match name:
        case "fico_midpoint":
            return fico()
        case "positive_income":
            return when(col("annual_inc") > 0, col("annual_inc"))
        case "recovery":
            return when(is_loss(), recovery())
        case "lgd":
            return when(is_loss(), lgd())
        case "loss_amount":
            return when(is_loss(), col("funded_amnt") - col("total_pymnt"))
        case _:
            return col(name)


def dimension(name: str) -> Column:
    """Resolve a grouping dimension to a derived expression or the loan column of that name.

    'state' is the postal region given by the first ZIP digit; 'addr_state' is the actual state.
    """
    match name:
        case "tier":
            return tier_label()
        case "ranked_tier":
            return ranked_tier_label()
        case "issue_year":
            return year("issue_d")
        case "state":
            return substring("zip_code", 1, 1)
        case _:
            return col(name)
