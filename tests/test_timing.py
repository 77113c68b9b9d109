"""Test timing curves and staged provisions against hand-calculated values for small portfolios."""

from datetime import date

import pytest
from loanrisk.operators import timing
from tests.support import assert_same_rows, make_loans_df


@pytest.fixture(scope="module")
def book(spark):
    """Return eight loans on one curve (ages 2, 2, 5, 5, 13, 14, 14, 20 months) and three others."""
    histories = [
        ("Current", "Mar-2020"),
        ("Charged Off", "MAR-2020"),
        ("Fully Paid", "Jun-2020"),
        ("Late (31-120 days)", "Jun-2020"),
        ("Default", "Feb-2021"),
        ("Charged Off", "Mar-2021"),
        (None, "Mar-2021"),
        ("In Grace Period", "Sep-2021"),
    ]
    loan = {
        "grade": "A",
        "issue_d": date(2020, 1, 31),
        "funded_amnt": 100.0,
        "total_pymnt": 50.0,
    }
    rows = [
        {**loan, "loan_status": status, "last_pymnt_d": month}
        for status, month in histories
    ]
    rows.append(
        {**loan, "issue_d": None, "loan_status": "Issued", "last_pymnt_d": "Mar-2020"}
    )
    rows.append({"grade": "Z", "loan_status": "Current"})
    rows.append(
        {**loan, "grade": None, "loan_status": "Fully Paid", "last_pymnt_d": "Dec-2019"}
    )
    return make_loans_df(spark, rows)


def test_open_loans_are_censored_at_last_observed_age(book):
    assert_same_rows(
        timing.timing_curves(book).drop("term").collect(),
        [
            ("A", 2, 8, 1, 0, 1, 7 / 8, 1 / 8, 0.0),
            ("A", 5, 6, 0, 1, 1, 35 / 48, 1 / 8, 7 / 48),
            ("A", 13, 4, 1, 0, 0, 35 / 64, 59 / 192, 7 / 48),
            ("A", 14, 3, 1, 0, 1, 35 / 96, 94 / 192, 7 / 48),
            ("A", 20, 1, 0, 0, 1, 35 / 96, 94 / 192, 7 / 48),
            (None, 0, 1, 0, 1, 0, 0.0, 0.0, 1.0),
        ],
    )


def test_empty_portfolio_returns_no_curves_or_provisions(spark):
    empty_df = make_loans_df(spark, [])
    assert (
        timing.timing_curves(empty_df).count()
        == timing.staged_provisions(empty_df).count()
        == 0
    )
