"""Tests for reports at band boundaries. All expected values are calculated by hand."""

from datetime import UTC, datetime

import pytest
from loanrisk.operators import concentration, defaults, geography, scorecard
from loanrisk.operators.cleaning import parse_tape
from loanrisk.operators.deliveries import VERSION_ORDER, latest_versions
from tests.support import assert_same_rows, make_loans_df, make_tape_df

PAID_LOAN = {"loan_status": "Fully Paid", "funded_amnt": 100.0}
HALF_RECOVERED_LOAN = {
    "loan_status": "Default",
    "funded_amnt": 100.0,
    "total_pymnt": 50.0,
}


def test_default_rate_at_boundary_uses_higher_capital_multiplier(spark):
    rows = [
        {
            "grade": grade,
            "int_rate": 20.0,
            **(HALF_RECOVERED_LOAN if n < num_defaults else PAID_LOAN),
        }
        for num_defaults, grade in enumerate("ABCD")
        for n in range(10)
    ]
    report = scorecard.raroc_by_grade(scorecard.risk_pools(make_loans_df(spark, rows)))
    columns = (
        "grade",
        "net_income",
        "ul_factor",
        "economic_capital",
        "raroc",
        "spread_over_el_bps",
    )
    assert_same_rows(
        report.select(*columns).collect(),
        [
            ("A", 200.0, 2.5, 0.0, 0.0, 2000.0),
            ("B", 150.0, 3.0, 150.0, 1.0, 1500.0),
            ("C", 100.0, 3.5, 350.0, 2 / 7, 1000.0),
            ("D", 50.0, 4.0, 600.0, 1 / 12, 500.0),
        ],
    )


def test_scorecard_thresholds_are_exclusive(spark):
    rows = [
        {
            **PAID_LOAN,
            "grade": "A",
            "fico_range_low": 658.0,
            "fico_range_high": 662.0,
            "dti": 25.0,
        },
        {
            **HALF_RECOVERED_LOAN,
            "grade": "A",
            "fico_range_low": 655.0,
            "fico_range_high": 659.0,
            "dti": 25.01,
        },
        {
            "grade": "E",
            "funded_amnt": 600.0,
            "purpose": "medical",
            "fico_range_low": 600.0,
        },
        {"funded_amnt": 200.0, "purpose": "Medical"},
        {"grade": "C"},
    ]
    quality = scorecard.portfolio_quality(
        scorecard.risk_pools(make_loans_df(spark, rows))
    ).first()
    assert quality == pytest.approx(
        (5, 1000, 0.26, 0.468, 0.12168, 0.2, 0, 0.6, 0.6, 0.2, 0.2)
    )


def test_growth_bands_include_lower_bound_and_weight_zip_prefixes_equally(spark):
    prefixes = {
        "001": (-0.05, 100.0, [HALF_RECOVERED_LOAN, PAID_LOAN]),
        "002": (-0.05004, 300.0, [PAID_LOAN] * 6),
        "003": (-0.05005, None, [HALF_RECOVERED_LOAN] * 2),
        "004": (0.05, 7.0, [PAID_LOAN] * 2),
        "005": (None, 7.0, [PAID_LOAN] * 2),
        "006": (0.0, 7.0, [PAID_LOAN, {"loan_status": "Current"}]),
    }
    rows = [
        {
            **loan,
            "zip_code": prefix,
            "income_growth_23_24": growth,
            "median_income_2024": income,
        }
        for prefix, (growth, income, loans) in prefixes.items()
        for loan in loans
    ]
    assert_same_rows(
        geography.default_rate_by_income_growth(
            make_loans_df(spark, rows), min_loans=2
        ).collect(),
        [
            ("Strong Decline (< -5%)", 1, 2, 100.0, None),
            ("Moderate Decline (-5% to -2%)", 2, 8, 25.0, 200.0),
            ("Strong Growth (> 5%)", 1, 2, 0.0, 7.0),
        ],
    )


def test_buckets_include_lower_bound(spark):
    rows = [{**PAID_LOAN, "dti": dti} for dti in (-1.0, 0.0, 4.99, 50.0)]
    rows += [{**HALF_RECOVERED_LOAN, "dti": dti} for dti in (2.0, 5.0)] + [
        {"dti": 20.0}
    ]
    rows += [
        {**PAID_LOAN, "fico_range_low": 660.0, "fico_range_high": high}
        for high in (662.0, None)
    ]
    assert_same_rows(
        defaults.default_rate_by_bucket(make_loans_df(spark, rows)).collect(),
        [
            ("dti", 0, -5, 0, 1, 0, 0.0),
            ("dti", 1, 0, 5, 3, 1, 100 / 3),
            ("dti", 2, 5, 10, 1, 1, 100.0),
            ("dti", 11, 50, 55, 1, 0, 0.0),
            ("fico", 2, 661, 682, 1, 0, 0.0),
            ("fico", None, None, None, 1, 0, 0.0),
        ],
    )


def test_concentration_weights_by_loan_amount_and_derives_region_from_zip(spark):
    rows = [
        {"zip_code": "047", "addr_state": "ME", "loan_amnt": 100.0, "funded_amnt": 1.0},
        {"zip_code": "099", "addr_state": "NJ", "loan_amnt": 200.0},
        {"loan_amnt": 100.0},
        {"zip_code": "Unk"},
    ]
    assert_same_rows(
        concentration.concentration_by_amount(
            make_loans_df(spark, rows), ["state", "grade"]
        ).collect(),
        [
            ("state", "0", 2, 300.0, 75.0, 5_625.0),
            ("state", None, 1, 100.0, 25.0, 625.0),
            ("state", "U", 1, None, None, None),
            ("grade", None, 4, 400.0, 100.0, 10_000.0),
        ],
    )


def test_roll_rates_use_latest_reported_status(spark):
    current = {"grade": "A", "loan_status": "Current", "funded_amnt": 10.0}
    loans = make_loans_df(
        spark, [{**current, "id": loan_id} for loan_id in (1, 1, 1, 2, 3)] + [{"id": 4}]
    )
    received_later = {"received_at": datetime(2025, 6, 1, tzinfo=UTC)}
    rows = [
        {"id": "01", "loan_status": "Default", **received_later},
        {"id": "1", "loan_status": "Current"},
    ]
    rows += [{"id": "2"}, {"id": "4", "loan_status": "Late (16-30 days)"}, {"id": "5"}]
    latest_statuses = latest_versions(
        parse_tape(make_tape_df(spark, rows), VERSION_ORDER), ["id", "loan_status"]
    )
    assert_same_rows(
        scorecard.status_roll_rates(loans, latest_statuses).collect(),
        [
            ("A", "Current", "Default", 3, 30.0, 75.0),
            ("A", "Current", "Other", 1, 10.0, 25.0),
            ("A", "Current", "Not reported", 1, 10.0, None),
            (None, "Other", "Delinquent", 1, 0.0, 100.0),
        ],
    )
