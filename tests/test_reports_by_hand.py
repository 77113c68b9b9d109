"""Test profile, default and calibration reports against hand-calculated values for four loans."""

from datetime import date

import pytest

from loanrisk.cli import named_plans
from loanrisk.operators.expected_loss import el_by_segment
from tests.support import (
    assert_same_rows,
    make_loans_df,
    make_scored_loans_df,
    make_tape_df,
)

# Replicate each loan 500 times to meet the minimum group size that some reports require.
COPIES = 500
LOANS = {
    "grade": ("A", "A", "A", None),
    "term": (" 36 months", " 36 months", " 60 months", " 60 months"),
    "loan_status": ("Fully Paid", "Charged Off", "Fully Paid", "Current"),
    "purpose": ("car", "car", "house", "house"),
    "home_ownership": ("RENT",) * 4,
    "verification_status": ("Verified", "Verified", None, None),
    "issue_d": (date(2020, 1, 1), date(2020, 1, 1), date(2020, 3, 1), None),
    "loan_amnt": (2000.0, 4000.0, 42_000.0, None),
    "funded_amnt": (1999.0, 2000.0, 40_000.0, None),
    "total_pymnt": (2100.0, 500.0, 45_000.0, 0.0),
    "int_rate": (6.0, 8.0, 16.0, None),
    "annual_inc": (0.0, 19_000.0, 300_000.0, -1.0),
    "dti": (10.0, 20.0, None, 30.0),
    "emp_length": (6.5, 6.5, 10.0, None),
    "fico_range_low": (700.0, 660.0, 800.0, 600.0),
    "fico_range_high": (704.0, 664.0, None, 604.0),
    "delinq_2yrs": (0.0, 3.0, None, 1.0),
    "inq_last_6mths": (0.0, 2.0, 3.0, None),
    "addr_state": ("CA", "CA", None, "Unknown"),
    "zip_code": ("047", "047", "047", None),
    "median_income_2024": (50_000.0, 60_000.0, 0.0, 70_000.0),
    "housing_cost_2024": (900.0, None, 1.0, 1.0),
}
SCORED = {
    "grade": ("A",) * 4,
    "term": (" 36 months", " 36 months", " 36 months", None),
    "purpose": ("car", "car", None, "house"),
    "loan_status": ("Default", "Charged Off", "Fully Paid", "Current"),
    "funded_amnt": (100.0, 200.0, 100.0, 300.0),
    "total_pymnt": (20.0, 120.0, 110.0, 0.0),
    "pd_score": (0.9, 0.2, 0.1, None),
    "recovery_score": (-0.5, 0.5, None, 0.8),
}

# Expected rows for each report. Rows may cover only the report's leading columns.
EXPECTED = {
    "portfolio_by_segment": [
        ("term", " 36 months", 1000, 50, 3e6, 3000, 1999.5, 7, 682, 9500, 15),
        ("term", " 60 months", 1000, 50, 21e6, 42_000, 40_000, 16, 602, 149_999.5, 30),
        (
            "home_ownership",
            "RENT",
            2000,
            100,
            24e6,
            16e3,
            43_999 / 3,
            10,
            1966 / 3,
            79_749.75,
            20,
        ),
        (
            "loan_status",
            "Fully Paid",
            1000,
            50,
            22e6,
            22_000,
            20_999.5,
            11,
            702,
            150_000,
            10,
        ),
        ("loan_status", "Charged Off", 500, 25, 2e6, 4000, 2000, 8, 662, 19_000, 20),
        ("loan_status", "Current", 500, 25, None, None, None, None, 602, -1, 30),
    ],
    "portfolio_by_grade_term": [
        ("A", " 36 months", 1000, 3e6, 3000, 7),
        ("A", " 60 months", 500, 21e6, 42_000, 16),
        (None, " 60 months", 500, None, None, None),
    ],
    "portfolio_by_emp_length": [(6.5, 1000, 1999.5, 7), (10, 500, 40_000, 16)],
    "funded_histogram": [
        (1, 0, 2000, 500),
        (2, 2000, 4000, 500),
        (21, 40_000, 42_000, 500),
        (None, None, None, 500),
    ],
    "income_histogram": [
        (0, -20_000, 0, 500, None, None, 30),
        (1, 0, 20_000, 1000, 1999.5, 7, 15),
    ],
    "issuance_trend": [
        ("month", "2020-01", 1000, 3e6, 3000, 1_999_500, 7),
        ("month", "2020-03", 500, 21e6, 42_000, 20e6, 16),
        ("year", "2020", 1500, 24e6, 16_000, 21_999_500, 10),
    ],
    "credit_flags_by_grade": [
        ("A", 1500, 500, 100 / 3, 1.5, 5 / 3, 3, 500, 100 / 3),
        (None, 500, 500, 100, 1, None, None, 0, 0),
    ],
    "verification_by_grade": [
        ("A", "Verified", 1000, 200 / 3),
        ("A", None, 500, 100 / 3),
        (None, None, 500, 100),
    ],
    "top_states": [("CA", 1000, 1_999_500), ("Unknown", 500, None)],
    "top_job_titles": [("nurse", 2, 1), ("Nurse", 1, 2), ("cook", 1, 3)],
    "census_enrichment": [("047", 1000, 55_000, 900, None, None, 7, 682)],
    "default_rate_by_segment": [
        ("term", " 36 months", 1000, 500, 50, 3000, 7),
        ("term", " 60 months", 500, 0, 0, 42_000, 16),
        ("home_ownership", "RENT", 1500, 500, 100 / 3, 16_000, 10),
        ("verification_status", "Verified", 1000, 500, 50, 3000, 7),
        ("verification_status", None, 500, 0, 0, 42_000, 16),
        ("issue_year", "2020", 1500, 500, 100 / 3, 16_000, 10),
    ],
    "default_rate_by_purpose": [("car", 1, 1000, 500, 50, 7, 3000, 15)],
    "risk_rates_by_grade": [("A", 33.3333, 75, 24.999975)],
    "concentration_by_count": [
        ("grade", "A", 75, 5625),
        ("grade", None, 25, 625),
        ("purpose", "car", 50, 2500),
        ("purpose", "house", 50, 2500),
    ],
    "scored_el_by_segment": [
        ("term", " 36 months", 3, 400, 116, 0.29),
        ("purpose", "car", 2, 300, 110, 11 / 30),
        ("purpose", "house", 1, 300, 40, 2 / 15),
    ],
    "pd_calibration": [
        ("grade", "A", 3, 2 / 3, 0.4, 0.2, 4 / 15),
        ("term", " 36 months", 3, 2 / 3, 0.4, 0.2, 4 / 15),
    ],
    "lgd_calibration": [("A", 2, 0.6, 0.75, 0.6, 0.75, 0.15)],
}


def columns_to_rows(columns):
    return [dict(zip(columns, values)) for values in zip(*columns.values())]


@pytest.fixture(scope="module")
def data(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("four_loans")
    titles = ["nurse", "cook", "N/A", "Nurse", None, "nurse", ""]
    tables = {
        "loans_master": make_loans_df(spark, columns_to_rows(LOANS) * COPIES),
        "scored_loans": make_scored_loans_df(spark, columns_to_rows(SCORED)),
        "loan_tape": make_tape_df(
            spark, [{"emp_title": title, "id": "Total"} for title in titles]
        ),
    }
    for name, df in tables.items():
        df.coalesce(1).write.parquet(str(data_dir / f"{name}.parquet"))
    return str(data_dir)


def assert_report_values(report_df, expected):
    """Compare the report's leading columns, casting expected values to float for double columns."""
    double_flags = [dtype == "double" for _, dtype in report_df.dtypes]
    typed_rows = (
        [
            float(value) if is_double and value is not None else value
            for value, is_double in pairs
        ]
        for pairs in (zip(row, double_flags) for row in expected)
    )
    assert_same_rows(
        report_df.select(report_df.columns[: len(expected[0])]).collect(), typed_rows
    )


@pytest.mark.parametrize("name", EXPECTED)
def test_report_matches_hand_calculated_values(spark, data, name):
    assert_report_values(named_plans()[name](spark, data), EXPECTED[name])


def test_grade_distributions_exclude_missing_and_out_of_range_values(spark, data):
    report_df = named_plans()["grade_distributions"](spark, data)
    predicate = (
        "grade = 'A' AND measure IN ('int_rate', 'fico_midpoint', 'positive_income')"
    )
    expected = [
        ("A", "int_rate", 1500, 1500, 6, 6, 8, 16, 16, 16, 10),
        ("A", "fico_midpoint", 1500, 1000, 662, 662, 682, 702, 702, 702, 682),
        (
            "A",
            "positive_income",
            1500,
            1000,
            19e3,
            19e3,
            159_500,
            3e5,
            3e5,
            3e5,
            159_500,
        ),
    ]
    assert_report_values(report_df.filter(predicate), expected)


def test_el_by_segment_supports_ranked_tier_labels(ten_loans):
    report_df = el_by_segment(ten_loans, tiers="ranked_tier")
    assert_report_values(report_df, [("ranked_tier", "1_Prime (A-B)", 7, 10_000)])
