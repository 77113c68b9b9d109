"""Tests for reports on loan books small enough to verify by hand."""

from datetime import date

import numpy as np
import pytest

from loanrisk.operators import (
    concentration,
    defaults,
    expected_loss,
    profile,
    scorecard,
    stress,
)
from loanrisk.operators.small_tables import literal_table
from tests.support import assert_same_rows, collect_by_key, make_loans_df


def column_by_grade(report, column):
    return {
        grade: row[column] for grade, row in collect_by_key(report, "grade").items()
    }


def test_pd_and_lgd_fall_back_independently(ten_loans):
    rates = (
        expected_loss.historical_rates(ten_loans).select("grade", "pd", "lgd").collect()
    )
    assert_same_rows(
        rates, [("A", 1 / 3, 0.6), ("B", 0.75, 0.3), ("C", 0.0, 0.46), ("D", 0.2, 0.46)]
    )


@pytest.mark.parametrize(
    "report, column, expected",
    [
        (expected_loss.el_by_grade, "total_expected_loss", {"A": 1199.88, "B": 900}),
        (expected_loss.el_at_quoted_rate, "total_el", {"A": 1200, "B": 900}),
        (expected_loss.el_whole_book, "total_el", {"A": 1999.8, "B": 900}),
        (
            expected_loss.historical_rates,
            "total_el",
            {"A": 2000, "B": 900, "C": 0, "D": 92},
        ),
    ],
)
def test_expected_loss_depends_on_exposure_and_rate_rounding(
    ten_loans, report, column, expected
):
    assert column_by_grade(report(ten_loans), column) == pytest.approx(expected)


def test_concentration_for_grade_and_all_null_dimension(ten_loans):
    summary = collect_by_key(
        concentration.concentration_summary(ten_loans), "dimension"
    )
    assert summary["grade"][1:] == pytest.approx((4, 0.355, 0.14, 1 / 0.355, 0.95, 0.5))
    assert summary["term"][1:] == (0, None, None, None, None, None)


def test_status_shares(ten_loans):
    matrix = collect_by_key(scorecard.status_migration_matrix(ten_loans), "grade")
    assert matrix["A"][1:] == (4, 50, 25, 0, 25)


def test_stress_caps_rates_and_uses_provisions_as_baseline(ten_loans):
    report = collect_by_key(
        stress.stress_test(expected_loss.grade_pools(ten_loans)), "scenario", "grade"
    )
    severe = report["Severe Recession", "B"]
    baseline = report["Baseline", None]
    assert (severe.pd_shocked, severe.lgd_shocked, severe.el) == pytest.approx(
        (1, 0.405, 1620)
    )
    assert (baseline.el, baseline.el_increase) == (pytest.approx(2992), 0)


def test_batched_scenario_join_matches_unbatched(ten_loans, monkeypatch):
    pools = expected_loss.grade_pools(ten_loans)
    unbatched = stress.stress_test(pools).collect()
    monkeypatch.setattr(stress, "SCENARIOS_PER_BLOCK", 2)
    assert_same_rows(stress.stress_test(pools).collect(), unbatched)


def test_empty_book_has_zero_stress_totals(spark):
    totals = stress.stress_test(expected_loss.grade_pools(make_loans_df(spark, [])))
    assert (
        totals.select("is_total", "el", "el_increase").collect() == [(True, 0, 0)] * 5
    )


def test_what_if_preserves_negative_and_null_lgd(spark):
    defaulted = {"loan_status": "Default", "funded_amnt": 100.0}
    loans = make_loans_df(
        spark,
        [
            {**defaulted, "grade": "A", "total_pymnt": 110.0},
            {**defaulted, "grade": "B"},
        ],
    )
    scenarios = literal_table(spark, [('say "when"', 3.0, 2.0)], stress.SCENARIO_SCHEMA)
    assert_same_rows(
        stress.what_if_stress(loans, scenarios).collect(),
        [
            ('say "when"', "A", 1.0, -0.2, -10.0, -20.0, -10.0, 0.0),
            ('say "when"', "B", 1.0, None, None, None, -10.0, 0.0),
        ],
    )


def test_fico_bands_keep_labels_and_report_actual_bounds(spark):
    rows = [
        {"loan_status": "Default", "fico_range_low": score, "fico_range_high": score}
        for score in (639.0, 662.0, 850.0, None)
    ]
    bands = defaults.default_rate_by_fico_band(make_loans_df(spark, rows)).collect()
    expected = [
        (0, "Below 640", None, 640),
        (1, "640-660", 640, 670),
        (8, "780+", 850, None),
        (None, "Below 640", None, None),
    ]
    assert_same_rows([band[:4] for band in bands], expected)


@pytest.mark.parametrize(
    "months, smoothed", [(5, [None] * 5), (6, [50, 100 / 3, 0, 0, 0, 0])]
)
def test_vintage_moving_average_ignores_gaps_and_requires_six_months(
    spark, months, smoothed
):
    rows = [
        {
            "issue_d": date(2020, 1 + 2 * n, 1),
            "loan_status": "Fully Paid" if n else "Default",
        }
        for n in range(months)
    ]
    trend = sorted(
        defaults.vintage_default_trend(
            make_loans_df(spark, rows), min_loans=1
        ).collect()
    )
    assert [month.moving_avg_pct for month in trend] == pytest.approx(smoothed)


def test_approximate_quantile_rank_error_is_within_tolerance(spark):
    rng = np.random.default_rng(1)
    rates = rng.lognormal(size=30_000)
    payments = rng.random(30_000)
    defaulted = {"loan_status": "Default", "funded_amnt": 1.0}
    rows = [
        {**defaulted, "int_rate": rate, "total_pymnt": payment}
        for rate, payment in zip(rates, payments)
    ]
    loans = make_loans_df(spark, [*rows, {"grade": "A", "dti": 3.0}])
    report = collect_by_key(profile.approx_grade_quantiles(loans), "grade", "measure")
    assert report.pop(("A", "dti"))[2:] == (1, 3, 3, 3, 3)
    for measure, values in (("int_rate", rates), ("lgd", 1 - payments)):
        row = report.pop((None, measure))
        assert row.value_count == len(values)
        for name, fraction in profile.SPREAD_QUANTILES.items():
            assert (values <= row[name]).mean() == pytest.approx(fraction, abs=0.001)
    assert not report
