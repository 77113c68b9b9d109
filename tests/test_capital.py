"""Test the one-factor model against a brute-force sum over all exposures and scenarios."""

import json
import math
from pathlib import Path
from statistics import NormalDist

import numpy as np
import pytest

from loanrisk.functions.binomial import draw_binomial, log_factorial
from loanrisk.jobs.capital import (
    portfolio_capital,
    read_capital_results,
    simulate_default_losses,
)
from loanrisk.jobs.outputs import CAPITAL_RESULTS
from loanrisk.operators import capital, stress
from loanrisk.operators.expected_loss import grade_pools
from loanrisk.operators.small_tables import literal_table
from loanrisk.plans import capital as plans
from loanrisk.plans import sql
from loanrisk.sources.exports import read_json_document
from tests.support import (
    assert_same_rows,
    collect_by_key,
    data_folder,
    duckdb_rows,
    make_loans_df,
    read_csv,
    make_scored_loans_df,
)

DOWNTURN_FACTOR = -NormalDist().inv_cdf(0.999)

# (grade, PD, LGD, exposure) for each pool in the ten_loans fixture.
TEN_LOAN_POOLS = [
    ("A", 1 / 3, 0.6, 10_000),
    ("B", 0.75, 0.3, 4_000),
    ("C", 0.0, 0.46, 5_000),
    ("D", 0.2, 0.46, 1_000),
]


def correlation(grade):
    return {"A": 0.15, "B": 0.15, "E": 0.25, "F": 0.25, "G": 0.25}.get(grade, 0.2)


def conditional_pd(pd, rho, factor):
    z = NormalDist().inv_cdf(min(max(pd, 1e-10), 1 - 1e-10))
    return math.erfc((factor * math.sqrt(rho) - z) / math.sqrt(2 * (1 - rho))) / 2


def reference_loss(exposures, factor):
    return math.fsum(
        ead * lgd * conditional_pd(pd, correlation(grade), factor)
        for grade, pd, lgd, ead in exposures
    )


def reference_tail_metrics(losses):
    quantiles = np.quantile(losses, [0.95, 0.99, 0.995, 0.999])
    shortfall = np.mean([loss for loss in losses if loss >= quantiles[-1]])
    return {"expected_loss": np.mean(losses), "expected_shortfall": shortfall} | dict(
        zip(capital.VAR_LEVELS, quantiles)
    )


def make_scenarios_df(spark, factors):
    return literal_table(
        spark, enumerate(map(float, factors)), "scenario_id bigint, factor double"
    )


@pytest.fixture(scope="module")
def factors():
    """Return normal samples whose minimum occurs three times, so losses tie at the VaR."""
    samples = np.random.default_rng(2).normal(size=1200)
    return [*samples, samples.min(), samples.min()]


@pytest.fixture(scope="module")
def scored_rows():
    rng = np.random.default_rng(4)
    random_rows = [
        {
            "grade": rng.choice([*"ABCDEFGa", None]),
            "pd_score": float(rng.beta(1, 5)),
            "recovery_score": float(rng.uniform(-0.2, 1.2)),
            "funded_amnt": float(rng.integers(1, 40) * 1000),
        }
        for _ in range(300)
    ]
    edge_cases = [
        {"pd_score": 0.0},
        {"pd_score": 1.0},
        {"pd_score": None},
        {"recovery_score": None},
        {"funded_amnt": 0.0},
        {"funded_amnt": None},
        {},
    ]
    return random_rows + [
        {**random_rows[0], "recovery_score": 0.3, **case} for case in edge_cases
    ]


@pytest.fixture(scope="module")
def exposures(scored_rows):
    return [
        (
            row["grade"],
            row["pd_score"],
            np.clip(1 - row["recovery_score"], 0, 1),
            row["funded_amnt"],
        )
        for row in scored_rows
        if None not in (row["pd_score"], row["recovery_score"]) and row["funded_amnt"]
    ]


def test_scenario_losses_on_shared_dataset_match_reference(spark):
    data_dir = data_folder("sf0.01")
    query = f"SELECT grade, pd, lgd, total_ead FROM ({sql.build_plan_sql('exposure_pools')})"
    pools = duckdb_rows(data_dir, query)[1]
    losses = plans.scenario_losses(spark, data_dir).collect()
    assert (
        len(losses)
        == duckdb_rows(data_dir, "SELECT count(*) FROM factor_scenarios")[1][0][0]
    )
    for _, factor, loss in losses:
        assert loss == pytest.approx(reference_loss(pools, factor), rel=1e-12)


def test_scenario_losses_handle_extreme_and_duplicate_factors(spark, ten_loans):
    extreme_factors = [-1e9, -41, -12, -0.25, 0, 0.25, 0.25, 7.75, 12, 41, 1e9]
    scenarios = make_scenarios_df(spark, extreme_factors)
    losses = capital.scenario_losses(grade_pools(ten_loans), scenarios).collect()
    for _, factor, loss in losses:
        assert loss == pytest.approx(
            reference_loss(TEN_LOAN_POOLS, factor), rel=1e-12, abs=1e-15
        )
    assert len({loss for _, factor, loss in losses if factor == 0.25}) == 1


def test_ungraded_portfolio_has_zero_loss_and_empty_histogram(spark, factors):
    pools = grade_pools(make_loans_df(spark, [{"funded_amnt": 5.0}]))
    losses = capital.scenario_losses(pools, make_scenarios_df(spark, factors))
    assert {row.loss for row in losses.collect()} == {0}
    assert capital.loss_histogram(losses).isEmpty()


def test_loss_histogram_matches_numpy(spark, ten_loans, factors):
    losses = capital.scenario_losses(
        grade_pools(ten_loans), make_scenarios_df(spark, factors)
    )
    counts, edges = np.histogram(
        [reference_loss(TEN_LOAN_POOLS, f) for f in factors], 80
    )
    densities = counts / counts.sum() / np.diff(edges)
    expected = zip(
        range(1, 81), *(arr.tolist() for arr in (edges, edges[1:], counts, densities))
    )
    assert_same_rows(capital.loss_histogram(losses).collect(), expected)


def test_segment_capital_matches_closed_form(spark, ten_loans):
    edge_case_loans = make_loans_df(
        spark, [{"grade": "G", "funded_amnt": 0.0}, {"grade": "H", "funded_amnt": 1.0}]
    )
    segments = collect_by_key(
        capital.segment_capital(grade_pools(ten_loans.union(edge_case_loans))),
        "risk_segment",
    )
    pd, lgd = (10 / 3 + 3) / 14, (6 + 1.2) / 14
    el = pd * lgd
    var = lgd * conditional_pd(pd, 0.15, DOWNTURN_FACTOR)
    amounts_and_rates = [
        x for rate in (el, var, var - el) for x in (14_000 * rate, rate)
    ]
    assert segments["A-B"][1:] == pytest.approx(
        (8, 14_000, pd, lgd, 0.15, *amounts_and_rates), rel=1e-12
    )
    assert segments["E-G"][1:] == (1, 0, None, None, 0.25, *[None] * 6)
    assert set(segments) == {"A-B", "C-D", "E-G"}


def test_capital_job_returns_and_writes_tail_metrics(spark, ten_loans, factors, out):
    loans = ten_loans.union(make_loans_df(spark, [{"funded_amnt": 5_000.0}]))
    portfolio_capital(loans, make_scenarios_df(spark, [0, 1]), out)
    summary = (
        portfolio_capital(loans, make_scenarios_df(spark, factors), out)
        .first()
        .asDict()
    )

    losses = [reference_loss(TEN_LOAN_POOLS, factor) for factor in factors]
    grades, pds, lgds, eads = zip(*TEN_LOAN_POOLS, (None, 0.2, 0.46, 5_000))
    pd, lgd, rho = (
        np.average(x, weights=eads) for x in (pds, lgds, list(map(correlation, grades)))
    )
    tail_metrics = reference_tail_metrics(losses)
    unexpected_loss = tail_metrics["var_999"] - tail_metrics["expected_loss"]
    expected = tail_metrics | {
        "n_scenarios": len(factors),
        "total_loans": 11,
        "total_exposure": 25_000,
        "avg_pd": pd,
        "avg_lgd": lgd,
        "avg_rho": rho,
        "loss_std": np.std(losses),
        "unexpected_loss": unexpected_loss,
        "economic_capital": tail_metrics["var_999"],
        "analytic_var": 25_000 * lgd * conditional_pd(pd, rho, DOWNTURN_FACTOR),
        "el_rate": tail_metrics["expected_loss"] / 25_000,
        "var_999_rate": tail_metrics["var_999"] / 25_000,
        "es_rate": tail_metrics["expected_shortfall"] / 25_000,
        "ul_rate": unexpected_loss / 25_000,
    }
    assert summary == pytest.approx(expected, rel=1e-11)

    (written_summary,) = read_csv(out.folder("capital/summary"))
    assert float(written_summary["var_999"]) == summary["var_999"]
    levels = [1, 5, 10, 25, 50, 75, 90, 95, 99, 99.5, 99.9]
    amounts = np.percentile(losses, levels).tolist()
    assert_same_rows(
        [
            map(float, row.values())
            for row in read_csv(out.folder("capital/loss_percentiles"))
        ],
        [
            (float(level), amount, amount / 25_000)
            for level, amount in zip(levels, amounts)
        ],
    )
    document = json.loads(Path(out.document(CAPITAL_RESULTS)).read_text())
    assert [pool["grade"] for pool in document["grade_results"]] == list("ABCD")
    assert [segment["risk_segment"] for segment in document["segment_results"]] == [
        "A-B",
        "C-D",
    ]
    assert document["var_99.9"] == summary["var_999"]
    assert (
        read_json_document(spark, out.document(CAPITAL_RESULTS)).first().var_99
        == summary["var_99"]
    )

    fields = collect_by_key(
        read_capital_results(out), "section", "item_no", "field_name"
    )
    assert len(fields) == 17 + 4 * 5 + 2 * 11 + 80 * 4
    assert fields["summary", 0, "var_99.5%_rate"][2::2] == (
        None,
        summary["var_995"] / 25_000,
    )
    assert fields["grade_results", 2, "ead"][2::2] == ("B", 4_000)
    prime_segment = document["segment_results"][0]
    assert (
        fields["segment_results", 1, "var_99.9%"].field_value
        == prime_segment["var_99.9%"]
    )
    assert fields["loss_histogram", 10, "density"].label == "10"
    assert None not in {row.field_value for row in fields.values()}


@pytest.mark.parametrize(
    "n, p", [(0, 0.5), (7, 0), (7, 1), (5, 0.3), (20, 0.5), (90, 0.97), (400, 0.8)]
)
def test_draws_follow_binomial_distribution(n, p):
    size = 100_000
    samples = draw_binomial(np.full(size, n), np.full(size, float(p)), np.arange(size))
    pmf = [math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)]
    assert (
        np.abs(np.cumsum(np.bincount(samples, minlength=n + 1) / size - pmf)).max()
        < 0.006
    )


def test_default_simulation_matches_binomial_moments_and_writes_tail_metrics(
    spark, ten_loans, out
):
    factors = np.random.default_rng(3).standard_normal(2_000).tolist()
    loans = ten_loans.union(
        make_loans_df(spark, [{"grade": "A"}, {"grade": "E"}, {"funded_amnt": 5.0}])
    )
    scenarios = make_scenarios_df(spark, factors)
    draws = simulate_default_losses(loans, scenarios, out).toPandas()
    assert draws.groupby("grade").n_loans.max().to_dict() == {
        "A": 4,
        "B": 4,
        "C": 1,
        "D": 1,
    }
    grade_a = draws[draws.grade == "A"].sort_values("scenario_id")
    assert list(grade_a.conditional_pd) == pytest.approx(
        [conditional_pd(1 / 3, 0.15, f) for f in factors]
    )
    assert list(grade_a.loss) == pytest.approx(list(grade_a.n_defaults * 2_500 * 0.6))
    residuals = grade_a.n_defaults - 4 * grade_a.conditional_pd
    variance = (4 * grade_a.conditional_pd * (1 - grade_a.conditional_pd)).sum()
    assert abs(residuals.sum()) < 4 * variance**0.5
    assert (residuals**2).sum() == pytest.approx(variance, rel=0.15)

    repartitioned_draws = simulate_default_losses(loans, scenarios.repartition(3), out)
    assert_same_rows(repartitioned_draws.collect(), draws.itertuples(index=False))
    (summary,) = read_csv(out.folder("simulated_capital/summary"))
    losses = draws.groupby("scenario_id").loss.sum()
    assert float(summary["var_99"]) == pytest.approx(np.quantile(losses, 0.99))
    assert len(read_csv(out.folder("simulated_capital/loss_percentiles"))) == 11


def test_var_is_null_without_scenarios(spark, ten_loans, out):
    summary = portfolio_capital(ten_loans, make_scenarios_df(spark, []), out).first()
    assert (summary.n_scenarios, summary.var_999, summary.total_loans) == (0, None, 10)


def test_downturn_scores_match_formula(spark, scored_rows):
    rescored = collect_by_key(
        capital.downturn_loan_pd(make_scored_loans_df(spark, scored_rows)), "id"
    )
    for loan_id, row in enumerate(scored_rows, 1):
        rho = correlation(row["grade"])
        pd = None
        loss = None
        if row["pd_score"] is not None:
            pd = conditional_pd(row["pd_score"], rho, DOWNTURN_FACTOR)
        if None not in (pd, row["recovery_score"], row["funded_amnt"]):
            loss = pd * np.clip(1 - row["recovery_score"], 0, 1) * row["funded_amnt"]
        for actual, expected in zip(rescored[loan_id][3:], (rho, pd, loss)):
            assert actual == (
                None if expected is None else pytest.approx(expected, rel=1e-12, abs=0)
            )


def test_loan_level_tail_risk_matches_reference(spark, scored_rows, exposures, factors):
    risk = capital.loan_level_tail_risk(
        make_scored_loans_df(spark, scored_rows), make_scenarios_df(spark, factors)
    )
    expected = reference_tail_metrics(
        [reference_loss(exposures, factor) for factor in factors]
    ) | {
        "n_loans": len(exposures),
        "total_exposure": sum(exposure[3] for exposure in exposures),
        "n_scenarios": len(factors),
    }
    assert risk.first().asDict() == pytest.approx(expected, rel=1e-11)


def test_tail_risk_is_zero_without_loans(spark, factors):
    risk = capital.loan_level_tail_risk(
        make_scored_loans_df(spark, []), make_scenarios_df(spark, factors)
    )
    assert risk.collect() == [(0, 0, len(factors), 0, 0, 0, 0, 0, 0)]


@pytest.mark.parametrize("strips", [4, 128])
def test_implied_factor_reproduces_stressed_loss(
    spark, scored_rows, exposures, monkeypatch, strips
):
    monkeypatch.setattr("loanrisk.operators.shocked_losses.STRIPS", strips)
    shocks = [
        (0.0, 1.0),
        (0.05, 0.5),
        (0.8, 0.9),
        (1.0, 1.0),
        (3.0, 2.0),
        (40.0, 1.0),
        (99.0, 9.0),
    ]
    scenarios = literal_table(
        spark, [(str(s), *s) for s in shocks], stress.SCENARIO_SCHEMA
    )
    report = collect_by_key(
        stress.reverse_stress_test(make_scored_loans_df(spark, scored_rows), scenarios),
        "scenario",
    )
    for pd_shock, lgd_shock in shocks:
        _, loss, factor, probability = report[str((pd_shock, lgd_shock))]
        assert loss == pytest.approx(
            sum(
                ead
                * min(1, np.clip(pd, 1e-10, 1 - 1e-10) * pd_shock)
                * min(1, lgd * lgd_shock)
                for _, pd, lgd, ead in exposures
            ),
            rel=1e-12,
        )
        if reference_loss(exposures, 8) < loss < reference_loss(exposures, -8):
            lower, upper = (
                reference_loss(exposures, factor + delta) for delta in (1e-9, -1e-9)
            )
            assert lower < loss < upper
            assert probability == pytest.approx(
                math.erfc(-factor / math.sqrt(2)) / 2, rel=1e-12
            )
        else:
            assert (factor, probability) == (None, None)
    out_of_range = {name for name, row in report.items() if row.implied_factor is None}
    assert out_of_range == {"(0.0, 1.0)", "(0.05, 0.5)", "(99.0, 9.0)"}


def test_reverse_stress_handles_empty_loans_or_scenarios(spark):
    scenarios = literal_table(spark, [("only", 2.0, 2.0)], stress.SCENARIO_SCHEMA)
    no_loans = stress.reverse_stress_test(make_scored_loans_df(spark, []), scenarios)
    assert no_loans.collect() == [("only", 0, None, None)]
    no_scenarios = stress.reverse_stress_test(
        make_scored_loans_df(spark, []), scenarios.where("false")
    )
    assert (no_scenarios.collect(), no_scenarios.dtypes) == ([], no_loans.dtypes)


def test_log_factorial_is_accurate_across_lookup_table_boundary():
    counts = np.array([0, 1, 2, 255, 256, 257, 1e4, 1e12])
    assert log_factorial(counts) == pytest.approx(
        [math.lgamma(n + 1) for n in counts], rel=1e-14
    )
