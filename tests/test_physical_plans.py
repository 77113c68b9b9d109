"""Tests for the physical plan properties needed to scale to a very large loan book."""

import re

import pytest

from loanrisk.operators.cleaning import parse_tape
from loanrisk.operators.deliveries import VERSION_ORDER, latest_versions
from loanrisk.plans import capital, credit, ingest, portfolio, risk
from loanrisk.schema import CENSUS_MEASURES
from loanrisk.sources.inputs import read_tape
from tests.support import data_folder


@pytest.fixture
def explained(spark, capsys):
    def explain(plan):
        result = plan(spark, data_folder("sf0.001"))
        capsys.readouterr()
        result.explain("formatted")
        return capsys.readouterr().out

    return explain


def operators(plan_text):
    return re.findall(r"^\(\d+\) (\w+)", plan_text, re.MULTILINE)


@pytest.mark.parametrize(
    "plan",
    [
        credit.el_by_grade,
        credit.el_by_segment,
        credit.default_rate_by_grade,
        credit.geographic_risk,
        portfolio.portfolio_by_segment,
        portfolio.issuance_trend,
        risk.concentration_summary,
        risk.stress_test,
        risk.what_if_stress,
        capital.segment_capital,
    ],
)
def test_reports_scan_once_without_joins(explained, plan):
    nodes = operators(explained(plan))
    assert nodes.count("Scan") == 1
    assert not [name for name in nodes if re.search("Join|Cartesian|Python", name)]


def test_scan_uses_predicate_pushdown_and_column_pruning(explained):
    plan_text = explained(credit.el_by_grade)
    assert re.search(r"PushedFilters: .*In\(loan_status", plan_text)
    assert (
        "struct<funded_amnt:double,grade:string,loan_status:string,total_pymnt:double>"
        in plan_text
    )


@pytest.mark.parametrize(
    "plan",
    [
        ingest.read_tape_files,
        ingest.parse_tape_fields,
        credit.historical_expected_loss,
        capital.scenario_losses,
        capital.downturn_loan_pd,
    ],
)
def test_row_level_plans_avoid_shuffles_and_python_udfs(explained, plan):
    nodes = operators(explained(plan))
    assert not [
        name for name in nodes if re.search("^Exchange|NestedLoop|Python|Arrow", name)
    ]


def test_older_versions_are_dropped_before_shuffle(explained):
    def read_latest_versions(spark, data_dir):
        parsed = parse_tape(read_tape(spark, data_dir), VERSION_ORDER)
        return latest_versions(
            parsed.withColumns(dict.fromkeys(CENSUS_MEASURES, parsed.dti))
        )

    nodes = operators(explained(read_latest_versions))
    assert nodes.index("WindowGroupLimit") < nodes.index("Exchange")


def test_line_is_split_once_despite_downstream_filters(explained):
    def parse_accepted_lines(spark, data_dir):
        return parse_tape(
            ingest.read_tape_files(spark, data_dir).filter("accepted"), ["line_no"]
        )

    assert explained(parse_accepted_lines).count("regexp_extract_all") == 1
