"""Test the full pipeline through the Python API and the CLI."""

import pytest

from loanrisk import cli
from loanrisk.plans import sql
from loanrisk.plans.steps import STEPS, run_all_steps
from tests.support import data_folder


def test_failed_steps_are_recorded_and_set_exit_code(spark, out, tmp_path, capsys):
    summary = run_all_steps(spark, str(tmp_path), out.root, steps=[2, 1]).collect()
    assert [row[:5] for row in summary] == [
        (n, STEPS[n].job, "error", None, None) for n in (1, 2)
    ]
    assert "census_2022" in summary[0].error and "No table" in summary[1].error
    assert (
        cli.main(["run", "--data", str(tmp_path), "--out", out.root, "--skip-load"])
        == 1
    )
    assert "load_loans_master" not in capsys.readouterr().out


def test_list_command_prints_steps_and_plans(capsys):
    assert cli.main(["list"]) == 0
    stdout = capsys.readouterr().out
    assert "7 executive_report" in stdout and "el_by_grade" in stdout


def test_show_command_prints_plan_output(spark, capsys):
    assert cli.main(["show", "el_by_grade", "--data", data_folder("sf0.001")]) == 0
    assert "total_expected_loss" in capsys.readouterr().out
