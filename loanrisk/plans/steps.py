"""The seven-step end-to-end pipeline, from raw files to the executive report."""

import logging
import time
from collections.abc import Callable, Collection
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr

from loanrisk.jobs import capital, exporting, reporting, training
from loanrisk.jobs.outputs import Outputs
from loanrisk.operators.small_tables import literal_table
from loanrisk.plans.ingest import load_loans_master
from loanrisk.sources.inputs import read_factor_scenarios

SUMMARY_SCHEMA = (
    "step_id int, job string, status string, result_rows bigint, headline double, "
    "seconds double, error string"
)

StepRunner = Callable[[str, Outputs], DataFrame]

_log = logging.getLogger(__name__)


class Step(NamedTuple):
    """A pipeline job and the aggregate expression that computes its summary metric."""

    job: str
    run: StepRunner
    headline: str


def _run_load_step(data_dir: str, out: Outputs) -> DataFrame:
    return load_loans_master(out.spark, data_dir, out.root)


def _run_capital_step(data_dir: str, out: Outputs) -> DataFrame:
    scenarios = read_factor_scenarios(out.spark, data_dir)
    return capital.portfolio_capital(out.loans().read(), scenarios, out)


def _make_loan_table_runner(
    job: Callable[[DataFrame, Outputs], DataFrame],
) -> StepRunner:
    return lambda _, out: job(out.loans().read(), out)


STEPS = {
    1: Step("load_loans_master", _run_load_step, "sum(funded_amnt)"),
    2: Step(
        "export_core_reports",
        _make_loan_table_runner(reporting.export_core_reports),
        "sum(total_el)",
    ),
    3: Step(
        "train_pd_model",
        _make_loan_table_runner(training.train_pd_model),
        "avg(is_default)",
    ),
    4: Step(
        "train_lgd_model",
        _make_loan_table_runner(training.train_lgd_model),
        "avg(recovery_rate)",
    ),
    5: Step("portfolio_capital", _run_capital_step, "max(var_999)"),
    6: Step(
        "export_bi_tables",
        _make_loan_table_runner(exporting.export_bi_tables),
        "sum(row_count)",
    ),
    7: Step(
        "executive_report",
        _make_loan_table_runner(reporting.executive_report),
        "max(total_el)",
    ),
}


def run_all_steps(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    steps: Collection[int] = tuple(STEPS),
) -> DataFrame:
    """Run the load, reporting, modeling and export steps, returning one summary row per step.

    A failed step is recorded and the pipeline continues. Steps after the first read the loan
    table stored in ``out_dir``, so a run can be restarted from any of them.
    """
    if unknown_steps := sorted(set(steps) - set(STEPS)):
        raise ValueError(f"There are no steps {unknown_steps}")
    out = Outputs.at(spark, out_dir)
    summary_rows = [_run_step(step_id, data_dir, out) for step_id in sorted(set(steps))]
    return literal_table(spark, summary_rows, SUMMARY_SCHEMA)


def _run_step(step_id: int, data_dir: str, out: Outputs) -> tuple:
    step = STEPS[step_id]
    start_time = time.monotonic()
    _log.info("Step %d: %s", step_id, step.job)
    try:
        result_df = step.run(data_dir, out)
        row_count, metric = result_df.agg(
            count("*"), expr(step.headline).cast("double")
        ).first()
    except Exception as error:
        _log.exception("Step %d failed", step_id)
        return (
            step_id,
            step.job,
            "error",
            None,
            None,
            time.monotonic() - start_time,
            str(error),
        )
    return (
        step_id,
        step.job,
        "ok",
        row_count,
        metric,
        time.monotonic() - start_time,
        None,
    )
