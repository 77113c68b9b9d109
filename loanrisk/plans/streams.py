"""Streaming plans that process all available tape data in the data directory.

Each plan returns its stored table. Rerunning with the same ``out_dir`` resumes where it stopped.
With ``every_seconds``, it keeps polling for new files and appended data until it is stopped or
detects a rewritten file.
"""

import time
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from loanrisk.jobs.loading import init_loan_table
from loanrisk.jobs.outputs import Outputs
from loanrisk.jobs.training import save_missing_models
from loanrisk.models.boosting import PdModel
from loanrisk.operators.census import census_by_zip3, census_features
from loanrisk.operators.expected_loss import el_by_grade
from loanrisk.operators.partitioning import spread
from loanrisk.operators.small_tables import materialize
from loanrisk.sources.catalog import register_loan_table
from loanrisk.sources.exports import write_report
from loanrisk.sources.inputs import read_census, read_loans, read_tape, table_path
from loanrisk.streaming import csv_deliveries, grade_risk, loading, monitors
from loanrisk.streaming.growing_tapes import TapeTailer
from loanrisk.streaming.inbox import Inbox, run_stream


def stream_load_loans(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every_seconds: int | None = None,
) -> DataFrame:
    """Load deliveries into the loan table in micro-batches, with the same result as a full load."""
    out = Outputs.at(spark, out_dir)
    inbox, folder = _open_inbox(out, data_dir, "loans")
    begin = partial(
        loading.start_loading,
        inbox,
        _load_census_by_zip3(spark, data_dir),
        out.loans(),
        folder,
    )
    _run_tape_stream(spark, data_dir, folder, begin, every_seconds)
    if out.loans().exists():
        register_loan_table(out.loans())
    return loading.read_loans(out.loans(), folder)


def stream_csv_into_master(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    csv_dir: str | None = None,
    every_seconds: int | None = None,
) -> DataFrame:
    """Append incoming CSV files to a copy of the loan table and refresh the expected loss report.

    Each file in ``csv_dir`` (default: ``tape_lines.csv`` in ``data_dir``) is cleaned independently.
    """
    out = Outputs.at(spark, out_dir)
    zip3_df = _load_census_by_zip3(spark, data_dir)
    csv_dir = csv_dir or table_path(data_dir, "tape_lines", "csv")
    folder = out.folder("streams/csv")
    init_loan_table(data_dir, out)
    begin = partial(csv_deliveries.start_loading, csv_dir, zip3_df, out.loans(), folder)
    run_stream(
        begin,
        partial(csv_deliveries.unchanged_files, csv_dir, out.loans()),
        every_seconds,
    )
    register_loan_table(out.loans())
    loans_df = out.loans().read()
    write_report(el_by_grade(loans_df), folder, "el_by_grade")
    return loans_df


def tail_tape_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    csv_dir: str | None = None,
    every_seconds: int | None = None,
) -> DataFrame:
    """Load lines appended to CSV files exactly once, rejecting rewritten files.

    Reads from ``csv_dir`` (default: ``tape_lines.csv`` in ``data_dir``). Missing values are imputed
    using rules that the first run fits on the tape in ``data_dir``. Returns each stored row with
    its source file, line number and the run that loaded it.
    """
    out = Outputs.at(spark, out_dir)
    zip3_df = _load_census_by_zip3(spark, data_dir)
    csv_dir = csv_dir or table_path(data_dir, "tape_lines", "csv")
    folder = out.folder("streams/growing")
    rules = loading.load_fill_rules(spark, folder)
    rules = rules or loading.load_or_fit_fill_rules(
        spread(read_tape(spark, data_dir)), folder
    )
    tailer = TapeTailer(csv_dir, rules, zip3_df, out.loans(), folder)
    tailer.run()
    while every_seconds:
        time.sleep(every_seconds)
        tailer.run()
    return tailer.read()


def stream_score_loans(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every_seconds: int | None = None,
) -> DataFrame:
    """Score deliveries in micro-batches with the portfolio's PD model, training it if missing."""
    out = Outputs.at(spark, out_dir)
    inbox, folder = _open_inbox(out, data_dir, "scores")
    zip3_df = _load_census_by_zip3(spark, data_dir)
    save_missing_models(read_loans(spark, data_dir), out, ["pd"])
    model = PdModel.load(spark, out.model("pd"))
    begin = partial(loading.start_scoring, inbox, zip3_df, model, folder)
    _run_tape_stream(spark, data_dir, folder, begin, every_seconds)
    return loading.read_scores(spark, folder)


def stream_issuance_by_month(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every_seconds: int | None = None,
) -> DataFrame:
    """Update monthly issuance metrics with each delivery, handling late and duplicate records."""
    inbox, folder = _open_inbox(Outputs.at(spark, out_dir), data_dir, "issuance")
    begin = partial(monitors.start_issuance, spark, inbox, folder)
    _run_tape_stream(spark, data_dir, folder, begin, every_seconds)
    return monitors.metrics_table(spark, folder).read()


def stream_grade_risk(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every_seconds: int | None = None,
) -> DataFrame:
    """Update each grade's PD, LGD and expected loss as loans are added and restated."""
    inbox, folder = _open_inbox(Outputs.at(spark, out_dir), data_dir, "grade_risk")
    begin = partial(grade_risk.start_grade_risk, spark, inbox, folder)
    _run_tape_stream(spark, data_dir, folder, begin, every_seconds)
    return monitors.metrics_table(spark, folder).read()


def _open_inbox(out: Outputs, data_dir: str, stream: str) -> tuple[Inbox, str]:
    folder = out.folder(f"streams/{stream}")
    return Inbox.of_tape(out.spark, data_dir, folder), folder


def _run_tape_stream(
    spark: SparkSession,
    data_dir: str,
    folder: str,
    begin: Callable[[str | None], StreamingQuery],
    every_seconds: int | None,
) -> None:
    run_stream(begin, partial(Inbox.of_tape, spark, data_dir, folder), every_seconds)


def _load_census_by_zip3(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(census_by_zip3(census_features(read_census(spark, data_dir))))
