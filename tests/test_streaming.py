"""Test streaming queries across restarts as new input files arrive."""

import os
import re
import shutil
from datetime import UTC, date, datetime
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from loanrisk.models.boosting import TREES_SETTING
from loanrisk.operators.census import census_by_zip3, census_features
from loanrisk.plans import credit, sql, streams
from loanrisk.schema import CENSUS_YEARS, LOAN_COLUMNS
from loanrisk.session import changed_settings
from loanrisk.sources.stored_table import StoredTable
from loanrisk.streaming import grade_risk, loading, monitors
from loanrisk.streaming.inbox import Inbox
from loanrisk.streaming.loan_versions import LoanVersions
from tests.support import (
    assert_same_rows,
    data_folder,
    duckdb_rows,
    make_loans_df,
    make_single_area_census,
    read_csv,
    make_tape_df,
)


@pytest.fixture
def inbox(tmp_path):
    return Inbox(str(tmp_path / "inbox"), bytes_per_batch=1)


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "stream")


@pytest.fixture
def deliver(spark, inbox):
    """Return a function that writes one inbox file, received on a given day of January 2025."""

    def write_file(day, *rows):
        metadata = {"file_id": day, "received_at": datetime(2025, 1, day, tzinfo=UTC)}
        tape_df = make_tape_df(
            spark, [{**metadata, **row} for row in rows], first=day * 100
        )
        tape_df.coalesce(1).write.parquet(inbox.path, mode="append")

    return write_file


def test_loading_reuses_initial_fill_rules_after_restart(
    spark, inbox, folder, deliver, out
):
    census_df = census_by_zip3(census_features(make_single_area_census(spark)))
    deliver(1, {"dti": "10", "zip_code": "047xx"}, {"id": "id"})
    deliver(2, {"dti": "20", "zip_code": "047xx"}, {})
    loading.start_loading(inbox, census_df, out.loans(), folder).awaitTermination()
    deliver(3, {"dti": "90", "id": "100"}, {"dti": "NA"})
    loading.start_loading(inbox, census_df, out.loans(), folder).awaitTermination()
    columns = "row_no", "id", "dti", "housing_cost_2024"
    loans_df = loading.read_loans(out.loans(), folder).select(*columns)
    expected = [
        (100, 100, 10.0, 900.0),
        (200, 200, 20.0, 900.0),
        (201, 201, 15.0, None),
        (300, 100, 90.0, None),
        (301, 301, 15.0, None),
    ]
    assert_same_rows(loans_df.collect(), expected)


def test_issuance_deduplicates_loans_across_restart(spark, inbox, folder, deliver):
    loan = {"id": "1", "issue_d": "Mar-2020", "loan_amnt": "100", "funded_amnt": "0"}
    deliver(1, loan, loan, {**loan, "issue_d": "never"})
    monitors.start_issuance(spark, inbox, folder).awaitTermination()
    assert monitors.metrics_table(spark, folder).read().first().loans_issued == 1
    duplicate = {
        **loan,
        "id": "01",
        "issue_d": "MAR-2020",
        "loan_amnt": "1e2",
        "funded_amnt": "-0",
    }
    deliver(
        2,
        duplicate,
        {**loan, "loan_amnt": "300"},
        {"issue_d": "Jan-1999", "int_rate": "5%"},
    )
    monitors.start_issuance(spark, inbox, folder).awaitTermination()
    assert_same_rows(
        monitors.metrics_table(spark, folder).read().collect(),
        [
            (date(2020, 3, 1), 2, 400.0, 200.0, 0.0, None),
            (date(1999, 1, 1), 1, None, None, None, 5.0),
        ],
    )
    assert "RocksDB" in Path(folder, "checkpoint/offsets/0").read_text()
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_issuance_retries_idempotently_and_deduplicates_before_shuffle(
    spark, inbox, folder, deliver, monkeypatch
):
    first, second = (
        {"id": id, "issue_d": "Mar-2020", "loan_amnt": f"{id}00"} for id in "12"
    )
    deliver(1, first)
    monitors.start_issuance(spark, inbox, folder).awaitTermination()
    original_replace = StoredTable.replace

    def replace_and_fail(table, *args):
        original_replace(table, *args)
        raise OSError("stopped before the batch was committed")

    deliver(2, first, second)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(StoredTable, "replace", replace_and_fail)
        monitors.start_issuance(spark, inbox, folder).awaitTermination()
    deliver(3, *[second] * 300, {"id": "3", "issue_d": "Mar-2020"})
    query = monitors.start_issuance(spark, inbox, folder)
    query.awaitTermination()
    metrics = monitors.metrics_table(spark, folder).read().collect()
    assert metrics == [(date(2020, 3, 1), 3, 300.0, 150.0, None, None)]
    plan = query._jsq.explainInternal(False)
    assert not re.search("Python|Pandas|Arrow", plan)
    assert "partial_min" in plan.partition("Exchange")[2]


def test_grade_risk_uses_latest_loan_version_after_batch_failure(
    spark, inbox, folder, deliver, monkeypatch
):
    loan = {"id": "1", "funded_amnt": "100", "total_pymnt": "25"}
    deliver(
        2, {**loan, "grade": "A", "loan_status": "Current"}, {"loan_status": "Default"}
    )
    grade_risk.start_grade_risk(spark, inbox, folder).awaitTermination()
    ungraded = (None, 1, 1, 1, 0.2, 0.46, 0.0, 0.0)
    metrics = monitors.metrics_table(spark, folder)
    assert_same_rows(
        metrics.read().collect(), [("A", 1, 0, 0, 0.2, 0.46, 100.0, 9.2), ungraded]
    )

    original_replace = StoredTable.replace

    def replace_and_fail(table, *args):
        original_replace(table, *args)
        raise OSError("stopped before the batch was committed")

    deliver(3, {**loan, "grade": "B", "loan_status": "Default"})
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(StoredTable, "replace", replace_and_fail)
        grade_risk.start_grade_risk(spark, inbox, folder).awaitTermination()
    deliver(1, {**loan, "grade": "C", "loan_status": "Issued"})
    grade_risk.start_grade_risk(spark, inbox, folder).awaitTermination()
    assert_same_rows(
        metrics.read().collect(), [("B", 1, 1, 1, 1.0, 0.75, 100.0, 75.0), ungraded]
    )


def test_grade_risk_updates_incrementally_without_floating_point_drift(
    spark, inbox, folder, deliver
):
    amounts = ["1e15", "1e300", *["0.1"] * 200]
    deliver(1, *({"grade": "A", "funded_amnt": amount} for amount in amounts))
    grade_risk.start_grade_risk(spark, inbox, folder).awaitTermination()
    deliver(
        2, *({"id": id, "grade": "B", "funded_amnt": "1"} for id in ["100", "101"] * 50)
    )
    query = grade_risk.start_grade_risk(spark, inbox, folder)
    query.awaitTermination()
    versions_df = LoanVersions(spark, f"{folder}/versions").table.read("part")
    assert sorted(
        row["count"] for row in versions_df.groupBy("part").count().collect()
    ) == [2, 202]
    plan = query._jsq.explainInternal(True)
    assert "FileScan" in plan and not re.search("Python|Pandas|Arrow", plan)
    metrics_df = (
        monitors.metrics_table(spark, folder)
        .read()
        .select("grade", "n_loans", "total_ead")
    )
    assert sorted(metrics_df.collect()) == [("A", 200, 20.0), ("B", 2, 2.0)]


@pytest.fixture
def data(tmp_path):
    """Create a data directory with the smallest shared loan and census tables but no loan tape."""
    (tmp_path / "data").mkdir()
    for name in ("loans_master", *(f"census_{year}" for year in CENSUS_YEARS)):
        shutil.copy(f"{data_folder('sf0.001')}/{name}.parquet", tmp_path / "data")
    return tmp_path / "data"


@pytest.mark.parametrize(
    "plan, statement, compared",
    [
        (streams.stream_load_loans, "parse_tape_fields", 2),
        (streams.stream_score_loans, "parse_tape_fields", 2),
        (streams.stream_issuance_by_month, "stream_issuance_by_month", None),
        (streams.stream_grade_risk, "stream_grade_risk", None),
    ],
)
def test_rows_are_processed_exactly_once_as_tape_files_arrive(
    spark, data, out, plan, statement, compared
):
    tape = pq.read_table(f"{data_folder('sf0.001')}/loan_tape.parquet")
    tape_dir = "loan_tape.parquet"
    splits = np.array_split(np.arange(len(tape)), 5)
    (data / tape_dir).mkdir()
    for new_file_ids in ([0], [1], [2, 3, 4]):
        for file_id in new_file_ids:
            pq.write_table(
                tape.take(splits[file_id]), data / tape_dir / f"{file_id}.parquet"
            )
        if new_file_ids == [1]:
            os.utime(data / tape_dir / "1.parquet", (10**9, 10**9))
        with changed_settings(
            spark, {TREES_SETTING: "2", "spark.sql.shuffle.partitions": "2"}
        ):
            rows = plan(spark, str(data), out.root).collect()
        expected = duckdb_rows(str(data), sql.build_plan_sql(statement))[1]
        assert_same_rows(
            (row[:compared] for row in rows), (row[:compared] for row in expected)
        )


def test_single_file_source_allows_appends_but_rejects_directory(
    spark, data, folder, tmp_path
):
    tape = pq.read_table(f"{data_folder('sf0.001')}/loan_tape.parquet")
    for num_rows in (0, 10, 25):
        pq.write_table(tape[:num_rows], data / "loan_tape.parquet")
        actual = Inbox.of_tape(spark, str(data), folder).arrived(spark).collect()
        assert sorted(row.row_no for row in actual) == sorted(
            tape["row_no"][:num_rows].to_pylist()
        )
    (tmp_path / "loan_tape.parquet").mkdir()
    with pytest.raises(ValueError, match="follows one Parquet file"):
        Inbox.of_tape(spark, str(tmp_path), folder)


def test_reports_include_streamed_csv_loans_across_restart(spark, data, out):
    (data / "loan_tape.csv").mkdir()
    for count, name in enumerate("ba", 1):
        csv_text = (
            f"id,grade,loan_status,funded_amnt,total_pymnt\n{count},A,Default,100,40\n"
        )
        (data / "loan_tape.csv" / f"{name}.csv").write_text(csv_text)
        loans_df = streams.stream_load_loans(spark, str(data), out.root)
        assert len({row.row_no for row in loans_df.collect()}) == count
        assert (
            credit.el_by_grade(spark, out.root).first().total_expected_loss
            == 60 * count
        )


def test_csv_files_are_cleaned_independently_and_loaded_exactly_once_after_failure(
    spark, data, out, monkeypatch
):
    input_dir = data / "tape_lines.csv"
    original_append = StoredTable.append

    def append_and_fail(table, *args):
        original_append(table, *args)
        raise OSError("stopped before the batch was committed")

    input_dir.mkdir()
    out.loans().replace(make_loans_df(spark, [{"id": 0}]))
    # The malformed line and the footer are synthetic test data.
    lines = [
        "id,dti,member_id,zip_code",
        f"1,10,{2**53 + 1},999xx",
        '9,"5',
        f"2,20,{2**53 + 2},",
        "3,,,",
    ]
    (input_dir / "b 1.csv").write_text("\n".join([*lines, "3,,,999", "Total: 3"]))
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(StoredTable, "append", append_and_fail)
        streams.stream_csv_into_master(spark, str(data), out.root)
    (input_dir / "a.csv").write_text("dti,id\n7,4\n,5\n")
    (input_dir / "c.csv").write_text("dti,id\n8,6\n,7\n,8\n")
    loans_df = streams.stream_csv_into_master(spark, str(data), out.root)
    assert loans_df.columns == list(LOAN_COLUMNS)
    assert_same_rows(
        loans_df.select("id", "dti", "member_id", "zip_code").collect(),
        [
            (0, None, None, None),
            (1, 10.0, 2**53 + 1, "999"),
            (2, 20.0, 2**53 + 2, "Unk"),
            *[(3, 15.0, 2**53 + 1, prefix) for prefix in ("Unk", "999")],
            *[(id, 7.0 if id < 6 else None, None, "000") for id in range(4, 9)],
        ],
    )
    (rejected,) = read_csv(out.folder("streams/csv/batch=0/rejected_lines"))
    assert (rejected["file_path"][-7:], rejected["line_no"]) == ("b 1.csv", "3")
    assert Path(out.folder("streams/csv/el_by_grade")).is_dir()


def test_fill_rules_are_persisted_only_after_first_nonempty_batch(spark, folder):
    assert loading.load_or_fit_fill_rules(make_tape_df(spark, []), folder).medians == {}
    for dti in ("3", "8"):
        assert loading.load_or_fit_fill_rules(
            make_tape_df(spark, [{"dti": dti}]), folder
        ).medians == {"dti": 3}


def test_stream_load_loans_is_idempotent(spark, out):
    first_run = streams.stream_load_loans(
        spark, data_folder("sf0.001"), out.root
    ).collect()
    second_run = streams.stream_load_loans(
        spark, data_folder("sf0.001"), out.root
    ).collect()
    assert first_run
    assert_same_rows(second_run, first_run)
    assert (
        len(list(Path(out.folder("streams/loans/checkpoint/commits")).glob("[0-9]")))
        == 3
    )
