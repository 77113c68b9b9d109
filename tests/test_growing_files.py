"""Test incremental ingestion of appended or rewritten CSV files. All CSV lines are synthetic."""

import gzip
import os
import random
import shutil
import time
from concurrent.futures import ThreadPoolExecutor, wait
from datetime import timedelta

import pytest

from loanrisk import cli
from loanrisk.models.boosting import TREES_SETTING
from loanrisk.operators.census import census_by_zip3, census_features
from loanrisk.operators.cleaning import FillRules
from loanrisk.operators.small_tables import materialize
from loanrisk.plans import ingest, streams
from loanrisk.schema import CENSUS_YEARS
from loanrisk.session import changed_settings
from loanrisk.sources import files, text_lines
from loanrisk.sources.growing_files import RewrittenFileError, read_new_lines
from loanrisk.streaming.growing_tapes import TapeTailer
from loanrisk.streaming.inbox import Inbox
from tests.support import (
    assert_same_rows,
    data_folder,
    make_loans_df,
    make_single_area_census,
    read_csv,
    make_tape_df,
)
from tests.test_quoted_records import override_block_size


@pytest.fixture
def data(tmp_path):
    """Create a data directory with the smallest shared loan and census tables, but no tape."""
    (tmp_path / "data").mkdir()
    for name in ("loans_master", *(f"census_{year}" for year in CENSUS_YEARS)):
        shutil.copy(f"{data_folder('sf0.001')}/{name}.parquet", tmp_path / "data")
    return tmp_path / "data"


@pytest.fixture
def follower(spark, tmp_path, out):
    (tmp_path / "tapes").mkdir()
    zip3_census = materialize(
        census_by_zip3(census_features(make_single_area_census(spark)))
    )
    rules = FillRules([], {"dti": 12.0})
    output_dir = out.folder("following")
    return TapeTailer(
        str(tmp_path / "tapes"), rules, zip3_census, out.loans(), output_dir
    )


def taken(batch):
    return sorted(batch.checked.select("line_no", "id", "emp_title").collect())


@pytest.mark.parametrize(
    "start, end", [("", "\n"), ("\ufeff", "\r\n")], ids=["plain", "windows"]
)
def test_reads_each_record_exactly_once_across_partial_appends(
    spark, tmp_path, start, end
):
    rng, path = random.Random(2), tmp_path / "t.csv"
    text, expected = f"{start}id,emp_title{end}", []
    for loan_id in map(str, range(60)):
        title = "é" + "\né" * rng.choice([0, 0, 3])
        expected.append((text.count("\n") + 1, loan_id, title))
        text += f'{loan_id},"{title}"{end}' + end * (loan_id == "7")
    content = text.encode()
    checkpoints = {}
    actual = []
    mid_field_offset = content.index("\né\n".encode(), 300) + 1
    for size in (
        5,
        mid_field_offset,
        mid_field_offset + 1,
        len(content) - 1,
        len(content),
    ):
        path.write_bytes(content[:size])
        with override_block_size(spark, 150):
            batch = read_new_lines(spark, str(path), checkpoints, multiline=True)
        checkpoints = batch.marks
        actual = actual + taken(batch)
        assert actual == expected[: len(actual)]
        assert (checkpoints["t.csv"].waiting > 0) == (size < len(content))
    assert actual == expected
    assert read_new_lines(spark, str(path), checkpoints, multiline=True) is None


def test_rejects_rewrites_but_allows_removal_of_loaded_file(spark, tmp_path):
    path = tmp_path / "t.csv"
    lines = [f"{n}\r\n" for n in ("id", *range(1, 90))]
    path.write_text("".join(lines))
    checkpoints = read_new_lines(spark, str(tmp_path), {}).marks
    rewrites = [
        [*lines[:40], "99\r\n", *lines[41:], "90\r\n"],
        [*lines[:40], lines[41], lines[40], *lines[42:]],
        [line.replace("\r", "") for line in lines] + ["90\n"] * 50,
        lines[:-1],
        [],
    ]
    for rewritten_lines in rewrites:
        path.write_text("".join(rewritten_lines))
        with override_block_size(spark, 100), pytest.raises(
            RewrittenFileError, match="t.csv"
        ):
            read_new_lines(spark, str(tmp_path), checkpoints)
    (tmp_path / "cleared").mkdir()
    assert read_new_lines(spark, str(tmp_path / "cleared"), checkpoints) is None


def test_unterminated_records_are_read_after_idle_timeout(spark, tmp_path):
    path = tmp_path / "t.csv"
    options = {"multiline": True, "whole_after": timedelta(hours=1)}
    path.write_text('id,emp_title\n1,a\n2,"cut\n3,c')
    (tmp_path / "z.csv.gz").write_bytes(gzip.compress(b"id\n\n\n\n\n9"))
    batch = read_new_lines(spark, str(tmp_path), {}, **options)
    assert taken(batch) == [(2, "1", "a"), (6, "9", None)]
    os.utime(path, (10**9, 10**9))
    batch = read_new_lines(spark, str(tmp_path), batch.marks, **options)
    assert taken(batch) == [(3, None, None), (4, "3", "c")]
    path.write_text(path.read_text() + "\r\n4,d\n")
    assert taken(read_new_lines(spark, str(tmp_path), batch.marks, **options)) == [
        (5, "4", "d")
    ]


def test_line_written_during_scan_is_deferred(spark, tmp_path, monkeypatch):
    path = tmp_path / "t.csv"
    original_scan = text_lines.scan
    path.write_text("id\n1\n")

    def scan_while_writing(*args):
        path.write_text("id\n1\n2\n3")
        return original_scan(*args)

    with monkeypatch.context() as patch:
        patch.setattr(text_lines, "scan", scan_while_writing)
        first_batch = read_new_lines(spark, str(path), {})
    path.write_text("id\n1\n2\n34\n")
    second_batch = read_new_lines(spark, str(path), first_batch.marks)
    assert [row.id for row in taken(first_batch) + taken(second_batch)] == [
        "1",
        "2",
        "34",
    ]


def test_tailer_loads_exactly_once_after_failure_and_reports_pending_and_rejected_lines(
    spark, tmp_path, follower, monkeypatch
):
    first_path = tmp_path / "tapes/b.csv"
    second_path = tmp_path / "tapes/a.csv"
    assert (follower.run(), follower.read().count()) == (0, 0)
    first_path.write_text('id,dti,zip_code\n1,,047xx\n9,"5\nTotal\n2,3')
    assert follower.run() == 1
    (pending,) = read_csv(f"{follower.folder}/run=1/waiting_lines")
    (rejected,) = read_csv(f"{follower.folder}/run=1/rejected_lines")
    assert (pending["file_name"], pending["line_no"], rejected["line_no"]) == (
        "b.csv",
        "5",
        "3",
    )

    first_path.write_text(first_path.read_text() + "0,999xx\n1,,047xx\n")
    second_path.write_text("dti,id\n7,4\n")
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(files, "write_text", lambda *_: 1 / 0)
        follower.run()
    assert [follower.run(), follower.run()] == [3, 0]
    columns = (
        "file_name",
        "file_id",
        "line_no",
        "run_no",
        "id",
        "dti",
        "housing_cost_2024",
    )
    expected = [
        ("b.csv", 1, 2, 1, 1, 12.0, 900.0),
        ("b.csv", 1, 5, 2, 2, 30.0, None),
        ("b.csv", 1, 6, 2, 1, 12.0, 900.0),
        ("a.csv", 2, 2, 2, 4, 7.0, None),
    ]
    assert_same_rows(follower.read().select(*columns).collect(), expected)
    assert spark.newSession().table("loans_master").count() == 4

    metadata_before = follower.table.describe()
    first_path.write_text(first_path.read_text() + "5\n")
    second_path.write_text("dti,id\n8,4\n1,6\n")
    with pytest.raises(RewrittenFileError, match="a.csv"):
        follower.run()
    assert follower.table.describe() == metadata_before


def test_tailer_runs_as_streaming_query(tmp_path, follower):
    (tmp_path / "tapes/t.csv").write_text("id\n")
    query = follower.start("1 second")
    try:
        for count in (1, 2):
            with (tmp_path / "tapes/t.csv").open("a") as file:
                file.write(f"{count}\n")
            deadline = time.monotonic() + 120
            while follower.read().count() < count:
                assert not query.awaitTermination(0.5) and time.monotonic() < deadline
    finally:
        query.stop()
    assert sorted(row.id for row in follower.read().collect()) == [1, 2]


def test_fits_fill_rules_on_tape_and_zero_fills_zip_only_if_column_is_missing(
    spark, data, out
):
    training_rows = [
        {"dti": "10", "zip_code": "111xx"},
        {"dti": "20", "zip_code": "222xx"},
    ]
    make_tape_df(spark, training_rows).write.parquet(str(data / "loan_tape.parquet"))
    (data / "tape_lines.csv").mkdir()
    (data / "tape_lines.csv/a.csv").write_text("id,zip_code,grade\n1,,A\n")
    (data / "tape_lines.csv/b.csv").write_text("id,dti\n2,1\n")
    loans = streams.tail_tape_files(spark, str(data), out.root)
    actual = loans.select("id", "dti", "zip_code", "grade").collect()
    assert_same_rows(actual, [(1, 15.0, "Unk", None), (2, 1.0, "000", None)])


@pytest.mark.parametrize(
    "plan, counted",
    [
        (streams.stream_load_loans, "count(*)"),
        (streams.stream_score_loans, "count(*)"),
        (streams.stream_issuance_by_month, "sum(loans_issued)"),
        (streams.stream_grade_risk, "sum(n_loans)"),
        (ingest.append_tape_to_master, "sum(rows_after)"),
    ],
)
def test_plans_ingest_appended_rows_without_duplicates(spark, data, out, plan, counted):
    def run_plan(loan_ids):
        lines = "".join(f'{loan_id},A,Mar-2020,"two\nlines"\n' for loan_id in loan_ids)
        (data / "loan_tape.csv").write_text(f"id,grade,issue_d,emp_title\n{lines}")
        with changed_settings(
            spark, {TREES_SETTING: "2", "spark.sql.shuffle.partitions": "2"}
        ):
            return plan(spark, str(data), out.root).selectExpr(counted).first()[0]

    out.loans().replace(make_loans_df(spark, []))
    assert [run_plan("12"), run_plan("12345")] == [2, 5]
    with pytest.raises(RewrittenFileError):
        run_plan("193456")


def test_whole_file_stream_rejects_append_to_loaded_file(spark, data, out):
    (data / "tape_lines.csv").mkdir()
    (data / "tape_lines.csv/a.csv").write_text("id\n1\n")
    out.loans().replace(make_loans_df(spark, []))
    assert streams.stream_csv_into_master(spark, str(data), out.root).count() == 1
    (data / "tape_lines.csv/a.csv").write_text("id\n1\n2\n")
    with pytest.raises(RewrittenFileError):
        streams.stream_csv_into_master(spark, str(data), out.root)


def run_stream_until_failure(spark, cli_args, steps):
    """Run a stream, apply each action once its condition holds, and return the stream's error."""
    deadline = time.monotonic() + 240
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(cli.main, ["watch", *cli_args, "--every", "1"])
        try:
            for condition, action in steps:
                while not (wait([future], 0.5).done or condition()):
                    assert time.monotonic() < deadline
                action()
            return future.exception(deadline - time.monotonic())
        finally:
            for query in spark.streams.active:
                query.stop()


def write_at(path, offset, text):
    with path.open("r+") as file:
        file.seek(offset)
        file.write(text)


def test_running_stream_ingests_appends_and_fails_on_rewrite(spark, data, out):
    tape_path = data / "loan_tape.csv"
    table = out.loans()
    tape_path.write_text("id\n1\n2\n")
    table.replace(make_loans_df(spark, []))
    steps = [
        (
            lambda: table.read().count() == 2,
            lambda: write_at(tape_path, 7, "3\n4\n5\n"),
        ),
        (lambda: table.read().count() == 5, lambda: write_at(tape_path, 3, "9")),
    ]
    cli_args = ["stream_load_loans", "--data", str(data), "--out", out.root]
    assert isinstance(
        run_stream_until_failure(spark, cli_args, steps), RewrittenFileError
    )
    assert sorted(row.id for row in table.read().collect()) == [1, 2, 3, 4, 5]


def test_running_whole_file_stream_fails_on_append_to_loaded_file(spark, data, out):
    (data / "tape_lines.csv").mkdir()
    tape_path = data / "tape_lines.csv/a.csv"
    table = out.loans()
    tape_path.write_text("id\n1\n")
    table.replace(make_loans_df(spark, []))
    steps = [(table.deliveries, lambda: write_at(tape_path, 5, "2\n"))]
    cli_args = ["stream_csv_into_master", "--data", str(data), "--out", out.root]
    assert isinstance(
        run_stream_until_failure(spark, cli_args, steps), RewrittenFileError
    )
    assert table.read().count() == 1


@pytest.mark.parametrize("stopped_at", ["write_text", "hand_over"])
def test_new_rows_are_not_visible_to_stream_before_commit(
    spark, data, out, monkeypatch, stopped_at
):
    tape_path = data / "loan_tape.csv"
    tape_path.write_text("id\n1\n2\n")
    inbox = Inbox.of_tape(spark, str(data), out.root)
    write_at(tape_path, 7, "3\n4\n5\n")
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(files, stopped_at, lambda *_: 1 / 0)
        Inbox.of_tape(spark, str(data), out.root)
    assert inbox.arrived(spark).count() == 2
    Inbox.of_tape(spark, str(data), out.root)
    assert sorted(row.id for row in inbox.arrived(spark).collect()) == list("12345")
