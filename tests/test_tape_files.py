"""Test ingestion of raw CSV loan files. All lines, including malformed ones, are synthetic."""

import random

import pytest

from loanrisk.functions.parsing import MISSING_MARKERS
from loanrisk.operators import small_tables, tape_lines
from loanrisk.operators.small_tables import literal_table
from loanrisk.plans import ingest
from loanrisk.schema import TAPE_FIELDS
from loanrisk.session import changed_settings
from loanrisk.sources import inputs, quoted_records, tape_files, text_lines
from tests.support import assert_same_rows, collect_by_key, data_folder, duckdb_rows

LINE_SCHEMA = "file_id bigint, line_no bigint, line_text string"


def reference_split_line(line):
    """Parse a CSV line into fields character by character. Return None for malformed quoting."""
    fields, state = [""], "start"
    for char in line:
        if state == "quoted":
            if char == '"':
                state = "closed"
            else:
                fields[-1] += char
        elif char == ",":
            fields, state = [*fields, ""], "start"
        elif char == '"' and state != "bare":
            fields[-1] += '"' if state == "closed" else ""
            state = "quoted"
        elif char == '"' or state == "closed":
            return None
        else:
            fields[-1] += char
            state = "bare"
    return None if state == "quoted" else fields


def reference_read_lines(lines):
    headers = {
        file_id: reference_split_line(text)
        for file_id, line_no, text in lines
        if line_no == 1 and text
    }
    for file_id, line_no, text in lines:
        if line_no == 1 or not text:
            continue
        header = headers.get(file_id)
        fields = reference_split_line(text)
        accepted = bool(header and fields and len(fields) <= len(header))
        record = dict(reversed(list(zip(header, fields)))) if accepted else {}
        values = (record.get(name) for name in TAPE_FIELDS)
        yield file_id, line_no, accepted, *(
            None if v in MISSING_MARKERS else v for v in values
        )


def number_lines(*files):
    return [
        (file_id, n, text)
        for file_id, lines in enumerate(files)
        for n, text in enumerate(lines, 1)
    ]


def test_shared_files_match_reference_parser(spark):
    data_dir = data_folder("sf0.01")
    expected = list(
        reference_read_lines(duckdb_rows(data_dir, "SELECT * FROM tape_lines")[1])
    )
    assert_same_rows(ingest.read_tape_files(spark, data_dir).collect(), expected)
    rejected = (
        ingest.rejected_tape_lines(spark, data_dir)
        .select("file_id", "line_no")
        .collect()
    )
    assert_same_rows(rejected, [row[:2] for row in expected if not row[2]])


@pytest.mark.parametrize(
    "max_rows", [1, 100], ids=["headers shuffled", "headers broadcast"]
)
def test_random_lines_match_reference_parser(spark, monkeypatch, max_rows):
    monkeypatch.setattr(small_tables, "MAX_ROWS", max_rows)
    rng = random.Random(5)
    tokens = ['"', '"', '""', ",", ",", "a", " ", "\\", "é", "NA", '"x,y"']
    random_lines = [
        "".join(rng.choices(tokens, k=rng.randrange(8))) for _ in range(1500)
    ]
    lines = number_lines(
        ["id,grade,term", None, '"' + 'long "" text, ' * 20_000 + '"', *random_lines],
        ['"grade",extra,id,grade', *random_lines],
        ['id,"grade', "1,A"],
        ["", "1,A"],
        [None, "1,A"],
    ) + [(9, 2, "1,A")]
    records_df = tape_lines.records(
        tape_lines.validate_lines(literal_table(spark, lines, LINE_SCHEMA))
    )
    assert_same_rows(records_df.collect(), reference_read_lines(lines))


def test_rejected_lines_include_rejection_reason(spark):
    lines = number_lines(["id,grade", "1,A,", '2,"A', "3"], ["", "4,B"])
    rejected_df = tape_lines.rejected_lines(
        tape_lines.validate_lines(literal_table(spark, lines, LINE_SCHEMA))
    )
    assert {row.line_text: row.fault for row in rejected_df.collect()} == {
        "1,A,": "more fields than the header",
        '2,"A': "broken quoting",
        "4,B": "no readable header",
    }


def test_file_columns_flag_loaded_columns(spark, tmp_path):
    lines_df = literal_table(
        spark, number_lines(['grade,note,"id",grade', "A"]), LINE_SCHEMA
    )
    (tmp_path / "tape_lines.csv").write_text('grade,note,"id",grade\nA')
    expected = [
        (1, "grade", True),
        (2, "note", False),
        (3, "id", True),
        (4, "grade", False),
    ]
    table_columns_df = tape_lines.file_columns(tape_lines.headers(lines_df))
    for columns_df in (
        table_columns_df,
        ingest.tape_file_columns(spark, str(tmp_path)),
    ):
        assert_same_rows(columns_df.drop("file_id").collect(), expected)


def test_line_numbers_are_continuous_across_file_splits(spark, tmp_path):
    files = {
        "a.csv": ["id,grade", *(f"{n},Ä" if n % 50 else "" for n in range(3000))],
        "b [c] 5%.csv": ["grade,id", *(f"B,{n}" for n in range(500))],
    }
    first, second = files.values()
    (tmp_path / "a.csv").write_text("\ufeff" + "\r\n".join(first), encoding="utf-8")
    (tmp_path / "b [c] 5%.csv").write_text("\n".join(second) + "\n")
    with changed_settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        validated_df = tape_files.read_checked_lines(
            spark, tape_files.list_loan_files(spark, str(tmp_path))
        )
    expected = reference_read_lines(number_lines([], first, second))
    assert_same_rows(tape_lines.records(validated_df).collect(), expected)
    tape = collect_by_key(tape_files.as_tape(validated_df), "file_id", "id")
    assert (tape[1, "7"].row_no, tape[2, "7"].row_no, len(tape)) == (
        9,
        3001 + 9,
        2940 + 500,
    )


def test_lines_are_not_shuffled_regardless_of_file_count(spark, tmp_path, monkeypatch):
    for file_id in range(1, 6):
        (tmp_path / f"{file_id}.csv").write_text(f"id\n{file_id}\n")
    captured_dfs = []
    original_checkpoint = text_lines.checkpoint
    monkeypatch.setattr(small_tables, "MAX_ROWS", 4)
    monkeypatch.setattr(
        text_lines,
        "checkpoint",
        lambda df: captured_dfs.append(df) or original_checkpoint(df),
    )
    with changed_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        validated_df = tape_files.read_checked_lines(
            spark, tape_files.list_loan_files(spark, str(tmp_path))
        )
        plans = [
            df._jdf.queryExecution().executedPlan().toString()
            for df in [*captured_dfs, validated_df]
        ]
    assert not [plan for plan in plans if "partitioning" in plan]
    assert ["regexp_extract_all" in plan for plan in plans] == [True, True, True, False]
    expected = [(n, 2 * n, str(n)) for n in range(1, 6)]
    assert_same_rows(validated_df.select("file_id", "row_no", "id").collect(), expected)


def test_multiline_mode_allows_newlines_in_quoted_fields(spark, tmp_path):
    tape_dir = tmp_path / "loan_tape.csv"
    tape_dir.mkdir()
    (tape_dir / "a.csv").write_text(
        'id,emp_title,term\n1,"two\n\n""lines"", 2", 36 months\n2,,\n'
    )
    (tape_dir / "b.csv").write_text('note,term,id\n"a\nb","c\nd",3\nx,y,4,surplus\n')
    settings = {
        tape_files.MULTILINE_SETTING: "true",
        "spark.sql.files.maxPartitionBytes": "9",
    }
    with changed_settings(spark, settings):
        tape_df = inputs.read_tape(spark, str(tmp_path)).select(
            "row_no", "id", "emp_title", "term"
        )
    expected = [
        (2, "1", 'two\n\n"lines", 2', " 36 months"),
        (5, "2", None, None),
        (7, "3", None, "c\nd"),
    ]
    assert_same_rows(tape_df.collect(), expected)


@pytest.mark.parametrize(
    "multiline, limit", [("false", 99), ("true", 10**6), ("true", 5)]
)
def test_single_and_multiline_modes_reject_malformed_lines_and_keep_subsequent_rows(
    spark, tmp_path, monkeypatch, multiline, limit
):
    monkeypatch.setattr(quoted_records, "MAX_RECORD_BYTES", limit)
    lines = [
        "id,grade",
        "1,A",
        "2,B,",
        '3,B"x',
        '4,"C"x',
        '5,"D',
        "6,E",
        '7,"F"',
        "8" + ",x" * 300,
    ]
    lines += ['9,"G', "10,A", "11,B"]
    wide_lines = ["x," * 300 + "id", "," * 300 + "12"]
    (tmp_path / "tape_lines.csv").mkdir()
    for name, file_lines in (("a", lines), ("b", wide_lines)):
        (tmp_path / "tape_lines.csv" / f"{name}.csv").write_text("\n".join(file_lines))
    with changed_settings(spark, {tape_files.MULTILINE_SETTING: multiline}):
        records = ingest.read_tape_files(spark, str(tmp_path)).collect()
    assert sorted(int(row.id) for row in records if row.accepted) == [
        1,
        6,
        7,
        10,
        11,
        12,
    ]
    assert_same_rows(records, reference_read_lines(number_lines([], lines, wide_lines)))


def test_missing_or_empty_directory_raises_file_not_found(spark, tmp_path):
    for input_dir in (tmp_path / "nowhere", tmp_path):
        with pytest.raises(FileNotFoundError):
            tape_files.list_loan_files(spark, str(input_dir))
    with pytest.raises(FileNotFoundError):
        ingest.read_tape_files(spark, str(tmp_path))
