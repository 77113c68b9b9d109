"""Tests for multiline records read in small blocks. All lines, malformed or not, are synthetic."""

import csv
import random

import pytest
from pyspark.sql.functions import spark_partition_id

from loanrisk.plans import ingest
from loanrisk.session import changed_settings
from loanrisk.sources import files, quoted_records, tape_files, text_lines
from tests.support import assert_same_rows, read_csv
from tests.test_tape_files import reference_split_line

FIELDS = ("a", "b", "c")


def override_block_size(spark, size_bytes):
    """Return a context manager that sets the input split size to `size_bytes`."""
    return changed_settings(
        spark, {"spark.sql.files.maxPartitionBytes": str(size_bytes)}
    )


def reference_records(text, max_record_bytes):
    """Yield each record after the header using a sequential parser with backtracking."""
    lines, first, record_no, orphan_quote_line = (
        text.removesuffix("\n").split("\n"),
        1,
        0,
        0,
    )

    def join_lines(last):
        return "\n".join(lines[first : last + 1]).removesuffix("\r")

    while first < len(lines):
        last = first
        while (
            last + 1 < len(lines)
            and reference_split_line(join_lines(last) + 'x"') is not None
        ):
            last += 1
        record_bytes = len("\n".join(lines[first : last + 1]).encode()) + 1
        if reference_split_line(join_lines(last)) is None or first == orphan_quote_line:
            last = first
        elif record_bytes > max_record_bytes:
            last, orphan_quote_line = first, max(orphan_quote_line, last)
        if join_lines(last):
            record_no, values = record_no + 1, reference_split_line(join_lines(last))
            is_valid = values is not None and len(values) <= len(FIELDS)
            fields = [value or None for value in values] if is_valid else []
            yield record_no, first + 1, last + 1, is_valid, *(fields + [None] * 3)[:3]
        first = last + 1


@pytest.mark.parametrize("block, limit", [(10**6, 10**6), (173, 10**6), (131, 24)])
def test_records_match_sequential_parser_for_any_block_size(
    spark, tmp_path, monkeypatch, block, limit
):
    monkeypatch.setattr(quoted_records, "MAX_RECORD_BYTES", limit)
    rng = random.Random(block)
    sample_lines = [
        '"',
        '",x',
        'x,"',
        '","',
        'x"',
        'x",y',
        '"y',
        '1,"y',
        'x","y',
        '""',
        '"q",z',
        'a"b',
    ]
    sample_lines += [
        "",
        "\r",
        "é,2",
        "1,2,3",
        "1,2,3,4",
        'say ""so""',
        '"\r',
        "long " * 9,
    ]
    texts = [
        "\n".join(["a,b,c", *rng.choices(sample_lines, k=700), ""]),
        "\n".join(
            [
                "a,b,c\r",
                *['"'] * 301,
                '1,"open',
                *["within"] * 90,
                'closed",3',
                '"',
                "x",
            ]
        ),
    ]
    for index, text in enumerate(texts):
        (tmp_path / f"{index}.csv").write_bytes(text.encode())
    with override_block_size(spark, block):
        input_files = tape_files.list_loan_files(spark, str(tmp_path))
        validated_df = tape_files.read_checked_lines(
            spark, input_files, multiline=True, fields=FIELDS
        )
    select_exprs = (
        "file_id",
        "record_no",
        "line_no",
        "last_line",
        "fault IS NULL",
        *FIELDS,
    )
    expected = [
        (n, *row)
        for n, content in enumerate(texts, 1)
        for row in reference_records(content, limit)
    ]
    assert sum(row[3] > row[2] for row in expected) > 150
    assert_same_rows(validated_df.selectExpr(*select_exprs).collect(), expected)


def test_large_file_is_split_across_tasks_and_round_trips(
    spark, tmp_path, out, monkeypatch
):
    rng = random.Random(1)
    fragments = [
        "\n",
        "\r\n",
        "\r",
        '"',
        ",",
        "\\",
        " ",
        "ü𝔁",
        '\n7,"looks like a record"\n',
        "text",
    ]
    rows = [
        ("x" + "".join(rng.choices(fragments, k=n % 12)), str(n)) for n in range(3000)
    ]
    rows[500] = ("line\n" * 5000, "500")
    with (tmp_path / "loan_tape.csv").open("w", newline="", encoding="utf-8") as file:
        csv.writer(file).writerows([("borrower_note", "id"), *rows])
        file.write('broken"quote,1\n"two\nlines",2,surplus\nNA,3000\n')
    checkpoints = []
    checkpoint = text_lines.checkpoint
    monkeypatch.setattr(
        text_lines,
        "checkpoint",
        lambda df: checkpoints.append(checkpoint(df)) or checkpoints[-1],
    )
    with override_block_size(spark, 10_000):
        records = ingest.read_multiline_tape(spark, str(tmp_path), out.root)
    expected, line = [], 1
    for record_no, (note, loan_id) in enumerate(rows, 1):
        expected.append(
            (record_no, line + 1, line := line + 1 + note.count("\n"), note, loan_id)
        )
    expected.append((3003, line + 4, line + 4, None, "3000"))
    assert_same_rows(records.select(records.columns[:5]).collect(), expected)
    rejected = read_csv(out.folder("load/rejected_lines"))
    assert [int(row["line_no"]) for row in rejected] == [line + 1, line + 2]
    for table in checkpoints:
        partition_sizes = [
            row["count"]
            for row in table.groupBy(spark_partition_id()).count().collect()
        ]
        assert max(partition_sizes) < 0.3 * sum(partition_sizes)


def test_file_without_multiline_fields_is_not_shuffled(spark, tmp_path):
    (tmp_path / "plain.csv").write_text('id,grade\n"1","A"\n2,"cut\n3,C\n')
    (file,) = tape_files.list_loan_files(spark, str(tmp_path))
    lines = text_lines.assign_row_numbers(
        quoted_records.with_quote_roles(text_lines.scan(spark, {1: file}))
    )
    quote_scan = quoted_records.QuoteScan(lines.rows, lines.blocks)
    assert quote_scan.left_open == {1: 3}
    assert (
        "partitioning"
        not in quote_scan.records()._jdf.queryExecution().executedPlan().toString()
    )


def test_missing_file_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        ingest.read_multiline_tape(spark, str(tmp_path))


def test_blocks_of_same_file_are_assembled_in_separate_partitions(spark, tmp_path):
    path = tmp_path / "notes.csv"
    path.write_text("id,note\n" + "".join(f'{n},"first\nsecond"\n' for n in range(400)))
    with override_block_size(spark, 500):
        scanned = text_lines.scan(
            spark, dict(enumerate(files.list_files(spark, str(path)), 1))
        )
        lines = text_lines.assign_row_numbers(quoted_records.with_quote_roles(scanned))
    records = quoted_records.QuoteScan(lines.rows, lines.blocks).records()
    assignments = records.select(spark_partition_id(), "block").collect()
    assert len(assignments) == 401
    assert (
        len({partition for partition, _ in assignments})
        == len(set(assignments))
        == len(lines.blocks[1])
        > 12
    )
