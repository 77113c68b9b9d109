"""Read a directory of CSV loan files of any size as validated lines or as a loan tape."""

import logging
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    min_by,
    monotonically_increasing_id,
    substring_index,
    timestamp_micros,
)

from loanrisk.operators.small_tables import materialize
from loanrisk.operators.tape_lines import validate_against_headers, rejected_lines
from loanrisk.schema import TAPE_FIELDS
from loanrisk.sources import exports, files, text_lines
from loanrisk.sources.quoted_records import QuoteScan, with_quote_roles
from loanrisk.sources.text_lines import (
    assign_row_numbers,
    join_metadata,
    strip_carriage_return,
)

# 'true' or 'false': whether quoted fields in the CSV loan files may contain line breaks.
MULTILINE_SETTING = "spark.loanrisk.tape.multiline"

_log = logging.getLogger(__name__)


def is_multiline(spark: SparkSession, table_name: str) -> bool:
    """Return whether records may span lines. Unless configured, true only for ``loan_tape``."""
    return (
        spark.conf.get(MULTILINE_SETTING, str(table_name == "loan_tape")).lower()
        == "true"
    )


def list_loan_files(spark: SparkSession, path: str) -> list[files.FileInfo]:
    """Return a sorted list of the non-empty files at a path. Raise if there are none."""
    loan_files = files.list_files(spark, path) if files.exists(spark, path) else []
    if not loan_files:
        raise FileNotFoundError(f"No loan files at {path}")
    return loan_files


def read_headers(
    spark: SparkSession, loan_files: Sequence[files.FileInfo]
) -> DataFrame:
    """Return each file's ``file_id`` (1-based, in input order) and header ``line_text``."""
    groups = text_lines.groups(dict(enumerate(loan_files, 1)))
    return reduce(
        DataFrame.union,
        (collect_first_lines(text_lines.scan(spark, group)) for group in groups),
    )


def read_checked_lines(
    spark: SparkSession,
    loan_files: Sequence[files.FileInfo],
    multiline: bool = False,
    fields: Sequence[str] = TAPE_FIELDS,
) -> DataFrame:
    """Parse and validate UTF-8 files once, checkpointing the lines to the shared directory.

    ``file_id`` numbers the files, ``line_no`` the lines within a file and ``row_no`` the lines
    across all files, each from 1. ``received_at`` is the modification time of ``file_path``.

    If ``multiline``, quoted fields may contain line breaks, which are preserved. Each row is then a
    record spanning ``line_no`` to ``last_line``, and ``record_no`` numbers those after the header.
    """
    dfs, total_lines = [], 0
    for group in text_lines.groups(dict(enumerate(loan_files, 1))):
        raw_df = text_lines.scan(spark, group).drop("block_end")
        if multiline:
            lines = assign_row_numbers(with_quote_roles(raw_df))
            records = filter_data_lines(QuoteScan(lines.rows, lines.blocks).records())
            records = records.withColumn("place", monotonically_increasing_id())
            headers = collect_first_lines(lines.rows, "line_no")
            validated_df = assign_row_numbers(
                validate_against_headers(records, headers, fields), "record_no"
            ).rows
        else:
            stripped_df = _without_line_ends(raw_df).withColumn(
                "is_blank", col("line_text") == ""
            )
            lines = assign_row_numbers(
                validate_against_headers(
                    stripped_df, collect_first_lines(raw_df), fields
                )
            )
            validated_df = lines.rows.filter("line_no > 1 AND NOT is_blank").drop(
                "is_blank"
            )
        row_offsets = {}
        for file_id in group:
            row_offsets[file_id], total_lines = (
                total_lines,
                total_lines + lines.counts.get(file_id, 0),
            )
        dfs.append(with_source_metadata(validated_df, group, row_offsets))
    return reduce(DataFrame.union, dfs)


def collect_first_lines(lines: DataFrame, order_col: str = "place") -> DataFrame:
    """Eagerly compute the first ``line_text`` of each file."""
    first_line = strip_carriage_return(min_by("line_text", order_col)).alias(
        "line_text"
    )
    return materialize(
        lines.filter(col("block") == 0).groupBy("file_id").agg(first_line)
    )


def filter_data_lines(lines: DataFrame) -> DataFrame:
    """Strip line endings from numbered lines or records, and drop headers and blank lines."""
    return _without_line_ends(lines).filter("line_no > 1 AND line_text != ''")


def with_source_metadata(
    validated_df: DataFrame,
    group: Mapping[int, files.FileInfo],
    row_offsets: Mapping[int, int],
) -> DataFrame:
    """Add ``file_path``, ``received_at`` and ``row_no`` (``line_no`` plus the file's offset)."""
    metadata = (
        (fid, file.path, file.modified, row_offsets[fid]) for fid, file in group.items()
    )
    schema = "file_id bigint, file_path string, received_at bigint, row_no bigint"
    return join_metadata(validated_df.drop("block"), metadata, schema).withColumns(
        {
            "received_at": timestamp_micros("received_at"),
            "row_no": col("row_no") + col("line_no"),
        }
    )


def accepted(validated_df: DataFrame, report_dir: str | None = None) -> DataFrame:
    """Return the lines that passed validation.

    Log the number of rejected lines, and write them to ``report_dir`` if it is given.
    """
    rejected_df = rejected_lines(validated_df).select(
        "file_id", "line_no", "fault", "line_text", "file_path"
    )
    if count := rejected_df.count():
        _log.warning("Set aside %d malformed lines of the loan files", count)
    if report_dir:
        exports.write_report(rejected_df, report_dir, "rejected_lines")
    return validated_df.filter(col("fault").isNull())


def as_tape(validated_df: DataFrame, report_dir: str | None = None) -> DataFrame:
    """Return the valid lines with the loan tape columns, ``file_name`` and ``line_no``."""
    file_name = substring_index("file_path", "/", -1).alias("file_name")
    valid_df = accepted(validated_df, report_dir)
    return valid_df.select(
        "row_no", "file_id", "received_at", *TAPE_FIELDS, file_name, "line_no"
    )


def _without_line_ends(lines: DataFrame) -> DataFrame:
    return lines.withColumn("line_text", strip_carriage_return(col("line_text")))
