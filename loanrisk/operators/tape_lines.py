"""Parse and validate raw CSV lines into the loan tape's string fields.

Input rows have a ``file_id``, a 1-based ``line_no`` and a ``line_text``. Line 1 is the header.
Each file is parsed using its own header, since column order and selection vary by sender.

A valid line has its raw text replaced by the tape fields. An invalid line has a ``fault`` and null
fields, and keeps its raw text.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    array_size,
    col,
    explode,
    get,
    posexplode,
    transform,
    when,
)

from loanrisk.functions.csv_text import split_line
from loanrisk.functions.numeric import nested_literal
from loanrisk.functions.parsing import parse_text
from loanrisk.operators.heavy_keys import skew_join
from loanrisk.schema import TAPE_FIELDS


def headers(lines: DataFrame) -> DataFrame:
    """Return the header line of each file."""
    return lines.filter(col("line_no") == 1).select("file_id", "line_text")


def file_columns(header_lines: DataFrame) -> DataFrame:
    """List the columns of each parseable header, with their position and an ``is_loaded`` flag."""
    columns = _parse_headers(header_lines).select(
        "*", posexplode("names").alias("index", "column_name")
    )
    name = col("column_name")
    position = col("index") + 1
    is_loaded = name.isin(*TAPE_FIELDS) & (array_position("names", name) == position)
    return columns.select(
        "file_id", position.alias("position"), name, is_loaded.alias("is_loaded")
    )


def validate_lines(lines: DataFrame) -> DataFrame:
    """Validate each data line against its file's header, skipping empty lines."""
    data_lines = lines.filter((col("line_no") != 1) & (col("line_text") != ""))
    return validate_against_headers(data_lines, headers(lines))


def validate_against_headers(
    lines: DataFrame, header_lines: DataFrame, field_names: Sequence[str] = TAPE_FIELDS
) -> DataFrame:
    """Split each line once, validate it against its file's header, and extract ``field_names``.

    Short lines are padded with nulls, and missing values become null.
    """
    target_fields = nested_literal(list(field_names), "array<string>")
    layouts = _parse_headers(header_lines).select(
        "file_id",
        array_size("names").alias("_width"),
        transform(target_fields, lambda name: array_position("names", name) - 1)
        .cast("array<int>")
        .alias("_indexes"),
    )
    text = col("line_text")
    values = col("_values")
    is_valid = col("fault").isNull()
    rejection_reason = (
        when(col("_width").isNull(), "no readable header")
        .when(values.isNull(), "broken quoting")
        .when(array_size(values) > col("_width"), "more fields than the header")
    )
    raw_fields = transform("_indexes", lambda index: get(values, index))
    validated_lines = (
        skew_join(lines, layouts, "file_id")
        .withColumn("_values", _with_pushdown_barrier(split_line(text)))
        .withColumn("fault", rejection_reason)
        .withColumn(
            "_fields",
            _with_pushdown_barrier(when(is_valid, transform(raw_fields, parse_text))),
        )
        .withColumn("line_text", when(~is_valid, text))
    )
    field_exprs = (
        f"_fields[{index}] AS {name}" for index, name in enumerate(field_names)
    )
    return validated_lines.selectExpr(*lines.columns, "fault", *field_exprs)


def records(validated_lines: DataFrame) -> DataFrame:
    """Return each line's file ID, line number, ``accepted`` flag and tape fields."""
    accepted = col("fault").isNull().alias("accepted")
    return validated_lines.select("file_id", "line_no", accepted, *TAPE_FIELDS)


def rejected_lines(validated_lines: DataFrame) -> DataFrame:
    """Return the lines that failed validation."""
    return validated_lines.dropna(subset="fault").drop(*TAPE_FIELDS)


def _parse_headers(header_lines: DataFrame) -> DataFrame:
    text = col("line_text")
    parsed = header_lines.filter(text != "").select(
        "file_id", split_line(text).alias("names")
    )
    return parsed.dropna(subset="names")


def _with_pushdown_barrier(column: Column) -> Column:
    """Wrap a column in a single-row generator to block predicate pushdown.

    Spark pushes a filter through a projection by inlining the column's expression, which here
    would split each line again for every field. It cannot inline a generator's output.
    """
    return explode(array(column))
