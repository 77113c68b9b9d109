"""Strict parsing of a single CSV line.

Spark's CSV reader repairs malformed quoting and applies one header to all files. Loan files have
varying schemas, and malformed lines must be quarantined rather than parsed permissively.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    transform,
    when,
)

# Possessive quantifiers never backtrack, so a line of any length matches in a single pass.
_FIELD = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
COMPLETE_LINE_PATTERN = rf"{_FIELD}(?:,{_FIELD})*+"
INCOMPLETE_LINE_PATTERN = rf'(?:{_FIELD},)*+"(?:[^"]++|"")*+'
_FIELD_AND_COMMA = rf"({_FIELD}),"


def split_line(line: Column) -> Column:
    """Split a CSV line into unquoted fields, or return null if its quoting is malformed.

    Quotes may only enclose a whole field, and embedded quotes are escaped by doubling.
    """
    quoted_fields = regexp_extract_all(concat(line, lit(",")), lit(_FIELD_AND_COMMA))
    return when(~line.contains('"'), split(line, ",")).when(
        line.rlike(rf"\A{COMPLETE_LINE_PATTERN}\z"), transform(quoted_fields, _unquote)
    )


def _unquote(field: Column) -> Column:
    content = field.substr(lit(2), length(field) - 2)
    unquoted = replace(content, lit('""'), lit('"'))
    return when(field.startswith('"'), unquoted).otherwise(field)
