"""Parse raw text fields into typed values. Unparseable values become null."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    get,
    instr,
    lit,
    lower,
    make_date,
    regexp_extract,
    replace,
    when,
)

# Strings that upstream sources use for missing values.
MISSING_MARKERS = ("", "n/a", "N/A", "NA", "NULL", "null", "NaN", "nan", "None")
UNDER_ONE_YEAR = "< 1 year"

# Spark's casts are too permissive on their own: they accept '14d', 'Infinity' and ' 123'.
_IDENTIFIER = r"\A[0-9]{1,18}\z"
_DECIMAL = r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
_MONTHS = "jan|feb|mar|apr|may|jun|jul|aug|sep|oct|nov|dec"
_MONTH_AND_YEAR = rf"\A(?i:{_MONTHS})-(?!0000)[0-9]{{4}}\z"


def parse_text(text: Column) -> Column:
    """Replace missing-value markers with null, leaving other text unchanged."""
    return when(~text.isin(*MISSING_MARKERS), text)


def is_identifier(text: Column) -> Column:
    """Check whether the text consists of 1 to 18 digits, so that it fits in a bigint."""
    return text.rlike(_IDENTIFIER)


def parse_identifier(text: Column) -> Column:
    """Parse a loan or member id as a bigint."""
    return when(is_identifier(text), text).cast("bigint")


def parse_number(text: Column) -> Column:
    """Parse a finite decimal number such as '+11', '.5' or ' 7.5E4'."""
    value = when(text.rlike(_DECIMAL), text).cast("double")
    # A huge exponent overflows to infinity. Filtering a single-element array catches that without
    # parsing twice, and stops codegen fusing twenty parsers into a method too large to JIT-compile.
    return get(F.filter(array(value), lambda number: F.abs(number) < math.inf), 0)


def parse_percent(text: Column) -> Column:
    """Parse a percentage with an optional '%' sign, keeping it in percent units."""
    return parse_number(replace(text, lit("%")))


def parse_tenure(text: Column) -> Column:
    """Parse employment length such as '< 1 year', '3 years' or '10+ years' into whole years."""
    first_digits = regexp_extract(text, "[0-9]+", 0)
    return parse_number(when(text == UNDER_ONE_YEAR, "0").otherwise(first_digits))


def parse_month(text: Column) -> Column:
    """Parse a month such as 'Dec-2018' (case-insensitive) into the date of its first day."""
    # Each entry in _MONTHS spans four characters, so its offset gives the month number.
    month = (instr(lit(_MONTHS), lower(text.substr(1, 3))) + 3) / 4
    first_day = make_date(text.substr(5, 4).try_cast("int"), month.cast("int"), lit(1))
    return when(text.rlike(_MONTH_AND_YEAR), first_day)
