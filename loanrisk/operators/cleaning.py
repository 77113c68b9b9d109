"""Transform the raw loan tape into loan table rows: validate, parse, impute and enrich.

Imputation needs statistics over the whole tape, which are fitted first as ``FillRules``. All
other steps are row-level, so batch and streaming loads share them.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    create_map,
    explode,
    floor,
    lit,
    map_from_entries,
    months_between,
    struct,
    try_divide,
    try_element_at,
    when,
)

from loanrisk.concurrency import run_together
from loanrisk.functions import parsing
from loanrisk.functions.titles import standard_title
from loanrisk.operators.census import PREFIX_LENGTH
from loanrisk.operators.quantiles import (
    exact_quantiles,
    quantile_values,
    quantiles_by_measure,
)
from loanrisk.operators.segments import combine_reports
from loanrisk.operators.small_tables import prepare_lookup
from loanrisk.schema import CENSUS_MEASURES, LOAN_TYPES, TAPE_FIELDS, UNKNOWN

# Columns with a higher null fraction are too sparse to impute and are set to null entirely.
MAX_NULL_SHARE = 0.5

# Placeholder ZIP prefix for all loans when the tape's ZIP column is too sparse to keep.
NO_ZIP_PREFIX = "000"

NUMERIC_COLUMNS = tuple(
    name for name, dtype in LOAN_TYPES.items() if dtype in ("double", "bigint")
)

_TYPE_PARSERS = {
    "bigint": parsing.parse_identifier,
    "double": parsing.parse_number,
    "date": parsing.parse_month,
    "string": parsing.parse_text,
}
_FIELD_PARSERS = {
    "int_rate": parsing.parse_percent,
    "revol_util": parsing.parse_percent,
    "emp_length": parsing.parse_tenure,
}


def is_loan_row() -> Column:
    """Check for a valid id, which excludes footers, repeated headers and other malformed rows."""
    return parsing.is_identifier(col("id"))


def observe_dropped_rows(tape: DataFrame, observation: Observation | None) -> DataFrame:
    """Observe ``dropped_rows``, the number of rows ``parse_tape`` drops, on the next action."""
    dropped_count = (count("*") - count_if(is_loan_row())).alias("dropped_rows")
    return tape.observe(observation, dropped_count) if observation else tape


def parse_tape(
    tape: DataFrame, passthrough_cols: Sequence[str] = ("row_no",)
) -> DataFrame:
    """Parse loan rows to typed columns, keeping ``passthrough_cols``. Missing fields are null."""
    input_cols = set(tape.columns)

    def parse_field(name: str) -> Column:
        text = col(name) if name in input_cols else lit(None).cast("string")
        return _FIELD_PARSERS.get(name, _TYPE_PARSERS[LOAN_TYPES[name]])(text).alias(
            name
        )

    history_months = months_between("issue_d", "earliest_cr_line")
    return (
        tape.filter(is_loan_row())
        .select(*passthrough_cols, *map(parse_field, TAPE_FIELDS))
        .withColumn("credit_history_months", when(history_months >= 0, history_months))
        .select(*passthrough_cols, *LOAN_TYPES)
    )


def with_standard_titles(df: DataFrame) -> DataFrame:
    """Standardize the job titles in ``emp_title``."""
    return df.withColumn("emp_title", standard_title(col("emp_title")))


def column_profile(parsed: DataFrame) -> DataFrame:
    """Profile each loan column: null count, whether it is too sparse, and its median if kept."""
    count_map = create_map(
        *(expr for name in LOAN_TYPES for expr in (lit(name), count(name)))
    )
    counts = parsed.agg(count("*").alias("n_rows"), count_map.alias("filled")).select(
        "n_rows", explode("filled").alias("measure", "n_values")
    )
    medians = quantiles_by_measure(parsed, [], NUMERIC_COLUMNS, {"median": 0.5})
    null_count = col("n_rows") - col("n_values")
    is_dropped = null_count > col("n_rows") * MAX_NULL_SHARE
    return combine_reports(["measure"], counts, medians).select(
        col("measure").alias("column_name"),
        "n_rows",
        null_count.alias("null_count"),
        try_divide(null_count, "n_rows").alias("null_share"),
        is_dropped.alias("dropped"),
        when(~is_dropped, col("median")).alias("median_value"),
    )


@dataclass(frozen=True)
class FillRules:
    """Imputation rules: sparse columns to null out and medians for the other numeric columns."""

    emptied: list[str]
    medians: dict[str, float | int]

    @classmethod
    def fit(cls, parsed: DataFrame) -> "FillRules":
        """Fit the imputation rules on all rows of a parsed tape."""
        profile = {row.column_name: row for row in column_profile(parsed).collect()}
        medians = {
            name: profile[name].median_value
            for name in NUMERIC_COLUMNS
            if name != "id" and profile[name].median_value is not None
        }
        if "member_id" in medians:
            # The profile's median is a double, which cannot represent every 64-bit integer.
            medians["member_id"] = math.floor(
                *quantile_values(parsed, "member_id", [0.5])
            )
        return cls([name for name in LOAN_TYPES if profile[name].dropped], medians)

    def apply(self, parsed: DataFrame) -> DataFrame:
        """Null out sparse columns, impute other non-date columns and truncate ZIPs to a prefix."""
        columns = {
            name: coalesce(name, lit(value)) for name, value in self.medians.items()
        }
        for name, dtype in LOAN_TYPES.items():
            if name in self.emptied:
                columns[name] = lit(NO_ZIP_PREFIX if name == "zip_code" else None).cast(
                    dtype
                )
            elif dtype == "string":
                columns[name] = coalesce(name, lit(UNKNOWN))
        columns["zip_code"] = columns["zip_code"].substr(1, PREFIX_LENGTH)
        return parsed.withColumns(columns)


def impute_by_group(parsed: DataFrame, key: str) -> DataFrame:
    """Apply the ``FillRules`` logic to each group independently. ``key`` must be non-null."""
    n_rows = count("*")
    is_kept = [
        (n_rows - count(name) <= n_rows * MAX_NULL_SHARE).alias(name)
        for name in LOAN_TYPES
    ]
    double_cols = [name for name, dtype in LOAN_TYPES.items() if dtype == "double"]
    medians, member_id_medians = run_together(
        parsed.sparkSession,
        [
            lambda: quantiles_by_measure(parsed, [key], double_cols, {"median": 0.5}),
            lambda: exact_quantiles(parsed, [key], "member_id", {"_member": 0.5}),
        ],
    )
    median_map = map_from_entries(collect_list(struct("measure", "median"))).alias(
        "_medians"
    )
    rules = (
        parsed.groupBy(key)
        .agg(struct(*is_kept).alias("_is_kept"))
        .join(medians.groupBy(key).agg(median_map), key, "left")
        .join(member_id_medians, key, "left")
    )
    fill_values = {name: try_element_at("_medians", lit(name)) for name in double_cols}
    fill_values |= {
        name: lit(UNKNOWN) for name, dtype in LOAN_TYPES.items() if dtype == "string"
    }
    fill_values["member_id"] = floor("_member").cast("bigint")
    columns = {
        name: when(
            col("_is_kept")[name], coalesce(name, fill_values.get(name, lit(None)))
        )
        for name in LOAN_TYPES
    }
    prefix = columns["zip_code"].substr(1, PREFIX_LENGTH)
    columns["zip_code"] = coalesce(prefix, lit(NO_ZIP_PREFIX))
    return (
        parsed.join(prepare_lookup(rules), key)
        .withColumns(columns)
        .select(parsed.columns)
    )


def with_census(loans: DataFrame, zip3_features: DataFrame) -> DataFrame:
    """Left join the ``census_by_zip3`` features, which are null for unmatched ZIP prefixes."""
    lookup = prepare_lookup(zip3_features.select("zip_code", *CENSUS_MEASURES))
    return loans.join(lookup, "zip_code", "left").select(
        *loans.columns, *CENSUS_MEASURES
    )
