"""Helpers for grouped reports: multi-dimension grouping, percentages, totals and rankings."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    desc_nulls_last,
    explode,
    grouping,
    lit,
    row_number,
    when,
)

from loanrisk.functions.loans import dimension
from loanrisk.functions.numeric import percent
from loanrisk.operators.small_tables import literal_table

SEGMENT_KEYS = ("dimension", "segment")


def unpivot(
    df: DataFrame, columns: Mapping[str, Column], name_col: str, value_col: str
) -> DataFrame:
    """Unpivot ``columns`` into name/value rows, keeping all existing columns.

    Spark pipelines the expanded rows into a downstream aggregation, so only one scan is needed.
    """
    aliased_cols = [column.alias(label) for label, column in columns.items()]
    return df.unpivot(df.columns, aliased_cols, name_col, value_col)


def unpivot_dimensions(df: DataFrame, *dimensions: str) -> DataFrame:
    """Unpivot dimensions into ``SEGMENT_KEYS`` so they can all be aggregated in one scan."""
    string_cols = {name: dimension(name).cast("string") for name in dimensions}
    return unpivot(df, string_cols, *SEGMENT_KEYS)


def report_total(amount: Column | str, *partition_by: str) -> Column:
    """Sum ``amount`` over a window.

    Use only on aggregated data, since each window partition is processed by a single task.
    """
    return F.sum(amount).over(Window.partitionBy(*partition_by))


def percent_of_total(amount: Column, *partition_by: str) -> Column:
    """Return a group's amount as a percentage of its window partition's total."""
    return percent(amount, report_total(amount, *partition_by))


def combine_reports(keys: Sequence[str], *reports: DataFrame) -> DataFrame:
    """Merge reports that have one row per key, like a null-safe full outer join.

    With no keys, each report and the result have a single row. If several reports provide a
    value for the same column, the maximum is used.
    """
    unioned = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), reports
    )
    agg_exprs = [
        F.max(name).alias(name) for name in unioned.columns if name not in keys
    ]
    return unioned.groupBy(*keys).agg(*agg_exprs)


def fill_missing_groups(
    report: DataFrame, key: str, expected: Sequence, count_cols: Sequence[str]
) -> DataFrame:
    """Add a row for each missing expected key, with 0 in ``count_cols`` and null elsewhere."""
    key_type = report.schema[key].dataType.simpleString()
    keys = literal_table(
        report.sparkSession, [(value,) for value in expected], f"{key} {key_type}"
    )
    return combine_reports(
        [key], report, keys.withColumns(dict.fromkeys(count_cols, lit(0)))
    )


def expand_for_total(df: DataFrame, key: str) -> DataFrame:
    """Duplicate each row with ``is_total`` set and a null key, so grouping adds a grand total."""
    expanded = df.withColumn("is_total", explode(array(lit(False), lit(True))))
    return expanded.withColumn(key, when(~col("is_total"), col(key)))


def aggregate_with_total(df: DataFrame, key: str, *measures: Column) -> DataFrame:
    """Aggregate by key and add a grand total row flagged by ``is_total``.

    The total row is present even for empty input. Each measure must be a count or evaluate to
    null on empty input.
    """
    grouped = df.rollup(key).agg((grouping(key) == 1).alias("is_total"), *measures)
    empty_total = df.filter(lit(False)).agg(lit(True).alias("is_total"), *measures)
    return combine_reports(["is_total", key], grouped, empty_total)


def drop_total_row(report: DataFrame) -> DataFrame:
    """Remove the grand total row and its flag from an ``aggregate_with_total`` result."""
    return report.filter(~col("is_total")).drop("is_total")


def rank_order(measure: Column | str, key: str) -> list[Column]:
    """Return the ranking sort order: measure descending, then key ascending, both nulls last."""
    return [desc_nulls_last(measure), asc_nulls_last(key)]


def top_rows(report: DataFrame, n: int, measure: Column | str, key: str) -> DataFrame:
    """Return the top ``n`` rows by ``rank_order``. Each task emits only its local top ``n``."""
    return report.orderBy(*rank_order(measure, key)).limit(n)


def rank(measure: Column | str, key: str, *partition_by: str) -> Column:
    """Return the 1-based row number by ``rank_order``. Use only on aggregated data."""
    return row_number().over(
        Window.partitionBy(*partition_by).orderBy(*rank_order(measure, key))
    )


def top_segments(report: DataFrame, dimension: str, n: int, measure: str) -> DataFrame:
    """Keep the top ``n`` segments of one dimension, leaving other dimensions unfiltered."""
    ranked = report.withColumn("_rank", rank(measure, "segment", "dimension"))
    return ranked.filter((col("dimension") != dimension) | (col("_rank") <= n)).drop(
        "_rank"
    )
