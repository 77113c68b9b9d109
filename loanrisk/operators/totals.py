"""Pre-aggregate the portfolio in one scan, so multiple reports can run without rereading it.

A pre-aggregated table is keyed by a subset of the loan columns. For each group it holds the loan
count and the sum and count of every measure. A report that aggregates through ``Measures`` gives
the same result on it as on loan-level data, provided it filters and groups only by those keys.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count_if,
    expr,
    grouping_id,
    lit,
    try_divide,
    when,
)

from loanrisk.functions.loans import measure
from loanrisk.workspace import checkpoint

_LOAN_COUNT_COLUMN = "_loans"


@dataclass(frozen=True)
class Measures:
    """Count, sum and mean expressions for either loan-level or pre-aggregated data."""

    is_condensed: bool

    @classmethod
    def of(cls, loans: DataFrame) -> "Measures":
        """Create an instance for ``loans``, detecting whether it is pre-aggregated."""
        return cls(_LOAN_COUNT_COLUMN in loans.columns)

    def count(self, where: Column | None = None) -> Column:
        """Count all loans, or only those matching ``where``."""
        if self.is_condensed:
            n_loans = (
                col(_LOAN_COUNT_COLUMN)
                if where is None
                else when(where, col(_LOAN_COUNT_COLUMN))
            )
            return coalesce(F.sum(n_loans), lit(0))
        return F.count("*") if where is None else count_if(where)

    def sum(self, name: str) -> Column:
        """Return the sum of a measure's non-null values."""
        return F.sum(f"_sum_{name}" if self.is_condensed else measure(name))

    def mean(self, name: str) -> Column:
        """Return the mean of a measure's non-null values."""
        if self.is_condensed:
            return try_divide(self.sum(name), F.sum(f"_count_{name}"))
        return avg(measure(name))


def pre_aggregate(
    loans: DataFrame,
    groupings: Mapping[str, Mapping[str, str]],
    measures: Sequence[str],
) -> dict[str, DataFrame]:
    """Eagerly compute one pre-aggregated table per grouping in a single scan.

    A grouping maps each key to a SQL expression: either the column itself, or a coarser value
    that gives the same results in the downstream reports, such as a bucket's lower bound.
    """
    key_exprs = dict.fromkeys(
        sql for keys in groupings.values() for sql in keys.values()
    )
    aliases = {sql: f"_key_{index}" for index, sql in enumerate(key_exprs)}
    grouping_sets = [
        [aliases[sql] for sql in keys.values()] for keys in groupings.values()
    ]
    aggs = {_LOAN_COUNT_COLUMN: F.count("*")}
    for name in measures:
        aggs |= {f"_sum_{name}": F.sum(name), f"_count_{name}": F.count(name)}

    key_cols = (expr(sql).alias(name) for sql, name in aliases.items())
    aggregated = checkpoint(
        loans.select(*key_cols, *(measure(name).alias(name) for name in measures))
        .groupingSets(grouping_sets, *aliases.values())
        .agg(
            grouping_id().alias("_set"),
            *(agg.alias(name) for name, agg in aggs.items()),
        )
    )

    def select_grouping_set(keys: Mapping[str, str]) -> DataFrame:
        grouping_id_bits = "".join(
            "0" if sql in keys.values() else "1" for sql in aliases
        )
        df = aggregated.filter(col("_set") == int(grouping_id_bits, 2))
        return df.selectExpr(
            *(f"{aliases[sql]} AS {name}" for name, sql in keys.items()), *aggs
        )

    return {name: select_grouping_set(keys) for name, keys in groupings.items()}
