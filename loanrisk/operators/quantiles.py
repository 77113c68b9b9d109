"""Exact quantiles for groups of any size.

Spark's ``percentile`` collects all distinct values of a group in one task, and a sort would
shuffle every row. Instead, the first pass builds a histogram of narrow buckets to find the bucket
containing each target rank. Later passes subdivide only those buckets, until each holds a single
distinct value. Only counts are shuffled.

Low-cardinality data takes one pass, groups with up to a few million distinct values take two, and
each additional pass multiplies that limit by ``PARTS_PER_PASS``.

A bucket spans ``_low`` to ``_high`` and holds ``_size`` of the ``_n`` values in its group.
``_below`` is the number of values in the group that are smaller than ``_low``.
"""

from collections.abc import Collection, Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    collect_list,
    floor,
    least,
    lit,
    posexplode,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
    xxhash64,
)

from loanrisk.functions.numeric import clip, nested_literal
from loanrisk.operators.segments import combine_reports
from loanrisk.operators.small_tables import materialize
from loanrisk.workspace import checkpoint

PARTS_PER_PASS = 2**15
QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def exact_quantiles(
    rows: DataFrame, keys: Sequence[str], column: str, fractions: Mapping[str, float]
) -> DataFrame:
    """Return one row per group with non-null values: its keys and a column per named quantile.

    A quantile is the value at position ``fraction * (n - 1)`` among the n sorted non-null values,
    which must be finite. It is interpolated between adjacent values, as an exact decimal for
    integer columns. Null keys form their own group. All passes except the last run eagerly.
    """
    return quantiles_by_measure(rows, keys, [column], fractions).drop("measure")


def quantiles_by_measure(
    rows: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    fractions: Mapping[str, float],
    nearest_rank: bool = False,
) -> DataFrame:
    """Compute ``exact_quantiles`` for several columns in shared passes, one row per ``measure``.

    With ``nearest_rank``, a quantile is the value at the 1-based rank ``ceil(fraction * n)``.
    """
    values = _values(rows, keys, columns).dropna(subset="_value")
    buckets = _aggregate_buckets(values, [*keys, "_column"], "_cell")
    return _with_measure_names(
        _compute_quantiles(values, buckets, keys, fractions, nearest_rank), columns
    )


def quantile_values(rows: DataFrame, column: str, fractions: Sequence[float]) -> list:
    """Return a column's exact quantiles as Python numbers, or None for each if it has no values."""
    named_fractions = {
        f"q{index}": fraction for index, fraction in enumerate(fractions)
    }
    return list(
        exact_quantiles(rows, [], column, named_fractions).first()
        or [None] * len(named_fractions)
    )


def describe(
    rows: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    fractions: Mapping[str, float],
) -> DataFrame:
    """Compute counts, min, max, exact quantiles, mean and sample stddev per group and ``measure``.

    The other statistics come from the first quantile pass, so they need no extra scan.
    """
    values = _values(rows, keys, columns)
    group_cols = [*keys, "_column"]
    aggs = {
        "_rows": F.count("*"),
        "_mean": avg("_value"),
        "_variance": var_pop("_value"),
    }
    buckets = checkpoint(_aggregate_buckets(values, group_cols, "_cell", **aggs))
    nonempty_buckets = buckets.filter(col("_size") > 0).drop(*aggs)
    quantiles = _compute_quantiles(values, nonempty_buckets, keys, fractions)
    stats = ["min_value", *fractions, "max_value", "mean_value", "std_value"]
    report = combine_reports(group_cols, _merge_moments(buckets, group_cols), quantiles)
    return _with_measure_names(
        report.select(*group_cols, "row_count", "value_count", *stats), columns
    )


def _values(rows: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    values = rows.select(*keys, posexplode(array(*columns)).alias("_column", "_value"))
    return values.withColumn("_cell", _cell(col("_value"), [*keys, "_column"]))


def _with_measure_names(report: DataFrame, columns: Sequence[str]) -> DataFrame:
    name = nested_literal(list(columns), "array<string>")[col("_column")]
    return report.withColumn("_column", name).withColumnRenamed("_column", "measure")


def _merge_moments(buckets: DataFrame, group_cols: list[str]) -> DataFrame:
    """Merge per-bucket counts, bounds, means and variances into per-group statistics."""
    size = col("_size")
    group_window = Window.partitionBy(*group_cols)
    total = F.sum(size * col("_mean"))
    count = F.sum(size)
    mean_delta = col("_mean") - try_divide(
        total.over(group_window), count.over(group_window)
    )
    squared_deviations = size * (col("_variance") + mean_delta * mean_delta)
    min_value = F.min("_low")
    max_value = F.max("_high")
    sum_squares = when(min_value == max_value, 0.0).otherwise(F.sum("_squares"))
    return (
        buckets.withColumn("_squares", squared_deviations)
        .groupBy(*group_cols)
        .agg(
            F.sum("_rows").alias("row_count"),
            count.alias("value_count"),
            min_value.alias("min_value"),
            max_value.alias("max_value"),
            try_divide(total, count).alias("mean_value"),
            when(count > 1, sqrt(try_divide(sum_squares, count - 1))).alias(
                "std_value"
            ),
        )
    )


def _compute_quantiles(
    values: DataFrame,
    buckets: DataFrame,
    keys: Sequence[str],
    fractions: Mapping[str, float],
    nearest_rank: bool = False,
) -> DataFrame:
    group_cols = [*keys, "_column"]
    positions = _quantile_positions_sql(fractions.values(), nearest_rank)
    resolved = _locate(values, buckets, group_cols, _contains_position(positions))
    # At most two buckets remain per quantile, holding the values on either side of its position.
    neighbours = resolved.groupBy(*group_cols, "_n").agg(
        collect_list(struct("_below", "_size", "_low")).alias("_ranges")
    )
    exprs = (f"_quantiles[{index}] AS {name}" for index, name in enumerate(fractions))
    return neighbours.select(*group_cols, _interpolate(positions)).selectExpr(
        *group_cols, *exprs
    )


def _locate(
    values: DataFrame, buckets: DataFrame, group_cols: list[str], is_target: Column
) -> DataFrame:
    """Subdivide the target buckets until each holds a single distinct value."""
    value, low, high, size = map(col, ("_value", "_low", "_high", "_size"))
    initial_counts = {
        "_below": lit(0),
        "_n": F.sum(size).over(Window.partitionBy(*group_cols)),
    }
    targets = _with_bucket_offsets(
        buckets.withColumns(initial_counts), group_cols
    ).filter(is_target)

    parent_cols = [*group_cols, "_cell", "_n", "_below"]
    equal_width_bucket = floor((value - low) / (high - low) * PARTS_PER_PASS)
    part = (
        when(size <= PARTS_PER_PASS, value).otherwise(equal_width_bucket).alias("_part")
    )
    while True:
        targets = materialize(targets)
        resolved = targets.filter(low == high)
        unresolved = targets.filter(low < high)
        if unresolved.isEmpty():
            return targets
        in_range = _filter_to_ranges(
            values,
            broadcast(unresolved) if targets.isLocal() else unresolved,
            group_cols,
        )
        sub_buckets = _with_bucket_offsets(
            _aggregate_buckets(in_range, parent_cols, part), parent_cols
        )
        targets = resolved.unionByName(sub_buckets.filter(is_target).drop("_part"))
        if unresolved.filter(size > PARTS_PER_PASS).isEmpty():
            return targets


def _cell(value: Column, group_cols: list[str]) -> Column:
    """Return a bucket ID shared by a group's values with the same eight leading significant bits.

    Each bucket is a contiguous range at any magnitude, and about half a million buckets cover all
    doubles. The hash is collision-free within a group because its last input is 64 bits wide.
    """
    value = clip(value.cast("double"), -1e290, 1e290)
    # Veltkamp splitting rounds off the low 45 of a double's 53 significand bits in three operations.
    scaled = value * (2.0**45 + 1)
    leading_bits = scaled - (scaled - value)
    return xxhash64(*group_cols, leading_bits)


def _aggregate_buckets(
    values: DataFrame, parent_cols: list[str], part: Column | str, **extra_aggs: Column
) -> DataFrame:
    aggs = {
        "_size": F.count("_value"),
        "_low": F.min("_value"),
        "_high": F.max("_value"),
    }
    grouped = values.groupBy(*parent_cols, part)
    return grouped.agg(
        *(expr.alias(name) for name, expr in (aggs | extra_aggs).items())
    )


def _with_bucket_offsets(parts: DataFrame, parent_cols: list[str]) -> DataFrame:
    """Update ``_below`` from the parent bucket's rank offset to that of each sub-bucket."""
    cumulative_count = F.sum("_size").over(
        Window.partitionBy(*parent_cols).orderBy("_low")
    )
    return parts.withColumn("_below", col("_below") + cumulative_count - col("_size"))


def _filter_to_ranges(
    values: DataFrame, ranges: DataFrame, group_cols: list[str]
) -> DataFrame:
    """Join each value to the bucket range that contains it, dropping unmatched values."""
    ranges = ranges.withColumnsRenamed(
        {name: f"_range{name}" for name in (*group_cols, "_cell")}
    )
    same_group = [col(name).eqNullSafe(col(f"_range{name}")) for name in group_cols]
    is_in_range = col("_value").between(col("_low"), col("_high"))
    # Spark probes a single 64-bit join key several times faster than a composite one. Wrapping the
    # other predicates in least() keeps them out of the key, so they run only on the few matches.
    join_conditions = [
        col("_cell") == col("_range_cell"),
        least(is_in_range, *same_group),
    ]
    return values.join(ranges, join_conditions)


def _quantile_positions_sql(fractions: Collection[float], nearest_rank: bool) -> str:
    """Build SQL for the 0-based quantile positions, using decimals to stay exact at any size."""
    decimals = ", ".join(f"{Decimal(str(fraction)):f}" for fraction in fractions)
    position = "ceil(fraction * _n) - 1" if nearest_rank else "fraction * (_n - 1)"
    return f"transform(array({decimals}), fraction -> {position})"


def _contains_position(positions: str) -> Column:
    return F.expr(f"exists({positions}, at -> _below - 1 < at AND at < _below + _size)")


def _interpolate(positions: str) -> Column:
    lower, upper = (
        f"filter(_ranges, r -> {round_fn}(at) BETWEEN r._below AND r._below + r._size - 1)[0]._low"
        for round_fn in ("floor", "ceil")
    )
    interpolated = f"{lower} + ({upper} - {lower}) * (at % 1)"
    return F.expr(f"transform({positions}, at -> {interpolated}) AS _quantiles")
