"""Global running totals that avoid a single-partition window."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, spark_partition_id

from loanrisk.operators.small_tables import literal_table
from loanrisk.workspace import checkpoint


def with_running_total(
    df: DataFrame, output_col: str, amount: Column, order_by: Sequence[str]
) -> DataFrame:
    """Add the inclusive running total of an integer ``amount``, ordered by ``order_by``.

    Rows are range-partitioned and checkpointed so that retried tasks see the same partitions. One
    total per partition is collected to the driver to compute each partition's starting offset.
    """
    partitioned = checkpoint(
        df.repartitionByRange(*order_by).withColumn("_range", spark_partition_id())
    )
    partition_totals = dict(
        sorted(partitioned.groupBy("_range").agg(F.sum(amount)).collect())
    )
    offsets = zip(partition_totals, accumulate(partition_totals.values(), initial=0))
    offset_table = literal_table(df.sparkSession, offsets, "_range int, _start bigint")
    window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        partitioned.join(broadcast(offset_table), "_range")
        .withColumn(output_col, col("_start") + F.sum(amount).over(window))
        .drop("_range", "_start")
    )
