"""Helpers for balancing partitions and caching expensive DataFrames."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    greatest,
    least,
    lit,
    sequence,
    sqrt,
)

COPIES_PER_RUN = 10_000


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame within a ``with`` block. Spark recomputes partitions on executor loss."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def spread(df: DataFrame) -> DataFrame:
    """Repartition a low-parallelism scan across all cores before expensive per-row work.

    A few files with one row group each are read by only a few tasks. A scan with more partitions
    than cores, or at least one file per core, is returned as is, so large tables are not shuffled.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    needs_repartition = (
        df.rdd.getNumPartitions() <= cores and len(df.inputFiles()) < cores
    )
    return df.repartition(cores) if needs_repartition else df


def with_duplicate_index(rows: DataFrame) -> DataFrame:
    """Add ``copy_no``, a 1-based index within each set of duplicates that makes every row unique.

    Hashing the result gives a pseudorandom value per row that is independent of file layout.
    Duplicates are counted before the shuffle and exploded afterwards. Heavily duplicated rows are
    exploded in chunks distributed across all tasks to avoid skew.
    """
    count, start = col("_copies"), col("_first")
    # Keep both the chunk size and the number of chunks small enough for a single task.
    chunk_size = greatest(lit(COPIES_PER_RUN), ceil(sqrt(count)))
    row_counts = rows.groupBy(*rows.columns).agg(F.count("*").alias("_copies"))
    unchunked = row_counts.filter(count <= COPIES_PER_RUN).withColumn("_first", lit(1))
    chunked = (
        row_counts.filter(count > COPIES_PER_RUN)
        .withColumn("_first", explode(sequence(lit(1), count, chunk_size)))
        .repartition(rows.sparkSession.sparkContext.defaultParallelism)
    )
    indices = sequence(start, least(start + chunk_size - 1, count))
    return unchunked.unionByName(chunked).select(
        *rows.columns, explode(indices).alias("copy_no")
    )
