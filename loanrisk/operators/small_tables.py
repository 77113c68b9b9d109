"""Size-checked helpers for collecting and broadcasting tables that are expected to be small.

Spark cannot tell that an aggregate of a large table has only a few rows, and would shuffle the
large table to join the two. Materializing the small side first makes its size known.
"""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import broadcast
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from loanrisk.workspace import checkpoint

MAX_ROWS = 100_000
MAX_BYTES = 32 * 2**20


def materialize(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in driver memory if it is small, otherwise in the checkpoint directory."""
    local_df = _fetch_if_small(df)
    return checkpoint(df) if local_df is None else local_df


def prepare_lookup(df: DataFrame) -> DataFrame:
    """Materialize a lookup table for joining to a large table.

    A small lookup is broadcast, which avoids shuffling the large side and is unaffected by key
    skew. Otherwise the join shuffles, and adaptive query execution splits the skewed partitions.
    """
    local_df = _fetch_if_small(df)
    return checkpoint(df) if local_df is None else broadcast(local_df)


def compact_partitions(df: DataFrame) -> DataFrame:
    """Reduce ``df`` to as few partitions as its size allows, without a shuffle if it is local."""
    return df.coalesce(1) if df.isLocal() else df.hint("rebalance")


def collect_within_limit(df: DataFrame, limit: int) -> list[Row] | None:
    """Collect the rows of ``df``, or return None if there are more than ``limit``."""
    rows = df.take(limit + 1)
    return rows if len(rows) <= limit else None


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame via Arrow, so Spark can read it without starting a Python worker."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def _fetch_if_small(df: DataFrame) -> DataFrame | None:
    arrow_table = df.limit(MAX_ROWS + 1).toArrow()
    if arrow_table.num_rows > MAX_ROWS or arrow_table.nbytes > MAX_BYTES:
        return None
    return df.sparkSession.createDataFrame(arrow_table, df.schema)
