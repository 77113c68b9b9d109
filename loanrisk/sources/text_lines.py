"""Read text files of any size in parallel blocks, and number their lines without a shuffle.

File and block metadata is added with broadcast joins. Very large directories are read in groups
of files to keep the broadcast tables small.
"""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    left,
    monotonically_increasing_id,
    when,
)

from loanrisk.operators import small_tables
from loanrisk.operators.small_tables import literal_table
from loanrisk.sources.files import FileInfo
from loanrisk.workspace import checkpoint

# Block size assumed when grouping files: a quarter of Spark's default split size.
_BLOCK_BYTES = 2**25


class NumberedRows(NamedTuple):
    """Checkpointed rows, with the row count and block start offsets for each ``file_id``."""

    rows: DataFrame
    counts: dict[int, int]
    blocks: dict[int, list[int]]


def groups(files_by_id: Mapping[int, FileInfo]) -> Iterator[dict[int, FileInfo]]:
    """Yield groups of files, keyed by ID, that are small enough to broadcast one row per block."""
    group, group_blocks = {}, 0
    for file_id, file in files_by_id.items():
        file_blocks = 1 + file.size // _BLOCK_BYTES
        if group and group_blocks + file_blocks > small_tables.MAX_ROWS // 2:
            yield group
            group, group_blocks = {}, 0
        group[file_id], group_blocks = file, group_blocks + file_blocks
    if group:
        yield group


def scan(spark: SparkSession, group: Mapping[int, FileInfo]) -> DataFrame:
    """Read each ``line_text`` with its ``file_id``, block byte range and monotonic ID (``place``).

    Lines are split on line feeds only, so a trailing carriage return is preserved.
    """
    start = col("_metadata.file_block_start")
    length = col("_metadata.file_block_length")
    lines = spark.read.text(
        [file.pattern for file in group.values()], lineSep="\n"
    ).select(
        col("_metadata.file_path").alias("uri"),
        start.alias("block"),
        (start + length).alias("block_end"),
        monotonically_increasing_id().alias("place"),
        col("value").alias("line_text"),
    )
    file_ids = ((file.uri, file_id) for file_id, file in group.items())
    return join_metadata(lines, file_ids, "uri string, file_id bigint").drop("uri")


def assign_row_numbers(rows: DataFrame, name: str = "line_no") -> NumberedRows:
    """Convert ``place`` to a 1-based row number per file: rank in block plus earlier blocks' rows.

    ``place`` is not stable across reads, so rows are first checkpointed to the shared directory.
    """
    df = checkpoint(rows)
    block_stats = (
        df.groupBy("file_id", "block").agg(F.count("*"), F.max("place")).collect()
    )
    counts, blocks, offsets = {}, {}, []
    for file_id, file_blocks in groupby(sorted(block_stats), itemgetter(0)):
        counts[file_id], blocks[file_id] = 0, []
        for _, block, count, max_row_id in file_blocks:
            counts[file_id] += count
            blocks[file_id].append(block)
            offsets.append((file_id, block, counts[file_id] - max_row_id))
    joined_df = join_metadata(
        df, offsets, "file_id bigint, block bigint, offset bigint"
    )
    rows = joined_df.withColumn(name, col("place") + col("offset")).drop(
        "place", "offset"
    )
    return NumberedRows(rows, counts, blocks)


def join_metadata(
    rows: DataFrame, metadata: Iterable[Sequence], schema: str
) -> DataFrame:
    """Add file or block metadata using a broadcast left join on the shared columns."""
    metadata_df = literal_table(rows.sparkSession, metadata, schema)
    join_keys = [name for name in metadata_df.columns if name in rows.columns]
    return rows.join(broadcast(metadata_df), join_keys, "left")


def strip_carriage_return(text: Column) -> Column:
    """Remove the trailing carriage return left by a CRLF line ending."""
    return when(text.endswith("\r"), left(text, F.length(text) - 1)).otherwise(text)
