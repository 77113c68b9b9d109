"""Compact the small files that appends and streaming writes create in the loan table.

Each batch adds one file per issue year partition, with ids spanning the whole table. Over time,
reports open more files and merges cannot skip any. Large files are never read or rewritten.
"""

import math
import re
from collections import Counter
from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from loanrisk.sources import files
from loanrisk.sources.catalog import register_loan_table
from loanrisk.sources.stored_table import DATA_FILE_PATTERN, StoredTable

# Target output file size. Files under a quarter of this size are compaction candidates.
TARGET_BYTES = 256 * 2**20

# Tasks sort uncompressed rows, so memory use depends on row count rather than file size.
# Files with at least a quarter of this many rows are also excluded from compaction.
MAX_ROWS_PER_TASK = 1_000_000

# Compaction may leave a small file at each end of a partition; these must not trigger another run.
MAX_SMALL_FILES_PER_PARTITION = 2

# A stream compacts its table whenever the number of parts is a multiple of this.
PARTS_BETWEEN_RUNS = 64


def compact(table: StoredTable, target_bytes: int = TARGET_BYTES) -> int:
    """Rewrite small files into files range-partitioned by id, and return the number replaced.

    Rows, notes, delivery history and the offsets of growing files are preserved. Like any write,
    this is atomic, and no other job may write to the table concurrently.
    """
    small_file_sizes = {
        name: size
        for name, size in _get_file_sizes(table).items()
        if 4 * size < target_bytes
    }
    row_counts = _get_row_counts(table, _select_files_to_compact(small_file_sizes))
    candidates = [
        name for name in row_counts if 4 * row_counts[name] < MAX_ROWS_PER_TASK
    ]
    if selected_files := _select_files_to_compact(candidates):
        df, notes = table.read_to_rewrite(selected_files)
        tasks_by_size = (
            sum(small_file_sizes[name] for name in selected_files) / target_bytes
        )
        num_tasks = math.ceil(
            max(
                tasks_by_size,
                sum(row_counts[name] for name in selected_files) / MAX_ROWS_PER_TASK,
            )
        )
        table.exchange(selected_files, df.drop("data_file"), notes, num_tasks)
    return len(selected_files)


def compact_if_needed(table: StoredTable) -> None:
    """Compact the table when its part count is a multiple of ``PARTS_BETWEEN_RUNS``.

    A stream should call this after each append, since it is the table's only writer while it runs.
    """
    if len(table.describe().parts) % PARTS_BETWEEN_RUNS == 0:
        compact(table)


def compact_and_audit(
    table: StoredTable, target_bytes: int = TARGET_BYTES
) -> DataFrame:
    """Compact the table and return before/after file, row and funded totals per issue year."""
    before_df = _get_file_stats(table, "before")
    compact(table, target_bytes)
    register_loan_table(table)
    agg_exprs = (
        F.sum(when(col("stage") == stage, col(measure))).alias(f"{measure}_{stage}")
        for measure in ("files", "rows", "funded")
        for stage in ("before", "after")
    )
    return (
        before_df.union(_get_file_stats(table, "after"))
        .groupBy("issue_year")
        .agg(*agg_exprs)
    )


def _get_file_stats(table: StoredTable, stage: str) -> DataFrame:
    by_file = table.read("issue_year", "data_file").groupBy("issue_year", "data_file")
    stats_df = by_file.agg(
        count("*").alias("rows"), F.sum("funded_amnt").alias("funded")
    )
    return stats_df.withColumns({"files": lit(1), "stage": lit(stage)})


def _select_files_to_compact(file_names: Collection[str]) -> list[str]:
    files_per_partition = Counter(map(_get_partition_dir, file_names))
    return [
        name
        for name in file_names
        if files_per_partition[_get_partition_dir(name)] > MAX_SMALL_FILES_PER_PARTITION
    ]


def _get_row_counts(table: StoredTable, file_names: Collection[str]) -> dict[str, int]:
    if not file_names:
        return {}
    counts_df = (
        table.read("data_file", data_files=file_names).groupBy("data_file").count()
    )
    return dict.fromkeys(file_names, 0) | dict(counts_df.collect())


def _get_file_sizes(table: StoredTable) -> dict[str, int]:
    paths = [f"{table.path}/{name}" for name in table.data_files()]
    file_infos = files.list_files(table.spark, paths) if paths else []
    return {re.search(DATA_FILE_PATTERN, file.uri)[0]: file.size for file in file_infos}


def _get_partition_dir(data_file: str) -> str:
    return data_file.partition("/")[2].rpartition("/")[0]
