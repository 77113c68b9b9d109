"""Incrementally read the lines appended to CSV loan files since the previous run.

Each file has a checkpoint with the count and checksum of the lines already ingested. Unmodified
files are not opened. The rest are scanned once, in parallel blocks. Previously ingested blocks keep
only a hash per line, to verify that they are unchanged; only new lines are parsed into fields.

The caller commits the updated checkpoints together with its output, so an interrupted run rereads
the same lines and a completed run never does.
"""

import logging
import time
from collections.abc import Mapping, Sequence
from datetime import timedelta
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, octet_length, when, xxhash64

from loanrisk.operators.small_tables import literal_table
from loanrisk.operators.tape_lines import validate_against_headers
from loanrisk.sources import exports, files, tape_files, text_lines
from loanrisk.sources.quoted_records import QuoteScan, with_quote_roles
from loanrisk.sources.text_lines import (
    assign_row_numbers,
    join_metadata,
    strip_carriage_return,
)
from loanrisk.workspace import checkpoint

# Spark treats files with these extensions as compressed. They are unreadable until fully written.
_COMPRESSED_EXTENSIONS = (".bz2", ".deflate", ".gz", ".lz4", ".snappy", ".zst")
_BYTE_ORDER_MARK_SIZE = 3

_log = logging.getLogger(__name__)


class RewrittenFileError(ValueError):
    """Raised when the already ingested prefix of a file has been modified or truncated."""

    def __init__(self, name: str) -> None:
        super().__init__(
            f"The part of {name} that was already loaded has changed or shrunk"
        )


class FileCheckpoint(NamedTuple):
    """A file's last observed metadata, ingested prefix and number of pending lines."""

    file_id: int
    size: int = 0
    modified: int = 0
    lines: int = 0
    bytes: int = 0
    checksum: int = 0
    waiting: int = 0


class IncrementalBatch(NamedTuple):
    """New lines in ``read_checked_lines`` format, their file headers and updated checkpoints."""

    checked: DataFrame
    headers: DataFrame
    marks: dict[str, FileCheckpoint]

    def as_tape(self, report_dir: str) -> DataFrame:
        """Return the valid lines, and report rejected and pending lines in ``report_dir``."""
        pending_ranges = [
            (state.file_id, state.lines + 1, state.lines + state.waiting, name)
            for name, state in self.marks.items()
            if state.waiting
        ]
        if pending_ranges:
            _log.warning(
                "The last lines of %d loan files are unfinished, and wait",
                len(pending_ranges),
            )
        schema = "file_id bigint, line_no bigint, last_line bigint, file_name string"
        pending_df = literal_table(self.checked.sparkSession, pending_ranges, schema)
        exports.write_report(pending_df, report_dir, "waiting_lines")
        return tape_files.as_tape(self.checked, report_dir)


def read_new_lines(
    spark: SparkSession,
    path: str,
    marks: Mapping[str, Sequence[int]],
    *,
    multiline: bool = False,
    whole_after: timedelta = timedelta.max,
) -> IncrementalBatch | None:
    """Read a file or directory from the checkpoints in ``marks``. Return None if nothing changed.

    An unterminated last line, or a ``multiline`` record with an unclosed quote, stays pending
    unless the file has been idle for ``whole_after``. Each ``file_id`` is stable across runs, and
    ``row_no`` continues from all previously ingested lines. Files may be deleted once loaded.
    Raises ``RewrittenFileError`` if an ingested prefix was modified or truncated.
    """
    marks = {name: FileCheckpoint(*state) for name, state in marks.items()}
    source_files = _list_files_by_relative_path(spark, path)
    for name in marks.keys() - source_files.keys():
        # Listings omit empty files, so a missing file may have been truncated rather than deleted.
        is_truncated = files.exists(spark, f"{path}/{name}") or not files.is_folder(
            spark, path
        )
        if is_truncated and marks[name].lines:
            raise RewrittenFileError(name)

    def is_complete(file: files.FileInfo) -> bool:
        idle_time = timedelta(seconds=time.time() - file.modified / 1e6)
        return idle_time >= whole_after or file.name.endswith(_COMPRESSED_EXTENSIONS)

    to_scan = {}
    for name, file in source_files.items():
        state = marks.setdefault(name, FileCheckpoint(len(marks) + 1))
        is_modified = (file.size, file.modified) != (state.size, state.modified)
        if is_modified or (state.waiting and is_complete(file)):
            to_scan[state.file_id] = name

    dfs = []
    headers = []
    total_lines = sum(state.lines for state in marks.values())
    for group in text_lines.groups(
        {fid: source_files[name] for fid, name in to_scan.items()}
    ):
        scan = _IncrementalScan(
            spark, group, {fid: marks[to_scan[fid]] for fid in group}, multiline
        )
        current_files = _list_files_by_relative_path(spark, path)
        stable_ids = {
            fid
            for fid, file in group.items()
            if current_files.get(to_scan[fid]) == file
        }
        validated_df, updates = scan.take(
            stable_ids, {fid for fid in stable_ids if is_complete(group[fid])}
        )
        row_offsets = {}
        for file_id, state in updates.items():
            row_offsets[file_id] = total_lines - marks[to_scan[file_id]].lines
            marks[to_scan[file_id]], total_lines = (
                state,
                row_offsets[file_id] + state.lines,
            )
        dfs.append(tape_files.with_source_metadata(validated_df, group, row_offsets))
        headers.append(scan.headers)
    if not dfs:
        return None
    return IncrementalBatch(
        reduce(DataFrame.union, dfs), reduce(DataFrame.union, headers), marks
    )


def _list_files_by_relative_path(
    spark: SparkSession, path: str
) -> dict[str, files.FileInfo]:
    """List files keyed by relative path, so checkpoints stay valid if the directory is moved."""
    if not files.exists(spark, path):
        raise FileNotFoundError(f"No loan files at {path}")
    root = files.qualify_path(spark, path)
    source_files = files.list_files(spark, path)
    return {
        file.path.removeprefix(root).lstrip("/") or file.name: file
        for file in source_files
    }


class _IncrementalScan:
    """A single scan of a group of files, verified against their checkpoints."""

    def __init__(
        self,
        spark: SparkSession,
        group: Mapping[int, files.FileInfo],
        marks: Mapping[int, FileCheckpoint],
        multiline: bool,
    ) -> None:
        self._group = group
        self._marks = marks
        self._multiline = multiline
        text = col("line_text")
        offsets = ((fid, state.bytes) for fid, state in marks.items())
        needs_text = (col("block") == 0) | (col("block_end") >= col("taken"))
        lines = join_metadata(
            text_lines.scan(spark, group), offsets, "file_id bigint, taken bigint"
        )
        lines = lines.select(
            "file_id",
            "block",
            "place",
            (octet_length(text) + 1).alias("bytes"),
            xxhash64(strip_carriage_return(text)).alias("hash"),
            when(needs_text, text).alias("line_text"),
        )
        self._lines = assign_row_numbers(
            with_quote_roles(lines) if multiline else lines
        )
        self._old = self._beginnings({fid: state.lines for fid, state in marks.items()})
        for file_id, state in marks.items():
            # A line ingested without a terminator may since have gained a two-byte CRLF.
            prefix = self._old[file_id]
            if prefix.checksum != state.checksum or prefix.bytes - state.bytes not in (
                0,
                1,
            ):
                raise RewrittenFileError(group[file_id].path)
        self.headers = tape_files.collect_first_lines(self._lines.rows, "line_no")

    def take(
        self, stable_ids: set[int], complete_ids: set[int]
    ) -> tuple[DataFrame, dict[int, FileCheckpoint]]:
        """Return the validated new lines and the updated checkpoints.

        ``stable_ids`` identifies the files that did not grow during the scan.
        """
        counts = {
            file_id: self._lines.counts.get(file_id, 0) for file_id in self._group
        }
        terminated_ids = complete_ids | {
            fid for fid in stable_ids if self._ends_with_line_feed(fid)
        }
        end_lines = {
            fid: max(counts[fid] - (fid not in terminated_ids), self._marks[fid].lines)
            for fid in counts
        }
        new_df = self._between_marks_and(end_lines, self._lines.rows)
        if self._multiline:
            quote_scan = QuoteScan(new_df, self._lines.blocks)
            end_lines |= {
                fid: line - 1
                for fid, line in quote_scan.left_open.items()
                if fid not in complete_ids
            }
            new_df = self._between_marks_and(end_lines, quote_scan.records())
        new_df = tape_files.filter_data_lines(
            new_df.select("file_id", "line_no", "line_text")
        )
        updates = {}
        for file_id, prefix in self._beginnings(end_lines).items():
            file = self._group[file_id]
            num_pending = counts[file_id] - end_lines[file_id]
            metadata = file_id, file.size, file.modified
            updates[file_id] = FileCheckpoint(
                *metadata,
                end_lines[file_id],
                prefix.bytes,
                prefix.checksum,
                num_pending,
            )
        return checkpoint(validate_against_headers(new_df, self.headers)), updates

    def _ends_with_line_feed(self, file_id: int) -> bool:
        """Detect a trailing line feed by comparing the file size with the bytes scanned.

        Each line is counted with one terminator byte, and the reader drops any byte order mark.
        """
        unread_bytes = self._group[file_id].size - self._old[file_id].all_bytes
        return unread_bytes in (0, _BYTE_ORDER_MARK_SIZE)

    def _between_marks_and(
        self, end_lines: Mapping[int, int], lines: DataFrame
    ) -> DataFrame:
        line_ranges = (
            (fid, state.lines + 1, end_lines[fid]) for fid, state in self._marks.items()
        )
        joined_df = join_metadata(
            lines, line_ranges, "file_id bigint, low bigint, high bigint"
        )
        return joined_df.filter("line_no BETWEEN low AND high").drop("low", "high")

    def _beginnings(self, end_lines: Mapping[int, int]) -> dict[int, Row]:
        """Compute each file's ``bytes`` and ``checksum`` up to its end line, plus ``all_bytes``."""
        in_prefix = col("line_no") <= col("last")
        digest = xxhash64("line_no", "hash")
        stats_df = (
            join_metadata(
                self._lines.rows, end_lines.items(), "file_id bigint, last bigint"
            )
            .groupBy("file_id")
            .agg(
                F.sum(when(in_prefix, col("bytes")).otherwise(0)).alias("bytes"),
                bit_xor(when(in_prefix, digest).otherwise(0)).alias("checksum"),
                F.sum("bytes").alias("all_bytes"),
            )
        )
        defaults = dict.fromkeys(end_lines, Row(bytes=0, checksum=0, all_bytes=0))
        return defaults | {row.file_id: row for row in stats_df.collect()}
