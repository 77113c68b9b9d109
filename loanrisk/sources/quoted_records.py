"""Reassemble CSV records with line breaks in quoted fields, using multiple tasks per file.

Whether a line is inside a quoted field depends on all preceding lines, but there are few possible
state transitions. Most lines leave the quote state unchanged. The rest are transition lines
(``is_stop``): each sets the state, or toggles it if the line could both open and close a field.
Each block can therefore be summarized by its effect on either state, and a prefix scan over the
summaries gives every block's initial state. Lines that complete a record from an earlier block are
reassigned to that block, and each block then assembles its own records.

Lines are merged only if their record is properly terminated. Otherwise the opening line is left
unmerged, to be rejected, and the following lines are parsed as if it were absent.
"""

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    desc,
    first,
    last,
    least,
    lit,
    min_by,
    octet_length,
    replace,
    sort_array,
    struct,
    when,
)

from loanrisk.functions.csv_text import INCOMPLETE_LINE_PATTERN, COMPLETE_LINE_PATTERN
from loanrisk.sources.text_lines import join_metadata, strip_carriage_return

# Quotes more than this many bytes apart are treated as unmatched. Both of their lines are rejected,
# and the lines between them are parsed individually.
MAX_RECORD_BYTES = 2**26

_QUOTE_ROLE_COLUMNS = ("opens", "closes", "is_stop")


def with_quote_roles(lines: DataFrame) -> DataFrame:
    """Flag the lines that can start (``opens``) or end (``closes``) a multiline record."""
    text = strip_carriage_return(col("line_text"))
    quote = lit('"')
    continuation = concat(quote, text)
    incomplete_regex = rf"\A{INCOMPLETE_LINE_PATTERN}\z"
    quote_count = octet_length("line_text") - octet_length(replace("line_text", quote))
    has_odd_quotes = quote_count % 2 == 1
    return lines.withColumns(
        {
            "opens": has_odd_quotes & text.rlike(incomplete_regex),
            "closes": has_odd_quotes
            & continuation.rlike(rf"\A{COMPLETE_LINE_PATTERN}\z"),
            "is_stop": has_odd_quotes
            | (quote_count > 0) & ~continuation.rlike(incomplete_regex),
        }
    )


class QuoteScan:
    """Track quote state across blocks of checkpointed lines that start outside a quoted field.

    ``left_open`` maps each file ID to the line of an open quote that later lines could still close.
    """

    def __init__(self, lines: DataFrame, blocks: dict[int, list[int]]) -> None:
        self._lines = lines
        self._tasks = lines.rdd.getNumPartitions()
        self._blocks = [
            (file_id, block) for file_id, starts in blocks.items() for block in starts
        ]
        self._starts: list[tuple] = []
        self.left_open: dict[int, int] = {}
        summaries = {
            (row.file_id, row.block): row for row in _summarize_blocks(lines).collect()
        }
        self._may_join = all(
            any(row[role] for row in summaries.values())
            for role in _QUOTE_ROLE_COLUMNS[:2]
        )
        for file_id, starts in blocks.items():
            self._carry(
                file_id, {block: summaries.get((file_id, block)) for block in starts}
            )

    def records(self) -> DataFrame:
        """Return each record's ``line_text``, starting ``line_no`` and ``last_line``.

        Records in the same ``block`` are contiguous and ordered. The shuffle is skipped when there
        are no multiline records, as in most files.
        """
        lines = self._lines.select(
            "file_id", "block", "line_no", "line_text", *_QUOTE_ROLE_COLUMNS
        )
        if not self._may_join:
            return lines.drop(*_QUOTE_ROLE_COLUMNS).withColumn(
                "last_line", col("line_no")
            )
        schema = (
            "file_id bigint, block bigint, home bigint, up_to bigint, starts_inside int"
        )
        is_continuation = col("line_no") <= col("up_to")
        sorted_lines = sort_array(collect_list(struct("line_no", "line_text")))
        record_text = array_join(sorted_lines["line_text"], "\n")
        target_block = when(is_continuation, col("home")).otherwise(col("block"))
        reassigned_df = join_metadata(lines, self._starts, schema).withColumn(
            "block", target_block
        )
        return (
            _with_first_line(self._dealt_out(reassigned_df))
            .groupBy("task", "file_id", "block", "first_line")
            .agg(record_text.alias("line_text"), F.max("line_no").alias("last_line"))
            .drop("task")
            .withColumnRenamed("first_line", "line_no")
            .sortWithinPartitions("file_id", "block", "line_no")
        )

    def _dealt_out(self, lines: DataFrame) -> DataFrame:
        """Repartition blocks round-robin by ``task``, since hash partitioning would cause skew."""
        num_partitions = min(len(self._blocks), 2 * self._tasks)
        assignments = (
            (*block, index % num_partitions) for index, block in enumerate(self._blocks)
        )
        assigned_df = join_metadata(
            lines, assignments, "file_id bigint, block bigint, task int"
        )
        return assigned_df.repartitionById(num_partitions, "task")

    def _carry(self, file_id: int, blocks: dict[int, Row | None]) -> None:
        """Propagate quote state and assign the leading lines of blocks that start mid-field."""
        in_quotes, previous, pending = False, None, []
        for block, summary in blocks.items():
            pending.append(block)
            if summary is None:
                continue
            if (
                in_quotes
                and summary.first_closes
                and block - pending[0] <= MAX_RECORD_BYTES
            ):
                self._starts += [
                    (file_id, start, previous.block, summary.first, 0)
                    for start in pending
                ]
            elif in_quotes:
                self._starts.append((file_id, block, None, None, 1))
            in_quotes = (in_quotes if summary.sets is None else summary.sets) ^ (
                summary.flips % 2 == 1
            )
            previous, pending = summary, []
        if in_quotes and (not pending or pending[-1] - pending[0] <= MAX_RECORD_BYTES):
            self.left_open[file_id] = previous.last


def _toggles_quote_state() -> Column:
    return col("opens") & col("closes")


def _summarize_blocks(lines: DataFrame) -> DataFrame:
    """Summarize blocks with transitions: last state set (``sets``), toggles since (``flips``)."""
    line_no = col("line_no")
    set_at = col("set_at")
    last_set_line = F.max(when(~_toggles_quote_state(), line_no).otherwise(0))
    return (
        lines.filter("is_stop")
        .withColumn(
            "set_at", last_set_line.over(Window.partitionBy("file_id", "block"))
        )
        .groupBy("file_id", "block")
        .agg(
            F.min(line_no).alias("first"),
            min_by("closes", line_no).alias("first_closes"),
            F.max(line_no).alias("last"),
            F.max(when(line_no == set_at, col("opens"))).alias("sets"),
            count_if(line_no > set_at).alias("flips"),
            F.max("opens").alias("opens"),
            F.max("closes").alias("closes"),
        )
    )


def _with_first_line(lines: DataFrame) -> DataFrame:
    """Add the ``first_line`` of each line's record. Records must not span blocks."""
    window = Window.partitionBy("task", "file_id", "block")
    running_window = window.orderBy("line_no").rowsBetween(Window.unboundedPreceding, 0)
    prior_window = window.orderBy("line_no").rowsBetween(Window.unboundedPreceding, -1)
    reverse_window = window.orderBy(desc("line_no")).rowsBetween(
        Window.unboundedPreceding, 0
    )

    size = octet_length("line_text") + 1
    flip = _toggles_quote_state().cast("int")
    flips = col("flips")
    totals = {
        "flips": F.sum(flip).over(running_window),
        "end": F.sum(size).over(running_window),
    }
    set_state = when(
        col("is_stop") & ~_toggles_quote_state(), col("opens").cast("int") + flips
    )
    transition = when(
        col("is_stop"), struct("line_no", (col("end") - size).alias("start"))
    )
    initial = first("starts_inside").over(running_window)
    last_set = coalesce(
        last(set_state, ignorenulls=True).over(prior_window), initial, lit(0)
    )
    state_cols = {
        "is_inside": (last_set + flips - flip) % 2 == 1,
        "opener": last(transition, ignorenulls=True).over(prior_window),
    }
    within_limit = col("end") - col("opener.start") <= MAX_RECORD_BYTES
    opened_at = when(
        col("is_inside") & col("closes") & within_limit, col("opener.line_no")
    )
    first_line = least("line_no", F.min(opened_at).over(reverse_window))
    return (
        lines.withColumns(totals)
        .withColumns(state_cols)
        .withColumn("first_line", first_line)
    )
