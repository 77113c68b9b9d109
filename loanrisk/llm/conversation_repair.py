"""Repair chat logs so that user and assistant turns alternate after an optional system prompt.

Spark sorts each conversation, flags faulty rows and encodes each row as one symbol. Only these
symbols are passed to the solver in ``repair_agenda``, which returns the edits. A typical
conversation is shuffled once.

A conversation too large for one task is split into parts. Each part is solved for every pair of
entry and exit states, the results are merged hierarchically, and the boundary states of the optimal
path are propagated back down. The edits are identical to those from solving it without splitting.
"""

import hashlib
from collections.abc import Iterator
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    array_remove,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    element_at,
    expr,
    floor,
    get,
    greatest,
    least,
    lit,
    octet_length,
    posexplode,
    right,
    row_number,
    rtrim,
    sha2,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    try_subtract,
    upper,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from loanrisk.llm import repair_agenda as agenda
from loanrisk.llm.batches import map_partitions, sanitize_text
from loanrisk.llm.skew import salted_join
from loanrisk.operators.partitioning import with_duplicate_index
from loanrisk.operators.running_totals import with_running_total
from loanrisk.operators.small_tables import prepare_lookup
from loanrisk.workspace import checkpoint

# When sizing parts, each multiple of this many bytes in a row's text counts as one extra row.
BYTES_PER_ROW = 8192

FAULTS = ("blank", "duplicate", "truncated")
REPORT_COUNTS = ("gaps", *FAULTS, "illegal", "cost")

_SORT_COLUMNS = ("turn", "role", "text")
_TRANSITIONS_TYPE = (
    "array<struct<entry int, exit int, cost bigint, letter string, steps int>>"
)


def repair_conversations(
    turns: DataFrame, *, rows_per_part: int = 2000, parts_per_level: int = 256
) -> DataFrame:
    """Edit each conversation at minimum cost into an optional system prompt and complete exchanges.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. Roles are identified by their first
    letter. A row is *blank* if it contains only whitespace, otherwise a *duplicate* if its role and
    text appeared earlier, otherwise *truncated* if it does not end in '.', '!' or '?'. The edit
    costs are Keep 0, Rerole 1, Delete 2 and Insert (an empty turn) 5. Blank and duplicate rows are
    always deleted, and retaining a truncated row costs an extra 5. Ties are broken by the
    lexicographic order of the edits' initials.

    Returns one row per conversation, or one per ``part`` when ``is_divided`` is true. Each element
    of the ordered ``edits`` array has ``edit``, ``cost``, and the repaired ``role`` (null if
    deleted) and ``text``. For input rows it also has ``turn``, ``given_role``, ``fault``,
    ``missing_before`` (the number of turns missing before the row) and ``is_illegal`` (whether the
    transition from the previous role is invalid).

    - Rows with a null ``conv_id`` are dropped. A null role or text is treated as an empty string.
    - Null turns sort first. Ties on ``turn`` are sorted by role and text, keeping copies adjacent.
    - Long texts are read in full, other columns are ignored, and empty input gives empty output.
    """
    rows = turns.where(col("conv_id").isNotNull()).select(
        "conv_id",
        col("turn").cast("long").alias("turn"),
        sanitize_text("role").alias("role"),
        sanitize_text().alias("text"),
    )
    row_weight = least(
        1 + floor(octet_length("text") / BYTES_PER_ROW), lit(rows_per_part)
    )
    sizes = rows.groupBy("conv_id").agg(F.sum(row_weight).alias("size"))
    oversized_ids = prepare_lookup(
        sizes.where(col("size") > rows_per_part).select("conv_id")
    )
    if oversized_ids.isEmpty():
        return _apply_edits(_group_as_single_part(rows))
    regular, oversized = (
        rows.join(oversized_ids, "conv_id", how) for how in ("left_anti", "left_semi")
    )
    parts = checkpoint(_split_into_parts(oversized, row_weight, rows_per_part))
    part_transitions = parts.select(
        "conv_id", "part", _collapse_steps(col("symbols")).alias("moves")
    )
    boundary_states = _resolve_boundary_states(
        part_transitions, parts.agg(F.max("part")).first()[0], parts_per_level
    )
    return _apply_edits(_group_as_single_part(regular)).union(
        _apply_edits(parts.join(boundary_states, ["conv_id", "part"]))
    )


def get_repaired_turns(repairs: DataFrame) -> DataFrame:
    """Return each repaired turn's ``role`` and ``text``, with sort keys ``part`` and ``step``."""
    exploded = repairs.select(
        "conv_id", "part", posexplode("edits").alias("step", "each")
    )
    repaired_turns = exploded.where(col("each.edit") != agenda.DELETE)
    return repaired_turns.select("conv_id", "part", "step", "each.role", "each.text")


def build_repair_report(repairs: DataFrame) -> DataFrame:
    """Return the fault counts, repair ``cost``, ``audit`` string and digest of each conversation.

    ``gaps`` counts missing turn numbers, ``illegal`` counts invalid role transitions, and ``audit``
    concatenates the edits' initials. ``repaired_sha256`` hashes the repaired turns as 'role:text'
    lines. The parts of a split conversation are hashed incrementally, in order.
    """
    edits = col("edits")
    fault_counts = (
        size(edits) - size(array_remove(edits.fault, fault)) for fault in FAULTS
    )
    metrics = (
        _sum_array(edits.missing_before),
        *fault_counts,
        _sum_array(edits.is_illegal),
        _sum_array(edits.cost),
    )
    lines = transform(edits, lambda edit: concat(edit.role, lit(":"), edit.text))
    parts = repairs.select(
        "conv_id",
        array(*metrics).alias("sums"),
        array_join(edits.edit, "").alias("audit"),
        array_join(lines, "\n").cast("binary").alias("lines"),
        "part",
        "is_divided",
    )
    split_parts = parts.where("is_divided").repartition("conv_id")
    ordered_parts = parts.where("NOT is_divided").union(
        split_parts.sortWithinPartitions("conv_id", "part")
    )

    def summarise_conversation(conv_id: object, part_rows: Iterator[tuple]) -> tuple:
        totals = np.zeros(len(REPORT_COUNTS), np.int64)
        audits = []
        digest, separator = hashlib.sha256(), b""
        for _, counts, audit, text in part_rows:
            totals += counts
            audits.append(audit)
            if text:
                digest.update(separator + text)
                separator = b"\n"
        return conv_id, *totals.tolist(), "".join(audits), digest.hexdigest()

    def summarise_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        summaries = (
            summarise_conversation(*conversation)
            for conversation in groupby(rows, itemgetter(0))
        )
        return (list(zip(*chunk)) for chunk in batched(summaries, 4096))

    count_fields = ", ".join(f"{name} bigint" for name in REPORT_COUNTS)
    id_type = dict(repairs.dtypes)["conv_id"]
    schema = f"conv_id {id_type}, {count_fields}, audit string, repaired_sha256 string"
    return map_partitions(
        ordered_parts.drop("part", "is_divided"), summarise_partition, schema
    )


def _sum_array(values: Column) -> Column:
    non_null = array_compact(values).cast("array<bigint>")
    return aggregate(
        non_null, lit(0).cast("bigint"), lambda total, value: total + value
    )


def _group_as_single_part(rows: DataFrame) -> DataFrame:
    """Aggregate each conversation into a single part."""
    duplicate_window = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    partitioned = rows.repartition("conv_id").withColumn("part", lit(0).cast("long"))
    return _aggregate_parts(
        partitioned, row_number().over(duplicate_window) > 1
    ).withColumns(
        {
            "is_divided": lit(False),
            "before": lit(None).cast("struct<turn bigint, role string>"),
            "symbols": concat("symbols", lit(agenda.END)),
            "entry": lit(agenda.OPENING),
            "exit": lit(agenda.CLOSED),
        }
    )


def _split_into_parts(
    rows: DataFrame, row_weight: Column, rows_per_part: int
) -> DataFrame:
    """Split conversations into zero-based parts; ``before`` holds the previous part's last row."""
    positioned = with_running_total(
        with_duplicate_index(rows),
        "place",
        row_weight,
        ["conv_id", *_SORT_COLUMNS, "copy_no"],
    )
    content_hash = sha2(to_json(struct("conv_id", "role", "text")), 256)
    part = expr(f"(place - 1) div {rows_per_part}")
    positioned = positioned.withColumns({"words": content_hash, "part": part})
    duplicates = checkpoint(
        positioned.groupBy("words")
        .agg(F.min("place").alias("first_place"), F.count("*").alias("count"))
        .where("count > 1")
    )
    joined = salted_join(positioned, duplicates, "words", "left", counts=duplicates)
    parts = checkpoint(_aggregate_parts(joined, col("place") > col("first_place")))

    last_row = element_at("rows", -1)
    last_rows = parts.select(
        "conv_id",
        (col("part") + 1).alias("part"),
        struct(last_row.turn.alias("turn"), last_row.role.alias("role")).alias(
            "before"
        ),
    )
    part_bounds = parts.groupBy("conv_id").agg(
        F.min("part").alias("first"), F.max("part").alias("last")
    )
    end_symbol = when(col("part") == col("last"), agenda.END)
    return (
        salted_join(
            parts.join(last_rows, ["conv_id", "part"], "left"),
            prepare_lookup(part_bounds),
            "conv_id",
        )
        .withColumn("symbols", concat_ws("", "symbols", end_symbol))
        .withColumns({"part": col("part") - col("first"), "is_divided": lit(True)})
    )


def _aggregate_parts(rows: DataFrame, is_duplicate: Column) -> DataFrame:
    """Collect each part's sorted ``rows`` with their faults, and encode them as ``symbols``."""
    last_char = right(rtrim("text", lit(" \t\n\v\f\r")), lit(1))
    fault = (
        when(last_char == "", "blank")
        .when(col("is_repeat"), "duplicate")
        .when(~last_char.isin(".", "!", "?"), "truncated")
    )

    def encode_row(row: Column) -> Column:
        initial = row.role.substr(1, 1)
        role = when(initial.isin("s", "u", "a"), initial).otherwise(agenda.OTHER_ROLE)
        symbol = when(row.fault.isNull(), role).when(
            row.fault == "truncated", upper(role)
        )
        return symbol.otherwise(agenda.UNUSABLE)

    return (
        rows.withColumn("is_repeat", is_duplicate)
        .withColumn("fault", fault)
        .groupBy("conv_id", "part")
        .agg(
            sort_array(
                collect_list(struct(*_SORT_COLUMNS, "is_repeat", "fault"))
            ).alias("rows")
        )
        .withColumn("symbols", array_join(transform("rows", encode_row), ""))
    )


def _resolve_boundary_states(
    part_transitions: DataFrame, last_part: int, fan_in: int
) -> DataFrame:
    """Return each part's ``entry`` and ``exit`` states on the optimal path, given its ``moves``."""
    ordered_transitions = sort_array(collect_list(struct("part", "moves")))["moves"]
    groups = checkpoint(
        part_transitions.groupBy("conv_id", expr(f"part div {fan_in}").alias("group"))
        .agg(ordered_transitions.alias("choices"))
        .withColumnRenamed("group", "part")
    )
    if last_part < fan_in:
        groups = groups.withColumns(
            {"entry": lit(agenda.OPENING), "exit": lit(agenda.CLOSED)}
        )
    else:
        group_transitions = groups.select(
            "conv_id", "part", _collapse_steps(col("choices")).alias("moves")
        )
        groups = groups.join(
            _resolve_boundary_states(group_transitions, last_part // fan_in, fan_in),
            ["conv_id", "part"],
        )
    path_steps = groups.select(
        "*", posexplode(_find_best_path(col("choices"))).alias("step", "move")
    )
    part = col("part") * fan_in + col("step")
    return path_steps.select("conv_id", part.alias("part"), "move.entry", "move.exit")


def _apply_edits(parts: DataFrame) -> DataFrame:
    """Solve each part between its entry and exit states, and apply the edits to its rows."""

    def build_edit(transition: Column) -> Column:
        row = get("rows", transition.step)
        boundary_row = when(transition.step == 0, col("before"))
        prev_row = get("rows", transition.step - 1)
        prev_turn, prev_role = (
            coalesce(prev_row[field], boundary_row[field]) for field in ("turn", "role")
        )
        role_pair = concat(prev_role.substr(1, 1), row.role.substr(1, 1))
        expected_role = when(transition.exit == agenda.ASKED, "user").otherwise(
            "assistant"
        )
        role = when(transition.letter == agenda.KEEP, row.role).when(
            transition.letter != agenda.DELETE, expected_role
        )
        return struct(
            transition.letter.alias("edit"),
            transition.cost.alias("cost"),
            role.alias("role"),
            coalesce(row.text, lit("")).alias("text"),
            row.turn.alias("turn"),
            row.role.alias("given_role"),
            row.fault.alias("fault"),
            greatest(try_subtract(row.turn, prev_turn) - 1, lit(0)).alias(
                "missing_before"
            ),
            (~role_pair.isin("su", "ua", "au")).eqNullSafe(True).alias("is_illegal"),
        )

    with_paths = parts.withColumn("route", _find_best_path(col("symbols")))
    edits = transform("route", build_edit).alias("edits")
    return with_paths.select("conv_id", "part", "is_divided", edits)


def _find_best_path(steps: Column) -> Column:
    """Return the optimal transitions from ``entry`` to ``exit`` and the ``step`` each consumes."""
    return_type = DataType.fromDDL(_TRANSITIONS_TYPE.replace("steps", "step"))
    arrow_type = to_arrow_type(return_type)

    def find_indexed_path(
        raw_steps: object, entry_state: int, exit_state: int
    ) -> list[tuple]:
        path = agenda.find_min_cost_path(
            _build_step_transitions(raw_steps), entry_state, exit_state
        )
        cumulative_steps = np.cumsum(
            [transition.steps for transition in path], dtype=int
        ).tolist()
        return [
            (*transition[:-1], count - 1 if transition.steps else None)
            for transition, count in zip(path, cumulative_steps)
        ]

    @arrow_udf(return_type)
    def find_best_path_udf(
        batch: pa.Array, entry_states: pa.Array, exit_states: pa.Array
    ) -> pa.Array:
        """Solve each distinct input once, since most conversations encode to the same symbols."""
        inputs = list(
            zip(batch.to_pylist(), entry_states.to_pylist(), exit_states.to_pylist())
        )
        _, unique_indices, inverse_indices = np.unique(
            np.array(list(map(repr, inputs)), object),
            return_index=True,
            return_inverse=True,
        )
        return pa.array(
            [find_indexed_path(*inputs[index]) for index in unique_indices], arrow_type
        ).take(inverse_indices)

    return find_best_path_udf(steps, "entry", "exit")


def _collapse_steps(steps: Column) -> Column:
    return_type = DataType.fromDDL(_TRANSITIONS_TYPE)
    arrow_type = to_arrow_type(return_type)

    @arrow_udf(return_type)
    def collapse_steps_udf(batch: pa.Array) -> pa.Array:
        return pa.array(
            [
                agenda.collapse_steps(_build_step_transitions(raw_steps.as_py()))
                for raw_steps in batch
            ],
            arrow_type,
        )

    return collapse_steps_udf(steps)


def _build_step_transitions(
    raw_steps: str | list[list[dict]],
) -> agenda.StepTransitions:
    """Build the transitions available at each step from row symbols or per-part transitions."""
    if isinstance(raw_steps, str):
        return agenda.build_row_transitions(raw_steps)
    return [
        [agenda.Transition(**transition) for transition in transitions]
        for transitions in raw_steps
    ]
