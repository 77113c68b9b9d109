"""Test conversation repair against an exhaustive edit script search. All turns are synthetic."""

import hashlib
import random
import re
from collections import defaultdict
from functools import cache
from itertools import pairwise, product

import pytest

from loanrisk.llm import plans
from loanrisk.llm import repair_agenda as agenda
from loanrisk.llm.conversation_repair import (
    repair_conversations,
    build_repair_report,
    get_repaired_turns,
)
from loanrisk.operators.small_tables import literal_table
from tests.llm.support import with_conflicting_columns
from tests.support import assert_same_rows, collect_by_key, data_folder, duckdb_rows

TURN_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
WHITE_SPACE = " \t\n\v\f\r"


def min_cost_edit_script(rows):
    """Return the cheapest script for (role, text, fault) rows as (cost, audit, repaired turns)."""

    @cache
    def search(index, role_initials):
        if not re.fullmatch("s?(ua)*u?", role_initials):
            return None
        if len(role_initials) > 4:
            return search(index, role_initials.replace("ua", "", 1))
        candidates, edits = [], []
        if index < len(rows):
            role, text, fault = rows[index]
            edits.append((2, "D", ()))
            if fault in (None, "truncated"):
                penalty = 5 * bool(fault)
                edits.append((penalty, "K", ((role, text),)))
                edits += [
                    (1 + penalty, "R", ((new_role, text),))
                    for new_role in ("user", "assistant")
                ]
        for num_inserts in range(3):
            for roles in product(("user", "assistant"), repeat=num_inserts):
                for cost, edit_code, turns in edits or [(0, "", ())]:
                    turns = (*((role, "") for role in roles), *turns)
                    next_initials = role_initials + "".join(
                        role[:1] or "?" for role, _ in turns
                    )
                    if edits:
                        suffix = search(index + 1, next_initials)
                    else:
                        suffix = (
                            (0, "", ())
                            if re.fullmatch("(s?(ua)+)?", next_initials)
                            else None
                        )
                    if suffix:
                        script = (
                            5 * num_inserts + cost,
                            "I" * num_inserts + edit_code,
                            turns,
                        )
                        candidates.append(
                            tuple(head + tail for head, tail in zip(script, suffix))
                        )
        return min(candidates, default=None)

    return search(0, "")


def reference_report(turns):
    conversations = defaultdict(list)
    for conv_id, turn, role, text in turns:
        if conv_id is not None:
            conversations[conv_id].append(
                (turn is not None, turn or 0, role or "", text or "")
            )
    for conv_id, conv_turns in conversations.items():
        rows = []
        for *_, role, text in sorted(conv_turns):
            if not text.strip(WHITE_SPACE):
                fault = "blank"
            elif (role, text) in [row[:2] for row in rows]:
                fault = "duplicate"
            else:
                fault = None if text.rstrip(WHITE_SPACE)[-1] in ".!?" else "truncated"
            rows.append((role, text, fault))
        turn_numbers = {
            turn for has_turn_number, turn, *_ in conv_turns if has_turn_number
        }
        cost, audit, repaired_turns = min_cost_edit_script(rows)
        yield (
            conv_id,
            (
                max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
                if turn_numbers
                else 0
            ),
            *(
                sum(row[2] == f for row in rows)
                for f in ("blank", "duplicate", "truncated")
            ),
            sum(
                a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in pairwise(rows)
            ),
            cost,
            audit,
            hashlib.sha256(
                "\n".join(map(":".join, repaired_turns)).encode()
            ).hexdigest(),
        )


def random_turns(rng, lengths):
    roles = (
        ["user"] * 4 + ["assistant"] * 4 + ["system", "tool", "agent", "User", "", None]
    )
    endings = [".", "?", "!\n", ".", ". \t", "", "…", ".\xa0"]
    for conv_id, length in enumerate(lengths):
        for _ in range(length):
            turn = rng.choice([None, *[rng.randrange(-1, 2 * length)] * 12])
            text = f"sagt {rng.randrange(length)}{rng.choice(endings)}"
            text = rng.choice([*[text] * 15, "", " \v", None])
            yield from [(conv_id, turn, rng.choice(roles), text)] * rng.choice(
                [1] * 9 + [3]
            )


def test_random_conversations_get_min_cost_edit_script(spark):
    turns = list(random_turns(random.Random(1), [n % 9 + 1 for n in range(400)]))
    turns += [(None, 1, "user", "Lost."), (-1, 0, "user", "long " * 400_000 + ".")]
    turns_df = with_conflicting_columns(literal_table(spark, turns, TURN_SCHEMA))
    turns_df = turns_df.withColumns(
        dict.fromkeys(["part", "fault", "rows", "entry", "exit"], turns_df.role)
    )
    report_df = build_repair_report(repair_conversations(turns_df))
    assert_same_rows(report_df.collect(), reference_report(turns))
    assert (
        report_df._jdf.queryExecution().optimizedPlan().toString().count("Repartition")
        == 1
    )


def test_long_conversations_match_reference_when_split_into_parts_and_levels(spark):
    turns = list(random_turns(random.Random(2), [70, 3, 40, 9, 1, 25, 12]))
    turns += [(7, 4, "user", "Again.")] * 30 + [(8, n, "user", " ") for n in range(11)]
    turns_df = literal_table(spark, turns, TURN_SCHEMA)
    repairs_df = repair_conversations(
        turns_df, rows_per_part=4, parts_per_level=3
    ).checkpoint()
    assert_same_rows(build_repair_report(repairs_df).collect(), reference_report(turns))
    input_row_counts = [
        sum(edit.edit != "I" for edit in part.edits) for part in repairs_df.collect()
    ]
    assert max(input_row_counts) == 4


def test_repairs_known_example_with_string_id(spark):
    rows = [(0, "system", "Be brief."), (1, "user", "Why?"), (1, "user", "Why?")]
    rows += [(2, "user", "Because."), (5, "assistant", "And then")]
    schema = TURN_SCHEMA.replace("bigint", "string", 1)
    repairs_df = repair_conversations(
        literal_table(spark, [("c", *row) for row in rows], schema)
    )
    assert collect_by_key(build_repair_report(repairs_df), "conv_id")["c"][1:8] == (
        2,
        0,
        1,
        1,
        2,
        5,
        "KKDRD",
    )
    turns = (
        get_repaired_turns(repairs_df)
        .orderBy("part", "step")
        .select("role", "text")
        .collect()
    )
    assert turns == [
        ("system", "Be brief."),
        ("user", "Why?"),
        ("assistant", "Because."),
    ]


def test_empty_input_produces_empty_report(spark):
    assert (
        build_repair_report(
            repair_conversations(literal_table(spark, [], TURN_SCHEMA))
        ).count()
        == 0
    )


def test_shared_dataset_repairs_match_reference(spark):
    data_dir = data_folder("sf0.01")
    _, turns = duckdb_rows(
        data_dir, "SELECT conv_id, turn, role, text FROM conversations"
    )
    assert_same_rows(
        plans.conversation_repairs(spark, data_dir).collect(), reference_report(turns)
    )


@pytest.mark.parametrize("length", range(5))
def test_min_cost_path_matches_reference_for_all_short_inputs(length):
    roles = {"s": "system", "u": "user", "a": "assistant", "o": "tool", "x": "user"}
    for symbols in product("suaoUAx", repeat=length):
        faults = (
            "blank" if s == "x" else "truncated" if s.isupper() else None
            for s in symbols
        )
        rows = [
            (roles[symbol.lower()], "", fault) for symbol, fault in zip(symbols, faults)
        ]
        transitions = agenda.build_row_transitions("".join(symbols) + agenda.END)
        path = agenda.find_min_cost_path(transitions, agenda.OPENING, agenda.CLOSED)
        actual = sum(step.cost for step in path), "".join(step.letter for step in path)
        assert actual == min_cost_edit_script(rows)[:2]


def test_hyperedge_requires_all_premises_to_be_derived():
    edges = [("ab", ("a", "b")), ("goal", ("ab", "ab", "c")), ("goal", ("dear",))]
    axioms = {
        name: agenda.Weight(cost, name)
        for name, cost in dict(a=1, b=2, c=1, dear=8).items()
    }
    derivations = agenda.lightest_derivations(
        axioms, lambda item: (e for e in edges if item in e[1])
    )
    assert list(derivations) == [("ab", (3, "ab")), ("goal", (7, "ababc"))]
