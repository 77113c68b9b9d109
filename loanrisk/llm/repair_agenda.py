"""Find the minimum-cost edits that make roles alternate, as a lightest derivation (Knuth, 1977).

Edits are the axioms of a weighted hypergraph. A repaired prefix and a valid next edit derive a
longer prefix, whose weight sums their costs and concatenates their audit strings. Extending a
prefix never lowers its weight and preserves the order of competing derivations. A priority queue
(the agenda) therefore gives each item its final weight the first time it is popped.
"""

import heapq
from collections.abc import Callable, Hashable, Iterable, Iterator, Mapping, Sequence
from typing import NamedTuple

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
EDIT_COSTS = {KEEP: 0, REROLE: 1, DELETE: 2, INSERT: 5}
TRUNCATION_COST = 5

# Conversation states: before the first turn, after a system prompt, after a user turn, after an
# assistant turn, and after the end of the conversation.
OPENING, PROMPTED, ASKED, ANSWERED, CLOSED = range(5)

# Maps (current state, first letter of the role) to the next state.
_ROLE_TRANSITIONS = {
    (OPENING, "s"): PROMPTED,
    (OPENING, "u"): ASKED,
    (PROMPTED, "u"): ASKED,
    (ASKED, "a"): ANSWERED,
    (ANSWERED, "u"): ASKED,
}

# A row is encoded as the first letter of its role, in upper case if it is truncated. These symbols
# encode an unknown role, a row that must be deleted, and the end of the conversation.
OTHER_ROLE, UNUSABLE, END = "o", "x", "$"


class Weight(NamedTuple):
    """The weight of a derivation, ordered by cost and then by its audit string of edit codes."""

    cost: int
    audit: str


class Transition(NamedTuple):
    """A weighted state transition. Every transition except an insertion consumes one step."""

    entry: int
    exit: int
    cost: int
    letter: str
    steps: int = 1


class RepairItem(NamedTuple):
    """A chart item asserting that the first ``steps`` steps can be repaired to end in ``state``."""

    steps: int
    state: int


StepTransitions = Sequence[Sequence[Transition]]
Deduction = tuple[Hashable, Sequence[Hashable]]


def lightest_derivations(
    axioms: Mapping[Hashable, Weight],
    get_deductions: Callable[[Hashable], Iterable[Deduction]],
) -> Iterator[tuple[Hashable, Weight]]:
    """Lazily yield derived items with their final weights, in ascending order of weight.

    ``get_deductions`` returns the hyperedges that use an item, as (conclusion, premises) pairs.
    """
    chart, agenda = dict(axioms), []

    def enqueue_conclusions(item: Hashable) -> None:
        for conclusion, premises in get_deductions(item):
            if conclusion not in chart and all(
                premise in chart for premise in premises
            ):
                costs, audits = zip(*(chart[premise] for premise in premises))
                heapq.heappush(
                    agenda, (Weight(sum(costs), "".join(audits)), conclusion)
                )

    for axiom in axioms:
        enqueue_conclusions(axiom)
    while agenda:
        weight, item = heapq.heappop(agenda)
        if item not in chart:
            chart[item] = weight
            yield item, weight
            enqueue_conclusions(item)


def build_row_transitions(symbols: str) -> StepTransitions:
    """Return the allowed transitions for each row encoded in ``symbols``."""
    transitions_by_symbol = {
        symbol: list(_generate_edits(symbol)) for symbol in set(symbols)
    }
    return [transitions_by_symbol[symbol] for symbol in symbols]


def find_min_cost_path(
    step_transitions: StepTransitions, start_state: int, end_state: int
) -> list[Transition]:
    """Return the minimum-cost path through all steps between two states. A path must exist."""
    goal, current, path = (
        RepairItem(len(step_transitions), end_state),
        RepairItem(0, start_state),
        [],
    )
    audit = next(
        weight.audit
        for item, weight in _derive_repairs(step_transitions, start_state)
        if item == goal
    )
    for letter in audit:
        candidates = step_transitions[current.steps]
        path.append(
            next(
                t for t in candidates if (t.entry, t.letter) == (current.state, letter)
            )
        )
        current = RepairItem(current.steps + path[-1].steps, path[-1].exit)
    return path


def collapse_steps(step_transitions: StepTransitions) -> list[Transition]:
    """Collapse all steps into one, with a minimum-cost transition per connected pair of states.

    Each audit string is replaced by one letter with the same sort order. Tie-breaking is unchanged
    because no audit string is a prefix of another: all end with the edit of the last row.
    """
    paths = sorted(
        (weight.audit, start_state, item.state, weight.cost)
        for start_state in range(CLOSED)
        for item, weight in _derive_repairs(step_transitions, start_state)
        if item.steps == len(step_transitions)
    )
    return [
        Transition(*path, chr(ord("a") + rank)) for rank, (_, *path) in enumerate(paths)
    ]


def _derive_repairs(
    step_transitions: StepTransitions, start_state: int
) -> Iterator[tuple[RepairItem, Weight]]:
    def get_deductions(item: Hashable) -> Iterator[Deduction]:
        if isinstance(item, RepairItem) and item.steps < len(step_transitions):
            for transition in step_transitions[item.steps]:
                if transition.entry == item.state:
                    yield RepairItem(item.steps + transition.steps, transition.exit), (
                        item,
                        transition,
                    )

    axioms = {t: Weight(t.cost, t.letter) for t in set().union(*step_transitions)}
    return lightest_derivations(
        axioms | {RepairItem(0, start_state): Weight(0, "")}, get_deductions
    )


def _generate_edits(symbol: str) -> Iterator[Transition]:
    dialogue_turns = [
        (state, next_state)
        for (state, role), next_state in _ROLE_TRANSITIONS.items()
        if role != "s"
    ]
    yield from (
        Transition(*turn, EDIT_COSTS[INSERT], INSERT, steps=0)
        for turn in dialogue_turns
    )
    if symbol == END:
        yield from (Transition(state, CLOSED, 0, "") for state in (OPENING, ANSWERED))
        return
    yield from (
        Transition(state, state, EDIT_COSTS[DELETE], DELETE) for state in range(CLOSED)
    )
    if symbol != UNUSABLE:
        penalty = TRUNCATION_COST * symbol.isupper()
        for (state, role), next_state in _ROLE_TRANSITIONS.items():
            edit = KEEP if role == symbol.lower() else REROLE
            if edit == KEEP or role != "s":
                yield Transition(state, next_state, EDIT_COSTS[edit] + penalty, edit)
