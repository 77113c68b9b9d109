"""Estimate the number of guesses needed to crack a password, following zxcvbn (Wheeler, 2016).

A value is segmented into dictionary words, dates, repeats, keyboard walks and brute-force spans.
Costs are log10 guess counts, so they are additive and the cheapest segmentation is a shortest path.
"""

import math
import re
import string
from collections import defaultdict
from collections.abc import Iterator, Mapping
from itertools import accumulate, pairwise
from typing import NamedTuple

import ahocorasick

# Each character of a brute-force span, and each additional segment, multiplies the guesses by ten.
BRUTE_FORCE_COST = JOIN_COST = 1.0

# Common passwords and placeholder values, most likely first.
COMMON_WORDS = """
    password admin secret test example changeme qwerty letmein welcome default guest root user
    login master pass none null true false required optional string value your here token key api
    redacted hidden placeholder dummy sample todo undefined iloveyou monkey dragon football
    baseball sunshine princess shadow hunter love spring summer autumn winter
""".split()

# US keyboard layout, unshifted and shifted. Each row is offset half a key right of the one above.
_KEYBOARD = (
    ("1234567890-=", "!@#$%^&*()_+"),
    ("qwertyuiop[]", "QWERTYUIOP{}"),
    ("asdfghjkl;'", 'ASDFGHJKL:"'),
    ("zxcvbnm,./", "ZXCVBNM<>?"),
)
_ADJACENT_KEY_OFFSETS = {(0, -1), (0, 1), (-1, 0), (-1, 1), (1, -1), (1, 0)}

# Map leetspeak characters to the letters they replace.
_LEET_SUBSTITUTIONS = str.maketrans("@4310!$57", "aaeioisst")
_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

_YEAR = "(?:19|20)[0-9]{2}"
_MONTH = "(?:1[0-2]|0?[1-9])"
_DAY = "(?:3[01]|[12][0-9]|0?[1-9])"
_DAY_AND_MONTH = f"(?:{_DAY}[-/._]?{_MONTH}|{_MONTH}[-/._]?{_DAY})"
_DATE_GUESSES = {
    re.compile(f"(?=({_YEAR}))"): 100,
    re.compile(f"(?=({_YEAR}[-/._]?{_MONTH}[-/._]?{_DAY}))"): 36_500,
    re.compile(f"(?=({_DAY_AND_MONTH}[-/._]?{_YEAR}))"): 36_500,
    re.compile(f"(?=({_DAY_AND_MONTH}[-/._]?[0-9]{{2}}))"): 36_500,
}


class Segment(NamedTuple):
    """A span of a value, the pattern it matches, and its cost in log10 guesses."""

    pattern: str
    start: int
    end: int
    cost: float


class GuessCostEstimator:
    """Model an attacker who tries ``COMMON_WORDS``, then the supplied words by 1-based rank."""

    def __init__(self, ranks: Mapping[str, int]) -> None:
        self.words = ahocorasick.Automaton()
        extra_words = ((len(COMMON_WORDS) + rank, word) for word, rank in ranks.items())
        for rank, word in (*extra_words, *enumerate(COMMON_WORDS, 1)):
            self.words.add_word(word, (len(word), math.log10(rank)))
        self.words.make_automaton()
        keyboard = {
            key: (row, column)
            for row, layers in enumerate(_KEYBOARD)
            for layer in layers
            for column, key in enumerate(layer)
        }
        # Treat alphabetical sequences as walks on a single-row keyboard.
        self.layouts = keyboard, {
            key: (0, ord(key.lower())) for key in string.ascii_letters
        }

    def cheapest(self, value: str) -> tuple[float, list[Segment]]:
        """Return the value's minimum cost and the segmentation that achieves it."""
        segments_by_end = defaultdict(list)
        for segment in self.segments(value):
            segments_by_end[segment.end].append(segment)
        costs = [-JOIN_COST]
        backpointers = [None]
        brute_start = 0
        walk_iterators = [
            _find_keyboard_walks(value, layout, costs) for layout in self.layouts
        ]
        for end in range(1, len(value) + 1):
            # Only the best start position for a brute-force span ending here needs to be tracked.
            if (
                costs[end - 1]
                < costs[brute_start] + (end - 1 - brute_start) * BRUTE_FORCE_COST
            ):
                brute_start = end - 1
            brute = Segment(
                "brute", brute_start, end, (end - brute_start) * BRUTE_FORCE_COST
            )
            candidates = [
                *segments_by_end.pop(end, ()),
                *(s for it in walk_iterators for s in next(it)),
                brute,
            ]
            backpointers.append(min(candidates, key=lambda s: costs[s.start] + s.cost))
            costs.append(
                costs[backpointers[end].start] + backpointers[end].cost + JOIN_COST
            )
        path, end = [], len(value)
        while end:
            path.append(backpointers[end])
            end = backpointers[end].start
        return max(costs[-1], 0.0), path[::-1]

    def segments(self, value: str) -> Iterator[Segment]:
        """Yield every dictionary word, repeat and date found in the value."""
        yield from self._words(value)
        yield from self._repeats(value)
        for pattern, guesses in _DATE_GUESSES.items():
            for date in pattern.finditer(value):
                separators = 1 if date[1].isdigit() else 4
                yield Segment("date", *date.span(1), math.log10(guesses * separators))

    def _words(self, value: str) -> Iterator[Segment]:
        lowered, *_ = variants = get_normalized_variants(value)
        for variant in variants:
            for last_index, (length, cost) in self.words.iter(variant):
                start, end = last_index + 1 - length, last_index + 1
                token = value[start:end]
                has_common_casing = token.istitle() or token.isupper()
                case_bits = 1 if has_common_casing else sum(map(str.isupper, token))
                leet_bits = sum(
                    a != b for a, b in zip(lowered[start:end], variant[start:end])
                )
                yield Segment(
                    "word", start, end, cost + (case_bits + leet_bits) * math.log10(2)
                )

    def _repeats(self, value: str) -> Iterator[Segment]:
        for start, period, count in _find_tandem_repeats(value):
            unit = value[start : start + period]
            cost = self.cheapest(unit)[0] if period > 2 else period * BRUTE_FORCE_COST
            yield Segment(
                "repeat", start, start + period * count, cost + math.log10(count)
            )


def get_normalized_variants(value: str) -> list[str]:
    """Return the lowercased value and, if different, its leetspeak-decoded form."""
    lowered = (
        value.lower() if len(value.lower()) == len(value) else value.translate(_LOWER)
    )
    return list(dict.fromkeys([lowered, lowered.translate(_LEET_SUBSTITUTIONS)]))


def _find_tandem_repeats(value: str) -> Iterator[tuple[int, int, int]]:
    """Yield ``(start, period, count)`` for each tandem repeat whose unit is not itself a repeat.

    Two consecutive units always span a multiple of the period, so only those positions are probed.
    """
    runs: list[tuple[int, int, int]] = []
    for period in range(1, len(value) // 2 + 1):
        runs, pos = [run for run in runs if run[1] - run[0] >= 2 * period], 0
        run_ends = {
            a + (-a) % period: b
            for a, b, run_period in runs
            if period % run_period == 0
        }
        while pos + period < len(value):
            start, end = pos, run_ends.get(pos, pos + period)
            if pos not in run_ends and value[pos] == value[end]:
                while start and value[start - 1] == value[start - 1 + period]:
                    start -= 1
                while end < len(value) and value[end] == value[end - period]:
                    end += 1
                if end - start >= 2 * period:
                    runs.append((start, end, period))
                    yield start, period, (end - start) // period
            pos = end // period * period


def _find_keyboard_walks(
    value: str, layout: dict[str, tuple[int, int]], costs: list[float]
) -> Iterator[list[Segment]]:
    """For each end position, yield the walks ending there that could be in a cheapest segmentation.

    A walk is three or more adjacent keys, defined by its first key, length and direction at each
    turn. The caller extends ``costs`` between yields. A start that is no cheaper than an earlier
    one is pruned permanently, since extra keys add less to the log length of the longer walk.
    """
    moves = [
        a and b and (b[0] - a[0], b[1] - a[1])
        for a, b in pairwise(map(layout.get, value))
    ]
    turns = list(accumulate((a != b for a, b in pairwise(moves)), initial=0))
    starts = []
    for end in range(1, len(value) + 1):
        is_walk = (
            end > 2
            and moves[end - 3] in _ADJACENT_KEY_OFFSETS
            and moves[end - 2] in _ADJACENT_KEY_OFFSETS
        )
        walks, best_cost = [], math.inf
        for start in [*starts, end - 3] if is_walk else []:
            direction_cost = (turns[end - 2] - turns[start] + 1) * math.log10(
                len(_ADJACENT_KEY_OFFSETS)
            )
            cost = math.log10(len(layout) / 2 * (end - start)) + direction_cost
            if costs[start] + cost < best_cost:
                walks, best_cost = [*walks, Segment("walk", start, end, cost)], costs[
                    start
                ] + cost
        starts = [walk.start for walk in walks]
        yield walks
