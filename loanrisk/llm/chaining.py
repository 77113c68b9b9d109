"""Collinear seed chaining and word-level alignment of two texts."""

import math
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

# Word offsets of a seed match in the text and in the source.
Anchor = tuple[int, int]

# X-drop cutoff: stop extending once the score falls below the best by the cost of this many edits.
MAX_DROP_EDITS = 10


class Alignment(NamedTuple):
    """Aligned word ranges in the text and the source, with the number of edits between them."""

    start: int
    end: int
    source_start: int
    source_end: int
    edits: int


def find_collinear_chains(
    anchors: Sequence[Anchor], max_gap: int
) -> list[list[Anchor]]:
    """Partition anchors into chains whose offsets increase in both texts, best chain first.

    Each word between two anchors costs 1, in either text. Each anchor scores enough to offset a
    gap of ``max_gap`` words in both texts.
    """
    anchors = sorted(anchors)
    if all(a < c and b < d for (a, b), (c, d) in pairwise(anchors)):
        scores, predecessors = _find_monotonic_predecessors(anchors, max_gap)
    else:
        anchors.sort(key=lambda anchor: (anchor[0], -anchor[1]))
        scores, predecessors = _find_best_predecessors(anchors, max_gap)

    chains, visited = [], {None}
    for index in sorted(range(len(anchors)), key=scores.__getitem__, reverse=True):
        chain = []
        while index not in visited:
            visited.add(index)
            chain.append(anchors[index])
            index = predecessors[index]
        if chain:
            chains.append(chain[::-1])
    return chains


def _find_monotonic_predecessors(
    anchors: Sequence[Anchor], max_gap: int
) -> tuple[list, list]:
    """Fast path of ``_find_best_predecessors`` for collinear anchors, where the nearest is best."""
    scores, predecessors, adjusted_score = [], [], -1
    for index, (pos, source_pos) in enumerate(anchors):
        prefix_score = adjusted_score - pos - source_pos
        scores.append(2 * max_gap + prefix_score if prefix_score > 0 else 2 * max_gap)
        predecessors.append(index - 1 if prefix_score > 0 else None)
        adjusted_score = scores[-1] + pos + source_pos
    return scores, predecessors


def _find_best_predecessors(
    anchors: Sequence[Anchor], max_gap: int
) -> tuple[list, list]:
    """Return the score and predecessor index of the best chain ending at each anchor.

    The gap cost separates into one term per anchor, so the best predecessor is a prefix maximum
    over source offsets, which a Fenwick tree finds in logarithmic time.
    """
    source_positions = sorted({source_pos for _, source_pos in anchors})
    sentinel = (-1, -1)
    tree = [sentinel] * (len(source_positions) + 1)
    scores, predecessors = [], []
    for index, (pos, source_pos) in enumerate(anchors):
        rank = node = bisect_left(source_positions, source_pos)
        best = sentinel
        while node:
            if tree[node] > best:
                best = tree[node]
            node &= node - 1
        prefix_score = best[0] - pos - source_pos
        scores.append(2 * max_gap + max(prefix_score, 0))
        predecessors.append(best[1] if prefix_score > 0 else None)
        candidate = (scores[-1] + pos + source_pos, index)
        node = rank + 1
        while node < len(tree) and candidate > tree[node]:
            tree[node] = candidate
            node += node & -node
    return scores, predecessors


def align_chains(
    words: list,
    source: list,
    chains: Sequence[Sequence[Anchor]],
    min_words: int,
    edit_cost: float,
) -> Iterator[Alignment]:
    """Yield alignments of at least ``min_words`` words along the chains.

    A matched word scores 1 and an edit costs ``edit_cost``. Each anchor not yet reached is extended
    in both directions. Consecutive segments of a chain are merged if both score more than the gap
    between them costs. Anchors well inside an earlier alignment are skipped.
    """
    reversed_texts = (words[::-1], source[::-1])
    covered = bytearray(len(words))

    def score(segment: Alignment) -> float:
        return segment.end - segment.start - segment.edits * (1 + edit_cost)

    for chain in chains:
        segments: list[Alignment] = []
        for pos, source_pos in chain:
            if segments and pos < segments[-1].end:
                continue
            if source_pos >= len(source) or all(covered[pos : pos + min_words]):
                continue
            left = _extend_alignment(
                *reversed_texts, len(words) - pos, len(source) - source_pos, edit_cost
            )
            right = _extend_alignment(words, source, pos, source_pos, edit_cost)
            segment = Alignment(
                pos - left[0],
                pos + right[0],
                source_pos - left[1],
                source_pos + right[1],
                left[2] + right[2],
            )
            if segments:
                last = segments[-1]
                gaps = segment.start - last.end, segment.source_start - last.source_end
                if min(gaps) >= 0 and max(gaps) * edit_cost < min(
                    score(last), score(segment)
                ):
                    edits = last.edits + max(gaps) + segment.edits
                    segment = segments.pop()._replace(
                        end=segment.end, source_end=segment.source_end, edits=edits
                    )
            segments.append(segment)
        for segment in segments:
            if segment.end - segment.start >= min_words:
                covered[segment.start : segment.end] = b"\1" * (
                    segment.end - segment.start
                )
                yield segment


def _extend_alignment(
    words: list, source: list, pos: int, source_pos: int, edit_cost: float
) -> tuple:
    """Return the text length, source length and edit count of the best forward extension.

    For each edit count, only the furthest point on each diagonal is kept (Zhang et al., 2000).
    """
    remaining = len(words) - pos
    source_remaining = len(source) - source_pos
    best = (0, 0, 0)
    best_score = 0.0
    edits = 0
    frontier = {0: 0}
    max_drop = MAX_DROP_EDITS * edit_cost
    min_score = -max_drop
    while frontier:
        next_frontier: dict[int, int] = {}
        get_furthest = next_frontier.get
        cost = edits * (1 + edit_cost)
        for diagonal, offset in frontier.items():
            limit = source_remaining - diagonal
            if limit > remaining:
                limit = remaining
            if offset < limit:
                if words[pos + offset] == source[source_pos + diagonal + offset]:
                    offset += _run(
                        words,
                        source,
                        pos + offset,
                        source_pos + diagonal + offset,
                        limit - offset,
                    )
            elif offset > limit:
                continue
            score = (offset + diagonal if diagonal > 0 else offset) - cost
            if score >= min_score:
                if score > best_score:
                    best = (offset, offset + diagonal, edits)
                    best_score = score
                    min_score = score - max_drop
                if get_furthest(diagonal - 1, -1) <= offset:
                    next_frontier[diagonal - 1] = offset + 1
                if get_furthest(diagonal, -1) <= offset:
                    next_frontier[diagonal] = offset + 1
                if get_furthest(diagonal + 1, -1) < offset:
                    next_frontier[diagonal + 1] = offset
        if not edits and _is_dead_end(
            words, source, pos + best[0], source_pos + best[1], edit_cost
        ):
            break
        frontier, edits = next_frontier, edits + 1
    return best


def _run(words: list, source: list, pos: int, source_pos: int, limit: int) -> int:
    """Count consecutive matching words from a known match, comparing long runs by slice."""
    length = 1
    while length < limit and words[pos + length] == source[source_pos + length]:
        length += 1
        if length == 8:
            while (end := length + 16) <= limit and (
                words[pos + length : pos + end]
                == source[source_pos + length : source_pos + end]
            ):
                length = end
    return length


def _is_dead_end(
    words: list, source: list, pos: int, source_pos: int, edit_cost: float
) -> bool:
    """Return whether an n-gram check rules out improving the score beyond a mismatch.

    While the texts share no n-gram, each edit costs more than the matches after it score. This
    bounds how far an extension can get before reaching the X-drop cutoff.
    """
    for n in range(2, min(math.ceil(edit_cost), 3) + 1):
        lookahead = n * (int(MAX_DROP_EDITS * edit_cost / (edit_cost - n + 1)) + 2)
        text_ngrams = zip(*[words[pos + shift : pos + lookahead] for shift in range(n)])
        source_ngrams = zip(
            *[source[source_pos + shift : source_pos + lookahead] for shift in range(n)]
        )
        if set(text_ngrams).isdisjoint(source_ngrams):
            return True
    return False
