"""Find the source of a document segment among many segments with the same two endpoints.

All candidate sources are prefiltered at once, using bitsets or matrix columns, against conditions
that every passage must meet. Only the remaining candidates are chained and aligned, earliest first.
"""

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from functools import reduce
from itertools import accumulate, groupby, pairwise
from operator import and_, or_
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from loanrisk.llm.batches import (
    lengths_to_offsets,
    flatten_bytes,
    flatten_lists,
    offsets_to_row_indices,
    concat_ranges,
)
from loanrisk.llm.chaining import Alignment, Anchor, align_chains, find_collinear_chains
from loanrisk.llm.shared_seeds import SeedShape


class PassageRules(NamedTuple):
    """Minimum length and identity of a passage, and the seed shape it is guaranteed to contain."""

    min_words: int
    min_identity: float
    shape: SeedShape

    @classmethod
    def of(cls, min_words: int, min_identity: float) -> "PassageRules":
        """Build rules with the longest seed shape that these thresholds guarantee."""
        return cls(min_words, min_identity, SeedShape.covering(min_words, min_identity))

    @property
    def edit_cost(self) -> float:
        """Number of matching words needed to offset one edit."""
        return self.min_identity / (1 - self.min_identity)


class DocumentSegment(NamedTuple):
    """A document's word hashes from offset ``start``; ``traced`` flags words in known passages.

    A matching passage must begin before ``inner_start`` and end after ``inner_end``.
    """

    doc_id: int
    start: int
    inner_start: int
    inner_end: int
    words: np.ndarray
    traced: np.ndarray


class Found(NamedTuple):
    """A matched passage: its word range, source document and seed positions in both documents."""

    doc_id: int
    low: int
    high: int
    source_doc_id: int
    seeds: list[Anchor]

    def moved(self, offset: int) -> "Found":
        """Return a copy shifted by ``offset`` words in its own document."""
        seeds = [
            (query_pos + offset, source_pos) for query_pos, source_pos in self.seeds
        ]
        return self._replace(
            low=self.low + offset, high=self.high + offset, seeds=seeds
        )


class _Seed(NamedTuple):
    low: int
    high: int
    holders: int


class SearchBatch:
    """A batch of search groups, each with query and source segments in document order."""

    def __init__(self, members: pa.Array, rules: PassageRules) -> None:
        members, offsets = flatten_lists(members)
        self._rules = rules
        self._pieces = offsets_to_row_indices(offsets)
        self._fields = [
            members.field(name).to_numpy() for name in DocumentSegment._fields[:4]
        ]
        self._seeks = members.field("seeks").to_numpy(zero_copy_only=False)
        self._words, self._traced, self._bounds = unpacked(members.field("words"))

    def passages(self) -> Iterator[tuple[int, Found]]:
        """Yield a (group index, passage) pair for each match of a query segment.

        Most queries have no match, so all groups are prefiltered together, 64 sources each per pass.
        """
        sources = np.flatnonzero(~self._seeks)
        queries = np.flatnonzero(self._seeks)
        group_ids = self._pieces
        is_candidate = np.zeros(len(self._seeks), bool)
        ranks = np.arange(len(sources)) - np.searchsorted(
            group_ids[sources], group_ids[sources]
        )
        for chunk in range(ranks.max(initial=-1) // 64 + 1):
            chunk_sources = sources[ranks // 64 == chunk]
            active_queries = queries[
                np.isin(group_ids[queries], group_ids[chunk_sources])
            ]
            source_bits = np.uint64(1) << (ranks[ranks // 64 == chunk] % 64).view(
                np.uint64
            )
            candidates = self._fitting(active_queries, chunk_sources)
            for prefilter in (self._with_enough_words, self._with_both_ends):
                active_queries = active_queries[candidates > 0]
                candidates = candidates[candidates > 0]
                has_query = np.isin(group_ids[chunk_sources], group_ids[active_queries])
                candidates = prefilter(
                    active_queries,
                    candidates,
                    chunk_sources[has_query],
                    source_bits[has_query],
                )
            group_candidates = np.zeros(group_ids[-1] + 1, np.uint64)
            np.bitwise_or.at(group_candidates, group_ids[active_queries], candidates)
            is_candidate[active_queries[candidates > 0]] = True
            is_candidate[chunk_sources] = (
                group_candidates[group_ids[chunk_sources]] & source_bits > 0
            )
        for group_id, indices in groupby(
            np.flatnonzero(is_candidate), group_ids.__getitem__
        ):
            indices = np.array(list(indices))
            index = SourceIndex(
                map(self._stretch, indices[~self._seeks[indices]]), self._rules
            )
            for query_idx in indices[self._seeks[indices]]:
                yield from (
                    (group_id, match)
                    for match in index.passages(self._stretch(query_idx))
                )

    def _fitting(self, queries: np.ndarray, sources: np.ndarray) -> np.ndarray:
        """Return a bitset per query of the earlier sources in its group with a compatible length."""
        (doc_ids, _, inner_start, inner_end), group_ids = self._fields, self._pieces
        slots = np.searchsorted(group_ids[sources], group_ids[queries])[
            :, None
        ] + np.arange(64)
        query = queries[:, None]
        source = sources.take(slots, mode="clip")
        min_lengths = (inner_end - inner_start) * self._rules.min_identity
        lengths = np.diff(self._bounds)
        is_eligible = (
            (slots < len(sources))
            & (group_ids[source] == group_ids[query])
            & (doc_ids[source] < doc_ids[query])
        )
        is_eligible &= (min_lengths[query] <= lengths[source]) & (
            min_lengths[source] <= lengths[query]
        )
        return np.packbits(is_eligible, bitorder="little").view(np.uint64)

    def _with_enough_words(
        self, queries: np.ndarray, candidates: np.ndarray, *source_args
    ) -> np.ndarray:
        """Clear a query's candidates if too many of its inner words are missing from all of them."""
        bitsets, rows, positions, _ = self._held(SeedShape(1, 0), queries, *source_args)
        inner_start, inner_end = (column[queries][rows] for column in self._fields[2:])
        is_missing = (
            (bitsets & candidates[rows] == 0)
            & (inner_start <= positions)
            & (positions < inner_end)
        )
        max_missing = np.diff(self._bounds)[queries] * (1 - self._rules.min_identity)
        return candidates * (
            np.bincount(rows[is_missing], minlength=len(queries)) <= max_missing
        )

    def _with_both_ends(
        self, queries: np.ndarray, candidates: np.ndarray, *source_args
    ) -> np.ndarray:
        """Apply the ``SourceIndex._spanning`` filter without checking the distance between seeds."""
        seeds = self._held(self._rules.shape, queries, *source_args)
        min_words = self._rules.min_words
        bitsets, rows, starts, ends = (column[seeds[0] > 0] for column in seeds)
        inner_start, inner_end, offsets = (
            column[queries][rows] for column in (*self._fields[2:], self._bounds)
        )
        is_left = ends <= inner_start
        is_right = starts >= inner_end
        is_untraced = ~(
            self._traced[offsets + starts] & self._traced[offsets + ends - 1]
        )

        def union_sources(seed_mask: np.ndarray) -> np.ndarray:
            result = np.zeros(len(queries), np.uint64)
            np.bitwise_or.at(result, rows[seed_mask], bitsets[seed_mask])
            return result

        forward = union_sources(is_left & is_untraced) & ~union_sources(
            (ends - inner_start >= min_words) & ~is_right
        )
        backward = union_sources(is_right & is_untraced) & ~union_sources(
            (inner_end - starts >= min_words) & ~is_left
        )
        return candidates & (
            forward & union_sources(is_right) | backward & union_sources(is_left)
        )

    def _held(
        self,
        shape: SeedShape,
        queries: np.ndarray,
        sources: np.ndarray,
        source_bits: np.ndarray,
    ) -> list[np.ndarray]:
        """Return the source bitset, query row, start and end of each query seed of this shape."""
        keys, rows, _, _ = self._seeds(shape, sources)
        source_keys = pa.array(keys).dictionary_encode()
        bitsets = np.zeros(len(source_keys.dictionary) + 1, np.uint64)
        np.bitwise_or.at(bitsets, source_keys.indices.to_numpy(), source_bits[rows])
        keys, *locations = self._seeds(shape, queries)
        return [
            bitsets[pc.index_in(keys, source_keys.dictionary).fill_null(-1).to_numpy()],
            *locations,
        ]

    def _seeds(self, shape: SeedShape, indices: np.ndarray) -> list[np.ndarray]:
        lengths = np.diff(self._bounds)[indices]
        seeds = []
        rows = offsets_to_row_indices(lengths_to_offsets(lengths))
        positions = concat_ranges(0 * lengths, lengths)
        words = self._words[concat_ranges(self._bounds[indices], lengths)]
        for hashes, width in shape.forms(words):
            valid = np.flatnonzero(positions[width - 1 :] >= width - 1)
            keys = hashes[valid].view(np.int64) + self._pieces[indices][rows[valid]]
            seeds.append(
                (keys, rows[valid], positions[valid], positions[valid] + width)
            )
        return list(map(np.concatenate, zip(*seeds)))

    def _stretch(self, segment_idx: int) -> DocumentSegment:
        word_slice = slice(*self._bounds[segment_idx : segment_idx + 2])
        fields = (int(column[segment_idx]) for column in self._fields)
        return DocumentSegment(
            *fields, self._words[word_slice], self._traced[word_slice]
        )


class SourceIndex:
    """Inverted index from words, bigrams and seeds to source segments, given in document order."""

    def __init__(
        self, segments: Iterable[DocumentSegment], rules: PassageRules
    ) -> None:
        distinct: dict[bytes, DocumentSegment] = {}
        for segment in segments:
            distinct.setdefault(segment.words.tobytes(), segment)
        self._stretches = list(distinct.values())
        self._rules = rules
        self._doc_ids = [source.doc_id for source in self._stretches]
        self._holders = defaultdict(int)
        self._searched: dict[tuple, list[Found]] = {}
        for source_idx, segment in enumerate(self._stretches):
            words = segment.words.tolist()
            bit = 1 << source_idx
            seeds = (hashes.tolist() for hashes, _ in rules.shape.forms(segment.words))
            for term in set(words).union(pairwise(words), *seeds):
                self._holders[term] |= bit

    def passages(self, query: DocumentSegment) -> list[Found]:
        """Return the passages that include untraced seeds at the ends of the query segment.

        Results are cached because repetitive text produces many identical segments.
        """
        cache_key = query.doc_id, query.words.tobytes(), query.traced.tobytes()
        if cache_key not in self._searched:
            self._searched[cache_key] = list(self._search(query))
        return [match.moved(query.start) for match in self._searched[cache_key]]

    def _search(self, query: DocumentSegment) -> Iterator[Found]:
        earlier_sources = (1 << bisect_left(self._doc_ids, query.doc_id)) - 1
        covered = query.traced.copy()
        seeds = [
            _Seed(position, position + width, bitset)
            for hashes, width in self._rules.shape.forms(query.words)
            for position, seed in enumerate(hashes.tolist())
            if (bitset := self._holders.get(seed, 0) & earlier_sources)
        ]
        bigram_bitsets = [
            self._holders.get(bigram, 0) for bigram in pairwise(query.words.tolist())
        ]
        candidates = self._spanning(query, seeds, bigram_bitsets, covered.tolist())
        for source_idx in self._alike(query, seeds, bigram_bitsets, candidates):
            if candidates >> source_idx & 1 and (
                matches := list(self._align(query, source_idx, covered))
            ):
                yield from matches
                if not (
                    candidates := self._spanning(
                        query, seeds, bigram_bitsets, covered.tolist()
                    )
                ):
                    return

    def _spanning(
        self,
        query: DocumentSegment,
        seeds: Sequence[_Seed],
        bigram_bitsets: Sequence[int],
        covered: Sequence[bool],
    ) -> int:
        """Return the bitset of sources with end seeds a passage apart, at least one of them uncovered.

        If a source has such a seed before the far end, the segment that ends there handles it instead.
        """
        (left_margin, right_margin), min_words = (
            self._rules.shape.margins,
            self._rules.min_words,
        )

        def find_spanning_sources(
            left_seeds: Sequence[_Seed],
            right_seeds: Sequence[_Seed],
            excluded: Iterator[int],
        ) -> int:
            if not left_seeds or not right_seeds:
                return 0
            starts_at = [0] * (len(covered) + 1)
            ends_at = [0] * (len(covered) + 1)
            for start, _, bitset in left_seeds:
                left_bigrams = reversed(
                    bigram_bitsets[max(start - left_margin, 0) : start]
                )
                for step, remaining in enumerate(
                    accumulate(left_bigrams, and_, initial=bitset)
                ):
                    starts_at[start - step] |= remaining
            for _, end, bitset in right_seeds:
                right_bigrams = bigram_bitsets[end - 1 : end - 1 + right_margin]
                for step, remaining in enumerate(
                    accumulate(right_bigrams, and_, initial=bitset)
                ):
                    ends_at[end + step] |= remaining
            return _union_bitsets(
                map(and_, accumulate(starts_at, or_), ends_at[min_words:])
            ) & ~_union_bitsets(excluded)

        def filter_uncovered(end_seeds: Sequence[_Seed]) -> list[_Seed]:
            return [
                seed
                for seed in end_seeds
                if not (covered[seed.low] and covered[seed.high - 1])
            ]

        inner_start = query.inner_start
        inner_end = query.inner_end
        left_seeds = [s for s in seeds if s.high <= inner_start]
        right_seeds = [s for s in seeds if s.low >= inner_end]
        forward_excluded = (
            s.holders
            for s in seeds
            if s.high - inner_start >= min_words and s.low < inner_end
        )
        backward_excluded = (
            s.holders
            for s in seeds
            if inner_end - s.low >= min_words and s.high > inner_start
        )
        return find_spanning_sources(
            filter_uncovered(left_seeds), right_seeds, forward_excluded
        ) | find_spanning_sources(
            left_seeds, filter_uncovered(right_seeds), backward_excluded
        )

    def _alike(
        self,
        query: DocumentSegment,
        seeds: Sequence[_Seed],
        bigram_bitsets: Sequence[int],
        candidates: int,
    ) -> Iterator[int]:
        """Yield the candidates that would align with the query if all shared words lined up.

        Each word missing from a source counts as an edit, as does each bigram whose words it only
        contains separately. An alignment extends from a seed to its best score on either side. The
        first few sources are scored first, because the rest are often not needed.
        """
        if not candidates:
            return
        word_bitsets = (self._holders.get(word, 0) for word in query.words.tolist())
        word_matches = _unpack_bitsets([0, *word_bitsets], candidates)
        bigram_matches = _unpack_bitsets([0, 0, *bigram_bitsets], candidates)
        seed_bitsets = [0] * len(word_matches)
        for seed in seeds:
            seed_bitsets[seed.low] |= seed.holders
        seed_matches = _unpack_bitsets(seed_bitsets, candidates)
        positions = np.arange(len(word_matches))[:, None]
        edit_cost = self._rules.edit_cost
        for source_indices in filter(
            len,
            np.split(np.flatnonzero(_unpack_bitsets([candidates], candidates)), [32]),
        ):
            has_word = word_matches[:, source_indices]
            gaps = (
                has_word & np.roll(has_word, 1, 0) & ~bigram_matches[:, source_indices]
            )
            # A word between two gaps can be scored as a single edit instead.
            penalties = gaps * np.where(
                np.roll(gaps, 1, 0), min(edit_cost, 1), edit_cost
            )
            scores = (np.where(has_word, 1, -edit_cost) - penalties).cumsum(axis=0)
            running_min = np.minimum.accumulate(scores - np.roll(penalties, -1, 0))
            starts, offsets_from_end = (
                np.maximum.accumulate(
                    positions * (np.diff(best, axis=0, prepend=best[:1]) != 0)
                )
                for best in (running_min, np.maximum.accumulate(scores[::-1]))
            )
            ends = len(query.words) - offsets_from_end[::-1]
            is_long_enough = seed_matches[:, source_indices] & (
                ends - starts >= self._rules.min_words
            )
            spans_inner = (
                is_long_enough & (starts < query.inner_start) & (ends > query.inner_end)
            )
            yield from source_indices[spans_inner.any(axis=0)].tolist()

    def _align(
        self, query: DocumentSegment, source_idx: int, covered: np.ndarray
    ) -> Iterator[Found]:
        """Chain the seeds shared with one source, align uncovered chains and update ``covered``."""
        rules = self._rules
        source = self._stretches[source_idx]
        match_matrix = np.zeros((len(query.words) + 1, len(source.words) + 1), bool)
        source_seeds = list(rules.shape.forms(source.words))
        for query_hashes, _ in rules.shape.forms(query.words):
            for source_hashes, _ in source_seeds:
                match_matrix[: len(query_hashes), : len(source_hashes)] |= (
                    query_hashes[:, None] == source_hashes
                )
        words = query.words.tolist(), source.words.tolist()
        for chain in find_collinear_chains(
            _match_endpoints(match_matrix), sum(match_matrix.shape)
        ):
            if covered[chain[0][0] : chain[-1][0] + sum(rules.shape)].all():
                continue
            for passage in align_chains(
                *words, [chain], rules.min_words, rules.edit_cost
            ):
                if not covered[passage.start : passage.end].all():
                    covered[passage.start : passage.end] = True
                    seeds = [
                        (query_pos, source.start + source_pos)
                        for query_pos, source_pos in _nearest_anchors(
                            passage, match_matrix
                        )
                    ]
                    yield Found(
                        query.doc_id, passage.start, passage.end, source.doc_id, seeds
                    )


def unpacked(packed: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Unpack segments into concatenated word hashes, per-word traced flags and segment offsets."""
    data, offsets = flatten_bytes(packed)
    packed_words = data.view(np.uint32)
    return (
        (packed_words >> 1).astype(np.uint64),
        packed_words & 1 > 0,
        offsets // packed_words.itemsize,
    )


def _union_bitsets(bitsets: Iterator[int]) -> int:
    return reduce(or_, bitsets, 0)


def _unpack_bitsets(bitsets: Sequence[int], mask: int) -> np.ndarray:
    """Return a boolean matrix with one row per source bitset, restricted to ``mask``."""
    n_bytes = (mask.bit_length() + 7) // 8
    packed = b"".join((bitset & mask).to_bytes(n_bytes, "little") for bitset in bitsets)
    bits = np.unpackbits(np.frombuffer(packed, np.uint8), bitorder="little")
    return bits.view(bool).reshape(len(bitsets), -1)


def _match_endpoints(match_matrix: np.ndarray) -> list[Anchor]:
    """Return the endpoints of each run of matching seeds, or of each block of one repeated word."""
    width, cells = match_matrix.shape[1], np.flatnonzero(match_matrix)
    for stride in (width + 1, width, 1):
        cells = cells[
            ~(match_matrix.take(cells - stride) & match_matrix.take(cells + stride))
        ]
    return [divmod(cell, width) for cell in cells.tolist()]


def _nearest_anchors(passage: Alignment, match_matrix: np.ndarray) -> Iterator[Anchor]:
    """Yield the seed match closest to the alignment diagonal at each position that has one."""
    start, end, source_start, source_end, _ = passage
    window = match_matrix[start:end, source_start:source_end]
    rows, columns = np.indices(window.shape)
    distances = np.where(
        window, abs(columns - rows * window.shape[1] / window.shape[0]), np.inf
    )
    for row in np.flatnonzero(window.any(axis=1)).tolist():
        yield start + row, source_start + int(distances[row].argmin())
