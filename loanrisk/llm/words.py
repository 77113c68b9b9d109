"""Vectorized 64-bit hashing of words and word shingles for batches of texts.

Words are delimited by ASCII whitespace. Case folding applies only to the ASCII letters A-Z.
"""

from collections.abc import Callable
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from loanrisk.llm.batches import (
    to_binary_array,
    lengths_to_offsets,
    flatten_bytes,
    offsets_to_row_indices,
    concat_ranges,
)

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN = 0x9E3779B97F4A7C15
_FIRST_MIX = 0xBF58476D1CE4E5B9
_SECOND_MIX = 0x94D049BB133111EB

_SPANS_PER_STEP = 4096


class Words:
    """The flattened words of a batch of texts; ``bounds`` holds the per-text word offsets."""

    def __init__(self, texts: pa.Array) -> None:
        space_terminated = pc.binary_join_element_wise(
            texts.cast(pa.binary()), b"", b" "
        )
        self.data, self.text_starts = flatten_bytes(space_terminated)
        self.starts, self.ends = find_true_runs(self.is_in_word)
        self.bounds = np.searchsorted(self.starts, self.text_starts)

    @property
    def is_in_word(self) -> np.ndarray:
        """Boolean mask of the non-whitespace bytes."""
        return (self.data != 0x20) & (self.data - np.uint8(0x09) > 4)

    @property
    def lowered(self) -> np.ndarray:
        """The text bytes with ASCII letters lowercased."""
        is_upper = self.data - np.uint8(ord("A")) < 26
        return self.data + is_upper.view(np.uint8) * np.uint8(0x20)

    @cached_property
    def hashes(self) -> np.ndarray:
        """The hash of each lowercased word."""
        return hash_short_spans(self.lowered, self.starts, self.ends)

    def shingles(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of all ``size``-word shingles in text order, and the per-text offsets.

        A shorter text yields a single shingle of all its words. A text with no words yields none.
        """
        counts = np.diff(self.bounds)
        padded_starts = self.bounds[:-1] + np.arange(len(counts)) * size
        num_positions = len(self.starts) + len(counts) * size
        padded = np.zeros(num_positions + size, np.uint64)
        padded[concat_ranges(padded_starts, counts)] = self.hashes
        hashes = padded[:num_positions].copy()
        for shift in range(1, size):
            hashes *= np.uint64(_GOLDEN)
            hashes += padded[shift : shift + num_positions]
        lengths = np.where(counts > 0, np.maximum(counts - size + 1, 1), 0)
        return mix64(hashes[concat_ranges(padded_starts, lengths)]), lengths_to_offsets(
            lengths
        )

    def code_points_before(self, positions: np.ndarray) -> np.ndarray:
        """Convert byte positions in ``data`` to code point offsets within the containing text."""
        text_starts = self.text_starts[
            np.searchsorted(self.text_starts, positions, "right") - 1
        ]
        trailing = np.flatnonzero(self.data & 0xC0 == 0x80)
        num_trailing = np.searchsorted(trailing, positions) - np.searchsorted(
            trailing, text_starts
        )
        return positions - text_starts - num_trailing


def shingle_sets(
    texts: pa.Array, size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's sorted distinct shingle hashes, their counts, and the per-text offsets."""
    shingles, offsets = Words(texts).shingles(size)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    starts = np.flatnonzero(group_start_mask(shingles, offsets_to_row_indices(offsets)))
    return (
        shingles[starts],
        np.diff(starts, append=len(shingles)),
        np.searchsorted(starts, offsets),
    )


def numbered_shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingles as collision-free ids, and the per-text offsets."""
    words = Words(texts)
    word_bytes = to_binary_array(
        words.lowered[words.is_in_word], lengths_to_offsets(words.ends - words.starts)
    )
    counts = np.diff(words.bounds)
    starts = words.bounds[:-1] + np.arange(len(counts)) * size
    ids = np.zeros(len(word_bytes) + len(counts) * size, np.int64)
    ids[concat_ranges(starts, counts)] = (
        word_bytes.dictionary_encode().indices.to_numpy() + 1
    )
    ids = sliding_reduce(
        lambda a, b: np.unique(a << 32 | b, return_inverse=True)[1], ids, size
    )
    counts = np.where(counts > 0, np.maximum(counts - size + 1, 1), 0)
    packed_keys = (
        offsets_to_row_indices(lengths_to_offsets(counts)) << 32
        | ids[concat_ranges(starts, counts)]
    )
    packed_keys.sort()
    packed_keys = packed_keys[group_start_mask(packed_keys)]
    return packed_keys & 0xFFFFFFFF, np.searchsorted(
        packed_keys >> 32, np.arange(len(counts) + 1)
    )


def group_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Flag the first row and every row that differs from the previous one in any column."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    return is_start


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of each run of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[0::2], edges[1::2]


def sliding_reduce(reducer: Callable, values: np.ndarray, width: int) -> np.ndarray:
    """Reduce each sliding window of ``width`` values with ``reducer``, e.g. minimum or maximum."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = reducer(values[:-step], values[step:])
        covered = covered + step
    return values


def hash_spans(symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash spans of an array. The spans must be in ascending order."""
    return mix64(_polynomial_hashes(symbols, starts, ends))


def hash_short_spans(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Hash byte spans like ``hash_spans``, reading the first eight bytes of each span at once."""
    powers = np.cumprod(np.full(9, _GOLDEN, np.uint64))
    masks = np.array([256**size - 1 for size in range(9)], np.uint64)
    byte_values = np.arange(256, dtype=np.uint64)
    pair_hashes = np.add.outer(byte_values * powers[0], byte_values).ravel()

    windows = np.ndarray(
        len(data) + 1, "<u8", np.append(data, np.zeros(8, np.uint8)), strides=1
    )
    lengths = ends - starts
    prefix_lengths = np.minimum(lengths, 8)
    long_spans = np.flatnonzero(lengths > 8)
    byte_pairs = (windows[starts] & masks.take(prefix_lengths)).view("<u2")
    prefix_hashes = pair_hashes.take(byte_pairs[3::4])
    for pair_index in (2, 1, 0):
        prefix_hashes *= powers[1]
        prefix_hashes += pair_hashes.take(byte_pairs[pair_index::4])
    tail_hashes = powers.take(prefix_lengths)
    tail_lengths = lengths[long_spans] - 8
    tails = data[concat_ranges(starts[long_spans] + 8, tail_lengths)]
    offsets = lengths_to_offsets(tail_lengths)
    tail_hashes[long_spans] = (
        _polynomial_hashes(tails, offsets[:-1], offsets[1:]) * powers[7]
    )
    return mix64(prefix_hashes + tail_hashes)


def _polynomial_hashes(
    symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Compute each span's polynomial hash from the difference of two prefix sums."""
    hashes = np.empty(len(starts), np.uint64)
    chunks = [
        slice(i, i + _SPANS_PER_STEP) for i in range(0, len(starts), _SPANS_PER_STEP)
    ]
    max_width = max((ends[chunk][-1] - starts[chunk][0] for chunk in chunks), default=0)
    powers = np.cumprod(np.full(max_width + 1, _GOLDEN, np.uint64))
    inverses = np.cumprod(np.full(max_width + 1, pow(_GOLDEN, -1, 2**64), np.uint64))
    sums = np.zeros(max_width + 1, np.uint64)
    for chunk in chunks:
        low, high = starts[chunk][0], ends[chunk][-1]
        np.cumsum(
            symbols[low:high] * powers[: high - low], out=sums[1 : high - low + 1]
        )
        first = starts[chunk] - low
        last = ends[chunk] - low
        hashes[chunk] = (sums[last] - sums[first]) * inverses[first] + powers[
            last - first
        ]
    return hashes


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer: bijective, with each output bit depending on all input bits."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(_FIRST_MIX)
    values ^= values >> np.uint64(27)
    values *= np.uint64(_SECOND_MIX)
    values ^= values >> np.uint64(31)
    return values
