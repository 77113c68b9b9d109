"""Minimal perfect hashing of 64-bit keys, based on BBHash (Limasset et al., 2017)."""

import math

import numpy as np

from loanrisk.llm.batches import lengths_to_offsets
from loanrisk.llm.words import mix64

BITS_PER_KEY_AND_LEVEL = 2


class PerfectHash:
    """Maps n distinct keys to slots 0 to n - 1 without gaps or collisions.

    Each level is a bit array. A key that hashes to a unique bit sets it, and colliding keys move to
    the next level. A key's slot is the number of set bits before its own. ``keys`` is in slot order.
    """

    def __init__(self, keys: np.ndarray) -> None:
        if not np.diff(np.sort(keys)).all():
            raise ValueError("The keys of a perfect hash must be distinct")
        self._levels: list[tuple[np.ndarray, np.ndarray]] = []
        remaining = keys
        while len(remaining):
            num_bits = 64 * math.ceil(BITS_PER_KEY_AND_LEVEL * len(remaining) / 64)
            bit_positions = _hash_to_bit_positions(
                remaining, len(self._levels), num_bits
            ).astype(np.int64)
            is_unique = np.bincount(bit_positions, minlength=num_bits) == 1
            words = np.packbits(is_unique, bitorder="little").view("<u8")
            self._levels.append(
                (
                    words,
                    len(keys)
                    - len(remaining)
                    + lengths_to_offsets(np.bitwise_count(words)),
                )
            )
            remaining = remaining[~is_unique[bit_positions]]
        self.keys = np.empty_like(keys)
        self.keys[self._unverified_slots(keys)] = keys

    def __len__(self) -> int:
        return len(self.keys)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's slot, or -1. Unknown keys can hash to a set bit, so hits are verified."""
        slots = self._unverified_slots(keys)
        hits = np.flatnonzero(slots >= 0)
        slots[hits[self.keys[slots[hits]] != keys[hits]]] = -1
        return slots

    def _unverified_slots(self, keys: np.ndarray) -> np.ndarray:
        slots = np.full(len(keys), -1)
        remaining = np.arange(len(keys))
        for level, (words, rank_offsets) in enumerate(self._levels):
            word_idx, bit_idx = np.divmod(
                _hash_to_bit_positions(keys[remaining], level, 64 * len(words)),
                np.uint64(64),
            )
            word_values = words[word_idx]
            bit_masks = np.uint64(1) << bit_idx
            is_set = word_values & bit_masks > 0
            ranks = rank_offsets[word_idx] + np.bitwise_count(
                word_values & (bit_masks - np.uint64(1))
            )
            slots[remaining[is_set]], remaining = ranks[is_set], remaining[~is_set]
        return slots


def _hash_to_bit_positions(keys: np.ndarray, level: int, num_bits: int) -> np.ndarray:
    return mix64(mix64(keys.view(np.uint64)) + np.uint64(level)) % np.uint64(num_bits)
