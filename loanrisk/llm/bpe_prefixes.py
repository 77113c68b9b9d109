"""Compute the exact byte-level BPE token count of every prefix of a text by dynamic programming.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is the BPE
encoding of that pair's bytes (Berglund and van der Merwe, 2023). So among the tokens ending at a
given byte, exactly one can follow the last token of the prefix that precedes it. That token ends
the current prefix and adds one to the preceding prefix's count. Nothing is merged or encoded twice.
"""

import json
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa

from loanrisk.llm.batches import to_binary_array, lengths_to_offsets, flatten_bytes
from loanrisk.llm.tokenizer_files import load_tokenizer

_UNKNOWN, _LETTER, _NUMBER, _SIGN, _SPACE = range(5)

# Contraction suffixes that byte-level tokenizers group with the preceding apostrophe.
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

# Pieces (pre-tokens) up to this length are vectorized, one byte per step. The few longer ones are
# faster to process individually.
_MAX_SHARED_STEPS = 96


class PrefixCounter:
    """Computes the change in prefix token count at each code point of a text."""

    def __init__(self, tokenizer_json: str) -> None:
        self.tokenizer = load_tokenizer(tokenizer_json)
        self.table = _LastTokenSolver(
            self.tokenizer.model, json.loads(tokenizer_json)["model"]["vocab"]
        )
        self.classes = np.zeros(0x110000, np.uint8)

    def steps(self, texts: pa.Array) -> pa.Array:
        """Return an int8 token count delta per code point, computing each distinct word once."""
        data, offsets = flatten_bytes(texts)
        # No piece continues from a visible character into whitespace, so it is safe to split there.
        # Visible means non-space printable ASCII, or any two-byte character from U+00C0 onward.
        is_visible = data - np.uint8(0x21) < 0x5E
        is_visible[1:] |= data[:-1] - np.uint8(0xC3) < 0x1D
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = is_visible[:-1] & (
            (data[1:] == ord(" ")) | (data[1:] == ord("\n"))
        )
        is_boundary[offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = to_binary_array(data, word_offsets).dictionary_encode()
        deltas, delta_offsets = flatten_bytes(
            self._word_steps(words.dictionary).take(words.indices)
        )
        return to_binary_array(
            deltas, delta_offsets[np.searchsorted(word_offsets, offsets)]
        )

    def _word_steps(self, words: pa.Array) -> pa.Array:
        data, offsets = flatten_bytes(words)
        code_points = np.frombuffer(
            data.tobytes().decode().encode("utf-32-le"), np.uint32
        )
        byte_offsets = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
        offsets = np.searchsorted(byte_offsets, offsets)
        piece_offsets, trimmed_runs, contraction_starts = self._split(
            code_points, offsets
        )

        local_counts = self.table.counts(
            data, byte_offsets[piece_offsets[:-1]], byte_offsets[piece_offsets[1:]]
        )
        token_offsets = lengths_to_offsets(
            local_counts[byte_offsets[piece_offsets[1:]]]
        )
        counts = (
            np.repeat(token_offsets[:-1], np.diff(piece_offsets))
            + local_counts[byte_offsets[1:]]
        )
        # A prefix is pre-tokenized differently from the whole word in two cases: trailing
        # whitespace stays in one piece, and a partial contraction is an apostrophe and a letter.
        starts = byte_offsets[piece_offsets[trimmed_runs]]
        ends = byte_offsets[piece_offsets[trimmed_runs + 1] + 1]
        full_run_counts = self.table.counts(data, starts, ends)[ends]
        counts[piece_offsets[trimmed_runs + 1]] = (
            token_offsets[trimmed_runs] + full_run_counts
        )
        counts[contraction_starts + 1] = counts[contraction_starts] + 1
        deltas = pa.array(np.diff(counts, prepend=0)).cast(pa.int8())
        return to_binary_array(deltas.to_numpy(), offsets)

    def _split(
        self, code_points: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Split words into pieces, matching the tokenizer's pre-tokenization.

        Returns the piece offsets, the indices of whitespace pieces whose last character moved
        to the next piece, and the start positions of two-letter contractions.
        """
        classes = self._classify(code_points)
        is_boundary = np.zeros(len(code_points) + 3, bool)
        is_boundary[offsets] = True
        is_start = is_boundary.copy()
        is_space = classes == _SPACE
        is_start[1 : len(code_points)] |= classes[1:] != classes[:-1]

        last_spaces = np.flatnonzero(
            is_space[:-1] & ~is_space[1:] & ~is_boundary[1 : len(code_points)]
        )
        trimmed_run_ends = last_spaces[~is_start[last_spaces]]
        is_start[last_spaces] = True
        is_start[last_spaces[code_points[last_spaces] == ord(" ")] + 1] = False

        apostrophes = np.flatnonzero(
            (code_points == ord("'")) & is_start[: len(code_points)]
        )
        padded = np.append(code_points, np.zeros(2, np.uint32))
        two_letter_starts = []
        for suffix in _CONTRACTIONS:
            matches = apostrophes
            for shift, letter in enumerate(suffix, 1):
                matches = matches[
                    (padded[matches + shift] == ord(letter))
                    & ~is_boundary[matches + shift]
                ]
            is_start[matches + 1], is_start[matches + 1 + len(suffix)] = False, True
            if len(suffix) == 2:
                two_letter_starts.append(matches)
        piece_offsets = np.flatnonzero(is_start)
        return (
            piece_offsets,
            np.searchsorted(piece_offsets, trimmed_run_ends) - 1,
            np.concatenate(two_letter_starts),
        )

    def _classify(self, code_points: np.ndarray) -> np.ndarray:
        """Classify code points, probing the tokenizer for new ones as Unicode versions differ."""
        pre_tokenize = self.tokenizer.pre_tokenizer.pre_tokenize_str
        for code_point in np.unique(
            code_points[self.classes[code_points] == _UNKNOWN]
        ).tolist():
            probes = ((_LETTER, "a"), (_NUMBER, "1"), (_SIGN, "!"))
            matches = (
                char_class
                for char_class, probe in probes
                if len(pre_tokenize(probe + chr(code_point))) == 1
            )
            self.classes[code_point] = next(matches, _SPACE)
        return self.classes[code_points]


class _LastTokenSolver:
    """Runs the dynamic program within pieces, matching tokens with an Aho-Corasick automaton."""

    def __init__(self, model, vocabulary: dict[str, int]) -> None:
        # Token ids start at 1 here; 0 marks the start of a piece.
        tokens = ["", *vocabulary]
        token_ids = {token: token_id for token_id, token in enumerate(tokens)}
        prefixes = sorted(
            {token[:size] for token in tokens for size in range(len(token) + 1)}
        )
        states = {prefix: state for state, prefix in enumerate(prefixes)}
        alphabet = _byte_alphabet()

        def find_longest_suffix(text: str, lookup: dict[str, int]) -> int:
            while text not in lookup:
                text = text[1:]
            return lookup[text]

        def is_valid_pair(left: int, right: int) -> bool:
            if not right:
                raise ValueError("The vocabulary cannot spell every byte sequence")
            pair = [tokens[left], tokens[right]] if left else [tokens[right]]
            return [token.value for token in model.tokenize("".join(pair))] == pair

        self.sizes = np.array([len(token) for token in tokens])
        self.longest = np.array(
            [find_longest_suffix(prefix, token_ids) for prefix in prefixes]
        )
        self.shorter = np.array(
            [find_longest_suffix(token[1:], token_ids) for token in tokens]
        )
        self.advance = _MemoizedFunction(
            lambda state, byte: find_longest_suffix(
                prefixes[state] + alphabet[byte], states
            )
        )
        self.may_follow = _MemoizedFunction(is_valid_pair)

    def counts(
        self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Return the token count of every non-empty prefix of each piece, indexed by end offset."""
        last_tokens, counts = np.zeros((2, len(data) + 1), np.int32)
        is_long = ends - starts > _MAX_SHARED_STEPS
        for start, end in zip(starts[is_long], ends[is_long]):
            counts[start + 1 : end + 1] = self._counts_of_one(data[start:end].tobytes())
        starts, ends = starts[~is_long], ends[~is_long]
        states = np.zeros(len(starts), np.int64)
        prefix_len = 0
        while len(starts):
            states = self.advance.many(states, data[starts + prefix_len])
            prefix_len += 1
            positions = starts + prefix_len
            tokens = self.longest[states]
            while len(positions):
                sizes = self.sizes[tokens]
                token_starts = positions - sizes
                has_previous = sizes < prefix_len
                last_tokens[positions], counts[positions] = (
                    tokens,
                    counts[token_starts] * has_previous + 1,
                )
                invalid = np.flatnonzero(
                    self.may_follow.many(
                        last_tokens[token_starts] * has_previous, tokens
                    )
                    == 0
                )
                positions = positions[invalid]
                tokens = self.shorter[tokens[invalid]]
            active = np.flatnonzero(starts + prefix_len < ends)
            starts = starts[active]
            ends = ends[active]
            states = states[active]
        return counts

    def _counts_of_one(self, piece: bytes) -> list[int]:
        last_tokens, counts, state = [0], [0], 0
        for byte in piece:
            state = self.advance.one(state, byte)
            token = self.longest.item(state)
            while not self.may_follow.one(last_tokens[-self.sizes.item(token)], token):
                token = self.shorter.item(token)
            counts.append(counts[-self.sizes.item(token)] + 1)
            last_tokens.append(token)
        return counts[1:]


class _MemoizedFunction:
    """Memoizes a function of two integers in fixed-size caches, for scalar and vectorized calls."""

    BITS = 20

    def __init__(self, function: Callable[[int, int], int]) -> None:
        self.function = function
        self.one = lru_cache(2**16)(function)
        self.keys, self.values = np.full(2**self.BITS, -1), np.zeros(
            2**self.BITS, np.int32
        )

    def many(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left.astype(np.int64) << 32 | right
        slots = (keys * 0x2545F4914F6CDD1D >> 64 - self.BITS) & 2**self.BITS - 1
        values = self.values[slots]
        misses = np.flatnonzero(self.keys[slots] != keys)
        if len(misses):
            new_keys, inverse = np.unique(keys[misses], return_inverse=True)
            results = [self.function(*divmod(key, 2**32)) for key in new_keys.tolist()]
            values[misses] = np.array(results)[inverse]
            # On a hash collision, cache only one key per slot.
            to_cache = misses[np.unique(slots[misses], return_index=True)[1]]
            self.keys[slots[to_cache]], self.values[slots[to_cache]] = (
                keys[to_cache],
                values[to_cache],
            )
        return values


def _byte_alphabet() -> list[str]:
    """Map bytes to vocabulary characters: visible Latin-1 to itself, the rest to U+0100 onward."""
    fallback_code_points = iter(range(0x100, 0x200))
    return [
        chr(b if chr(b).isprintable() and b != 0x20 else next(fallback_code_points))
        for b in range(0x100)
    ]
