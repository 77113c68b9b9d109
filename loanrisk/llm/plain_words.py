"""Fast-path tokenization of plain words: short runs of Latin letters, optionally followed by one
punctuation mark.

A tokenizer normalises and pre-tokenizes a text, then applies BPE merges one word at a time. Plain
words can instead be normalised with a character translation table and merged as a single batch.
"""

import json
import string

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.models import BPE

from loanrisk.llm.batches import to_binary_array, lengths_to_offsets, flatten_bytes

# ASCII and Latin-1 letters. None of them combines with adjacent characters.
LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
PUNCTUATION = ".,;:!?"

# Vectorised merging is quadratic in word length, so longer words fall back to the tokenizer.
MAX_LETTERS = 32


class BpeMerges:
    """Applies byte-pair encoding (BPE) merges to a batch of words."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        model = json.loads(tokenizer.to_str())["model"]
        vocab = model["vocab"]
        ranks = {
            vocab[a] << 32 | vocab[b]: rank
            for rank, (a, b) in enumerate(model["merges"])
        }
        self._results = np.array([vocab[a + b] for a, b in model["merges"]], np.int32)
        self._pairs = pd.Index(list(ranks), np.int64)
        self._ranks = np.array([*ranks.values(), len(self._results)], np.int32)

    def apply(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return an array with each word's token ids at its start offset, and -1 elsewhere.

        Words of equal length form the rows of a matrix. Each applies its lowest-ranked merge,
        leftmost on ties, and moves to the next shorter group. A word is done when no merge applies.
        """
        tokens = np.full(len(symbols), -1, np.int32)
        max_length = lengths.max(initial=1)
        active_starts = starts[:0]
        rows, ranks = (
            np.zeros((0, width), np.int32) for width in (max_length, max_length - 1)
        )
        for width in range(max_length, 0, -1):
            new_starts = starts[lengths == width]
            new_rows = symbols[new_starts[:, None] + np.arange(width)]
            active_starts = np.append(active_starts, new_starts)
            rows = np.vstack([rows, new_rows])
            ranks = np.vstack([ranks, self._rank(new_rows[:, :-1], new_rows[:, 1:])])
            if width == 1:
                break
            merge_idx = ranks.argmin(axis=1)
            can_merge = ranks[np.arange(len(merge_idx)), merge_idx] < len(self._results)
            tokens[active_starts[~can_merge, None] + np.arange(width)] = rows[
                ~can_merge
            ]
            active_starts = active_starts[can_merge]
            rows, ranks = self._merged(
                rows[can_merge], ranks[can_merge], merge_idx[can_merge]
            )
        tokens[active_starts] = rows[:, 0]
        return tokens

    def _merged(
        self, rows: np.ndarray, ranks: np.ndarray, merge_idx: np.ndarray
    ) -> list[np.ndarray]:
        """Return the rows and pair ranks after one merge per row. Only two ranks per row change."""
        row_idx = np.arange(len(merge_idx))
        width = ranks.shape[1]
        merged_ids = self._results[ranks[row_idx, merge_idx]]
        is_before = np.arange(width) < merge_idx[:, None]
        rows = np.where(is_before, rows[:, :-1], rows[:, 1:])
        ranks = np.where(is_before[:, :-1], ranks[:, :-1], ranks[:, 1:])
        rows[row_idx, merge_idx] = merged_ids
        for pair_idx in (merge_idx - 1, merge_idx):
            valid_rows = np.flatnonzero((pair_idx >= 0) & (pair_idx < width - 1))
            left_idx = pair_idx[valid_rows]
            ranks[valid_rows, left_idx] = self._rank(
                rows[valid_rows, left_idx], rows[valid_rows, left_idx + 1]
            )
        return [rows, ranks]

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left.astype(np.int64) << 32 | right
        return self._ranks[self._pairs.get_indexer(keys.ravel())].reshape(keys.shape)


class PlainWords:
    """Encodes plain words for a BPE tokenizer that uses an end-of-word suffix."""

    def __init__(self, tokenizer: Tokenizer, id_type: np.dtype) -> None:
        self._merges = BpeMerges(tokenizer)
        self._id_type = id_type
        self._spelling = [" "] * 0x100
        for char in LETTERS + PUNCTUATION:
            self._spelling[ord(char)] = " " * (char in PUNCTUATION) + " ".join(
                _pre_tokenize(tokenizer, char)
            )
        # Token id of each character inside a word (row 0) and at the end of a word (row 1).
        self._characters = sorted(map(ord, set("".join(self._spelling)) - {" "}))
        self._symbols = np.full((2, max([0xFF, *self._characters]) + 1), -1, np.int32)
        for row, suffix in enumerate(("", tokenizer.model.end_of_word_suffix)):
            for code_point in self._characters:
                if (
                    token_id := tokenizer.model.token_to_id(chr(code_point) + suffix)
                ) is not None:
                    self._symbols[row, code_point] = token_id

    @classmethod
    def of(cls, tokenizer: Tokenizer, id_type: np.dtype) -> "PlainWords | None":
        """Return an encoder, or None if the tokenizer is incompatible with the fast path.

        The tokenizer must cover every supported character and pre-tokenize character pairs the
        same way as the translation table.
        """
        model = tokenizer.model
        supported_chars = LETTERS + PUNCTUATION
        if not (
            isinstance(model, BPE)
            and model.end_of_word_suffix
            and tokenizer.pre_tokenizer
        ):
            return None
        if model.dropout or model.continuing_subword_prefix or model.ignore_merges:
            return None
        encoder = cls(tokenizer, id_type)
        char_pairs = " ".join(
            letter + char for letter in LETTERS for char in supported_chars
        )
        added_tokens = (
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        )
        is_compatible = (
            _pre_tokenize(tokenizer, char_pairs)
            == char_pairs.translate(encoder._spelling).split(" ")
            and all(
                len(_pre_tokenize(tokenizer, char)) == 1 for char in supported_chars
            )
            and (encoder._symbols[:, encoder._characters] >= 0).all()
            and not any(set(token) <= set(supported_chars) for token in added_tokens)
        )
        return encoder if is_compatible else None

    def encode(self, words: pa.Array) -> pa.Array:
        """Return the token ids of each plain word, packed as binary."""
        text = " ".join([*words.to_numpy(zero_copy_only=False), ""]).translate(
            self._spelling
        )
        code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        ends = np.flatnonzero(code_points == ord(" "))
        symbols = self._symbols[0].take(code_points)
        starts = np.append(0, ends + 1)
        symbols[ends - 1] = self._symbols[1].take(code_points[ends - 1])
        tokens = self._merges.apply(symbols, starts[:-1], ends - starts[:-1])
        (data, byte_offsets), token_positions = flatten_bytes(words), np.flatnonzero(
            tokens >= 0
        )
        has_punctuation = np.isin(
            data[byte_offsets[1:] - 1], list(PUNCTUATION.encode())
        )
        token_offsets = np.searchsorted(
            token_positions, starts[lengths_to_offsets(1 + has_punctuation)]
        )
        return to_binary_array(
            tokens[token_positions].astype(self._id_type), token_offsets
        )


def is_plain(words: pa.Array) -> np.ndarray:
    """Return whether each word is a short run of letters with an optional final punctuation mark."""
    matches = pc.match_substring_regex(
        words, f"^[{LETTERS}]{{1,{MAX_LETTERS}}}[{PUNCTUATION}]?$"
    )
    return matches.to_numpy(zero_copy_only=False)


def _pre_tokenize(tokenizer: Tokenizer, text: str) -> list[str]:
    """Normalise and pre-tokenize text into the words passed to the tokenizer's model."""
    if tokenizer.normalizer is not None:
        text = tokenizer.normalizer.normalize_str(text)
    return [word for word, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text)]
