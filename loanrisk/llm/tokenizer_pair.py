"""Run two tokenizers over the same bytes, encoding each distinct word only once."""

from itertools import pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from loanrisk.llm.batches import (
    to_binary_array,
    lengths_to_offsets,
    byte_lengths,
    flatten_bytes,
)
from loanrisk.llm.tokenizer_files import load_tokenizer
from loanrisk.llm.word_encoder import MAX_CACHED_WORDS, WordCache

_BYTES_PER_CALL = 8192

# Prepended when encoding words so that none is treated as the start of a text.
_DUMMY_PREFIX = b" x"


class TokenizerFile(NamedTuple):
    """The content of a byte-level ``tokenizers`` file or a ``sentencepiece`` model."""

    content: bytes
    is_sentencepiece: bool

    @classmethod
    def read(cls, path: str) -> "TokenizerFile":
        """Read a tokenizer file, treating '.model' files as ``sentencepiece`` models."""
        return cls(Path(path).read_bytes(), path.endswith(".model"))


class PrefixSpaceTokenizer:
    """Encodes texts that begin with a space, treating special token strings as plain text."""

    def __init__(self, file: TokenizerFile) -> None:
        if file.is_sentencepiece:
            model = SentencePieceProcessor(model_proto=file.content)
            tokens = [_piece_bytes(model, piece_id) for piece_id in range(len(model))]
            self._encode = lambda text: model.encode(text[1:])
        else:
            tokenizer = load_tokenizer(file.content.decode())
            tokenizer.encode_special_tokens = True
            vocab = map(tokenizer.id_to_token, range(tokenizer.get_vocab_size()))
            alphabet = _byte_alphabet()
            tokens = [
                b"".join(alphabet.get(c) or c.encode() for c in token)
                for token in vocab
            ]
            encode = tokenizer.encode_batch_fast
            self._encode = lambda text: encode([text], add_special_tokens=False)[0].ids
        self.tokens = pa.array(tokens, pa.large_binary())
        self.lengths = byte_lengths(self.tokens).astype(np.int32)
        self.keeps_words_apart = not len(
            _word_starts(np.frombuffer(b"\n\n\n".join(tokens), "u1"))
        )
        self._lead_tokens = len(self.exact_ids(_DUMMY_PREFIX))

    def exact_ids(self, text: bytes) -> np.ndarray:
        """Return the text's token ids, or an empty array if they do not decode back to it."""
        ids = np.array(self._encode(text.decode()), np.int32)
        return (
            ids
            if flatten_bytes(self.tokens.take(ids))[0].tobytes() == text
            else ids[:0]
        )

    def word_ids(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode consecutive words in ``data`` and return their ids and per-word token counts."""
        text = _DUMMY_PREFIX + data[offsets[0] : offsets[-1]].tobytes()
        ids = self.exact_ids(text)[self._lead_tokens :]
        if len(offsets) == 2:
            return ids, np.array([len(ids)])
        if not len(ids):
            word_encodings = (
                self.word_ids(data, np.array(span)) for span in pairwise(offsets)
            )
            return tuple(map(np.concatenate, zip(*word_encodings)))
        return ids, np.diff(
            np.searchsorted(lengths_to_offsets(self.lengths[ids]), offsets - offsets[0])
        )


class TokenizerPair:
    """Encodes per word if neither tokenizer has a token that spans two words, otherwise per text."""

    def __init__(
        self, a: TokenizerFile, b: TokenizerFile, capacity: int = MAX_CACHED_WORDS
    ) -> None:
        self.sides = PrefixSpaceTokenizer(a), PrefixSpaceTokenizer(b)
        self.by_word = all(tokenizer.keeps_words_apart for tokenizer in self.sides)
        self._cache = WordCache(capacity)

    def encode(self, texts: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
        """Encode texts with a leading space; return concatenated ids and text offsets per tokenizer.

        A text gets no ids if it is empty or fails to round-trip in either tokenizer.
        """
        prefixed_texts = pc.binary_join_element_wise(b"", texts.cast(pa.binary()), b" ")
        encoded = (
            self._by_word(prefixed_texts)
            if self.by_word
            else self._by_text(prefixed_texts)
        )
        text_lengths = byte_lengths(prefixed_texts)
        is_valid = text_lengths > 1
        for tokenizer, (ids, offsets) in zip(self.sides, encoded):
            is_valid &= (
                np.diff(lengths_to_offsets(tokenizer.lengths[ids])[offsets])
                == text_lengths
            )
        return [
            (
                ids[np.repeat(is_valid, np.diff(offsets))],
                lengths_to_offsets(np.diff(offsets) * is_valid),
            )
            for ids, offsets in encoded
        ]

    def _by_text(self, prefixed_texts: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
        encoded = (
            [tokenizer.exact_ids(text) for text in prefixed_texts.to_pylist()]
            for tokenizer in self.sides
        )
        empty_ids = np.zeros(0, np.int32)
        return [
            (np.concatenate([empty_ids, *ids]), lengths_to_offsets(list(map(len, ids))))
            for ids in encoded
        ]

    def _by_word(self, prefixed_texts: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
        data, text_offsets = flatten_bytes(prefixed_texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[_word_starts(data)] = is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = to_binary_array(data, word_offsets).cast(pa.string())
        packed_ids, offsets = flatten_bytes(self._cache.look_up(words, self._new_words))
        packed_ids = packed_ids.view(np.int32)
        offsets = offsets[np.searchsorted(word_offsets, text_offsets)] // 4
        a_indices = np.flatnonzero(packed_ids >= 0)
        b_indices = np.flatnonzero(packed_ids < 0)
        a_offsets = np.searchsorted(a_indices, offsets)
        return [
            (packed_ids[a_indices], a_offsets),
            (~packed_ids[b_indices], offsets - a_offsets),
        ]

    def _new_words(self, words: pa.Array) -> pa.Array:
        """Build each word's cache entry: its A ids followed by the bitwise complements of its B ids."""
        if not len(words):
            return pa.array([], pa.large_binary())
        data, offsets = flatten_bytes(words)
        # A text's last word may end in whitespace, which could alter the next word's tokens; split there.
        is_chunk_end = ~_ends_word(data, offsets[1:]) | (
            np.diff(offsets // _BYTES_PER_CALL) > 0
        )
        chunks = list(
            pairwise([0, *(np.flatnonzero(is_chunk_end[:-1]) + 1), len(words)])
        )
        id_arrays = []
        for tokenizer, xor_mask in zip(self.sides, (0, -1)):
            encoded = (
                tokenizer.word_ids(data, offsets[start : end + 1])
                for start, end in chunks
            )
            ids, counts = map(np.concatenate, zip(*encoded))
            id_arrays.append(
                to_binary_array(ids ^ xor_mask, lengths_to_offsets(counts))
            )
        return pc.binary_join_element_wise(
            *id_arrays, pa.scalar(b"", pa.large_binary())
        )


def _word_starts(data: np.ndarray) -> np.ndarray:
    """Return the positions of spaces that directly follow a word."""
    spaces = np.flatnonzero(data[1:] == 0x20) + 1
    return spaces[_ends_word(data, spaces)]


def _ends_word(data: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return whether the character before each position is guaranteed not to be whitespace.

    In UTF-8, all non-ASCII whitespace begins with the byte C2, E1, E2 or E3.
    """
    last, second_last, third_last = (
        data.take(positions - offset, mode="clip") for offset in (1, 2, 3)
    )
    return (last > 0x20) & (second_last != 0xC2) & (third_last - np.uint8(0xE1) > 2)


def _byte_alphabet() -> dict[str, bytes]:
    """Map byte-level characters to bytes. Printable bytes map to themselves; the rest start at U+0100."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    non_printable = enumerate(sorted(set(range(256)).difference(printable)), 256)
    return {
        chr(code_point): bytes([byte])
        for code_point, byte in (*zip(printable, printable), *non_printable)
    }


def _piece_bytes(model: SentencePieceProcessor, piece_id: int) -> bytes:
    piece = model.id_to_piece(piece_id)
    if model.is_byte(piece_id):
        return bytes.fromhex(piece.removeprefix("<0x").removesuffix(">"))
    return piece.replace("▁", " ").encode()
