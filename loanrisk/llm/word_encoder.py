"""Batch tokenization with a word-level cache, so each distinct word is tokenized only once."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from loanrisk.llm.batches import (
    to_binary_array,
    lengths_to_offsets,
    byte_lengths,
    flatten_bytes,
    flatten_lists,
    slice_by_size,
)
from loanrisk.llm.plain_words import PlainWords, is_plain
from loanrisk.llm.tokenizer_files import load_tokenizer

MAX_CACHED_WORDS = 1_000_000

# Tokenizing one long string is much faster than tokenizing each word separately. Words are joined
# with this rare character so that the token ids can be split back into words afterwards.
_SEPARATOR = "~"
_BYTES_PER_CALL = 8192


class WordCache:
    """LFU cache of token ids by word. On overflow, it evicts down to 75% of its capacity."""

    def __init__(self, capacity: int) -> None:
        self.capacity, self.uses = capacity, np.zeros(0)
        self.words = pa.array([], pa.string())
        self.ids = pa.array([], pa.large_binary())

    def look_up(
        self, words: pa.Array, encode: Callable[[pa.Array], pa.Array]
    ) -> pa.Array:
        """Return the token ids of each word, encoding each distinct cache miss once."""
        words = words.dictionary_encode()
        return self._look_up_distinct(words.dictionary, encode).take(words.indices)

    def _look_up_distinct(self, words: pa.Array, encode: Callable) -> pa.Array:
        positions = pc.index_in(self.words, value_set=words).fill_null(-1).to_numpy()
        hits = np.flatnonzero(positions >= 0)
        cache_indices = np.full(len(words), -1)
        cache_indices[positions[hits]] = hits
        misses = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self.words) + np.arange(len(misses))
        self.ids = pa.concat_arrays([self.ids, encode(misses)])
        self.words = pa.concat_arrays([self.words, misses])
        self.uses = np.append(self.uses, np.zeros(len(misses)))
        self.uses[cache_indices] += 1
        token_ids = self.ids.take(cache_indices)
        if len(self.words) > self.capacity:
            most_used = np.argsort(-self.uses, kind="stable")[: self.capacity * 3 // 4]
            self.words, self.ids = self.words.take(most_used), self.ids.take(most_used)
            self.uses = self.uses[most_used]
        return token_ids


class WordEncoder:
    """Encodes per word if the tokenizer discards whitespace, and per text otherwise."""

    def __init__(
        self, definition: str, id_type: np.dtype, capacity: int = MAX_CACHED_WORDS
    ) -> None:
        self.tokenizer = load_tokenizer(definition)
        self.id_type = id_type
        self.cache, self.divider = WordCache(capacity), self._ids(_SEPARATOR)
        probe = " One,\ttwo\n\n3 's\r\x0b\x0cend. "
        per_word_ids = np.concatenate([self._ids(word) for word in probe.split()])
        added_tokens = (
            tok.content for tok in self.tokenizer.get_added_tokens_decoder().values()
        )
        self.by_word = (
            np.array_equal(self._ids(probe), per_word_ids)
            and len(self.divider) == 1
            and all(token.split() == [token] for token in added_tokens)
        )
        self.plain = PlainWords.of(self.tokenizer, id_type) if self.by_word else None

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the per-text offsets."""
        if self.by_word:
            words, word_offsets = flatten_lists(
                pc.ascii_split_whitespace(texts.cast(pa.string()))
            )
            data, offsets = flatten_bytes(self.cache.look_up(words, self._new_words))
            offsets = offsets[word_offsets]
        else:
            data, offsets = flatten_bytes(self._singly(texts))
        return data.view(self.id_type), offsets // self.id_type.itemsize

    def _new_words(self, words: pa.Array) -> pa.Array:
        if self.plain is None:
            return self._by_tokenizer(words)
        is_fast = is_plain(words)
        slow_ids = self._by_tokenizer(words.filter(~is_fast))
        indices = (
            np.where(is_fast, len(slow_ids) + np.cumsum(is_fast), np.cumsum(~is_fast))
            - 1
        )
        return pa.concat_arrays(
            [slow_ids, self.plain.encode(words.filter(is_fast))]
        ).take(indices)

    def _by_tokenizer(self, words: pa.Array) -> pa.Array:
        batches = slice_by_size(words, byte_lengths(words), _BYTES_PER_CALL)
        return pa.concat_arrays([self._together(batch) for batch in batches])

    def _together(self, words: pa.Array) -> pa.Array:
        ids = self._ids(f" {_SEPARATOR} ".join(words.to_numpy(zero_copy_only=False)))
        separator_indices = np.flatnonzero(ids == self.divider)
        if len(separator_indices) != len(words) - 1:
            return self._singly(words)
        lengths = np.diff(separator_indices, prepend=-1, append=len(ids)) - 1
        return to_binary_array(
            np.delete(ids, separator_indices), lengths_to_offsets(lengths)
        )

    def _singly(self, texts: pa.Array) -> pa.Array:
        return pa.array(
            [self._ids(text).tobytes() for text in texts.to_pylist()], pa.large_binary()
        )

    def _ids(self, text: str) -> np.ndarray:
        (encoding,) = self.tokenizer.encode_batch_fast([text], add_special_tokens=False)
        return np.array(encoding.ids, self.id_type)
