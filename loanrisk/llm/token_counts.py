"""Token counts for full texts and all of their prefixes.

``count_tokens`` stores the token count delta of each code point as one byte. Truncation and
budget queries are then sums over that column, so they need no tokenizer and no further pass.
"""

import json
import re
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, left, lit

from loanrisk.llm.batches import byte_lengths, cache_per_worker, with_text_fields
from loanrisk.llm.bpe_prefixes import PrefixCounter
from loanrisk.llm.tokenizer_files import read_definition

# Larger slices have more duplicate words, but working arrays take 25 times the slice size.
SLICE_BYTES = 3 * 2**20


def count_tokens(
    docs: DataFrame, tokenizer_file: str, limit: int | None = None
) -> DataFrame:
    """Add ``n_bytes``, ``n_tokens`` and the prefix table ``token_steps`` to every row.

    The file must define a byte-level BPE tokenizer without a normalizer; any other kind raises
    ValueError. Counts match the result of encoding each prefix separately. No special tokens are
    added, and one that appears literally in a text counts as one token. If ``limit`` is set, also
    add ``chars_within_limit``, equal to ``longest_prefix_within(limit)``, in the same Python pass.

    Null texts are treated as empty, and long texts are not truncated. Duplicate rows get the same
    result, empty input gives empty output, and existing columns with these names are overwritten.
    """
    definition = read_definition(tokenizer_file)
    special_pattern = "|".join(map(re.escape, _special_strings(json.loads(definition))))
    get_counter = cache_per_worker(docs.sparkSession, lambda: PrefixCounter(definition))

    def count_batch(texts: pa.Array) -> list:
        tables = get_counter().steps(texts).to_pylist()
        if special_pattern:
            rows = np.flatnonzero(pc.match_substring_regex(texts, special_pattern))
            for row, table in zip(
                rows,
                _prefix_tables_with_special_tokens(
                    get_counter(), texts.take(rows), special_pattern
                ),
            ):
                tables[row] = table
        columns = [
            byte_lengths(texts),
            [_total_tokens(table) for table in tables],
            tables,
        ]
        return (
            columns
            if limit is None
            else [*columns, [_longest_prefix_length(steps, limit) for steps in tables]]
        )

    schema = "n_bytes bigint, n_tokens bigint, token_steps binary"
    schema += "" if limit is None else ", chars_within_limit bigint"
    return with_text_fields(docs, count_batch, schema, slice_bytes=SLICE_BYTES)


def tokens_in_prefix(
    n_chars: Column | int, steps: Column | str = "token_steps"
) -> Column:
    """Count the tokens in the first ``n_chars`` code points, or in the full text if it is shorter."""
    return _ask(
        steps, n_chars, lambda table, length: _total_tokens(table[: max(length, 0)])
    )


def longest_prefix_within(
    budget: Column | int, steps: Column | str = "token_steps"
) -> Column:
    """Return the length in code points of the longest prefix with at most ``budget`` tokens.

    A negative budget gives 0. A longer prefix can have fewer tokens than a shorter one, so the
    result may extend past the first prefix that exceeds the budget.
    """
    return _ask(steps, budget, _longest_prefix_length)


def truncate_to_budget(
    budget: Column | int, steps: Column | str = "token_steps"
) -> Column:
    """Truncate ``text`` to the longest prefix that fits the token budget."""
    return left("text", longest_prefix_within(budget, steps).cast("int"))


def _ask(
    steps: Column | str, value: Column | int, query_fn: Callable[[bytes, int], int]
) -> Column:
    """Apply ``query_fn`` to each row's prefix table and ``value``; return null if either is null."""

    @arrow_udf("bigint")
    def query_tables(tables: pa.Array, values: pa.Array) -> pa.Array:
        pairs = zip(tables.to_pylist(), values.to_pylist())
        return pa.array(
            [None if None in pair else query_fn(*pair) for pair in pairs], pa.int64()
        )

    return query_tables(steps, lit(value).cast("long"))


def _prefix_tables_with_special_tokens(
    counter: PrefixCounter, texts: pa.Array, special_pattern: str
) -> list[bytes]:
    """Build prefix tables, treating each special token as plain text until its last character."""
    split_texts = [
        [*re.split(f"({special_pattern})", text), ""] for text in texts.to_pylist()
    ]
    segments_by_text = [list(zip(parts[0::2], parts[1::2])) for parts in split_texts]
    partial_segments = [
        plain + special[:-1]
        for segments in segments_by_text
        for plain, special in segments
    ]
    tables = iter(counter.steps(pa.array(partial_segments, pa.string())).to_pylist())

    def complete_next_table(plain: str, special: str) -> bytes:
        table = next(tables)
        return (
            table + np.int8(1 - _total_tokens(table[len(plain) :])).tobytes()
            if special
            else table
        )

    return [
        b"".join(complete_next_table(*segment) for segment in segments)
        for segments in segments_by_text
    ]


def _longest_prefix_length(steps: bytes, budget: int) -> int:
    within_budget = np.flatnonzero(np.cumsum(np.frombuffer(steps, np.int8)) <= budget)
    return int(within_budget[-1]) + 1 if len(within_budget) else 0


def _total_tokens(steps: bytes) -> int:
    return int(np.frombuffer(steps, np.int8).sum())


def _special_strings(definition: dict) -> list[str]:
    """Validate that the tokenizer supports prefix counting and return its special tokens."""
    pre_tokenizer = definition["pre_tokenizer"] or {}
    model = definition["model"]
    added_tokens = definition["added_tokens"]
    special_tokens = [token["content"] for token in added_tokens]
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    if (
        (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or definition["normalizer"]
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(model.get(option) for option in unsupported_options)
        or any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in added_tokens
        )
        or any(
            inner != outer and inner in outer
            for inner in special_tokens
            for outer in special_tokens
        )
    ):
        raise ValueError("Prefix counts need a plain byte-level BPE tokenizer")
    return special_tokens
