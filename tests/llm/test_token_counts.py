"""Test prefix token counts against re-encoding each prefix with the tokenizer library."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from loanrisk.llm import plans
from loanrisk.llm.bpe_prefixes import PrefixCounter
from loanrisk.llm.token_counts import (
    count_tokens,
    longest_prefix_within,
    tokens_in_prefix,
    truncate_to_budget,
)
from loanrisk.llm.tokenizer_files import read_definition, tokenizer_path
from loanrisk.sources.inputs import read_table
from tests.llm.support import make_documents_df, with_conflicting_columns
from tests.support import collect_by_key, data_folder

EDGE_CASE_FRAGMENTS = [
    *"' 's 're 'l 'll 'v 'S 'd the ing a aaaa 7 2024 ½ . -- ! é É ß 中文 🙂 ́ \x00".split(
        " "
    ),
    *[" ", " ", "  ", "\n", "\n\n", "\t", "\r", "\xa0", "\x85", "\x1c", " ", "​"],
]


@pytest.fixture(scope="module")
def file():
    return tokenizer_path(plans.COUNTING_TOKENIZER)


@pytest.fixture(scope="module")
def counter(file):
    return PrefixCounter(read_definition(file))


def prefix_token_counts(counter, text):
    return [
        len(counter.tokenizer.encode(text[:end])) for end in range(1, len(text) + 1)
    ]


def cumulative_counts(deltas):
    return np.frombuffer(deltas, np.int8).cumsum().tolist()


@settings(deadline=None, derandomize=True, database=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=2)).map(
            "".join
        ),
        min_size=1,
    )
)
def test_prefix_counts_match_tokenizer(counter, texts):
    for text, deltas in zip(texts, counter.steps(pa.array(texts)).to_pylist()):
        assert cumulative_counts(deltas) == prefix_token_counts(counter, text)


def test_prefix_counts_match_tokenizer_on_long_pretokens_and_mixed_fragments(counter):
    rng = random.Random(0)
    texts = [
        "a" * 301,
        "-" * 200 + "=",
        " " * 150 + "x",
        "\n" * 131 + " y",
        "中文" * 60,
        "ÃÂ" * 70,
    ]
    texts += ["".join(rng.choices(EDGE_CASE_FRAGMENTS, k=25)) for _ in range(150)]
    for text, deltas in zip(texts, counter.steps(pa.array(texts)).to_pylist()):
        assert cumulative_counts(deltas) == prefix_token_counts(counter, text)


def test_token_counts_match_tokenizer_on_shared_dataset(spark, counter):
    data_dir = data_folder("sf0.001")
    counts = collect_by_key(plans.document_token_counts(spark, data_dir), "doc_id")
    for doc in read_table(spark, data_dir, "documents").collect():
        n_tokens = len(counter.tokenizer.encode(doc.text))
        row = counts[doc.doc_id]
        assert row[1:4] == (len(doc.text.encode()), n_tokens, n_tokens > 512)
        assert len(counter.tokenizer.encode(doc.text[: row.chars_within_limit])) == min(
            n_tokens, 512
        )


def test_token_budget_functions_handle_edge_case_rows_and_special_tokens(
    spark, file, counter
):
    special_token = "<|endoftext|>"
    texts = [
        None,
        "",
        special_token,
        f"a  {special_token}{special_token}'s <|endof",
        "unbelievably internationalized",
    ]
    counts_df = count_tokens(
        with_conflicting_columns(make_documents_df(spark, texts * 2)), file
    )
    result_df = counts_df.select(
        "text",
        "token_steps",
        "n_tokens",
        tokens_in_prefix(9),
        longest_prefix_within(4),
        truncate_to_budget(4),
        longest_prefix_within(-1),
    )
    for text, deltas, *actual in result_df.collect():
        counts = [0, *prefix_token_counts(counter, text or "")]
        max_prefix_len = max(end for end, count in enumerate(counts) if count <= 4)
        assert cumulative_counts(deltas) == counts[1:]
        assert actual == [
            counts[-1],
            counts[:10][-1],
            max_prefix_len,
            text and text[:max_prefix_len],
            0,
        ]
    assert count_tokens(make_documents_df(spark, []), file).count() == 0


def test_counts_long_text_without_truncation(spark, file, counter):
    text = "Words, über words.\n" * 20_000 + "x" * 50_000
    row = count_tokens(make_documents_df(spark, [text]), file).first()
    assert (row.n_tokens, len(row.token_steps)) == (
        len(counter.tokenizer.encode(text)),
        len(text),
    )


def test_rejects_unsupported_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        count_tokens(
            make_documents_df(spark, []), tokenizer_path(plans.PACKING_TOKENIZER)
        )
