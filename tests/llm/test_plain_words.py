"""Tests that the plain-word fast path either matches the tokenizer's IDs or is disabled."""

import random
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Regex, normalizers, pre_tokenizers

from loanrisk.llm import plans
from loanrisk.llm.plain_words import LETTERS, PUNCTUATION, is_plain
from loanrisk.llm.tokenizer_files import load_tokenizer, read_definition, tokenizer_path
from loanrisk.llm.word_encoder import WordEncoder

EDGE_CASE_FRAGMENTS = [
    "'s",
    "~",
    "7",
    "́",
    " ",
    "İ",
    "Σ",
    "×",
    "中",
    "<|endoftext|>",
    "ing",
    "The",
]


def as_it_is(tokenizer):
    return True


def keeping_case(tokenizer):
    tokenizer.normalizer = normalizers.NFC()
    return True


def with_a_word_as_added_token(tokenizer):
    tokenizer.add_tokens(["ing"])
    return False


def keeping_marks_on_their_words(tokenizer):
    byte_level = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
    tokenizer.pre_tokenizer = pre_tokenizers.Sequence(
        [pre_tokenizers.WhitespaceSplit(), byte_level]
    )
    return False


def rewriting_two_letters(tokenizer):
    tokenizer.normalizer = normalizers.Replace(Regex("ng"), "n")
    return False


@pytest.mark.parametrize(
    "variant",
    [
        as_it_is,
        keeping_case,
        with_a_word_as_added_token,
        keeping_marks_on_their_words,
        rewriting_two_letters,
    ],
)
def test_token_ids_match_reference_tokenizer(variant):
    tokenizer = load_tokenizer(read_definition(tokenizer_path(plans.PACKING_TOKENIZER)))
    supports_fast_path = variant(tokenizer)
    encoder = WordEncoder(tokenizer.to_str(), np.dtype("<u2"))
    rng = random.Random(5)
    assert (encoder.plain is not None) == supports_fast_path
    fragments = [*LETTERS, *PUNCTUATION * 2, *EDGE_CASE_FRAGMENTS, *" " * 30]
    random_texts = ["".join(rng.choices(fragments, k=200)) for _ in range(200)]
    for texts in (
        [],
        [""],
        ["Only plain wörds."],
        ["3 ..."],
        ["é" * 20_000 + "!"],
        random_texts,
    ):
        token_ids, offsets = encoder.encode(pa.array(texts, pa.string()))
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [
            token_ids[start:end].tolist() for start, end in pairwise(offsets)
        ] == expected


def test_bpe_merge_order_matches_tokenizer_for_vocabulary_and_repeated_letters():
    definition = read_definition(tokenizer_path(plans.PACKING_TOKENIZER))
    tokenizer = load_tokenizer(definition)
    rng = random.Random(6)
    subwords = sorted(token.removesuffix("</w>") for token in tokenizer.get_vocab())
    compounds = ["".join(rng.sample(subwords, 3)) for _ in range(20_000)]
    repetitions = [
        fragment * count for fragment in ("a", "o", "ha", "é") for count in range(1, 40)
    ]
    text = " ".join([*subwords, *compounds, *repetitions])
    token_ids, _ = WordEncoder(definition, np.dtype("<u2")).encode(pa.array([text]))
    assert token_ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_is_plain_requires_letters_with_at_most_one_punctuation_mark():
    expected = {
        "a": True,
        "Größe,": True,
        "": False,
        ".": False,
        "a..": False,
        "a×b": False,
    }
    assert is_plain(pa.array(list(expected))).tolist() == list(expected.values())
