"""Test tokenizer alignment against the tokenizer libraries and a pure-Python reference."""

import hashlib
import json
import random
from collections import Counter
from functools import cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from loanrisk.llm import plans, token_alignment
from loanrisk.llm.perfect_hash import PerfectHash
from loanrisk.llm.token_alignment import align_tokenizers
from loanrisk.llm.tokenizer_files import tokenizer_path
from loanrisk.llm.tokenizer_pair import TokenizerFile, TokenizerPair
from tests.llm.support import documents, with_conflicting_columns
from tests.support import assert_same_rows, data_folder, duckdb_rows

EDGE_CASE_FRAGMENTS = [
    *"ab  \n\t\r.,'1é中😀\0\xa0\x85 　 \x1c",
    *(
        "'s",
        "the",
        " ing",
        "    ",
        "<|endoftext|>",
        "<s>",
        "<unk>",
        "<0x41>",
        "ﬁ",
        "ế",
        "’",
    ),
]


@cache
def paths():
    return [tokenizer_path(name) for name in plans.ALIGNED_TOKENIZERS]


@cache
def libraries():
    tokenizer_a = Tokenizer.from_file(paths()[0])
    tokenizer_a.encode_special_tokens = True
    return tokenizer_a, SentencePieceProcessor(model_file=paths()[1])


def tokens_by_library(text):
    """Return each tokenizer's tokens as (id, byte length). Only B can fail to round-trip a text."""
    tokenizer_a, tokenizer_b = libraries()
    ids = tokenizer_b.encode(text or "")
    pieces = [
        (
            bytes([int(piece[3:5], 16)])
            if tokenizer_b.is_byte(token_id)
            else piece.replace("▁", " ").encode()
        )
        for token_id, piece in zip(ids, tokenizer_b.id_to_piece(ids))
    ]
    if not text or b"".join(pieces) != f" {text}".encode():
        return [], []
    encoded = tokenizer_a.encode(f" {text}", add_special_tokens=False)
    return list(zip(encoded.ids, map(len, encoded.tokens))), list(
        zip(ids, map(len, pieces))
    )


def reference_alignment(rows):
    """Return per-document rows with serialized groups, and each token pair's document frequency."""
    aligned = []
    for doc_id, text in rows:
        sides = a, b = tokens_by_library(text)
        byte_to_token = (
            [n for n, (_, size) in enumerate(side) for _ in range(size)]
            for side in sides
        )
        links = [(a[i][0], b[j][0]) for i, j in set(zip(*byte_to_token))]
        end_offsets = [list(accumulate(size for _, size in side)) for side in sides]
        shared_ends = set(end_offsets[0]) & set(end_offsets[1])
        serialized_sides = (
            "".join(
                f"{token_id}{' ' if end in shared_ends else ','}"
                for (token_id, _), end in zip(side, side_ends)
            )
            for side, side_ends in zip(sides, end_offsets)
        )
        groups = ";".join(
            map("|".join, zip(*(serialized.split() for serialized in serialized_sides)))
        )
        aligned.append(
            ((doc_id, len(a), len(b), len(shared_ends), len(links)), links, groups)
        )
    doc_counts = Counter(pair for _, links, _ in aligned for pair in set(links))
    max_counts = Counter()
    for (a_id, _), count in doc_counts.items():
        max_counts[a_id] = max(max_counts[a_id], count)
    is_best = {pair: count == max_counts[pair[0]] for pair, count in doc_counts.items()}
    doc_rows = [
        (*stats, sum(map(is_best.get, links)), sum(map(doc_counts.get, links)), groups)
        for stats, links, groups in aligned
    ]
    return doc_rows, [
        (*pair, count, is_best[pair]) for pair, count in doc_counts.items()
    ]


def random_edge_case_texts(count):
    rng = random.Random(3)
    return [
        "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randrange(14)))
        for _ in range(count)
    ]


def test_alignment_matches_reference_on_shared_dataset(spark):
    data_dir = data_folder("sf0.001")
    expected, _ = reference_alignment(
        duckdb_rows(data_dir, "SELECT doc_id, text FROM documents")[1]
    )
    hashed = [
        (*row, text and hashlib.sha256(text.encode()).hexdigest())
        for *row, text in expected
    ]
    assert_same_rows(plans.tokenizer_alignment(spark, data_dir).collect(), hashed)


@pytest.mark.parametrize("max_pairs", [10**6, 70], ids=["one hash", "several hashes"])
def test_edge_case_rows_match_reference_regardless_of_hash_size_and_fan_in(
    spark, monkeypatch, max_pairs
):
    monkeypatch.setattr(token_alignment, "FAN_IN", 2)
    monkeypatch.setattr(token_alignment, "SEGMENT", 50)
    texts = [
        None,
        "",
        " ",
        "a▁b c",
        "word " * 60_000,
        "x" * 5000,
        *random_edge_case_texts(300),
    ]
    rows = [*enumerate(texts), (9, texts[9]), (9, "other"), (None, "no id")]
    docs_df = with_conflicting_columns(documents(spark, rows)).repartition(3)
    aligned = align_tokenizers(docs_df, *paths(), max_pairs=max_pairs)
    expected = reference_alignment(rows)
    assert len(expected[1]) > 100
    for actual_df, expected_rows in zip(aligned, expected):
        assert_same_rows(actual_df.collect(), expected_rows)


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_input_without_tokens_produces_no_pairs(spark, rows):
    aligned = align_tokenizers(documents(spark, rows), *paths())
    assert aligned.documents.collect() == [(1, 0, 0, 0, 0, 0, 0, "")] * len(rows)
    assert aligned.pairs.count() == 0


def test_per_word_encoding_with_small_cache_matches_full_text_encoding():
    pair = TokenizerPair(*map(TokenizerFile.read, paths()), capacity=50)
    assert pair.by_word
    texts = [*random_edge_case_texts(6000), "▁", "a ▁ b", "a"]
    for start in range(0, len(texts), 500):
        batch = texts[start : start + 500]
        expected = list(map(tokens_by_library, batch))
        for side, (ids, offsets) in enumerate(pair.encode(pa.array(batch))):
            actual = [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])]
            assert actual == [
                [token_id for token_id, _ in tokens[side]] for tokens in expected
            ]


def test_falls_back_to_full_text_encoding_when_tokens_span_words():
    definition = json.loads(libraries()[0].to_str())
    definition["pre_tokenizer"]["use_regex"], definition["added_tokens"] = False, []
    vocabulary = {"Ġ": 0, "a": 1, "aĠ": 2, "aĠa": 3}
    definition["model"] |= {"vocab": vocabulary, "merges": [["a", "Ġ"], ["aĠ", "a"]]}
    multiword_tokenizer = TokenizerFile(json.dumps(definition).encode(), False)
    pair = TokenizerPair(multiword_tokenizer, TokenizerFile.read(paths()[1]))
    (ids, offsets), _ = pair.encode(pa.array(["a a", "b", "a"]))
    assert (pair.by_word, ids.tolist(), offsets.tolist()) == (
        False,
        [0, 3, 0, 1],
        [0, 2, 2, 4],
    )


@pytest.mark.parametrize("count", [0, 1, 2, 1000, 200_000])
def test_perfect_hash_is_minimal_and_rejects_unknown_and_duplicate_keys(count):
    keys = np.random.default_rng(count).permutation(count) * 2 - 7
    index = PerfectHash(keys)
    assert np.array_equal(np.sort(index.slots(keys)), np.arange(count))
    assert np.array_equal(index.keys[index.slots(keys)], keys)
    assert (index.slots(np.arange(-5000, 5000, 2)) == -1).all()
    with pytest.raises(ValueError):
        PerfectHash(np.append(keys, [5, 5]))
