"""Round-trip tests for sequence packing against the tokenizers library."""

import random
import zlib
from collections import Counter, defaultdict
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from loanrisk.llm import plans
from loanrisk.llm.hilbert import hilbert_keys
from loanrisk.llm.packing import (
    assemble_sequences,
    compute_document_hilbert_keys,
    pack_documents,
)
from loanrisk.llm.tokenizer_files import read_definition, tokenizer_path
from loanrisk.llm.word_encoder import WordEncoder
from loanrisk.operators.small_tables import literal_table
from loanrisk.sources.inputs import read_table
from tests.llm.support import documents, make_documents_df, with_conflicting_columns
from tests.support import collect_by_key, data_folder


def encoder(tokenizer_name):
    tokenizer = Tokenizer.from_file(tokenizer_path(tokenizer_name))
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


def sort_and_check_pieces(pieces, sequence_length):
    """Return pieces sorted by sequence ID and offset, asserting that they are contiguous."""
    pieces = sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset))
    total_tokens = 0
    for piece in pieces:
        assert (piece.sequence_id, piece.offset) == divmod(
            total_tokens, sequence_length
        )
        assert 0 < piece.length <= sequence_length - piece.offset
        total_tokens += piece.length
    return pieces


@pytest.mark.parametrize("dimensions, bits", [(1, 4), (2, 4), (3, 3), (4, 3)])
def test_hilbert_curve_visits_every_cell_once_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(2**bits), repeat=dimensions)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_packing_preserves_tokens_and_clusters_similar_documents_on_shared_dataset(
    spark,
):
    data_dir = data_folder("sf0.01")
    encode = encoder(plans.PACKING_TOKENIZER)
    docs_by_id = collect_by_key(read_table(spark, data_dir, "documents"), "doc_id")
    token_ids = {
        doc_id: np.array(encode(doc.text), "<u4") for doc_id, doc in docs_by_id.items()
    }
    pieces = sort_and_check_pieces(plans.packed_pieces(spark, data_dir).collect(), 4096)
    packed_counts = Counter()
    for piece in pieces:
        assert (piece.start, piece.doc_tokens) == (
            packed_counts[piece.doc_id],
            len(token_ids[piece.doc_id]),
        )
        packed_counts[piece.doc_id] += piece.length
        assert piece.ids_crc32 == zlib.crc32(
            token_ids[piece.doc_id][piece.start : packed_counts[piece.doc_id]]
        )
    assert packed_counts == {
        doc_id: len(tokens) for doc_id, tokens in token_ids.items()
    }

    keys = [
        compute_document_hilbert_keys(
            token_ids[doc_id][:-1], np.array([0, len(token_ids[doc_id]) - 1]), 4, 0
        )[0]
        for doc_id in packed_counts
    ]
    assert keys == sorted(keys) and len(set(keys)) > 0.9 * len(keys)
    languages = [docs_by_id[doc_id].lang for doc_id in packed_counts]
    random_match_rate = sum(
        (count / len(docs_by_id)) ** 2 for count in Counter(languages).values()
    )
    assert (
        np.mean([a != b for a, b in pairwise(languages)]) < (1 - random_match_rate) / 2
    )


@pytest.mark.parametrize("name", [plans.PACKING_TOKENIZER, plans.COUNTING_TOKENIZER])
def test_edge_case_rows_round_trip(spark, name):
    rng, encode = random.Random(0), encoder(name)
    fragments = [
        *"It's ΟΔΟΣ İ e ́ 中 🙂 12 <|endoftext|> . \0".split(" "),
        *" \t\n\x0b\x1c\xa0\x85",
    ]
    rows = [
        (doc_id, "".join(rng.choices(fragments, k=12))) for doc_id in range(10, 200)
    ]
    rows += [
        (1, None),
        (2, ""),
        (None, "no id"),
        (3, "long text " * 10_000),
        *[(4, "again")] * 20,
    ]
    docs_df = with_conflicting_columns(documents(spark, rows))
    packed_df = pack_documents(
        docs_df, tokenizer_path(name), end_id=2, sequence_length=100
    )
    pieces = sort_and_check_pieces(packed_df.collect(), 100)
    unpacked = []
    for piece in pieces:
        prefix_ids = unpacked.pop()[1] if piece.start else ()
        unpacked.append((piece.doc_id, (*prefix_ids, *piece.ids)))
    assert Counter(unpacked) == Counter(
        (doc_id, tuple(encode(text))) for doc_id, text in rows
    )
    assert [p.lap for p in pieces if p.doc_id == 4 and not p.start] == list(
        range(1, 21)
    )

    expected = defaultdict(list)
    for piece in pieces:
        expected[piece.sequence_id] += piece.ids
    sequences = assemble_sequences(packed_df, pad_id=-1, sequence_length=100).collect()
    assert {row.sequence_id: row.ids[: row.n_tokens] for row in sequences} == expected


def test_small_cache_and_separator_like_words_do_not_change_token_ids():
    rng = random.Random(1)
    encode = encoder(plans.PACKING_TOKENIZER)
    definition = read_definition(tokenizer_path(plans.PACKING_TOKENIZER))
    word_encoder = WordEncoder(definition, np.dtype("<u2"), capacity=20)
    for count in [0, *[6] * 100]:
        texts = ["".join(rng.choices([*"aB~.é   ", "ing"], k=count)) for _ in range(3)]
        token_ids, offsets = word_encoder.encode(pa.array(texts))
        assert [[*token_ids[start:end], 2] for start, end in pairwise(offsets)] == list(
            map(encode, texts)
        )


def test_packing_is_independent_of_partitioning_and_handles_empty_input(spark):
    tokenizer_file = tokenizer_path(plans.PACKING_TOKENIZER)
    docs_df = make_documents_df(spark, [f"text {i % 7} " * (i % 5) for i in range(60)])
    baseline_rows, repartitioned_rows = (
        pack_documents(df, tokenizer_file, end_id=2).collect()
        for df in (docs_df, docs_df.repartition(3))
    )
    assert sorted(baseline_rows) == sorted(repartitioned_rows)
    assert (
        pack_documents(make_documents_df(spark, []), tokenizer_file, end_id=2).count()
        == 0
    )


def test_sequences_are_padded_unless_length_is_a_power_of_two(spark):
    schema = "sequence_id int, doc_id int, offset int, length int, ids array<int>"
    pieces_df = literal_table(
        spark, [(0, 1, 0, 3, [5, 6, 7]), (1, 2, 0, 2, [8, 9])], schema
    )
    sequences_df = assemble_sequences(pieces_df, pad_id=0, sequence_length=6).orderBy(
        "sequence_id"
    )
    assert [row.ids for row in sequences_df.collect()] == [[5, 6, 7, 0, 0, 0], [8, 9]]
