"""Tests for language identification on held-out documents and edge cases."""

import re
import zlib

import pytest
import zstandard

from loanrisk.llm import plans
from loanrisk.llm.language_id import (
    COMPRESSION_PARAMS,
    drop_rejected,
    fit_dictionaries,
    identify_language,
)
from loanrisk.sources.inputs import read_table
from tests.llm.support import documents, make_documents_df, with_conflicting_columns
from tests.support import collect_by_key, data_folder

# Synthetic test sentences.
ENGLISH = "the weather was cold and the children stayed at home with their mother for the whole day"
GERMAN = "das Wetter war kalt und die Kinder blieben mit ihrer Mutter den ganzen Tag über zu Hause"


@pytest.fixture(scope="module")
def dictionaries(spark):
    rows = [(1, ENGLISH, "en"), (2, ENGLISH + " again", "en"), *[(3, GERMAN, "de")] * 5]
    rows += [(None, None, "fr"), (4, "123", "es"), (5, GERMAN, None)]
    return fit_dictionaries(with_conflicting_columns(documents(spark, rows)))


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_held_out_documents_are_classified_correctly_and_not_rejected(spark, scale):
    data_dir = data_folder(scale)
    rows = plans.document_languages(spark, data_dir).join(
        read_table(spark, data_dir, "documents"), "doc_id"
    )
    rows = rows.collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in rows
    )
    assert all(0 <= row.score <= 1 for row in rows)
    held_out = [row for row in rows if row.held_out]
    assert sum(row.lang_pred == row.lang for row in held_out) >= 0.99 * len(held_out)
    assert not [
        row for row in held_out if row.rejected and len(set(row.text.split())) > 10
    ]


def compressed_size(text, dictionary_bytes):
    normalized = re.sub("[\0-`{-\x7f]+", " ", f" {text.lower()} ").encode()
    params = zstandard.ZstdCompressionParameters(
        window_log=(len(dictionary_bytes) + 4096).bit_length(),
        hash_log=16,
        chain_log=16,
        format=zstandard.FORMAT_ZSTD1_MAGICLESS,
        write_content_size=False,
        **COMPRESSION_PARAMS,
    )
    dictionary = zstandard.ZstdCompressionDict(
        dictionary_bytes, zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=params)
    compress = zstandard.ZstdCompressor(
        dict_data=dictionary, compression_params=params
    ).compress
    return sum(
        len(compress(normalized[i : i + 4096] + bytes(32)))
        for i in range(0, len(normalized), 4096)
    )


def test_language_and_margin_match_brute_force_compression(spark):
    docs_df = read_table(spark, data_folder("sf0.001"), "documents")
    fitted_dictionaries = fit_dictionaries(docs_df.filter("doc_id % 2 = 0"))
    for row in identify_language(docs_df, fitted_dictionaries).collect():
        sizes = {
            lang: compressed_size(row.text, content)
            for lang, content in fitted_dictionaries.items()
        }
        best_size, second_size, *_ = sorted(sizes.values())
        assert (row.lang_pred, row.score) == (
            min(sizes, key=sizes.get),
            (second_size - best_size) / second_size,
        )


def test_fit_uses_only_distinct_labelled_texts_with_letters(spark, dictionaries):
    assert list(dictionaries) == ["en", "de"]
    assert dictionaries["de"].count(b"wetter") == 1
    assert fit_dictionaries(make_documents_df(spark, [])) == {}


def test_bounded_training_sample_covers_every_language(spark):
    rows = [
        (i, f"{chr(0x4E00 + i)} {chr(0x4E00 + i // 3) * 9}", f"l{i // 3}")
        for i in range(900)
    ]
    dictionaries = fit_dictionaries(documents(spark, rows), max_texts=100)
    assert len(dictionaries) == 300 and max(map(len, dictionaries.values())) < 40


def test_identify_language_handles_edge_case_texts(spark, dictionaries):
    texts = [
        None,
        "",
        "12 + 3!",
        "Добрый день",
        "DIE KINDER BLIEBEN",
        "the weather " + GERMAN * 9000,
    ]
    predictions_df = identify_language(
        with_conflicting_columns(make_documents_df(spark, texts * 2)), dictionaries
    )
    predictions = [
        tuple(row[-3:]) for row in predictions_df.orderBy("doc_id").collect()
    ]
    assert predictions[:4] == [("und", 0, True)] * 3 + [("en", 0, True)]
    assert [(lang, rejected) for lang, _, rejected in predictions[4:6]] == [
        ("de", False)
    ] * 2
    assert predictions[:6] == predictions[6:]
    assert identify_language(make_documents_df(spark, []), dictionaries).count() == 0


def test_drop_rejected_removes_mixed_language_text_and_preserves_columns(
    spark, dictionaries
):
    docs_df = with_conflicting_columns(
        make_documents_df(spark, [ENGLISH, f"{ENGLISH} {GERMAN}", None])
    )
    accepted_df = drop_rejected(docs_df, dictionaries, min_margin=0.2)
    assert accepted_df.collect() == docs_df.filter("doc_id = 0").collect()


def test_unambiguous_texts_are_accepted_with_one_or_no_dictionaries(
    spark, dictionaries
):
    docs_df = make_documents_df(spark, [ENGLISH, "Добрый день", "42"])
    english_only_results = collect_by_key(
        identify_language(docs_df, {"en": dictionaries["en"]}), "doc_id"
    )
    assert [english_only_results[doc_id].rejected for doc_id in range(3)] == [
        False,
        True,
        True,
    ]
    no_dictionary_df = (
        identify_language(docs_df, {}).orderBy("doc_id").select("lang_pred", "rejected")
    )
    assert no_dictionary_df.collect() == [("und", False), ("und", False), ("und", True)]
