"""Tests for personal data (PII) detection. All names, addresses and numbers are synthetic."""

import hashlib
import itertools
import random
import re

import numpy as np
import pytest

from loanrisk.llm import plans
from loanrisk.llm.entity_examples import inject_entities, generate_synthetic_examples
from loanrisk.llm.personal_data import (
    find_personal_data,
    fit_tagger,
    redact_personal_data,
)
from loanrisk.llm.skip_chain import SKIP, CharacterTable, TokenGraph, propagate_beliefs
from loanrisk.sources.inputs import read_table
from tests.llm.support import make_documents_df, with_conflicting_columns
from tests.support import collect_by_key, data_folder

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+){3}",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}


def reference_matches(text):
    for kind, pattern in REFERENCE_PATTERNS.items():
        for match in re.finditer(pattern, text):
            digits = re.sub(r"\D", "", match[0])
            luhn_digits = "".join(
                str(int(digit) * (1 + i % 2))
                for i, digit in enumerate(reversed(digits))
            )
            if {
                "email": True,
                "ip": max(map(int, re.findall(r"\d+", match[0])), default=0) <= 255,
                "card": 13 <= len(digits) <= 19
                and sum(map(int, luhn_digits)) % 10 == 0,
                "phone": 9 <= len(digits) <= 15,
            }[kind]:
                yield kind, *match.span()


@pytest.fixture(scope="module")
def tagger(spark):
    return fit_tagger(
        generate_synthetic_examples(
            read_table(spark, data_folder("sf0.001"), "documents")
        )
    )


@pytest.fixture(scope="module")
def unseen_texts(spark):
    return [
        row.text
        for row in read_table(spark, data_folder("sf0.01"), "documents").collect()
    ]


def get_tagged_spans(tagger, texts):
    return {span[:4] for span in tagger.spans(TokenGraph(texts, CharacterTable()), 0.8)}


@pytest.mark.parametrize(
    "skips, error", [([], 1e-9), ([(0, 3), (1, 4)], 0.02)], ids=["chain", "loops"]
)
def test_belief_propagation_matches_brute_force_marginals(skips, error):
    rng = np.random.default_rng(0)
    unary_scores = rng.normal(size=(3, 5))
    pairwise_scores = rng.normal(size=(3, 3, 3)) / 2
    edges_by_kind = [[(0, 1), (2, 3)], [(1, 2), (3, 4)], skips]
    marginals = np.zeros((3, 5))
    pair_counts = np.zeros((3, 3, 3))
    for labels in itertools.product(range(3), repeat=5):
        pair_indices = [
            (kind, labels[a], labels[b])
            for kind, edges in enumerate(edges_by_kind)
            for a, b in edges
        ]
        weight = np.exp(
            unary_scores[labels, range(5)].sum()
            + sum(pairwise_scores[index] for index in pair_indices)
        )
        marginals[labels, range(5)] += weight
        np.add.at(pair_counts, tuple(zip(*pair_indices)), weight)
    edge_arrays = [
        tuple(np.array(edges, int).reshape(-1, 2).T) for edges in edges_by_kind
    ]
    beliefs, pair_expectations = propagate_beliefs(
        unary_scores, edge_arrays, pairwise_scores
    )
    assert beliefs == pytest.approx(marginals / marginals.sum(axis=0), abs=error)
    assert pair_expectations == pytest.approx(
        pair_counts / marginals[:, 0].sum(), abs=2 * error
    )


def test_detects_held_out_entities_and_tags_nothing_in_clean_texts(
    tagger, unseen_texts
):
    rng = random.Random(99)
    clean_texts = [text for text in unseen_texts if not re.search("[0-9@]", text)]
    texts, spans_by_text = zip(
        *(inject_entities(text[:600], rng) for text in clean_texts[:400])
    )
    expected = {
        (text_idx, *span)
        for text_idx, spans in enumerate(spans_by_text)
        for span in spans
    }
    predicted = get_tagged_spans(tagger, texts)
    assert len(predicted & expected) >= 0.9 * len(predicted)
    assert len(predicted & expected) >= 0.8 * len(expected)
    assert not get_tagged_spans(tagger, clean_texts)


def test_skip_edges_propagate_name_label_to_distant_mentions(tagger):
    filler = "the rest is of no interest and it was so. " * 200
    text_without_cue = (
        f"{filler}Quillon was there. {filler}It is with QUILLON and in Quillons house."
    )
    text = f"It was Dr. Quillon and no other. {text_without_cue}"

    def extract_names(model, text):
        return [
            text[start:end]
            for _, _, start, end in sorted(get_tagged_spans(model, [text]))
        ]

    assert extract_names(tagger, text) == ["Quillon", "Quillon", "QUILLON", "Quillons"]
    assert extract_names(tagger, text_without_cue) == []
    assert {span[0] for span in get_tagged_spans(tagger, [text, text_without_cue])} == {
        0
    }
    linear_chain_tagger = tagger._replace(
        pairs=tagger.pairs * (np.arange(3) != SKIP)[:, None, None]
    )
    assert len(extract_names(linear_chain_tagger, text)) <= 1


@pytest.mark.parametrize("mentions", [40, 300])
@pytest.mark.parametrize(
    "bare", ["it is with Quillon and no other. ", "and then Quillon left. "]
)
def test_single_context_cue_propagates_to_all_mentions(tagger, bare, mentions):
    text = f"It was Dr. Quillon and no other. {bare * mentions}"
    expected = {(0, "name", *match.span()) for match in re.finditer("Quillon", text)}
    assert get_tagged_spans(tagger, [text, bare * mentions]) == expected


# Hand-written sentences with personal data in brackets. The first six must be tagged exactly.
ANNOTATED_SENTENCES = """
    It was Dr. [Quillon]. Later [quillon] left and [Quillon] came.
    Dr. [Li] said so. Then [Li] left.
    my name is [john smith]
    my name is [محمد علي]
    We asked Dr. [𠮷田] and then [𠮷田] left.
    please contact us if the name is not on the list
    Mrs. [Okonkwo] opened the meeting, and [Okonkwo] closed it.
    The parcel went to [17 Harbour Road] on Monday.
    Her passport number [K4471902] had expired in March.
    Dear [Ingrid Solberg], thank you for your letter about the Spring Fair.
    Gestern traf Frau [Brandstätter] in Hamburg ein.
    Bonjour, je m'appelle [Odile Ferrand] et je travaille à Lyon.
    Hola, me llamo [Ximena Quiroga] y vivo cerca de Sevilla.
    [Peter Vance] met [Tamsin Oyelaran] in Berlin.
    The report was written by [Kofi Annandale] for the Water Board.
    According to [Haldane], the bridge will open in 2031.
    The Pacific Ocean is larger than the Atlantic Ocean.
    Chapter 12 of the User Guide explains Version 3.0.
    Our patient [Rosalind Achterberg] has SSN [078-05-1120].
    thanks to [priya] for the review
""".strip().splitlines()


def test_precision_and_recall_on_annotated_sentences(tagger):
    texts = [re.sub(r"[][]", "", sentence) for sentence in ANNOTATED_SENTENCES]
    expected = set()
    for text_idx, sentence in enumerate(ANNOTATED_SENTENCES):
        matches = enumerate(re.finditer(r"\[.*?\]", sentence))
        expected.update(
            (text_idx, match.start() - 2 * i, match.end() - 2 * i - 2)
            for i, match in matches
        )
    predicted = {
        (text_idx, start, end)
        for text_idx, _, start, end in get_tagged_spans(tagger, texts)
    }
    assert not [span for span in predicted ^ expected if span[0] < 6]
    assert len(predicted & expected) >= 0.9 * len(predicted) and len(
        predicted & expected
    ) >= 0.8 * len(expected)


def test_tied_label_scores_leave_tokens_untagged(tagger):
    zero_weight_tagger = tagger._replace(
        weights=0 * tagger.weights, pairs=0 * tagger.pairs
    )
    assert (
        zero_weight_tagger.spans(
            TokenGraph(["Dr. Quillon"], CharacterTable()), min_belief=0
        )
        == []
    )


def test_detected_spans_match_reference_patterns(spark, tagger):
    rng = random.Random(1)
    fragments = "a b.c @ @x.y . - + +4 ( ) 0 25 256. 1.2. 007 4111 1111 é 4111111111111111".split()
    fragments += [" ", " "]
    texts = ["".join(rng.choices(fragments, k=16)) for _ in range(2500)] + [
        "1.2.3.4.5.6.7.255"
    ]
    seen_kinds = set()
    for row in find_personal_data(make_documents_df(spark, texts), tagger).collect():
        actual = [
            span[:3] for span in row.personal_data if span.kind in REFERENCE_PATTERNS
        ]
        assert actual == list(reference_matches(row.text))
        seen_kinds.update(kind for kind, *_ in actual)
    assert seen_kinds == set(REFERENCE_PATTERNS)


def test_report_contains_match_counts_and_span_digest(spark):
    data_dir = data_folder("sf0.001")
    report = collect_by_key(plans.personal_data_report(spark, data_dir), "doc_id")
    for doc in read_table(spark, data_dir, "documents").collect():
        spans = list(reference_matches(doc.text))
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = [
            [span[0] for span in spans].count(kind) for kind in REFERENCE_PATTERNS
        ]
        assert list(report[doc.doc_id][1:6]) == [
            *counts,
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
        ]
        assert report[doc.doc_id].spans.startswith(serialized_spans)


def test_redaction_handles_edge_case_rows(spark, tagger):
    long_prefix = "a" * 200_000 + " " + "9" * 200_000 + ".1.1.1 "
    texts = [
        None,
        "",
        "🙂",
        "🙂 my name is Alice Quillon, of 10.0.0.1",
        f"{long_prefix}x@y.example",
    ] * 2
    expected = [
        None,
        "",
        "🙂",
        "🙂 my name is [REDACTED], of [REDACTED]",
        f"{long_prefix}[REDACTED]",
    ] * 2
    redacted_df = redact_personal_data(
        with_conflicting_columns(make_documents_df(spark, texts)), tagger
    )
    assert (
        redacted_df.orderBy("doc_id").collect()
        == with_conflicting_columns(make_documents_df(spark, expected)).collect()
    )


def test_tagger_fits_on_empty_corpus_and_predicts_nothing_without_examples(spark):
    empty_df = make_documents_df(spark, [])
    examples_df = generate_synthetic_examples(
        with_conflicting_columns(empty_df), examples=50
    )
    assert find_personal_data(empty_df, fit_tagger(examples_df)).count() == 0
    assert not get_tagged_spans(fit_tagger(examples_df.limit(0)), ["Dr. Quillon", ""])
    assert not get_tagged_spans(fit_tagger(examples_df), ["", "no capitals"])
