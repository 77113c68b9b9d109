"""Test secret detection and strength scoring. All passwords and keys here are fake."""

import hashlib
import math
import random
import re
from functools import cache
from itertools import combinations, groupby, pairwise, product

import pytest

from loanrisk.llm import guess_cost, plans
from loanrisk.llm.guess_cost import GuessCostEstimator
from loanrisk.llm.secret_scan import (
    find_secrets,
    rank_words_by_frequency,
    redact_secrets,
)
from loanrisk.sources.inputs import read_table
from tests.llm.support import make_documents_df, with_conflicting_columns
from tests.support import collect_by_key, data_folder

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""


def reference_pattern_spans(text):
    spans = [
        ("assign", *m.span())
        for m in re.finditer(ASSIGNMENT_PATTERN, text)
        if len(m[2]) >= 12
    ]
    spans += [
        ("access", *m.span())
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) >= 18
    ]
    spans += [
        ("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.mark.parametrize(
    "value, patterns",
    [
        ("", []),
        ("P@ssw0rd", ["word"]),
        ("Marzipan1987", ["word", "date"]),
        ("24.12.2001zxcvbn", ["date", "walk"]),
        ("k9#k9#k9#k9#", ["repeat"]),
        ("mnopqrsJ7&c", ["walk", "brute"]),
        ("7Gp!xQ2v", ["brute"]),
        ("7Gp!xQ2v#Lm9$Tz4^Hc8&Vn5*Jd3(Yb6)Kf0_X" * 3, ["repeat"]),
        ("1234567890-=][poiuytrewqasdfghjkl;/.,mnbvcxz", ["walk"]),
    ],
)
def test_segments_values_into_expected_patterns(value, patterns):
    cost, segments = GuessCostEstimator({"marzipan": 1}).cheapest(value)
    assert [segment.pattern for segment in segments] == patterns
    assert "".join(value[segment.start : segment.end] for segment in segments) == value
    assert cost <= len(value)


def test_segmentation_has_minimum_cost():
    estimator = GuessCostEstimator({"sword": 1, "pas": 2})
    rng = random.Random(0)
    for _ in range(200):
        value = "".join(
            rng.choices(
                "pass word 19 84 asdf ghjk fdsa aaa abab Q ! 1.2. dragon".split(), k=5
            )
        )
        candidates = [segment[1:] for segment in estimator.segments(value)]
        candidates += [
            walk
            for layout in estimator.layouts
            for walk in brute_force_keyboard_walks(value, layout)
        ]
        candidates += [(a, b, b - a) for b in range(len(value) + 1) for a in range(b)]
        assert estimator.cheapest(value)[0] == pytest.approx(
            least_cost(tuple(candidates), len(value))
        )


def brute_force_keyboard_walks(value, layout):
    for start, end in combinations(range(len(value) + 1), 2):
        positions = [layout.get(char, (9, 9)) for char in value[start:end]]
        offsets = [(b[0] - a[0], b[1] - a[1]) for a, b in pairwise(positions)]
        if len(positions) > 2 and set(offsets) <= guess_cost._ADJACENT_KEY_OFFSETS:
            yield start, end, math.log10(
                len(layout) / 2 * len(positions) * 6 ** len([*groupby(offsets)])
            )


def test_finds_all_tandem_repeats_of_primitive_units():
    rng = random.Random(2)
    for _ in range(500):
        value = "".join(rng.choices(["a", "b", "ab", "aab", "c"], k=rng.randrange(14)))
        expected = {
            (start, period, len(re.match(f"({unit})+", value[start:])[0]) // period)
            for start in range(len(value))
            for period in range(1, len(value) - start)
            if value.startswith((unit := value[start : start + period]) * 2, start)
            and unit not in (unit * 2)[1:-1]
            and (start == 0 or value[start - 1] != unit[-1])
        }
        assert set(guess_cost._find_tandem_repeats(value)) == expected


@cache
def least_cost(options, end):
    candidate_costs = (
        least_cost(options, a) + 1 + cost for a, b, cost in options if b == end
    )
    return min(candidate_costs, default=-1)


def test_known_secret_formats_match_reference_regexes(spark):
    rng = random.Random(1)
    fragments = "Token api_key APIKEY ſecret passwd = : ' \" AKIA ABCDEFG 0123abcd 0123abcd é x".split()
    texts = ["".join(rng.choices([*fragments, " "], k=14)) for _ in range(2500)]
    seen_kinds = set()
    for row in find_secrets(make_documents_df(spark, texts)).collect():
        assert [
            s[:3] for s in row.secrets if s.kind != "credential"
        ] == reference_pattern_spans(row.text)
        seen_kinds.update(span.kind for span in row.secrets)
    assert seen_kinds == {"assign", "access", "hex", "credential"}


def test_redacts_strong_secrets_and_preserves_placeholders_and_edge_case_rows(spark):
    benign = [
        None,
        "",
        "password: required",
        "pwd=${DB_PASS}",
        "pwd: wheelbarrow.",
        "7Gp!xQ2v",
    ]
    templates = [
        "🙂 pwd = '{}'",
        "db://app:{}@host",
        "run --password {}",
        "Authorization: Bearer {}",
    ]
    leaked = [template.format("7Gp!xQ2v") for template in templates] + [
        "x " * 200_000 + "token=" + "a1" * 5_000
    ]
    redacted = [template.format("[REDACTED]") for template in templates] + [
        "x " * 200_000 + "token=[REDACTED]"
    ]
    word_ranks_df = rank_words_by_frequency(make_documents_df(spark, ["wheelbarrow"]))
    actual_df = redact_secrets(
        with_conflicting_columns(make_documents_df(spark, benign + leaked * 2)),
        word_ranks_df,
    )
    expected_df = with_conflicting_columns(
        make_documents_df(spark, benign + redacted * 2)
    )
    assert actual_df.orderBy("doc_id").collect() == expected_df.collect()
    assert not any(
        row.secrets for row in find_secrets(expected_df, word_ranks_df).collect()
    )


def test_dictionary_ranks_all_words_except_credentials(spark):
    texts = ["Über über, ÜBER the the a x1y", None, "pwd=hushhush " * 9 + "and"]
    ranks = dict(
        rank_words_by_frequency(
            with_conflicting_columns(make_documents_df(spark, texts))
        ).collect()
    )
    assert ranks == {"über": 1, "the": 2, "a": 4, "and": 4}
    empty_df = make_documents_df(spark, [])
    assert find_secrets(empty_df, rank_words_by_frequency(empty_df)).count() == 0


def test_estimator_recognizes_rarest_and_longest_corpus_word(spark):
    rare_word = "donaudampfschifffahrtsgesellschaft"
    frequent_words = " ".join(map("".join, product("bcjkqvwxyz", repeat=5)))
    docs_df = make_documents_df(
        spark,
        [
            frequent_words,
            frequent_words,
            rare_word,
            f"pwd: {rare_word}",
            f"pwd: {rare_word[::-1]}",
        ],
    )
    secrets_df = find_secrets(
        docs_df, rank_words_by_frequency(docs_df), min_guesses_log10=0
    ).filter("size(secrets) > 0")
    known, unknown = (row.secrets[0] for row in secrets_df.orderBy("doc_id").collect())
    assert (known.patterns, round(known.guesses_log10, 2)) == (["word"], 5)
    assert unknown.guesses_log10 > 25


def test_report_counts_and_hashes_spans_of_known_secret_formats(spark):
    data_dir = data_folder("sf0.01")
    report = collect_by_key(plans.secret_report(spark, data_dir), "doc_id")
    for doc in read_table(spark, data_dir, "documents").collect():
        spans = reference_pattern_spans(doc.text)
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        counts = [
            [span[0] for span in spans].count(kind)
            for kind in ("assign", "access", "hex")
        ]
        digest = hashlib.sha256(serialized.encode()).hexdigest()
        assert list(report[doc.doc_id][1:6]) == [*counts, digest, serialized]
