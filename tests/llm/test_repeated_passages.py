"""Test chaining and alignment against reference algorithms, and passage detection on synthetic text."""

import random
import re
from collections import defaultdict
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from loanrisk.llm import chaining, edited_matches, plans
from loanrisk.llm import repeated_passages as operator
from loanrisk.llm.chaining import align_chains, find_collinear_chains
from loanrisk.llm.repeated_passages import remove_passages, find_repeated_passages
from tests.llm.support import (
    documents,
    apply_random_edits,
    make_documents_df,
    random_words,
    with_conflicting_columns,
)
from tests.support import collect_by_key


def best_chain_score(anchors, max_gap):
    scores = {}
    for x, y in sorted(anchors):
        candidates = [
            s - (x - a) - (y - b) for (a, b), s in scores.items() if a < x and b < y
        ]
        scores[x, y] = 2 * max_gap + max([0, *candidates])
    return max(scores.values())


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, a in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, b in enumerate(right):
            row.append(min(prev_row[j] + (a != b), prev_row[j + 1] + 1, row[j] + 1))
    return row[-1]


def test_first_chain_is_optimal_and_chains_partition_anchors():
    rng = random.Random(0)
    for _ in range(200):
        anchors = list({(rng.randrange(60), rng.randrange(60)) for _ in range(25)})
        chains = find_collinear_chains(anchors, 9)
        (x, y), (last_x, last_y) = chains[0][0], chains[0][-1]
        assert 18 * len(chains[0]) - (last_x - x) - (last_y - y) == best_chain_score(
            anchors, 9
        )
        assert sorted(anchor for chain in chains for anchor in chain) == sorted(anchors)
        assert all(
            a[0] < b[0] and a[1] < b[1] for chain in chains for a, b in pairwise(chain)
        )


def test_alignment_extends_from_single_anchor_with_minimum_edit_distance():
    rng = random.Random(1)
    for _ in range(20):
        head = random_words(rng, 30)
        middle = random_words(rng, 60)
        tail = random_words(rng, 30)
        edited = head + apply_random_edits(rng, middle, 6) + tail
        words = random_words(rng, 9) + edited + random_words(rng, 40)
        source = head + middle + tail
        (alignment,) = align_chains(words, source, [[(20, 11)]], 50, 3)
        assert alignment == (9, 9 + len(edited), 0, 120, edit_distance(edited, source))


@pytest.mark.parametrize("edit_cost", [0.5, 1, 1.5, 3, 9])
def test_early_termination_does_not_change_alignments(monkeypatch, edit_cost):
    rng, cases = random.Random(6), []
    for _ in range(150):
        source = rng.choices(range(rng.choice([5, 30, 1000])), k=150)
        words = source[:20] + apply_random_edits(
            rng, source[20:], rng.choice([5, 40, 120, 300])
        )
        cases.append((words, source, [[(10, 10)]], 20, edit_cost))
    early_stop_alignments = [list(align_chains(*case)) for case in cases]
    monkeypatch.setattr(chaining, "_is_dead_end", lambda *_: False)
    assert early_stop_alignments == [list(align_chains(*case)) for case in cases]


def test_finds_repeated_passages_and_keeps_only_first_occurrence(spark, monkeypatch):
    monkeypatch.setattr(operator, "CUTS_PER_BUNDLE", 3)
    rng = random.Random(2)
    first, second, short, common = (
        random_words(rng, count) for count in (50, 300, 49, 55)
    )
    fuzzy = (
        second[:10]
        + apply_random_edits(rng, second[10:140], 8)
        + random_words(rng, 20)
        + second[140:]
    )

    def make_text(*passages):
        return (
            " ".join(
                word for part in passages for word in [*random_words(rng, 200), *part]
            )
            + " end"
        )

    texts = [
        make_text(first, second, short),
        make_text(second, first),
        make_text(fuzzy),
        make_text(short),
        make_text([]),
    ]
    texts += [make_text(common, []) for _ in range(40)]
    texts = [
        f"{text}{n}".replace("w", "W" if n == 1 else "w")
        for n, text in enumerate(texts)
    ]
    docs_df = make_documents_df(spark, texts)
    passages_df = find_repeated_passages(docs_df).checkpoint()
    actual = [
        (
            row.doc_id,
            row.source_doc_id,
            texts[row.doc_id][row.start : row.end].lower().split(" "),
            texts[row.source_doc_id][row.source_start : row.source_end].split(" "),
        )
        for row in passages_df.orderBy("doc_id", "start").collect()
    ]
    expected = [(1, 0, second, second), (1, 0, first, first), (2, 0, fuzzy, second)]
    assert actual == expected + [(n, 5, common, common) for n in range(6, 45)]

    deduplicated = collect_by_key(
        remove_passages(with_conflicting_columns(docs_df), passages_df), "doc_id"
    )
    assert [n for n, text in enumerate(texts) if deduplicated[n].text == text] == [
        0,
        3,
        4,
        5,
    ]
    assert deduplicated[6].text == texts[6].replace(" ".join(common), "")
    assert (deduplicated[6].n_chars, deduplicated[6].spans) == (
        len(deduplicated[6].text),
        "spans",
    )


def test_finds_exact_passage_when_seeds_first_occur_in_separate_documents(spark):
    rng = random.Random(4)
    passage = random_words(rng, 70)
    fragments = [passage[i : i + 30] for i in range(0, 50, 10)]
    texts = [
        " ".join(random_words(rng, 40) + part + random_words(rng, 40))
        for part in fragments
    ]
    texts += [" ".join(passage), " ".join(random_words(rng, 90) + passage)]
    length = len(texts[5])
    assert find_repeated_passages(make_documents_df(spark, texts)).collect() == [
        (6, 5, len(texts[6]) - length, len(texts[6]), 0, length, 70, 0, None)
    ]


def test_finds_fuzzy_passage_when_seeds_first_occur_in_separate_documents(spark):
    rng = random.Random(4)
    passage = random_words(rng, 70)
    fragments = [passage[i : i + 30] for i in range(0, 50, 10)]
    texts = [
        " ".join(random_words(rng, 40) + part + random_words(rng, 40))
        for part in fragments
    ]
    # The substituted word is synthetic test data.
    texts += [" ".join(passage), " ".join([*passage[:35], "changed", *passage[36:]])]
    assert find_repeated_passages(make_documents_df(spark, texts)).collect() == [
        (6, 5, 0, len(texts[6]), 0, len(texts[5]), 70, 1, None)
    ]


def test_finds_all_passages_with_evenly_spaced_edits(spark):
    rng, texts, expected = random.Random(7), [], []
    # Synthetic edits: substitute, insert or delete one word between runs of matching words.
    for run_lengths in (
        [6] * 9,
        [5] * 11,
        [4] * 13,
        [4, *[3] * 14, 4],
        [4, *[4, 2] * 7, 6],
    ):
        for n_deleted, n_inserted in [(1, 1), (0, 1), (1, 0)] * 3:
            source = edited = random_words(rng, run_lengths[0])
            for run in (random_words(rng, count) for count in run_lengths[1:]):
                source = source + random_words(rng, n_deleted) + run
                edited = edited + random_words(rng, n_inserted) + run
            expected.append(
                (len(texts) + 1, len(texts), len(edited), len(run_lengths) - 1)
            )
            texts += [" ".join(source), " ".join(edited)]
    passages_df = find_repeated_passages(make_documents_df(spark, texts))
    passages_df = passages_df.select("doc_id", "source_doc_id", "n_words", "n_edits")
    assert sorted(passages_df.collect()) == expected


def test_passages_cover_every_window_repeated_from_earlier_document(spark):
    rng = random.Random(5)
    phrases = [random_words(rng, rng.randrange(5, 30)) for _ in range(9)]
    phrases += [["la"] * 37, random_words(rng, 3) * 9]
    texts = [
        " ".join(word for phrase in rng.choices(phrases, k=12) for word in phrase)
        for _ in range(120)
    ]
    passages = find_repeated_passages(make_documents_df(spark, texts)).collect()

    first_doc_by_window, n_repeats = {}, 0
    for doc_id, text in enumerate(texts):
        doc_passages = [row for row in passages if row.doc_id == doc_id]
        word_spans = [word.span() for word in re.finditer(r"\S+", text)]
        for (start, _), (_, end) in zip(word_spans, word_spans[49:]):
            if first_doc_by_window.setdefault(text[start:end], doc_id) < doc_id:
                n_repeats += 1
                assert any(
                    row.start <= start and end <= row.end for row in doc_passages
                )
    assert n_repeats > 1_000
    for row in passages:
        words = texts[row.doc_id][row.start : row.end].split()
        source_words = texts[row.source_doc_id][
            row.source_start : row.source_end
        ].split()
        assert row.source_doc_id < row.doc_id and len(words) == row.n_words >= 50
        assert row.n_edits > 0 or words == source_words


def brute_force_repeated_words(texts, seed_patterns):
    """Return the (doc_id, word index) pairs covered by aligning from every anchor to an earlier text."""
    seed_index, repeated = defaultdict(set), set()
    for doc_id, words in enumerate(texts):
        seeds = [
            (pos, tuple(words[pos + offset] for offset in pattern))
            for pattern in seed_patterns
            for pos in range(len(words) - pattern[-1])
        ]
        anchors = {
            (source_id, pos, source_pos)
            for pos, seed in seeds
            for source_id, source_pos in seed_index[seed]
        }
        for source_id, pos, source_pos in anchors:
            if (source_id, pos - 1, source_pos - 1) not in anchors:
                for alignment in align_chains(
                    words, texts[source_id], [[(pos, source_pos)]], 50, 3
                ):
                    repeated.update(
                        (doc_id, i) for i in range(alignment.start, alignment.end)
                    )
        for pos, seed in seeds:
            seed_index[seed].add((doc_id, pos))
    return repeated


@pytest.mark.parametrize("tile", [2048, 2], ids=["one tile", "many tiles"])
def test_fuzzy_and_overlapping_passages_match_brute_force_alignment(
    spark, tmp_path, monkeypatch, tile
):
    monkeypatch.setattr(edited_matches, "STRETCHES_PER_TILE", tile)
    rng, texts = random.Random(8), []
    for source in (random_words(rng, 200) for _ in range(15)):
        fragments = [source[i : i + 30] for i in range(0, 200, 20)]
        excerpts = (
            source[i : i + rng.randint(55, 110)] for i in rng.sample(range(130), 14)
        )
        variants = [
            apply_random_edits(rng, excerpt, rng.randrange(len(excerpt) // 6))
            for excerpt in excerpts
        ]
        texts += [
            random_words(rng, 20) + part + random_words(rng, 20)
            for part in fragments + variants
        ]
    joined_texts = [" ".join(words) for words in texts]
    make_documents_df(spark, joined_texts).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    actual = {
        (row.doc_id, joined_texts[row.doc_id][: row.start].count(" ") + offset)
        for row in plans.shared_passages(spark, str(tmp_path)).collect()
        for offset in range(row.n_words)
    }
    # When seeded from every trigram, the aligner also includes ends with a negative net score.
    seed_matches = brute_force_repeated_words(texts, [(0, 1, 2, 3, 4), (0, 1, 2, 4, 5)])
    trigram_matches = brute_force_repeated_words(texts, [(0, 1, 2)])
    assert len(actual & seed_matches) >= 0.98 * len(seed_matches) > 10_000
    assert actual <= trigram_matches and len(actual) >= 0.95 * len(trigram_matches)


def test_shuffle_volume_is_linear_for_templated_documents(spark, monkeypatch):
    rng = random.Random(9)
    row_counts = []
    original_gather = edited_matches.gather
    header, footer, template, short_passage = (
        random_words(rng, count) for count in (8, 8, 70, 48)
    )
    monkeypatch.setattr(edited_matches, "STRETCHES_PER_TILE", 32)

    def gather_spy(df, *keys_and_fields):
        row_counts.append(df.count())
        return original_gather(df, *keys_and_fields)

    monkeypatch.setattr(edited_matches, "gather", gather_spy)
    texts = []
    for _ in range(1000):
        filled = [
            word if i % 6 < 5 else random_words(rng, 1)[0]
            for i, word in enumerate(template)
        ]
        texts += [
            header + random_words(rng, 45) + footer,
            filled,
            short_passage + random_words(rng, 9),
        ]
    passages_df = find_repeated_passages(make_documents_df(spark, map(" ".join, texts)))
    rows = passages_df.selectExpr("doc_id", "source_doc_id % 3", "n_words").collect()
    assert sorted(rows) == [(n, 1, 70) for n in range(4, 3000, 3)]
    assert sum(row_counts[1:]) < 2 * row_counts[0] < 8 * len(texts)


@pytest.mark.parametrize("count", [0, 1, 400])
def test_marks_shortest_query_segment_per_open_boundary(count):
    rng = np.random.default_rng(count)
    doc_ids, start, length = rng.integers(0, 6, (3, count))
    open_start, open_end, is_first = rng.random((3, count)) < 0.4
    ends = rng.permutation(count) - 200
    expected = np.zeros(count, bool)
    query_indices = np.flatnonzero((open_start | open_end) & ~is_first)
    for boundary, is_open in ((start, open_start), (start + length, open_end)):
        for i in query_indices:
            candidates = [
                n
                for n in query_indices
                if (doc_ids[n], boundary[n]) == (doc_ids[i], boundary[i])
            ]
            expected[i] |= is_open[i] and i == min(
                candidates, key=lambda n: (length[n], ends[n])
            )
    names = ["ends", "start", "length", "open_start", "open_end", "is_first"]
    columns = [ends, start, length, open_start, open_end, is_first]
    segments = pa.StructArray.from_arrays(columns, names)
    assert (
        edited_matches._mark_shortest_segments(segments, doc_ids).tolist()
        == expected.tolist()
    )


def test_texts_sharing_a_doc_id_are_deduplicated_independently(spark):
    rng = random.Random(10)
    a, b, c = (" ".join(random_words(rng, 80)) for _ in range(3))
    docs_df = documents(spark, [(1, a), (2, a), (2, f"z {b}"), (2, f"{c} {b}"), (3, b)])
    passages_df = find_repeated_passages(docs_df).checkpoint()
    assert sorted(row[:4] for row in passages_df.collect()) == [
        (2, 1, 0, len(a)),
        (3, 2, 0, len(b)),
    ]
    deduplicated = (
        remove_passages(docs_df, passages_df).select("doc_id", "text").collect()
    )
    assert sorted(deduplicated) == [
        (1, a),
        (2, ""),
        (2, f"{c} {b}"),
        (2, f"z {b}"),
        (3, ""),
    ]


def test_rejects_min_words_too_small_to_guarantee_a_seed(spark):
    with pytest.raises(ValueError, match="min_words"):
        find_repeated_passages(make_documents_df(spark, []), min_words=16)


def test_single_word_run_is_fully_removed_despite_earlier_shorter_runs(spark):
    texts = ["la " * 30, "la " * 20 + "and " + "la " * 53, "so " + "la " * 333 + "stop"]
    docs_df = make_documents_df(spark, texts)
    deduplicated = (
        remove_passages(docs_df, find_repeated_passages(docs_df))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text.split() for row in deduplicated] == [
        *map(str.split, texts[:2]),
        ["so", "stop"],
    ]


def test_handles_edge_case_rows_long_texts_and_self_repeats(spark):
    rng = random.Random(3)
    long_text, passage, phrase = (
        " ".join(random_words(rng, count)) for count in (60_000, 80, 7)
    )
    periodic_text = " ".join([phrase] * 300)
    rows = [
        (1, long_text),
        (2, long_text),
        (2, long_text),
        (3, None),
        (4, ""),
        (None, long_text),
        (5, f"{passage} {passage}"),
    ]
    rows += [(5, f"{passage} {passage}"), (6, periodic_text), (7, periodic_text)]
    actual = (
        find_repeated_passages(with_conflicting_columns(documents(spark, rows)))
        .orderBy("doc_id")
        .collect()
    )
    assert actual == [
        (2, 1, 0, len(long_text), 0, len(long_text), 60_000, 0, None),
        (7, 6, 0, len(periodic_text), 0, len(periodic_text), 2_100, 0, None),
    ]
    assert find_repeated_passages(make_documents_df(spark, [])).count() == 0


def test_large_round_is_shuffled_in_batches_with_same_result(spark, monkeypatch):
    rng, texts = random.Random(9), []
    for source in (random_words(rng, 120) for _ in range(4)):
        fragments = [source[i : i + 30] for i in range(0, 120, 20)]
        variants = [apply_random_edits(rng, source, 12) for _ in range(3)]
        texts += [
            random_words(rng, 20) + part + random_words(rng, 20)
            for part in fragments + variants
        ]
    docs_df = make_documents_df(spark, [" ".join(words) for words in texts])
    row_counts = []
    original_search = edited_matches._search_tiles

    def search_spy(queries_df, sources_df, *args):
        row_counts.append(sources_df.count())
        return original_search(queries_df, sources_df, *args)

    monkeypatch.setattr(edited_matches, "_search_tiles", search_spy)
    expected = sorted(find_repeated_passages(docs_df).collect())
    unbatched_max_rows = max(row_counts)
    row_counts.clear()
    monkeypatch.setattr(edited_matches, "WORDS_PER_PART", 1, raising=False)
    monkeypatch.setattr(edited_matches, "MAX_PARTS", 3, raising=False)
    assert sorted(find_repeated_passages(docs_df).collect()) == expected != []
    assert max(row_counts) < 0.7 * unbatched_max_rows
