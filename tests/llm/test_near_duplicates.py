"""Tests for near-duplicate detection against brute-force pairwise Jaccard similarity."""

import random
from itertools import combinations

import numpy as np
import pytest

from loanrisk.llm import near_duplicates as operator
from loanrisk.llm import plans
from loanrisk.llm.lsh_forest import LshForest
from loanrisk.llm.near_duplicates import drop_near_duplicates, near_duplicates
from loanrisk.sources.inputs import read_table
from tests.llm.support import (
    documents,
    apply_random_edits,
    make_documents_df,
    random_words,
    smallest_reachable,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, data_folder


def brute_force_duplicates(texts, shingle_size):
    shingles = {}
    for doc_id, text in texts.items():
        words = text.encode().lower().split()
        shingles[doc_id] = {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, 1))
        }
    overlaps = (
        (a, b, len(shingles[a] & shingles[b])) for a, b in combinations(shingles, 2)
    )
    edges = [
        (a, b)
        for a, b, overlap in overlaps
        if 100 * overlap >= 80 * (len(shingles[a]) + len(shingles[b]) - overlap)
    ]
    roots = smallest_reachable(shingles, edges)
    return [
        (doc_id, len(shingles[doc_id]), roots[doc_id], roots[doc_id] == doc_id)
        for doc_id in shingles
    ]


def test_groups_match_brute_force_on_shared_dataset(spark):
    data_dir = data_folder("sf0.01")
    texts = dict(
        read_table(spark, data_dir, "documents").select("doc_id", "text").collect()
    )
    assert_same_rows(
        plans.near_duplicate_groups(spark, data_dir).collect(),
        brute_force_duplicates(texts, 4),
    )


@pytest.mark.parametrize(
    "block_shingles", [400_000, 4_000], ids=["one block", "many blocks"]
)
def test_groups_match_brute_force_for_near_threshold_cluster_and_long_chain(
    spark, block_shingles
):
    rng = random.Random(0)
    centre = random_words(rng, 120)
    chain = [random_words(rng, 120)]
    boundary_doc = random_words(rng, 104)
    for _ in range(40):
        chain.append(apply_random_edits(rng, chain[-1], 2))
    cluster = [apply_random_edits(rng, centre, rng.randint(2, 4)) for _ in range(250)]
    variants = [apply_random_edits(rng, words, 2) for words in cluster[:40]]
    texts = [
        centre,
        *cluster,
        *variants,
        *chain,
        *[cluster[0]] * 30,
        boundary_doc,
        boundary_doc[:84],
        boundary_doc[21:],
    ]
    rng.shuffle(texts)
    texts = [" ".join(words) for words in texts]
    groups_df = near_duplicates(
        make_documents_df(spark, texts), block_shingles=block_shingles
    )
    assert_same_rows(
        groups_df.collect(), brute_force_duplicates(dict(enumerate(texts)), 5)
    )


def test_lsh_region_depth_adapts_to_density():
    forest = LshForest(trees=2, depth=6, min_depth=2, region_size=5)
    for count in (1, 2, 300):
        rows = np.random.default_rng(count).choice(
            3, size=(count, 7), p=[0.7, 0.2, 0.1]
        )
        labels = sorted(map(tuple, rows.tolist()))
        expected = {
            (i, i + 1) for i in range(count - 1) if labels[i][:3] == labels[i + 1][:3]
        }
        for label in labels:
            subtrees = (
                [i for i in range(count) if labels[i][:depth] == label[:depth]]
                for depth in range(3, 8)
            )
            expected.update(
                combinations(
                    next((subtree for subtree in subtrees if len(subtree) <= 5), []), 2
                )
            )
        assert set(zip(*forest.neighbour_pairs(np.array(labels)))) == expected


def test_handles_edge_case_rows_and_keeps_one_document_per_group(spark):
    long_doc = random_words(random.Random(1), 50_000)
    rows = [
        (1, None),
        (2, None),
        (3, ""),
        (4, " \t"),
        (5, "Two words"),
        (6, "two\nWORDS"),
        (7, "two"),
    ]
    rows += [
        (8, "É"),
        (9, "é"),
        (None, "two words"),
        (5, "Two words"),
        (6, "two words"),
    ]
    rows += [(11, " ".join(long_doc)), (10, " ".join(long_doc[:-9]))]
    docs_df = with_conflicting_columns(documents(spark, rows))
    groups_df = near_duplicates(docs_df)
    singleton_rows = [
        (doc_id, int(doc_id > 4), doc_id, True) for doc_id in (1, 2, 3, 4, 7, 8, 9)
    ] + [(None, 1, None, True)]
    duplicate_rows = [(5, 1, 5, True), (6, 1, 5, False)] * 2 + [
        (10, 49_987, 10, True),
        (11, 49_996, 10, False),
    ]
    assert_same_rows(groups_df.collect(), singleton_rows + duplicate_rows)
    expected_df = docs_df.filter("doc_id IS NULL OR doc_id NOT IN (6, 11)").distinct()
    assert_same_rows(
        drop_near_duplicates(docs_df, groups_df).collect(), expected_df.collect()
    )


def test_blank_rows_with_duplicate_ids_do_not_create_matches(spark):
    words = random_words(random.Random(2), 104)
    rows = [(1, " ".join(words)), (1, None), (2, " ".join(words[:83])), (2, " ")]
    assert all(row.kept for row in near_duplicates(documents(spark, rows)).collect())


@pytest.mark.parametrize("first_own, linked", [(40, False), (20, False), (0, True)])
def test_templated_documents_are_sent_for_verification_at_most_twice(
    spark, monkeypatch, first_own, linked
):
    rng = random.Random(4)
    row_counts = []
    original_confirm = operator._confirm
    template = random_words(rng, 200)
    texts = [
        " ".join(template + random_words(rng, suffix_length))
        for suffix_length in [first_own, *[40] * 1500]
    ]

    def confirm_spy(blocks_df, *args):
        row_counts.append(blocks_df.count())
        return original_confirm(blocks_df, *args)

    monkeypatch.setattr(operator, "_confirm", confirm_spy)
    groups_df = near_duplicates(make_documents_df(spark, texts), block_shingles=20_000)
    assert groups_df.filter("kept").count() == (1 if linked else len(texts))
    assert sum(row_counts) < (2.1 if linked else 0.1) * len(texts)


def test_hash_collisions_do_not_create_matches(spark):
    # These two synthetic words collide under every polynomial hash modulo 2^64.
    colliding_words = [
        "".join(alphabet[i.bit_count() % 2] for i in range(1024))
        for alphabet in ("ab", "ba")
    ]
    groups_df = near_duplicates(
        make_documents_df(spark, [*colliding_words, colliding_words[1].upper()])
    ).orderBy("doc_id")
    assert [row.component_id for row in groups_df.collect()] == [0, 1, 1]


def test_empty_input_returns_no_groups(spark):
    empty_df = make_documents_df(spark, [])
    assert drop_near_duplicates(empty_df, near_duplicates(empty_df)).count() == 0


def test_finds_pairs_at_threshold_among_many_templated_documents(spark):
    rng, texts, expected = random.Random(3), [], set()
    for _ in range(20):
        template = random_words(rng, 44)
        expected.add((len(texts) + 1, len(texts)))
        texts += [
            " ".join(template + random_words(rng, suffix_length))
            for suffix_length in [5, 5, *[20] * 1_500]
        ]
    duplicate_rows = (
        near_duplicates(make_documents_df(spark, texts)).filter("NOT kept").collect()
    )
    assert {(row.doc_id, row.component_id) for row in duplicate_rows} == expected
