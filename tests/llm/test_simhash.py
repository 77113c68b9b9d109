"""Test SimHash fingerprints and Hamming search against brute-force reference implementations."""

import random
from collections import Counter
from itertools import combinations

import pyarrow as pa
import pytest
from pyspark.sql.functions import avg, lit

from loanrisk.llm.simhash import (
    hamming_classes,
    hamming_pairs,
    estimate_cosine_similarity,
    with_fingerprint,
)
from loanrisk.llm.words import Words
from loanrisk.operators.small_tables import literal_table
from tests.llm.support import (
    apply_random_edits,
    make_documents_df,
    random_words,
    smallest_reachable,
    with_conflicting_columns,
)
from tests.support import assert_same_rows


def to_signed_int64(bits):
    return (bits + 2**63) % 2**64 - 2**63


def hamming_distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def reference_simhash(text):
    term_counts = Counter(Words(pa.array([text or ""])).shingles(3)[0].tolist())
    votes = (
        sum(
            count.bit_length() * (1 if term >> bit & 1 else -1)
            for term, count in term_counts.items()
        )
        for bit in range(64)
    )
    return to_signed_int64(sum((vote > 0) << bit for bit, vote in enumerate(votes)))


@pytest.fixture(scope="module")
def prints():
    """Return fingerprints forming one large cluster and several small ones, with some duplicates."""
    rng = random.Random(0)
    centres = [rng.getrandbits(64) for _ in range(30)]
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(64), rng.randrange(5)))
        for _ in range(700)
    )
    return [
        to_signed_int64(centres[0 if n % 3 else n % 30] ^ mask)
        for n, mask in enumerate(flip_masks)
    ]


def make_fingerprints_df(spark, fingerprints):
    rows = [*enumerate(fingerprints), (None, fingerprints[0]), (9_999, None)]
    df = literal_table(spark, rows, "doc_id bigint, fingerprint bigint").coalesce(2)
    return df.withColumns(dict.fromkeys(["count", "key", "root"], lit("other")))


def test_fingerprints_match_reference_simhash(spark):
    rng = random.Random(1)
    texts = [
        None,
        "",
        " \n",
        "one",
        "a b c " * 9 + "d",
        " ".join(random_words(rng, 300)),
        "x y " * 200_000,
    ]
    rows = with_fingerprint(
        with_conflicting_columns(make_documents_df(spark, texts * 2))
    ).collect()
    assert [row.fingerprint for row in rows] == [
        reference_simhash(row.text) for row in rows
    ]
    assert with_fingerprint(make_documents_df(spark, [])).count() == 0


def test_similarity_decreases_with_edit_count(spark):
    rng = random.Random(2)
    originals = [random_words(rng, 300) for _ in range(30)]
    rows = [
        (n_edits, " ".join(words), " ".join(apply_random_edits(rng, words, n_edits)))
        for n_edits in (0, 3, 50, 1000)
        for words in originals
    ]
    pairs_df = with_fingerprint(
        literal_table(spark, rows, "edits int, text string, changed string")
    )
    pairs_df = with_fingerprint(pairs_df, text="changed", name="other")
    means = dict(
        pairs_df.groupBy("edits")
        .agg(avg(estimate_cosine_similarity(pairs_df.fingerprint, pairs_df.other)))
        .collect()
    )
    assert 1 == means[0] > means[3] > 0.9 > means[50] > 0.4 > 0.2 > means[1000] >= 0


@pytest.mark.parametrize("radius, blocks, tile_size", [(3, 6, 4096), (5, 7, 20)])
def test_finds_each_pair_within_hamming_radius_exactly_once(
    spark, prints, radius, blocks, tile_size
):
    pairs_df = hamming_pairs(
        make_fingerprints_df(spark, prints), radius, blocks=blocks, tile_size=tile_size
    )
    all_pairs = (
        (a, b, hamming_distance(a, b)) for a, b in combinations(sorted(set(prints)), 2)
    )
    assert sorted(pairs_df.collect()) == [
        pair for pair in all_pairs if pair[2] <= radius
    ]


def test_connected_components_and_degrees_match_brute_force(spark, prints):
    ids = range(len(prints))
    edges = [
        (a, b)
        for a, b in combinations(ids, 2)
        if hamming_distance(prints[a], prints[b]) <= 3
    ]
    components = smallest_reachable(ids, edges)
    degrees = Counter(node for edge in edges for node in edge)
    expected = {
        (prints[n], prints.count(prints[n]), degrees[n], components[n]) for n in ids
    }
    assert_same_rows(
        hamming_classes(make_fingerprints_df(spark, prints), tile_size=30).collect(),
        expected,
    )
    assert hamming_classes(make_fingerprints_df(spark, prints).limit(0)).count() == 0
    with pytest.raises(ValueError, match="more blocks"):
        hamming_classes(make_fingerprints_df(spark, prints), 6)
