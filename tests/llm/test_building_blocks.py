"""Tests for word hashing, salted joins, connected components and running totals."""

import random
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, unhex, xxhash64

from loanrisk.llm.batches import byte_lengths, with_text_fields
from loanrisk.llm.components import EDGE_SCHEMA, connected_components
from loanrisk.llm.skew import hash_sample, salted_join
from loanrisk.llm.spans import replace_spans
from loanrisk.llm.words import Words, sliding_reduce
from loanrisk.operators.running_totals import with_running_total
from loanrisk.operators.small_tables import literal_table
from tests.llm.support import make_documents_df, smallest_reachable
from tests.support import assert_same_rows


@settings(deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.text("aAbÉé\0\x1c\xa0𝔁 \t\n\x0b", max_size=30), min_size=1, max_size=6)
)
def test_shingle_hashes_match_iff_words_match(texts):
    expected = []
    for text in texts:
        tokens = text.encode().lower().split()
        expected += [
            tuple(tokens[i : i + 3]) for i in range(max(len(tokens) - 2, 1)) if tokens
        ]
    words = Words(pa.array(["skipped", *texts])[1:])
    hashes = words.shingles(3)[0].tolist()
    assert len(hashes) == len(expected)
    assert len(set(hashes)) == len(set(expected)) == len(set(zip(hashes, expected)))
    starts = words.code_points_before(words.starts)
    ends = words.code_points_before(words.ends)
    for text, (first, last) in zip(texts, pairwise(words.bounds)):
        extracted_tokens = [
            text[start:end].encode()
            for start, end in zip(starts[first:last], ends[first:last])
        ]
        assert extracted_tokens == text.encode().split()


def test_sliding_minimum_matches_per_window_minimum():
    values = np.random.default_rng(0).integers(100, size=40)
    for width in (1, 2, 7, 12, 40):
        expected = [min(values[i : i + width]) for i in range(41 - width)]
        assert sliding_reduce(np.minimum, values, width).tolist() == expected


def test_replace_spans_merges_overlapping_spans():
    assert (
        replace_spans("0123456789", [(7, 8), (1, 4), (2, 3), (3, 5)], "_") == "0_56_89"
    )


def test_text_fields_evaluate_once_and_handle_slicing_and_invalid_utf8(spark):
    docs_df = make_documents_df(spark, [None, "", "abc", "é" * 50, "z"])
    invalid_utf8_df = docs_df.limit(1).withColumn(
        "text", unhex(lit("61ff")).cast("string")
    )
    lengths_df = with_text_fields(
        docs_df.union(invalid_utf8_df),
        lambda texts: [byte_lengths(texts)],
        "n int",
        slice_bytes=2,
    )
    assert sorted(row.n for row in lengths_df.collect()) == [0, 0, 1, 3, 4, 100]
    filtered_df = with_text_fields(
        docs_df, lambda texts: [byte_lengths(texts)], "n int"
    ).filter("n > 1")
    assert (
        filtered_df._jdf.queryExecution().executedPlan().toString().count("EvalPython")
        == 1
    )


def test_salted_join_matches_unsalted_join(spark):
    skewed_df = literal_table(
        spark, [(n % 7 if n % 2 else 0, n) for n in range(300)], "k int, n int"
    )
    skewed_df = skewed_df.union(
        literal_table(spark, [(None, n) for n in range(50)], "k int, n int")
    )
    lookup_df = literal_table(
        spark, [(0, "a"), (0, "b"), (1, "c"), (None, "d")], "k int, v string"
    )
    salted_df = salted_join(skewed_df, lookup_df, "k", "left", rows_per_salt=30)
    assert "_salt" in salted_df._jdf.queryExecution().analyzed().toString()
    assert_same_rows(
        salted_df.collect(), skewed_df.join(lookup_df, "k", "left").collect()
    )


def test_hash_sample_returns_first_rows_in_hash_order(spark):
    df = spark.range(5_000)
    hash_key = xxhash64("id")
    for size in (10, 9_000):
        assert hash_sample(df, hash_key, size).collect() == df.orderBy(hash_key).take(
            size
        )


def test_connected_components_handles_long_path_and_hub_split_across_tasks(spark):
    nodes = random.Random(1).sample(range(-500, 500), 400)
    edges = [
        *pairwise(nodes[:150]),
        *((999, node) for node in nodes[150:380]),
        (7777, 7777),
    ]
    edges_df = literal_table(spark, edges * 2, EDGE_SCHEMA)
    actual = connected_components(edges_df, links_per_task=130).collect()
    expected = smallest_reachable([*nodes, 999, 7777], edges)
    assert_same_rows(
        actual, [(node, root) for node, root in expected.items() if node != root]
    )
    assert connected_components(edges_df.limit(0)).count() == 0


def test_running_totals_accumulate_across_range_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = session.range(500).selectExpr("(id * 37) % 500 AS place", "id % 5 AS amount")
    totals = sorted(with_running_total(df, "total", col("amount"), ["place"]).collect())
    assert [row.total for row in totals] == list(
        accumulate(row.amount for row in totals)
    )
