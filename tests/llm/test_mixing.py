"""Tests for source mixing against a sequential weighted fair queueing reference."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import lit, xxhash64

from loanrisk.llm import plans
from loanrisk.llm.mixing import SourceMix
from loanrisk.operators.small_tables import literal_table
from loanrisk.sources.inputs import read_table
from tests.llm.support import documents, make_documents_df, with_conflicting_columns
from tests.support import collect_by_key, data_folder


def test_mix_matches_fair_queueing_and_redistributes_excess_budget(spark):
    # In code point order, the sources have weights 1, 2, 3, 1, 2. The second and third hit their
    # epoch cap, the second only after the third's excess budget is redistributed.
    source_totals = {"B": 2000, "a": 300, "￮": 10, "𝔁": 1000, None: 690}
    targets = {"B": 767.5, "a": 900, "￮": 30, "𝔁": 767.5, None: 1535}
    rng, doc_specs = random.Random(0), []
    for source, remaining in source_totals.items():
        while remaining:
            doc_specs.append((source, min(remaining, rng.randint(1, 30))))
            remaining -= doc_specs[-1][1]
    docs_df = documents(
        spark,
        [
            (doc_id, "é\xa0x\t" * size, "en", src)
            for doc_id, (src, size) in enumerate(doc_specs)
        ],
    )
    mix = SourceMix(docs_df.repartition(3))
    plan = mix.plan(mix.cycled_weights([1, 2, 3]))

    shuffled_ids = [
        row.doc_id
        for row in docs_df.orderBy(xxhash64(lit(0), "doc_id", "text")).collect()
    ]
    running_totals = Counter()
    queue = []
    copies = Counter()
    cumulative_size = 0
    for doc_id in shuffled_ids * 3:
        source, size = doc_specs[doc_id]
        running_totals[source] += size
        queue.append(
            (
                running_totals[source] / targets[source],
                list(source_totals).index(source),
                doc_id,
            )
        )
    for *_, doc_id in sorted(queue):
        cumulative_size += doc_specs[doc_id][1]
        copies[doc_id] += cumulative_size <= 4000
    assert sorted(mix.allotment(plan).collect()) == [
        (
            doc_id,
            size,
            source_totals[source],
            targets[source],
            size * copies[doc_id],
            copies[doc_id],
        )
        for doc_id, (source, size) in enumerate(doc_specs)
    ]
    assert Counter(row.doc_id for row in mix.documents(plan).collect()) == +copies


def test_each_source_is_within_one_document_of_target_on_shared_dataset(spark):
    data_dir = data_folder("sf0.01")
    allocations = collect_by_key(plans.source_mix(spark, data_dir), "doc_id")
    rows_by_source = defaultdict(list)
    for doc in read_table(spark, data_dir, "documents").collect():
        assert allocations[doc.doc_id].size == len(doc.text.encode().split())
        rows_by_source[doc.source].append(allocations[doc.doc_id])
    for rows in rows_by_source.values():
        assert abs(sum(row.taken for row in rows) - rows[0].target) <= max(
            row.size for row in rows
        )
        assert all(row.taken <= 3 * row.size for row in rows)
    budget = sum(row.size for row in allocations.values())
    assert sum(rows[0].target for rows in rows_by_source.values()) == pytest.approx(
        budget
    )
    assert 0.99 * budget < sum(row.taken for row in allocations.values()) <= budget


def test_handles_edge_case_rows_custom_weights_and_budget_above_epoch_caps(spark):
    rows = [(1, None, None, "a"), (2, " ", "en", "a"), (None, "x y", "en", None)]
    rows += [(3, "z " * 100_000, "en", "a")] * 2 + [(4, "unweighted", "en", "b")]
    docs_df = with_conflicting_columns(documents(spark, rows))
    mix = SourceMix(docs_df)
    weights_df = literal_table(
        spark, [("a", 0.5), (None, 1.0), ("c", 9.0)], "source string, weight double"
    )
    mixed_df = mix.documents(mix.plan(weights_df, budget=10**9, max_epochs=2))
    eligible_rows = docs_df.filter("doc_id IS NULL OR doc_id = 3").collect()
    assert (mixed_df.columns, Counter(mixed_df.collect())) == (
        docs_df.columns,
        Counter(eligible_rows * 2),
    )


def test_empty_corpus_returns_empty_mix(spark):
    mix = SourceMix(make_documents_df(spark, []))
    plan = mix.plan(mix.cycled_weights([1]))
    assert mix.allotment(plan).count() == mix.documents(plan).count() == 0
