"""Test exact quantiles, lookup broadcast limits, duplicate indexing and the shared directory."""

import math
from decimal import Decimal
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql.functions import avg, col, count, spark_partition_id

from loanrisk import workspace
from loanrisk.operators import partitioning, quantiles, small_tables
from loanrisk.operators.quantiles import describe, exact_quantiles, quantile_values
from loanrisk.operators.segments import aggregate_with_total
from loanrisk.operators.small_tables import literal_table
from tests.support import assert_same_rows, collect_by_key

QUANTILE_LEVELS = (0.0, 0.001, 0.25, 0.5, 0.999, 1.0)


def edge_case_groups():
    rng = np.random.default_rng(3)
    return {
        None: rng.normal(size=2000),
        "one": np.array([4.5]),
        "two": np.array([-1.0, 3.0]),
        "tied": np.repeat([0.0, -0.0, 1.0, 7.0], [400, 100, 499, 2]),
        "narrow": 1e10 + np.arange(3000.0),
        "one hot value": np.append(np.full(1000, 1.0005), 1 + rng.random(2000) / 1000),
        "wide": rng.choice([-1, 1], 1500) * 10.0 ** rng.uniform(-320, 305, 1500),
    }


def assert_quantiles_are_exact(spark):
    groups = edge_case_groups()
    rows = [(key, float(x)) for key, values in groups.items() for x in values]
    df = literal_table(
        spark, [*rows, ("one", None), ("empty", None)], "key string, x double"
    )
    levels = {f"q{index}": level for index, level in enumerate(QUANTILE_LEVELS)}
    actual = collect_by_key(exact_quantiles(df, ["key"], "x", levels), "key")
    assert set(actual) == set(groups)
    for key, values in groups.items():
        expected = tuple(np.quantile(values, QUANTILE_LEVELS))
        assert actual[key][1:] == pytest.approx(expected, rel=1e-11, abs=math.ulp(0.0))


def test_quantiles_match_numpy(spark):
    assert_quantiles_are_exact(spark)


def test_quantiles_stay_exact_over_many_passes(spark, monkeypatch):
    monkeypatch.setattr(quantiles, "PARTS_PER_PASS", 8)
    assert_quantiles_are_exact(spark)


def test_quantiles_stay_exact_with_too_many_groups_to_broadcast(spark, monkeypatch):
    monkeypatch.setattr(small_tables, "MAX_ROWS", 3)
    assert_quantiles_are_exact(spark)


def test_summary_statistics_merged_from_buckets_match_numpy(spark):
    groups = {
        name: values
        for name, values in edge_case_groups().items()
        if name not in ("one", "wide")
    }
    rows = [(key, float(x)) for key, values in groups.items() for x in values]
    rows += [("constant", 0.1)] * 7 + [("one", 4.5), ("one", None), ("empty", None)]
    df = literal_table(spark, rows, "key string, x double")
    actual = {
        row.key: row[2:] for row in describe(df, ["key"], ["x"], {"mid": 0.5}).collect()
    }
    for key, x in groups.items():
        expected = (
            len(x),
            len(x),
            x.min(),
            np.median(x),
            x.max(),
            x.mean(),
            x.std(ddof=1),
        )
        assert actual[key] == pytest.approx(expected, rel=1e-9)
    assert actual["constant"][-1] == 0
    assert actual["one"] == (2, 1, 4.5, 4.5, 4.5, 4.5, None)
    assert actual["empty"] == (1, 0, *[None] * 5)


def test_median_of_large_integers_preserves_precision(spark):
    df = literal_table(spark, [(10**17 + n,) for n in (1, 2, 5, 90)], "n bigint")
    assert quantile_values(df, "n", [0.5]) == [10**17 + Decimal("3.5")]


def test_quantiles_are_null_for_empty_input(spark):
    empty_df = literal_table(spark, [], "x double")
    assert quantile_values(empty_df, "x", [0.1, 0.5]) == [None, None]


@pytest.mark.parametrize(
    "limit, value, is_broadcast",
    [("MAX_ROWS", 10, True), ("MAX_ROWS", 9, False), ("MAX_BYTES", 16, False)],
)
def test_lookup_is_broadcast_only_within_size_limits(
    spark, monkeypatch, capsys, limit, value, is_broadcast
):
    monkeypatch.setattr(small_tables, limit, value)
    squares_df = spark.range(10).withColumn("square", col("id") * col("id"))
    joined_df = spark.range(12).join(
        small_tables.prepare_lookup(squares_df), "id", "left"
    )
    joined_df.explain("extended")
    assert ("strategy=broadcast" in capsys.readouterr().out) == is_broadcast
    assert_same_rows(
        joined_df.collect(), [(n, n * n if n < 10 else None) for n in range(12)]
    )


def test_indexes_duplicates_and_spreads_hot_key_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(partitioning, "COPIES_PER_RUN", 10)
    counts = {"hot": 995, "full": 10, "over": 11, None: 2, "single": 1}
    df = literal_table(
        spark, [(key,) for key, n in counts.items() for _ in range(n)], "key string"
    )
    indexed_rows = (
        partitioning.with_duplicate_index(df)
        .withColumn("task", spark_partition_id())
        .collect()
    )
    expected = [(key, index) for key, n in counts.items() for index in range(1, n + 1)]
    assert_same_rows([row[:2] for row in indexed_rows], expected)
    hot_key_partitions = {row.task for row in indexed_rows if row.key == "hot"}
    assert len(hot_key_partitions) >= min(spark.sparkContext.defaultParallelism, 8)


def test_emits_total_row_for_empty_input(spark):
    empty_df = literal_table(spark, [], "key string, x double")
    report_df = aggregate_with_total(
        empty_df, "key", count("*").alias("n"), avg("x").alias("mean")
    )
    assert report_df.collect() == [(True, None, 0, None)]


def test_cached_dataframe_is_unpersisted_on_exception(spark):
    df = spark.range(5)
    with pytest.raises(ZeroDivisionError), partitioning.cached(df):
        assert df.is_cached
        raise ZeroDivisionError
    assert not df.is_cached


def test_outputs_default_to_unique_paths_under_shared_directory(spark):
    first, second = (workspace.output_folder(spark, None) for _ in range(2))
    assert first != second
    assert first.startswith(spark.conf.get("spark.checkpoint.dir"))


def test_checkpoint_directory_follows_session_config():
    set_dir_calls = []
    context = SimpleNamespace(
        getCheckpointDir=lambda: "file:/tmp/x/1", setCheckpointDir=set_dir_calls.append
    )
    for configured_dir in ("/tmp/x", "file:///tmp/x/", "hdfs://cluster/shared"):
        session = SimpleNamespace(
            sparkContext=context, conf={"spark.checkpoint.dir": configured_dir}
        )
        assert workspace.shared_folder(session) == configured_dir
    assert set_dir_calls == ["hdfs://cluster/shared"]


def test_cluster_requires_configured_checkpoint_directory():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.shared_folder(SimpleNamespace(sparkContext=context, conf={}))
