"""Tests for PD and LGD model encoding, splits, training, persistence, scoring and explanations."""

import json
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql.functions import array, monotonically_increasing_id, spark_partition_id
from loanrisk.models import boosting
from loanrisk.models.boosting import LgdModel, PdModel
from loanrisk.models.samples import default_outcomes, recovery_outcomes, with_holdout
from loanrisk.plans import streams
from loanrisk.session import changed_settings
from loanrisk.sources.inputs import read_loans, read_tape
from tests.support import (
    assert_same_rows,
    data_folder,
    make_loans_df,
)


@pytest.fixture(scope="module")
def data():
    return data_folder("sf0.01")


@pytest.fixture(scope="module")
def simple_book(spark):
    """Build loans that default exactly when DTI exceeds 30. One hot key has a third of the rows."""
    rng = np.random.default_rng(6)
    rows = [
        {
            "dti": dti,
            "int_rate": rate,
            "loan_status": "Default" if dti > 30 else "Fully Paid",
        }
        for dti, rate in rng.integers(0, 40, size=(1200, 2)).astype(float).tolist()
    ]
    hot_key_row = {"id": 0, "dti": 35.0, "int_rate": None, "loan_status": "Default"}
    return default_outcomes(make_loans_df(spark, rows + [hot_key_row] * 600))


@pytest.fixture(scope="module")
def simple_model(simple_book):
    return PdModel.fit(simple_book, trees=3)


def test_training_repartition_shuffles_once_and_spreads_hot_key(spark):
    unique_df = spark.range(30_000).selectExpr("id", "id % 7 AS dti")
    plan = (
        boosting._repartition_deterministically(unique_df)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert plan.count("Exchange") == 1
    skewed_df = unique_df.union(spark.range(30_000).selectExpr("0L", "0L"))
    with changed_settings(spark, {boosting.PARTITIONS_SETTING: "8"}):
        first, second = (
            boosting._repartition_deterministically(df)
            .withColumn("task", spark_partition_id())
            .toPandas()
            for df in (skewed_df, skewed_df.repartition(3))
        )
    assert first.equals(second) and len(first) == 60_000
    assert first.task.value_counts().max() < 15_000


def test_split_sample_matches_ordered_sample_without_shuffling_features(spark):
    id_expr = "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 50 != 1 THEN id div 4 END AS id"
    value_exprs = (
        "double(id % 2) AS z_dti",
        "id div 8 / 7D AS z_int_rate",
        "int(id % 5 = 0) AS label",
    )
    z_scores = spark.range(6_000).selectExpr(id_expr, *value_exprs)
    sampled_columns = []

    def downsample(df):
        sampled_columns.append(df.columns)
        return df.where(monotonically_increasing_id() % 3 == 1)

    actual = boosting._sample_deterministically(z_scores, downsample).collect()
    vectors = z_scores.select(
        "id", array_to_vector(array("z_dti", "z_int_rate")), "label"
    )
    expected = downsample(
        boosting._repartition_deterministically(vectors.toDF("id", "features", "label"))
    ).collect()
    assert sampled_columns[0] == ["id", "_draw"] and len(actual) > 1_900
    assert sorted(tuple(row.features) for row in actual) == sorted(
        tuple(row.features) for row in expected
    )


@pytest.mark.parametrize("defaults, paid", [(3, 11), (400, 5_000)])
def test_holdout_is_20_percent_per_class_regardless_of_partitioning(
    spark, defaults, paid
):
    rows = [{"id": n, "loan_status": "Default"} for n in range(defaults)] * 2
    rows += [{"id": n, "loan_status": "Fully Paid"} for n in range(paid)]
    rows += [{"loan_status": "Current"}]
    outcomes = default_outcomes(make_loans_df(spark, rows)).select("id", "is_default")
    split = with_holdout(outcomes, "is_default").collect()
    assert len(split) == 2 * defaults + paid
    assert len(set(split)) == defaults + paid
    holdout_counts = Counter(row.is_default for row in set(split) if row.is_test)
    assert (
        abs(holdout_counts[1] - defaults / 5) <= 1
        and abs(holdout_counts[0] - paid / 5) <= 1
    )
    assert_same_rows(
        with_holdout(outcomes.repartition(5), "is_default").collect(), split
    )
    if paid > 1_000:
        assert (
            abs(
                np.corrcoef([(row.id, row.is_test) for row in split], rowvar=False)[
                    0, 1
                ]
            )
            < 0.05
        )


def r_squared(predictions):
    residuals = predictions.recovery_rate - predictions.predicted_recovery
    return 1 - (residuals**2).mean() / predictions.recovery_rate.var(ddof=0)


def test_lgd_model_is_robust_to_recovery_outliers(spark):
    rows = [
        {
            "dti": float(n % 2),
            "total_pymnt": 5_000.0 if n < 4 else 0.2 + 0.5 * (n % 2) + n % 7 / 100,
        }
        for n in range(600)
    ]
    loans = make_loans_df(
        spark, [{"loan_status": "Default", "funded_amnt": 1.0, **row} for row in rows]
    )
    predictions = LgdModel.fit(recovery_outcomes(loans), trees=3).score(loans)
    recovery_by_dti = dict(
        predictions.select("dti", "predicted_recovery").distinct().collect()
    )
    assert recovery_by_dti == pytest.approx({0: 0.23, 1: 0.73}, abs=0.02)
