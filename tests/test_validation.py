"""Test validation metrics against their definitions, including tied scores and empty classes."""

from collections import Counter

import numpy as np
import pytest

from loanrisk.models import validation
from loanrisk.operators.small_tables import literal_table
from tests.support import assert_same_rows, collect_by_key, pairwise_auc

SCORE_SCHEMA = "is_default int, predicted_pd double"
ESTIMATE_SCHEMA = "id bigint, recovery_rate double, predicted_recovery double"


def test_roc_and_auc_match_reference_implementation(spark):
    rng = np.random.default_rng(9)
    tied_scores = np.repeat([0.5, 0.0, -0.0], [600, 200, 50])
    scores = np.concatenate(
        [rng.random(1000), tied_scores, rng.integers(0, 11, 200) / 10]
    )
    labels = (rng.random(len(scores)) < scores).astype(int)
    df = literal_table(spark, zip(labels.tolist(), scores.tolist()), SCORE_SCHEMA)
    expected = []
    for threshold in set(scores.tolist()):
        tp, fp = (
            int(((scores >= threshold) & (labels == label)).sum()) for label in (1, 0)
        )
        expected.append(
            (threshold, tp, fp, tp / int(labels.sum()), fp / int((1 - labels).sum()))
        )
    assert_same_rows(validation.roc_curve(df).collect(), expected)
    auc = validation.classification_metrics(df).first().auc_roc
    assert auc == pytest.approx(pairwise_auc(labels, scores), rel=1e-12)


@pytest.mark.parametrize("rows", [[], [(0, 0.2), (0, 0.4)], [(1, 0.2)]])
def test_empty_class_returns_null_auc_and_zero_precision_and_f1(spark, rows):
    df = literal_table(spark, rows, SCORE_SCHEMA)
    metrics = validation.classification_metrics(df).first()
    assert (metrics.n_loans, metrics.auc_roc, metrics.precision_score) == (
        len(rows),
        None,
        0,
    )
    report = collect_by_key(validation.classification_report(df), "label")
    assert (len(report), report["Default"].f1_score) == (4, 0)


@pytest.mark.parametrize(
    "rows, expected",
    [
        ([], (0, None, None, None, 0)),
        ([(1, 0.0, 0.5), (2, 0.0, 0.5)], (2, 0.5, 0.5, None, 0)),
        ([(1, 0.0, 0.25), (2, 1.0, 0.75)], (2, 0.25, 0.25, 0.75, 25)),
    ],
)
def test_regression_metrics_match_hand_calculated_values(spark, rows, expected):
    assert (
        validation.regression_metrics(
            literal_table(spark, rows, ESTIMATE_SCHEMA)
        ).first()
        == expected
    )


def test_prediction_sample_is_deterministic_and_samples_duplicates_independently(spark):
    rows = [(n, n / 6000, 0.5) for n in range(6000)] + [(0, 9.0, 0.1)] * 3000
    df = literal_table(spark, rows, ESTIMATE_SCHEMA)
    sample = Counter(validation.prediction_sample(df, 900).collect())
    assert sample == Counter(
        validation.prediction_sample(df.repartition(3), 900).collect()
    )
    assert sample.total() == 900
    assert sample.pop((0, 0.1, 9.0)) == pytest.approx(300, abs=50)
    assert set(sample.values()) == {1}
    assert np.mean([row.actual for row in sample]) == pytest.approx(0.5, abs=0.05)
    assert validation.prediction_sample(df, 10_000).count() == len(rows)
