"""Test that vectorized scoring of binned rows matches MLlib predictions."""

import math

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql.functions import expr
from loanrisk.models.boosting import LgdModel, PdModel
from loanrisk.session import changed_settings
from tests.support import make_loans_df


@pytest.mark.parametrize("kind", [PdModel, LgdModel])
def test_predictions_match_mllib_without_calling_transform(spark, monkeypatch, kind):
    rng = np.random.default_rng(5)
    rows = [
        {"dti": dti, "int_rate": rate, "purpose": "car" if draw < 0.5 else "house"}
        for dti, rate, draw in rng.random((1_200, 3)).tolist()
    ]
    target = expr("(dti + int_rate + int(purpose = 'car')) / 3")
    labels = {"recovery_rate": target, "is_default": (target > 0.5).cast("int")}
    model = kind.fit(make_loans_df(spark, rows).withColumns(labels), trees=3)
    edge_cases = [
        {"dti": dti, "purpose": "new"} for dti in (None, math.nan, math.inf, -math.inf)
    ]
    loans_df = make_loans_df(spark, rows + edge_cases)

    encoded_df = model.encoder.with_scores(loans_df, "scores")
    mllib_df = model.trees.transform(
        encoded_df.withColumn("features", array_to_vector("scores"))
    )
    expected = {
        row.id: (
            row.probability[1] if kind is PdModel else min(max(row.prediction, 0), 1)
        )
        for row in mllib_df.collect()
    }
    monkeypatch.setattr(type(model.trees), "transform", None)
    prediction_col = "predicted_pd" if kind is PdModel else "predicted_recovery"
    with changed_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        actual = dict(model.score(loans_df).select("id", prediction_col).collect())
    assert len(actual) == 1_204 and actual == pytest.approx(expected, abs=1e-12)
    assert model.score(loans_df.filter("dti = 7")).collect() == []
