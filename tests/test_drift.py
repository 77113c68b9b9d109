"""Test the population stability index (PSI) against values computed in plain Python."""

import math

import pytest

from loanrisk.models.drift import decile_cuts, input_drift
from loanrisk.plans import sql
from tests.support import assert_same_rows, make_loans_df


def test_decile_cuts_are_deduplicated_and_bins_include_upper_bound(spark):
    baseline = make_loans_df(
        spark, [{"dti": dti, "grade": "A"} for dti in [None] * 6 + [0.3] * 3 + [9.0]]
    )
    delivery = make_loans_df(
        spark, [{"dti": 0.1 + 0.2, "grade": "A"}, {"dti": 0.31, "grade": "a"}]
    )
    assert decile_cuts(baseline, ["dti"]) == {"dti": [0.0, 0.3]}
    drift = input_drift(baseline, delivery, ["dti", "grade"])
    dti_psi = (
        (1e-4 - 0.6) * math.log(1e-4 / 0.6) + 0.2 * math.log(5 / 3) + 0.4 * math.log(5)
    )
    grade_psi = 0.5 * math.log(2) + (0.5 - 1e-4) * math.log(5000)
    expected = [
        ("dti", *bin, dti_psi) for bin in [("0", 6, 0), ("1", 3, 1), ("2", 1, 1)]
    ]
    expected += [("grade", *bin, grade_psi) for bin in [("A", 10, 1), ("a", 0, 1)]]
    assert_same_rows(drift.collect(), expected)


@pytest.mark.parametrize("sizes", [(0, 1), (1, 0)])
def test_psi_is_null_when_either_input_is_empty(spark, sizes):
    input_dfs = (make_loans_df(spark, [{"dti": 5.0}] * size) for size in sizes)
    assert input_drift(*input_dfs, ["dti"]).collect() == [("dti", "0", *sizes, None)]
