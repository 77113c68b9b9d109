"""Test stress scenario losses against a brute-force sum over all loans for each scenario."""

from itertools import product

import numpy as np
import pytest

from loanrisk.operators.shocked_losses import STRIPS, shocked_losses
from loanrisk.operators.small_tables import literal_table
from loanrisk.operators.stress import SCENARIO_SCHEMA
from loanrisk.session import changed_settings

EXPOSURE_SCHEMA = "pd double, lgd double, ead double"


@pytest.mark.parametrize(
    "broadcast_bytes", ["10m", "-1"], ids=["broadcast", "shuffled"]
)
def test_losses_match_brute_force_including_rates_and_caps_on_bucket_boundaries(
    spark, capsys, broadcast_bytes
):
    rng = np.random.default_rng(1)
    edge_rates = [
        0.0,
        1e-10,
        1 / STRIPS,
        0.25,
        1 / 3,
        np.nextafter(0.5, 0),
        0.5,
        1 - 1e-10,
        1.0,
    ]
    rates = np.concatenate(
        [rng.random((3000, 2)), list(product(edge_rates, edge_rates)) * 2]
    )
    ead = rng.uniform(500, 40_000, len(rates))
    edge_shocks = [0.0, 0.5, 1.0, 1 + 1e-9, 2.0, 3.0, 4.0, STRIPS, 1e12]
    shocks = np.concatenate(
        [rng.lognormal(0.5, 1, (500, 2)), list(product(edge_shocks, edge_shocks))]
    )
    exposures_df = literal_table(
        spark, np.column_stack([rates, ead]).tolist(), EXPOSURE_SCHEMA
    )
    scenarios = [(str(i), *shock) for i, shock in enumerate(shocks.tolist())]

    with changed_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_bytes}
    ):
        losses_df = shocked_losses(
            exposures_df, literal_table(spark, scenarios, SCENARIO_SCHEMA)
        )
        actual = dict(losses_df.collect())
        losses_df.explain()

    expected = {
        name: ead @ np.minimum(rates * shock, 1).prod(axis=1)
        for name, *shock in scenarios
    }
    assert actual == pytest.approx(expected, rel=1e-12)
    plan = capsys.readouterr().out
    assert not [node for node in ("NestedLoop", "Cartesian", "Python") if node in plan]
