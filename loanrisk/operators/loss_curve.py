"""Portfolio loss as a function of the systematic risk factor.

In the one-factor model (Vasicek 2002, Gordy 2003), the loss on an exposure at factor value s is

    ead * lgd * Phi((z - s * sqrt(rho)) / sqrt(1 - rho)),    where z = PhiInv(pd).

Evaluating this for every exposure in every scenario is O(exposures * scenarios). The term is
smooth in both z and s, so over a short interval of either, a low-degree polynomial approximates
it to about double precision. This lets the two tables be processed separately:

* One aggregation reduces the exposures to a few power sums per interval of z.
* These sums, fixed in number, yield one polynomial per interval of s.
* One projection evaluates the matching polynomial for each scenario.

The cost is O(exposures + scenarios), and neither table is sampled or shuffled.
"""

import math
from dataclasses import dataclass
from itertools import accumulate, repeat
from operator import mul

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    lit,
    rint,
    sequence,
    signum,
    when,
)

from loanrisk.functions.loans import asset_correlation
from loanrisk.functions.normal import with_normal_quantile
from loanrisk.functions.numeric import clip, nested_literal, polynomial

# Terms per polynomial and interval widths for z and s. These keep the relative error of a loss
# near 1e-13 for the asset correlations of the risk tiers.
NUM_TERMS = 12
Z_STEP = 0.25
FACTOR_STEP = 0.5

# Beyond this absolute factor value, every conditional PD is 0 or 1 to within double precision.
SATURATION = 40

_CHEBYSHEV_NODES = np.polynomial.chebyshev.chebpts1(NUM_TERMS)
_VANDERMONDE = np.vander(_CHEBYSHEV_NODES, increasing=True)
_erfc = np.vectorize(math.erfc, otypes=[float])


@dataclass(frozen=True)
class LossCurve:
    """Piecewise polynomial loss curve for factor values from ``-reach`` to ``reach``."""

    reach: int
    pieces: list[list[float]]

    @classmethod
    def fit(cls, exposures: DataFrame, reach: int = SATURATION) -> "LossCurve":
        """Fit the curve to exposures (loans or pools) with grade, pd, lgd and ead columns."""
        centres = np.arange(-reach, reach + FACTOR_STEP, FACTOR_STEP)
        factors = centres + _CHEBYSHEV_NODES[:, None] * FACTOR_STEP / 2
        losses = np.zeros_like(factors)
        # Valid PDs keep |z| within 6.4, so this collects at most 51 intervals per correlation.
        for interval in sorted(_power_sums(exposures).collect()):
            losses += _interval_losses(interval, factors)
        return cls(reach, np.linalg.solve(_VANDERMONDE, losses).T.tolist())

    def revalue(self, scenarios: DataFrame) -> DataFrame:
        """Add a ``loss`` column by evaluating the curve at each scenario's ``factor``."""
        coeffs, offset = self._locate(col("factor"))
        with_coeffs = scenarios.withColumns({"_piece": coeffs, "_offset": offset})
        loss = _evaluate_polynomial(col("_piece"), col("_offset"))
        return with_coeffs.select(*scenarios.columns, loss.alias("loss"))

    def factor_at(self, loss: Column, iterations: int = 45) -> Column:
        """Find the factor value that produces ``loss`` by bisection, assuming positive exposures.

        Return null unless ``loss`` lies strictly between the losses at the curve's endpoints.
        """

        def bisect_step(factor: Column, step: Column) -> Column:
            residual = _evaluate_polynomial(*self._locate(factor)) - loss
            return factor + signum(residual) * self.reach / F.pow(lit(2.0), step)

        max_loss = self.pieces[0][0]
        min_loss = self.pieces[-1][0]
        # Treat a loss equal to the maximum, within the curve's precision, as out of range.
        is_in_range = (loss > min_loss) & (loss < max_loss * (1 - 1e-13))
        steps = sequence(lit(1), lit(iterations))
        return when(is_in_range, aggregate(steps, lit(0.0), bisect_step))

    def _locate(self, factor: Column) -> tuple[Column, Column]:
        interval, offset = _interval_and_offset(
            clip(factor, -self.reach, self.reach), FACTOR_STEP
        )
        index = (interval + self.reach / FACTOR_STEP).cast("int")
        return nested_literal(self.pieces, "array<array<double>>")[index], offset


def _interval_and_offset(value: Column, step: float) -> tuple[Column, Column]:
    """Return the index of the nearest multiple of ``step`` and the offset, scaled to [-1, 1]."""
    interval = rint(value / step)
    return interval, 2 * (value / step - interval)


def _evaluate_polynomial(coeffs: Column, offset: Column) -> Column:
    return polynomial([coeffs[power] for power in reversed(range(NUM_TERMS))], offset)


def _power_sums(exposures: DataFrame) -> DataFrame:
    """Sum ead * lgd * offset^k for each power k, grouped by correlation and interval of z."""
    interval, offset = _interval_and_offset(col("z"), Z_STEP)
    binned = with_normal_quantile(exposures, "z", col("pd")).select(
        asset_correlation().alias("rho"),
        interval.alias("stretch"),
        offset.alias("offset"),
        (col("ead") * col("lgd")).alias("at_risk"),
    )
    terms = accumulate(
        repeat(col("offset"), NUM_TERMS - 1), mul, initial=col("at_risk")
    )
    return binned.groupBy("rho", "stretch").agg(array(*map(F.sum, terms)).alias("sums"))


def _interval_losses(interval: Row, factors: np.ndarray) -> np.ndarray:
    """Compute an interval's loss per factor value, using proxy exposures with equal power sums."""
    z = (interval.stretch + _CHEBYSHEV_NODES / 2) * Z_STEP
    weights = np.linalg.solve(_VANDERMONDE.T, interval.sums)
    threshold = (z - factors[..., None] * math.sqrt(interval.rho)) / math.sqrt(
        1 - interval.rho
    )
    return _erfc(-threshold / math.sqrt(2)) @ weights / 2
