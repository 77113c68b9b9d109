"""Exact binomial sampling that is deterministic per key, regardless of row order or retries."""

import math
import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# Use inverse transform sampling below this mean, the minimum that rejection sampling requires.
_SMALL_MEAN = 10

# From this count upward, two terms of Stirling's series are accurate to double precision.
_LOG_FACTORIAL_TABLE_SIZE = 256

# Serialize this module with the tasks so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def binomial(trials: Column, probability: Column, key: Column) -> Column:
    """Sample the number of successes independently for each 64-bit key. Inputs must be non-null."""

    @arrow_udf("bigint")
    def draw(
        trial_counts: pa.Array, probabilities: pa.Array, keys: pa.Array
    ) -> pa.Array:
        return pa.array(
            draw_binomial(
                trial_counts.to_numpy(), probabilities.to_numpy(), keys.to_numpy()
            )
        )

    return draw(trials, probability, key)


def draw_binomial(
    trials: np.ndarray, probabilities: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    """Compute ``binomial`` on NumPy arrays. The cost does not grow with the number of trials."""
    min_p = np.minimum(probabilities, 1 - probabilities)
    samples = np.zeros(len(trials), np.int64)
    is_small_mean = trials * min_p < _SMALL_MEAN
    for sampler, mask in (
        (_sample_by_inversion, is_small_mean),
        (_sample_by_rejection, ~is_small_mean),
    ):
        samples[mask] = sampler(trials[mask], min_p[mask], keys[mask])
    return np.where(probabilities > 0.5, trials - samples, samples)


def log_factorial(counts: np.ndarray) -> np.ndarray:
    """Compute log(n!) using a lookup table for small counts and Stirling's series otherwise."""
    table = np.array(
        [math.lgamma(count + 1) for count in range(_LOG_FACTORIAL_TABLE_SIZE)]
    )
    x = counts + 1.0
    series = (
        (x - 0.5) * np.log(x)
        - x
        + math.log(math.tau) / 2
        + 1 / (12 * x)
        - 1 / (360 * x**3)
    )
    return np.where(
        counts < _LOG_FACTORIAL_TABLE_SIZE,
        table.take(counts.astype(np.int64), mode="clip"),
        series,
    )


def _sample_by_inversion(n: np.ndarray, p: np.ndarray, keys: np.ndarray) -> np.ndarray:
    pmf = np.exp(n * np.log1p(-p))
    samples = np.zeros(len(n), np.int64)
    k = 0
    residual = _draw_uniform(keys, 1) - pmf
    while (is_active := (residual > 0) & (k < n) & (pmf > 0)).any():
        pmf = pmf * (n - k) / (k + 1) * p / (1 - p)
        samples = samples + is_active
        residual = residual - pmf
        k = k + 1
    return samples


def _sample_by_rejection(
    n: np.ndarray, p: np.ndarray, keys: np.ndarray, attempt: int = 1
) -> np.ndarray:
    """Sample by transformed rejection, using the constants from Hörmann (1993)."""
    if not len(n):
        return n
    u = _draw_uniform(keys, 2 * attempt) - 0.5
    v = _draw_uniform(keys, 2 * attempt + 1)
    stddev = np.sqrt(n * p * (1 - p))
    mode = np.floor((n + 1) * p)
    edge_distance = 0.5 - np.abs(u)
    b = 1.15 + 2.53 * stddev
    a = -0.0873 + 0.0248 * b + 0.01 * p
    proposed = np.floor((2 * a / edge_distance + b) * u + n * p + 0.5)
    k = np.clip(proposed, 0, n)
    log_coeff_ratio = (
        log_factorial(mode)
        + log_factorial(n - mode)
        - log_factorial(k)
        - log_factorial(n - k)
    )
    log_scaled_v = np.log(v * (2.83 + 5.1 / b) * stddev / (a / edge_distance**2 + b))
    is_rejected = (k != proposed) | (
        log_scaled_v > log_coeff_ratio + (k - mode) * np.log(p / (1 - p))
    )
    k[is_rejected] = _sample_by_rejection(
        n[is_rejected], p[is_rejected], keys[is_rejected], attempt + 1
    )
    return k


def _draw_uniform(keys: np.ndarray, counter: int) -> np.ndarray:
    """Return output number ``counter`` of SplitMix64 seeded with each key, scaled to (0, 1)."""
    bits = keys.astype(np.uint64) + np.uint64(counter * 0x9E3779B97F4A7C15 % 2**64)
    bits = (bits ^ bits >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    bits = (bits ^ bits >> 27) * np.uint64(0x94D049BB133111EB)
    return (((bits ^ bits >> 31) >> 12) + 0.5) / 2**52
