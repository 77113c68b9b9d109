"""Joins that handle skewed join keys."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

from loanrisk.operators.small_tables import materialize, prepare_lookup

# Minimum fraction of rows for a hot key, which limits the number of hot keys to 1,000.
HEAVY_SHARE = 0.001


def frequent_values(df: DataFrame, column: str, support: float = HEAVY_SHARE) -> list:
    """Return up to ``1 / support`` candidates, including all with frequency >= ``support``."""
    return df.freqItems([column], support).first()[0]


def skew_join(df: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Left-join ``df`` to an eagerly materialized lookup table with one row per key.

    A small lookup is broadcast in full. For a larger one, only the hot keys are broadcast, so their
    rows are joined without a shuffle and only the remaining rows are shuffled. Hot keys cannot be
    detected on a stream, so its micro-batches, which are bounded in size, are shuffled in full.
    """
    lookup = materialize(lookup)
    if lookup.isLocal():
        return df.join(broadcast(lookup), key, "left")
    if df.isStreaming:
        return df.join(lookup, key, "left")
    hot_keys = [value for value in frequent_values(df, key) if value is not None]
    is_hot_key = col(key).isNull() | col(key).isin(hot_keys)
    hot_joined = df.filter(is_hot_key).join(
        prepare_lookup(lookup.filter(is_hot_key)), key, "left"
    )
    return hot_joined.union(df.filter(~is_hot_key).join(lookup, key, "left"))
