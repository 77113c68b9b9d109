"""Skew-resistant join and sampling helpers that avoid overloading a single task."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    shiftright,
    xxhash64,
)

MAX_HOT_KEYS = 50_000

# Bloom filter sizing: keys per 64-bit word, and the maximum number of words.
KEYS_PER_WORD, MAX_FILTER_WORDS = 6, 2**21


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_key: str,
    how: str = "inner",
    *,
    counts: DataFrame | None = None,
    rows_per_salt: int = 100_000,
) -> DataFrame:
    """Join a potentially skewed DataFrame to a lookup table with about one row per key.

    Hot keys are salted across several tasks, and their lookup rows are replicated for each salt.
    Only the hottest keys are broadcast; any key beyond that limit has under 1/50,000 of the rows.
    Pass ``counts`` to reuse a precomputed ``count`` of rows per key.
    """
    counts = df.groupBy(join_key).count() if counts is None else counts
    hot_keys_df = (
        counts.filter(col("count") > rows_per_salt)
        .select(join_key, ceil(col("count") / rows_per_salt).alias("_salts"))
        .orderBy(desc("_salts"), join_key)
        .limit(MAX_HOT_KEYS)
    )
    hot_keys_arrow = hot_keys_df.toArrow()
    if not hot_keys_arrow.num_rows:
        return df.join(lookup_df, join_key, how)
    broadcast_df = broadcast(
        df.sparkSession.createDataFrame(hot_keys_arrow, hot_keys_df.schema)
    )
    num_salts = coalesce("_salts", lit(1))
    salted_df = df.join(broadcast_df, join_key, "left").withColumn(
        "_salt", pmod(F.hash(*df.columns), num_salts)
    )
    replicated_df = lookup_df.join(broadcast_df, join_key, "left").withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return (
        salted_df.drop("_salts")
        .join(replicated_df.drop("_salts"), [join_key, "_salt"], how)
        .drop("_salt")
    )


def bloom_prefilter(df: DataFrame, lookup_df: DataFrame, join_key: str) -> DataFrame:
    """Keep rows whose key may be in a materialized lookup table, without shuffling ``df``.

    Broadcasts a Bloom filter of bounded size. False positives increase if the table outgrows it.
    """
    num_words = min(lookup_df.count() // KEYS_PER_WORD + 1, MAX_FILTER_WORDS)
    word_index = pmod(shiftright(xxhash64(join_key), 18), lit(num_words))
    mask = expr(
        " | ".join(
            f"shiftleft(1L, xxhash64({join_key}) >> {shift} & 63)"
            for shift in (0, 6, 12)
        )
    )
    bloom_df = lookup_df.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    might_contain = (word_index == col("_word")) & (
        col("_bits").bitwiseAND(mask) == mask
    )
    return df.join(broadcast(bloom_df), might_contain, "left_semi")


def hash_sample(df: DataFrame, hash_col: Column, size: int) -> DataFrame:
    """Return the ``size`` rows with the smallest 64-bit hash values.

    A plain sort and limit would send every partition's top ``size`` rows to a single task. To avoid
    that, a prefilter keeps about twice the requested number of rows across all partitions.
    """
    return (
        df.filter(hash_col <= hash_sample_threshold(size, df.count()))
        .orderBy(hash_col)
        .limit(size)
    )


def hash_sample_threshold(size: int, row_count: int) -> int:
    """Estimate a cutoff for the smallest ``size`` of ``row_count`` 64-bit hashes, with a margin."""
    return int(min(1, (2 * size + 100) / max(row_count, 1)) * 2**64) - 2**63 - 1
