"""SimHash fingerprints (Charikar, 2002) and permuted-table search (Manku et al., 2007).

When split into b blocks, fingerprints that differ in at most r bits match in at least b - r blocks.
Each combination of b - r blocks is the key of one table, so every such pair shares a bucket in at
least one table. To avoid duplicates, a pair is emitted only by the first table where it collides.
"""

import math
from collections.abc import Iterator, Sequence
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    ceil,
    coalesce,
    col,
    cos,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    signum,
    size,
    when,
    xxhash64,
)

from loanrisk.llm.batches import (
    flatten_lists,
    gather,
    map_partitions,
    offsets_to_row_indices,
    with_text_fields,
)
from loanrisk.llm.components import connected_components, merge_roots
from loanrisk.llm.skew import salted_join
from loanrisk.llm.words import shingle_sets
from loanrisk.operators.small_tables import prepare_lookup
from loanrisk.workspace import checkpoint

BITS = 64

# Bucket sizes are estimated from a 1-in-N fingerprint sample. They only affect work distribution.
_SIZING_STRIDE = 32
_ROWS_PER_STEP = 256


def with_fingerprint(
    docs: DataFrame,
    *,
    term_words: int = 3,
    text: str = "text",
    name: str = "fingerprint",
) -> DataFrame:
    """Add a 64-bit SimHash fingerprint of each row's full text.

    Terms are shingles of ``term_words`` words, weighted by 1 + floor(log2(occurrences)). Each adds
    its weight to the bits set in its hash and subtracts it from the rest. Ties resolve to 0, so
    null, empty or blank text has fingerprint 0. Identical texts have identical fingerprints, empty
    input gives empty output, and an existing column with the same name is replaced.
    """
    signs = np.where(np.arange(256)[:, None] >> np.arange(8) & 1, 1.0, -1.0)

    def compute_fingerprints(texts: pa.Array) -> list:
        terms, occurrences, offsets = shingle_sets(texts, term_words)
        weights = np.frexp(occurrences)[1].astype(float)
        bin_offsets = offsets_to_row_indices(offsets) * 256
        # Sum the weights per byte value first, then apply each sum to all eight bits at once.
        bit_scores = [
            np.bincount(bin_offsets + byte, weights, len(texts) * 256).reshape(-1, 256)
            @ signs
            for byte in terms.view(np.uint8).reshape(-1, 8).T
        ]
        return [
            np.packbits(np.hstack(bit_scores) > 0, bitorder="little").view(np.int64)
        ]

    return with_text_fields(docs, compute_fingerprints, f"`{name}` bigint", text=text)


def estimate_cosine_similarity(left: Column, right: Column) -> Column:
    """Estimate the cosine similarity (0 to 1) of two texts' term weights from fingerprints."""
    angle = bit_count(left.bitwiseXOR(right)) * (math.pi / BITS)
    return when(angle >= math.pi / 2, 0.0).otherwise(cos(angle))


def hamming_pairs(
    fingerprints_df: DataFrame,
    radius: int = 3,
    *,
    blocks: int = 6,
    tile_size: int = 4096,
) -> DataFrame:
    """Return all pairs of distinct fingerprints within the Hamming radius.

    The output columns are ``fingerprint``, ``other`` and ``distance``. Each pair appears once, with
    the smaller fingerprint first. Null fingerprints are ignored.
    """
    masks = _table_masks(radius, blocks)

    def emit_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for members, links in _searched(batches, masks, radius):
            for left, right in links:
                yield list(
                    np.sort(
                        [members["fingerprint"][indices] for indices in (left, right)],
                        axis=0,
                    )
                )

    tiles_df = _build_tiles(
        _aggregate_by_fingerprint(fingerprints_df), masks, tile_size
    )
    pairs_df = map_partitions(tiles_df, emit_pairs, "fingerprint bigint, other bigint")
    return pairs_df.withColumn(
        "distance", bit_count(col("other").bitwiseXOR(col("fingerprint")))
    )


def hamming_classes(
    fingerprints_df: DataFrame,
    radius: int = 3,
    *,
    blocks: int = 6,
    tile_size: int = 4096,
) -> DataFrame:
    """Cluster near-duplicate fingerprints, returning one row per distinct ``fingerprint``.

    ``count`` is the number of rows with that fingerprint, including duplicates, and ``n_links`` is
    the number of other rows within the radius of each. ``class_id`` is the smallest ``doc_id`` in
    the connected component. Rows with a null ``doc_id`` or ``fingerprint`` are ignored, as are all
    other columns. Pairs are aggregated within the task that finds them, so a large cluster of
    near-duplicates produces few rows.
    """
    masks = _table_masks(radius, blocks)
    distinct_df = _aggregate_by_fingerprint(fingerprints_df)

    def aggregate_links(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            results = []
            for members, links in _searched([batch], masks, radius):
                fingerprints = members["fingerprint"]
                counts = members["count"]
                roots = np.arange(len(fingerprints))
                link_counts = np.zeros(len(fingerprints), np.int64)
                for left, right in links:
                    roots = merge_roots(roots, left, right)
                    np.add.at(link_counts, left, counts[right])
                    np.add.at(link_counts, right, counts[left])
                if link_counts.any():
                    results.append(
                        np.stack([fingerprints, fingerprints[roots], link_counts])[
                            :, link_counts > 0
                        ]
                    )
            yield list(np.hstack(results)) if results else []

    tiles_df = _build_tiles(distinct_df, masks, tile_size)
    partials_df = checkpoint(
        map_partitions(
            tiles_df, aggregate_links, "node bigint, root bigint, near bigint"
        )
    )
    linked_df = (
        partials_df.groupBy("node")
        .agg(F.sum("near").alias("near"))
        .join(connected_components(partials_df), "node", "left")
        .select(
            col("node").alias("fingerprint"),
            coalesce("root", "node").alias("root"),
            "near",
        )
    )
    components_df = checkpoint(distinct_df.join(linked_df, "fingerprint", "left"))
    clustered_df = components_df.filter(col("root").isNotNull())
    class_ids_df = clustered_df.groupBy("root").agg(F.min("first_id").alias("class_id"))
    singletons_df = components_df.filter(col("root").isNull()).withColumn(
        "class_id", col("first_id")
    )
    n_links = col("count") - 1 + coalesce("near", lit(0))
    return (
        salted_join(clustered_df, class_ids_df, "root")
        .unionByName(singletons_df)
        .select("fingerprint", "count", n_links.alias("n_links"), "class_id")
    )


def _table_masks(radius: int, blocks: int) -> list[int]:
    """Return the key bitmask for each table. Masking avoids permuting the key bits to the front."""
    if not 0 <= radius < blocks <= BITS:
        raise ValueError("There must be more blocks than the radius, and at most 64")
    boundaries = [2 ** (BITS * block // blocks) for block in range(blocks + 1)]
    key_blocks = combinations(
        [high - low for low, high in pairwise(boundaries)], blocks - radius
    )
    return (
        np.array([sum(masks) for masks in key_blocks], np.uint64)
        .view(np.int64)
        .tolist()
    )


def _aggregate_by_fingerprint(fingerprints_df: DataFrame) -> DataFrame:
    df = fingerprints_df.select(
        col("doc_id").cast("long").alias("doc_id"), "fingerprint"
    )
    aggregations = F.min("doc_id").alias("first_id"), count("*").alias("count")
    return checkpoint(df.dropna().groupBy("fingerprint").agg(*aggregations))


def _build_tiles(
    distinct_df: DataFrame, masks: Sequence[int], tile_size: int
) -> DataFrame:
    """Bucket fingerprints per table. Split oversized buckets into parts, one tile per part pair."""
    key = col("fingerprint").bitwiseAND(lit(np.array(masks))[col("table")])

    def explode_by_table(df: DataFrame) -> DataFrame:
        table = explode(sequence(lit(0), lit(len(masks) - 1))).alias("table")
        return df.select("fingerprint", "count", table).withColumn("key", key)

    sample_df = distinct_df.filter(
        pmod(F.hash("fingerprint"), lit(_SIZING_STRIDE)) == 0
    )
    hot_buckets_df = (
        explode_by_table(sample_df)
        .groupBy("table", "key")
        .agg(ceil(count("*") * _SIZING_STRIDE / tile_size).alias("parts"))
        .filter(col("parts") > 1)
    )
    num_parts = coalesce("parts", lit(1))
    salted_df = (
        explode_by_table(distinct_df)
        .join(prepare_lookup(hot_buckets_df), ["table", "key"], "left")
        .withColumn("part", pmod(xxhash64("fingerprint"), num_parts))
        .withColumn("other", explode(sequence(lit(0), num_parts - 1)))
        .withColumn(
            "tile", least("part", "other") * num_parts + greatest("part", "other")
        )
        .withColumn("side", signum(col("part") - col("other")).cast("tinyint"))
    )
    # Recompute the key from the fingerprint to avoid shuffling an extra column.
    tiles_df = gather(salted_df, [key, "table", "tile"], "fingerprint", "count", "side")
    return tiles_df.filter(size("members") > 1).select("table", "members")


def _searched(
    batches: Iterator[pa.RecordBatch], masks: Sequence[int], radius: int
) -> Iterator:
    """Yield each tile's members by field name, and its links as pairs of member index arrays."""
    for batch in batches:
        flattened, offsets = flatten_lists(batch["members"])
        fields = {
            field.name: flattened.field(field.name).to_numpy()
            for field in flattened.type
        }
        for table, (start, end) in zip(
            batch["table"].to_pylist(), pairwise(offsets.tolist())
        ):
            members = {name: values[start:end] for name, values in fields.items()}
            yield members, _links(
                members["fingerprint"], members["side"], masks[:table], radius
            )


def _links(
    fingerprints: np.ndarray,
    sides: np.ndarray,
    earlier_masks: Sequence[int],
    radius: int,
) -> Iterator:
    for start in range(0, len(fingerprints), _ROWS_PER_STEP):
        xor_matrix = (
            fingerprints[start : start + _ROWS_PER_STEP, None] ^ fingerprints[start:]
        )
        left, right = np.nonzero(np.bitwise_count(xor_matrix.view(np.uint64)) <= radius)
        if len(left) == len(xor_matrix):
            continue
        diff_bits = xor_matrix[left, right]
        left = left + start
        right = right + start
        # Sides are -1 and 1 in a two-part tile, and all 0 in a single-part tile.
        is_new = (left < right) & (sides[left] + sides[right] == 0)
        for mask in earlier_masks:
            is_new &= diff_bits & mask != 0
        yield left[is_new], right[is_new]
