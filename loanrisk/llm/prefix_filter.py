"""Prefix filtering for set similarity joins, with no false negatives (Xiao et al., 2008).

Shingles are ordered by document frequency, rarest first. The overlap of two sets is limited to
their rarest shared shingle and those after it, so that shingle must be in the prefix of both.
Boilerplate in texts with plenty of unique content falls outside the prefix and adds no candidates.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, dense_rank, desc, struct, xxhash64

from loanrisk.llm.batches import (
    map_partitions,
    offsets_to_row_indices,
    slice_by_text_size,
)
from loanrisk.llm.checkpoints import settle
from loanrisk.llm.skew import salted_join
from loanrisk.llm.words import shingle_sets
from loanrisk.operators.small_tables import prepare_lookup

# Few shingles appear in any prefix, so salt buckets must be small to keep tasks balanced.
DOCS_PER_SALT = 500


def find_prefix_candidates(
    texts: DataFrame, shingle_words: int, threshold: Fraction
) -> DataFrame:
    """Return edges (``node``, ``root``) connecting all text pairs that meet the Jaccard threshold."""

    def explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in slice_by_text_size(batches):
            shingles, _, offsets = shingle_sets(batch["text"], shingle_words)
            doc_columns = (
                batch["doc_id"].to_numpy(),
                batch["version"].to_numpy(),
                np.diff(offsets),
            )
            row_idx = offsets_to_row_indices(offsets)
            yield [
                shingles.view(np.int64),
                *(column[row_idx] for column in doc_columns),
            ]

    # Rows with the same id may have different texts, so each text is treated as a separate set.
    versioned_texts = texts.withColumn("version", xxhash64("text"))
    schema = "shingle bigint, node bigint, version bigint, size bigint"
    doc_shingles = map_partitions(versioned_texts, explode_shingles, schema)
    shared_shingles = settle(
        doc_shingles.groupBy("shingle").count().filter(col("count") > 1)
    )
    frequency_window = Window.partitionBy("node", "version").orderBy(
        desc("count"), "shingle"
    )
    max_overlap, size, (numerator, denominator) = (
        col("room"),
        col("size"),
        threshold.as_integer_ratio(),
    )
    # The overlap must cover a greater fraction of the smaller set in a pair than of the larger one.
    in_smaller_set_prefix = (
        max_overlap * (numerator + denominator) >= size * 2 * numerator
    )
    prefixes = settle(
        salted_join(doc_shingles, shared_shingles, "shingle", counts=shared_shingles)
        .withColumn("room", dense_rank().over(frequency_window).cast("long"))
        .filter(max_overlap * denominator >= size * numerator)
        .select("shingle", "node", "room", "size")
    )
    # A set that fails the overlap bound against the smallest set containing a shingle also fails
    # it against every larger one.
    smallest = F.min(struct("size", "node")).alias("smallest")
    roots = prepare_lookup(
        prefixes.filter(in_smaller_set_prefix).groupBy("shingle").agg(smallest)
    )
    return (
        salted_join(prefixes, roots, "shingle", rows_per_salt=DOCS_PER_SALT)
        .filter(
            max_overlap * (numerator + denominator)
            >= (size + col("smallest.size")) * numerator
        )
        .select("node", col("smallest.node").alias("root"))
        .distinct()
    )
