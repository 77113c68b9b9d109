"""Near-duplicate detection using the Jaccard similarity of word shingles.

1. Link exact duplicates and pick one representative per distinct text.
2. Generate candidate pairs with an LSH forest and group them into clusters. Where oversized buckets
   may cause missed pairs, a prefix filter on the rarest shingles finds all possible matches.
3. Verify pairs within each cluster using the full shingle sets and the actual words.
4. Compute connected components over the verified edges.
"""

from collections.abc import Iterator
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_union,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    first,
    lit,
    pmod,
    row_number,
    sequence,
    sha2,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from loanrisk.llm.batches import (
    lengths_to_offsets,
    byte_lengths,
    flatten_lists,
    gather,
    select_id_and_text,
    map_partitions,
    concat_ranges,
    slice_by_size,
    make_unique_column_name,
    with_text_fields,
)
from loanrisk.llm.checkpoints import settle
from loanrisk.llm.components import EDGE_SCHEMA, connected_components, merge_roots
from loanrisk.llm.lsh_forest import LshForest
from loanrisk.llm.prefix_filter import find_prefix_candidates
from loanrisk.llm.skew import bloom_prefilter, salted_join
from loanrisk.llm.words import numbered_shingle_sets, shingle_sets
from loanrisk.operators.small_tables import prepare_lookup
from loanrisk.workspace import checkpoint

# Added to each set's size when sizing blocks, to also limit the number of sets per block.
_SET_OVERHEAD = 100


def near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = 5,
    threshold: float = 0.8,
    forest: LshForest = LshForest(),
    block_shingles: int = 400_000,
) -> DataFrame:
    """Group near-duplicates, returning ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` per row.

    Two documents are linked if their similarity is at least ``threshold``. Each connected component
    is identified by its smallest id, and the document with that id is kept. No task compares more
    than two blocks of about ``block_shingles``. Hashes only generate candidates; matches are exact.

    - A text shorter than ``shingle_words`` words is one shingle. Long texts are not truncated.
    - Null or blank texts are never linked. Rows with a null id are never linked and always kept.
    - Rows with the same id are treated as one document and share a component.
    - Other columns are ignored, and empty input gives an empty result.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1")

    def compute_signatures(texts: pa.Array) -> list:
        shingles, _, offsets = shingle_sets(texts, shingle_words)
        return [np.diff(offsets), *forest.sign(shingles, offsets)]

    texts = select_id_and_text(docs)
    signature_schema = "n_shingles bigint, labels binary, sketch binary"
    hashed_texts = texts.withColumn("digest", unhex(sha2("text", 256)))
    signatures = checkpoint(
        with_text_fields(hashed_texts, compute_signatures, signature_schema).drop(
            "text"
        )
    )
    valid_docs = signatures.filter(col("doc_id").isNotNull() & (col("n_shingles") > 0))
    signature_aggs = (
        first(name).alias(name) for name in ("n_shingles", "labels", "sketch")
    )
    unique_docs = checkpoint(
        valid_docs.groupBy("digest").agg(
            F.min("doc_id").alias("doc_id"), count("*").alias("count"), *signature_aggs
        )
    )
    exact_duplicate_edges = salted_join(
        valid_docs.select("digest", col("doc_id").alias("node")),
        unique_docs.filter(col("count") > 1).select(
            "digest", col("doc_id").alias("root")
        ),
        "digest",
        counts=unique_docs,
    ).drop("digest")
    threshold_ratio = Fraction(threshold).limit_denominator(10**6)

    def verify_blocks(blocks: DataFrame) -> DataFrame:
        return _confirm(blocks, shingle_words, threshold_ratio)

    lsh_edges = settle(forest.candidates(unique_docs, threshold))
    candidates = lsh_edges.filter("root IS NOT NULL")
    fallback_nodes = lsh_edges.filter("root IS NULL")
    if not fallback_nodes.isEmpty():
        fallback_ids = fallback_nodes.select(col("node").alias("doc_id")).distinct()
        fallback_docs = _join_texts(fallback_ids, texts)
        candidates = candidates.unionByName(
            find_prefix_candidates(fallback_docs, shingle_words, threshold_ratio)
        )
    clusters = connected_components(candidates)
    members = _join_texts(_assign_blocks(clusters, unique_docs, block_shingles), texts)
    components = connected_components(
        verify_blocks(_pair_adjacent_blocks(members)).unionByName(exact_duplicate_edges)
    )
    if (
        remaining_blocks := _pair_remaining_blocks(members, components, block_shingles)
    ) is not None:
        components = connected_components(
            verify_blocks(remaining_blocks).unionByName(components)
        )

    component_id = coalesce("root", "doc_id")
    return signatures.join(components, col("doc_id") == col("node"), "left").select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """Deduplicate to one row per component found by ``near_duplicates``, preserving all columns.

    If several rows share the kept id, the one whose text sorts last is retained. All rows with a
    null id are retained. Texts are shuffled only if there are too many ids to drop to broadcast.
    """
    status_col = make_unique_column_name(docs, "fate")
    rank_col = make_unique_column_name(docs, "place")
    affected_ids = (
        groups.filter(col("doc_id").isNotNull())
        .groupBy("doc_id", "kept")
        .count()
        .filter(~col("kept") | (col("count") > 1))
    )
    affected_ids = checkpoint(
        affected_ids.select(struct("doc_id", "kept").alias(status_col))
    )
    join_condition = col("doc_id") == col(status_col)["doc_id"]
    unaffected_rows = docs.join(
        prepare_lookup(affected_ids), join_condition, "left_anti"
    )
    duplicate_id_rows = docs.join(
        prepare_lookup(affected_ids.filter(col(status_col)["kept"])),
        join_condition,
        "left_semi",
    )
    window = Window.partitionBy("doc_id").orderBy(desc("text"), col(rank_col))
    deduplicated = (
        duplicate_id_rows.withColumn(rank_col, xxhash64(struct("*").cast("string")))
        .withColumn(rank_col, row_number().over(window))
        .filter(col(rank_col) == 1)
    )
    return unaffected_rows.union(deduplicated.drop(rank_col))


def _join_texts(doc_subset: DataFrame, texts: DataFrame) -> DataFrame:
    """Join documents to their texts, using a Bloom filter to avoid shuffling most unmatched texts."""
    doc_subset = checkpoint(doc_subset)
    return settle(
        doc_subset.join(bloom_prefilter(texts, doc_subset, "doc_id"), "doc_id")
    )


def _assign_blocks(
    clusters: DataFrame, unique_docs: DataFrame, block_shingles: int
) -> DataFrame:
    """Return each member's ``load``, with its cluster's ``blocks`` count and ``smallest`` member."""
    endpoints = explode(array("node", "root")).alias("doc_id")
    members = checkpoint(
        clusters.select(endpoints, col("root").alias("cluster"))
        .distinct()
        .join(
            unique_docs.groupBy("doc_id").agg(F.sum("n_shingles").alias("load")),
            "doc_id",
        )
        .withColumn("load", col("load") + _SET_OVERHEAD)
    )
    cluster_stats = members.groupBy("cluster").agg(
        ceil(F.sum("load") / block_shingles).alias("blocks"),
        F.min(struct("load", "doc_id"))["doc_id"].alias("smallest"),
    )
    return members.join(
        prepare_lookup(cluster_stats.filter("blocks > 2")), "cluster", "left"
    ).fillna({"blocks": 1})


def _pair_adjacent_blocks(members: DataFrame) -> DataFrame:
    """Build work units: one per small cluster, or one per adjacent block pair in a large cluster.

    Blocks are arranged in a ring. The smallest set is compared with every block, since it may be a
    bare template that is the only connection between the other sets.
    """
    block_id = _hash_to_block("blocks")
    all_block_ids = sequence(lit(0), col("blocks") - 1)
    adjacent_ids = array_distinct(array(block_id, pmod(block_id + 1, "blocks")))
    work_ids = when(col("doc_id") == col("smallest"), all_block_ids).otherwise(
        adjacent_ids
    )
    return members.select(
        "cluster", explode(work_ids).alias("work"), col("doc_id").alias("label"), "text"
    )


def _pair_remaining_blocks(
    members: DataFrame, components: DataFrame, block_shingles: int
) -> DataFrame | None:
    """Return the work units still needed for exact results in large clusters, or None.

    An edge missed by the adjacent-block pass matters only if it joins two components, in which case
    one endpoint is an outlier: a set outside the cluster's largest component. Outliers are
    therefore compared with every block.
    """
    large_clusters = members.filter("blocks > 1")
    if large_clusters.isEmpty():
        return None
    labelled = large_clusters.join(
        components, col("doc_id") == col("node"), "left"
    ).withColumn("label", coalesce("root", "doc_id"))
    outlier_load = F.sum("load") - F.max("load")
    split_clusters = checkpoint(
        labelled.groupBy("cluster", "label")
        .agg(F.sum("load").alias("load"))
        .groupBy("cluster")
        .agg(
            F.max(struct("load", "label"))["label"].alias("largest"),
            ceil(outlier_load / block_shingles).alias("stray_blocks"),
        )
        .filter("stray_blocks > 0")
    )
    if split_clusters.isEmpty():
        return None

    def make_work_id(outlier_block_id: Column, block_id: Column) -> Column:
        return outlier_block_id * col("blocks") + block_id

    def list_block_ids(count_col: str) -> Column:
        return sequence(lit(0), col(count_col) - 1)

    member_work_ids = transform(
        list_block_ids("stray_blocks"),
        lambda n: make_work_id(n, _hash_to_block("blocks")),
    )
    outlier_work_ids = transform(
        list_block_ids("blocks"),
        lambda n: make_work_id(_hash_to_block("stray_blocks"), n),
    )
    is_outlier = col("label") != col("largest")
    work_ids = when(
        is_outlier, array_union(member_work_ids, outlier_work_ids)
    ).otherwise(member_work_ids)
    return labelled.join(prepare_lookup(split_clusters), "cluster").select(
        "cluster", explode(work_ids).alias("work"), "label", "text"
    )


def _hash_to_block(count_col: str) -> Column:
    return pmod(xxhash64("doc_id"), count_col)


def _confirm(blocks: DataFrame, shingle_words: int, threshold: Fraction) -> DataFrame:
    """Verify similarity within each work unit and return edges between the connected labels."""

    def verify_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            members, offsets = flatten_lists(batch["members"])
            sizes = np.diff(
                lengths_to_offsets(byte_lengths(members.field("text")))[offsets]
            )
            for chunk in slice_by_size(batch["members"], sizes):
                members, offsets = flatten_lists(chunk)
                labels = members.field("label").to_numpy()
                shingles, set_offsets = numbered_shingle_sets(
                    members.field("text"), shingle_words
                )
                roots = [
                    _merge_similar_sets(
                        labels[a:b],
                        shingles[set_offsets[a] : set_offsets[b]],
                        set_offsets[a : b + 1],
                        threshold,
                    )
                    for a, b in pairwise(offsets.tolist())
                ]
                yield [labels, np.concatenate(roots)]

    # Deduplicate first, or duplicate rows would inflate a block beyond its estimated size.
    work_units = gather(blocks.distinct(), ["cluster", "work"], "label", "text")
    return map_partitions(work_units.select("members"), verify_partition, EDGE_SCHEMA)


def _merge_similar_sets(
    labels: np.ndarray, shingles: np.ndarray, offsets: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Return the smallest label in each set's component. Sets sharing a label start out connected.

    Two sets are compared only if they are still in different components and each shares enough
    shingles with the other input sets to reach the threshold.
    """
    sizes = np.diff(offsets)
    _, shingle_ids, doc_freqs = np.unique(
        shingles, return_inverse=True, return_counts=True
    )
    is_shared = doc_freqs[shingle_ids] > 1
    shingle_ids = shingle_ids[is_shared]
    starts = lengths_to_offsets(is_shared)[offsets - offsets[0]]
    shared_counts = np.diff(starts)
    in_probe = np.zeros(len(doc_freqs), bool)
    unique_labels, nodes = np.unique(labels, return_inverse=True)
    roots = np.arange(len(unique_labels))
    is_pending = shared_counts > 0

    def meets_threshold(overlap: np.ndarray, size_sum: np.ndarray) -> np.ndarray:
        return (
            overlap * threshold.denominator
            >= (size_sum - overlap) * threshold.numerator
        )

    # Probe sets with the fewest unshared shingles first: they are most likely to connect many others.
    for probe in np.argsort(sizes - shared_counts, kind="stable").tolist():
        is_pending[probe] = False
        candidates = np.flatnonzero(is_pending & (roots[nodes] != roots[nodes[probe]]))
        candidates = candidates[
            meets_threshold(
                np.minimum(shared_counts[candidates], shared_counts[probe]),
                sizes[candidates] + sizes[probe],
            )
        ]
        if not len(candidates):
            continue
        probe_shingles = shingle_ids[starts[probe] : starts[probe + 1]]
        in_probe[probe_shingles] = True
        hits = in_probe[
            shingle_ids[concat_ranges(starts[candidates], shared_counts[candidates])]
        ]
        in_probe[probe_shingles] = False
        overlap = np.add.reduceat(
            hits, lengths_to_offsets(shared_counts[candidates])[:-1], dtype=np.int64
        )
        matched_nodes = nodes[
            candidates[meets_threshold(overlap, sizes[candidates] + sizes[probe])]
        ]
        roots = merge_roots(
            roots, matched_nodes, np.full_like(matched_nodes, nodes[probe])
        )
    return unique_labels[roots[nodes]]
