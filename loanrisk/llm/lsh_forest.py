"""An LSH forest over MinHash signatures (Bawa, Condie and Ganesan, 2005).

Each tree labels a set with a different slice of its MinHash signature. Sorting the labels gives the
leaf order of the prefix tree, so sets with a long common prefix are adjacent.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, explode, substring, xxhash64

from loanrisk.llm.batches import rows_to_binary, flatten_bytes, map_partitions
from loanrisk.llm.components import EDGE_SCHEMA, to_star_edges
from loanrisk.llm.words import group_start_mask, sliding_reduce

LABELS_PER_TASK = 250_000

# Drop a candidate pair only if its sketch agreement is more than this many standard deviations
# below the agreement expected at the threshold.
SKETCH_TOLERANCE = 5

# Oversized buckets get an exact search anyway, so require agreement this many standard deviations
# above the expected value. Otherwise pages sharing a template would be chained into one huge
# cluster even though no pair meets the threshold.
CROWD_CERTAINTY = 3


class LshForest(NamedTuple):
    """LSH forest parameters and candidate generation.

    A set's region in a tree is the largest subtree containing it that is at least ``min_depth``
    deep and has at most ``region_size`` sets. Its candidates are all sets in that region, plus its
    two neighbours in sort order. If even the subtree at ``min_depth`` (its bucket) is oversized,
    some pairs are missed, so the sets in that bucket are flagged for exact search.

    Two sets with similarity s share no bucket in any tree with probability
    (1 - s ** min_depth) ** trees: by default 1e-5 at 0.8, and under 1e-9 at 0.9.
    """

    trees: int = 16
    depth: int = 12
    min_depth: int = 3
    region_size: int = 16
    seed: int = 0

    def sign(
        self, shingles: np.ndarray, offsets: np.ndarray
    ) -> tuple[pa.Array, pa.Array]:
        """Compute each set's concatenated tree labels and its 2-bit MinHash sketch."""
        num_hashes = self.trees * self.depth
        num_sets = len(offsets) - 1
        multipliers = np.random.default_rng(self.seed).integers(
            2**32, size=num_hashes, dtype=np.uint32
        )
        values = shingles.astype(np.uint32) | 1
        non_empty = np.flatnonzero(np.diff(offsets))
        starts = offsets[non_empty]
        permuted = np.empty_like(values)
        minhashes = np.zeros((num_sets, num_hashes), np.uint32)
        for column, multiplier in enumerate(multipliers | 1):
            np.multiply(values, multiplier, out=permuted)
            minhashes[non_empty, column] = np.minimum.reduceat(permuted, starts)
        hashes = (minhashes >> 1).astype(np.uint16)

        labels = np.empty((num_sets, self.trees, 1 + self.depth), np.uint16)
        labels[:, :, 0] = np.arange(self.trees)
        labels[:, :, 1:] = hashes.reshape(num_sets, self.trees, self.depth)
        sketches = np.hstack([np.packbits(hashes & bit, axis=1) for bit in (1, 2)])
        return rows_to_binary(labels.reshape(num_sets, -1)), rows_to_binary(sketches)

    def candidates(self, signatures: DataFrame, threshold: float) -> DataFrame:
        """Return edges (``node``, ``root``) connecting candidates with similar sketches.

        ``signatures`` has ``doc_id``, ``labels`` and ``sketch``. All trees are sorted in one range
        shuffle, with ties between labels broken by id hash. A null ``root`` flags a set that may
        not have been compared with its whole bucket, because the bucket is oversized or the set
        is near a partition boundary.
        """
        width = 2 * (1 + self.depth)
        labels = array(
            *(substring("labels", 1 + n * width, width) for n in range(self.trees))
        )
        leaves = signatures.select(explode(labels).alias("label"), "doc_id", "sketch")
        num_partitions = max(
            1, math.ceil(signatures.count() * self.trees / LABELS_PER_TASK)
        )
        sort_keys = "label", xxhash64("label", "doc_id")
        sorted_leaves = leaves.repartitionByRange(
            num_partitions, *sort_keys
        ).sortWithinPartitions(*sort_keys)

        def generate_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
            tail = []
            for batch in batches:
                batch = pa.concat_batches([*tail, batch])
                if num_partitions > 1 and sum(map(len, tail)) < self.region_size:
                    yield _without_roots(batch["doc_id"][: self.region_size])
                tail = [batch[-self.region_size :]]
                yield self._links(batch, threshold)
                yield _without_roots(
                    batch["doc_id"].filter(self.crowded(_labels(batch)))
                )
            if num_partitions > 1 and tail:
                yield _without_roots(tail[0]["doc_id"])

        return map_partitions(sorted_leaves, generate_edges, EDGE_SCHEMA)

    def neighbour_pairs(self, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the row indices of candidate pairs among sorted labels (tree, then hashes)."""
        prefix_lengths = (
            np.logical_and.accumulate(labels[1:] == labels[:-1], axis=1).sum(axis=1) - 1
        )
        # A subtree is oversized if region_size + 1 consecutive rows share its prefix.
        oversized_depths = sliding_reduce(
            np.minimum, np.pad(prefix_lengths, self.region_size), self.region_size
        )
        region_depths = np.maximum(
            sliding_reduce(np.maximum, oversized_depths, self.region_size + 1) + 1,
            self.min_depth,
        )
        left = [np.flatnonzero(prefix_lengths >= self.min_depth)]
        for distance in range(2, self.region_size):
            common_depths = sliding_reduce(np.minimum, prefix_lengths, distance)
            left.append(
                np.flatnonzero(common_depths >= region_depths[: len(common_depths)])
            )
        right = [rows + distance for distance, rows in enumerate(left, 1)]
        return np.concatenate(left), np.concatenate(right)

    def crowded(self, labels: np.ndarray) -> np.ndarray:
        """Return a mask of the sorted labels whose bucket has more than ``region_size`` sets."""
        bucket_ids = np.cumsum(group_start_mask(*labels.T[: 1 + self.min_depth]))
        return np.bincount(bucket_ids)[bucket_ids] > self.region_size

    def _links(
        self, leaves: pa.RecordBatch, threshold: float
    ) -> tuple[np.ndarray, np.ndarray]:
        sketches = flatten_bytes(leaves["sketch"])[0].reshape(len(leaves), 2, -1)
        labels = _labels(leaves)
        left, right = self.neighbour_pairs(labels)
        diff_bits = sketches[left] ^ sketches[right]
        mismatches = np.bitwise_count(diff_bits[:, 0] | diff_bits[:, 1]).sum(axis=1)
        # Two different MinHash values still collide in both bits with probability 1/4.
        num_hashes = self.trees * self.depth
        mismatch_rate = (1 - threshold) * 3 / 4
        stddev = math.sqrt(num_hashes * mismatch_rate * (1 - mismatch_rate))
        tolerance = np.where(
            self.crowded(labels)[left], -CROWD_CERTAINTY, SKETCH_TOLERANCE
        )
        is_candidate = mismatches <= num_hashes * mismatch_rate + tolerance * stddev
        ids = leaves["doc_id"].to_numpy()
        return to_star_edges(ids[left[is_candidate]], ids[right[is_candidate]])


def _labels(leaves: pa.RecordBatch) -> np.ndarray:
    return flatten_bytes(leaves["label"])[0].view(np.uint16).reshape(len(leaves), -1)


def _without_roots(ids: pa.Array) -> tuple[pa.Array, pa.Array]:
    nodes = ids.unique()
    return nodes, pa.nulls(len(nodes))
