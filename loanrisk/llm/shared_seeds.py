"""Find seeds shared between documents that could start or end an edited passage.

The corpus yields two seeds per word, so they are packed into binary columns for the shuffle. Each
record has three values: a 64-bit key (hash, position and form), a document ID, and a depth within
a known passage. Shared seeds are returned with a label in place of the hash. Seeds that first occur
close together get the same label, so a shared line counts as one match rather than dozens.
"""

import math
from collections.abc import Iterable, Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, octet_length, pmod, xxhash64

from loanrisk.llm.batches import (
    to_binary_array,
    flatten_bytes,
    flatten_lists,
    map_partitions,
    offsets_to_row_indices,
    cache_per_worker,
    quick_to_allocate,
    concat_ranges,
    slice_by_text_size,
)
from loanrisk.llm.checkpoints import settle
from loanrisk.llm.words import Words, group_start_mask, mix64

# Seeds are shuffled in this many sequential passes to reduce peak disk usage.
SEED_PARTS = 3
TEXT_BYTES_PER_TASK = 12_000_000

# Seeds that first occur in the same window of this many words share a label.
LABEL_WORDS = 32

# A seed with at least HOT_COUNT occurrences in a sample of HOT_SAMPLE_BYTES is labelled map-side,
# so its records need not be shuffled to a single task. The sample only affects routing.
HOT_COUNT, HOT_SAMPLE_BYTES = 16, 4_000_000

# Depth of a word or seed: outside all known passages, near a passage boundary, or in the interior.
UNTRACED, SHALLOW, DEEP = range(3)

RECORD_FIELDS = "task int, keys binary, doc_ids binary, depths binary"

_HALF_HASH_BITS = np.uint64(32)


class SeedShape(NamedTuple):
    """A spaced seed pattern: ``head`` words, an optional one-word gap, then ``tail`` words."""

    head: int
    tail: int

    @classmethod
    def covering(cls, min_words: int, min_identity: float) -> "SeedShape":
        """Return the longest shape every passage shares with its source, wherever its edits fall.

        The two runs of matching words at either end of a passage offset the cost of two edits, so
        they must contain a seed if the two longest seedless runs are too short to do so.
        """
        edit_cost = min_identity / (1 - min_identity)
        max_edits = min_words * (1 - min_identity)

        def guarantees_match(head: int, tail: int) -> bool:
            seedless_run = max(head - 1, head / 2 + tail - 1)
            seedless_words = (seedless_run + 1) * max_edits + head + tail - 1
            return seedless_words < min_words and 2 * head + tail - 2 <= 2 * edit_cost

        shapes = (
            cls(head, tail)
            for head in range(1, min_words)
            for tail in range(1, head + 1)
        )
        return max(
            (shape for shape in shapes if guarantees_match(*shape)),
            key=sum,
            default=cls(1, 0),
        )

    @property
    def margins(self) -> tuple[int, int]:
        """The maximum number of words in a passage before its first seed and after its last."""
        return max(self.tail - 1, 0), self.head - 1

    def forms(self, word_hashes: np.ndarray) -> Iterator[tuple[np.ndarray, int]]:
        """Yield the seed hash at each start position and the seed width, ungapped then gapped."""
        size = sum(self)
        multipliers = mix64(np.arange(1, size + 1, dtype=np.uint64)) | np.uint64(1)

        def hash_segment(start: int, end: int) -> np.ndarray:
            count = max(len(word_hashes) - end + 1, 0)
            terms = (
                word_hashes[i : i + count] * multipliers[i] for i in range(start, end)
            )
            return sum(terms, np.zeros(count, np.uint64))

        head_hashes = hash_segment(0, self.head)
        tail_hashes = hash_segment(self.head, size)
        for gap in range(2 if self.tail else 1):
            yield head_hashes[: len(tail_hashes[gap:])] + tail_hashes[gap:], size + gap


class Records(NamedTuple):
    """Columnar seed records. Keys pack a hash or label (high half), position and form (low)."""

    keys: np.ndarray
    doc_ids: np.ndarray
    depths: np.ndarray

    @classmethod
    def joined(cls, chunks: Iterable["Records"]) -> "Records":
        """Concatenate chunks of records."""
        empty_columns = (
            np.zeros(0, dtype) for dtype in (np.uint64, np.int64, np.uint8)
        )
        return cls(*map(np.concatenate, zip(empty_columns, *chunks)))

    @classmethod
    def unpacked(cls, batch: pa.RecordBatch) -> "Records":
        """Deserialize records from a batch with the ``RECORD_FIELDS`` schema."""
        field_dtypes = zip(cls._fields, (np.uint64, np.int64, np.uint8))
        return cls(
            *(flatten_bytes(batch[name])[0].view(dtype) for name, dtype in field_dtypes)
        )

    @property
    def names(self) -> np.ndarray:
        """The hash or label of each record."""
        return self.keys >> _HALF_HASH_BITS

    @property
    def places(self) -> np.ndarray:
        """The index of each seed's first word in its document."""
        return (self.keys.astype(np.uint32) >> 1).astype(np.int64)

    def take(self, indexer: np.ndarray) -> "Records":
        """Select records by index array or boolean mask."""
        return Records(*(column[indexer] for column in self))

    def renamed(self, labels: np.ndarray) -> "Records":
        """Return the records with their hashes replaced by labels."""
        return self._replace(
            keys=labels << _HALF_HASH_BITS | self.keys.astype(np.uint32)
        )

    def as_labels(self) -> np.ndarray:
        """Compute a label for each record, treating it as its seed's first occurrence."""
        window_ids = mix64(self.doc_ids.view(np.uint64)) + (
            self.places // LABEL_WORDS
        ).view("u8")
        return mix64(window_ids) >> _HALF_HASH_BITS

    def packed(self, task_ids: np.ndarray) -> list:
        """Serialize the records to ``RECORD_FIELDS`` columns, with one row per target task."""
        order = np.argsort(
            task_ids.astype(np.min_scalar_type(task_ids.max(initial=0))), kind="stable"
        )
        starts = np.flatnonzero(group_start_mask(task_ids[order]))
        offsets = np.append(starts, len(order))
        return [
            task_ids[order[starts]],
            *(to_binary_array(column[order], offsets) for column in self),
        ]

    def packed_by_document(self, num_tasks: int) -> list:
        """Serialize the records with ``packed``, hash-partitioned by document ID."""
        return self.packed(mix64(self.doc_ids.view(np.uint64)) % np.uint64(num_tasks))


def find_shared_seeds(docs: DataFrame, shape: SeedShape, margin: int) -> DataFrame:
    """Return labelled seed records with the ``RECORD_FIELDS`` schema, partitioned by document.

    ``docs`` has ``doc_id``, ``text`` and ``traced`` spans. A seed needs a source if it is within
    ``margin`` words of untraced text. If it also occurs in an earlier document, it is returned
    along with those earlier occurrences.
    """
    total_bytes = docs.agg(F.sum(octet_length("text"))).first()[0] or 1
    num_tasks = math.ceil(total_bytes / TEXT_BYTES_PER_TASK)
    hot = _find_hot_seeds(docs, shape, total_bytes)
    get_hot_lookup = cache_per_worker(docs.sparkSession, lambda: _HotSeedLookup(hot))

    def process_part(part_index: int) -> DataFrame:
        @quick_to_allocate
        def emit_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
            for batch in slice_by_text_size(batches):
                seeds, records = _extract_seeds(
                    batch, shape, margin, part_index, SEED_PARTS
                )
                hot_indices, labels = get_hot_lookup().look_up(seeds)
                cold_indices = np.delete(np.arange(len(seeds)), hot_indices)
                task_ids = (
                    seeds[cold_indices].astype(np.uint32) // SEED_PARTS % num_tasks
                )
                labelled = (
                    records.take(hot_indices)
                    .renamed(labels)
                    .packed_by_document(num_tasks)
                )
                unlabelled = records.take(cold_indices).packed(task_ids)
                for columns in (labelled, unlabelled):
                    yield [*columns, np.full(len(columns[0]), columns is labelled)]

        @quick_to_allocate
        def match_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
            buffered = []
            for batch in batches:
                is_labelled = batch["is_labelled"].to_numpy(zero_copy_only=False)
                yield batch.filter(is_labelled).columns[:-1]
                buffered.append(Records.unpacked(batch.filter(~is_labelled)))
            yield _match_seeds_to_sources(Records.joined(buffered)).packed_by_document(
                num_tasks
            )

        seeds_df = map_partitions(
            docs, emit_seeds, f"{RECORD_FIELDS}, is_labelled boolean"
        )
        return settle(
            map_partitions(
                seeds_df.repartitionById(num_tasks, "task"), match_seeds, RECORD_FIELDS
            )
        )

    return reduce(
        DataFrame.union, map(process_part, range(SEED_PARTS))
    ).repartitionById(num_tasks, "task")


def word_depths(words: Words, spans: pa.Array, margin: int) -> np.ndarray:
    """Return each word's depth in its text's spans, given as sorted, disjoint code point ranges."""
    spans, offsets = flatten_lists(spans)
    rows = offsets_to_row_indices(offsets)
    depths = np.full(len(words.starts), UNTRACED, np.uint8)
    continuation_offsets = np.flatnonzero(words.data & 0xC0 == 0x80)
    text_char_starts = words.text_starts - np.searchsorted(
        continuation_offsets, words.text_starts
    )

    def count_words_before(boundaries: pa.Array) -> np.ndarray:
        char_offsets = text_char_starts[rows] + boundaries.to_numpy()
        extra_bytes = np.searchsorted(
            continuation_offsets - np.arange(len(continuation_offsets)),
            char_offsets,
            "right",
        )
        return np.searchsorted(words.starts, char_offsets + extra_bytes)

    starts, ends = map(count_words_before, spans.flatten())
    depths[concat_ranges(starts, ends - starts)] = SHALLOW
    starts = starts + margin * (starts > words.bounds[rows])
    ends = ends - margin * (ends < words.bounds[rows + 1])
    depths[concat_ranges(starts, np.maximum(ends - starts, 0))] = DEEP
    return depths


def _extract_seeds(
    batch: pa.RecordBatch,
    shape: SeedShape,
    margin: int,
    part_index: int,
    num_parts: int,
) -> tuple[np.ndarray, Records]:
    """Return the full hashes and records of the batch's seeds that hash to the given part."""
    words = Words(batch["text"])
    hashes = []
    records = []
    rows = offsets_to_row_indices(words.bounds)
    depths = word_depths(words, batch["traced"], margin)
    for form, (seeds, width) in enumerate(shape.forms(words.hashes)):
        low_bits = seeds.astype(np.uint32)
        end_slice = slice(width - 1, None)
        is_within_doc = rows[: len(seeds)] == rows[end_slice]
        starts = np.flatnonzero(
            (low_bits - low_bits // num_parts * num_parts == part_index) & is_within_doc
        )
        seed_rows = rows[starts]
        seed_depths = np.minimum(depths[: len(seeds)], depths[end_slice])[starts]
        hashes.append(seeds[starts])
        keys = hashes[-1] >> _HALF_HASH_BITS << _HALF_HASH_BITS | (
            2 * (starts - words.bounds[seed_rows]) + form
        ).view("u8")
        records.append(
            Records(keys, batch["doc_id"].to_numpy()[seed_rows], seed_depths)
        )
    return np.concatenate(hashes), Records.joined(records)


def _match_seeds_to_sources(records: Records) -> Records:
    """Return seeds that need a source and have one, plus their occurrences in earlier documents."""
    # Sorting values with their index packed into the low bits is several times faster than argsort.
    sorted_keys = np.sort(
        records.names << _HALF_HASH_BITS | np.arange(len(records.keys), dtype=np.uint64)
    )
    is_start = group_start_mask(sorted_keys >> _HALF_HASH_BITS)
    records = records.take(
        sorted_keys[~(is_start & np.roll(is_start, -1))]
        .astype(np.uint32)
        .astype(np.intp)
    )
    starts = np.flatnonzero(group_start_mask(records.names))
    doc_ids = records.doc_ids
    groups = offsets_to_row_indices(np.append(starts, len(doc_ids)))
    first_ids = np.minimum.reduceat(doc_ids, starts)
    source_ids = first_ids[groups]
    first_keys = np.minimum.reduceat(
        np.where(doc_ids == source_ids, records.keys, ~np.uint64(0)), starts
    )
    is_query = (records.depths != DEEP) & (doc_ids > source_ids)
    last_query_ids = np.maximum.reduceat(
        np.where(is_query, doc_ids, source_ids), starts
    )[groups]
    labels = Records(first_keys, first_ids, records.depths[starts]).as_labels()
    return records.renamed(labels[groups]).take(is_query | (doc_ids < last_query_ids))


def _find_hot_seeds(docs: DataFrame, shape: SeedShape, total_bytes: int) -> pa.Table:
    """Return the ``seed`` and ``label`` of frequent seeds in a sample, in ascending seed order."""

    def find_frequent_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        if extracted := [
            _extract_seeds(batch, shape, 0, 0, 1)
            for batch in slice_by_text_size(batches)
        ]:
            hashes, records = zip(*extracted)
            seeds, first_indices, counts = np.unique(
                np.concatenate(hashes), True, return_counts=True
            )
            labels = (
                Records.joined(records)
                .take(first_indices[counts >= HOT_COUNT])
                .as_labels()
            )
            yield [seeds[counts >= HOT_COUNT].view(np.int64), labels.view(np.int64)]

    is_sampled = pmod(xxhash64("doc_id"), lit(total_bytes)) < HOT_SAMPLE_BYTES
    sample_df = docs.filter(is_sampled).filter(octet_length("text") < HOT_SAMPLE_BYTES)
    sorted_df = sample_df.repartition(1).sortWithinPartitions("doc_id")
    return map_partitions(
        sorted_df, find_frequent_seeds, "seed bigint, label bigint"
    ).toArrow()


class _HotSeedLookup:
    """A label lookup for hot seeds, with a bitmap prefilter that rejects most other seeds."""

    _SHIFT = np.uint64(44)

    def __init__(self, hot: pa.Table) -> None:
        self._seeds, self._labels = (
            column.to_numpy().view(np.uint64) for column in hot.columns
        )
        self._may_hold = np.zeros(2 ** (64 - int(self._SHIFT)), bool)
        self._may_hold[self._seeds >> self._SHIFT] = True

    def look_up(self, seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and labels of the hot seeds in ``seeds``."""
        candidates = np.flatnonzero(self._may_hold[seeds >> self._SHIFT])
        positions = np.searchsorted(self._seeds[:-1], seeds[candidates])
        is_hot = self._seeds[positions] == seeds[candidates]
        return candidates[is_hot], self._labels[positions[is_hot]]
