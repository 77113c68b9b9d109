"""Align two tokenizers' tokens by byte offset and count linked id pairs across a corpus.

1. Encode the texts once and store their token ids. The texts are never shuffled.
2. Build a minimal perfect hash over the distinct linked id pairs.
3. Count documents per task in a dense vector indexed by that hash, then tree-aggregate the
   vectors. This avoids skew: a pair found in every document costs no more than a rare one.
4. Align the documents again in a second pass and look up the counts of their links.

If there are too many pairs for one hash, range-partition them by A id and run steps 2 to 4 per range.
"""

import math
from collections.abc import Iterable, Iterator
from functools import cached_property, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, monotonically_increasing_id

from loanrisk.llm.batches import (
    to_binary_array,
    lengths_to_offsets,
    byte_lengths,
    flatten_bytes,
    select_id_and_text,
    map_partitions,
    offsets_to_row_indices,
    cache_per_worker,
    slice_by_size,
)
from loanrisk.llm.perfect_hash import PerfectHash
from loanrisk.llm.tokenizer_pair import (
    PrefixSpaceTokenizer,
    TokenizerFile,
    TokenizerPair,
)
from loanrisk.llm.words import group_start_mask
from loanrisk.workspace import checkpoint, scratch_folder

# Vectors merged per tree-aggregation step, and counts per vector segment.
FAN_IN, SEGMENT = 16, 2**16

_TEXT_BYTES_PER_STEP = 2**21
_ID_BYTES_PER_STEP = 2**18

_SHAPE_FIELDS = "doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint"


class TokenAlignment(NamedTuple):
    """Alignment results: one row per document, and one row per linked id pair."""

    documents: DataFrame
    pairs: DataFrame


def align_tokenizers(
    docs: DataFrame, path_a: str, path_b: str, *, max_pairs: int = 2_000_000
) -> TokenAlignment:
    """Encode each text with a leading space using tokenizers A and B, and align their tokens.

    A tokenizer is a byte-level '.json' file or a sentencepiece '.model'. Tokens are *linked* if
    their byte ranges overlap. Token boundaries shared by A and B split a text into *groups*.

    ``pairs`` has ``a_id``, ``b_id``, ``n_documents`` (documents in which the two are linked) and
    ``is_best`` (whether that is the A id's top count). ``documents`` has ``doc_id``, ``n_a``, ``n_b``,
    ``n_groups``, ``n_links``, ``n_best`` (links of best pairs), ``count_sum`` (pair counts summed over
    links) and the token ids of its ``groups``, e.g. '11,12|7;13|8,9'. At most ``max_pairs`` pairs plus
    those of one more A id are broadcast at a time; this limit does not affect the results.

    - Null and empty texts, and those that fail to round-trip in either tokenizer, get zeros and ''.
    - Each row is a separate document, even if it is a duplicate or its id is null.
    - All pairs tied for an A id's highest count are marked best.
    - Long texts are not truncated, other columns are ignored, and empty input gives empty output.
    """
    files = TokenizerFile.read(path_a), TokenizerFile.read(path_b)
    token_lengths = TokenByteLengths(
        *(PrefixSpaceTokenizer(file).lengths for file in files)
    )
    encoded_df = _encode_texts(select_id_and_text(docs), files, token_lengths)
    pair_keys_df = checkpoint(_distinct_pairs(encoded_df, token_lengths))
    *earlier_ranges, last_range = _key_ranges(pair_keys_df, token_lengths, max_pairs)

    pair_dfs, score_dfs = [], []
    for key_range in earlier_ranges:
        counts = _count_pairs(encoded_df, pair_keys_df, key_range, token_lengths)
        pair_dfs.append(
            checkpoint(docs.sparkSession.createDataFrame(counts.as_table()))
        )
        score_dfs.append(checkpoint(_score_rows(encoded_df, counts, token_lengths)))
    counts = _count_pairs(encoded_df, pair_keys_df, last_range, token_lengths)
    pair_dfs.append(docs.sparkSession.createDataFrame(counts.as_table()))
    if score_dfs:
        partial_scores_df = (
            reduce(DataFrame.union, score_dfs).groupBy("row").sum("n_best", "count_sum")
        )
        encoded_df = encoded_df.join(
            partial_scores_df.toDF("row", "n_best", "count_sum"), "row"
        )
    else:
        encoded_df = encoded_df.withColumns(
            dict.fromkeys(("n_best", "count_sum"), lit(0))
        )
    return TokenAlignment(
        _build_document_results(encoded_df, counts, token_lengths),
        reduce(DataFrame.union, pair_dfs),
    )


class TokenByteLengths(NamedTuple):
    """Byte length of every token in A and B. A pair's key is ``a_id * len(b) + b_id``."""

    a: np.ndarray
    b: np.ndarray

    @property
    def id_type(self) -> np.dtype:
        """The dtype used to store token ids."""
        return np.dtype("<u2" if max(map(len, self)) <= 2**16 else "<u4")

    def align(self, batches: Iterable[pa.RecordBatch]) -> Iterator["Links"]:
        """Yield the token links of encoded documents in small chunks."""
        for batch in batches:
            for chunk in slice_by_size(
                batch, byte_lengths(batch["a_ids"]), _ID_BYTES_PER_STEP
            ):
                yield Links(chunk, self)


class Links:
    """Concatenated token links for a batch of documents; ``bounds`` holds the document offsets.

    The token boundaries of A and B together split the bytes into spans, and each span is one link.
    """

    def __init__(self, rows: pa.RecordBatch, token_lengths: TokenByteLengths) -> None:
        self.rows, self._sides = rows, token_lengths
        (self._a, self._a_bounds), (self._b, self._b_bounds) = (
            (
                data.view(token_lengths.id_type).astype(np.int64),
                offsets // token_lengths.id_type.itemsize,
            )
            for data, offsets in (
                flatten_bytes(rows["a_ids"]),
                flatten_bytes(rows["b_ids"]),
            )
        )
        a_ends = np.cumsum(token_lengths.a[self._a])
        b_ends = np.cumsum(token_lengths.b[self._b])
        byte_flags = np.zeros(a_ends.max(initial=0) + 1, np.uint8)
        byte_flags[a_ends] = 1
        byte_flags[b_ends] |= 2
        boundary_flags = byte_flags[np.flatnonzero(byte_flags > 0)]
        self._a_before = lengths_to_offsets(boundary_flags & 1)
        self._b_before = lengths_to_offsets(boundary_flags >> 1)
        self._group_ends = np.flatnonzero(boundary_flags == 3) + 1
        self.bounds = np.searchsorted(self._a_before, self._a_bounds)

    @cached_property
    def pairs(self) -> tuple[np.ndarray, np.ndarray]:
        """The distinct pair keys, and each link's index into them."""
        a_ids = self._a[self._a_before[:-1]]
        b_ids = self._b[self._b_before[:-1]]
        keys = pa.array(a_ids * len(self._sides.b) + b_ids).dictionary_encode()
        return keys.dictionary.to_numpy(), keys.indices.to_numpy()

    def holders(self) -> np.ndarray:
        """Return the document frequency of each distinct key in this batch."""
        keys, key_indices = self.pairs
        doc_keys = np.sort(offsets_to_row_indices(self.bounds) << 32 | key_indices)
        return np.bincount(
            doc_keys[group_start_mask(doc_keys)] & 0xFFFFFFFF, minlength=len(keys)
        )

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values``, given per distinct key, over each document's links."""
        return np.diff(lengths_to_offsets(values[self.pairs[1]])[self.bounds])

    def shape(self) -> list[np.ndarray]:
        """Return the number of A tokens, B tokens, groups and links in each document."""
        group_offsets = np.searchsorted(self._group_ends, self.bounds, "right")
        return [
            np.diff(offsets)
            for offsets in (self._a_bounds, self._b_bounds, group_offsets, self.bounds)
        ]

    def groups(self, labels: pa.Array) -> pa.Array:
        """Format each document's groups as text, using the lookup table from ``_labels``."""
        a_ends = self._a_before[self._group_ends]
        b_ends = self._b_before[self._group_ends]
        a_labels, b_labels = 4 * self._a, 4 * self._b
        a_labels[a_ends - 1] += 1
        b_labels[b_ends - 1] += 2
        b_labels[self._b_bounds[1:][np.diff(self._b_bounds) > 0] - 1] += 1
        switches_side = np.zeros(len(a_labels) + len(b_labels) + 1, bool)
        switches_side[a_ends + np.append(0, b_ends)[:-1]] = switches_side[
            a_ends + b_ends
        ] = True
        is_b = np.logical_xor.accumulate(switches_side[:-1])
        label_indices = np.empty(len(a_labels) + len(b_labels), np.int64)
        label_indices[np.flatnonzero(~is_b)], label_indices[np.flatnonzero(is_b)] = (
            a_labels,
            b_labels,
        )
        data, offsets = flatten_bytes(labels.take(label_indices))
        return to_binary_array(data, offsets[self._a_bounds + self._b_bounds])


class PairCounts:
    """Document frequencies of the pairs in one key range, indexed by perfect hash slot."""

    def __init__(
        self, index: PerfectHash, counts: np.ndarray, b_vocab_size: int
    ) -> None:
        self._index = index
        self._counts = counts
        self._b_size = b_vocab_size
        a_ids = index.keys // b_vocab_size
        max_counts = np.zeros(a_ids.max(initial=0) + 1, np.int64)
        np.maximum.at(max_counts, a_ids, counts)
        self._is_best = counts == max_counts[a_ids]

    def score(self, links: Links) -> tuple[np.ndarray, np.ndarray]:
        """Return each document's ``n_best`` and ``count_sum`` for the pairs in this key range."""
        slots = self._index.slots(links.pairs[0])
        matched = np.flatnonzero(slots >= 0)
        values = np.zeros((2, len(slots)), np.int64)
        values[:, matched] = self._is_best[slots[matched]], self._counts[slots[matched]]
        return links.totals(values[0]), links.totals(values[1])

    def as_table(self) -> pa.Table:
        """Return an Arrow table with one row per pair."""
        columns = (
            *np.divmod(self._index.keys, self._b_size),
            self._counts,
            self._is_best,
        )
        return pa.table(list(columns), ["a_id", "b_id", "n_documents", "is_best"])


def _encode_texts(
    texts_df: DataFrame,
    files: tuple[TokenizerFile, ...],
    token_lengths: TokenByteLengths,
) -> DataFrame:
    """Materialize each text's ``a_ids`` and ``b_ids`` to Parquet with a unique ``row`` id."""
    spark = texts_df.sparkSession
    get_tokenizers = cache_per_worker(spark, lambda: TokenizerPair(*files))
    id_type = token_lengths.id_type

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            for chunk in slice_by_size(
                batch, byte_lengths(batch["text"]), _TEXT_BYTES_PER_STEP
            ):
                encodings = get_tokenizers().encode(chunk["text"])
                yield [
                    chunk["doc_id"],
                    *(
                        to_binary_array(ids.astype(id_type), offsets)
                        for ids, offsets in encodings
                    ),
                ]

    encoded_df = map_partitions(
        texts_df, encode_partition, "doc_id bigint, a_ids binary, b_ids binary"
    )
    encoded_df = encoded_df.withColumn("row", monotonically_increasing_id())
    scratch_path = scratch_folder(spark)
    encoded_df.write.parquet(scratch_path, compression="zstd")
    return spark.read.schema(encoded_df.schema).parquet(scratch_path)


def _distinct_pairs(
    encoded_df: DataFrame, token_lengths: TokenByteLengths
) -> DataFrame:
    def extract_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            key_chunks = [links.pairs[0] for links in token_lengths.align([batch])]
            yield [pc.unique(pa.chunked_array(key_chunks, pa.int64()))]

    return map_partitions(encoded_df, extract_keys, "key bigint").distinct()


def _key_ranges(
    pair_keys_df: DataFrame, token_lengths: TokenByteLengths, max_pairs: int
) -> list[range]:
    """Split the keys into ranges at A id boundaries, collecting at most one row per A id."""
    counts_by_a_id = (
        pair_keys_df.groupBy(expr(f"key div {len(token_lengths.b)}").alias("a_id"))
        .count()
        .toArrow()
    )
    n_pairs = np.zeros(len(token_lengths.a), np.int64)
    n_pairs[counts_by_a_id["a_id"].to_numpy()] = counts_by_a_id["count"].to_numpy()
    a_id_ranges = slice_by_size(range(len(token_lengths.a)), n_pairs, max_pairs)
    return [
        range(ids.start * len(token_lengths.b), ids.stop * len(token_lengths.b))
        for ids in a_id_ranges
    ]


def _count_pairs(
    encoded_df: DataFrame,
    pair_keys_df: DataFrame,
    keys: range,
    token_lengths: TokenByteLengths,
) -> PairCounts:
    in_range_df = pair_keys_df.filter(col("key").between(keys.start, keys.stop - 1))
    index = PerfectHash(in_range_df.toArrow()["key"].to_numpy())
    get_index = cache_per_worker(encoded_df.sparkSession, lambda: index)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        counts = np.zeros(len(get_index()), np.int64)
        for links in token_lengths.align(batches):
            pair_keys, _ = links.pairs
            is_in_range = (keys.start <= pair_keys) & (pair_keys < keys.stop)
            slots = get_index().slots(pair_keys[is_in_range])
            if (slots < 0).any():
                raise RuntimeError("The stored tokens changed between two passes")
            counts[slots] += links.holders()[is_in_range]
        starts = np.arange(0, len(counts), SEGMENT)
        branch = np.full(len(starts), TaskContext.get().partitionId())
        yield [branch, starts, to_binary_array(counts, np.append(starts, len(counts)))]

    vectors_df = map_partitions(
        encoded_df, count_partition, "branch bigint, start bigint, counts binary"
    )
    total = np.zeros(len(index), np.int64)
    for _, start, counts in _tree_sum(
        vectors_df, encoded_df.rdd.getNumPartitions()
    ).collect():
        total[start : start + SEGMENT] += np.frombuffer(counts, np.int64)
    return PairCounts(index, total, len(token_lengths.b))


def _tree_sum(vectors_df: DataFrame, n_branches: int) -> DataFrame:
    """Tree-aggregate the count vectors by segment, summing ``FAN_IN`` branches at a time."""

    def sum_vectors(group: pa.Table) -> pa.Table:
        data, _ = flatten_bytes(group["counts"].combine_chunks())
        total = data.view(np.int64).reshape(len(group), -1).sum(axis=0)
        return group[:1].set_column(
            2, "counts", pa.array([total.tobytes()], group["counts"].type)
        )

    while n_branches > 1:
        merged_df = vectors_df.withColumn("branch", expr(f"branch div {FAN_IN}"))
        vectors_df = merged_df.groupBy("branch", "start").applyInArrow(
            sum_vectors, vectors_df.schema
        )
        n_branches = math.ceil(n_branches / FAN_IN)
    return vectors_df


def _score_rows(
    encoded_df: DataFrame, counts: PairCounts, token_lengths: TokenByteLengths
) -> DataFrame:
    get_counts = cache_per_worker(encoded_df.sparkSession, lambda: counts)

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        return (
            [links.rows["row"], *get_counts().score(links)]
            for links in token_lengths.align(batches)
        )

    return map_partitions(
        encoded_df, score_partition, "row bigint, n_best bigint, count_sum bigint"
    )


def _build_document_results(
    encoded_df: DataFrame, counts: PairCounts, token_lengths: TokenByteLengths
) -> DataFrame:
    """Build the per-document output, adding the last key range's scores to the partial scores."""
    get_lookups = cache_per_worker(
        encoded_df.sparkSession, lambda: (counts, _labels(max(map(len, token_lengths))))
    )

    def summarize_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        last_counts, labels = get_lookups()
        for links in token_lengths.align(batches):
            partial_scores = (
                links.rows[name].to_numpy() for name in ("n_best", "count_sum")
            )
            scores = map(np.add, partial_scores, last_counts.score(links))
            yield [links.rows["doc_id"], *links.shape(), *scores, links.groups(labels)]

    schema = f"{_SHAPE_FIELDS}, n_best bigint, count_sum bigint, groups string"
    return map_partitions(encoded_df, summarize_documents, schema)


def _labels(size: int) -> pa.Array:
    """Build four labels per id: mid-group, last A id of a group, last B id of a group, end of text."""
    ids = pa.array(np.repeat(np.arange(size), 4)).cast(pa.string())
    return pc.binary_join_element_wise(ids, pa.array([",", "|", ";", ""] * size), "")
