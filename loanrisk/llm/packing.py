"""Pack documents into fixed-length sequences, keeping similar documents adjacent.

Each document's token counts are hashed into a vector, which is projected to a few dimensions.
Documents are concatenated in the Hilbert curve order of their projections, and the resulting
token stream is split into sequences. Only the last sequence needs padding.
"""

import zlib
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    array_sort,
    arrow_udf,
    bit_count,
    call_function,
    col,
    collect_list,
    concat,
    explode,
    flatten,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    row_number,
    sequence,
    struct,
    substring,
    when,
    xxhash64,
)

from loanrisk.llm.batches import (
    to_binary_array,
    flatten_bytes,
    flatten_lists,
    select_id_and_text,
    offsets_to_row_indices,
    cache_per_worker,
    with_text_fields,
)
from loanrisk.llm.hilbert import hilbert_keys
from loanrisk.llm.skew import salted_join
from loanrisk.llm.tokenizer_files import load_tokenizer, read_definition
from loanrisk.llm.word_encoder import WordEncoder
from loanrisk.operators.running_totals import with_running_total
from loanrisk.workspace import checkpoint

VECTOR_BITS = 9
SLICE_BYTES = 4 * 2**20

# Maximum duplicates of a row to rank in a single task. The rest are ranked by a range sort.
FEW_COPIES = 16


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    *,
    end_id: int,
    sequence_length: int = 4096,
    dimensions: int = 4,
    seed: int = 0,
) -> DataFrame:
    """Split documents into pieces and assign each piece a sequence and an offset.

    Each document is encoded as its token ids followed by ``end_id``. A piece has ``doc_id``,
    ``start`` (its token offset in the document), ``length``, ``doc_tokens``, ``sequence_id`` and
    ``offset`` (both zero-based), ``lap`` and ``ids``. Texts are encoded once and their token ids
    are shuffled once; only keys are sorted.

    - A null or empty text encodes to just the end id. A long text spans several sequences.
    - Hilbert key ties are broken by a hash of id and tokens, so the output is deterministic.
    - Every row is packed, even with a null id. Each duplicate of a row is deferred to the next
      pass over the curve (``lap``), which keeps duplicates as far apart as possible.
    - Other columns are ignored, and an empty table gives an empty result.
    """
    definition = read_definition(tokenizer_file)
    max_token_id = max(end_id, *load_tokenizer(definition).get_vocab().values())
    id_type = np.dtype("<u2" if max_token_id < 2**16 else "<u4")
    get_encoder = cache_per_worker(
        docs.sparkSession, lambda: WordEncoder(definition, id_type)
    )

    def encode_with_sort_keys(texts: pa.Array) -> list:
        ids, offsets = get_encoder().encode(texts)
        keys = compute_document_hilbert_keys(ids, offsets, dimensions, seed)
        ids = np.insert(ids, offsets[1:], end_id)
        offsets = offsets + np.arange(len(offsets))
        return [keys, np.diff(offsets), to_binary_array(ids, offsets)]

    @arrow_udf("array<int>")
    def unpack_ids(packed: pa.Array) -> pa.Array:
        data, offsets = flatten_bytes(packed)
        return pa.ListArray.from_arrays(
            offsets // id_type.itemsize, data.view(id_type).astype("i4")
        )

    schema = "key bigint, doc_tokens bigint, packed binary"
    encoded = checkpoint(
        with_text_fields(
            select_id_and_text(docs),
            encode_with_sort_keys,
            schema,
            slice_bytes=SLICE_BYTES,
        )
        .drop("text")
        .withColumns(
            {"tie": xxhash64("doc_id", "packed"), "row": monotonically_increasing_id()}
        )
    )
    sort_keys = _with_duplicate_rank(
        checkpoint(encoded.select("row", "key", "tie", "doc_tokens"))
    )
    end_offsets = with_running_total(
        sort_keys, "end", col("doc_tokens"), ["lap", "key", "tie", "row"]
    )

    doc_start = col("end") - col("doc_tokens")
    doc_end = col("end")
    first_sequence, last_sequence = (
        call_function("div", offset, lit(sequence_length))
        for offset in (doc_start, doc_end - 1)
    )
    sequence_start = col("sequence_id") * sequence_length
    piece_start = greatest(doc_start, sequence_start)
    piece_end = least(doc_end, sequence_start + sequence_length)
    start = piece_start - doc_start
    length = piece_end - piece_start
    bytes_per_id = id_type.itemsize
    piece_ids = substring(
        "packed",
        (start * bytes_per_id + 1).cast("int"),
        (length * bytes_per_id).cast("int"),
    )
    return (
        encoded.join(end_offsets.select("row", "lap", "end"), "row")
        .withColumn("sequence_id", explode(sequence(first_sequence, last_sequence)))
        .select(
            "doc_id",
            start.alias("start"),
            length.alias("length"),
            "doc_tokens",
            "sequence_id",
            (piece_start - sequence_start).alias("offset"),
            "lap",
            piece_ids.alias("ids"),
        )
        .withColumn("ids", unpack_ids("ids"))
    )


def assemble_sequences(
    pieces: DataFrame, *, pad_id: int, sequence_length: int = 4096
) -> DataFrame:
    """Aggregate pieces into one row per sequence.

    The output has ``sequence_id``, ``n_tokens``, ``doc_ids``, ``offsets`` and ``ids``. The ids are
    padded to ``sequence_length``, unless the token count is a power of two.
    """
    sorted_pieces = array_sort(collect_list(struct("offset", "doc_id", "ids")))
    parts = col("parts")
    n_tokens = col("n_tokens")
    pad_length = when(bit_count(n_tokens) == 1, 0).otherwise(sequence_length - n_tokens)
    ids = concat(
        flatten(parts["ids"]), array_repeat(lit(pad_id), pad_length.cast("int"))
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("parts"), F.sum("length").alias("n_tokens"))
        .select(
            "sequence_id",
            "n_tokens",
            parts["doc_id"].alias("doc_ids"),
            parts["offset"].alias("offsets"),
            ids.alias("ids"),
        )
    )


def checksum(ids: Column | str = "ids") -> Column:
    """Return the CRC-32 of token ids as little-endian 32-bit integers, to verify a piece later."""

    @arrow_udf("bigint")
    def crc32(id_lists: pa.Array) -> pa.Array:
        values, offsets = flatten_lists(id_lists)
        values = values.to_numpy().astype("<i4", copy=False)
        return pa.array(
            [
                zlib.crc32(values[start:end])
                for start, end in pairwise(offsets.tolist())
            ],
            pa.int64(),
        )

    return crc32(ids)


def compute_document_hilbert_keys(
    ids: np.ndarray, offsets: np.ndarray, dimensions: int, seed: int
) -> np.ndarray:
    """Return each document's Hilbert key, given the flattened token ids and document offsets."""
    width = 2**VECTOR_BITS
    bits = min(62 // dimensions, 16)
    buckets = ids.astype(np.uint32) * np.uint32(0x9E3779B1) >> np.uint32(
        32 - VECTOR_BITS
    )
    counts = np.bincount(
        offsets_to_row_indices(offsets) * width + buckets,
        minlength=(len(offsets) - 1) * width,
    )
    # Integer values keep the sums exact, so a key does not depend on other rows in the batch.
    vectors = (
        np.frexp(counts.astype(np.float32))[1].astype(np.float32).reshape(-1, width)
    )
    # Balance positive and negative signs so that the component shared by all buckets cancels out.
    signs = np.resize(np.float32([1, -1]), (dimensions, width))
    points = vectors @ np.random.default_rng(seed).permuted(signs, axis=1).T
    sums = vectors.sum(axis=1, dtype=float)
    sums_of_squares = (vectors**2).sum(axis=1, dtype=float)
    norms = np.sqrt(np.maximum(sums_of_squares - sums**2 / width, 1))
    # Scaled coordinates are roughly normal, so the logistic function makes them roughly uniform.
    quantiles = 1 / (1 + np.exp(-1.702 * points / norms[:, None]))
    return hilbert_keys(np.minimum(quantiles * 2**bits, 2**bits - 1), bits)


def _with_duplicate_rank(sort_keys: DataFrame) -> DataFrame:
    """Rank duplicate rows from 1. The rank limit lets Spark prune hot keys before the shuffle."""
    rank = row_number().over(Window.partitionBy("key", "tie").orderBy("row"))
    ranks = checkpoint(
        sort_keys.select("row", rank.alias("lap")).filter(col("lap") <= FEW_COPIES)
    )
    if not ranks.filter(col("lap") == FEW_COPIES).isEmpty():
        overflow = sort_keys.join(ranks, "row", "left_anti").select(
            "row", struct("key", "tie").alias("of")
        )
        numbered = with_running_total(overflow, "place", lit(1), ["of", "row"])
        group_starts = numbered.groupBy("of").agg(F.min("place").alias("first"))
        rank = (FEW_COPIES + 1 + col("place") - col("first")).cast("int")
        ranks = ranks.union(
            salted_join(numbered, group_starts, "of").select("row", rank)
        )
    return sort_keys.join(ranks, "row")
