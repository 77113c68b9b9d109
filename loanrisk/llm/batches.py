"""Running NumPy code over the texts of a table, a few megabytes at a time."""

import ctypes
import gc
import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    inline,
    lit,
    make_valid_utf8,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SLICE_BYTES = 2**20
REUSED_BYTES = 30 * 2**20

Built = TypeVar("Built")


def sanitize_text(name: str = "text") -> Column:
    """A text column as operators read it: null is empty, and broken UTF-8 becomes U+FFFD."""
    return make_valid_utf8(coalesce(col(name).cast("string"), lit("")))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Only ``doc_id`` and the whole text, so that no other column can clash with a working one."""
    return docs.select(
        col("doc_id").cast("long").alias("doc_id"), sanitize_text().alias("text")
    )


def make_unique_column_name(table: DataFrame, name: str) -> str:
    """The name, with as many underscores before it as it takes to be new to the table."""
    taken = {column.lower() for column in table.columns}
    while name in taken:
        name = f"_{name}"
    return name


def with_text_fields(
    docs: DataFrame,
    compute: Callable[[pa.Array], Sequence],
    fields: str,
    *,
    text: str = "text",
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns that ``compute`` makes of a slice of texts, replacing any of their names."""
    struct = StructType.fromDDL(fields)
    schema = to_arrow_schema(struct)

    @arrow_udf(struct)
    def computed(texts: pa.Array) -> pa.Array:
        release_memory()
        parts = slice_by_size(texts, byte_lengths(texts), slice_bytes)
        rows = pa.concat_arrays(
            [
                _to_record_batch(compute(part), schema).to_struct_array()
                for part in parts
            ]
        )
        release_memory()
        return rows

    # Behind a generator, a filter on one of the fields cannot make Spark compute them twice.
    return docs.drop(*struct.names).select(
        "*", inline(array(computed(sanitize_text(text))))
    )


def map_partitions(
    rows: DataFrame,
    compute: Callable[[Iterator[pa.RecordBatch]], Iterable[Sequence]],
    fields: str,
) -> DataFrame:
    """``mapInArrow`` for a function that yields its columns as lists, NumPy or Arrow arrays."""
    struct = StructType.fromDDL(fields)
    schema = to_arrow_schema(struct)

    def typed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from (
            _to_record_batch(columns, schema)
            for columns in compute(batches)
            if len(columns)
        )
        # The worker may now idle while others, which need the memory, run the next stage.
        release_memory()

    typed.__name__ = compute.__name__
    return rows.mapInArrow(typed, struct)


def release_memory() -> None:
    """Hand back what Arrow has freed, and what NumPy and tokenizers have freed in the C heap."""
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
        trim(0)


def quick_to_allocate(
    compute: Callable[[Iterator], Iterator],
) -> Callable[[Iterator], Iterator]:
    """For a step that makes very many short-lived arrays or tuples, and no cycles.

    It is spared the constant search for cycles, and the worker's modules are exempted from that for
    good. Its arrays reuse the same memory, instead of having fresh pages mapped for each.
    """

    def spared(batches: Iterator) -> Iterator:
        if not gc.get_freeze_count():
            gc.collect()
            gc.freeze()
        # The C library keeps freed blocks for reuse up to the size of the largest it has seen.
        np.empty(REUSED_BYTES, np.uint8)
        before = gc.get_threshold()
        gc.set_threshold(1_000_000)
        try:
            yield from compute(batches)
        finally:
            gc.set_threshold(*before)

    spared.__name__ = compute.__name__
    return spared


def gather(rows: DataFrame, keys: Sequence[Column | str], *fields: str) -> DataFrame:
    """A row per key, whose ``members`` lists the fields. Groups must be of bounded size."""
    members = collect_list(F.struct(*fields)).alias("members")
    return rows.repartition(*keys).groupBy(*keys).agg(members)


def cache_per_worker(
    spark: SparkSession, build: Callable[[], Built]
) -> Callable[[], Built]:
    """Broadcast a recipe. Each Python worker follows it once, and keeps the result."""
    shared = spark.sparkContext.broadcast({"recipe": cloudpickle.dumps(build)})

    def built() -> Built:
        held = shared.value
        if "result" not in held:
            held["result"] = pickle.loads(held["recipe"])()
        return held["result"]

    return built


def slice_by_size(
    rows: pa.Array | pa.RecordBatch, sizes: np.ndarray, limit: int = SLICE_BYTES
) -> Iterator:
    """Cut rows into runs. Beyond its first row, a run's sizes add up to less than the limit."""
    cuts = np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // limit)) + 1
    return (rows[start:end] for start, end in pairwise([0, *cuts.tolist(), len(rows)]))


def slice_by_text_size(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches, cut further by the size of their ``text`` column."""
    for batch in batches:
        yield from slice_by_size(batch, byte_lengths(batch["text"]))


def byte_lengths(values: pa.Array) -> np.ndarray:
    """The size of each string or binary value."""
    return pc.binary_length(values).to_numpy()


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of strings or binary values end to end, and the bounds of each among them."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def flatten_lists(lists: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The items of lists end to end, and the bounds of each list among them."""
    return lists.flatten(), lengths_to_offsets(pc.list_value_length(lists).to_numpy())


def group_items_by_row(items: pa.Array, rows: np.ndarray, count: int) -> pa.Array:
    """A list for each of ``count`` rows, from items that come in the order of their ``rows``."""
    return pa.ListArray.from_arrays(np.searchsorted(rows, np.arange(count + 1)), items)


def to_binary_array(items: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The raw bytes of the items between each two bounds."""
    offsets = pa.py_buffer(np.asarray(bounds, np.int64) * items.itemsize)
    data = pa.py_buffer(np.ascontiguousarray(items))
    return pa.Array.from_buffers(
        pa.large_binary(), len(bounds) - 1, [None, offsets, data]
    )


def rows_to_binary(matrix: np.ndarray) -> pa.Array:
    """The raw bytes of each row of a matrix."""
    return to_binary_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of several runs of these lengths starts, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_row_indices(bounds: np.ndarray) -> np.ndarray:
    """For each item, the number of the run that it lies in."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers of several ranges, one range after the other."""
    bounds = lengths_to_offsets(lengths)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths)


def _to_record_batch(columns: Sequence, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        column.cast(kind) if isinstance(column, pa.Array) else pa.array(column, kind)
        for column, kind in zip(columns, schema.types, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)
