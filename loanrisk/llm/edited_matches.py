"""Find seed matches between edited passages and any earlier document they were copied from.

A self-join of all documents containing a frequent line would be quadratic. However, a passage
starts and ends with a seed, and its source contains most of the words in between. Documents are
therefore joined on *segments*, which run from one block of shared seeds to another about a passage
length away and carry their word hashes. The two block labels form the join key, ``ends``.

A segment is a *query* (``seekers`` in the code) if either end is not yet covered by a known match.
Segments with the same key are searched in tiles of bounded size over several rounds: the shortest
queries first, then all queries, then a growing number of tiles. Queries resolved in one round are
dropped from the next. For hot keys, queries with too many words that appear in no earlier segment
with that key are pruned up front.
"""

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from loanrisk.llm.batches import (
    to_binary_array,
    lengths_to_offsets,
    byte_lengths,
    flatten_bytes,
    flatten_lists,
    gather,
    map_partitions,
    offsets_to_row_indices,
    quick_to_allocate,
    concat_ranges,
    slice_by_size,
    slice_by_text_size,
)
from loanrisk.llm.checkpoints import settle
from loanrisk.llm.shared_seeds import (
    DEEP,
    UNTRACED,
    Records,
    find_shared_seeds,
    word_depths,
)
from loanrisk.llm.skew import bloom_prefilter, salted_join
from loanrisk.llm.stretch_search import PassageRules, SearchBatch, unpacked
from loanrisk.llm.words import Words, group_start_mask, mix64
from loanrisk.operators.small_tables import prepare_lookup

# Overlapping seeds with the same label form a block. Blocks longer than this are split.
BLOCK_WORDS = 64

STRETCHES_PER_TILE = 2048

# A round is split into sequential shuffles if its segments contain more words than this.
WORDS_PER_PART, MAX_PARTS = 250_000_000, 8

# A segment's position in its document, in words. The inner range lies between its two blocks.
_BOUNDARY_COLUMNS = ("start", "length", "inner_start", "inner_end")
_SEGMENT_COLUMNS = ("ends", "doc_id", "start", "length")
_SEGMENT_SCHEMA = "ends bigint, doc_id bigint, start int, length int"
_OPEN_FIELDS = "open_start boolean, open_end boolean"
_SEEKS = "(open_start OR open_end)"


def find_fuzzy_matches(
    texts: DataFrame, known_passages: DataFrame, rules: PassageRules, max_gap: int
) -> DataFrame:
    """Return seed matches for passages that extend beyond ``known_passages``.

    Each row has ``doc_id``, ``place``, ``source_doc_id``, ``source_place`` and the ``count`` of
    segments that may share the source. ``max_gap`` is the maximum number of words between two
    seeds of an alignment.
    """
    sources = _sources(_with_covered_spans(texts, known_passages), rules, max_gap)
    total_words = sources.agg(F.sum("length")).first()[0] or 1
    num_parts = min(math.ceil(total_words / WORDS_PER_PART), MAX_PARTS)

    def search(seekers: DataFrame, tiles: range) -> DataFrame:
        predicates = (pmod("ends", lit(num_parts)) == part for part in range(num_parts))
        results = (
            _search_tiles(seekers.filter(p), sources.filter(p), tiles, rules)
            for p in predicates
        )
        return reduce(DataFrame.union, map(settle, results))

    pending = _prune_query_segments(sources, rules)
    matches = [search(pending.filter("is_shortest"), range(1))]
    tile_range = range(0)
    while True:
        tile_range = range(tile_range.stop, max(4 * tile_range.stop, 1))
        pending = settle(
            _filter_unresolved_segments(
                pending.filter(col("tiles") > tile_range.start), matches[-1], rules
            )
        )
        if pending.isEmpty():
            all_matches = reduce(DataFrame.union, matches)
            return all_matches.select(
                "doc_id", "source_doc_id", "count", inline("seeds")
            )
        matches.append(search(pending, tile_range))


def _sources(docs: DataFrame, rules: PassageRules, max_gap: int) -> DataFrame:
    """Build segments with word hashes and tiles. No reference to the stored seeds is retained."""
    # A longer passage can be split at seeds into segments, one at least as similar as the whole.
    max_span = 2 * rules.min_words + max_gap
    segments = _find_shared_segments(
        find_shared_seeds(docs, rules.shape, max_span), rules, max_span
    )
    tiles = ceil(col("count") / STRETCHES_PER_TILE)
    tile = when(col("is_first"), 0).otherwise(pmod(xxhash64(*_SEGMENT_COLUMNS), tiles))
    return settle(_with_word_hashes(segments, docs)).withColumns(
        {"tile": tile, "tiles": tiles}
    )


def _with_covered_spans(texts: DataFrame, known_passages: DataFrame) -> DataFrame:
    """Add the merged spans covered by known passages as ``traced``.

    Documents copied verbatim in full are dropped, as they are needed as neither query nor source.
    """
    doc_window = Window.partitionBy("doc_id").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    verbatim_length = when(col("n_edits") == 0, col("end") - col("start"))
    spans = (
        known_passages.withColumn(
            "opens", (col("start") > prev_max_end + 1).cast("int")
        )
        .withColumn("span", coalesce(F.sum("opens").over(doc_window), lit(0)))
        .groupBy("doc_id", "span")
        .agg(
            struct(F.min("start"), F.max("end")).alias("edges"),
            F.max(verbatim_length).alias("copied"),
        )
        .groupBy("doc_id")
        .agg(
            sort_array(collect_list("edges")).alias("traced"),
            F.max("copied").alias("copied"),
        )
    )
    return (
        texts.join(prepare_lookup(spans), "doc_id", "left")
        .filter("copied IS NULL OR copied < length(text)")
        .select("doc_id", "text", coalesce("traced", array()).alias("traced"))
    )


def _find_shared_segments(
    seeds: DataFrame, rules: PassageRules, max_span: int
) -> DataFrame:
    """Return queries that share ``ends`` with an earlier segment, plus their candidate sources."""
    (left_margin, right_margin), seed_size = rules.shape.margins, sum(rules.shape)

    @quick_to_allocate
    def pair_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        records = Records.joined(map(Records.unpacked, batches))
        doc_ids, labels, low, high, depths = _blocks(records, seed_size)
        positions = (np.cumsum(group_start_mask(doc_ids)) << 32) + low
        first = np.searchsorted(positions, positions - BLOCK_WORDS)
        counts = (
            np.searchsorted(positions, positions - low + high + max_span, "right")
            - first
        )
        for chunk in slice_by_size(np.arange(len(doc_ids)), counts):
            a, b = np.repeat(chunk, counts[chunk]), concat_ranges(
                first[chunk], counts[chunk]
            )
            # A source can be shorter than the edited passage if words were inserted.
            is_long_enough = (
                high[b] + right_margin - low[a] + left_margin
                >= rules.min_words * rules.min_identity
            )
            a, b = a[is_long_enough], b[is_long_enough]
            start = low[a] - left_margin
            length = high[b] + right_margin - start
            ends = labels[a] << np.uint64(32) | labels[b]
            can_query = (np.maximum(depths[a], depths[b]) != DEEP) & (
                length >= rules.min_words
            )
            is_open = (can_query & (depths[block] == UNTRACED) for block in (a, b))
            inner_range = high[a] - start, low[b] - start
            yield [
                ends.view(np.int64),
                doc_ids[a],
                start,
                length,
                *inner_range,
                *is_open,
            ]

    schema = f"{_SEGMENT_SCHEMA}, inner_start int, inner_end int, {_OPEN_FIELDS}"
    segments = map_partitions(seeds, pair_blocks, schema).selectExpr(
        "*", f"{_SEEKS} AS seeks"
    )
    shared_keys = settle(
        segments.groupBy("ends")
        .agg(
            F.min("doc_id").alias("first"),
            F.max(when(col("seeks"), col("doc_id"))).alias("last_seeker"),
            count("*").alias("count"),
        )
        .filter("first < last_seeker")
    )
    return (
        salted_join(segments, shared_keys, "ends", counts=shared_keys)
        .filter("seeks OR doc_id < last_seeker")
        .withColumn("is_first", col("doc_id") == col("first"))
    )


def _blocks(seeds: Records, size: int) -> list[np.ndarray]:
    """Return each block's document id, label, word range and depth, sorted by text position."""
    seeds = seeds.take(np.lexsort([seeds.keys, seeds.doc_ids]))
    low = seeds.places
    high = low + size + (seeds.keys & np.uint64(1)).view(np.int64)
    is_run_start = group_start_mask(seeds.doc_ids, seeds.names) | (
        low > np.roll(high, 1)
    )
    block_starts = np.flatnonzero(
        is_run_start
        | group_start_mask(
            (low - low[is_run_start][np.cumsum(is_run_start) - 1]) // BLOCK_WORDS
        )
    )
    max_high = np.maximum.reduceat(high, block_starts)
    depths = np.minimum.reduceat(seeds.depths, block_starts)
    columns = (
        seeds.doc_ids[block_starts],
        seeds.names[block_starts],
        low[block_starts],
        max_high,
        depths,
    )
    order = np.lexsort([low[block_starts], columns[0]])
    return [column[order] for column in columns]


def _with_word_hashes(segments: DataFrame, docs: DataFrame) -> DataFrame:
    """Add each segment's ``words``, packed as a 31-bit hash and a coverage bit per word.

    ``is_shortest`` is also added here, while the segments are grouped by document.
    """
    passthrough_columns = (
        "ends",
        *_BOUNDARY_COLUMNS,
        "open_start",
        "open_end",
        "is_first",
        "count",
    )

    @quick_to_allocate
    def extract_words(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in slice_by_text_size(batches):
            words, (members, offsets) = Words(batch["text"]), flatten_lists(
                batch["members"]
            )
            is_covered = word_depths(words, batch["traced"], 0) != UNTRACED
            word_codes = words.hashes.astype(np.uint32) << 1 | is_covered
            doc_indices = offsets_to_row_indices(offsets)
            starts, lengths = (
                members.field(name).to_numpy() for name in _BOUNDARY_COLUMNS[:2]
            )
            is_shortest = _mark_shortest_segments(members, doc_indices)
            for chunk in slice_by_size(np.arange(len(members)), lengths):
                rows = np.repeat(doc_indices[chunk], lengths[chunk])
                positions = (
                    concat_ranges(starts[chunk], lengths[chunk]) + words.bounds[rows]
                )
                segment_codes = word_codes.take(positions, mode="clip")
                # Pad out-of-bounds margins with a per-document sentinel that matches no other text.
                out_of_bounds = (positions < words.bounds[rows]) | (
                    positions >= words.bounds[rows + 1]
                )
                segment_codes[out_of_bounds] = mix64(
                    batch["doc_id"].to_numpy()[rows[out_of_bounds]].view(np.uint64)
                )
                packed = to_binary_array(
                    segment_codes, lengths_to_offsets(lengths[chunk])
                )
                doc_ids = batch["doc_id"].take(doc_indices[chunk])
                yield [
                    doc_ids,
                    *members.take(chunk).flatten(),
                    is_shortest[chunk],
                    packed,
                ]

    boundary_fields = ", ".join(f"{name} int" for name in _BOUNDARY_COLUMNS)
    flag_fields = f"{_OPEN_FIELDS}, is_first boolean"
    added_fields = "is_shortest boolean, words binary"
    schema = f"doc_id bigint, ends bigint, {boundary_fields}, {flag_fields}, count bigint, {added_fields}"
    per_document = gather(segments, ["doc_id"], *passthrough_columns).join(
        docs, "doc_id"
    )
    return map_partitions(per_document, extract_words, schema)


def _prune_query_segments(segments: DataFrame, rules: PassageRules) -> DataFrame:
    """Return the queries, dropping those on hot keys that have too many novel words or bigrams.

    One edit accounts for one word that is in no source, or for two such bigrams. A novel bigram at
    either end shortens the segment, which may leave it below the minimum length.
    """
    seekers = segments.filter(f"{_SEEKS} AND NOT is_first")
    key_counts = seekers.filter("tiles > 1").groupBy("ends").count()
    hot_keys = prepare_lookup(
        key_counts.filter(col("count") > STRETCHES_PER_TILE).select("ends")
    )
    if hot_keys.isEmpty():
        return seekers
    shape = rules.shape
    # A passage's final run must offset the edit cost. If that takes the full margin, all is lost.
    end_loss = max(shape.margins[1], 1) if sum(shape) - 2 <= rules.edit_cost else 1

    def emit_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            for chunk in slice_by_size(batch, byte_lengths(batch["words"])):
                words, _, offsets = unpacked(chunk["words"])
                is_inner = _mark_inner_words(
                    chunk["inner_start"], chunk["inner_end"], offsets
                )
                rows = offsets_to_row_indices(offsets)
                keys = [chunk[name].to_numpy()[rows] for name in _SEGMENT_COLUMNS]
                zeros, bigram_starts = np.zeros(len(words), int), np.flatnonzero(
                    rows[1:] == rows[:-1]
                )
                yield [words.view(np.int64), *keys, is_inner.astype(int), zeros, zeros]
                bigrams = ~(
                    words[bigram_starts] << np.uint64(31) | words[bigram_starts + 1]
                ).view(np.int64)
                words_lost = np.isin(bigram_starts, offsets) + end_loss * np.isin(
                    bigram_starts + 2, offsets
                )
                is_inner_bigram = (
                    is_inner[bigram_starts] & is_inner[bigram_starts + 1]
                ).astype(int)
                yield [
                    bigrams,
                    *(key[bigram_starts] for key in keys),
                    zeros[bigram_starts],
                    is_inner_bigram,
                    words_lost,
                ]

    metrics = ("new_words", "new_pairs", "lost")
    schema = f"token bigint, {_SEGMENT_SCHEMA}, {', '.join(f'{name} int' for name in metrics)}"
    max_edits = col("length") * (1 - rules.min_identity)
    unmatchable = (
        map_partitions(
            segments.join(hot_keys, "ends", "left_semi"), emit_ngrams, schema
        )
        .groupBy("ends", "token")
        .agg(F.min(struct(*_SEGMENT_COLUMNS[1:], *metrics)).alias("first"))
        .select("ends", "first.*")
        .groupBy(*_SEGMENT_COLUMNS)
        .agg(*(F.sum(name).alias(name) for name in metrics))
        .filter(
            (greatest("new_words", col("new_pairs") / 2) > max_edits)
            | (col("length") - col("lost") < rules.min_words)
        )
    )
    hot_queries, other_queries = (
        seekers.join(hot_keys, "ends", how) for how in ("left_semi", "left_anti")
    )
    return other_queries.unionByName(
        settle(hot_queries.join(unmatchable, list(_SEGMENT_COLUMNS), "left_anti"))
    )


def _mark_shortest_segments(
    segments: pa.StructArray, doc_indices: np.ndarray
) -> np.ndarray:
    """Flag the shortest query starting, and the shortest query ending, at each uncovered block."""
    ends, start, length, open_start, open_end, is_first = (
        segments.field(name).to_numpy(zero_copy_only=False)
        for name in ("ends", "start", "length", "open_start", "open_end", "is_first")
    )
    query_indices = np.flatnonzero((open_start | open_end) & ~is_first)
    is_shortest = np.zeros_like(is_first)
    for boundary, is_open in ((start, open_start), (start + length, open_end)):
        order = query_indices[
            np.lexsort(
                [key[query_indices] for key in (ends, length, boundary, doc_indices)]
            )
        ]
        group_starts = order[group_start_mask(doc_indices[order], boundary[order])]
        is_shortest[group_starts] |= is_open[group_starts]
    return is_shortest


def _filter_unresolved_segments(
    seekers: DataFrame, matches: DataFrame, rules: PassageRules
) -> DataFrame:
    """Mark matched words as covered and keep the queries that still have an uncovered end."""
    left_margin, right_margin = rules.shape.margins

    def update_and_filter(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = flatten_bytes(batch["words"])
            spans, span_offsets = flatten_lists(batch["spans"])
            word_codes = data.view(np.uint32).copy()
            offsets = offsets // 4
            rows = offsets_to_row_indices(span_offsets)
            start, length, inner_start, inner_end = (
                batch[name].to_numpy() for name in _BOUNDARY_COLUMNS
            )
            low, high = np.clip(
                np.array(spans.flatten()) - start[rows], 0, length[rows]
            )
            word_codes[concat_ranges(offsets[rows] + low, high - low)] |= 1
            block_bounds = np.broadcast_arrays(
                left_margin, inner_start, inner_end, length - right_margin
            )
            uncovered_cumsum = lengths_to_offsets(~word_codes & 1)[
                offsets[:-1] + block_bounds
            ]
            is_open = (uncovered_cumsum[1] > uncovered_cumsum[0]) | (
                uncovered_cumsum[3] > uncovered_cumsum[2]
            )
            words = to_binary_array(word_codes, offsets).cast(batch["words"].type)
            updated = batch.set_column(
                batch.schema.get_field_index("words"), "words", words
            )
            yield updated.drop_columns("spans").filter(is_open)

    spans = matches.groupBy("doc_id").agg(
        collect_set(struct("low", "high")).alias("spans")
    )
    overlapping = (
        "filter(nvl(spans, array()), s -> s.high > start AND s.low < start + length)"
    )
    joined = seekers.join(prepare_lookup(spans), "doc_id", "left").withColumn(
        "spans", expr(overlapping)
    )
    return joined.mapInArrow(update_and_filter, joined.drop("spans").schema)


def _search_tiles(
    seekers: DataFrame, sources: DataFrame, tiles: range, rules: PassageRules
) -> DataFrame:
    """Split queries into tile-sized buckets and search each against the given source tiles."""
    num_buckets = ceil(count("*") / STRETCHES_PER_TILE).alias("lots")
    bucket_counts = prepare_lookup(
        seekers.filter("tiles > 1").groupBy("ends").agg(num_buckets)
    )

    def with_bucket_count(segments: DataFrame) -> DataFrame:
        joined = segments.join(bucket_counts, "ends", "left").filter(
            "tiles = 1 OR lots IS NOT NULL"
        )
        return joined.fillna({"lots": 1})

    tile_ids = sequence(lit(tiles.start), least("tiles", lit(tiles.stop)) - 1)
    queries = with_bucket_count(seekers).withColumn("tile", explode(tile_ids))
    queries = queries.withColumn("lot", pmod(F.hash(*_SEGMENT_COLUMNS), "lots"))
    # Most sources have no pending query in a given round, so filter them out before the shuffle.
    prefiltered = bloom_prefilter(sources, seekers, "ends")
    candidates = with_bucket_count(
        prefiltered.filter(col("tile").between(tiles.start, tiles.stop - 1))
    )
    candidates = candidates.withColumn(
        "lot", explode(sequence(lit(0), col("lots") - 1))
    )
    combined = queries.selectExpr("*", "true AS seeks")
    combined = combined.unionByName(candidates.selectExpr("*", "false AS seeks"))
    groups = gather(
        combined,
        ["ends", "count", "tile", "lot"],
        "doc_id",
        *_BOUNDARY_COLUMNS,
        "seeks",
        "words",
    )

    @quick_to_allocate
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            members, offsets = flatten_lists(batch["members"])
            sizes = np.diff(
                lengths_to_offsets(byte_lengths(members.field("words")))[offsets]
            )
            for chunk in slice_by_size(batch, sizes):
                counts, matches = (
                    chunk["count"].to_pylist(),
                    SearchBatch(chunk["members"], rules).passages(),
                )
                yield list(
                    zip(*((*passage, counts[group]) for group, passage in matches))
                )

    sorted_groups = groups.withColumn("members", sort_array("members"))
    schema = (
        "doc_id bigint, low int, high int, source_doc_id bigint, "
        "seeds array<struct<place int, source_place int>>, count bigint"
    )
    return map_partitions(sorted_groups, search, schema)


def _mark_inner_words(
    starts: pa.Array, ends: pa.Array, offsets: np.ndarray
) -> np.ndarray:
    starts = starts.to_numpy()
    is_inner = np.zeros(offsets[-1], bool)
    is_inner[
        concat_ranges(offsets[:-1] + starts, np.maximum(ends.to_numpy() - starts, 0))
    ] = True
    return is_inner
