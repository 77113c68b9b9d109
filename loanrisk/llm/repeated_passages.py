"""Find and remove exact and near-duplicate passages across documents.

1. Extract seeds from each document: word shingles, subsampled to their minimizers.
2. Join each seed to its first occurrence in the corpus. This keeps the number of matches linear,
   rather than quadratic, in the number of documents that share a passage.
3. Chain the matches between each document and each of its sources.
4. Extract only the words around each chain from both texts, then join and align the excerpts.
5. Run an exact-match pass for verbatim duplicates that no first-occurrence source contains in full.
6. Search all earlier documents for passages that overlap still unmatched words, without subsampling
   the seeds, then chain and align them in the same way. The optimisations in steps 1 to 4 therefore
   affect only how much work remains for this step.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    desc,
    inline,
    lit,
    min_by,
    pmod,
    struct,
    when,
    xxhash64,
)

from loanrisk.llm.batches import (
    byte_lengths,
    flatten_lists,
    gather,
    select_id_and_text,
    group_items_by_row,
    map_partitions,
    offsets_to_row_indices,
    quick_to_allocate,
    concat_ranges,
    slice_by_size,
    slice_by_text_size,
    make_unique_column_name,
    sanitize_text,
)
from loanrisk.llm.chaining import Anchor, align_chains, find_collinear_chains
from loanrisk.llm.checkpoints import settle
from loanrisk.llm.edited_matches import find_fuzzy_matches
from loanrisk.llm.skew import salted_join
from loanrisk.llm.spans import replace_spans, with_updated_text
from loanrisk.llm.stretch_search import PassageRules
from loanrisk.llm.verbatim_runs import (
    RUN_FIELDS,
    Runs,
    RunStarts,
    find_verbatim_passages,
)
from loanrisk.llm.words import Words, group_start_mask, hash_spans, sliding_reduce
from loanrisk.operators.running_totals import with_running_total

# Maximum gap between chained anchors, and maximum alignment extension past a chain, in words.
REACH = 64

# For a repeated seed, keep only the first and last occurrence in each bucket of this many words.
SEED_SPACING = 32

# Each anchor of a long chain covers its own bucket of this many words and both adjacent buckets.
CLAIM_WORDS = 8

CUTS_PER_BUNDLE = 256

_MEASURES = ("start", "end", "source_start", "source_end", "n_words", "n_edits")


def find_repeated_passages(
    docs: DataFrame,
    *,
    min_words: int = 50,
    min_identity: float = 0.75,
    seed_words: int = 6,
    window: int = 12,
) -> DataFrame:
    """Find passages of at least ``min_words`` that also occur in a document with a smaller id.

    Each row has ``doc_id``, ``source_doc_id``, both spans (``start``, ``end``, ``source_start``,
    ``source_end``; code points, end exclusive), ``n_words`` and ``n_edits``. A passage is extended
    while about ``min_identity`` of its words match, and stops once it falls ten edits below that.
    Passages may overlap but are never nested; among identical spans found, the one with the
    smallest source id is returned.

    Every exact run of ``min_words`` shared with an earlier document is covered by a passage.
    Near-duplicates are first searched for in the document where each seed first occurs, then, for
    text still unmatched, in all earlier documents. ``seed_words`` and ``window`` set the shingle
    size and minimizer window of the first search.

    - Null or empty texts and rows with a null id never match. Long texts are not truncated.
    - Repeats within a document are ignored. When rows share an id, each distinct text is searched
      once, and ``text_hash`` (otherwise null) is the ``xxhash64`` of the text with the passage.
    - Other columns are ignored, and an empty input returns an empty result.
    """
    if not 0 < min_identity < 1:
        raise ValueError("min_identity must lie between 0 and 1")
    if min_words < seed_words + window - 1:
        raise ValueError("min_words must be at least seed_words + window - 1")
    texts = select_id_and_text(docs).filter(col("doc_id").isNotNull())
    rules = PassageRules.of(min_words, min_identity)
    if texts.groupBy("doc_id").count().filter("count > 1").isEmpty():
        passages = _drop_nested_passages(
            _find_candidate_passages(texts, rules, seed_words, window)
        )
        return passages.withColumn("text_hash", lit(None).cast("long"))

    # Assign a surrogate id to each distinct (id, text) pair, preserving the original id order.
    key_cols = ["given_id", "text_hash"]
    hashed = texts.selectExpr(
        "doc_id AS given_id", "xxhash64(text) AS text_hash", "text"
    )
    id_mapping = with_running_total(
        hashed.select(*key_cols).distinct(), "doc_id", lit(1), key_cols
    )
    distinct_texts = settle(
        hashed.distinct().join(id_mapping, key_cols).select("doc_id", "text")
    )
    source_ids = id_mapping.selectExpr(
        "doc_id AS source_doc_id", "given_id AS given_source"
    )
    passages = settle(
        _find_candidate_passages(distinct_texts, rules, seed_words, window)
    )
    ids_with_counts = salted_join(
        id_mapping, id_mapping.groupBy("given_id").count(), "given_id"
    )
    with_original_ids = salted_join(
        passages.join(ids_with_counts, "doc_id"), source_ids, "source_doc_id"
    )
    return _drop_nested_passages(
        with_original_ids.filter("given_source < given_id")
    ).selectExpr(
        "given_id AS doc_id",
        "given_source AS source_doc_id",
        *_MEASURES,
        "if(count > 1, text_hash, NULL) AS text_hash",
    )


def remove_passages(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """Remove the given spans from ``text``, so each passage remains only in its earliest document.

    All rows and columns are preserved. Texts without passages, including nulls, are unchanged.
    """
    temp_col = make_unique_column_name(docs, "spans")
    span = struct("text_hash", array("start", "end").alias("edges"))
    spans = passages.groupBy("doc_id").agg(collect_set(span).alias(temp_col))
    matching_spans = F.filter(
        temp_col,
        lambda s: s.text_hash.isNull() | (s.text_hash == xxhash64(sanitize_text())),
    )

    @arrow_udf("string")
    def remove_spans(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        pairs = zip(texts.to_pylist(), span_lists.to_pylist())
        return pa.array(
            [replace_spans(*pair, "") if pair[1] else None for pair in pairs], "string"
        )

    cleaned_text = remove_spans(
        when(col(temp_col).isNotNull(), sanitize_text()), matching_spans["edges"]
    )
    return with_updated_text(
        docs.join(spans, "doc_id", "left").withColumn(temp_col, cleaned_text), temp_col
    )


def _find_candidate_passages(
    texts: DataFrame, rules: PassageRules, seed_words: int, window: int
) -> DataFrame:
    """Find repeated passages in texts with unique ids. The result may contain nested passages."""
    min_words = rules.min_words
    edit_cost = rules.edit_cost
    regions = _find_first_occurrence_regions(texts, min_words, seed_words, window)
    aligned = settle(_align(_with_excerpts(regions, texts), min_words, edit_cost))
    chained_passages = aligned.select("doc_id", "source_doc_id", inline("passages"))
    known_passages = settle(
        chained_passages.unionByName(find_verbatim_passages(aligned, min_words))
    )

    regions = settle(
        _build_regions_by_document(
            find_fuzzy_matches(texts, known_passages, rules, 2 * REACH),
            _unfiltered_regions,
        )
    )
    aligned = _align(_with_excerpts(regions, texts), min_words, edit_cost)
    fuzzy_passages = aligned.select("doc_id", "source_doc_id", inline("passages"))
    return known_passages.unionByName(fuzzy_passages)


def _find_first_occurrence_regions(
    texts: DataFrame, min_words: int, seed_words: int, window: int
) -> DataFrame:
    """Find candidate regions by joining each seed to its first occurrence in the corpus."""
    seeds = _seeds(texts, seed_words, window, min_words).persist(StorageLevel.DISK_ONLY)
    try:
        shared_seeds = settle(
            seeds.filter("is_first")
            .groupBy("seed")
            .agg(
                F.min("doc_id").alias("source_doc_id"),
                min_by("place", "doc_id").alias("source_place"),
                count("*").alias("count"),
            )
            .filter(col("count") > 1)
        )
        matches = salted_join(
            seeds.drop("is_first"), shared_seeds, "seed", counts=shared_seeds
        )
        return settle(
            _chain_matches(
                matches, min_words, window, min_words - seed_words - window + 2
            )
        )
    finally:
        seeds.unpersist(blocking=True)


def _seeds(texts: DataFrame, seed_words: int, window: int, min_words: int) -> DataFrame:
    """Extract seeds and word offsets (``place``), flagging each seed's first occurrence per text."""

    @quick_to_allocate
    def extract_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in slice_by_text_size(batches):
            words = Words(batch["text"])
            minimizers = _sort_by_seed(*_compute_minimizers(words, seed_words, window))
            for seeds, rows, places in (
                minimizers,
                _sort_by_seed(*_extend_repeated_seeds(words, min_words, *minimizers)),
            ):
                is_group_start = group_start_mask(seeds, rows, places // SEED_SPACING)
                columns = (
                    seeds,
                    batch["doc_id"].to_numpy()[rows],
                    places,
                    group_start_mask(seeds, rows),
                )
                yield [
                    column[is_group_start | np.roll(is_group_start, -1)]
                    for column in columns
                ]

    return map_partitions(
        texts, extract_seeds, "seed bigint, doc_id bigint, place int, is_first boolean"
    )


def _compute_minimizers(words: Words, size: int, window: int) -> tuple[np.ndarray, ...]:
    """Return the hash, row index and word offset of the minimum shingle in each sliding window."""
    shingles, bounds = words.shingles(size)
    rows = offsets_to_row_indices(bounds)
    window_mins = sliding_reduce(np.minimum, shingles, window)
    window_mins = window_mins * (rows[: len(window_mins)] == rows[window - 1 :])
    max_of_mins = sliding_reduce(np.maximum, np.pad(window_mins, window - 1), window)
    selected = np.flatnonzero(shingles == max_of_mins[: len(shingles)])
    return shingles[selected], rows[selected], selected - bounds[rows[selected]]


def _extend_repeated_seeds(
    words: Words, size: int, seeds: np.ndarray, rows: np.ndarray, places: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Build ``size``-word seeds to disambiguate the positions of seeds repeated within a text."""
    is_first = group_start_mask(seeds, rows)
    is_repeated = ~(is_first & np.roll(is_first, -1))
    starts = words.bounds[rows] + places
    starts = np.sort(starts[is_repeated & (starts + size <= words.bounds[rows + 1])])
    rows = np.searchsorted(words.bounds, starts, "right") - 1
    return (
        hash_spans(words.hashes, starts, starts + size),
        rows,
        starts - words.bounds[rows],
    )


def _sort_by_seed(
    seeds: np.ndarray, rows: np.ndarray, places: np.ndarray
) -> tuple[np.ndarray, ...]:
    order = np.argsort(seeds, kind="stable")
    return seeds[order].view(np.int64), rows[order], places[order]


def _chain_matches(
    matches: DataFrame, min_words: int, window: int, windows_per_run: int
) -> DataFrame:
    """Return one row per region, with its document and source word ranges and its chains.

    Every run whose seeds are all shared is assigned to the ``run_starts`` of one region. Runs
    outside all chained regions get separate regions, with the document as its own source.
    """

    def build_regions(doc_id: int, doc_matches: list[tuple]) -> Iterator[tuple]:
        run_starts = RunStarts(
            _shared_seed_ranges(doc_matches), window, windows_per_run
        )
        earlier_matches = [match for match in doc_matches if match[0] < doc_id]
        for source_id, max_doc_freq, region_id, (low, high), *rest in _document_regions(
            earlier_matches, min_words
        ):
            yield source_id, max_doc_freq, region_id, [
                low,
                high,
            ], *rest, run_starts.take(low, high - min_words + 1)
        for region_id, (low, high) in enumerate(run_starts.left()):
            yield doc_id, 1, region_id, [low, high + min_words - 1], [0, 0], [], [
                (0, high - low)
            ]

    return _build_regions_by_document(matches, build_regions)


def _unfiltered_regions(doc_id: int, matches: list[tuple]) -> Iterator[tuple]:
    """Build regions for all chains, including redundant ones, with empty ``run_starts``."""
    return ((*region, []) for region in _document_regions(matches, math.inf))


def _build_regions_by_document(
    matches: DataFrame, build_regions: Callable[[int, list[tuple]], Iterator[tuple]]
) -> DataFrame:
    """Group matches by document and apply ``build_regions`` to each group."""

    @quick_to_allocate
    def build_partition_regions(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            for chunk in slice_by_size(
                batch, batch["matches"].value_lengths().to_numpy(), 50_000
            ):
                flat_matches, bounds = flatten_lists(chunk["matches"])
                rows = list(
                    zip(
                        *(field.to_numpy().tolist() for field in flat_matches.flatten())
                    )
                )
                regions = (
                    (doc_id, *region)
                    for doc_id, (start, end) in zip(
                        chunk["doc_id"].to_pylist(), pairwise(bounds)
                    )
                    for region in build_regions(doc_id, rows[start:end])
                )
                yield list(zip(*regions))

    match = struct("source_doc_id", "place", "source_place", "count")
    matches_by_doc = (
        matches.repartition("doc_id")
        .groupBy("doc_id")
        .agg(collect_set(match).alias("matches"))
    )
    schema = (
        "doc_id bigint, source_doc_id bigint, crowd bigint, region int, "
        "words array<int>, source_words array<int>, chains array<array<array<int>>>, "
        "run_starts array<array<int>>"
    )
    return map_partitions(matches_by_doc, build_partition_regions, schema)


def _shared_seed_ranges(matches: list[tuple]) -> list[tuple[int, int]]:
    """Return the word ranges of shared seeds, covering the repeats dropped by subsampling."""
    positions = defaultdict(list)
    for source_id, doc_pos, source_pos, _ in matches:
        positions[source_id, source_pos, doc_pos // SEED_SPACING].append(doc_pos)
    return [(min(group), max(group)) for group in positions.values()]


def _document_regions(matches: list[tuple], min_words: float) -> Iterator[tuple]:
    """Yield a document's regions as (source id, max seed document frequency, region id, *region).

    In a cluster of near-duplicates, isolated seeds match many different sources. A chain is dropped
    if all its anchors are close to those of higher-ranked chains spanning at least ``min_words``.
    """
    anchors_by_source = defaultdict(list)
    max_doc_freqs = defaultdict(int)
    for source_id, doc_pos, source_pos, doc_freq in matches:
        anchors_by_source[source_id].append((doc_pos, source_pos))
        max_doc_freqs[source_id] = max(max_doc_freqs[source_id], doc_freq)
    ranked_chains = sorted(
        (-len(chain), source_id, chain)
        for source_id, anchors in anchors_by_source.items()
        for chain in find_collinear_chains(anchors, REACH)
    )
    selected_chains = defaultdict(list)
    covered_buckets = set()
    for _, source_id, chain in ranked_chains:
        buckets = {doc_pos // CLAIM_WORDS for doc_pos, _ in chain}
        if not buckets <= covered_buckets:
            selected_chains[source_id].append(chain)
            if chain[-1][0] - chain[0][0] >= min_words:
                covered_buckets.update(
                    bucket + offset for bucket in buckets for offset in (-1, 0, 1)
                )
    for source_id, chains in selected_chains.items():
        for region_id, region in enumerate(_group_chains_into_regions(chains)):
            yield source_id, max_doc_freqs[source_id], region_id, *region


def _group_chains_into_regions(chains: list[list[Anchor]]) -> Iterator[tuple]:
    """Group chains that are close in both texts into regions, with region-relative anchors."""
    groups: list[list] = []
    for chain in sorted(chains):
        (start, source_start), (end, source_end) = chain[0], chain[-1]
        if groups:
            low, high, source_low, source_high, members = groups[-1]
            if (
                max(start - high, source_start - source_high, source_low - source_end)
                <= 2 * REACH
            ):
                source_range = min(source_low, source_start), max(
                    source_high, source_end
                )
                members.append(chain)
                groups[-1] = [low, max(high, end), *source_range, members]
                continue
        groups.append([start, end, source_start, source_end, [chain]])
    for low, high, source_low, source_high, members in groups:
        # In repetitive text, all seeds match the source's first repetition; allow for later ones.
        source_high = max(source_high, source_low + high - low)
        low, source_low = max(low - REACH, 0), max(source_low - REACH, 0)
        members.sort(key=len, reverse=True)
        relative_chains = [
            [(doc_pos - low, source_pos - source_low) for doc_pos, source_pos in member]
            for member in members
        ]
        yield [low, high + REACH], [source_low, source_high + REACH], relative_chains


def _with_excerpts(regions: DataFrame, texts: DataFrame) -> DataFrame:
    """Add ``excerpt`` and ``source_excerpt`` to each region, as structs of text and start offset."""
    key_cols = ["doc_id", "source_doc_id", "region"]

    def select_ranges(id_col: str, range_col: str, bucket: Column) -> DataFrame:
        return regions.select(
            *key_cols,
            col(id_col).alias("holder"),
            col(range_col).alias("range"),
            bucket.alias("bundle"),
        )

    # Bucket the excerpts of heavily duplicated sources to spread the work across tasks.
    bucket = pmod(xxhash64("doc_id"), ceil(col("crowd") / CUTS_PER_BUNDLE))
    excerpt_ranges = select_ranges("doc_id", "words", lit(0)).union(
        select_ranges("source_doc_id", "source_words", bucket)
    )
    ranges_with_text = salted_join(
        gather(excerpt_ranges, ["holder", "bundle"], *key_cols, "range"),
        texts.withColumnRenamed("doc_id", "holder"),
        "holder",
        counts=regions.groupBy(col("source_doc_id").alias("holder")).count(),
        rows_per_salt=4 * CUTS_PER_BUNDLE,
    )

    @quick_to_allocate
    def extract_excerpts(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in slice_by_text_size(batches):
            words, (requests, bounds) = Words(batch["text"]), flatten_lists(
                batch["members"]
            )
            rows = offsets_to_row_indices(bounds)
            first, last = requests.field("range").flatten().to_numpy().reshape(-1, 2).T
            first = words.bounds[rows] + first
            last = np.minimum(words.bounds[rows] + last, words.bounds[rows + 1]) - 1
            non_empty = np.flatnonzero(first <= last)
            starts, ends = words.starts[first[non_empty]], words.ends[last[non_empty]]
            offsets = words.code_points_before(starts)
            for chunk in slice_by_size(np.arange(len(non_empty)), ends - starts):
                excerpts = [words.data[starts[i] : ends[i]].tobytes() for i in chunk]
                keys = [
                    requests.field(name).take(non_empty[chunk]) for name in key_cols
                ]
                yield [
                    *keys,
                    batch["holder"].take(rows[non_empty[chunk]]),
                    offsets[chunk],
                    excerpts,
                ]

    def aggregate_excerpt(id_col: str) -> Column:
        return F.max(when(col("holder") == col(id_col), struct("text", "offset")))

    schema = "doc_id bigint, source_doc_id bigint, region int, holder bigint, offset bigint, text string"
    return (
        map_partitions(ranges_with_text, extract_excerpts, schema)
        .groupBy(*key_cols)
        .agg(
            aggregate_excerpt("doc_id").alias("excerpt"),
            aggregate_excerpt("source_doc_id").alias("source_excerpt"),
        )
        .join(
            regions.select(
                *key_cols, "chains", "run_starts", col("words")[0].alias("low")
            ),
            key_cols,
        )
    )


def _align(regions: DataFrame, min_words: int, edit_cost: float) -> DataFrame:
    """Align each region, returning its ``passages`` and the runs left for the exact-match pass."""

    @quick_to_allocate
    def align_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            for chunk in slice_by_size(
                batch, byte_lengths(batch["source_excerpt"].field("text"))
            ):
                target = _Excerpts(chunk["excerpt"])
                source = _Excerpts(chunk["source_excerpt"])
                alignments = _align_chains(
                    target,
                    source,
                    _chains_to_lists(chunk["chains"]),
                    min_words,
                    edit_cost,
                )
                runs = _untraced_runs(chunk, target, source, alignments, min_words)
                yield [
                    chunk["doc_id"],
                    chunk["source_doc_id"],
                    _build_passages(target, source, alignments),
                    *runs,
                ]

    passage_fields = ", ".join(f"{name} bigint" for name in _MEASURES)
    schema = f"doc_id bigint, source_doc_id bigint, passages array<struct<{passage_fields}>>, {RUN_FIELDS}"
    return map_partitions(regions, align_partition, schema).filter(
        "size(passages) + size(run) > 0"
    )


class _Excerpts(Words):
    """Tokenized excerpts with their offsets in the original documents."""

    def __init__(self, excerpts: pa.StructArray) -> None:
        super().__init__(excerpts.field("text"))
        self.offsets = excerpts.field("offset").to_numpy()

    def spans(
        self, rows: np.ndarray, start: np.ndarray, end: np.ndarray
    ) -> list[np.ndarray]:
        """Convert word ranges in the excerpts to code point ranges in the documents."""
        byte_offsets = (
            self.starts[self.bounds[rows] + start],
            self.ends[self.bounds[rows] + end - 1],
        )
        return [
            self.offsets[rows] + self.code_points_before(offset)
            for offset in byte_offsets
        ]


def _chains_to_lists(chains: pa.Array) -> list[list[list[Anchor]]]:
    """Convert each region's chains to Python lists without creating an Arrow scalar per value."""
    chains, region_offsets = flatten_lists(chains)
    anchors, chain_offsets = flatten_lists(chains)
    pairs = anchors.flatten().to_numpy().reshape(-1, 2).tolist()
    chain_lists = [pairs[start:end] for start, end in pairwise(chain_offsets.tolist())]
    return [chain_lists[start:end] for start, end in pairwise(region_offsets.tolist())]


def _align_chains(
    target: Words, source: Words, chains: list, min_words: int, edit_cost: float
) -> np.ndarray:
    """Return alignments as six arrays: row index, target and source word ranges, and edit count."""
    hashes = [np.split(words.hashes, words.bounds[1:-1]) for words in (target, source)]
    alignments = [
        (row, *passage)
        for row, (target_hashes, source_hashes, region_chains) in enumerate(
            zip(*hashes, chains)
        )
        if region_chains
        for passage in align_chains(
            target_hashes.tolist(),
            source_hashes.tolist(),
            region_chains,
            min_words,
            edit_cost,
        )
    ]
    return np.array(alignments, np.int64).reshape(-1, 6).T


def _build_passages(
    target: _Excerpts, source: _Excerpts, alignments: np.ndarray
) -> pa.Array:
    rows, start, end, source_start, source_end, edits = alignments
    spans = *target.spans(rows, start, end), *source.spans(
        rows, source_start, source_end
    )
    passages = pa.StructArray.from_arrays([*spans, end - start, edits], _MEASURES)
    return group_items_by_row(passages, rows, len(target.offsets))


def _untraced_runs(
    regions: pa.RecordBatch,
    target: _Excerpts,
    source: _Excerpts,
    alignments: np.ndarray,
    size: int,
) -> list[pa.Array]:
    """Return each region's runs, excluding those both inside a passage and present in the source."""
    starts, bounds = flatten_lists(regions["run_starts"])
    runs = Runs(
        target,
        size,
        offsets_to_row_indices(bounds),
        *starts.flatten().to_numpy().reshape(-1, 2).T,
    )
    rows, start, end = alignments[:3]
    in_passage = np.zeros(len(target.starts), bool)
    in_passage[concat_ranges(target.bounds[rows] + start, end - start - size + 1)] = (
        True
    )
    rows = np.unique(rows)
    source_runs = Runs(
        source, size, rows, np.zeros_like(rows), np.diff(source.bounds)[rows]
    )
    is_unmatched = ~(in_passage[runs.first_words] & runs.occur_in(source_runs))
    rows, places = runs.rows[is_unmatched], runs.places[is_unmatched]
    columns = (
        runs.hashes[is_unmatched].view(np.int64),
        regions["low"].to_numpy()[rows] + places,
        *target.spans(rows, places, places + size),
    )
    return [
        group_items_by_row(pa.array(column), rows, len(regions)) for column in columns
    ]


def _drop_nested_passages(passages: DataFrame) -> DataFrame:
    """Drop passages that are fully contained in another passage of the same document."""
    sort_cols = "start", desc("end"), "source_doc_id", "source_start"
    doc_window = Window.partitionBy("doc_id").orderBy(*sort_cols)
    preceding_rows = doc_window.rowsBetween(Window.unboundedPreceding, -1)
    with_max_end = passages.withColumn(
        "reached", coalesce(F.max("end").over(preceding_rows), lit(0))
    )
    return with_max_end.filter(col("end") > col("reached")).drop("reached")
