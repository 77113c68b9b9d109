"""Find near-duplicate vectors using a DiskANN-style robust-pruned graph.

1. Deduplicate exact copies into one node and partition the nodes into overlapping cluster shards.
2. Build a pruned graph per shard and merge each node's adjacency lists across its shards.
3. Run a range search for every node in each of its shards, starting from the medoids. A pair that
   shares several cells is counted only in the first. Candidates are verified in double precision.
4. Audit recall by comparing a sample of nodes against all rows. If recall is too low, repeat the
   search with wider beams and more overlap.

Tasks emit a link count and a component root per node, never the pairs themselves.
"""

import logging
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    collect_list,
    concat,
    exists,
    explode,
    flatten,
    forall,
    greatest,
    least,
    lit,
    lpad,
    monotonically_increasing_id,
    size,
    unhex,
    when,
    xxhash64,
)

from loanrisk.llm.batches import (
    lengths_to_offsets,
    flatten_lists,
    map_partitions,
    offsets_to_row_indices,
    cache_per_worker,
)
from loanrisk.llm.checkpoints import settle
from loanrisk.llm.cluster_shards import NO_CLIQUE, Sharding, to_unit_vectors
from loanrisk.llm.components import connected_components, merge_roots
from loanrisk.llm.pruned_graph import RangeSearch, build_graph, rowwise_cosines, steps
from loanrisk.llm.skew import hash_sample, salted_join
from loanrisk.operators.small_tables import prepare_lookup
from loanrisk.workspace import checkpoint

# Multipliers for degree, beam and overlap, tried in order until the recall audit passes.
SEARCH_EFFORT_LEVELS = (1, 2, 4, 8)

# Searches run in single precision, so they accept candidates this far below the threshold.
_SEARCH_TOLERANCE = 1e-4

_log = logging.getLogger(__name__)


def find_embedding_duplicates(
    vectors: DataFrame,
    threshold: float = 0.98,
    *,
    degree: int = 16,
    beam: int = 24,
    overlap: int = 2,
    shard_rows: int = 2048,
    min_recall: float = 0.97,
    audit_queries: int = 2000,
) -> DataFrame:
    """Link vectors with the same ``label`` by cosine similarity and find connected components.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``. Every row is returned with ``vec_id``,
    ``n_links`` to other rows, the smallest id in its component as ``component_id``, whether that is
    its own id (``kept``), and the ``audited_recall`` of the search. No link is below the threshold.
    Centroids are fitted on about 16 vectors each, but all rows are indexed and searched.

    - Rows with a null id or label, or a null, empty, zero or non-finite vector, have no links and
      are kept. Vectors of different lengths are not compared; long ones are not truncated.
    - The threshold is inclusive. Every row counts as a separate vector, so duplicate rows are
      linked to each other.
    - Other columns are ignored, and empty input gives an empty result.
    """
    if not 0 < threshold < 1:
        raise ValueError("The threshold must lie between 0 and 1")
    rows = vectors.select(
        col("vec_id").cast("long").alias("vec_id"),
        col("embedding").alias("vector"),
        xxhash64("label", size("embedding")).alias("space"),
        when(_is_valid_vector(), _exact_duplicate_key()).alias("key"),
    )
    valid_rows = rows.filter("key IS NOT NULL")
    nodes = settle(
        valid_rows.groupBy("key", "space", "vector")
        .agg(F.min("vec_id").alias("first_id"), F.count("*").alias("count"))
        .withColumn("node", monotonically_increasing_id())
    )
    exact_counts = _count_exact_neighbours(nodes, threshold, audit_queries)
    for effort in SEARCH_EFFORT_LEVELS:
        sharding = Sharding(threshold, shard_rows, overlap * effort)
        links = _links(nodes, sharding, degree * effort, beam * effort)
        link_counts = links.groupBy("node").agg(F.sum("linked").alias("linked"))
        if (recall := _compute_recall(link_counts, exact_counts)) >= min_recall:
            break
        _log.warning(
            "At effort %d the search found only %.3f of the audited links",
            effort,
            recall,
        )

    roots = connected_components(links.select("node", "root"))
    node_roots = nodes.join(roots, "node", "left").withColumn(
        "root", coalesce("root", "node")
    )
    n_links = (col("count") - 1 + coalesce("linked", lit(0))).alias("n_links")
    node_roots = node_roots.join(link_counts, "node", "left").select(
        "key", "first_id", "root", n_links
    )
    node_roots = checkpoint(node_roots)
    component_ids = node_roots.groupBy("root").agg(
        F.min("first_id").alias("component_id")
    )
    components = salted_join(node_roots, component_ids, "root").select(
        "key", "n_links", "component_id"
    )
    assigned_rows = salted_join(
        valid_rows.select("vec_id", "key"), components, "key", counts=nodes
    )
    invalid_rows = rows.filter("key IS NULL").select("vec_id", lit(0), "vec_id")
    all_rows = assigned_rows.select("vec_id", "n_links", "component_id").union(
        invalid_rows
    )
    is_kept = col("vec_id").eqNullSafe(col("component_id"))
    return all_rows.withColumns({"kept": is_kept, "audited_recall": lit(recall)})


def _is_valid_vector() -> Column:
    is_finite = forall("embedding", lambda value: F.abs(value) < float("inf"))
    has_id_and_label = col("vec_id").isNotNull() & col("label").isNotNull()
    return has_id_and_label & is_finite & exists("embedding", lambda value: value != 0)


def _exact_duplicate_key() -> Column:
    """Return a 128-bit deduplication key, also used to order a shard's nodes pseudo-randomly."""
    halves = (xxhash64(lit(half), "label", "embedding") for half in range(2))
    return unhex(concat(*(lpad(F.hex(half), 16, "0") for half in halves)))


def _links(nodes: DataFrame, sharding: Sharding, degree: int, beam: int) -> DataFrame:
    """Return rows of ``node``, a partial count of ``linked`` rows, and their local ``root``."""
    assigned_nodes = settle(sharding.with_cells(nodes).drop("space", "first_id"))
    members = sharding.shards(assigned_nodes)

    def build_adjacency(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("key")
        adjacency = build_graph(to_unit_vectors(shard).astype(np.float32), degree, beam)
        is_edge = adjacency < len(shard)
        targets = shard["node"].to_numpy()[adjacency[is_edge]]
        neighbours = pa.ListArray.from_arrays(
            lengths_to_offsets(is_edge.sum(axis=1)), targets
        )
        return pa.table({"node": shard["node"], "neighbours": neighbours})

    def search(rows: pa.Table) -> pa.Table:
        indexed_first = rows.sort_by([("visits", "ascending"), ("key", "ascending")])
        return _search_shard(indexed_first, sharding.threshold, beam)

    merged_adjacency = settle(
        members.select("cell", "tile", "node", "key", "vector")
        .groupBy("cell", "tile")
        .applyInArrow(build_adjacency, "node bigint, neighbours array<bigint>")
        .groupBy("node")
        .agg(array_distinct(flatten(collect_list("neighbours"))).alias("neighbours"))
    )
    tile, other_tile = col("tile"), col("other")
    search_links = (
        members.join(merged_adjacency, "node")
        .withColumn("other", explode("meets"))
        .select(
            *("node", "key", "vector", "count", "clique", "neighbours", "cell"),
            F.filter("cells", lambda cell: cell < col("cell")).alias("earlier_cells"),
            greatest(tile, other_tile).alias("host"),
            least(tile, other_tile).alias("guest"),
            (tile < other_tile).alias("visits"),
        )
        .groupBy("cell", "host", "guest")
        .applyInArrow(search, "node bigint, linked bigint, root bigint")
    )
    clique_members = assigned_nodes.filter(col("clique") != NO_CLIQUE).select(
        "node", "count", "clique"
    )
    cliques = clique_members.groupBy("clique").agg(F.sum("count"), F.min("node"))
    clique_links = salted_join(
        clique_members, prepare_lookup(cliques.toDF("clique", "rows", "root")), "clique"
    )
    return settle(
        search_links.union(
            clique_links.select("node", col("rows") - col("count"), "root")
        )
    )


def _search_shard(rows: pa.Table, threshold: float, beam: int) -> pa.Table:
    """Query a shard's graph with nodes from another shard if present, otherwise with its own."""
    vectors = to_unit_vectors(rows)
    nodes = rows["node"].to_numpy()
    row_counts = rows["count"].to_numpy()
    vectors_f32 = vectors.astype(np.float32)
    num_indexed = len(rows) - pc.sum(rows["visits"]).as_py()
    neighbours, offsets = flatten_lists(
        rows["neighbours"][:num_indexed].combine_chunks()
    )
    targets = (
        pc.index_in(neighbours, pa.array(nodes[:num_indexed])).fill_null(-1).to_numpy()
    )
    edges = np.sort(
        (offsets_to_row_indices(offsets) * num_indexed + targets)[targets >= 0]
    )
    graph = RangeSearch(vectors_f32[:num_indexed], *np.divmod(edges, num_indexed), beam)

    first_query = num_indexed % len(rows)
    is_candidate = np.zeros((len(rows), len(rows)), bool)
    for chunk in steps(len(rows) - first_query):
        queries = vectors_f32[first_query + chunk]
        self_indices = None if first_query else chunk
        is_candidate[first_query + chunk, :num_indexed] = graph.within(
            queries, threshold - _SEARCH_TOLERANCE, self_indices
        )

    link_counts = np.zeros(len(rows), np.int64)
    roots = np.arange(len(rows))
    cliques = rows["clique"].to_numpy()
    earlier_cells = _encode_cells(rows["earlier_cells"])
    for chunk in steps(len(rows)):
        left, right = np.nonzero(
            np.triu(is_candidate[chunk] | is_candidate[:, chunk].T, chunk[0] + 1)
        )
        left += chunk[0]
        should_count = (cliques[left] != cliques[right]) | (cliques[left] == NO_CLIQUE)
        for cells in earlier_cells.T:
            should_count &= (earlier_cells[right] != cells[left, None]).all(axis=1)
        left = left[should_count]
        right = right[should_count]
        is_link = rowwise_cosines(vectors, left, vectors, right) >= threshold
        left, right = left[is_link], right[is_link]
        np.add.at(
            link_counts, np.append(left, right), row_counts[np.append(right, left)]
        )
        roots = merge_roots(roots, left, right)
    return pa.table(
        {"node": nodes, "linked": link_counts, "root": nodes[roots]}
    ).filter(link_counts > 0)


def _encode_cells(cell_lists: pa.ChunkedArray) -> np.ndarray:
    """Dictionary-encode each row's cells, padding with a negative value unique to the row."""
    cells, offsets = flatten_lists(cell_lists.combine_chunks())
    lengths = np.diff(offsets)[:, None]
    matrix = np.repeat(~np.arange(len(cell_lists))[:, None], lengths.max(), axis=1)
    matrix[np.arange(lengths.max()) < lengths] = (
        cells.dictionary_encode().indices.to_numpy()
    )
    return matrix


def _count_exact_neighbours(
    nodes: DataFrame, threshold: float, sample_size: int
) -> DataFrame:
    """Count the rows linked to each sampled node by brute force, omitting nodes with no links."""
    nodes = nodes.select("node", "key", "space", "vector", "count")
    sample = hash_sample(nodes, xxhash64("key", lit("audit")), sample_size).toArrow()
    get_queries = cache_per_worker(nodes.sparkSession, lambda: sample)

    def count_links(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            for space in np.intersect1d(rows["space"], get_queries()["space"]):
                queries, candidates = (
                    t.filter(pc.equal(t["space"], space)) for t in (get_queries(), rows)
                )
                left = to_unit_vectors(queries)
                right = to_unit_vectors(candidates)
                query_ids = queries["node"].to_numpy()
                candidate_ids = candidates["node"].to_numpy()
                for chunk in steps(len(queries)):
                    is_link = (left[chunk] @ right.T > threshold) & (
                        query_ids[chunk, None] != candidate_ids
                    )
                    link_counts = is_link @ candidates["count"].to_numpy()
                    yield [
                        query_ids[chunk][link_counts > 0],
                        link_counts[link_counts > 0],
                    ]

    partial_counts = map_partitions(nodes, count_links, "node bigint, exact bigint")
    return prepare_lookup(
        partial_counts.groupBy("node").agg(F.sum("exact").alias("exact"))
    )


def _compute_recall(link_counts: DataFrame, exact_counts: DataFrame) -> float:
    """Return the lower of micro-averaged (per-link) and macro-averaged (per-node) recall."""
    expected = dict(exact_counts.collect())
    found = dict(link_counts.join(exact_counts, "node", "left_semi").collect())
    recalls = [min(found.get(node, 0) / count, 1) for node, count in expected.items()]
    if not recalls:
        return 1.0
    return float(
        min(np.mean(recalls), np.average(recalls, weights=list(expected.values())))
    )
