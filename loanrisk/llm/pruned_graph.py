"""A flat proximity graph over the unit vectors of one shard (Vamana; Subramanya et al., 2019).

Node ids are row indices. Adjacency lists are matrix rows, padded with the sentinel ``len(points)``.
"""

import math
from collections.abc import Iterator

import numpy as np

from loanrisk.llm.batches import lengths_to_offsets, concat_ranges, slice_by_size

QUERY_BATCH_SIZE = 256
CLUSTERING_PASSES = 4

# A candidate is pruned if it is this many times as far from the node as from a selected neighbour.
ALPHA = 1.2

# Range search also expands nodes within this multiple of the angular search radius.
DETOUR_FACTOR = 1.5

_ELEMENTS_PER_BATCH = 2**18


def rowwise_cosines(
    left: np.ndarray, left_rows: np.ndarray, right: np.ndarray, right_rows: np.ndarray
) -> np.ndarray:
    """Return the dot product of ``left[left_rows[i]]`` and ``right[right_rows[i]]`` for each i."""
    products = np.empty(len(left_rows), left.dtype)
    batch_size = max(_ELEMENTS_PER_BATCH // left.shape[1], 1)
    for start in range(0, len(left_rows), batch_size):
        batch = slice(start, start + batch_size)
        products[batch] = np.einsum(
            "ij,ij->i", left.take(left_rows[batch], 0), right.take(right_rows[batch], 0)
        )
    return products


def widen_cosine_threshold(cosine: float, factor: float) -> float:
    """Return the cosine after scaling its angle by ``factor``, capping the angle at pi."""
    return math.cos(min(factor * math.acos(cosine), math.pi))


def refine_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Refine the centroids with ``CLUSTERING_PASSES`` iterations of spherical k-means."""
    centroids = centroids.copy()
    for _ in range(CLUSTERING_PASSES):
        labels = np.concatenate(
            [(points[batch] @ centroids.T).argmax(1) for batch in steps(len(points))]
        )
        order = np.argsort(labels, kind="stable")
        cluster_ids, offsets = np.unique(labels[order], return_index=True)
        sums = np.add.reduceat(points[order], offsets)
        norms = np.linalg.norm(sums, axis=1)
        centroids[cluster_ids[norms > 0]] = sums[norms > 0] / norms[norms > 0, None]
    return centroids


def find_medoids(points: np.ndarray) -> np.ndarray:
    """Return the search entry points: one medoid for each of about sqrt(n) clusters.

    A single medoid would fall inside any large group of near-duplicates, with no edge leading out.
    """
    centroids = refine_centroids(points, points[:: math.isqrt(len(points))])
    return np.unique((centroids @ points.T).argmax(axis=1))


def steps(count: int) -> Iterator[np.ndarray]:
    """Yield the indices in ``range(count)`` in batches of up to ``QUERY_BATCH_SIZE``."""
    for start in range(0, count, QUERY_BATCH_SIZE):
        yield np.arange(start, min(start + QUERY_BATCH_SIZE, count))


def build_graph(points: np.ndarray, degree: int, beam: int) -> np.ndarray:
    """Build adjacency lists of at most ``degree`` neighbours. Points must be in random order.

    Points are inserted in batches of growing size. Each insertion searches the current graph,
    prunes the candidates, and adds reverse edges from the selected neighbours. During construction,
    each list has a capacity of ``2 * degree`` to leave room for the reverse edges.
    """
    n_points = len(points)
    medoids = find_medoids(points)
    order = np.concatenate([medoids, np.delete(np.arange(n_points), medoids)])
    adjacency = np.full((n_points, 2 * degree), n_points)
    n_inserted = 1
    while n_inserted < n_points:
        new_nodes = order[n_inserted : n_inserted + min(n_inserted, QUERY_BATCH_SIZE)]
        entry_points = np.tile(medoids[:n_inserted], (len(new_nodes), 1))
        candidates, _ = greedy_search(
            points, adjacency, points[new_nodes], entry_points, beam
        )
        adjacency[new_nodes, :degree] = robust_prune(
            points, new_nodes, candidates, degree
        )
        _add_reverse_edges(points, adjacency, new_nodes, degree)
        n_inserted += len(new_nodes)
    overfull = np.flatnonzero(adjacency[:, degree] < n_points)
    adjacency[overfull, :degree] = robust_prune(
        points, overfull, adjacency[overfull], degree
    )
    return adjacency[:, :degree]


def robust_prune(
    points: np.ndarray, nodes: np.ndarray, candidates: np.ndarray, degree: int
) -> np.ndarray:
    """Select up to ``degree`` neighbours per node, nearest first, pruning by the ``ALPHA`` rule."""
    n_points = len(points)
    neighbours = np.full((len(nodes), degree), len(points))
    element_counts = np.full(len(nodes), candidates.shape[1] * points.shape[1])
    for batch in slice_by_size(
        np.arange(len(nodes)), element_counts, 4 * _ELEMENTS_PER_BATCH
    ):
        batch_candidates = candidates[batch]
        rows = np.arange(len(batch))
        vectors = points.take(batch_candidates, 0, mode="clip")
        # Half the squared distances: from each candidate to the node, and between candidates.
        distances = 1 - (vectors @ points[nodes[batch], :, None])[..., 0]
        distances[batch_candidates == n_points] = np.inf
        scaled_pairwise = ALPHA**2 * (1 - vectors @ vectors.transpose(0, 2, 1).copy())
        for slot in range(degree):
            nearest = distances.argmin(axis=1)
            has_candidate = distances[rows, nearest] < np.inf
            neighbours[batch[has_candidate], slot] = batch_candidates[rows, nearest][
                has_candidate
            ]
            distances[scaled_pairwise[rows, nearest] <= distances] = distances[
                rows, nearest
            ] = np.inf
    return neighbours


def greedy_search(
    points: np.ndarray,
    adjacency: np.ndarray,
    queries: np.ndarray,
    entry_points: np.ndarray,
    beam: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``beam`` nearest visited nodes and their cosine similarities for each query.

    Each iteration expands the nearest unexpanded node in the beam. A beam entry is packed into one
    integer so that a plain sort orders by distance: the bits of the positive float ``2 - cosine``,
    then the node id, then an expanded flag.
    """
    n_points = len(points)
    visited = np.zeros((len(queries), len(points) + 1), bool)
    visited[:, n_points], empty_entry = (
        True,
        _pack_beam_entries(np.array([-np.inf]), n_points)[0] | 1,
    )
    beams = np.full((len(queries), beam), empty_entry)
    active = np.arange(len(queries))
    active_beams = beams
    candidates = entry_points
    while len(active):
        flat_indices = candidates + active[:, None] * (n_points + 1)
        unvisited = np.flatnonzero(~visited.take(flat_indices))
        visited.put(flat_indices.take(unvisited), True)
        query_ids = active.take(unvisited // candidates.shape[1])
        node_ids = candidates.take(unvisited)
        new_entries = np.full(candidates.shape, empty_entry)
        new_entries.put(
            unvisited,
            _pack_beam_entries(
                rowwise_cosines(queries, query_ids, points, node_ids), node_ids
            ),
        )
        active_beams = np.sort(np.hstack([active_beams, new_entries]))[:, :beam]
        first_unexpanded = np.arange(len(active)), (active_beams & 1).argmin(axis=1)
        selected = active_beams[first_unexpanded]
        active_beams[first_unexpanded], is_active = selected | 1, selected & 1 == 0
        beams[active[~is_active]] = active_beams[~is_active]
        active = active[is_active]
        active_beams = active_beams[is_active]
        candidates = adjacency[_unpack_node_ids(selected[is_active])]
    return _unpack_node_ids(beams), 2 - (beams >> 32).astype(np.int32).view(np.float32)


class RangeSearch:
    """Finds graph nodes that meet a cosine similarity threshold, with no limit on result count."""

    def __init__(
        self, points: np.ndarray, src: np.ndarray, dst: np.ndarray, beam: int
    ) -> None:
        """Index the directed edges from ``src`` to ``dst``. ``src`` must be sorted ascending."""
        self._points = points
        self._beam = beam
        self._starts = find_medoids(points)
        slots = np.arange(len(src)) - np.searchsorted(src, src)
        self._lists = np.full((len(points), slots.max(initial=0) + 1), len(points))
        self._lists[src, slots] = dst
        # Within range, treat edges as undirected: some near-duplicates have no incoming edges.
        endpoints = np.concatenate([src, dst])
        self._adjacent = np.concatenate([dst, src])[np.argsort(endpoints)]
        self._degrees = np.bincount(endpoints, minlength=len(points))
        self._bounds = lengths_to_offsets(self._degrees)

    def within(
        self, queries: np.ndarray, min_cosine: float, query_nodes: np.ndarray | None
    ) -> np.ndarray:
        """Return a query-by-node mask of the nodes found with similarity at least ``min_cosine``.

        A greedy search starts from the medoids and, if ``query_nodes`` is given, from each query's
        own node. Its results are then expanded breadth-first until no more nearby nodes are found.
        """
        entry_points = np.tile(self._starts, (len(queries), 1))
        entry_points = (
            entry_points
            if query_nodes is None
            else np.column_stack([entry_points, query_nodes])
        )
        nodes, scores = greedy_search(
            self._points, self._lists, queries, entry_points, self._beam
        )
        rows = np.arange(nodes.size) // self._beam
        nodes = nodes.ravel()
        scores = scores.ravel()
        in_range, visited = np.zeros((2, len(queries), len(self._points)), bool)
        while (
            is_near := scores >= widen_cosine_threshold(min_cosine, DETOUR_FACTOR)
        ).any():
            rows, nodes = rows[is_near], nodes[is_near]
            in_range[rows, nodes], visited[rows, nodes] = (
                scores[is_near] >= min_cosine,
                True,
            )
            prev_visited = visited.copy()
            for batch in slice_by_size(np.arange(len(rows)), self._degrees[nodes]):
                degrees = self._degrees[nodes[batch]]
                neighbours = self._adjacent[
                    concat_ranges(self._bounds[nodes[batch]], degrees)
                ]
                visited[np.repeat(rows[batch], degrees), neighbours] = True
            rows, nodes = np.divmod(
                np.flatnonzero(visited & ~prev_visited), len(self._points)
            )
            scores = rowwise_cosines(queries, rows, self._points, nodes)
        return in_range


def _pack_beam_entries(scores: np.ndarray, nodes: np.ndarray | int) -> np.ndarray:
    return (2 - scores).astype(np.float32).view(np.int32).astype(
        np.int64
    ) << 32 | nodes << 1


def _unpack_node_ids(entries: np.ndarray) -> np.ndarray:
    return (entries & 0xFFFFFFFF) >> 1


def _add_reverse_edges(
    points: np.ndarray, adjacency: np.ndarray, new_nodes: np.ndarray, degree: int
) -> None:
    """Add new nodes to their neighbours' adjacency lists, and prune the lists that overflow."""
    n_points = len(points)
    neighbours = adjacency[new_nodes, :degree]
    src = neighbours[neighbours < n_points]
    dst = new_nodes[np.nonzero(neighbours < n_points)[0]]
    order = np.lexsort([-rowwise_cosines(points, src, points, dst), src])
    unique_src, offsets, rows = np.unique(
        src[order], return_index=True, return_inverse=True
    )
    slots = np.arange(len(order)) - offsets[rows]
    candidates = np.full((len(unique_src), degree), n_points)
    candidates[rows[slots < degree], slots[slots < degree]] = dst[order][slots < degree]
    merged = np.sort(np.hstack([adjacency[unique_src], candidates]), axis=1)
    overfull = np.flatnonzero(merged[:, 2 * degree] < n_points)
    merged[overfull, :degree] = robust_prune(
        points, unique_src[overfull], merged[overfull], degree
    )
    merged[overfull, degree:] = n_points
    adjacency[unique_src] = merged[:, : 2 * degree]
