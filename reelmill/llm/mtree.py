"""An M-tree for exact maximum inner product search over one shard of integer vectors.

Based on Ciaccia, Patella and Zezula, "M-tree: an efficient access method for similarity search in
metric spaces" (1997). The inner product is not a metric, so each vector is augmented with a
component that puts it on the same sphere as the longest vector. Queries are scaled onto that sphere
with 0 in the extra component, so a smaller distance means a larger inner product. Distances are
used only for pruning; ranking uses exact integer scores.
"""

import heapq
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

NO_SCORE = np.iinfo(np.int64).min
# Well above the rounding error of a distance on the unit sphere, so ties are never pruned.
_TOLERANCE = 1e-6


class Page(NamedTuple):
    """A tree node that stores its entries in parallel arrays. Page 0 is the root."""

    is_leaf: bool
    # Vector ids in a leaf, child page numbers in an internal node.
    targets: np.ndarray
    vectors: np.ndarray
    # Covering radii: the maximum distance from each entry to any vector in its subtree.
    radii: np.ndarray
    # Distance from each entry to this page's parent routing entry.
    parent_distances: np.ndarray


class Neighbours(NamedTuple):
    """The ranked top-k ids and scores per query, and the number of scores ``computed``."""

    ids: np.ndarray
    scores: np.ndarray
    computed: int


def build_tree(
    ids: np.ndarray, vectors: np.ndarray, page_size: int
) -> tuple[list[Page], float]:
    """Bulk-load a balanced tree and return its pages and sphere radius."""
    squared_norms = (vectors * vectors).sum(axis=1)
    max_squared_norm = max(squared_norms.max(), 1)
    sphere_radius = float(np.sqrt(max_squared_norm))
    points = (
        np.column_stack([vectors, np.sqrt(max_squared_norm - squared_norms)])
        / sphere_radius
    )
    pages: list[Page | None] = []

    def compute_distances(rows: np.ndarray, centre: int) -> np.ndarray:
        return np.linalg.norm(points[rows] - points[centre], axis=1)

    def add_page(rows: np.ndarray, parent: int, entry_capacity: int) -> int:
        page_id = len(pages)
        pages.append(None)
        if entry_capacity == 1:
            entries, targets, radii = rows, ids[rows], np.zeros(len(rows))
        else:
            clusters = _split_into_clusters(
                points, rows, -(-len(rows) // entry_capacity)
            )
            entries = np.array([_find_medoid(points, cluster) for cluster in clusters])
            radii = np.array(
                [compute_distances(*pair).max() for pair in zip(clusters, entries)]
            )
            targets = [
                add_page(*pair, entry_capacity // page_size)
                for pair in zip(clusters, entries)
            ]
        parent_dists = compute_distances(entries, parent)
        pages[page_id] = Page(
            entry_capacity == 1,
            np.asarray(targets),
            vectors[entries],
            radii,
            parent_dists,
        )
        return page_id

    root_entry_capacity = 1
    while root_entry_capacity * page_size < len(ids):
        root_entry_capacity *= page_size
    add_page(np.arange(len(ids)), 0, root_entry_capacity)
    return pages, sphere_radius


def search_tree(
    pages: Sequence[Page],
    sphere_radius: float,
    queries: np.ndarray,
    k: int,
    exclude_ids: np.ndarray | None,
) -> Neighbours:
    """Run best-first search for a batch of queries, skipping each query's id in ``exclude_ids``.

    The priority queue orders pages by a lower bound on their distance to any query. Each page is
    queued with the queries that have not pruned it, so it is scored once for the whole batch.
    """
    norms = np.maximum(np.linalg.norm(queries, axis=1), 1) * sphere_radius
    # float64 multiplication is much faster, and is exact as long as all sums stay below 2^53.
    dtype = np.float64 if norms.max() < 2**52 else np.int64
    queries = queries.astype(dtype)
    best_scores = np.full((len(queries), k), NO_SCORE)
    best_ids = np.zeros_like(best_scores)
    search_radii = np.full(len(queries), np.inf)
    n_computed = 0

    def to_distances(scores: np.ndarray, query_indices: np.ndarray) -> np.ndarray:
        return np.sqrt(np.maximum(2 - 2 * (scores / norms[query_indices, None]), 0))

    queue = [(0.0, 0, np.arange(len(queries)), np.zeros(len(queries)), np.inf)]
    while queue:
        min_dist, page_id, active, parent_dists, radius = heapq.heappop(queue)
        if min_dist > search_radii.max():
            break
        page = pages[page_id]
        in_range = parent_dists - radius <= search_radii[active]
        active = active[in_range]
        parent_dists = parent_dists[in_range]
        # Apply the triangle inequality to stored distances to prune entries before scoring them.
        lower_bounds = (
            np.abs(parent_dists[:, None] - page.parent_distances) - page.radii
        )
        is_candidate = (lower_bounds <= search_radii[active, None]) | (page_id == 0)
        active = active[is_candidate.any(axis=1)]
        entries = np.flatnonzero(is_candidate.any(axis=0))
        scores = (queries[active] @ page.vectors[entries].astype(dtype).T).astype(
            np.int64
        )
        targets = page.targets[entries]
        n_computed = n_computed + scores.size

        if not page.is_leaf:
            for child_id, child_radius, dists in zip(
                targets, page.radii[entries], to_distances(scores, active).T
            ):
                if (overlaps := dists - child_radius <= search_radii[active]).any():
                    item = (
                        dists[overlaps].min() - child_radius,
                        child_id,
                        active[overlaps],
                        dists[overlaps],
                        child_radius,
                    )
                    heapq.heappush(queue, item)
            continue
        if exclude_ids is not None:
            scores[exclude_ids[active, None] == targets] = NO_SCORE
        can_improve = (scores >= best_scores[active, -1:]).any(axis=1)
        active, scores = active[can_improve], scores[can_improve]
        ids = np.hstack([best_ids[active], np.broadcast_to(targets, scores.shape)])
        scores = np.hstack([best_scores[active], scores])
        order = np.lexsort((ids, ~scores))[:, :k]
        best_ids[active] = np.take_along_axis(ids, order, axis=1)
        best_scores[active] = np.take_along_axis(scores, order, axis=1)
        filled = active[best_scores[active, -1] != NO_SCORE]
        search_radii[filled] = (
            to_distances(best_scores[filled, -1:], filled)[:, 0] + _TOLERANCE
        )
    return Neighbours(best_ids, best_scores, n_computed)


def _split_into_clusters(
    points: np.ndarray, rows: np.ndarray, n_clusters: int
) -> list[np.ndarray]:
    """Recursively bisect rows along their axis of greatest spread into compact, balanced clusters."""
    if n_clusters == 1:
        return [rows]
    centred = points[rows] - points[rows].mean(axis=0)
    direction = centred[np.einsum("ij,ij->i", centred, centred).argmax()]
    for _ in range(3):
        direction = np.sign(centred @ direction) @ centred
    ordered = rows[np.argsort(centred @ direction, kind="stable")]
    n_left = n_clusters // 2
    split = len(rows) * n_left // n_clusters
    return _split_into_clusters(points, ordered[:split], n_left) + _split_into_clusters(
        points, ordered[split:], n_clusters - n_left
    )


def _find_medoid(points: np.ndarray, rows: np.ndarray) -> int:
    return rows[(points[rows] @ points[rows].mean(axis=0)).argmax()]
