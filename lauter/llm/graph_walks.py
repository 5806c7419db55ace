"""NumPy routines for the nearest-neighbour graph of a single shard: candidate ranking and greedy search.

Nodes are the rows of ``vectors``, and similarity is measured by inner product (larger is nearer).
"""

import numpy as np

from lauter.llm.batches import segment_ids

# Number of top-scoring open nodes expanded per query in each search step.
_STRIDE = 8


def pad_segments(
    values: np.ndarray, bounds: np.ndarray, fill_values: np.ndarray
) -> np.ndarray:
    """Build a matrix with one row per segment of ``values``, padded with that row's fill value."""
    row_ids = segment_ids(bounds)
    matrix = np.repeat(fill_values[:, None], max(1, np.diff(bounds).max()), axis=1)
    matrix[row_ids, np.arange(bounds[0], bounds[-1]) - bounds[row_ids]] = values[
        bounds[0] : bounds[-1]
    ]
    return matrix


def nearest_candidates(
    vectors: np.ndarray, nodes: np.ndarray, candidates: np.ndarray, k: int
) -> np.ndarray:
    """Return each node's ``k`` nearest distinct candidates. The node itself is used only to pad a shorter list."""
    candidates = np.sort(candidates, axis=1)
    candidates = np.where(
        _first_occurrence_mask(candidates), candidates, nodes[:, None]
    )
    scores = np.array(
        [vectors[row] @ vectors[node] for node, row in zip(nodes, candidates)]
    )
    scores[candidates == nodes[:, None]] = -np.inf
    return np.take_along_axis(
        candidates, np.argpartition(-scores, k - 1, axis=1)[:, :k], axis=1
    )


def select_entry_points(adjacency: np.ndarray, at_least: int) -> np.ndarray:
    """Select entry points that cover every node within one hop, so even isolated clusters are reachable."""
    entry_points = []
    covered = np.zeros(len(adjacency), bool)
    for node in range(len(adjacency)):
        if node < at_least or not covered[node]:
            entry_points.append(node)
            covered[adjacency[node]] = True
    return np.array(entry_points)


def greedy_search(
    vectors: np.ndarray,
    adjacency: np.ndarray,
    entry_points: np.ndarray,
    queries: np.ndarray,
    beam_width: int,
) -> np.ndarray:
    """Return the best ``beam_width`` nodes found by beam search for each query, or all nodes if there are fewer.

    The search starts from the best ``entry_points``. It repeatedly expands the top nodes in the beam and retains the
    best nodes visited so far, stopping once every node in the beam has been expanded.
    """
    rows = np.arange(len(queries))[:, None]
    visited = np.zeros((len(queries), len(vectors)), bool)
    visited[:, entry_points] = True
    beam = np.tile(entry_points, (len(queries), 1))
    scores = queries @ vectors[entry_points].T
    is_open = np.ones(beam.shape, bool)
    while True:
        top_indices = np.argsort(-scores, axis=1, kind="stable")[
            :, : min(beam_width, len(entry_points))
        ]
        beam = beam[rows, top_indices]
        scores = scores[rows, top_indices]
        is_open = is_open[rows, top_indices]
        if not is_open.any():
            return beam
        expanded = np.argsort(~is_open, axis=1, kind="stable")[:, :_STRIDE]
        is_open[rows, expanded] = False

        neighbours = np.sort(
            adjacency[beam[rows, expanded]].reshape(len(queries), -1), axis=1
        )
        is_new = _first_occurrence_mask(neighbours) & ~visited[rows, neighbours]
        visited[rows, neighbours] = True
        new_scores = np.full(neighbours.shape, -np.inf)
        new_scores[is_new] = np.concatenate(
            [
                vectors[row[mask]] @ query
                for row, mask, query in zip(neighbours, is_new, queries)
            ]
        )
        beam = np.hstack([beam, neighbours])
        scores = np.hstack([scores, new_scores])
        is_open = np.hstack([is_open, is_new])


def exact_top_k(
    vectors: np.ndarray, queries: np.ndarray, candidates: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each query's top ``k`` candidates and their scores, breaking ties by lowest node index.

    Products are summed sequentially so that scores do not depend on a library's floating-point summation order.
    """
    scores = np.empty(candidates.shape)
    for row, query in enumerate(queries):
        scores[row] = np.cumsum(vectors[candidates[row]] * query, axis=1)[:, -1]
    order = np.lexsort((candidates, -scores), axis=1)[:, :k]
    return np.take_along_axis(candidates, order, axis=1), np.take_along_axis(
        scores, order, axis=1
    )


def _first_occurrence_mask(sorted_rows: np.ndarray) -> np.ndarray:
    return np.diff(sorted_rows, axis=1, prepend=-1) != 0
