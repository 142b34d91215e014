"""HNSW index for a single shard, with batched construction and search.

See Malkov and Yashunin, "Efficient and robust approximate nearest neighbor search using
Hierarchical Navigable Small World graphs" (2018). Vectors must have unit length and be in random
order, so each layer can simply be a prefix of the one below. A layer is a matrix with one node's
adjacency list per row, padded with -1.
"""

from __future__ import annotations

import numpy as np

# Edges added per new node, and the size ratio between layers. A node keeps up to twice as many.
DEGREE = 16
WIDTH = 2 * DEGREE
BATCH = 256


def layer_sizes(n_nodes: int) -> list[int]:
    """Return the number of nodes in each layer, from the single entry point down."""
    return [*layer_sizes(-(-n_nodes // DEGREE)), n_nodes] if n_nodes > 1 else [1]


def build(vectors: np.ndarray, beam: int = 32) -> list[np.ndarray]:
    """Build the layers top-down, copying the layer above and inserting the remaining nodes."""
    layers = [np.full((1, WIDTH), -1, np.int32)]
    for size in layer_sizes(len(vectors))[1:]:
        prev_size = len(layers[-1])
        layers.append(
            np.pad(layers[-1], ((0, size - prev_size), (0, 0)), constant_values=-1)
        )
        for start in range(prev_size, size, BATCH):
            _insert(layers, vectors, np.arange(start, min(start + BATCH, size)), beam)
    return layers


def search(
    layers: list[np.ndarray], vectors: np.ndarray, queries: np.ndarray, beam: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top ``beam`` nodes found for each query, nearest first, and their similarities."""
    entry_points = np.zeros(len(queries), np.int32)
    for layer in layers[1:-1]:
        entry_points = _search_layer(layer, vectors, queries, entry_points, 1)[0][:, 0]
    return _search_layer(layers[-1], vectors, queries, entry_points, beam)


def _search_layer(
    layer: np.ndarray,
    vectors: np.ndarray,
    queries: np.ndarray,
    entry_points: np.ndarray,
    beam: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Run best-first search on a layer. Each step expands one beam node per active query."""
    rows = np.arange(len(queries))
    nodes = np.full((len(rows), beam), -1, np.int32)
    scores = np.full(nodes.shape, -np.inf, vectors.dtype)
    nodes[:, 0], scores[:, :1] = entry_points, _similarities(
        vectors, entry_points[:, None], queries
    )
    unexpanded = nodes >= 0
    visited = np.zeros((len(rows), len(layer) + 1), bool)
    visited[rows, entry_points] = True

    while len(rows := rows[unexpanded[rows].any(axis=1)]):
        best = unexpanded[rows].argmax(axis=1)
        unexpanded[rows, best] = False
        neighbours = layer[nodes[rows, best]]
        neighbours[visited[rows[:, None], neighbours]] = -1
        visited[rows[:, None], neighbours] = True
        scores[rows], nodes[rows], unexpanded[rows] = _top_k(
            beam,
            np.hstack(
                [scores[rows], _similarities(vectors, neighbours, queries[rows])]
            ),
            np.hstack([nodes[rows], neighbours]),
            np.hstack([unexpanded[rows], neighbours >= 0]),
        )
    return nodes, scores


def _insert(
    layers: list[np.ndarray], vectors: np.ndarray, new_nodes: np.ndarray, beam: int
) -> None:
    """Insert a batch of nodes into the last layer, adding edges in both directions."""
    layer = layers[-1]
    nodes, scores = search(layers, vectors, vectors[new_nodes], beam)
    # Earlier nodes of the same batch are not reachable in the graph yet, so add them as candidates.
    is_earlier = np.tri(len(new_nodes), k=-1, dtype=bool)
    scores = np.hstack(
        [
            scores,
            np.where(is_earlier, vectors[new_nodes] @ vectors[new_nodes].T, -np.inf),
        ]
    )
    nodes = np.hstack([nodes, np.where(is_earlier, new_nodes, -1)])
    neighbours = layer[new_nodes, :DEGREE] = _select_diverse_neighbours(
        vectors, *_top_k(beam, scores, nodes), DEGREE
    )

    sources, columns = np.nonzero(neighbours >= 0)
    order = np.lexsort((columns, neighbours[sources, columns]))
    sources, edge_targets = (
        new_nodes[sources[order]],
        neighbours[sources, columns][order],
    )
    targets, group_starts, rows = np.unique(
        edge_targets, return_index=True, return_inverse=True
    )
    rank_in_group = np.arange(len(edge_targets)) - group_starts[rows]
    reverse_edges = np.full((len(targets), len(new_nodes)), -1, np.int32)
    reverse_edges[rows, rank_in_group] = sources
    candidates = -np.sort(
        -np.hstack([layer[targets], reverse_edges[:, :DEGREE]]), axis=1
    )
    layer[targets] = candidates[:, :WIDTH]

    overflow_rows = np.flatnonzero(candidates[:, WIDTH] >= 0)
    for start in range(0, len(overflow_rows), BATCH):
        batch = overflow_rows[start : start + BATCH]
        scores = _similarities(vectors, candidates[batch], vectors[targets[batch]])
        ranked = _top_k(candidates.shape[1], scores, candidates[batch])
        layer[targets[batch]] = _select_diverse_neighbours(vectors, *ranked, WIDTH)


def _select_diverse_neighbours(
    vectors: np.ndarray, scores: np.ndarray, candidates: np.ndarray, count: int
) -> np.ndarray:
    """Select ``count`` neighbours from ranked candidates using the HNSW diversity heuristic.

    Candidates that are closer to the node than to any already selected neighbour are preferred.
    This preserves the edges that lead out of a dense cluster.
    """
    candidate_vectors = vectors[candidates]
    dominates = (
        candidate_vectors @ candidate_vectors.transpose(0, 2, 1) >= scores[:, None, :]
    )
    is_pruned = candidates < 0
    for column in range(candidates.shape[1] - 1):
        remaining = slice(column + 1, None)
        is_pruned[:, remaining] |= (
            dominates[:, column, remaining] & ~is_pruned[:, column, None]
        )
    return np.take_along_axis(
        candidates, np.argsort(is_pruned, axis=1, kind="stable")[:, :count], 1
    )


def _similarities(
    vectors: np.ndarray, nodes: np.ndarray, queries: np.ndarray
) -> np.ndarray:
    """Return the inner products of each query with its row of nodes, and -inf for padding."""
    return np.where(
        nodes >= 0, (vectors[nodes] @ queries[:, :, None])[:, :, 0], -np.inf
    )


def _top_k(count: int, scores: np.ndarray, *arrays: np.ndarray) -> list[np.ndarray]:
    """Return the top ``count`` scores of each row and the corresponding entries of ``arrays``."""
    order = np.argsort(-scores, axis=1, kind="stable")[:, :count]
    order += np.arange(0, scores.size, scores.shape[1])[:, None]
    return [matrix.take(order) for matrix in (scores, *arrays)]
