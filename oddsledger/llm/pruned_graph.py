"""A robust-pruned directed graph index for one vector shard (Subramanya et al., NeurIPS 2019).

Points are inserted in batches of increasing size. A greedy search of the current graph finds each
point's candidate neighbours, and pruning drops candidates already covered by a closer, selected
neighbour. All searches in a batch advance in lockstep as vectorised array operations.

Edges connect vectors with similar direction and similar log norm, so a maximum inner product
search can make progress in both.
"""

from dataclasses import dataclass

import numpy as np

from oddsledger.llm import arrays

NO_NODE = -1

_BATCH_SIZE = 256
_EXPANDED_PER_STEP = 4
# A beam entry packs the negated score, the node id and an expanded flag into one integer that
# sorts best first. An empty entry sorts last and counts as expanded.
_EMPTY_ENTRY = np.iinfo(np.int64).max


@dataclass(frozen=True)
class GraphSettings:
    """Build settings: ``degree`` is the maximum out-degree and ``beam`` the search beam width.

    An ``alpha`` above 1 relaxes pruning: a candidate is dropped only if a selected neighbour is
    ``alpha`` times closer to it than the node is. This keeps long-range edges that shorten searches.
    """

    degree: int = 48
    beam: int = 64
    alpha: float = 1.2


def _encode_entries(scores: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    bits = np.negative(scores, dtype=np.float32).view(np.int32)
    sortable_bits = bits ^ (bits >> 31 & 0x7FFFFFFF)
    return sortable_bits.astype(np.int64) << 32 | nodes << 1


def _decode_nodes(entries: np.ndarray) -> np.ndarray:
    return np.where(entries == _EMPTY_ENTRY, NO_NODE, (entries & 0xFFFFFFFF) >> 1)


def _search_batch(
    points: np.ndarray,
    edges: np.ndarray,
    entry_points: np.ndarray,
    queries: np.ndarray,
    width: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each query's final beam and the expanded entries that were evicted from it."""
    query_indices = np.arange(len(queries))[:, None]
    visited = np.zeros((len(queries), len(points) + 1), bool)
    visited[:, entry_points] = visited[:, NO_NODE] = True
    beam = np.full((len(queries), width), _EMPTY_ENTRY)
    history = []
    candidates = _encode_entries(queries @ points[entry_points].T, entry_points)
    while True:
        beam = np.sort(np.hstack([beam, candidates]))[:, :width]
        unexpanded = (beam & 1) == 0
        expansion_rank = np.cumsum(unexpanded, axis=1)
        rows, cols = np.nonzero(unexpanded & (expansion_rank <= _EXPANDED_PER_STEP))
        if not len(rows):
            all_expanded = np.hstack(history)
            return beam, np.where(
                all_expanded > beam[:, -1:], all_expanded, _EMPTY_ENTRY
            )
        beam[rows, cols] |= 1
        expanded = np.full((len(queries), _EXPANDED_PER_STEP), _EMPTY_ENTRY)
        expanded[rows, expansion_rank[rows, cols] - 1] = beam[rows, cols]
        history.append(expanded)

        candidates = np.full(
            (_EXPANDED_PER_STEP, len(queries), edges.shape[1]), _EMPTY_ENTRY
        )
        for entries, nodes in zip(candidates, _decode_nodes(expanded).T):
            neighbours = edges[nodes]
            unvisited = (
                ~visited[query_indices, neighbours] & (nodes != NO_NODE)[:, None]
            )
            rows = np.nonzero(unvisited)[0]
            neighbours = neighbours[unvisited]
            visited[rows, neighbours] = True
            scores = np.einsum(
                "ij,ij->i", points.take(neighbours, 0), queries.take(rows, 0)
            )
            entries[unvisited] = _encode_entries(scores, neighbours)
        candidates = np.hstack(candidates)


def beam_search(
    points: np.ndarray,
    edges: np.ndarray,
    entry_points: np.ndarray,
    queries: np.ndarray,
    width: int,
) -> np.ndarray:
    """Return each query's approximate top ``width`` nodes by inner product.

    Results are sorted best first and padded with ``NO_NODE``.
    """
    batches = np.split(queries, range(_BATCH_SIZE, len(queries), _BATCH_SIZE))
    beams = [
        _search_batch(points, edges, entry_points, batch, width)[0] for batch in batches
    ]
    return _decode_nodes(np.vstack(beams))


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(1, keepdims=True)
    return (scaled / np.linalg.norm(scaled, axis=1, keepdims=True)).astype(np.float32)


def _swap_last_two_coordinates(points: np.ndarray) -> np.ndarray:
    return np.concatenate([points[..., :-2], points[..., :-3:-1]], axis=-1)


def augment_vectors(vectors: np.ndarray) -> np.ndarray:
    """Map vectors to direction and log norm, augmented so that dot products give distances.

    For output rows ``a`` and ``b``, ``a @ _swap_last_two_coordinates(b)`` is minus half their
    squared distance in direction and log norm.
    """
    directions = l2_normalize(vectors)
    log_norms = np.log(np.abs(vectors).max(1)) - np.log(np.abs(directions).max(1))
    coords = np.column_stack([directions, log_norms - np.median(log_norms)])
    extra_coords = -(coords**2).sum(1) / 2, np.ones(len(coords))
    return np.column_stack([coords, *extra_coords]).astype(np.float32)


def robust_prune(
    points: np.ndarray,
    nodes: np.ndarray,
    candidates: np.ndarray,
    degree: int,
    alpha: float,
) -> np.ndarray:
    """Select up to ``degree`` diverse neighbours per node, by distance between augmented points."""
    all_rows = np.arange(len(nodes))
    vectors = points[candidates]
    pairwise_dist = np.maximum(
        vectors @ -_swap_last_two_coordinates(vectors).transpose(0, 2, 1), 1e-12
    )
    node_dist = -np.einsum(
        "ijk,ik->ij", vectors, _swap_last_two_coordinates(points[nodes])
    )
    # A candidate's squared distance to the node over that to its closest selected neighbour.
    occlusion = np.where(candidates == NO_NODE, np.inf, 0).astype(np.float32)
    selected = np.full((len(nodes), degree), NO_NODE)
    count = np.zeros(len(nodes), int)
    # Prune strictly (alpha = 1) first, so a tight cluster cannot use up all its members' edges.
    for threshold in (1, alpha**2):
        while True:
            eligible_dist = np.where(occlusion < threshold, node_dist, np.inf)
            nearest = eligible_dist.argmin(1)
            rows = np.flatnonzero(
                (eligible_dist[all_rows, nearest] < np.inf) & (count < degree)
            )
            if not len(rows):
                break
            cols = nearest[rows]
            selected[rows, count[rows]] = candidates[rows, cols]
            count[rows] += 1
            occlusion[rows] = np.maximum(
                occlusion[rows], node_dist[rows] / pairwise_dist[rows, cols]
            )
            occlusion[rows, cols] = np.inf
    return selected


def _set_pruned_edges(
    points: np.ndarray,
    edges: np.ndarray,
    nodes: np.ndarray,
    candidates: np.ndarray,
    alpha: float,
) -> None:
    """Prune to two thirds of the maximum degree, leaving room for reverse edges."""
    degree = max(1, 2 * edges.shape[1] // 3)
    edges[nodes] = NO_NODE
    for start in range(0, len(nodes), _BATCH_SIZE):
        batch = slice(start, start + _BATCH_SIZE)
        pruned = robust_prune(points, nodes[batch], candidates[batch], degree, alpha)
        edges[nodes[batch], :degree] = pruned


def _add_reverse_edges(
    points: np.ndarray, edges: np.ndarray, new_nodes: np.ndarray, alpha: float
) -> None:
    """Add reverse edges from the new nodes' neighbours, pruning any over the maximum degree."""
    degree = edges.shape[1]
    rows, cols = np.nonzero(edges[new_nodes] != NO_NODE)
    order = np.argsort(edges[new_nodes[rows], cols], kind="stable")
    sources = new_nodes[rows][order]
    targets = edges[new_nodes[rows], cols][order]
    while len(targets):
        starts, lengths = arrays.find_runs(targets)
        nodes = targets[starts]
        target_rows = np.repeat(np.arange(len(starts)), lengths)
        slots = arrays.concat_ranges((edges[nodes] != NO_NODE).sum(1), lengths)
        fits = slots < degree + degree // 3 + 1
        candidates = np.pad(
            edges[nodes], [(0, 0), (0, degree // 3 + 1)], constant_values=NO_NODE
        )
        candidates[target_rows[fits], slots[fits]] = sources[fits]
        exceeds_degree = candidates[:, degree] != NO_NODE
        edges[nodes] = candidates[:, :degree]
        _set_pruned_edges(
            points, edges, nodes[exceeds_degree], candidates[exceeds_degree], alpha
        )
        sources, targets = sources[~fits], targets[~fits]


def _find_entry_points(edges: np.ndarray, root: int) -> np.ndarray:
    """Return ``root`` plus an entry point for each subgraph that pruning left unreachable."""
    visited = np.zeros(len(edges) + 1, bool)
    entry_points = [root]
    visited[NO_NODE] = True
    while True:
        frontier = entry_points[-1:]
        while len(frontier):
            visited[frontier] = True
            neighbours = np.unique(edges[frontier])
            frontier = neighbours[~visited[neighbours]]
        if visited.all():
            return np.array(entry_points)
        entry_points.append(int(visited.argmin()))


def build_graph(
    vectors: np.ndarray, settings: GraphSettings
) -> tuple[np.ndarray, np.ndarray]:
    """Build a graph over distinct vectors; return its edges and entry points that reach all nodes."""
    points = augment_vectors(vectors)
    medoid = int((points @ _swap_last_two_coordinates(points.mean(0))).argmax())
    pending = np.random.default_rng(0).permutation(
        np.delete(np.arange(len(points)), medoid)
    )
    edges = np.full((len(points), settings.degree), NO_NODE)
    num_inserted = 1
    while len(pending):
        new_nodes, pending = np.split(
            pending, [min(num_inserted // 4 + 1, _BATCH_SIZE)]
        )
        queries = _swap_last_two_coordinates(points[new_nodes])
        beam, evicted = _search_batch(
            points, edges, np.array([medoid]), queries, settings.beam
        )
        candidates = _decode_nodes(
            np.hstack([beam, np.sort(evicted)[:, : settings.beam // 4]])
        )
        _set_pruned_edges(points, edges, new_nodes, candidates, settings.alpha)
        _add_reverse_edges(points, edges, new_nodes, settings.alpha)
        num_inserted += len(new_nodes)
    return edges, _find_entry_points(edges, medoid)
