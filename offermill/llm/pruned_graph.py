"""Directed proximity graph for a single bounded-size shard (Vamana: Subramanya et al., 2019).

Points are inserted in batches. Greedy search finds candidate neighbors for each point, and robust
pruning drops those already covered by a selected neighbor. Each step is vectorized across searches.
"""

from functools import cached_property

import numpy as np

# Number of entry points per search, and maximum number of searches per batch.
N_ENTRY_POINTS = 32
BATCH_SIZE = 128

# Per-batch memory limits: working arrays scale with beam width and visited flags with shard size.
_BEAM_SLOTS = 2**14
_MAX_VISITED_FLAGS = 2**25


class PrunedGraph:
    """Distinct points and their out-edges. Index ``len(points)`` is the sentinel for no point.

    Search and candidate ranking use inner product. Pruning uses distances between L2-normalized
    vectors, because with raw distances a single low-norm vector would prune all other candidates.
    """

    def __init__(self, points: np.ndarray, edges: np.ndarray):
        self.none = len(points)
        self._points = np.pad(points, ((0, 1), (0, 0)))
        self._edges = np.pad(edges, ((0, 1), (0, 0)), constant_values=self.none)

    @cached_property
    def _directions(self) -> np.ndarray:
        return np.pad(_l2_normalize(self._points[:-1]), ((0, 1), (0, 0)))

    @classmethod
    def link(
        cls, points: np.ndarray, degree: int, beam: int, alpha: float
    ) -> np.ndarray:
        """Build adjacency lists for randomly ordered points, with up to ``degree`` pruned edges.

        Each point also links to the next, so searches cannot get stuck in near-duplicate clusters.
        """
        graph = cls(points, np.full((len(points), 2 * degree), len(points), np.int32))
        start = 1
        while start < len(points):
            stop = min(start + min(start, BATCH_SIZE), len(points))
            graph._insert(np.arange(start, stop), degree, beam, alpha)
            start = stop
        graph._shrink(
            np.flatnonzero(graph._edges[:, degree] != graph.none), degree, alpha
        )
        ring_edges = np.roll(np.arange(len(points), dtype=np.int32), -1)
        return np.column_stack([ring_edges, graph._edges[:-1, :degree]])

    def nearest(self, queries: np.ndarray, beam: int) -> np.ndarray:
        """Return the top ``beam`` approximate nearest neighbors for each query, best first."""
        batch_size = max(
            min(BATCH_SIZE, _BEAM_SLOTS // beam, _MAX_VISITED_FLAGS // self.none), 1
        )
        batches = np.split(
            _l2_normalize(queries), range(batch_size, len(queries), batch_size)
        )
        return np.vstack([self._search(batch, beam, self.none)[0] for batch in batches])

    def _search(
        self, queries: np.ndarray, beam: int, n_inserted: int
    ) -> tuple[np.ndarray, ...]:
        """Run beam search, expanding each beam's best unexpanded nodes until none remain.

        Returns the final beams and all nodes expanded during the search.
        """
        is_visited = np.zeros((len(queries), self.none + 1), bool)
        is_visited[:, self.none] = True
        nodes = np.full((len(queries), beam), self.none, np.int32)
        scores = np.full(nodes.shape, -np.inf)
        is_pending = np.zeros(nodes.shape, bool)
        active = np.arange(len(queries))
        history = []
        n_to_expand = max(beam // 16, 2)
        candidates = np.tile(
            np.arange(min(n_inserted, N_ENTRY_POINTS), dtype=np.int32),
            (len(queries), 1),
        )
        while len(active):
            candidates.sort(axis=1)
            is_new = ~is_visited[active[:, None], candidates]
            is_new[:, 1:] &= candidates[:, 1:] != candidates[:, :-1]
            new_nodes = np.sort(np.where(is_new, candidates, self.none))[
                :, : is_new.sum(axis=1).max()
            ]
            is_visited[active[:, None], new_nodes] = True
            updates = (
                new_nodes,
                self._products(queries[active], new_nodes),
                new_nodes != self.none,
            )

            top_k = np.argsort(-np.hstack([scores[active], updates[1]]), axis=1)[
                :, :beam
            ]
            for state, update in zip((nodes, scores, is_pending), updates):
                state[active] = np.take_along_axis(
                    np.hstack([state[active], update]), top_k, axis=1
                )

            active = active[is_pending[active].any(axis=1)]
            top_pending = np.argsort(~is_pending[active], axis=1, kind="stable")[
                :, :n_to_expand
            ]
            slots = (active[:, None], top_pending)
            expanded = np.full_like(nodes[:, :n_to_expand], self.none)
            expanded[active] = np.where(is_pending[slots], nodes[slots], self.none)
            is_pending[slots] = False
            history.append(expanded)
            candidates = np.hstack(list(self._edges[expanded[active].T]))
        return nodes, np.hstack(history)

    def _insert(
        self, new_nodes: np.ndarray, degree: int, beam: int, alpha: float
    ) -> None:
        """Link new nodes to previously inserted ones, adding reverse edges where slots are free."""
        _, expanded = self._search(self._directions[new_nodes], beam, new_nodes[0])
        self._edges[new_nodes, :degree] = neighbors = self._pruned(
            new_nodes, expanded, degree, alpha
        )

        order = np.argsort(neighbors.ravel(), kind="stable")[
            : (neighbors != self.none).sum()
        ]
        sources = new_nodes[order // degree]
        targets = neighbors.ravel()[order]
        slots = np.arange(len(targets)) - np.searchsorted(targets, targets)
        slots += (self._edges[targets] != self.none).sum(axis=1)
        in_bounds = slots < 2 * degree
        self._edges[targets[in_bounds], slots[in_bounds]] = sources[in_bounds]
        self._shrink(np.unique(targets[2 * slots >= 3 * degree]), degree, alpha)

    def _shrink(self, overfull_nodes: np.ndarray, degree: int, alpha: float) -> None:
        for start in range(0, len(overfull_nodes), BATCH_SIZE):
            batch = overfull_nodes[start : start + BATCH_SIZE]
            neighbors = self._pruned(batch, self._edges[batch], degree, alpha)
            self._edges[batch] = np.hstack(
                [neighbors, np.full_like(neighbors, self.none)]
            )

    def _pruned(
        self, nodes: np.ndarray, candidates: np.ndarray, degree: int, alpha: float
    ) -> np.ndarray:
        """Select up to ``degree`` of each node's best candidates using robust pruning.

        A candidate is dropped if a selected neighbor is ``alpha`` times closer to it than the node
        is. Candidates closer to the node than to any selected neighbor take priority, which
        preserves long-range edges.
        """
        scores = self._products(self._directions[nodes], candidates)
        order = np.argsort(-scores, axis=1)[:, : np.isfinite(scores).sum(axis=1).max()]
        candidates = np.take_along_axis(candidates, order, axis=1)
        # For unit vectors, one minus the inner product is half the squared Euclidean distance.
        unit_vectors = self._directions[candidates]
        pairwise_distances = 1 - unit_vectors @ unit_vectors.transpose(0, 2, 1)
        distances = np.maximum(
            1 - (unit_vectors @ self._directions[nodes, :, None])[..., 0], 0
        )

        rows = np.arange(len(nodes))
        selected = np.full((len(nodes), degree), self.none, np.int32)
        dist_to_selected = np.where(candidates == self.none, 0, np.inf)
        for slot in range(degree):
            priority = (dist_to_selected > distances).astype(np.int8) + (
                alpha**2 * dist_to_selected > distances
            )
            best = priority.argmax(axis=1)
            selected[:, slot] = np.where(
                priority[rows, best], candidates[rows, best], self.none
            )
            dist_to_selected = np.minimum(
                dist_to_selected, pairwise_distances[rows, best]
            )
            dist_to_selected[rows, best] = 0
        return selected

    def _products(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        """Return each query's inner products with its row of ``nodes``; sentinels score -inf."""
        products = [
            self._points.take(row, axis=0) @ query for row, query in zip(nodes, queries)
        ]
        return np.where(nodes == self.none, -np.inf, products)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
