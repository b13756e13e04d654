"""A KD-tree for maximum inner product search over one bounded shard of integer vectors."""

from heapq import heappop, heappush

import numpy as np

# Ranking key (score, -id): greater is better, so ties go to the smaller id.
type Standing = tuple[int, int]


class KdTree:
    """Splits points at the median of their widest dimension, with a tight bounding box per node."""

    def __init__(self, ids: np.ndarray, points: np.ndarray, leaf_size: int = 128):
        self._boxes: list[np.ndarray] = []
        self._first_ids: list[int] = []
        self._children: dict[int, tuple[list[int], np.ndarray]] = {}
        self._leaves: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        self._grow(ids, points, leaf_size)

    def search(
        self,
        query: np.ndarray,
        k: int,
        excluded_id: int | None,
        floor: Standing | None = None,
    ) -> list[Standing]:
        """Return the top ``k`` points ranked above ``floor``, best first.

        Nodes are visited in descending order of their bounding box's maximum score. The search
        stops when that bound cannot beat the current k-th result, or the floor from another shard.
        """
        box_weights = np.concatenate([np.minimum(query, 0), np.maximum(query, 0)])
        floor = floor or (np.iinfo(np.int64).min, 0)
        top_k: list[Standing] = []
        frontier = [(-int(self._boxes[0] @ box_weights), self._first_ids[0], 0)]
        while frontier:
            neg_bound, min_id, node = heappop(frontier)
            if (-neg_bound, -min_id) <= floor:
                break
            if node in self._children:
                children, boxes = self._children[node]
                for child, bound in zip(children, (boxes @ box_weights).tolist()):
                    heappush(frontier, (-bound, self._first_ids[child], child))
                continue
            ids, points = self._leaves[node]
            scores = points @ query
            candidates = np.flatnonzero(scores >= floor[0])
            for score, point_id in zip(
                scores[candidates].tolist(), ids[candidates].tolist()
            ):
                if point_id != excluded_id and (score, -point_id) > floor:
                    top_k.append((score, -point_id))
            if len(candidates) and len(top_k) >= k:
                top_k = sorted(top_k, reverse=True)[:k]
                floor = top_k[-1]
        return sorted(top_k, reverse=True)

    def _grow(self, ids: np.ndarray, points: np.ndarray, leaf_size: int) -> int:
        node = len(self._boxes)
        low = points.min(axis=0)
        high = points.max(axis=0)
        self._boxes.append(np.concatenate([low, high]))
        self._first_ids.append(int(ids.min()))
        if len(ids) <= leaf_size:
            self._leaves[node] = ids, points
            return node
        # Break ties by id, so that a search among many duplicate points visits only the first leaf.
        halves = np.array_split(np.lexsort((ids, points[:, np.argmax(high - low)])), 2)
        children = [self._grow(ids[half], points[half], leaf_size) for half in halves]
        self._children[node] = children, np.stack(
            [self._boxes[child] for child in children]
        )
        return node
