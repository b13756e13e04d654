"""Branch-and-bound top-k search over one size-bounded shard (BOND: de Vries et al., 2002)."""

from collections.abc import Sequence

import numpy as np

# Inclusive (min, max) score range.
type Window = tuple[int, int]

UNBOUNDED_SCORE_WINDOW: Window = (-(2**63), 2**63 - 1)

DIMENSIONS_PER_STEP = 8

# Above this fraction of candidate rows, scanning whole columns is faster than gathering rows.
_DENSE_THRESHOLD = 0.2


class ColumnScan:
    """Integer vectors stored in column-major order, with the min and max of each dimension."""

    def __init__(self, vectors: np.ndarray):
        self._extremes = np.stack([vectors.min(axis=0), vectors.max(axis=0)])
        self._magnitudes = np.abs(self._extremes, dtype=float).max(axis=0)
        self._columns = np.ascontiguousarray(
            vectors.T, _select_int_dtype(self._magnitudes.max())
        )
        self.n_read = 0

    def best_in_windows(
        self,
        anchor: np.ndarray,
        is_candidate: np.ndarray,
        windows: Sequence[Window],
        k: int,
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return the row indices and inner products of the top ``k`` candidates in each window.

        Dimensions are scanned in descending order of the anchor's absolute values. The minimum and
        maximum contributions of the remaining dimensions bound each candidate's score, and those
        that can no longer reach any window's top ``k`` are pruned. Ties go to the lower row index.
        """
        if (bound := np.abs(anchor, dtype=float) @ self._magnitudes) >= 2.0**62:
            raise OverflowError("the vectors are too large for 64-bit inner products")
        unread_dims = np.argsort(-np.abs(anchor), kind="stable")[
            : np.count_nonzero(anchor)
        ]
        weights = anchor.astype(
            _select_int_dtype(max(bound, np.abs(anchor, dtype=float).max()))
        )
        contributions = np.sort(anchor * self._extremes, axis=0)
        rows = np.flatnonzero(is_candidate)
        scores = np.zeros(len(rows), np.int64)
        while len(unread_dims) and len(rows):
            dims = unread_dims[:DIMENSIONS_PER_STEP]
            unread_dims = unread_dims[DIMENSIONS_PER_STEP:]
            scores += self._products(weights[dims], dims, rows)
            min_gain, max_gain = contributions[:, unread_dims].sum(axis=1).tolist()
            if _may_prune(scores, min_gain, max_gain, windows):
                candidates = np.flatnonzero(
                    _candidate_mask(scores, min_gain, max_gain, windows, k)
                )
                rows, scores = rows[candidates], scores[candidates]

        sort_order = np.argsort(-scores, kind="stable")
        rows, scores = rows[sort_order], scores[sort_order]
        top_k = (
            np.flatnonzero((scores >= low) & (scores <= high))[:k]
            for low, high in windows
        )
        return [(rows[indices], scores[indices]) for indices in top_k]

    def _products(
        self, weights: np.ndarray, dims: np.ndarray, rows: np.ndarray
    ) -> np.ndarray:
        is_dense = len(rows) > _DENSE_THRESHOLD * self._columns.shape[1]
        values = self._columns[dims] if is_dense else self._columns[dims[:, None], rows]
        self.n_read += values.size
        sums = np.einsum("d,dn->n", weights, values)
        return sums.take(rows) if is_dense else sums


def _may_prune(
    scores: np.ndarray, min_gain: int, max_gain: int, windows: Sequence[Window]
) -> bool:
    """Return False if the min and max partial scores show that a window still needs every row."""
    min_upper = int(scores.min()) + max_gain
    max_lower = int(scores.max()) + min_gain
    return all(
        min_upper < max(low, max_lower) or max_lower > high for low, high in windows
    )


def _candidate_mask(
    scores: np.ndarray, min_gain: int, max_gain: int, windows: Sequence[Window], k: int
) -> np.ndarray:
    """Return a mask of the rows that can still reach the top ``k`` of any window.

    Each partial score will change by between ``min_gain`` and ``max_gain``.
    """
    mask = np.zeros(len(scores), bool)
    for low, high in windows:
        # The k-th highest score guaranteed to end up in the window tightens its lower bound.
        if high - low >= max_gain - min_gain:
            in_window = scores[(scores >= low - min_gain) & (scores <= high - max_gain)]
            low = (
                int(np.partition(in_window, -k)[-k]) + min_gain
                if len(in_window) >= k
                else low
            )
        mask |= (scores >= low - max_gain) & (scores <= high - min_gain)
    return mask


def _select_int_dtype(magnitude: float) -> type:
    return np.int32 if magnitude < 2**30 else np.int64
