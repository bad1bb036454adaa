"""Exact nearest-neighbour search of integer points against a codebook, using cached grid cells.

Space is partitioned into hypercube cells. An entry is *dominated* in a cell if its minimum distance
to the cell exceeds another entry's maximum distance: it cannot be nearest to any point in the cell,
even in a tie. The remaining candidates are cached per cell, and exact distances are computed only
for them.

Small cells leave fewer candidates, while large cells have a higher cache hit rate. Low-dimensional
or clustered data gets both benefits; with uniform high-dimensional data, only near-duplicates hit
the cache. Building a cell therefore has to be cheap. One matrix product prunes the entries that are
dominated across the cell's bounding sphere, and exact cell bounds are computed for the rest.
"""

import numpy as np

from deedstat.llm.arrays import run_starts

MAX_CELLS = 2**16
POINTS_AT_ONCE = 256
# Tolerance relative to the summed squared norms, well above any floating-point rounding error.
_ROUNDING = 1e-9


class CellCache:
    """Candidate cache for one codebook. ``cells_built`` and ``distances`` count the work done."""

    def __init__(self, entries: np.ndarray, cell_width: int):
        self.entries = entries
        self.cell_width = cell_width
        self.cells_built = self.distances = 0
        self._contenders: dict[bytes, bytes] = {}

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index and squared distance of each point's nearest entry.

        Ties are broken by the lowest index.
        """
        starts = range(0, len(points), POINTS_AT_ONCE)
        results = [
            self._nearest(points[start : start + POINTS_AT_ONCE]) for start in starts
        ]
        return tuple(map(np.concatenate, zip(*results)))

    def _nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        exact = self._exact_type(points)
        rows, candidates = _nonzero_2d(self._look_up(points // self.cell_width, exact))
        diffs = points.astype(exact).take(rows, 0) - self.entries.astype(exact).take(
            candidates, 0
        )
        distances = _squared_norms(diffs)
        self.distances += len(distances)
        min_distances = np.minimum.reduceat(distances, run_starts(rows))
        nearest_idx = np.flatnonzero(distances == min_distances[rows])
        return candidates[nearest_idx[run_starts(rows[nearest_idx])]], min_distances

    def _look_up(self, cells: np.ndarray, exact: type) -> np.ndarray:
        """Return each cell's mask of non-dominated entries, computing it on a cache miss."""
        if len(self._contenders) > MAX_CELLS:
            self._contenders.clear()
        keys = _rows_to_bytes(cells)
        misses = {
            key: row for row, key in enumerate(keys) if key not in self._contenders
        }
        if misses:
            masks = np.packbits(
                self._undominated(cells[list(misses.values())], exact), axis=1
            )
            self._contenders.update(zip(misses, _rows_to_bytes(masks)))
            self.cells_built += len(misses)
        packed = np.frombuffer(b"".join(map(self._contenders.get, keys)), np.uint8)
        return np.unpackbits(packed.reshape(len(keys), -1), 1, len(self.entries)).view(
            bool
        )

    def _undominated(self, cells: np.ndarray, exact: type) -> np.ndarray:
        """Flag entries whose minimum distance to a cell is at most the lowest maximum distance."""
        mask = self._near_centres(cells)
        rows, candidates = _nonzero_2d(mask)
        corners = cells.astype(exact) * self.cell_width
        lower_diffs = corners.take(rows, 0) - self.entries.astype(exact).take(
            candidates, 0
        )
        upper_diffs = 1 - self.cell_width - lower_diffs
        min_distances = _squared_norms(np.maximum(lower_diffs, upper_diffs).clip(0))
        upper_bounds = np.minimum.reduceat(
            _squared_norms(np.minimum(lower_diffs, upper_diffs)), run_starts(rows)
        )
        mask[rows, candidates] = min_distances <= upper_bounds[rows]
        return mask

    def _near_centres(self, cells: np.ndarray) -> np.ndarray:
        """Flag entries at most one diagonal farther from a cell's centre than its nearest entry."""
        centres = (cells + 0.5) * self.cell_width - 0.5
        entries = self.entries.astype(float)
        centre_sq_norms = _squared_norms(centres)
        entry_sq_norms = _squared_norms(entries)
        # Squared distances, omitting the centre's squared norm.
        partial_distances = centres @ (-2 * entries.T)
        partial_distances += entry_sq_norms
        tolerance = _ROUNDING * (
            centre_sq_norms + entry_sq_norms.max() + self.cell_width**2
        )
        diagonal = (self.cell_width - 1) * cells.shape[1] ** 0.5
        radius = (
            np.sqrt(partial_distances.min(axis=1) + centre_sq_norms + tolerance)
            + diagonal
        )
        return partial_distances <= (radius**2 - centre_sq_norms + tolerance)[:, None]

    def _exact_type(self, points: np.ndarray) -> type:
        """Return the narrowest integer dtype that holds all squared distances without overflow."""
        max_abs = max(
            max(int(array.max()), -int(array.min())) for array in (points, self.entries)
        )
        bound = points.shape[1] * (2 * max_abs + self.cell_width) ** 2
        return np.int32 if bound < 2**31 else np.int64 if bound < 2**63 else object


def _nonzero_2d(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Compute ``np.nonzero`` of a matrix via flat indices, which is several times faster."""
    flat_idx = np.flatnonzero(mask)
    rows = flat_idx // mask.shape[1]
    return rows, flat_idx - rows * mask.shape[1]


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", vectors, vectors)


def _rows_to_bytes(matrix: np.ndarray) -> list[bytes]:
    return np.ascontiguousarray(matrix).view(f"V{matrix[0].nbytes}").ravel().tolist()
