"""Align two tokenizations of the same bytes by diagonal run skipping.

In a matrix with A's tokens as rows and B's as columns, the overlapping pairs form an alignment path
that follows a diagonal while both sides' end offsets match. A cursor compares the two offset arrays
at its current shift, doubling the window each time, so it skips a one-to-one run in a logarithmic
number of steps. On a mismatch it advances the lagging side, which changes the shift by one. Only
these off-diagonal steps are recorded; the rest of the path is derived from them.

Every offset in a window is compared, since the last ones could match again by chance.
"""

import numpy as np

from deedstat.llm.arrays import sizes_to_offsets

# Cursors start this many tokens apart and advance together as vectorized lanes.
LANE_TOKENS = 128
FIRST_WINDOW = 2


def overlapping_tokens(
    a_ends: np.ndarray, b_ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices in A and B of all overlapping token pairs, in order.

    Both arrays of byte offsets must be strictly increasing and end with the same value.
    """
    a_pair_counts = np.ones(len(a_ends), np.int64)
    b_pair_counts = np.ones(len(b_ends), np.int64)
    a = np.arange(0, len(a_ends), LANE_TOKENS)
    shift = np.searchsorted(b_ends, np.append(0, a_ends)[a], "right") - a
    stop = np.minimum(a + LANE_TOKENS, len(a_ends))
    window = np.full(len(a), FIRST_WINDOW)
    while len(a):
        width = np.minimum(window, stop - a)
        run_length = _equal_ends(a_ends, b_ends, a, shift, width)
        a += run_length
        window = np.where(run_length == width, 2 * window, FIRST_WINDOW)

        mismatched = np.flatnonzero(run_length < width)
        row = a[mismatched]
        col = a[mismatched] + shift[mismatched]
        a_lags = (a_ends[row] < b_ends[col]).astype(np.int64)
        a_pair_counts[row] += 1 - a_lags
        np.add.at(b_pair_counts, col, a_lags)
        a[mismatched] += a_lags
        shift[mismatched] += 1 - 2 * a_lags
        if not (active := a < stop).all():
            a = a[active]
            shift = shift[active]
            stop = stop[active]
            window = window[active]
    return np.repeat(np.arange(len(a_ends)), a_pair_counts), np.repeat(
        np.arange(len(b_ends)), b_pair_counts
    )


def _equal_ends(
    a_ends: np.ndarray,
    b_ends: np.ndarray,
    a: np.ndarray,
    shift: np.ndarray,
    width: np.ndarray,
) -> np.ndarray:
    """Count the leading end offsets that match on each cursor's diagonal, up to ``width``."""
    offsets = sizes_to_offsets(width)
    rows = np.arange(offsets[-1]) + np.repeat(a - offsets[:-1], width)
    is_mismatch = a_ends[rows] != b_ends.take(
        rows + np.repeat(shift, width), mode="clip"
    )
    mismatch_idx = np.append(np.flatnonzero(is_mismatch), offsets[-1])
    return np.minimum(
        mismatch_idx[sizes_to_offsets(is_mismatch)[offsets[:-1]]] - offsets[:-1], width
    )
