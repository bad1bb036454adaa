"""Weighted shingling, ProbMinHash signatures (Ertl 2020) and exact similarity.

The probability Jaccard similarity of two weight vectors is the sum, over their common elements i,
of ``1 / sum_j max(x_j / x_i, y_j / y_i)``. With equal weights it is the plain Jaccard similarity.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from deedstat.llm.arrays import (
    GOLDEN_GAMMA,
    sizes_to_offsets,
    mix64,
    run_starts,
    hash_to_range,
)
from deedstat.llm.words import NON_SPACE, ngram_hashes, split_words

_MAX_BURST = 256
_COLUMN_BATCH_SIZE = 512


@dataclass(frozen=True)
class Shingles:
    """Distinct shingles for a batch of texts, sorted per text. Each text's weights sum to 1."""

    hashes: np.ndarray
    weights: np.ndarray
    owners: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array | pa.ChunkedArray, size: int) -> "Shingles":
        """Build frequency-weighted shingles of ``size`` words. Shorter texts yield one shingle."""
        words = split_words(texts, NON_SPACE)
        padded = np.insert(words.hashes, np.repeat(words.bounds[1:], size), 0)
        counts = np.maximum(words.sizes - size + 1, 1)
        bounds = sizes_to_offsets(counts)
        owners = np.repeat(np.arange(len(texts)), counts)
        shifts = sizes_to_offsets(words.sizes + size) - bounds
        hashes = ngram_hashes(padded, size)[
            np.arange(bounds[-1]) + np.repeat(shifts[:-1], counts)
        ]
        for start, end in pairwise(bounds.tolist()):
            hashes[start:end].sort()
        starts = run_starts(hashes, owners)
        owners = owners[starts]
        weights = np.diff(starts, append=len(hashes)) / counts[owners]
        return cls(hashes[starts], weights, owners, np.searchsorted(starts, bounds))

    def signatures(self, registers: int) -> np.ndarray:
        """Return one signature per text. Registers match with probability equal to the similarity.

        Each shingle generates Poisson arrivals at random registers, at a rate equal to its weight,
        and each register keeps the earliest shingle. A shingle stops once its time exceeds that of
        every register for its text, so most shingles of a long text are sampled only once.
        """
        min_times = np.full((len(self.bounds) - 1) * registers, np.inf)
        signatures = np.zeros(len(min_times), np.uint64)
        keys = self.hashes
        rates = self.weights
        owners = self.owners
        elapsed, num_draws = np.zeros(len(keys)), 0
        while len(keys):
            batch_size = min(max(1, num_draws // 3), _MAX_BURST)
            steps = (
                np.arange(num_draws, num_draws + batch_size, dtype=np.uint64)
                * GOLDEN_GAMMA
            )
            draws = mix64(keys + steps[:, None])
            log_uniforms = np.log((draws.astype(np.uint32) + 0.5) / 2**32)
            times = elapsed - np.cumsum(log_uniforms, axis=0) / rates
            targets = owners * registers + hash_to_range(draws, registers)
            np.minimum.at(min_times, targets.ravel(), times.ravel())
            updated = np.flatnonzero(min_times[targets] == times)
            signatures[targets.ravel()[updated]] = keys[updated % len(keys)]
            active = np.flatnonzero(
                times[-1] < min_times.reshape(-1, registers).max(axis=1)[owners]
            )
            keys = keys[active]
            rates = rates[active]
            owners = owners[active]
            elapsed = times[-1][active]
            num_draws += batch_size
        return signatures.reshape(-1, registers)

    def similarity(self, i: int, j: int) -> float:
        """Return the exact probability Jaccard similarity of texts ``i`` and ``j``."""
        left, right = (
            slice(self.bounds[index], self.bounds[index + 1]) for index in (i, j)
        )
        _, left_indices, right_indices = np.intersect1d(
            self.hashes[left],
            self.hashes[right],
            assume_unique=True,
            return_indices=True,
        )
        x = self.weights[left][left_indices]
        y = self.weights[right][right_indices]
        # After sorting by x / y, the max is the y term up to each element and the x term after it.
        order = np.argsort(x / y)
        x, y = x[order], y[order]
        return float(
            np.sum(1 / ((1 - y.sum() + np.cumsum(y)) / y + (1 - np.cumsum(x)) / x))
        )

    def merge(self, labels: np.ndarray, threshold: float) -> np.ndarray:
        """Return the labels after merging clusters of texts with similarity at least ``threshold``.

        If two texts have fractions p and q of their weight on shared shingles, their similarity is
        at most ``1 / (1/p + 1/q - 1)``. Only pairs that pass this bound and are still in different
        clusters are compared.
        """
        labels, p = labels.copy(), self._overlaps()
        can_match = p * p.T > (threshold - 1e-3) * (p + p.T - p * p.T)
        candidates = np.triu(can_match & (labels[:, None] != labels))
        for i in np.flatnonzero(candidates.any(axis=1)):
            for j in np.flatnonzero(candidates[i] & (labels != labels[i])):
                if labels[j] != labels[i] and self.similarity(i, j) > threshold - 1e-9:
                    new_label, old_label = sorted([labels[i], labels[j]])
                    labels[labels == old_label] = new_label
        return labels

    def _overlaps(self) -> np.ndarray:
        """Return a matrix where ``[a, b]`` is text a's total weight on shingles shared with b."""
        order = np.argsort(self.hashes, kind="stable")
        starts = run_starts(self.hashes[order])
        doc_freqs = np.diff(starts, append=len(order))
        # Sort shingles by the first text containing them, so each batch touches few texts.
        shared = np.repeat(doc_freqs > 1, doc_freqs)
        first_owners = np.repeat(self.owners[order[starts]], doc_freqs)[shared]
        order = order[shared][np.argsort(first_owners, kind="stable")]
        offsets = np.append(run_starts(self.hashes[order]), len(order))
        overlaps = np.zeros((len(self.bounds) - 1,) * 2, np.float32)
        for batch_start in range(0, len(offsets) - 1, _COLUMN_BATCH_SIZE):
            bounds = offsets[batch_start : batch_start + _COLUMN_BATCH_SIZE + 1]
            entries = order[bounds[0] : bounds[-1]]
            texts, rows = np.unique(self.owners[entries], return_inverse=True)
            dense = np.zeros((len(texts), len(bounds) - 1), np.float32)
            dense[rows, np.repeat(range(dense.shape[1]), np.diff(bounds))] = (
                self.weights[entries]
            )
            overlaps[np.ix_(texts, texts)] += dense @ np.sign(dense).T
        return overlaps


def band_keys(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Hash each signature band into an LSH bucket key, returning one row per text."""
    salts = np.arange(signatures.shape[1], dtype=np.uint64) * GOLDEN_GAMMA
    return mix64(signatures + salts).reshape(len(signatures), num_bands, -1).sum(axis=2)
