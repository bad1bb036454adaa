"""Log-frequency Bloom filter (Talbot and Osborne 2007).

A count ``c`` is quantised to the level ``1 + floor(log(c) / log(base))`` and stored as the events
``(key, 1) .. (key, level)``. A lookup probes successive levels until an event is absent. Levels are
therefore never underestimated, and overestimating by ``d`` takes ``d`` consecutive false positives.

The filter is blocked: all bits of an event fall in one cache-line-sized block (Putze, Sanders and
Singler 2007). Filters are far larger than the CPU cache, so this limits a probe to one cache miss.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from numpy.typing import ArrayLike

from deedstat.llm.arrays import GOLDEN_GAMMA, mix64, hash_to_range

_BLOCK_SIZE_BYTES = 64
# Each 64-bit hash provides seven 9-bit positions within a block.
_PLACE_BITS, _PLACES_PER_DRAW = 9, 7
# Small enough that a batch's blocks stay in the CPU cache while their bits are read.
_KEY_BATCH_SIZE = 4096


@dataclass(frozen=True)
class LogBloomConfig:
    """Bloom filter parameters. The defaults give a false positive rate of about 1% per probe."""

    base: float = 2.0
    bits_per_event: int = 10
    hashes: int = 5

    def quantise(self, counts: np.ndarray) -> np.ndarray:
        """Convert positive counts to log-scale levels."""
        return 1 + np.floor(np.log(counts) / np.log(self.base) + 1e-12).astype(np.int64)

    def expected_counts(self, levels: np.ndarray) -> np.ndarray:
        """Return the midpoint of each level's count range, or 0 for level 0."""
        min_counts = np.ceil(self.base ** np.arange(levels.max(initial=0) + 1) - 1e-9)
        return np.append(
            0.0, np.maximum(min_counts[:-1], (min_counts[:-1] + min_counts[1:] - 1) / 2)
        )[levels]

    def build(self, keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Build a filter sized for the given distinct keys and return its packed bytes."""
        levels = self.quantise(counts)
        size_bytes = _BLOCK_SIZE_BYTES * (
            1 + int(levels.sum()) * self.bits_per_event // (8 * _BLOCK_SIZE_BYTES)
        )
        bits = np.zeros(8 * size_bytes, bool)
        for level in range(1, levels.max(initial=0) + 1):
            keys = keys[levels >= level]
            levels = levels[levels >= level]
            for byte_idx, bit_idx in self._places(keys, level, 0, size_bytes):
                bits[8 * byte_idx + bit_idx] = True
        return np.packbits(bits, bitorder="little")

    def probe(
        self,
        keys: np.ndarray,
        buffer: np.ndarray,
        starts: np.ndarray,
        sizes: np.ndarray,
    ) -> np.ndarray:
        """Look up each key's level in its filter, the ``sizes`` bytes of ``buffer`` at ``starts``."""

        def filter_present(level: int, key_idx: np.ndarray) -> np.ndarray:
            present = np.uint8(1)
            for byte_idx, bit_idx in self._places(
                keys[key_idx], level, starts[key_idx], sizes[key_idx]
            ):
                present = present & (buffer.take(byte_idx) >> bit_idx)
            return key_idx.compress(present.view(bool))

        levels = np.zeros(len(keys), np.int16)
        active_idx = np.flatnonzero(sizes)
        for level in range(1, int(self.quantise(np.array(2.0**63))) + 1):
            if not len(active_idx):
                break
            batches = np.array_split(active_idx, 1 + len(active_idx) // _KEY_BATCH_SIZE)
            active_idx = np.concatenate(
                [filter_present(level, batch) for batch in batches]
            )
            levels[active_idx] = level
        return levels

    def _places(
        self, keys: np.ndarray, level: int, starts: ArrayLike, sizes: ArrayLike
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the byte and bit indices of the ``(key, level)`` events for each hash function."""
        hash_bits = mix64(keys + np.uint64(level * int(GOLDEN_GAMMA) % 2**64))
        block_offsets = starts + _BLOCK_SIZE_BYTES * hash_to_range(
            hash_bits, sizes // _BLOCK_SIZE_BYTES
        )
        for i in range(self.hashes):
            hash_bits = (
                hash_bits >> _PLACE_BITS
                if i % _PLACES_PER_DRAW
                else mix64(hash_bits + keys)
            )
            yield block_offsets + (
                hash_bits.view(np.int64) >> 3 & _BLOCK_SIZE_BYTES - 1
            ), hash_bits.astype(np.uint8) & 7
