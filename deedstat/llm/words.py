"""Split batches of texts into words, and hash words and n-grams.

Operations run on the UTF-8 bytes of the whole batch, and only distinct words become Python
objects. A to Z are lowercased, other letters are unchanged, and a null text has no words.
"""

import re
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash

from deedstat.llm.arrays import GOLDEN_GAMMA, sizes_to_offsets, to_binary_array, mix64


def _build_alphabet_table(pattern: bytes) -> bytes:
    """Build a translation table that maps bytes matching ``pattern`` to 1 and all others to 0."""
    return bytes(
        re.fullmatch(pattern, bytes([byte])) is not None for byte in range(256)
    )


NON_SPACE = _build_alphabet_table(rb"[^\x20\x09-\x0D]")
ALPHANUMERIC = _build_alphabet_table(rb"[0-9a-z\x80-\xFF]")


@dataclass(frozen=True)
class Words:
    """The flattened, dictionary-encoded words of a batch. Text ``i`` starts at ``bounds[i]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray
    content: np.ndarray
    byte_starts: np.ndarray
    byte_bounds: np.ndarray

    @cached_property
    def sizes(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return np.repeat(np.arange(len(self.sizes)), self.sizes)

    @cached_property
    def positions(self) -> np.ndarray:
        """The 0-based position of each word within its text."""
        return np.arange(len(self.codes)) - np.repeat(self.bounds[:-1], self.sizes)

    @cached_property
    def remaining(self) -> np.ndarray:
        """The number of words from each word to the end of its text, inclusive."""
        return np.repeat(self.bounds[1:], self.sizes) - np.arange(len(self.codes))

    @cached_property
    def lines(self) -> np.ndarray:
        """The 1-based line number of each word within its text."""
        newlines = np.flatnonzero(self.content == ord("\n"))
        prior_newline_counts = np.repeat(
            np.searchsorted(newlines, self.byte_bounds[:-1]), self.sizes
        )
        return 1 + np.searchsorted(newlines, self.byte_starts) - prior_newline_counts

    @cached_property
    def vocabulary_hashes(self) -> np.ndarray:
        """A 64-bit hash of each distinct word."""
        hashes = map(
            xxhash.xxh3_64_intdigest, self.vocabulary.to_numpy(zero_copy_only=False)
        )
        return np.fromiter(hashes, np.uint64, len(self.vocabulary))

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        return self.vocabulary_hashes[self.codes]

    def tally(self, group_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return word frequencies per group as (group ids, codes, counts), given each word's group."""
        pairs, counts = np.unique(group_ids << 32 | self.codes, return_counts=True)
        return pairs >> 32, pairs & 0xFFFFFFFF, counts


def to_utf8_bytes(texts: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """Return the UTF-8 bytes of each text, treating null as empty."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()


def split_words(texts: pa.Array | pa.ChunkedArray, alphabet: bytes) -> Words:
    """Split each text into words, defined as maximal runs of bytes in ``alphabet``."""
    text_bytes = to_utf8_bytes(texts)
    joined = b" ".join([b"", *text_bytes, b""]).lower()
    content = np.frombuffer(joined, np.uint8)
    is_word_byte = np.frombuffer(joined.translate(alphabet), bool)
    word_boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
    starts = word_boundaries[::2]
    ends = word_boundaries[1::2]
    encoded = to_binary_array(
        content[is_word_byte], sizes_to_offsets(ends - starts)
    ).dictionary_encode()
    byte_bounds = sizes_to_offsets([len(text) + 1 for text in text_bytes])
    bounds = np.searchsorted(starts, byte_bounds)
    return Words(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        bounds,
        content,
        starts,
        byte_bounds,
    )


def ngram_hashes(word_hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash the n-gram starting at each position, truncating n-grams at the end of the array."""
    hashes = word_hashes.copy()
    for offset in range(1, n):
        hashes *= GOLDEN_GAMMA
        hashes[:-offset] += word_hashes[offset:]
    return mix64(hashes)
