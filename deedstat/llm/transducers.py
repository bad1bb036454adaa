"""Compile a byte-level BPE tokenizer into a deterministic transducer that counts tokens.

A token sequence is the BPE encoding of its bytes if and only if no merge would cross the boundary
between adjacent tokens (Berglund, Martens and van der Merwe 2024). A *thread* is a partial token
match: the prefix read so far, the candidate tokens it can become given the preceding token, and the
number of tokens before it, relative to the running count. A state is the text's last token plus all
threads, following the weighted subset construction of Mohri (1997). A transition emits the change
in token count, which is negative when a byte allows earlier tokens to merge.

Transitions are compiled lazily, since a corpus reaches only a small fraction of the states.
"""

import json
import marshal
import re
import sys
from bisect import bisect_left
from collections import defaultdict
from functools import cached_property

import numpy as np
import xxhash
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel, PreTokenizer

from deedstat.exceptions import InputError
from deedstat.llm.arrays import sizes_to_offsets
from deedstat.llm.tokenizing import (
    BYTE_LEVEL_STEPS,
    vocab_entry_to_bytes,
    get_preprocessing_steps,
)

START = 0
MAX_STATES = 2**16

# Sentinels for the first and remaining bytes of a special token. Neither occurs in valid UTF-8.
_MARKER, _MARKER_REST = 0xFE, 0xFF
_OTHER, _LETTER, _NUMBER, _SPACE = range(4)
# Suffixes that the byte-level pre-tokenizer regex splits into separate words.
_CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")
_BPE_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "end_of_word_suffix",
    "ignore_merges",
)

# A set of tokens with a common prefix is an integer bitmask, with bits in lexicographic order.
Thread = tuple[bytes, int, int]
State = tuple[bytes, tuple[Thread, ...]]


def compile_tokenizer(path: str) -> tuple["WordBreaker", "CountingTransducer"]:
    """Compile a ``tokenizers`` file into a word breaker and a token counter, applied in order."""
    tokenizer = Tokenizer.from_file(path)
    model = json.loads(tokenizer.to_str())["model"]
    is_plain_bpe = model["type"] == "BPE" and not any(map(model.get, _BPE_OPTIONS))
    has_all_bytes = is_plain_bpe and model["vocab"].keys() >= set(ByteLevel.alphabet())
    if not has_all_bytes or get_preprocessing_steps(tokenizer) != BYTE_LEVEL_STEPS:
        raise InputError(
            f"{path} is not a plain byte-level BPE, so it cannot be compiled."
        )
    special_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]
    merges = [
        (vocab_entry_to_bytes(left), vocab_entry_to_bytes(right))
        for left, right in model["merges"]
    ]
    return WordBreaker(tokenizer.pre_tokenizer, special_tokens), CountingTransducer(
        merges
    )


class WordBreaker:
    """A local automaton that finds word boundaries from ``reach`` bytes of context on each side."""

    def __init__(self, pre_tokenizer: PreTokenizer, special_tokens: list[str]):
        self._kinds = _classify_code_points(pre_tokenizer)
        longest_first = sorted(
            (token.encode() for token in special_tokens), key=len, reverse=True
        )
        self._markers = re.compile(b"|".join(map(re.escape, longest_first)) or b"(?!)")
        self.reach = 8 + max(map(len, longest_first), default=0)

    def read(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated symbols of valid UTF-8 texts and a mask of word starts."""
        joined = b"".join(texts)
        bounds = sizes_to_offsets([len(text) for text in texts])
        symbols = np.frombuffer(joined, np.uint8).copy()
        is_boundary = np.zeros(len(joined) + 1, bool)
        char_offsets = np.append(np.flatnonzero(symbols & 0xC0 != 0x80), len(joined))
        is_boundary[bounds] = True
        for text_start, text_end in zip(bounds.tolist(), bounds[1:].tolist()):
            for start, end in map(
                re.Match.span, self._markers.finditer(joined, text_start, text_end)
            ):
                symbols[start], symbols[start + 1 : end] = _MARKER, _MARKER_REST
                is_boundary[start] = is_boundary[end] = True
        points = np.frombuffer(f"{joined.decode()} ".encode("utf-32-le"), "<u4")
        is_boundary[char_offsets] = self._breaks(points, is_boundary[char_offsets])
        return symbols, is_boundary

    def _breaks(self, points: np.ndarray, is_boundary: np.ndarray) -> np.ndarray:
        """Return a mask of word starts, where a word is a run of one character class.

        The last whitespace character before a word is split off, or joins the word if it is a space.
        """
        char_classes = self._kinds[points]
        is_word_start = is_boundary.copy()
        is_last_space = (
            (char_classes[:-1] == _SPACE)
            & (char_classes[1:] != _SPACE)
            & ~is_boundary[1:]
        )
        is_word_start[1:] |= (char_classes[1:] != char_classes[:-1]) & (
            points[:-1] != ord(" ")
        )
        is_word_start[:-1] |= is_last_space
        apostrophes = np.flatnonzero(is_word_start & (points == ord("'")))
        for contraction in _CONTRACTIONS:
            matches = apostrophes
            for offset, letter in enumerate(contraction[1:], 1):
                matches = matches[
                    (points[matches + offset] == ord(letter))
                    & ~is_boundary[matches + offset]
                ]
            is_word_start[matches + 1], is_word_start[matches + len(contraction)] = (
                False,
                True,
            )
        return is_word_start


class CountingTransducer:
    """Counts the tokens of a word byte by byte. State ids are valid only within one process."""

    def __init__(self, merges: list[tuple[bytes, bytes]]):
        self._merges = merges
        self._made = {bytes([byte]): (0, b"") for byte in range(256)}
        for rank, (left, right) in enumerate(merges):
            if (
                left not in self._made
                or right not in self._made
                or left + right in self._made
            ):
                raise InputError(
                    "Every merge must make a new token out of earlier ones."
                )
            self._made[left + right] = rank, right
        self._tokens = sorted(self._made)
        self.longest = max(map(len, self._tokens))
        self._reset()

    def trim(self) -> None:
        """Clear the state cache if it exceeds ``MAX_STATES``, invalidating existing state ids."""
        if len(self._states) > MAX_STATES:
            self._reset()

    def run(
        self,
        symbols: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
        initial_states: np.ndarray | int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run a vectorized scan over symbol spans and return their final states and token counts."""
        states = np.full(len(starts), initial_states, np.int64)
        counts, active = np.zeros(len(starts), np.int64), np.flatnonzero(starts < ends)
        pos, end, state, count = (
            starts[active],
            ends[active],
            states[active],
            counts[active],
        )
        while len(active):
            transitions = state << 8 | symbols[pos]
            if (state := self._targets[transitions]).min() < 0:
                for transition in np.unique(transitions[state < 0]).tolist():
                    self._compile(transition)
                state = self._targets[transitions]
            count, pos = count + self._emitted[transitions], pos + 1
            if not (has_more := pos < end).all():
                states[active], counts[active], remaining = (
                    state,
                    count,
                    np.flatnonzero(has_more),
                )
                active, pos, end, state, count = (
                    v[remaining] for v in (active, pos, end, state, count)
                )
        return states, counts

    def fingerprints(self, states: np.ndarray) -> np.ndarray:
        """Return a 63-bit hash of each state, stable across processes; ``START`` maps to itself."""
        # Marshal format version 2 serializes equal values to identical bytes.
        serialized = (
            marshal.dumps(self._states[state], 2) for state in states.tolist()
        )
        hashes = np.array(
            [xxhash.xxh3_64_intdigest(data) >> 1 for data in serialized], np.int64
        )
        return np.where(states == START, START, hashes)

    def _reset(self) -> None:
        self._states: list[State] = [(b"", ())]
        self._numbers = {self._states[START]: START}
        self._targets, self._emitted = np.full(256, -1, np.int32), np.zeros(
            256, np.int16
        )

    def _compile(self, transition: int) -> None:
        source_id, symbol = divmod(transition, 256)
        if symbol in (_MARKER, _MARKER_REST):
            target = self._states[START]
            count_delta = symbol == _MARKER
        else:
            target, count_delta = self._successor(
                self._states[source_id], bytes([symbol])
            )
        target_id = self._numbers.setdefault(target, len(self._states))
        if target_id == len(self._states):
            self._states.append(target)
        if target_id * 256 == len(self._targets):
            self._targets = np.append(self._targets, np.full_like(self._targets, -1))
            self._emitted = np.append(self._emitted, np.zeros_like(self._emitted))
        self._targets[transition], self._emitted[transition] = target_id, count_delta

    def _successor(self, state: State, byte: bytes) -> tuple[State, int]:
        """Return the next state and the change in token count after reading ``byte``.

        Starts a new thread and extends the others. Exactly one then matches a complete token.
        """
        last_token, threads = state
        extended = [(byte, self._followers(last_token, byte), 0)]
        for prefix, candidates, count_before in threads:
            first_index, prefix_mask = self._with_prefix(prefix + byte)
            shift = first_index - bisect_left(self._tokens, prefix)
            extended.append(
                (prefix + byte, candidates >> shift & prefix_mask, count_before)
            )
        [(token, count_delta)] = [
            (prefix, count_before + 1)
            for prefix, candidates, count_before in extended
            if candidates & 1 and prefix in self._made
        ]
        next_threads = (
            (prefix, candidates - (prefix == token), count_before - count_delta)
            for prefix, candidates, count_before in extended
        )
        return (
            token,
            tuple(thread for thread in next_threads if thread[1]),
        ), count_delta

    def _with_prefix(self, prefix: bytes) -> tuple[int, int]:
        """Return the index of the first token with ``prefix`` and a bitmask of all such tokens."""
        first_index = bisect_left(self._tokens, prefix)
        return (
            first_index,
            2
            ** (
                bisect_left(self._tokens, prefix + b"\xff" * self.longest) - first_index
            )
            - 1,
        )

    def _followers(self, token: bytes, byte: bytes) -> int:
        """Return a bitmask of the tokens that start with ``byte`` and may follow ``token``.

        Each right part in the token's merge history was once its rightmost subtoken, and could have
        merged across the boundary at any rank before the merge that consumed it.
        """
        allowed = self._with_prefix(byte)[1]
        consumed_rank = len(self._merges)
        while token:
            for rank, conflicts in self._crossings.get((token, byte), ()):
                if rank < consumed_rank:
                    allowed &= ~conflicts
            consumed_rank, token = self._made[token]
        return allowed

    @cached_property
    def _crossings(self) -> dict[tuple[bytes, bytes], list[tuple[int, int]]]:
        """A mapping from (left part, next byte) to each merge's rank and conflicting tokens.

        A token conflicts if its leftmost subtoken at that rank is the merge's right part.
        """

        def get_descendant_mask(token: bytes) -> int:
            bit_index = bisect_left(self._tokens, token) - bisect_left(
                self._tokens, token[:1]
            )
            return descendant_masks.get(token, 1 << bit_index)

        descendant_masks = {}
        crossings = defaultdict(list)
        for rank, (left, right) in reversed(list(enumerate(self._merges))):
            descendant_masks[left] = get_descendant_mask(left) | get_descendant_mask(
                left + right
            )
            descendant_masks.pop(left + right, None)
            crossings[left, right[:1]].append((rank, get_descendant_mask(right)))
        return crossings


def _classify_code_points(pre_tokenizer: PreTokenizer) -> np.ndarray:
    """Return the character class of every code point under the tokenizer's own Unicode version.

    Pre-tokenizes all characters in order into single-class runs, then probes the last of each run.
    """
    char_classes = np.full(sys.maxunicode + 1, _SPACE, np.uint8)
    points = np.r_[: ord(" "), ord(" ") + 1 : 0xD800, 0xE000 : len(char_classes)]
    for chunk in np.array_split(points, 64):
        text = chunk.astype("<u4").tobytes().decode("utf-32-le")
        for _, (start, end) in pre_tokenizer.pre_tokenize_str(text):
            for char_class, example in {
                _OTHER: "!",
                _LETTER: "a",
                _NUMBER: "1",
            }.items():
                if len(pre_tokenizer.pre_tokenize_str(example + text[end - 1])) == 1:
                    char_classes[chunk[start:end]] = char_class
    return char_classes
