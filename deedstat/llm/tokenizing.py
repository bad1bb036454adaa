"""Tokenization of full texts with pretrained vocabularies."""

import json
import os
import re
from array import array
from collections.abc import Callable, Iterator, Sequence
from itertools import batched, chain
from string import ascii_letters, ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from deedstat.llm.arrays import (
    sizes_to_offsets,
    to_binary_array,
    split_text_batches,
    from_binary_array,
)
from deedstat.llm.frames import column, share, text_or_empty, get_column_type
from deedstat.llm.words import NON_SPACE, to_utf8_bytes

ID_TYPE = np.dtype("<u4")
# Number of text slices whose words are deduplicated together.
SLICES_PER_BATCH = 24

# Two preprocessing pipelines, as returned by ``get_preprocessing_steps``. Neither uses context
# across a ``word_cuts`` boundary: the ASCII character there never composes and starts a new match.
BYTE_LEVEL_STEPS = [("ByteLevel", False, True)]
WORD_END_STEPS = [
    ("NFC",),
    ("Replace", {"Regex": r"\s+"}, " "),
    ("Lowercase",),
    (
        "Split",
        {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
        "Removed",
        True,
    ),
    ("ByteLevel", False, False),
]

# Words of Latin-1 letters that each pipeline passes to the model unsplit, with letters unchanged.
_BYTE_LEVEL_PLAIN = r"^ ?[A-Za-zÀ-ÖØ-öø-ÿ]+$"
_WORD_END_PLAIN = r"^ *[a-zß-öø-ÿ]+$"
_WORDS_PER_CALL = 128
_NORMALIZATION_TABLE = bytes.maketrans(
    f"{ascii_uppercase}\t\n\r".encode(), f"{ascii_lowercase}   ".encode()
)
# Second-to-last UTF-8 bytes of the non-ASCII whitespace characters.
_WIDE_SPACE_BYTES = [0x80, 0x81, 0x9A, 0xC2]
# Byte-level vocabularies map these bytes to themselves and the rest to code points from U+0100 up.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_PLACEHOLDER_TO_BYTE = dict(
    enumerate(sorted(set(range(0x100)) - set(_PRINTABLE_BYTES)), 0x100)
)

# Concatenated token ids and the offsets that delimit each text.
Encoded = tuple[np.ndarray, np.ndarray]


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def vocab_entry_to_bytes(entry: str) -> bytes:
    """Decode a byte-level vocabulary entry to raw bytes."""
    return entry.translate(_PLACEHOLDER_TO_BYTE).encode("latin-1")


def get_preprocessing_steps(tokenizer: Tokenizer) -> list[tuple]:
    """Return the type and settings of each preprocessing step applied before the model.

    An added token counts as a step unless it is matched literally within a single word.
    """

    def flatten_step(step: dict) -> list[tuple]:
        if step["type"] == "Sequence":
            substeps = step.get("normalizers", step.get("pretokenizers"))
            return [*chain.from_iterable(map(flatten_step, substeps))]
        return [tuple(value for name, value in step.items() if name != "trim_offsets")]

    spec = json.loads(tokenizer.to_str())
    steps = [
        ("AddedToken", token["content"])
        for token in spec["added_tokens"]
        if re.search(r"[\s.,]", token["content"])
        or any(
            token[flag] for flag in ("single_word", "lstrip", "rstrip", "normalized")
        )
    ]
    for stage in filter(None, [spec["normalizer"], spec["pre_tokenizer"]]):
        steps += flatten_step(stage)
    return steps


def token_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    max_length: int,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize each text, append ``eos_id``, and split into pieces of at most ``max_length`` ids.

    Returns one row per piece: the id, ``start`` (token offset within the document), ``length``,
    ``doc_tokens`` and ``ids`` (little-endian unsigned 32-bit). A null or empty text yields only
    ``eos_id``. The tokenizer is loaded on the driver and broadcast to the executors.
    """
    broadcast_encoder = share(
        docs.sparkSession, WordwiseEncoder(Tokenizer.from_file(tokenizer_path))
    )

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for group in batched(split_text_batches(batches), SLICES_PER_BATCH):
            encoded = broadcast_encoder.value.encode(
                [to_utf8_bytes(batch["text"]) for batch in group]
            )
            for batch, (ids, offsets) in zip(group, encoded):
                ids_with_eos = np.insert(ids, offsets[1:], eos_id)
                yield _split_into_pieces(
                    batch["id"], ids_with_eos, np.diff(offsets) + 1, max_length
                )

    texts = docs.select(column(id_col).alias("id"), text_or_empty(text_col))
    schema = f"id {get_column_type(texts, 'id')}, start LONG, length LONG, doc_tokens LONG, ids BINARY"
    return texts.mapInArrow(tokenize_partition, schema).withColumnRenamed("id", id_col)


def encode_distinct_words(
    text_batches: Sequence[list[bytes]],
    find_boundaries: Callable[[bytes], np.ndarray],
    encode_words: Callable[[pa.Array], pa.Array],
) -> Iterator[Encoded]:
    """Yield token ids and offsets for each batch of texts, encoding each distinct word only once.

    ``find_boundaries`` returns offsets where splitting does not affect tokenization.
    ``encode_words`` returns each word's token ids, packed as bytes.
    """

    def split_words(texts: list[bytes]) -> tuple[pa.Array, np.ndarray]:
        """Return the words, followed by an empty sentinel, and each text's offsets into them."""
        joined = b"".join(texts)
        text_offsets = sizes_to_offsets([len(text) for text in texts])
        is_boundary = np.zeros(len(joined) + 1, bool)
        is_boundary[find_boundaries(joined)] = is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = to_binary_array(
            np.frombuffer(joined, np.uint8), np.append(boundaries, boundaries[-1])
        )
        return words, np.searchsorted(boundaries, text_offsets)

    words, text_offsets = zip(*map(split_words, text_batches))
    dict_encoded = pa.chunked_array(words).dictionary_encode().chunks
    del words
    encoded_words = encode_words(dict_encoded[-1].dictionary)
    for chunk, first_word_indices in zip(dict_encoded, text_offsets, strict=True):
        ids, offsets = from_binary_array(encoded_words.take(chunk.indices), ID_TYPE)
        yield ids, offsets[first_word_indices]


class WordwiseEncoder:
    """Encoder that matches a tokenizer's ids but encodes each distinct word only once.

    A word includes its leading whitespace. Words are deduplicated only for preprocessing pipelines
    known not to use context across words; any other tokenizer receives full texts. With
    ``markers_as_text``, special token strings are encoded as ordinary text.
    """

    def __init__(self, tokenizer: Tokenizer, markers_as_text: bool = False):
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._tokenizer = tokenizer
        self._markers_as_text = markers_as_text
        self._markers = {
            i: t.content for i, t in tokenizer.get_added_tokens_decoder().items()
        }
        steps = get_preprocessing_steps(tokenizer)
        self.wordwise = steps in (BYTE_LEVEL_STEPS, WORD_END_STEPS)
        self._ignores_case = steps == WORD_END_STEPS

    def encode(self, text_batches: Sequence[list[bytes]]) -> Iterator[Encoded]:
        """Yield the concatenated token ids and per-text offsets for each batch of texts."""
        if not self.wordwise:
            return map(self._encode_each, text_batches)
        encode_words = self._encode_folded if self._ignores_case else self._encode_words
        return encode_distinct_words(text_batches, word_cuts, encode_words)

    def _encode_folded(self, words: pa.Array) -> pa.Array:
        """Normalize case and whitespace so that equivalent words are encoded only once.

        This is only safe for ASCII words: an accent may compose with a lowercase letter but not its
        uppercase form. Special tokens are matched first, so normalizing must not create or break
        one.
        """
        content, offsets = from_binary_array(words, np.uint8)
        normalized = to_binary_array(
            np.frombuffer(_NORMALIZATION_TABLE, np.uint8)[content], offsets
        )
        can_normalize = np.asarray(
            pc.string_is_ascii(words.view(pa.string()))
        ) & ~self._marked(words)
        dict_encoded = pc.if_else(can_normalize, normalized, words).dictionary_encode()
        return self._encode_words(dict_encoded.dictionary).take(dict_encoded.indices)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode each word with the cheapest applicable strategy."""
        pattern = _WORD_END_PLAIN if self._ignores_case else _BYTE_LEVEL_PLAIN
        is_plain = np.asarray(
            pc.match_substring_regex(words.view(pa.string()), pattern)
        )
        strategies = np.where(
            self._marked(words), 2, np.where(is_plain, 0, 1 if self._markers else 2)
        )
        encoders = self._encode_plain, self._encode_joined, self._encode_each
        encoded_words = [
            to_binary_array(
                *encode(
                    words.filter(strategies == strategy).to_numpy(zero_copy_only=False)
                )
            )
            for strategy, encode in enumerate(encoders)
        ]
        return pa.concat_arrays(encoded_words).take(
            np.argsort(np.argsort(strategies, kind="stable"))
        )

    def _encode_plain(self, words: Sequence[bytes]) -> Encoded:
        """Call the model directly, which takes a third of the time of the full pipeline."""
        byte_to_char = np.arange(0x100, dtype="<u2")
        byte_to_char[list(_PLACEHOLDER_TO_BYTE.values())] = list(_PLACEHOLDER_TO_BYTE)
        byte_to_char[list(b"\n " if self._ignores_case else b"\n")] = ord(" ")
        mapped_text = (
            byte_to_char[np.frombuffer(b"\n".join(words), np.uint8)]
            .tobytes()
            .decode("utf-16-le")
        )
        tokenize = self._tokenizer.model.tokenize
        ids = array("I")
        offsets = [0]
        for word in mapped_text.split():
            ids.fromlist([token.id for token in tokenize(word)])
            offsets.append(len(ids))
        return np.array(ids, ID_TYPE), np.array(offsets)

    def _encode_joined(self, words: Sequence[bytes]) -> Encoded:
        """Encode words in batches, delimited by a special token that none of them contains."""
        separator_id, separator = next(iter(self._markers.items()), (0, ""))
        texts = [
            separator.encode().join([*batch, b""])
            for batch in batched(words, _WORDS_PER_CALL)
        ]
        ids = self._encode_each(texts, find_markers=True)[0]
        ends = np.flatnonzero(ids == separator_id)
        return np.delete(ids, ends), np.append(0, ends - np.arange(len(ends)))

    def _marked(self, words: pa.Array) -> np.ndarray:
        """Return a mask of the words that contain a special token string, ignoring case."""
        has_special_token = np.zeros(len(words), bool)
        for token in self._markers.values():
            has_special_token |= np.asarray(
                pc.match_substring(words, token, ignore_case=True)
            )
        return has_special_token

    def _encode_each(
        self, texts: Sequence[bytes], find_markers: bool = False
    ) -> Encoded:
        # Disable tokenizer parallelism because Spark already runs a task on every core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer.encode_special_tokens = (
            self._markers_as_text and not find_markers
        )
        batches = batched((text.decode(errors="replace") for text in texts), 16)
        encodings = chain.from_iterable(
            self._tokenizer.encode_batch_fast(batch, add_special_tokens=False)
            for batch in batches
        )
        ids = [np.array(encoding.ids, ID_TYPE) for encoding in encodings]
        return np.concatenate([np.zeros(0, ID_TYPE), *ids]), sizes_to_offsets(
            list(map(len, ids))
        )


def word_cuts(joined: bytes) -> np.ndarray:
    """Return offsets where a whitespace run definitely starts or "." or "," follows a letter."""
    content = np.frombuffer(joined, np.uint8)
    is_non_space = np.frombuffer(joined.translate(NON_SPACE), bool)
    space_starts = np.flatnonzero(is_non_space[:-1] > is_non_space[1:]) + 1
    may_follow_space = (content[space_starts - 1] >= 0x80) & np.isin(
        content[space_starts - 2], _WIDE_SPACE_BYTES
    )
    punctuation_offsets = np.flatnonzero((content == ord(".")) | (content == ord(",")))
    follows_letter = np.isin(
        content[punctuation_offsets - 1], list(ascii_letters.encode())
    )
    return np.append(
        space_starts[~may_follow_space], punctuation_offsets[follows_letter]
    )


def _split_into_pieces(
    keys: pa.Array, ids: np.ndarray, doc_lengths: np.ndarray, max_length: int
) -> pa.RecordBatch:
    piece_counts = -(-doc_lengths // max_length)
    doc_indices = np.repeat(np.arange(len(keys)), piece_counts)
    starts = (
        np.arange(len(doc_indices)) - sizes_to_offsets(piece_counts)[doc_indices]
    ) * max_length
    lengths = np.minimum(doc_lengths[doc_indices] - starts, max_length)
    columns = {
        "start": starts,
        "length": lengths,
        "doc_tokens": doc_lengths[doc_indices],
    }
    ids = to_binary_array(ids, sizes_to_offsets(lengths))
    return pa.record_batch({"id": keys.take(doc_indices), **columns, "ids": ids})
