"""Token ids and token bytes from a pretrained SentencePiece model."""

from collections.abc import Iterator, Sequence
from itertools import batched, chain

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from deedstat.exceptions import InputError
from deedstat.llm.arrays import sizes_to_offsets, to_binary_array, from_binary_array
from deedstat.llm.tokenizing import ID_TYPE, Encoded, encode_distinct_words

SPACE_MARK = "▁".encode()
_WORDS_PER_CALL = 32


class PieceEncoder:
    """SentencePiece encoder that matches the model's ids but encodes each distinct word only once.

    Texts are split between characters whose bytes are never adjacent in a vocabulary piece, so no
    token can span a word boundary. The model must add a leading space and otherwise be lossless.
    Every call is validated and raises ``InputError`` if its pieces do not reproduce the input.
    """

    def __init__(self, path: str):
        model = self._model = SentencePieceProcessor(model_file=path)
        token_bytes = []
        self._apart = np.ones((256, 256), bool)
        for token_id in range(len(model)):
            piece = model.id_to_piece(token_id)
            if model.is_byte(token_id):
                token_bytes.append(bytes.fromhex(piece[3:5]))
                continue
            token_bytes.append(piece.encode().replace(SPACE_MARK, b" "))
            self._apart[list(token_bytes[-1][:-1]), list(token_bytes[-1][1:])] = False
        self.spellings = pa.array(token_bytes, pa.binary())
        never_merged = self._apart.all(axis=0) & self._apart.all(axis=1)
        if not never_merged[1:0x20].any():
            raise InputError(
                f"{path} merges every control character, so none can part words."
            )
        self._separator = bytes([1 + never_merged[1:].argmax()])
        self._apart[:, 0x80:0xC0] = False

    def encode(self, text_batches: Sequence[list[bytes]]) -> Iterator[Encoded]:
        """Yield the concatenated token ids and per-text offsets for each batch of texts.

        The caller must add the leading space, which allows a text to be passed in segments.
        """
        normalized = [
            [text.replace(SPACE_MARK, b" ") for text in texts] for texts in text_batches
        ]
        return encode_distinct_words(normalized, self.cuts, self._encode_words)

    def cuts(self, text: bytes) -> np.ndarray:
        """Return the byte offsets that no token can span. The text must not contain U+2581."""
        content = np.frombuffer(text, np.uint8)
        byte_pairs = content[:-1].astype(np.uint16) << 8 | content[1:]
        return np.flatnonzero(self._apart.ravel()[byte_pairs]) + 1

    def _encode_words(self, words: pa.Array) -> pa.Array:
        batches = (
            words[start : start + 2**15].to_pylist()
            for start in range(0, len(words), 2**15)
        )
        return pa.concat_arrays(list(map(self._encode_joined, batches)))

    def _encode_joined(self, words: list[bytes]) -> pa.Array:
        """Encode words in separator-delimited batches, each padded with a space at both ends."""
        padded_batches = [
            [b" ", *batch, b" "] for batch in batched(words, _WORDS_PER_CALL)
        ]
        texts = [self._separator.join(batch) for batch in padded_batches]
        encoded = self._model.encode(
            [text[1:].decode() for text in texts], num_threads=1
        )
        ids = np.fromiter(chain.from_iterable(encoded), ID_TYPE)
        content, token_offsets = from_binary_array(self.spellings.take(ids), np.uint8)
        if content.tobytes() != b"".join(texts):
            raise InputError(
                "The SentencePiece model alters texts, so it has no byte offsets."
            )
        sizes = np.array(list(map(len, words)))
        word_indices = np.arange(len(words))
        starts = (
            2 + sizes_to_offsets(sizes + 1)[:-1] + 3 * (word_indices // _WORDS_PER_CALL)
        )
        word_bounds = np.searchsorted(
            token_offsets, np.column_stack([starts, starts + sizes]).ravel()
        )
        return to_binary_array(ids, word_bounds).take(2 * word_indices)
