"""Token alignment between a byte-level BPE tokenizer (A) and a SentencePiece model (B).

Used for distillation between models with different vocabularies. B prepends a space to each text,
so one is also prepended for A. Token boundaries shared by both tokenizers split a text into
*groups*, and a *link* is an A token and a B token whose byte ranges overlap.

Texts are tokenized and aligned once, within their input partitions, and stored as compressed blocks
of links. Only per-task counts of token id pairs are shuffled. The aggregated counts are broadcast
if their measured size allows it. Otherwise, each block is joined to the counts of its own pairs.

Texts longer than a block are processed in block-sized *chunks* that end on group boundaries. This
keeps the intermediate arrays, which are dozens of times larger than their input, from growing with
text length.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched, islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType
from tokenizers import Tokenizer

from deedstat.llm.arrays import (
    sizes_to_offsets,
    to_binary_array,
    compress_batch,
    decompressed,
    flat,
    to_list_array,
    split_text_batches,
    from_binary_array,
)
from deedstat.llm.diagonal_runs import overlapping_tokens
from deedstat.llm.frames import column, numbered, share, text_or_empty
from deedstat.llm.sentence_pieces import PieceEncoder
from deedstat.llm.tokenizing import (
    Encoded,
    WordwiseEncoder,
    vocab_entry_to_bytes,
    word_cuts,
)
from deedstat.llm.words import to_utf8_bytes
from deedstat.operators import lookups
from deedstat.staging import Measured, measure

BLOCK_BYTES = 2**20
# Number of blocks that share one list of distinct words and one partial aggregation of pair counts.
BLOCKS_AT_ONCE = 32
STRETCH_LINKS = 2**19

# A link is bit-packed into one integer: B id, A id, and two flags marking each token's first link.
_ID_BITS, _OPENS_A, _OPENS_B = 24, 1, 2
_ID_MASK = 2**_ID_BITS - 1
_FIGURES = (
    "n_a LONG, n_b LONG, n_groups LONG, n_links LONG, n_best LONG, count_sum LONG"
)


@dataclass(frozen=True)
class Alignment:
    """Token alignment of a corpus. ``pairs`` has one row per linked ``(a_id, b_id)`` pair.

    Its ``links`` column is the pair's corpus-wide link count, and ``best`` flags the pairs with the
    highest count for each B id, including ties.
    """

    id_field: StructField
    blocks: DataFrame
    pairs: Measured

    def documents(self) -> DataFrame:
        """Return the id and alignment statistics of each input row.

        ``n_a``, ``n_b``, ``n_groups`` and ``n_links`` count A tokens, B tokens, groups and links.
        ``n_best`` counts the links of best pairs, and ``count_sum`` sums the corpus-wide counts of
        all links in the text. ``groups`` serializes the alignment, as in ``a1,a2|b1;a3|b2,b3``.
        Texts without tokens get zero counts and an empty string.
        """
        pair_key = F.expr(f"shiftleft(b_id, {_ID_BITS}) + a_id AS pair")
        pairs_df = self.pairs.frame.select(pair_key, "links", "best")
        schema = StructType(
            [self.id_field, *StructType.fromDDL(f"{_FIGURES}, groups STRING")]
        )
        num_ids = 1 + (
            self.pairs.frame.agg(F.max(F.greatest("a_id", "b_id"))).first()[0] or 0
        )
        if self.pairs.size_bytes <= lookups.BROADCAST_BYTES:
            broadcast_pairs, blocks = (
                share(pairs_df.sparkSession, pairs_df.toArrow().sort_by("pair")),
                self.blocks,
            )
        else:
            broadcast_pairs, blocks = None, self._with_own_pairs(pairs_df)

        def summarize_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            id_strings = pa.array(
                [f"{sep}{n}" for n in range(num_ids) for sep in (",", ";", "|", "")]
            )
            for batch in batches:
                for row in range(len(batch)):
                    pair_stats = (
                        broadcast_pairs.value
                        if broadcast_pairs
                        else _flatten_to_table(batch["pairs"][row : row + 1])
                    )
                    texts, kinds = (
                        decompressed(batch[name][row]) for name in ("texts", "kinds")
                    )
                    summarize = (
                        _summarize_in_chunks
                        if len(texts) == 1
                        else _summarize_alignments
                    )
                    yield pa.record_batch(
                        summarize(
                            texts, _lookup_link_stats(kinds, pair_stats), id_strings
                        ),
                        schema.names,
                    )

        return blocks.mapInArrow(summarize_blocks, schema)

    def _with_own_pairs(self, pairs_df: DataFrame) -> DataFrame:
        """Attach to each block a sorted array of its ``pairs_df`` rows, at most one per link."""

        def extract_pair_keys(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for block, kinds in zip(batch["block"], batch["kinds"]):
                    pairs = np.unique(decompressed(kinds)["link"].to_numpy() >> 2)
                    yield pa.record_batch(
                        {"block": pa.repeat(block, len(pairs)), "pair": pairs}
                    )

        keys_df = self.blocks.drop("texts").mapInArrow(
            extract_pair_keys, "block LONG, pair LONG"
        )
        pair_lookup = Measured(pairs_df, self.pairs.rows, self.pairs.size_bytes)
        sorted_pairs = F.sort_array(F.collect_list(F.struct(*pairs_df.columns))).alias(
            "pairs"
        )
        block_pairs = (
            lookups.join_lookup(keys_df, pair_lookup, ["pair"])
            .groupBy("block")
            .agg(sorted_pairs)
        )
        return self.blocks.join(block_pairs.hint("merge"), "block", "left")


def align_tokenizers(
    docs: DataFrame,
    byte_bpe_path: str,
    piece_model_path: str,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> Alignment:
    """Align every text without truncation. Special tokens are neither added nor recognized.

    A text has no tokens if it is null or empty, or if it does not round-trip through both
    tokenizers (for example, B treats U+2581 as a space). Invalid UTF-8 is replaced with U+FFFD.
    Null and duplicate ids are preserved, and duplicate rows are each counted. Other columns are
    ignored, and empty input produces no rows and no pairs.
    """
    aligner = share(docs.sparkSession, _Aligner(byte_bpe_path, piece_model_path))

    def align_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in batched(
            split_text_batches(batches, max_bytes=BLOCK_BYTES), BLOCKS_AT_ONCE
        ):
            yield from aligner.value.blocks(group)

    text = F.make_valid_utf8(text_or_empty(text_col)).alias("text")
    texts = docs.select(column(id_col).alias("id"), text)
    blocks = numbered(
        texts.mapInArrow(align_partition, "texts BINARY, kinds BINARY"), "block"
    ).frame
    partial_counts = blocks.select("kinds").mapInArrow(
        _count_token_pairs, "a_id LONG, b_id LONG, links LONG"
    )
    pair_counts = partial_counts.groupBy("a_id", "b_id").agg(
        F.sum("links").alias("links")
    )
    # Each window partition is bounded by A's vocabulary size.
    is_best = F.col("links") == F.max("links").over(Window.partitionBy("b_id"))
    id_field = StructField(id_col, texts.schema["id"].dataType)
    return Alignment(id_field, blocks, measure(pair_counts.withColumn("best", is_best)))


class _Aligner:
    """Aligns texts using both tokenizers and their token-to-bytes lookup tables."""

    def __init__(self, byte_bpe_path: str, piece_model_path: str):
        tokenizer = Tokenizer.from_file(byte_bpe_path)
        added_tokens = tokenizer.get_added_tokens_decoder()
        token_bytes = [
            (
                added_tokens[n].content.encode()
                if n in added_tokens
                else vocab_entry_to_bytes(tokenizer.id_to_token(n))
            )
            for n in range(tokenizer.get_vocab_size())
        ]
        self._a = WordwiseEncoder(tokenizer, markers_as_text=True)
        self._b = PieceEncoder(piece_model_path)
        self._spellings = pa.array(token_bytes, pa.binary()), self._b.spellings

    def blocks(self, slices: tuple[pa.RecordBatch, ...]) -> Iterator[pa.RecordBatch]:
        """Yield one block of dictionary-encoded links per slice.

        ``kinds`` holds the distinct links and their counts, and ``texts`` holds each text's indices
        into that dictionary.
        """
        prefixed = (
            [text and b" " + text for text in to_utf8_bytes(batch["text"])]
            for batch in slices
        )
        chunks_by_slice = [
            self._stretches(*texts) if len(texts) == 1 else [texts]
            for texts in prefixed
        ]
        chunks = [texts for slice_chunks in chunks_by_slice for texts in slice_chunks]
        alignments = map(
            self._links, chunks, self._a.encode(chunks), self._b.encode(chunks)
        )
        for batch, slice_chunks in zip(slices, chunks_by_slice):
            links, offsets = (
                next(alignments)
                if len(slice_chunks) == 1
                else _merge_chunk_alignments(islice(alignments, len(slice_chunks)))
            )
            encoded = pa.array(links).dictionary_encode()
            indices = encoded.indices.to_numpy()
            downcast_indices = indices.astype(
                np.min_scalar_type(len(encoded.dictionary))
            )
            parts = {
                "texts": {
                    "id": batch["id"],
                    "places": to_list_array(downcast_indices, offsets),
                },
                "kinds": {"link": encoded.dictionary, "count": np.bincount(indices)},
            }
            yield pa.record_batch(
                {n: [compress_batch(pa.record_batch(p))] for n, p in parts.items()}
            )

    def _stretches(self, text: bytes) -> list[list[bytes]]:
        """Chunk a text at the last split point in each block that is safe for both tokenizers."""
        boundaries = [0]
        if self._a.wordwise:
            for start in range(0, len(text) - BLOCK_BYTES, BLOCK_BYTES):
                block = text[start : start + BLOCK_BYTES]
                splits = word_cuts(block)
                # A split point depends on the two preceding bytes.
                safe_splits = splits[
                    np.isin(splits, self._b.cuts(block)) & (splits >= 2)
                ]
                if len(safe_splits):
                    boundaries.append(start + safe_splits.max())
        return [[text[start:end]] for start, end in pairwise([*boundaries, len(text)])]

    def _links(
        self, texts: list[bytes], *encodings: Encoded
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated links of all texts and each text's offsets into them."""
        expected, round_trips, token_sizes = (
            pa.array(texts, pa.binary()),
            np.ones(len(texts), bool),
            [],
        )
        for (ids, offsets), token_bytes in zip(encodings, self._spellings):
            content, byte_offsets = from_binary_array(token_bytes.take(ids), np.uint8)
            round_trips &= np.asarray(
                pc.equal(to_binary_array(content, byte_offsets[offsets]), expected)
            )
            token_sizes.append(np.diff(byte_offsets))
        valid_masks = [
            np.repeat(round_trips, np.diff(offsets)) for _, offsets in encodings
        ]
        a_ids, b_ids = (
            ids[mask].astype(np.int64) for (ids, _), mask in zip(encodings, valid_masks)
        )
        # Text boundaries are token boundaries for both tokenizers, so align all texts in one pass.
        a, b = overlapping_tokens(
            *(np.cumsum(sizes[mask]) for sizes, mask in zip(token_sizes, valid_masks))
        )
        start_flags = (
            np.diff(a, prepend=-1) * _OPENS_A + np.diff(b, prepend=-1) * _OPENS_B
        )
        offsets = np.searchsorted(
            a, sizes_to_offsets(np.diff(encodings[0][1]) * round_trips)
        )
        return (b_ids[b] << _ID_BITS | a_ids[a]) << 2 | start_flags, offsets


def _merge_chunk_alignments(
    chunks: Iterator[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    """Return a text's merged links and offsets, with no links if any chunk fails to round-trip."""
    parts = [links for links, _ in chunks]
    links = np.concatenate(parts) if all(map(len, parts)) else parts[0][:0]
    return links, sizes_to_offsets([len(links)])


def _count_token_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for group in batched(
        (kinds for batch in batches for kinds in batch["kinds"]), BLOCKS_AT_ONCE
    ):
        kinds = pa.Table.from_batches(map(decompressed, group))
        pairs, inverse = np.unique(kinds["link"].to_numpy() >> 2, return_inverse=True)
        counts = np.bincount(inverse, kinds["count"].to_numpy()).astype(np.int64)
        yield pa.record_batch(
            {"a_id": pairs & _ID_MASK, "b_id": pairs >> _ID_BITS, "links": counts}
        )


def _flatten_to_table(rows: pa.ListArray) -> pa.Table:
    return pa.Table.from_struct_array(rows.flatten())


def _lookup_link_stats(kinds: pa.RecordBatch, pairs: pa.Table) -> list[np.ndarray]:
    """Return a block's distinct links with their corpus-wide pair counts and ``best`` flags."""
    distinct_links = kinds["link"].to_numpy()
    indices = np.searchsorted(pairs["pair"].to_numpy(), distinct_links >> 2)
    return [
        distinct_links,
        *(pairs[name].take(indices).to_numpy() for name in ("links", "best")),
    ]


def _summarize_in_chunks(
    text: pa.RecordBatch, rated: list[np.ndarray], numerals: pa.Array
) -> list[np.ndarray | pa.Array]:
    """Apply ``_summarize_alignments`` to a single text of any length, one chunk at a time."""
    indices = flat(text["places"])
    starts_group = (rated[0] & _OPENS_A > 0) & (rated[0] & _OPENS_B > 0)
    is_boundary = np.append(starts_group[indices], True)
    splits = (
        pos + is_boundary[pos:].argmax()
        for pos in range(STRETCH_LINKS, len(indices), STRETCH_LINKS)
    )
    totals, serialized_chunks = 0, []
    for start, end in pairwise([0, *sorted({*splits, len(indices)})]):
        chunk = {
            "id": text["id"],
            "places": to_list_array(indices[start:end], [0, end - start]),
        }
        _, *stats, serialized = _summarize_alignments(
            pa.record_batch(chunk), rated, numerals
        )
        totals += np.array(stats)
        serialized_chunks.append(serialized)
    return [text["id"], *totals, pc.binary_join_element_wise(*serialized_chunks, ";")]


def _summarize_alignments(
    texts: pa.RecordBatch, rated: list[np.ndarray], numerals: pa.Array
) -> list[np.ndarray | pa.Array]:
    """Compute the output columns of ``Alignment.documents`` for one block."""
    offsets = texts["places"].offsets.to_numpy()
    indices = flat(texts["places"]).astype(np.int64)
    links, counts, is_best = (values[indices] for values in rated)
    is_new_a = links & _OPENS_A > 0
    is_new_b = links & _OPENS_B > 0
    prefix_sums = [
        sizes_to_offsets(values)
        for values in (is_new_a, is_new_b, is_new_a & is_new_b, is_best, counts)
    ]
    n_a, n_b, n_groups, n_best, count_sum = (
        np.diff(sums[offsets]) for sums in prefix_sums
    )

    # Serialize each group as its A token ids, then its B token ids, each prefixed by its separator.
    group_offsets = np.append(np.flatnonzero(is_new_a & is_new_b), len(links))
    a_offsets = prefix_sums[0][group_offsets]
    b_offsets = prefix_sums[1][group_offsets]
    a_starts = (a_offsets + b_offsets)[:-1]
    b_starts = a_offsets[1:] + b_offsets[:-1]
    tokens = np.zeros(a_offsets[-1] + b_offsets[-1], np.int64)
    tokens[a_starts], tokens[b_starts] = 1, 2
    is_a_token = np.logical_xor.accumulate(tokens > 0)
    text_offsets = sizes_to_offsets(n_a + n_b)
    tokens[text_offsets[:-1][n_a > 0]] = 3
    tokens[np.flatnonzero(is_a_token)] += (links.compress(is_new_a) >> 2 & _ID_MASK) * 4
    tokens[np.flatnonzero(~is_a_token)] += (
        links.compress(is_new_b) >> 2 + _ID_BITS
    ) * 4
    content, byte_offsets = from_binary_array(numerals.take(tokens), np.uint8)
    serialized = to_binary_array(content, byte_offsets[text_offsets]).view(pa.string())
    n_links = np.diff(offsets).astype(np.int64)
    return [texts["id"], n_a, n_b, n_groups, n_links, n_best, count_sum, serialized]
