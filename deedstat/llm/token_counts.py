"""Exact token counts for full texts, using a tokenizer compiled to a finite-state transducer.

Tokens are never materialized: the count is the sum of the transition outputs. Long texts are split
into chunks at arbitrary character boundaries, even mid-word, and distributed across tasks. A task
does not know its chunk's entry state, so it returns a *state map*: the exit state and token count
for each entry state consistent with the preceding bytes. A prefix scan composes the maps and
resolves each chunk's actual entry state (Mytkowicz, Musuvathi and Schulte 2014).

If the scan finds that a map is missing the actual entry state, the text is retried with more
context.
"""

from collections.abc import Iterator
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, MapType, StructType

from deedstat.llm.arrays import sizes_to_offsets, split_text_batches
from deedstat.llm.frames import (
    column,
    text_digest,
    inner_join_lookup,
    share,
    text_or_empty,
)
from deedstat.llm.scans import with_entry_states
from deedstat.llm.transducers import (
    START,
    CountingTransducer,
    WordBreaker,
    compile_tokenizer,
)
from deedstat.llm.words import to_utf8_bytes
from deedstat.staging import checkpoint, measure

CHUNK_BYTES = 2**14
CONTEXT_BYTES = 512

_CHUNKS_AT_ONCE = 64
_TEXT_KEY = ("id", "n_bytes", "digest")


def count_tokens(
    docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Return the id, UTF-8 size (``n_bytes``) and token count (``n_tokens``) for each input row.

    Counts match the ``tokenizers`` library for a byte-level BPE file, without inserted tokens,
    truncation or padding. A special token string within a text counts as one token. Any other kind
    of tokenizer raises ``InputError``.

    Null and empty texts have zero bytes and tokens, and invalid UTF-8 is read as U+FFFD. Texts of
    any length are counted in full. Null ids, duplicate ids and duplicate rows are preserved, other
    columns are ignored, and empty input returns no rows.
    """
    compiled_tokenizer = share(docs.sparkSession, compile_tokenizer(tokenizer_path))
    texts = docs.select(
        column(id_col).alias("id"),
        F.octet_length(text_or_empty(text_col)).cast("long").alias("n_bytes"),
        F.make_valid_utf8(text_or_empty(text_col)).cast("binary").alias("text"),
    )
    is_long = F.col("n_bytes") > CHUNK_BYTES
    short_texts = texts.filter(~is_long).withColumns(
        {"start": F.lit(0), "end": F.octet_length("text")}
    )
    short_counts = _compute_state_maps(short_texts, compiled_tokenizer).select(
        "id", "n_bytes", F.col("counts")[START]
    )
    long_counts = _count_in_chunks(
        texts.filter(is_long).select("*", text_digest("text")), compiled_tokenizer
    )
    return long_counts.union(short_counts).withColumnRenamed("id", id_col)


def _count_in_chunks(
    texts: DataFrame, compiled_tokenizer: Broadcast, scale: int = 1
) -> DataFrame:
    lookaround = compiled_tokenizer.value[0].reach
    chunks = _split_into_chunks(
        texts, CHUNK_BYTES * scale, CONTEXT_BYTES * scale + lookaround, lookaround
    )
    state_maps = _compute_state_maps(
        chunks.repartition("id", "digest", "position", "dealer"), compiled_tokenizer
    )
    first_aggs = (F.first(name).alias(name) for name in ("moves", "counts"))
    deduplicated = state_maps.groupBy(*_TEXT_KEY, "position").agg(
        *first_aggs, F.count("*").alias("copies")
    )
    chunks_with_entry = with_entry_states(
        deduplicated, [*_TEXT_KEY, "copies"], F.lit(START).cast("long")
    )
    total_sql = (
        "IF(every(counts[entry] IS NOT NULL), sum(counts[entry]), NULL) AS n_tokens"
    )
    totals = checkpoint(
        chunks_with_entry.groupBy(*_TEXT_KEY, "copies").agg(F.expr(total_sql))
    )

    count_per_copy = F.expr("explode(array_repeat(n_tokens, INT(copies))) AS n_tokens")
    resolved = totals.filter("n_tokens IS NOT NULL").select(
        "id", "n_bytes", count_per_copy
    )
    unresolved = measure(totals.filter("n_tokens IS NULL").select(*_TEXT_KEY))
    if not unresolved.rows:
        return resolved
    retry_texts = inner_join_lookup(texts, unresolved, _TEXT_KEY)
    return resolved.union(_count_in_chunks(retry_texts, compiled_tokenizer, 16 * scale))


def _split_into_chunks(
    texts: DataFrame, size: int, before: int, after: int
) -> DataFrame:
    """Return one row per chunk, spanning ``start`` to ``end`` in a ``text`` that includes context.

    ``dealer`` is the source partition id, used as a salt to spread the chunks of duplicate rows.
    """

    def iter_chunks(text: bytes) -> Iterator[tuple[int, int, int, bytes]]:
        def align_to_char(offset: int) -> int:
            offset = min(max(offset, 0), len(text))
            while offset < len(text) and text[offset] & 0xC0 == 0x80:
                offset -= 1
            return offset

        boundaries = map(align_to_char, range(0, len(text) + size, size))
        for position, (start, end) in enumerate(pairwise(boundaries)):
            window_start = align_to_char(start - before)
            window_end = align_to_char(end + after + 3)
            yield position, start - window_start, end - window_start, text[
                window_start:window_end
            ]

    def split_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            rows = (
                (i, *chunk)
                for i, text in enumerate(to_utf8_bytes(batch["text"]))
                for chunk in iter_chunks(text)
            )
            for chunk_batch in batched(rows, _CHUNKS_AT_ONCE):
                row_indices, *columns = map(pa.array, zip(*chunk_batch))
                keys = batch.select(_TEXT_KEY).take(row_indices)
                yield pa.record_batch([*keys.columns, *columns], schema.names)

    chunk_fields = StructType.fromDDL(
        "position LONG, start LONG, end LONG, text BINARY"
    )
    schema = StructType([*texts.select(*_TEXT_KEY).schema, *chunk_fields])
    return texts.mapInArrow(split_partition, schema).withColumn(
        "dealer", F.spark_partition_id()
    )


def _compute_state_maps(chunks: DataFrame, compiled_tokenizer: Broadcast) -> DataFrame:
    """Replace each chunk with its exit states (``moves``) and token ``counts`` by entry state."""

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches, max_bytes=2**19):
            transitions, counts = _build_transition_tables(
                batch, *compiled_tokenizer.value
            )
            passthrough = batch.drop_columns(input_cols)
            yield passthrough.append_column("moves", transitions).append_column(
                "counts", counts
            )

    input_cols = ["text", "start", "end"]
    map_type = MapType(LongType(), LongType())
    schema = (
        StructType([*chunks.drop(*input_cols).schema])
        .add("moves", map_type)
        .add("counts", map_type)
    )
    return chunks.mapInArrow(map_partition, schema)


def _build_transition_tables(
    chunks: pa.RecordBatch, breaker: WordBreaker, transducer: CountingTransducer
) -> tuple[pa.MapArray, pa.MapArray]:
    """Build each chunk's exit state and token count maps, keyed by entry state.

    Every word begins in ``START``, so only a chunk's first word is rerun for each entry state.
    """
    transducer.trim()
    texts = to_utf8_bytes(chunks["text"])
    symbols, is_word_start = breaker.read(texts)
    text_offsets = sizes_to_offsets([len(text) for text in texts])[:-1]
    starts, ends = (text_offsets + chunks[name].to_numpy() for name in ("start", "end"))
    is_boundary = is_word_start.copy()
    is_boundary[starts] = is_boundary[ends] = True
    boundaries = np.append(np.flatnonzero(is_boundary), len(symbols))
    word_exit_states, word_counts = transducer.run(
        symbols, boundaries[:-1], boundaries[1:], START
    )

    first_word = np.searchsorted(boundaries, starts)
    end_word = np.searchsorted(boundaries, ends)
    word_starts = np.where(is_word_start[starts], starts, boundaries[first_word - 1])
    # A word may start before the context window, but any ``longest`` consecutive bytes of it
    # contain a token boundary.
    spans = np.where(
        word_starts < text_offsets + breaker.reach,
        breaker.reach + transducer.longest,
        0,
    )
    chunk_indices, entry_states = _find_entry_states(
        transducer, symbols, word_starts, spans, starts
    )

    second_word = np.minimum(first_word + 1, end_word)
    cumulative_counts = sizes_to_offsets(word_counts)
    exit_states, counts = transducer.run(
        symbols,
        starts[chunk_indices],
        boundaries[second_word][chunk_indices],
        entry_states,
    )
    counts += (cumulative_counts[end_word] - cumulative_counts[second_word])[
        chunk_indices
    ]
    exit_states = np.where(
        (second_word < end_word)[chunk_indices],
        word_exit_states[end_word - 1][chunk_indices],
        exit_states,
    )
    exit_states[is_word_start[ends][chunk_indices]] = START
    map_offsets = pa.array(
        np.searchsorted(chunk_indices, range(len(chunks) + 1)), pa.int32()
    )
    keys, exit_states = transducer.fingerprints(entry_states), transducer.fingerprints(
        exit_states
    )
    return tuple(
        pa.MapArray.from_arrays(map_offsets, keys, values)
        for values in (exit_states, counts)
    )


def _find_entry_states(
    transducer: CountingTransducer,
    symbols: np.ndarray,
    word_starts: np.ndarray,
    spans: np.ndarray,
    chunk_starts: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (chunk index, candidate entry state) pairs as two parallel arrays.

    The transducer is run to each chunk's start from every offset within its span of the word start.
    """
    num_runs = 1 + np.minimum(spans, chunk_starts - word_starts)
    chunk_indices = np.repeat(np.arange(len(chunk_starts)), num_runs)
    run_starts = (
        word_starts[chunk_indices]
        + np.arange(len(chunk_indices))
        - sizes_to_offsets(num_runs)[chunk_indices]
    )
    packed_pairs = np.unique(
        chunk_indices << 32
        | transducer.run(symbols, run_starts, chunk_starts[chunk_indices], START)[0]
    )
    return packed_pairs >> 32, packed_pairs & 0xFFFFFFFF
