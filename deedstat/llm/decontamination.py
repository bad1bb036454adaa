"""Detect benchmark contamination in training texts by winnowing (Schleimer et al. 2003).

Both sides hash every n-gram of ``gram`` words and keep the minimum hash in each window of
``window`` words as a fingerprint. Two texts that share a window select the same n-gram from it, so
no shared span of that length is missed, although only about a third of the n-grams are kept. After
a join on fingerprints, each match is extended in both directions by comparing the actual words, so
there are no false positives.

A fixed-size bitmap of the benchmark's fingerprints filters out clean text before the join.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deedstat.llm.arrays import (
    sizes_to_offsets,
    to_list_array,
    run_starts,
    split_text_batches,
)
from deedstat.llm.frames import (
    nest_row,
    column,
    text_digest,
    inner_join_lookup,
    text_or_empty,
    get_column_type,
    unnest_row,
)
from deedstat.llm.words import ALPHANUMERIC, Words, ngram_hashes, split_words
from deedstat.operators.lookups import join_lookup
from deedstat.staging import Measured, checkpoint, measure

BITMAP_BITS_PER_FINGERPRINT = 1024
MAX_BITMAP_BITS = 2**27

_SEEDS_SCHEMA = """seeds ARRAY<STRUCT<
    position: LONG, window: LONG, fingerprint: LONG, before: ARRAY<BINARY>, onward: ARRAY<BINARY>
>>"""


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    gram: int = 6,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Find the word spans in each document that match a window of a benchmark item.

    ``benchmark`` must have ``item_id`` and ``text``. Words are runs of letters and digits, with A-Z
    lowercased and all non-ASCII characters treated as letters. A window is ``window`` consecutive
    words of an item, or the whole item if it is shorter. Returns one row per input row: the ID,
    ``n_words``, ``n_hit``, ``contaminated``, ``items`` (the matched item IDs, as sorted strings)
    and ``spans`` (zero-based ``start`` and ``end`` word offsets of each matched span).

    Texts are searched in full regardless of length, and null or empty texts have no words. Items
    with a null ID produce matches but are not listed, and duplicate item IDs are listed once. Null
    and duplicate document IDs are passed through. Other columns are ignored. An empty benchmark
    produces no matches, and an empty ``docs`` produces no rows.
    """
    texts = docs.select(
        column(id_col).alias("id"), text_digest(text_col), text_or_empty(text_col)
    )
    scanned, matches = _find_matches(texts, benchmark, window, gram)
    return join_lookup(
        scanned.drop("seeds"), measure(_merge_match_spans(matches)), ["digest"]
    ).select(
        F.col("id").alias(id_col),
        "n_words",
        F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.isnotnull("n_hit").alias("contaminated"),
        F.coalesce("items", F.array()).alias("items"),
        F.coalesce("spans", F.array()).alias("spans"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    gram: int = 6,
    text_col: str = "text",
) -> DataFrame:
    """Drop the rows that ``find_contamination`` would flag, preserving all columns."""
    _, matches = _find_matches(
        docs.select(text_digest(text_col), text_or_empty(text_col)),
        benchmark,
        window,
        gram,
    )
    contaminated = measure(
        matches.select("digest", F.lit(True).alias("leaked")).distinct()
    )
    flagged = join_lookup(
        nest_row(docs, text_digest(text_col)), contaminated, ["digest"]
    )
    return unnest_row(flagged.filter("leaked IS NULL"))


def winnow(
    words: Words, start_mask: np.ndarray, window: int, gram: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the position and hash of the minimum-hash n-gram in each window.

    Only windows that begin where ``start_mask`` is true are considered.
    """
    gram = min(gram, window)
    hashes = ngram_hashes(words.hashes, gram) + np.uint64(window)
    min_hashes = hashes.copy()
    min_offsets = np.zeros(len(hashes), np.int32)
    for step in range(1, window - gram + 1):
        is_lower = hashes[step:] < min_hashes[:-step]
        np.maximum(
            min_offsets[:-step], is_lower * np.int32(step), out=min_offsets[:-step]
        )
        np.minimum(min_hashes[:-step], hashes[step:], out=min_hashes[:-step])
    positions = np.flatnonzero(start_mask) + min_offsets[start_mask]
    positions = positions[run_starts(positions)]
    return positions, hashes[positions].view(np.int64)


def _find_matches(
    texts: DataFrame, benchmark: DataFrame, window: int, gram: int
) -> tuple[DataFrame, DataFrame]:
    """Return per-text word counts and the matches (``digest``, ``item``, ``start``, ``end``)."""
    if not 1 <= gram <= window:
        raise ValueError(
            "A run must have at least one word and at most those of a window."
        )
    benchmark_seeds = measure(_extract_benchmark_seeds(benchmark, window, gram))
    scanned = checkpoint(_extract_document_seeds(texts, benchmark_seeds, gram))
    candidates = inner_join_lookup(
        scanned.select("digest", F.inline("seeds")),
        benchmark_seeds,
        ["fingerprint", "window"],
    )
    start = F.col("position") - _common_prefix_length("before", "item_before")
    end = F.col("position") + _common_prefix_length("onward", "item_onward")
    extended = candidates.select(
        "digest", "item", "window", start.alias("start"), end.alias("end")
    )
    return scanned, extended.filter("end - start >= window").drop("window")


def _extract_benchmark_seeds(benchmark: DataFrame, window: int, gram: int) -> DataFrame:
    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches, max_rows=256):
            words = split_words(batch["text"], ALPHANUMERIC)
            window_sizes = np.minimum(words.sizes, window)[words.owners]
            fingerprints = {
                size: winnow(
                    words,
                    (window_sizes == size) & (words.remaining >= size),
                    size,
                    gram,
                )
                for size in np.unique(window_sizes).tolist()
            }
            yield pa.record_batch(
                {
                    "item": batch["item"],
                    "seeds": _build_seeds(words, fingerprints, gram),
                }
            )

    items = benchmark.select(
        F.col("item_id").cast("string").alias("item"), text_or_empty("text")
    )
    fingerprinted = items.mapInArrow(
        fingerprint_batches, f"item STRING, {_SEEDS_SCHEMA}"
    )
    seeds = fingerprinted.select("item", F.inline("seeds"))
    renames = {"before": "item_before", "onward": "item_onward"}
    return seeds.drop("position").distinct().withColumnsRenamed(renames)


def _extract_document_seeds(
    texts: DataFrame, benchmark_seeds: Measured, gram: int
) -> DataFrame:
    """Extract each text's fingerprints that pass the bitmap filter, per benchmark window size."""
    window_sizes = [
        row.window
        for row in benchmark_seeds.frame.select("window").distinct().collect()
    ]
    broadcast_bitmap = texts.sparkSession.sparkContext.broadcast(
        _build_bitmap(benchmark_seeds)
    )

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        bitmap = broadcast_bitmap.value
        for batch in split_text_batches(batches):
            words = split_words(batch["text"], ALPHANUMERIC)
            fingerprints = {}
            for size in window_sizes:
                positions, hashes = winnow(words, words.remaining >= size, size, gram)
                in_bitmap = (
                    bitmap[hashes >> 6 & len(bitmap) - 1] >> (hashes & 63) & 1 == 1
                )
                fingerprints[size] = positions[in_bitmap], hashes[in_bitmap]
            with_counts = batch.drop_columns("text").append_column(
                "n_words", pa.array(words.sizes)
            )
            yield with_counts.append_column(
                "seeds", _build_seeds(words, fingerprints, gram)
            )

    passthrough_fields = (
        f"{name} {get_column_type(texts, name)}"
        for name in texts.columns
        if name != "text"
    )
    return texts.mapInArrow(
        fingerprint_batches,
        ", ".join([*passthrough_fields, "n_words LONG", _SEEDS_SCHEMA]),
    )


def _build_bitmap(benchmark_seeds: Measured) -> np.ndarray:
    """Build a bitmap of 64-bit blocks with one bit set per fingerprint.

    A denser bitmap only lets more candidates reach the join and does not affect the result.
    """
    n_bits = min(
        2 ** (benchmark_seeds.rows * BITMAP_BITS_PER_FINGERPRINT).bit_length(),
        MAX_BITMAP_BITS,
    )
    bitmap = np.zeros(max(n_bits // 64, 1), np.int64)
    block_index = F.expr(f"shiftright(fingerprint, 6) & {len(bitmap) - 1} AS cell")
    bitmask = F.expr("bit_or(shiftleft(1L, INT(fingerprint & 63))) AS bits")
    blocks = benchmark_seeds.frame.groupBy(block_index).agg(bitmask).toArrow()
    bitmap[blocks["cell"].to_numpy()] = blocks["bits"].to_numpy()
    return bitmap


def _build_seeds(
    words: Words, fingerprints: dict[int, tuple[np.ndarray, np.ndarray]], gram: int
) -> pa.Array:
    """Return each text's fingerprints, with the words of every window that could contain them."""
    parts = [
        np.stack([idx, np.full(len(idx), size), keys])
        for size, (idx, keys) in fingerprints.items()
    ]
    table = np.hstack([np.empty((3, 0), np.int64), *parts])
    word_idx, window_sizes, hashes = table[:, np.argsort(table[0])]
    text_idx = np.searchsorted(words.bounds, word_idx, "right") - 1
    positions = word_idx - words.bounds[text_idx]
    remaining = words.bounds[text_idx + 1] - word_idx

    def gather_words(
        starts: np.ndarray, counts: np.ndarray, direction: int
    ) -> pa.Array:
        offsets = sizes_to_offsets(counts)
        steps = np.arange(offsets[-1]) - np.repeat(offsets[:-1], counts)
        codes = words.codes[np.repeat(starts, counts) + direction * steps]
        return to_list_array(words.vocabulary.take(codes), offsets)

    seeds = {
        "position": positions,
        "window": window_sizes,
        "fingerprint": hashes,
        "before": gather_words(
            word_idx - 1, np.clip(window_sizes - gram, 0, positions), -1
        ),
        "onward": gather_words(word_idx, np.minimum(window_sizes, remaining), 1),
    }
    return to_list_array(
        pa.record_batch(seeds).to_struct_array(),
        np.searchsorted(word_idx, words.bounds),
    )


def _common_prefix_length(left: str, right: str) -> Column:
    is_equal = F.zip_with(left, right, lambda a, b: F.coalesce(a == b, F.lit(False)))
    return F.array_position(F.array_append(is_equal, False), False) - 1


def _merge_match_spans(matches: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent matches per text, deduplicating copies before the shuffle."""
    window_spec = Window.partitionBy("digest").orderBy("start", "end", "item")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_span_start = F.coalesce(F.col("start") > prev_max_end, F.lit(True))
    spans = (
        matches.distinct()
        .withColumn("opening", F.when(is_span_start, F.col("start")))
        .withColumn("start", F.max("opening").over(window_spec))
        .groupBy("digest", "start")
        .agg(F.max("end").alias("end"), F.collect_set("item").alias("items"))
    )
    return spans.groupBy("digest").agg(
        F.sum(F.col("end") - F.col("start")).alias("n_hit"),
        F.sort_array(F.array_distinct(F.flatten(F.collect_list("items")))).alias(
            "items"
        ),
        F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"),
    )
