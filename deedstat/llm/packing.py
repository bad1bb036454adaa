"""Bin packing of token sequences into training windows with the minimum bin slack heuristic.

Planning uses only the length histogram, whose row count is bounded by the window capacity. Each
step starts a window with the longest remaining piece, then fills it as tightly as possible with a
subset-sum search over the remaining lengths (Gupta and Ho 1999; Fleszar and Hindi 2002). That
pattern is repeated while enough pieces remain. Each piece's position is then derived from its rank
among pieces of equal length.

Some corpora have too few short pieces to fill the gaps. If the plan exceeds the padding limit, the
least-filled windows are compacted, and any piece that then crosses a window boundary is split.
"""

import math
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deedstat.llm.frames import nest_row, column, row_hash, unnest_row, with_hash_rank
from deedstat.llm.tokenizing import ID_TYPE, token_pieces
from deedstat.operators.lookups import join_lookup, broadcast_if_small
from deedstat.staging import measure, materialize_as_parquet

_RUN_COLUMNS = [
    "run_length",
    "first_rank",
    "end_rank",
    "per_window",
    "first_token",
    "stride",
]


@dataclass(frozen=True)
class PackingPattern:
    """A layout shared by ``repeats`` windows, with ``counts[length]`` pieces of each length."""

    counts: Mapping[int, int]
    repeats: int

    @property
    def fill(self) -> int:
        """The number of non-padding tokens in each window."""
        return sum(length * count for length, count in self.counts.items())


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    capacity: int = 2048,
    id_col: str = "doc_id",
    text_col: str = "text",
    max_padding: float = 0.01,
) -> DataFrame:
    """Tokenize documents and pack them into sequences of at most ``capacity`` tokens.

    A document is split every ``capacity`` tokens, and at most once more if needed to keep padding
    below the fraction ``max_padding`` of all tokens, plus one sequence. Returns one row per piece:
    the id, ``start``, ``length``, ``ids_crc32``, ``doc_tokens``, ``sequence_id``, ``offset`` and
    ``ids`` (little-endian unsigned 32-bit). Other columns are ignored.

    A null or empty text produces only the EOS token. Rows with a null or duplicate id are packed
    like any other, and empty input returns no rows. The result does not depend on partitioning.
    """
    tokenized = token_pieces(docs, tokenizer_path, eos_id, capacity, id_col, text_col)
    metadata_cols = {
        "ids_crc32": F.crc32("ids"),
        "piece": F.monotonically_increasing_id(),
    }
    pieces = materialize_as_parquet(
        tokenized.withColumns(metadata_cols), "token-pieces"
    )
    piece_hash = F.xxhash64(column(id_col), "start", "ids_crc32").alias("identity")
    items = pieces.select("piece", "length", piece_hash)
    assigned = _assign_sequence_offsets(
        items, capacity, ["identity"], "length", max_padding
    )
    overflow = F.expr(f"offset + length - {capacity} AS overhang")
    positions = measure(assigned.select("piece", "sequence_id", "offset", overflow))
    packed = join_lookup(pieces, positions, ["piece"])
    if not positions.frame.filter("overhang > 0").isEmpty():
        packed = _split_overflow(packed)
    return packed.select(
        column(id_col),
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def pack(
    items: DataFrame, capacity: int, keys: Sequence[str], length_col: str = "length"
) -> DataFrame:
    """Pack items without splitting, adding contiguous, zero-based ``sequence_id`` and ``offset``.

    Items of equal length are ordered by a hash of ``keys``. Items whose length is null, below 1 or
    above ``capacity`` cannot be packed and get nulls. Existing columns with either output name are
    replaced. ``items`` is scanned three times, so it should be materialized.
    """
    return _assign_sequence_offsets(items, capacity, keys, length_col, math.inf)


def _assign_sequence_offsets(
    items: DataFrame,
    capacity: int,
    keys: Sequence[str],
    length_col: str,
    max_padding: float,
) -> DataFrame:
    """Like ``pack``, but an item in a compacted window may overflow into the next sequence."""
    length = column(length_col).cast("long")
    rows = nest_row(
        items,
        F.when(length.between(1, capacity), length).alias("length"),
        F.xxhash64(*map(column, keys)).alias("draw"),
        row_hash(items).alias("tiebreak"),
    )
    histogram = dict(
        rows.filter("length IS NOT NULL").groupBy("length").count().collect()
    )
    layout = _assign_strides(
        list(plan_patterns(histogram, capacity)), capacity, max_padding
    )
    runs = [dict(zip(_RUN_COLUMNS, run)) for run in _iter_pattern_runs(layout)]
    table = pa.Table.from_pylist(
        runs, pa.schema(dict.fromkeys(_RUN_COLUMNS, pa.int64()))
    )
    plan = broadcast_if_small(measure(items.sparkSession.createDataFrame(table)))
    in_run = F.expr("length = run_length AND rank >= first_rank AND rank < end_rank")
    joined = with_hash_rank(rows, ["length"], "draw", "tiebreak").join(
        plan, in_run, "left"
    )
    index = "(rank - first_rank)"
    position = f"(first_token + {index} DIV per_window * stride + {index} % per_window * length)"
    position_cols = {
        "sequence_id": F.expr(f"{position} DIV {capacity}"),
        "offset": F.expr(f"{position} % {capacity}"),
    }
    return unnest_row(joined.withColumns(position_cols), *position_cols)


def plan_patterns(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[PackingPattern]:
    """Yield packing patterns that together cover the length histogram exactly."""
    pending = {
        length: count
        for length, count in sorted(histogram.items(), reverse=True)
        if count
    }
    while pending:
        longest = next(iter(pending))
        counts = find_best_fill(
            {**pending, longest: pending[longest] - 1}, capacity - longest
        )
        counts[longest] += 1
        repeats = min(pending[length] // count for length, count in counts.items())
        for length, count in counts.items():
            pending[length] -= count * repeats
            if not pending[length]:
                del pending[length]
        yield PackingPattern(counts, repeats)


def find_best_fill(available: Mapping[int, int], capacity: int) -> Counter[int]:
    """Return the multiset of available lengths with the largest sum not exceeding ``capacity``.

    Uses an integer bitset in which bit ``s`` marks the sum ``s`` as reachable. Earlier lengths in
    ``available`` are preferred, so listing long ones first saves the short ones for later gaps.
    """
    reachable = 1
    mask = (2 << capacity) - 1
    steps = []
    for length, count in _binary_split_counts(available, capacity):
        steps.append((length, count, reachable))
        reachable |= (reachable << length * count) & mask
        if reachable >> capacity:
            break
    total = reachable.bit_length() - 1
    selected = Counter()
    for length, count, prev_reachable in reversed(steps):
        if not prev_reachable >> total & 1:
            selected[length] += count
            total -= length * count
    return selected


def _binary_split_counts(
    available: Mapping[int, int], capacity: int
) -> Iterator[tuple[int, int]]:
    """Split each length's usable count into groups of 1, 2, 4, ..., which can sum to any count."""
    for length, count in available.items():
        usable, size = min(count, capacity // length), 1
        while usable > 0:
            yield length, min(size, usable)
            usable, size = usable - size, 2 * size


def _assign_strides(
    patterns: Sequence[PackingPattern], capacity: int, max_padding: float
) -> list[tuple[PackingPattern, int]]:
    """Pair each pattern with the stride between its windows. Compacted patterns come last."""
    budget = max_padding * max(
        sum(pattern.fill * pattern.repeats for pattern in patterns), 1
    )
    padding = sum((capacity - pattern.fill) * pattern.repeats for pattern in patterns)
    padded, compacted = list(patterns), []
    if padding >= budget + capacity:
        padded.sort(key=lambda pattern: -pattern.fill)
        while padded and padding > budget:
            least_filled = padded.pop()
            padding -= (capacity - least_filled.fill) * least_filled.repeats
            compacted.append((least_filled, least_filled.fill))
    return [(pattern, capacity) for pattern in padded] + compacted


def _iter_pattern_runs(
    layout: Sequence[tuple[PackingPattern, int]],
) -> Iterator[tuple[int, ...]]:
    """Yield the rank range and token positions (``_RUN_COLUMNS``) for each pattern and length."""
    next_rank, pattern_start = Counter(), 0
    for pattern, stride in layout:
        first_token = pattern_start
        for length, count in sorted(pattern.counts.items(), reverse=True):
            end_rank = next_rank[length] + count * pattern.repeats
            yield length, next_rank[length], end_rank, count, first_token, stride
            next_rank[length], first_token = end_rank, first_token + length * count
        pattern_start += pattern.repeats * stride


def _split_overflow(packed: DataFrame) -> DataFrame:
    """Split each piece's overflow (``overhang``) into a new piece that starts the next sequence."""
    parts = packed.withColumn("part", F.expr("explode(sequence(0, INT(overhang > 0)))"))
    head_length = "(length - greatest(overhang, 0))"
    part_start = f"part * {head_length}"
    length = f"IF(part = 0, {head_length}, overhang)"
    width = ID_TYPE.itemsize
    updated_cols = {
        "start": F.expr(f"start + {part_start}"),
        "length": F.expr(length),
        "sequence_id": F.expr("sequence_id + part"),
        "offset": F.expr("IF(part = 0, offset, 0)"),
        "ids": F.expr(
            f"substring(ids, INT(1 + {width} * {part_start}), INT({width} * {length}))"
        ),
    }
    return parts.withColumns(updated_cols).withColumn("ids_crc32", F.crc32("ids"))
