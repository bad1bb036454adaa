"""Splittable reader for CSV files with line breaks inside quoted fields.

Spark's ``multiLine`` option reads each file in a single task, because a task that starts mid-file
cannot know whether it is inside quotes. This reader labels each split's lines for both possible
start states, then resolves the actual state from the final labels of the preceding splits. Lines
that belong to the same record under both states are joined map-side. Only the remaining multi-line
records and each file's first record are shuffled.

The files are scanned once and the labelled lines are materialized, since a second scan could have
different split boundaries if executors were added or removed. Steps that need only a few lines
filter on a stored flag, which lets Parquet skip pages with no matching rows.
"""

from collections.abc import Iterator
from itertools import chain, groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deedstat.exceptions import InputError
from deedstat.functions.parsing import ends_in_quotes
from deedstat.operators.lookups import join_lookup
from deedstat.staging import Measured, measure, materialize_as_parquet

# Each record is stored as a single string, which cannot be much larger than this.
MAX_RECORD_BYTES = 2**30

_SPLIT = ("file_name", "split")
_EARLIER = "PARTITION BY file_name ORDER BY split ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
# Each line gets one label per split start state (outside or inside quotes). `open` is whether a
# quote is open at the end of the line. `back` is the line offset back to the start of its record,
# or null if the record started before the split.
_CASES = ("outside", "inside")
_LABEL = "STRUCT<open: BOOLEAN, back: LONG>"
_WHOLE = "named_struct('open', false, 'back', 0L)"


def read_records(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Read one row per CSV record, with its ``file_name`` and its full text as ``line``.

    ``opens_file`` flags each file's first record. Rows are unordered; sort by ``start`` to restore
    the original order within a file.

    A record ends at an LF or CRLF outside quotes. Inside quotes, both characters are preserved.
    An unclosed quote extends to the end of its file. Raises ``InputError`` if a quote stays open
    for more than ``MAX_RECORD_BYTES``.
    """
    text_df = spark.read.text(paths, lineSep="\n", recursiveFileLookup=True)
    scanned = text_df.select(
        F.expr("_metadata.file_path AS file_name"),
        F.expr("_metadata.file_block_start AS split"),
        F.expr("value AS line"),
        *(ends_in_quotes("value", case == "inside").alias(case) for case in _CASES),
    )
    schema = (
        f"file_name STRING, split LONG, line STRING, outside {_LABEL}, inside {_LABEL}"
    )
    labelled = (
        scanned.mapInArrow(
            _label_quote_states, f"{schema}, place LONG, ends_split BOOLEAN"
        )
        .selectExpr("*", "inside.back IS NULL OR inside.back = place AS may_open")
        .selectExpr(
            "*", f"may_open OR outside <> {_WHOLE} OR inside <> {_WHOLE} AS may_move"
        )
    )
    lines = materialize_as_parquet(labelled, "lines")

    start_states = _resolve_split_start_states(lines)
    _check_unclosed_quotes(start_states)
    resolved = join_lookup(lines, start_states, _SPLIT).selectExpr(
        "*", "IF(starts_inside, inside, outside) AS own"
    )
    start_expr = "IF(own.back IS NULL, carried, named_struct('split', split, 'place', place - own.back))"
    opens_file_expr = "may_open AND start.split = 0 AND start.place = 0 AS opens_file"
    keyed_lines = resolved.withColumn("start", F.expr(start_expr)).selectExpr(
        "*", opens_file_expr
    )
    needs_shuffle = F.expr(f"may_move AND (opens_file OR own <> {_WHOLE})")
    concat_expr = (
        "array_join(sort_array(collect_list(struct(split, place, line))).line, '\\n')"
    )
    merged = (
        keyed_lines.filter(needs_shuffle)
        .groupBy("file_name", "start", "opens_file")
        .agg(F.expr(concat_expr))
    )
    passthrough = keyed_lines.filter(~needs_shuffle).selectExpr(
        "file_name", "start", "false AS opens_file", "line"
    )
    records = passthrough.union(merged)
    return records.selectExpr(
        "file_name",
        "start",
        "IF(endswith(line, '\\r'), left(line, length(line) - 1), line) AS line",
        "opens_file",
    )


def _resolve_split_start_states(lines: DataFrame) -> Measured:
    """Return the splits that start inside quotes, with the open record's start as ``carried``.

    A split preserves the quote state, toggles it, or resets it (ends in the same state regardless
    of how it started). Its start state is therefore the state after the most recent reset, with
    every later toggle applied.
    """
    end_label_exprs = (
        f"{case}.{field} AS {case}_{field}"
        for case in _CASES
        for field in ("open", "back")
    )
    toggle_count_expr = (
        f"count_if(outside_open AND NOT inside_open) OVER ({_EARLIER}) AS flips"
    )
    reset_expr = "IF(outside_open = inside_open, INT(inside_open) + flips, NULL)"
    last_reset_expr = f"last({reset_expr}, true) OVER ({_EARLIER})"
    offset_expr = "IF(starts_inside, inside_back, outside_back)"
    start_expr = f"IF({offset_expr} IS NULL, NULL, named_struct('split', split, 'place', place - {offset_expr}))"
    return measure(
        lines.filter("ends_split")
        .selectExpr(*_SPLIT, "place", *end_label_exprs)
        .selectExpr("*", toggle_count_expr)
        .selectExpr(
            "*", f"(coalesce({last_reset_expr}, 0) + flips) % 2 = 1 AS starts_inside"
        )
        .selectExpr(
            *_SPLIT,
            "starts_inside",
            f"last({start_expr}, true) OVER ({_EARLIER}) AS carried",
        )
        .filter("starts_inside")
    )


def _check_unclosed_quotes(start_states: Measured) -> None:
    """Raise ``InputError`` if a record spans more than ``MAX_RECORD_BYTES``.

    Uses split offsets to detect an unclosed quote before the record's lines are aggregated.
    """
    spans = start_states.frame.groupBy("file_name", "carried").agg(
        F.min("split"), F.max("split")
    )
    oversized = spans.filter(f"`max(split)` - `min(split)` > {MAX_RECORD_BYTES}")
    for file_name, _, min_offset, max_offset in (
        oversized.take(1) if start_states.rows else []
    ):
        raise InputError(
            f"A quote in {file_name} stays open from before byte {min_offset} to after {max_offset}."
        )


def _label_quote_states(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number each split's lines, which arrive in order, and label them for both start states."""
    splits = groupby(
        _slice_batches_by_split(batches),
        lambda batch: [batch[name][0].as_py() for name in _SPLIT],
    )
    for (_, split), split_batches in splits:
        # A file's first split cannot start inside quotes, so its two cases are the same.
        line_count, states = 0, {"outside": (False, -1), "inside": (split > 0, -1)}
        for batch, next_batch in pairwise(chain(split_batches, [None])):
            transitions = [np.asarray(batch[case]) for case in _CASES]
            open_masks = {
                case: _compute_open_quote_mask(*transitions, states[case][0])
                for case in _CASES
            }
            lines, end_indices = _join_lines(
                batch["line"], open_masks["outside"] & open_masks["inside"]
            )
            positions = line_count + np.arange(len(lines))
            labels = {}
            for case, (was_open, prev_start) in states.items():
                is_open = open_masks[case][end_indices]
                is_continuation = np.append(was_open, is_open[:-1])
                record_starts = np.maximum.accumulate(
                    np.where(is_continuation, prev_start, positions)
                )
                offsets = pa.array(positions - record_starts, mask=record_starts < 0)
                labels[case] = pa.StructArray.from_arrays(
                    [is_open, offsets], ["open", "back"]
                )
                states[case] = is_open[-1], record_starts[-1]
            line_count += len(lines)
            key_cols = {name: batch[name][: len(lines)] for name in _SPLIT}
            position_cols = {
                "place": positions,
                "ends_split": (positions == line_count - 1) & (next_batch is None),
            }
            yield pa.record_batch(
                {**key_cols, "line": lines, **labels, **position_cols}
            )


def _join_lines(lines: pa.Array, joins_next: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """Concatenate each line flagged in ``joins_next`` with the next line in its batch.

    Returns the joined lines and the index of the last input line in each.
    """
    end_indices = np.flatnonzero(np.append(~joins_next[:-1], True))
    line_groups = pa.ListArray.from_arrays(np.append(0, end_indices + 1), lines)
    return pc.binary_join(line_groups, pa.scalar("\n", lines.type)), end_indices


def _slice_batches_by_split(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        run_ends = np.union1d(
            *(pc.run_end_encode(batch[name]).run_ends for name in _SPLIT)
        ).tolist()
        yield from (batch[start:end] for start, end in zip([0, *run_ends], run_ends))


def _compute_open_quote_mask(
    from_outside: np.ndarray, from_inside: np.ndarray, starts_inside: bool
) -> np.ndarray:
    """Return whether a quote is open after each line.

    Uses the same toggle and reset logic as ``_resolve_split_start_states``.
    """
    parity = np.logical_xor.accumulate(from_outside & ~from_inside)
    reset_indices = np.where(
        from_outside == from_inside, np.arange(1, len(parity) + 1), 0
    )
    return (
        np.append(starts_inside, from_outside ^ parity)[
            np.maximum.accumulate(reset_indices)
        ]
        ^ parity
    )
