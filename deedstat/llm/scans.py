"""Parallel prefix scan over state transition maps in pure Spark SQL (Blelloch 1990).

A sequential pass over a long input can be parallelized if each chunk maps every possible entry
state to its exit state. The up-sweep recursively composes the maps of adjacent chunks, and the
down-sweep propagates the actual entry state to each chunk.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deedstat.operators.lookups import null_safe_join
from deedstat.staging import checkpoint

FAN_IN = 64


def with_entry_states(
    chunks: DataFrame, keys: Sequence[str], start: Column
) -> DataFrame:
    """Add ``entry``, each chunk's entry state in a sequential pass from initial state ``start``.

    Rows with equal ``keys`` form one input. Each row needs a ``position``, consecutive from 0, and
    ``moves``, a map from entry to exit state. If a map is missing its chunk's entry state, all
    later entry states are null. No task holds more than ``FAN_IN`` chunks of an input at once.
    """
    checkpointed = checkpoint(chunks)
    return _prefix_scan(
        checkpointed, keys, start, checkpointed.agg(F.max("position")).first()[0] or 0
    )


def _prefix_scan(
    chunks: DataFrame, keys: Sequence[str], start: Column, max_position: int
) -> DataFrame:
    def compare_positions(left: Column, right: Column) -> Column:
        return (left["position"] - right["position"]).cast("int")

    def compose(transitions: Column, chunk: Column) -> Column:
        return F.transform_values(transitions, lambda _, state: chunk["moves"][state])

    def append_next_state(states: Column, chunk: Column) -> Column:
        return F.array_append(states, chunk["moves"][F.element_at(states, -1)])

    members = F.array_sort(
        F.collect_list(F.struct(*chunks.drop(*keys).columns)), compare_positions
    )
    blocks = (
        chunks.groupBy(*keys, F.expr(f"position DIV {FAN_IN} AS block"))
        .agg(members.alias("members"))
        .withColumnRenamed("block", "position")
    )
    if max_position < FAN_IN:
        blocks_with_entry = blocks.withColumn("entry", start)
    else:
        blocks = checkpoint(blocks)
        transitions = F.aggregate(
            F.slice("members", 2, FAN_IN), F.col("members")[0]["moves"], compose
        )
        composed = blocks.select(*keys, "position", transitions.alias("moves"))
        block_states = _prefix_scan(composed, keys, start, max_position // FAN_IN).drop(
            "moves"
        )
        blocks_with_entry = null_safe_join(
            blocks, block_states, [*keys, "position"], "inner"
        )
    entry_states = F.slice(
        F.aggregate("members", F.array("entry"), append_next_state),
        1,
        F.size("members"),
    )
    exploded = blocks_with_entry.withColumn("entry", entry_states).select(
        *keys, F.inline(F.arrays_zip("members", "entry"))
    )
    return exploded.select(*keys, "members.*", "entry")
