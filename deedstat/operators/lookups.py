"""Null-safe many-to-one lookup joins."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deedstat.functions.text import quoted
from deedstat.staging import Measured, measure, aggregate_and_measure

BROADCAST_BYTES = 64 * 2**20
# Spark's minimum memory page size: broadcasting this much costs little more than a single row.
TINY_BYTES = 2**20
# Any key outside the 1,000 most frequent accounts for less than 0.1% of the rows.
MAX_HOT_KEYS = 1000
ROWS_PER_SALT = 100_000


def is_small(table: Measured) -> bool:
    """Return whether ``join_lookup`` would broadcast the table, avoiding a shuffle."""
    return table.size_bytes <= BROADCAST_BYTES


def broadcast_if_small(table: Measured) -> DataFrame:
    """Return the DataFrame, with a broadcast hint if its size is within ``BROADCAST_BYTES``."""
    return (
        F.broadcast(table.frame) if table.size_bytes <= BROADCAST_BYTES else table.frame
    )


def broadcast_if_tiny(table: Measured) -> DataFrame:
    """Hint a broadcast if the driver can hold dozens of such tables, otherwise a sort-merge join."""
    return (
        F.broadcast(table.frame)
        if table.size_bytes <= TINY_BYTES
        else table.frame.hint("merge")
    )


def filter_measured(
    table: Measured, condition: Column, *columns: Column | str
) -> Measured:
    """Filter and project a table, re-measuring only if the original is too large to broadcast."""
    filtered_df = table.frame.filter(condition).select(*columns)
    return (
        replace(table, frame=filtered_df)
        if table.size_bytes <= BROADCAST_BYTES
        else measure(filtered_df)
    )


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on ``keys`` with null-safe equality, keeping only the left side's key columns."""
    aliases = {key: f"_right_{key}" for key in keys}
    condition = " AND ".join(
        f"{quoted(key)} <=> {quoted(alias)}" for key, alias in aliases.items()
    )
    joined_df = left.join(right.withColumnsRenamed(aliases), F.expr(condition), how)
    return joined_df.drop(*aliases.values())


def join_lookup(
    rows: DataFrame,
    table: Measured,
    keys: Sequence[str],
    expected: DataFrame | None = None,
) -> DataFrame:
    """Left join ``rows`` to ``table`` with null-safe equality. Multiple matches yield multiple rows.

    A small table is broadcast. A large one uses a shuffle join that salts the hot keys of ``rows``,
    which requires an extra pass to count the keys. A stream cannot be counted in advance, so the
    per-key count ``n`` in ``expected`` is used instead. Without join keys, the table must be a
    single row, whose values are added as literals.
    """
    if not keys:
        return rows.select("*", *table.constants)
    if table.size_bytes <= BROADCAST_BYTES or (rows.isStreaming and expected is None):
        return null_safe_join(rows, broadcast_if_small(table), keys, "left")
    counts = (
        expected
        if rows.isStreaming
        else rows.groupBy(*keys).agg(F.expr("count(1) AS n"))
    )
    return salted_join(rows, table.frame, keys, counts)


def join_lookup_narrow(
    rows: DataFrame,
    table: Measured,
    keys: Sequence[str],
    counts: DataFrame | None = None,
) -> DataFrame:
    """Join like ``join_lookup``, for rows that are cheap to shuffle in a job with many lookups.

    The driver builds every broadcast and retains it for some time after use, so memory usage
    accumulates. This variant therefore broadcasts only tiny tables. Pass ``counts``, with the row
    count ``n`` for each frequent key in ``rows``, to skip the counting pass.
    """
    if table.size_bytes <= TINY_BYTES:
        return join_lookup(rows, table, keys)
    if counts is None:
        counts = rows.groupBy(*keys).agg(F.expr("count(1) AS n"))
    return salted_join(rows, broadcast_if_tiny(table), keys, counts)


def with_group_aggregates(
    rows: DataFrame, by: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Compute aggregates per group and join them back to each row.

    Unlike a window function, this never shuffles a whole group to one task. It scans ``rows`` twice.
    """
    return join_lookup(rows, aggregate_and_measure(rows, by, *aggregates), by)


def flag_members(
    rows: DataFrame, members_df: DataFrame, key: str, flag_col: str
) -> DataFrame:
    """Add a boolean column for whether each row's key is in ``members_df``, ignoring duplicates."""
    member_keys = members_df.select(key).distinct().withColumn(flag_col, F.lit(True))
    return rows.join(member_keys, key, "left").fillna(False, [flag_col])


def salted_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], counts: DataFrame
) -> DataFrame:
    """Left join with hot keys salted to reduce skew, replicating their lookup rows for each salt.

    ``counts`` holds the row count ``n`` for each key in ``rows``.
    """
    salt_counts = counts.select(
        *keys, F.ceil(F.col("n") / ROWS_PER_SALT).alias("_salts")
    )
    hot_keys = measure(
        salt_counts.filter("_salts > 1").orderBy(F.desc("_salts")).limit(MAX_HOT_KEYS)
    )
    if not hot_keys.rows:
        return null_safe_join(rows, table, keys, "left")

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        joined_df = null_safe_join(df, F.broadcast(hot_keys.frame), keys, "left")
        return joined_df.withColumn("_salt", salt).drop("_salts")

    num_salts = F.coalesce("_salts", F.lit(1))
    salted_df = with_salt(rows, F.spark_partition_id() % num_salts)
    replicated_df = with_salt(table, F.explode(F.sequence(F.lit(0), num_salts - 1)))
    return null_safe_join(salted_df, replicated_df, [*keys, "_salt"], "left").drop(
        "_salt"
    )
