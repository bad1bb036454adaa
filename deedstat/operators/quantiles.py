"""Exact order statistics and quantiles for groups of any size.

Spark's ``percentile`` holds all distinct values of a group in one buffer. This module first
aggregates rows into value counts. If a group still has many distinct values, the counts are
range-partitioned, and each partition containing no requested rank is collapsed into a single row.
This preserves the requested ranks and leaves few enough rows per group to fit in one task.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deedstat.operators.lookups import join_lookup
from deedstat.staging import Measured, checkpoint, measure

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
SORTABLE_ROWS = 400_000
SLICE_ROWS = 25_000
MAX_SLICES = 50_000


def tally(rows: DataFrame, value: Column | str, by: Sequence[str] = ()) -> Measured:
    """Return value counts, including nulls, as the ``by`` columns, ``value`` and ``copies``."""
    values = rows.select(*by, value).toDF(*by, "value")
    return measure(values.groupBy(*by, "value").agg(F.expr("count(1) AS copies")))


def select_rows_at_ranks(
    counts: Measured, by: Sequence[str], ranks: Sequence[str]
) -> DataFrame:
    """Return the value-count rows at the given ranks among each group's non-null values.

    Each rank is a zero-based SQL expression over the ``by`` columns and ``n``, the number of values
    in the group. Adds the columns ``n`` and ``below``, the number of smaller values.
    """
    return _with_positions(_compact_value_counts(counts, by, ranks), by).filter(
        _contains_any_rank(ranks)
    )


def exact_quantiles(
    counts: Measured, by: Sequence[str] = (), shares: Mapping[str, float] = QUARTILES
) -> DataFrame:
    """Compute ``n`` and one column per named quantile for each group of value counts.

    A quantile is interpolated linearly at position ``(n - 1) * share`` of the sorted values, which
    is definition 7 of Hyndman and Fan (1996).
    """
    literals = [f"{share!r}D" for share in shares.values()]
    ranks = [
        f"{round_fn}((n - 1) * {share})"
        for share in literals
        for round_fn in ("floor", "ceil")
    ]
    percentiles = F.expr(
        f"percentile(value, array({', '.join(literals)}), copies) AS marks"
    )
    quantile_columns = [
        F.expr(f"marks[{i}] AS {name}") for i, name in enumerate(shares)
    ]
    groups = _compact_value_counts(counts, by, ranks).groupBy(*by)
    return groups.agg(F.expr("coalesce(sum(copies), 0) AS n"), percentiles).select(
        *by, "n", *quantile_columns
    )


def with_rank(rows: DataFrame, by: Sequence[str], order: str, slices: int) -> DataFrame:
    """Add a zero-based ``rank`` within each group, sorting in ``slices`` balanced partitions."""
    partitioned = _range_partition(rows, [*by, order], slices)
    keys = [*by, "slice"]
    partition_sizes = partitioned.groupBy(*keys).agg(
        F.expr("slice AS value"), F.expr("count(1) AS copies")
    )
    offsets = measure(_with_positions(partition_sizes, by).select(*keys, "below"))
    rank = (
        F.col("below")
        + F.row_number().over(Window.partitionBy(*keys).orderBy(order))
        - 1
    )
    return join_lookup(partitioned, offsets, keys).select(
        *rows.columns, rank.alias("rank")
    )


def _compact_value_counts(
    counts: Measured, by: Sequence[str], ranks: Sequence[str]
) -> DataFrame:
    """Compact the non-null value counts to a few rows per group, preserving the given ranks."""
    values = counts.frame.filter("value IS NOT NULL")
    if not _has_large_group(counts, by):
        return values
    num_partitions = min(math.ceil(counts.rows / SLICE_ROWS), MAX_SLICES)
    partitioned = _range_partition(values, [*by, "value"], num_partitions)
    keys = [*by, "slice"]
    partition_totals = partitioned.groupBy(*keys).agg(
        F.expr("min(value) AS value"), F.expr("sum(copies) AS copies")
    )
    partition_totals = checkpoint(
        _with_positions(partition_totals, by).withColumn(
            "wanted", _contains_any_rank(ranks)
        )
    )
    detail_rows = join_lookup(
        partitioned, measure(partition_totals.select(*keys, "wanted")), keys
    ).filter("wanted")
    return detail_rows.select(values.columns).union(
        partition_totals.filter("NOT wanted").select(values.columns)
    )


def _has_large_group(counts: Measured, by: Sequence[str]) -> bool:
    if counts.rows <= SORTABLE_ROWS:
        return False
    large_groups = counts.frame.groupBy(*by).count().filter(f"count > {SORTABLE_ROWS}")
    return not by or not large_groups.isEmpty()


def _range_partition(rows: DataFrame, order: Sequence[str], slices: int) -> DataFrame:
    # Range boundaries are sampled, so checkpoint to keep partitions stable across both reads.
    partitioned = rows.repartitionByRange(slices, *order)
    return checkpoint(partitioned.withColumn("slice", F.spark_partition_id()))


def _with_positions(value_counts: DataFrame, by: Sequence[str]) -> DataFrame:
    window = Window.partitionBy(*by).orderBy("value")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return value_counts.select(
        "*",
        F.coalesce(F.sum("copies").over(preceding_window), F.lit(0)).alias("below"),
        F.sum("copies").over(full_window).alias("n"),
    )


def _contains_any_rank(ranks: Sequence[str]) -> Column:
    return F.expr(
        " OR ".join(f"({rank}) BETWEEN below AND below + copies - 1" for rank in ranks)
    )
