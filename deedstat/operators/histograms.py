"""Histograms with right-closed bins centred on multiples of the bin width.

Bin ``k`` is centred on ``k * width``. This index does not depend on the data's range, so rows are
counted in a single scan, and the range and empty bins are derived from the aggregated counts.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deedstat.operators.lookups import with_group_aggregates
from deedstat.staging import checkpoint

# Treat a value just past a bin edge due to floating-point error as being on the edge.
_EDGE_TOLERANCE = 1e-12
_BINS_PER_ARRAY = 10_000


def bin_number(value: Column, width: Column | float) -> Column:
    """Return the bin index ``k`` such that ``(k - 0.5) * width < value <= (k + 0.5) * width``."""
    return F.ceil(value / width - (0.5 + _EDGE_TOLERANCE))


def bin_edges(bin_index: Column, width: Column | float) -> tuple[Column, Column]:
    """Return the ``lo`` and ``hi`` edges of a bin."""
    return ((bin_index - 0.5) * width).alias("lo"), ((bin_index + 0.5) * width).alias(
        "hi"
    )


def histogram(
    df: DataFrame, value_col: Column | str, width: float, facets: Sequence[str] = ()
) -> DataFrame:
    """Count non-null values in fixed-width bins, returning ``bin``, ``lo``, ``hi`` and ``n``.

    Bins are numbered from 0 and span the minimum to the maximum value, including empty bins. The
    first bin also includes its left edge. All facets share the same bins.
    """
    if width <= 0:
        raise ValueError(f"The bin width must be positive, not {width}.")
    values_df = df.select(*facets, value_col, F.lit(float(width))).toDF(
        *facets, "value", "width"
    )
    return _count_in_bins(values_df.filter("value IS NOT NULL"), [], facets)


def histogram_by_bin_count(
    df: DataFrame,
    value_col: Column | str,
    num_bins: Column | int,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute a ``histogram`` with a per-group bin width of ``(max - min) / (num_bins - 1)``.

    If a group's values are all equal or ``num_bins`` is 1, it gets a single bin from min to max.
    """
    values_df = df.select(*by, value_col, F.lit(num_bins)).toDF(*by, "value", "bins")
    values_df = with_group_aggregates(
        checkpoint(values_df.filter("value IS NOT NULL")),
        by,
        F.expr(
            "coalesce(try_divide(max(value) - min(value), max(bins) - 1), 0D) AS width"
        ),
    )
    agg_exprs = (
        "0L AS bin",
        "double(min(value)) AS lo",
        "double(max(value)) AS hi",
        "count(1) AS n",
    )
    single_bins = (
        values_df.filter("width <= 0")
        .groupBy(*by)
        .agg(*map(F.expr, agg_exprs))
        .filter("n > 0")
    )
    return _count_in_bins(values_df.filter("width > 0"), by, []).unionByName(
        single_bins
    )


def _count_in_bins(
    values_df: DataFrame, by: Sequence[str], facets: Sequence[str]
) -> DataFrame:
    """Count values per bin. Each ``by`` group has its own bin range, shared by its ``facets``."""
    keys, width = [*by, *facets], F.col("width")
    bin_index = bin_number(F.col("value"), width).alias("k")
    counts = values_df.groupBy(*keys, "width", bin_index).agg(
        F.expr("count(1) AS n"), F.expr("min(value) AS lowest")
    )
    first_bin_sql = f"floor(min(lowest / width) + {0.5 + _EDGE_TOLERANCE!r}D)"
    counts = with_group_aggregates(
        checkpoint(counts),
        by,
        F.expr(f"{first_bin_sql} AS first_k"),
        F.expr(f"greatest(max(k), {first_bin_sql}) AS last_k"),
    )
    group_cols = [*keys, "width", "first_k"]
    observed_bins = counts.select(*group_cols, F.expr("greatest(k, first_k) AS k"), "n")
    empty_bins = counts.select(*group_cols, "last_k").distinct()
    chunks = empty_bins.selectExpr(
        "*", f"explode(sequence(first_k, last_k, {_BINS_PER_ARRAY})) AS run"
    )
    exploded_index = F.expr(
        f"explode(sequence(run, least(run + {_BINS_PER_ARRAY - 1}, last_k)))"
    )
    empty_bins = chunks.select(*group_cols, exploded_index, F.expr("0L"))
    bins = (
        observed_bins.union(empty_bins)
        .groupBy(*group_cols, "k")
        .agg(F.expr("sum(n) AS n"))
    )
    return bins.select(
        *keys, F.expr("k - first_k AS bin"), *bin_edges(F.col("k"), width), "n"
    )
