"""Box-plot statistics: quartiles, fences, whiskers and outliers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deedstat.functions.text import quoted
from deedstat.operators.lookups import join_lookup
from deedstat.operators.quantiles import QUARTILES, exact_quantiles, tally
from deedstat.operators.sketches import limit_sketch_partitions, sketch_quartiles
from deedstat.staging import measure

# Tukey's fences: 1.5 interquartile ranges below Q1 and above Q3.
_LOW_FENCE = "q1 - 1.5D * (q3 - q1)"
_HIGH_FENCE = "q3 + 1.5D * (q3 - q1)"


def box_stats(df: DataFrame, value_col: str, by: Sequence[str]) -> DataFrame:
    """Compute ``n``, ``whisker_lo``, exact quartiles, ``whisker_hi`` and ``n_outliers`` per group.

    Whiskers end at the most extreme values on or inside the fences. Nulls are ignored.
    """
    value_counts = tally(df, value_col, by)
    return _with_whiskers(value_counts.frame, exact_quantiles(value_counts, by), by)


def approximate_box_stats(
    df: DataFrame, value_col: str, by: Sequence[str]
) -> DataFrame:
    """Compute ``box_stats`` from quantile sketches, in two scans that shuffle only aggregates.

    Whiskers and outlier counts are exact with respect to the approximate quartiles.
    """
    values_df = df.select(
        *by, F.expr(f"double({quoted(value_col)}) AS value"), F.expr("1L AS copies")
    )
    quartiles_df = (
        limit_sketch_partitions(values_df)
        .groupBy(*by)
        .agg(sketch_quartiles("value").alias("marks"))
    )
    quartile_cols = [
        F.expr(f"marks[{i}] AS {name}") for i, name in enumerate(QUARTILES)
    ]
    return _with_whiskers(values_df, quartiles_df.select(*by, *quartile_cols), by)


def mark_outliers(
    df: DataFrame,
    value_col: str,
    by: Sequence[str],
    quartiles_df: DataFrame | None = None,
) -> DataFrame:
    """Add ``side``: ``low`` or ``high`` for a value outside its group's fences, otherwise null.

    ``quartiles_df`` may be the result of ``box_stats``. If omitted, exact quartiles are computed.
    """
    if quartiles_df is None:
        quartiles_df = exact_quantiles(tally(df, value_col, by), by)
    side_sql = f"""CASE WHEN {quoted(value_col)} < {_LOW_FENCE} THEN 'low'
                    WHEN {quoted(value_col)} > {_HIGH_FENCE} THEN 'high' END AS side"""
    joined_df = join_lookup(df, measure(quartiles_df.select(*by, "q1", "q3")), by)
    return joined_df.selectExpr("* EXCEPT (q1, q3)", side_sql)


def _with_whiskers(
    values_df: DataFrame, quartiles_df: DataFrame, by: Sequence[str]
) -> DataFrame:
    within_fences = f"value BETWEEN {_LOW_FENCE} AND {_HIGH_FENCE}"
    quartile_lookup = measure(quartiles_df.select(*by, *QUARTILES))
    return (
        join_lookup(values_df.filter("value IS NOT NULL"), quartile_lookup, by)
        .groupBy(*by, *QUARTILES)
        .agg(
            F.expr("sum(copies) AS n"),
            F.expr(f"double(min(IF({within_fences}, value, NULL))) AS whisker_lo"),
            F.expr(f"double(max(IF({within_fences}, value, NULL))) AS whisker_hi"),
            F.expr(f"sum(IF({within_fences}, 0, copies)) AS n_outliers"),
        )
        .select(*by, "n", "whisker_lo", *QUARTILES, "whisker_hi", "n_outliers")
    )
