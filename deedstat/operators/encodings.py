"""Target encoding of categorical factors, for models where one-hot encoding is impractical.

A level is encoded as its target mean minus the global mean, shrunk toward zero for rare levels.
Encodings are applied by joining a lookup table, so there is no limit on a factor's cardinality.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deedstat.operators.effects import cell_means
from deedstat.operators.lookups import join_lookup, filter_measured
from deedstat.operators.reshaping import aggregate_levels
from deedstat.staging import Measured, checkpoint, measure


def fit_encodings(
    df: DataFrame, target_col: str, factors: Sequence[str], penalty: float
) -> Measured:
    """Return ``factor``, ``level`` (string) and the encoding ``code`` for every observed level."""
    level_stats = aggregate_levels(
        df, factors, F.expr("count(1) AS n"), F.avg(target_col).alias("mean")
    )
    level_stats = checkpoint(level_stats)
    code_sql = f"n * (mean - mu) / (n + {penalty!r}D) AS code"
    return measure(
        join_lookup(level_stats, cell_means(level_stats, []), []).selectExpr(
            "factor", "level", code_sql
        )
    )


def encode(df: DataFrame, encodings: Measured, factors: Sequence[str]) -> DataFrame:
    """Add ``<factor>_code`` for each factor. Unseen levels get 0, representing the global mean."""
    dtypes = dict(df.dtypes)
    for factor in factors:
        level_col = F.col("level").cast(dtypes[factor]).alias(factor)
        code_col = F.col("code").alias(f"{factor}_code")
        df = join_lookup(
            df,
            filter_measured(encodings, F.col("factor") == factor, level_col, code_col),
            [factor],
        )
    return df.fillna(0.0, [f"{factor}_code" for factor in factors])
