"""DataFrame reshaping helpers shared by several operators."""

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from deedstat.functions.text import quoted


def compute_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column so that downstream filters do not recompute it.

    Catalyst inlines a column's expression into every filter that references it. It cannot inline
    through a generator, so exploding a one-element array ensures one evaluation per row.
    """
    return df.withColumn(name, F.explode(F.array(value)))


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def unpivot_factors(
    df: DataFrame, factors: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot factors to long format: the ``keep`` columns, ``factor`` and a string ``level``."""
    string_exprs = [
        F.expr(f"string({quoted(factor)}) AS {quoted(factor)}") for factor in factors
    ]
    return df.select(*keep, *string_exprs).unpivot(
        list(keep), list(factors), "factor", "level"
    )


def aggregate_levels(
    df: DataFrame, factors: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Compute the aggregates per ``factor`` and ``level`` (as a string) in a single scan."""
    string_exprs = ", ".join(f"string({quoted(factor)})" for factor in factors)
    levels = df.selectExpr("*", f"posexplode(array({string_exprs})) AS (factor, level)")
    aggregated = levels.groupBy("factor", "level").agg(*aggregates)
    return aggregated.withColumn("factor", F.get(F.lit(list(factors)), "factor"))


def top_rows(df: DataFrame, count: int, *order: Column | str) -> DataFrame:
    """Return the first ``count`` rows by ``order``, with a leading one-based ``position``."""
    position = F.row_number().over(Window.orderBy(*order))
    return df.orderBy(*order).limit(count).select(position.alias("position"), "*")


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local rows, using Arrow to avoid starting Python workers."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
