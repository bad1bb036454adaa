"""Column profiling, type inference and per-group summaries."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, NumericType, TimestampNTZType, TimestampType

from deedstat.functions.dates import epoch_seconds
from deedstat.functions.parsing import calendar_time, finite_decimal
from deedstat.functions.text import quoted
from deedstat.operators.lookups import with_group_aggregates
from deedstat.operators.quantiles import exact_quantiles, tally
from deedstat.operators.sketches import limit_sketch_partitions, sketch_quartiles

STATISTICS = ("min", "q1", "median", "mean", "q3", "max")


def profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute ``type``, ``n``, ``n_missing`` and the ``STATISTICS`` per column in a single scan.

    ``n`` counts all rows. The statistics are exact and cover the non-null values of ``number``
    columns and of ``date`` columns, in epoch seconds. They are null for ``text`` columns.
    """
    column_types, values = zip(*(_cast_to_double(df, name) for name in columns))
    unpivoted = df.select(F.posexplode(F.array(*values)).alias("column_no", "value"))
    counts = tally(unpivoted, "value", ["column_no"])
    placeholder_rows = df.sparkSession.range(0, len(columns), 1, 1).selectExpr(
        "int(id)", "NULL", "0L"
    )
    aggregates = (
        "sum(copies) AS n",
        "sum(IF(value IS NULL, copies, 0)) AS n_missing",
        "min(value) AS min",
        "sum(value * copies) / sum(IF(value IS NULL, NULL, copies)) AS mean",
        "max(value) AS max",
    )
    column_stats = (
        counts.frame.union(placeholder_rows)
        .groupBy("column_no")
        .agg(*map(F.expr, aggregates))
        .join(exact_quantiles(counts, ["column_no"]).drop("n"), "column_no", "left")
        .withColumn("column_name", F.get(F.lit(list(columns)), "column_no"))
        .withColumn("type", F.get(F.lit(list(column_types)), "column_no"))
    )
    statistics = [f"IF(type = 'text', NULL, {name}) AS {name}" for name in STATISTICS]
    return column_stats.selectExpr("column_name", "type", "n", "n_missing", *statistics)


def approximate_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Profile numeric and date columns with approximate quartiles; ``n`` counts non-null values.

    Each task emits one fixed-size summary per column, regardless of cardinality.
    """
    column_types, values = zip(*(_cast_to_double(df, name) for name in columns))
    if "text" in column_types:
        raise ValueError(
            f"Column {columns[column_types.index('text')]} holds neither numbers nor dates."
        )
    value_columns = [f"value_{i}" for i in range(len(columns))]
    summaries = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.count(value).alias("n"),
            F.min(value).alias("min"),
            F.avg(value).alias("mean"),
            F.max(value).alias("max"),
            sketch_quartiles(value).alias("marks"),
        )
        for name, value in zip(columns, value_columns)
    ]
    return (
        limit_sketch_partitions(df.select(*values).toDF(*value_columns))
        .agg(F.expr("count(1) AS n_rows"), F.array(*summaries).alias("summaries"))
        .selectExpr("n_rows", "inline(summaries)")
        .selectExpr("*", "marks[0] AS q1", "marks[1] AS median", "marks[2] AS q3")
        .selectExpr("column_name", "n", "n_rows - n AS n_missing", *STATISTICS)
    )


def infer_types(df: DataFrame) -> DataFrame:
    """Infer the type of each string column from all of its values.

    Returns a one-based ``position``, ``header``, ``inferred_type`` and counts per type. A column is
    a ``number`` or a ``date`` if all its non-null values parse as that type, ``empty`` if it has
    none, and ``text`` otherwise. ``n_text`` counts the values that parse as neither.
    """
    missing, number, date, text = range(4)
    type_code = (
        F.when(F.isnull("value"), missing)
        .when(F.isnotnull(finite_decimal("value")), number)
        .when(F.isnotnull(calendar_time("value")), date)
        .otherwise(text)
    )
    unpivoted = df.select(
        F.posexplode(F.array(*map(quoted, df.columns))).alias("place", "value")
    )
    placeholder_rows = df.sparkSession.range(0, len(df.columns), 1, 1).selectExpr(
        "int(id)", "NULL"
    )
    count_columns = {
        "n_missing": missing,
        "n_number": number,
        "n_date": date,
        "n_text": text,
    }
    inferred_type = """CASE WHEN n_number + n_date + n_text = 0 THEN 'empty'
                      WHEN n_date + n_text = 0 THEN 'number'
                      WHEN n_number + n_text = 0 THEN 'date'
                      ELSE 'text' END AS inferred_type"""
    header = F.get(F.lit(df.columns), "place").alias("header")
    return (
        unpivoted.select("place", type_code.alias("kind"))
        .union(placeholder_rows)
        .groupBy("place")
        .agg(
            *(
                F.expr(f"count_if(kind = {code}) AS {name}")
                for name, code in count_columns.items()
            )
        )
        .select(
            F.expr("place + 1 AS position"),
            header,
            F.expr(inferred_type),
            *count_columns,
        )
    )


def get_first_row_per_key(
    df: DataFrame, key: str, order: str, columns: Sequence[str]
) -> DataFrame:
    """Return each key's row count ``n`` and the columns of its first row by ``order``."""
    first_row = F.min(F.struct(order, *columns)).alias("first")
    return (
        df.groupBy(key)
        .agg(F.expr("count(1) AS n"), first_row)
        .select(key, "n", "first.*")
    )


def flag_min_count(
    grouped_df: DataFrame,
    flag_column: str,
    min_count: int,
    scope: Literal["table", "group"] = "table",
    by: Sequence[str] = (),
) -> DataFrame:
    """Flag the rows of an aggregated DataFrame that meet a minimum count.

    With scope ``group``, a row's own count ``n`` must reach ``min_count``. With scope ``table``,
    the number of rows sharing its ``by`` columns must reach it, so they pass or fail together.
    """
    if scope == "group":
        return grouped_df.withColumn(flag_column, F.col("n") >= min_count)
    return with_group_aggregates(
        grouped_df, by, (F.count("*") >= min_count).alias(flag_column)
    )


def _cast_to_double(df: DataFrame, name: str) -> tuple[str, Column]:
    """Return a column's type category and its values as doubles. Non-null text becomes 0."""
    data_type = df.schema[name].dataType
    if isinstance(data_type, NumericType):
        return "number", F.expr(f"double({quoted(name)})")
    if isinstance(data_type, (DateType, TimestampNTZType, TimestampType)):
        return "date", epoch_seconds(name)
    return "text", F.expr(f"IF({quoted(name)} IS NULL, NULL, 0D)")
