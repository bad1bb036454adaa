"""Exploratory summaries of the sales: previews, row counts, distinct values and column profiles."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deedstat.functions.dates import format_year_month, month_start
from deedstat.operators.reshaping import create_small_dataframe, union_by_name, top_rows
from deedstat.operators.sketches import distinct_sketch, limit_sketch_partitions
from deedstat.operators.summaries import approximate_profile, profile
from deedstat.plans.cleaning import (
    CLEAN_COLUMNS,
    IS_CLEAN,
    PRICE,
    SOURCE_COLUMNS,
    clean_sales,
    with_price,
)
from deedstat.plans.holdout import training_sales
from deedstat.sources.register import read_table
from deedstat.staging import checkpoint

PREVIEW_ROWS = 10
# The jobs add these columns for internal use, so they are excluded from the source column count.
_DERIVED_COLUMNS = ("row_id", "year_month", "stratum")


def preview(sales: DataFrame) -> DataFrame:
    """Return the first ten sales by ``row_id``, with the row number in ``position``."""
    columns = ("row_id", *SOURCE_COLUMNS)
    return top_rows(sales.select(*columns), PREVIEW_ROWS, *columns)


def summarize_sales(sales: DataFrame) -> DataFrame:
    """Return one row with the sale, source column and zip code counts, and the mean price."""
    zipcode_stats = sales.groupBy("zipcode").agg(
        F.expr("count(1) AS n"), F.expr("sum(sale_price) AS total")
    )
    return zipcode_stats.selectExpr(
        "coalesce(sum(n), 0) AS n_rows",
        f"{len(sales.drop(*_DERIVED_COLUMNS).columns)} AS n_columns",
        "count(1) AS n_zipcodes",
        "sum(total) / sum(n) AS mean_price",
    )


def first_ten_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten clean sales in extract order."""
    return preview(clean_sales(spark, data_dir))


def distinct_zipcodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct zip codes of the clean sales."""
    return clean_sales(spark, data_dir).select("zipcode").distinct()


def dataset_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the dataset before and after cleaning in a single scan.

    Reports row, column and zip code counts and the minimum and mean price. Any null price makes
    the minimum and mean null for that stage.
    """
    records = read_table(spark, data_dir, "property_sales")
    stage_expr = (
        f"explode(IF({IS_CLEAN}, array('raw', 'clean'), array('raw'))) AS stage"
    )
    zipcode_stats = (
        with_price(records)
        .selectExpr(stage_expr, "zipcode", PRICE)
        .groupBy("stage", "zipcode")
        .agg(
            F.expr("count(1) AS n"),
            F.expr("count_if(sale_price IS NULL) AS unpriced"),
            F.expr("min(sale_price) AS lowest"),
            F.expr("sum(sale_price) AS total"),
        )
    )
    column_counts = [("raw", len(records.columns)), ("clean", len(CLEAN_COLUMNS))]
    stages = union_by_name(
        [
            zipcode_stats,
            create_small_dataframe(spark, column_counts, "stage STRING, n_columns INT"),
        ]
    )
    return stages.groupBy("stage").agg(
        F.expr("coalesce(sum(n), 0) AS n_rows"),
        F.expr("max(n_columns) AS n_columns"),
        F.expr("count(n) AS n_zipcodes"),
        F.expr("coalesce(sum(unpriced), 0) AS n_no_price"),
        F.expr("IF(sum(unpriced) = 0, min(lowest), NULL) AS min_price"),
        F.expr("IF(sum(unpriced) = 0, sum(total) / sum(n), NULL) AS mean_price"),
    )


def training_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten sales of the training set."""
    return preview(training_sales(spark, data_dir))


def training_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training set's row, source column and distinct zip code counts, and mean price."""
    return summarize_sales(training_sales(spark, data_dir))


def training_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each training set column: type, missing count, range, exact quartiles and mean."""
    return profile(training_sales(spark, data_dir), SOURCE_COLUMNS)


def approx_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the numeric columns in one scan, with a quartile rank error of at most 0.1%."""
    sales = clean_sales(spark, data_dir)
    dtypes = dict(sales.dtypes)
    return approximate_profile(
        sales, [name for name in SOURCE_COLUMNS if dtypes[name] != "string"]
    )


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct zip codes, prices and factor combinations, per month and overall.

    The overall row (``all``) merges the monthly HyperLogLog sketches to avoid a second scan.
    """
    columns_by_metric = {
        "n_zipcodes": ["zipcode"],
        "n_prices": [PRICE],
        "n_combinations": ["borough", "building", "zipcode", "commercial"],
    }
    sketches = [
        distinct_sketch(*columns).alias(name)
        for name, columns in columns_by_metric.items()
    ]
    sales = limit_sketch_partitions(clean_sales(spark, data_dir))
    by_month = sales.groupBy(month_start("sale_date").alias("month"))
    monthly_sketches = checkpoint(by_month.agg(F.expr("count(1) AS n"), *sketches))
    period = F.coalesce(format_year_month("month"), F.lit("undated")).alias("period")
    union_exprs = [f"hll_union_agg({name})" for name in columns_by_metric]
    overall = monthly_sketches.selectExpr("'all'", "coalesce(sum(n), 0)", *union_exprs)
    estimates = [f"hll_sketch_estimate({name}) AS {name}" for name in columns_by_metric]
    return (
        monthly_sketches.select(period, "n", *columns_by_metric)
        .union(overall)
        .selectExpr("period", "n", *estimates)
    )
