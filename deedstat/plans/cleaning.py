"""Filtering of register records to valid sales.

The register also lists gifts, nominal-price transfers and records without a location. A *clean*
sale has a price above 1000 dollars and a known zip code. Duplicate records are retained.
"""

from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deedstat.functions.dates import format_year_month, nearest_sunday
from deedstat.functions.parsing import finite_decimal
from deedstat.functions.text import join_parts
from deedstat.operators.reshaping import compute_once
from deedstat.sources.register import read_table

PRICE = "sale_price"
NOMINAL_PRICE_THRESHOLD = 1000
PREDICTORS = (
    "borough",
    "building",
    "zipcode",
    "residential",
    "commercial",
    "year_built",
    "tax_class",
    "building_class",
    "sale_date",
)
SOURCE_COLUMNS = (*PREDICTORS, PRICE)
CLEAN_COLUMNS = ("row_id", *SOURCE_COLUMNS, "year_month")

HAS_ZIPCODE = "zipcode <> 0"
PRICE_ABOVE_THRESHOLD = f"sale_price > {NOMINAL_PRICE_THRESHOLD}"
IS_CLEAN = f"{PRICE_ABOVE_THRESHOLD} AND {HAS_ZIPCODE}"
PRICE_TEXT_ABOVE_THRESHOLD = f"trim(sale_price_text) > '{NOMINAL_PRICE_THRESHOLD}'"

ComparisonMode = Literal["number", "text"]


def with_price(df: DataFrame) -> DataFrame:
    """Add ``sale_price``, which is null where ``sale_price_text`` is not a finite number."""
    return compute_once(df, PRICE, finite_decimal("sale_price_text"))


def build_clean_predicate(compare: ComparisonMode = "number") -> str:
    """Build the SQL predicate for ``filter_clean_sales``. Requires a parsed ``sale_price``."""
    price_predicates = {
        "number": PRICE_ABOVE_THRESHOLD,
        "text": f"{PRICE_TEXT_ABOVE_THRESHOLD} AND {PRICE} IS NOT NULL",
    }
    return f"{price_predicates[compare]} AND {HAS_ZIPCODE}"


def filter_clean_sales(df: DataFrame, compare: ComparisonMode = "number") -> DataFrame:
    """Filter a batch or streaming DataFrame to clean sales, adding ``sale_price`` to its columns.

    With ``compare="text"`` the raw price is compared lexicographically, as in tools that leave a
    column with placeholders as strings. ``500`` then passes because it sorts after ``1000``.
    """
    return with_price(df).filter(build_clean_predicate(compare))


def filter_by_raw_price(df: DataFrame) -> DataFrame:
    """Filter like ``filter_clean_sales`` in text mode, but keep unparseable prices as null."""
    return with_price(df.filter(f"{PRICE_TEXT_ABOVE_THRESHOLD} AND {HAS_ZIPCODE}"))


def clean(df: DataFrame, compare: ComparisonMode = "number") -> DataFrame:
    """Filter to clean sales and select the standard ``CLEAN_COLUMNS``."""
    year_month = format_year_month("sale_date").alias("year_month")
    return filter_clean_sales(df, compare).select("row_id", *SOURCE_COLUMNS, year_month)


def get_new_sales(filings: DataFrame, *columns: str) -> DataFrame:
    """Select ``filing_id`` and ``columns`` from clean ``new`` filings and deduplicate the rows."""
    return (
        filter_clean_sales(filings.filter("kind = 'new'"))
        .select("filing_id", *columns)
        .distinct()
    )


def clean_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the extract's clean sales with the source columns, a typed price and a month label."""
    return clean(read_table(spark, data_dir, "property_sales"))


def clean_sales_by_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ``clean_sales`` with the price threshold applied as a string comparison."""
    return clean(read_table(spark, data_dir, "property_sales"), compare="text")


def clean_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clean sales from the register's holdout set."""
    return clean(read_table(spark, data_dir, "holdout_sales"))


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records by borough and cleaning outcome (kept, or the rejection reason)."""
    outcome = f"""CASE WHEN sale_price IS NULL THEN 'no_price'
                       WHEN NOT {PRICE_ABOVE_THRESHOLD} THEN 'low_price'
                       WHEN {HAS_ZIPCODE} THEN 'kept'
                       ELSE 'no_zipcode' END AS outcome"""
    return (
        with_price(read_table(spark, data_dir, "property_sales"))
        .groupBy("borough", F.expr(outcome))
        .agg(F.expr("count(1) AS n"))
        .selectExpr("*", "n / sum(n) OVER (PARTITION BY borough) AS share")
    )


def price_filter_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records that pass the price threshold numerically, lexicographically, or both."""
    return (
        with_price(read_table(spark, data_dir, "property_sales"))
        .selectExpr(
            "row_id",
            "sale_price_text",
            f"({PRICE_ABOVE_THRESHOLD}) IS TRUE AS kept_as_number",
            f"({PRICE_TEXT_ABOVE_THRESHOLD}) IS TRUE AS kept_as_text",
        )
        .filter("kept_as_number OR kept_as_text")
    )


def sale_date_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sale's year, month, day, month label (``NA-NA`` for null dates) and week."""
    year = F.year("sale_date")
    month = F.month("sale_date")
    return clean_sales(spark, data_dir).select(
        "row_id",
        year.alias("sale_year"),
        month.alias("sale_month"),
        F.day("sale_date").alias("sale_day"),
        join_parts([year, month], "-").alias("label"),
        nearest_sunday("sale_date").alias("week"),
    )
