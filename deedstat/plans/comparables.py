"""Property valuation based on nearby comparable sales."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deedstat.operators.neighbours import with_nearest
from deedstat.plans.cleaning import filter_clean_sales
from deedstat.sources.register import read_table

MARKET_KEYS = ("zipcode", "building")
NUM_COMPARABLES = 5


def price_by_comparables(
    properties: DataFrame, sales: DataFrame, k: int = NUM_COMPARABLES
) -> DataFrame:
    """Price each property from the nearest sales by floor area in its zip code and building category.

    Non-positive areas are treated as null, and null differences rank last. Ties are broken by
    latest sale date (nulls last), then by smallest ID. ``comparable_ids`` lists up to ``k`` sales
    in that order. ``pred`` is their median price, or null if there are none.
    """
    area = F.expr("IF(floor_area > 0, floor_area, NULL)")
    age_expr = "TIMESTAMP_NTZ '2000-01-01' - sale_date AS age"
    sale_struct = F.expr(
        f"struct(sale_date IS NULL AS undated, {age_expr}, row_id, sale_price)"
    )
    comparables = with_nearest(
        properties, sales, MARKET_KEYS, area, sale_struct, k
    ).selectExpr(
        "property_id",
        "size(nearest) AS n_comparables",
        "nearest.row_id AS comparable_ids",
        "sort_array(nearest.sale_price) AS prices",
    )
    lower, upper = (
        f"get(prices, INT((n_comparables - {offset}) / 2))" for offset in (1, 0)
    )
    return comparables.selectExpr(
        "* EXCEPT (prices)", f"{lower} / 2 + {upper} / 2 AS pred"
    )


def comparable_sales_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each unsold property's five most similar sales and their median price."""
    sales = filter_clean_sales(read_table(spark, data_dir, "property_sales"))
    return price_by_comparables(read_table(spark, data_dir, "unsold_properties"), sales)
