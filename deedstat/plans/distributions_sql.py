"""DuckDB reference queries for histograms and box plot statistics."""

from deedstat.plans.cleaning_sql import SALES


def histograms_sql(relation: str, bin_width: str) -> str:
    """Build SQL to bin ``(scale, level, value)`` rows, starting at or below each scale's minimum."""
    return f"""(
        WITH observed AS MATERIALIZED {relation},
        scales AS (
            SELECT scale, min(value) AS lowest, max(value) AS highest, ({bin_width})::DOUBLE AS w,
                   IF(w = 0, lowest, w / 2 + floor((lowest - w / 2) / w) * w) AS origin
            FROM observed GROUP BY scale),
        bins AS (
            SELECT scale, bin, origin + bin * w AS lo, origin + (bin + 1) * w AS hi
            FROM scales,
                 range(IF(w = 0, 1, greatest(ceil((highest - origin) / w), 1))::BIGINT) AS b(bin))
        SELECT bins.scale, levels.level, bin, lo, hi, count(value) AS n
        FROM bins JOIN (SELECT DISTINCT scale, level FROM observed) AS levels USING (scale)
        LEFT JOIN observed ON observed.scale = bins.scale
         AND observed.level IS NOT DISTINCT FROM levels.level
         AND (value > lo OR bin = 0) AND value <= hi
        GROUP BY ALL)"""


def price_bins_sql(sales: str, facet: str = "NULL") -> str:
    """Build SQL for the price histogram of each level of ``facet``."""
    prices = f"""(SELECT '{facet}' AS scale, {facet}::INT AS level, sale_price / 1e6 AS value
                  FROM {sales} WHERE sale_price < 1e7)"""
    return (
        f"SELECT scale AS facet, * EXCLUDE (scale) FROM {histograms_sql(prices, '0.5')}"
    )


def first_sale_per_price_sql(sales: str) -> str:
    """Build SQL that deduplicates sales by price, keeping the lowest ``row_id``."""
    return f"""
        SELECT sale_price, count(*) OVER (PARTITION BY sale_price) AS n, row_id, borough, zipcode,
               building_class, year_month
        FROM {sales} QUALIFY row_number() OVER (PARTITION BY sale_price ORDER BY row_id) = 1"""


def flag_outliers_sql(relation: str, group_keys: str) -> str:
    """Build SQL that adds group quartiles and flags IQR outliers as low or high in ``side``."""
    return f"""(
        WITH members AS MATERIALIZED (SELECT *, struct_pack({group_keys}) AS box FROM {relation})
        SELECT *, CASE WHEN sale_price < q1 - 1.5 * (q3 - q1) THEN 'low'
                       WHEN sale_price > q3 + 1.5 * (q3 - q1) THEN 'high' END AS side
        FROM members
        JOIN (SELECT box, quantile_cont(sale_price, 0.25) AS q1,
                     quantile_cont(sale_price, 0.5) AS median, quantile_cont(sale_price, 0.75) AS q3
              FROM members GROUP BY box) USING (box))"""


def _box_points_sql(sales: str) -> str:
    points = f"""(
        SELECT row_id, sale_price,
               unnest(['year_month', 'borough', 'zipcode', 'building_class']) AS dimension,
               unnest([year_month, borough::TEXT, zipcode::TEXT, building_class]) AS label,
               unnest([1e8, 1e8, 1e8, 1e7]) AS price_limit
        FROM ({first_sale_per_price_sql(sales)}))"""
    return flag_outliers_sql(
        f"(SELECT * FROM {points} WHERE sale_price < price_limit)", "dimension, label"
    )


def price_box_stats_sql(sales: str) -> str:
    """Build SQL for box statistics by month, borough, zip code and building class."""
    return f"""
        SELECT dimension, label, count(*) AS n,
               min(sale_price) FILTER (side IS NULL) / 1e6 AS whisker_lo, min(q1) / 1e6 AS q1,
               min(median) / 1e6 AS median, min(q3) / 1e6 AS q3,
               max(sale_price) FILTER (side IS NULL) / 1e6 AS whisker_hi
        FROM {_box_points_sql(sales)} GROUP BY dimension, label"""


def price_outliers_sql(sales: str) -> str:
    """Build SQL for price outliers by month, borough, zip code and building class."""
    return f"""SELECT dimension, label, row_id, sale_price / 1e6 AS price_millions, side
               FROM {_box_points_sql(sales)} WHERE side IS NOT NULL"""


PRICE_HISTOGRAM = f"SELECT bin, lo, hi, n FROM ({price_bins_sql(SALES)})"

PRICE_HISTOGRAM_FACETED = f"""
{price_bins_sql(SALES, "borough")} UNION ALL {price_bins_sql(SALES, "tax_class")}
"""

FIRST_SALE_PER_PRICE = first_sale_per_price_sql(SALES)

PRICE_BOX_STATS = price_box_stats_sql(SALES)

PRICE_BOX_OUTLIERS = price_outliers_sql(SALES)

ZIPCODE_BOX_ALL_SALES = f"""
SELECT zipcode, count(*) AS n, min(sale_price) FILTER (side IS NULL) AS whisker_lo, q1, median, q3,
       max(sale_price) FILTER (side IS NULL) AS whisker_hi, count(side) AS n_outliers
FROM {flag_outliers_sql(f"(SELECT * FROM {SALES} WHERE sale_price < 1e8)", "zipcode")}
GROUP BY ALL
"""
