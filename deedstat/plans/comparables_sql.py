"""DuckDB reference query for comparable sales, ranking every sale in each property's market."""

from deedstat.plans.cleaning_sql import SALES

COMPARABLE_SALES_PRICES = f"""
WITH ranked AS (
    SELECT property_id, row_id, sale_price,
           IF(unsold.floor_area > 0 AND sales.floor_area > 0,
              abs(unsold.floor_area - sales.floor_area), NULL) AS gap,
           row_number() OVER (PARTITION BY property_id
                              ORDER BY gap NULLS LAST, sale_date DESC NULLS LAST, row_id) AS rank
    FROM unsold_properties AS unsold LEFT JOIN {SALES} AS sales
    ON unsold.zipcode = sales.zipcode AND unsold.building IS NOT DISTINCT FROM sales.building
    QUALIFY rank <= 5)
SELECT property_id, count(row_id)::INT AS n_comparables,
       coalesce(list(row_id ORDER BY rank) FILTER (row_id IS NOT NULL), []) AS comparable_ids,
       median(sale_price) AS pred
FROM ranked
GROUP BY property_id
"""
