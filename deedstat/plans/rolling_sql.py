"""DuckDB SQL for the rolling twelve-month sales summary."""

from deedstat.plans.cleaning_sql import NEW_SALES, SALES

ROLLING_TWELVE_MONTHS = f"""
SELECT year_month, count(*) AS n, count(filing_id) AS n_added,
       avg(sale_price) / 1e6 AS price_millions
FROM (SELECT * FROM {SALES} UNION ALL BY NAME SELECT * FROM {NEW_SALES})
WHERE date_diff('month', sale_date, (SELECT max(filed_at) FROM sale_feed)) BETWEEN 0 AND 11
GROUP BY year_month
"""
