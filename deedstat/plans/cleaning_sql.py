"""DuckDB reference queries for data cleaning, and SQL fragments shared with other queries."""

COLUMNS = """row_id, borough, building, zipcode, residential, commercial, year_built, tax_class,
             building_class, sale_date, sale_price"""
YEAR_MONTH = "year(sale_date) || '-' || month(sale_date)"
WEEK = "date_trunc('week', sale_date + INTERVAL 108 HOUR)::DATE - 1"


def number(text_expr: str) -> str:
    """Build SQL that parses a string as a finite decimal number, or returns null if invalid."""
    return f"""CASE
        WHEN regexp_full_match({text_expr}, ' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *')
         AND isfinite(try_cast({text_expr} AS DOUBLE)) THEN try_cast({text_expr} AS DOUBLE) END"""


def priced(relation: str) -> str:
    """Build a subquery that adds the parsed ``sale_price`` to ``relation``."""
    return f"(SELECT *, {number('sale_price_text')} AS sale_price FROM {relation})"


def clean_sales_sql(relation: str) -> str:
    """Build a subquery for the clean sales in ``relation``, with price and month label."""
    return f"""(SELECT *, {YEAR_MONTH} AS year_month FROM {priced(relation)}
                WHERE sale_price > 1000 AND zipcode <> 0)"""


SALES = clean_sales_sql("property_sales")
HOLDOUT = clean_sales_sql("holdout_sales")
FILINGS = clean_sales_sql("(SELECT DISTINCT * FROM sale_feed)")
NEW_SALES = f"(SELECT * FROM {FILINGS} WHERE kind = 'new')"

CLEAN_SALES = f"SELECT {COLUMNS}, year_month FROM {SALES}"

CLEAN_HOLDOUT = f"SELECT {COLUMNS}, year_month FROM {HOLDOUT}"

CLEAN_SALES_BY_TEXT = f"""
SELECT {COLUMNS}, {YEAR_MONTH} AS year_month FROM {priced("property_sales")}
WHERE trim(sale_price_text, ' ') > '1000' AND sale_price IS NOT NULL AND zipcode <> 0
"""

CLEANING_AUDIT = f"""
SELECT borough,
       CASE WHEN sale_price IS NULL THEN 'no_price'
            WHEN sale_price <= 1000 THEN 'low_price'
            WHEN coalesce(zipcode, 0) = 0 THEN 'no_zipcode'
            ELSE 'kept' END AS outcome,
       count(*) AS n,
       count(*) / sum(count(*)) OVER (PARTITION BY borough) AS share
FROM {priced("property_sales")}
GROUP BY borough, outcome
"""

PRICE_FILTER_MODES = f"""
SELECT row_id, sale_price_text,
       coalesce(sale_price > 1000, false) AS kept_as_number,
       coalesce(trim(sale_price_text, ' ') > '1000', false) AS kept_as_text
FROM {priced("property_sales")}
WHERE kept_as_number OR kept_as_text
"""

SALE_DATE_PARTS = f"""
SELECT row_id, year(sale_date)::INT AS sale_year, month(sale_date)::INT AS sale_month,
       day(sale_date)::INT AS sale_day, coalesce(year_month, 'NA-NA') AS label, {WEEK} AS week
FROM {SALES}
"""
