"""DuckDB SQL for dataset previews, size summaries and column profiles."""

from deedstat.plans.cleaning_sql import COLUMNS, SALES, priced
from deedstat.plans.holdout_sql import TRAINING


def preview_sql(sales: str) -> str:
    """Build SQL for the first ten rows of a relation, ordered by ``row_id``."""
    return f"""SELECT (row_number() OVER (ORDER BY row_id))::INT AS position, {COLUMNS}
               FROM {sales} ORDER BY row_id LIMIT 10"""


def _stage_summary_sql(stage: str, n_columns: int, relation: str) -> str:
    return f"""
        SELECT '{stage}' AS stage, count(*) AS n_rows, {n_columns} AS n_columns,
               count(DISTINCT [zipcode]) AS n_zipcodes, count(*) - count(sale_price) AS n_no_price,
               IF(n_no_price = 0, min(sale_price), NULL) AS min_price,
               IF(n_no_price = 0, avg(sale_price), NULL) AS mean_price
        FROM {relation}"""


def _column_profile_sql(column: str, column_type: str) -> str:
    value = {"number": column, "date": f"epoch({column})", "text": "NULL"}[
        column_type
    ] + "::DOUBLE"
    return f"""
        SELECT '{column}' AS column_name, '{column_type}' AS type, count(*) AS n,
               count(*) - count({column}) AS n_missing, min({value}) AS min,
               quantile_cont({value}, 0.25) AS q1, quantile_cont({value}, 0.5) AS median,
               avg({value}) AS mean, quantile_cont({value}, 0.75) AS q3, max({value}) AS max
        FROM training"""


_COLUMN_TYPES = {
    "borough": "number",
    "building": "text",
    "zipcode": "number",
    "residential": "number",
    "commercial": "number",
    "year_built": "number",
    "tax_class": "number",
    "building_class": "text",
    "sale_date": "date",
    "sale_price": "number",
}

FIRST_TEN_SALES = preview_sql(SALES)

DISTINCT_ZIPCODES = f"SELECT DISTINCT zipcode FROM {SALES}"

DATASET_OVERVIEW = f"""
{_stage_summary_sql("raw", 16, priced("property_sales"))} UNION ALL {_stage_summary_sql("clean", 12, SALES)}
"""

TRAINING_PREVIEW = preview_sql(TRAINING)

TRAINING_SIZE = f"""
SELECT count(*) AS n_rows, 10 AS n_columns, count(DISTINCT zipcode) AS n_zipcodes,
       avg(sale_price) AS mean_price
FROM {TRAINING}
"""

TRAINING_PROFILE = f"WITH training AS MATERIALIZED {TRAINING}" + " UNION ALL ".join(
    _column_profile_sql(column, column_type)
    for column, column_type in _COLUMN_TYPES.items()
)
