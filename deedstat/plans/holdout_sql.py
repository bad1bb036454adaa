"""DuckDB SQL for the stratified split, implemented with a full sort of each stratum."""

from deedstat.plans.cleaning_sql import COLUMNS, SALES


def stratify_sql(sales: str) -> str:
    """Build a subquery that adds the quartile ``breaks`` and ``stratum`` to each sale."""
    return f"""(
        WITH population AS MATERIALIZED (SELECT * FROM {sales})
        SELECT *, len([b FOR b IN breaks IF b < sale_price])::INT AS stratum
        FROM (SELECT *, marks[1] AS lowest, marks[5] AS highest,
                     list_sort(list_distinct([q FOR q IN marks[2:4] IF q > marks[1]])) AS breaks
              FROM (SELECT *, (SELECT quantile_cont(sale_price, [0, 0.25, 0.5, 0.75, 1])
                               FROM population) AS marks
                    FROM population)))"""


def split(sales: str, seed: int = 1) -> str:
    """Build a subquery that adds ``stratum`` and ``is_validation`` to each sale."""
    return f"""(
        SELECT *, row_number() OVER (PARTITION BY stratum ORDER BY md5('{seed}:' || row_id), row_id)
                  <= (count(*) OVER (PARTITION BY stratum) + 9) // 10 AS is_validation
        FROM {stratify_sql(sales)})"""


TRAINING = f"(SELECT * FROM {split(SALES)} WHERE NOT is_validation)"
VALIDATION = f"(SELECT * FROM {split(SALES)} WHERE is_validation)"

TRAINING_SALES = f"SELECT {COLUMNS}, year_month FROM {TRAINING}"

SPLIT_TRAIN_VALIDATION = (
    f"SELECT row_id, sale_price, stratum, is_validation FROM {split(SALES)}"
)

PRICE_STRATA = f"""
SELECT stratum, IF(stratum = 0, lowest, breaks[stratum]) AS lo,
       coalesce(breaks[stratum + 1], highest) AS hi, count(*) AS n, (count(*) + 9) // 10 AS quota
FROM {stratify_sql(SALES)}
GROUP BY ALL
"""

SPLIT_BALANCE = f"""
SELECT stratum, borough,
       count(*) FILTER (NOT is_validation) AS n_train,
       count(*) FILTER (is_validation) AS n_validation,
       avg(is_validation::INT) AS validation_share,
       avg(sale_price) FILTER (NOT is_validation) AS train_mean,
       avg(sale_price) FILTER (is_validation) AS validation_mean
FROM {split(SALES)}
GROUP BY ALL
"""

SPLIT_BY_PICKED_ROWS = f"""
SELECT row_id, sale_price,
       EXISTS (SELECT 1 FROM picked_rows WHERE picked_rows.row_id = sales.row_id) AS is_validation
FROM {SALES} AS sales
"""
