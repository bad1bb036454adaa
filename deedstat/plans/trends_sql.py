"""DuckDB SQL for mean-price trends and their local quadratic fits."""

from deedstat.plans.cleaning_sql import SALES, WEEK
from deedstat.plans.models_sql import fit_predict_sql

_PRICE_AGGREGATES = "count(*) AS n, avg(sale_price) / 1e6 AS price_millions"
_WEEK_NUMBER = f"({WEEK} - DATE '1970-01-01')::INT"


def weekly_means_sql(sales: str) -> str:
    """Build SQL for the sale count and mean price per week."""
    return f"SELECT {WEEK} AS week, {_PRICE_AGGREGATES} FROM {sales} GROUP BY ALL"


def trend_points(sales: str) -> str:
    """Build SQL for the sale count and mean price per ``series`` and ``x``."""
    return f"""(
        SELECT series, x, {_PRICE_AGGREGATES}
        FROM (SELECT sale_price,
                     unnest(['week', 'year_built', 'residential', 'commercial']) AS series,
                     unnest([{_WEEK_NUMBER}, year_built, residential, commercial]) AS x
              FROM {sales})
        WHERE CASE series WHEN 'week' THEN x IS NOT NULL WHEN 'year_built' THEN x > 1800
                   ELSE x < 1000 AND sale_price < 1e7 END
        GROUP BY ALL)"""


def smooth_sql(points: str) -> str:
    """Build SQL for a local quadratic fit, returning ``series``, ``grid_no``, ``x`` and ``fit``.

    The query computes a weight for every point in a series at every grid position.
    """
    return f"""(
        WITH points AS MATERIALIZED {points},
        grid AS (
            SELECT series, m, grid_no::INT AS grid_no, lo + grid_no * (hi - lo) / 79 AS spot
            FROM (SELECT series, count(*) AS m, min(x)::DOUBLE AS lo, max(x)::DOUBLE AS hi
                  FROM points GROUP BY series), range(80) AS numbers(grid_no)),
        reached AS (
            SELECT series, grid_no, spot, x - spot AS d, price_millions AS y,
                   list_sort(list(abs(x - spot)) OVER fit)[(3 * m) // 4] AS h
            FROM grid JOIN points USING (series) WINDOW fit AS (PARTITION BY series, grid_no)),
        weighed AS (
            SELECT *, IF(abs(d) < h, pow(1 - pow(abs(d) / h, 3), 3), NULL) AS w FROM reached),
        centred AS (
            SELECT *, -sum(w * d) OVER fit / sum(w) OVER fit AS u0, d + u0 AS u
            FROM weighed WINDOW fit AS (PARTITION BY series, grid_no)),
        bent AS (
            SELECT *, sum(w * u * u * u) OVER fit / sum(w * u * u) OVER fit AS a,
                   sum(w * u * u) OVER fit / sum(w) OVER fit AS b,
                   u * u - a * u - b AS v, u0 * u0 - a * u0 - b AS v0
            FROM centred WINDOW fit AS (PARTITION BY series, grid_no))
        SELECT series, grid_no, spot AS x,
               IF(count(w) >= 3, sum(w * y) / sum(w) + sum(w * u * y * u0) / sum(w * u * u)
                                 + sum(w * v * y * v0) / sum(w * v * v), NULL) AS fit
        FROM bent GROUP BY ALL)"""


_ZIPCODE_WEEKS = f"""(
    SELECT zipcode AS series, {_WEEK_NUMBER} AS x, {_PRICE_AGGREGATES}
    FROM {SALES} WHERE sale_date IS NOT NULL GROUP BY series, x
    QUALIFY count(*) OVER (PARTITION BY series) >= 10)"""

WEEKLY_MEAN_PRICE = weekly_means_sql(SALES)

MEAN_PRICE_BY_PREDICTOR = f"""
SELECT series AS predictor, x, n, price_millions FROM {trend_points(SALES)} WHERE series <> 'week'
"""

WEEKLY_PRICE_SMOOTH = f"""
SELECT grid_no, x, fit FROM {smooth_sql(trend_points(SALES))} WHERE series = 'week'
"""

PREDICTOR_PRICE_SMOOTH = f"""
SELECT series AS predictor, grid_no, x, fit FROM {smooth_sql(trend_points(SALES))}
WHERE series <> 'week'
"""

ZIPCODE_TREND_SMOOTHS = (
    f"SELECT series AS zipcode, grid_no, x, fit FROM {smooth_sql(_ZIPCODE_WEEKS)}"
)

MIX_ADJUSTED_WEEKLY_TREND = f"""
SELECT {WEEK} AS week, {_PRICE_AGGREGATES}, avg(pred_4) / 1e6 AS expected_millions,
       avg(mu + sale_price - pred_4) / 1e6 AS adjusted_millions
FROM {fit_predict_sql(SALES)}
GROUP BY ALL
"""
