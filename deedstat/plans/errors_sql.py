"""DuckDB reference queries for model error analysis."""

from deedstat.plans.cleaning_sql import HOLDOUT, SALES
from deedstat.plans.models_sql import PENALIZED_ORDER, fit_predict_sql, rmse

_ERRORS = f"""(
    SELECT *, sale_price - filled_4 AS error, nullif(sum(error * error) OVER (), 0) AS total
    FROM {fit_predict_sql(SALES, HOLDOUT)} WHERE NOT trains)"""

_MONTHLY = (
    f"(SELECT *, date_trunc('month', sale_date)::DATE AS month_start FROM {SALES})"
)

_HISTORY = f"""(
    SELECT * FROM {SALES} JOIN (SELECT DISTINCT month_start FROM {_MONTHLY})
    ON sale_date < month_start)"""

ERROR_BY_SEGMENT = f"""
SELECT borough, building, count(*) AS n, avg(error) AS bias, {rmse("filled_4")} AS rmse,
       {rmse("mu")} AS baseline_rmse, sum(error * error / total) AS error_share
FROM {_ERRORS}
GROUP BY borough, building
"""

LARGEST_ERRORS = f"""
SELECT (row_number() OVER worst)::INT AS position, row_id, sale_price, filled_4 AS pred, error,
       sum(error * error) OVER worst / total AS cumulative_share
FROM {_ERRORS}
WINDOW worst AS (ORDER BY abs(error) DESC, row_id)
QUALIFY position <= 100
"""

MONTHLY_BACKTEST = f"""
SELECT month_start, count(*) FILTER (trains) AS n_train, count(*) FILTER (NOT trains) AS n_test,
       count(*) FILTER (unseen_4 > 0) AS n_unseen, {rmse("filled_4")} AS rmse,
       {rmse("mu")} AS baseline_rmse
FROM {fit_predict_sql(_HISTORY, _MONTHLY, by="month_start")}
GROUP BY month_start
HAVING n_train > 0
"""


def _gradients_sql() -> str:
    """Build SQL that backpropagates holdout RMSE gradients through the factors to ``slope_0``."""
    query = f"""
        SELECT *, 0 AS slope_5, sqrt(avg(pow(miss, 2)) OVER ()) AS error,
               miss / count(miss) OVER () / IF(error > 1e-13 * mu, error, NULL) AS pull
        FROM (SELECT *, IF(trains, NULL, filled_4 - sale_price) AS miss
              FROM {fit_predict_sql(SALES, HOLDOUT)})"""
    for k, factor in reversed(list(enumerate(["lam", *PENALIZED_ORDER]))):
        query = f"""
            SELECT *, slope_{k + 1} + sum(IF(trains, -slope_{k + 1}, pull)) OVER level
                      / (count(*) FILTER (trains) OVER level + IF({k} > 0, lam, 0)) AS slope_{k}
            FROM ({query}) WINDOW level AS (PARTITION BY {factor})"""
    return f"({query})"


TRAINING_SALE_INFLUENCE = f"""
SELECT row_id, sale_price, sale_price - pred_4 AS residual,
       IF(error > 1e-13 * mu, slope_0, NULL) AS slope, residual * slope AS influence
FROM {_gradients_sql()}
WHERE trains
"""
