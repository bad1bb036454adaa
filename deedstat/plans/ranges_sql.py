"""DuckDB SQL for price prediction intervals, computed from sorted lists of all residuals."""

from deedstat.plans.cleaning_sql import HOLDOUT, SALES
from deedstat.plans.models_sql import fit_predict_sql

CALIBRATED_PRICE_RANGES = f"""
WITH errors AS MATERIALIZED (
    SELECT borough, building, sale_price - filled_4 AS error
    FROM {fit_predict_sql(SALES, HOLDOUT)} WHERE NOT trains),
tails AS MATERIALIZED (
    SELECT borough, building, grouping(borough) = 1 AS pooled, count(*) AS n, (n + 1) // 40 AS k,
           list(error ORDER BY error)[k] AS low, list(error ORDER BY error DESC)[k] AS high
    FROM errors GROUP BY GROUPING SETS ((borough, building), ()))
SELECT property_id, filled_4 AS pred, pred + coalesce(own.low, pool.low) AS lo,
       pred + coalesce(own.high, pool.high) AS hi, coalesce(own.n, pool.n) AS n_calibration,
       own.n IS NULL AS pooled
FROM {fit_predict_sql(SALES, "unsold_properties")} AS unsold
LEFT JOIN (SELECT * FROM tails WHERE NOT pooled AND n >= 39) AS own
  ON own.borough IS NOT DISTINCT FROM unsold.borough
 AND own.building IS NOT DISTINCT FROM unsold.building
JOIN tails AS pool ON pool.pooled
WHERE NOT trains
"""
