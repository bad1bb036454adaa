"""DuckDB reference query for feature drift, summed over the levels of both distributions."""

from deedstat.plans.cleaning_sql import NEW_SALES, SALES
from deedstat.plans.drift import FEATURES
from deedstat.plans.holdout_sql import stratify_sql

_LEVELS = f"""unnest({list(FEATURES)}) AS feature,
              unnest([{", ".join(f"{feature}::TEXT" for feature in FEATURES)}]) AS level"""

SALES_MIX_DRIFT = f"""
WITH training AS MATERIALIZED (SELECT *, stratum AS price_stratum FROM {stratify_sql(SALES)}),
later AS MATERIALIZED (
    SELECT *, date_trunc('month', filed_at)::DATE AS month_start,
           len([b FOR b IN breaks IF b < sale_price]) AS price_stratum
    FROM {NEW_SALES}, (SELECT any_value(breaks) AS breaks FROM training)),
months AS (
    SELECT month_start, count(*) AS n, (SELECT count(*) FROM training) AS n_train
    FROM later GROUP BY month_start),
levels AS (
    SELECT month_start, feature, level, sum(new) AS new, sum(1 - new) AS old
    FROM (SELECT month_start, {_LEVELS}, 1 AS new FROM later
          UNION ALL SELECT month_start, {_LEVELS}, 0 FROM training, months)
    GROUP BY ALL)
SELECT month_start, feature, n, sum(abs(new / n - old / nullif(n_train, 0))) / 2 AS distance
FROM levels JOIN months USING (month_start)
GROUP BY ALL
"""
