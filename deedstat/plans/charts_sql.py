"""DuckDB reference queries for the chart data."""

from deedstat.plans.distributions_sql import (
    price_bins_sql,
    price_box_stats_sql,
    price_outliers_sql,
)
from deedstat.plans.holdout_sql import TRAINING
from deedstat.plans.trends_sql import trend_points

TRAINING_BOX_OUTLIERS = price_outliers_sql(TRAINING)

TRAINING_CHART_TABLES = f"""
WITH training AS MATERIALIZED {TRAINING}
SELECT 'hist_price' AS chart, NULL::TEXT AS label, lo + 0.25 AS x, n, NULL::DOUBLE AS y
FROM ({price_bins_sql("training")})
UNION ALL
SELECT 'hist_' || facet, level::TEXT, lo + 0.25, n, NULL
FROM ({price_bins_sql("training", "borough")} UNION ALL {price_bins_sql("training", "tax_class")})
UNION ALL
SELECT 'trend_' || series, NULL, x, n, price_millions FROM {trend_points("training")}
UNION ALL
SELECT 'box_' || dimension, label, NULL, n, median FROM ({price_box_stats_sql("training")})
"""
