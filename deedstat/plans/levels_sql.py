"""DuckDB SQL for factor level statistics."""

from deedstat.plans.cleaning_sql import NEW_SALES, SALES
from deedstat.plans.distributions_sql import histograms_sql
from deedstat.plans.holdout_sql import TRAINING


def _unpivot_factors_sql(sales: str) -> str:
    return f"""(SELECT *, unnest(['borough', 'commercial', 'building', 'zipcode']) AS factor,
                       unnest([borough::TEXT, commercial::TEXT, building, zipcode::TEXT]) AS level
                FROM {sales})"""


def level_means_sql(sales: str) -> str:
    """Build a query for the count, mean price and minimum-count flags per factor and level."""
    return f"""
        SELECT factor, level, count(*) AS n, avg(sale_price) AS mean_price,
               count(*) OVER (PARTITION BY factor) >= 10 AS enough_levels, n >= 10 AS enough_sales
        FROM {_unpivot_factors_sql(sales)} GROUP BY factor, level"""


def borough_effect_bins_sql(sales: str) -> str:
    """Build a query for the histogram of borough effects."""
    effects = f"""(
        SELECT 'borough' AS scale, 0 AS level,
               avg(sale_price) - (SELECT avg(sale_price) FROM {sales}) AS value
        FROM {sales} GROUP BY borough)"""
    return f"SELECT bin, lo, hi, n FROM {histograms_sql(effects, '(highest - lowest) / 9')}"


def level_mean_bins_sql(sales: str) -> str:
    """Build a query for the level mean histograms of every factor except borough."""
    means = f"""(
        SELECT factor AS scale, 0 AS level, mean_price AS value FROM ({level_means_sql(sales)})
        WHERE factor = 'zipcode' OR (factor <> 'borough' AND enough_levels))"""
    bin_width = "(highest - lowest) / IF(scale = 'zipcode', 2, 29)"
    return f"SELECT scale AS factor, bin, lo, hi, n FROM {histograms_sql(means, bin_width)}"


LEVEL_MEAN_PRICES = level_means_sql(SALES)

BOROUGH_EFFECT_HISTOGRAM = borough_effect_bins_sql(SALES)

LEVEL_MEAN_HISTOGRAMS = level_mean_bins_sql(SALES)

TRAINING_FACTOR_HISTOGRAMS = f"""
{level_mean_bins_sql(TRAINING)} UNION ALL SELECT 'borough', * FROM ({borough_effect_bins_sql(TRAINING)})
"""

BUILDING_SPELLINGS = f"""
SELECT regexp_extract(building, '[^ ]+') AS code, building, count(*) AS n,
       avg(sale_price) AS mean_price, count(*) OVER (PARTITION BY code) AS n_spellings
FROM {SALES}
GROUP BY building
"""

UNSEEN_LEVELS = f"""
SELECT factor, level, count(*) AS n, min(filed_at) AS first_filed_at
FROM {_unpivot_factors_sql(NEW_SALES)} AS filed
WHERE NOT EXISTS (SELECT 1 FROM {_unpivot_factors_sql(SALES)} AS known
                  WHERE known.factor = filed.factor
                    AND known.level IS NOT DISTINCT FROM filed.level)
GROUP BY ALL
"""
