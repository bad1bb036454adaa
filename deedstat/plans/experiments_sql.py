"""DuckDB SQL for the price model experiments, fitting each variant separately."""

from itertools import permutations

from deedstat.plans.cleaning_sql import HOLDOUT, SALES
from deedstat.plans.distributions_sql import flag_outliers_sql
from deedstat.plans.holdout_sql import split
from deedstat.plans.models_sql import (
    PENALIZED_ORDER,
    fit_predict_sql,
    rmse,
    step_scores_sql,
)

_DATASET_CTES = f"WITH sales AS MATERIALIZED {SALES}, holdout AS MATERIALIZED {HOLDOUT}"


def _factor_order_scores_sql(order: tuple[str, ...]) -> str:
    return f"""
        SELECT '{",".join(order)}' AS factor_order, lam, {rmse("filled_4")} AS rmse
        FROM (SELECT unnest([0, 250])::DOUBLE AS lam)
        LEFT JOIN {fit_predict_sql("sales", "holdout", order, "[0, 250]")} USING (lam) GROUP BY lam"""


def _extra_factor_scores_sql(candidate: str) -> str:
    return f"""
        SELECT '{candidate}' AS candidate,
               count(DISTINCT [{candidate}]) FILTER (trains) AS n_levels,
               {rmse("filled_5")} AS rmse, {rmse("filled_4")} AS base_rmse
        FROM {fit_predict_sql("sales", "holdout", [*PENALIZED_ORDER, candidate])}"""


def _seed_scores_sql(seed: int) -> str:
    training = f"(SELECT * FROM {split('sales', seed)} WHERE NOT is_validation)"
    validation = f"(SELECT * FROM {split('sales', seed)} WHERE is_validation)"
    return f"""SELECT {seed} AS seed, step, n_unseen, rmse_filled AS rmse
               FROM {step_scores_sql(training, validation)}"""


def _variant_scores_sql(variant: str, training: str) -> str:
    return f"""
        SELECT '{variant}' AS variant, count(*) FILTER (trains) AS n_train, min(mu) AS mu,
               {rmse("filled_4")} AS rmse,
               avg(abs(sale_price - filled_4)) FILTER (NOT trains) AS mae
        FROM {fit_predict_sql(training, HOLDOUT)}"""


FACTOR_ORDER_COMPARISON = _DATASET_CTES + " UNION ALL ".join(
    map(_factor_order_scores_sql, permutations(PENALIZED_ORDER))
)

EXTRA_FACTOR_GAIN = _DATASET_CTES + " UNION ALL ".join(
    map(
        _extra_factor_scores_sql,
        ["residential", "year_built", "tax_class", "building_class", "year_month"],
    )
)

REPEATED_HOLDOUT_SCORES = _DATASET_CTES + " UNION ALL ".join(
    map(_seed_scores_sql, range(1, 6))
)

OUTLIER_TRIMMED_MODEL = f"""
{_variant_scores_sql("all", SALES)}
UNION ALL
{_variant_scores_sql("trimmed", f"(SELECT * FROM {flag_outliers_sql(SALES, 'building')} WHERE side IS NULL)")}
"""
