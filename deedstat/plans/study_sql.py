"""DuckDB SQL for comparing the six price models."""

from deedstat.plans.cleaning_sql import CLEAN_SALES_BY_TEXT
from deedstat.plans.holdout_sql import TRAINING, VALIDATION, split
from deedstat.plans.models_sql import (
    PENALIZED_ORDER,
    fit_predict_sql,
    improvement_pct_sql,
    step_scores_sql,
)
from deedstat.plans.penalties_sql import best, tuning_curve_sql
from deedstat.plans.study import METHODS


def leaderboard_sql(training: str, validation: str) -> str:
    """Build SQL for the model leaderboard from cleaned training and validation sales."""
    return f"""
        SELECT step, {list(METHODS)}[step + 1] AS method, lam, rmse
        FROM (SELECT step, 0::DOUBLE AS lam, rmse FROM {step_scores_sql(training, validation)}
              UNION ALL
              SELECT 5, min(lam), min(rmse) FROM {best(tuning_curve_sql(training, validation))})"""


def tuned_prices_sql(training: str, validation: str) -> str:
    """Build SQL that tunes a model on cleaned sales and predicts prices for unsold properties."""
    predictions = fit_predict_sql(
        training, "unsold_properties", PENALIZED_ORDER, "(SELECT [lam] FROM winner)"
    )
    return f"""
        SELECT property_id, unseen_4 AS n_unseen, pred_4 AS pred, filled_4 AS pred_filled, lam,
               rmse AS validation_rmse
        FROM unsold_properties LEFT JOIN (
            WITH winner AS MATERIALIZED {best(tuning_curve_sql(training, validation))}
            SELECT * FROM {predictions} JOIN winner USING (lam)) USING (property_id)"""


MODEL_LEADERBOARD = leaderboard_sql(TRAINING, VALIDATION)

MODEL_GAINS = f"""
SELECT * EXCLUDE (baseline), {improvement_pct_sql("rmse", "baseline")} AS improvement_pct
FROM (SELECT *, first(rmse) OVER (ORDER BY step) AS baseline FROM ({MODEL_LEADERBOARD}))
"""

TEXT_THRESHOLD_LEADERBOARD = f"""
WITH flagged AS MATERIALIZED {split(f"({CLEAN_SALES_BY_TEXT})")},
training AS (SELECT * FROM flagged WHERE NOT is_validation),
validation AS (SELECT * FROM flagged WHERE is_validation)
SELECT *, rmse / nullif(numeric_rmse, 0) AS rmse_ratio
FROM ({leaderboard_sql("training", "validation")})
JOIN (SELECT step, rmse AS numeric_rmse FROM ({MODEL_LEADERBOARD})) USING (step)
"""
