"""DuckDB SQL for penalty tuning. The model is refitted on all rows for every penalty."""

from deedstat.plans.cleaning_sql import HOLDOUT, NEW_SALES, SALES
from deedstat.plans.holdout_sql import TRAINING, VALIDATION
from deedstat.plans.models_sql import (
    PENALIZED_ORDER,
    fit_predict_sql,
    improvement_pct_sql,
    model_table_sql,
    rmse,
)

PENALTY_GRID = "range(0, 50001, 250)"


def tuning_curve_sql(
    training: str, validation: str, penalties: str = PENALTY_GRID
) -> str:
    """Build SQL for the validation scores of each penalty."""
    return f"""(
        SELECT lam, {rmse("pred_4")} AS rmse, {rmse("filled_4")} AS rmse_filled,
               {rmse("mu")} AS baseline_rmse, count(*) FILTER (NOT trains) AS n,
               count(*) FILTER (NOT trains AND pred_4 IS NULL) AS n_missing
        FROM (SELECT unnest({penalties})::DOUBLE AS lam)
        LEFT JOIN {fit_predict_sql(training, validation, PENALIZED_ORDER, penalties)} USING (lam)
        GROUP BY lam)"""


def best(scores: str, metric: str = "rmse") -> str:
    """Build SQL for the lowest-error row, breaking floating-point ties by smallest penalty."""
    return f"""(SELECT * FROM {scores} QUALIFY {metric} <= min({metric}) OVER () * (1 + 1e-14)
                ORDER BY lam LIMIT 1)"""


def _refine_penalty_sql(previous_best: str, radius: int, step: int) -> str:
    candidates = f"""(SELECT list(tried) FROM {previous_best}, range(0, 50001, {step}) AS grid(tried)
                WHERE abs(tried - lam) <= {radius})"""
    return best(tuning_curve_sql(SALES, HOLDOUT, candidates), "rmse_filled")


def _fold_curve_sql(fold: int) -> str:
    in_fold = f"('0x' || md5('1:' || row_id)[:8])::BIGINT % 5 = {fold}"
    splits = (
        f"(SELECT * FROM {SALES} WHERE {cond})" for cond in (f"NOT {in_fold}", in_fold)
    )
    return f"SELECT * FROM {tuning_curve_sql(*splits)}"


PENALTY_SWEEP = f"SELECT lam, rmse, n_missing FROM {tuning_curve_sql(SALES, HOLDOUT)}"

SPLIT_PENALTY_SWEEP = (
    f"SELECT lam, rmse, n_missing FROM {tuning_curve_sql(TRAINING, VALIDATION)}"
)

BEST_PENALTY = f"""
SELECT lam, rmse, {improvement_pct_sql("rmse", "baseline_rmse")} AS improvement_pct
FROM {best(tuning_curve_sql(SALES, HOLDOUT))}
"""

REFINED_PENALTY = f"""
WITH coarse AS MATERIALIZED {best(tuning_curve_sql(SALES, HOLDOUT), "rmse_filled")},
finer AS MATERIALIZED {_refine_penalty_sql("coarse", 250, 25)}
SELECT 1 AS round_no, lam, rmse_filled AS rmse FROM coarse
UNION ALL SELECT 2, lam, rmse_filled FROM finer
UNION ALL SELECT 3, lam, rmse_filled FROM {_refine_penalty_sql("finer", 25, 1)}
"""

CROSS_VALIDATED_PENALTY = f"""
SELECT lam, sqrt(sum(n * rmse_filled * rmse_filled) / sum(n)) AS rmse
FROM ({" UNION ALL ".join(_fold_curve_sql(fold) for fold in range(5))})
GROUP BY lam
"""

PER_BOROUGH_MODELS = f"""
WITH ties AS (
    SELECT borough, count(*) FILTER (trains) AS n_train,
           count(*) FILTER (NOT trains) AS n_validation, min(mu) AS mu, lam,
           {rmse("filled_3")} AS rmse, {rmse("pred_0")} AS baseline_rmse
    FROM {fit_predict_sql(SALES, HOLDOUT, PENALIZED_ORDER[1:], PENALTY_GRID, by="lam, borough")}
    GROUP BY borough, lam
    QUALIFY rmse <= min(rmse) OVER (PARTITION BY borough) * (1 + 1e-12))
SELECT DISTINCT ON (borough) * FROM ties ORDER BY lam
"""

TUNED_PRICE_MODEL = f"""
WITH winner AS MATERIALIZED {best(tuning_curve_sql(TRAINING, VALIDATION))}
SELECT effects.*, lam
FROM ({model_table_sql(TRAINING, PENALIZED_ORDER, "(SELECT [lam] FROM winner)")}) AS effects, winner
"""

TUNED_MODEL_ON_LATER_SALES = f"""
WITH winner AS MATERIALIZED {best(tuning_curve_sql(SALES, HOLDOUT), "rmse_filled")}
SELECT lam, winner.rmse_filled AS tuning_rmse, test.n AS n_test, test.n_missing AS n_unseen,
       test.rmse_filled AS test_rmse, test.baseline_rmse
FROM winner JOIN {tuning_curve_sql(SALES, NEW_SALES, "(SELECT [lam] FROM winner)")} AS test USING (lam)
WHERE test.n > 0
"""
