"""DuckDB SQL for the price models. It runs at row level, so it also validates cell aggregation."""

from collections.abc import Sequence

from deedstat.plans.cleaning_sql import HOLDOUT, SALES, priced
from deedstat.plans.holdout_sql import TRAINING, VALIDATION

UNPENALIZED_ORDER = ("borough", "commercial", "building", "zipcode")
PENALIZED_ORDER = ("borough", "building", "zipcode", "commercial")


def fit_predict_sql(
    training: str,
    scoring_data: str | None = None,
    factors: Sequence[str] = PENALIZED_ORDER,
    penalties: str = "[250]",
    by: str = "lam",
) -> str:
    """Build a subquery that fits the model and predicts every row once per penalty ``lam``.

    ``trains`` flags the training rows. Each step ``k`` adds ``effect_k``, the prediction ``pred_k``
    (null after an unseen level), ``filled_k`` (unseen levels contribute 0) and ``unseen_k`` (the
    number of unseen levels).
    """
    query = f"SELECT *, true AS trains FROM {training}"
    if scoring_data:
        query += f" UNION ALL BY NAME SELECT *, false AS trains FROM {scoring_data}"
    query = f"""
        SELECT *, mu AS pred_0, mu AS filled_0, 0 AS unseen_0
        FROM (SELECT *, avg(sale_price) FILTER (trains) OVER (PARTITION BY {by}) AS mu
              FROM (SELECT *, unnest({penalties})::DOUBLE AS lam FROM ({query})))"""
    for k, factor in enumerate(factors, 1):
        query = f"""
            SELECT *, pred_{k - 1} + effect_{k} AS pred_{k},
                   filled_{k - 1} + coalesce(effect_{k}, 0) AS filled_{k},
                   unseen_{k - 1} + (effect_{k} IS NULL)::INT AS unseen_{k}
            FROM (SELECT *, sum(sale_price - pred_{k - 1}) FILTER (trains) OVER level
                            / (count(*) FILTER (trains) OVER level + lam) AS effect_{k}
                  FROM ({query}) WINDOW level AS (PARTITION BY {by}, {factor}))"""
    return f"({query})"


def rmse(prediction: str, predicate: str = "NOT trains") -> str:
    """Build an RMSE aggregate, over holdout rows by default; null if any prediction is null."""
    return f"""IF(count(*) FILTER ({predicate} AND {prediction} IS NULL) = 0,
                  sqrt(avg(pow(sale_price - {prediction}, 2)) FILTER ({predicate})), NULL)"""


def improvement_pct_sql(error: str, baseline: str) -> str:
    """Build an expression for the rounded percentage error reduction from the baseline."""
    return f"round_even(100 * (1 - {error} / nullif({baseline}, 0)), 2)"


def model_table_sql(
    training: str, factors: Sequence[str] = PENALIZED_ORDER, penalties: str = "[250]"
) -> str:
    """Build a query for the overall mean and each level's effect under a single penalty."""
    level_queries = [
        f"SELECT '{factor}', {factor}::TEXT, count(*), min(effect_{k}) FROM model GROUP BY {factor}"
        for k, factor in enumerate(factors, 1)
    ]
    return f"""
        WITH model AS MATERIALIZED {fit_predict_sql(training, None, factors, penalties)}
        SELECT 'mu' AS factor, NULL::TEXT AS level, count(*) AS n, min(mu) AS effect FROM model
        UNION ALL {" UNION ALL ".join(level_queries)}"""


def step_scores_sql(training: str, validation: str) -> str:
    """Build a subquery for the validation scores of the five unpenalized models."""
    scores_query = " UNION ALL ".join(
        f"""SELECT {k} AS step, count(*) FILTER (pred_{k} IS NULL) AS n_missing,
                   count(*) FILTER (unseen_{k} > 0) AS n_unseen, {rmse(f"pred_{k}")} AS rmse,
                   {rmse(f"filled_{k}")} AS rmse_filled, {rmse("mu")} AS baseline_rmse
            FROM predictions""" for k in range(5)
    )
    return f"""(WITH predictions AS MATERIALIZED (
                    SELECT * FROM {fit_predict_sql(training, validation, UNPENALIZED_ORDER, "[0]")} WHERE NOT trains)
                {scores_query})"""


MEAN_BASELINE = f"""
SELECT count(*) FILTER (trains) AS n_train, min(mu) AS mu,
       count(*) FILTER (NOT trains) AS n_validation, {rmse("pred_0")} AS rmse
FROM {fit_predict_sql(SALES, HOLDOUT, ())}
"""

SEQUENTIAL_EFFECTS = model_table_sql(SALES, UNPENALIZED_ORDER, "[0]")

REGULARIZED_EFFECTS = model_table_sql(SALES)

SHRUNK_ZIPCODE_EFFECTS = f"""
SELECT zipcode, count(*) AS n, avg(sale_price - mu) AS raw_effect, min(effect_1) AS shrunk_effect,
       min(pred_1) AS shrunk_price
FROM {fit_predict_sql(SALES, None, ["zipcode"])}
GROUP BY zipcode
"""

CUMULATIVE_MODEL_SCORES = f"""
SELECT step, n_missing, rmse, {improvement_pct_sql("rmse", "baseline_rmse")} AS improvement_pct
FROM {step_scores_sql(SALES, HOLDOUT)}
"""

VALIDATION_PREDICTIONS = f"""
SELECT row_id, sale_price, pred_0, pred_1, pred_2, pred_3, pred_4
FROM {fit_predict_sql(TRAINING, VALIDATION, UNPENALIZED_ORDER, "[0]")}
WHERE NOT trains
"""

PREDICT_UNSOLD_PROPERTIES = f"""
SELECT property_id, unseen_4 AS n_unseen, pred_4 AS pred, filled_4 AS pred_filled
FROM {fit_predict_sql(SALES, "unsold_properties")}
WHERE NOT trains
"""

_LEVEL_MEANS = " UNION ALL ".join(
    f"""SELECT '{factor}' AS factor, {factor}::TEXT AS level, count(*) AS n,
               n - count(sale_price) AS n_missing, avg(sale_price) AS mean_known
        FROM entries GROUP BY {factor}""" for factor in PENALIZED_ORDER
)

EFFECTS_WITH_MISSING_PRICES = f"""
WITH entries AS MATERIALIZED (
    SELECT * FROM {priced("property_sales")}
    WHERE trim(sale_price_text, ' ') > '1000' AND zipcode <> 0)
SELECT means.factor, means.level, means.n, n_missing,
       IF(n_missing = 0, mean_known, NULL) AS mean_price,
       IF(sum(n_missing) OVER () = 0, known.effect, NULL) AS effect,
       mean_known, known.effect AS effect_known
FROM ({_LEVEL_MEANS}) AS means
LEFT JOIN ({model_table_sql("(SELECT * FROM entries WHERE sale_price IS NOT NULL)")}) AS known
ON means.factor = known.factor AND means.level IS NOT DISTINCT FROM known.level
"""
