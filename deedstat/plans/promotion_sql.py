"""DuckDB SQL for the incumbent/challenger comparison in the monthly model update."""

from deedstat.plans.cleaning_sql import SALES
from deedstat.plans.holdout_sql import split
from deedstat.plans.ledger_sql import MERGED_SALES
from deedstat.plans.models_sql import PENALIZED_ORDER, fit_predict_sql, rmse
from deedstat.plans.penalties_sql import best, tuning_curve_sql


def _evaluate_model_sql(role: str, sales: str) -> str:
    return f"""(
        WITH flagged AS MATERIALIZED {split(sales)},
        training AS (SELECT * FROM flagged WHERE NOT is_validation),
        validation AS (SELECT * FROM flagged WHERE is_validation),
        winner AS MATERIALIZED {best(tuning_curve_sql("training", "validation"), "rmse_filled")}
        SELECT '{role}' AS model, (SELECT count(*) FROM training) AS n_train,
               (SELECT lam FROM winner) AS lam, (SELECT count(*) FROM tests) AS n_test,
               {rmse("filled_4")} AS test_rmse
        FROM {fit_predict_sql("training", "tests", PENALIZED_ORDER, "(SELECT [lam] FROM winner)")})"""


RETRAIN_AND_PROMOTE_MODEL = f"""
WITH aged AS MATERIALIZED (
    SELECT *, date_diff('month', sale_date, (SELECT max(filed_at) FROM sale_feed)) AS age
    FROM {MERGED_SALES}),
tests AS (SELECT * FROM aged ANTI JOIN property_sales USING (row_id) WHERE age = 0),
incumbent AS MATERIALIZED {_evaluate_model_sql("incumbent", SALES)},
challenger AS MATERIALIZED {_evaluate_model_sql("challenger", "(FROM aged WHERE age BETWEEN 1 AND 12)")}
SELECT *, model = IF((SELECT test_rmse FROM incumbent) - (SELECT test_rmse FROM challenger) > 1,
                     'challenger', 'incumbent') AS serving
FROM (FROM incumbent UNION ALL FROM challenger)
"""
