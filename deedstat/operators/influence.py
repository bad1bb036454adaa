"""Gradients of the additive model's validation error with respect to each training target.

Refitting once per row is infeasible and unnecessary: the fit is a sequence of linear steps, so one
backward pass gives the gradients for all rows (reverse-mode differentiation). From the last factor
to the first::

    term[level] = (level's validation gradient - later terms summed over its rows) / (n + penalty)

The mean is processed last, without a penalty, and a row's gradient is the sum of its terms. The
gradients therefore form an additive model, which costs as much as the original fit and is applied
with the same lookup joins.
"""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deedstat.functions.text import quoted
from deedstat.operators.effects import EffectsModel
from deedstat.staging import checkpoint, measure, aggregate_and_measure

# An RMSE of at most this fraction of the mean is floating-point noise and is treated as zero.
_ZERO_ERROR_TOLERANCE = 1e-13


def compute_error_gradients(
    model: EffectsModel, train_cells: DataFrame, val_cells: DataFrame
) -> EffectsModel:
    """Return a model whose ``pred`` is the error gradient with respect to a training row's target.

    ``model`` must have been fitted on ``train_cells``. The error is its ``rmse_filled`` on
    ``val_cells``. If the error is null or 0, it is not differentiable and all gradients are null.
    """
    if model.by:
        raise ValueError(
            "Slopes are computed for a single model, not for one per group."
        )
    score = model.score(val_cells).first()
    factors = list(map(quoted, model.effects))
    has_gradient = (
        score.rmse_filled is not None
        and score.rmse_filled > _ZERO_ERROR_TOLERANCE * abs(score.mu)
    )
    scale = F.lit(score.n * score.rmse_filled if has_gradient else None).cast("double")
    grad_col = (F.expr("n * (pred_filled - mean)") / scale).alias("pull")
    val_grads = checkpoint(
        model.predict(val_cells).select(*factors, F.expr("0L AS n"), grad_col)
    )

    def backpropagate(grad_model: EffectsModel) -> DataFrame:
        return val_grads.union(
            grad_model.predict(train_cells).selectExpr(*factors, "n", "-n * pred")
        )

    grad_model = replace(
        model, means=model.means.project("n_train", "0D AS mu"), effects={}
    )
    term_sql = f"try_divide(sum(pull), sum(n) + {model.penalty!r}D) AS effect"
    for factor in reversed(model.effects):
        levels = (
            backpropagate(grad_model)
            .groupBy(quoted(factor))
            .agg(F.expr("sum(n) AS n"), F.expr(term_sql))
        )
        grad_model = replace(
            grad_model,
            effects={**grad_model.effects, factor: measure(levels.filter("n > 0"))},
        )
    mean_exprs = (
        "sum(n) AS n_train",
        f"IF({has_gradient}, sum(pull) / sum(n), NULL) AS mu",
    )
    return replace(
        grad_model,
        means=aggregate_and_measure(
            backpropagate(grad_model), [], *map(F.expr, mean_exprs)
        ),
    )
