"""Forward feature selection for the additive model."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deedstat.functions.text import quoted
from deedstat.operators.effects import cell_rmse
from deedstat.operators.lookups import join_lookup
from deedstat.operators.reshaping import (
    aggregate_levels,
    create_small_dataframe,
    union_by_name,
)
from deedstat.operators.tuning import ROUNDING_TOLERANCE
from deedstat.staging import checkpoint, measure, spread, aggregate_and_measure


class SelectionStep(NamedTuple):
    """A selected factor and the resulting validation RMSE. The mean-only baseline has no factor."""

    factor: str | None
    rmse: float


def score_candidates(
    train_df: DataFrame,
    validation_df: DataFrame,
    residual: str,
    candidates: Sequence[str],
    penalty: float,
) -> DataFrame:
    """Score each candidate independently on a model's residuals, in one scan and without a join.

    Returns one row per ``factor`` with its training ``n_levels`` and the validation error with
    (``rmse``) and without it (``base_rmse``). Levels unseen in training have zero effect.
    """
    df = _union_train_validation(train_df, validation_df, residual, candidates)
    all_candidates = create_small_dataframe(
        df.sparkSession, zip(candidates), "factor STRING"
    )
    return _aggregate_candidate_scores(
        union_by_name([_fit_candidate_effects(df, candidates, penalty), all_candidates])
    )


def select_forward(
    train_df: DataFrame,
    validation_df: DataFrame,
    target: str,
    candidates: Sequence[str],
    penalty: float,
    min_gain: float,
) -> list[SelectionStep]:
    """Greedily add factors to a mean-only model while RMSE improves by more than ``min_gain``.

    Each step takes one scan, regardless of the number of candidates. Earlier effects are not
    refitted, and ties go to the first candidate listed. Returns no steps if either input is empty.
    """
    df = spread(_union_train_validation(train_df, validation_df, target, candidates))
    mean = aggregate_and_measure(
        df.filter("_trains"), [], F.expr("avg(_residual) AS _effect")
    )
    df = _subtract_effect(join_lookup(df, mean, []))
    remaining, steps = list(candidates), []
    while remaining:
        candidate_effects = checkpoint(_fit_candidate_effects(df, remaining, penalty))
        scores = {
            row.factor: row
            for row in _aggregate_candidate_scores(candidate_effects)
            .filter("rmse IS NOT NULL")
            .collect()
        }
        if not scores:
            break
        tie_threshold = min(score.rmse for score in scores.values()) * (
            1 + ROUNDING_TOLERANCE
        )
        best = next(
            scores[factor]
            for factor in remaining
            if scores[factor].rmse <= tie_threshold
        )
        steps = steps or [SelectionStep(None, best.base_rmse)]
        if best.base_rmse - best.rmse <= min_gain:
            break
        steps.append(SelectionStep(best.factor, best.rmse))
        remaining.remove(best.factor)
        effects = candidate_effects.filter(F.col("factor") == best.factor).selectExpr(
            f"level AS {quoted(best.factor)}", "effect AS _effect"
        )
        df = _subtract_effect(join_lookup(df, measure(effects), [best.factor]))
    return steps


def _union_train_validation(
    train_df: DataFrame, validation_df: DataFrame, residual: str, factors: Sequence[str]
) -> DataFrame:
    levels = [f"string({quoted(factor)}) AS {quoted(factor)}" for factor in factors]
    return union_by_name(
        df.selectExpr(
            *levels,
            f"double({quoted(residual)}) AS _residual",
            f"{is_train} AS _trains",
        )
        for df, is_train in ((train_df, True), (validation_df, False))
    )


def _subtract_effect(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        "* EXCEPT (_residual, _effect)", "_residual - _effect AS _residual"
    )


def _fit_candidate_effects(
    df: DataFrame, factors: Sequence[str], penalty: float
) -> DataFrame:
    """Fit each factor level's effect on training rows and summarize its validation residuals."""
    train_residual = "IF(_trains, _residual, NULL)"
    validation_residual = "IF(_trains, NULL, _residual)"
    statistics = (
        "count_if(_trains) AS n_train",
        f"coalesce(try_divide(sum({train_residual}), count_if(_trains) + {penalty!r}D), 0) AS effect",
        "count_if(NOT _trains) AS n",
        f"avg({validation_residual}) AS mean",
        f"var_pop({validation_residual}) AS variance",
    )
    return aggregate_levels(df, factors, *map(F.expr, statistics))


def _aggregate_candidate_scores(candidate_effects: DataFrame) -> DataFrame:
    return candidate_effects.groupBy("factor").agg(
        F.expr("count_if(n_train > 0) AS n_levels"),
        F.expr(f"{cell_rmse('effect')} AS rmse"),
        F.expr(f"{cell_rmse('0')} AS base_rmse"),
    )
