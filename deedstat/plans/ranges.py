"""Price prediction intervals with a target coverage, using split conformal prediction.

A new sale's residual is equally likely to take any rank among ``n`` holdout residuals. With
``k = (n + 1) DIV 40``, it therefore falls below the k-th smallest with probability at most 1/40,
and likewise above the k-th largest, regardless of the residual distribution (Vovk et al., 2005).
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deedstat.operators.effects import EffectsModel
from deedstat.operators.lookups import join_lookup
from deedstat.operators.quantiles import select_rows_at_ranks, tally
from deedstat.plans.cleaning import clean_holdout, clean_sales
from deedstat.plans.models import fit_price_model
from deedstat.sources.register import read_table
from deedstat.staging import Measured, measure, aggregate_and_measure

SEGMENT_KEYS = ("borough", "building")
# Each tail has probability at most 1 / TAIL_DENOMINATOR, which gives a 95% interval.
TAIL_DENOMINATOR = 40


def compute_prediction_intervals(
    model: EffectsModel,
    holdout: DataFrame,
    properties: DataFrame,
    by: Sequence[str] = SEGMENT_KEYS,
    tail_denominator: int = TAIL_DENOMINATOR,
) -> DataFrame:
    """Return ``pred``, ``lo`` and ``hi`` per property, using its segment's holdout residuals.

    A segment with too few residuals falls back to those of all segments and is flagged ``pooled``.
    ``n_calibration`` counts the residuals used. Unseen levels have zero effect on a prediction.
    """
    # A model fitted on no sales predicts null. Its intervals are null, but sales are still counted.
    residuals = tally(
        model.predict(holdout), F.expr("coalesce(sale_price - pred_filled, 0)"), by
    )
    pooled = measure(
        residuals.frame.groupBy("value").agg(F.expr("sum(copies) AS copies"))
    )
    predictions = join_lookup(
        model.predict(properties),
        _compute_error_bounds(residuals, by, tail_denominator, "own"),
        by,
    )
    predictions = join_lookup(
        predictions, _compute_error_bounds(pooled, [], tail_denominator, "all"), []
    )
    return predictions.selectExpr(
        "property_id",
        "pred_filled AS pred",
        "pred_filled + coalesce(own_low, all_low) AS lo",
        "pred_filled + coalesce(own_high, all_high) AS hi",
        "IF(own_low IS NULL, all_n, own_n) AS n_calibration",
        "own_low IS NULL AS pooled",
    )


def calibrated_price_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 95% intervals for unsold properties, calibrated by borough and building category."""
    model = fit_price_model(clean_sales(spark, data_dir))
    unsold = read_table(spark, data_dir, "unsold_properties")
    return compute_prediction_intervals(model, clean_holdout(spark, data_dir), unsold)


def _compute_error_bounds(
    residuals: Measured, by: Sequence[str], tail_denominator: int, prefix: str
) -> Measured:
    """Return each group's residual count and its k-th smallest and largest (null if k is 0)."""
    k = f"(n + 1) DIV {tail_denominator}"
    ranks = {"low": f"{k} - 1", "high": f"n - {k}"}
    bound_exprs = (
        F.expr(
            f"max(IF({rank} BETWEEN below AND below + copies - 1, value, NULL)) AS {prefix}_{bound}"
        )
        for bound, rank in ranks.items()
    )
    ranked_rows = select_rows_at_ranks(residuals, by, ["0", *ranks.values()])
    return aggregate_and_measure(
        ranked_rows, by, F.expr(f"coalesce(max(n), 0) AS {prefix}_n"), *bound_exprs
    )
