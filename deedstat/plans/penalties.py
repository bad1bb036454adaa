"""Regularization penalty tuning for the price model."""

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from deedstat.functions.measures import improvement_pct
from deedstat.operators.effects import (
    fit_effects,
    merge_and_checkpoint_cells,
    with_empty_cell,
)
from deedstat.operators.reshaping import create_small_dataframe
from deedstat.operators.tuning import fit_grid, select_best_penalty, refine_penalty
from deedstat.plans.cleaning import PRICE, clean_sales, get_new_sales
from deedstat.plans.holdout import SEED, split
from deedstat.plans.models import PENALIZED_ORDER, price_cells, load_register_cells
from deedstat.sources.register import read_table
from deedstat.sources.store import StoredTable
from deedstat.staging import new_scratch_path, run_concurrently

PENALTY_GRID = range(0, 50_001, 250)
FINER_STEPS = (25, 1)
NUM_FOLDS = 5
# A small borough's tuning curve can be almost flat; treat RMSEs within this tolerance as ties.
_BOROUGH_TIE_TOLERANCE = 1e-12


def split_cells(sales: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Aggregate sales into training and validation cells (a 90/10 split) in a single scan."""
    cells = price_cells(split(sales), "is_validation")
    return cells.filter("NOT is_validation"), cells.filter("is_validation")


def tuning_curve(training: DataFrame, validation: DataFrame) -> DataFrame:
    """Fit a model per grid penalty on the training cells and score it on the validation cells."""
    return fit_grid(training, PENALIZED_ORDER, PENALTY_GRID).score(validation)


def save_best_model(
    training: DataFrame, curve: DataFrame, model_dir: str
) -> Row | None:
    """Fit and save a model with the tuning curve's best penalty, and return that penalty's row.

    If no penalty can be scored, overwrite the model with an empty table so that a stale model is
    not mistaken for the current one, and return None.
    """
    best = select_best_penalty(curve).first()
    spark = training.sparkSession
    if best is None:
        schema = "factor STRING, level STRING, n BIGINT, effect DOUBLE"
        StoredTable(spark, model_dir).replace(create_small_dataframe(spark, [], schema))
    else:
        fit_effects(training, PENALIZED_ORDER, best.lam).save(model_dir)
    return best


def penalty_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return holdout RMSE for each of the 201 penalties; null if any sale has an unseen level."""
    curve = tuning_curve(*load_register_cells(spark, data_dir))
    return curve.selectExpr("lam", "rmse", "n_unseen AS n_missing")


def split_penalty_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the penalty sweep on the extract's 10% validation split, as the leaderboard does."""
    curve = tuning_curve(*split_cells(clean_sales(spark, data_dir)))
    return curve.selectExpr("lam", "rmse", "n_unseen AS n_missing")


def best_penalty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the penalty with the lowest holdout RMSE and its gain over the mean baseline."""
    best = select_best_penalty(tuning_curve(*load_register_cells(spark, data_dir)))
    gain = improvement_pct("rmse", "baseline_rmse").alias("improvement_pct")
    return best.select("lam", "rmse", gain)


def refined_penalty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best penalty per round of a coarse-to-fine search in steps of 250, 25 and 1."""
    training, validation = load_register_cells(spark, data_dir)
    best_rows = refine_penalty(
        training, validation, PENALIZED_ORDER, PENALTY_GRID, FINER_STEPS
    )
    rows = [
        (round_no, best.lam, best.rmse_filled)
        for round_no, best in enumerate(best_rows, 1)
    ]
    return create_small_dataframe(spark, rows, "round_no INT, lam DOUBLE, rmse DOUBLE")


def cross_validated_penalty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each penalty's five-fold cross-validation RMSE, pooled over all sales.

    The sales are scanned once. Each fold's training cells are merged from the other folds' cells.
    """
    row_hash = f"bigint(conv(left(md5(concat('{SEED}:', row_id)), 8), 16, 10))"
    sales = clean_sales(spark, data_dir).selectExpr(
        "*", f"int({row_hash} % {NUM_FOLDS}) AS fold"
    )
    cells = price_cells(sales, "fold")
    other_folds = F.expr(f"explode(array_remove(sequence(0, {NUM_FOLDS - 1}), fold))")
    training = merge_and_checkpoint_cells(
        cells.withColumn("fold", other_folds), ["fold", *PENALIZED_ORDER]
    )
    models = fit_grid(training, PENALIZED_ORDER, PENALTY_GRID, by=["fold"])
    pooled_rmse = "sqrt(try_divide(sum(n * pow(rmse_filled, 2)), sum(n))) AS rmse"
    return models.score(with_empty_cell(cells)).groupBy("lam").agg(F.expr(pooled_rmse))


def per_borough_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune a separate model for each borough and return its best penalty and RMSE."""
    training, validation = load_register_cells(spark, data_dir)
    factors = [factor for factor in PENALIZED_ORDER if factor != "borough"]
    curves = fit_grid(training, factors, PENALTY_GRID, by=["borough"]).score(validation)
    best = select_best_penalty(
        curves, "rmse_filled", ["borough"], _BOROUGH_TIE_TOLERANCE
    )
    counts = ("n_train", "n AS n_validation")
    return best.selectExpr(
        "borough", *counts, "mu", "lam", "rmse_filled AS rmse", "baseline_rmse"
    )


def tuned_price_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Tune the penalty on the 10% validation split, save the best ``model`` and return its table.

    If no penalty can be scored, because a validation level is unseen or there are too few sales,
    there is no model and the result is empty.
    """
    training, validation = split_cells(clean_sales(spark, data_dir))
    model_table = StoredTable(
        spark, f"{output_dir or new_scratch_path(spark, 'tuned')}/model"
    )
    save_best_model(training, tuning_curve(training, validation), model_table.path)
    return model_table.read().withColumn(
        "lam", F.lit(model_table.note("penalty")).cast("double")
    )


def tuned_model_on_later_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the tuned model on newly filed sales that were not used for fitting or tuning."""
    new_sales = get_new_sales(
        read_table(spark, data_dir, "sale_feed"), PRICE, *PENALIZED_ORDER
    )
    (training, validation), test_cells = run_concurrently(
        spark,
        lambda: load_register_cells(spark, data_dir),
        lambda: price_cells(new_sales),
    )
    models = fit_grid(training, PENALIZED_ORDER, PENALTY_GRID)
    best = select_best_penalty(models.score(validation), "rmse_filled")
    test_scores = models.score(test_cells).filter("n > 0")
    return best.selectExpr("lam", "rmse_filled AS tuning_rmse").join(
        test_scores.selectExpr(
            "lam",
            "n AS n_test",
            "n_unseen",
            "rmse_filled AS test_rmse",
            "baseline_rmse",
        ),
        "lam",
    )
