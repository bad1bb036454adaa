"""Price model experiments: factor order, factor selection, repeated splits and outlier removal."""

from functools import partial
from itertools import permutations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deedstat.functions.measures import rmse
from deedstat.operators.boxes import mark_outliers
from deedstat.operators.effects import fit_effects, with_empty_cell
from deedstat.operators.lookups import join_lookup
from deedstat.operators.reshaping import create_small_dataframe, union_by_name
from deedstat.operators.selection import score_candidates, select_forward
from deedstat.operators.splitting import repeated_stratified_split
from deedstat.operators.tuning import fit_grid
from deedstat.plans.cleaning import PRICE, clean_holdout, clean_sales
from deedstat.plans.holdout import VALIDATION_FRACTION
from deedstat.plans.models import (
    PENALIZED_ORDER,
    PENALTY,
    UNPENALIZED_ORDER,
    fit_price_model,
    price_cells,
    load_register_cells,
)
from deedstat.staging import run_concurrently, spread

UNUSED_FACTORS = (
    "residential",
    "year_built",
    "tax_class",
    "building_class",
    "year_month",
)
SEEDS = (1, 2, 3, 4, 5)
MIN_GAIN_DOLLARS = 1


def factor_order_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the holdout RMSE for all 24 factor orders, with and without regularization.

    Cells are replicated per order with their factor columns permuted, so all orders are fitted in
    the same Spark jobs.
    """
    orders = list(permutations(PENALIZED_ORDER))
    step_cols = [f"turn_{i}" for i in range(len(PENALIZED_ORDER))]
    stack_args = ", ".join(f"{i}, {', '.join(order)}" for i, order in enumerate(orders))

    def replicate_per_order(cells: DataFrame) -> DataFrame:
        string_cells = cells.withColumns(
            {name: F.col(name).cast("string") for name in PENALIZED_ORDER}
        )
        stack_expr = (
            f"stack({len(orders)}, {stack_args}) AS (order_no, {', '.join(step_cols)})"
        )
        return spread(string_cells, fan_out=len(orders)).selectExpr(
            "n", "mean", "variance", stack_expr
        )

    training, validation = load_register_cells(spark, data_dir)
    models = fit_grid(
        replicate_per_order(training), step_cols, [0, PENALTY], by=["order_no"]
    )
    order_label = F.get(F.lit([",".join(order) for order in orders]), "order_no").alias(
        "factor_order"
    )
    scores = models.score(replicate_per_order(with_empty_cell(validation)))
    return scores.select(order_label, "lam", F.expr("rmse_filled AS rmse"))


def extra_factor_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the holdout RMSE with and without each unused predictor as a fifth factor."""
    training, validation = clean_sales(spark, data_dir), clean_holdout(spark, data_dir)
    model = fit_price_model(training)
    training, validation = (
        model.predict(sales).selectExpr(
            *UNUSED_FACTORS, "sale_price - pred_filled AS residual"
        )
        for sales in (training, validation)
    )
    scores = score_candidates(training, validation, "residual", UNUSED_FACTORS, PENALTY)
    return scores.withColumnRenamed("factor", "candidate")


def forward_factor_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run greedy forward selection until no factor reduces the RMSE by more than one dollar."""
    training = clean_sales(spark, data_dir)
    validation = clean_holdout(spark, data_dir)
    candidates = sorted([*PENALIZED_ORDER, *UNUSED_FACTORS])
    steps = select_forward(
        training, validation, PRICE, candidates, PENALTY, MIN_GAIN_DOLLARS
    )
    rows = [(round_no, *step) for round_no, step in enumerate(steps)]
    return create_small_dataframe(
        spark, rows, "round_no INT, factor STRING, rmse DOUBLE"
    )


def repeated_holdout_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the unpenalized models on five splits to check whether their ranking is stable."""
    splits = repeated_stratified_split(
        clean_sales(spark, data_dir), PRICE, "row_id", VALIDATION_FRACTION, SEEDS
    )
    cells = price_cells(splits, "seed", "is_validation")
    models = fit_effects(
        cells.filter("NOT is_validation"), UNPENALIZED_ORDER, by=["seed"]
    )
    empty_cells = create_small_dataframe(
        spark, [(seed, 0) for seed in SEEDS], "seed INT, n BIGINT"
    )
    scores = models.score_steps(
        union_by_name([cells.filter("is_validation"), empty_cells])
    )
    return scores.selectExpr("seed", "step", "n_unseen", "rmse_filled AS rmse")


def outlier_trimmed_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare models trained with and without each building category's outliers.

    Both are scored on the full holdout set.
    """
    flagged_sales = mark_outliers(clean_sales(spark, data_dir), PRICE, ["building"])
    cells = price_cells(flagged_sales, "side")
    validation = clean_holdout(spark, data_dir)

    def evaluate(variant: str, training: DataFrame) -> DataFrame:
        model = fit_effects(training, PENALIZED_ORDER, PENALTY)
        error = F.expr("sale_price - pred_filled")
        metrics = model.predict(validation).agg(
            rmse(error).alias("rmse"), F.avg(F.abs(error)).alias("mae")
        )
        summary = join_lookup(metrics, model.means, [])
        return summary.selectExpr(
            f"'{variant}' AS variant", "n_train", "mu", "rmse", "mae"
        )

    variants = {"all": cells, "trimmed": cells.filter("side IS NULL")}
    return union_by_name(
        run_concurrently(
            spark, *(partial(evaluate, *item) for item in variants.items())
        )
    )
