"""Error analysis and backtesting for the price model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deedstat.functions.dates import month_start
from deedstat.operators.effects import cell_rmse, cell_squared_error, fit_effects
from deedstat.operators.influence import compute_error_gradients
from deedstat.operators.lookups import join_lookup, with_group_aggregates
from deedstat.operators.quantiles import with_rank
from deedstat.operators.reshaping import top_rows
from deedstat.plans.cleaning import PRICE, clean_holdout, clean_sales
from deedstat.plans.models import (
    PENALIZED_ORDER,
    PENALTY,
    fit_price_model,
    price_cells,
    load_register_cells,
)
from deedstat.staging import checkpoint, measure, spread, aggregate_and_measure

NUM_LARGEST_ERRORS = 100


def error_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the model's bias, RMSE and mean-baseline RMSE per borough and building category."""
    training, validation = load_register_cells(spark, data_dir)
    predictions = fit_effects(training, PENALIZED_ORDER, PENALTY).predict(validation)
    segments = predictions.groupBy("borough", "building").agg(
        F.expr("sum(n) AS n"),
        F.expr("sum(n * (mean - pred_filled)) / sum(n) AS bias"),
        F.expr(f"{cell_rmse('pred_filled')} AS rmse"),
        F.expr(f"{cell_rmse('mu')} AS baseline_rmse"),
        F.expr(f"{cell_squared_error('pred_filled')} AS squares"),
    )
    segments = with_group_aggregates(
        checkpoint(segments), [], F.expr("sum(squares) AS total")
    )
    share_expr = "try_divide(squares, total) AS error_share"
    return segments.selectExpr("* EXCEPT (squares, total)", share_expr)


def largest_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 holdout sales by absolute error, with cumulative squared error share."""
    model = fit_price_model(clean_sales(spark, data_dir))
    errors = model.predict(clean_holdout(spark, data_dir)).selectExpr(
        "row_id", PRICE, "pred_filled AS pred", "sale_price - pred_filled AS error"
    )
    total_sse = aggregate_and_measure(errors, [], F.expr("sum(error * error) AS total"))
    top_errors = top_rows(errors, NUM_LARGEST_ERRORS, F.abs("error").desc(), "row_id")
    share_expr = "try_divide(sum(error * error) OVER (ORDER BY position), total) AS cumulative_share"
    return join_lookup(top_errors, total_sse, []).selectExpr(
        "* EXCEPT (total)", share_expr
    )


def monthly_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an expanding-window backtest, scoring each month with a model fitted on earlier months.

    The sales are scanned once, and the models for all months are fitted in the same Spark jobs.
    """
    dated_sales = clean_sales(spark, data_dir).filter("sale_date IS NOT NULL")
    monthly_sales = dated_sales.withColumn("month_start", month_start("sale_date"))
    cells = price_cells(monthly_sales, "month_start")
    scores = fit_effects(
        _build_expanding_window_cells(cells), PENALIZED_ORDER, PENALTY, ["month_start"]
    ).score(cells)
    return scores.filter("n_train > 0").selectExpr(
        "month_start",
        "n_train",
        "n AS n_test",
        "n_unseen",
        "rmse_filled AS rmse",
        "baseline_rmse",
    )


def _build_expanding_window_cells(cells: DataFrame) -> DataFrame:
    """Aggregate the cells of all earlier months for each month with sales.

    A cell's running totals are forward-filled through its next month with sales, so each output
    row is generated only once.
    """
    months = measure(
        with_rank(cells.select("month_start").distinct(), [], "month_start", slices=1)
    )
    window = f"OVER (PARTITION BY {', '.join(PENALIZED_ORDER)} ORDER BY rank)"
    running_totals = join_lookup(cells, months, ["month_start"]).selectExpr(
        *PENALIZED_ORDER,
        "rank",
        f"sum(n) {window} AS n",
        f"sum(n * mean) {window} / sum(n) {window} AS mean",
        f"lead(rank, 1, {months.rows - 1}) {window} AS until",
    )
    fill_ranks = F.expr("explode(sequence(rank + 1, until))")
    forward_filled = running_totals.filter("rank < until").withColumn(
        "rank", fill_ranks
    )
    return spread(join_lookup(forward_filled, months, ["rank"]).drop("rank", "until"))


def training_sale_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the influence of each training sale's price on the holdout RMSE.

    ``slope`` is the derivative of the RMSE with respect to that price, propagated through the mean
    and all effects. ``influence`` is ``residual * slope``, so a positive value means the sale's
    residual increases the error. Both are null if the holdout RMSE is undefined or 0.
    """
    training, validation = load_register_cells(spark, data_dir)
    model = fit_effects(training, PENALIZED_ORDER, PENALTY)
    sales = model.predict(clean_sales(spark, data_dir)).selectExpr(
        "row_id", PRICE, *PENALIZED_ORDER, "sale_price - pred AS residual"
    )
    gradients = compute_error_gradients(model, training, validation).predict(sales)
    influence_exprs = "pred AS slope", "residual * pred AS influence"
    return gradients.selectExpr("row_id", PRICE, "residual", *influence_exprs)
