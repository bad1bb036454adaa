"""End-to-end price study: ingest CSV files, compare six models and build the report."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from deedstat.functions.measures import improvement_pct
from deedstat.functions.text import format_amount
from deedstat.operators.effects import EffectsModel, cell_means, fit_effects
from deedstat.operators.lookups import join_lookup, with_group_aggregates
from deedstat.operators.summaries import profile
from deedstat.operators.tuning import fit_grid, select_best_penalty
from deedstat.plans.charts import write_chart_tables
from deedstat.plans.cleaning import (
    SOURCE_COLUMNS,
    ComparisonMode,
    clean_sales,
    clean_sales_by_text,
)
from deedstat.plans.holdout import SPLIT_NAMES, write_splits
from deedstat.plans.ingest import ingest_delivery
from deedstat.plans.levels import compute_factor_bins
from deedstat.plans.models import PENALIZED_ORDER, UNPENALIZED_ORDER, price_cells
from deedstat.plans.overview import preview, summarize_sales
from deedstat.plans.penalties import (
    PENALTY_GRID,
    save_best_model,
    split_cells,
    tuning_curve,
)
from deedstat.sources.delivery import fingerprint
from deedstat.sources.store import StoredTable, write_tables
from deedstat.staging import checkpoint, run_concurrently, aggregate_and_measure

# The label of each step in the result table.
METHODS = (
    "Just the average",
    "BOROUGH Effect Model",
    "BOROUGH & COMMERCIAL Effects Model",
    "BOROUGH & COMMERCIAL & BUILDING CLASS Effects Model",
    "BOROUGH & COMMERCIAL & BUILDING CLASS & ZIPCODE Effects Model",
    "Regularized BOROUGH & COMMERCIAL & BUILDING CLASS & ZIPCODE Effects Model",
)
TUNED_STEP = len(METHODS) - 1
_PRICE_COLUMNS = """property_id BIGINT, n_unseen INT, pred DOUBLE, pred_filled DOUBLE, lam DOUBLE,
    validation_rmse DOUBLE"""


def compare_models(training: DataFrame, validation: DataFrame) -> dict[str, DataFrame]:
    """Compute the ``tuning_curve`` and the six ``results`` (step, method, lam, rmse) from cells.

    The last model is tuned and scored on the same validation set, so its RMSE is optimistic.
    """
    means = cell_means(training, [])

    def score_unpenalized() -> DataFrame:
        model = fit_effects(training, UNPENALIZED_ORDER, means=means)
        return checkpoint(model.score_steps(validation).select("step", "rmse"))

    def score_grid() -> DataFrame:
        models = fit_grid(training, PENALIZED_ORDER, PENALTY_GRID, means=means)
        return checkpoint(models.score(validation).select("lam", "rmse", "n_unseen"))

    unpenalized, curve = run_concurrently(
        training.sparkSession, score_unpenalized, score_grid
    )
    tuned = select_best_penalty(curve).selectExpr(
        f"{TUNED_STEP}", "max(lam)", "max(rmse)"
    )
    scores = unpenalized.selectExpr("step", "0D AS lam", "rmse").union(tuned)
    method = F.get(F.lit(list(METHODS)), "step").alias("method")
    return {
        "tuning_curve": curve,
        "results": scores.select("step", method, "lam", "rmse"),
    }


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Six price models compared on the held-out tenth of the extract."""
    return compare_models(*split_cells(clean_sales(spark, data_dir)))["results"]


def model_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the leaderboard with gains over the mean baseline, not over the previous model."""
    results = checkpoint(model_leaderboard(spark, data_dir))
    baseline = F.expr("max(IF(step = 0, rmse, NULL)) AS baseline")
    gain = improvement_pct("rmse", "baseline").alias("improvement_pct")
    return with_group_aggregates(results, [], baseline).select(*results.columns, gain)


def text_threshold_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare leaderboards with the price threshold applied as a string and as a number.

    String comparison keeps nominal prices such as 500, so splitting, fitting and tuning are rerun.
    """
    text_results, numeric_results = run_concurrently(
        spark,
        lambda: compare_models(*split_cells(clean_sales_by_text(spark, data_dir)))[
            "results"
        ],
        lambda: model_leaderboard(spark, data_dir).selectExpr(
            "step", "rmse AS numeric_rmse"
        ),
    )
    ratio = "try_divide(rmse, numeric_rmse) AS rmse_ratio"
    return text_results.join(numeric_results, "step").selectExpr("*", ratio)


def run_study(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    compare: ComparisonMode = "number",
) -> DataFrame:
    """Run the study on a directory of CSV files and return its result table.

    Each stage writes its tables under ``output_dir`` for the next stage to read. It is safe to
    rerun after an interruption: a completed split of the same files is reused, and every other
    table is overwritten. The tuned ``model`` is saved so downstream jobs can predict prices.
    """
    training, validation = _ingest_and_split(spark, input_dir, output_dir, compare)
    results, *_ = run_concurrently(
        spark,
        lambda: _write_model_comparison(training, validation, output_dir),
        lambda: _write_training_summary(training, output_dir),
        lambda: write_chart_tables(training, f"{output_dir}/charts"),
        lambda: StoredTable(spark, f"{output_dir}/charts/factors").replace(
            compute_factor_bins(training)
        ),
    )
    return results


def write_report(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    compare: ComparisonMode = "number",
) -> DataFrame:
    """Run the study without charts, then write and return the report's ``figures`` table."""
    training, validation = _ingest_and_split(spark, input_dir, output_dir, compare)
    results, _ = run_concurrently(
        spark,
        lambda: _write_model_comparison(training, validation, output_dir),
        lambda: _write_training_summary(training, output_dir),
    )
    return StoredTable(spark, f"{output_dir}/figures").replace(
        figures(training, results)
    )


def price_from_delivery(
    properties: DataFrame,
    input_dir: str,
    output_dir: str,
    compare: ComparisonMode = "number",
) -> DataFrame:
    """Tune a ``model`` on a directory of CSV files, save it, and write predictions to ``prices``.

    Each row includes the penalty ``lam`` and its ``validation_rmse``. If no penalty can be scored,
    there is no model and all columns but ``property_id`` are null. Reruns work as in ``run_study``.
    """
    spark = properties.sparkSession
    model_dir = f"{output_dir}/model"
    splits = _ingest_and_split(spark, input_dir, output_dir, compare)
    training, validation = run_concurrently(
        spark, *(partial(price_cells, df) for df in splits)
    )
    if best := save_best_model(training, tuning_curve(training, validation), model_dir):
        tuning_cols = {"lam": F.lit(best.lam), "validation_rmse": F.lit(best.rmse)}
        predictions = (
            EffectsModel.load(spark, model_dir)
            .predict(properties)
            .withColumns(tuning_cols)
        )
    else:
        predictions = properties.select("property_id")
    prices = predictions.to(StructType.fromDDL(_PRICE_COLUMNS))
    return StoredTable(spark, f"{output_dir}/prices").replace(prices)


def figures(training: DataFrame, results: DataFrame) -> DataFrame:
    """Return one row with training set size, three formatted amounts, best penalty and gains."""
    steps = range(len(METHODS))
    rmse_exprs = [
        f"max(IF(step = {step}, rmse, NULL)) AS rmse_{step}" for step in steps
    ]
    best_lam = f"max(IF(step = {TUNED_STEP}, lam, NULL)) AS best_lam"
    scores = aggregate_and_measure(results, [], *map(F.expr, [best_lam, *rmse_exprs]))
    return join_lookup(summarize_sales(training), scores, []).select(
        "n_rows",
        "n_columns",
        "n_zipcodes",
        format_amount("mean_price").alias("mean_price_text"),
        format_amount("rmse_0").alias("baseline_rmse_text"),
        format_amount(f"rmse_{TUNED_STEP}").alias("final_rmse_text"),
        "best_lam",
        *(
            improvement_pct(f"rmse_{step}", "rmse_0").alias(f"gain_{step}")
            for step in steps[1:]
        ),
    )


def _ingest_and_split(
    spark: SparkSession, input_dir: str, output_dir: str, compare: ComparisonMode
) -> tuple[DataFrame, DataFrame]:
    """Return the stored training and validation sets, rebuilding them unless the input matches."""
    source = f"{fingerprint(spark, input_dir)} {compare}"
    training, validation = (
        StoredTable(spark, f"{output_dir}/{name}") for name in SPLIT_NAMES
    )
    if training.note("source") == validation.note("source") == source:
        return training.read(), validation.read()
    sales = ingest_delivery(spark, input_dir, output_dir, compare)
    return write_splits(sales, output_dir, source=source)


def _write_model_comparison(
    training: DataFrame, validation: DataFrame, output_dir: str
) -> DataFrame:
    cells = price_cells(training)
    tables = compare_models(cells, price_cells(validation))
    save_best_model(cells, tables["tuning_curve"], f"{output_dir}/model")
    return write_tables(training.sparkSession, output_dir, tables)["results"]


def _write_training_summary(training: DataFrame, output_dir: str) -> None:
    tables = {
        "preview": preview(training),
        "profile": profile(training, SOURCE_COLUMNS),
    }
    write_tables(training.sparkSession, output_dir, tables)
