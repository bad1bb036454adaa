"""Additive price models: the mean plus borough, building, zip code and commercial unit effects."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deedstat.functions.measures import improvement_pct
from deedstat.operators.effects import (
    CELL_MEAN,
    EffectsModel,
    cell_means,
    fit_effects,
    aggregate_to_cells,
)
from deedstat.operators.joint_effects import fit_jointly
from deedstat.operators.lookups import join_lookup
from deedstat.operators.reshaping import aggregate_levels
from deedstat.plans.cleaning import (
    PRICE,
    clean_holdout,
    clean_sales,
    filter_by_raw_price,
)
from deedstat.plans.holdout import split_sales
from deedstat.sources.register import read_table
from deedstat.sources.store import StoredTable
from deedstat.staging import Measured, new_scratch_path, measure, run_concurrently

# The unpenalized and penalized models fit their factors in different orders.
UNPENALIZED_ORDER = ("borough", "commercial", "building", "zipcode")
PENALIZED_ORDER = ("borough", "building", "zipcode", "commercial")
PENALTY = 250


def price_cells(sales: DataFrame, *by: str) -> DataFrame:
    """Aggregate clean sales into cells by the four factors and any additional grouping keys."""
    return aggregate_to_cells(sales, PRICE, [*by, *PENALIZED_ORDER])


def load_register_cells(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Load training cells from the extract and validation cells from the register's holdout."""
    training, validation = run_concurrently(
        spark,
        partial(price_cells, clean_sales(spark, data_dir)),
        partial(price_cells, clean_holdout(spark, data_dir)),
    )
    return training, validation


def fit_price_model(sales: DataFrame, penalty: float = PENALTY) -> EffectsModel:
    """Fit the penalized four-factor model on clean sales."""
    return fit_effects(price_cells(sales), PENALIZED_ORDER, penalty)


def price_properties(
    properties: DataFrame, model_dir: str, output_dir: str
) -> DataFrame:
    """Predict property prices with a saved model and overwrite the table at ``output_dir``."""
    spark = properties.sparkSession
    predictions = EffectsModel.load(spark, model_dir).predict(properties)
    prices = predictions.select("property_id", "n_unseen", "pred", "pred_filled")
    return StoredTable(spark, output_dir).replace(prices)


def mean_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the baseline RMSE of predicting the training mean for every holdout sale."""
    model = fit_effects(aggregate_to_cells(clean_sales(spark, data_dir), PRICE, []), [])
    score = model.score(aggregate_to_cells(clean_holdout(spark, data_dir), PRICE, []))
    return score.selectExpr("n_train", "mu", "n AS n_validation", "rmse")


def sequential_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit unpenalized borough, commercial unit, building and zip code effects sequentially."""
    return fit_effects(
        price_cells(clean_sales(spark, data_dir)), UNPENALIZED_ORDER
    ).table()


def regularized_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the four effects with a penalty of 250, which shrinks levels with few sales."""
    return fit_price_model(clean_sales(spark, data_dir)).table()


def converged_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the four penalized effects jointly, so the result is independent of factor order."""
    return fit_jointly(
        price_cells(clean_sales(spark, data_dir)), PENALIZED_ORDER, PENALTY
    )


def effects_with_missing_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute level means and penalized effects, handling non-numeric prices in two ways.

    A null price propagates to ``mean_price`` for its levels and, through the overall mean, to every
    ``effect``. ``mean_known`` and ``effect_known`` exclude such rows instead.
    """
    records = filter_by_raw_price(read_table(spark, data_dir, "property_sales"))
    join_keys = ["factor", "level"]
    cells = price_cells(records.withColumn("priced", F.isnotnull(PRICE)), "priced")

    def compute_effects(training_cells: DataFrame, output_column: str) -> Measured:
        table = fit_effects(training_cells, PENALIZED_ORDER, PENALTY).table()
        return measure(table.select(*join_keys, F.col("effect").alias(output_column)))

    strict_effects, known_price_effects = run_concurrently(
        spark,
        partial(compute_effects, cells, "effect"),
        partial(compute_effects, cells.filter("priced"), "known"),
    )
    agg_exprs = (
        "sum(n) AS n",
        "sum(IF(priced, 0, n)) AS n_missing",
        f"{CELL_MEAN} AS mean_price",
        "sum(n * mean) / sum(IF(priced, n, NULL)) AS mean_known",
    )
    levels = aggregate_levels(cells, PENALIZED_ORDER, *map(F.expr, agg_exprs))
    return join_lookup(
        join_lookup(levels, strict_effects, join_keys), known_price_effects, join_keys
    ).selectExpr(
        *join_keys,
        "n",
        "n_missing",
        "mean_price",
        "effect",
        "mean_known",
        "known AS effect_known",
    )


def shrunk_zipcode_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each zip code's premium over the mean price, raw and with small-sample shrinkage."""
    cells = aggregate_to_cells(clean_sales(spark, data_dir), PRICE, ["zipcode"])
    shrunk_effect = f"n * (mean - mu) / (n + {PENALTY})"
    return join_lookup(cells, cell_means(cells, []), []).selectExpr(
        "zipcode",
        "n",
        "mean - mu AS raw_effect",
        f"{shrunk_effect} AS shrunk_effect",
        f"mu + {shrunk_effect} AS shrunk_price",
    )


def cumulative_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute holdout RMSE and gain over baseline for the mean and one- to four-factor models."""
    training, validation = load_register_cells(spark, data_dir)
    scores = fit_effects(training, UNPENALIZED_ORDER).score_steps(validation)
    return scores.select(
        "step",
        F.expr("IF(n_train = 0, n, n_unseen) AS n_missing"),
        "rmse",
        improvement_pct("rmse", "baseline_rmse").alias("improvement_pct"),
    )


def validation_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each validation sale's price and its predictions from the five unpenalized models."""
    training, validation = split_sales(clean_sales(spark, data_dir))
    predictions = fit_effects(price_cells(training), UNPENALIZED_ORDER).predict_steps(
        validation
    )
    steps = range(len(UNPENALIZED_ORDER) + 1)
    return predictions.select("row_id", PRICE, *(f"pred_{step}" for step in steps))


def predict_unsold_properties(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save the penalized ``model`` and write its predicted ``prices`` for all unsold properties."""
    output_dir = output_dir or new_scratch_path(spark, "unsold")
    fit_price_model(clean_sales(spark, data_dir)).save(f"{output_dir}/model")
    unsold = read_table(spark, data_dir, "unsold_properties")
    return price_properties(unsold, f"{output_dir}/model", f"{output_dir}/prices")
