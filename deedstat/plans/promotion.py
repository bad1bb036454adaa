"""Monthly model update: retrain on recent sales and promote the new model only if it is better.

``serving`` always holds one complete model, because publishing commits a single table version.
Each update has its own directory with a snapshot of the ``incumbent``, the ``challenger`` and their
``comparison``. A rerun therefore compares the same two models, even after a promotion, and the
model that was not selected remains readable.
"""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deedstat.operators.effects import EffectsModel, fit_effects
from deedstat.operators.reshaping import create_small_dataframe
from deedstat.operators.tuning import select_best_penalty
from deedstat.plans.cleaning import PRICE, clean
from deedstat.plans.ledger import SalesLedger
from deedstat.plans.models import PENALIZED_ORDER, price_cells
from deedstat.plans.penalties import split_cells, tuning_curve
from deedstat.sources.register import read_table
from deedstat.sources.store import StoredTable
from deedstat.staging import new_scratch_path, run_concurrently, materialize_as_parquet

TRAINING_MONTHS = 12
# The challenger must reduce RMSE by more than this many dollars to be promoted.
MIN_GAIN = 1.0

_MODEL_ROLES = ("incumbent", "challenger")
_COMPARISON_SCHEMA = """model STRING, n_train BIGINT, lam DOUBLE, n_test BIGINT, test_rmse DOUBLE,
                 serving BOOLEAN"""


def save_tuned_model(sales: DataFrame, model_dir: str) -> None:
    """Split the sales, tune the penalty with zero effect for unseen levels, and save the model.

    If there are no training sales, the saved model has no levels and predicts null.
    """
    training, validation = split_cells(sales)
    best = select_best_penalty(
        tuning_curve(training, validation), "rmse_filled"
    ).first()
    fit_effects(training, PENALIZED_ORDER, best.lam if best else 0).save(model_dir)


def promote_if_better(
    test_sales: DataFrame, serving_dir: str, update_dir: str, min_gain: float = MIN_GAIN
) -> DataFrame:
    """Compare an update's saved ``challenger`` with the serving model and publish the better one.

    Both are loaded from storage for evaluation. The incumbent is kept unless both have a non-null
    RMSE and the challenger's is lower by more than ``min_gain``. Returns the stored ``comparison``.
    """
    spark = test_sales.sparkSession
    cells = price_cells(test_sales)
    serving = StoredTable(spark, serving_dir)
    model_tables = {
        role: StoredTable(spark, f"{update_dir}/{role}") for role in _MODEL_ROLES
    }
    if not model_tables["incumbent"].exists():
        _copy_model(serving, model_tables["incumbent"])

    def evaluate_model(role: str) -> tuple:
        model = EffectsModel.load(spark, model_tables[role].path)
        score = model.score(cells).first()
        penalty = model.penalty if score.n_train else None
        return role, score.n_train, penalty, score.n, score.rmse_filled

    scores = run_concurrently(
        spark, *(partial(evaluate_model, role) for role in _MODEL_ROLES)
    )
    old_rmse, new_rmse = (score[-1] for score in scores)
    winner = (
        "challenger"
        if None not in (old_rmse, new_rmse) and old_rmse - new_rmse > min_gain
        else "incumbent"
    )
    scores_df = create_small_dataframe(
        spark, [(*score, score[0] == winner) for score in scores], _COMPARISON_SCHEMA
    )
    comparison = StoredTable(spark, f"{update_dir}/comparison").replace(scores_df)
    _copy_model(model_tables[winner], serving)
    return comparison


def retrain_and_promote_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the filings, tune a challenger on twelve months of sales, and promote it if better.

    The test set is the sales in the latest filing's month that are not in the extract, so neither
    model has seen them. The first run initializes ``serving`` with a model trained on the extract.
    """
    output_dir = output_dir or new_scratch_path(spark, "promotion")
    extract, feed = (
        read_table(spark, data_dir, name) for name in ("property_sales", "sale_feed")
    )
    test_month = feed.selectExpr("trunc(max(filed_at), 'month')").first()[0]
    serving_dir = f"{output_dir}/serving"
    update_dir = f"{output_dir}/updates/{test_month or 'no-filings'}"

    def initialize_serving_model() -> None:
        if not StoredTable(spark, serving_dir).exists():
            save_tuned_model(clean(extract), serving_dir)

    def train_challenger() -> DataFrame:
        ledger = SalesLedger(spark, f"{output_dir}/ledger")
        ledger.open_with(clean(extract))
        ledger.merge(feed)
        recent = _filter_recent_sales(ledger.sales(), test_month)
        save_tuned_model(recent.filter("NOT is_test"), f"{update_dir}/challenger")
        return recent.filter("is_test").join(
            extract.select("row_id"), "row_id", "left_anti"
        )

    _, test_sales = run_concurrently(spark, initialize_serving_model, train_challenger)
    return promote_if_better(test_sales, serving_dir, update_dir)


def _filter_recent_sales(sales: DataFrame, test_month: date | None) -> DataFrame:
    """Return sales in the test month and preceding training months; empty if the month is None."""
    age = F.months_between(
        F.lit(test_month).cast("date"), F.trunc("sale_date", "month")
    )
    recent = sales.filter(age.between(0, TRAINING_MONTHS)).withColumn(
        "is_test", age == 0
    )
    return materialize_as_parquet(
        recent.select("row_id", PRICE, *PENALIZED_ORDER, "is_test"), "recent"
    )


def _copy_model(source: StoredTable, target: StoredTable) -> None:
    """Copy a saved model and its metadata, unless the target already holds the same fit."""
    version = source.version()
    metadata = {"fit": version.folders, **version.notes}
    if target.note("fit") != metadata["fit"]:
        target.replace(source.read(version.folders), **metadata)
