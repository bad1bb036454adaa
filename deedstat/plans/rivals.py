"""MLlib models of log price on all nine predictors, as alternatives to the additive effects model.

Categorical columns and the sale month are target-encoded; unit counts and year built are numeric
features. This keeps the feature vector at ten dimensions regardless of zip code cardinality.
"""

import uuid
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    LinearRegression,
    LinearRegressionModel,
    RandomForestRegressionModel,
    RandomForestRegressor,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deedstat.exceptions import InputError
from deedstat.operators.encodings import encode, fit_encodings
from deedstat.plans.cleaning import PRICE, clean_holdout, clean_sales
from deedstat.sources.store import StoredTable
from deedstat.staging import Measured, new_scratch_path, measure, spread

Learner = LinearRegression | RandomForestRegressor
Regressor = LinearRegressionModel | RandomForestRegressionModel

_REGRESSOR_CLASSES = {
    cls.__name__: cls for cls in (LinearRegressionModel, RandomForestRegressionModel)
}
_ENCODED_COLUMNS = (
    "borough",
    "building",
    "zipcode",
    "tax_class",
    "building_class",
    "year_month",
)
_ENCODING_PENALTY = 5
# Log transforms and a valid year range prevent data entry errors from causing extreme predictions.
_NUMERIC_FEATURE_EXPRS = (
    "log1p(greatest(residential, 0))",
    "log1p(greatest(commercial, 0))",
    "IF(year_built BETWEEN 1801 AND 2100, year_built, 1800)",
    "IF(year_built BETWEEN 1801 AND 2100, 1, 0)",
)
_LOG_PRICE_LIMIT = 700


def linear_learner() -> LinearRegression:
    """Create a ridge regression estimator that uses the single-pass normal equation solver."""
    return LinearRegression(regParam=0.001, solver="normal")


def forest_learner() -> RandomForestRegressor:
    """Create a random forest estimator.

    Unlike boosted trees, its trees are trained together in one pass per depth level.
    """
    return RandomForestRegressor(
        numTrees=10,
        maxDepth=8,
        minInstancesPerNode=5,
        featureSubsetStrategy="0.5",
        seed=1,
    )


@dataclass(frozen=True)
class RivalModel:
    """Target encodings and the regressor fitted on the encoded features."""

    encodings: Measured
    regressor: Regressor

    @classmethod
    def train(cls, sales: DataFrame, estimator: Learner) -> "RivalModel":
        """Fit the target encodings and the estimator on cleaned sales."""
        labelled = sales.selectExpr("*", "ln(sale_price) AS label")
        encodings = fit_encodings(
            labelled, "label", _ENCODED_COLUMNS, _ENCODING_PENALTY
        )
        training = spread(
            _with_numeric_features(labelled, encodings).select("label", "numbers")
        )
        return cls(encodings, estimator.fit(_with_feature_vector(training)))

    def predict(self, sales: DataFrame) -> DataFrame:
        """Add ``pred``: a positive, finite price in dollars, even for null or unseen levels."""
        scored = self.regressor.transform(
            _with_feature_vector(_with_numeric_features(sales, self.encodings))
        )
        clipped_log_price = (
            f"least(greatest(prediction, -{_LOG_PRICE_LIMIT}), {_LOG_PRICE_LIMIT})"
        )
        return scored.select(
            *sales.columns, F.expr(f"exp({clipped_log_price}) AS pred")
        )

    def save(self, path: str) -> None:
        """Save the regressor, then commit the encodings as a table version that references it."""
        regressor_dir = f"regressors/{uuid.uuid4().hex}"
        class_name = type(self.regressor).__name__
        self.regressor.save(f"{path}/{regressor_dir}")
        table = StoredTable(self.encodings.frame.sparkSession, path)
        table.replace(self.encodings.frame, regressor=regressor_dir, kind=class_name)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "RivalModel":
        """Load the latest model saved at ``path``."""
        table = StoredTable(spark, path)
        version = table.version()
        if "regressor" not in version.notes:
            raise InputError(
                f"The table at {path} is not a saved regression or forest."
            )
        regressor = _REGRESSOR_CLASSES[version.notes["kind"]].load(
            f"{path}/{version.notes['regressor']}"
        )
        return cls(measure(table.read(version.folders)), regressor)


def linear_price_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and save a ridge regression, then reload it and predict holdout prices."""
    return _evaluate(
        spark,
        data_dir,
        linear_learner(),
        output_dir or new_scratch_path(spark, "linear"),
    )


def tree_price_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and save a random forest, then reload it and predict holdout prices."""
    return _evaluate(
        spark,
        data_dir,
        forest_learner(),
        output_dir or new_scratch_path(spark, "forest"),
    )


def _evaluate(
    spark: SparkSession, data_dir: str, estimator: Learner, output_dir: str
) -> DataFrame:
    training = clean_sales(spark, data_dir)
    validation = clean_holdout(spark, data_dir)
    if training.isEmpty():
        return validation.selectExpr("row_id", PRICE, "double(NULL) AS pred")
    RivalModel.train(training, estimator).save(f"{output_dir}/model")
    loaded_model = RivalModel.load(spark, f"{output_dir}/model")
    return loaded_model.predict(validation).select("row_id", PRICE, "pred")


def _with_numeric_features(sales: DataFrame, encodings: Measured) -> DataFrame:
    features = ", ".join(
        [*(f"{factor}_code" for factor in _ENCODED_COLUMNS), *_NUMERIC_FEATURE_EXPRS]
    )
    return encode(sales, encodings, _ENCODED_COLUMNS).selectExpr(
        "*", f"array({features}) AS numbers"
    )


def _with_feature_vector(df: DataFrame) -> DataFrame:
    return df.withColumn("features", array_to_vector(F.col("numbers")))
