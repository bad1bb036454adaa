from datetime import datetime

import numpy as np
import pytest

from deedstat.functions.dates import format_year_month
from deedstat.plans import rivals
from deedstat.plans.cleaning import PREDICTORS, clean_sales
from deedstat.plans.cleaning_sql import HOLDOUT, SALES
from tests import samples
from tests.comparing import sql_to_pandas


@pytest.mark.parametrize(
    ("analysis", "bound"),
    [(rivals.linear_price_model, 0.85), (rivals.tree_price_model, 0.9)],
)
def test_holdout_error_is_well_below_geometric_mean_baseline(
    spark, register, analysis, bound
):
    predictions = analysis(spark, register).toPandas()
    assert sorted(predictions.row_id) == sorted(sql_to_pandas(HOLDOUT, register).row_id)
    log_prices = np.log(predictions.sale_price)
    baseline_errors = (
        log_prices - np.log(sql_to_pandas(SALES, register).sale_price).mean()
    )
    assert np.linalg.norm(
        log_prices - np.log(predictions.pred)
    ) <= bound * np.linalg.norm(baseline_errors)


@pytest.mark.parametrize("learner", [rivals.linear_learner, rivals.forest_learner])
def test_save_and_load_preserves_plausible_predictions_on_edge_cases(
    spark, odd_register, tmp_path, learner
):
    extreme_values = {
        "residential": 2**31 - 1,
        "commercial": -5,
        "sale_date": datetime(9999, 1, 1),
    }
    properties = [
        samples.make_sale(0),
        samples.make_sale(1),
        samples.make_sale(2, **dict.fromkeys(PREDICTORS)),
        samples.make_sale(
            3,
            zipcode=70000,
            building="UNHEARD OF",
            year_built=-(2**31),
            **extreme_values
        ),
    ]
    properties = spark.createDataFrame(
        samples.make_arrow_table("property_sales", properties)
    )
    properties = properties.withColumn("year_month", format_year_month("sale_date"))
    model = rivals.RivalModel.train(clean_sales(spark, odd_register), learner())
    model.save(str(tmp_path))
    prices, reloaded_prices = (
        dict(fitted_model.predict(properties).select("row_id", "pred").collect())
        for fitted_model in (model, rivals.RivalModel.load(spark, str(tmp_path)))
    )
    assert prices == reloaded_prices and prices[0] == prices[1]
    assert len(prices) == 4 and all(1e3 < price < 1e10 for price in prices.values())
