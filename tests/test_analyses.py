"""Compare each SQL-expressible analysis with its reference SQL on typical, edge-case and empty tables."""

import importlib
import importlib.util
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime

import pytest

from deedstat.catalog import discover_analyses
from deedstat.plans.overview import summarize_sales
from tests import samples
from tests.comparing import assert_matches_sql, assert_same_rows

ANALYSES = discover_analyses()


def _collect_sql_statements():
    statements = {}
    for name, analysis in ANALYSES.items():
        module_name = f"{analysis.__module__}_sql"
        if importlib.util.find_spec(module_name):
            statements[name] = getattr(
                importlib.import_module(module_name), name.upper(), None
            )
    return {name: statement for name, statement in statements.items() if statement}


SQL_STATEMENTS = _collect_sql_statements()


def check(name, spark, data_dir):
    assert_matches_sql(ANALYSES[name](spark, data_dir), SQL_STATEMENTS[name], data_dir)


@pytest.fixture(scope="module")
def comparisons(request, spark, small_register, odd_register, empty_register):
    """Run the selected comparisons concurrently, as each is too small to keep the cores busy."""
    chicago_session = spark.newSession()
    chicago_session.conf.set("spark.sql.session.timeZone", "America/Chicago")
    inputs = {
        "ordinary": (spark, small_register),
        "odd": (chicago_session, odd_register),
        "empty": (spark, empty_register),
    }
    tests = [
        item for item in request.session.items if "comparisons" in item.fixturenames
    ]
    selected = [
        (item.callspec.params["name"], item.callspec.params["tables"]) for item in tests
    ]
    with ThreadPoolExecutor(max_workers=6) as pool:
        yield {
            (name, dataset): pool.submit(check, name, *inputs[dataset])
            for name, dataset in selected
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["ordinary", "odd", "empty"])
@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_analysis_matches_reference_sql(comparisons, name, tables):
    comparisons[name, tables].result()


def test_only_analyses_with_dedicated_tests_lack_reference_sql():
    assert set(ANALYSES) - set(SQL_STATEMENTS) == {
        "approx_distinct_counts",
        "approx_profile",
        "approx_stratified_split",
        "approx_zipcode_boxes",
        "converged_effects",
        "forward_factor_selection",
        "linear_price_model",
        "long_series_spline_trend",
        "robust_weekly_smooth",
        "smooth_trend_bands",
        "training_trend_curves",
        "tree_price_model",
    }


@pytest.mark.parametrize("name", ["best_penalty", "cumulative_model_scores"])
def test_single_unseen_level_invalidates_score(spark, tmp_path, name):
    tables = {
        "property_sales": [
            samples.make_sale(1, "2000"),
            samples.make_sale(2, "6000", borough=2),
        ],
        "holdout_sales": [
            samples.make_sale(3, "3000"),
            samples.make_sale(4, "5000", building="OTHER"),
        ],
    }
    check(name, spark, samples.write_register(tmp_path, tables))


def run(name, spark, data_dir, **tables):
    return ANALYSES[name](spark, samples.write_register(data_dir, tables)).collect()


def test_backtest_skips_empty_months_between_outlier_dates(spark, tmp_path):
    prices = {1023: "2000", 2023: "4000", 9023: "9000"}
    sales = [
        samples.make_sale(y, price, sale_date=datetime(y, 3, 9))
        for y, price in prices.items()
    ]
    expected = [
        (date(2023, 3, 1), 1, 1, 0, 2000, 2000),
        (date(9023, 3, 1), 2, 1, 0, 6000, 6000),
    ]
    assert_same_rows(
        run("monthly_backtest", spark, tmp_path, property_sales=sales), expected
    )


def test_summary_column_count_matches_input_schema(spark):
    sales_df = spark.range(3).selectExpr("id % 2 AS zipcode", "id * 10D AS sale_price")
    assert summarize_sales(sales_df).collect() == [(3, 2, 2, 10.0)]


def test_price_ranges_use_segment_with_at_least_39_residuals(spark, tmp_path):
    holdout = [
        samples.make_sale(n, str(5000 + n), borough=1 if n < 39 else 2)
        for n in range(77)
    ]
    holdout += [samples.make_sale(77 + n, "9000", borough=None) for n in range(2)]
    unsold = [samples.make_sale(0, property_id=n, borough=n) for n in (1, 2)]
    tables = {
        "property_sales": [samples.make_sale(0, "3000")],
        "unsold_properties": unsold,
    }
    ranges = run(
        "calibrated_price_ranges", spark, tmp_path, holdout_sales=holdout, **tables
    )
    assert_same_rows(
        ranges, [(1, 3000, 5000, 5038, 39, False), (2, 3000, 5001, 9000, 79, True)]
    )


def test_drift_is_zero_for_identical_and_one_for_disjoint_distributions(
    spark, tmp_path
):
    sales = [samples.make_sale(1), samples.make_sale(2, borough=2)]
    feed = [samples.make_filing(1, 3, zipcode=7)] * 2
    drift = run(
        "sales_mix_drift", spark, tmp_path, property_sales=sales, sale_feed=feed
    )
    drifted_features = {row.feature: row[2:] for row in drift if row.distance}
    assert len(drift) == 5 and drifted_features == {
        "borough": (1, 0.5),
        "zipcode": (1, 1.0),
    }


def test_price_of_500_affects_only_text_threshold_scores(spark, tmp_path):
    sales = [samples.make_sale(n, "4000" if n < 30 else "500") for n in range(40)]
    scores = run("text_threshold_leaderboard", spark, tmp_path, property_sales=sales)
    # The holdout set has three sales at 4000 and one at 500; the training mean is 3125.
    expected_rmse = ((3 * 875**2 + 2625**2) / 4) ** 0.5
    assert_same_rows([row[3:] for row in scores], [(expected_rmse, 0, None)] * 6)
