"""Check the error bounds of the approximate analyses against exact results on the full data."""

import numpy as np
import pytest

from deedstat.plans import distributions, holdout, overview
from deedstat.plans.cleaning_sql import SALES
from tests.comparing import sql_to_pandas


@pytest.fixture(params=["register", "odd_register"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_near_quartiles(values, quartiles):
    rank_tolerance = 0.001 * len(values) + 1
    for probability, quartile in zip((0.25, 0.5, 0.75), quartiles, strict=True):
        assert (values < quartile).sum() <= probability * len(values) + rank_tolerance
        assert (values <= quartile).sum() >= probability * len(values) - rank_tolerance


def test_profile_is_exact_except_for_quartiles(spark, data_dir):
    sales = sql_to_pandas(
        f"SELECT * REPLACE (epoch(sale_date) AS sale_date) FROM {SALES}", data_dir
    )
    rows = overview.approx_profile(spark, data_dir).collect()
    assert len(rows) == 8
    for row in rows:
        values = sales[row.column_name].dropna()
        assert (row.n, row.n_missing) == (len(values), len(sales) - len(values))
        assert (row.min, row.max) == (values.min(), values.max())
        assert row.mean == pytest.approx(values.mean(), rel=1e-12)
        assert_near_quartiles(values, (row.q1, row.median, row.q3))


def test_whiskers_are_exact_given_approximate_quartiles(spark, data_dir):
    sales = sql_to_pandas(f"SELECT * FROM {SALES} WHERE sale_price < 1e8", data_dir)
    rows = distributions.approx_zipcode_boxes(spark, data_dir).collect()
    boxes = {row.zipcode: row for row in rows}
    assert set(boxes) == set(sales.zipcode)
    for zipcode, prices in sales.groupby("zipcode").sale_price:
        box = boxes[zipcode]
        assert_near_quartiles(prices, (box.q1, box.median, box.q3))
        max_whisker_length = 1.5 * (box.q3 - box.q1)
        inliers = prices[
            prices.between(box.q1 - max_whisker_length, box.q3 + max_whisker_length)
        ]
        assert (box.whisker_lo, box.whisker_hi) == (inliers.min(), inliers.max())
        assert (box.n, box.n_outliers) == (len(prices), len(prices) - len(inliers))


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    exact_sql = f"""
        SELECT IF(grouping(year_month) = 1, 'all', coalesce(year_month, 'undated')), count(*),
               count(DISTINCT zipcode), count(DISTINCT sale_price),
               count(DISTINCT (borough, building, zipcode, commercial))
        FROM {SALES} GROUP BY ROLLUP (year_month)"""
    expected = sorted(sql_to_pandas(exact_sql, data_dir).itertuples(index=False))
    actual = sorted(overview.approx_distinct_counts(spark, data_dir).collect())
    for estimates, counts in zip(actual, expected, strict=True):
        assert estimates[:2] == counts[:2]
        assert estimates[2:] == pytest.approx(counts[2:], rel=0.05, abs=2)


def test_approx_split_holds_out_about_ten_percent_and_is_deterministic(
    spark, configure, data_dir
):
    split = holdout.approx_stratified_split(spark, data_dir).toPandas()
    assert sorted(split.row_id) == sorted(sql_to_pandas(SALES, data_dir).row_id)
    strata = split.groupby("stratum")
    upper_bounds = list(strata.sale_price.max())[:3]
    assert_near_quartiles(split.sale_price, upper_bounds)
    assert (split.stratum == np.searchsorted(upper_bounds, split.sale_price)).all()
    sizes = strata.size()
    assert (
        (strata.is_validation.sum() - sizes / 10).abs() <= 1 + 1.5 * np.sqrt(sizes)
    ).all()

    configure({"spark.sql.shuffle.partitions": "3"})
    rerun_validation = (
        holdout.approx_stratified_split(spark, data_dir)
        .where("is_validation")
        .toPandas()
    )
    assert set(rerun_validation.row_id) == set(split.row_id[split.is_validation])
