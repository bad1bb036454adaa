"""Mean price trends over time and by numeric predictor, as aggregates and smoothed curves.

Curves weight each aggregated point equally, regardless of its sale count.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deedstat.functions.dates import nearest_sunday
from deedstat.operators.smoothing import (
    robust_smooth,
    smooth,
    smooth_with_confidence_band,
)
from deedstat.operators.splines import fit_spline_with_confidence_band
from deedstat.operators.summaries import flag_min_count
from deedstat.plans.cleaning import PRICE, clean_sales, filter_clean_sales
from deedstat.plans.distributions import CHART_LIMIT, MILLION
from deedstat.plans.models import fit_price_model
from deedstat.sources.register import read_table
from deedstat.staging import checkpoint

# Row filter for each predictor's trend, excluding unknown years and extreme outliers.
CHART_FILTERS = {
    "year_built": "year_built > 1800",
    "residential": f"residential < 1000 AND sale_price < {CHART_LIMIT}",
    "commercial": f"commercial < 1000 AND sale_price < {CHART_LIMIT}",
}
WEEK = "week"
MIN_WEEKS = 10


def compute_weekly_means(sales: DataFrame, *group_cols: str) -> DataFrame:
    """Compute ``n`` and ``price_millions`` per ``week`` for a batch or streaming DataFrame.

    Sales without a date are grouped under a null week.
    """
    return _aggregate_mean_price(
        sales.withColumn(WEEK, nearest_sunday("sale_date")), *group_cols, WEEK
    )


def trend_points(
    sales: DataFrame, series: tuple[str, ...] = (WEEK, *CHART_FILTERS)
) -> DataFrame:
    """Compute ``n`` and ``price_millions`` per ``series`` and ``x`` in a single scan.

    For the weekly series, ``x`` is the number of days since the Unix epoch.
    """
    x_exprs = {
        name: F.expr(f"IF({condition}, {name}, NULL)")
        for name, condition in CHART_FILTERS.items()
    }
    x_exprs[WEEK] = F.unix_date(nearest_sunday("sale_date"))
    exploded = F.posexplode(F.array(*(x_exprs[name] for name in series))).alias(
        "series", "x"
    )
    points = _aggregate_mean_price(
        sales.select(PRICE, exploded).filter("x IS NOT NULL"), "series", "x"
    )
    return points.withColumn("series", F.get(F.lit(list(series)), "series"))


def weekly_mean_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weekly mean price in millions, assigning each sale to the nearest Sunday."""
    return compute_weekly_means(clean_sales(spark, data_dir))


def mean_price_by_predictor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean price by year built, by residential units and by commercial units."""
    points = trend_points(clean_sales(spark, data_dir), tuple(CHART_FILTERS))
    return points.withColumnRenamed("series", "predictor")


def weekly_price_smooth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a local quadratic regression (LOESS) to the weekly mean prices."""
    return smooth(
        weekly_mean_price(spark, data_dir), F.unix_date(WEEK), "price_millions"
    )


def predictor_price_smooth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit local quadratic regressions of mean price on year built and on each unit count."""
    return smooth(
        mean_price_by_predictor(spark, data_dir), "x", "price_millions", ["predictor"]
    )


def smooth_trend_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the weekly and three predictor trends with standard errors and 95% confidence bands."""
    points = trend_points(clean_sales(spark, data_dir))
    return smooth_with_confidence_band(points, "x", "price_millions", ["series"])


def zipcode_trend_smooths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a smoothed weekly trend for each zip code with sales in at least ten weeks."""
    dated_sales = clean_sales(spark, data_dir).filter("sale_date IS NOT NULL")
    points = checkpoint(compute_weekly_means(dated_sales, "zipcode"))
    points = flag_min_count(points, "enough", MIN_WEEKS, by=["zipcode"]).filter(
        "enough"
    )
    return smooth(points, F.unix_date(WEEK), "price_millions", ["zipcode"])


def robust_weekly_smooth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a robust weekly trend that downweights weeks distorted by a few very large sales."""
    fits = robust_smooth(
        weekly_mean_price(spark, data_dir), F.unix_date(WEEK), "price_millions"
    )
    week_expr = "date_from_unix_date(int(x)) AS week"
    return fits.selectExpr(week_expr, "y AS price_millions", "fit", "weight")


def mix_adjusted_weekly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjust weekly prices for property mix: the overall mean plus the week's mean residual."""
    sales = clean_sales(spark, data_dir)
    return (
        fit_price_model(sales)
        .predict(sales)
        .groupBy(nearest_sunday("sale_date").alias(WEEK))
        .agg(
            F.expr("count(1) AS n"),
            F.expr(f"avg(sale_price) / {MILLION} AS price_millions"),
            F.expr(f"avg(pred) / {MILLION} AS expected_millions"),
            F.expr(
                f"(max(mu) + avg(sale_price) - avg(pred)) / {MILLION} AS adjusted_millions"
            ),
        )
    )


def long_series_spline_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an auto-tuned spline of mean price in millions on floor area, with a confidence band.

    Sales with an unknown floor area are excluded.
    """
    sales = filter_clean_sales(read_table(spark, data_dir, "property_sales")).filter(
        "floor_area > 0"
    )
    return fit_spline_with_confidence_band(
        _aggregate_mean_price(sales, "floor_area"), "floor_area", "price_millions"
    )


def _aggregate_mean_price(sales: DataFrame, *group_cols: str) -> DataFrame:
    mean_price = F.expr(f"avg(sale_price) / {MILLION} AS price_millions")
    return sales.groupBy(*group_cols).agg(F.expr("count(1) AS n"), mean_price)
