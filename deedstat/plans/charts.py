"""Data for the exploratory charts: three histograms, four trend charts and four box plots."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deedstat.operators.reshaping import union_by_name
from deedstat.operators.smoothing import smooth_with_confidence_band
from deedstat.plans import distributions, trends
from deedstat.plans.holdout import training_sales
from deedstat.sources.store import StoredTable
from deedstat.staging import checkpoint, new_scratch_path, run_concurrently


def write_chart_tables(sales: DataFrame, output_dir: str) -> dict[str, DataFrame]:
    """Write the tables needed to draw the charts and return them keyed by name."""
    spark, tables = sales.sparkSession, {}

    def write_table(name: str, df: DataFrame) -> DataFrame:
        tables[name] = StoredTable(spark, f"{output_dir}/{name}").replace(df)
        return tables[name]

    def write_histograms() -> None:
        faceted = write_table(
            "faceted_histograms", distributions.compute_faceted_price_bins(sales)
        )
        bins = faceted.filter("facet = 'borough'").groupBy("bin", "lo", "hi")
        write_table("histogram", bins.agg(F.expr("sum(n) AS n")))

    def write_trends() -> None:
        points = write_table("trend_points", trends.trend_points(sales))
        write_table(
            "trend_curves",
            smooth_with_confidence_band(points, "x", "price_millions", ["series"]),
        )

    def write_box_plots() -> None:
        points = distributions.get_box_points(sales)
        stats = checkpoint(distributions.compute_price_box_stats(points))
        write_table("box_stats", distributions.scale_to_millions(stats))
        write_table("box_outliers", distributions.find_price_outliers(points, stats))

    run_concurrently(spark, write_histograms, write_trends, write_box_plots)
    return tables


def training_trend_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return smoothed curves and confidence bands for the training set's four trend charts."""
    points = trends.trend_points(training_sales(spark, data_dir))
    return smooth_with_confidence_band(points, "x", "price_millions", ["series"])


def training_box_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outliers for the training set's four box plots."""
    return distributions.find_price_outliers(
        distributions.get_box_points(training_sales(spark, data_dir))
    )


def training_chart_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the training set's chart tables and return one row per bar, point and box.

    ``x`` is a bar's centre or a point's position, and ``y`` is a point's mean or a box's median.
    """
    output_dir = output_dir or new_scratch_path(spark, "charts")
    tables = write_chart_tables(training_sales(spark, data_dir), output_dir)
    bin_centre = "(lo + hi) / 2 AS x"
    projections = {
        "histogram": ("'hist_price' AS chart", bin_centre),
        "faceted_histograms": (
            "'hist_' || facet AS chart",
            "string(level) AS label",
            bin_centre,
        ),
        "trend_points": (
            "'trend_' || series AS chart",
            "double(x) AS x",
            "price_millions AS y",
        ),
        "box_stats": ("'box_' || dimension AS chart", "label", "median AS y"),
    }
    chart_data = union_by_name(
        tables[name].selectExpr("n", *columns) for name, columns in projections.items()
    )
    return chart_data.select("chart", "label", "x", "n", "y")
