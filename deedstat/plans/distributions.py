"""Price distributions: histograms and box plot statistics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deedstat.functions.dates import format_year_month
from deedstat.operators.boxes import approximate_box_stats, box_stats, mark_outliers
from deedstat.operators.histograms import histogram
from deedstat.operators.reshaping import unpivot_factors
from deedstat.operators.summaries import get_first_row_per_key
from deedstat.plans.cleaning import PRICE, clean_sales
from deedstat.staging import checkpoint

MILLION = 1_000_000
# Exclude prices at or above these limits so a few extreme sales do not dominate the chart scale.
CHART_LIMIT = 10 * MILLION
WIDE_CHART_LIMIT = 100 * MILLION
BIN_WIDTH_MILLIONS = 0.5
FACETS = ("borough", "tax_class")
BOX_LIMITS = {
    "year_month": WIDE_CHART_LIMIT,
    "borough": WIDE_CHART_LIMIT,
    "zipcode": WIDE_CHART_LIMIT,
    "building_class": CHART_LIMIT,
}
_BOX_KEYS = ("dimension", "label")


def compute_price_bins(sales: DataFrame) -> DataFrame:
    """Count sales under $10M in $0.5M bins. Bin edges are in millions."""
    filtered = sales.filter(f"sale_price < {CHART_LIMIT}")
    return histogram(filtered, F.col(PRICE) / MILLION, BIN_WIDTH_MILLIONS)


def compute_faceted_price_bins(sales: DataFrame) -> DataFrame:
    """Bin prices like ``compute_price_bins`` per ``facet`` and ``level``, with shared bin edges."""
    unpivoted = sales.filter(f"sale_price < {CHART_LIMIT}").unpivot(
        PRICE, FACETS, "facet", "level"
    )
    return histogram(
        unpivoted, F.col(PRICE) / MILLION, BIN_WIDTH_MILLIONS, ["facet", "level"]
    )


def deduplicate_by_price(sales: DataFrame) -> DataFrame:
    """Return one row per price, with its sale count and the first sale's labels by ``row_id``."""
    label_cols = ["borough", "zipcode", "building_class", "sale_date"]
    first_sales = get_first_row_per_key(sales, PRICE, "row_id", label_cols)
    return first_sales.withColumn("year_month", format_year_month("sale_date")).drop(
        "sale_date"
    )


def get_box_points(sales: DataFrame) -> DataFrame:
    """Return deduplicated prices for the box plots, keyed by ``dimension`` and ``label``."""
    prices = checkpoint(
        deduplicate_by_price(sales.filter(f"sale_price < {max(BOX_LIMITS.values())}"))
    )
    points = unpivot_factors(prices, list(BOX_LIMITS), keep=["row_id", PRICE])
    predicates = [
        f"(factor = '{name}' AND sale_price < {limit})"
        for name, limit in BOX_LIMITS.items()
    ]
    return points.filter(" OR ".join(predicates)).toDF("row_id", PRICE, *_BOX_KEYS)


def compute_price_box_stats(points: DataFrame) -> DataFrame:
    """Compute quartiles and whiskers, in dollars, from the output of ``get_box_points``."""
    return box_stats(points, PRICE, _BOX_KEYS)


def scale_to_millions(stats: DataFrame) -> DataFrame:
    """Convert the output of ``compute_price_box_stats`` to millions for charting.

    Scaling is applied last so rounding cannot move a price across an outlier fence.
    """
    price_cols = ("whisker_lo", "q1", "median", "q3", "whisker_hi")
    return stats.selectExpr(
        *_BOX_KEYS, "n", *(f"{name} / {MILLION} AS {name}" for name in price_cols)
    )


def find_price_outliers(points: DataFrame, stats: DataFrame | None = None) -> DataFrame:
    """Return the ``get_box_points`` rows outside the IQR fences, labelled by ``side``.

    Pass the output of ``compute_price_box_stats`` as ``stats`` if it is already available.
    """
    outliers = mark_outliers(points, PRICE, _BOX_KEYS, stats).filter("side IS NOT NULL")
    return outliers.selectExpr(
        *_BOX_KEYS, "row_id", f"sale_price / {MILLION} AS price_millions", "side"
    )


def price_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the histogram of sale prices under $10M in $0.5M bins."""
    return compute_price_bins(clean_sales(spark, data_dir))


def price_histogram_faceted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return price histograms per borough and per tax class, with shared bin edges."""
    return compute_faceted_price_bins(clean_sales(spark, data_dir))


def first_sale_per_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per distinct price, labelled by the first sale at that price."""
    return deduplicate_by_price(clean_sales(spark, data_dir))


def price_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return box statistics of distinct prices by month, borough, zip code and building class."""
    return scale_to_millions(
        compute_price_box_stats(get_box_points(clean_sales(spark, data_dir)))
    )


def price_box_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct prices that are outliers in their month, borough, zip code or class."""
    return find_price_outliers(get_box_points(clean_sales(spark, data_dir)))


def zipcode_box_all_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact box statistics per zip code, keeping duplicate prices to weight by frequency."""
    sales = clean_sales(spark, data_dir).filter(f"sale_price < {WIDE_CHART_LIMIT}")
    return box_stats(sales, PRICE, ["zipcode"])


def approx_zipcode_boxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return box statistics per zip code using approximate quartiles (at most 0.1% rank error)."""
    sales = clean_sales(spark, data_dir).filter(f"sale_price < {WIDE_CHART_LIMIT}")
    return approximate_box_stats(sales, PRICE, ["zipcode"])
