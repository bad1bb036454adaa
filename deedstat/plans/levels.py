"""Level statistics for the model's four factors: mean prices and levels unseen in training."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deedstat.functions.text import split_parts
from deedstat.operators.effects import (
    cell_means,
    merge_and_checkpoint_cells,
    aggregate_to_cells,
)
from deedstat.operators.histograms import histogram_by_bin_count
from deedstat.operators.lookups import (
    join_lookup,
    with_group_aggregates,
    null_safe_join,
)
from deedstat.operators.reshaping import aggregate_levels, unpivot_factors
from deedstat.operators.summaries import flag_min_count
from deedstat.plans.cleaning import PRICE, clean_sales, get_new_sales
from deedstat.plans.holdout import training_sales
from deedstat.plans.models import UNPENALIZED_ORDER
from deedstat.sources.register import read_table
from deedstat.staging import run_concurrently

MIN_COUNT = 10
BOROUGH_BINS = 10
LEVEL_BINS = {"commercial": 30, "building": 30, "zipcode": 3}


def compute_level_means(sales: DataFrame, factors: Sequence[str]) -> DataFrame:
    """Compute ``n``, ``mean`` price and ``enough_levels`` per ``factor`` and ``level``."""
    cells = unpivot_factors(
        aggregate_to_cells(sales, PRICE, factors), factors, keep=["n", "mean"]
    )
    means = merge_and_checkpoint_cells(cells, ["factor", "level"])
    return flag_min_count(means, "enough_levels", MIN_COUNT, by=["factor"])


def compute_borough_effect_bins(sales: DataFrame) -> DataFrame:
    """Compute a histogram of borough effects (borough mean price minus the overall mean)."""
    cells = aggregate_to_cells(sales, PRICE, ["borough"])
    with_overall_mean = join_lookup(cells, cell_means(cells, []), [])
    return histogram_by_bin_count(with_overall_mean, F.expr("mean - mu"), BOROUGH_BINS)


def compute_level_mean_bins(sales: DataFrame) -> DataFrame:
    """Compute histograms of level mean prices. The two 30-bin factors need at least ten levels."""
    means = compute_level_means(sales, list(LEVEL_BINS)).filter(
        "enough_levels OR factor = 'zipcode'"
    )
    when_clauses = " ".join(
        f"WHEN '{factor}' THEN {bins}" for factor, bins in LEVEL_BINS.items()
    )
    return histogram_by_bin_count(
        means, "mean", F.expr(f"CASE factor {when_clauses} END"), ["factor"]
    )


def compute_factor_bins(sales: DataFrame) -> DataFrame:
    """Compute the histograms of all four factors as a single DataFrame."""
    borough_bins, level_bins = run_concurrently(
        sales.sparkSession,
        lambda: compute_borough_effect_bins(sales),
        lambda: compute_level_mean_bins(sales),
    )
    return level_bins.unionByName(borough_bins.withColumn("factor", F.lit("borough")))


def level_mean_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean price per level, flagging factors with 10+ levels and levels with 10+ sales."""
    means = compute_level_means(clean_sales(spark, data_dir), UNPENALIZED_ORDER)
    flagged = flag_min_count(means, "enough_sales", MIN_COUNT, scope="group")
    return flagged.withColumnRenamed("mean", "mean_price")


def borough_effect_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a ten-bin histogram of borough mean prices minus the overall mean."""
    return compute_borough_effect_bins(clean_sales(spark, data_dir))


def level_mean_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return histograms of mean price by commercial unit count, building category and zip code."""
    return compute_level_mean_bins(clean_sales(spark, data_dir))


def training_factor_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the level histograms of all four factors for the training set."""
    return compute_factor_bins(training_sales(spark, data_dir))


def building_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List building categories by code prefix; each spelling variant is a separate level."""
    categories = aggregate_to_cells(clean_sales(spark, data_dir), PRICE, ["building"])
    (code,) = split_parts(F.trim("building"), " ", 1)
    with_code = categories.select(
        code.alias("code"), "building", "n", F.expr("mean AS mean_price")
    )
    return with_group_aggregates(with_code, ["code"], F.expr("count(1) AS n_spellings"))


def unseen_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find levels in new sales that the extract lacks; any such level makes the score null."""
    known_combinations = (
        clean_sales(spark, data_dir).select(*UNPENALIZED_ORDER).distinct()
    )
    new_sales = get_new_sales(
        read_table(spark, data_dir, "sale_feed"), "filed_at", *UNPENALIZED_ORDER
    )
    incoming_levels = aggregate_levels(
        new_sales,
        UNPENALIZED_ORDER,
        F.expr("count(1) AS n"),
        F.expr("min(filed_at) AS first_filed_at"),
    )
    known_levels = unpivot_factors(known_combinations, UNPENALIZED_ORDER).distinct()
    return null_safe_join(
        incoming_levels, known_levels, ["factor", "level"], "left_anti"
    )
