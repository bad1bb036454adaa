"""Feature drift between new sales and the model's training data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deedstat.functions.dates import month_start
from deedstat.operators.lookups import join_lookup, with_group_aggregates
from deedstat.operators.reshaping import unpivot_factors
from deedstat.operators.splitting import assign_stratum, compute_quartile_breaks
from deedstat.plans.cleaning import PRICE, clean_sales, get_new_sales
from deedstat.plans.models import PENALIZED_ORDER
from deedstat.sources.register import read_table
from deedstat.staging import checkpoint, measure, run_concurrently

FEATURES = (*PENALIZED_ORDER, "price_stratum")


def compute_feature_drift(
    training: DataFrame, new_sales: DataFrame, period_col: str
) -> DataFrame:
    """Return the count ``n`` and drift ``distance`` of new sales per period and ``feature``.

    The metric is the total variation distance from the training distribution: 0 if identical, 1 if
    disjoint, and null without training sales. It equals the sum of positive differences between new
    and training shares, so levels absent from a period can be skipped. Prices are bucketed by the
    training quartiles.
    """
    stratum = assign_stratum(PRICE, compute_quartile_breaks(training, PRICE))

    def compute_shares(sales: DataFrame, *by: str) -> DataFrame:
        cells = sales.groupBy(
            *by, *PENALIZED_ORDER, stratum.alias(FEATURES[-1])
        ).count()
        levels = unpivot_factors(cells, FEATURES, keep=[*by, "count"]).groupBy(
            *by, "factor", "level"
        )
        counts = checkpoint(levels.agg(F.expr("sum(count) AS n")))
        totals = with_group_aggregates(
            counts, [*by, "factor"], F.expr("sum(n) AS total")
        )
        return totals.selectExpr("*", "n / total AS share")

    baseline, current = run_concurrently(
        training.sparkSession,
        lambda: measure(
            compute_shares(training).selectExpr("factor", "level", "share AS usual")
        ),
        lambda: compute_shares(new_sales, period_col),
    )
    distance = (
        "sum(greatest(share - coalesce(usual, 0), 0))"
        if baseline.rows
        else "double(NULL)"
    )
    joined = join_lookup(current, baseline, ["factor", "level"]).withColumnRenamed(
        "factor", "feature"
    )
    grouped = joined.groupBy(period_col, "feature")
    return grouped.agg(F.expr("sum(n) AS n"), F.expr(f"{distance} AS distance"))


def sales_mix_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly feature drift of newly filed sales relative to the extract."""
    new_sales = get_new_sales(
        read_table(spark, data_dir, "sale_feed"), "filed_at", PRICE, *PENALIZED_ORDER
    )
    monthly_sales = new_sales.withColumn("month_start", month_start("filed_at"))
    return compute_feature_drift(
        clean_sales(spark, data_dir), monthly_sales, "month_start"
    )
