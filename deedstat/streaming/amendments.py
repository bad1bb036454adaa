"""Streaming jobs that apply amendments as upserts: the price histogram and the model refresh.

Both maintain a ``ledger`` with the latest version of each sale and ``totals`` of the clean sales
per key. Each micro-batch subtracts superseded versions from the totals and adds their replacements,
avoiding a full recompute. The ledger is committed last, so a batch retried before that commit
computes the same changes and skips the tables it has already updated.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from deedstat.operators.effects import fit_effects
from deedstat.operators.histograms import bin_edges, bin_number
from deedstat.operators.reshaping import create_small_dataframe
from deedstat.plans.cleaning import PRICE, NOMINAL_PRICE_THRESHOLD, clean
from deedstat.plans.distributions import BIN_WIDTH_MILLIONS, CHART_LIMIT, MILLION
from deedstat.plans.ledger import SalesLedger
from deedstat.plans.models import PENALIZED_ORDER, PENALTY
from deedstat.sources.register import SCHEMAS
from deedstat.sources.store import StoredTable
from deedstat.streaming.running import is_batch_committed, start

# Only prices within a factor of a million are summed together. Otherwise floating-point precision
# loss would erase the ordinary prices from a total once an extreme outlier is added and retracted.
_MAGNITUDE = f"floor(log10(sale_price / {NOMINAL_PRICE_THRESHOLD}) / 6) AS magnitude"


def start_price_histogram(
    filings: DataFrame, output_dir: str, every: str | None = None
) -> StreamingQuery:
    """Maintain ``histogram``, the count of filed sales under ten million by borough and price bin."""
    spark = filings.sparkSession
    histogram = StoredTable(spark, f"{output_dir}/histogram")
    price = F.col(PRICE)
    price_bin = F.when(
        price < CHART_LIMIT, bin_number(price / MILLION, BIN_WIDTH_MILLIONS)
    )

    def write_histogram(totals_df: DataFrame) -> None:
        binned_df = totals_df.filter("bin IS NOT NULL")
        bin_counts = binned_df.groupBy("borough", "bin").agg(F.expr("sum(n) AS n"))
        histogram.replace(
            bin_counts.select(
                "borough", *bin_edges(F.col("bin"), BIN_WIDTH_MILLIONS), "n"
            )
        )

    empty_sales = clean(create_small_dataframe(spark, [], SCHEMAS["sale_feed"]))
    group_cols = ["borough", price_bin.alias("bin")]
    return _start_running_totals(
        filings, empty_sales, group_cols, write_histogram, output_dir, every
    )


def start_model_refresh(
    filings: DataFrame,
    sales: DataFrame,
    output_dir: str,
    every: str | None = None,
    penalty: float = PENALTY,
) -> StreamingQuery:
    """Refit and save the full ``model`` after each batch. The clean ``sales`` seed the first run."""

    def refit_and_save_model(totals_df: DataFrame) -> None:
        cell_stats = totals_df.selectExpr("*", "total / n AS mean")
        fit_effects(cell_stats, PENALIZED_ORDER, penalty).save(f"{output_dir}/model")

    return _start_running_totals(
        filings, sales, PENALIZED_ORDER, refit_and_save_model, output_dir, every
    )


def _start_running_totals(
    filings: DataFrame,
    initial_sales: DataFrame,
    group_cols: Sequence[Column | str],
    publish: Callable[[DataFrame], None],
    output_dir: str,
    every: str | None,
) -> StreamingQuery:
    """Maintain the count ``n`` and ``total`` price per key, and ``publish`` them after each batch."""
    spark = filings.sparkSession
    ledger = SalesLedger(spark, f"{output_dir}/ledger")
    totals = StoredTable(spark, f"{output_dir}/totals")

    def to_deltas(sales: DataFrame, sign: int) -> DataFrame:
        amounts = F.expr(f"{sign}L AS n"), F.expr(f"{sign} * sale_price AS total")
        return sales.filter("sale_price IS NOT NULL").select(
            *group_cols, F.expr(_MAGNITUDE), *amounts
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if is_batch_committed(ledger.table, batch_id):
            return
        changes = ledger.changes(batch_df).frame
        if not is_batch_committed(totals, batch_id):
            deltas = to_deltas(changes.select("old.*"), -1).union(
                to_deltas(changes.select("new.*"), 1)
            )
            totals.replace(
                _sum_amounts(totals.read().unionByName(deltas)), batch_id=batch_id
            )
        publish(totals.read())
        ledger.record(changes, batch_id=batch_id)

    ledger.open_with(initial_sales)
    if not totals.exists():
        totals.replace(_sum_amounts(to_deltas(ledger.sales(), 1)))
    return start(filings.writeStream.foreachBatch(process_batch), output_dir, every)


def _sum_amounts(df: DataFrame) -> DataFrame:
    group_cols = [name for name in df.columns if name not in ("n", "total")]
    totals_df = df.groupBy(*group_cols).agg(
        F.expr("sum(n) AS n"), F.expr("sum(total) AS total")
    )
    return totals_df.filter("n > 0")
