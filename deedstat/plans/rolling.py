"""A stored table of the latest twelve months of sales, partitioned by month.

The window ends with the month of the latest filing. Updates write only new sales and expire old
partitions by dropping them from the table metadata. Sales dated after the window's end are
stored too, but are not read until the window includes them.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deedstat.functions.dates import format_year_month
from deedstat.plans.cleaning import SOURCE_COLUMNS, clean_sales, get_new_sales
from deedstat.plans.distributions import MILLION
from deedstat.sources.register import read_table
from deedstat.sources.store import StoredTable
from deedstat.staging import new_scratch_path

WINDOW_MONTHS = 12


class RollingSales:
    """The rolling sales table at ``path``, with partitions named like ``month=202307``."""

    def __init__(self, spark: SparkSession, path: str, months: int = WINDOW_MONTHS):
        self.table = StoredTable(spark, path)
        self.months = months

    def open_with(self, sales: DataFrame) -> None:
        """Initialize the table from cleaned sales that have a date, unless it already exists."""
        if not self.table.exists():
            dated_sales = sales.filter("sale_date IS NOT NULL")
            rows = dated_sales.selectExpr(
                "bigint(NULL) AS filing_id", "row_id", *SOURCE_COLUMNS
            )
            self.table.commit(self._write_months(rows), rows.schema, window=None)

    def update(self, filings: DataFrame) -> None:
        """Append the new sales in ``filings`` and advance the window. This is idempotent."""
        version = self.table.version()
        start_expr = f"add_months(max(filed_at), {1 - self.months})"
        batch_window = filings.selectExpr(
            _build_month_key_expr(start_expr), _build_month_key_expr("max(filed_at)")
        ).first()
        if batch_window[0] is None:
            return
        start_month, _ = window = max(list(batch_window), version.notes["window"] or [])

        existing_ids = (
            self.table.read().select("filing_id").filter("filing_id IS NOT NULL")
        )
        new_sales = (
            get_new_sales(filings, "row_id", *SOURCE_COLUMNS)
            .filter(f"{_build_month_key_expr('sale_date')} >= {start_month}")
            .join(existing_ids, "filing_id", "left_anti")
        )
        new_partitions = self._write_months(new_sales)
        if new_partitions or window != version.notes["window"]:
            retained_partitions = [
                path
                for path in version.folders
                if _parse_partition_month(path) >= start_month
            ]
            self.table.commit(
                [*retained_partitions, *new_partitions], new_sales.schema, window=window
            )

    def sales(self) -> DataFrame:
        """Return the sales in the current window; empty until the first filing is processed.

        ``filing_id`` is null for rows from the initial load.
        """
        version = self.table.version()
        window = version.notes["window"]
        partitions = [
            path
            for path in version.folders
            if window and _parse_partition_month(path) <= window[1]
        ]
        return self.table.read(partitions)

    def monthly_summary(self) -> DataFrame:
        """Return each month's sale count, count added from filings, and mean price in millions."""
        by_month = self.sales().groupBy(
            format_year_month("sale_date").alias("year_month")
        )
        return by_month.agg(
            F.expr("count(1) AS n"),
            F.expr("count(filing_id) AS n_added"),
            F.expr(f"avg(sale_price) / {MILLION} AS price_millions"),
        )

    def _write_months(self, sales: DataFrame) -> list[str]:
        by_month = sales.selectExpr(
            "*", f"{_build_month_key_expr('sale_date')} AS month"
        )
        return self.table.write_partitions(by_month.hint("rebalance", "month"), "month")


def rolling_twelve_months(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store the cleaned extract partitioned by month, update it from the feed and summarize it."""
    rolling = RollingSales(
        spark, f"{output_dir or new_scratch_path(spark, 'rolling')}/recent_sales"
    )
    rolling.open_with(clean_sales(spark, data_dir))
    rolling.update(read_table(spark, data_dir, "sale_feed"))
    return rolling.monthly_summary()


def _parse_partition_month(partition_path: str) -> int:
    return int(partition_path.rpartition("=")[2])


def _build_month_key_expr(date_expr: str) -> str:
    return f"year({date_expr}) * 100 + month({date_expr})"
