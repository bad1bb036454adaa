"""Validation and ingestion of CSV deliveries into the clean sales table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deedstat.functions.dates import format_year_month
from deedstat.operators.summaries import infer_types
from deedstat.plans.cleaning import (
    CLEAN_COLUMNS,
    ComparisonMode,
    build_clean_predicate,
    with_price,
)
from deedstat.sources import delivery
from deedstat.sources.register import read_table
from deedstat.sources.store import StoredTable, write_tables_by_part

OUTPUT_TABLE_COLUMNS = {
    "sales": CLEAN_COLUMNS,
    "quarantine": ("file_name", "line", "reason"),
}


def route_parsed_lines(
    parsed: DataFrame, compare: ComparisonMode = "number"
) -> DataFrame:
    """Return the clean sales and malformed lines, with each row's target table in ``part``."""
    quarantine_columns = [
        F.expr(f"IF(reason <> 'header', {c}, NULL) AS {c}")
        for c in OUTPUT_TABLE_COLUMNS["quarantine"]
    ]
    records = with_price(parsed.select(*delivery.cast_fields(), *quarantine_columns))
    filtered = records.filter(
        f"reason IS NOT NULL OR (row_id IS NOT NULL AND {build_clean_predicate(compare)})"
    )
    part_expr = F.expr("IF(reason IS NULL, 'sales', 'quarantine') AS part")
    with_month = filtered.withColumn("year_month", format_year_month("sale_date"))
    return with_month.select(
        *OUTPUT_TABLE_COLUMNS["sales"], *OUTPUT_TABLE_COLUMNS["quarantine"], part_expr
    )


def ingest_delivery(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    compare: ComparisonMode = "number",
    header: str = delivery.DEFAULT_HEADER,
    multi_line: bool = False,
) -> DataFrame:
    """Load a CSV directory into the ``sales`` and ``quarantine`` tables and return the sales.

    The files are scanned once. ``header`` defines the columns of files without a header row, and
    ``multi_line`` allows line breaks in quoted fields. Nothing is written to ``output_dir`` if a
    required column is missing. A rerun overwrites both tables.
    """
    StoredTable(spark, f"{output_dir}/sales").require_outside(input_dir)
    parsed = delivery.parse_delivery(spark, input_dir, header, multi_line)
    return write_tables_by_part(
        route_parsed_lines(parsed, compare), output_dir, OUTPUT_TABLE_COLUMNS
    )["sales"]


def archived_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the archived CSV lines into records with all 16 typed fields, without cleaning."""
    return delivery.extract_records(_read_archive(spark, data_dir))


def infer_csv_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each archived CSV column's type and count the values that force it to remain text."""
    return infer_types(delivery.extract_raw_records(_read_archive(spark, data_dir)))


def unreadable_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return archived CSV lines that are neither headers nor records, with location and reason."""
    return delivery.filter_malformed_lines(_read_archive(spark, data_dir))


def _read_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    return delivery.parse_lines(read_table(spark, data_dir, "export_lines"))
