"""Date keys for ``TIMESTAMP_NTZ`` columns, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from deedstat.functions.text import quoted


def format_year_month(column: str) -> Column:
    """Format a date as year and unpadded month, such as ``2023-7``. Null dates return null."""
    return F.expr(f"concat(year({quoted(column)}), '-', month({quoted(column)}))")


def month_start(column: str) -> Column:
    """Return the first day of the month."""
    return F.expr(f"trunc(to_date({quoted(column)}), 'month')")


def nearest_sunday(column: str) -> Column:
    """Return the date of the nearest Sunday 00:00. Wednesday noon, the midpoint, rounds up."""
    return F.expr(f"next_day(to_date({quoted(column)} - INTERVAL 84 HOURS), 'Sun')")


def epoch_seconds(column: str) -> Column:
    """Return wall-clock seconds since 1970-01-01 00:00:00, including fractional seconds."""
    elapsed = (
        f"CAST({quoted(column)} AS TIMESTAMP_NTZ) - TIMESTAMP_NTZ '1970-01-01 00:00:00'"
    )
    return F.expr(f"double(CAST({elapsed} AS DECIMAL(20, 6)))")
