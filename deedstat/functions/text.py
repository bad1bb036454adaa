"""Helpers for splitting and concatenating strings and formatting amounts."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

MISSING_TEXT = "NA"


def quoted(name: str) -> str:
    """Quote and escape a column name for use in a SQL expression."""
    return "`" + name.replace("`", "``") + "`"


def split_parts(text: Column, separator: str, num_parts: int) -> list[Column]:
    """Split on a literal separator and return the first ``num_parts`` parts, padded with nulls."""
    parts = F.split(text, re.escape(separator))
    return [F.get(parts, index) for index in range(num_parts)]


def join_parts(parts: Sequence[Column], separator: str) -> Column:
    """Concatenate values with a separator, writing nulls as ``NA`` to preserve field positions."""
    texts = [F.coalesce(part.cast("string"), F.lit(MISSING_TEXT)) for part in parts]
    return F.concat_ws(separator, *texts)


def format_amount(
    amount: Column | str, decimals: int = 0, thousands: bool = True
) -> Column:
    """Format an amount in fixed-point notation with half-even rounding, such as ``1,234,568``."""
    text = F.format_number(F.bround(amount, decimals), decimals)
    return text if thousands else F.translate(text, ",", "")
