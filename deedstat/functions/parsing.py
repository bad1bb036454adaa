"""Strict parsers for string columns. Invalid values become null instead of raising an error.

Values are validated with a regex first, because Spark's casts also accept ``NaN``, ``Infinity``,
``1d`` or ``2023-7``, and incur the cost of an exception for each rejected value. Leading and
trailing spaces are always allowed.
"""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from deedstat.functions.text import MISSING_TEXT, quoted

_PLAIN_DIGITS = r"^[0-9]{1,15}+\z"
_DECIMAL = r"^ *+[+-]?(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
_INTEGER = r"^ *+[+-]?[0-9]++ *+\z"
_DATE_AND_TIME = (
    r"^ *+(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}(?: [0-9]{2}:[0-9]{2}:[0-9]{2})? *+\z"
)
_QUOTED_SEGMENT = r' *+"((?:[^"]++|"")*+)"?'
_FIELD = rf",((?:{_QUOTED_SEGMENT})?+[^,]*+)"
_OPEN_QUOTE = r' *+"(?:[^"]++|"")*+'
_LAST_FIELD_OPEN = rf'^(?:(?:{_OPEN_QUOTE}"|(?! *+"))[^,]*+,)*+{_OPEN_QUOTE}\z'


def parse_csv_fields(column: str) -> Column:
    """Split a CSV line with any number of fields into an array of unquoted values.

    A field is quoted only if it starts with a double quote, ignoring leading spaces. Inside quotes,
    commas are literal and a doubled quote is an escaped quote. An unclosed quote extends to the end
    of the line. All other quotes and all backslashes are treated as literal characters.
    """
    line = quoted(column)
    raw_fields = f"regexp_extract_all(',' || {line}, r'{_FIELD}', 1)"
    unescaped = (
        f"""replace(regexp_replace(field, r'^{_QUOTED_SEGMENT}', '$1'), '""', '"')"""
    )
    unquote_lambda = (
        f"""field -> IF(startswith(ltrim(field), '"'), {unescaped}, field)"""
    )
    has_quote = f"""contains({line}, '"')"""
    return F.expr(
        f"IF({has_quote}, transform({raw_fields}, {unquote_lambda}), split({line}, ','))"
    )


def parse_csv_header(header: str) -> list[str]:
    """Parse a header string into trimmed column names, using the rules of ``parse_csv_fields``."""
    fields = (field for field, _ in re.findall(_FIELD, f",{header}"))
    unquoted = (
        re.sub(f"^{_QUOTED_SEGMENT}", lambda m: m[1].replace('""', '"'), f)
        for f in fields
    )
    return [name.strip(" ") for name in unquoted]


def ends_in_quotes(column: str, starts_in_quotes: bool = False) -> Column:
    """Check whether a line ends inside a quoted field, using the rules of ``parse_csv_fields``."""
    line = F.col(quoted(column))
    text = F.concat(F.lit('"'), line) if starts_in_quotes else line
    return F.when(line.contains('"'), text.rlike(_LAST_FIELD_OPEN)).otherwise(
        starts_in_quotes
    )


def trim_to_null(column: str) -> Column:
    """Trim surrounding spaces, returning null if the result is empty or ``NA``."""
    text = f"trim({quoted(column)})"
    return F.expr(f"IF({text} IN ('', '{MISSING_TEXT}'), NULL, {text})")


def finite_decimal(column: str) -> Column:
    """Parse a finite double from ASCII digits with an optional sign, decimal point and exponent."""
    text = quoted(column)
    number = f"try_cast({text} AS DOUBLE)"
    # Fast path: most amounts are plain digits, which are much cheaper to parse as integers.
    return F.expr(
        f"""CASE WHEN {text} RLIKE r'{_PLAIN_DIGITS}' THEN double(try_cast({text} AS BIGINT))
                 WHEN {text} RLIKE r'{_DECIMAL}' AND abs({number}) < double('inf') THEN {number}
            END"""
    )


def parse_integer(column: str, integer_type: str = "int") -> Column:
    """Parse an optionally signed integer, returning null if it overflows ``integer_type``."""
    return _cast_if_matching(column, _INTEGER, integer_type)


def calendar_time(column: str) -> Column:
    """Parse a valid ``yyyy-MM-dd`` date with optional ``HH:mm:ss`` as ``TIMESTAMP_NTZ``."""
    return _cast_if_matching(column, _DATE_AND_TIME, "timestamp_ntz")


def _cast_if_matching(column: str, pattern: str, data_type: str) -> Column:
    text = quoted(column)
    return F.expr(
        f"IF({text} RLIKE r'{pattern}', try_cast({text} AS {data_type}), NULL)"
    )
