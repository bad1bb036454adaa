"""DuckDB SQL for parsing the archived CSV lines."""

from deedstat.plans.cleaning_sql import number
from deedstat.sources.delivery import DEFAULT_HEADER


def whole(expr: str, integer_type: str = "INT") -> str:
    """Build an expression that parses a string as an integer, or yields null if invalid."""
    return f"IF(regexp_full_match({expr}, '[+-]?[0-9]+'), try_cast({expr} AS {integer_type}), NULL)"


def parse_timestamp_sql(expr: str) -> str:
    """Build an expression that parses a string as a timestamp, or yields null if invalid."""
    pattern = "[0-9]{4}-[0-9]{2}-[0-9]{2}( ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?"
    return f"""IF(regexp_full_match({expr}, '{pattern}') AND {expr} >= '0001',
                  try_cast({expr} AS TIMESTAMP), NULL)"""


SPLIT_LINES = r"""(
    SELECT *, [
        nullif(nullif(trim(
            IF(piece LIKE '"%',
               replace(regexp_replace(piece, '^"((?:[^"]|"")*)"?', '\1'), '""', '"'), piece),
            ' '), ''), 'NA')
        FOR piece IN [
            ltrim(padded, ' ')
            FOR padded IN regexp_extract_all(',' || line, ',((?: *"(?:[^"]|"")*"?)?[^,]*)', 1)]
    ] AS fields
    FROM export_lines)"""

RECORD_FIELDS = f"""(
    SELECT fields FROM {SPLIT_LINES}
    WHERE len(fields) = 16 AND {whole("fields[1]", "BIGINT")} IS NOT NULL)"""

ARCHIVED_RECORDS = f"""
SELECT {whole("fields[1]", "BIGINT")} AS row_id, {whole("fields[2]")} AS borough,
       fields[3] AS neighborhood, fields[4] AS building, {whole("fields[5]")} AS block,
       {whole("fields[6]")} AS lot, fields[7] AS address, {whole("fields[8]")} AS zipcode,
       {whole("fields[9]")} AS residential, {whole("fields[10]")} AS commercial,
       {whole("fields[11]")} AS floor_area, {whole("fields[12]")} AS year_built,
       {whole("fields[13]")} AS tax_class, fields[14] AS building_class,
       {parse_timestamp_sql("fields[15]")} AS sale_date, fields[16] AS sale_price_text
FROM {RECORD_FIELDS}
"""

INFER_CSV_COLUMN_TYPES = f"""
WITH cells AS (
    SELECT unnest(range(1, 17)) AS position, unnest(fields) AS text FROM {RECORD_FIELDS}),
counts AS (
    SELECT places.position,
           count(cells.position) - count(text) AS n_missing,
           count({number("text")}) AS n_number,
           count({parse_timestamp_sql("text")}) AS n_date,
           count(text) AS n_filled
    FROM range(1, 17) AS places(position) LEFT JOIN cells ON cells.position = places.position
    GROUP BY places.position)
SELECT position::INT AS position, string_split('{DEFAULT_HEADER}', ',')[position] AS header,
       CASE n_filled WHEN 0 THEN 'empty' WHEN n_number THEN 'number' WHEN n_date THEN 'date'
            ELSE 'text' END AS inferred_type,
       n_missing, n_number, n_date, n_filled - n_number - n_date AS n_text
FROM counts
"""

UNREADABLE_CSV_LINES = f"""
SELECT line_id, file_name, line_no, line,
       CASE WHEN trim(line, ' ') = '' THEN 'blank'
            WHEN len(fields) < 16 THEN 'too_few_fields'
            WHEN len(fields) > 16 THEN 'too_many_fields'
            WHEN {whole("fields[1]", "BIGINT")} IS NULL THEN 'bad_id' END AS reason
FROM {SPLIT_LINES}
WHERE reason IS NOT NULL AND line <> '{DEFAULT_HEADER}'
"""
