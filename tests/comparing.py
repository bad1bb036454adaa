"""Comparing results with what DuckDB computes from the same tables."""

import math
from collections.abc import Iterable, Sequence

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from deedstat.sources.register import SCHEMAS


def run_sql(statement: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as database:
        for name in SCHEMAS:
            database.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return pa.table(database.sql(statement).arrow())


def sql_to_pandas(relation: str, data_dir: str) -> pd.DataFrame:
    return run_sql(f"SELECT * FROM ({relation})", data_dir).to_pandas()


def assert_matches_sql(result: DataFrame, statement: str, data_dir: str) -> None:
    """Same column names, types and rows, in any row order."""
    actual = result.toArrow()
    expected = run_sql(statement, data_dir)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(_to_rows(actual), _to_rows(expected))


def assert_same_rows(
    actual: Iterable[Sequence], expected: Iterable[Sequence], tolerance: float = 1e-8
) -> None:
    actual = sorted(actual, key=_row_sort_key)
    expected = sorted(expected, key=_row_sort_key)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for found, wanted in zip(actual, expected):
        pairs = zip(found, wanted, strict=True)
        assert all(
            _values_match(*pair, tolerance) for pair in pairs
        ), f"{found} != {wanted}"


def _to_rows(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _row_sort_key(row: Sequence) -> list[tuple]:
    """Floats are ordered by their leading digits, so that rounding noise cannot swap two rows."""
    values = [
        float(f"{value:.10g}") if isinstance(value, float) else value for value in row
    ]
    return [(0, 0) if value is None else (1, value) for value in values]


def _values_match(found: object, wanted: object, tolerance: float) -> bool:
    if isinstance(found, float) and isinstance(wanted, (int, float)):
        return math.isclose(found, wanted, rel_tol=tolerance, abs_tol=10 * tolerance)
    return found == wanted
