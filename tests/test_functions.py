from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from deedstat.functions import dates, measures, parsing, text
from deedstat.operators.reshaping import create_small_dataframe


def assert_expression_results(spark, data_type, expression, cases):
    rows = (
        create_small_dataframe(spark, zip(cases), f"v {data_type}")
        .select("v", expression)
        .collect()
    )
    assert dict(rows) == cases


def test_finite_decimal_parses_only_finite_numbers(spark):
    valid = {"450000": 450000, " 4.5e5 ": 450000, "+7.": 7, "-.5": -0.5, "9" * 20: 1e20}
    invalid = [
        None,
        "",
        "-",
        ".",
        "NaN",
        "Infinity",
        "1e999",
        "5d",
        "1,000",
        "\t5",
        "5\n",
        "５",
    ]
    assert_expression_results(
        spark, "STRING", parsing.finite_decimal("v"), valid | dict.fromkeys(invalid)
    )


def test_parse_integer_rejects_overflow_and_malformed_values(spark):
    cases = {
        " +7 ": 7,
        "-2147483648": -(2**31),
        "2147483648": None,
        "7.0": None,
        "19S0": None,
    }
    assert_expression_results(spark, "STRING", parsing.parse_integer("v"), cases)


def test_calendar_time_parses_only_valid_dates_in_supported_formats(spark):
    valid = {
        value: datetime.fromisoformat(value)
        for value in ("2024-02-29", "2023-03-12 02:30:00")
    }
    invalid = [
        "2023-02-29",
        "2023-7-1",
        "2023",
        "2023-01-01T00:00:00",
        "2023-01-01 24:00:00",
    ]
    assert_expression_results(
        spark, "STRING", parsing.calendar_time("v"), valid | dict.fromkeys(invalid)
    )


def test_nearest_sunday_rounds_up_from_wednesday_noon(spark):
    cases = {
        datetime(2016, 12, 31): date(2017, 1, 1),
        datetime(2017, 1, 1): date(2017, 1, 1),
        datetime(2017, 1, 4, 11, 59, 59): date(2017, 1, 1),
        datetime(2017, 1, 4, 12): date(2017, 1, 8),
        datetime(1969, 12, 30): date(1969, 12, 28),
        None: None,
    }
    assert_expression_results(spark, "TIMESTAMP_NTZ", dates.nearest_sunday("v"), cases)


def test_month_labels_are_unpadded(spark):
    cases = {
        datetime(2017, 7, 19): "2017-7",
        datetime(2016, 10, 5): "2016-10",
        None: None,
    }
    assert_expression_results(
        spark, "TIMESTAMP_NTZ", dates.format_year_month("v"), cases
    )


def test_epoch_seconds_ignores_session_time_zone(spark, configure):
    configure({"spark.sql.session.timeZone": "America/Chicago"})
    cases = {
        datetime(2023, 3, 12, 2, 30): 1678588200,
        datetime(1969, 12, 31, 23, 59, 59, 500): -0.9995,
    }
    assert_expression_results(spark, "TIMESTAMP_NTZ", dates.epoch_seconds("v"), cases)


def test_split_and_join_fills_missing_parts_with_na(spark):
    rejoined = text.join_parts(text.split_parts(F.col("v"), ".", 2), "-")
    assert_expression_results(
        spark,
        "STRING",
        rejoined,
        {"a.b.c": "a-b", "a": "a-NA", ".": "-", None: "NA-NA"},
    )


def test_format_amount_rounds_half_to_even(spark):
    cases = {
        1234567.5: "1,234,568",
        1234568.5: "1,234,568",
        1e15: "1" + ",000" * 5,
        None: None,
    }
    assert_expression_results(spark, "DOUBLE", text.format_amount("v"), cases)
    assert_expression_results(
        spark,
        "DOUBLE",
        text.format_amount("v", 2, thousands=False),
        {1234.125: "1234.12"},
    )


def test_rmse_propagates_nulls(spark):
    errors = [("whole", 3.0), ("whole", -3.0), ("gap", 3.0), ("gap", None)]
    groups = create_small_dataframe(spark, errors, "g STRING, e DOUBLE").groupBy("g")
    assert dict(groups.agg(measures.rmse(F.col("e"))).collect()) == {
        "whole": 3.0,
        "gap": None,
    }


def test_improvement_pct_can_be_negative_or_null(spark):
    pairs = [(1.0, 3.0), (3.0, 2.0), (1.0, 0.0), (None, 1.0), (31.0, 32.0)]
    errors = create_small_dataframe(spark, pairs, "a DOUBLE, b DOUBLE")
    improvements = errors.select(measures.improvement_pct("a", "b"))
    assert [pct for (pct,) in improvements.collect()] == [
        66.67,
        -50.0,
        None,
        None,
        3.12,
    ]


def test_t_critical_value_matches_t_table(spark):
    t_table = {3.0: 3.182446, 5.0: 2.570582, 10.0: 2.228139, 100.0: 1.983972}
    cases = {dof: pytest.approx(t, rel=0.002) for dof, t in t_table.items()}
    assert_expression_results(spark, "DOUBLE", measures.t_critical_value("v"), cases)
