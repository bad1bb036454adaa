import pytest

from deedstat.operators.reshaping import create_small_dataframe, union_by_name
from deedstat.operators.summaries import (
    get_first_row_per_key,
    flag_min_count,
    infer_types,
)
from tests.comparing import assert_same_rows


def test_first_row_per_key_preserves_nulls(spark):
    rows = [(2, 100, "A"), (1, 100, None), (3, 200, "A")]
    sales = create_small_dataframe(spark, rows, "id INT, price INT, label STRING")
    first_rows = get_first_row_per_key(sales, "price", "id", ["label"]).collect()
    assert_same_rows(first_rows, [(100, 2, 1, None), (200, 1, 3, "A")])


@pytest.mark.parametrize(
    ("groups", "size", "scope", "passing"),
    [
        (10, 1, "table", 10),
        (10, 1, "group", 0),
        (9, 20, "table", 0),
        (9, 20, "group", 9),
    ],
)
def test_min_count_applies_to_groups_or_rows_by_scope(
    spark, groups, size, scope, passing
):
    counts = spark.range(groups).selectExpr("id", f"{size} AS n")
    assert (
        flag_min_count(counts, "enough", 10, scope).filter("enough").count() == passing
    )


def test_infers_text_if_any_value_fails_to_parse(spark):
    rows = [("1", "2023-01-01", "1", None), (None, "2023-01-01 10:00:00", "-", None)]
    df = create_small_dataframe(
        spark, rows, "a STRING, `b.c` STRING, `d e` STRING, f STRING"
    )
    inferred_types = dict(infer_types(df).select("header", "inferred_type").collect())
    assert inferred_types == {"a": "number", "b.c": "date", "d e": "text", "f": "empty"}


def test_union_by_name_aligns_columns_and_keeps_duplicates(spark):
    first = spark.sql("SELECT 1 AS a, 2 AS b")
    second = spark.sql("SELECT 3 AS b")
    assert union_by_name([first, second, second]).collect() == [
        (1, 2),
        (None, 3),
        (None, 3),
    ]
