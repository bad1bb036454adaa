"""Tests for nearest-neighbour search, using synthetic sales and properties."""

import random
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from deedstat.operators import lookups, neighbours
from deedstat.plans.comparables import comparable_sales_prices
from tests.samples import make_sale, write_register


@pytest.mark.parametrize(
    ("width", "broadcast_bytes"), [(4, -1), (16, 2**26), (2**14, 2**26)]
)
def test_with_nearest_matches_brute_force_search(
    spark, monkeypatch, width, broadcast_bytes
):
    monkeypatch.setattr(neighbours, "RANGE_WIDTH", width)
    monkeypatch.setattr(lookups, "BROADCAST_BYTES", broadcast_bytes)
    monkeypatch.setattr(lookups, "ROWS_PER_SALT", 5)
    rng = random.Random(0)
    values = [*range(-40, 90), *[7, None] * 20, 2**31 - 1, -(2**31)]

    def generate_rows(count, keys):
        return [(rng.choice(keys), rng.choice(values), n // 2) for n in range(count)]

    candidates = generate_rows(
        400, ["hot"] * 60 + [None] * 8 + ["sparse"] * 2 + ["few"]
    )
    queries = generate_rows(600, ["hot", None, "sparse", "few", "none"])

    def find_nearest(key, value):
        def sort_key(row):
            return (
                float("inf") if None in (value, row[1]) else abs(row[1] - value)
            ), row[2]

        return [
            row[2]
            for row in sorted(
                (row for row in candidates if row[0] == key), key=sort_key
            )[:3]
        ]

    schema = "key STRING, value INT, item INT"
    dfs = spark.createDataFrame(queries, schema), spark.createDataFrame(
        candidates, schema
    )
    actual = neighbours.with_nearest(
        *dfs, ["key"], F.col("value"), F.col("item"), 3
    ).collect()
    expected = [(*row, find_nearest(*row[:2])) for row in queries]
    assert sorted(map(tuple, actual), key=str) == sorted(expected, key=str)


def test_handles_range_boundaries_null_keys_duplicates_and_empty_inputs(
    spark, monkeypatch
):
    monkeypatch.setattr(neighbours, "RANGE_WIDTH", 10)
    rows = [
        (None, 9, 1),
        (None, 13, 5),
        (None, 13, 5),
        (None, 16, 7),
        (None, 16, 7),
        (None, 20, 2),
    ]
    candidates = spark.createDataFrame(
        [*rows, ("a", None, 3)], "key STRING, value INT, item INT"
    )
    expected = [
        (None, 11, [1, 5]),  # Ties with the last value of the previous range.
        (None, 18, [2, 7]),  # Ties with the first value of the next range.
        (None, 13, [5, 5]),
        (None, 13, [5, 5]),
        (None, 55, [2, 7]),  # No candidates in the query's range.
        (None, None, [1, 2]),
        ("a", 5, [3]),
        ("b", 5, []),
    ]
    queries = spark.createDataFrame(
        [row[:2] for row in expected], "key STRING, value INT"
    )

    def collect_nearest(*dfs):
        nearest = neighbours.with_nearest(
            *dfs, ["key"], F.col("value"), F.col("item"), 2
        )
        return sorted(map(tuple, nearest.collect()), key=str)

    assert collect_nearest(queries, candidates) == sorted(expected, key=str)
    assert [row[2] for row in collect_nearest(queries, candidates.limit(0))] == [
        []
    ] * len(expected)
    assert collect_nearest(queries.limit(0), candidates) == []


def test_ties_are_broken_by_latest_sale_and_unknown_areas_rank_last(spark, tmp_path):
    sales = [
        make_sale(1, "2000", floor_area=900, sale_date=datetime(2023, 1, 1)),
        make_sale(
            2, "3000", floor_area=1100, sale_date=datetime(2023, 1, 1, 0, 0, 0, 1)
        ),
        make_sale(3, "5000", floor_area=1100, sale_date=None),
        make_sale(4, "9000", floor_area=0, sale_date=datetime(2023, 8, 1)),
        make_sale(5, "-", floor_area=1000),
    ]
    overrides = [{"floor_area": 1000}, {"floor_area": -1}, {"building": "10 Houses"}]
    unsold = [
        make_sale(0, property_id=n, **override) for n, override in enumerate(overrides)
    ]
    data_dir = write_register(
        tmp_path, {"property_sales": sales, "unsold_properties": unsold}
    )
    assert sorted(comparable_sales_prices(spark, data_dir).collect()) == [
        (0, 4, [2, 1, 3, 4], 4000),
        (1, 4, [4, 2, 1, 3], 4000),
        (2, 0, [], None),
    ]
