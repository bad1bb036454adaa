import numpy as np
import pytest

from deedstat.operators import quantiles
from deedstat.operators.boxes import box_stats, mark_outliers
from deedstat.operators.reshaping import create_small_dataframe
from tests.comparing import assert_same_rows


@pytest.fixture(params=["sorted whole", "in slices"])
def either_way(request, monkeypatch):
    if request.param == "in slices":
        monkeypatch.setattr(quantiles, "SORTABLE_ROWS", 0)
        monkeypatch.setattr(quantiles, "SLICE_ROWS", 100)


def make_skewed_groups():
    rng = np.random.default_rng(1)
    return {
        "hot": [*rng.normal(0, 1e6, 1500), *[17.0] * 700],
        "narrow": list(1 + rng.random(300) * 1e-12),
        "ties": list(rng.integers(0, 3, 50) * 1.0),
        "single": [4.0],
        None: [-1.0, 2.0],
    }


def test_grouped_quantiles_match_numpy(spark, either_way):
    groups = make_skewed_groups()
    rows = [
        (name, value) for name, values in groups.items() for value in [*values, None]
    ]
    counts = quantiles.tally(
        create_small_dataframe(spark, rows, "g STRING, v DOUBLE"), "v", ["g"]
    )
    probabilities = {"low": 0.0, "third": 1 / 3, **quantiles.QUARTILES, "high": 1.0}
    expected = [
        (name, len(values), *np.quantile(values, list(probabilities.values())))
        for name, values in groups.items()
    ]
    assert_same_rows(
        quantiles.exact_quantiles(counts, ["g"], probabilities).collect(),
        expected,
        1e-15,
    )


def test_ungrouped_quantiles(spark, either_way):
    counts = quantiles.tally(spark.range(1002), "id")
    assert quantiles.exact_quantiles(counts).collect() == [
        (1002, 250.25, 500.5, 750.75)
    ]


def test_ranks_are_contiguous_across_slices(spark):
    columns = ("nullif(id % 2, 0) AS g", "-id AS v", "299 - id DIV 2 AS due")
    df = spark.range(600).selectExpr(*columns)
    ranked = quantiles.with_rank(df, ["g"], "v", slices=7).collect()
    assert len(ranked) == 600 and all(row.rank == row.due for row in ranked)


def test_whiskers_end_within_iqr_fences(spark):
    rows = [("a", v) for v in (1, 2, 3, 4, 5, 100, None)] + [
        (None, v) for v in (-2, 1, 2, 3, 6)
    ]
    df = create_small_dataframe(spark, rows, "g STRING, v INT")
    expected = [
        ("a", 6, 1.0, 2.25, 3.5, 4.75, 5.0, 1),
        (None, 5, -2.0, 1.0, 2.0, 3.0, 6.0, 0),
    ]
    assert_same_rows(box_stats(df, "v", ["g"]).collect(), expected)
    outliers = mark_outliers(df, "v", ["g"]).filter("side IS NOT NULL")
    assert outliers.collect() == [("a", 100, "high")]
