import pytest

from deedstat.operators.histograms import histogram, histogram_by_bin_count
from deedstat.operators.reshaping import create_small_dataframe
from tests.comparing import assert_same_rows


def column(spark, values):
    return create_small_dataframe(spark, zip(values), "v DOUBLE")


@pytest.mark.parametrize(
    ("values", "first_edge", "counts"),
    [
        ([0.1, 0.25, 0.26, 0.75, 2.0, None], -0.25, [2, 2, 0, 0, 1]),
        ([0.25, 0.75, 0.76], 0.25, [2, 1]),
        ([0.25], 0.25, [1]),
        ([-0.8, -0.75, 0.0], -1.25, [2, 0, 1]),
    ],
)
def test_bins_are_right_closed_and_first_includes_left_edge(
    spark, values, first_edge, counts
):
    expected = [
        (k, first_edge + k / 2, first_edge + (k + 1) / 2, n)
        for k, n in enumerate(counts)
    ]
    assert_same_rows(histogram(column(spark, values), "v", 0.5).collect(), expected)


@pytest.mark.parametrize(
    ("values", "bins", "expected"),
    [
        ([1, 2, 6, 9], 3, [(0, -2, 2, 2), (1, 2, 6, 1), (2, 6, 10, 1)]),
        ([5, 5], 10, [(0, 5, 5, 2)]),
        ([1, 9], 1, [(0, 1, 9, 2)]),
        ([], 3, []),
    ],
)
def test_bin_width_is_derived_from_bin_count(spark, values, bins, expected):
    assert_same_rows(
        histogram_by_bin_count(column(spark, values), "v", bins).collect(), expected
    )


def test_facets_share_bins(spark):
    df = create_small_dataframe(spark, [("a", 0.0), (None, 2.0)], "g STRING, v DOUBLE")
    counts = histogram(df, "v", 1, ["g"]).select("g", "bin", "n").collect()
    expected = [
        ("a", 0, 1),
        ("a", 1, 0),
        ("a", 2, 0),
        (None, 0, 0),
        (None, 1, 0),
        (None, 2, 1),
    ]
    assert_same_rows(counts, expected)
