from datetime import date

import numpy as np
import pytest

from deedstat.operators import local_fits, splines
from deedstat.operators.reshaping import create_small_dataframe
from deedstat.operators.smoothing import (
    robust_smooth,
    smooth,
    smooth_with_confidence_band,
)
from deedstat.plans import charts, trends
from deedstat.plans.cleaning_sql import SALES
from deedstat.plans.holdout_sql import TRAINING
from deedstat.plans.trends_sql import trend_points
from tests.comparing import assert_same_rows, sql_to_pandas


def compute_smoother_matrix(x, eval_points, robustness_weights=1.0):
    """Compute the LOESS matrix that maps y values to fits at `eval_points`, using least squares."""
    matrix = np.full((len(eval_points), len(x)), np.nan)
    for row, x0 in zip(matrix, eval_points):
        distance = np.abs(x - x0)
        h = np.sort(distance)[max(len(x) * 3 // 4 - 1, 0)]
        sqrt_weights = (
            np.sqrt(robustness_weights * np.clip(1 - (distance / h) ** 3, 0, 1) ** 3)
            if h
            else 0 * x
        )
        if np.count_nonzero(sqrt_weights) >= 3:
            row[:] = (
                np.linalg.pinv(sqrt_weights[:, None] * np.vander((x - x0) / h, 3))[2]
                * sqrt_weights
            )
    return matrix


def fit_curve_with_errors(name, x, y):
    grid = np.linspace(x.min(), x.max(), 80)
    hat_matrix = compute_smoother_matrix(x, x)
    grid_matrix = compute_smoother_matrix(x, grid)
    residual_dof = len(x) - 2 * np.trace(hat_matrix) + (hat_matrix**2).sum()
    variance = (
        ((y - hat_matrix @ y) ** 2).sum() / residual_dof
        if residual_dof >= 1e-6
        else np.nan
    )
    std_errors = np.sqrt(variance * (grid_matrix**2).sum(axis=1))
    return to_nullable_rows(name, range(80), grid, grid_matrix @ y, std_errors)


def compute_robust_fits(name, x, y):
    weights = np.ones(len(x))
    for iterations_left in (3, 2, 1, 0):
        fit = compute_smoother_matrix(x, x, weights) @ y
        cutoff = 6 * np.median(np.abs(y - fit))
        if iterations_left == 0 or not cutoff > 1e-10:
            return to_nullable_rows(name, x, y, fit, weights)
        weights = np.clip(1 - ((y - fit) / cutoff) ** 2, 0, 1) ** 2


def to_nullable_rows(name, *columns):
    return [
        (name, *(None if np.isnan(value) else value for value in row))
        for row in zip(*columns)
    ]


def make_series_df(spark, series):
    rows = [(name, *point) for name, (x, y) in series.items() for point in zip(x, y)]
    return create_small_dataframe(spark, rows[::-1], "g STRING, x DOUBLE, y DOUBLE")


def make_edge_case_series():
    rng = np.random.default_rng(2)
    x_by_series = {
        "even": np.arange(40.0) * 7 + 19000,
        "uneven": np.sort(rng.exponential(10, 61)),
        "clumps": np.cumsum(rng.lognormal(0, 2, 180)),
        "gap": np.array([0.0, 1, 2, 3, 4, 5, 6, 900, 990]),
        None: np.arange(11.0),
        **{f"only {count}": np.arange(float(count)) ** 2 for count in (1, 2, 5, 6)},
    }
    return {name: (x, 5 + rng.standard_t(2, len(x))) for name, x in x_by_series.items()}


@pytest.fixture(params=["one task per series", "in tiles"])
def either_way(request, monkeypatch):
    if request.param == "in tiles":
        monkeypatch.setattr(local_fits, "TILE_POINTS", 7)
        monkeypatch.setattr(local_fits, "BRANCHES", 3)


def test_smooth_reproduces_parabola(spark):
    points = spark.range(30).selectExpr("id", "3 - 2 * id + id * id / 4 AS y")
    curve = smooth(points, "id", "y").collect()
    assert [row.x for row in curve] == pytest.approx(np.linspace(0, 29, 80))
    assert [row.fit for row in curve] == pytest.approx(
        [3 - 2 * x + x * x / 4 for _, x, _ in curve]
    )


def test_fits_and_standard_errors_match_reference(spark, either_way):
    series = make_edge_case_series()
    actual = smooth_with_confidence_band(
        make_series_df(spark, series), "x", "y", ["g"]
    ).collect()
    expected = [
        row
        for name, points in series.items()
        for row in fit_curve_with_errors(name, *points)
    ]
    assert_same_rows([row[:5] for row in actual], expected, 1e-6)
    for row in actual:
        if row.g == "even":
            assert (row.hi - row.fit) / row.se == pytest.approx(2.03, abs=0.005)
            assert row.fit - row.lo == pytest.approx(row.hi - row.fit)
        assert (row.se is None) == (row.lo is None) == (row.hi is None)


def test_robust_fits_match_reference(spark, either_way):
    series = make_edge_case_series() | {"flat": (np.arange(20.0), np.full(20, 0.3))}
    expected = [
        row
        for name, points in series.items()
        for row in compute_robust_fits(name, *points)
    ]
    actual = robust_smooth(make_series_df(spark, series), "x", "y", ["g"]).collect()
    assert_same_rows(actual, expected, 1e-6)


def load_price_series(sales_sql, data_dir):
    points = sql_to_pandas(trend_points(sales_sql), data_dir).groupby("series")
    return {
        name: (rows.x.to_numpy(float), rows.price_millions.to_numpy())
        for name, rows in points
    }


@pytest.mark.parametrize("tables", ["register", "odd_register"])
@pytest.mark.parametrize(
    ("analysis", "sales"),
    [(trends.smooth_trend_bands, SALES), (charts.training_trend_curves, TRAINING)],
    ids=["all sales", "training set"],
)
def test_price_trend_bands_match_reference(spark, request, tables, analysis, sales):
    data_dir = request.getfixturevalue(tables)
    series = load_price_series(sales, data_dir)
    expected = [
        row
        for name, points in series.items()
        for row in fit_curve_with_errors(name, *points)
    ]
    assert_same_rows(
        [row[:5] for row in analysis(spark, data_dir).collect()], expected, 1e-6
    )


@pytest.mark.parametrize("tables", ["register", "odd_register"])
def test_robust_weekly_trend_matches_reference(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    actual = [
        ("week", float((week - date(1970, 1, 1)).days), *rest)
        for week, *rest in trends.robust_weekly_smooth(spark, data_dir).collect()
    ]
    assert_same_rows(
        actual,
        compute_robust_fits("week", *load_price_series(SALES, data_dir)["week"]),
        1e-6,
    )


def fit_reference_spline(x, y):
    """Fit a reference spline with a truncated power basis, solving once per smoothing penalty."""
    t = (x - x.min()) / np.ptp(x)
    knots = np.quantile(t, np.linspace(0, 1, 10))

    def evaluate_basis(points, power=3):
        truncated_powers = np.clip(points[:, None] - knots[:-1], 0, None) ** power / (
            1 - knots[:-1]
        )
        linear_terms = np.vander(points, 2) * (power == 3)
        return np.column_stack(
            [linear_terms, truncated_powers[:, :-1] - truncated_powers[:, -1:]]
        )

    nodes, weights = np.polynomial.legendre.leggauss(2)
    half_widths = np.diff(knots)[:, None] / 2
    second_derivs = 6 * evaluate_basis(
        (knots[:-1, None] + half_widths * (1 + nodes)).ravel(), power=1
    )
    penalty_root = np.sqrt((half_widths * weights).ravel())[:, None] * second_derivs
    trials = []
    for log_lambda in np.arange(-25, 15, 0.05):
        q, r = np.linalg.qr(
            np.vstack([evaluate_basis(t), np.exp(log_lambda / 2) * penalty_root])
        )
        projected = q[: len(t)].T @ y
        score = (len(t) - 2) * np.log(y @ y - projected @ projected)
        score += 2 * np.log(np.abs(np.diag(r))).sum() - 8 * log_lambda
        trials.append((score, q[: len(t)], r))
    _, q, r = min(trials, key=lambda trial: trial[0])
    grid_matrix = evaluate_basis(np.linspace(0, 1, 80)) @ np.linalg.inv(r)
    variance = ((y - q @ (q.T @ y)) ** 2).sum() / (len(t) - (q**2).sum())
    return grid_matrix @ (q.T @ y), np.sqrt(variance * (grid_matrix**2).sum(axis=1))


def test_spline_selects_smoothing_penalty_per_series(spark):
    rng = np.random.default_rng(4)
    x = np.sort(rng.uniform(0, 10, 2000))
    true_fns = {"wave": np.sin, "line": lambda t: 1e6 + t / 5}
    series = {
        name: (x, true_fn(x) + rng.normal(0, 0.3, len(x)))
        for name, true_fn in true_fns.items()
    }
    series |= {"exact": (x, 2 * x), "short": (x[:4], x[:4]), "point": (x[:1], x[:1])}
    curves = splines.fit_spline_with_confidence_band(
        make_series_df(spark, series), "x", "y", ["g"]
    ).toPandas()
    curves = dict(iter(curves.groupby("g")))
    for name, true_fn in true_fns.items():
        curve = curves[name]
        assert (curve.fit - true_fn(curve.x)).abs().max() < 0.1
    assert curves["line"].se.mean() < 0.8 * curves["wave"].se.mean()
    assert list(curves["exact"].fit) == pytest.approx(list(2 * curves["exact"].x))
    assert curves["short"].fit.isna().all() and curves["point"].fit.isna().all()


@pytest.mark.parametrize("truth", [np.sin, lambda t: 1e6 + t / 5], ids=["wave", "line"])
def test_spline_confidence_band_has_95_percent_coverage(spark, truth):
    rng = np.random.default_rng(4)
    x = np.linspace(0, 10, 300)
    series = {str(i): (x, truth(x) + rng.normal(0, 0.3, len(x))) for i in range(200)}
    curves = splines.fit_spline_with_confidence_band(
        make_series_df(spark, series), "x", "y", ["g"]
    ).toPandas()
    assert truth(curves.x).between(curves.lo, curves.hi).mean() == pytest.approx(
        0.95, abs=0.025
    )


@pytest.mark.parametrize("tables", ["register", "odd_register"])
def test_floor_area_spline_matches_reference(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    means_sql = f"""SELECT floor_area AS x, avg(sale_price) / 1e6 AS y
                FROM {SALES} WHERE x > 0 GROUP BY x"""
    points = sql_to_pandas(means_sql, data_dir)
    fit, se = fit_reference_spline(points.x.to_numpy(float), points.y.to_numpy())
    curve = (
        trends.long_series_spline_trend(spark, data_dir)
        .toPandas()
        .sort_values("grid_no")
    )
    assert (np.abs(curve.fit - fit) < 0.1 * se).all()
    assert list(curve.se) == pytest.approx(se, rel=0.02)


@pytest.mark.parametrize(
    "lengths", [(999, 1000, 2000), (999, 2001, 4500)], ids=["whole", "tiled"]
)
def test_smoothing_method_is_independent_of_series_length(spark, lengths):
    rng = np.random.default_rng(6)
    x_by_series = {
        str(length): np.cumsum(rng.lognormal(0, 2, length)) for length in lengths
    }
    series = {
        key: (x, np.sin(x / 300) + rng.normal(size=len(x)))
        for key, x in x_by_series.items()
    }
    actual = smooth_with_confidence_band(
        make_series_df(spark, series), "x", "y", ["g"]
    ).collect()
    expected = [
        row
        for name, points in series.items()
        for row in fit_curve_with_errors(name, *points)
    ]
    assert_same_rows([row[:5] for row in actual], expected, 1e-9)


@pytest.mark.parametrize("lengths", [(2000,), (2001, 11_000)], ids=["whole", "tiled"])
def test_smooth_reproduces_lines_and_parabolas_across_wide_gap(spark, lengths):
    true_fns = {
        "line": lambda x: 7 + 3 * x,
        "parabola": lambda x: 7 + 3 * x + x * x / 4,
    }
    series = {
        f"{name} {length} {outlier_x}": (
            x := np.append(np.arange(length - 1.0), outlier_x),
            true_fn(x),
        )
        for name, true_fn in true_fns.items()
        for length in lengths
        for outlier_x in (1e5, 1e6, 1e7)
    }
    for row in smooth(make_series_df(spark, series), "x", "y", ["g"]).collect():
        assert row.fit == pytest.approx(
            true_fns[row.g.split()[0]](row.x), rel=1e-8
        ), row
