"""Penalized cubic splines with confidence bands and automatic smoothing parameter selection.

The cost is linear in the number of points. Spark places knots at exact quantiles of ``x`` and
computes twelve sums per knot interval. These are sufficient statistics, so only they reach the task
that selects a series' smoothing parameter by restricted maximum likelihood (Wood, 2011).
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deedstat.operators.local_fits import grid_positions
from deedstat.operators.lookups import join_lookup, with_group_aggregates
from deedstat.operators.quantiles import exact_quantiles, tally
from deedstat.operators.smoothing import (
    GRID_SIZE,
    prepare_series_points,
    with_confidence_band,
)
from deedstat.staging import measure

NUM_KNOTS = 10
_CURVE_SCHEMA = "array<struct<fit: double, se: double, degrees: double>>"
_SMOOTHING_PENALTIES = np.exp(np.linspace(-30, 30, 1201))


def fit_spline_with_confidence_band(
    df: DataFrame,
    x: Column | str,
    y: Column | str,
    by: Sequence[str] = (),
    num_knots: int = NUM_KNOTS,
    grid_size: int = GRID_SIZE,
) -> DataFrame:
    """Fit a spline per series and return ``grid_no``, ``x``, ``fit``, ``se``, ``lo`` and ``hi``.

    The results are null for a series with no more points than knots.
    """
    if num_knots < 3:
        raise ValueError(f"A spline needs at least three knots, not {num_knots}.")
    points = prepare_series_points(df, x, y, by).frame
    probabilities = {f"knot_{i}": i / (num_knots - 1) for i in range(num_knots)}
    knots = exact_quantiles(tally(points, "x", by), by, probabilities)
    knots = measure(
        knots.select(*by, F.array_distinct(F.array(*probabilities)).alias("knots"))
    )
    # Centring keeps the sum of squares accurate when values vary little relative to their mean.
    centred = with_group_aggregates(
        join_lookup(points, knots, by), by, F.expr("avg(y) AS centre")
    )

    interval_index = (
        "size(filter(knots, (knot, i) -> knot < x AND i BETWEEN 1 AND size(knots) - 2))"
    )
    offset = "try_divide(x - knots[stretch], get(knots, stretch + 1) - knots[stretch])"
    powers = ", ".join(f"sum(pow(u, {power}))" for power in range(7))
    products = ", ".join(f"sum(pow(u, {power}) * (y - centre))" for power in range(4))
    sums = f"""named_struct('stretch', stretch, 'powers', array({powers}),
                            'products', array({products}), 'squares', sum(pow(y - centre, 2)))"""
    series = (
        centred.selectExpr("*", f"{interval_index} AS stretch")
        .selectExpr("*", f"{offset} AS u")
        .groupBy(*by, "knots", "centre", "stretch")
        .agg(F.expr(f"{sums} AS sums"))
        .groupBy(*by, "knots", "centre")
        .agg(F.expr("collect_list(sums) AS sums"))
        .selectExpr(
            "*",
            f"{grid_positions(grid_size, 'knots[0]', 'element_at(knots, -1)')} AS grid",
        )
    )

    @F.arrow_udf(_CURVE_SCHEMA)
    def fit_curves(*columns: pa.Array) -> pa.Array:
        struct_type = pa.struct(
            [(name, pa.float64()) for name in ("fit", "se", "degrees")]
        )
        inputs = zip(*(column.to_pylist() for column in columns))
        return pa.array(
            [_fit_spline_curve(*series_args) for series_args in inputs],
            pa.list_(struct_type),
        )

    curves = series.select(
        "*", F.posexplode(fit_curves("knots", "sums", "grid")).alias("grid_no", "at")
    )
    result_exprs = (
        "grid[grid_no] AS x",
        "centre + at.fit AS fit",
        "at.se",
        "at.degrees",
    )
    return with_confidence_band(curves.selectExpr("*", *result_exprs), by)


def _build_natural_spline_matrices(knots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the maps from knot values to each interval's cubic in ``u``, and the penalty matrix.

    The penalty matrix is the quadratic form of the integrated squared second derivative.
    """
    widths = np.diff(knots)
    identity = np.eye(len(knots))
    slope_changes = np.diff(np.diff(identity, axis=0) / widths[:, None], axis=0)
    off_diagonal = np.diag(widths[1:-1] / 6, 1)
    interior_curvature = np.linalg.solve(
        np.diag((widths[:-1] + widths[1:]) / 3) + off_diagonal + off_diagonal.T,
        slope_changes,
    )
    curvature = np.pad(interior_curvature, ((1, 1), (0, 0)))
    left, right = (
        widths[:, None] ** 2 * end_curvature / 6
        for end_curvature in (curvature[:-1], curvature[1:])
    )
    linear = np.diff(identity, axis=0) - 2 * left - right
    return (
        np.stack([identity[:-1], linear, 3 * left, right - left], axis=1),
        slope_changes.T @ interior_curvature,
    )


def _fit_spline_curve(
    knots: list[float], interval_sums: list[dict], grid: list[float]
) -> list[tuple | None]:
    """Compute ``(fit, se, degrees)`` at each grid point from one series' sufficient statistics."""
    num_points = sum(sums["powers"][0] or 0 for sums in interval_sums)
    if len(knots) < 3 or num_points <= len(knots):
        return [None] * len(grid)
    knots, grid = np.array(knots), np.array(grid)
    cubics, penalty_matrix = _build_natural_spline_matrices(
        (knots - knots[0]) / (knots[-1] - knots[0])
    )
    gram = 0
    moment = 0
    exponents = np.add.outer(range(4), range(4))
    for sums in interval_sums:
        cubic = cubics[sums["stretch"]]
        gram = gram + cubic.T @ np.array(sums["powers"])[exponents] @ cubic
        moment = moment + cubic.T @ sums["products"]

    # Diagonalize both matrices so that the penalty shrinks each coefficient independently.
    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    is_nonzero = eigenvalues > eigenvalues[-1] * 1e-14
    whitening = eigenvectors[:, is_nonzero] / np.sqrt(eigenvalues[is_nonzero])
    roughness, eigenvectors = np.linalg.eigh(whitening.T @ penalty_matrix @ whitening)
    basis = whitening @ eigenvectors
    coefficients = basis.T @ moment
    # The two smoothest components span the linear functions, which are unpenalized.
    roughness = np.append(
        [0, 0], np.maximum(roughness[2:] / np.median(roughness[2:]), 1e-30)
    )
    shrinkage = 1 / (1 + np.outer(_SMOOTHING_PENALTIES, roughness))
    rss = max(
        sum(sums["squares"] for sums in interval_sums) - coefficients @ coefficients,
        1e-300,
    )
    penalized_rss = rss + (1 - shrinkage) @ coefficients**2
    log_det_ratio = np.log1p(1 / np.outer(_SMOOTHING_PENALTIES, roughness[2:])).sum(
        axis=1
    )
    shrinkage = shrinkage[
        np.argmin((num_points - 2) * np.log(penalized_rss) + log_det_ratio)
    ]

    residual_dof = num_points - shrinkage.sum()
    residual_variance = (rss + (1 - shrinkage) ** 2 @ coefficients**2) / residual_dof
    interval_index = np.searchsorted(knots[1:-1], grid)
    u = (grid - knots[interval_index]) / np.diff(knots)[interval_index]
    design = (
        np.einsum(
            "gp,gpk->gk", np.vander(u, 4, increasing=True), cubics[interval_index]
        )
        @ basis
    )
    fit = design @ (shrinkage * coefficients)
    se = np.sqrt(residual_variance * (design**2 @ shrinkage))
    return [(*pair, residual_dof) for pair in zip(fit, se)]
