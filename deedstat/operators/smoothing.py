"""LOESS smoothing per series: the fitted curve, its confidence band and a robust variant.

A series is a group defined by the ``by`` columns, with one point per value of ``x``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deedstat.functions.measures import t_critical_value
from deedstat.operators.local_fits import local_fits
from deedstat.operators.lookups import join_lookup
from deedstat.operators.quantiles import exact_quantiles, tally
from deedstat.operators.reshaping import union_by_name
from deedstat.staging import Measured, checkpoint, measure

SPAN = 0.75
GRID_SIZE = 80
_MIN_DEGREES_OF_FREEDOM = 1e-6
# Relative residuals this small are treated as rounding error in an exact fit.
_EXACT_FIT_TOLERANCE = 1e-11


def prepare_series_points(
    df: DataFrame, x: Column | str, y: Column | str, by: Sequence[str] = ()
) -> Measured:
    """Select ``by``, ``x``, ``y`` and a ``weight`` of 1, dropping rows with null ``x`` or ``y``."""
    points = (
        df.select(*by, x, y)
        .toDF(*by, "x", "y")
        .filter("x IS NOT NULL AND y IS NOT NULL")
    )
    numeric_exprs = ("double(x) AS x", "double(y) AS y", "1D AS weight")
    return measure(points.select(*by, *map(F.expr, numeric_exprs)))


def smooth(
    df: DataFrame,
    x: Column | str,
    y: Column | str,
    by: Sequence[str] = (),
    span: float = SPAN,
    grid_size: int = GRID_SIZE,
) -> DataFrame:
    """Return ``grid_no``, ``x`` and the LOESS ``fit`` on an evenly spaced grid for each series."""
    fits = local_fits(
        prepare_series_points(df, x, y, by), by, span, grid_size, at_points=False
    )
    return fits.select(*by, "grid_no", "x", "fit")


def smooth_with_confidence_band(
    df: DataFrame,
    x: Column | str,
    y: Column | str,
    by: Sequence[str] = (),
    span: float = SPAN,
    grid_size: int = GRID_SIZE,
) -> DataFrame:
    """Like ``smooth``, adding the standard error ``se`` and 95% confidence bounds ``lo``, ``hi``.

    The error variance is estimated from the residuals at the observed points. With smoother matrix
    ``L``, they have ``m - 2 * trace(L) + sum(L^2)`` degrees of freedom. The band is null if the
    fit at any observed point is null, or if the curve interpolates every point.
    """
    fits = checkpoint(
        local_fits(
            prepare_series_points(df, x, y, by), by, span, grid_size, at_points=True
        )
    )
    residual_dof = (
        "IF(count(fit) = count(1), sum(1 - 2 * leverage + noise_gain), NULL) AS degrees"
    )
    residual_stats = (
        fits.filter("grid_no IS NULL")
        .groupBy(*by)
        .agg(F.expr(residual_dof), F.expr("sum(pow(y - fit, 2)) AS squares"))
        .filter(f"degrees >= {_MIN_DEGREES_OF_FREEDOM}")
    )
    curves = join_lookup(
        fits.filter("grid_no IS NOT NULL"), measure(residual_stats), by
    )
    return with_confidence_band(
        curves.withColumn("se", F.expr("sqrt(squares / degrees * noise_gain)")), by
    )


def with_confidence_band(curves: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute 95% confidence bounds from a curve's ``se`` and ``degrees`` of freedom."""
    t_critical = t_critical_value("degrees").alias("t")
    bounds = F.expr("fit - t * se AS lo"), F.expr("fit + t * se AS hi")
    return curves.select("*", t_critical).select(
        *by, "grid_no", "x", "fit", "se", *bounds
    )


def robust_smooth(
    df: DataFrame,
    x: Column | str,
    y: Column | str,
    by: Sequence[str] = (),
    span: float = SPAN,
    max_iterations: int = 4,
) -> DataFrame:
    """Return ``x``, ``y``, ``fit`` and ``weight`` per point, iteratively downweighting outliers.

    A point's next weight is the bisquare of its residual divided by six times the series' median
    absolute residual (Cleveland, 1979). A series stops early if that median is 0 or any of its
    fits is null.
    """
    abs_residual = F.expr(
        f"IF(abs(y - fit) <= {_EXACT_FIT_TOLERANCE} * abs(y), 0, abs(y - fit))"
    )
    points = prepare_series_points(df, x, y, by)
    results = []
    for _ in range(max_iterations - 1):
        fits = local_fits(points, by, span, grid=None, at_points=True)
        fits = checkpoint(fits.withColumn("miss", abs_residual))
        # Encode null fits as a residual of -1 so they can be detected from the minimum.
        residual_counts = tally(fits, F.expr("coalesce(miss, -1)"), by)
        quantiles = exact_quantiles(residual_counts, by, {"lowest": 0.0, "median": 0.5})
        active_series = quantiles.filter("lowest >= 0 AND median > 0")
        fits_with_cutoff = join_lookup(
            fits, measure(active_series.select(*by, F.expr("6 * median AS limit"))), by
        )
        results.append(fits_with_cutoff.filter("limit IS NULL"))
        bisquare = F.expr(
            "IF(miss < limit, pow(1 - pow(miss / limit, 2), 2), 0) AS weight"
        )
        points = measure(
            fits_with_cutoff.filter("limit IS NOT NULL").select(*by, "x", "y", bisquare)
        )
    results.append(local_fits(points, by, span, grid=None, at_points=True))
    return union_by_name(
        result.select(*by, "x", "y", "fit", "weight") for result in results
    )
