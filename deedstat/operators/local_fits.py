"""Local quadratic regression for LOESS (Cleveland and Devlin, 1988).

At a position ``at``, the bandwidth ``h`` is the distance to the ``k``-th nearest point, and a point
at distance ``d < h`` is weighted by ``weight * (1 - (d/h)^3)^3``. Each ``fit`` is a linear
combination of the series' values. Two more outputs support confidence bands for unit-weight points:
``leverage``, the coefficient of a point at ``at`` itself, and ``noise_gain``, the sum of squared
coefficients. All three are null if fewer than three points have nonzero weight.

The same solver handles series of any length. A series is split into sorted tiles of ``TILE_POINTS``
points. A position needs raw points only from its own tile and the tiles at its window boundaries.
On any other segment its weights are a single polynomial, so twelve Gaussian quadrature nodes give
exactly the same sums as the raw points. Segments are compressed in a tree, for ``O(n log n)`` cost.
"""

import math
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deedstat.operators.lookups import join_lookup
from deedstat.operators.quantiles import with_rank
from deedstat.operators.reshaping import compute_once, union_by_name
from deedstat.staging import Measured, checkpoint, measure, spread

TILE_POINTS = 2000
BRANCHES = 16
# Twelve nodes are exact up to degree 23. A squared tricube times a squared quadratic has degree 22.
_NODES = 12
_TARGETS_AT_ONCE = 32
_RESULTS = ("fit", "leverage", "noise_gain")


def grid_positions(size: int, lowest: str, highest: str) -> str:
    """Build SQL for an array of ``size`` evenly spaced positions, including both exact endpoints."""
    if size < 2:
        raise ValueError(f"A grid needs at least two positions, not {size}.")
    position_sql = f"{lowest} + i * ({highest} - {lowest}) / {size - 1}"
    return f"transform(sequence(0, {size - 1}), i -> IF(i = {size - 1}, {highest}, {position_sql}))"


def local_fits(
    points: Measured, by: Sequence[str], span: float, grid: int | None, at_points: bool
) -> DataFrame:
    """Fit each series of ``x``, ``y`` and ``weight`` on a grid, at its input points, or both.

    Each output row has the ``by`` columns, ``x``, the fit results, and either ``grid_no`` or the
    input point's ``y`` and ``weight``. The values of ``x`` must be distinct within a series.
    """
    if not 0 < span <= 1:
        raise ValueError(f"The span must be a share of the points, not {span}.")
    k_sql = f"greatest(floor({span!r}D * count(1)), 1) AS k"
    extent_cols = [
        F.expr(expr) for expr in (k_sql, "min(x) AS lowest", "max(x) AS highest")
    ]
    grouped = points.frame.groupBy(*by)
    max_length = points.rows
    if max_length > TILE_POINTS:
        (max_length,) = grouped.count().agg(F.max("count")).first()
    if max_length > TILE_POINTS:
        segments = _stretches(
            points, measure(grouped.agg(*extent_cols)), by, max_length
        )
    else:
        segments = _build_single_tiles(
            grouped.agg(F.expr(_collect_points_sql("0L")), *extent_cols), by, grid
        )

    positions_sql = (
        grid_positions(grid, "lowest", "highest") if grid else "array_repeat(0D, 0)"
    )
    format_target = "named_struct('grid_no', {}, 'x', {}, 'y', double({}), 'weight', double({}))".format
    targets_sql = f"transform({positions_sql}, (x, i) -> {format_target('i', 'x', 'NULL', 'NULL')})"
    if at_points:
        point_sql = format_target("int(NULL)", "p.x", "p.y", "p.weight")
        targets_sql += (
            f" || transform(filter(points, p -> p.rank >= 0), p -> {point_sql})"
        )
    segments = segments.selectExpr(
        "*", f"filter({targets_sql}, t -> t.x >= start AND t.x < stop) AS targets"
    )
    input_cols = (
        "points.x",
        "points.y",
        "points.weight",
        "points.rank",
        "targets.x",
        "k",
    )
    results_df = compute_once(
        segments,
        "results",
        _apply_numpy_kernel(_fit_at_positions, _RESULTS, *input_cols),
    )
    fits_df = results_df.select(*by, F.inline(F.arrays_zip("targets", "results")))
    return fits_df.select(*by, "targets.*", "results.*")


def _collect_points_sql(rank: str) -> str:
    return f"sort_array(collect_list(struct(x, y, weight, {rank} AS rank))) AS points"


def _build_single_tiles(
    series_df: DataFrame, by: Sequence[str], grid: int | None
) -> DataFrame:
    """Build one tile per series. Short series need no distributed ranking or compression."""
    series_df = (
        spread(series_df, fan_out=grid or 1)
        if by
        else series_df.where("size(points) > 0")
    )
    ranked_points = F.transform(
        "points", lambda point, rank: point.withField("rank", rank)
    )
    unbounded_range = {"start": F.lit(-math.inf), "stop": F.lit(math.inf)}
    return series_df.withColumns({"points": ranked_points, **unbounded_range})


def _stretches(
    points: Measured, extents: Measured, by: Sequence[str], max_length: int
) -> DataFrame:
    """Return one row per range of positions that use the same tiles, with the required ``points``."""
    ranked_df = with_rank(
        points.frame, by, "x", math.ceil(points.rows / (BRANCHES * TILE_POINTS))
    )
    ranked_df = checkpoint(join_lookup(ranked_df, extents, by))
    levels = 1
    while TILE_POINTS * BRANCHES**levels < max_length:
        levels += 1

    window_end = f"edge * {TILE_POINTS} + k - 1"
    tiles_sql = f"array(own, edge, ({window_end}) DIV {TILE_POINTS}, ceil(({window_end}) / {TILE_POINTS}))"
    node_exprs = [f"array_distinct({tiles_sql})"]
    # Together, the siblings of these tiles and of their ancestors cover the rest of the series.
    for level in range(levels):
        ancestors = f"transform({tiles_sql}, t -> t DIV {BRANCHES**level})"
        siblings = f"sequence(n - n % {BRANCHES}, n - n % {BRANCHES} + {BRANCHES - 1})"
        node_exprs.append(
            f"array_except(flatten(transform({ancestors}, n -> {siblings})), {ancestors})"
        )
    ranges_df = join_lookup(_position_ranges(ranked_df, by), extents, by)
    required_nodes = ranges_df.selectExpr(
        "*", f"posexplode(array({', '.join(node_exprs)})) AS (level, node)"
    )
    required_nodes = checkpoint(required_nodes.withColumn("node", F.explode("node")))
    joined_df = join_lookup(
        required_nodes, _build_tile_tree(ranked_df, by, levels), [*by, "level", "node"]
    )
    keys = [*by, "start", "stop", "k", "lowest", "highest"]
    partitioned_df = joined_df.repartition(
        ranked_df.sparkSession.sparkContext.defaultParallelism * 4, *keys
    )
    return partitioned_df.groupBy(*keys).agg(
        F.expr("sort_array(flatten(collect_list(points))) AS points")
    )


def _position_ranges(ranked_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return ``[start, stop)`` ranges in tile ``own`` whose windows begin in tile ``edge``.

    A window is ``k`` consecutive points. It slides forward when the position passes the midpoint
    between its first point and the point after its last.
    """
    tile_starts = ranked_df.where(f"rank % {TILE_POINTS} = 0").select(
        *by,
        F.expr("x AS start"),
        F.expr(f"rank DIV {TILE_POINTS} AS own"),
        F.expr("0L AS edge"),
    )
    window_shifts = (
        ranked_df.selectExpr("*", "explode(array(rank + 1, rank + 1 - k)) AS first")
        .where(f"first > 0 AND first % {TILE_POINTS} = 0")
        .groupBy(*by, F.expr(f"first DIV {TILE_POINTS} AS edge"))
        .agg(F.expr("IF(count(1) = 2, avg(x), NULL) AS start"))
        .where("start IS NOT NULL")
    )
    window_spec = Window.partitionBy(*by).orderBy("start")
    running_max = {name: F.max(name).over(window_spec) for name in ("own", "edge")}
    stop = F.coalesce(F.lead("start").over(window_spec), F.lit(math.inf))
    return (
        union_by_name([tile_starts, window_shifts])
        .withColumns({**running_max, "stop": stop})
        .where("start < stop")
    )


def _build_tile_tree(ranked_df: DataFrame, by: Sequence[str], levels: int) -> Measured:
    """Return the ``points`` of each ``node``: raw tiles at ``level`` 0, compressed ones above."""
    tile_id = F.expr(f"rank DIV {TILE_POINTS} AS node")
    nodes = checkpoint(
        ranked_df.groupBy(*by, tile_id).agg(F.expr(_collect_points_sql("rank")))
    )
    tree = [nodes]
    compressed = _apply_numpy_kernel(
        _compress_to_gauss_rule,
        ("x", "y", "weight"),
        "points.x",
        "points.y",
        "points.weight",
    )
    unranked = F.transform(
        "points", lambda point: point.withField("rank", F.expr("-1L"))
    )
    for _ in range(levels):
        tree.append(
            checkpoint(
                nodes.withColumn("points", compressed).withColumn("points", unranked)
            )
        )
        parents = tree[-1].groupBy(*by, F.expr(f"node DIV {BRANCHES} AS node"))
        nodes = parents.agg(
            F.expr("sort_array(flatten(collect_list(points))) AS points")
        )
    return measure(
        union_by_name(
            df.withColumn("level", F.lit(level)) for level, df in enumerate(tree)
        )
    )


def _apply_numpy_kernel(
    kernel: Callable[..., np.ndarray], fields: Sequence[str], *arg_exprs: str
) -> Column:
    """Apply a NumPy function per row as an Arrow UDF, mapping its rows to fields and NaN to null."""

    def as_numpy(scalar: pa.Scalar) -> np.ndarray | int:
        is_list = isinstance(scalar, pa.ListScalar)
        return (
            scalar.values.to_numpy(zero_copy_only=False) if is_list else scalar.as_py()
        )

    @F.arrow_udf(f"array<struct<{', '.join(f'{name}: double' for name in fields)}>>")
    def apply(*columns: pa.Array) -> pa.Array:
        results = [kernel(*map(as_numpy, row)) for row in zip(*columns)]
        values = [pa.array(field, from_pandas=True) for field in np.hstack(results)]
        offsets = np.cumsum(
            [0, *(result.shape[1] for result in results)], dtype=np.int32
        )
        return pa.ListArray.from_arrays(
            offsets, pa.StructArray.from_arrays(values, fields)
        )

    return apply(*map(F.expr, arg_exprs))


def _fit_at_positions(
    x: np.ndarray,
    y: np.ndarray,
    weight: np.ndarray,
    rank: np.ndarray,
    at: np.ndarray,
    k: int,
) -> np.ndarray:
    """Compute the fit at each position. Compressed points have rank -1 and never bound a window."""
    is_raw = rank >= 0
    _, starts, ends = np.intersect1d(
        rank[is_raw] + k - 1, rank[is_raw], return_indices=True
    )
    starts, ends = x[is_raw][starts], x[is_raw][ends]
    results = np.full((len(_RESULTS), len(at)), np.nan)
    for batch in np.array_split(np.arange(len(at)), 1 + len(at) // _TARGETS_AT_ONCE):
        positions = at[batch, None]
        h = np.maximum(positions - starts, ends - positions).min(
            axis=1, keepdims=True, initial=np.inf
        )
        u = np.divide(
            np.abs(x - positions), h, out=np.ones((len(batch), len(x))), where=h > 0
        )
        tricube_base = np.maximum(1 - u * u * u, 0)
        tricube = tricube_base * tricube_base * tricube_base
        solvable = np.count_nonzero(weight * tricube, axis=1) >= 3
        tricube = tricube[solvable]
        kernel, leverage = _quadratic_kernel(x, weight * tricube, positions[solvable])
        coeffs = tricube * kernel
        results[:, batch[solvable]] = (
            coeffs @ (weight * y),
            leverage,
            (coeffs * coeffs) @ weight,
        )
    return results


def _quadratic_kernel(
    x: np.ndarray, w: np.ndarray, at: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Evaluate ``sum_j p_j(at) * p_j(x)`` at each point and ``at``, for orthonormal p_0, p_1, p_2.

    The polynomials are centred on the weighted mean rather than ``at``, and orthogonalized twice,
    to avoid precision loss when ``at`` lies in a wide gap or the weights vary widely in magnitude.
    """
    centre = (w @ x / w.sum(axis=1))[:, None]
    offsets = np.hstack([x - centre, at - centre])
    w = np.pad(w, ((0, 0), (0, 1)))
    basis = []
    for degree in range(3):
        polynomial = offsets * basis[-1] if degree else np.ones_like(w)
        for previous in 2 * basis:
            polynomial -= (
                previous * np.einsum("ij,ij,ij->i", w, previous, polynomial)[:, None]
            )
        norms = np.sqrt(np.einsum("ij,ij,ij->i", w, polynomial, polynomial))
        basis.append(polynomial / norms[:, None])
    kernel = sum(polynomial * polynomial[:, -1:] for polynomial in basis)
    return kernel[:, :-1], kernel[:, -1]


def _compress_to_gauss_rule(
    x: np.ndarray, y: np.ndarray, weight: np.ndarray
) -> np.ndarray:
    """Build the points' Gaussian quadrature rule (Golub and Welsch, 1969); project ``y`` onto it."""
    x, y, weight = points = np.stack([x, y, weight])[:, weight > 0]
    if len(x) <= _NODES:
        return points
    centre = np.average(x, weights=weight)
    total_weight = weight.sum()
    basis = np.sqrt(weight / total_weight)[None]
    while len(basis) < _NODES:
        vector = (x - centre) * basis[-1]
        for _ in range(3):
            vector -= basis @ vector @ basis
        basis = np.vstack([basis, vector / np.linalg.norm(vector)])
    nodes, eigenvectors = np.linalg.eigh(basis * (x - centre) @ basis.T)
    projected_y = basis @ (basis[0] * y) @ eigenvectors / eigenvectors[0]
    return np.stack([centre + nodes, projected_y, total_weight * eigenvectors[0] ** 2])
