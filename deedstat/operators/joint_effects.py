"""Jointly fitted ridge effects that do not depend on factor order.

With the mean held fixed, the effects have converged when every level satisfies::

    (n + penalty) * effect + sum(shared rows * effect of a level of another factor) = total

where ``total`` is the level's sum of ``target - mu``. Backfitting converges very slowly when
factors are nested, such as zip codes within boroughs. Instead, each iteration uses the backfitting
updates as one search direction *per factor*, then finds the optimal linear combination of all
directions so far (multipreconditioned conjugate gradients; Bridson and Greif, 2006). A constant
offset can thus move between factors in a single iteration, and about a dozen iterations usually
suffice, regardless of the number of rows and levels.

Each iteration is one join and one aggregation over the *links*, the pairs of co-occurring levels.
Only the inner products of the directions are collected to the driver.
"""

import warnings
from collections.abc import Sequence
from itertools import permutations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deedstat.functions.text import quoted
from deedstat.operators.effects import cell_means
from deedstat.operators.lookups import join_lookup
from deedstat.staging import Measured, checkpoint, measure, run_concurrently

# Restart from the current solution after this many iterations to bound the state per level.
REMEMBERED_STEPS = 24
# A gain below this fraction of the sum of squares explained so far is floating-point noise.
_STALLED = 1e-32
_HISTORY = ("directions", "images")


def fit_jointly(
    cells: DataFrame, factors: Sequence[str], penalty: float, tolerance: float = 0.05
) -> DataFrame:
    """Fit mean-centred ridge effects, returning ``factor``, ``level`` (string), ``n``, ``effect``.

    At convergence, no effect would change by more than ``tolerance`` if refitted with the others
    held fixed. If floating-point error prevents convergence, the solver stops with a warning. A
    null target makes all effects null.
    """
    if len(factors) < 2 or penalty <= 0:
        raise ValueError(
            "A joint fit needs at least two factors and a positive penalty."
        )
    levels, links = run_concurrently(
        cells.sparkSession,
        lambda: _aggregate_level_stats(cells, factors, penalty),
        lambda: _links(cells, factors),
    )
    total_gain = 0.0
    while True:
        solution_df, max_update, gain = _run_subspace_search(
            levels, links, len(factors), tolerance
        )
        if max_update <= tolerance:
            break
        if not gain > _STALLED * total_gain:
            warnings.warn(
                f"The effects stalled with moves of {max_update:.3g}.", stacklevel=2
            )
            break
        levels = measure(solution_df)
        total_gain = total_gain + gain
    factor_name = F.lit(list(factors))[F.col("factor_no")]
    return solution_df.select(factor_name.alias("factor"), "level", "n", "effect")


def _level_keys_sql(factors: Sequence[str]) -> list[str]:
    """Build SQL for level keys unique across factors. A null level's key is the factor index."""
    return [
        f"concat_ws(':', '{i}', string({quoted(factor)}))"
        for i, factor in enumerate(factors)
    ]


def _aggregate_level_stats(
    cells: DataFrame, factors: Sequence[str], penalty: float
) -> Measured:
    level_structs = ", ".join(
        f"named_struct('key', {key}, 'factor_no', {i}, 'level', string({quoted(factor)}))"
        for i, (factor, key) in enumerate(zip(factors, _level_keys_sql(factors)))
    )
    agg_exprs = (
        "sum(n) AS n",
        f"sum(n) + {penalty!r}D AS weight",
        "sum(n * (mean - mu)) AS total",
        "0 * max(mu) AS effect",
    )
    cells_with_mu = join_lookup(cells, cell_means(cells, []), [])
    levels = cells_with_mu.selectExpr(
        "n", "mean", "mu", f"inline(array({level_structs}))"
    )
    return measure(
        levels.groupBy("key", "factor_no", "level").agg(*map(F.expr, agg_exprs))
    )


def _links(cells: DataFrame, factors: Sequence[str]) -> DataFrame:
    pair_structs = ", ".join(
        f"named_struct('key', {key}, 'other', {other_key}, 'source', {other_index})"
        for (_, key), (other_index, other_key) in permutations(
            enumerate(_level_keys_sql(factors)), 2
        )
    )
    grouped = cells.selectExpr("n", f"inline(array({pair_structs}))").groupBy(
        "key", "other", "source"
    )
    return checkpoint(grouped.agg(F.expr("double(sum(n)) AS shared")))


def _run_subspace_search(
    levels: Measured, links: DataFrame, factors: int, tolerance: float
) -> tuple[DataFrame, float, float]:
    """Return updated effects and residuals, the largest update, and the explained sum of squares."""
    state = levels.project(
        "*", *(f"array_repeat(0D, 0) AS {name}" for name in _HISTORY)
    )
    gram = np.zeros((REMEMBERED_STEPS, factors, REMEMBERED_STEPS, factors))
    rhs, coeffs = np.zeros((REMEMBERED_STEPS, factors)), np.zeros(0)
    for step in range(REMEMBERED_STEPS):
        # The initial directions shift all levels of a factor by the same amount.
        update_sql = (
            f"(total - {_dot_product_sql('images', coeffs)}) / weight" if step else "1D"
        )
        state = _with_direction(
            state.project("*", f"{update_sql} AS move"), links, factors
        )
        rows = _compute_inner_products(state.frame, factors).collect()
        max_update = max((row.largest for row in rows), default=0.0)
        if step and max_update <= tolerance:
            break
        for row in rows:
            gram[row.step, row.factor_no, step] = gram[
                step, :, row.step, row.factor_no
            ] = row.gram
            rhs[row.step, row.factor_no] = row.wanted
        size = (step + 1) * factors
        coeffs = _solve_gram_system(
            gram.reshape(rhs.size, -1)[:size, :size], rhs.ravel()[:size]
        )
    deltas_sql = ", ".join(
        _dot_product_sql("directions", coeffs[i::factors]) for i in range(factors)
    )
    updated_df = state.frame.selectExpr(
        f"* EXCEPT (total, effect, {', '.join(_HISTORY)})",
        f"total - {_dot_product_sql('images', coeffs)} AS total",
        f"effect + array({deltas_sql})[factor_no] AS effect",
    )
    return updated_df, max_update, float(coeffs @ rhs.ravel()[: len(coeffs)])


def _with_direction(state: Measured, links: DataFrame, factors: int) -> Measured:
    """Append ``move`` to ``directions`` and its per-factor matrix-vector products to ``images``."""
    neighbours_df = join_lookup(links, state.project("key AS other", "move"), ["other"])
    cross_terms = ", ".join(
        f"sum(IF(source = {i}, shared * move, 0))" for i in range(factors)
    )
    joined_df = state.frame.join(
        neighbours_df.groupBy("key").agg(F.expr(f"array({cross_terms}) AS pulls")),
        "key",
    )
    matvec_sql = "transform(pulls, (pull, source) -> pull + IF(source = factor_no, weight * move, 0))"
    return measure(
        joined_df.selectExpr(
            "* EXCEPT (move, pulls, directions, images)",
            "array_append(directions, move) AS directions",
            f"images || {matvec_sql} AS images",
        )
    )


def _compute_inner_products(state_df: DataFrame, factors: int) -> DataFrame:
    """Compute each direction's inner products with the latest ``images`` and with ``total``."""

    def dot_with_direction(value_sql: str) -> Column:
        return F.expr(f"coalesce(sum(direction * {value_sql}), 0D)")

    directions_df = state_df.selectExpr(
        "*", "posexplode(directions) AS (step, direction)"
    )
    return directions_df.groupBy("step", "factor_no").agg(
        F.array(
            *(
                dot_with_direction(f"element_at(images, {i})")
                for i in range(-factors, 0)
            )
        ).alias("gram"),
        dot_with_direction("total").alias("wanted"),
        F.expr("coalesce(max(abs(element_at(directions, -1))), 0D) AS largest"),
    )


def _solve_gram_system(gram: np.ndarray, rhs: np.ndarray) -> np.ndarray:
    """Solve the Gram system by least squares, as directions may be zero or linearly dependent."""
    scale = np.sqrt(np.where(np.diag(gram) > 0, np.diag(gram), 1))
    return (
        np.linalg.lstsq(gram / np.outer(scale, scale), rhs / scale, rcond=1e-13)[0]
        / scale
    )


def _dot_product_sql(array_col: str, weights: np.ndarray) -> str:
    """Build SQL for the dot product of ``weights`` and the leading elements of an array column."""
    weights_sql = ", ".join(f"{weight!r}D" for weight in weights.tolist())
    products_sql = (
        f"zip_with({array_col}, array({weights_sql}), (a, b) -> a * coalesce(b, 0))"
    )
    return f"aggregate({products_sql}, 0D, (a, b) -> a + b)"
