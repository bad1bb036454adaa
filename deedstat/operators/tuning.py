"""Choosing the penalty of the additive model.

A whole grid of penalties costs the same few jobs as one. A level's effects under all penalties are
one array, so a cell is looked up once per factor. On its way into the aggregation it is repeated
once per block of penalties, which keeps both the rows and the generated code small.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from deedstat.functions.text import quoted
from deedstat.operators.effects import (
    cell_means,
    cell_rmse,
    merge_cells,
    with_empty_cell,
)
from deedstat.operators.lookups import join_lookup, is_small
from deedstat.staging import Measured, measure

BLOCK_SLOTS = 8
ROUNDING_TOLERANCE = 1e-14


@dataclass(frozen=True)
class ModelGrid:
    """The additive model fitted for every penalty of a grid, per group of the ``by`` columns.

    ``effects`` maps each factor to a table with an array of effects per level.
    """

    penalties: Sequence[float]
    by: tuple[str, ...]
    means: Measured
    effects: Mapping[str, Measured]

    def with_factor(self, cells: DataFrame, factor: str) -> "ModelGrid":
        """These models plus one more factor, fitted on what they leave of the training cells."""
        keys = [*self.by, *self.effects, factor]
        cells = (
            merge_cells(cells, keys)
            if self._merge_pays()
            else cells.select(*keys, "n", "mean")
        )
        sums = self._per_slot(lambda prediction: f"sum(n * (mean - ({prediction})))")
        in_order = (
            "flatten(sort_array(collect_list(struct(_block, sums))).sums) AS sums"
        )
        shrunk = (
            f"transform(sums, (total, slot) -> total / (n + get({self._grid()}, slot)))"
        )
        fitted = (
            self._per_block(cells)
            .groupBy(*self.by, factor, "_block")
            .agg(F.expr("sum(n) AS n"), F.expr(f"{sums} AS sums"))
            .groupBy(*self.by, factor, "n")
            .agg(F.expr(in_order))
            .selectExpr(
                "* EXCEPT (n, sums)", f"{shrunk} AS _effects_{len(self.effects)}"
            )
        )
        return replace(self, effects={**self.effects, factor: measure(fitted)})

    def score(self, cells: DataFrame) -> DataFrame:
        """The tuning curve: ``EffectsModel.score`` with one row per group and penalty ``lam``."""
        unseen = " OR ".join(["false", *(f"{term} IS NULL" for term in self._terms())])
        totals = (
            "sum(n) AS n",
            f"sum(IF({unseen}, n, 0)) AS n_unseen",
            f"{cell_rmse('mu')} AS baseline_rmse",
            f"{self._per_slot(cell_rmse)} AS errors",
        )
        penalties = f"slice({self._grid()}, _block + 1, {BLOCK_SLOTS})"
        return (
            self._per_block(cells if self.by else with_empty_cell(cells))
            .groupBy(*self.by, "n_train", "mu", "_block")
            .agg(*map(F.expr, totals))
            .selectExpr("*", f"posexplode({penalties}) AS (slot, lam)")
            .selectExpr(
                "* EXCEPT (_block, errors, slot)",
                "errors[slot] AS rmse_filled",
                "IF(n_unseen = 0, errors[slot], NULL) AS rmse",
            )
        )

    def _merge_pays(self) -> bool:
        """Whether merging the cells before the next factor is worth a shuffle of them.

        The first factor's sums reuse that shuffle. Later ones are combined on the map side anyway,
        so merging helps only if cells would be repeated per block, or shuffled for a lookup.
        """
        broadcast = all(map(is_small, [self.means, *self.effects.values()]))
        return not self.effects or len(self.penalties) > BLOCK_SLOTS or not broadcast

    def _terms(self) -> list[str]:
        return [f"_effects_{number}" for number in range(len(self.effects))]

    def _per_block(self, cells: DataFrame) -> DataFrame:
        """Each cell with its effects, once per ``_block``, which is the block's first slot."""
        cells = join_lookup(cells, self.means, self.by)
        for factor, levels in self.effects.items():
            cells = join_lookup(cells, levels, [*self.by, factor])
        blocks = f"sequence(0, {len(self.penalties) - 1}, {BLOCK_SLOTS})"
        return cells.selectExpr("*", f"explode({blocks}) AS _block")

    def _per_slot(self, aggregate: Callable[[str], str]) -> str:
        """SQL for an array of ``aggregate(prediction)`` per slot; an unseen level adds nothing."""
        predictions = (
            " + ".join(
                ["mu", *(f"coalesce({t}[_block + {slot}], 0D)" for t in self._terms())]
            )
            for slot in range(min(BLOCK_SLOTS, len(self.penalties)))
        )
        return f"array({', '.join(map(aggregate, predictions))})"

    def _grid(self) -> str:
        """The grid goes into the plan as one text, which is far quicker to analyze than a list."""
        grid = ",".join(repr(float(penalty)) for penalty in self.penalties)
        return f"CAST(split('{grid}', ',') AS ARRAY<DOUBLE>)"


def fit_grid(
    cells: DataFrame,
    factors: Sequence[str],
    penalties: Sequence[float],
    by: Sequence[str] = (),
    means: Measured | None = None,
) -> ModelGrid:
    """``fit_effects`` for all ``penalties`` at once."""
    if len(penalties) == 0 or min(penalties) < 0:
        raise ValueError("Give at least one penalty, and no negative ones.")
    models = ModelGrid(penalties, tuple(by), means or cell_means(cells, by), {})
    for factor in factors:
        models = models.with_factor(cells, factor)
    return models


def select_best_penalty(
    curve: DataFrame,
    error: str = "rmse",
    by: Sequence[str] = (),
    tolerance: float = ROUNDING_TOLERANCE,
) -> DataFrame:
    """Each group's row of a tuning curve with the least error; none if all errors are null.

    Errors within a relative ``tolerance`` of the least are ties, which the smallest penalty wins.
    A group is as long as the grid, so it fits in an array.
    """
    others = [name for name in curve.columns if name not in (*by, "lam")]
    tried = curve.groupBy(*by).agg(
        F.collect_list(F.struct("lam", *others)).alias("tried")
    )
    limit = f"array_min(tried.{quoted(error)}) * {1 + tolerance!r}D"
    ties = f"filter(tried, point -> point.{quoted(error)} <= {limit})"
    return tried.select(*by, F.expr(f"inline(slice(sort_array({ties}), 1, 1))"))


def refine_penalty(
    training: DataFrame,
    validation: DataFrame,
    factors: Sequence[str],
    grid: range,
    finer_steps: Sequence[int],
) -> list[Row]:
    """Search ``grid``, then ever finer grids between the last winner's two neighbours.

    Returns the winning row of each search, judged by ``rmse_filled``.
    """

    def winner(penalties: range) -> Row | None:
        curve = fit_grid(training, factors, penalties).score(validation)
        return select_best_penalty(curve, "rmse_filled").first()

    winners = [winner(grid)]
    if winners[0] is None:
        return []
    for reach, step in zip([grid.step, *finer_steps], finer_steps):
        centre = int(winners[-1].lam)
        low = max(centre - reach, grid[0])
        high = min(centre + reach, grid[-1])
        winners.append(winner(range(low, high + 1, step)))
    return winners
