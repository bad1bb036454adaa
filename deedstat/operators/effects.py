"""Additive effects model: a mean plus one effect per level of each categorical factor.

Factors are fitted once, in order, each on the residuals of the previous factors (Koren, 2010)::

    effect[level] = sum(target - mu - previous effects) / (level row count + penalty)

Fitting and squared error only need sufficient statistics, called *cells*: the count, mean and
variance of the target per combination of levels. The input is therefore scanned once with map-side
partial aggregation, so the rows of a skewed level are never shuffled to a single task.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deedstat.exceptions import InputError
from deedstat.functions.measures import aggregate_or_null
from deedstat.functions.text import quoted
from deedstat.operators.lookups import join_lookup, filter_measured
from deedstat.operators.reshaping import union_by_name
from deedstat.sources.store import StoredTable
from deedstat.staging import Measured, measure, spread, aggregate_and_measure

MEAN_ROW = "mu"
_ALL_MEANS_NON_NULL = "every(mean IS NOT NULL OR n = 0)"
CELL_MEAN = f"IF({_ALL_MEANS_NON_NULL}, sum(n * mean) / sum(n), NULL)"


def aggregate_to_cells(
    df: DataFrame, target_col: str, keys: Sequence[str], skip_nulls: bool = False
) -> DataFrame:
    """Compute and checkpoint ``n``, ``mean`` and ``variance`` of the target, grouped by ``keys``.

    A null target makes its cell's mean null, which propagates to every mean, effect and error
    derived from that cell. With ``skip_nulls``, such rows are excluded from all sums and counts.
    """
    value = F.col(quoted(target_col))
    grouped = (df.filter(value.isNotNull()) if skip_nulls else df).groupBy(*keys)
    mean = aggregate_or_null(F.avg, value).alias("mean")
    variance = F.var_pop(value).alias("variance")
    return spread(grouped.agg(F.expr("count(1) AS n"), mean, variance))


def merge_cells(cells_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Re-aggregate cells by ``keys`` into ``n`` and ``mean``, the only statistics fitting needs."""
    return cells_df.groupBy(*keys).agg(
        F.expr("sum(n) AS n"), F.expr(f"{CELL_MEAN} AS mean")
    )


def merge_and_checkpoint_cells(cells_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Apply ``merge_cells`` and checkpoint the result."""
    return spread(merge_cells(cells_df, keys))


def with_empty_cell(cells_df: DataFrame) -> DataFrame:
    """Append a zero-count cell so that reports keep their rows when there is nothing to score."""
    return union_by_name([cells_df, cells_df.sparkSession.sql("SELECT 0L AS n")])


def cell_means(cells_df: DataFrame, by: Sequence[str]) -> Measured:
    """Compute the row count (``n_train``) and target mean (``mu``) per group."""
    agg_exprs = ("coalesce(sum(n), 0) AS n_train", f"{CELL_MEAN} AS mu")
    return aggregate_and_measure(cells_df, by, *map(F.expr, agg_exprs))


@dataclass(frozen=True)
class EffectsModel:
    """A fitted model, or one per group of the ``by`` columns. Its tables stay distributed.

    ``effects`` maps each factor, in fitted order, to a table of its levels, ``n`` and ``effect``.
    Null is treated as a separate level, and string levels are matched exactly.
    """

    penalty: float
    by: tuple[str, ...]
    means: Measured
    effects: Mapping[str, Measured]

    def with_factor(self, cells_df: DataFrame, factor: str) -> "EffectsModel":
        """Return a new model with ``factor`` added, fitted on this model's training residuals."""
        effect_sql = (
            f"sum(n * (mean - ({self._prediction()}))) / (sum(n) + {self.penalty!r}D)"
        )
        grouped = self._with_terms(cells_df).groupBy(*self.by, factor)
        effects_df = grouped.agg(
            F.expr("sum(n) AS n"), F.expr(f"{effect_sql} AS effect")
        )
        return replace(self, effects={**self.effects, factor: measure(effects_df)})

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``mu``, ``n_unseen``, ``pred`` and ``pred_filled`` to a batch or streaming DataFrame.

        ``n_unseen`` counts the row's levels with no fitted effect, due to a missing level or null
        target in training. Any such level makes ``pred`` null and contributes 0 to ``pred_filled``.
        """
        return self._with_terms(df).selectExpr(
            *map(quoted, df.columns),
            "mu",
            f"{self._unseen()} AS n_unseen",
            f"{self._prediction()} AS pred",
            f"{self._prediction(filled=True)} AS pred_filled",
        )

    def predict_steps(self, df: DataFrame) -> DataFrame:
        """Add ``pred_0`` (the mean) and ``pred_<k>`` (first k factors; null for unseen levels)."""
        pred_exprs = [
            f"{self._prediction(step)} AS pred_{step}" for step in self._steps()
        ]
        return self._with_terms(df).selectExpr(*map(quoted, df.columns), *pred_exprs)

    def score_steps(self, cells_df: DataFrame) -> DataFrame:
        """Compute RMSE on held-out cells per group and ``step`` (number of leading factors used).

        ``n`` counts all rows and ``n_unseen`` those with an unseen level. Any unseen level makes
        ``rmse`` null, while ``rmse_filled`` treats its effect as 0. ``baseline_rmse`` is the RMSE
        at step 0.
        """
        scores_sql = ", ".join(
            f"""named_struct(
                'step', {step},
                'n_unseen', sum(IF({self._unseen(step)} > 0, n, 0)),
                'rmse_filled', {cell_rmse(self._prediction(step, filled=True))})"""
            for step in self._steps()
        )
        return (
            self._with_terms(cells_df if self.by else with_empty_cell(cells_df))
            .groupBy(*self.by, "n_train", "mu")
            .agg(F.expr("sum(n) AS n"), F.expr(f"array({scores_sql}) AS steps"))
            .selectExpr("*", "inline(steps)", "steps[0].rmse_filled AS baseline_rmse")
            .selectExpr(
                "* EXCEPT (steps)", "IF(n_unseen = 0, rmse_filled, NULL) AS rmse"
            )
        )

    def score(self, cells_df: DataFrame) -> DataFrame:
        """Return the ``score_steps`` metrics for the full model only."""
        return (
            self.score_steps(cells_df)
            .filter(f"step = {len(self.effects)}")
            .drop("step")
        )

    def table(self) -> DataFrame:
        """Return the model as rows of ``factor``, ``level`` (string), ``n`` and ``effect``.

        The mean is listed under the factor name ``mu``.
        """

        def to_model_rows(factor_name: str, table: Measured, *exprs: str) -> DataFrame:
            df = table.frame.select(*self.by, F.lit(factor_name), *map(F.expr, exprs))
            return df.toDF(*self.by, "factor", "level", "n", "effect")

        dfs = [to_model_rows(MEAN_ROW, self.means, "string(NULL)", "n_train", "mu")]
        for factor, levels in self.effects.items():
            dfs.append(
                to_model_rows(
                    factor, levels, f"string({quoted(factor)})", "n", "effect"
                )
            )
        return union_by_name(dfs)

    def save(self, path: str) -> None:
        """Save the model table, penalty and factor order as a single new table version."""
        factor_types = [
            (factor, levels.frame.schema[factor].dataType.simpleString())
            for factor, levels in self.effects.items()
        ]
        stored_table = StoredTable(self.means.frame.sparkSession, path)
        stored_table.replace(
            self.table(), penalty=self.penalty, by=self.by, factors=factor_types
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "EffectsModel":
        """Load the latest model saved at ``path``."""
        stored_table = StoredTable(spark, path)
        version = stored_table.version()
        if "factors" not in version.notes:
            raise InputError(f"The table at {path} is not a saved effects model.")
        table = measure(stored_table.read(version.folders))
        by = tuple(version.notes["by"])

        def select_factor(factor_name: str, *exprs: str) -> Measured:
            return filter_measured(
                table, F.col("factor") == factor_name, *by, *map(F.expr, exprs)
            )

        effects = {
            factor: select_factor(
                factor, f"CAST(level AS {dtype}) AS {quoted(factor)}", "n", "effect"
            )
            for factor, dtype in version.notes["factors"]
        }
        means = select_factor(MEAN_ROW, "n AS n_train", "effect AS mu")
        return cls(version.notes["penalty"], by, means, effects)

    def _steps(self) -> range:
        return range(len(self.effects) + 1)

    def _terms(self, step: int | None = None) -> list[str]:
        return [f"_effect_{index}" for index in range(len(self.effects))][:step]

    def _with_terms(self, df: DataFrame) -> DataFrame:
        df = join_lookup(df, self.means, self.by)
        for term, (factor, levels) in zip(self._terms(), self.effects.items()):
            join_keys = [*self.by, factor]
            effect_lookup = levels.project(*map(quoted, join_keys), f"effect AS {term}")
            df = join_lookup(df, effect_lookup, join_keys, expected=levels.frame)
        return df

    def _prediction(self, step: int | None = None, filled: bool = False) -> str:
        terms = [
            f"coalesce({term}, 0)" if filled else term for term in self._terms(step)
        ]
        return " + ".join(["mu", *terms])

    def _unseen(self, step: int | None = None) -> str:
        return " + ".join(
            ["0", *(f"int({term} IS NULL)" for term in self._terms(step))]
        )


def fit_effects(
    cells_df: DataFrame,
    factors: Sequence[str],
    penalty: float = 0.0,
    by: Sequence[str] = (),
    means: Measured | None = None,
) -> EffectsModel:
    """Fit the factors in order. With ``by``, fit one model per group in the same Spark jobs.

    Pass ``means`` to reuse a ``cell_means`` result across multiple fits on the same cells.
    """
    if penalty < 0:
        raise ValueError(f"The penalty must not be negative, but is {penalty}.")
    model = EffectsModel(
        float(penalty), tuple(by), means or cell_means(cells_df, by), {}
    )
    for factor in factors:
        model = model.with_factor(cells_df, factor)
    return model


def cell_squared_error(prediction: str) -> str:
    """Build a SQL aggregate that computes the row-level sum of squared errors from cells."""
    return f"IF({_ALL_MEANS_NON_NULL}, sum(n * (variance + pow(mean - ({prediction}), 2))), NULL)"


def cell_rmse(prediction: str) -> str:
    """Build a SQL aggregate that computes the row-level root mean squared error from cells."""
    return f"sqrt(try_divide({cell_squared_error(prediction)}, sum(n)))"
