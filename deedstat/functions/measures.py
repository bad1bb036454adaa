"""Aggregates and error metrics that propagate nulls instead of silently skipping them."""

from collections.abc import Callable
from statistics import NormalDist

from pyspark.sql import Column
from pyspark.sql import functions as F

from deedstat.functions.text import quoted


def aggregate_or_null(agg_func: Callable[[Column], Column], values: Column) -> Column:
    """Return ``agg_func(values)``, or null if any value in the group is null."""
    return F.when(F.count(values) == F.count("*"), agg_func(values))


def rmse(errors: Column) -> Column:
    """Return the root mean squared error, or null if any error is null or the input is empty."""
    return F.sqrt(aggregate_or_null(F.avg, errors * errors))


def improvement_pct(error_col: str, baseline_col: str) -> Column:
    """Return the percent error reduction from the baseline, rounded half-even to two decimals."""
    return F.expr(
        f"bround(100 * (1 - try_divide({quoted(error_col)}, {quoted(baseline_col)})), 2)"
    )


def t_critical_value(dof_col: str, confidence: float = 0.95) -> Column:
    """Approximate the Student's t critical value for a two-sided confidence interval.

    Uses the series expansion of Fisher and Cornish (1960). At 95% confidence it is within 0.2% of
    the exact value for three or more degrees of freedom.
    """
    z = NormalDist().inv_cdf((1 + confidence) / 2)
    coefficients = (
        z,
        (z**3 + z) / 4,
        (5 * z**5 + 16 * z**3 + 3 * z) / 96,
        (3 * z**7 + 19 * z**5 + 17 * z**3 - 15 * z) / 384,
        (79 * z**9 + 776 * z**7 + 1482 * z**5 - 1920 * z**3 - 945 * z) / 92160,
    )
    terms = [
        f"{c!r}D * pow({quoted(dof_col)}, {-k})" for k, c in enumerate(coefficients)
    ]
    return F.expr(" + ".join(terms))
