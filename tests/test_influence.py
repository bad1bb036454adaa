"""Tests for the influence of training sales on holdout error, using synthetic data."""

import random
from collections import Counter

import numpy as np

from deedstat.plans.errors import training_sale_influence
from deedstat.plans.models import PENALIZED_ORDER, PENALTY
from tests.samples import make_sale, write_register


def compute_holdout_error(training, prices, holdout):
    """Refit the model without Spark and return the holdout RMSE. Accepts complex-valued prices."""
    residuals = prices - prices.mean()
    predictions = np.full(len(holdout), prices.mean())
    for factor in PENALIZED_ORDER:
        counts, effects = Counter(row[factor] for row in training), Counter()
        for row, residual in zip(training, residuals):
            effects[row[factor]] += residual / (counts[row[factor]] + PENALTY)
        residuals = residuals - [effects[row[factor]] for row in training]
        predictions = predictions + [effects[row[factor]] for row in holdout]
    errors = predictions - [float(row["sale_price_text"]) for row in holdout]
    return np.sqrt(np.mean(errors**2))


def influence(spark, data_dir, training, holdout):
    register = write_register(
        data_dir, {"property_sales": training, "holdout_sales": holdout}
    )
    return sorted(training_sale_influence(spark, register).collect())


def test_slopes_match_complex_step_derivatives(spark, tmp_path):
    rng = random.Random(0)

    def generate_sales(count, zipcodes):
        return [
            make_sale(
                row_id,
                str(int(rng.lognormvariate(13, 1))),
                borough=rng.choice([1, 1, 2, None]),
                building=rng.choice(["A", "a", "B", None]),
                zipcode=rng.choice(zipcodes),
                commercial=rng.choice([0, 0, 0, 1, 9]),
            )
            for row_id in range(count)
        ]

    training = generate_sales(300, range(1, 12))
    holdout = generate_sales(80, range(4, 15))
    prices = np.array([float(row["sale_price_text"]) for row in training])
    # Complex-step differentiation avoids floating-point cancellation.
    expected = [
        compute_holdout_error(training, prices + 1j * step, holdout).imag
        for step in np.eye(300)
    ]
    rows = influence(spark, tmp_path, training, holdout)
    np.testing.assert_allclose([row.slope for row in rows], expected, rtol=1e-8)
    assert all(row.influence == row.residual * row.slope for row in rows)


def test_slope_is_null_for_empty_holdout_or_zero_error(spark, tmp_path):
    training = [make_sale(n, "3000.1", zipcode=1 + n % 3) for n in range(7)]
    for name, holdout in [("none", []), ("exact", training[:2])]:
        rows = influence(spark, tmp_path / name, training, holdout)
        assert [(row.slope, row.influence) for row in rows] == [(None, None)] * 7
