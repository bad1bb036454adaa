import numpy as np
import pandas as pd
import pytest

from deedstat.operators import joint_effects, lookups
from deedstat.operators.effects import (
    EffectsModel,
    fit_effects,
    merge_and_checkpoint_cells,
    aggregate_to_cells,
)
from deedstat.operators.reshaping import create_small_dataframe
from deedstat.operators.tuning import fit_grid, select_best_penalty
from deedstat.plans.cleaning import clean_sales
from deedstat.plans.cleaning_sql import HOLDOUT, SALES
from deedstat.plans.experiments import forward_factor_selection
from deedstat.plans.models import PENALIZED_ORDER, converged_effects, price_cells
from deedstat.plans.penalties import tuned_price_model
from tests.comparing import assert_same_rows, sql_to_pandas

SCHEMA = "a STRING, b STRING, y DOUBLE"
TRAINING = [
    *[("A", "x", 10), ("A", "x", 20), ("A", "y", 60)],
    *[("B", "x", 40), ("B", "y", 80), ("B", "y", 90)],
]
VALIDATION = [("A", "x", 30), ("B", "y", 70)]
CANDIDATE_FEATURES = [
    *["borough", "building", "building_class", "commercial", "residential"],
    *["tax_class", "year_built", "year_month", "zipcode"],
]


def make_cells(spark, rows):
    return aggregate_to_cells(
        create_small_dataframe(spark, rows, SCHEMA), "y", ["a", "b"]
    )


def read_levels_as_strings(relation, data_dir):
    select_list = ", ".join(
        f"coalesce({name}::TEXT, '<null>') AS {name}" for name in CANDIDATE_FEATURES
    )
    return sql_to_pandas(f"SELECT {select_list}, sale_price FROM {relation}", data_dir)


@pytest.mark.parametrize(
    ("factors", "penalty", "rmse"),
    [
        ("", 0, 20),
        ("a", 0, 0),
        ("ab", 0, 20),
        ("ba", 0, 160 / 9),
        ("ab", 1, 11.25),
        ("ab", 3, 5 / 3),
    ],
)
def test_rmse_matches_hand_computed_values(spark, factors, penalty, rmse):
    model = fit_effects(make_cells(spark, TRAINING), list(factors), penalty)
    assert model.score(make_cells(spark, VALIDATION)).first().rmse == pytest.approx(
        rmse
    )


def test_unseen_level_is_reported_not_skipped(spark):
    model = fit_effects(make_cells(spark, TRAINING), ["a", "b"])
    score = model.score(make_cells(spark, [*VALIDATION, ("C", "x", 80)])).first()
    assert (score.n, score.n_unseen, score.rmse) == (3, 1, None)
    assert score.rmse_filled == pytest.approx(1100**0.5)


def test_adding_factors_does_not_increase_training_error(spark, odd_register):
    training = price_cells(clean_sales(spark, odd_register))
    scores = (
        fit_effects(training, PENALIZED_ORDER).score_steps(training).orderBy("step")
    )
    errors = [score.rmse for score in scores.collect()]
    assert len(errors) == 5 and errors == sorted(errors, reverse=True)


def test_null_target_propagates_unless_skipped(spark):
    df = create_small_dataframe(
        spark, [("A", "x", 10), ("A", "y", None), ("B", "x", 40)], SCHEMA
    )
    strict, lenient = (
        aggregate_to_cells(df, "y", ["a", "b"], skip_nulls)
        for skip_nulls in (False, True)
    )
    assert_same_rows(
        merge_and_checkpoint_cells(strict, ["a"]).collect(),
        [("A", 2, None), ("B", 1, 40)],
    )
    expected_strict = [("mu", None, 3, None), ("a", "A", 2, None), ("a", "B", 1, None)]
    assert_same_rows(fit_effects(strict, ["a"]).table().collect(), expected_strict)
    model = fit_effects(lenient, ["a"])
    expected_lenient = [("mu", None, 2, 25), ("a", "A", 1, -15), ("a", "B", 1, 15)]
    assert_same_rows(model.table().collect(), expected_lenient)
    assert [model.score(holdout).first().rmse for holdout in (strict, lenient)] == [
        None,
        0,
    ]
    assert fit_grid(lenient, ["a"], [0]).score(strict).first().rmse_filled is None


@pytest.mark.parametrize("broadcast", [True, False])
def test_grid_matches_separate_fits_with_and_without_broadcast(
    spark, configure, monkeypatch, broadcast
):
    if not broadcast:
        monkeypatch.setattr(lookups, "BROADCAST_BYTES", 0)
        configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    penalties = [*range(100, 130), 9, 3, 1, 0]
    curve = fit_grid(make_cells(spark, TRAINING), ["a", "b"], penalties).score(
        make_cells(spark, VALIDATION)
    )
    errors = dict(curve.select("lam", "rmse").collect())
    assert sorted(errors) == sorted(penalties)
    assert [errors[lam] for lam in (0, 1, 3, 9)] == pytest.approx(
        [20, 11.25, 5 / 3, 8.75]
    )


@pytest.mark.parametrize(
    "rows",
    [
        [*TRAINING * 2, (None, "x", 5), ("", None, 7), (None, None, 9)],
        [*TRAINING, ("A", "x", None)],
        [],
    ],
    ids=["null levels and repeats", "null target", "empty"],
)
def test_small_grid_matches_separate_fits_on_edge_cases(spark, rows):
    indexed_df = create_small_dataframe(
        spark, [(n, *row) for n, row in enumerate(rows)], f"id INT, {SCHEMA}"
    )
    training = aggregate_to_cells(indexed_df, "y", ["a", "b", "id"])
    validation = make_cells(
        spark, [*VALIDATION, (None, None, 3), ("", "x", 4), ("C", "x", 80)]
    )
    curve = fit_grid(training, ["a", "b"], [0, 3]).score(validation)
    scores = {
        lam: fit_effects(training, ["a", "b"], lam).score(validation) for lam in (0, 3)
    }
    expected = [(lam, score.first().rmse_filled) for lam, score in scores.items()]
    assert_same_rows(curve.select("lam", "rmse_filled").collect(), expected)


def test_best_penalty_prefers_smallest_on_tie_and_ignores_nulls(spark):
    rows = [
        ("a", 0, None),
        ("a", 2, 5.0),
        ("a", 1, 5.0 + 1e-15),
        ("a", 3, 6.0),
        ("b", 0, None),
    ]
    curve = create_small_dataframe(spark, rows, "g STRING, lam DOUBLE, rmse DOUBLE")
    assert select_best_penalty(curve, by=["g"]).select("g", "lam").collect() == [
        ("a", 1.0)
    ]


def test_save_and_load_preserves_predictions(spark, tmp_path):
    rows = [
        ("mu", 0, 1.0),
        ("", None, 5.0),
        (None, 7, 9.0),
        ("null", 7, 2.0),
        ("mu", None, 4.0),
    ]
    schema = "`kind of` STRING, units INT, y DOUBLE"
    factors = ["units", "kind of"]
    model = fit_effects(
        aggregate_to_cells(create_small_dataframe(spark, rows, schema), "y", factors),
        factors,
        2,
    )
    model.save(tmp_path)
    loaded = EffectsModel.load(spark, tmp_path)
    assert (loaded.penalty, list(loaded.effects)) == (2, factors)
    input_df = create_small_dataframe(spark, [*rows, ("new", 0, 0.0)], schema)
    assert_same_rows(
        loaded.predict(input_df).collect(), model.predict(input_df).collect(), 0
    )


def test_tuned_model_is_saved_with_its_penalty(spark, odd_register, tmp_path):
    effects_df = tuned_price_model(spark, odd_register, str(tmp_path))
    loaded = EffectsModel.load(spark, tmp_path / "model")
    assert (loaded.penalty, tuple(loaded.effects)) == (
        effects_df.first().lam,
        PENALIZED_ORDER,
    )
    assert_same_rows(loaded.table().collect(), effects_df.drop("lam").collect())


@pytest.mark.parametrize("remembered", [24, 4], ids=["one search", "with restarts"])
def test_joint_effects_match_dense_ridge_solution(spark, monkeypatch, remembered):
    monkeypatch.setattr(joint_effects, "REMEMBERED_STEPS", remembered)
    rng = np.random.default_rng(5)
    nested_levels = rng.integers(0, 9, 300)
    pdf = pd.DataFrame(
        {"a": nested_levels // 3, "b": nested_levels, "c": rng.integers(0, 2, 300)}
    )
    pdf["y"] = 100 * nested_levels + 50 * pdf.c + rng.normal(0, 20, 300)
    design = pd.get_dummies(pdf[["a", "b", "c"]].astype(str), dtype=float)
    ridge = design.T @ design + 2 * np.eye(design.shape[1])
    expected = dict(
        zip(design, np.linalg.solve(ridge, design.T @ (pdf.y - pdf.y.mean())))
    )

    cells = aggregate_to_cells(spark.createDataFrame(pdf), "y", ["a", "b", "c"])
    fitted = joint_effects.fit_jointly(
        cells, ["a", "b", "c"], 2, tolerance=1e-6
    ).collect()
    effects = {f"{row.factor}_{row.level}": row.effect for row in fitted}
    assert effects == pytest.approx(expected, abs=1e-3)


def test_joint_fit_converges_with_two_high_cardinality_factors(spark):
    rng = np.random.default_rng(8)
    pdf = pd.DataFrame({"a": rng.integers(-700, 1400, 60_000).clip(0)})
    pdf["b"], pdf["c"] = (pdf.a + rng.integers(0, 3, len(pdf))) % 1200, pdf.a // 300
    pdf["y"] = 1e5 * (pdf.c + np.sin(pdf.a) + np.cos(pdf.b) + rng.normal(size=len(pdf)))
    cells = aggregate_to_cells(spark.createDataFrame(pdf), "y", list("abc"))
    fitted = (
        joint_effects.fit_jointly(cells, list("abc"), 250)
        .toPandas()
        .astype({"level": int})
    )
    effects = {
        name: group.set_index("level").effect
        for name, group in fitted.groupby("factor")
    }
    assert min(len(effects["a"]), len(effects["b"])) > 1000
    residual = (
        pdf.y - pdf.y.mean() - sum(pdf[name].map(effects[name]) for name in effects)
    )
    for name, effect in effects.items():
        by_level = (residual + pdf[name].map(effect)).groupby(pdf[name])
        assert (by_level.sum() / (by_level.size() + 250) - effect).abs().max() < 0.1


def test_joint_fit_warns_when_tolerance_is_unreachable(spark, monkeypatch):
    monkeypatch.setattr(joint_effects, "REMEMBERED_STEPS", 2)
    with pytest.warns(UserWarning, match="stalled"):
        fitted = joint_effects.fit_jointly(
            make_cells(spark, [("A", "x", 1)]), "ab", 2, tolerance=-1
        )
    assert [row.effect for row in fitted.collect()] == [0, 0]


@pytest.mark.parametrize("tables", ["register", "odd_register"])
def test_converged_effects_are_stable_under_refit(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    sales = read_levels_as_strings(SALES, data_dir)
    fitted = converged_effects(spark, data_dir).toPandas().fillna({"level": "<null>"})
    effects = {
        factor: group.set_index("level") for factor, group in fitted.groupby("factor")
    }
    terms = {
        factor: sales[factor].map(effects[factor].effect) for factor in PENALIZED_ORDER
    }
    residual = sales.sale_price - sales.sale_price.mean() - sum(terms.values())
    for factor, term in terms.items():
        by_level = (residual + term).groupby(sales[factor])
        assert by_level.size().to_dict() == effects[factor].n.to_dict()
        assert (
            by_level.sum() / (by_level.size() + 250) - effects[factor].effect
        ).abs().max() < 0.1


@pytest.mark.parametrize("tables", ["small_register", "odd_register"])
def test_forward_selection_matches_pandas_reference(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    training = read_levels_as_strings(SALES, data_dir)
    validation = read_levels_as_strings(HOLDOUT, data_dir)
    train_resid, val_resid = (
        pdf.sale_price - training.sale_price.mean() for pdf in (training, validation)
    )
    expected = [(0, None, np.sqrt((val_resid**2).mean()))]
    remaining = list(CANDIDATE_FEATURES)
    while remaining:
        trials = []
        for factor in remaining:
            by_level = train_resid.groupby(training[factor])
            effect = by_level.sum() / (by_level.size() + 250)
            trial_resid = val_resid - validation[factor].map(effect).fillna(0)
            trials.append(
                (
                    np.sqrt((trial_resid**2).mean()),
                    factor,
                    training[factor].map(effect),
                    trial_resid,
                )
            )
        rmse, factor, explained, val_resid = min(trials, key=lambda trial: trial[0])
        if expected[-1][2] - rmse <= 1:
            break
        train_resid -= explained
        remaining.remove(factor)
        expected.append((len(expected), factor, rmse))
    assert len(expected) > 1
    assert_same_rows(forward_factor_selection(spark, data_dir).collect(), expected)
