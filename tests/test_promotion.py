"""Tests for monthly model promotion, using synthetic prices that have doubled since the extract."""

from datetime import datetime

import pytest

from deedstat.operators.effects import EffectsModel
from deedstat.plans.cleaning import clean
from deedstat.plans.models import PENALIZED_ORDER, fit_price_model
from deedstat.plans.promotion import promote_if_better, retrain_and_promote_model
from deedstat.sources.store import StoredTable
from tests.samples import make_arrow_table, make_filing, make_sale, write_register


def read_model_mean(spark, path):
    model = EffectsModel.load(spark, path)
    assert tuple(model.effects) == PENALIZED_ORDER
    return model.means.frame.first().mu


def test_interrupted_publish_keeps_incumbent_and_rerun_is_idempotent(
    spark, monkeypatch, tmp_path
):
    train_start = datetime(2022, 9, 1)
    train_end = datetime(2023, 8, 31, 23)
    test_date = datetime(2023, 9, 30, 23)
    extract = [make_sale(n, "2000", sale_date=datetime(2022, 8, 31)) for n in range(20)]
    feed = [
        make_filing(n, 100 + n, "4000", sale_date=[train_start, train_end][n % 2])
        for n in range(10)
    ]
    feed += [
        make_filing(20, 200, "4100", sale_date=test_date),
        make_filing(21, 0, "9999", sale_date=test_date),
    ] * 2
    feed += [make_filing(22, 201, "9999", sale_date=datetime(2023, 10, 1))]
    register = write_register(tmp_path, {"property_sales": extract, "sale_feed": feed})
    original_commit = StoredTable.commit
    serving_path = tmp_path / "serving"

    def interrupt_publish(table, *args, **kwargs):
        if table.path == str(serving_path) and table.exists():
            raise InterruptedError
        original_commit(table, *args, **kwargs)

    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(StoredTable, "commit", interrupt_publish)
        retrain_and_promote_model(spark, register, tmp_path)
    assert read_model_mean(spark, serving_path) == 2000
    for _ in range(2):
        assert sorted(
            retrain_and_promote_model(spark, register, tmp_path).collect()
        ) == [
            ("challenger", 9, 0, 1, 100, True),
            ("incumbent", 18, 0, 1, 2100, False),
        ]
    assert read_model_mean(spark, serving_path) == 4000
    assert (
        read_model_mean(spark, tmp_path / "updates" / "2023-09-01" / "incumbent")
        == 2000
    )


def test_challenger_is_not_promoted_for_one_dollar_improvement(spark, tmp_path):
    def make_sales_df(price):
        return clean(
            spark.createDataFrame(
                make_arrow_table("property_sales", [make_sale(1, price)])
            )
        )

    fit_price_model(make_sales_df("2000")).save(tmp_path / "serving")
    fit_price_model(make_sales_df("2001")).save(tmp_path / "challenger")
    comparison = promote_if_better(
        make_sales_df("5000"), tmp_path / "serving", tmp_path
    )
    assert [row.model for row in comparison.collect() if row.serving] == ["incumbent"]
    assert read_model_mean(spark, tmp_path / "serving") == 2000
