import pytest

from deedstat.cli import main
from deedstat.plans import study
from deedstat.plans.cleaning_sql import clean_sales_sql
from deedstat.plans.holdout_sql import split
from deedstat.plans.ingest_sql import ARCHIVED_RECORDS
from deedstat.plans.study_sql import leaderboard_sql, tuned_prices_sql
from deedstat.sources.register import read_table
from deedstat.sources.store import StoredTable
from tests import samples
from tests.comparing import assert_matches_sql, sql_to_pandas

SPLIT_SQL = split(clean_sales_sql(f"({ARCHIVED_RECORDS})"))
TRAINING_SQL = f"(SELECT * FROM {SPLIT_SQL} WHERE NOT is_validation)"
VALIDATION_SQL = f"(SELECT * FROM {SPLIT_SQL} WHERE is_validation)"
LEADERBOARD_SQL = leaderboard_sql(TRAINING_SQL, VALIDATION_SQL)
TUNED_PRICES_SQL = tuned_prices_sql(TRAINING_SQL, VALIDATION_SQL)


@pytest.fixture
def delivery(tmp_path):
    lines = [row["line"] for row in samples.make_edge_case_tables()["export_lines"]]
    for part in range(3):
        samples.write_csv(tmp_path / "in" / f"{part}.csv", reversed(lines[part::3]))
    return str(tmp_path / "in")


def count_rows_by_table(spark, base_dir):
    table_dirs = [versions_dir.parent for versions_dir in base_dir.rglob("_versions")]
    return {path.name: StoredTable(spark, path).read().count() for path in table_dirs}


def price(data_dir, base_dir):
    options = [
        "--model-dir",
        f"{base_dir}/out/model",
        "--output-dir",
        f"{base_dir}/prices",
    ]
    return main(
        ["price", "--input-dir", f"{data_dir}/unsold_properties.parquet", *options]
    )


def test_rerun_of_interrupted_study_produces_usable_price_model(
    spark, monkeypatch, odd_register, delivery, tmp_path
):
    def raise_interrupted(*_):
        raise InterruptedError

    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(study, "compare_models", raise_interrupted)
        study.run_study(spark, delivery, str(tmp_path / "out"))
    results = study.run_study(spark, delivery, str(tmp_path / "out"))

    assert_matches_sql(results, LEADERBOARD_SQL, odd_register)
    assert StoredTable(spark, tmp_path / "out" / "training").version().number == 1
    counts = count_rows_by_table(spark, tmp_path / "out")
    split_pdf = sql_to_pandas(SPLIT_SQL, odd_register)
    n_validation = split_pdf.is_validation.sum()
    expected_counts = {
        "sales": len(split_pdf),
        "training": len(split_pdf) - n_validation,
        "validation": n_validation,
    }
    expected_counts |= {
        "preview": 10,
        "profile": 10,
        "tuning_curve": 201,
        "results": 6,
        "trend_curves": 320,
    }
    assert {name: counts.pop(name) for name in expected_counts} == expected_counts
    chart_tables = {
        "histogram",
        "faceted_histograms",
        "trend_points",
        "box_stats",
        "box_outliers",
    }
    assert set(counts) == {"quarantine", "factors", "model", *chart_tables} and all(
        counts.values()
    )

    assert price(odd_register, tmp_path) == 0
    expected_sql = f"SELECT * EXCLUDE (lam, validation_rmse) FROM ({TUNED_PRICES_SQL})"
    assert_matches_sql(
        StoredTable(spark, tmp_path / "prices").read(), expected_sql, odd_register
    )


def test_price_from_delivery_does_not_reuse_stale_model(
    spark, odd_register, delivery, tmp_path
):
    unsold_df = read_table(spark, odd_register, "unsold_properties")
    output_dir = f"{tmp_path}/out"
    prices_df = study.price_from_delivery(unsold_df, delivery, output_dir)
    assert_matches_sql(prices_df, TUNED_PRICES_SQL, odd_register)

    samples.write_csv(
        tmp_path / "one" / "a.csv", [samples.csv_line(samples.make_sale(1))]
    )
    unpriced_rows = study.price_from_delivery(
        unsold_df, f"{tmp_path}/one", output_dir
    ).collect()
    assert [row[1:] for row in unpriced_rows] == [(None,) * 5] * unsold_df.count()
    assert price(odd_register, tmp_path) == 1


def test_report_reflects_current_input_files(spark, odd_register, delivery, tmp_path):
    samples.write_csv(
        tmp_path / "in" / "extra.csv", [samples.csv_line(samples.make_sale(1))]
    )
    study.write_report(spark, delivery, str(tmp_path / "out"))
    samples.write_csv(tmp_path / "in" / "extra.csv", [])
    (metrics,) = study.write_report(spark, delivery, str(tmp_path / "out")).collect()
    training = sql_to_pandas(TRAINING_SQL, odd_register)
    results = (
        sql_to_pandas(LEADERBOARD_SQL, odd_register).set_index("step").sort_index()
    )
    amounts = (training.sale_price.mean(), results.rmse[0], results.rmse[5])
    assert metrics == (
        len(training),
        10,
        training.zipcode.nunique(),
        *(f"{amount:,.0f}" for amount in amounts),
        results.lam[5],
        *(round(100 * (1 - rmse / results.rmse[0]), 2) for rmse in results.rmse[1:]),
    )
    assert {"preview", "profile", "results", "figures"} <= set(
        count_rows_by_table(spark, tmp_path / "out")
    )
