"""Test streaming queries on edge-case data across micro-batches, failures and restarts."""

import os

import pytest
from pyspark.errors import StreamingQueryException

from deedstat.cli import main
from deedstat.plans import cleaning_sql, ledger_sql, models_sql, trends_sql
from deedstat.plans.cleaning import clean, clean_sales
from deedstat.plans.ingest import ingest_delivery
from deedstat.plans.ingest_sql import ARCHIVED_RECORDS, UNREADABLE_CSV_LINES
from deedstat.plans.models import fit_price_model
from deedstat.sources.delivery import DEFAULT_HEADER
from deedstat.sources.store import StoredTable
from deedstat.streaming import amendments, monitors
from deedstat.streaming.ingest import start_csv_ingest
from deedstat.streaming.running import stream_filings
from tests import samples
from tests.comparing import assert_matches_sql, assert_same_rows

SCORED_SQL = f"""
SELECT *, pred_4 AS pred, sale_price - pred_4 AS error
FROM {models_sql.fit_predict_sql(cleaning_sql.SALES, cleaning_sql.FILINGS)} WHERE NOT trains"""


@pytest.fixture
def filings(spark, configure, tmp_path):
    configure({"spark.sql.shuffle.partitions": "2"})
    feed = samples.make_edge_case_tables()["sale_feed"]
    for part in range(3):
        samples.write_table(
            tmp_path / "in" / f"{part}.parquet", "sale_feed", feed[part::3]
        )
    return stream_filings(spark, tmp_path / "in", files_per_batch=1)


@pytest.fixture(scope="module")
def model(spark, odd_register):
    return fit_price_model(clean_sales(spark, odd_register))


@pytest.fixture
def run_with_failure(monkeypatch):
    """Fail after the second batch's table commit but before Spark checkpoints it, then restart."""

    def run(start_query, table_name):
        original_commit = StoredTable.commit

        def commit_then_fail(table, folders, schema, **notes):
            original_commit(table, folders, schema, **notes)
            if table.path.endswith(table_name) and notes.get("batch_id") == 1:
                raise InterruptedError("power cut")

        with monkeypatch.context() as patched:
            patched.setattr(StoredTable, "commit", commit_then_fail)
            with pytest.raises(StreamingQueryException, match="power cut"):
                start_query().awaitTermination()
        resumed_query = start_query()
        resumed_query.awaitTermination()
        assert [progress.batchId for progress in resumed_query.recentProgress] == [1, 2]

    return run


def test_csv_ingest(spark, odd_register, tmp_path, run_with_failure):
    lines = [row["line"] for row in samples.make_edge_case_tables()["export_lines"]]
    for part in range(3):
        samples.write_csv(tmp_path / "in" / f"{part}.csv", lines[part::3])
    run_with_failure(
        lambda: start_csv_ingest(spark, tmp_path / "in", tmp_path, files_per_batch=1),
        "sales",
    )
    records_sql = cleaning_sql.clean_sales_sql(f"({ARCHIVED_RECORDS})")
    sales_sql = f"SELECT {cleaning_sql.COLUMNS}, year_month FROM {records_sql}"
    assert_matches_sql(
        StoredTable(spark, tmp_path / "sales").read(), sales_sql, odd_register
    )
    quarantine_df = StoredTable(spark, tmp_path / "quarantine").read().drop("file_name")
    malformed_sql = f"SELECT line, reason FROM ({UNREADABLE_CSV_LINES})"
    assert_matches_sql(quarantine_df, malformed_sql, odd_register)


@pytest.mark.parametrize("direction", [1, -1], ids=["in order", "reversed"])
@pytest.mark.parametrize("per_batch", [1, 2, 100])
def test_csv_ingest_is_independent_of_batch_size_and_order(
    spark, tmp_path, per_batch, direction
):
    unit_cols = "RESIDENTIAL UNITS", "COMMERCIAL UNITS"
    lines = [
        samples.csv_line(samples.make_sale(n, residential=7, commercial=2))
        for n in range(3)
    ]
    files = [
        (
            [lines[0]],
            DEFAULT_HEADER.replace(",".join(unit_cols), ",".join(unit_cols[::-1])),
        ),
        ([lines[1]], None),
        (["--- page 2 ---"], None),
        ([lines[2]], DEFAULT_HEADER),
    ]
    for i, file in enumerate(files[::direction]):
        samples.write_csv(path := tmp_path / "in" / f"copy [{i}] 5%.csv", *file)
        os.utime(path, (i + 1, i + 1))
        if i >= 2:
            query = start_csv_ingest(
                spark, tmp_path / "in", tmp_path / "a", None, per_batch
            )
            query.awaitTermination()
    sales = ingest_delivery(spark, tmp_path / "in", tmp_path / "b")
    assert sorted(sales.select("row_id", "residential").collect()) == [
        (0, 2),
        (1, 7),
        (2, 7),
    ]
    for name in ("sales", "quarantine"):
        assert_same_rows(
            *(
                StoredTable(spark, tmp_path / subdir / name).read().collect()
                for subdir in "ab"
            )
        )


def test_csv_ingest_writes_each_row_once_and_resumes_after_compaction(spark, tmp_path):
    def write_and_ingest(row_ids):
        for n in row_ids:
            lines = [samples.csv_line(samples.make_sale(n)), "torn"]
            samples.write_csv(tmp_path / "in" / f"{n}.csv", lines)
        start_csv_ingest(
            spark, tmp_path / "in", tmp_path, files_per_batch=1
        ).awaitTermination()

    write_and_ingest(range(100))
    sales = StoredTable(spark, tmp_path / "sales")
    assert sales.note("batch_id") == 99
    assert [
        samples.read_all_parquet_rows(tmp_path / name)
        for name in ("sales", "quarantine")
    ] == [100, 100]
    assert main(["compact", "--table-dir", sales.path]) == 0
    write_and_ingest([100])
    assert len(sales.version().folders) == 2
    assert sorted(row.row_id for row in sales.read().collect()) == list(range(101))


def test_new_file_with_old_modification_time_is_processed(spark, tmp_path):
    for i in range(2):
        csv_path = tmp_path / "csv" / f"{i}.csv"
        feed_path = tmp_path / "feed" / f"{i}.parquet"
        samples.write_csv(csv_path, [samples.csv_line(samples.make_sale(i))])
        samples.write_table(feed_path, "sale_feed", [samples.make_filing(i, i)])
        for file in (csv_path, feed_path)[: 2 * i]:
            os.utime(file, (1, 1))
        start_csv_ingest(spark, csv_path.parent, tmp_path / "a").awaitTermination()
        filings = stream_filings(spark, feed_path.parent)
        amendments.start_price_histogram(filings, tmp_path / "b").awaitTermination()
    assert StoredTable(spark, tmp_path / "a" / "sales").read().count() == 2
    assert StoredTable(spark, tmp_path / "b" / "histogram").read().first().n == 2


def test_weekly_prices(spark, odd_register, filings, tmp_path, run_with_failure):
    run_with_failure(
        lambda: monitors.start_weekly_prices(filings, tmp_path), "weekly_prices"
    )
    actual_df = StoredTable(spark, tmp_path / "weekly_prices").read()
    assert_matches_sql(
        actual_df, trends_sql.weekly_means_sql(cleaning_sql.NEW_SALES), odd_register
    )


def test_scoring_deduplicates_filings_across_restarts(
    spark, odd_register, filings, model, tmp_path
):
    monitors.start_scoring(filings, model, tmp_path).awaitTermination()
    feed = samples.make_edge_case_tables()["sale_feed"]
    samples.write_table(tmp_path / "in" / "again.parquet", "sale_feed", feed)
    query = monitors.start_scoring(filings, model, tmp_path, every="1 second")
    query.processAllAvailable()
    assert query.isActive and query.recentProgress[0].numInputRows > 0
    query.stop()
    expected_sql = (
        f"SELECT filing_id, row_id, sale_price, pred, error FROM ({SCORED_SQL})"
    )
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/scored_filings"), expected_sql, odd_register
    )


def test_error_monitor(spark, odd_register, filings, model, tmp_path, run_with_failure):
    run_with_failure(
        lambda: monitors.start_error_monitor(filings, model, tmp_path), "daily_errors"
    )
    expected_sql = f"""
        SELECT filed_at::DATE AS filed_day, count(*) AS n, n - count(pred) AS n_missing,
               {models_sql.rmse("pred")} AS rmse, sqrt(avg(error * error)) AS rmse_known
        FROM ({SCORED_SQL}) GROUP BY filed_day"""
    actual_df = StoredTable(spark, tmp_path / "daily_errors").read()
    assert_matches_sql(actual_df, expected_sql, odd_register)
    assert actual_df.filter("rmse IS NULL AND rmse_known IS NOT NULL").count() == 1


@pytest.mark.parametrize("last_commit", ["totals", "ledger"])
def test_price_histogram(
    spark, odd_register, filings, tmp_path, run_with_failure, last_commit
):
    run_with_failure(
        lambda: amendments.start_price_histogram(filings, tmp_path), last_commit
    )
    expected_sql = f"""
        SELECT borough, ceil((sale_price - 250000) / 500000) / 2 - 0.25 AS lo, lo + 0.5 AS hi,
               count(*) AS n
        FROM {ledger_sql.latest_clean_sales_sql("sale_feed")} WHERE sale_price < 1e7 GROUP BY ALL"""
    assert_matches_sql(
        StoredTable(spark, tmp_path / "histogram").read(), expected_sql, odd_register
    )


def test_model_refresh(spark, odd_register, filings, tmp_path, run_with_failure):
    sales = clean_sales(spark, odd_register)
    run_with_failure(
        lambda: amendments.start_model_refresh(filings, sales, tmp_path), "totals"
    )
    model_table = StoredTable(spark, tmp_path / "model")
    assert model_table.version().number >= 3
    assert_matches_sql(
        model_table.read(),
        models_sql.model_table_sql(ledger_sql.MERGED_SALES),
        odd_register,
    )


def test_amended_outlier_price_does_not_affect_model_mean(spark, tmp_path):
    records = [samples.make_sale(1, "2000"), samples.make_sale(2, "1e30")]
    sales = clean(
        spark.createDataFrame(samples.make_arrow_table("property_sales", records))
    )
    samples.write_table(
        tmp_path / "in" / "a.parquet", "sale_feed", [samples.make_filing(1, 2, "4000")]
    )
    filings = stream_filings(spark, tmp_path / "in")
    amendments.start_model_refresh(filings, sales, tmp_path).awaitTermination()
    assert ("mu", None, 2, 3000.0) in StoredTable(
        spark, tmp_path / "model"
    ).read().collect()


def test_duplicates_are_dropped_before_shuffle(spark, tmp_path):
    samples.write_table(
        tmp_path / "in" / "a.parquet", "sale_feed", [samples.make_filing(1, 1)] * 5000
    )
    query = monitors.start_weekly_prices(
        stream_filings(spark, tmp_path / "in"), tmp_path
    )
    query.awaitTermination()
    state_operators = {
        op.operatorName: op for op in query.recentProgress[0].stateOperators
    }
    dedupe = state_operators["dedupe"]
    assert (dedupe.numRowsTotal, dedupe.customMetrics["numDroppedDuplicateRows"]) == (
        1,
        0,
    )
