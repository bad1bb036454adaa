"""Test incremental updates to the stored sales tables."""

from datetime import datetime
from pathlib import Path
from urllib.parse import urlsplit

import pytest

from deedstat.exceptions import InputError
from deedstat.plans import ledger as ledger_module
from deedstat.plans.cleaning import clean
from deedstat.plans.ledger import SalesLedger
from deedstat.plans.rolling import RollingSales
from deedstat.sources.store import StoredTable
from tests.samples import (
    make_arrow_table,
    make_filing,
    read_all_parquet_rows,
    make_sale,
)


def feed(spark, *filings):
    return spark.createDataFrame(make_arrow_table("sale_feed", list(filings)))


def make_clean_sales_df(spark, *sales):
    return clean(spark.createDataFrame(make_arrow_table("property_sales", list(sales))))


def prices(ledger):
    return sorted(ledger.sales().select("row_id", "sale_price").collect())


@pytest.fixture
def ledger(spark, tmp_path):
    sales_ledger = SalesLedger(spark, tmp_path)
    sales_ledger.open_with(
        make_clean_sales_df(spark, make_sale(1, "2000"), make_sale(2, "3000"))
    )
    return sales_ledger


def test_merge_is_idempotent(spark, ledger):
    batch = feed(
        spark,
        make_filing(11, 1, "5000"),
        make_filing(10, 1, "4000"),
        *[make_filing(12, 3, "6000")] * 2,
    )
    assert ledger.merge(batch) == 2
    version = ledger.table.version()
    assert ledger.merge(batch) == 0
    ledger.open_with(make_clean_sales_df(spark, make_sale(9)))
    assert ledger.table.version() == version
    assert prices(ledger) == [(1, 5000), (2, 3000), (3, 6000)]


def test_compaction_preserves_tombstones(spark, ledger):
    ledger.merge(feed(spark, make_filing(10, 1, "-", day=9)))
    ledger.merge(feed(spark, make_filing(11, 2, "7000")))
    assert len(ledger.table.version().folders) == 3
    ledger.compact()
    assert len(ledger.table.version().folders) == 1
    assert ledger.merge(feed(spark, make_filing(99, 1, "8000", day=8))) == 0
    assert prices(ledger) == [(2, 7000)]


def test_repeated_merges_write_each_row_version_once(spark, ledger, tmp_path):
    changes = ledger.changes(
        feed(spark, *(make_filing(n, 100 + n, "5000") for n in range(99)))
    ).frame
    for i in range(100):
        ledger.record(changes.filter(f"row_id = {100 + i}"))
    assert (
        ledger.merge(
            feed(spark, make_filing(0, 101, "1"), make_filing(500, 198, "9000"))
        )
        == 1
    )
    assert read_all_parquet_rows(tmp_path) == 2 + 99 + 1
    assert prices(ledger)[2:] == [*((100 + n, 5000) for n in range(98)), (198, 9000)]


def test_change_detection_prunes_unrelated_partitions(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(ledger_module, "IDS_PER_RANGE", 200)
    ledger = SalesLedger(spark, tmp_path)
    ledger.open_with(
        make_clean_sales_df(
            spark, *(make_sale(n * 7919 % 20_000, "2000") for n in range(20_000))
        )
    )
    ledger.merge(feed(spark, make_filing(1, 500, "3000")))
    ledger.merge(feed(spark, make_filing(2, 9000, "3000")))
    batch = feed(
        spark, *(make_filing(2 + row_id, row_id) for row_id in (0, 500, 19_999, 2**62))
    )
    all_files = ledger.table.read().inputFiles()
    required_files = [
        file for file in all_files if any(f"/id_range={n}/" in file for n in (0, 2, 99))
    ]
    assert len(all_files) > 100 and len(required_files) == 4

    # Corrupt the files that should be pruned so that reading any of them fails the test.
    for file in set(all_files) - set(required_files):
        Path(urlsplit(file).path).write_bytes(b"damaged")
    old_prices = (
        ledger.changes(batch).frame.select("row_id", "old.sale_price").collect()
    )
    assert sorted(old_prices) == [(0, 2000), (500, 3000), (19_999, 2000), (2**62, None)]


def test_unpartitioned_ledger_upserts_any_row_id(spark, ledger):
    ledger.table.replace(ledger.table.read())
    batch = feed(spark, make_filing(10, 1, "4000"), make_filing(11, -(2**62), "5000"))
    assert ledger.changes(batch).frame.filter("old.sale_price = 2000").count() == 1
    assert (ledger.merge(batch), ledger.merge(batch)) == (2, 0)
    assert prices(ledger) == [(-(2**62), 5000), (1, 4000), (2, 3000)]


def test_ledger_compaction_rejects_non_ledger_table(spark, tmp_path):
    RollingSales(spark, tmp_path).open_with(make_clean_sales_df(spark, make_sale(1)))
    with pytest.raises(InputError, match="not a ledger"):
        SalesLedger(spark, tmp_path).compact()


def test_interrupted_merge_preserves_last_committed_version(spark, monkeypatch, ledger):
    def raise_interrupted(*_):
        raise InterruptedError

    batch = feed(spark, make_filing(10, 1, "4000"))
    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(StoredTable, "commit", raise_interrupted)
        ledger.merge(batch)
    assert prices(ledger) == [(1, 2000), (2, 3000)]
    ledger.merge(batch)
    assert prices(ledger) == [(1, 4000), (2, 3000)]


def test_rolling_window_advances_monotonically(spark, tmp_path):
    def get_monthly_counts():
        return {row.year_month: row[1:3] for row in rolling.monthly_summary().collect()}

    dates = [datetime(2022, 9, 30), datetime(2022, 10, 1), datetime(2023, 7, 1), None]
    rolling = RollingSales(spark, tmp_path)
    rolling.open_with(
        make_clean_sales_df(
            spark, *(make_sale(n, sale_date=day) for n, day in enumerate(dates))
        )
    )
    rolling.update(feed(spark))
    assert get_monthly_counts() == {}

    late_filing = make_filing(1, 11)
    future_filing = make_filing(2, 12, sale_date=datetime(2023, 10, 5))
    september_batch = feed(
        spark, late_filing, late_filing, future_filing, make_filing(3, 2, kind="amend")
    )
    rolling.update(september_batch)
    assert get_monthly_counts() == {"2022-10": (1, 0), "2023-7": (2, 1)}

    rolling.update(feed(spark, future_filing, make_filing(4, 13, "-", day=35)))
    assert get_monthly_counts() == {"2023-7": (2, 1), "2023-10": (1, 1)}
    version = rolling.table.version()
    rolling.update(september_batch)
    assert rolling.table.version() == version
