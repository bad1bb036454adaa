"""Tests for reading directories of CSV files. All sales and malformed lines are synthetic."""

import gzip
import zlib
from datetime import datetime

import pytest

from deedstat.exceptions import InputError
from deedstat.plans.ingest import ingest_delivery
from deedstat.plans.ingest_sql import ARCHIVED_RECORDS
from deedstat.sources.delivery import (
    PEEK_CHARS,
    DEFAULT_HEADER,
    parse_delivery,
    parse_lines,
    read_delivery,
    extract_records,
    filter_malformed_lines,
)
from deedstat.sources.inferred import read_with_inferred_schema
from deedstat.sources.store import StoredTable
from tests.comparing import assert_matches_sql
from tests.samples import csv_line, make_edge_case_tables, make_sale, write_csv


def test_records_are_independent_of_input_splits(
    spark, configure, odd_register, tmp_path
):
    lines = [row["line"] for row in make_edge_case_tables()["export_lines"]]
    write_csv(
        tmp_path / "a.csv", lines[:300], header="\N{BYTE ORDER MARK}" + DEFAULT_HEADER
    )
    write_csv(
        tmp_path / "later" / "b.csv", [f"{line}\r" for line in lines[300:]], header=None
    )
    configure({"spark.sql.files.maxPartitionBytes": "20000"})
    assert_matches_sql(read_delivery(spark, tmp_path), ARCHIVED_RECORDS, odd_register)


def test_columns_are_resolved_by_name(spark, tmp_path):
    header = (
        'SALE PRICE,EASEMENT,"ZIP CODE",ID,BOROUGH,BUILDING CLASS CATEGORY,RESIDENTIAL UNITS,'
        "COMMERCIAL UNITS,YEAR BUILT,TAX CLASS AT TIME OF SALE,BUILDING CLASS AT TIME OF SALE,"
        "SALE DATE"
    )
    line = '2500, x,61001,8,2,12" PIPES ,NA,0,1900,1,na,2023-07-19'
    write_csv(tmp_path / "a.csv", [line], header)
    (record,) = read_delivery(spark, tmp_path).collect()
    assert (record.row_id, record.zipcode, record.sale_price_text) == (8, 61001, "2500")
    assert (record.building, record.building_class) == ('12" PIPES', "na")
    assert record.residential is None and record.address is None


def test_parse_lines_assigns_rejection_reasons(spark):
    def make_line(address):
        return csv_line(make_sale(5, address="@")).replace("@", address)

    cases = [
        (make_line('12" PIPE'), None, '12" PIPE'),
        (make_line('  "A, ""B"" \\"'), None, 'A, "B" \\'),
        (make_line('"' + '""' * 50_000 + '"'), None, '"' * 50_000),
        (make_line('AB "C,D" E'), "too_many_fields", 'AB "C'),
        ('5,1,,,,,"A, unclosed,1,2', "too_few_fields", "A, unclosed,1,2"),
        ("7" + ",x" * 99_999, "too_many_fields", "x"),
        (make_line("A").replace("5", "5x", 1), "bad_id", "A"),
        ("  ", "blank", None),
        (DEFAULT_HEADER, "header", "ADDRESS"),
    ]
    lines_df = spark.createDataFrame([case[:1] for case in cases], "line STRING")
    assert parse_lines(lines_df).select("line", "reason", "address").collect() == cases


@pytest.mark.parametrize("few", [256, 2], ids=["by threads", "by tasks"])
@pytest.mark.parametrize(
    ("suffix", "pack"), [("gz", gzip.compress), ("deflate", zlib.compress)]
)
def test_each_file_is_parsed_with_its_own_header(
    spark, monkeypatch, tmp_path, suffix, pack, few
):
    monkeypatch.setattr("deedstat.sources.delivery.FEW_FILES", few)
    swapped_header = DEFAULT_HEADER.replace("BLOCK,LOT", "LOT,BLOCK")
    lines = [csv_line(make_sale(row_id, block=10, lot=20)) for row_id in range(3)]
    write_csv(tmp_path / "a 100%.csv", lines[:1], swapped_header)
    (tmp_path / f"b.csv.{suffix}").write_bytes(
        pack(f"{swapped_header}\r{lines[1]}".encode())
    )
    write_csv(tmp_path / "c.csv", lines[2:], header=None)
    actual = read_delivery(spark, tmp_path).select("row_id", "block").collect()
    assert sorted(actual) == [(0, 20), (1, 20), (2, 10)]
    assert {
        row.block for row in read_delivery(spark, tmp_path, swapped_header).collect()
    } == {20}


@pytest.mark.parametrize("few", [256, 2], ids=["by threads", "by tasks"])
def test_parses_headers_of_any_length(spark, monkeypatch, tmp_path, few):
    monkeypatch.setattr("deedstat.sources.delivery.FEW_FILES", few)
    lengths = [500, PEEK_CHARS - 1, PEEK_CHARS, PEEK_CHARS + 1, 70_000, 1_000_000]
    for length in lengths:
        header = f",{DEFAULT_HEADER}".rjust(length, "é")
        write_csv(
            tmp_path / f"{length} 5%.csv", [f"x,{csv_line(make_sale(length))}"], header
        )
    extra_columns = "".join(f"NOTE {n}," for n in range(20_000))
    write_csv(
        tmp_path / "wide.csv",
        ["," * 20_000 + csv_line(make_sale(1))],
        extra_columns + DEFAULT_HEADER,
    )
    write_csv(
        tmp_path / "none.csv",
        [csv_line(make_sale(2, address="x" * 70_000)) + ","],
        header=None,
    )
    parsed_df = parse_delivery(spark, tmp_path, f'{DEFAULT_HEADER},"{"x" * 200_000}"')
    assert sorted(row.row_id for row in extract_records(parsed_df).collect()) == [
        1,
        2,
        *lengths,
    ]
    assert filter_malformed_lines(parsed_df).isEmpty()


def test_unnamed_first_column_is_read_as_id(spark, tmp_path):
    write_csv(
        tmp_path / "a.csv", [csv_line(make_sale(8))], DEFAULT_HEADER.removeprefix("ID")
    )
    assert read_delivery(spark, tmp_path / "a.csv").first().row_id == 8


def test_infers_schema_from_all_values(spark, tmp_path):
    lines = ['1, 2023-01-31 ,"a ""b"", c\\ ",7,', "NA,2023-02-01 10:00:00,,NaN,NA"]
    write_csv(tmp_path / "a.csv", lines, header="no.,SOLD ON,note,price,unused")
    df = read_with_inferred_schema(spark, tmp_path)
    assert dict(df.dtypes) == {
        "no.": "double",
        "SOLD ON": "timestamp_ntz",
        **dict.fromkeys(["note", "price", "unused"], "string"),
    }
    assert df.collect() == [
        (1.0, datetime(2023, 1, 31), 'a "b", c\\', "7", None),
        (None, datetime(2023, 2, 1, 10), None, "NaN", None),
    ]


@pytest.mark.parametrize(
    ("headers", "message"),
    [
        (
            [DEFAULT_HEADER, DEFAULT_HEADER.replace("ZIP CODE", "ZIP")],
            r"1\.csv lacks .*: ZIP CODE\.",
        ),
        (["name,colour"], "lacks .*ID, BOROUGH"),
    ],
    ids=["renamed column", "another kind of file"],
)
def test_invalid_header_fails_job_before_writing(spark, tmp_path, headers, message):
    for i, header in enumerate(headers):
        write_csv(tmp_path / "in" / f"{i}.csv", ["1,2"], header)
    with pytest.raises(InputError, match=message):
        ingest_delivery(spark, tmp_path / "in", tmp_path / "out")
    assert not (tmp_path / "out").exists()


def test_rejects_output_dir_inside_input_dir(spark, tmp_path):
    write_csv(tmp_path / "a.csv", [csv_line(make_sale(1))])
    with pytest.raises(InputError, match="must lie outside"):
        ingest_delivery(spark, tmp_path.as_uri(), tmp_path / "out")


def test_rerun_overwrites_sales_and_quarantine(spark, tmp_path):
    prices = {1: "2500000", 2: " -  ", 4: "500", 5: "1000", 6: "1001"}
    sales = [
        *(make_sale(*item) for item in prices.items()),
        make_sale(3, zipcode=0),
        make_sale(1, "2500000"),
    ]
    write_csv(tmp_path / "in" / "a.csv", [*map(csv_line, sales), "", "7,torn"])
    for compare_mode, expected_ids in (("text", [1, 1, 4, 6]), ("number", [1, 1, 6])):
        stored_df = ingest_delivery(
            spark, tmp_path / "in", tmp_path / "out", compare_mode
        )
        assert sorted(row.row_id for row in stored_df.collect()) == expected_ids
    quarantined_rows = (
        StoredTable(spark, tmp_path / "out" / "quarantine").read().collect()
    )
    assert sorted(row[1:] for row in quarantined_rows) == [
        ("", "blank"),
        ("7,torn", "too_few_fields"),
    ]
    assert all(row.file_name.endswith("a.csv") for row in quarantined_rows)
