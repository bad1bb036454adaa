"""Tests for multiline CSV records, using synthetic sales, addresses and malformed files."""

import csv
import gzip
import random
from itertools import pairwise

import pytest

from deedstat.cli import main
from deedstat.exceptions import InputError
from deedstat.sources.delivery import DEFAULT_HEADER, read_delivery
from deedstat.sources.inferred import find_ragged_lines, read_with_inferred_schema
from deedstat.sources.multiline import read_records
from deedstat.sources.store import StoredTable
from tests.samples import csv_line, make_sale, write_csv

ADDRESSES = [
    "1 MAIN ST,\nFLOOR 2",
    "blank\n\n\nlines\n",
    f"like a header\n{DEFAULT_HEADER}\nand a record\n{csv_line(make_sale(99))}\n.",
    '"\n""\n\\"\\',
    "\ttabs, a lone\rreturn, a pair\r\nand É",
    "one line",
    "long\n" * 3000,
]


def record(row_id, address):
    return csv_line(make_sale(row_id, address="@")).replace(
        "@", '"' + address.replace('"', '""') + '"'
    )


@pytest.mark.parametrize("split_bytes", ["197", "128m"])
def test_record_boundaries_match_sequential_reader(
    spark, configure, tmp_path, split_bytes
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": split_bytes,
            "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
        }
    )
    rng, expected = random.Random(0), []
    for file_index, quote_weight in enumerate([0.02, 0.3, 4]):
        weights = {
            '"': quote_weight,
            ',"': quote_weight,
            '""': quote_weight,
            ",": 3,
            "a": 3,
            "\n": 3,
            "\r\n": 3,
        }
        text = "".join([*rng.choices(list(weights), weights.values(), k=600), "end"])
        (tmp_path / f"{file_index}.csv").write_bytes(text.encode())
        reader = csv.reader(lines := text.splitlines(keepends=True))
        for start, end in pairwise([0, *(reader.line_num for _ in reader)]):
            raw_record = "".join(lines[start:end])
            expected.append(
                (start == 0, raw_record.removesuffix("\n").removesuffix("\r"))
            )
    actual = read_records(spark, [str(tmp_path)]).select("opens_file", "line")
    assert sorted(actual.collect()) == sorted(expected)


def test_embedded_newlines_are_preserved_across_splits(spark, configure, tmp_path):
    configure({"spark.sql.files.maxPartitionBytes": "1500"})
    lines = [record(*entry) for entry in enumerate(ADDRESSES)]
    header = f"\N{BYTE ORDER MARK}{DEFAULT_HEADER}\r"
    write_csv(tmp_path / "a.csv", [f"{line}\r" for line in lines], header)
    extra_column_csv = "".join(
        [f'"A NOTE\nOF TWO LINES",{DEFAULT_HEADER}', *(f"\n,{line}" for line in lines)]
    )
    (tmp_path / "b.csv.gz").write_bytes(
        gzip.compress(f"\N{BYTE ORDER MARK}{extra_column_csv}".encode())
    )
    (tmp_path / "empty.csv").touch()
    actual = read_delivery(spark, tmp_path, multi_line=True)[
        "row_id", "address", "sale_price_text"
    ]
    expected = [(*entry, "500000") for entry in enumerate(ADDRESSES)] * 2
    assert sorted(actual.collect()) == sorted(expected)


@pytest.mark.parametrize("split_bytes", ["7", "128m"])
def test_preserves_blank_duplicate_and_malformed_records(
    spark, configure, tmp_path, split_bytes
):
    configure({"spark.sql.files.maxPartitionBytes": split_bytes})
    first_record = b'"a first\nrecord of\nseveral splits",b'
    records = [
        first_record,
        b"",
        b",",
        *[b'1,"a\n\nb"'] * 2,
        b'"\n"',
        b'2,"\xff\n\x00"',
        b'3,"torn',
    ]
    (tmp_path / "a.csv").write_bytes(b"\n".join(records))
    (tmp_path / "empty.csv").touch()
    actual = read_records(spark, [str(tmp_path), str(tmp_path / "a.csv")]).orderBy(
        "start"
    )
    expected = [(raw_record == first_record, raw_record) for raw_record in records]
    assert actual.selectExpr("opens_file", "binary(line)").collect() == expected
    assert read_records(spark, [str(tmp_path / "empty.csv")]).isEmpty()


@pytest.mark.parametrize("command", ["ingest", "stream-ingest"])
def test_unterminated_quote_is_quarantined_with_remaining_lines(
    spark, tmp_path, command
):
    write_csv(tmp_path / "in" / "a.csv", [record(1, "A,\nB"), '2,"torn', "3,4"])
    options = [
        "--input-dir",
        f"{tmp_path}/in",
        "--output-dir",
        str(tmp_path),
        "--multi-line",
    ]
    assert main([command, *options]) == 0
    assert [
        row.row_id for row in StoredTable(spark, tmp_path / "sales").read().collect()
    ] == [1]
    quarantine = (
        StoredTable(spark, tmp_path / "quarantine").read().select("line", "reason")
    )
    assert quarantine.collect() == [('2,"torn\n3,4', "too_few_fields")]


def test_oversized_unterminated_quote_raises_with_location(
    spark, configure, monkeypatch, tmp_path
):
    configure({"spark.sql.files.maxPartitionBytes": "1000"})
    monkeypatch.setattr("deedstat.sources.multiline.MAX_RECORD_BYTES", 2500)
    write_csv(tmp_path / "a.csv", ['1,"torn', *["2,3"] * 1100])
    with pytest.raises(
        InputError, match="a.csv stays open from before byte 1000 to after 4000"
    ):
        read_delivery(spark, tmp_path, multi_line=True)


def test_inferred_schema_reader_supports_multiline_records(spark, tmp_path):
    write_csv(tmp_path / "a.csv", ['1,"two\nlines"', "2,one"], header="number,note")
    rows = read_with_inferred_schema(spark, tmp_path, multi_line=True).collect()
    assert rows == [(1.0, "two\nlines"), (2.0, "one")]
    assert [
        find_ragged_lines(spark, tmp_path, 2, multi_line).count()
        for multi_line in (False, True)
    ] == [1, 0]


def test_inferred_schema_reader_keeps_files_splittable(spark, configure, tmp_path):
    configure({"spark.sql.files.maxPartitionBytes": "2000"})
    notes = [(float(n), f'note, "{n}"' + "\nmore" * (n % 3)) for n in range(400)]
    with open(tmp_path / "a.csv", "w", newline="") as file:
        csv.writer(file).writerows(
            [("no.", "a\nnote"), *notes, (), (-1,), (-2, "NA", "extra")]
        )
    df = read_with_inferred_schema(spark, tmp_path, multi_line=True)
    assert df.dtypes == [("no.", "double"), ("a\nnote", "string")]
    assert df.collect() == [*notes, (-1.0, None), (-2.0, None)]
    # Each task that reads an input split writes its own staging file.
    assert len(df.inputFiles()) > 2


@pytest.mark.parametrize("header", ["note,number", "\nnumber,note"])
def test_inferred_schema_reader_rejects_mismatched_headers(spark, tmp_path, header):
    write_csv(tmp_path / "a.csv", ["1,one"], header="number,note")
    write_csv(tmp_path / "b.csv", ["2,two"], header=header)
    with pytest.raises(InputError, match="the same header"):
        read_with_inferred_schema(spark, tmp_path, multi_line=True)
