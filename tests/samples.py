"""Small test tables. All sales, addresses and malformed lines are synthetic."""

import csv
import io
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from deedstat.sources.delivery import FIELDS, DEFAULT_HEADER
from deedstat.sources.register import SCHEMAS

EDGE_CASE_PRICES = [
    *[
        None,
        "",
        "-",
        " -  ",
        "NaN",
        "Inf",
        "Infinity",
        "gift",
        "$450,000",
        "725 000",
        "1e999",
    ],
    *[
        "5000d",
        "0x1p12",
        "\t5000",
        "５０００",
        ".",
        "0",
        "-75000",
        "500",
        "1000",
        "1000.0",
    ],
    *[
        "1001",
        "1000.5",
        " 450000 ",
        "4.5e5",
        "+450000.",
        ".45E+6",
        "0000000000000450000",
    ],
    *["250000", "750000", "9999999", "10000000", "99999999", "100000000", "2500000000"],
]
EDGE_CASE_DATES = [
    None,
    datetime(2023, 1, 4, 11, 59, 59),
    datetime(2023, 1, 4, 12),
    datetime(2022, 12, 31, 23, 59, 59, 500_000),
    datetime(2023, 3, 12, 2, 30),
    datetime(2024, 6, 1),
]
_ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "INT": pa.int32(),
    "STRING": pa.string(),
    "TIMESTAMP_NTZ": pa.timestamp("us"),
}


def make_sale(row_id, price="500000", **overrides):
    defaults = {
        "row_id": row_id,
        "borough": 1,
        "building": "10 HOUSES",
        "zipcode": 61001,
        "residential": 1,
        "commercial": 0,
        "year_built": 1950,
        "tax_class": 1,
        "building_class": "H1",
        "sale_date": datetime(2023, 7, 19),
        "sale_price_text": price,
    }
    return defaults | overrides


def make_filing(filing_id, row_id, price="500000", day=0, kind="new", **overrides):
    filed_at = datetime(2023, 9, 1) + timedelta(days=day)
    return make_sale(
        row_id, price, filing_id=filing_id, filed_at=filed_at, kind=kind, **overrides
    )


def csv_line(entry):
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="").writerow(
        entry.get(field.column) for field in FIELDS
    )
    return buffer.getvalue()


def write_csv(path: Path, lines, header=DEFAULT_HEADER):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(
        "".join(f"{line}\n" for line in [header, *lines] if line is not None), "utf-8"
    )


def make_arrow_table(name, rows):
    columns = [column.split() for column in SCHEMAS[name].split(",")]
    return pa.Table.from_pylist(
        rows, pa.schema([(c, _ARROW_TYPES[sql_type]) for c, sql_type in columns])
    )


def write_table(path: Path, name, rows):
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(name, rows), path)


def read_all_parquet_rows(directory: Path):
    """Count the rows in all Parquet files under a directory, including files that no table references."""
    return sum(pq.read_metadata(file).num_rows for file in directory.rglob("*.parquet"))


def write_register(data_dir: Path, tables):
    for name in SCHEMAS:
        write_table(data_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(data_dir)


def make_edge_case_sales(rng: random.Random, row_ids):
    """Generate sales with nulls in every column, tied prices, boundary values and one hot zip code."""
    sales = []
    for i, row_id in enumerate(row_ids):
        borough = rng.choice([1, 1, 2, 3, None])
        price = str(int(rng.lognormvariate(2 + 0.4 * (borough or 0), 0.7)) * 25_000)
        sale_date = datetime(2022, 9, 1) + timedelta(days=rng.randrange(365))
        sale = make_sale(
            row_id,
            EDGE_CASE_PRICES[i // 3 % len(EDGE_CASE_PRICES)] if i % 3 == 0 else price,
            borough=borough,
            building=rng.choice(
                ["10 HUTS", "10 Huts", "10  HUTS", '14 "A", É', "mu", "", None]
            ),
            address=rng.choice(["1 MAIN ST", 'REAR, "B" \\', "NA", "x" * 3000, None]),
            zipcode=rng.choice([63001] * 5 + [61001, 61002, 62001, -7, 0, None]),
            residential=rng.choice([*range(12), -1, 999, 1000, None]),
            commercial=rng.choice([0] * 6 + [*range(1, 9), 1200, None]),
            floor_area=rng.choice([0, None, *range(500, 3000, 37)]),
            year_built=rng.choice([0, 1800, 1801, None, *range(1900, 2020, 7)]),
            tax_class=rng.choice([1, 2, 4, None]),
            building_class=rng.choice(["H1", "h1", "F2 ", None]),
            sale_date=rng.choice(EDGE_CASE_DATES) if i % 7 == 0 else sale_date,
        )
        sales.append(sale)
    return sales


def make_edge_case_tables():
    """Generate all register tables with edge cases: duplicates, redeliveries, ties and unseen levels."""
    rng = random.Random(7)
    sales = make_edge_case_sales(rng, rng.sample(range(-50, 5000), 420))
    sales += [sale | {"row_id": 2**40 + i} for i, sale in enumerate(sales[:20])]

    amended_ids = [
        rng.choice([sales[1]["row_id"], *range(9000, 9030)]) for _ in range(80)
    ]
    amended_ids += [sale["row_id"] for sale in sales[:40]]
    feed = [
        sale
        | {
            "filing_id": i,
            "filed_at": datetime(2023, 9, 1) + timedelta(days=15 * rng.randrange(12)),
            "kind": rng.choice(["new", "new", "amend", "NEW"]),
        }
        for i, sale in enumerate(
            make_edge_case_sales(rng, [*range(9000, 9060), *amended_ids])
        )
    ]
    feed += [
        make_filing(900, 9900, zipcode=70000, building="99 UNHEARD OF", commercial=77)
    ]
    feed += feed[::5]
    rng.shuffle(feed)

    records = [
        csv_line(sale)
        for sale in make_edge_case_sales(rng, range(3 * 10**9, 3 * 10**9 + 400))
    ]
    valid_line = csv_line(make_sale(5, address="A"))
    malformed_lines = [
        *[
            "",
            "   ",
            "*** page break ***",
            "SUBTOTAL" + "," * 15 + "9",
            "7,1,2",
            valid_line + ",x",
        ],
        *[
            valid_line.replace("5", "9" * 20, 1),
            valid_line.replace(",A,", ',"A, unclosed,'),
            "," * 15,
        ],
        *[
            valid_line.replace(",A,", ', " A, B " ,'),
            valid_line.replace("2023-07-19", "2023-02-30"),
        ],
        *[
            valid_line.replace("1950", "19S0"),
            valid_line.replace("61001", " +61001 "),
            f'"{valid_line}"',
        ],
        *[
            valid_line.replace(",A,", ',12" PIPE,'),
            valid_line.replace(",A,", ',AB "C,D" E,'),
        ],
        *["7" + "," * 99_999, "7" + ',"x"' * 99_999],
    ]
    lines = [DEFAULT_HEADER, *records, *records[:15], *malformed_lines, DEFAULT_HEADER]
    unsold = [
        *make_edge_case_sales(rng, range(60)),
        make_sale(60, zipcode=70000, borough=9, commercial=77),
    ]
    picked_ids = [None, -999, *(sale["row_id"] for sale in sales[::4] + sales[::8])]
    return {
        "property_sales": sales,
        "holdout_sales": make_edge_case_sales(rng, range(6000, 6200)),
        "sale_feed": feed,
        "unsold_properties": [
            record | {"property_id": record["row_id"]} for record in unsold
        ],
        "picked_rows": [
            {"pick_id": i, "row_id": row_id} for i, row_id in enumerate(picked_ids)
        ],
        "export_lines": [
            {
                "line_id": line_no,
                "file_name": "odd.csv",
                "line_no": line_no,
                "line": line,
            }
            for line_no, line in enumerate(lines, 1)
        ],
    }
