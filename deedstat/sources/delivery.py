"""Read and parse sales delivered as CSV files.

Files are scanned as splittable text, and each line is split into fields and cast to the types in
``FIELDS``. Unlike ``spark.read.csv``, this accounts for every line, including blank and very long
ones, and works the same way for folders, streams and archived tables of raw lines.

The column layout is resolved per file, from its own header (columns may be in any order) or, if it
has none, from the declared header. A *record* is a line with the same field count as that header
and an integer ID. Its fields are unquoted and trimmed of spaces. Empty fields, ``NA`` and values
that cannot be cast become null.

By default every line break ends a line, so an unbalanced quote corrupts only that line. With
``multi_line``, a line break inside quotes is part of the field.
"""

import io
import re
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple
from urllib.parse import unquote, urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deedstat.exceptions import InputError
from deedstat.functions.parsing import (
    calendar_time,
    parse_csv_fields,
    parse_csv_header,
    trim_to_null,
    parse_integer,
)
from deedstat.operators.lookups import join_lookup
from deedstat.operators.reshaping import compute_once, create_small_dataframe
from deedstat.sources.multiline import read_records
from deedstat.staging import Measured, measure


class Field(NamedTuple):
    """Mapping from a CSV header name to its target column name and data type."""

    header: str
    column: str
    data_type: str
    needed: bool = True


# Delivery columns in their default order.
FIELDS = (
    Field("ID", "row_id", "bigint"),
    Field("BOROUGH", "borough", "int"),
    Field("NEIGHBORHOOD", "neighborhood", "string", needed=False),
    Field("BUILDING CLASS CATEGORY", "building", "string"),
    Field("BLOCK", "block", "int", needed=False),
    Field("LOT", "lot", "int", needed=False),
    Field("ADDRESS", "address", "string", needed=False),
    Field("ZIP CODE", "zipcode", "int"),
    Field("RESIDENTIAL UNITS", "residential", "int"),
    Field("COMMERCIAL UNITS", "commercial", "int"),
    Field("FLOOR AREA", "floor_area", "int", needed=False),
    Field("YEAR BUILT", "year_built", "int"),
    Field("TAX CLASS AT TIME OF SALE", "tax_class", "int"),
    Field("BUILDING CLASS AT TIME OF SALE", "building_class", "string"),
    Field("SALE DATE", "sale_date", "timestamp_ntz"),
    Field("SALE PRICE", "sale_price_text", "string"),
)
DEFAULT_HEADER = ",".join(field.header for field in FIELDS)
# Fall back to a Spark scan when a file's first line is longer than this.
PEEK_CHARS = 65_536
# Up to this many files, reading first lines in driver threads is faster than launching tasks.
FEW_FILES = 256
# By default a stream skips files over a week older than the newest, such as moved or synced files.
MAX_FILE_AGE = "100000d"

_LISTING_SCHEMA = (
    "path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY"
)
# Only Spark can decompress these. PyArrow supports .gz, .bz2 and .zst.
_HADOOP_CODECS = (".deflate", ".lz4", ".snappy", ".gzip", ".zstd")
_IS_HEADER = f"""header NOT RLIKE '^[0-9]'
    AND header RLIKE '(^|,)[ "]*({"|".join(field.header for field in FIELDS)})[ "]*(,|$)'"""


def read_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read a folder (recursively) or a list of files into ``file_name`` and ``line`` columns."""
    lines = spark.read.text(_escape_glob_paths(paths), recursiveFileLookup=True)
    return lines.selectExpr("_metadata.file_path AS file_name", "value AS line")


def stream_files(spark: SparkSession, folder: str, files_per_batch: int) -> DataFrame:
    """Stream the ``path`` of each file that arrives in ``folder`` or its subfolders."""
    reader = spark.readStream.schema(_LISTING_SCHEMA).option("maxFileAge", MAX_FILE_AGE)
    options = {"maxFilesPerTrigger": files_per_batch, "recursiveFileLookup": True}
    return reader.load(str(folder), "binaryFile", **options).select("path")


def read_delivery(
    spark: SparkSession,
    folder: str,
    header: str = DEFAULT_HEADER,
    multi_line: bool = False,
) -> DataFrame:
    """Validate the headers of a folder of CSV files and return their typed records."""
    return extract_records(parse_delivery(spark, folder, header, multi_line))


def fingerprint(spark: SparkSession, folder: str) -> str:
    """Hash the file listing to detect added, removed or rewritten files without reading them."""
    hash_expr = "bit_xor(xxhash64(path, length, modificationTime))"
    summary = _list_files(spark, folder).selectExpr(
        f"concat_ws('-', count(1), hex({hash_expr}))"
    )
    return summary.first()[0]


def parse_delivery(
    spark: SparkSession,
    folder: str,
    header: str = DEFAULT_HEADER,
    multi_line: bool = False,
) -> DataFrame:
    """Parse a whole folder in the same way as ``parse_files``.

    Raises ``InputError`` if it has non-blank lines but no recognized header or valid record.
    """
    lines, headers = _read_lines_and_headers(spark, folder, multi_line)
    parsed = _parse_by_file(lines, headers, header)
    if (
        not headers.rows
        and extract_records(parsed).isEmpty()
        and lines.filter("trim(line) <> ''").take(1)
    ):
        _require_columns([], "The delivery")
    return parsed


def parse_files(
    spark: SparkSession,
    paths: list[str],
    header: str = DEFAULT_HEADER,
    multi_line: bool = False,
) -> DataFrame:
    """Parse files like ``parse_lines``, using each file's header or falling back to ``header``.

    A first line of any length is a header if it names a known column. Unknown columns are ignored.
    An unnamed first column, such as the row index written by DataFrame libraries, is used as the
    ID. Raises ``InputError`` if a header is missing a required column.
    """
    return _parse_by_file(*_read_lines_and_headers(spark, paths, multi_line), header)


def parse_lines(lines: DataFrame, header: str = DEFAULT_HEADER) -> DataFrame:
    """Add a raw string column per field, and a ``reason`` if ``line`` is not a valid record."""
    return _parse(lines, *_get_declared_layout(header))


def extract_records(parsed: DataFrame) -> DataFrame:
    """Return the valid records from parsed lines, cast to the types in ``FIELDS``."""
    return parsed.filter("reason IS NULL").select(cast_fields())


def cast_fields() -> list[Column]:
    """Return expressions that cast each parsed field to its declared type."""
    return [_cast_field(field).alias(field.column) for field in FIELDS]


def extract_raw_records(parsed: DataFrame) -> DataFrame:
    """Like ``extract_records``, but keep fields as strings under their CSV header names."""
    string_cols = [trim_to_null(field.column).alias(field.header) for field in FIELDS]
    return parsed.filter("reason IS NULL").select(string_cols)


def filter_malformed_lines(parsed: DataFrame) -> DataFrame:
    """Return lines that are neither headers nor valid records, with their rejection ``reason``."""
    return parsed.filter("reason <> 'header'").drop(*(field.column for field in FIELDS))


def _parse_by_file(
    lines: DataFrame, headers: Measured, declared_header: str
) -> DataFrame:
    custom_headers = headers.frame.filter(F.col("header") != declared_header)
    if custom_headers.isEmpty():
        return parse_lines(lines, declared_header)
    names = F.expr(
        "transform(names, (name, i) -> IF(i = 0 AND trim(name) = '', 'ID', trim(name)))"
    )
    parsed_headers = custom_headers.withColumn(
        "names", parse_csv_fields("header")
    ).withColumn("names", names)
    required_names = F.lit([field.header for field in FIELDS if field.needed])
    for row in parsed_headers.filter(
        F.size(F.array_except(required_names, "names")) > 0
    ).take(1):
        _require_columns(row.names, row.file_name)
    field_indices = F.array(
        *(F.array_position("names", field.header) - 1 for field in FIELDS)
    )
    # The layout is joined to every line of its file, so keep it small regardless of header length.
    file_layout = {
        "header": F.xxhash64("header"),
        "width": F.size("names"),
        "places": field_indices.cast("ARRAY<INT>"),
    }
    joined = join_lookup(
        lines,
        measure(parsed_headers.withColumns(file_layout).drop("names")),
        ["file_name"],
    )
    return _parse(
        joined, *map(F.coalesce, file_layout, _get_declared_layout(declared_header))
    ).drop(*file_layout)


def _get_declared_layout(header: str) -> tuple[Column, Column, Column]:
    """Return the header's hash, its field count and the index of each field (-1 if missing)."""
    first, *rest = parse_csv_header(header)
    names = [first or "ID", *rest]
    _require_columns(names, "The declared header")
    field_indices = [
        names.index(field.header) if field.header in names else -1 for field in FIELDS
    ]
    return (
        F.xxhash64(F.lit(header)),
        F.lit(len(names)),
        F.expr(f"array{tuple(field_indices)}"),
    )


def _parse(
    lines: DataFrame, header_hash: Column, field_count: Column, field_indices: Column
) -> DataFrame:
    layout = {"_header": header_hash, "_width": field_count, "_places": field_indices}
    tokenized = compute_once(lines, "_fields", parse_csv_fields("line")).withColumns(
        layout
    )
    field_exprs = (
        f"get(_fields, _places[{i}]) AS {field.column}"
        for i, field in enumerate(FIELDS)
    )
    reject_reason = F.expr(
        """CASE WHEN xxhash64(line) = _header THEN 'header' WHEN trim(line) = '' THEN 'blank'
                WHEN size(_fields) < _width THEN 'too_few_fields'
                WHEN size(_fields) > _width THEN 'too_many_fields' ELSE 'bad_id' END"""
    )
    is_record = (
        F.expr("size(_fields) = _width") & parse_integer("row_id", "bigint").isNotNull()
    )
    validated = tokenized.selectExpr("*", *field_exprs).withColumn(
        "reason", F.when(~is_record, reject_reason)
    )
    return validated.drop("_fields", *layout)


def _read_lines_and_headers(
    spark: SparkSession, paths: str | list[str], multi_line: bool
) -> tuple[DataFrame, Measured]:
    if not multi_line:
        return read_lines(spark, paths), _read_file_headers(spark, paths)
    lines = read_records(spark, _escape_glob_paths(paths))
    first_lines = lines.filter("opens_file").selectExpr("file_name", "line AS header")
    return lines.select("file_name", "line"), measure(first_lines.filter(_IS_HEADER))


def _read_file_headers(spark: SparkSession, paths: str | list[str]) -> Measured:
    """Return ``file_name`` and ``header`` for each file that starts with a header.

    Only the first line of each file is read. If that line is too long, or PyArrow does not support
    the file system or compression codec, Spark scans the file's first split instead.
    """
    first_lines = _read_first_lines(
        _list_files(spark, paths).selectExpr("_metadata.file_path AS file_name")
    )
    candidates = measure(first_lines.filter(f"header IS NULL OR {_IS_HEADER}"))
    unread_files = [
        row.file_name
        for row in candidates.frame.filter("header IS NULL").take(FEW_FILES + 1)
    ]
    if not unread_files:
        return candidates
    needs_scan = (
        F.col("file_name").isin(unread_files)
        if len(unread_files) <= FEW_FILES
        else F.lit(True)
    )
    lines = (
        read_lines(spark, paths)
        .filter("_metadata.file_block_start = 0")
        .filter(needs_scan)
    )
    by_file = lines.withColumn("place", F.monotonically_increasing_id()).groupBy(
        "file_name"
    )
    scanned_headers = by_file.agg(F.expr("min_by(line, place) AS header")).filter(
        _IS_HEADER
    )
    return measure(scanned_headers.union(candidates.frame.filter(~needs_scan)))


def _read_first_lines(files: DataFrame) -> DataFrame:
    def read_batch(uris: pa.Array) -> pa.Array:
        with ThreadPoolExecutor(16) as pool:
            return pa.array(pool.map(_read_first_line, uris.to_pylist()), pa.string())

    uris = files.limit(FEW_FILES + 1).toArrow()["file_name"]
    if len(uris) > FEW_FILES:
        return compute_once(
            files, "header", F.arrow_udf(read_batch, "string")("file_name")
        )
    rows = zip(uris.to_pylist(), read_batch(uris).to_pylist())
    return create_small_dataframe(
        files.sparkSession, rows, "file_name STRING, header STRING"
    ).coalesce(1)


def _read_first_line(uri: str) -> str | None:
    if uri.endswith(_HADOOP_CODECS):
        return None
    try:
        if uri.startswith("file:"):
            filesystem, path = fs.LocalFileSystem(), unquote(urlsplit(uri).path)
        else:
            filesystem, path = fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
        with filesystem.open_input_stream(path) as stream:
            reader = io.TextIOWrapper(stream, "utf-8-sig", errors="replace")
            line = reader.readline(PEEK_CHARS + 1).removesuffix("\n")
    except (OSError, pa.ArrowException):
        return None
    return line if len(line) <= PEEK_CHARS else None


def _list_files(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    return spark.read.load(
        _escape_glob_paths(paths), "binaryFile", recursiveFileLookup=True
    )


def _escape_glob_paths(paths: str | list[str]) -> list[str]:
    """Escape glob characters in a list of file paths so that Spark treats them literally."""
    if not isinstance(paths, list):
        return [str(paths)]
    return [re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", path) for path in paths]


def _require_columns(names: Sequence[str], source_name: str) -> None:
    missing = [
        field.header for field in FIELDS if field.needed and field.header not in names
    ]
    if missing:
        raise InputError(
            f"{source_name} lacks the needed column(s): {', '.join(missing)}."
        )


def _cast_field(field: Field) -> Column:
    if field.data_type == "string":
        return trim_to_null(field.column)
    if field.data_type == "timestamp_ntz":
        return calendar_time(field.column)
    return parse_integer(field.column, field.data_type)
