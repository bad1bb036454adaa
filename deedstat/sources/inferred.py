"""Schema inference for CSV files that have no declared schema."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deedstat.exceptions import InputError
from deedstat.functions.parsing import (
    calendar_time,
    parse_csv_fields,
    finite_decimal,
    trim_to_null,
)
from deedstat.operators.reshaping import compute_once
from deedstat.operators.summaries import infer_types
from deedstat.sources.multiline import read_records

_TYPE_PARSERS = {"number": finite_decimal, "date": calendar_time}


def read_with_inferred_schema(
    spark: SparkSession, path: str, multi_line: bool = False
) -> DataFrame:
    """Read CSV files with a header, inferring each column's type from all of its values.

    Numbers become doubles and dates become ``TIMESTAMP_NTZ``; a single non-conforming value leaves
    the column as a string. Inference needs an extra scan and makes the schema data-dependent, so
    use it for exploration only. Short lines are padded with nulls and extra fields are ignored;
    ``find_ragged_lines`` reports both.

    With ``multi_line``, quoted fields may contain line breaks. Large files are still split across
    tasks, a sort restores record order, and ``InputError`` is raised if the files' headers differ.
    """
    reader = spark.read.options(header=True, escape='"', enforceSchema=False)
    if multi_line:
        # Spark's multiLine mode cannot split files, so use it only to read the first header.
        names = reader.csv(str(path), multiLine=True, recursiveFileLookup=True).columns
        records = _read_data_records(spark, str(path), len(names))
        fields = [
            F.get("fields", index).alias(name) for index, name in enumerate(names)
        ]
        raw_df, ordered_df = records.select(fields), records.orderBy(
            "file_name", "start"
        ).select(fields)
    else:
        raw_df = ordered_df = reader.csv(str(path))
    string_cols = [trim_to_null(name).alias(name) for name in raw_df.columns]
    column_types = (
        infer_types(raw_df.select(string_cols))
        .filter(F.col("inferred_type").isin(*_TYPE_PARSERS))
        .collect()
    )
    typed_cols = {
        row.header: _TYPE_PARSERS[row.inferred_type](row.header) for row in column_types
    }
    return ordered_df.select(string_cols).withColumns(typed_cols)


def find_ragged_lines(
    spark: SparkSession, path: str, field_count: int, multi_line: bool = False
) -> DataFrame:
    """Return each non-blank ``line`` whose number of ``fields`` differs from ``field_count``."""
    paths = [str(path)]
    lines = (
        read_records(spark, paths)
        if multi_line
        else spark.read.text(paths).toDF("line")
    )
    lines = lines.select("line").filter("trim(line) <> ''")
    return lines.withColumn("fields", F.size(parse_csv_fields("line"))).filter(
        F.col("fields") != field_count
    )


def _read_data_records(spark: SparkSession, path: str, field_count: int) -> DataFrame:
    """Validate the headers and return the non-blank data records with their parsed ``fields``."""
    records = compute_once(
        read_records(spark, [path]), "fields", parse_csv_fields("line")
    )
    headers = records.filter("opens_file").select("fields").distinct().take(2)
    if len(headers) > 1 or any(len(header.fields) != field_count for header in headers):
        raise InputError(f"The files of {path} do not all open with the same header.")
    return records.filter("NOT opens_file AND trim(line) <> ''")
