"""The sales register's Parquet tables and their declared schemas."""

from pyspark.sql import DataFrame, SparkSession

_PROPERTY_SCHEMA = """
    borough INT, neighborhood STRING, building STRING, block INT, lot INT, address STRING,
    zipcode INT, residential INT, commercial INT, floor_area INT, year_built INT, tax_class INT,
    building_class STRING
"""
_SALE_SCHEMA = f"row_id BIGINT, {_PROPERTY_SCHEMA}, sale_date TIMESTAMP_NTZ, sale_price_text STRING"

SCHEMAS = {
    "property_sales": _SALE_SCHEMA,
    "holdout_sales": _SALE_SCHEMA,
    "sale_feed": """
        filing_id BIGINT, filed_at TIMESTAMP_NTZ, kind STRING, row_id BIGINT, borough INT,
        building STRING, zipcode INT, residential INT, commercial INT, year_built INT,
        tax_class INT, building_class STRING, sale_date TIMESTAMP_NTZ, sale_price_text STRING
    """,
    "unsold_properties": f"property_id BIGINT, {_PROPERTY_SCHEMA}",
    "picked_rows": "pick_id BIGINT, row_id BIGINT",
    "export_lines": "line_id BIGINT, file_name STRING, line_no INT, line STRING",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be one file or a folder of files."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")
