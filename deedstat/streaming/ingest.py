"""Streaming ingestion of CSV files into the clean sales table."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from deedstat.operators.reshaping import create_small_dataframe
from deedstat.plans.ingest import OUTPUT_TABLE_COLUMNS, route_parsed_lines
from deedstat.sources.delivery import (
    DEFAULT_HEADER,
    parse_files,
    parse_lines,
    stream_files,
)
from deedstat.sources.store import StoredTable
from deedstat.staging import checkpoint, run_concurrently
from deedstat.streaming.running import (
    FILES_PER_BATCH,
    is_batch_committed,
    opened,
    start,
)


def start_csv_ingest(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    every: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    header: str = DEFAULT_HEADER,
    multi_line: bool = False,
) -> StreamingQuery:
    """Append each file's clean sales to ``sales`` and its malformed lines to ``quarantine``.

    Each file is ingested exactly once across restarts. It is parsed with its own header, falling
    back to ``header``, regardless of the other files in the batch. An entirely malformed file is
    quarantined. A header that lacks a required column fails the job until the file is fixed.
    ``multi_line`` allows line breaks in quoted fields.

    Each batch writes only its own rows, as a new directory in each table. To merge those
    directories, stop the job and ``compact`` the tables; the job resumes normally on restart.
    """
    StoredTable(spark, f"{output_dir}/sales").require_outside(input_dir)
    files = stream_files(spark, input_dir, files_per_batch)
    empty_df = route_parsed_lines(
        parse_lines(create_small_dataframe(spark, [], "file_name STRING, line STRING"))
    )
    tables = {
        name: opened(
            empty_df.select(*OUTPUT_TABLE_COLUMNS[name]), f"{output_dir}/{name}"
        )
        for name in OUTPUT_TABLE_COLUMNS
    }

    def append_to_table(routed_df: DataFrame, table_name: str, batch_id: int) -> None:
        if not is_batch_committed(tables[table_name], batch_id):
            output_df = routed_df.filter(routed_df["part"] == table_name).select(
                *OUTPUT_TABLE_COLUMNS[table_name]
            )
            tables[table_name].append(output_df, batch_id=batch_id)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if paths := [file.path for file in batch_df.collect()]:
            routed_df = checkpoint(
                route_parsed_lines(parse_files(spark, paths, header, multi_line))
            )
            run_concurrently(
                spark,
                *(
                    partial(append_to_table, routed_df, name, batch_id)
                    for name in OUTPUT_TABLE_COLUMNS
                ),
            )

    return start(files.writeStream.foreachBatch(process_batch), output_dir, every)
