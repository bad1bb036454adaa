"""Shared streaming utilities: the filings source, triggers, checkpoints and idempotent sinks.

Every job takes an ``output_dir`` for its tables and checkpoint, and a trigger interval, ``every``.
With an interval such as ``"1 minute"`` the job keeps running; with ``None`` it processes all
available data and stops. Restarted with the same directory, it resumes from its checkpoint.
"""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from deedstat.sources.delivery import MAX_FILE_AGE
from deedstat.sources.register import SCHEMAS
from deedstat.sources.store import StoredTable

FILES_PER_BATCH = 1000


def stream_filings(
    spark: SparkSession, input_dir: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Read a stream of filings from the Parquet files that arrive in ``input_dir``."""
    reader = spark.readStream.schema(SCHEMAS["sale_feed"]).option(
        "maxFileAge", MAX_FILE_AGE
    )
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(str(input_dir))


def deduplicate_stream(stream: DataFrame, key: str) -> DataFrame:
    """Deduplicate ``stream`` by ``key``, no matter how late the duplicates arrive.

    Spark's streaming deduplication has no map-side combine, so a hot key would send all its rows
    to one task. Duplicates within each Arrow batch are therefore dropped before the shuffle.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(pc.index_in(batch[key].unique(), batch[key]))

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates([key])


def start(
    writer: DataStreamWriter, output_dir: str, every: str | None
) -> StreamingQuery:
    """Start a streaming query, storing its checkpoint with its tables to keep them in sync."""
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return writer.trigger(**trigger).start(
        checkpointLocation=f"{output_dir}/_checkpoint"
    )


def opened(df: DataFrame, path: str) -> StoredTable:
    """Get or create the table at ``path``.

    A new table is created empty with the schema of ``df``, so it is readable before the first batch.
    """
    table = StoredTable(df.sparkSession, path)
    if not table.exists():
        table.commit([], df.schema)
    return table


def start_aggregate_sink(
    aggregated_df: DataFrame, output_dir: str, table_name: str, every: str | None
) -> StreamingQuery:
    """Overwrite a table with the complete result of a small streaming aggregate after each batch."""
    table = opened(aggregated_df, f"{output_dir}/{table_name}")

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.replace(batch_df, batch_id=batch_id)

    writer = aggregated_df.writeStream.outputMode("complete").foreachBatch(write_batch)
    return start(writer, output_dir, every)


def is_batch_committed(table: StoredTable, batch_id: int) -> bool:
    """Check whether the batch is already committed; Spark replays the last one after a failure."""
    last_batch_id = table.note("batch_id")
    return last_batch_id is not None and last_batch_id >= batch_id
