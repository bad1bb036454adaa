"""Materialize intermediate results to shared storage so that they survive executor failures.

All data is written under the directory configured by ``spark.checkpoint.dir``.
"""

import os
import queue
import threading
import uuid
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace
from functools import cached_property
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from deedstat.functions.text import quoted

CHECKPOINT_DIR_CONFIG_KEY = "spark.checkpoint.dir"
SCRATCH_DIR_ENV_VAR = "DEEDSTAT_SCRATCH_DIR"
_OBSERVATION_TIMEOUT_SECONDS = 3
_OBSERVATION_THREAD_NAME = "observation-waiter"
_MAX_OBSERVATION_THREADS = 16
_WORD_BYTES = 8
_ROW_OVERHEAD_BYTES = 32
_MIN_ROWS_PER_TASK = 5000
_MIN_TASKS_FOR_SHUFFLE = 4


def get_shared_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors.

    The directory must be configured unless the session is local. Local sessions fall back to the
    ``DEEDSTAT_SCRATCH_DIR`` environment variable, then to a subdirectory of the warehouse.
    """
    sc = spark.sparkContext
    shared_dir = (
        spark.conf.get(CHECKPOINT_DIR_CONFIG_KEY, None) or sc.getCheckpointDir()
    )
    if shared_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_CONFIG_KEY} to a folder that all executors share."
            )
        warehouse_dir = spark.conf.get("spark.sql.warehouse.dir")
        shared_dir = os.environ.get(SCRATCH_DIR_ENV_VAR, f"{warehouse_dir}/_scratch")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared directory, for jobs without an output directory."""
    return f"{get_shared_dir(spark)}/{label}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize ``df`` and truncate its lineage."""
    get_shared_dir(df.sparkSession)
    checkpointed_df = df.checkpoint()
    # Checkpointing loses the single-partition guarantee; restore it to avoid a needless shuffle.
    return (
        checkpointed_df.coalesce(1)
        if checkpointed_df.rdd.getNumPartitions() == 1
        else checkpointed_df
    )


def materialize_as_parquet(df: DataFrame, label: str) -> DataFrame:
    """Like ``checkpoint``, but write Parquet so that large tables benefit from column pruning."""
    path = new_scratch_path(df.sparkSession, label)
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


@dataclass(frozen=True)
class Measured:
    """A materialized DataFrame with bounds on its row count and in-memory size."""

    frame: DataFrame
    rows: int
    size_bytes: int

    def project(self, *expressions: str) -> "Measured":
        """Select or rename columns, preserving the row count and size bounds."""
        return replace(self, frame=self.frame.selectExpr(*expressions))

    @cached_property
    def constants(self) -> list[Column]:
        """The values of a single-row DataFrame as literal columns, or nulls if it is empty."""
        values, *extra_rows = self.frame.take(2) or [[None] * len(self.frame.columns)]
        if extra_rows:
            raise ValueError("A table of several rows needs keys to be looked up by.")
        return [
            F.lit(value).cast(field.dataType).alias(field.name)
            for value, field in zip(values, self.frame.schema)
        ]


def measure(df: DataFrame) -> Measured:
    """Checkpoint ``df`` and collect its row count and estimated size in the same job."""
    observation = Observation()
    metric_exprs = (
        "count(1) AS rows",
        f"coalesce(sum({_row_size_sql(df.schema)}), 0) AS size",
    )
    checkpointed_df = checkpoint(df.observe(observation, *map(F.expr, metric_exprs)))
    metrics = (
        _wait_for_observation(observation)
        or checkpointed_df.selectExpr(*metric_exprs).first()
    )
    return Measured(checkpointed_df, metrics["rows"], metrics["size"])


def spread(df: DataFrame, fan_out: int = 1) -> DataFrame:
    """Checkpoint a small but compute-heavy DataFrame, repartitioning for parallelism if needed.

    Adaptive query execution sizes partitions by bytes alone and would use only one or two tasks.
    ``fan_out`` is the number of rows that each input row will produce downstream.
    """
    measured = measure(df)
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = min(parallelism, measured.rows * fan_out // _MIN_ROWS_PER_TASK)
    if num_partitions < max(
        _MIN_TASKS_FOR_SHUFFLE, 2 * measured.frame.rdd.getNumPartitions()
    ):
        return measured.frame
    return checkpoint(measured.frame.repartition(num_partitions))


def aggregate_and_measure(
    df: DataFrame, group_cols: Sequence[str], *aggregates: Column
) -> Measured:
    """Aggregate and ``measure`` the result. A global aggregate is one row and needs no checkpoint."""
    aggregated_df = df.groupBy(*group_cols).agg(*aggregates)
    if group_cols:
        return measure(aggregated_df)
    arrow_table = aggregated_df.toArrow()
    return Measured(
        df.sparkSession.createDataFrame(arrow_table, aggregated_df.schema),
        1,
        arrow_table.nbytes,
    )


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run the Spark jobs of independent steps concurrently and return their results in order."""
    with ThreadPoolExecutor(max_workers=max(len(steps), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]


def _wait_for_observation(observation: Observation) -> dict[str, Any] | None:
    """Return the observed metrics, or ``None`` on timeout or if too many threads are waiting.

    Metrics arrive as a listener event, which a busy cluster may delay or drop. A thread waiting
    for a dropped event cannot be cancelled, so the number of waiting threads is capped.
    """
    if (
        sum(thread.name == _OBSERVATION_THREAD_NAME for thread in threading.enumerate())
        >= _MAX_OBSERVATION_THREADS
    ):
        return None
    result_queue = queue.SimpleQueue()
    threading.Thread(
        target=lambda: result_queue.put(observation.get),
        name=_OBSERVATION_THREAD_NAME,
        daemon=True,
    ).start()
    try:
        return result_queue.get(timeout=_OBSERVATION_TIMEOUT_SECONDS)
    except queue.Empty:
        return None


def _row_size_sql(schema: StructType) -> str:
    """Build SQL estimating the byte size of a row of scalars, strings, binary, arrays and structs."""
    field_sizes = (
        _value_size_sql(quoted(field.name), field.dataType) for field in schema
    )
    return " + ".join([f"{_ROW_OVERHEAD_BYTES}L", *field_sizes])


def _value_size_sql(expr: str, data_type: DataType) -> str:
    if isinstance(data_type, (StringType, BinaryType)):
        payload_size = f"octet_length({expr})"
    elif isinstance(data_type, StructType):
        payload_size = " + ".join(
            _value_size_sql(f"{expr}.{quoted(f.name)}", f.dataType) for f in data_type
        )
    elif not isinstance(data_type, ArrayType):
        return str(_WORD_BYTES)
    elif (element_size := _value_size_sql("_each", data_type.elementType)).isdigit():
        payload_size = f"array_size({expr}) * {element_size}L"
    else:
        payload_size = f"aggregate({expr}, 0L, (_sum, _each) -> _sum + {element_size})"
    return f"{_WORD_BYTES} + coalesce({payload_size}, 0)"
