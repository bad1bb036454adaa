"""Versioned Parquet tables with atomic commits.

Rows are always written to a new folder under ``<table>/data``. They become visible once a numbered
JSON manifest under ``<table>/_versions`` references that folder. A job that fails midway therefore
leaves the previous version readable, and a rerun creates no duplicates. Files are never overwritten
or deleted. Each table supports one writer at a time.
"""

import json
import uuid
from bisect import bisect_left
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from deedstat.exceptions import InputError
from deedstat.staging import run_concurrently

# Spark treats a path containing any of these characters as a glob pattern.
_WILDCARDS = "*?[]{}"


@dataclass(frozen=True)
class TableVersion:
    """A committed table snapshot. Folder paths are relative; ``notes`` holds writer metadata."""

    number: int
    schema: dict[str, Any]
    folders: list[str]
    notes: dict[str, Any]


class StoredTable:
    """A versioned Parquet table at ``path``, on any file system that Spark can write to."""

    def __init__(self, spark: SparkSession, path: str):
        if set(str(path)) & set(_WILDCARDS):
            raise InputError(f"The path {path} must not contain any of {_WILDCARDS}.")
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._path_class(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return self._latest_number() > 0

    def require_outside(self, input_dir: str) -> None:
        """Raise if the table is under ``input_dir``, where the next run would read it as input."""
        input_path = self._path_class(str(input_dir))
        input_path = (
            input_path.getFileSystem(self._files.getConf())
            .makeQualified(input_path)
            .toString()
        )
        if (
            self._files.makeQualified(self._locate("data"))
            .toString()
            .startswith(f"{input_path}/")
        ):
            raise InputError(
                f"The table {self.path} must lie outside the input {input_dir}."
            )

    def version(self) -> TableVersion:
        """Return the latest committed version."""
        number = self._latest_number()
        if number == 0:
            raise InputError(f"No table has been stored at {self.path}.")
        stream = self._files.open(self._locate(_version_file_path(number)))
        try:
            return TableVersion(**json.loads(bytes(stream.readAllBytes())))
        finally:
            stream.close()

    def note(self, key: str) -> Any:
        """Return the latest version's metadata value, or ``None`` if the key or table is missing."""
        return self.version().notes.get(key) if self.exists() else None

    def read(self, folders: Sequence[str] | None = None) -> DataFrame:
        """Read the latest version, optionally restricted to the given folders."""
        version = self.version()
        schema = StructType.fromJson(version.schema)
        selected_folders = version.folders if folders is None else folders
        paths = (f"{self.path}/{name}" for name in selected_folders)
        return self.spark.read.schema(schema).parquet(*paths, recursiveFileLookup=True)

    def read_partitioned(self, folders: Sequence[str]) -> DataFrame:
        """Read folders with the same partitioning, including the partition column if any."""
        reader = self.spark.read.schema(StructType.fromJson(self.version().schema))
        # Without this option, Spark rejects partitions under multiple base paths.
        reader = reader.option("ignoreInvalidPartitionPaths", True)
        return reader.parquet(*(f"{self.path}/{folder}" for folder in folders))

    def replace(self, rows: DataFrame, **notes: Any) -> DataFrame:
        """Replace the table's contents with ``rows`` and read back the new version."""
        self.commit([self.write_folder(rows)], rows.schema, **notes)
        return self.read()

    def append(self, rows: DataFrame, **notes: Any) -> None:
        """Append ``rows`` as a new data folder, creating the table if it does not exist."""
        folders = self.version().folders if self.exists() else []
        self.commit([*folders, self.write_folder(rows)], rows.schema, **notes)

    def compact(self) -> None:
        """Compact appended folders into one, preserving ``notes`` so a stopped stream can resume."""
        version = self.version()
        if any("=" in folder for folder in version.folders):
            raise InputError(
                f"The folders of {self.path} are partitions, which must stay apart."
            )
        if len(version.folders) > 1:
            self.replace(self.read(version.folders).hint("rebalance"), **version.notes)

    def write_folder(self, rows: DataFrame, partition_by: str | None = None) -> str:
        """Write rows to a new folder, which is invisible to readers until it is committed."""
        folder = _new_data_dir()
        rows.write.parquet(f"{self.path}/{folder}", partitionBy=partition_by)
        return folder

    def adopt(self, staged_path: str) -> list[str]:
        """Move a folder staged by this job into the table. No-op if no rows were written."""
        folder = _new_data_dir()
        source = self._path_class(staged_path)
        if not self._files.exists(source):
            return []
        self._files.mkdirs(self._locate("data"))
        if not self._files.rename(source, self._locate(folder)):
            raise OSError(f"Could not move {staged_path} into {self.path}.")
        return [folder]

    def write_partitions(self, rows: DataFrame, column: str) -> list[str]:
        """Like ``write_folder``, but return one ``<column>=<value>`` folder per partition."""
        return self._matching(self.write_folder(rows, column), f"{column}=*")

    def commit(self, folders: Sequence[str], schema: StructType, **notes: Any) -> None:
        """Commit a new version that consists of exactly the given folders."""
        version = TableVersion(
            self._latest_number() + 1, schema.jsonValue(), list(folders), notes
        )
        temp_path = self._locate(f"_versions/{uuid.uuid4().hex}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(json.dumps(asdict(version)).encode())
        finally:
            stream.close()
        final_path = self._locate(_version_file_path(version.number))
        if self._files.exists(final_path) or not self._files.rename(
            temp_path, final_path
        ):
            raise OSError(f"Could not commit version {version.number} of {self.path}.")

    def unused_folders(self) -> list[str]:
        """List data folders unreferenced by the latest version, for a retention job to remove."""
        referenced = set(self.version().folders)
        referenced_parents = {folder.rpartition("/")[0] for folder in referenced}
        folders = []
        for folder in self._matching("data", "*"):
            folders += (
                self._matching(folder, "*=*")
                if folder in referenced_parents
                else [folder]
            )
        return [
            f"{self.path}/{folder}" for folder in folders if folder not in referenced
        ]

    def _latest_number(self) -> int:
        """Return the latest version number, or 0 if there is none.

        Version numbers are contiguous, so an exponential search avoids listing the directory.
        """

        def is_missing(number: int) -> bool:
            return not self._files.exists(self._locate(_version_file_path(number)))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )

    def _matching(self, folder: str, pattern: str) -> list[str]:
        statuses = self._files.globStatus(self._locate(f"{folder}/{pattern}")) or []
        return [f"{folder}/{status.getPath().getName()}" for status in statuses]

    def _locate(self, relative_path: str) -> Any:
        return self._path_class(f"{self.path}/{relative_path}")


def write_tables(
    spark: SparkSession, folder: str, tables: Mapping[str, DataFrame], **notes: Any
) -> dict[str, DataFrame]:
    """Replace each table at ``<folder>/<name>`` and return the stored DataFrames by name."""
    writes = [
        partial(StoredTable(spark, f"{folder}/{name}").replace, rows, **notes)
        for name, rows in tables.items()
    ]
    return dict(zip(tables, run_concurrently(spark, *writes)))


def write_tables_by_part(
    rows: DataFrame,
    folder: str,
    columns_by_table: Mapping[str, Sequence[str]],
    **notes: Any,
) -> dict[str, DataFrame]:
    """Like ``write_tables``, but in one pass, routing each row to the table named by ``part``."""
    tables = {
        name: StoredTable(rows.sparkSession, f"{folder}/{name}")
        for name in columns_by_table
    }
    staging_dir = f"{folder}/_incoming/{uuid.uuid4().hex}"
    rows.write.partitionBy("part").parquet(staging_dir)
    for name, table in tables.items():
        data_folders = table.adopt(f"{staging_dir}/part={name}")
        table.commit(data_folders, rows.select(*columns_by_table[name]).schema, **notes)
    return {name: table.read() for name, table in tables.items()}


def _version_file_path(number: int) -> str:
    return f"_versions/{number:010d}.json"


def _new_data_dir() -> str:
    return f"data/{uuid.uuid4().hex}"
