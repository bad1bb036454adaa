"""A merge-on-read table of each sale's current version, maintained by upserting filings.

The filing with the greatest ``filed_at``, then ``filing_id``, replaces the whole record, regardless
of arrival order. A version that is not clean is stored with a null price as a tombstone. It hides
the sale and prevents a late-arriving older filing from restoring it.

A merge writes only the changed versions to a new delta folder, so writes scale with batch size, not
table size. Readers apply the deltas to the base folder; ``compact`` persists the result.

Every folder is range-partitioned and sorted by ``row_id``. A batch looks up the versions it
supersedes with a semi join, which lets Spark prune the partitions that the batch does not affect.
"""

from functools import reduce
from itertools import pairwise
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deedstat.exceptions import InputError
from deedstat.operators.lookups import broadcast_if_small
from deedstat.plans.cleaning import IS_CLEAN, SOURCE_COLUMNS, clean_sales, with_price
from deedstat.sources.register import read_table
from deedstat.sources.store import StoredTable
from deedstat.staging import Measured, new_scratch_path, measure

IDS_PER_RANGE = 2_000_000
# Range numbers wrap at this limit so that sparse ids do not each get their own partition.
_RANGES = 4096
_RANGE = "id_range"
# Structs compare field by field, so the extract's null filing fields sort before any real filing.
_VERSION = f"struct(filed_at, filing_id, {', '.join(SOURCE_COLUMNS)})"


class SalesLedger:
    """A merge-on-read table of sale versions stored at ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = StoredTable(spark, path)

    def is_ledger(self) -> bool:
        """Return whether the table at this path has the expected ledger columns."""
        return self.table.read([]).columns == [
            "row_id",
            "filed_at",
            "filing_id",
            *SOURCE_COLUMNS,
        ]

    def open_with(self, sales: DataFrame) -> None:
        """Initialize the ledger from clean sales with unique ids, unless it already exists."""
        if not self.table.exists():
            null_filing_exprs = (
                "CAST(NULL AS TIMESTAMP_NTZ) AS filed_at",
                "bigint(NULL) AS filing_id",
            )
            versions = sales.selectExpr("row_id", *null_filing_exprs, *SOURCE_COLUMNS)
            self.table.commit([self._write_sorted(versions)], versions.schema)

    def merge(self, filings: DataFrame) -> int:
        """Idempotently upsert a batch of filings and return the number of changed sales."""
        changes = self.changes(filings)
        if changes.rows:
            self.record(changes.frame)
        return changes.rows

    def changes(self, filings: DataFrame) -> Measured:
        """Return the ``old`` (if any) and ``new`` version of each ``row_id`` the filings change."""
        affected_ids = measure(filings.select("row_id").distinct())
        return _compute_changes(self.versions_of(affected_ids), filings)

    def versions_of(self, row_ids: Measured) -> DataFrame:
        """Read all stored versions of the ids in at most two scans, regardless of merge count."""
        # Dynamic partition pruning needs a filter on the other join side, even an always-true one.
        lookup_ids = _with_range_partition(broadcast_if_small(row_ids)).filter(
            F.col(_RANGE) >= 0
        )
        base_folder, *delta_folders = self.table.version().folders
        matches = []
        for stored in map(
            self.table.read_partitioned, filter(None, [[base_folder], delta_folders])
        ):
            # An empty or unpartitioned folder has no range column.
            join_keys = [name for name in lookup_ids.columns if name in stored.columns]
            matches.append(stored.join(lookup_ids, join_keys, "semi").drop(_RANGE))
        return reduce(lambda acc, df: acc.unionByName(df), matches)

    def record(self, changes: DataFrame, **metadata: Any) -> None:
        """Commit the result of ``changes`` as a new delta folder."""
        versions = changes.select("row_id", "new.*")
        folders = [*self.table.version().folders, self._write_sorted(versions)]
        self.table.commit(folders, versions.schema, **metadata)

    def sales(self) -> DataFrame:
        """Return sales whose current version is clean. ``filing_id`` is null for extract rows."""
        current = self._current().filter("sale_price IS NOT NULL")
        return current.select("row_id", *SOURCE_COLUMNS, "filing_id")

    def compact(self) -> None:
        """Rewrite the ledger as a single base folder so that reads no longer need a join."""
        if not self.is_ledger():
            raise InputError(f"The table at {self.table.path} is not a ledger.")
        current = self._current()
        metadata = self.table.version().notes
        self.table.commit([self._write_sorted(current)], current.schema, **metadata)

    def _write_sorted(self, versions: DataFrame) -> str:
        return self.table.write_folder(
            _with_range_partition(versions).sort(_RANGE, "row_id"), _RANGE
        )

    def _current(self) -> DataFrame:
        base_folder, *delta_folders = self.table.version().folders
        base = self.table.read([base_folder])
        if not delta_folders:
            return base
        deltas = self.table.read(delta_folders)
        unchanged = base.join(deltas.select("row_id"), "row_id", "left_anti")
        return unchanged.unionByName(_get_latest_versions(deltas))


def merge_sale_filings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, batches: int = 3
) -> DataFrame:
    """Store the clean extract, upsert the feed in batches by period, and return the sales."""
    ledger = SalesLedger(
        spark, f"{output_dir or new_scratch_path(spark, 'merge')}/ledger"
    )
    ledger.open_with(clean_sales(spark, data_dir))
    for filings in _split_by_filing_period(
        read_table(spark, data_dir, "sale_feed"), batches
    ):
        ledger.merge(filings)
    return ledger.sales()


def _with_range_partition(rows: DataFrame) -> DataFrame:
    partition_expr = F.expr(
        f"int(pmod(coalesce(row_id, 0) DIV {IDS_PER_RANGE}, {_RANGES}))"
    )
    return rows.withColumn(_RANGE, partition_expr)


def _compute_changes(stored: DataFrame, filings: DataFrame) -> Measured:
    price_expr = f"IF({IS_CLEAN}, sale_price, NULL) AS sale_price"
    incoming = with_price(filings).selectExpr("* EXCEPT (sale_price)", price_expr)
    return measure(
        stored.selectExpr("row_id", f"{_VERSION} AS old", "NULL AS new")
        .union(incoming.selectExpr("row_id", "NULL", _VERSION))
        .groupBy("row_id")
        .agg(F.expr("max(old) AS old"), F.expr("max(new) AS new"))
        .filter(
            "old IS NULL OR (new.filed_at, new.filing_id) > (old.filed_at, old.filing_id)"
        )
    )


def _get_latest_versions(versions: DataFrame) -> DataFrame:
    latest = versions.groupBy("row_id").agg(F.expr(f"max({_VERSION}) AS latest"))
    return latest.select("row_id", "latest.*")


def _split_by_filing_period(filings: DataFrame, count: int) -> list[DataFrame]:
    """Split the filings into ``count`` batches covering equal-length filing date ranges."""
    min_date, max_date = filings.selectExpr(
        "to_date(min(filed_at))", "to_date(max(filed_at))"
    ).first()
    if min_date is None:
        return []
    cutoffs = [min_date + (max_date - min_date) * i / count for i in range(1, count)]
    predicates = [
        "false",
        *(f"filed_at < TIMESTAMP_NTZ '{cutoff}'" for cutoff in cutoffs),
        "true",
    ]
    return [
        filings.filter(f"NOT {before_start} AND {before_end}")
        for before_start, before_end in pairwise(predicates)
    ]
