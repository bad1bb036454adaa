import pytest

from deedstat.exceptions import InputError
from deedstat.sources import store
from deedstat.sources.store import StoredTable


def ids(table):
    return sorted(row.id for row in table.read().collect())


def test_replace_and_append(spark, tmp_path):
    table = StoredTable(spark, tmp_path / "a table")
    assert not table.exists()
    with pytest.raises(InputError, match="No table"):
        table.read()
    first_snapshot = table.replace(spark.range(3))
    table.replace(spark.range(2))
    table.append(spark.range(1), batch_id=4)
    assert ids(StoredTable(spark, table.path)) == [0, 0, 1]
    assert (table.version().number, table.version().notes) == (3, {"batch_id": 4})
    assert first_snapshot.count() == 3


def test_rejects_path_with_wildcards(spark, tmp_path):
    with pytest.raises(InputError, match="must not contain"):
        StoredTable(spark, tmp_path / "copy [1]")


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = StoredTable(spark, tmp_path)
    table.replace(spark.range(2))
    with pytest.raises(Exception, match="disk full"):
        table.replace(
            spark.range(99).selectExpr(
                "IF(id = 98, raise_error('disk full'), id) AS id"
            )
        )
    assert ids(table) == [0, 1]


def test_replace_preserves_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    for count in (1, 2):
        StoredTable(spark, tmp_path).replace(spark.range(count))
    assert (tmp_path / "notes.txt").read_text() == "keep me"


def test_reports_unreferenced_folders(spark, tmp_path):
    table = StoredTable(spark, tmp_path)
    df = spark.range(4)
    uncommitted = table.write_folder(df)
    even, odd = table.write_partitions(df.selectExpr("id", "id % 2 AS odd"), "odd")
    table.commit([odd, table.write_folder(spark.range(1))], df.schema)
    assert ids(table) == [0, 1, 3]
    assert set(table.unused_folders()) == {
        f"{tmp_path}/{name}" for name in (uncommitted, even)
    }


def test_reads_latest_version(spark, tmp_path):
    table = StoredTable(spark, tmp_path)
    df = spark.range(1)
    for _ in range(11):
        table.commit([], df.schema)
    assert (table.version().number, table.read().columns, ids(table)) == (
        11,
        ["id"],
        [],
    )


def test_appended_folders_are_retained_until_compaction(spark, tmp_path):
    table = StoredTable(spark, tmp_path)
    for i in range(10):
        table.append(spark.range(i, i + 1, numPartitions=1), batch_id=i)
    assert len(table.version().folders) == 10 and not table.unused_folders()
    table.compact()
    assert len(table.read().inputFiles()) == 1 and len(table.unused_folders()) == 10
    assert (ids(table), table.note("batch_id")) == (list(range(10)), 9)


def test_compact_rejects_partitioned_table(spark, tmp_path):
    table = StoredTable(spark, tmp_path)
    df = spark.range(4)
    table.commit(
        table.write_partitions(df.selectExpr("id", "id % 2 AS odd"), "odd"), df.schema
    )
    with pytest.raises(InputError, match="must stay apart"):
        table.compact()


def test_writes_one_table_per_part_including_empty_parts(spark, tmp_path):
    df = spark.range(3).selectExpr("id", "-id AS other", "IF(id = 0, 'a', 'b') AS part")
    tables = store.write_tables_by_part(
        df, str(tmp_path), {"a": ["id"], "b": ["other"], "c": ["id"]}
    )
    assert [sorted(part_df.collect()) for part_df in tables.values()] == [
        [(0,)],
        [(-2,), (-1,)],
        [],
    ]
