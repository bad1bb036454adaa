"""Small test corpora and related helpers. All texts are synthetic."""

import contextlib
import io
import random

import duckdb
import pyarrow as pa
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows

# Names that the operators use for intermediate or output columns.
CONFLICTING_COLUMNS = "id row digest rank draw label node length start bucket score block ids seeds".split()


def make_text(seed, num_words, vocabulary=5000):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def splitmix64_finalize(key):
    """Apply the SplitMix64 finalizer to a Python integer."""
    key = (key ^ key >> 30) * 0xBF58476D1CE4E5B9 % 2**64
    key = (key ^ key >> 27) * 0x94D049BB133111EB % 2**64
    return key ^ key >> 31


def make_edge_case_rows():
    """Return rows with null, empty, blank, long or non-ASCII text, or null, duplicate or negative ids."""
    return [
        (901, None),
        (902, ""),
        (903, " \t\r\n\x0b\x0c "),
        (904, make_text("long", 60_000)),
        (905, "x" * 20_000),
        (906, "ÉTÉ Été 東京 naïve 😀 A\x00b"),
        (907, "twice the same row"),
        (907, "twice the same row"),
        (907, "another text under that id"),
        (None, "a row without an id"),
        (-908, "Negative ID"),
    ]


def documents(spark, rows, partitions=3):
    """Create a DataFrame from (id, text) rows, with extra columns to expose name collisions."""
    ids, texts = zip(*rows) if rows else ([], [])
    table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    extra_cols = [f"'extra' AS {name}" for name in CONFLICTING_COLUMNS] + [
        "STRING(NULL) AS `odd.name`"
    ]
    return (
        spark.createDataFrame(table)
        .repartition(partitions)
        .selectExpr("*", *extra_cols)
    )


def make_near_duplicate_pairs(num_pairs):
    """Return rows in which each odd id repeats the previous id's text with one word appended."""
    return [
        (n, make_text(n // 2, 100) + " more" * (n % 2)) for n in range(2 * num_pairs)
    ]


def spy_on_broadcasts(monkeypatch):
    """Patch ``F.broadcast`` and return a list that records the row count of each hinted DataFrame."""
    row_counts, broadcast = [], F.broadcast
    monkeypatch.setattr(
        F, "broadcast", lambda df: row_counts.append(df.count()) or broadcast(df)
    )
    return row_counts


def get_query_plan(df):
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain()
    return stdout.getvalue()


def assert_matches_corpus_sql(result, query, data_dir, **extra_tables):
    with duckdb.connect() as conn:
        for name in ("documents", "benchmark", "embeddings", "conversations"):
            conn.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        for name, table in extra_tables.items():
            conn.register(name, table)
        expected = pa.table(conn.sql(query).arrow())
    actual = result.select(expected.schema.names)
    assert result.schema.names[: actual.num_columns] == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(
        *(zip(*table.to_pydict().values()) for table in (actual, expected))
    )
