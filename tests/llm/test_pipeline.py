"""Tests for the corpus pipeline, using synthetic documents and a made-up toxic word."""

import zlib

import corpus_pipeline
from tests.llm.corpus import (
    documents,
    make_near_duplicate_pairs,
    make_edge_case_rows,
    make_text,
    spy_on_broadcasts,
)

QUESTION = make_text("question", 25)


def write_tables(spark, data_dir, rows, labels):
    documents(spark, rows).write.parquet(f"{data_dir}/documents.parquet")
    for name, table_rows, schema in [
        ("labels", labels, "doc_id LONG, toxic INT"),
        ("benchmark", [(1, QUESTION), (2, None)], "item_id LONG, text STRING"),
    ]:
        spark.createDataFrame(table_rows, schema).write.parquet(
            f"{data_dir}/{name}.parquet"
        )


def test_each_stage_removes_only_its_target_documents(spark, tmp_path):
    labels = [(n, int(n % 5 == 0)) for n in range(200)]
    rows = [(n, make_text(n, 60, 300) + " snarfle" * toxic) for n, toxic in labels]
    rows += [(300, f"{make_text(300, 60, 300)} snarfle")]
    rows += [(301, rows[1][1]), (302, f"{rows[2][1]} more")]
    rows += [
        (303, f"{make_text(303, 60, 300)} {QUESTION}"),
        (304, make_text(5, 60, 300)),
        *make_edge_case_rows(),
    ]
    write_tables(spark, tmp_path, rows, labels)
    pieces = corpus_pipeline.run(spark, str(tmp_path)).filter("start = 0").collect()
    non_toxic_ids = [n for n, toxic in labels if not toxic]
    expected_ids = [*non_toxic_ids, 304, 901, 904, 905, 906, 907, 907, None, -908]
    assert sorted((row.doc_id for row in pieces), key=str) == sorted(
        expected_ids, key=str
    )


def test_toxicity_filter_trains_on_all_labels(spark, tmp_path):
    labels = [(n, int(zlib.crc32(str(n).encode()) % 5 == 0)) for n in range(200)]
    rows = [(n, make_text(n, 60, 300) + " snarfle" * toxic) for n, toxic in labels]
    write_tables(spark, tmp_path, [], labels)
    actual = corpus_pipeline.remove_toxic(
        spark, documents(spark, rows), str(tmp_path)
    ).collect()
    assert sorted(row.doc_id for row in actual) == [
        n for n, toxic in labels if not toxic
    ]


def test_deduplication_does_not_broadcast_buckets(spark, monkeypatch, tmp_path):
    rows = make_near_duplicate_pairs(1000)
    broadcasts = spy_on_broadcasts(monkeypatch)
    deduped_df = corpus_pipeline.remove_near_duplicates(
        spark, documents(spark, rows), str(tmp_path)
    )
    assert sorted(deduped_df.select("doc_id", "text").collect()) == rows[::2]
    assert max(broadcasts) <= len(rows)


def test_empty_corpus_returns_no_pieces(spark, tmp_path):
    write_tables(spark, tmp_path, [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
