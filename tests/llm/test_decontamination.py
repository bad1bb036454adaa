import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from deedstat.llm import queries, queries_sql
from deedstat.llm.decontamination import drop_contaminated, find_contamination, winnow
from deedstat.llm.words import ALPHANUMERIC, split_words
from deedstat.operators import lookups
from tests.llm.corpus import (
    assert_matches_corpus_sql,
    documents,
    make_edge_case_rows,
    make_text,
)

QUESTION_WORDS = make_text("question", 30).split()
BENCHMARK_ITEMS = [
    (2, " ".join(QUESTION_WORDS)),
    (10, " ".join(QUESTION_WORDS[15:]).upper()),
    (10, "the same"),
    (3, "東京 naïve"),
    (4, "la " * 40),
    (5, make_text("seven", 7)),
    (None, "without an ID"),
    (6, None),
    (7, " ... "),
    *((20 + n, make_text(n, 14, vocabulary=2)) for n in range(4)),
]
ROWS = [
    *((n, f"before {', '.join(QUESTION_WORDS[n : n + 10])}; after") for n in range(21)),
    (30, " ".join(QUESTION_WORDS[:9])),
    (31, " ".join(QUESTION_WORDS[9:18])),
    (
        32,
        " ".join(
            [*QUESTION_WORDS[:12], "gap", *QUESTION_WORDS[13:], *QUESTION_WORDS[:10]]
        ),
    ),
    (33, "la " * 9),
    (34, "la-" * 500),
    (35, f"{make_text('filler', 30_000)} {make_text('seven', 7)}"),
    *((40 + n, make_text(f"binary {n}", 150, vocabulary=2)) for n in range(20)),
    *make_edge_case_rows(),
]


def benchmark(spark, items):
    return spark.createDataFrame(items, "item_id LONG, text STRING").selectExpr(
        "*", "1 AS item"
    )


def brute_force_contamination(rows, items):
    def tokenize(text):
        return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())

    ngram_index = defaultdict(set)
    for item_id, words in (
        (item_id, tokenize(text)) for item_id, text in items if tokenize(text)
    ):
        for start in range(max(len(words) - 9, 1)):
            ngram_index[tuple(words[start : start + 10])].add(item_id)
    for doc_id, text in rows:
        words = tokenize(text)
        matched_positions = set()
        matched_ids = set()
        for size in set(map(len, ngram_index)):
            for start in range(len(words) - size + 1):
                if item_ids := ngram_index.get(tuple(words[start : start + size])):
                    matched_positions |= set(range(start, start + size))
                    matched_ids |= item_ids - {None}
        sorted_ids = tuple(sorted(map(str, matched_ids)))
        yield doc_id, len(words), len(matched_positions), bool(
            matched_positions
        ), sorted_ids, *sorted(matched_positions)


def test_winnowing_selects_one_third_of_ngrams():
    words = split_words(pa.array([make_text(1, 30_000)]), ALPHANUMERIC)
    positions, _ = winnow(words, words.remaining >= 10, 10, 6)
    assert (
        len(positions) == pytest.approx(10_000, rel=0.03)
        and max(positions[1:] - positions[:-1]) == 5
    )


@pytest.mark.parametrize(
    "gram, broadcast_bytes", [(6, lookups.BROADCAST_BYTES), (2, 0), (10, 0)]
)
def test_find_contamination_matches_brute_force(
    spark, monkeypatch, gram, broadcast_bytes
):
    monkeypatch.setattr(lookups, "BROADCAST_BYTES", broadcast_bytes)
    monkeypatch.setattr(lookups, "ROWS_PER_SALT", 100)
    result = find_contamination(
        documents(spark, ROWS), benchmark(spark, BENCHMARK_ITEMS), gram=gram
    )
    actual = [
        (
            *row[:4],
            tuple(row["items"]),
            *(position for span in row.spans for position in range(*span)),
        )
        for row in result.collect()
    ]
    assert Counter(actual) == Counter(brute_force_contamination(ROWS, BENCHMARK_ITEMS))


def test_drop_contaminated_keeps_only_clean_rows(spark):
    docs = documents(spark, ROWS)
    clean_df = drop_contaminated(docs, benchmark(spark, BENCHMARK_ITEMS))
    expected = [
        row
        for row, result in zip(ROWS, brute_force_contamination(ROWS, BENCHMARK_ITEMS))
        if not result[3]
    ]
    assert clean_df.dtypes == docs.dtypes
    assert Counter(row[:2] for row in clean_df.collect()) == Counter(expected)


def test_handles_empty_corpus_or_benchmark(spark):
    assert (
        find_contamination(
            documents(spark, []), benchmark(spark, BENCHMARK_ITEMS)
        ).collect()
        == []
    )
    result = find_contamination(documents(spark, [(1, "a b")]), benchmark(spark, []))
    assert result.collect() == [(1, 2, 0, False, [], [])]


def test_corpus_contamination_matches_reference_sql(spark, register):
    actual = queries.benchmark_contamination(spark, register).toArrow()
    assert any(actual["contaminated"].to_pylist())
    assert_matches_corpus_sql(actual, queries_sql.BENCHMARK_CONTAMINATION, register)
