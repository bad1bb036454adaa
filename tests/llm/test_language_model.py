import math
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from deedstat.llm import language_model, queries, queries_sql
from deedstat.llm.arrays import mix64
from deedstat.llm.language_model import NgramModel, Smoothing, fit_ngram_model
from deedstat.llm.log_bloom import LogBloomConfig
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    assert_matches_corpus_sql,
    documents,
    make_edge_case_rows,
    get_query_plan,
    make_text,
)

ROWS = [
    (number, make_text(number, number, vocabulary=12)) for number in range(60)
] + make_edge_case_rows()
UNSEEN_ROWS = [
    (1000, "w1 never W2 seen w3 w3 w3"),
    (1001, make_text("unseen", 200, vocabulary=15)),
]


def stream(text):
    return [None, *(text or "").encode().lower().split(), None]


def brute_force_scores(training_texts, rows_to_score, order):
    """Yield reference scores computed from exact n-gram counts, quantised to powers of two."""
    counts = Counter(
        tuple(tokens[end - size : end])
        for tokens in map(stream, training_texts)
        for end in range(2, len(tokens) + 1)
        for size in range(1, min(order, end) + 1)
    )
    unigram_counts = [count for ngram, count in counts.items() if len(ngram) == 1]
    total = sum(unigram_counts) + len(unigram_counts) + 1
    smoothing = Smoothing()

    def get_quantised_count(ngram):
        lower_bound = 2 ** (counts[tuple(ngram)].bit_length() - 1)
        return (3 * lower_bound - 1) / 2 if counts[tuple(ngram)] else 0

    for doc_id, text in rows_to_score:
        tokens, score = stream(text), 0
        exact_counts = [counts[(token,)] for token in tokens[1:]]
        for end in range(2, len(tokens) + 1):
            prob = (get_quantised_count(tokens[end - 1 : end]) + 1) / total
            for size in range(2, min(order, end) + 1):
                if context_count := get_quantised_count(tokens[end - size : end - 1]):
                    weight = (
                        smoothing.trust
                        * context_count
                        / (context_count + smoothing.prior)
                    )
                    prob += weight * (
                        get_quantised_count(tokens[end - size : end]) / context_count
                        - prob
                    )
            score += math.log10(prob)
        base_score = sum(math.log10((count + 1) / total) for count in exact_counts)
        yield doc_id, len(exact_counts), sum(map(bool, exact_counts)), sum(
            unigram_counts
        ), base_score, score


def test_bloom_filter_never_underestimates_and_rarely_overestimates():
    bloom = LogBloomConfig()
    keys = mix64(np.arange(1, 100_001, dtype=np.uint64))
    counts = np.random.default_rng(0).zipf(1.7, 50_000)
    content = bloom.build(keys[:50_000], counts)
    levels = bloom.probe(
        keys, content, np.zeros(len(keys), int), np.full(len(keys), len(content))
    )
    errors = levels - np.array(
        [int(count).bit_length() for count in counts] + [0] * 50_000
    )
    assert (
        errors.min() == 0
        and (errors > 0).mean() < 0.012
        and (errors > 1).mean() < 0.0005
    )
    assert bloom.expected_counts(np.arange(4)).tolist() == [0, 1, 2.5, 5.5]


@pytest.mark.parametrize("order", [1, 3])
def test_scores_match_brute_force_with_large_bloom_filter(spark, order):
    model = fit_ngram_model(
        documents(spark, ROWS), order=order, bloom=LogBloomConfig(2, 64, 20)
    )
    expected = brute_force_scores([text for _, text in ROWS], ROWS + UNSEEN_ROWS, order)
    assert_same_rows(
        model.score(documents(spark, ROWS + UNSEEN_ROWS)).collect(), expected
    )


def test_shuffle_and_broadcast_scores_match(spark, monkeypatch):
    monkeypatch.setattr(language_model, "SHARD_TEXT_BYTES", 3000)
    monkeypatch.setattr(language_model, "SLICE_BYTES", 50_000)
    model = fit_ngram_model(documents(spark, ROWS[:60]), order=3)
    docs_df = documents(spark, ROWS + UNSEEN_ROWS)
    broadcast_df = model.score(docs_df)
    monkeypatch.setattr(language_model, "BROADCAST_BYTES", 100)
    shuffled_df = model.score(docs_df)
    assert model.shard_count > 3 and "CoGroups" in get_query_plan(shuffled_df)
    assert "hashpartitioning" not in get_query_plan(broadcast_df)
    assert_same_rows(shuffled_df.collect(), broadcast_df.collect(), tolerance=1e-13)
    assert model.score(documents(spark, [])).collect() == []


def test_score_depends_on_word_order(spark):
    def make_sequential_words(seed):
        start = random.Random(seed).randrange(40)
        return [f"n{(start + step) % 40}" for step in range(60)]

    model = fit_ngram_model(
        documents(spark, [(n, " ".join(make_sequential_words(n))) for n in range(200)])
    )
    words = make_sequential_words("held out")
    rows = [
        (1, " ".join(words)),
        (2, " ".join(random.Random(0).sample(words, len(words)))),
    ]
    ordered, permuted = sorted(model.score(documents(spark, rows)).collect())
    assert ordered.base_score == pytest.approx(permuted.base_score)
    assert (
        ordered.score > ordered.base_score / 3 and permuted.score < permuted.base_score
    )


def test_save_and_load_preserves_scores(spark, tmp_path):
    model = fit_ngram_model(documents(spark, ROWS[:60]))
    docs_df = documents(spark, UNSEEN_ROWS)
    model.save(tmp_path)
    assert_same_rows(
        *(m.score(docs_df).collect() for m in (NgramModel.load(spark, tmp_path), model))
    )


def test_empty_tables(spark):
    model = fit_ngram_model(documents(spark, []))
    assert model.score(documents(spark, [(1, "two words")])).collect() == [
        (1, 3, 0, 0, 0.0, 0.0)
    ]
    assert model.score(documents(spark, [])).collect() == []


def test_corpus_scores_match_sql_and_beat_baseline(spark, register):
    scores = queries.language_model_scores(spark, register).toArrow()
    ids = scores["doc_id"].to_pylist()
    folds = pa.table(
        {"doc_id": ids, "held_out": [zlib.crc32(b"%d" % i) % 7 == 2 for i in ids]}
    )
    assert_matches_corpus_sql(
        scores, queries_sql.BASELINE_SCORES, register, folds=folds
    )
    held_out = scores.to_pandas().query("held_out")
    assert held_out.base_score.sum() < held_out.score.sum() < 0
