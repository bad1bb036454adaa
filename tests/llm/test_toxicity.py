"""Toxicity model tests. The labelled texts and the placeholder insults and group names are synthetic."""

import itertools
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash

from deedstat.llm import factorization, queries
from deedstat.llm.factorization import FactorizationMachine, SparseRows, TrainingConfig
from deedstat.llm.toxicity import ToxicityModel, fit_toxicity_model, with_labels
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    make_text,
    splitmix64_finalize,
)


def examples(spark, rows):
    return spark.createDataFrame(rows, "text STRING, toxic INT")


def compute_accuracy(model, labelled_df):
    return np.mean(
        [(row.score >= 0.5) == row.toxic for row in model.score(labelled_df).collect()]
    )


def make_toxicity_rows(count):
    labels = [int(n % 5 == 0) for n in range(count)]
    return [
        (make_text(n, 30, 300) + " Snarfle!" * toxic, toxic)
        for n, toxic in enumerate(labels)
    ]


def test_margin_matches_explicit_pairwise_sum():
    weights = np.random.default_rng(0).normal(0, 0.3, (6, 4))
    features = [0, 2, 3, 5]
    pairwise_sum = sum(
        weights[i, 1:] @ weights[j, 1:] for i, j in itertools.combinations(features, 2)
    )
    margins = np.array(
        [0.25, 0.25 - 0.1 * 3 + weights[features, 0].sum() + pairwise_sum]
    )
    rows = SparseRows(np.ones(4, int), np.array(features), np.array([0, 3]))
    actual = FactorizationMachine(0.25, weights, 0.1).probabilities(rows)
    assert actual == pytest.approx(1 / (1 + np.exp(-margins)))


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    rows = SparseRows(*np.nonzero(rng.random((20, 5)) < 0.5), rng.random(20))
    labels = rng.integers(2, size=20)
    values = rng.random(2 + 5 * 3) / 2

    def build_model(params):
        return FactorizationMachine(params[0], params[2:].reshape(5, 3), params[1])

    def loss(params):
        return -np.log(
            np.abs(1 - labels - build_model(params).probabilities(rows))
        ).sum()

    expected = [
        (loss(values + step) - loss(values - step)) / 2e-6 for step in np.eye(17) * 1e-6
    ]
    assert build_model(values).gradient(rows, labels) == pytest.approx(
        expected, rel=1e-5
    )


def test_scores_match_reference_implementation(spark):
    def extract_terms(text):
        words = re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())
        stems = [
            splitmix64_finalize(int.from_bytes(word[:n], "little"))
            for word in words
            for n in (5, 7)
        ]
        return {
            key >> 33 for key in [*map(xxhash.xxh3_64_intdigest, words), *stems]
        }, len(words)

    selected = sorted(extract_terms("rotten martians twice été")[0])
    weights = np.random.default_rng(0).random((len(selected) + 40, 3)) / 12
    weights[::3] = 0

    def compute_expected_score(text):
        terms, word_count = extract_terms(text)
        features = {
            selected.index(t) if t in selected else len(selected) + t % 40
            for t in terms
        }
        margin = (
            -1 - 0.2 * math.sqrt(word_count) / 10 + sum(weights[i, 0] for i in features)
        )
        for i, j in itertools.combinations(features, 2):
            margin += weights[i, 1:] @ weights[j, 1:]
        return 1 / (1 + math.exp(-margin))

    model = ToxicityModel(np.array(selected), FactorizationMachine(-1, weights, 0.2))
    rows = [
        (1, "ROTTEN, rotten Martian-invaders!"),
        (2, make_text(2, 2001, 9)),
        *make_edge_case_rows(),
    ]
    for row in model.score(documents(spark, rows)).collect():
        assert row.score == pytest.approx(compute_expected_score(row.text))


def test_learns_interactions_that_linear_model_cannot(spark):
    """Each word is toxic about one subject and harmless about the other."""
    phrases = ["rotten martians", "green apples", "rotten apples", "green martians"]
    rows = [
        (f"{make_text(n, 20, 200)} {phrases[n % 4]}", int(n % 4 < 2))
        for n in range(1600)
    ]
    train_df = examples(spark, rows[:1200])
    holdout_df = examples(spark, rows[1200:])
    assert compute_accuracy(fit_toxicity_model(train_df), holdout_df) > 0.98
    assert (
        compute_accuracy(
            fit_toxicity_model(train_df, training=TrainingConfig(factors=0)), holdout_df
        )
        < 0.7
    )


def test_factors_generalize_to_unseen_pairs(spark):
    """Each word has 20 numbered variants; only the 400 holdout rows pair variants with the same number."""
    phrases = ["rotten martians", "green apples", "rotten apples", "green martians"]
    rng, rows = random.Random(0), []
    for n in range(3400):
        variants = rng.sample(range(20), 2) if n < 3000 else [n // 4 % 20] * 2
        pair = (
            f"{variant}{word}"
            for variant, word in zip(variants, phrases[n % 4].split())
        )
        rows.append((" ".join([make_text(n, 20, 200), *pair]), int(n % 4 < 2)))
    assert (
        compute_accuracy(
            fit_toxicity_model(examples(spark, rows[:3000])),
            examples(spark, rows[3000:]),
        )
        > 0.98
    )


def test_learns_interactions_between_unselected_terms(spark):
    """Filler texts contain all the most frequent terms and, by chance, all the most predictive ones."""
    phrases = ["rotten martians", "green apples", "rotten apples", "green martians"]
    rows = [
        (f"{make_text(n, 20, 200)} {phrases[n % 4]}", int(n % 4 < 2))
        for n in range(1600)
    ]
    frequent_terms = " ".join(f"c{n}" for n in range(600))
    filler_rows = [(f"{frequent_terms} {make_text(-n, 20)}", n % 2) for n in range(700)]
    model = fit_toxicity_model(examples(spark, rows[:1200] + filler_rows))
    assert compute_accuracy(model, examples(spark, rows[1200:])) > 0.98


def test_detects_toxic_pair_at_any_position_in_long_text(spark):
    phrases = ["rotten martians", "rotten", "martians", ""]
    rows = [
        (f"{make_text(n, 20, 200)} {phrases[n % 4]}", int(n % 4 == 0))
        for n in range(1200)
    ]
    long_texts = [
        (
            "w1 " * offset + phrase + " w1" * (size - offset - 2),
            int(phrase == phrases[0]),
        )
        for size, offset in [
            (4000, 0),
            (4000, 999),
            (4000, 1999),
            (4000, 3998),
            (6000, 3999),
        ]
        for phrase in phrases
    ]
    model = fit_toxicity_model(examples(spark, rows))
    assert compute_accuracy(model, examples(spark, long_texts)) == 1

    def score_distant_pair(second_word):
        """Score a pair 500 words apart in increasingly long texts of mostly unseen words."""
        texts = [
            (
                f"rotten {make_text(1, 499, 10**5)} {second_word} {make_text(2, size - 501, 10**5)}",
                0,
            )
            for size in (501, 1999, 2000, 2001, 20_000)
        ]
        return [row.score for row in model.score(examples(spark, texts)).collect()]

    assert (
        min(score_distant_pair("martians")) > 0.97
        and max(score_distant_pair("apples")) < 0.03
    )


def test_fits_dense_sample_in_mini_batches(spark, monkeypatch):
    monkeypatch.setattr(factorization, "FEATURES_PER_STEP", 5000)
    near_duplicates = [(f"{make_text('rant', 100)} {n}", 1) for n in range(300)]
    model = fit_toxicity_model(
        examples(spark, make_toxicity_rows(600) + near_duplicates)
    )
    assert (
        compute_accuracy(
            model, examples(spark, make_toxicity_rows(900)[600:] + near_duplicates[:9])
        )
        == 1
    )


def test_edge_case_rows_are_scored_on_full_text(spark):
    noisy_rows = [(None, 0), ("", 0), ("snarfle", None), ("snarfle", 7)]
    noisy_rows += [("wrongly labelled", 1)] * 200
    model = fit_toxicity_model(
        examples(spark, make_toxicity_rows(600) + noisy_rows), max_sample_rows=400
    )
    rows = [*make_edge_case_rows(), (1, f"{make_text('calm', 50_000, 300)} SNARFLES")]
    docs_df = documents(spark, rows)
    scores = {row.doc_id: row.score for row in model.score(docs_df).collect()}
    assert 0 < scores[901] == scores[902] == scores[903] < 0.5 < scores[1] <= 1
    non_toxic_df = model.drop_toxic(docs_df)
    assert non_toxic_df.dtypes == docs_df.dtypes
    assert Counter(row[:2] for row in non_toxic_df.collect()) == Counter(rows[:-1])
    assert model.score(documents(spark, [])).collect() == []


def test_model_is_independent_of_partitioning_and_round_trips(spark, tmp_path):
    model_a, model_b = (
        fit_toxicity_model(examples(spark, make_toxicity_rows(100)).repartition(n))
        for n in (1, 4)
    )
    model_b.save(spark, tmp_path)
    loaded = ToxicityModel.load(spark, tmp_path)
    assert (
        model_a.terms == loaded.terms
    ).all() and model_a.machine.bias == loaded.machine.bias
    assert (model_a.machine.weights == loaded.machine.weights).all()


@pytest.mark.parametrize(
    "rows", [[], [("calm", 0)], [(None, 0), ("", 0), ("a", 0), ("b", 1)]]
)
def test_drops_nothing_when_training_data_is_insufficient(spark, rows):
    assert (
        fit_toxicity_model(examples(spark, rows))
        .drop_toxic(documents(spark, [(1, "a")]))
        .count()
        == 1
    )


def test_labels_are_joined_once_per_document(spark):
    labels_df = spark.createDataFrame(
        [(1, 0), (1, 1), (2, None), (None, 1)], "doc_id LONG, toxic INT"
    )
    labelled_df = with_labels(
        documents(spark, [(1, "a"), (2, "b"), (3, "c"), (None, "d")]), labels_df
    )
    assert labelled_df.select("text", "toxic").collect() == [("a", 1)]


def test_holdout_accuracy_on_corpus(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels_df = queries.read_corpus(spark, data_dir, "labels")
    holdout_df = (
        queries.toxicity_scores(spark, data_dir)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    confusion_matrix = Counter(
        (row.toxic, row.predicted) for row in holdout_df.collect()
    )
    assert confusion_matrix[1, 1] > 0.85 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )
    assert confusion_matrix[0, 1] < 0.01 * confusion_matrix[0, 0]
