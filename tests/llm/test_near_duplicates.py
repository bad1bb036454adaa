import itertools
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from deedstat.llm import near_duplicates, queries
from deedstat.llm.components import connected_components
from deedstat.llm.near_duplicates import (
    Likeness,
    drop_near_duplicates,
    find_duplicate_clusters,
)
from deedstat.llm.prefix_filter import find_prefix_candidates
from deedstat.llm.probminhash import Shingles
from deedstat.operators import lookups
from tests.llm.corpus import (
    documents,
    make_near_duplicate_pairs,
    make_edge_case_rows,
    make_text,
    spy_on_broadcasts,
)


def count_shingles(text):
    words = (text or "").encode().lower().split()
    return Counter(tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)))


def similarity(left, right):
    """Compute the probability Jaccard similarity directly from its definition."""
    keys = list(left.keys() | right.keys())
    x, y = (np.array([counts[key] for key in keys]) for counts in (left, right))
    return sum(1 / np.maximum(x / x[i], y / y[i]).sum() for i in np.flatnonzero(x * y))


def brute_force_clusters(rows, threshold=0.8):
    counts, labels = [count_shingles(text) for _, text in rows], list(range(len(rows)))
    for a, b in itertools.combinations(range(len(rows)), 2):
        is_candidate = labels[a] != labels[b] and not counts[a].keys().isdisjoint(
            counts[b].keys()
        )
        if is_candidate and similarity(counts[a], counts[b]) >= threshold - 1e-9:
            labels = [labels[a] if label == labels[b] else label for label in labels]
    for (doc_id, _), label in zip(rows, labels):
        member_ids = [
            key for (key, _), other_label in zip(rows, labels) if other_label == label
        ]
        yield doc_id, min(
            (key for key in member_ids if key is not None), default=None
        ), len(member_ids)


def apply_random_edits(text, seed, num_edits):
    words, rng = text.split(), random.Random(seed)
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"edit{rng.random()}"
    return " ".join(words)


def make_template_pages(num_pages, num_slots, num_choices):
    """Generate pages from one template, filling its slots from a small shared vocabulary."""
    rng = random.Random(0)
    parts = [make_text(f"part {slot}", 12) for slot in range(num_slots)]
    return [
        " ".join(f"{p} v{rng.randrange(num_choices)}" for p in parts)
        for _ in range(num_pages)
    ]


def make_adversarial_rows():
    """Generate borderline duplicates, a transitive chain, and pairs among texts sharing boilerplate."""
    original = make_text("a", 200)
    boilerplate = make_text("b", 80)
    words = make_text("c", 400).split()
    texts = [original] * 3 + [
        apply_random_edits(original, n, 1 + n % 7) for n in range(60)
    ]
    texts += [" ".join(words[start : start + 150]) for start in range(0, 250, 12)]
    texts += [f"{boilerplate} {make_text(n // 2, 12 + n // 2)} {n}" for n in range(80)]
    texts += [" ".join(words[:24]), " ".join(words[:29]), " ".join(words[300:324])]
    texts += [" ".join(words[300:330]), f"{original} {'spam ' * 200}", original.upper()]
    texts += make_template_pages(40, 6, 3)
    random.Random(0).shuffle(texts)
    return list(enumerate(texts)) + make_edge_case_rows()


def test_signature_match_rate_approximates_similarity():
    base = make_text(1, 120)
    texts = [
        base,
        apply_random_edits(base, 1, 4),
        f"{base} {'la ' * 90}",
        f"{make_text(2, 50)} {'la ' * 30}",
        "hi",
    ]
    shingles = Shingles.of(pa.array(texts), 5)
    signatures = shingles.signatures(4096)
    for a, b in itertools.combinations(range(len(texts)), 2):
        expected = similarity(count_shingles(texts[a]), count_shingles(texts[b]))
        assert shingles.similarity(a, b) == pytest.approx(expected)
        assert (signatures[a] == signatures[b]).mean() == pytest.approx(
            expected, abs=0.025
        )
    assert (
        Shingles.of(pa.array(texts[2:3]), 5).signatures(4096) == signatures[2]
    ).all()


def test_connected_components_of_chain_and_star_graphs(spark):
    chain = random.Random(0).sample(range(100), 100)
    edges = [
        *itertools.pairwise(chain),
        *((500, leaf) for leaf in range(200, 501)),
        (7, 7),
    ]
    result_df = connected_components(
        spark.createDataFrame(edges, "node LONG, label LONG")
    ).frame
    expected = [(node, 0) for node in range(1, 100)] + [
        (node, 200) for node in range(201, 501)
    ]
    assert sorted(result_df.collect()) == expected


@pytest.mark.parametrize("block_bytes", [near_duplicates.BLOCK_BYTES, 6000])
def test_clusters_match_brute_force_regardless_of_block_size(
    spark, monkeypatch, block_bytes
):
    monkeypatch.setattr(near_duplicates, "BLOCK_BYTES", block_bytes)
    monkeypatch.setattr(near_duplicates, "COPIES_PER_TASK", 4)
    rows = make_adversarial_rows()
    actual = find_duplicate_clusters(documents(spark, rows)).collect()
    assert Counter(map(tuple, actual)) == Counter(brute_force_clusters(rows))


def test_buckets_are_not_broadcast_with_many_near_duplicates(spark, monkeypatch):
    rows = make_near_duplicate_pairs(1000)
    broadcasts = spy_on_broadcasts(monkeypatch)
    actual = find_duplicate_clusters(documents(spark, rows)).collect()
    assert sorted(actual) == [(n, n - n % 2, 2) for n, _ in rows]
    assert max(broadcasts) <= len(rows)


def test_clusters_match_brute_force_with_salted_shuffle_lookups(spark, monkeypatch):
    monkeypatch.setattr(lookups, "TINY_BYTES", 0)
    monkeypatch.setattr(lookups, "ROWS_PER_SALT", 2)
    rows = make_adversarial_rows()
    actual = find_duplicate_clusters(documents(spark, rows)).collect()
    assert Counter(map(tuple, actual)) == Counter(brute_force_clusters(rows))


def test_prefix_filter_keeps_all_matches_and_prunes_most_pairs(spark):
    texts = make_template_pages(300, 7, 12)
    texts += [
        apply_random_edits(text, n, 1 + n % 2) + " la" * (n % 9)
        for n, text in enumerate(texts[:60])
    ]
    rows = [(n, n, text) for n, text in enumerate(texts)]
    nodes_df = spark.createDataFrame(rows, "node LONG, label LONG, text STRING")
    buckets_df = (
        find_prefix_candidates(nodes_df, 0.8, 5)
        .groupBy("meeting")
        .agg({"node": "collect_list"})
    )
    candidates = {
        pair
        for _, ids in buckets_df.collect()
        for pair in itertools.combinations(sorted(ids), 2)
    }
    shingles = Shingles.of(pa.array(texts), 5)
    pairs = list(itertools.combinations(range(360), 2))
    matches = {pair for pair in pairs if shingles.similarity(*pair) >= 0.8 - 1e-9}
    assert (
        len(matches) > 20 and matches <= candidates and len(candidates) < len(pairs) / 4
    )


def test_lsh_bands_for_lower_threshold_detect_heavier_edits(spark):
    assert Likeness.at(0.8) == Likeness()
    originals = [make_text(n, 200) for n in range(40)]
    rows = list(
        enumerate(
            originals
            + [apply_random_edits(text, n, n) for n, text in enumerate(originals)]
        )
    )
    actual = sorted(
        find_duplicate_clusters(documents(spark, rows), Likeness.at(0.5)).collect()
    )
    assert actual == list(brute_force_clusters(rows, 0.5))
    assert all(row.class_size == 2 for row in actual[:13])


def test_ties_on_id_and_text_are_broken_by_other_columns(spark):
    rows = [(1, "the same text", {"source": source}) for source in "dbace"]
    docs_df = spark.createDataFrame(
        rows, "doc_id LONG, text STRING, row MAP<STRING, STRING>"
    )
    assert drop_near_duplicates(docs_df).collect() == [rows[2]]


def test_keeps_one_row_per_cluster_and_preserves_schema(spark):
    text = make_text(1, 100)
    rows = [
        (None, text),
        (5, text),
        (3, apply_random_edits(text, 1, 1)),
        (4, text),
        (6, make_text(2, 100)),
    ]
    docs_df = documents(spark, rows + make_edge_case_rows())
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    expected_ids = [3, 6, 901, 904, 905, 906, 907, 907, None, -908]
    assert Counter(row.doc_id for row in deduped_df.collect()) == Counter(expected_ids)


def test_empty_table_returns_no_clusters(spark):
    assert find_duplicate_clusters(documents(spark, [])).collect() == []


def test_corpus_clusters_match_brute_force(spark, small_register):
    docs_df = queries.read_corpus(spark, small_register, "documents").select(
        "doc_id", "text"
    )
    actual = queries.near_duplicate_classes(spark, small_register).collect()
    assert sorted(actual) == sorted(
        row[:2] for row in brute_force_clusters(docs_df.collect())
    )
