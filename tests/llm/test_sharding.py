import json
import math
import zlib
from collections import Counter
from dataclasses import replace

import pyarrow.parquet as pq
import pytest
from xxhash import xxh64_intdigest

from deedstat.llm import queries
from deedstat.llm.sharding import (
    Shard,
    assign_shards,
    build_uniform_tree,
    expand_tree,
    with_shard_location,
    write_shards,
)
from tests.llm.corpus import documents, make_edge_case_rows, get_query_plan

NUM_ROWS = 40_000


def get_shard_assignments(spark, tree):
    return (
        with_shard_location(spark.range(NUM_ROWS), tree, "id")
        .toArrow()["shard"]
        .to_pylist()
    )


def moves(spark, old_tree, new_tree):
    return {
        (a, b)
        for a, b in zip(
            get_shard_assignments(spark, old_tree),
            get_shard_assignments(spark, new_tree),
        )
        if a != b
    }


def assert_contiguous_slots(rows):
    for shard, count in Counter(row.shard for row in rows).items():
        assert sorted(row.slot for row in rows if row.shard == shard) == list(
            range(count)
        )


def test_shard_assignments_match_reference_tree_traversal(spark):
    tree = [replace(shard, weight=shard.number % 5) for shard in build_uniform_tree(14)]
    tree = expand_tree(tree, replace(tree[3], number=14))

    def find_shard(key, shards, depth=2):
        key_hash = xxh64_intdigest(str(key).encode(), 42)
        children = {}
        for shard in shards:
            path = (shard.expansion, shard.region, shard.rack, str(shard.number))
            children.setdefault(path[:depth], []).append(shard)

        def compute_rendezvous_score(path):
            combined_hash = 42
            for part in (key_hash, xxh64_intdigest(json.dumps(path).encode()) >> 1):
                combined_hash = xxh64_intdigest(
                    part.to_bytes(8, "little"), combined_hash
                )
            weight = sum(shard.weight for shard in children[path])
            return (
                -math.log(((combined_hash >> 12) + 0.5) / 2**52) / weight
                if weight
                else math.inf
            )

        subtree = children[min(children, key=compute_rendezvous_score)]
        return subtree[0].number if depth == 4 else find_shard(key, subtree, depth + 1)

    assert get_shard_assignments(spark, tree)[:3000] == [
        find_shard(key, tree) for key in range(3000)
    ]


def test_row_counts_are_proportional_to_shard_weights(spark):
    tree = [replace(shard, weight=shard.number) for shard in build_uniform_tree(7)]
    counts = Counter(get_shard_assignments(spark, tree))
    assert 0 not in counts
    assert max(abs(counts[n] / NUM_ROWS - n / 21) for n in range(7)) < 0.008


@pytest.mark.parametrize("count", [1, 5, 8])
def test_expansion_moves_rows_only_to_new_shard(spark, count):
    tree = build_uniform_tree(count)
    for new_shard in build_uniform_tree(count + 2)[count:]:
        expanded_tree = expand_tree(tree, new_shard)
        assert moves(spark, tree, expanded_tree) == {
            (shard.number, new_shard.number) for shard in tree
        }
        tree = expanded_tree


def test_rebalancing_is_limited_to_reweighted_subtrees(spark):
    tree = build_uniform_tree(12)
    reweighted_tree = [
        replace(tree[0], weight=1.5),
        replace(tree[1], weight=0.5),
        *tree[2:],
    ]
    assert moves(spark, tree, reweighted_tree) == {(1, 0)}
    for source, target in moves(spark, tree, [replace(tree[0], weight=3), *tree[1:]]):
        assert target < (4 if source >= 4 else 2 if source >= 2 else source)
    assert moves(spark, tree, tree[::-1]) == set()


def test_edge_cases_and_hot_key_get_contiguous_slots_regardless_of_partitioning(
    spark, configure
):
    rows = make_edge_case_rows() + [
        (n if n % 3 else 7, f"text {n}") for n in range(900)
    ]
    docs_df = documents(spark, rows).selectExpr("*", "'old' AS Shard", "'old' AS slot")
    assigned_df = assign_shards(docs_df, build_uniform_tree(4))
    assert assigned_df.columns == [
        *docs_df.columns[:-2],
        "region",
        "rack",
        "shard",
        "slot",
    ]
    assigned_rows = assigned_df.collect()
    assert Counter(row[:2] for row in assigned_rows) == Counter(rows)
    assert len({(row.doc_id, row.shard) for row in assigned_rows}) == len(
        {doc_id for doc_id, _ in rows}
    )
    assert_contiguous_slots(assigned_rows)
    configure({"spark.sql.shuffle.partitions": "3"})
    assert Counter(
        assign_shards(docs_df.repartition(5), build_uniform_tree(4)).collect()
    ) == Counter(assigned_rows)


def test_shard_location_needs_no_shuffle_and_empty_input_returns_no_rows(spark):
    assert "Exchange" not in get_query_plan(
        with_shard_location(spark.range(5), build_uniform_tree(8), "id")
    )
    assert assign_shards(documents(spark, []), build_uniform_tree(8)).collect() == []


@pytest.mark.parametrize(
    "tree", [[], build_uniform_tree(1) * 2, [Shard(0, "a", "b", -1.0)]]
)
def test_rejects_invalid_trees(spark, tree):
    with pytest.raises(ValueError):
        with_shard_location(spark.range(1), tree, "id")


def test_output_files_contain_consecutive_slots(spark, tmp_path):
    write_shards(
        assign_shards(spark.range(500), build_uniform_tree(2), "id"),
        str(tmp_path / "out"),
        100,
    )
    files = sorted(tmp_path.glob("out/*/*/shard=1/*/*.parquet"))
    slots = [
        slot
        for file in files
        for slot in pq.ParquetFile(file).read()["slot"].to_pylist()
    ]
    assert len(files) == 3 and slots == list(range(len(slots)))


def test_corpus_sharding_preserves_documents_and_moves_rows_only_to_new_shard(
    spark, register
):
    rows = queries.document_shards(spark, register).collect()
    docs_df = queries.read_corpus(spark, register, "documents")
    texts = dict(docs_df.select("doc_id", "text").collect())
    assert {row.doc_id: (row.size - 1, row.text_crc32) for row in rows} == {
        doc_id: (len(text.encode()), zlib.crc32(text.encode()))
        for doc_id, text in texts.items()
    }
    assert_contiguous_slots(rows)
    assert {row.grown_shard for row in rows if row.grown_shard != row.shard} == {8}
