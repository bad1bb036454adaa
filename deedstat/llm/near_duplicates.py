"""Near-duplicate document clustering with ProbMinHash, LSH banding and exact verification.

Identical texts are first deduplicated into a single *node*. Nodes whose signatures match in a band
share a bucket, and two nodes in a bucket are linked if their exact similarity meets the threshold.
Bucket sizes are not capped, but the pairs within a bucket are never materialized:

1. Compare each node with any text that is the pivot (shortest text) of several of its buckets.
   This clusters most duplicates in linear time.
2. In buckets that still span multiple clusters, prune nodes with too much weight on shingles unique
   to their cluster. This eliminates texts that only share a passage.
3. Compare the remaining nodes only if they share one of their rarest shingles, skipping pairs
   within the same large cluster. This avoids comparing pages that only share a template.

Comparisons run in tiles of bounded size, which return only the edges that merge two clusters.

Buckets, labels and candidate groups grow with the corpus, so they use shuffle joins unless they are
tiny. A larger table is broadcast only when that avoids shuffling the text of the whole corpus.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deedstat.llm.arrays import to_list_array, split_text_batches
from deedstat.llm.components import connected_components
from deedstat.llm.frames import (
    nest_row,
    column,
    text_digest,
    inner_join_lookup,
    numbered,
    text_or_empty,
    unnest_row,
)
from deedstat.llm.prefix_filter import find_isolated_nodes, find_prefix_candidates
from deedstat.llm.probminhash import Shingles, band_keys
from deedstat.operators.lookups import (
    join_lookup,
    join_lookup_narrow,
    broadcast_if_tiny,
)
from deedstat.staging import Measured, checkpoint, measure

# A tile holds two blocks of text. A minimum size per text also bounds the texts per block.
BLOCK_BYTES = 2**20
LEAST_TEXT_BYTES = 2**12
SEATS_PER_TASK = 64
TILES_PER_TASK = 4
# Pairs that share fewer buckets rarely meet the threshold and are left to the cheaper filters.
PROMISING_BUCKETS = 3
COPIES_PER_TASK = 1000


@dataclass(frozen=True)
class Likeness:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    With the defaults, a pair at the threshold shares a bucket with probability 0.99994.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_size: int = 6

    @classmethod
    def at(
        cls, threshold: float, shingle_words: int = 5, registers: int = 192
    ) -> "Likeness":
        """Choose the largest band size that gives at least 99.9% recall for pairs at ``threshold``.

        With five-word shingles, a threshold of 0.8 tolerates about 2% changed words, and a
        threshold of 0.5 about 8%.
        """
        for size in range(registers, 0, -1):
            if (
                0 < threshold <= 1
                and (1 - threshold**size) ** (registers // size) <= 0.001
            ):
                return cls(threshold, shingle_words, registers // size, size)
        raise ValueError(
            f"{registers} registers cannot find pairs at a similarity of {threshold}."
        )


def find_duplicate_clusters(
    docs: DataFrame,
    config: Likeness = Likeness(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Cluster documents into connected components of near duplicates.

    Shingles are n-grams of whitespace-delimited words, with A to Z lowercased, weighted by their
    frequency in the full, untruncated text. Returns one row per input row: the id, ``class_id``
    (the cluster's minimum id) and ``class_size`` (its row count).

    A text with too few words is a single shingle, so null, empty and blank texts form one cluster.
    Repeated rows are treated like any other duplicates. Clustering depends only on the text: a null
    id is passed through and becomes the ``class_id`` only if the cluster has no other id, and rows
    that share an id may be in different clusters. Other columns are ignored, and empty input
    returns no rows.
    """
    ids = docs.select(column(id_col).alias("id"), text_digest(text_col))
    clusters = _build_clusters(docs, config, id_col, text_col)
    clustered = join_lookup_narrow(ids, clusters, ["digest"], clusters.frame)
    return clustered.select(
        F.col("id").alias(id_col),
        F.coalesce("class_id", "id").alias("class_id"),
        F.coalesce("class_size", F.lit(1)).alias("class_size"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    config: Likeness = Likeness(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep exactly one row per cluster, the one with the minimum id, preserving all columns.

    Ties on id are broken by the smallest text digest. Remaining ties are broken by the sort order
    of the row cast to a string.
    """
    rows = nest_row(docs, column(id_col).alias("id"), text_digest(text_col))
    clustered = join_lookup(
        rows, _build_clusters(docs, config, id_col, text_col), ["digest"]
    )
    candidates = clustered.filter("leads AND id <=> class_id").groupBy("digest")
    canonical = candidates.agg(F.expr("min_by(row, STRING(row)) AS row"))
    return unnest_row(
        clustered.filter("leads IS NULL").select("digest", "row").union(canonical)
    )


def _build_clusters(
    docs: DataFrame, config: Likeness, id_col: str, text_col: str
) -> Measured:
    """Return the cluster id and size for each distinct text in a multi-row cluster.

    ``leads`` flags the cluster's canonical text, and ``n`` is the number of rows with each text.
    """
    rows = docs.select(
        column(id_col).alias("id"), text_digest(text_col), text_or_empty(text_col)
    )
    nodes = _build_nodes(rows, config)
    members = _bucket_members(nodes)
    needed = measure(
        nodes.select("node", "digest").join(members.hint("merge"), "node", "semi")
    )
    texts = checkpoint(
        inner_join_lookup(rows.drop("id"), needed, ["digest"]).dropDuplicates(["node"])
    )

    labels = connected_components(
        _compare_candidates(_assign_pivot_sides(members), texts, config)
    )
    remaining = checkpoint(_with_cluster_labels(_drop_compared_pivots(members), labels))
    filter_args = config.threshold, config.shingle_words
    if (unresolved := _find_unresolved_nodes(remaining, texts)).rows:
        isolated = broadcast_if_tiny(
            measure(find_isolated_nodes(unresolved, *filter_args))
        )
        unresolved = _find_unresolved_nodes(
            remaining.join(isolated, "node", "anti"),
            _select_unresolved_texts(unresolved),
        )
    if unresolved.rows:
        repartitioned = unresolved.frame.repartition(
            _choose_task_count(unresolved), "node"
        )
        candidates = find_prefix_candidates(repartitioned, *filter_args).join(
            unresolved.frame.drop("text"), "node"
        )
        edges = _compare_candidates(
            _assign_candidate_sides(candidates),
            _select_unresolved_texts(unresolved),
            config,
        )
        labels = connected_components(labels.frame.union(edges))

    labeled = checkpoint(_with_cluster_labels(nodes.drop("bands"), labels))
    canonical = F.min(F.struct(F.isnull("id"), "id", "digest")).alias("first")
    sizes = F.sum("copies").alias("class_size"), F.count("*").alias("n")
    clusters = measure(
        labeled.groupBy("label").agg(canonical, *sizes).filter("class_size > 1")
    )
    clustered = join_lookup_narrow(labeled, clusters, ["label"], clusters.frame).filter(
        "class_size > 1"
    )
    columns = [
        "digest",
        "first.id AS class_id",
        "class_size",
        "digest = first.digest AS leads",
    ]
    return measure(clustered.selectExpr(*columns, "copies AS n"))


def _build_nodes(rows: DataFrame, config: Likeness) -> DataFrame:
    """Return one row per distinct text with its LSH band keys, without shuffling the text."""

    def compute_bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches, max_rows=256):
            shingles = Shingles.of(batch["text"], config.shingle_words)
            signatures = shingles.signatures(config.bands * config.band_size)
            keys = band_keys(signatures, config.bands)
            bands = to_list_array(
                keys.ravel(), np.arange(len(batch) + 1) * config.bands
            )
            yield batch.drop_columns("text").append_column("bands", bands)

    sized = rows.withColumn("bytes", F.octet_length("text"))
    schema = (
        sized.drop("text").withColumn("bands", F.lit(None).cast("ARRAY<LONG>")).schema
    )
    grouped = sized.mapInArrow(compute_bands, schema).groupBy("digest", "bytes")
    aggs = (
        F.min("id").alias("id"),
        F.count("*").alias("copies"),
        F.first("bands").alias("bands"),
    )
    return numbered(grouped.agg(*aggs), "node").frame


def _bucket_members(nodes: DataFrame) -> DataFrame:
    """Return the members of multi-node buckets, with each bucket's shortest text as ``pivot``.

    ``meets`` flags whether the member is compared with the pivot in the first pass.
    """
    load = F.expr(f"least(greatest(bytes, {LEAST_TEXT_BYTES}), {BLOCK_BYTES}) AS load")
    length = (F.col("bytes") + F.hash("digest") / 2**32).alias("length")
    members = nodes.select("node", load, length, F.explode("bands").alias("band"))
    aggs = "min_by(node, length) AS pivot", "min(load) AS pivot_load", "count(*) AS n"
    buckets = measure(members.groupBy("band").agg(*map(F.expr, aggs)).filter("n > 1"))
    should_compare = (
        f"count(*) OVER (PARTITION BY node, pivot) >= {PROMISING_BUCKETS} AS meets"
    )
    joined = join_lookup_narrow(
        members.drop("length"), buckets, ["band"], buckets.frame
    ).filter("n > 1")
    return checkpoint(joined.drop("n").selectExpr("*", should_compare))


def _drop_compared_pivots(members: DataFrame) -> DataFrame:
    """Drop each bucket's pivot if it has already been compared with every other member."""
    non_pivots = members.filter("node <> pivot")
    pending_pivots = (
        non_pivots.filter("NOT meets").select("band", "pivot", "pivot_load").distinct()
    )
    return non_pivots.select("band", "node", "load").union(pending_pivots)


def _with_cluster_labels(rows: DataFrame, labels: Measured) -> DataFrame:
    """Add each node's cluster as ``label``.

    A node has at most one row per band, so the join key is not skewed.
    """
    joined = rows.join(broadcast_if_tiny(labels), "node", "left")
    return joined.withColumn("label", F.coalesce("label", "node"))


def _find_unresolved_nodes(members: DataFrame, texts: DataFrame) -> Measured:
    """Return the nodes in buckets that span multiple clusters, with their labels and texts."""
    mixed = (
        members.groupBy("band")
        .agg(F.expr("min(label) < max(label) AS mixed"))
        .filter("mixed")
    )
    unresolved = join_lookup_narrow(members, measure(mixed), ["band"]).filter("mixed")
    nodes = measure(unresolved.select("node", "label", "load").distinct())
    return measure(texts.join(broadcast_if_tiny(nodes), "node"))


def _select_unresolved_texts(unresolved: Measured) -> DataFrame:
    """Select the texts of unresolved nodes, the only ones that later steps can still need."""
    return unresolved.frame.drop("label", "load")


def _assign_pivot_sides(members: DataFrame) -> DataFrame:
    """Assign each pivot to one side of a comparison and its candidates to the opposite side."""
    candidates = members.filter("meets AND node <> pivot")
    pivots = candidates.select("pivot", "pivot", "pivot_load")
    assignments = candidates.select("pivot", "node", "load").union(pivots).distinct()
    sides = [
        "xxhash64(pivot, node = pivot) AS side",
        "xxhash64(pivot, node <> pivot) AS facing",
    ]
    return assignments.selectExpr("node", "node AS label", "load", *sides)


def _assign_candidate_sides(candidates: DataFrame) -> DataFrame:
    """Assign each node a side in each of its candidate groups, paired with every side in the group.

    A cluster larger than a quarter of a block gets its own side, which needs no self-comparison.
    """
    is_large = (F.sum("load") > BLOCK_BYTES / 4).alias("large")
    candidates = checkpoint(candidates)
    join_keys = ["meeting", "label"]
    clusters = measure(
        candidates.groupBy(*join_keys).agg(is_large, F.count("*").alias("n"))
    )
    side = F.expr("IF(large, xxhash64(meeting, label), xxhash64(meeting))")
    with_side = join_lookup_narrow(
        candidates, clusters, join_keys, clusters.frame
    ).withColumn("side", side)
    group_sides = measure(
        clusters.frame.select("meeting", side.alias("facing")).distinct()
    )
    assignments = join_lookup_narrow(with_side, group_sides, ["meeting"]).filter(
        "side <> facing OR NOT large"
    )
    return assignments.select("node", "label", "load", "side", "facing")


def _compare_candidates(
    assignments: DataFrame, texts: DataFrame, config: Likeness
) -> DataFrame:
    """Compare the texts on opposite sides, block by block, and return the new edges."""

    def find_edges(tile: pa.Table) -> pa.Table:
        labels = tile["label"].to_numpy()
        merged = Shingles.of(tile["text"], config.shingle_words).merge(
            labels, config.threshold
        )
        return pa.table(
            {"node": labels[merged != labels], "label": merged[merged != labels]}
        )

    assignments = measure(assignments)
    side_cols = ["side", "facing"]
    joined = join_lookup_narrow(
        assignments.frame, _block_counts(assignments.frame), side_cols
    ).join(texts, "node")
    block = F.xxhash64(*side_cols, F.pmod(F.xxhash64("digest"), F.col("blocks")))
    other_block = F.xxhash64(*side_cols[::-1], "faced")
    tile = F.xxhash64(
        F.least(block, other_block), F.greatest(block, other_block)
    ).alias("tile")
    # A tile compares all its texts, so a block paired with another needs no tile of its own.
    needed = (block != other_block) | (F.col("blocks_faced") == 1)
    tiles = (
        _replicate_per_opposite_block(joined)
        .filter(needed)
        .select(tile, "label", "text")
    )
    grouped = tiles.repartition(_choose_task_count(assignments), "tile").groupBy("tile")
    return grouped.applyInArrow(find_edges, "node LONG, label LONG")


def _block_counts(assignments: DataFrame) -> Measured:
    """Compute the number of ``blocks`` for each side and for its opposite side.

    Blocks are full size unless that would produce too few tiles to balance the load across tasks,
    or the opposite side is cheap to replicate.
    """
    pair_keys = "least(side, facing) AS one", "greatest(side, facing) AS other"
    loads = (
        "sum(IF(side <= facing, load, 0)) AS a",
        "sum(IF(side >= facing, load, 0)) AS b",
    )
    pairs = measure(
        assignments.groupBy(*map(F.expr, pair_keys)).agg(*map(F.expr, loads))
    )
    total_cost = (
        pairs.frame.selectExpr("sum(DOUBLE(a) * b / IF(one = other, 2, 1))").first()[0]
        or 0
    )
    target_bytes = math.sqrt(
        total_cost / TILES_PER_TASK / _get_shuffle_partitions(assignments)
    )

    def block_count_sql(load: str, opposite_load: str) -> str:
        size = f"greatest(least(4 * {opposite_load}, {min(target_bytes, BLOCK_BYTES)}D), {BLOCK_BYTES / 8}D)"
        return f"ceil({load} / {size})"

    a = block_count_sql("a", "b")
    b = block_count_sql("b", "a")
    directions = f"array_distinct(array(array(one, other, {a}, {b}), array(other, one, {b}, {a})))"
    names = ("side", "facing", "blocks", "blocks_faced")
    sides = pairs.frame.selectExpr(f"explode({directions}) AS way")
    columns = (F.col("way")[index].alias(name) for index, name in enumerate(names))
    return Measured(sides.select(*columns), 2 * pairs.rows, 2 * pairs.size_bytes)


def _choose_task_count(rows: Measured) -> int:
    """Choose a task count for small but expensive rows, which AQE would coalesce into one task."""
    return min(1 + rows.rows // SEATS_PER_TASK, _get_shuffle_partitions(rows.frame))


def _get_shuffle_partitions(frame: DataFrame) -> int:
    return int(frame.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _replicate_per_opposite_block(df: DataFrame) -> DataFrame:
    """Replicate each text once per opposite block, spreading large fan-outs across tasks."""
    chunks = df.selectExpr(
        "*", f"explode(sequence(0, blocks_faced - 1, {COPIES_PER_TASK})) run"
    )
    high_fanout = F.col("blocks_faced") > COPIES_PER_TASK
    balanced = chunks.filter(~high_fanout).union(
        chunks.filter(high_fanout).repartition("node", "run")
    )
    last_block = f"least(run + {COPIES_PER_TASK}, blocks_faced) - 1"
    return balanced.selectExpr("*", f"explode(sequence(run, {last_block})) AS faced")
