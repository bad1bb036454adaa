"""Exact filters that prune candidate comparisons in large LSH buckets.

If two texts have fractions p and q of their weight on shared shingles, their similarity is at most
``1 / (1/p + 1/q - 1)``, and therefore at most ``min(p, q)``. Both filters rely on this bound and
never miss an edge between clusters. Their input has one row per ``node``, with its cluster
``label`` and ``text``.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deedstat.llm.arrays import group_by_shard, flat, run_starts, split_text_batches
from deedstat.llm.probminhash import Shingles
from deedstat.operators.lookups import salted_join
from deedstat.staging import Measured, checkpoint

SHARD_BYTES = 2**20
_ROUNDING_TOLERANCE = 1e-6


def find_isolated_nodes(
    texts: Measured, threshold: float, shingle_words: int
) -> DataFrame:
    """Return nodes with too much weight on cluster-exclusive shingles to match another cluster.

    This is the cheap first-pass filter: each batch emits a shingle once, for just one of the nodes
    that contain it, so frequent shingles do not cause skew. Exclusive weight may therefore be
    underestimated, but never overestimated.
    """
    num_shards = 1 + texts.size_bytes // SHARD_BYTES

    def shard_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            shingles = Shingles.of(batch["text"], shingle_words)
            nodes, labels = (
                batch[name].to_numpy()[shingles.owners] for name in ("node", "label")
            )
            indices, key_labels = _unique_label_per_key(shingles.hashes, labels)
            node_cols = {"nodes": nodes[indices], "weights": shingles.weights[indices]}
            yield group_by_shard(
                num_shards, shingles.hashes[indices], labels=key_labels, **node_cols
            )

    def sum_exclusive_weights(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        state = dict.fromkeys(
            ["keys", "labels", "nodes", "weights"], np.zeros(0, np.int64)
        )
        for batch in batches:
            state = {
                name: np.append(values, flat(batch[name]))
                for name, values in state.items()
            }
            indices, key_labels = _unique_label_per_key(state["keys"], state["labels"])
            state = {name: values[indices] for name, values in state.items()} | {
                "labels": key_labels
            }
        nodes, node_indices = np.unique(
            state["nodes"][key_labels >= 0], return_inverse=True
        )
        weights = np.bincount(node_indices, state["weights"][key_labels >= 0])
        yield pa.record_batch({"node": nodes, "weight": weights.astype(float)})

    fields = (
        "keys ARRAY<LONG>, labels ARRAY<LONG>, nodes ARRAY<LONG>, weights ARRAY<DOUBLE>"
    )
    sharded = texts.frame.mapInArrow(shard_shingles, f"shard LONG, {fields}")
    partials = sharded.groupBy("shard").applyInArrow(
        sum_exclusive_weights, "node LONG, weight DOUBLE"
    )
    totals = partials.groupBy("node").agg(F.sum("weight").alias("weight"))
    return totals.filter(F.col("weight") > 1 - threshold + _ROUNDING_TOLERANCE).select(
        "node"
    )


def find_prefix_candidates(
    texts: DataFrame, threshold: float, shingle_words: int
) -> DataFrame:
    """Return (``meeting``, ``node``) rows such that any two similar nodes share a candidate group.

    Shingles are ordered by increasing frequency (Bayardo, Ma and Srikant 2007). All overlap between
    two texts lies at or after their first shared shingle, so it must be in the *prefix* of both:
    the shingles at which the remaining weight (``rest``) still meets the threshold. Template
    boilerplate sorts last, so it generates no candidate pairs.

    Texts that share a prefix shingle are grouped under the node with the most remaining weight,
    which becomes the group id (``meeting``). Shingles shared by the same texts usually select the
    same node, which avoids shuffling a text once per shingle.
    """

    def explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            shingles = Shingles.of(batch["text"], shingle_words)
            node_cols = {
                name: batch[name].take(shingles.owners) for name in ("node", "label")
            }
            keys = shingles.hashes.view(np.int64)
            yield pa.record_batch(
                {**node_cols, "shingle": keys, "weight": shingles.weights}
            )

    def filter_cross_cluster(rows: DataFrame, *aggregates: str) -> DataFrame:
        """Keep rows whose shingle occurs in multiple clusters, and add per-shingle aggregates.

        There are nearly as many shingles as rows, so a broadcast join is never worthwhile.
        """
        exprs = map(
            F.expr, [*aggregates, "count(*) AS n", "min(label) < max(label) AS mixed"]
        )
        counts = checkpoint(rows.groupBy("shingle").agg(*exprs).filter("n > 1"))
        mixed = counts.filter("mixed").drop("n").hint("merge")
        return (
            salted_join(rows, mixed, ["shingle"], counts).filter("mixed").drop("mixed")
        )

    shingles = texts.mapInArrow(
        explode_shingles, "node LONG, label LONG, shingle LONG, weight DOUBLE"
    )
    remaining_weight = "round(sum(weight) OVER (PARTITION BY node ORDER BY holders DESC, shingle), 9) AS rest"
    ordered = filter_cross_cluster(shingles, "count(*) AS holders").selectExpr(
        "*", remaining_weight
    )
    prefixes = checkpoint(
        ordered.filter(F.col("rest") > threshold - _ROUNDING_TOLERANCE)
    )
    candidates = filter_cross_cluster(
        prefixes, "max_by(node, (rest, node)) AS meeting", "max(rest) AS most"
    )
    can_match = (
        F.expr("1 / (1 / rest + 1 / most - 1)") > threshold - _ROUNDING_TOLERANCE
    )
    return candidates.filter(can_match).select("meeting", "node").distinct()


def _unique_label_per_key(
    keys: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return one index per distinct key, in key order, and its label (-1 if it has several)."""
    order = np.argsort(keys)
    starts = run_starts(keys[order])
    mins, maxs = (
        ufunc.reduceat(labels[order], starts) for ufunc in (np.minimum, np.maximum)
    )
    return order[starts], np.where(mins == maxs, mins, -1)
