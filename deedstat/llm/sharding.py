"""Shard assignment by weighted rendezvous hashing over a tree of regions, racks and shards.

At each level, every child gets an exponentially distributed score from a hash of the row key and
its own name, divided by its weight. The lowest score is selected (straw buckets, Weil et al. 2006).
Each child therefore receives rows in proportion to its weight, and its score is independent of its
siblings. When weights change, a row can only leave a subtree that lost weight or enter one that
gained weight.

Shards added later form separate subtrees, even within existing racks (sub-clusters, Honicky and
Miller 2004). An expansion therefore moves rows only to the new shards, never between existing ones.
"""

import json
import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass, replace

import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deedstat.llm.frames import nest_row, column, row_hash, unnest_row, with_hash_rank

LEVELS = ("region", "rack", "shard")
_LEVEL_SCHEMA = (
    "ARRAY<ARRAY<STRUCT<node: INT, name: STRING, seed: LONG, weight: DOUBLE>>>"
)


@dataclass(frozen=True)
class Shard:
    """A tree leaf. Rack and region weights are sums of shard weights; weight 0 drains a shard."""

    number: int
    region: str
    rack: str
    weight: float = 1.0
    expansion: int = 0


def build_uniform_tree(
    num_shards: int, shards_per_rack: int = 2, racks_per_region: int = 2
) -> list[Shard]:
    """Build ``num_shards`` equally weighted shards, filling racks and regions in order."""
    racks = [shard_id // shards_per_rack for shard_id in range(num_shards)]
    return [
        Shard(shard_id, f"region-{rack // racks_per_region}", f"rack-{rack}")
        for shard_id, rack in enumerate(racks)
    ]


def expand_tree(tree: Sequence[Shard], *new_shards: Shard) -> list[Shard]:
    """Return the tree with ``new_shards`` added, which take rows evenly from existing shards."""
    expansion = 1 + max((shard.expansion for shard in tree), default=-1)
    return [*tree, *(replace(shard, expansion=expansion) for shard in new_shards)]


def with_shard_location(
    df: DataFrame, tree: Sequence[Shard], key_col: str = "doc_id"
) -> DataFrame:
    """Add or replace the ``region``, ``rack`` and ``shard`` columns without a shuffle.

    Placement depends only on the tree and the key, cast to a string. Rows with equal keys share a
    shard, and null is treated like any other key.
    """
    return unnest_row(_traverse_tree(nest_row(df, _hash_key(key_col)), tree), *LEVELS)


def assign_shards(
    df: DataFrame, tree: Sequence[Shard], key_col: str = "doc_id"
) -> DataFrame:
    """Add the ``with_shard_location`` columns and ``slot``, the row's index within its shard.

    Slots are consecutive from 0, in hash order. Ties between equal keys are broken by the other
    columns, and duplicate rows each get their own slot. Text is not inspected, so null, empty and
    long texts are treated alike. Empty input returns no rows.
    """
    assigned = _traverse_tree(
        nest_row(df, _hash_key(key_col), row_hash(df).alias("tiebreak")), tree
    )
    ranked = with_hash_rank(assigned, ["shard"], "draw", "tiebreak")
    return unnest_row(ranked.withColumnRenamed("rank", "slot"), *LEVELS, "slot")


def write_shards(
    assigned: DataFrame, output_dir: str, rows_per_file: int = 100_000
) -> None:
    """Write each shard to a new directory as sorted Parquet files of consecutive slots."""
    with_slot_range = assigned.withColumn(
        "slot_range", F.expr(f"slot DIV {rows_per_file}")
    )
    partition_cols = [*LEVELS, "slot_range"]
    ordered = with_slot_range.repartition(*partition_cols).sortWithinPartitions(
        *partition_cols, "slot"
    )
    ordered.write.partitionBy(*partition_cols).parquet(output_dir)


def _hash_key(key_col: str) -> Column:
    return F.xxhash64(column(key_col).cast("string")).alias("draw")


def _traverse_tree(df: DataFrame, tree: Sequence[Shard]) -> DataFrame:
    """Route each row to a shard, scoring only the children along its path, not every shard."""
    parent = F.lit(0)
    for level, children_by_parent in zip(LEVELS, _build_tree_levels(tree)):
        children = F.from_json(F.lit(json.dumps(children_by_parent)), _LEVEL_SCHEMA)[
            parent
        ]
        df = df.withColumn(level, F.array_min(F.transform(children, _rendezvous_score)))
        parent = F.col(level)["node"]
    with_names = df.withColumns({level: F.col(level)["name"] for level in LEVELS})
    return with_names.withColumn("shard", F.col("shard").cast("int"))


def _rendezvous_score(child: Column) -> Column:
    uniform = (
        F.shiftrightunsigned(F.xxhash64("draw", child["seed"]), 12) + 0.5
    ) / 2**52
    score = -F.log(uniform) / child["weight"]
    return F.struct(
        score.alias("wait"), child["name"].alias("name"), child["node"].alias("node")
    )


def _build_tree_levels(tree: Sequence[Shard]) -> list[list[list[dict]]]:
    """Return each level's nodes, grouped by the zero-based index of their parent."""
    if len({shard.number for shard in tree}) < len(tree):
        raise ValueError("Shard numbers must be distinct.")
    if not all(0 <= shard.weight < math.inf for shard in tree) or not any(
        s.weight for s in tree
    ):
        raise ValueError(
            "Shard weights must be finite and not negative, and one must be positive."
        )
    levels, parents = [], {(shard.expansion,): 0 for shard in tree}
    for depth in range(1, len(LEVELS) + 1):
        weights = defaultdict(list)
        for shard in tree:
            if shard.weight:
                path = (shard.expansion, shard.region, shard.rack, str(shard.number))
                weights[path[: 1 + depth]].append(shard.weight)
        children_by_parent = [[] for _ in parents]
        for node, (path, shard_weights) in enumerate(weights.items()):
            seed = xxhash.xxh64_intdigest(json.dumps(path).encode()) >> 1
            child = {
                "node": node,
                "name": path[-1],
                "seed": seed,
                "weight": math.fsum(shard_weights),
            }
            children_by_parent[parents[path[:-1]]].append(child)
        levels.append(children_by_parent)
        parents = {path: node for node, path in enumerate(weights)}
    return levels
