"""Compute connected components of arbitrarily large graphs using only joins and aggregations."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deedstat.operators.lookups import join_lookup_narrow
from deedstat.staging import Measured, measure


def connected_components(raw_edges: DataFrame) -> Measured:
    """Label each node with the smallest node in its component, given (``node``, ``label``) edges.

    Those root nodes are omitted from the output. In each iteration, a node takes its smallest
    neighbour as its parent and shortcuts to its grandparent, and its other edges are moved to the
    parents (Liu and Tarjan 2019). Path lengths halve with every iteration, and no step collects all
    of a node's neighbours in one task.
    """
    edges = _canonicalize_edges(raw_edges, F.col("node"), F.col("label"))
    while edges.rows:
        agg_exprs = F.min("label").alias("parent"), F.count("*").alias("n")
        parents = measure(edges.frame.groupBy("node").agg(*agg_exprs))
        grandparents = parents.project("node AS label", "parent AS grandparent")
        joined = join_lookup_narrow(edges.frame, grandparents, ["label"])
        if (
            parents.rows == edges.rows
            and not joined.filter("grandparent IS NOT NULL").count()
        ):
            break
        edges = _canonicalize_edges(
            join_lookup_narrow(
                joined, parents.project("node", "parent"), ["node"], parents.frame
            ),
            F.expr("IF(label = parent, node, parent)"),
            F.coalesce("grandparent", "label"),
        )
    return edges


def _canonicalize_edges(edges: DataFrame, src: Column, dst: Column) -> Measured:
    pairs = edges.select(
        F.greatest(src, dst).alias("node"), F.least(src, dst).alias("label")
    )
    return measure(pairs.filter("node > label").distinct())
