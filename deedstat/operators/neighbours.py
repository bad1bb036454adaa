"""Per-group k-nearest-neighbour search on one integer column, without a pairwise join.

Rows with the same value are first pruned to the top k on the map side. The neighbours of a value
are then among the k values before and after it, so a single sort finds them. To handle skew, each
group is split into value ranges that are sorted separately. Only values that may have closer
neighbours outside their range are shuffled again, to join the boundary rows of adjacent ranges.
A task therefore holds at most ``RANGE_WIDTH`` values, or a short summary of each range.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deedstat.functions.text import quoted
from deedstat.operators.lookups import join_lookup
from deedstat.staging import checkpoint, measure

RANGE_WIDTH = 2**14
# Sentinel for null values, farther from every 32-bit value than any other 32-bit value is.
_UNKNOWN = 2**40


def with_nearest(
    query_df: DataFrame,
    candidate_df: DataFrame,
    keys: Sequence[str],
    value: Column,
    item: Column,
    count: int,
) -> DataFrame:
    """Add ``nearest``: the ``item`` of the ``count`` candidates closest in ``value``, in order.

    Only rows with equal ``keys`` are compared, using null-safe equality. ``value`` must be a
    32-bit integer in both tables. If it is null on either side, the distance is unknown and ranks
    last. Ties are broken by the smallest ``item``. Rows with no match get an empty array.
    """
    position = F.coalesce(value.cast("int").cast("long"), F.lit(_UNKNOWN))
    key_columns = {"_group": F.struct(*map(quoted, keys)), "_place": position}
    candidates = candidate_df.withColumns(key_columns).select(
        *key_columns, item.alias("_item")
    )
    top_candidates = _smallest_items_per_group(candidates, list(key_columns), count)
    queries = query_df.withColumns(key_columns)

    query_positions = queries.select(*key_columns).filter(f"_place <> {_UNKNOWN}")
    points = checkpoint(_nearest_within_ranges(query_positions, top_candidates, count))
    # Each range is now in one partition, so at most ``count`` of its items reach the shuffle.
    group_items = _smallest_items_per_group(
        points.select("_group", F.inline("items")), ["_group"], count
    )
    null_neighbours = group_items.selectExpr(
        "_group", f"{_UNKNOWN}L", "sort_array(items._item)"
    )
    neighbours = measure(_nearest_to_query_points(points, count).union(null_neighbours))
    joined = join_lookup(queries, neighbours, list(key_columns)).drop(*key_columns)
    return joined.withColumn("nearest", F.coalesce("nearest", F.array()))


def _smallest_items_per_group(
    candidates: DataFrame, by: Sequence[str], count: int
) -> DataFrame:
    """Collect the ``count`` smallest items per group.

    Spark also applies the ``row_number`` limit before the shuffle, which mitigates key skew.
    """
    rank = F.row_number().over(Window.partitionBy(*by).orderBy("_item"))
    items = F.collect_list(F.struct("_place", "_item")).alias("items")
    return (
        candidates.withColumn("rank", rank)
        .filter(F.col("rank") <= count)
        .groupBy(*by)
        .agg(items)
    )


def _nearest_within_ranges(
    places: DataFrame, candidates: DataFrame, count: int
) -> DataFrame:
    """Union the candidates with the query positions and find neighbours within each range.

    Query rows have no items and are flagged ``asked``. ``low`` is the lower bound of a row's range.
    ``near`` holds the closest items in that range, and is only set for query rows and for the
    range's first (``opens``) and last (``closes``) rows.
    """
    range_window = "PARTITION BY _group, low ORDER BY _place"
    adjacent_items = ", ".join(
        _adjacent_items_sql(offset_fn, "items", range_window, count)
        for offset_fn in ("lag", "lead")
    )
    nearest = _closest_items_sql(
        f"concat({adjacent_items}, coalesce(items, array()))", "_place", count
    )
    is_first, is_last = (
        f"{offset_fn}(_place) OVER ({range_window}) IS NULL"
        for offset_fn in ("lag", "lead")
    )
    return (
        candidates.withColumn("items", F.col("items._item"))
        .union(places.distinct().selectExpr("*", "NULL"))
        .selectExpr("*", f"_place - pmod(_place, {RANGE_WIDTH}) AS low")
        .repartition("_group", "low")
        .sortWithinPartitions("_group", "low", "_place")
        # All items in a row share its position, so add it back only after the shuffle and sort.
        .withColumn(
            "items", F.expr("transform(items, x -> struct(_place, x AS _item))")
        )
        .selectExpr(
            "*",
            "items IS NULL AS asked",
            f"{is_first} AS opens",
            f"{is_last} AS closes",
            f"IF(items IS NULL OR {is_first} OR {is_last}, {nearest}, NULL) AS near",
        )
    )


def _nearest_to_query_points(points: DataFrame, count: int) -> DataFrame:
    """Return ``nearest`` per query point, checking other ranges only if they could be as close."""
    group_window = "PARTITION BY _group ORDER BY low"
    items_below = _closest_items_sql(
        _adjacent_items_sql("lag", "highest", group_window, count), "low", count
    )
    items_above = _closest_items_sql(
        _adjacent_items_sql("lead", "lowest", group_window, count), "low", count
    )
    adjacent_candidates = (
        points.filter("opens OR closes")
        # A single shuffle serves both the aggregation and the window.
        .repartition("_group")
        .groupBy("_group", "low")
        .agg(
            F.expr("first(near) FILTER (WHERE opens AND size(near) > 0) AS lowest"),
            F.expr("first(near) FILTER (WHERE closes AND size(near) > 0) AS highest"),
        )
        .selectExpr(
            "_group", "low", f"concat({items_below}, {items_above}) AS borrowed"
        )
    )
    boundary_distance = f"least(_place - low, low + {RANGE_WIDTH - 1} - _place)"
    is_resolved = F.expr(
        f"(abs(get(near, {count - 1})._place - _place) <= {boundary_distance}) IS TRUE"
    )
    queries = points.filter("asked")
    within_range = queries.filter(is_resolved).selectExpr(
        "_group", "_place", "near._item AS nearest"
    )
    nearest = f"{_closest_items_sql('concat(near, borrowed)', '_place', count)}._item"
    cross_range = queries.filter(~is_resolved).join(
        adjacent_candidates, ["_group", "low"]
    )
    return within_range.union(cross_range.selectExpr("_group", "_place", nearest))


def _closest_items_sql(items: str, target: str, count: int) -> str:
    with_distance = (
        f"transform({items}, x -> struct(abs(x._place - {target}) AS gap, x._item, x))"
    )
    return f"slice(sort_array({with_distance}), 1, {count}).x"


def _adjacent_items_sql(offset_fn: str, items: str, window: str, count: int) -> str:
    """Build SQL that concatenates the ``count`` preceding or following non-null item arrays."""
    offset_exprs = (
        f"{offset_fn}({items}, {n}) IGNORE NULLS OVER ({window})"
        for n in range(1, count + 1)
    )
    return f"flatten(array_compact(array({', '.join(offset_exprs)})))"
