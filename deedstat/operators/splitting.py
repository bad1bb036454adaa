"""Reproducible train/validation splits, stratified by the quartiles of a numeric target.

Rows are ranked within a stratum by the MD5 hash of ``<seed>:<id>``, so the split is independent of
row order and partitioning. The exact split avoids sorting the rows: it finds the hash at which each
stratum's quota is reached, then flags rows by comparing their hash with that cutoff.
"""

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from deedstat.functions.text import quoted
from deedstat.operators.lookups import join_lookup
from deedstat.operators.quantiles import (
    QUARTILES,
    select_rows_at_ranks,
    exact_quantiles,
    tally,
)
from deedstat.operators.reshaping import compute_once
from deedstat.operators.sketches import limit_sketch_partitions, sketch_quartiles
from deedstat.staging import Measured, checkpoint, measure

_DRAW = ("seed", "stratum")
_MD5_DIGITS = 32
_BAND_DIGITS = 12
_BAND_SIGMAS = 6


def compute_strata(rows: DataFrame, target: str, share: float = 0.1) -> DataFrame:
    """Return ``stratum``, ``lo``, ``hi``, ``n`` and ``quota`` for each non-empty stratum.

    The breaks are the distinct quartiles above the minimum target. Upper bounds are inclusive, so
    equal targets fall in the same stratum. The quota is ``share`` of ``n``, rounded up.
    """
    if not 0 < share < 1:
        raise ValueError(f"The held-out share must lie between 0 and 1, not {share}.")
    counts = tally(rows, target)
    min_value, *breaks, max_value = _get_stratum_bounds(counts)
    bounds = F.lit([min_value, *breaks, max_value]).cast("array<double>")
    fraction = Fraction(share).limit_denominator(1_000_000)
    return (
        counts.frame.filter("value IS NOT NULL")
        .groupBy(assign_stratum("value", breaks).alias("stratum"))
        .agg(F.expr("sum(copies) AS n"), bounds.alias("limits"))
        .selectExpr(
            "stratum",
            "limits[stratum] AS lo",
            "limits[stratum + 1] AS hi",
            "n",
            f"(n * {fraction.numerator} + {fraction.denominator - 1}) DIV {fraction.denominator} AS quota",
        )
    )


def stratified_split(
    rows: DataFrame, target: str, id_column: str, share: float = 0.1, seed: int = 1
) -> DataFrame:
    """Add ``stratum`` and ``is_validation``, holding out exactly each stratum's quota.

    Target and id must not be null. Duplicate ids are allowed and count as separate rows.
    """
    return repeated_stratified_split(rows, target, id_column, share, [seed]).drop(
        "seed"
    )


def repeated_stratified_split(
    rows: DataFrame, target: str, id_column: str, share: float, seeds: Sequence[int]
) -> DataFrame:
    """Run ``stratified_split`` for several seeds in shared scans, copying each row per ``seed``."""
    strata = sorted(compute_strata(rows, target, share).collect())
    stratum_expr = _build_case_expr(
        [(f"{quoted(target)} <= {row.hi!r}D", row.stratum) for row in strata]
    )
    seeded = rows.select(
        "*",
        F.expr(f"int({stratum_expr}) AS stratum"),
        F.explode(F.lit(list(seeds))).alias("seed"),
    )
    hashed = compute_once(
        seeded, "_digest", F.expr(f"md5(concat(seed, ':', {quoted(id_column)}))")
    )

    cutoffs = _compute_hash_cutoffs(hashed, _clamp_hash_to_cutoff_range(strata), strata)
    if any(len(cutoff.value) < _MD5_DIGITS for cutoff in cutoffs):
        cutoffs = _compute_hash_cutoffs(hashed, "_digest", strata)
    cutoff_hash = _build_case_expr(
        [
            (_build_seed_stratum_predicate(cutoff), f"'{cutoff.value}'")
            for cutoff in cutoffs
        ]
    )
    flagged = hashed.withColumn("is_validation", F.expr(f"_digest <= {cutoff_hash}"))

    tied_cutoffs = [cutoff for cutoff in cutoffs if cutoff.copies > cutoff.room]
    if tied_cutoffs:
        flagged = _break_cutoff_ties(flagged, tied_cutoffs, [id_column, *rows.columns])
    return flagged.drop("_digest")


def approximate_split(
    rows: DataFrame, target: str, id_column: str, share: float = 0.1, seed: int = 1
) -> DataFrame:
    """Add ``stratum`` from approximate quartiles, and ``is_validation`` by Bernoulli sampling.

    This skips the scan for cutoffs, so a stratum's validation count is binomial instead of exact.
    """
    quartiles = (
        limit_sketch_partitions(rows).agg(sketch_quartiles(target)).first()[0] or []
    )
    hash_expr = f"shiftrightunsigned(xxhash64({int(seed)}, {quoted(id_column)}), 11)"
    return rows.select(
        "*",
        assign_stratum(target, sorted(set(quartiles))).alias("stratum"),
        F.expr(f"{hash_expr} < {round(share * 2**53)} AS is_validation"),
    )


def compute_quartile_breaks(rows: DataFrame, target: str) -> list[float]:
    """Return the breaks between the strata defined by ``compute_strata``."""
    return _get_stratum_bounds(tally(rows, target))[1:-1]


def assign_stratum(column: str, breaks: Sequence[float]) -> Column:
    """Return a value's stratum index: the number of breaks strictly below it."""
    return F.expr(
        " + ".join(["0", *(f"int({quoted(column)} > {bound!r}D)" for bound in breaks)])
    )


def _get_stratum_bounds(counts: Measured) -> list[float | None]:
    quantiles = exact_quantiles(
        counts, shares={"lowest": 0.0, **QUARTILES, "highest": 1.0}
    ).first()
    breaks = sorted(
        {
            quantiles[name]
            for name in QUARTILES
            if quantiles.n and quantiles[name] > quantiles.lowest
        }
    )
    return [quantiles.lowest, *breaks, quantiles.highest]


def _build_case_expr(branches: Sequence[tuple[str, object]]) -> str:
    when_clauses = " ".join(
        f"WHEN {condition} THEN {result}" for condition, result in branches
    )
    return f"CASE {when_clauses} END" if branches else "NULL"


def _build_seed_stratum_predicate(cutoff: Row) -> str:
    return f"seed = {cutoff.seed} AND stratum = {cutoff.stratum}"


def _clamp_hash_to_cutoff_range(strata: Sequence[Row]) -> Column:
    """Clamp each hash to a narrow range around its stratum's expected cutoff.

    Hashes are uniform, so only a small multiple of ``sqrt(n)`` stay distinct and get shuffled. The
    bounds are shorter than a full hash, so callers can detect a cutoff outside the range.
    """

    def to_hex_bound(fraction: float) -> str:
        num_prefixes = 16**_BAND_DIGITS
        return f"'{min(max(int(fraction * num_prefixes), 0), num_prefixes - 1):0{_BAND_DIGITS}x}'"

    branches = []
    for row in strata:
        margin = _BAND_SIGMAS * (math.sqrt(row.quota) + 1)
        low = to_hex_bound((row.quota - margin) / row.n)
        high = to_hex_bound((row.quota + margin) / row.n)
        branches.append(
            (f"stratum = {row.stratum}", f"least(greatest(_digest, {low}), {high})")
        )
    return F.expr(f"string({_build_case_expr(branches)})")


def _compute_hash_cutoffs(
    hashed: DataFrame, digest: Column | str, strata: Sequence[Row]
) -> list[Row]:
    """Return the largest validation hash per seed and stratum.

    ``copies`` is the number of rows with that hash, and ``room`` is the quota remaining for them.
    """
    quota = _build_case_expr(
        [(f"stratum = {row.stratum}", row.quota) for row in strata]
    )
    cutoff_rows = select_rows_at_ranks(
        tally(hashed, digest, _DRAW), _DRAW, [f"{quota} - 1"]
    )
    return cutoff_rows.selectExpr(
        *_DRAW, "value", "copies", f"{quota} - below AS room"
    ).collect()


def _break_cutoff_ties(
    flagged: DataFrame, tied_cutoffs: Sequence[Row], order: Sequence[str]
) -> DataFrame:
    """Break ties by the ``order`` columns where duplicate ids at the cutoff exceed the quota."""
    cutoff_hash = _build_case_expr(
        [
            (_build_seed_stratum_predicate(cutoff), f"'{cutoff.value}'")
            for cutoff in tied_cutoffs
        ]
    )
    remaining_quota = _build_case_expr(
        [
            (_build_seed_stratum_predicate(cutoff), cutoff.room)
            for cutoff in tied_cutoffs
        ]
    )
    is_at_cutoff = F.expr(f"_digest <=> {cutoff_hash}")
    # The first id lets the sort spread identical rows across tasks; the second records the order.
    tied_rows = checkpoint(
        flagged.filter(is_at_cutoff).withColumn("_no", F.monotonically_increasing_id())
    )
    ordered = tied_rows.orderBy(*order, "_no")
    tied_rows = checkpoint(ordered.withColumn("_no", F.monotonically_increasing_id()))
    cutoff_rows = select_rows_at_ranks(
        tally(tied_rows, "_no", _DRAW), _DRAW, [f"{remaining_quota} - 1"]
    )
    resolved = join_lookup(
        tied_rows, measure(cutoff_rows.selectExpr(*_DRAW, "value AS _last_no")), _DRAW
    )
    resolved = resolved.withColumn("is_validation", F.expr("_no <= _last_no"))
    return flagged.filter(~is_at_cutoff).unionByName(resolved.drop("_no", "_last_no"))
