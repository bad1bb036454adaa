"""Fixed-size mergeable sketches, for when exact quantiles or distinct counts are too expensive."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deedstat.functions.text import quoted
from deedstat.operators.quantiles import QUARTILES

MAX_SKETCHES = 8192
# 2**14 registers give a standard error of about 0.8%.
_REGISTER_BITS = 14


def limit_sketch_partitions(df: DataFrame) -> DataFrame:
    """Cap the partition count, since a single task has to merge one sketch per partition."""
    return df.coalesce(MAX_SKETCHES)


def sketch_quartiles(value: Column | str, rank_error: float = 0.001) -> Column:
    """Aggregate to an array of three quartiles with relative rank error at most ``rank_error``."""
    accuracy = math.ceil(2 / rank_error)
    return F.percentile_approx(value, list(QUARTILES.values()), accuracy)


def distinct_sketch(*columns: str) -> Column:
    """Build a HyperLogLog sketch of the distinct combinations, treating null as a value."""
    # xxhash64 skips nulls, so (1, null) and (null, 1) would collide without the null flags.
    hash_inputs = ", ".join(
        f"{quoted(name)}, {quoted(name)} IS NULL" for name in columns
    )
    return F.expr(f"hll_sketch_agg(xxhash64({hash_inputs}), {_REGISTER_BITS})")
