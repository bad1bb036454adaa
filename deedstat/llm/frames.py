"""DataFrame helpers shared by the corpus operators."""

import pickle
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, VariantType

from deedstat.functions.text import quoted
from deedstat.operators.lookups import join_lookup
from deedstat.staging import Measured, measure


def column(name: str) -> Column:
    """Reference a column by its literal name, which may contain dots."""
    return F.col(quoted(name))


def text_or_empty(name: str) -> Column:
    """Cast a column to a string aliased as ``text``, replacing nulls with empty strings."""
    return F.coalesce(column(name).cast("string"), F.lit("")).alias("text")


def text_digest(name: str) -> Column:
    """Hash a text column to a 128-bit join key named ``digest``. Nulls hash as empty strings."""
    return F.unhex(F.substring(F.sha2(text_or_empty(name), 256), 1, 32)).alias("digest")


def get_column_type(frame: DataFrame, name: str) -> str:
    """Return a column's type string, for declaring a passthrough column in an output schema."""
    return frame.schema[name].dataType.simpleString()


def nest_row(frame: DataFrame, *extra_cols: Column) -> DataFrame:
    """Add ``extra_cols``, nesting the input columns in a ``row`` struct to avoid name clashes."""
    return frame.select(F.struct(*map(column, frame.columns)).alias("row"), *extra_cols)


def unnest_row(frame: DataFrame, *extra_cols: str) -> DataFrame:
    """Expand the ``row`` struct and append ``extra_cols``, replacing fields of the same name."""
    names = frame.schema["row"].dataType.fieldNames()
    row_cols = (
        F.col("row")[name].alias(name)
        for name in names
        if name.lower() not in extra_cols
    )
    return frame.select(*row_cols, *extra_cols)


def row_hash(frame: DataFrame) -> Column:
    """Hash all atomic, non-variant columns for use as a final sort tiebreaker."""
    atomic_cols = [
        column(field.name)
        for field in frame.schema
        if isinstance(field.dataType, AtomicType)
        and not isinstance(field.dataType, VariantType)
    ]
    return F.xxhash64(*atomic_cols)


def share[T](spark: SparkSession, value: T) -> Broadcast[T]:
    """Broadcast a bounded-size object with its class, which need not be installed on executors."""
    return spark.sparkContext.broadcast(_OutOfBandPayload(value))


def inner_join_lookup(
    frame: DataFrame, lookup: Measured, keys: Sequence[str]
) -> DataFrame:
    """Apply ``join_lookup`` and drop unmatched rows."""
    flagged_lookup = lookup.project("*", "true AS _matched")
    return join_lookup(frame, flagged_lookup, keys).filter("_matched").drop("_matched")


def numbered(frame: DataFrame, name: str) -> Measured:
    """Add a unique row ID and materialize the result so the IDs are stable across retries."""
    return measure(frame.withColumn(name, F.monotonically_increasing_id()))


def with_bucketed_rank(
    frame: DataFrame,
    group_cols: Sequence[str],
    bucket: Column,
    order_by: Sequence[Column | str],
) -> DataFrame:
    """Add ``rank``, a zero-based row number within each group, scaling to groups of any size.

    ``bucket`` splits a group into ranges and must be non-null and non-decreasing in ``order_by``.
    Rows are sorted only within buckets, then offset by the row counts of preceding buckets.
    ``frame`` is scanned twice.
    """
    bucketed = frame.withColumn("_cell", F.struct(*group_cols, bucket.alias("_bucket")))
    group_window = Window.partitionBy(*(f"_cell.{key}" for key in group_cols)).orderBy(
        "_cell._bucket"
    )
    preceding_count = (F.sum("count").over(group_window) - F.col("count")).alias(
        "_earlier"
    )
    offsets = bucketed.groupBy("_cell").count().select("_cell", preceding_count)
    rank_in_bucket = (
        F.row_number().over(Window.partitionBy("_cell").orderBy(*order_by)) - 1
    )
    ranked = bucketed.withColumn("rank", rank_in_bucket).join(offsets, "_cell")
    return ranked.withColumn("rank", F.col("_earlier") + F.col("rank")).drop(
        "_cell", "_earlier"
    )


def with_hash_rank(
    frame: DataFrame, group_cols: Sequence[str], hash_col: str, tiebreak_col: str
) -> DataFrame:
    """Apply ``with_bucketed_rank`` ordered by the 64-bit ``hash_col``, bucketed by its top bits."""
    n_partitions = int(frame.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bucket_bits = (4 * n_partitions).bit_length()
    return with_bucketed_rank(
        frame,
        group_cols,
        F.shiftright(hash_col, 64 - bucket_bits),
        [hash_col, tiebreak_col],
    )


@dataclass(frozen=True)
class _OutOfBandPayload:
    """Wrapper that unpickles as ``value``, using out-of-band buffers to avoid copying arrays."""

    value: object

    def __reduce__(self) -> tuple:
        buffers = []
        pickled = cloudpickle.dumps(
            self.value, protocol=5, buffer_callback=buffers.append
        )
        return partial(pickle.loads, buffers=buffers), (pickled,)
