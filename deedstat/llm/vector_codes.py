"""Product quantisation of integer vectors to one byte per subvector (Jégou et al. 2011).

Each vector is split into equal-length subvectors, and each subvector is replaced by the index of
the nearest centroid in its subspace's codebook. Codebooks are trained on all vectors with Lloyd's
algorithm (k-means), using integer arithmetic so that results do not depend on partitioning. In each
iteration, tasks assign their own vectors and return only partial sums and counts per centroid.
Vectors are never shuffled, and only the codebooks are collected to the driver.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deedstat.llm.arrays import to_binary_array, flat, to_list_array
from deedstat.llm.frames import nest_row, column, unnest_row
from deedstat.llm.grid_cells import CellCache
from deedstat.sources.store import StoredTable
from deedstat.staging import materialize_as_parquet

MAX_ENTRIES = 256
CELL_WIDTH = 32


@dataclass(frozen=True)
class Codebooks:
    """Product quantisation codebooks, with ``entries`` indexed by (subspace, centroid, component)."""

    entries: np.ndarray

    @property
    def dimensions(self) -> int:
        """The length of the vectors that these codebooks encode."""
        return self.entries.shape[0] * self.entries.shape[2]

    def encode(
        self, df: DataFrame, vector_col: str = "vector", cell_width: int = CELL_WIDTH
    ) -> DataFrame:
        """Add ``code`` (one byte per subvector) and ``error`` (the squared reconstruction error).

        Existing columns with these names are replaced. Ties go to the lower centroid index, and
        ``cell_width`` affects only performance. Both columns are null if the vector is null,
        contains a null or has the wrong length. ``error`` is also null if it overflows 64 bits.
        """
        centroids = self.entries

        @F.arrow_udf("code BINARY, error LONG")
        def encode_vectors(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            caches = [CellCache(codebook, cell_width) for codebook in centroids]
            for vectors in batches:
                valid_vectors = vectors.drop_null()
                codes, errors = pa.array([], pa.binary()), []
                if len(valid_vectors):
                    subvectors = _split_subvectors(valid_vectors, len(caches))
                    indices, distances = zip(
                        *map(CellCache.nearest, caches, subvectors)
                    )
                    indices = np.column_stack(indices).astype(np.uint8).ravel()
                    codes = to_binary_array(
                        indices, np.arange(len(valid_vectors) + 1) * len(caches)
                    )
                    errors = np.array(distances, object).sum(axis=0)
                errors = pa.array(
                    [error if error < 2**63 else None for error in errors], "int64"
                )
                encoded = pa.StructArray.from_arrays([codes, errors], ["code", "error"])
                yield _restore_nulls(encoded, vectors)

        vector = _valid_vector_or_null(vector_col)
        valid_vector = F.when(F.size(vector) == (self.dimensions or None), vector)
        encoded_df = nest_row(df, encode_vectors(valid_vector).alias("found")).select(
            "row", "found.*"
        )
        return unnest_row(encoded_df, "code", "error")

    def decode(self, code: Column) -> Column:
        """Reconstruct the approximate vector from a code, or return null for a null code."""
        centroids = self.entries
        dimensions = self.dimensions

        @F.arrow_udf("ARRAY<LONG>")
        def reconstruct_vectors(codes: pa.Array) -> pa.Array:
            valid_codes = codes.drop_null().to_pylist()
            indices = np.frombuffer(b"".join(valid_codes), np.uint8).reshape(
                len(valid_codes), len(centroids)
            )
            components = centroids[np.arange(len(centroids)), indices].ravel()
            return _restore_nulls(
                to_list_array(components, np.arange(len(valid_codes) + 1) * dimensions),
                codes,
            )

        return reconstruct_vectors(code)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write a new table version with one row per centroid component."""
        table = pa.table(
            {"place": np.arange(self.entries.size), "value": self.entries.ravel()}
        )
        components_df = spark.createDataFrame(table).coalesce(1)
        StoredTable(spark, path).replace(components_df, shape=self.entries.shape)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Codebooks":
        """Load the latest codebooks saved at ``path``."""
        stored_table = StoredTable(spark, path)
        version = stored_table.version()
        values = (
            stored_table.read(version.folders)
            .toArrow()
            .sort_by("place")["value"]
            .to_numpy()
        )
        return cls(values.reshape(version.notes["shape"]))


def fit_codebooks(
    df: DataFrame,
    parts: int = 4,
    size: int = MAX_ENTRIES,
    rounds: int = 4,
    id_col: str = "vec_id",
    vector_col: str = "vector",
    cell_width: int = CELL_WIDTH,
) -> Codebooks:
    """Fit ``size`` centroids in each of ``parts`` subspaces, using all vectors (integer arrays).

    Centroids are initialized from the vectors with the smallest ids, so there are fewer than
    ``size`` if there are too few vectors. Each iteration sets a centroid to the mean of its assigned
    subvectors, rounded down, and leaves the centroids of empty clusters unchanged.

    Null ids sort last, ties on id are broken by vector, and rows are not deduplicated. A vector is
    skipped if it is null, contains a null, or does not have the most common length among those
    divisible by ``parts`` (the shortest on a tie). Other columns are ignored. If there are no valid
    vectors, the codebooks are empty and encode every vector as null.
    """
    if parts < 1 or cell_width < 1 or not 1 <= size <= MAX_ENTRIES:
        raise ValueError(
            f"Parts and cell width must be positive, and entries 1 to {MAX_ENTRIES}."
        )
    input_df = df.select(
        column(id_col).alias("id"), _valid_vector_or_null(vector_col).alias("vector")
    )
    staged_df = materialize_as_parquet(
        input_df.withColumn("length", F.size("vector")), "vectors"
    )
    length_counts_df = (
        staged_df.filter(f"length > 0 AND length % {parts} = 0")
        .groupBy("length")
        .count()
    )
    most_common = length_counts_df.orderBy(F.desc("count"), "length").first()
    if most_common is None:
        return Codebooks(np.zeros((parts, 0, 0), np.int64))

    vectors_df = staged_df.filter(F.col("length") == most_common.length)
    seeds = vectors_df.orderBy(F.asc_nulls_last("id"), "vector").limit(size).toArrow()
    centroids = _split_subvectors(seeds["vector"], parts).copy()
    for _ in range(rounds):
        flat_indices, means = _compute_centroids(
            vectors_df.select("vector"), centroids, cell_width
        )
        centroids.flat[flat_indices] = means
    return Codebooks(centroids)


def _compute_centroids(
    vectors_df: DataFrame, centroids: np.ndarray, cell_width: int
) -> tuple[list[int], list[int]]:
    """Return the flat indices and floored means of centroid components for non-empty clusters."""

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        caches = [CellCache(codebook, cell_width) for codebook in centroids]
        # Sum the high and low 32 bits of the components separately to avoid overflow.
        high_sums, low_sums, counts = np.zeros((3, *centroids.shape), np.int64)
        for batch in filter(len, batches):
            for subspace, subvectors in enumerate(
                _split_subvectors(batch["vector"], len(centroids))
            ):
                indices = caches[subspace].nearest(subvectors)[0]
                np.add.at(high_sums[subspace], indices, subvectors >> 32)
                np.add.at(low_sums[subspace], indices, subvectors & 0xFFFFFFFF)
                counts[subspace] += np.bincount(indices, minlength=centroids.shape[1])[
                    :, None
                ]
        used_indices = np.flatnonzero(counts)
        sums = (high_sums.flat[used_indices].astype(object) << 32) + low_sums.flat[
            used_indices
        ].astype(object)
        sums = pa.array(sums, pa.decimal128(38))
        yield pa.record_batch(
            {"place": used_indices, "total": sums, "n": counts.flat[used_indices]}
        )

    partial_sums_df = vectors_df.mapInArrow(
        compute_partial_sums, "place LONG, total DECIMAL(38), n LONG"
    )
    aggregated = (
        partial_sums_df.groupBy("place").agg(F.sum("total"), F.sum("n")).toArrow()
    )
    flat_indices, totals, counts = aggregated.to_pydict().values()
    return flat_indices, [int(total) // count for total, count in zip(totals, counts)]


def _valid_vector_or_null(vector_col: str) -> Column:
    vector = column(vector_col).cast("ARRAY<LONG>")
    return F.when(F.forall(vector, lambda component: component.isNotNull()), vector)


def _split_subvectors(vectors: pa.Array | pa.ChunkedArray, parts: int) -> np.ndarray:
    """Reshape equal-length vectors into an array indexed by (subspace, vector, component)."""
    return flat(vectors).reshape(len(vectors), parts, -1).swapaxes(0, 1)


def _restore_nulls(values: pa.Array, original: pa.Array) -> pa.Array:
    """Align ``values`` with the non-null positions of ``original``, with nulls elsewhere."""
    null_mask = np.asarray(original.is_null())
    return values.take(pa.array(np.cumsum(~null_mask) - 1, mask=null_mask))
