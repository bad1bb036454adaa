"""NumPy and Arrow helpers for the work inside a task."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import ArrayLike, DTypeLike

SLICE_BYTES = 2 * 2**20
SLICE_ROWS = 4096

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(keys: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit keys one to one, so that related keys look independent."""
    mixed = keys ^ (keys >> 30)
    mixed *= _MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def hash_to_range(keys: np.ndarray, size: ArrayLike) -> np.ndarray:
    """Map scrambled keys to ``0 .. size - 1``, keeping their order. ``size`` is below 2^32."""
    return (((keys >> 32) * np.asarray(size, np.uint64)) >> 32).view(np.int64)


def sizes_to_offsets(sizes: ArrayLike) -> np.ndarray:
    """Where pieces of these sizes start when laid end to end, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """The positions of the first row and of each row that differs from the one before it."""
    opens = np.zeros(len(columns[0]), bool)
    opens[:1] = True
    for column in columns:
        opens[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(opens)


def find_sorted(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """The position of each key in the sorted ``table``, or -1."""
    if not len(table):
        return np.full(keys.shape, -1)
    at = np.minimum(np.searchsorted(table, keys), len(table) - 1)
    return np.where(table[at] == keys, at, -1)


def to_list_array(values: np.ndarray | pa.Array, bounds: ArrayLike) -> pa.ListArray:
    """An array column with a row for each two neighbouring ``bounds``. Keys become signed."""
    if isinstance(values, np.ndarray) and values.dtype == np.uint64:
        values = values.view(np.int64)
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(values))


def to_binary_array(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """A binary column that holds the bytes of the values between neighbouring ``bounds``."""
    offsets = pa.array(bounds * values.itemsize).cast(pa.int32()).buffers()[1]
    buffers = [None, offsets, pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def from_binary_array(
    column: pa.Array, dtype: DTypeLike
) -> tuple[np.ndarray, np.ndarray]:
    """Undo ``byte_strings``, for a column that is not a slice of another."""
    bounds = (
        sizes_to_offsets(pc.binary_length(column).to_numpy())
        // np.dtype(dtype).itemsize
    )
    return np.frombuffer(column.buffers()[2] or b"", dtype, bounds[-1]), bounds


def flat(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """The elements of an array column, end to end."""
    return pc.list_flatten(column).to_numpy()


def group_by_shard(
    shards: int, keys: np.ndarray, **values: np.ndarray
) -> pa.RecordBatch:
    """Sorted keys and their values as one row per range of keys, which is cheap to shuffle."""
    shard = hash_to_range(keys, shards)
    starts = run_starts(shard)
    bounds = np.append(starts, len(keys))
    columns = {
        name: to_list_array(column, bounds)
        for name, column in {"keys": keys, **values}.items()
    }
    return pa.record_batch({"shard": shard[starts], **columns})


def compress_batch(batch: pa.RecordBatch) -> bytes:
    """A batch as one value, which is far smaller to store and to shuffle than its rows."""
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd")
    with pa.ipc.new_stream(sink, batch.schema, options=options) as stream:
        stream.write_batch(batch)
    return sink.getvalue().to_pybytes()


def decompressed(value: pa.BinaryScalar) -> pa.RecordBatch:
    """Undo ``compressed``."""
    return pa.ipc.open_stream(value.as_buffer()).read_next_batch()


def split_text_batches(
    batches: Iterable[pa.RecordBatch],
    max_rows: int = SLICE_ROWS,
    max_bytes: int = SLICE_BYTES,
) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the column ``text`` holds ``max_bytes`` at most, or one longer text."""
    for batch in batches:
        bounds = sizes_to_offsets(
            pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        )
        start = 0
        while start < len(batch):
            fitting = (
                np.searchsorted(bounds, bounds[start] + max_bytes, "right") - 1 - start
            )
            rows = int(np.clip(fitting, 1, max_rows))
            yield batch.slice(start, rows)
            start += rows
