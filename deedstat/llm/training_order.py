"""Write packed sequences to binary shards in shuffled training order.

A keyed Feistel network permutes the sequence ids, and cycle-walking restricts the output to exactly
one slot per sequence (Black and Rogaway 2002). Each task can therefore compute slots independently,
with no global sort. Each range of slots is one file of fixed-length records, so slot ``n`` has a
known offset and a trainer can resume from its step count alone.
"""

import hashlib
import json
import uuid
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import asdict, dataclass, field, replace
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from deedstat.exceptions import InputError
from deedstat.llm.arrays import mix64
from deedstat.llm.tokenizing import ID_TYPE

LAYOUT_FILE = "layout.json"
# Records the planned layout so that a rerun can recognize its own incomplete output folder.
_PLAN_FILE = "_plan.json"
_FEISTEL_ROUNDS = 8
_INDEX_SCHEMA = pa.schema(
    dict.fromkeys(
        ["slot", "sequence_id", "shard", "byte_offset", "n_tokens", "crc32"], pa.int64()
    )
)


@dataclass(frozen=True)
class Layout:
    """Metadata that a reader needs to locate a slot. ``index`` names the index subfolder."""

    sequences: int
    sequence_length: int
    sequences_per_shard: int
    dtype: str
    pad_id: int
    key: str
    index: str = field(default="index", compare=False)

    @property
    def stride(self) -> int:
        """The size of one record in bytes."""
        return self.sequence_length * np.dtype(self.dtype).itemsize

    @property
    def shards(self) -> int:
        """The number of shard files."""
        return -(-self.sequences // self.sequences_per_shard)

    def slots_of(self, shard: int) -> range:
        """Return the range of slots stored in a shard."""
        first_slot = shard * self.sequences_per_shard
        return range(
            first_slot, min(first_slot + self.sequences_per_shard, self.sequences)
        )


def permute(
    indices: np.ndarray, count: int, key: str, inverse: bool = False
) -> np.ndarray:
    """Apply the permutation of ``0 .. count - 1`` determined by ``key``, or its inverse."""
    half_bits = max(1, ((count - 1).bit_length() + 1) // 2)
    mask = np.uint64(2**half_bits - 1)
    subkeys = np.frombuffer(
        hashlib.shake_256(key.encode()).digest(8 * _FEISTEL_ROUNDS), "<u8"
    )
    permuted = np.array(indices, np.uint64)
    pending = np.arange(len(indices))
    if (permuted >= count).any():
        raise ValueError(f"Only numbers from 0 to {count - 1} can be permuted.")
    while len(pending):
        left = permuted[pending] >> half_bits
        right = permuted[pending] & mask
        for subkey in subkeys[::-1] if inverse else subkeys:
            left, right = right, left ^ (mix64(right ^ subkey) & mask)
        permuted[pending] = right << half_bits | left
        pending = pending[permuted[pending] >= count]
    return permuted.view(np.int64)


def write_training_shards(
    pieces_df: DataFrame,
    folder: str,
    key: str,
    sequence_length: int = 2048,
    sequences_per_shard: int = 8192,
    dtype: str = "<u2",
    pad_id: int = 0,
) -> DataFrame:
    """Assemble sequences from ``pieces_df``, write them to a new folder and return their index.

    ``pieces_df`` is a materialized table with ``sequence_id``, ``offset`` and ``ids``, as produced
    by ``pack_documents``; other columns are ignored. The index has ``slot``, ``sequence_id``,
    ``shard``, ``byte_offset``, ``n_tokens`` and the record's ``crc32``, and is saved in the folder.

    Sequence ids start at 0, and positions not covered by a piece are padded. Pieces with a null or
    negative sequence id or offset, or with null ids, are dropped. Pieces are deduplicated, and on
    overlap the greater offset, then the greater ids, takes precedence. An empty table produces a
    layout with no shards. A piece that extends past the end of its sequence, or a token id too
    large for ``dtype``, raises an error.

    ``folder`` is an absolute path or URI that PyArrow can open on every executor. Files are renamed
    into place once complete, task retries are idempotent, and the layout is written last. An
    interrupted job can be rerun in place. Any other non-empty folder is rejected.
    """
    spark = pieces_df.sparkSession
    valid_df = pieces_df.select(
        F.col("sequence_id").cast("long"), F.col("offset").cast("long"), "ids"
    ).where("sequence_id >= 0 AND offset >= 0")
    num_sequences = valid_df.agg(F.max("sequence_id") + 1).first()[0] or 0
    layout = _prepare_output_folder(
        folder,
        Layout(num_sequences, sequence_length, sequences_per_shard, dtype, pad_id, key),
    )

    slotted_df = valid_df.where("ids IS NOT NULL").mapInArrow(
        lambda batches: (_assign_slots(batch, layout) for batch in batches),
        "slot LONG, offset LONG, packed BINARY",
    )
    # Add an empty piece to each shard's first slot so that every shard file is written.
    placeholders_df = spark.range(0, num_sequences, sequences_per_shard).selectExpr(
        "id", "0L", "X''"
    )
    shard = F.expr(f"CAST(slot DIV {sequences_per_shard} AS INT)")
    partitioned_df = slotted_df.union(placeholders_df).repartitionById(
        max(layout.shards, 1), shard
    )
    index_df = partitioned_df.sortWithinPartitions("slot", "offset").mapInArrow(
        lambda batches: _write_shards(batches, folder, layout),
        from_arrow_schema(_INDEX_SCHEMA),
    )
    index_df.write.parquet(f"{folder}/{layout.index}")
    _write_then_rename(folder, LAYOUT_FILE, [json.dumps(asdict(layout)).encode()])
    return spark.read.schema(index_df.schema).parquet(f"{folder}/{layout.index}")


def read_layout(folder: str) -> Layout:
    """Read the layout of a completed shard folder."""
    return _read_layout_file(folder, LAYOUT_FILE)


def read_sequences(folder: str, first_slot: int = 0) -> Iterator[np.ndarray]:
    """Yield padded sequences in training order from ``first_slot``. Needs no Spark session."""
    layout = read_layout(folder)
    filesystem, path = _resolve_filesystem(folder)
    for shard in range(first_slot // layout.sequences_per_shard, layout.shards):
        slots = layout.slots_of(shard)
        num_skipped = min(max(first_slot - slots.start, 0), len(slots))
        with filesystem.open_input_file(f"{path}/{shard_file_name(shard)}") as file:
            file.seek(num_skipped * layout.stride)
            for _ in slots[num_skipped:]:
                yield np.frombuffer(
                    file.read(layout.stride), layout.dtype, layout.sequence_length
                )


def shard_file_name(shard: int) -> str:
    """Return the file name for a shard."""
    return f"shard-{shard:08d}.bin"


def _prepare_output_folder(folder: str, layout: Layout) -> Layout:
    """Initialize an empty folder, or reuse an incomplete one with this layout and a new index."""
    filesystem, path = _resolve_filesystem(folder)
    file_infos = filesystem.get_file_info(fs.FileSelector(path, allow_not_found=True))
    names = {file.base_name for file in file_infos if file.extension != "draft"}
    if not names:
        filesystem.create_dir(path)
        _write_then_rename(folder, _PLAN_FILE, [json.dumps(asdict(layout)).encode()])
        return layout
    is_incomplete = _PLAN_FILE in names and LAYOUT_FILE not in names
    if not is_incomplete or _read_layout_file(folder, _PLAN_FILE) != layout:
        raise InputError(
            f"The folder {folder} is not empty, nor unfinished with this layout."
        )
    return replace(layout, index=f"index-{uuid.uuid4().hex}")


def _read_layout_file(folder: str, name: str) -> Layout:
    filesystem, path = _resolve_filesystem(folder)
    with filesystem.open_input_stream(f"{path}/{name}") as stream:
        return Layout(**json.loads(stream.read()))


def _assign_slots(batch: pa.RecordBatch, layout: Layout) -> pa.RecordBatch:
    """Compute each piece's slot, and downcast and compress its token ids for the shuffle."""
    compressor = zstandard.ZstdCompressor(1)
    max_token_id = np.iinfo(layout.dtype).max
    packed = []
    for token_bytes in batch["ids"].to_pylist():
        ids = np.frombuffer(token_bytes, ID_TYPE)
        if ids.max(initial=0) > max_token_id:
            raise ValueError(
                f"The token id {ids.max()} does not fit the type {layout.dtype}."
            )
        packed.append(compressor.compress(ids.astype(layout.dtype).tobytes()))
    slots = permute(batch["sequence_id"].to_numpy(), layout.sequences, layout.key)
    return pa.record_batch({"slot": slots, "offset": batch["offset"], "packed": packed})


def _write_shards(
    batches: Iterator[pa.RecordBatch], folder: str, layout: Layout
) -> Iterator[pa.RecordBatch]:
    """Stream pieces sorted by slot into shard files, yielding an index batch per shard."""
    rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    for shard, pieces in groupby(
        rows, lambda row: row[0] // layout.sequences_per_shard
    ):
        slots, token_counts, checksums = layout.slots_of(shard), [], []

        def generate_records() -> Iterator[np.ndarray]:
            for record, num_tokens in _assemble_sequences(pieces, slots, layout):
                token_counts.append(num_tokens)
                checksums.append(zlib.crc32(record))
                yield record

        _write_then_rename(folder, shard_file_name(shard), generate_records())
        sequence_ids = permute(
            np.array(slots), layout.sequences, layout.key, inverse=True
        )
        offsets = np.arange(len(slots)) * layout.stride
        columns = [
            list(slots),
            sequence_ids,
            [shard] * len(slots),
            offsets,
            token_counts,
            checksums,
        ]
        yield pa.record_batch(columns, _INDEX_SCHEMA)


def _assemble_sequences(
    pieces: Iterable[tuple[int, int, bytes]], slots: range, layout: Layout
) -> Iterator[tuple[np.ndarray, int]]:
    """Yield each slot's padded record and its number of non-padding tokens."""
    decompress = zstandard.ZstdDecompressor().decompress
    by_slot = groupby(pieces, itemgetter(0))
    filled_slot, slot_pieces = next(by_slot)
    for slot in slots:
        record = np.full(layout.sequence_length, layout.pad_id, layout.dtype)
        num_tokens = max_end = 0
        if slot == filled_slot:
            for offset, token_bytes in sorted(
                {(start, decompress(data)) for _, start, data in slot_pieces if data}
            ):
                ids = np.frombuffer(token_bytes, layout.dtype)
                end = offset + len(ids)
                if end > len(record):
                    raise ValueError(
                        f"A piece ends at token {end} of only {len(record)}."
                    )
                record[offset:end] = ids
                num_tokens = num_tokens + max(end - max(offset, max_end), 0)
                max_end = max(max_end, end)
            filled_slot, slot_pieces = next(by_slot, (None, None))
        yield record, num_tokens


def _write_then_rename(
    folder: str, name: str, chunks: Iterable[bytes | np.ndarray]
) -> None:
    filesystem, path = _resolve_filesystem(folder)
    temp_path = f"{path}/_{name}.{uuid.uuid4().hex}.draft"
    with filesystem.open_output_stream(temp_path, buffer_size=2**20) as stream:
        for chunk in chunks:
            stream.write(chunk)
    filesystem.move(temp_path, f"{path}/{name}")


def _resolve_filesystem(folder: str) -> tuple[fs.FileSystem, str]:
    # PyArrow expects s3:// rather than Hadoop's s3a:// scheme.
    return fs.FileSystem.from_uri(str(folder).replace("s3a://", "s3://", 1))
