import hashlib
import struct
import zlib

import numpy as np
import pytest
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from deedstat.exceptions import InputError
from deedstat.llm import queries
from deedstat.llm.tokenizing import tokenizer_file
from deedstat.llm.training_order import (
    permute,
    read_layout,
    read_sequences,
    write_training_shards,
)
from tests.llm.corpus import documents, make_edge_case_rows, splitmix64_finalize


def make_pieces_df(spark, rows):
    encoded = [
        (*position, None if ids is None else np.array(ids, "<u4").tobytes())
        for *position, ids in rows
    ]
    df = spark.createDataFrame(encoded, "sequence_id LONG, offset LONG, ids BINARY")
    return df.selectExpr(
        "*", "'extra' AS slot", "'extra' AS shard", "'extra' AS packed"
    )


@pytest.mark.parametrize("count", [1, 2, 3, 16, 17, 1000, 65_537])
def test_permute_is_a_bijection(count):
    slots = permute(np.arange(count), count, "key")
    assert sorted(slots) == list(range(count))
    assert permute(slots, count, "key", inverse=True).tolist() == list(range(count))


@pytest.mark.parametrize(
    ("count", "side"), [(3, 2), (17, 8), (1000, 32), (10**15, 2**25)]
)
def test_permute_matches_reference_feistel_network(count, side):
    def compute_slot(value):
        left, right = divmod(value, side)
        for subkey in struct.unpack("<8Q", hashlib.shake_256(b"key").digest(64)):
            left, right = right, left ^ splitmix64_finalize(right ^ subkey) % side
        permuted = right * side + left
        return permuted if permuted < count else compute_slot(permuted)

    sequence_ids = range(0, count, 1 + count // 2000)
    assert permute(np.array(sequence_ids), count, "key").tolist() == list(
        map(compute_slot, sequence_ids)
    )


def test_permutations_are_pseudorandom_and_differ_by_key():
    ids = np.arange(20_000)
    slots_a, slots_b = (permute(ids, len(ids), key) for key in ("epoch-0", "epoch-1"))
    assert (
        np.abs(
            np.corrcoef([ids, slots_a, slots_b, np.roll(slots_a, 1)]) - np.eye(4)
        ).max()
        < 0.03
    )
    large_slots = permute(ids, 10**15, "key")
    assert (
        large_slots.max() < 10**15
        and (permute(large_slots, 10**15, "key", inverse=True) == ids).all()
    )


def test_packed_documents_can_be_read_back_from_any_slot(spark, tmp_path):
    packed_df = queries.pack_corpus(documents(spark, make_edge_case_rows()))
    output_dir = (tmp_path / "out").as_uri()
    index = sorted(
        write_training_shards(
            packed_df, output_dir, "key", sequences_per_shard=16
        ).collect()
    )
    expected = np.zeros((len(index), 2048), "<u2")
    for row in packed_df.collect():
        expected[row.sequence_id, row.offset :][: row.length] = np.frombuffer(
            row.ids, "<u4"
        )
    ordered = expected[[row.sequence_id for row in index]]
    assert [row.slot for row in index] == sorted(row.sequence_id for row in index)
    assert [row.crc32 for row in index] == list(map(zlib.crc32, ordered))
    assert index[21][2:4] == (1, 5 * 4096)
    files = sorted(tmp_path.glob("out/*.bin"))
    assert (
        len(files) > 2
        and b"".join(file.read_bytes() for file in files) == ordered.tobytes()
    )
    for start_slot in (0, 16, 21, len(index) - 1, len(index), len(index) + 99):
        assert [
            ids.tolist() for ids in read_sequences(output_dir, start_slot)
        ] == ordered[start_slot:].tolist()


def test_handles_duplicate_overlapping_and_invalid_pieces(spark, tmp_path):
    rows = [
        (0, 0, [1, 2]),
        (0, 0, [1, 2]),
        (0, 1, [70_000, 4]),
        (3, 2, [5]),
        (3, 0, []),
    ]
    rows += [(4, 0, None), (None, 0, [6]), (0, None, [6]), (-1, 0, [6])]
    index_df = write_training_shards(
        make_pieces_df(spark, rows), str(tmp_path), "key", 4, 1, "<u4", pad_id=9
    )
    sequences = [ids.tolist() for ids in read_sequences(str(tmp_path))]
    assert {
        row.sequence_id: (sequences[row.slot], row.n_tokens)
        for row in index_df.collect()
    } == {
        0: ([1, 70_000, 4, 9], 3),
        3: ([9, 9, 5, 9], 1),
        **dict.fromkeys([1, 2, 4], ([9, 9, 9, 9], 0)),
    }


def test_empty_input_writes_no_shards_and_non_empty_output_dir_is_rejected(
    spark, tmp_path
):
    assert (
        write_training_shards(make_pieces_df(spark, []), str(tmp_path), "key").collect()
        == []
    )
    assert list(read_sequences(str(tmp_path))) == []
    with pytest.raises(InputError, match="not empty"):
        write_training_shards(make_pieces_df(spark, []), str(tmp_path), "key")


@pytest.mark.parametrize("piece", [(0, 0, [70_000]), (0, 3, [1, 2])])
def test_overflowing_piece_fails_job_without_writing_layout(spark, tmp_path, piece):
    with pytest.raises(PythonException, match="does not fit|ends at token 5"):
        write_training_shards(
            make_pieces_df(spark, [piece]), str(tmp_path), "key", sequence_length=4
        )
    with pytest.raises(FileNotFoundError):
        read_layout(str(tmp_path))


def test_failed_job_can_be_retried_in_place_only_with_same_layout(spark, tmp_path):
    rows = [(n, 0, [n, n]) for n in range(9)]
    output_dir = str(tmp_path)
    with pytest.raises(PythonException, match="ends at token 5"):
        write_training_shards(
            make_pieces_df(spark, [*rows, (8, 3, [1, 2])]), output_dir, "key", 4, 2
        )
    with pytest.raises(InputError, match="not empty"):
        write_training_shards(
            make_pieces_df(spark, rows), output_dir, "another key", 4, 2
        )
    index = sorted(
        write_training_shards(
            make_pieces_df(spark, rows), output_dir, "key", 4, 2
        ).collect()
    )
    assert [ids[0] for ids in read_sequences(output_dir)] == [
        row.sequence_id for row in index
    ]
    assert (
        spark.read.parquet(f"{output_dir}/{read_layout(output_dir).index}").count()
        == len(index)
        == 9
    )


def test_shards_contain_each_corpus_token_exactly_once(spark, small_register, tmp_path):
    index = sorted(
        queries.training_shards(spark, small_register, str(tmp_path)).collect()
    )
    records = zip(index, read_sequences(str(tmp_path)), strict=True)
    written_ids = np.concatenate([ids[: row.n_tokens] for row, ids in records])
    tokenizer = Tokenizer.from_file(tokenizer_file(queries.VOCABULARY))
    docs = queries.read_corpus(spark, small_register, "documents").collect()
    expected_ids = [
        n
        for doc in docs
        for n in [*tokenizer.encode(doc.text or "").ids, queries.END_ID]
    ]
    assert sorted(written_ids.tolist()) == sorted(expected_ids)
