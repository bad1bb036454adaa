import itertools
import random
import zlib
from collections import Counter, defaultdict
from string import ascii_uppercase

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, normalizers, pre_tokenizers

from deedstat.llm import queries
from deedstat.llm.packing import find_best_fill, pack, pack_documents, plan_patterns
from deedstat.llm.tokenizing import WordwiseEncoder, tokenizer_file
from tests.llm.corpus import documents, make_edge_case_rows, make_text

HISTOGRAMS = st.dictionaries(st.integers(1, 30), st.integers(0, 5), max_size=5)
TEXT_FRAGMENTS = [
    *" \n\t\r\x0b\xa0 　\x85.,'sAbΣé1́😀",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
]


def assert_contiguous_packing(rows, capacity):
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert (
        sorted(sequence_lengths) == list(range(len(sequence_lengths)))
        and max(sequence_lengths.values()) <= capacity
    )
    return list(sequence_lengths.values())


def assert_same_token_ids(tokenizer, chunks):
    encoded = WordwiseEncoder(tokenizer).encode(
        [[t.encode() for t in texts] for texts in chunks]
    )
    for texts, (ids, offsets) in zip(chunks, encoded, strict=True):
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [
            ids[start:end].tolist() for start, end in itertools.pairwise(offsets)
        ] == expected


@pytest.mark.parametrize("vocabulary", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_wordwise_encoding_matches_tokenizer(vocabulary):
    tokenizer = Tokenizer.from_file(tokenizer_file(vocabulary))
    rng = random.Random(0)
    assert WordwiseEncoder(tokenizer).wordwise
    chunks = [
        ["".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(4000)]
        for fragments in (TEXT_FRAGMENTS, TEXT_FRAGMENTS[:-2])
    ]
    assert_same_token_ids(tokenizer, [*chunks, [""], ["<|startoftext|>"], ["", ""]])
    assert_same_token_ids(tokenizer, [[""]])


@pytest.mark.parametrize("vocabulary", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoding_matches_tokenizer_for_all_latin1_pairs(vocabulary):
    pairs = map("".join, itertools.product(map(chr, range(256)), repeat=2))
    texts = [f"{pair} {pair}  {pair}" for pair in pairs]
    assert_same_token_ids(Tokenizer.from_file(tokenizer_file(vocabulary)), [texts])


def make_accented_capital_texts():
    marks = list(map(chr, range(0x300, 0x370)))
    return [
        " ".join(f"{capital}{mark}ahan" for mark in marks)
        for capital in ascii_uppercase
    ]


def test_accent_that_composes_only_with_lowercase_stays_decomposed(spark, tmp_path):
    tokenizer = Tokenizer.from_file(tokenizer_file(queries.VOCABULARY))
    texts = ["J\u030cahan and H\u0331alid", *make_accented_capital_texts()]
    assert_same_token_ids(tokenizer, [texts, " ".join(texts).split()])
    documents(spark, list(enumerate(texts))).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    pieces = queries.packed_pieces(spark, str(tmp_path)).collect()
    for piece in pieces:
        ids = [*tokenizer.encode(texts[piece.doc_id]).ids, queries.END_ID]
        piece_ids = np.array(ids[piece.start :][: piece.length], "<u4")
        assert (piece.doc_tokens, piece.ids_crc32) == (len(ids), zlib.crc32(piece_ids))
    assert {piece.doc_id for piece in pieces} == set(range(len(texts)))


def test_encoding_respects_multiword_normalizers_and_added_tokens():
    tokenizer = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    tokenizer.normalizer = normalizers.Replace("rare phrase", "x")
    assert_same_token_ids(tokenizer, [["a rare phrase here"]])
    tokenizer = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    tokenizer.add_tokens(["rare phrase"])
    assert_same_token_ids(tokenizer, [["a rare phrase here"]])


def test_context_dependent_tokenizer_falls_back_to_full_text_encoding():
    tokenizer = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    assert not WordwiseEncoder(tokenizer).wordwise
    assert_same_token_ids(tokenizer, [["one, two\nthree.", ""]])


@settings(database=None, deadline=None)
@given(HISTOGRAMS, st.integers(0, 60))
def test_best_fill_matches_brute_force(available, capacity):
    choices = itertools.product(*(range(count + 1) for count in available.values()))
    sums = (
        sum(length * n for length, n in zip(available, counts)) for counts in choices
    )
    selected = find_best_fill(available, capacity)
    assert selected <= Counter(available)
    assert sum(selected.elements()) == max(total for total in sums if total <= capacity)


@settings(database=None, deadline=None)
@given(HISTOGRAMS, st.sampled_from([1, 10**12]))
def test_patterns_cover_histogram_exactly_at_any_scale(histogram, factor):
    scaled = Counter({length: n * factor for length, n in histogram.items()})
    used = Counter()
    for pattern in plan_patterns(scaled, 30):
        assert sum(length * count for length, count in pattern.counts.items()) <= 30
        used.update(
            {length: n * pattern.repeats for length, n in pattern.counts.items()}
        )
    assert used == scaled


def test_fills_sequences_where_first_fit_would_leave_gaps(spark):
    lengths = [5, 4, 3, 3, 3, 2] * 200 + [None, 0, 11]
    items_df = spark.createDataFrame(
        zip(itertools.cycle(range(5)), lengths), "k INT, length INT"
    )
    rows = pack(
        items_df.selectExpr("*", "'old' AS offset", "1 AS rank"), 10, ["k"]
    ).collect()
    assert {row.length for row in rows if row.sequence_id is None} == {None, 0, 11}
    sequence_lengths = assert_contiguous_packing(
        [row for row in rows if row.sequence_id is not None], 10
    )
    assert sum(sequence_lengths) == 4000 and len(sequence_lengths) <= 401


def test_packing_edge_cases_is_lossless_regardless_of_partitioning(spark):
    rows = (
        make_edge_case_rows()
        + [(n, make_text(n, n)) for n in range(40)]
        + [(50, "a " * 63), (51, "a " * 64)]
    )
    path = tokenizer_file("word_bpe_49k.json")
    pieces = pack_documents(documents(spark, rows), path, 1, 64).collect()
    tokenizer = Tokenizer.from_file(path)
    expected = Counter()
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for start in range(0, len(ids), 64):
            piece_ids = ids[start : start + 64]
            expected[
                doc_id,
                start,
                len(piece_ids),
                zlib.crc32(piece_ids),
                len(ids),
                piece_ids.tobytes(),
            ] += 1
    assert Counter((*row[:5], row.ids) for row in pieces) == expected
    assert_contiguous_packing(pieces, 64)
    repartitioned_pieces = pack_documents(
        documents(spark, rows[::-1], 2), path, 1, 64
    ).collect()
    assert Counter(repartitioned_pieces) == Counter(pieces)


def test_splits_documents_to_limit_padding_when_none_are_short(spark):
    rows = [
        (n, " ".join(random.Random(n).choices("abcdefgh", k=34 + n % 9)))
        for n in range(300)
    ]
    rows += [(300, "z " * 63), (301, "y x " * 84)]
    path = tokenizer_file("word_bpe_49k.json")
    pieces = sorted(pack_documents(documents(spark, rows), path, 1, 64).collect())
    sequence_lengths = assert_contiguous_packing(pieces, 64)
    tokenizer = Tokenizer.from_file(path)
    assert 64 * len(sequence_lengths) < 1.01 * sum(sequence_lengths) + 64
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 1], "<u4"
        )
        doc_pieces = [row for row in pieces if row.doc_id == doc_id]
        assert b"".join(row.ids for row in doc_pieces) == ids.tobytes()
        assert len(doc_pieces) <= len(ids) // 64 + 2 * bool(len(ids) % 64)
        for row in doc_pieces:
            assert row.ids_crc32 == zlib.crc32(ids[row.start : row.start + row.length])
    unsplit_pieces = pack_documents(
        documents(spark, rows), path, 1, 64, max_padding=1
    ).collect()
    assert (
        len(unsplit_pieces) == len(assert_contiguous_packing(unsplit_pieces, 64)) == 304
    )


def test_empty_table_returns_no_pieces(spark):
    assert queries.pack_corpus(documents(spark, [])).collect() == []


def test_corpus_is_packed_with_little_padding(spark, register):
    sequence_lengths = assert_contiguous_packing(
        queries.packed_pieces(spark, register).collect(), 2048
    )
    assert sum(sequence_lengths) > 0.995 * 2048 * len(sequence_lengths)
