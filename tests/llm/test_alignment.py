"""Tokenizer alignment tests. The short texts are synthetic and target both tokenizers' edge cases."""

import hashlib
import itertools
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from deedstat.llm import alignment, diagonal_runs, queries
from deedstat.llm.alignment import align_tokenizers
from deedstat.llm.diagonal_runs import overlapping_tokens
from deedstat.llm.tokenizing import vocab_entry_to_bytes, tokenizer_file
from deedstat.operators import lookups
from tests.llm.corpus import documents, make_edge_case_rows

TOKENIZER_PATHS = tokenizer_file("byte_bpe_50k.json"), tokenizer_file(
    "piece_bpe_32k.model"
)
TEXT_FRAGMENTS = [
    *"   \n\t\r\x00\x01\xa0　�.,;'sAb12é́😀東",
    *["the", "ing", "<|endoftext|>", "<s>", "</s>", "<unk>", "<0x41>", ");\r"],
]


def map_bytes_to_tokens(token_sizes):
    return [index for index, size in enumerate(token_sizes) for _ in range(size)]


def brute_force_alignment(rows):
    """Reference implementation: encode each full text with both tokenizers and align byte by byte."""
    tokenizer_a = Tokenizer.from_file(TOKENIZER_PATHS[0])
    tokenizer_b = SentencePieceProcessor(model_file=TOKENIZER_PATHS[1])
    tokenizer_a.encode_special_tokens = True

    def piece_to_bytes(token_id):
        piece = tokenizer_b.id_to_piece(token_id)
        if tokenizer_b.is_byte(token_id):
            return bytes([int(piece[1:-1], 16)])
        return piece.replace("▁", " ").encode()

    def align_text(text):
        a_ids = tokenizer_a.encode(f" {text}", add_special_tokens=False).ids
        b_ids = tokenizer_b.encode(text)
        token_bytes = [
            vocab_entry_to_bytes(tokenizer_a.id_to_token(n)) for n in a_ids
        ], list(map(piece_to_bytes, b_ids))
        if any(b"".join(side) != f" {text}".encode() for side in token_bytes):
            return [], []
        links = sorted(
            set(zip(*(map_bytes_to_tokens(map(len, side)) for side in token_bytes)))
        )
        groups = []
        for (prev_i, prev_j), (i, j) in itertools.pairwise([(-1, -1), *links]):
            if i > prev_i and j > prev_j:
                groups.append(([], []))
            groups[-1][0].extend(a_ids[prev_i + 1 : i + 1])
            groups[-1][1].extend(b_ids[prev_j + 1 : j + 1])
        return groups, [(a_ids[i], b_ids[j]) for i, j in links]

    alignments = [align_text(text or "") for _, text in rows]
    pair_counts = Counter(pair for _, links in alignments for pair in links)
    max_counts = defaultdict(int)
    for (_, b_id), count in pair_counts.items():
        max_counts[b_id] = max(max_counts[b_id], count)
    doc_rows = [
        (
            doc_id,
            *(sum(len(group[side]) for group in groups) for side in (0, 1)),
            len(groups),
            len(links),
            sum(pair_counts[pair] == max_counts[pair[1]] for pair in links),
            sum(pair_counts[pair] for pair in links),
            ";".join(
                "|".join(",".join(map(str, ids)) for ids in group) for group in groups
            ),
        )
        for (doc_id, _), (groups, links) in zip(rows, alignments)
    ]
    return doc_rows, [
        (*pair, n, n == max_counts[pair[1]]) for pair, n in pair_counts.items()
    ]


@settings(database=None, deadline=None)
@given(st.integers(0, 10**6), st.integers(1, 2000), st.sampled_from([0, 0.02, 0.3, 1]))
def test_overlapping_tokens_matches_brute_force(seed, size, mismatch_rate):
    rng = np.random.default_rng(seed)
    a_boundaries = rng.random(size) < rng.random()
    b_boundaries = a_boundaries ^ (rng.random(size) < mismatch_rate)
    ends = [
        np.flatnonzero(np.append(mask, True)) + 1
        for mask in (a_boundaries, b_boundaries)
    ]
    expected = sorted(
        set(zip(*(map_bytes_to_tokens(np.diff(e, prepend=0)) for e in ends)))
    )
    assert list(zip(*overlapping_tokens(*ends))) == expected


def test_one_to_one_runs_need_few_comparisons(monkeypatch):
    calls, equal_ends = [], diagonal_runs._equal_ends
    monkeypatch.setattr(diagonal_runs, "LANE_TOKENS", 10**6)
    monkeypatch.setattr(
        diagonal_runs, "_equal_ends", lambda *args: calls.append(1) or equal_ends(*args)
    )
    a_ends = np.arange(2, 200_002, 2)
    a_indices, b_indices = overlapping_tokens(
        a_ends, np.insert(a_ends, 50_000, 100_001)
    )
    assert len(calls) < 35 and set(b_indices - a_indices) == {0, 1}


@pytest.mark.parametrize("broadcast_bytes", [lookups.BROADCAST_BYTES, -1])
def test_edge_case_texts_match_brute_force(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(lookups, "BROADCAST_BYTES", broadcast_bytes)
    monkeypatch.setattr(alignment, "BLOCK_BYTES", 500)
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(12))) for _ in range(3000)
    ]
    rows = [*enumerate([*texts, "a ▁b", " " * 99, "ab" * 999]), *make_edge_case_rows()]
    result = align_tokenizers(documents(spark, rows), *TOKENIZER_PATHS)
    expected_docs, expected_pairs = brute_force_alignment(rows)
    assert (3000, 0, 0, 0, 0, 0, 0, "") in expected_docs
    assert Counter(map(tuple, result.documents().collect())) == Counter(expected_docs)
    assert sorted(result.pairs.frame.collect()) == sorted(expected_pairs)


@pytest.mark.parametrize(("block_bytes", "stretch_links"), [(5, 1), (61, 7)])
def test_chunked_long_texts_match_brute_force(
    spark, monkeypatch, block_bytes, stretch_links
):
    monkeypatch.setattr(alignment, "BLOCK_BYTES", block_bytes)
    monkeypatch.setattr(alignment, "STRETCH_LINKS", stretch_links)
    rng = random.Random(1)
    texts = ["".join(rng.choices(TEXT_FRAGMENTS, k=300)) for _ in range(20)]
    unalignable = [f"▁{texts[0]}", f"{texts[0]}▁ {texts[1]}", f"{texts[0]} ▁"]
    rows = [*enumerate([*unalignable, *texts, "東" * 99, " " * 99, "a, " * 99])]
    rows += [(None, texts[0])] * 2
    result = align_tokenizers(documents(spark, rows), *TOKENIZER_PATHS)
    expected_docs, expected_pairs = brute_force_alignment(rows)
    assert [row[-1] for row in expected_docs[:3]] == ["", "", ""]
    assert Counter(map(tuple, result.documents().collect())) == Counter(expected_docs)
    assert sorted(result.pairs.frame.collect()) == sorted(expected_pairs)


def test_long_text_is_aligned_in_bounded_chunks(monkeypatch):
    def overlapping_tokens_spy(a_ends, b_ends):
        chunk_sizes.append(a_ends[-1])
        return overlapping_tokens(a_ends, b_ends)

    chunk_sizes = []
    text = "one more line\n東京\n" * 2000
    monkeypatch.setattr(alignment, "BLOCK_BYTES", 1000)
    monkeypatch.setattr(alignment, "overlapping_tokens", overlapping_tokens_spy)
    list(
        alignment._Aligner(*TOKENIZER_PATHS).blocks(
            (pa.record_batch({"id": [1], "text": [text]}),)
        )
    )
    assert max(chunk_sizes) < 2000 and sum(chunk_sizes) == 1 + len(text.encode())


@pytest.mark.parametrize("broadcast_bytes", [lookups.BROADCAST_BYTES, -1])
@pytest.mark.parametrize("rows", [[], [(1, None), (2, "▁")]])
def test_handles_corpus_without_tokens(spark, monkeypatch, rows, broadcast_bytes):
    monkeypatch.setattr(lookups, "BROADCAST_BYTES", broadcast_bytes)
    result = align_tokenizers(documents(spark, rows, partitions=1), *TOKENIZER_PATHS)
    assert (
        sorted(result.documents().collect()) == brute_force_alignment(rows)[0]
        and not result.pairs.rows
    )


def test_corpus_alignments_match_brute_force(spark, small_register):
    docs = queries.read_corpus(spark, small_register, "documents").select(
        "doc_id", "text"
    )
    expected = [
        (*row[:-1], row[-1] and hashlib.sha256(row[-1].encode()).hexdigest())
        for row in brute_force_alignment(docs.collect())[0]
    ]
    assert sorted(queries.token_alignments(spark, small_register).collect()) == sorted(
        expected
    )
