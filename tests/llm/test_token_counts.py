"""Token counting tests, using synthetic texts to cover pre-tokenizer and BPE merge edge cases."""

import random
import sys
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from deedstat.exceptions import InputError
from deedstat.llm import queries, scans, token_counts, transducers
from deedstat.llm.arrays import sizes_to_offsets
from deedstat.llm.token_counts import count_tokens
from deedstat.llm.tokenizing import vocab_entry_to_bytes, tokenizer_file
from deedstat.llm.transducers import START, CountingTransducer, compile_tokenizer
from tests.llm.corpus import documents, make_edge_case_rows

TOKENIZER_PATH = tokenizer_file("byte_bpe_50k.json")
TEXT_FRAGMENTS = [
    *" \n\t\r\x0b\x1c\xa0　\x85.-'''stmdSé1²́😀東",
    *["  ", "re", "ve", "ll", "the", "ing", "<|endoftext|>", "<|endoftext"],
]


@pytest.fixture(scope="module")
def library():
    tokenizer = Tokenizer.from_file(TOKENIZER_PATH)
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


@pytest.fixture(scope="module")
def machines():
    return compile_tokenizer(TOKENIZER_PATH)


def count_with_transducers(compiled_tokenizer, texts):
    (pre_tokenizer, transducer), encoded = compiled_tokenizer, [
        text.encode() for text in texts
    ]
    transducer.trim()
    symbols, is_word_start = pre_tokenizer.read(encoded)
    boundaries = np.flatnonzero(is_word_start)
    token_offsets = sizes_to_offsets(
        transducer.run(symbols, boundaries[:-1], boundaries[1:], START)[1]
    )
    return np.diff(
        token_offsets[
            np.searchsorted(boundaries, sizes_to_offsets(list(map(len, encoded))))
        ]
    ).tolist()


def make_random_texts(fragments, num_texts, fragment_limit, seed=0):
    rng = random.Random(seed)
    return [
        "".join(rng.choices(fragments, k=rng.randrange(fragment_limit)))
        for _ in range(num_texts)
    ]


def assert_token_counts_match(result_df, rows, reference_counter):
    expected = [
        (doc_id, len((text or "").encode()), reference_counter(text))
        for doc_id, text in rows
    ]
    assert Counter(map(tuple, result_df.collect())) == Counter(expected)


def test_transducer_counts_match_reference_tokenizer(machines, library, monkeypatch):
    monkeypatch.setattr(transducers, "MAX_STATES", 100)
    entries = sorted(Tokenizer.from_file(TOKENIZER_PATH).get_vocab())
    tokens = [vocab_entry_to_bytes(entry).decode(errors="ignore") for entry in entries]
    runs = [
        fragment * repeats
        for fragment in ("a", "-", "=", "0", "ab", "ÃÂ", "\n")
        for repeats in range(140)
    ]
    concatenated = make_random_texts([token.strip() for token in tokens], 5000, 6)
    for texts in (
        make_random_texts(TEXT_FRAGMENTS, 20_000, 10),
        tokens,
        concatenated,
        runs,
        [""],
    ):
        assert count_with_transducers(machines, texts) == list(map(library, texts))


def test_character_classes_match_reference_tokenizer(machines, library):
    code_points = [
        *range(0x3400),
        *range(0xA000, 0xAC00),
        *range(0xE000, sys.maxunicode, 97),
    ]
    texts = [f"a{c}{c}'s 1{c} {c}{c}!" for c in map(chr, code_points)]
    assert count_with_transducers(machines, texts) == list(map(library, texts))


def test_count_decreases_when_byte_triggers_cascading_merges():
    transducer = CountingTransducer([(b"b", b"c"), (b"a", b"bc")])
    ends = np.arange(5)
    _, counts = transducer.run(np.frombuffer(b"abcc", np.uint8), 0 * ends, ends, START)
    assert counts.tolist() == [0, 1, 2, 1, 2]


def test_prefix_scan_composes_transitions_across_levels(spark, monkeypatch):
    monkeypatch.setattr(scans, "FAN_IN", 3)
    rng, rows, expected = random.Random(0), [], []
    for key, length in [(None, 30), (1, 1), (2, 9), (3, 10)]:
        state = 0
        for position in range(length):
            transitions = (
                dict(enumerate(rng.sample(range(5), 5)))
                if (key, position) != (3, 4)
                else {}
            )
            rows.append((key, position, transitions))
            expected.append((key, position, state))
            state = transitions.get(state)
    chunks_df = spark.createDataFrame(
        rows, "key INT, position LONG, moves MAP<INT, INT>"
    )
    result_df = scans.with_entry_states(chunks_df, ["key"], F.lit(0)).select(
        "key", "position", "entry"
    )
    assert Counter(map(tuple, result_df.collect())) == Counter(expected)


@pytest.mark.parametrize(
    ("chunk", "context"), [(7, 512), (50, 1)], ids=["tiny", "blind"]
)
def test_counts_are_independent_of_chunk_boundaries(
    spark, monkeypatch, library, chunk, context
):
    """Without context, transition maps in long runs miss the true entry state, forcing a recount."""
    monkeypatch.setattr(token_counts, "CHUNK_BYTES", chunk)
    monkeypatch.setattr(token_counts, "CONTEXT_BYTES", context)
    runs = [
        prefix + fragment * 701
        for fragment in ("a", "-", "ab", "😀", " ")
        for prefix in ("", " ", "x")
    ]
    rows = list(enumerate([*make_random_texts(TEXT_FRAGMENTS, 200, 60), *runs]))
    assert_token_counts_match(
        count_tokens(documents(spark, rows), TOKENIZER_PATH), rows, library
    )


def test_handles_edge_case_rows(spark, library):
    rows = [
        *make_edge_case_rows(),
        *[(None, "=" * 40_000)] * 2,
        (904, "<|endoftext|>" * 3000),
    ]
    assert_token_counts_match(
        count_tokens(documents(spark, rows), TOKENIZER_PATH), rows, library
    )
    assert count_tokens(documents(spark, []), TOKENIZER_PATH).collect() == []
    invalid_utf8_df = spark.sql("SELECT 1 AS doc_id, STRING(X'61FF62') AS text")
    assert count_tokens(invalid_utf8_df, TOKENIZER_PATH).collect() == [
        (1, 3, library("a�b"))
    ]


def test_rejects_unsupported_tokenizer():
    with pytest.raises(InputError, match="not a plain byte-level BPE"):
        compile_tokenizer(tokenizer_file("word_bpe_49k.json"))


def test_corpus_counts_match_reference_tokenizer(spark, register, library):
    rows = (
        queries.read_corpus(spark, register, "documents")
        .select("doc_id", "text")
        .collect()
    )
    counts_df = queries.token_counts(spark, register)
    assert_token_counts_match(
        counts_df.filter("over_limit = (n_tokens > 512)").drop("over_limit"),
        rows,
        library,
    )
