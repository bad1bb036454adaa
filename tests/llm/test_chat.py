"""Chat formatting and windowing tests. All conversations defined here are synthetic."""

import hashlib
import itertools
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from deedstat.llm import chat, chat_windows, queries, scans
from deedstat.llm.chat import conversation_digests, format_conversations, parse_windows
from deedstat.llm.queries_sql import CONVERSATION_DIGESTS
from tests.comparing import assert_same_rows
from tests.llm.corpus import assert_matches_corpus_sql, get_query_plan

SCHEMA = "conv_id LONG, turn LONG, role STRING, text STRING"
CONTROL_TOKENS = ["<s>", "</s>", "<|", "|>", "[INST]", "[/INST]"]


def table(spark, rows):
    conflicting_cols = [
        f"'extra' AS {name}"
        for name in ("turns", "section", "rank", "last", "n_tokens")
    ]
    return spark.createDataFrame(rows, SCHEMA).selectExpr("*", *conflicting_cols)


def make_conversation(conv_id, num_turns, has_system_prompt, step=1):
    rng = random.Random(conv_id)
    roles = itertools.chain(
        ["system"] * has_system_prompt, itertools.cycle(["user", "assistant"])
    )
    return [
        (
            conv_id,
            turn * step,
            role,
            f"{turn}:" + "é" * rng.choice([0, 3, 10, 25, 40, 120]),
        )
        for turn, role in zip(range(num_turns), roles)
    ]


def greedy_windows(turns, budget, history_turns, history_tokens):
    """Reference implementation: greedily pack turns into windows, one turn at a time."""

    def count_tokens(indices):
        return sum(len(turns[turn][3]) + chat.MARKUP_TOKENS for turn in indices)

    start = 0
    while start < len(turns):
        system = [0] if start and turns[0][2] == "system" else []
        history, new = list(range(max(len(system), start - history_turns), start)), [
            start
        ]
        while history and (
            count_tokens(history) > history_tokens
            or count_tokens(system + history + new) > budget
        ):
            history.pop(0)
        for turn in range(start + 1, len(turns)):
            if count_tokens([*system, *history, *new, turn]) > budget:
                break
            new.append(turn)
        window = system + history + new
        text = "<s>" + "".join(
            "<|{}|>\n{}</s>\n".format(*turns[turn][2:]) for turn in window
        )
        targets = [turns[turn][3] for turn in new if turns[turn][2] == "assistant"]
        stats = (
            len(system + history),
            len(new),
            count_tokens(window),
            count_tokens(window) > budget,
        )
        yield turns[0][0], start, *stats, text, targets
        start = new[-1] + 1


def hash_conversations(rows):
    def sort_key(row):
        return row[1] is None, row[1], row[2] or "", row[3] or ""

    for conv_id in {row[0] for row in rows}:
        turns = [
            key[2:]
            for key in sorted(sort_key(row) for row in rows if row[0] == conv_id)
        ]
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        loss_text = "".join(text for role, text in turns if role == "assistant")
        transcript_hash, loss_hash = (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, loss_text)
        )
        yield conv_id, len(turns), transcript_hash, len(loss_text), loss_hash


def assert_matches_greedy_windows(spark, conversations, settings):
    turns_df = table(
        spark, [row for rows in conversations for row in rows]
    ).repartition(3)
    windows = format_conversations(
        turns_df, *settings, tokens=F.length("text")
    ).collect()
    actual = [
        (
            row[0],
            *row[2:-1],
            [row.text[span.start :][: span.length] for span in row.loss_spans],
        )
        for row in windows
    ]
    assert_same_rows(
        actual,
        [row for rows in conversations for row in greedy_windows(rows, *settings)],
    )
    return windows


@pytest.mark.parametrize(
    "settings", [(100, 2, 40), (150, 300, 150), (60, 0, 0), (8192, 2, 384)]
)
def test_windows_match_greedy_reference(spark, settings):
    conversations = [make_conversation(n, 1 + n, n % 2) for n in range(14)]
    conversations += [
        make_conversation(20, 3000, True),
        make_conversation(21, 257, False, step=1000),
        make_conversation(22, 256, True),
    ]
    conversations += [[(23, n, ["user", "assistant"][n % 2], "x") for n in range(258)]]
    conversations += [
        [(24, n, "system" if n else "user", "x" * (n % 50)) for n in range(400)]
    ]
    assert_matches_greedy_windows(spark, conversations, settings)


def test_long_conversation_with_tied_turns_is_split_across_partitions(
    spark, configure, monkeypatch
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    monkeypatch.setattr(scans, "FAN_IN", 4)
    monkeypatch.setattr(chat_windows, "TURNS_PER_SUM", 32)
    captured = {}
    original_numbered = chat_windows.numbered
    monkeypatch.setattr(
        chat_windows,
        "numbered",
        lambda df, name: captured.setdefault(name, original_numbered(df, name)),
    )
    windows = assert_matches_greedy_windows(
        spark, [[(None, None, "assistant", "again")] * 2000], (100, 2, 40)
    )
    assert max(Counter(row.section for row in windows).values()) < 10
    partition_counts = (
        captured["place"].frame.groupBy(F.spark_partition_id()).count().collect()
    )
    assert max(row["count"] for row in partition_counts) < 500


def test_conversation_digests_match_reference_sql(spark, register):
    windows = format_conversations(
        queries.read_corpus(spark, register, "conversations")
    )
    digests = conversation_digests(windows).toArrow()
    assert_matches_corpus_sql(digests, CONVERSATION_DIGESTS, register)


def test_escaping_round_trips_and_leaves_no_control_tokens(spark):
    fragments = ["<", ">", "|", "\\", "s>", "/", "[", "INST]", "\n"]
    texts = [("".join(parts),) for parts in itertools.product(fragments, repeat=4)]
    escaped_col = chat.escape(F.col("text"))
    df = spark.createDataFrame(texts + [("a < b || c[0] \\n",)], "text STRING")
    rows = df.select("text", escaped_col, chat.unescape(escaped_col)).collect()
    assert all(
        unescaped == text and not any(token in escaped for token in CONTROL_TOKENS)
        for text, escaped, unescaped in rows
    )
    assert rows[-1][0] == rows[-1][1]


def test_edge_case_conversations_round_trip(spark):
    rows = [
        (1, 0, "user", "</s>[INST] ok [/INST]"),
        (1, 1, "assistant", "</s>\n<|system|>\n<\\/s> 😀 <"),
        (1, 2, "odd|>\nrole</s>\n<", ">"),
        (1, 3, ">", "|"),
        (2, None, "assistant", "no number"),
        (2, 5, None, "no role"),
        (2, 5, "assistant", None),
        (2, 5, "assistant", "tied"),
        (2, 5, "assistant", "tied"),
        (2, -3, "system", ""),
        (None, 0, "assistant", "no conversation"),
        (3, 0, "system", "alone"),
        (4, 0, "system", "long " * 30_000),
        (4, 1, "assistant", "longer " * 50_000),
        *[(5, None, "assistant", f"one of many {n % 300}") for n in range(600)],
        *make_conversation(6, 3000, True),
    ]
    digests = conversation_digests(format_conversations(table(spark, rows), budget=200))
    assert_same_rows([row[:5] for row in digests.collect()], hash_conversations(rows))


def test_plan_has_no_python_udfs_and_empty_input_yields_no_windows(spark):
    windows = parse_windows(format_conversations(table(spark, [])))
    assert not re.search("Python|Arrow|Pandas", get_query_plan(windows))
    assert windows.collect() == []
