r"""Format conversations as training windows within a token budget, using only Spark SQL.

A window is ``<s>`` followed by turns of the form ``<|role|>\ntext</s>\n``. Window boundaries are
computed from prefix sums of the turns' token counts. Each window after the first starts with the
conversation's system turn and some recent history. These repeated turns are excluded from the loss,
so every assistant turn is trained on exactly once.

Control strings in a role or text are escaped with a backslash after their first character, as in
``<\/s>``. If there are already backslashes at that position, one more is added. Escaping is
reversible and leaves all other text unchanged.
"""

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from deedstat.llm.chat_windows import TokenBudget, plan_windows, prefix_sums
from deedstat.llm.frames import text_or_empty

START = "<s>"
ROLE_OPEN = "<|"
ROLE_CLOSE = "|>\n"
TURN_END = "</s>\n"
MARKUP_TOKENS = 4

# Matches the first character of <s>, </s>, <|, |>, [INST] or [/INST], even if already escaped.
_CONTROL_PATTERN = r"(<(?=\\*+(?:/?s>|\|))|\|(?=\\*+>)|\[(?=\\*+/?INST\]))"
_TOKEN_PATTERN = r"[\p{L}\p{N}]{1,4}|[^\s\p{L}\p{N}]"


def escape(text: Column) -> Column:
    """Escape each control string by inserting a backslash after its first character."""
    return F.regexp_replace(text, _CONTROL_PATTERN, r"$1\\")


def unescape(text: Column) -> Column:
    """Remove the backslashes inserted by ``escape``."""
    return F.regexp_replace(text, _CONTROL_PATTERN + r"\\", "$1")


def format_conversations(
    turns: DataFrame,
    budget: int = 1024,
    history_turns: int = 2,
    history_tokens: int = 384,
    tokens: Column | None = None,
) -> DataFrame:
    """Split conversations (``conv_id``, ``turn``, ``role``, ``text``) into formatted windows.

    ``tokens`` is the token count of a row's text. If missing or negative, it is estimated as one
    token per punctuation mark and per four letters or digits of a word. Markup adds
    ``MARKUP_TOKENS`` per turn. A window repeats up to ``history_turns`` turns totaling at most
    ``history_tokens``, and only as many as leave room for its first new turn. New turns are then
    added greedily until the next would exceed the budget. Returns one row per window:

    - ``conv_id``, and the ``section`` in which the window was formatted. ``section`` is null unless
      the conversation was long enough to be split across tasks, and does not affect other columns;
    - ``first_turn``: the zero-based index of the first new turn;
    - ``n_repeated`` and ``n_new``: turn counts; ``n_tokens``: their total token count;
    - ``over_budget``: turns are never truncated, so one that does not fit alongside the system turn
      gets its own window with this flag set;
    - ``text``, and ``loss_spans``: the ``start`` and ``length``, in code points, of the text of
      each new assistant turn.

    The system turn is the first turn, if its role is ``system``. Null roles and texts are treated
    as empty, and rows with a null ``conv_id`` form one conversation. Null turn numbers sort last,
    ties are broken by role and then text, and duplicate rows are kept as separate turns. Other
    columns are ignored. Empty input produces no windows.
    """
    if min(budget, history_turns, history_tokens) < 0:
        raise ValueError("The budget and the history must not be negative.")
    estimate = F.regexp_count(text_or_empty("text"), F.lit(_TOKEN_PATTERN))
    token_count = (
        estimate
        if tokens is None
        else F.coalesce(F.when(tokens >= 0, tokens), estimate)
    )
    turns_df = turns.select(
        "conv_id",
        F.struct(
            F.isnull("turn").alias("unnumbered"),
            F.col("turn").cast("long").alias("number"),
            text_or_empty("role").alias("role"),
            text_or_empty("text"),
            (token_count.cast("long") + MARKUP_TOKENS).alias("tokens"),
        ).alias("turn"),
    )
    return _render_windows(
        plan_windows(turns_df, TokenBudget(budget, history_turns, history_tokens)),
        budget,
    )


def parse_windows(windows: DataFrame) -> DataFrame:
    """Parse formatted window text, adding ``new_turns`` (role, text) and ``loss_text``."""

    def parse_turn(block: Column) -> Column:
        role_end = F.instr(F.substr(block, F.lit(len(ROLE_OPEN) + 1)), ROLE_CLOSE)
        role = F.substr(block, F.lit(len(ROLE_OPEN) + 1), role_end - 1)
        text = F.substr(block, role_end + len(ROLE_OPEN + ROLE_CLOSE))
        return F.struct(unescape(role).alias("role"), unescape(text).alias("text"))

    def extract_span_text(span: Column) -> Column:
        return unescape(F.substr("text", span["start"] + 1, span["length"]))

    blocks = F.split(F.substr("text", F.lit(len(START) + 1)), TURN_END)
    new_blocks = F.filter(
        blocks, lambda block, index: (index >= F.col("n_repeated")) & (block != "")
    )
    loss_text = F.array_join(F.transform("loss_spans", extract_span_text), "")
    return windows.withColumns(
        {"new_turns": F.transform(new_blocks, parse_turn), "loss_text": loss_text}
    )


def conversation_digests(windows: DataFrame) -> DataFrame:
    r"""Audit formatted windows by parsing them and computing counts and digests per conversation.

    ``turns_sha256`` hashes ``role\ntext\n`` of every turn, and ``loss_sha256`` hashes all text in
    the loss spans. Partial SHA-256 digests cannot be merged, so unlike formatting, this audit
    requires each conversation to fit in a single string.
    """

    def concat_field(field: str) -> Column:
        return F.array_join(F.col("parts")[field], "")

    def aggregate_parts(
        grouped: GroupedData, order_col: str, *extra_aggs: Column
    ) -> DataFrame:
        parts = F.sort_array(F.collect_list(F.struct(order_col, *text_cols))).alias(
            "parts"
        )
        return grouped.agg(
            parts, *(F.sum(name).alias(name) for name in count_cols), *extra_aggs
        )

    lines = F.transform(
        "new_turns", lambda t: F.concat_ws("\n", t["role"], t["text"], F.lit(""))
    )
    text_cols = {"turns": F.array_join(lines, ""), "loss": F.col("loss_text")}
    count_cols = {
        "n_turns": F.size("new_turns"),
        "loss_chars": F.length("loss_text"),
        "formatted_chars": F.length("text"),
        "n_windows": F.lit(1),
        "repeated_turns": F.col("n_repeated"),
    }
    # A section's windows are already co-located. For single-section conversations, only the digests
    # are shuffled, not the text.
    parsed = parse_windows(windows).withColumns(text_cols | count_cols)
    is_single_section = F.isnull("section")
    sections = aggregate_parts(
        parsed.groupBy("conv_id", "section"), "first_turn"
    ).select(
        "*",
        *(
            F.when(~is_single_section, concat_field(name)).alias(name)
            for name in text_cols
        ),
        F.when(
            is_single_section,
            F.struct(*(F.sha2(concat_field(n), 256).alias(n) for n in text_cols)),
        ).alias("done"),
    )
    conversations = aggregate_parts(
        sections.groupBy("conv_id"), "section", F.max("done").alias("done")
    )
    turns_digest, loss_digest = (
        F.coalesce(f"done.{name}", F.sha2(concat_field(name), 256)).alias(
            f"{name}_sha256"
        )
        for name in text_cols
    )
    return conversations.select(
        "conv_id",
        "n_turns",
        turns_digest,
        "loss_chars",
        loss_digest,
        *list(count_cols)[2:],
    )


def _render_windows(windows: DataFrame, budget: int) -> DataFrame:
    def build_turn_part(turn: Column, index: Column) -> Column:
        header = F.concat(F.lit(ROLE_OPEN), escape(turn["role"]), F.lit(ROLE_CLOSE))
        is_target = (turn["role"] == "assistant") & (index >= F.col("n_repeated"))
        body = escape(turn["text"])
        return F.struct(
            header.alias("head"), body.alias("body"), is_target.alias("target")
        )

    def render_turn(part: Column) -> Column:
        return F.concat(part["head"], part["body"], F.lit(TURN_END))

    def build_loss_span(part: Column, offset: Column) -> Column:
        start = (len(START) + offset + F.length(part["head"])).cast("int")
        span = F.struct(start.alias("start"), F.length(part["body"]).alias("length"))
        return F.when(part["target"], span)

    rendered = (
        windows.withColumn("parts", F.transform("turns", build_turn_part))
        .withColumn("blocks", F.transform("parts", render_turn))
        .withColumn("lengths", F.transform("blocks", lambda text: F.length(text)))
    )
    loss_spans = F.zip_with("parts", prefix_sums(F.col("lengths")), build_loss_span)
    return rendered.select(
        *windows.drop("turns").columns,
        (F.col("n_tokens") > budget).alias("over_budget"),
        F.concat(F.lit(START), F.array_join("blocks", "")).alias("text"),
        F.array_compact(loss_spans).alias("loss_spans"),
    )
