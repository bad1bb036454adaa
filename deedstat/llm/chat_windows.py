"""Assign conversation turns to training windows using only Spark SQL.

Windows are packed greedily, so each depends on where the previous one ended. Short conversations
are processed sequentially. Long ones are planned from token counts alone: prefix sums split them
into chunks of a few token budgets, each chunk maps every possible start of its first window to the
start of the next chunk's first window, and a prefix scan composes those transition maps. The turn
texts are then partitioned into *sections* aligned with actual window boundaries. In both cases the
windows depend only on the ``TokenBudget``, not on the partitioning.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deedstat.llm.frames import numbered
from deedstat.llm.scans import with_entry_states
from deedstat.operators.lookups import join_lookup
from deedstat.staging import checkpoint, measure

# Conversations over TURNS_PER_TASK turns are split into sections of ~BUDGETS_PER_SECTION budgets.
TURNS_PER_TASK = 256
BUDGETS_PER_SECTION = 4
TURNS_PER_SUM = 2**16


@dataclass(frozen=True)
class TokenBudget:
    """Limits on a window's total tokens and on the history it may repeat.

    Methods identify turns by their index in a row's turn array. The row must have ``sums``, the
    prefix sums of the token counts, and ``pinned``, which is 1 if the array starts with the system
    turn and 0 otherwise.
    """

    tokens: int
    history_turns: int
    history_tokens: int

    def system_turns(self, start: Column) -> Column:
        """Count the system turns repeated in a window whose first new turn is ``start``."""
        return F.least(F.col("pinned"), start)

    def cost(self, history: Column, start: Column, end: Column) -> Column:
        """Count a window's tokens from ``history`` up to ``end``, plus any repeated system turn.

        Returns null if ``end`` is out of bounds.
        """
        sums = F.col("sums")
        return sums[self.system_turns(start)] + F.get(sums, end) - sums[history]

    def opening(self, start: Column) -> Column:
        """Return a struct of ``start`` and the earliest ``history`` turn that fits the budget."""

        def fits_budget(history: Column) -> Column:
            history_fits = (
                F.col("sums")[start] - F.col("sums")[history] <= self.history_tokens
            )
            return history_fits & (self.cost(history, start, start + 1) <= self.tokens)

        earliest = F.greatest(start - self.history_turns, self.system_turns(start))
        history = F.coalesce(
            F.array_min(F.filter(F.sequence(earliest, start), fits_budget)), start
        )
        return F.struct(history.alias("history"), start.alias("start"))

    def holds(self, window_start: Column, end: Column) -> Column:
        """Check whether the window from ``window_start`` to ``end`` (exclusive) fits the budget."""
        return (
            self.cost(window_start["history"], window_start["start"], end)
            <= self.tokens
        )


def plan_windows(rows: DataFrame, budget: TokenBudget) -> DataFrame:
    """Return one row per window, with the ``turns`` it contains.

    ``rows`` must have ``conv_id`` and ``turn``, a struct that sorts in conversation order and has a
    ``role`` and a positive ``tokens`` count.
    """
    turns, n_context = F.col("turns"), F.col("lead")

    def add_turn(window_starts: Column, turn: Column) -> Column:
        fits = budget.holds(F.try_element_at(window_starts, F.lit(-1)), turn + 1)
        return F.when(fits, window_starts).otherwise(
            F.array_append(window_starts, budget.opening(turn))
        )

    def build_window(window_start: Column, index: Column) -> Column:
        history = window_start["history"]
        start = window_start["start"]
        end = F.coalesce(F.get("opened", index + 1)["start"], F.size(turns))
        system_turns = F.slice(turns, 1, budget.system_turns(start))
        return F.struct(
            (F.zeroifnull("section") + start - n_context).alias("first_turn"),
            (budget.system_turns(start) + start - history).alias("n_repeated"),
            (end - start).alias("n_new"),
            budget.cost(history, start, end).alias("n_tokens"),
            F.concat(system_turns, F.slice(turns, history + 1, end - history)).alias(
                "turns"
            ),
        )

    empty_starts = F.array().cast("ARRAY<STRUCT<history: INT, start: INT>>")
    return (
        _split_into_sections(rows, budget)
        .withColumn("sums", prefix_sums(turns["tokens"]))
        .withColumn(
            "opened",
            F.aggregate(
                F.sequence(n_context, F.size(turns) - 1), empty_starts, add_turn
            ),
        )
        .select("conv_id", "section", F.inline(F.transform("opened", build_window)))
    )


def prefix_sums(values: Column) -> Column:
    """Return an array whose element ``i`` is the sum of the first ``i`` values.

    Each pass doubles the range that a partial sum covers.
    """

    def add_shifted(sums: Column, step: Column) -> Column:
        return F.transform(sums, lambda x, i: x + F.zeroifnull(F.get(sums, i - step)))

    initial = F.array_prepend(values, 0).cast("ARRAY<LONG>")
    return F.aggregate(_powers_of_two(F.size(values)), initial, add_shifted)


def _powers_of_two(count: Column) -> Column:
    """Return the powers of two from 1 up to ``count``."""
    exponents = F.sequence(F.lit(0), F.length(F.bin(count)) - 1)
    return F.transform(exponents, lambda exponent: F.pow(2.0, exponent).cast("int"))


def _split_into_sections(rows: DataFrame, budget: TokenBudget) -> DataFrame:
    """Return one row per section or unsplit conversation, with sorted ``turns``.

    The first ``lead`` turns are context copied from earlier sections.
    """
    long_convs = measure(
        rows.groupBy("conv_id").count().filter(F.col("count") > TURNS_PER_TASK)
    )
    joined = join_lookup(rows, long_convs, ["conv_id"])
    unsplit_exprs = [
        "BIGINT(NULL) AS section",
        "false AS borrowed",
        "BOOLEAN(NULL) AS is_system",
    ]
    section_turns = joined.filter("count IS NULL").selectExpr(
        "conv_id", "turn", *unsplit_exprs
    )
    if long_convs.rows:
        # The row ID breaks ties, so even identical turns can be spread across range partitions.
        ordered = numbered(joined.filter("count > 0"), "row").frame.sort(
            "conv_id", "turn", "row"
        )
        indexed_turns = numbered(ordered.select("conv_id", "turn"), "place").frame
        assignments = measure(
            _assign_turns_to_sections(
                _replicate_turns_to_chunks(indexed_turns, budget), budget
            )
        )
        section_turns = section_turns.union(
            join_lookup(indexed_turns, assignments, ["place"]).drop("place")
        )
    return (
        section_turns.groupBy("conv_id", "section")
        .agg(
            F.sort_array(F.collect_list("turn")).alias("turns"),
            F.expr("INT(count_if(borrowed)) AS lead"),
            F.max("is_system").alias("pinned"),
        )
        .withColumn("pinned", F.expr("INT(coalesce(pinned, turns[0].role = 'system'))"))
    )


def _replicate_turns_to_chunks(
    indexed_turns: DataFrame, budget: TokenBudget
) -> DataFrame:
    """Replicate each turn's ``rank`` and token count to every chunk whose windows may include it.

    ``position`` is the index of that chunk, and ``home`` is the chunk in which the turn starts. All
    turns over the budget behave alike, so their width is capped to keep them from skipping a chunk.
    """
    chunk_size = BUDGETS_PER_SECTION * (budget.tokens + 1)
    token_counts = indexed_turns.selectExpr(
        "conv_id",
        "place",
        "turn.tokens",
        "turn.role = 'system' AS is_system",
        f"least(turn.tokens, {budget.tokens + 1}) AS width",
        f"place DIV {TURNS_PER_SUM} AS bucket",
    )
    bucket_totals = token_counts.groupBy("conv_id", "bucket").agg(
        F.expr("count(*) n"), F.expr("sum(width) w")
    )
    bucket_offsets = bucket_totals.selectExpr(
        "conv_id",
        "bucket",
        "sum(n) OVER (PARTITION BY conv_id ORDER BY bucket) - n AS turns_before",
        "sum(w) OVER (PARTITION BY conv_id ORDER BY bucket) - w AS width_before",
        f"(sum(w) OVER (PARTITION BY conv_id) - 1) DIV {chunk_size} AS last",
    )
    over_bucket = "OVER (PARTITION BY conv_id, bucket ORDER BY place)"
    first_chunk = f"greatest(offset - {budget.tokens}, 0) DIV {chunk_size}"
    last_chunk = (
        f"IF(is_system, last, least((offset + {budget.tokens}) DIV {chunk_size}, last))"
    )
    return checkpoint(
        join_lookup(token_counts, measure(bucket_offsets), ["conv_id", "bucket"])
        .withColumn("rank", F.expr(f"turns_before + row_number() {over_bucket} - 1"))
        .withColumn(
            "offset", F.expr(f"width_before + sum(width) {over_bucket} - width")
        )
        .withColumn("is_system", F.expr("is_system AND rank = 0"))
        .withColumn("home", F.expr(f"offset DIV {chunk_size}"))
        .withColumn(
            "position", F.expr(f"explode(sequence({first_chunk}, {last_chunk}))")
        )
        .select("conv_id", "position", "home", "place", "rank", "tokens", "is_system")
    )


def _assign_turns_to_sections(chunk_turns: DataFrame, budget: TokenBudget) -> DataFrame:
    """Map each turn's ``place`` to the sections that need it, keyed by their first new turn."""
    entry_states = with_entry_states(
        _build_chunk_transitions(chunk_turns, budget),
        ["conv_id"],
        F.lit(0).cast("long"),
    )
    spans = entry_states.selectExpr(
        "conv_id", "position", "entry", "moves[entry] AS exit"
    )
    in_section = (
        f"rank < exit AND (is_system OR rank >= entry - {budget.history_turns})"
    )
    assigned = join_lookup(chunk_turns, measure(spans), ["conv_id", "position"]).filter(
        in_section
    )
    return assigned.selectExpr(
        "place", "entry AS section", "rank < entry AS borrowed", "is_system"
    )


def _build_chunk_transitions(chunk_turns: DataFrame, budget: TokenBudget) -> DataFrame:
    """Per chunk, map each possible start rank of its first window to that of the next chunk."""
    sums, chunk_start, chunk_end, steps = *map(
        F.col, ["sums", "lead", "beyond"]
    ), _powers_of_two(F.size("sums"))

    def find_window_end(window_start: Column) -> Column:
        def extend(end: Column, step: Column) -> Column:
            return F.when(budget.holds(window_start, end + step), end + step).otherwise(
                end
            )

        return F.aggregate(F.reverse(steps), window_start["start"] + 1, extend)

    def jump_pointers(ends: Column, _: Column) -> Column:
        return F.transform(
            ends, lambda end: F.when(end < chunk_end, ends[end]).otherwise(end)
        )

    def build_transition(end: Column, start: Column) -> Column:
        is_candidate = (
            (start >= chunk_start)
            & (start < chunk_end)
            & (sums[start] - sums[chunk_start] <= budget.tokens)
        )
        return F.when(
            is_candidate,
            F.struct(*(F.col("first") + i - chunk_start for i in (start, end))),
        )

    chunks = chunk_turns.groupBy("conv_id", "position").agg(
        F.expr("sort_array(collect_list(struct(rank, tokens))).tokens AS tokens"),
        F.expr("INT(count_if(home < position)) AS lead"),
        F.expr("INT(count_if(home <= position)) AS beyond"),
        F.expr("min(IF(home = position, rank, NULL)) AS first"),
        F.expr("INT(max(is_system)) AS pinned"),
    )
    ends = F.transform(
        F.transform("tokens", lambda _, start: budget.opening(start)), find_window_end
    )
    transitions = F.map_from_entries(
        F.array_compact(
            F.transform(F.aggregate(steps, ends, jump_pointers), build_transition)
        )
    )
    with_sums = chunks.withColumn("sums", prefix_sums(F.col("tokens")))
    return with_sums.select("conv_id", "position", transitions.alias("moves"))
