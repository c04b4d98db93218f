"""Format conversations as training windows within a token budget, using Spark SQL."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricewright.llm.chat_template import BEGIN, END, FINISH, escape_text, turn_header
from pricewright.llm.frames import null_safe_join
from pricewright.operators.dedupe import keep_last
from pricewright.operators.ordered import with_ranges
from pricewright.operators.skew import broadcast_if_small
from pricewright.workspace import stored

_MARKERS_PER_WINDOW = 2
_MARKERS_PER_TURN = 3
_SECTION_KEY = ("conv_id", "range_no", "is_split")
_SORT_COLUMNS = ("unnumbered", "turn", "role", "text")
_TURN_FIELDS = ("number", "text", "tokens", "char_end", "target_chars")


def estimated_tokens(text: Column) -> Column:
    """Estimate the subword token count: one per symbol and one per four letters or digits."""
    return F.regexp_count(text, F.lit(r"\p{Alnum}{1,4}|\S"))


@dataclass(frozen=True)
class TokenBudget:
    """Limits on a window's total `tokens` and on the turns and tokens it repeats as history."""

    tokens: int = 2048
    history_turns: int = 2
    history_tokens: int = 512
    count_tokens: Callable[[Column], Column] = estimated_tokens


def chat_windows(turns: DataFrame, budget: TokenBudget = TokenBudget()) -> DataFrame:
    """Format rows of `conv_id`, `turn` (an integer), `role` and `text` as windows of whole turns.

    Every turn is new in exactly one window. Later windows start by repeating the conversation's
    opening system turn and as much history as fits. Returns `conv_id`, `first_turn` (the 1-based
    rank of the first new turn), `text`, `n_tokens`, `n_turns`, `n_repeated` (the number of leading
    repeated turns), `loss_spans` (0-based `start` and `length`, in code points, of each new
    assistant text) and `over_budget`. Turns are never truncated: an oversized turn gets a window
    flagged as `over_budget`.

    Null roles and texts are treated as empty strings. Rows with a null `conv_id` form one
    conversation. Null turn numbers sort last, ties are broken by role and text, and duplicate rows
    are kept. Other columns are ignored, and empty input gives an empty result. Prefix sums for a
    long conversation are computed in sections across tasks, which does not affect its windows.
    """
    role, text = (F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text"))
    turn = F.col("turn").cast("long").alias("turn")
    normalized_df = turns.select(
        "conv_id", F.isnull("turn").alias("unnumbered"), turn, role, text
    )
    rendered_df = _render_turns(
        with_ranges(normalized_df, ["conv_id"], _SORT_COLUMNS), budget
    )
    return _format_windows(
        _group_into_windows(_with_prefix_sums(rendered_df, budget), budget), budget
    )


def _render_turns(df: DataFrame, budget: TokenBudget) -> DataFrame:
    """Number the turns in each section, apply the chat template and count their tokens."""
    row_number = F.row_number().over(
        Window.partitionBy(*_SECTION_KEY).orderBy(*_SORT_COLUMNS)
    )
    tokens = budget.count_tokens(escape_text(F.col("role"))) + budget.count_tokens(
        F.col("body")
    )
    numbered_df = df.withColumn("place", row_number)
    return numbered_df.withColumn("body", escape_text(F.col("text"))).select(
        *_SECTION_KEY,
        "place",
        (F.col("role") == "system").alias("by_system"),
        F.when(F.col("role") == "assistant", F.length("body")).alias("target_chars"),
        F.concat(turn_header(F.col("role")), "body", F.lit(END)).alias("text"),
        (tokens + _MARKERS_PER_TURN).cast("long").alias("tokens"),
    )


def _with_prefix_sums(df: DataFrame, budget: TokenBudget) -> DataFrame:
    """Add conversation-wide prefix sums, the `system` turn and the `recent` turns to each row."""
    increments = {
        "number": F.lit(1),
        "token_end": F.col("tokens"),
        "char_end": F.length("text"),
    }
    turn_window = Window.partitionBy(*_SECTION_KEY).orderBy("place")
    running_frame = turn_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    n_recent = budget.history_turns
    turn = F.struct(*_TURN_FIELDS)
    section_sums_df = df.withColumns(
        {name: F.sum(v).over(running_frame) for name, v in increments.items()}
    ).withColumns(
        {
            "system": F.first(F.when(F.col("by_system"), turn)).over(running_frame),
            "recent": F.collect_list(turn).over(turn_window.rowsBetween(-n_recent, 0)),
        }
    )

    section_window = Window.partitionBy("conv_id").orderBy("range_no")
    preceding_frame = section_window.rowsBetween(Window.unboundedPreceding, -1)
    preceding_turns = F.collect_list("recent").over(
        section_window.rowsBetween(-max(n_recent, 1), -1)
    )
    carryover = F.struct(
        *(F.sum(name).over(preceding_frame).alias(name) for name in increments),
        F.first("system").over(preceding_frame).alias("system"),
        F.flatten(preceding_turns).alias("recent"),
    )
    last_turns_df = keep_last(
        section_sums_df.filter("is_split"), _SECTION_KEY, ["place"]
    )
    carryover_df = stored(
        last_turns_df.select(*_SECTION_KEY, carryover.alias("before")).filter(
            "before.number > 0"
        )
    )

    recent = F.coalesce(F.concat("before.recent", "recent"), "recent")
    system = F.expr("IF(before IS NULL, system, before.system)")
    return (
        null_safe_join(
            section_sums_df, broadcast_if_small(carryover_df), _SECTION_KEY, "left"
        )
        .withColumns(
            {n: F.col(n) + F.coalesce(f"before.{n}", F.lit(0)) for n in increments}
        )
        .withColumns({"recent": recent, "system": system})
    )


def _group_into_windows(df: DataFrame, budget: TokenBudget) -> DataFrame:
    """Group turns into one row per window, based on the prefix sums of their token counts.

    The sums are divided into fixed-width buckets, and each turn is assigned to the bucket in which
    it ends. The bucket width is the window's capacity (`room`) minus the history budget
    (`allowance`), so a bucket's first turn may start that many tokens early. A turn that starts
    even earlier gets its own window. A system turn is grouped with the next turn.
    """
    system_tokens = F.coalesce("system.tokens", F.lit(0))
    capacity = budget.tokens - _MARKERS_PER_WINDOW - system_tokens
    history_budget = F.greatest(
        F.least(F.lit(budget.history_tokens), F.floor(capacity / 2)), F.lit(0)
    )
    stride = F.greatest(capacity - history_budget, F.lit(1))
    end = F.col("token_end") - system_tokens
    start = end - F.col("tokens")
    bucket = F.greatest(F.ceil((end - history_budget) / stride) - 1, F.lit(0))
    span = F.when(
        start > 0, 2 * bucket - (start < bucket * stride).cast("int")
    ).otherwise(0)

    n_preceding = F.col("number") - 1 - F.isnotnull("system").cast("int")
    n_history = F.greatest(
        F.least(n_preceding, F.lit(budget.history_turns)), F.lit(0)
    ).cast("int")
    should_repeat_system = F.col("number") > 1
    window_context = F.struct(
        F.when(should_repeat_system, F.col("system")).alias("system"),
        F.slice("recent", F.size("recent") - n_history, n_history).alias("history"),
        history_budget.alias("allowance"),
        capacity.alias("room"),
    )
    # To reduce shuffle size, attach the repeated turns only to turns that may start a window.
    previous_span = F.lag("span").over(
        Window.partitionBy(*_SECTION_KEY).orderBy("place")
    )
    history_limit = F.least(
        "opening.allowance", F.col("opening.room") - F.col("tokens")
    )
    return (
        df.withColumn("span", span)
        .withColumn(
            "opening", F.when(~previous_span.eqNullSafe(F.col("span")), window_context)
        )
        .groupBy("conv_id", "span")
        .agg(
            F.sort_array(F.collect_list(F.struct(*_TURN_FIELDS))).alias("new"),
            F.min_by("opening", "number").alias("opening"),
            F.sum("tokens").alias("tokens"),
        )
        .select(
            "conv_id",
            "new",
            "opening.system",
            "opening.history",
            history_limit.alias("spare"),
        )
    )


def _format_windows(windows_df: DataFrame, budget: TokenBudget) -> DataFrame:
    def sum_tokens(turns: Column) -> Column:
        return F.aggregate(
            turns, F.lit(0).cast("long"), lambda acc, turn: acc + turn["tokens"]
        )

    def fits_history_limit(_: Column, index: Column) -> Column:
        return sum_tokens(F.slice("history", index + 1, F.size("history"))) <= F.col(
            "spare"
        )

    def to_loss_span(turn: Column) -> Column:
        start = F.col("shift") + turn["char_end"] - len(END) - turn["target_chars"]
        return F.struct(
            start.cast("int").alias("start"), turn["target_chars"].alias("length")
        )

    repeated_turns = F.concat(
        F.array_compact(F.array("system")), F.filter("history", fits_history_limit)
    )
    text = F.concat(F.lit(BEGIN), F.array_join("turns.text", ""), F.lit(FINISH))
    char_offset = F.length("text") - len(FINISH) - F.element_at("new", -1)["char_end"]
    n_tokens = sum_tokens(F.col("turns")) + _MARKERS_PER_WINDOW
    return (
        windows_df.withColumn("turns", F.concat(repeated_turns, "new"))
        .withColumn("text", text)
        .withColumn("shift", char_offset)
        .select(
            "conv_id",
            F.col("new")[0]["number"].alias("first_turn"),
            "text",
            n_tokens.alias("n_tokens"),
            F.size("turns").alias("n_turns"),
            (F.size("turns") - F.size("new")).alias("n_repeated"),
            F.transform(
                F.filter("new", lambda t: t["target_chars"] > 0), to_loss_span
            ).alias("loss_spans"),
            (n_tokens > budget.tokens).alias("over_budget"),
        )
    )
