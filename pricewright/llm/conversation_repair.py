"""Repair conversations whose turns are blank, duplicated, missing or assigned the wrong role.

Fault detection and edits run in Spark SQL; the parser in `role_grammar` receives one symbol per
turn. Conversations of any length are split into sections that are parsed in parallel. Only the
per-section transition costs are combined in a single task, and the result is the same as parsing
the whole conversation at once.
"""

import hashlib
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import cache
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricewright.llm.role_grammar import (
    ACCEPTED,
    OTHER,
    START,
    UNUSABLE,
    EditCosts,
    SectionTransition,
    RoleParser,
    find_best_route,
)
from pricewright.operators.ordered import with_ranges
from pricewright.workspace import collect_to_local_df, stored

FAULTS = ("blank", "duplicate", "truncated")

# `copy` is only a tie-breaker, so that long runs of identical rows can also be split into sections.
_SORT_COLUMNS = ("given_turn", "given_role", "text", "copy")
_EDIT_NAMES = {"K": "keep", "R": "rerole", "D": "delete", "I": "insert"}
_VALID_ROLE_TRANSITIONS = (("s", "u"), ("u", "a"), ("a", "u"))

_TRANSITION_TYPE = pa.struct(
    [
        (name, pa.string() if name in ("entry", "exit") else pa.int64())
        for name in SectionTransition._fields
    ]
)
_COUNT_COLUMNS = ("gaps", *FAULTS, "illegal", "cost")
_REPORT_SCHEMA = pa.schema(
    [(name, pa.int64()) for name in ("conv_id", *_COUNT_COLUMNS)]
    + [(name, pa.string()) for name in ("audit", "repaired_sha256")]
)
_REPORT_BATCH_ROWS = 1_000


def compute_conversation_edits(
    turns: DataFrame, costs: EditCosts = EditCosts()
) -> DataFrame:
    """Compute the minimum-cost edits that make each conversation well formed, one edit per row.

    `turns` has integer `conv_id` and `turn` columns, plus `role` and `text`. A well-formed
    conversation is either empty or an optional system turn followed by user/assistant pairs. Roles
    are identified by their first letter. Among equal-cost repairs, the one whose edit initials sort
    first is chosen.

    Returns `conv_id`, `position` (0-based), `edit` (keep, rerole, delete or insert), its `cost`,
    the input row's `given_turn`, `given_role` and `fault`, and the repaired `turn` (0-based),
    `role` and `text`. Deleted rows have a null `turn` and `role`; inserted rows have an empty text
    and null input fields. `fault` is the first that applies of: blank, duplicate (same role and
    text as an earlier row), truncated (not ending in `.`, `!` or `?`). Blank and duplicate rows are
    always deleted.

    Null roles and texts are treated as a single space. Rows with a null `conv_id` form one
    conversation. Null turn numbers sort first and ties are broken by role and text, so a repeated
    row is a duplicate. Texts may have any length. Other columns are ignored, and empty input gives
    an empty result.
    """
    flagged_df = _with_faults(stored(_split_into_sections(turns)))
    symbols = F.sort_array(
        F.collect_list(F.struct("number", _grammar_symbol().alias("symbol")))
    )["symbol"]
    sections_df = flagged_df.groupBy("section", "is_split").agg(
        F.array_join(symbols, "").alias("symbols")
    )
    states_df = collect_to_local_df(
        _resolve_section_states(sections_df.filter("is_split"), costs)
    )
    edit_plans_df = sections_df.join(F.broadcast(states_df), "section", "left").select(
        "section", "edits_before", "turns_before", _edit_steps(costs).alias("steps")
    )
    return _apply_edits(flagged_df.join(edit_plans_df.hint("merge"), "section"), costs)


def repair_conversations(turns: DataFrame, costs: EditCosts = EditCosts()) -> DataFrame:
    """Return `conv_id`, `turn`, `role` and `text` as repaired by `compute_conversation_edits`."""
    edits = compute_conversation_edits(turns, costs)
    return edits.filter(F.col("edit") != "delete").select(
        "conv_id", "turn", "role", "text"
    )


def build_repair_report(edits: DataFrame) -> DataFrame:
    """Summarize the faults and edits from `compute_conversation_edits`, one row per conversation.

    `gaps` counts the turn numbers missing between the first and last turn, `illegal` counts invalid
    role transitions between adjacent turns, and each fault column counts the rows with that fault.
    `audit` concatenates the initials of the edits. `repaired_sha256` hashes the repaired turns as
    lines of `role:text`.

    The hash cannot be merged from partial results, so each conversation is streamed through a
    single task, which buffers only its audit string.
    """

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        summaries = (
            _summarize_conversation(*group)
            for group in groupby(rows, itemgetter("conv_id"))
        )
        while chunk := list(islice(summaries, _REPORT_BATCH_ROWS)):
            yield pa.RecordBatch.from_pylist(chunk, _REPORT_SCHEMA)

    lines_df = edits.select(
        *("conv_id", "position", "edit", "cost", "fault", "given_turn"),
        F.substring("given_role", 1, 1).alias("initial"),
        F.concat("role", F.lit(":"), "text").cast("binary").alias("line"),
    )
    sorted_df = lines_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", "position"
    )
    return sorted_df.mapInArrow(summarize_partition, _to_ddl(_REPORT_SCHEMA))


def _split_into_sections(turns: DataFrame) -> DataFrame:
    normalized_df = turns.select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.col("turn").cast("long").alias("given_turn"),
        F.coalesce("role", F.lit(" ")).alias("given_role"),
        F.coalesce("text", F.lit(" ")).alias("text"),
        F.monotonically_increasing_id().alias("copy"),
    )
    dedupe_key = F.concat_ws(":", F.length("given_role"), "given_role", "text")
    return with_ranges(normalized_df, ["conv_id"], _SORT_COLUMNS).select(
        F.struct("conv_id", "range_no").alias("section"),
        "is_split",
        *_SORT_COLUMNS,
        F.unhex(F.sha2(dedupe_key, 256)).alias("said"),
    )


def _with_faults(df: DataFrame) -> DataFrame:
    """Add each row's `fault` and its 0-based `number` within its section.

    To detect duplicates across sections, a marker row with null text is added to a section for each
    of its content hashes that also occurs in an earlier section.
    """
    first_section = F.min("section").over(Window.partitionBy("section.conv_id", "said"))
    duplicate_markers_df = (
        df.filter("is_split")
        .select("section", "is_split", "said")
        .distinct()
        .withColumn("is_echo", F.col("section") > first_section)
        .filter("is_echo")
    )
    section_key = ("section", "is_split")
    occurrence = F.row_number().over(
        Window.partitionBy(*section_key, "said").orderBy(*_SORT_COLUMNS)
    )
    row_index = (
        F.row_number().over(Window.partitionBy(*section_key).orderBy(*_SORT_COLUMNS))
        - 1
    )
    last_char = F.right(F.btrim("text", F.lit(" \t\n\x0b\x0c\r")), F.lit(1))
    fault = (
        F.when(F.col("last") == "", "blank")
        .when(occurrence > 1, "duplicate")
        .when(~F.col("last").isin(".", "!", "?"), "truncated")
    )
    return (
        df.unionByName(duplicate_markers_df.drop("is_echo"), allowMissingColumns=True)
        .repartition("section")
        .withColumn("last", last_char)
        .withColumn("fault", fault)
        .filter(F.isnotnull("text"))
        .withColumn("number", row_index)
    )


def _grammar_symbol() -> Column:
    initial = F.substring("given_role", 1, 1)
    role = F.when(initial.isin("s", "u", "a"), initial).otherwise(OTHER)
    return (
        F.when(F.isnull("fault"), role)
        .when(F.col("fault") == "truncated", F.upper(role))
        .otherwise(UNUSABLE)
    )


def _resolve_section_states(sections_df: DataFrame, costs: EditCosts) -> DataFrame:
    """Resolve each section's entry and exit states (stack tops) and its edit and turn offsets.

    Only sections at a split boundary are passed in, so there are just a few per shuffle partition.
    """
    transitions_type = f"array<struct<{_to_ddl(_TRANSITION_TYPE)}>>"

    @F.arrow_udf(transitions_type)
    def compute_transitions(sequences: pa.Array) -> pa.Array:
        transitions = map(RoleParser(costs).crossings, sequences.to_pylist())
        return pa.array(list(transitions), pa.list_(_TRANSITION_TYPE))

    @F.arrow_udf(transitions_type)
    def select_best_routes(conversations: pa.Array) -> pa.Array:
        routes = [
            find_best_route(
                [SectionTransition(**fields) for fields in candidates]
                for candidates in conversation
            )
            for conversation in conversations.to_pylist()
        ]
        return pa.array(routes, pa.list_(_TRANSITION_TYPE))

    section_window = Window.partitionBy("conv_id").orderBy("section")
    preceding_frame = section_window.rowsBetween(Window.unboundedPreceding, -1)
    route = F.arrays_zip(F.col("parts.section").alias("section"), "way")
    return (
        sections_df.select("section", compute_transitions("symbols").alias("ways"))
        .groupBy("section.conv_id")
        .agg(F.sort_array(F.collect_list(F.struct("section", "ways"))).alias("parts"))
        .withColumn("way", select_best_routes("parts.ways"))
        .select("conv_id", F.inline(route))
        .select(
            *("section", "way.entry", "way.exit"),
            F.sum("way.n_edits").over(preceding_frame).alias("edits_before"),
            F.sum("way.n_turns").over(preceding_frame).alias("turns_before"),
        )
    )


def _edit_steps(costs: EditCosts) -> Column:
    """Encode the edits for each row of a section as pairs of edit and role initials.

    For example, `IuKa` inserts a user turn and then keeps an assistant turn.
    """

    @F.arrow_udf("array<string>")
    def compute_steps(
        sequences: pa.Array, entry_states: pa.Array, exit_states: pa.Array
    ) -> pa.Array:
        parser = RoleParser(costs)

        @cache
        def encode_edits(symbols: str, entry_state: str, exit_state: str) -> list[str]:
            moves = parser.repair(symbols, entry_state, exit_state)
            pairs = [
                "".join(map(str.__add__, move.audit, move.roles)) for move in moves
            ]
            last_index = len(symbols) - 1
            return [*pairs[:last_index], "".join(pairs[last_index:])]

        encoded = map(
            encode_edits,
            sequences.to_pylist(),
            entry_states.to_pylist(),
            exit_states.to_pylist(),
        )
        return pa.array(list(encoded), pa.list_(pa.string()))

    return compute_steps(
        "symbols",
        F.coalesce("entry", F.lit(START)),
        F.coalesce("exit", F.lit(ACCEPTED)),
    )


def _apply_edits(df: DataFrame, costs: EditCosts) -> DataFrame:
    pairs = F.regexp_extract_all(F.col("steps")[F.col("number")], F.lit(".."), 0)
    edit_names = F.map_from_arrays(
        F.lit(list(_EDIT_NAMES)), F.lit(list(_EDIT_NAMES.values()))
    )
    is_original = F.col("edit") != "insert"
    is_retained = F.col("edit") != "delete"
    base_cost = (
        F.when(F.col("edit") == "keep", 0)
        .when(F.col("edit") == "rerole", costs.rerole)
        .when(is_original, costs.delete)
        .otherwise(costs.insert)
    )
    truncation_penalty = F.when(
        is_original & is_retained & F.isnotnull("fault"), costs.truncated
    ).otherwise(0)
    role = (
        F.when(F.col("edit") == "keep", F.col("given_role"))
        .when(F.col("pair").endswith("u"), "user")
        .when(is_retained, "assistant")
    )
    edit_window = Window.partitionBy("section").orderBy("number", "step")
    running_frame = edit_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )

    def compute_index(offset_col: str, condition: Column) -> Column:
        return (
            F.coalesce(offset_col, F.lit(0))
            + F.count_if(condition).over(running_frame)
            - 1
        )

    def null_if_inserted(name: str) -> Column:
        return F.when(is_original, F.col(name)).alias(name)

    return (
        df.withColumn("pairs", pairs)
        .drop("steps")
        .select("*", F.posexplode_outer("pairs").alias("step", "pair"))
        .withColumn("edit", edit_names[F.substring("pair", 1, 1)])
        .select(
            "section.conv_id",
            compute_index("edits_before", F.lit(True)).alias("position"),
            "edit",
            (base_cost + truncation_penalty).cast("long").alias("cost"),
            *map(null_if_inserted, ("given_turn", "given_role", "fault")),
            F.when(is_retained, compute_index("turns_before", is_retained)).alias(
                "turn"
            ),
            role.alias("role"),
            F.when(is_original, F.col("text")).otherwise("").alias("text"),
        )
    )


def _summarize_conversation(conv_id: int | None, rows: Iterable[dict]) -> dict:
    counts = Counter()
    audit = bytearray()
    digest = hashlib.sha256()
    previous, separator = None, b""
    for row in rows:
        audit += row["edit"][0].upper().encode()
        counts["cost"] += row["cost"]
        if row["line"] is not None:
            digest.update(separator + row["line"])
            separator = b"\n"
        if row["edit"] == "insert":
            continue
        counts[row["fault"]] += 1
        if previous:
            counts["illegal"] += (
                previous["initial"],
                row["initial"],
            ) not in _VALID_ROLE_TRANSITIONS
            if previous["given_turn"] is not None:
                counts["gaps"] += max(row["given_turn"] - previous["given_turn"] - 1, 0)
        previous = row
    totals = (min(counts[name], 2**63 - 1) for name in _COUNT_COLUMNS)
    return dict(
        zip(
            _REPORT_SCHEMA.names, (conv_id, *totals, audit.decode(), digest.hexdigest())
        )
    )


def _to_ddl(fields: Iterable[pa.Field]) -> str:
    return ", ".join(
        f"{f.name} {'long' if f.type == pa.int64() else 'string'}" for f in fields
    )
