"""Tests for conversation repair against exhaustive search. All chat turns here are synthetic."""

import random
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pricewright.llm import conversation_repair, jobs
from pricewright.llm.conversation_repair import (
    compute_conversation_edits,
    repair_conversations,
    build_repair_report,
)
from pricewright.llm.role_grammar import EditCosts, RoleParser, find_best_route
from tests.llm.corpora import bag, create_df, read_table_rows, with_conflicting_columns
from tests.llm.plain_repair import (
    find_best_alignment,
    brute_force_best_script,
    expected_repair_reports,
)

SYMBOLS = "suaoSUAOx"


def conversations(spark, rows):
    return create_df(
        spark, rows, conv_id="int64", turn="int64", role="string", text="string"
    )


def run_repair_report(turns_df):
    return set(bag(build_repair_report(compute_conversation_edits(turns_df))))


def symbols_to_turns(symbols):
    faults = {"x": "blank", **dict.fromkeys("SUAO", "truncated")}
    return [(symbol.lower(), faults.get(symbol)) for symbol in symbols]


def outcome(moves):
    roles = "".join(move.roles for move in moves).replace("-", "")
    return (
        sum(move.cost for move in moves),
        "".join(move.audit for move in moves),
        roles,
    )


def test_parser_finds_minimum_cost_edit_script():
    for symbols in (
        "",
        *SYMBOLS,
        *map("".join, product(SYMBOLS, repeat=2)),
        "ass",
        "uuu",
        "aOs",
    ):
        assert outcome(RoleParser(EditCosts()).repair(symbols))[
            :2
        ] == brute_force_best_script(symbols_to_turns(symbols))


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.text(SYMBOLS + "uaua", min_size=1, max_size=6), min_size=1, max_size=5)
)
def test_parsing_in_sections_matches_full_parse(sections):
    parser = RoleParser(EditCosts())
    all_symbols = "".join(sections)
    route = find_best_route(map(parser.crossings, sections))
    moves = [
        move
        for symbols, transition in zip(sections, route)
        for move in parser.repair(symbols, transition.entry, transition.exit)
    ]
    assert (
        outcome(moves)
        == outcome(parser.repair(all_symbols))
        == find_best_alignment(symbols_to_turns(all_symbols))
    )


def test_edit_costs_determine_selected_edits():
    def get_audit(**costs):
        return outcome(RoleParser(EditCosts(**costs)).repair("uua"))[1]

    assert (get_audit(), get_audit(delete=1)) == ("KIKK", "DKK")
    with pytest.raises(ValueError):
        EditCosts(insert=0)


def test_returns_one_row_per_edit(spark):
    rows = [
        (1, 0, "system", "Be brief."),
        (1, 2, "assistant", "Hello!"),
        (1, 3, "user", " \n"),
        (1, 4, "user", "Why? "),
        (1, 5, "user", "Why? "),
        (1, 6, "tool", "Because"),
    ]
    assert sorted(bag(compute_conversation_edits(conversations(spark, rows)))) == [
        (1, 0, "keep", 0, 0, "system", None, 0, "system", "Be brief."),
        (1, 1, "insert", 2, None, None, None, 1, "user", ""),
        (1, 2, "keep", 0, 2, "assistant", None, 2, "assistant", "Hello!"),
        (1, 3, "delete", 3, 3, "user", "blank", None, None, " \n"),
        (1, 4, "keep", 0, 4, "user", None, 3, "user", "Why? "),
        (1, 5, "delete", 3, 5, "user", "duplicate", None, None, "Why? "),
        (1, 6, "rerole", 3, 6, "tool", "truncated", 4, "assistant", "Because"),
    ]


@pytest.mark.parametrize("in_sections", [False, True])
def test_repair_matches_reference_on_edge_cases(spark, request, in_sections):
    if in_sections:
        request.getfixturevalue("small_ranges")
    rng = random.Random(3)
    roles = ["user", "assistant"] * 4 + [
        "system",
        "tool",
        "usher",
        "",
        None,
        "Übersetzer",
    ]
    texts = ["Yes.", "No!\r\n", "So", "", None, "\x0b", "Ja? ", "😀?"]
    rows = [
        (
            rng.choice([None, 7, 7, 7, 7, -i % 25]),
            rng.choice([None, 5, i, i, i]),
            rng.choice(roles),
            rng.choice(texts + [f"Turn {i}."] * 9),
        )
        for i in range(300)
    ]
    rows += [(90, 1, "user", "Twice.")] * 2 + [
        (91, None, None, None),
        (92, 2**62, "a", "Far."),
    ]
    rows += [(92, -5, "u", "long " * 100_000)]
    turns_df = with_conflicting_columns(
        conversations(spark, rows), "section", "fault", "position", "edit", "copy"
    )
    assert run_repair_report(turns_df) == expected_repair_reports(rows)


def test_large_conversation_with_duplicate_rows_is_split_across_tasks(
    spark, small_ranges
):
    turns_df = spark.range(30_000).selectExpr(
        "1 conv_id",
        "IF(id < 20000, NULL, id) turn",
        "IF(id < 20000, 'system', IF(id % 2 = 0, 'user', 'assistant')) role",
        "IF(id < 20000, 'Same.', id || '.') text",
    )
    sizes = (
        conversation_repair._split_into_sections(turns_df)
        .groupBy("section")
        .count()
        .collect()
    )
    assert max(size for _, size in sizes) < 5_000
    ((*counts, audit, _),) = run_repair_report(turns_df)
    assert counts == [1, 0, 0, 19_999, 0, 19_999, 3 * 19_999]
    assert audit == "K" + "D" * 19_999 + "K" * 10_000
    assert sorted(bag(repair_conversations(turns_df), "turn")) == [
        (n,) for n in range(10_001)
    ]


def test_empty_table(spark):
    assert not run_repair_report(conversations(spark, []))


def test_job_leaves_valid_conversations_unchanged(spark, sample_dir):
    rows = read_table_rows(
        sample_dir, "conversations", "conv_id", "turn", "role", "text"
    )
    valid_ids = {
        conv_id
        for conv_id, *_, audit, _ in expected_repair_reports(rows)
        if set(audit) == {"K"}
    }
    repaired = bag(jobs.conversation_repair(spark, sample_dir))
    assert valid_ids and {r for r in repaired if r[0] in valid_ids} == {
        r for r in rows if r[0] in valid_ids
    }
