"""All chat turns in these tests are synthetic."""

import re
from itertools import product
from random import Random

import pytest

from cardtape.llm import queries, repair_automaton
from cardtape.llm.conversation_repair import repair_conversations
from cardtape.llm.repair_automaton import solve_signatures
from tests.llm.conversations import find_min_cost_edit_script, brute_force_repair
from tests.llm.texts import collect_sorted_by_id, make_df, with_conflicting_columns
from tests.support import LOW_SKEW_THRESHOLD_SETTINGS, collect_rows

SCHEMA = "conv_id bigint, turn bigint, role string, text string"
ROLES = ["user", "assistant"] * 4 + ["system", "agent", "User", "tool", "", None]
TEXTS = ["Hi.", "Why? \n", "Stop!", "cut of", "a. ", "é😀.", "", " \t\x0b", None]


def random_turns(rng: Random, conv_id: int | None, count: int) -> list[tuple]:
    turn_numbers = [None, -3, *range(2 * count)]
    return [
        (conv_id, rng.choice(turn_numbers), rng.choice(ROLES), rng.choice(TEXTS))
        for _ in range(count)
    ]


def expected_report(rows: list[tuple], conv_id: int | None) -> dict:
    turns = [
        (turn, role or "", text or "")
        for row_conv_id, turn, role, text in rows
        if row_conv_id == conv_id
    ]
    return {"conv_id": conv_id, **brute_force_repair(turns)}


def test_short_signatures_get_lexicographically_first_min_cost_script():
    signatures = [
        "".join(symbols)
        for size in range(5)
        for symbols in product("suaoSA-", repeat=size)
    ]
    signatures.sort(key=lambda signature: signature[::-1])
    defects = {"-": "blank", "S": "truncated", "A": "truncated"}
    for signature, solution in zip(
        signatures, solve_signatures(signatures), strict=True
    ):
        turns = [
            (symbol.lower(), "", defects.get(symbol, "none")) for symbol in signature
        ]
        assert solution[:2] == find_min_cost_edit_script(turns)[:2], signature


def test_shared_suffixes_are_solved_once(monkeypatch):
    original_solve = repair_automaton.solve_node
    solved_nodes = []
    monkeypatch.setattr(
        repair_automaton,
        "solve_node",
        lambda *node: solved_nodes.append(node) or original_solve(*node),
    )
    signatures = sorted(
        ["uaua", "suaua", "u-aua", "ua", "uau"], key=lambda signature: signature[::-1]
    )
    list(solve_signatures(signatures))
    suffixes = {signature[i:] for signature in signatures for i in range(6)}
    assert len(solved_nodes) == len(set(solved_nodes)) <= len(suffixes)


def test_repair_matches_hand_computed_example(spark):
    messages = [
        ("system", "Be brief"),
        ("user", "Hi."),
        ("user", "Hi."),
        ("user", "Hello there."),
    ]
    messages += [("assistant", " "), ("user", "Bye!")]
    rows = [(7, 2 * i, *turn) for i, turn in enumerate(messages)]
    repair = repair_conversations(make_df(spark, rows, SCHEMA))
    # KKDRDKI also costs 11 but loses the lexicographic tie-break.
    assert collect_rows(repair.report) == [(7, 5, 1, 1, 1, 2, 11, "KKDIKDR")]
    assert [row[3:] for row in collect_rows(repair.turns())] == [
        ("system", "Be brief", "K"),
        ("user", "Hi.", "K"),
        ("assistant", "", "I"),
        ("user", "Hello there.", "K"),
        ("assistant", "Bye!", "R"),
    ]


@pytest.mark.parametrize("segment_turns", [256, 2])
def test_edge_cases_match_brute_force_repair(spark, segment_turns):
    rng, conv_ids = Random(1), [*range(300), None]
    rows = [
        row
        for conv_id in conv_ids
        for row in random_turns(rng, conv_id, rng.randint(1, 5))
    ]
    long_text = "word " * 300_000
    rows += rows[::9] + [(300, i, "user", f"{long_text}{i % 2}.") for i in range(3)]
    turns_df = with_conflicting_columns(
        make_df(spark, rows, SCHEMA), "copies", "segment", "cost", "owner"
    )
    report = collect_sorted_by_id(
        repair_conversations(turns_df, segment_turns).report_with_digests(), "conv_id"
    )
    assert report == [expected_report(rows, conv_id) for conv_id in [*range(301), None]]


def test_segmenting_skewed_conversation_preserves_repair(spark, configure):
    rng = Random(2)
    hot_key_rows = [
        (0, i // 2, rng.choice(ROLES), f"{rng.randrange(300)}.") for i in range(400)
    ]
    rows = (
        hot_key_rows
        + hot_key_rows[:1] * 60
        + random_turns(rng, 0, 30)
        + random_turns(rng, 1, 5)
    )
    turns_df = make_df(spark, rows, SCHEMA)
    unsplit = collect_sorted_by_id(
        repair_conversations(turns_df, 1000).report_with_digests(), "conv_id"
    )
    configure(
        LOW_SKEW_THRESHOLD_SETTINGS | {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    )
    assert (
        collect_sorted_by_id(
            repair_conversations(turns_df, 16).report_with_digests(), "conv_id"
        )
        == unsplit
    )
    assert list(unsplit[0].values())[:7] == list(expected_report(rows, 0).values())[:7]


def test_extreme_turn_numbers_and_empty_table(spark):
    rows = [(1, -(2**63), "user", "a."), (1, 2**63 - 1, "assistant", "b.")]
    report = repair_conversations(make_df(spark, rows, SCHEMA)).report
    assert collect_rows(report) == [(1, None, 0, 0, 0, 0, 0, "KK")]
    assert (
        repair_conversations(make_df(spark, [], SCHEMA)).report_with_digests().count()
        == 0
    )


def test_repaired_sample_conversations_follow_role_grammar(spark, sample_corpus):
    role_sequences = {}
    for conv_id, _, _, role, _, _ in collect_rows(
        queries.repaired_turns(spark, sample_corpus)
    ):
        role_sequences[conv_id] = role_sequences.get(conv_id, "") + role[0]
    assert role_sequences and all(
        re.fullmatch("s?(ua)+", roles) for roles in role_sequences.values()
    )
