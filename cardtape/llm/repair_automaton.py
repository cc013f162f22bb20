"""Minimum-cost edits that make conversations match the grammar `(s?(ua)+)?`.

A conversation's signature has one symbol per turn: `s`, `u`, `a` or `o` for a system, user,
assistant or other role, uppercase if the text is truncated, or `-` if the turn must be deleted.

The optimal edits from a given turn depend only on the remaining suffix and the grammar state, so
signatures are minimised from the end into a directed acyclic word graph with one node per distinct
suffix. Each node is solved once per state, regardless of how many conversations share it.
As in Daciuk et al., "Incremental Construction of Minimal Acyclic Finite-State Automata", 2000, the
input is sorted, so a node can be discarded as soon as a signature no longer shares it.
"""

import math
from collections.abc import Iterable, Iterator
from functools import cache
from os.path import commonprefix
from typing import NamedTuple

DOOMED, OTHER_ROLE = "-", "o"
EDIT_COSTS = {"K": 0, "R": 2, "D": 3, "I": 2}
TRUNCATION_COST = 1

_STATES = _START, _AFTER_SYSTEM, _AFTER_USER, _AFTER_ASSISTANT = range(4)
_ACCEPTING_STATES = (_START, _AFTER_ASSISTANT)
# Indexed by state: the expected role and the state after that role's turn.
_EXPECTED_ROLE = "uuau"
_NEXT_STATE = (_AFTER_USER, _AFTER_USER, _AFTER_ASSISTANT, _AFTER_USER)


class Node(NamedTuple):
    """The remaining cost, first optimal edit and next state for each grammar state.

    Costs are stored relative to their minimum, which exceeds the next node's minimum by `step`.
    This lets suffixes whose costs differ only by a constant share one object.
    """

    step: int
    costs: tuple[int, ...]
    edits: tuple[str, ...]
    states: tuple[int, ...]


class Solution(NamedTuple):
    """An optimal repair. `outputs` has one string per input turn, with one letter per output turn.

    `K` keeps the turn, `U` and `A` reassign it to that role, and `u` and `a` insert empty turns.
    """

    cost: int
    audit: str
    outputs: list[str]


def solve_signatures(signatures: Iterable[str]) -> Iterator[Solution]:
    """Yield each signature's optimal repair. Sorting by reversed signature maximises node reuse."""
    solve_node_cached = cache(solve_node)
    path = [solve_node_cached("", ())]
    previous_reversed = ""
    for signature in signatures:
        reversed_signature = signature[::-1]
        common_suffix_length = len(
            commonprefix([previous_reversed, reversed_signature])
        )
        del path[common_suffix_length + 1 :]
        for symbol in reversed_signature[common_suffix_length:]:
            path.append(solve_node_cached(symbol, path[-1].costs))
        previous_reversed = reversed_signature
        yield _reconstruct_solution(path)


def solve_node(symbol: str, ahead: tuple[int, ...]) -> Node:
    """Compute the node for `symbol` from the next node's costs, or the terminal node if empty.

    Each edit determines the next state, so breaking cost ties by edit letter gives the
    lexicographically smallest audit string.
    """
    best = [min(_candidate_edits(symbol, state, ahead)) for state in _STATES]
    for _ in _STATES:
        inserts = [
            (EDIT_COSTS["I"] + best[next_state][0], "I", next_state)
            for next_state in _NEXT_STATE
        ]
        best = list(map(min, best, inserts))
    costs, edits, states = zip(*best)
    return Node(min(costs), tuple(cost - min(costs) for cost in costs), edits, states)


def _candidate_edits(
    symbol: str, state: int, ahead: tuple[int, ...]
) -> Iterator[tuple[float, str, int]]:
    """Yield (remaining cost, edit, next state) for each edit that consumes `symbol`."""
    if not symbol:
        yield (0 if state in _ACCEPTING_STATES else math.inf), "", state
        return
    yield EDIT_COSTS["D"] + ahead[state], "D", state
    if symbol == DOOMED:
        return
    transitions = {"R": _NEXT_STATE[state]}
    if symbol.lower() == _EXPECTED_ROLE[state]:
        transitions["K"] = _NEXT_STATE[state]
    elif symbol.lower() == "s" and state == _START:
        transitions["K"] = _AFTER_SYSTEM
    for edit, next_state in transitions.items():
        yield EDIT_COSTS[edit] + TRUNCATION_COST * symbol.isupper() + ahead[
            next_state
        ], edit, next_state


def _reconstruct_solution(path: list[Node]) -> Solution:
    """Trace the optimal edits from the start state, attaching insertions to retained turns."""
    node_index, state = len(path) - 1, _START
    cost = sum(node.step for node in path) + path[node_index].costs[state]
    audit = []
    outputs = []
    pending_inserts = ""
    last_kept_index = 0
    while edit := path[node_index].edits[state]:
        audit.append(edit)
        expected_role = _EXPECTED_ROLE[state]
        state = path[node_index].states[state]
        if edit == "I":
            pending_inserts += expected_role
            continue
        node_index -= 1
        if edit == "D":
            outputs.append("")
        else:
            outputs.append(
                pending_inserts + ("K" if edit == "K" else expected_role.upper())
            )
            pending_inserts = ""
            last_kept_index = len(outputs) - 1
    if pending_inserts:
        outputs[last_kept_index] += pending_inserts
    return Solution(cost, "".join(audit), outputs)
