"""Reference implementation of conversation repair using uniform-cost search over edit scripts."""

import heapq
import re
from hashlib import sha256
from itertools import pairwise

WHITESPACE = " \t\n\v\f\r"


def find_min_cost_edit_script(
    turns: list[tuple[str, str, str]],
) -> tuple[int, str, tuple]:
    """Return the minimum cost, edit script and repaired turns for (role, text, fault) tuples."""
    queue, visited = [(0, "", 0, ())], set()
    while True:
        cost, edit_script, turn_index, repaired_turns = heapq.heappop(queue)
        role_initials = "".join(role[:1] or "?" for role, _ in repaired_turns)
        if (
            not re.fullmatch("s?(ua)*u?", role_initials)
            or (turn_index, role_initials[-1:]) in visited
        ):
            continue
        if len(turns) > 20:
            # Long conversations have too many scripts to enumerate, so only the cost is guaranteed.
            visited.add((turn_index, role_initials[-1:]))
        if turn_index == len(turns) and re.fullmatch("(s?(ua)+)?", role_initials):
            return cost, edit_script, repaired_turns
        edits = [(2, "I", 0, [(role, "")]) for role in ("user", "assistant")]
        if turn_index < len(turns):
            role, text, fault = turns[turn_index]
            edits.append((3, "D", 1, []))
            if fault not in ("blank", "duplicate"):
                truncation_penalty = fault == "truncated"
                edits.append((truncation_penalty, "K", 1, [(role, text)]))
                edits += [
                    (2 + truncation_penalty, "R", 1, [(new_role, text)])
                    for new_role in ("user", "assistant")
                ]
        for edit_cost, edit_code, n_consumed, added_turns in edits:
            heapq.heappush(
                queue,
                (
                    cost + edit_cost,
                    edit_script + edit_code,
                    turn_index + n_consumed,
                    (*repaired_turns, *added_turns),
                ),
            )


def brute_force_repair(rows: list[tuple]) -> dict:
    """Return the repair report for one conversation's (turn number, role, text) rows."""
    rows = sorted(rows, key=lambda row: (row[0] is not None, row[0] or 0, *row[1:]))
    turns, seen = [], set()
    for _, role, text in rows:
        last_char = text.rstrip(WHITESPACE)[-1:]
        faults = {"blank": not last_char, "duplicate": (role, text) in seen}
        faults |= {"truncated": last_char not in ".!?", "none": True}
        turns.append((role, text, next(filter(faults.get, faults))))
        seen.add((role, text))
    cost, edit_script, repaired_turns = find_min_cost_edit_script(turns)
    turn_numbers = {number for number, _, _ in rows} - {None}
    role_transitions = [
        previous[0][:1] + current[0][:1] for previous, current in pairwise(turns)
    ]
    faults = [fault for _, _, fault in turns]
    return {
        "gaps": (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        ),
        **{fault: faults.count(fault) for fault in ("blank", "duplicate", "truncated")},
        "illegal": sum(
            transition not in ("su", "ua", "au") for transition in role_transitions
        ),
        "cost": cost,
        "audit": edit_script,
        "repaired_sha256": sha256(
            "\n".join(map(":".join, repaired_turns)).encode()
        ).hexdigest(),
    }
