"""A generalised suffix automaton over the words of benchmark items.

See Blumer et al., "The smallest automaton recognizing the subwords of a text", 1985. A state
represents the word sequences that share the same end positions; its suffix link points to the
state of the next shorter suffixes. There are at most two states per item word.
"""

from collections.abc import Sequence
from typing import NamedTuple

Item = tuple[str | None, list[bytes]]
Span = tuple[int, int]


class Automaton(NamedTuple):
    """A suffix automaton stored as lists indexed by state. State 0 is the empty sequence."""

    window: int
    moves: list[dict[bytes, int]]
    links: list[int]
    lengths: list[int]
    # Per state: the state of its last `window` words, and of the longest short item ending there.
    window_states: list[int]
    short_states: list[int]
    # Maps each window or short-item state to the ids of the items containing that window.
    owners: dict[int, set[str | None]]

    def scan(self, words: Sequence[bytes]) -> tuple[list[Span], set[str | None]]:
        """Return the longest match wherever an indexed window ends, and the matched item ids."""
        (
            window,
            transitions,
            links,
            lengths,
            window_states,
            short_states,
            items_by_state,
        ) = self
        matches, matched_states = [], set()
        state = match_length = 0
        for end, word in enumerate(words, 1):
            while state and word not in transitions[state]:
                state = links[state]
                match_length = lengths[state]
            state = transitions[state].get(word, 0)
            if not state:
                continue
            match_length += 1
            if match_length >= window:
                matches.append((end - match_length, end))
                matched_states.add(window_states[state])
            short_state = short_states[state]
            while short_state:
                if lengths[short_state] <= match_length:
                    matches.append((end - lengths[short_state], end))
                    matched_states.add(short_state)
                short_state = short_states[links[short_state]]
        return matches, set().union(
            *(items_by_state[state] for state in matched_states)
        )


def build_automaton(items: Sequence[Item], window: int) -> Automaton:
    """Index non-empty items. An item shorter than `window` words counts as a single window."""
    transitions, links, lengths = _build_states([words for _, words in items])
    states_by_length = sorted(range(1, len(transitions)), key=lengths.__getitem__)
    window_states = [0] * len(transitions)
    short_states = [0] * len(transitions)
    for state in states_by_length:
        if lengths[state] >= window:
            window_states[state] = window_states[links[state]] or state
    items_by_state: dict[int, set[str | None]] = {}
    for item_id, words in items:
        state = 0
        for word in words:
            state = transitions[state][word]
            if window_states[state]:
                items_by_state.setdefault(window_states[state], set()).add(item_id)
        if len(words) < window:
            items_by_state.setdefault(state, set()).add(item_id)
            short_states[state] = state
    for state in states_by_length:
        short_states[state] = short_states[state] or short_states[links[state]]
    return Automaton(
        window, transitions, links, lengths, window_states, short_states, items_by_state
    )


def _build_states(
    sequences: Sequence[list[bytes]],
) -> tuple[list[dict], list[int], list[int]]:
    transitions, links, lengths = [{}], [-1], [0]

    def add_state(state_transitions: dict, link: int, length: int) -> int:
        transitions.append(state_transitions)
        links.append(link)
        lengths.append(length)
        return len(transitions) - 1

    def get_or_clone_successor(state: int, word: bytes) -> int:
        """Return the state for the longest sequence of `state` plus `word`, cloning if needed."""
        target = transitions[state][word]
        if lengths[target] == lengths[state] + 1:
            return target
        links[target] = clone = add_state(
            dict(transitions[target]), links[target], lengths[state] + 1
        )
        while state >= 0 and transitions[state].get(word) == target:
            transitions[state][word] = clone
            state = links[state]
        return clone

    for words in sequences:
        last = 0
        for word in words:
            if word in transitions[last]:
                last = get_or_clone_successor(last, word)
                continue
            state, last = last, add_state({}, 0, lengths[last] + 1)
            while state >= 0 and word not in transitions[state]:
                transitions[state][word] = last
                state = links[state]
            if state >= 0:
                links[last] = get_or_clone_successor(state, word)
    return transitions, links, lengths
