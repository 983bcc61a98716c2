"""Build the suffix automaton of a reference text and greedily parse other texts into its substrings."""

from __future__ import annotations

import numpy as np

ROOT_STATE = 0

# This byte never occurs in UTF-8, so no reference contains it and no phrase spans it.
SEPARATOR = 0xFF

LANE_BYTES = 1024


def build_automaton(reference: bytes) -> np.ndarray:
    """Build the suffix automaton of `reference` and return its edges as (state, byte, next state).

    This is the online construction of Blumer et al., "The smallest automaton recognizing the subwords of a text", 1985.
    """
    transitions: list[dict[int, int]] = [{}]
    suffix_link, max_length = [-1], [0]

    def add_state(length: int, link: int, edges: dict[int, int]) -> int:
        transitions.append(edges)
        suffix_link.append(link)
        max_length.append(length)
        return len(transitions) - 1

    last_state = ROOT_STATE
    for byte in reference:
        state, last_state = last_state, add_state(
            max_length[last_state] + 1, ROOT_STATE, {}
        )
        while state >= 0 and byte not in transitions[state]:
            transitions[state][byte] = last_state
            state = suffix_link[state]
        if state < 0:
            continue
        target = transitions[state][byte]
        if max_length[target] == max_length[state] + 1:
            suffix_link[last_state] = target
            continue
        clone = add_state(
            max_length[state] + 1, suffix_link[target], dict(transitions[target])
        )
        while state >= 0 and transitions[state].get(byte) == target:
            transitions[state][byte] = clone
            state = suffix_link[state]
        suffix_link[target] = suffix_link[last_state] = clone
    edges = [
        (state, byte, target)
        for state, outgoing in enumerate(transitions)
        for byte, target in outgoing.items()
    ]
    return np.array(edges, np.int32).reshape(-1, 3)


def find_phrase_starts(
    automaton: np.ndarray, data: np.ndarray, lane_bytes: int = LANE_BYTES
) -> np.ndarray:
    """Return a boolean mask of the bytes in `data` that start a phrase.

    A phrase is the longest substring found in the reference, or a single byte absent from it. The data is split into
    lanes for a vectorized, speculative parse that assumes each lane starts a phrase. A sequential pass then corrects
    each lane until it converges with the speculative parse, usually within a few phrases, so the result is exact.
    """
    table, byte_to_column, first_restart_state = _build_transition_table(automaton)
    n_lanes = -(-len(data) // lane_bytes)
    symbols = np.zeros(n_lanes * lane_bytes, np.uint8)
    symbols[: len(data)] = byte_to_column[data]
    lane_states = np.empty((lane_bytes, n_lanes), np.int32)
    state = np.full(n_lanes, table[byte_to_column[SEPARATOR]])
    for step, symbol in enumerate(symbols.reshape(n_lanes, lane_bytes).T.copy()):
        lane_states[step] = state = table.take(state + symbol)
    states = lane_states.T.ravel()

    table_view = memoryview(table)
    symbols_view = memoryview(symbols)
    states_view = memoryview(states)
    for pos in range(lane_bytes, len(data), lane_bytes):
        while (
            pos < len(data)
            and (actual_state := table_view[states_view[pos - 1] + symbols_view[pos]])
            != states_view[pos]
        ):
            states_view[pos] = actual_state
            pos += 1
    return states[: len(data)] >= first_restart_state


def _build_transition_table(
    automaton: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, int]:
    """Return a flat, complete transition table, the byte-to-column mapping and the first restart state.

    States are identified by row offset. A missing transition leads to the restart state for its byte, which begins a
    new phrase with that byte. The last column handles bytes absent from the reference.
    """
    sources, labels, targets = automaton.T
    alphabet = np.flatnonzero(np.bincount(labels))
    width = len(alphabet) + 1
    n_states = int(targets.max(initial=ROOT_STATE)) + 1
    byte_to_column = np.full(256, width - 1, np.uint8)
    byte_to_column[alphabet] = np.arange(width - 1)
    table = np.empty((n_states + width, width), np.int32)
    table[:] = (n_states + np.arange(width, dtype=np.int32)) * width
    table[sources, byte_to_column[labels]] = targets * width
    table[n_states:-1] = table[table[ROOT_STATE, :-1] // width]
    return table.ravel(), byte_to_column, n_states * width
