"""Suffix automata and vectorised greedy longest-match parsing of text batches."""

from dataclasses import dataclass

import numpy as np

from vitrine.llm import arrays
from vitrine.llm.arrays import Texts

# Texts are split into lanes of this many bytes, and all lanes are parsed in lockstep.
LANE_BYTES = 256

_ROOT, _DEAD = 0, 1
_UNKNOWN, _PADDING = 0, 1


def build_edges(reference: bytes) -> np.ndarray:
    """Build the suffix automaton (Blumer et al., 1985) as rows of (state, byte, target).

    Paths from state 0 match exactly the substrings of ``reference``. State 1 has no edges.
    """
    transitions = [{}, {}]
    suffix_links = [None, None]
    lengths = [0, 0]
    last = _ROOT

    def add_state(state_transitions: dict, suffix_link: int, length: int) -> int:
        transitions.append(state_transitions)
        suffix_links.append(suffix_link)
        lengths.append(length)
        return len(transitions) - 1

    for byte in reference:
        state, last = last, add_state({}, _ROOT, lengths[last] + 1)
        while state is not None and byte not in transitions[state]:
            transitions[state][byte] = last
            state = suffix_links[state]
        if state is None:
            continue
        target = suffix_links[last] = transitions[state][byte]
        if lengths[target] > lengths[state] + 1:
            clone = add_state(
                dict(transitions[target]), suffix_links[target], lengths[state] + 1
            )
            suffix_links[last] = suffix_links[target] = clone
            while state is not None and transitions[state][byte] == target:
                transitions[state][byte] = clone
                state = suffix_links[state]
    edges = [
        (state, *edge)
        for state, outgoing in enumerate(transitions)
        for edge in outgoing.items()
    ]
    return np.array(edges, np.int32).reshape(-1, 3)


@dataclass(frozen=True)
class Lanes:
    """Texts without NUL bytes, split into padded lanes. ``steps[i]`` holds each lane's i-th byte."""

    steps: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: Texts) -> "Lanes":
        """Split the texts into zero-padded lanes of ``LANE_BYTES`` bytes."""
        lengths = np.diff(texts.offsets)
        padded = np.insert(
            texts.data, np.repeat(texts.offsets[1:], -lengths % LANE_BYTES), 0
        )
        return cls(padded.reshape(-1, LANE_BYTES).T.copy(), -(-lengths // LANE_BYTES))

    def count_phrases(self, edges: np.ndarray) -> np.ndarray:
        """Count each text's longest-match phrases against the automaton's reference text.

        A byte missing from the reference counts as its own phrase. The first match in a lane is
        treated as a continuation of the previous lane's last match.
        """
        byte_to_column, table = _build_transition_table(edges)
        flat_table = table.ravel()
        state = (
            np.where(arrays.positions_in_run(self.counts) == 0, _DEAD, _ROOT)
            * table.shape[1]
        )
        phrase_counts = np.zeros(len(state), np.int16)
        for step in self.steps:
            state = flat_table.take(state + byte_to_column.take(step))
            phrase_counts += state < 0
        return np.bincount(arrays.run_ids(self.counts), phrase_counts, len(self.counts))


def _build_transition_table(edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a byte-to-column lookup and a table of next-state row offsets by state and column.

    A missing transition starts a new phrase at the root. Such entries are negative offsets from the
    end of the table: they index the same cells, and their sign marks the new phrase.
    """
    state, byte, target = edges.T
    alphabet = np.flatnonzero(np.bincount(byte, minlength=256))
    byte_to_column = np.full(256, _UNKNOWN, np.intp)
    byte_to_column[0] = _PADDING
    byte_to_column[alphabet] = np.arange(len(alphabet)) + 2
    table = np.empty((target.max(initial=_DEAD) + 1, len(alphabet) + 2), np.int32)

    restart_states = np.full(table.shape[1], _DEAD)
    restart_states[byte_to_column[byte[state == _ROOT]]] = target[state == _ROOT]
    table[:] = restart_states * table.shape[1] - table.size
    table[:, _PADDING] = _ROOT
    table[state, byte_to_column[byte]] = target * table.shape[1]
    return byte_to_column, table
