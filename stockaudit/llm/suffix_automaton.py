"""A generalised suffix automaton over word ids, stored in flat arrays for vectorised matching of many texts.

It recognises every word n-gram that occurs in any of the input sequences, and has at most two states per
word (Blumer et al., "Complete Inverted Files for Efficient Text Retrieval and Analysis", 1987).
"""

from collections.abc import Iterable, Sequence

import numpy as np

from stockaudit.llm.arrays import concat_ranges

# Long texts are split into lanes of at least this many words, which are processed in parallel.
LANE_WORDS = 512


class SuffixAutomaton:
    """State 0 is the root. ``depths`` holds each state's longest n-gram length and ``links`` its suffix link."""

    def __init__(self, sequences: Iterable[Sequence[int]]) -> None:
        transitions, links, depths = _build_automaton(sequences)
        edges = [
            (state << 32 | word, outgoing[word])
            for state, outgoing in enumerate(transitions)
            for word in sorted(outgoing)
        ]
        self._keys, self._targets = np.array(edges, np.int64).reshape(-1, 2).T.copy()
        self.links = np.array(links, np.int32)
        self.depths = np.array(depths, np.int32)

    def walk(
        self, words: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the state and length of the longest match ending at each word.

        Only the ranges from ``starts`` to ``ends`` are scanned, each independently; elsewhere both values are 0.
        Every word in those ranges must occur in the indexed sequences. At each step, a lane either consumes
        its next word or follows a suffix link. Lanes overlap by the longest sequence length, so lengths are exact.
        """
        max_depth = int(self.depths.max())
        lane_words = max(LANE_WORDS, max_depth)
        lane_counts = -(-(ends - starts) // lane_words)
        starts = np.repeat(starts, lane_counts)
        ends = np.repeat(ends, lane_counts)
        lane_start = starts + lane_words * concat_ranges(
            np.zeros_like(lane_counts), lane_counts
        )
        position, stop = np.maximum(starts, lane_start - max_depth), np.minimum(
            ends, lane_start + lane_words
        )
        state, length = np.zeros((2, len(position)), np.int64)

        states, lengths = np.zeros((2, len(words)), np.int32)
        while len(position):
            key = state << 32 | words[position]
            edge = np.minimum(np.searchsorted(self._keys, key), len(self._keys) - 1)
            matched = self._keys[edge] == key
            state = np.where(matched, self._targets[edge], self.links[state])
            length = np.where(matched, length + 1, self.depths[state])
            emit_mask = matched & (position >= lane_start)
            states[position[emit_mask]], lengths[position[emit_mask]] = (
                state[emit_mask],
                length[emit_mask],
            )
            position = position + matched
            active = position < stop
            position, stop, lane_start, state, length = (
                x[active] for x in (position, stop, lane_start, state, length)
            )
        return states, lengths


def _build_automaton(
    sequences: Iterable[Sequence[int]],
) -> tuple[list[dict[int, int]], list[int], list[int]]:
    transitions, links, depths = [{}], [-1], [0]

    def add_state(depth: int, link: int, outgoing: dict[int, int]) -> int:
        transitions.append(outgoing)
        links.append(link)
        depths.append(depth)
        return len(transitions) - 1

    def get_or_clone_target(state: int, word: int) -> int:
        """Return the target of the ``word`` transition from ``state``, cloning it if it also holds longer n-grams."""
        target = transitions[state][word]
        if depths[target] == depths[state] + 1:
            return target
        clone = links[target] = add_state(
            depths[state] + 1, links[target], dict(transitions[target])
        )
        while state >= 0 and transitions[state].get(word) == target:
            transitions[state][word] = clone
            state = links[state]
        return clone

    for sequence in sequences:
        last = 0
        for word in sequence:
            if word in transitions[last]:
                last = get_or_clone_target(last, word)
                continue
            state, last = last, add_state(depths[last] + 1, 0, {})
            while state >= 0 and word not in transitions[state]:
                transitions[state][word] = last
                state = links[state]
            if state >= 0:
                links[last] = get_or_clone_target(state, word)
    return transitions, links, depths
