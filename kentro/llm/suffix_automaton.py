"""A word-level generalized suffix automaton over multiple test items (Blumer et al., 1985).

The automaton recognizes every word n-gram of every item. Scanning a text gives, at each word, the
longest n-gram that ends there and occurs in some item. The built automaton is stored as flat
arrays, so many text chunks can be scanned at once with vectorized operations.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd

from kentro.llm.batches import lengths_to_bounds, concat_ranges

_LANE_WORDS = 256


@dataclass(frozen=True)
class SuffixAutomaton:
    """A suffix automaton and its *windows*: the n-grams that indicate contamination by an item.

    State 0 is the initial state. ``longest_window`` maps each state to the longest window that is a
    suffix of its longest n-gram, and ``shorter_window`` links each window to the next shorter one.
    """

    vocabulary: pd.Index
    moves: pd.Index
    targets: np.ndarray
    links: np.ndarray
    depths: np.ndarray
    longest_window: np.ndarray
    shorter_window: np.ndarray
    window_words: np.ndarray
    window_items: np.ndarray
    window_bounds: np.ndarray

    @classmethod
    def of(
        cls, words: np.ndarray, bounds: np.ndarray, widths: Sequence[int]
    ) -> SuffixAutomaton:
        """Index the items ``words[bounds[n]:bounds[n + 1]]``, with windows of ``widths[n]`` words."""
        symbols, vocabulary = pd.factorize(words)
        items = [symbols[start:end].tolist() for start, end in zip(bounds, bounds[1:])]
        builder = _AutomatonBuilder()
        for item in items:
            builder.add(item)
        items_by_window = defaultdict(set)
        for item_id, (item, width) in enumerate(zip(items, widths)):
            for state in builder.window_states(item, width):
                items_by_window[state, width].add(item_id)
        windows = sorted(items_by_window)
        transition_keys = [
            n * len(vocabulary) + s
            for n, transitions in enumerate(builder.moves)
            for s in transitions
        ]
        return cls(
            pd.Index(vocabulary),
            pd.Index(np.array(transition_keys, np.int64)),
            np.array(
                [
                    target
                    for transitions in builder.moves
                    for target in transitions.values()
                ],
                np.int64,
            ),
            np.array(builder.links),
            np.array(builder.depths),
            *builder.chain(windows),
            np.array([width for _, width in windows], np.int64),
            np.array(
                [item for window in windows for item in items_by_window[window]],
                np.int64,
            ),
            lengths_to_bounds([len(items_by_window[window]) for window in windows]),
        )

    def read(
        self, words: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Scan a batch of texts and return the state and longest match length at each word."""
        symbols = self.vocabulary.get_indexer(words)
        states, lengths = np.zeros((2, len(words) + 1), np.int64)
        position, output_start, end = self._lanes(symbols >= 0, bounds)
        state, length = np.zeros((2, len(position)), np.int64)
        while len(position):
            transition = self.moves.get_indexer(
                state * len(self.vocabulary) + symbols[position]
            )
            # If there is no transition, follow the suffix link and retry the same word.
            has_transition = transition >= 0
            state = np.where(
                has_transition, self.targets[transition], self.links[state]
            )
            length = np.where(has_transition, length + 1, self.depths[state])
            output_index = np.where(position >= output_start, position, -1)
            states[output_index], lengths[output_index] = state, length
            position = position + has_transition
            active = np.flatnonzero(position < end)
            position, output_start, end, state, length = (
                x[active] for x in (position, output_start, end, state, length)
            )
        return states[:-1], lengths[:-1]

    def occurrences(
        self, states: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the last word's position and the window id of every match in the scanned texts."""
        ends = np.arange(len(states))
        windows = self.longest_window[states]
        matches = [(ends[:0], windows[:0])]
        while len(active := np.flatnonzero(windows >= 0)):
            ends, windows = ends[active], windows[active]
            is_full_match = self.window_words[windows] <= lengths[ends]
            matches.append((ends[is_full_match], windows[is_full_match]))
            windows = self.shorter_window[windows]
        return tuple(np.concatenate(column) for column in zip(*matches))

    def items_of(self, windows: np.ndarray) -> np.ndarray:
        """Return the distinct ids of the items that contain any of the given windows."""
        windows = np.unique(windows)
        starts = self.window_bounds[windows]
        ends = self.window_bounds[windows + 1]
        return np.unique(self.window_items[concat_ranges(starts, ends - starts)])

    def _lanes(
        self, in_vocab: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Split in-vocabulary spans into chunks and return their scan starts, output starts and ends.

        No match is longer than the longest item, so starting the scan that many words early
        guarantees the correct state at the chunk's first output position.
        """
        continues_span = np.concatenate(
            [[False], in_vocab[1:] & in_vocab[:-1], [False]]
        )[: len(in_vocab) + 1]
        continues_span[bounds] = False
        starts = np.flatnonzero(in_vocab & ~continues_span[:-1])
        ends = np.flatnonzero(in_vocab & ~continues_span[1:]) + 1
        overlap = int(self.depths.max())
        chunk_size = max(_LANE_WORDS, 2 * overlap)
        counts = -((starts - ends) // chunk_size)
        starts = np.repeat(starts, counts)
        ends = np.repeat(ends, counts)
        output_starts = starts + chunk_size * concat_ranges(
            np.zeros_like(counts), counts
        )
        return (
            np.maximum(starts, output_starts - overlap),
            output_starts,
            np.minimum(ends, output_starts + chunk_size),
        )


class _AutomatonBuilder:
    """Builds a suffix automaton online, one word at a time."""

    def __init__(self) -> None:
        self.moves: list[dict[int, int]] = [{}]
        self.links, self.depths = [-1], [0]

    def add(self, item: list[int]) -> None:
        state = 0
        for symbol in item:
            has_transition = symbol in self.moves[state]
            state = (
                self._exact(state, symbol)
                if has_transition
                else self._extend(state, symbol)
            )

    def window_states(self, item: list[int], width: int) -> list[int]:
        """Return the state for each n-gram of ``width`` words in a previously added item."""
        state, states = 0, []
        for count, symbol in enumerate(item, 1):
            state = self.moves[state][symbol]
            while self.depths[self.links[state]] >= width:
                state = self.links[state]
            if count >= width:
                states.append(state)
        return states

    def chain(self, windows: list[tuple[int, int]]) -> tuple[np.ndarray, np.ndarray]:
        """Link the sorted (state, width) pairs along the suffix links, from longest to shortest."""
        windows_by_state = defaultdict(list)
        for window_id, (state, _) in enumerate(windows):
            windows_by_state[state].append(window_id)
        longest = [-1] * len(self.links)
        shorter = [-1] * len(windows)
        for state in sorted(range(1, len(self.links)), key=self.depths.__getitem__):
            longest[state] = longest[self.links[state]]
            for window_id in windows_by_state.get(state, ()):
                shorter[window_id], longest[state] = longest[state], window_id
        return np.array(longest, np.int64), np.array(shorter, np.int64)

    def _new_state(
        self, depth: int, suffix_link: int, transitions: dict[int, int]
    ) -> int:
        self.depths.append(depth)
        self.links.append(suffix_link)
        self.moves.append(transitions)
        return len(self.moves) - 1

    def _extend(self, state: int, symbol: int) -> int:
        new_state = self._new_state(self.depths[state] + 1, 0, {})
        while state >= 0 and symbol not in self.moves[state]:
            self.moves[state][symbol], state = new_state, self.links[state]
        if state >= 0:
            self.links[new_state] = self._exact(state, symbol)
        return new_state

    def _exact(self, state: int, symbol: int) -> int:
        """Return the state whose longest n-gram is that of ``state`` plus ``symbol``, cloning if needed."""
        target = self.moves[state][symbol]
        depth = self.depths[state] + 1
        if self.depths[target] == depth:
            return target
        clone = self._new_state(depth, self.links[target], dict(self.moves[target]))
        self.links[target] = clone
        while state >= 0 and self.moves[state].get(symbol) == target:
            self.moves[state][symbol], state = clone, self.links[state]
        return clone
