"""A generalised suffix automaton over the words of benchmark items (Blumer et al., 1987)."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence

_ROOT = 0


class SuffixAutomaton:
    """Recognises every contiguous word sequence in any item, using space linear in the total item length.

    A window is ``window`` consecutive words of an item, or the entire item if it is shorter. Each distinct window
    has its own state, and ``items_of`` maps that state to the indices of the items that have the window.
    """

    def __init__(self, items: Sequence[Sequence[int]], window: int):
        self._window = window
        self._moves: list[dict[int, int]] = [{}]
        self._links, self._lengths = [-1], [0]
        for item in items:
            state = _ROOT
            for word in item:
                state = self._extend(state, word)

        states_by_length = sorted(
            range(1, len(self._lengths)), key=self._lengths.__getitem__
        )
        # Map each state to the state of its last ``window`` words, and to that of the longest short item it ends with.
        self._full_window = list(range(len(self._lengths)))
        for state in states_by_length:
            if self._lengths[self._links[state]] >= window:
                self._full_window[state] = self._full_window[self._links[state]]
        self._short_item = [_ROOT] * len(self._lengths)
        self.items_of: dict[int, set[int]] = defaultdict(set)
        for item_index, item in enumerate(items):
            self._register(item_index, item)
        for state in states_by_length:
            self._short_item[state] = (
                self._short_item[state] or self._short_item[self._links[state]]
            )

    def windows(self, words: Sequence[int]) -> Iterator[tuple[int, int, int]]:
        """Scan ``words``, tracking the longest match, and yield (start, end, state) for every matching window."""
        transitions = self._moves
        suffix_links = self._links
        lengths = self._lengths
        short_item = self._short_item
        state, match_length = _ROOT, 0
        for end, word in enumerate(words, 1):
            while state and word not in transitions[state]:
                state = suffix_links[state]
                match_length = lengths[state]
            state = transitions[state].get(word, _ROOT)
            match_length = match_length + 1 if state else 0
            if match_length >= self._window:
                yield end - self._window, end, self._full_window[state]
            item_state = short_item[state]
            while item_state:
                if lengths[item_state] <= match_length:
                    yield end - lengths[item_state], end, item_state
                item_state = short_item[suffix_links[item_state]]

    def _register(self, item_index: int, item: Sequence[int]) -> None:
        state = _ROOT
        for length, word in enumerate(item, 1):
            state = self._moves[state][word]
            if length >= self._window:
                self.items_of[self._full_window[state]].add(item_index)
        if 0 < len(item) < self._window:
            self._short_item[state] = state
            self.items_of[state].add(item_index)

    def _add_state(
        self, length: int, suffix_link: int, transitions: dict[int, int]
    ) -> int:
        self._moves.append(transitions)
        self._links.append(suffix_link)
        self._lengths.append(length)
        return len(self._lengths) - 1

    def _extend(self, state: int, word: int) -> int:
        if word in self._moves[state]:
            return self._solid_target(state, word)
        new_state = self._add_state(self._lengths[state] + 1, _ROOT, {})
        while state >= 0 and word not in self._moves[state]:
            self._moves[state][word] = new_state
            state = self._links[state]
        if state >= 0:
            self._links[new_state] = self._solid_target(state, word)
        return new_state

    def _solid_target(self, state: int, word: int) -> int:
        """Return the state whose longest sequence is that of ``state`` plus ``word``, cloning the target if needed."""
        target = self._moves[state][word]
        if self._lengths[target] == self._lengths[state] + 1:
            return target
        clone = self._add_state(
            self._lengths[state] + 1, self._links[target], dict(self._moves[target])
        )
        self._links[target] = clone
        while state >= 0 and self._moves[state].get(word) == target:
            self._moves[state][word] = clone
            state = self._links[state]
        return clone
