"""A word-level generalised suffix automaton for benchmark items (Blumer et al., 1985 and 1987)."""

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple, Self

# (item id, words, window size). A window is an n-gram of the item's words.
Item = tuple[str | None, Sequence[bytes], int]


class ItemAutomaton(NamedTuple):
    """Finds every benchmark item n-gram in a text in a single pass.

    There are fewer than two states per item word. For each state, ``moves`` holds its transitions
    by word, ``suffix`` its suffix link, ``length`` the length of its longest string, and
    ``windows`` the ids of the items with an n-gram ending there, keyed by n-gram size. ``marked``
    is the nearest state on its suffix path that has a ``windows`` entry, or 0.
    """

    moves: list[dict[bytes, int]]
    suffix: list[int]
    length: list[int]
    windows: dict[int, dict[int, set[str | None]]]
    marked: list[int]
    shortest_window: int
    longest_window: int

    @classmethod
    def of(cls, items: Iterable[Item]) -> Self:
        """Build an automaton from the given items."""
        items = list(items)
        window_sizes = [window_size for _, _, window_size in items] or [1]
        automaton = cls([{}], [-1], [0], {}, [], min(window_sizes), max(window_sizes))
        for _, words, _ in items:
            state = 0
            for word in words:
                state = automaton._extend(state, word)
        for item in items:
            automaton._mark_windows(*item)
        automaton._link_marks()
        return automaton

    def find(
        self, words: Sequence[bytes]
    ) -> Iterator[tuple[int, int, set[str | None]]]:
        """Yield ``(start, end, item_ids)`` for each n-gram match, with ``end`` exclusive."""
        (
            transitions,
            suffix_links,
            lengths,
            windows,
            output_links,
            shortest_window,
            _,
        ) = self
        vocabulary = transitions[0]
        state = 0
        match_length = 0
        for end, word in enumerate(words, 1):
            if word not in vocabulary:
                state = match_length = 0
                continue
            while word not in transitions[state]:
                state = suffix_links[state]
                match_length = lengths[state]
            state = transitions[state][word]
            match_length += 1
            if match_length >= shortest_window:
                output_state = output_links[state]
                while output_state:
                    for window_size, ids in windows[output_state].items():
                        if window_size <= match_length:
                            yield end - window_size, end, ids
                    output_state = output_links[suffix_links[output_state]]

    def remainder(
        self, words: Sequence[bytes], spans: Sequence[tuple[int, int]]
    ) -> list[int]:
        """Return the indices of the words left after removing the sorted, disjoint ``spans``.

        Removing a span can form a new match across the gap, which is removed in turn. Only words
        near a gap are rescanned, so the run time is linear however deeply matches nest.
        """
        segments = zip(
            [0, *(end for _, end in spans)],
            [*(start for start, _ in spans), len(words)],
        )
        candidates = [index for start, end in segments for index in range(start, end)]
        retained, cursor = [], 0
        while cursor < len(candidates):
            if retained and retained[-1] + 1 < candidates[cursor]:
                left, right = (
                    retained[-self.longest_window :],
                    candidates[cursor : cursor + self.longest_window],
                )
                matches = self.find([words[index] for index in left + right])
                if gap_matches := [
                    (start, end) for start, end, _ in matches if start < len(left) < end
                ]:
                    starts, ends = zip(*gap_matches)
                    del retained[min(starts) - len(left) :]
                    cursor += max(ends) - len(left)
                    continue
            retained.append(candidates[cursor])
            cursor += 1
        return retained

    def _extend(self, last_state: int, word: bytes) -> int:
        """Extend the item prefix ending at ``last_state`` by one word; return the new state."""
        if word in self.moves[last_state]:
            return self._state_after(last_state, word)
        new_state = self._add_state({}, 0, self.length[last_state] + 1)
        while last_state >= 0 and word not in self.moves[last_state]:
            self.moves[last_state][word] = new_state
            last_state = self.suffix[last_state]
        if last_state >= 0:
            self.suffix[new_state] = self._state_after(last_state, word)
        return new_state

    def _state_after(self, state: int, word: bytes) -> int:
        """Find or split off the state whose longest string is that of ``state`` plus ``word``."""
        target = self.moves[state][word]
        if self.length[target] == self.length[state] + 1:
            return target
        transitions = dict(self.moves[target])
        clone = self._add_state(
            transitions, self.suffix[target], self.length[state] + 1
        )
        self.suffix[target] = clone
        while state >= 0 and self.moves[state].get(word) == target:
            self.moves[state][word] = clone
            state = self.suffix[state]
        return clone

    def _add_state(
        self, transitions: dict[bytes, int], suffix_link: int, length: int
    ) -> int:
        self.moves.append(transitions)
        self.suffix.append(suffix_link)
        self.length.append(length)
        return len(self.moves) - 1

    def _mark_windows(
        self, item_id: str | None, words: Sequence[bytes], window_size: int
    ) -> None:
        state = 0
        for prefix_length, word in enumerate(words, 1):
            state = self.moves[state][word]
            while self.length[self.suffix[state]] >= window_size:
                state = self.suffix[state]
            if prefix_length >= window_size:
                self.windows.setdefault(state, {}).setdefault(window_size, set()).add(
                    item_id
                )

    def _link_marks(self) -> None:
        self.marked.extend([0] * len(self.moves))
        for state in sorted(range(1, len(self.moves)), key=self.length.__getitem__):
            self.marked[state] = (
                state if state in self.windows else self.marked[self.suffix[state]]
            )
