"""A generalised suffix automaton over the words of benchmark items (Blumer et al., 1987)."""

import re
from collections.abc import Iterable, Sequence
from string import ascii_letters, digits

# Words are sequences of ASCII letters, digits and non-ASCII bytes. The table lowercases A to Z and maps non-word
# bytes to spaces, so offsets into the normalised text are also valid for the original.
NORMALISATION_TABLE = bytes(
    byte if byte > 127 or chr(byte) in ascii_letters + digits else 32
    for byte in range(256)
).lower()

Span = tuple[int, int]


def normalised_words(text: bytes) -> list[bytes]:
    """Split UTF-8 text into words, lowercasing ASCII letters and dropping ASCII punctuation."""
    return text.translate(NORMALISATION_TABLE).split()


class SuffixAutomaton:
    """Recognises every word n-gram of every item, using at most two states per word.

    An item's *windows* are its n-grams of ``window`` words, or the whole item if it is shorter. For each state,
    ``moves`` holds its transitions, ``length`` the length of its longest n-gram, and ``link`` its suffix link: the
    state of the longest suffix that belongs to a different state.
    """

    def __init__(self, items: Iterable[tuple[str | None, bytes]], window: int):
        self.moves: list[dict[bytes, int]] = [{}]
        self.length, self.link = [0], [-1]
        interned: dict[bytes, bytes] = {}
        prefix_states = []
        for item_id, text in items:
            state = 0
            states = [
                state := self._extend(state, interned.setdefault(word, word))
                for word in normalised_words(text)
            ]
            prefix_states.append((item_id, states))
        self._index_windows(prefix_states, window)

    def scan(self, words: Sequence[bytes]) -> tuple[list[Span], set[str]]:
        """Scan the words, tracking the longest match against any item that ends at each position.

        Returns the merged word ranges covered by matching windows, and the ids of the matched items.
        """
        transitions = self.moves
        length = self.length
        link = self.link
        shortest_window = self._shortest_window
        spans, matched_states = [], set()
        state = match_length = 0
        for end, word in enumerate(words, 1):
            while (target := transitions[state].get(word)) is None and state:
                state = link[state]
                match_length = length[state]
            if target is not None:
                state = target
                match_length += 1
                if match_length >= shortest_window[state]:
                    spans.append(
                        (
                            end
                            - self._note_windows(state, match_length, matched_states),
                            end,
                        )
                    )
        return merge_spans(spans), {
            item_id
            for state in matched_states
            for item_id in self._windows[state][1]
            if item_id is not None
        }

    def _note_windows(
        self, state: int, match_length: int, matched_states: set[int]
    ) -> int:
        """Record windows that are suffixes of the match in ``matched_states``, and return the longest one's size."""
        max_size = 0
        while state := self._nearest_window[state]:
            size = self._windows[state][0]
            if size <= match_length:
                matched_states.add(state)
                max_size = max(max_size, size)
            state = self.link[state]
        return max_size

    def _extend(self, last: int, word: bytes) -> int:
        """Get or create the state whose longest n-gram is that of ``last`` followed by ``word``."""
        if word in self.moves[last]:
            return self._exact_target(last, word)
        new_state = self._add_state({}, self.length[last] + 1, 0)
        while last >= 0 and word not in self.moves[last]:
            self.moves[last][word] = new_state
            last = self.link[last]
        if last >= 0:
            self.link[new_state] = self._exact_target(last, word)
        return new_state

    def _exact_target(self, source: int, word: bytes) -> int:
        """Return a transition's target state, cloning it first if it is more than one word longer than ``source``."""
        target = self.moves[source][word]
        if self.length[target] == self.length[source] + 1:
            return target
        clone = self._add_state(
            dict(self.moves[target]), self.length[source] + 1, self.link[target]
        )
        self.link[target] = clone
        while source >= 0 and self.moves[source].get(word) == target:
            self.moves[source][word] = clone
            source = self.link[source]
        return clone

    def _add_state(self, transitions: dict[bytes, int], length: int, link: int) -> int:
        self.moves.append(transitions)
        self.length.append(length)
        self.link.append(link)
        return len(self.moves) - 1

    def _index_windows(
        self, prefix_states: list[tuple[str | None, list[int]]], window: int
    ) -> None:
        """Index window sizes and item ids by state, and precompute each state's nearest and shortest suffix window."""
        topological_order = sorted(
            range(1, len(self.moves)), key=self.length.__getitem__
        )
        last_window = list(range(len(self.moves)))
        for state in topological_order:
            if self.length[self.link[state]] >= window:
                last_window[state] = last_window[self.link[state]]

        self._windows: dict[int, tuple[int, list[str | None]]] = {}
        for item_id, states in prefix_states:
            size = min(window, len(states))
            for state in {last_window[prefix] for prefix in states[size - 1 :]}:
                self._windows.setdefault(state, (size, []))[1].append(item_id)

        self._nearest_window = [0] * len(self.moves)
        self._shortest_window = [window] * len(self.moves)
        for state in topological_order:
            parent = self.link[state]
            entry = self._windows.get(state)
            self._nearest_window[state] = (
                state if entry else self._nearest_window[parent]
            )
            self._shortest_window[state] = min(
                self._shortest_window[parent], entry[0] if entry else window
            )


def merge_spans(spans: Iterable[Span]) -> list[Span]:
    """Merge overlapping or adjacent half-open ranges."""
    merged: list[Span] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(merged[-1][1], end))
        else:
            merged.append((start, end))
    return merged


def remove_spans(text: bytes, spans: Sequence[Span]) -> bytes:
    """Remove each merged word range from the text, from the start of its first word to the end of its last."""
    offsets = [
        word.span()
        for word in re.finditer(rb"[^ ]+", text.translate(NORMALISATION_TABLE))
    ]
    starts = [0, *(offsets[end - 1][1] for _, end in spans)]
    ends = [*(offsets[start][0] for start, _ in spans), len(text)]
    return b"".join(text[start:end] for start, end in zip(starts, ends))
