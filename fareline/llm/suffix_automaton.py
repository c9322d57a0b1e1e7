"""A generalised suffix automaton over words (Blumer et al., 1985) that computes matching statistics in one pass."""

from collections.abc import Hashable, Iterable, Iterator, Sequence


class SuffixAutomaton:
    """Recognises every word n-gram, of any length, that occurs in one of the given sequences.

    `endings[state]` lists the (sequence index, end position) of each occurrence of that state's n-grams.
    """

    def __init__(self, sequences: Sequence[Sequence[bytes]]) -> None:
        self._moves: list[dict[Hashable, int]] = [{}]
        self._links, self._longest = [-1], [0]
        state, prefixes = 0, []
        for sequence_index, words in enumerate(sequences):
            for end, word in enumerate(words, 1):
                state = self._extend(state, word)
                prefixes.append((state, (sequence_index, end)))
            # Append a separator that cannot equal any word, so that matches never span two sequences.
            state = self._extend(state, sequence_index)
        self.endings: list[list[tuple[int, int]]] = [[] for _ in self._moves]
        for state, occurrence in prefixes:
            while state > 0:
                self.endings[state].append(occurrence)
                state = self._links[state]

    def _add_state(
        self, transitions: dict[Hashable, int], suffix_link: int, max_length: int
    ) -> int:
        self._moves.append(transitions)
        self._links.append(suffix_link)
        self._longest.append(max_length)
        return len(self._moves) - 1

    def _extend(self, state: int, word: Hashable) -> int:
        transitions = self._moves
        suffix_links = self._links
        max_lengths = self._longest
        new_state = self._add_state({}, 0, max_lengths[state] + 1)
        while state >= 0 and word not in transitions[state]:
            transitions[state][word] = new_state
            state = suffix_links[state]
        if state >= 0:
            target = suffix_links[new_state] = transitions[state][word]
            if max_lengths[target] > max_lengths[state] + 1:
                clone = self._add_state(
                    dict(transitions[target]),
                    suffix_links[target],
                    max_lengths[state] + 1,
                )
                suffix_links[target] = suffix_links[new_state] = clone
                while state >= 0 and transitions[state].get(word) == target:
                    transitions[state][word] = clone
                    state = suffix_links[state]
        return new_state

    def matching_statistics(
        self, words: Iterable[bytes], min_length: int = 1
    ) -> Iterator[tuple[int, int, int]]:
        """Yield (end, length, state) for the longest match ending at each position, if it reaches `min_length`."""
        transitions = self._moves
        suffix_links = self._links
        max_lengths = self._longest
        vocabulary = transitions[0]
        state = length = 0
        for end, word in enumerate(words, 1):
            if word not in vocabulary:
                state = length = 0
                continue
            while word not in transitions[state]:
                state = suffix_links[state]
                length = max_lengths[state]
            state = transitions[state][word]
            length = length + 1
            if length >= min_length:
                yield end, length, state

    def suffix_state(self, state: int, length: int) -> int:
        """Return the state for the last `length` words of a match, which must be at least that long."""
        while self._longest[self._links[state]] >= length:
            state = self._links[state]
        return state
