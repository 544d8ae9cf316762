"""A generalised suffix automaton that accepts every n-gram in a set of word sequences."""

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple


class Match(NamedTuple):
    """A match of ``length`` words, at ``start`` in the text and at ``origin`` in ``sequence``."""

    sequence: int
    start: int
    origin: int
    length: int


class SuffixAutomaton:
    """Finds all matches of at least ``min_length`` words between a text and the indexed sequences."""

    def __init__(self, sequences: Iterable[Sequence[bytes]], min_length: int):
        self._shortest = min_length
        self._next: list[dict[bytes, int]] = [{}]
        self._link, self._longest = [-1], [0]
        prefixes = []
        for sequence_id, words in enumerate(sequences):
            state = 0
            for stop, word in enumerate(words, start=1):
                state = self._extend(state, word)
                prefixes.append((state, (sequence_id, stop)))
        self._places = self._places_by_state(prefixes)

    def _new_state(
        self, max_length: int, link: int, transitions: dict[bytes, int]
    ) -> int:
        self._next.append(transitions)
        self._link.append(link)
        self._longest.append(max_length)
        return len(self._next) - 1

    def _extend(self, last_state: int, word: bytes) -> int:
        if word in self._next[last_state]:
            return self._solid_target(last_state, word)
        new_state = self._new_state(self._longest[last_state] + 1, 0, {})
        state = last_state
        while state >= 0 and word not in self._next[state]:
            self._next[state][word] = new_state
            state = self._link[state]
        if state >= 0:
            self._link[new_state] = self._solid_target(state, word)
        return new_state

    def _solid_target(self, state: int, word: bytes) -> int:
        """Return the target state for ``word``, cloning it if it also represents longer n-grams."""
        target = self._next[state][word]
        max_length = self._longest[state] + 1
        if self._longest[target] == max_length:
            return target
        clone = self._new_state(
            max_length, self._link[target], dict(self._next[target])
        )
        self._link[target] = clone
        while state >= 0 and self._next[state][word] == target:
            self._next[state][word] = clone
            state = self._link[state]
        return clone

    def _places_by_state(self, prefixes: list) -> list[dict[tuple[int, int], int]]:
        """For each state, map ``(sequence_id, end)`` positions to the length of the matching suffix."""
        end_positions = [{} for _ in self._next]
        for state, position in prefixes:
            while self._longest[state] >= self._shortest:
                end_positions[state][position] = self._longest[state]
                state = self._link[state]
        for state in sorted(
            range(1, len(end_positions)), key=self._longest.__getitem__
        ):
            end_positions[state] = (
                end_positions[self._link[state]] | end_positions[state]
            )
        return end_positions

    def matching_statistics(
        self, words: Iterable[bytes]
    ) -> Iterator[tuple[int, int, int]]:
        """Yield each word's 1-based position, the longest match length ending there, and the state.

        Positions with no match of at least the minimum length are skipped.
        """
        transitions = self._next
        links = self._link
        max_lengths = self._longest
        state = length = 0
        for stop, word in enumerate(words, start=1):
            while state and word not in transitions[state]:
                state = links[state]
                length = max_lengths[state]
            if state := transitions[state].get(word, 0):
                length += 1
                if length >= self._shortest:
                    yield stop, length, state

    def maximal_matches(self, words: Iterable[bytes]) -> list[Match]:
        """Return matches that cannot be extended in either direction, sorted by sequence and start."""
        match_lengths = {}
        for stop, length, state in self.matching_statistics(words):
            for (sequence_id, end), suffix_length in self._places[state].items():
                match_length = min(length, suffix_length)
                match_lengths[sequence_id, stop - match_length, end - match_length] = (
                    match_length
                )
        return sorted(
            Match(*position, match_length)
            for position, match_length in match_lengths.items()
        )
