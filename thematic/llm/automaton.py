"""A suffix automaton over sequences of integers."""

from __future__ import annotations


class SuffixAutomaton:
    """Recognises every stretch of the sequences added to it."""

    def __init__(self):
        self._next: list[dict[int, int]] = [{}]
        self._link = [-1]
        self._length = [0]

    def add(self, sequence: list[int]) -> None:
        """Add a sequence of its own: no stretch runs from one sequence into the next."""
        nexts, link, length = self._next, self._link, self._length
        last = 0
        for symbol in sequence:
            known = nexts[last].get(symbol)
            if known is not None and length[known] == length[last] + 1:
                last = known
                continue
            if known is not None:
                last = self._split(last, known, symbol)
                continue
            state = len(nexts)
            nexts.append({})
            length.append(length[last] + 1)
            link.append(0)
            at = last
            while at >= 0 and symbol not in nexts[at]:
                nexts[at][symbol] = state
                at = link[at]
            if at >= 0:
                known = nexts[at][symbol]
                link[state] = known if length[known] == length[at] + 1 else self._split(at, known, symbol)
            last = state

    def _split(self, at: int, state: int, symbol: int) -> int:
        """Give the shorter strings of ``state`` that end the path from ``at`` a state of their own."""
        nexts, link, length = self._next, self._link, self._length
        shorter = len(nexts)
        nexts.append(dict(nexts[state]))
        length.append(length[at] + 1)
        link.append(link[state])
        link[state] = shorter
        while at >= 0 and nexts[at].get(symbol) == state:
            nexts[at][symbol] = shorter
            at = link[at]
        return shorter

    def matching_lengths(self, sequence: list[int]) -> list[int]:
        """For every position, the length of the longest known stretch that ends there."""
        nexts, link, length = self._next, self._link, self._length
        state, matched, found = 0, 0, []
        for symbol in sequence:
            while state and symbol not in nexts[state]:
                state = link[state]
                matched = length[state]
            if symbol in nexts[state]:
                state = nexts[state][symbol]
                matched += 1
            found.append(matched)
        return found
