"""A full-text index over a sequence of small integers: find every occurrence of many phrases at once."""

from __future__ import annotations

import numpy as np


def suffix_order(text: np.ndarray) -> np.ndarray:
    """Positions of ``text`` in the order of the suffixes that begin there, by prefix doubling."""
    rank, width = text.astype(np.int64), 1
    while True:
        later = np.zeros(len(text), dtype=np.int64)
        later[: max(0, len(text) - width)] = rank[width:] + 1
        key = rank * (int(rank.max()) + 2) + later
        order = np.argsort(key, kind="stable")
        new = np.zeros(len(text), dtype=np.int64)
        new[order[1:]] = np.cumsum(key[order[1:]] != key[order[:-1]])
        if int(new[order[-1]]) == len(text) - 1:
            return order
        rank, width = new, 2 * width


class WaveletMatrix:
    """Rank queries over a sequence: one level of bits for each binary digit of its symbols."""

    def __init__(self, symbols: np.ndarray):
        self.levels = []
        for bit in range(max(1, int(symbols.max()).bit_length()) - 1, -1, -1):
            ones = symbols >> bit & 1
            counted = np.concatenate(([0], np.cumsum(ones)))
            self.levels.append((bit, counted, len(symbols) - int(counted[-1])))
            symbols = np.concatenate((symbols[ones == 0], symbols[ones == 1]))

    def walk(self, symbol: np.ndarray, place: np.ndarray) -> np.ndarray:
        """Where a ``symbol`` at ``place`` stands once the sequence is sorted by digits."""
        for bit, ones, zeros in self.levels:
            place = np.where(symbol >> bit & 1, zeros + ones[place], place - ones[place])
        return place

    def rank(self, symbol: np.ndarray, place: np.ndarray) -> np.ndarray:
        """How often ``symbol`` occurs before ``place``."""
        return self.walk(symbol, place) - self.walk(symbol, np.zeros_like(place))

    def at(self, place: np.ndarray) -> np.ndarray:
        """The symbols at ``place``."""
        symbol = np.zeros_like(place)
        for bit, ones, zeros in self.levels:
            one = ones[place + 1] - ones[place]
            symbol |= one << bit
            place = np.where(one, zeros + ones[place], place - ones[place])
        return symbol


class FMIndex:
    """Backward search over ``text``, an array of integers from 1 up; every ``sample``-th position is kept to locate hits."""

    def __init__(self, text: np.ndarray, sample: int = 16):
        text = np.append(text, 0)
        order = suffix_order(text)
        self.before = WaveletMatrix(text[order - 1])
        self.smaller = np.concatenate(([0], np.cumsum(np.bincount(text))))
        self.sampled = order % sample == 0
        self.position = order[self.sampled]
        self.number = np.cumsum(self.sampled) - 1

    def search(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ranges of suffixes that begin with each row of ``phrases``, of which the first ``lengths`` symbols count."""
        low, high = np.zeros(len(phrases), dtype=np.int64), np.full(len(phrases), len(self.sampled))
        for turn in range(int(lengths.max(initial=0))):
            left = np.flatnonzero((turn < lengths) & (low < high))
            symbol = phrases[left, lengths[left] - 1 - turn]
            known = symbol < len(self.smaller) - 1
            high[left[~known]] = low[left[~known]]
            left, symbol = left[known], symbol[known]
            low[left] = self.smaller[symbol] + self.before.rank(symbol, low[left])
            high[left] = self.smaller[symbol] + self.before.rank(symbol, high[left])
        return low, np.maximum(low, high)

    def locate(self, row: np.ndarray) -> np.ndarray:
        """Positions in the text of the suffixes with these ranks: step back until a sampled one."""
        found, steps, left = np.zeros_like(row), np.zeros_like(row), np.arange(len(row))
        row = row.copy()
        while len(left):
            there = self.sampled[row[left]]
            found[left[there]] = self.position[self.number[row[left[there]]]] + steps[left[there]]
            left = left[~there]
            symbol = self.before.at(row[left])
            row[left] = self.smaller[symbol] + self.before.rank(symbol, row[left])
            steps[left] += 1
        return found
