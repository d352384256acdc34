"""An FM-index over a sequence of small integers: count and locate many phrases at once."""

from __future__ import annotations

import numpy as np


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Starts of all suffixes in order, by sorting on twice as many symbols each time."""
    n = len(text)
    _, rank = np.unique(text, return_inverse=True)
    order, step = np.argsort(rank, kind="stable"), 1
    while step < n:
        key = rank.astype(np.int64) * (n + 1)
        key[: n - step] += rank[step:] + 1
        order = np.argsort(key, kind="stable")
        rank = np.empty(n, np.int64)
        rank[order] = np.r_[0, np.cumsum(key[order][1:] != key[order][:-1])]
        if rank[order[-1]] == n - 1:
            break
        step *= 2
    return order


class WaveletRanks:
    """How often a symbol occurs before a position, from one bit of all symbols on each level."""

    def __init__(self, symbols: np.ndarray, bits: int):
        self.levels, n = [], len(symbols)
        for bit in range(bits - 1, -1, -1):
            ones = (symbols >> bit & 1).astype(bool)
            before = np.zeros(n + 1, np.int32)
            np.cumsum(ones, out=before[1:])
            self.levels.append((bit, before, n - int(before[-1])))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])

    def rank(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        begin = np.zeros_like(at)
        for bit, before, zeros in self.levels:
            one = (symbol >> bit & 1).astype(bool)
            at = np.where(one, zeros + before[at], at - before[at])
            begin = np.where(one, zeros + before[begin], begin - before[begin])
        return at - begin


class FMIndex:
    SAMPLED = 8  #: every so many text positions are kept

    def __init__(self, text: np.ndarray):
        """``text`` holds integers from 1 on, and 0 where no phrase may cross."""
        text = np.append(text.astype(np.int64) + 1, 0)  # the end sorts before all else
        order = suffix_array(text)
        self.last = text[order - 1]
        bits = max(1, int(text.max()).bit_length())
        self.before = np.r_[0, np.cumsum(np.bincount(text, minlength=(1 << bits)))]
        self.ranks = WaveletRanks(self.last, bits)
        self.marked = order % self.SAMPLED == 0
        self.mark = np.r_[0, np.cumsum(self.marked)]
        self.positions = order[self.marked]
        self.size, self.top = len(text), 1 << bits

    def count(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The index rows [low, high) of each phrase, by backward search over one length of phrase."""
        phrases = phrases + 1
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), self.size)
        high[(phrases >= self.top).any(1)] = 0
        phrases = np.minimum(phrases, self.top - 1)
        for symbol in phrases.T[::-1]:
            base = self.before[symbol]
            low, high = base + self.ranks.rank(symbol, low), base + self.ranks.rank(symbol, high)
        return low, np.maximum(high, low)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of index rows: step back in the text until a sampled position comes."""
        out, steps, todo = np.empty(len(rows), np.int64), 0, np.arange(len(rows))
        while len(todo):
            done = self.marked[rows]
            out[todo[done]] = self.positions[self.mark[rows[done]]] + steps
            rows, todo = rows[~done], todo[~done]
            symbol = self.last[rows]
            rows = self.before[symbol] + self.ranks.rank(symbol, rows)
            steps += 1
        return out
