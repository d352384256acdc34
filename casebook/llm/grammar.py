"""A run-length grammar of a sequence, and the common extensions of two of its positions."""

from __future__ import annotations

import numpy as np

from casebook.llm.textarrays import mix

U64 = np.uint64
ODD = U64(0x9E3779B97F4A7C15)


class Grammar:
    """Recompression: blocks of equal symbols, then pairs of neighbours become new symbols, in turn.

    A symbol is named by a 64-bit hash of its rule, so equal rules need no search. Pairs are formed
    of a "left" and a "right" symbol, sides that the names decide; equal stretches are therefore cut
    alike but for their ends, and a round leaves about three quarters of the symbols at most.

    ``levels`` holds the symbols after each step, from ``names`` (mixed 64-bit hashes) to a single
    one. ``first`` tells where each symbol begins on the level below, ``parent`` which symbol begins
    at a place on the level above (-1: none).
    """

    def __init__(self, names: np.ndarray):
        self.levels, self.first, self.parent = [names], [], []
        while len(names) > 1:
            for step in (self.blocks, self.pairs):
                starts, shorter = step(names, U64(len(self.levels)))
                parent = np.full(len(names) + 1, -1, np.int32)
                parent[starts] = np.arange(len(starts))
                parent[-1] = len(starts)
                self.first.append(np.append(starts, len(names)).astype(np.int32))
                self.parent.append(parent)
                self.levels.append(names := shorter)

    @staticmethod
    def blocks(names: np.ndarray, level: U64) -> tuple[np.ndarray, np.ndarray]:
        starts = np.flatnonzero(np.r_[True, names[1:] != names[:-1]])
        times = np.diff(np.append(starts, len(names)))
        out = names[starts]
        many = np.flatnonzero(times > 1)
        out[many] = mix((out[many] ^ mix(times[many].astype(U64))) * ODD + level)
        return starts, out

    @staticmethod
    def pairs(names: np.ndarray, level: U64) -> tuple[np.ndarray, np.ndarray]:
        left = (mix(names + level) & U64(1)).astype(bool)
        paired = np.append(left[:-1] & ~left[1:], False)
        starts = np.flatnonzero(np.r_[True, ~paired[:-1]])
        out = names[starts]
        two = np.flatnonzero(paired[starts])
        out[two] = mix((out[two] * ODD ^ names[starts[two] + 1]) + level)
        return starts, out

    def same(self, level: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether both places hold the same symbol; the end of the sequence holds none."""
        names = self.levels[level]
        last = len(names) - 1
        return (names[np.minimum(a, last)] == names[np.minimum(b, last)]) & (np.maximum(a, b) <= last)

    def equal_steps(self, level: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How far both sides can go from equal symbols: to the end of the shorter block, or by one."""
        if level % 2:
            return np.ones(len(a), np.int64)
        first = self.first[level]
        rest = lambda at: first[np.searchsorted(first, at, "right")] - at
        return np.minimum(rest(a), rest(b))

    def extensions(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """How many symbols from i on equal those from j on, for all pairs of different places at once.

        Equal symbols are stepped over until both sides begin a symbol of the next level, and so on
        up to a level where they differ; from there the difference is followed down again.
        """
        a, b, query = i.astype(np.int64), j.astype(np.int64), np.arange(len(i))
        differ = []
        for level, parent in enumerate(self.parent):
            stops, rises = [], []
            while len(a):
                same = self.same(level, a, b)
                stops.append((a[~same], b[~same], query[~same]))
                a, b, query = a[same], b[same], query[same]
                ready = (parent[a] >= 0) & (parent[b] >= 0)
                rises.append((parent[a[ready]], parent[b[ready]], query[ready]))
                a, b, query = a[~ready], b[~ready], query[~ready]
                steps = self.equal_steps(level, a, b)
                a, b = a + steps, b + steps
            differ.append([np.concatenate(x) for x in zip(*stops)] if stops else [a, b, query])
            a, b, query = [np.concatenate(x).astype(np.int64) for x in zip(*rises)] if rises else [a, b, query]
        for level in reversed(range(len(self.parent))):
            a, b = (self.first[level][x].astype(np.int64) for x in (a, b))
            same = self.same(level, a, b)
            steps = self.equal_steps(level, a[same], b[same])
            a[same] += steps
            b[same] += steps
            a, b, query = (np.concatenate(x) for x in zip((a, b, query), differ[level]))
        out = np.empty(len(i), np.int64)
        out[query] = a - i[query]
        return out
