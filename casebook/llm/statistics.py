"""Statistics of whole texts that tell prose from junk."""

from __future__ import annotations

import numpy as np

from casebook.llm import textarrays as ta

_code = np.arange(256)
UPPER = (_code >= 65) & (_code <= 90)
LOWER = (_code >= 97) & (_code <= 122)
DIGIT = (_code >= 48) & (_code <= 57)
SPACE = ta.SPACES
STOPS = np.isin(_code, [ord(c) for c in ".,"])
SIGNS = (_code < 128) & ~UPPER & ~LOWER & ~DIGIT & ~SPACE & ~STOPS
NAMES = ("words", "word_length", "word_spread", "upper", "digits", "signs", "stops", "lines", "wide", "same_as_last", "distinct_words", "distinct_pairs", "sign_words", "long_words")


def measure(buf: np.ndarray, off: np.ndarray) -> np.ndarray:
    """One row of transformed statistics for each text; shares are square roots, counts logarithms."""
    n = len(off) - 1
    size = np.maximum(np.diff(off), 1)

    def share(mask: np.ndarray) -> np.ndarray:
        total = np.r_[0, np.cumsum(mask)]
        return (total[off[1:]] - total[off[:-1]]) / size

    starts, ends, by_text = ta.words(buf, off, ta.SPACES)
    count = np.diff(by_text)
    some = np.maximum(count, 1)
    text = np.repeat(np.arange(n), count)
    hashes = ta.word_hashes(buf, starts, ends)
    length = (ends - starts).astype(float)
    mean = np.bincount(text, length, n) / some
    spread = np.sqrt(np.maximum(np.bincount(text, length**2, n) / some - mean**2, 0))
    same = np.zeros(len(hashes), bool)
    same[1:] = (hashes[1:] == hashes[:-1]) & (text[1:] == text[:-1])

    def distinct(values: np.ndarray, of: np.ndarray) -> np.ndarray:
        order = np.argsort(values ^ ta.mix(of.astype(np.uint64) + np.uint64(1)))
        v, t = values[order], of[order]
        new = np.ones(len(v), bool)
        new[1:] = (v[1:] != v[:-1]) | (t[1:] != t[:-1])
        return np.bincount(t[new], minlength=n)

    pair = np.flatnonzero(text[1:] == text[:-1])
    pairs = ta.mix(hashes[pair] + np.uint64(3) * hashes[pair + 1])
    signs = np.r_[0, np.cumsum(SIGNS[buf])]
    signed = signs[ends] - signs[starts] > 0
    cols = [
        np.log1p(count), np.log1p(mean), np.log1p(spread), *(np.sqrt(share(m[buf])) for m in (UPPER, DIGIT, SIGNS, STOPS)),
        np.sqrt(share(buf == 10)), np.sqrt(share(buf >= 128)), np.sqrt(np.bincount(text, same, n) / some),
        distinct(hashes, text) / some, distinct(pairs, text[pair]) / np.maximum(count - 1, 1),
        np.sqrt(np.bincount(text, signed, n) / some), np.sqrt(np.bincount(text, length > 20, n) / some),
    ]
    return np.stack(cols, 1)

