"""Whole texts of an Arrow batch as flat numpy arrays: bytes, words and polynomial hashes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

U64 = np.uint64
#: A piece of a batch that is hashed at once holds about so many bytes, or one longer text.
PIECE_BYTES = 1 << 20
BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)

#: Bytes that end a word where words are runs of anything but white space.
SPACES = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])

#: A random odd value for each byte, so that short texts spread over all 64 bits.
BYTE_VALUES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=U64) | U64(1)

_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def powers(base: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of an odd base and of its inverse, modulo 2**64."""
    have = _powers.get(base)
    if have is None or len(have[0]) < n:
        size = max(n, PIECE_BYTES + 1)
        up, down = np.full(size, base, U64), np.full(size, pow(base, -1, 2**64), U64)
        up[0] = down[0] = 1
        have = np.cumprod(up, dtype=U64), np.cumprod(down, dtype=U64)
        if size <= 8 * PIECE_BYTES:
            _powers[base] = have
    return have


def mix(h: np.ndarray) -> np.ndarray:
    """Spread a hash over all of its bits."""
    h = (h ^ (h >> U64(32))) * U64(0xD6E8FEB86659FD93)
    return h ^ (h >> U64(29))


class PrefixHashes:
    """Polynomial hashes of every range of a sequence of 64-bit symbols, from one prefix sum."""

    def __init__(self, symbols: np.ndarray, base: int = BASES[0]):
        up, self.down = powers(base, len(symbols) + 1)
        self.sums = np.zeros(len(symbols) + 1, U64)
        np.cumsum(symbols * up[: len(symbols)], dtype=U64, out=self.sums[1:])

    def ranges(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.down[start])

    def windows(self, width: int) -> np.ndarray:
        """The hash of each run of ``width`` symbols, by its start."""
        n = len(self.sums) - width
        if n <= 0:
            return np.zeros(0, U64)
        return mix((self.sums[width:] - self.sums[:n]) * self.down[:n])


def flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string or binary column and the n + 1 offsets of its values; null is empty."""
    if column.null_count:
        column = column.fill_null(b"" if pa.types.is_binary(column.type) or pa.types.is_large_binary(column.type) else "")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    kind = np.int64 if wide else np.int32
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    off = np.frombuffer(offsets, kind)[column.offset: column.offset + len(column) + 1].astype(np.int64)
    buf = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return buf[off[0]: off[-1]], off - off[0]


def pieces(buf: np.ndarray, off: np.ndarray, most: int = PIECE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, end row, bytes, offsets) of pieces of about ``most`` bytes; no text is split."""
    i = 0
    while i < len(off) - 1:
        j = max(i + 1, int(np.searchsorted(off, off[i] + most, "right")) - 1)
        yield i, j, buf[off[i]: off[j]], off[i: j + 1] - off[i]
        i = j


def small_batches(batches: Iterator[pa.RecordBatch], column: int, most: int = 4 * PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches with about ``most`` bytes of text in a column, so that work on one takes little memory."""
    for batch in batches:
        for i, j, _, _ in pieces(*flat(batch.column(column)), most):
            yield batch.slice(i, j - i)


def words(buf: np.ndarray, off: np.ndarray, outside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of each word, and the n + 1 offsets of the texts counted in words.

    ``outside`` tells for each byte value whether it lies outside words.
    """
    edge = np.ones(len(buf) + 1, bool)
    inside = np.zeros(len(buf) + 1, bool)
    np.logical_not(outside[buf], out=inside[:-1])
    edge[1:] = inside[1:] != inside[:-1]
    edge[off] = True
    cuts = np.flatnonzero(edge)
    word = inside[cuts]
    starts = cuts[word]
    ends = cuts[np.flatnonzero(word) + 1] if len(starts) else starts
    return starts, ends, np.searchsorted(starts, off)


def word_hashes(buf: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return PrefixHashes(BYTE_VALUES[buf]).ranges(starts, ends)


def sliding(values: np.ndarray, width: int, pick=np.minimum) -> np.ndarray:
    """The least (or greatest) of each ``width`` consecutive values, by doubling."""
    step, out = 1, values
    while step * 2 <= width:
        out = pick(out[: len(out) - step], out[step:])
        step *= 2
    rest = width - step
    return pick(out[: len(out) - rest], out[rest:]) if rest else out


def spans_to_mask(starts: np.ndarray, ends: np.ndarray, n: int) -> np.ndarray:
    """True at each of n positions that one of the half-open spans covers."""
    change = np.bincount(np.minimum(starts, n), minlength=n + 1) - np.bincount(np.minimum(ends, n), minlength=n + 1)
    return np.cumsum(change[: n]) > 0


def mask_to_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of True."""
    change = np.diff(np.r_[False, mask, False].astype(np.int8))
    return np.flatnonzero(change == 1), np.flatnonzero(change == -1)
