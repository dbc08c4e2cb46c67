"""Vectorised hashes of words, byte strings and runs of them, for use inside tasks.

A run is hashed as a polynomial modulo 2**64 over random values, so one running
sum gives the hash of every run of any length. Keys that decide equality use two
independent hashes (128 bits); a single one only serves to find candidates.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

BASES = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4D))
TABLES = tuple(np.random.default_rng(seed).integers(0, 2**64, 256, dtype=np.uint64)
               for seed in (11, 23))
#: Bytes hashed at a time, which bounds the working arrays for very long texts.
BLOCK_BYTES = 1 << 20
#: The white space that separates words: space, tab, line feed, VT, FF, CR.
SPACES = np.zeros(256, bool)
SPACES[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

_POWERS: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _powers(which: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of a base and of its inverse modulo 2**64."""
    have = _POWERS.get(which)
    if have is None or len(have[0]) < n:
        size = max(1024, 1 << (n - 1).bit_length())
        pair = []
        for base in (int(BASES[which]), pow(int(BASES[which]), -1, 2**64)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            pair.append(np.multiply.accumulate(steps))
        have = _POWERS[which] = (pair[0], pair[1])
    return have[0][:n], have[1][:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


class Runs:
    """Hashes of arbitrary runs ``[start, end)`` of a sequence of 64-bit values."""

    def __init__(self, values: np.ndarray, which: int = 0):
        up, self._down = _powers(which, len(values) + 1)
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * up[:-1], out=self._sums[1:])

    def hash(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self._sums[end] - self._sums[start]) * self._down[start]
                   + (np.asarray(end) - start).astype(np.uint64))


def text_bytes(column, i: int) -> np.ndarray:
    """The UTF-8 bytes of one value of an Arrow string column, without a copy; null: none."""
    value = column[i].as_buffer()
    return np.frombuffer(value, np.uint8) if value is not None else np.zeros(0, np.uint8)


def _word_edges(data: np.ndarray, cuts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each word; ``cuts`` are places where a word ends in any case."""
    inside = np.zeros(len(data) + 1, bool)
    np.logical_not(SPACES[data], out=inside[:-1])
    start = inside[:-1].copy()
    start[1:] &= ~inside[:-2]
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    start[cuts] = inside[cuts]
    end = inside[:-1] & ~inside[1:]
    end[cuts - 1] = inside[cuts - 1]
    return np.flatnonzero(start), np.flatnonzero(end) + 1


def words(data: np.ndarray, hashes: int = 1,
          cuts: np.ndarray | None = None) -> tuple[np.ndarray, ...]:
    """Start and end byte of each word, then ``hashes`` independent hashes of it."""
    starts, ends = _word_edges(data, np.zeros(0, np.int64) if cuts is None else cuts)
    parts = []
    first = 0
    while first < len(starts):
        last = max(int(np.searchsorted(ends, starts[first] + BLOCK_BYTES)), first + 1)
        start, end = starts[first:last], ends[first:last]
        piece = data[start[0]:end[-1]]
        parts.append([Runs(TABLES[k][piece], k).hash(start - start[0], end - start[0])
                      for k in range(hashes)])
        first = last
    if not parts:
        return (starts, ends, *[np.zeros(0, np.uint64)] * hashes)
    return (starts, ends, *[np.concatenate(x) for x in zip(*parts)])


def text_groups(column, block: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The texts of an Arrow string column, many short ones at a time.

    Gives the row of the first text, the joined bytes of all of them and where each
    begins, with the end of the last. A text longer than ``block`` bytes is a group of its own.
    """
    wide = column.type in ("large_string", "large_binary")
    buffers = column.buffers()
    ends = np.frombuffer(buffers[1], np.int64 if wide else np.int32)[
        column.offset:column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(buffers[2], np.uint8) if buffers[2] else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        stop = max(int(np.searchsorted(ends, ends[row] + block, "right")) - 1, row + 1)
        stop = min(stop, len(column))
        yield row, data[ends[row]:ends[stop]], ends[row:stop + 1] - ends[row]
        row = stop


def sliding(values: np.ndarray, width: int, best=np.minimum) -> np.ndarray:
    """Minimum (or maximum) of every window of ``width`` values, by doubling."""
    if len(values) < width:
        return values[:0]
    out, have = values, 1
    while have < width:
        step = min(have, width - have)
        out = best(out[:-step], out[step:])
        have += step
    return out
