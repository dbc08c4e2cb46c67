"""Periodic runs of words, found on a grammar built by recompression.

A run is a stretch of words that repeats with a period and can't be made longer. Texts
are compressed level by level: blocks of equal symbols get one name, then chosen pairs
of neighbours do. Equal stretches get equal names but for their edges, so one climb up
and down the levels tells how far two places of a text agree. A run with period ``q``
covers a multiple of ``q`` whose word returns ``q`` words later, so only such places are
extended, to both sides.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridgeline.llm.frames import map_texts
from ridgeline.llm.hashing import text_groups, words
from ridgeline.llm.passages import kept_text

#: Places extended together, which bounds the working arrays.
TOGETHER = 1 << 20


@dataclass(frozen=True)
class Level:
    """A sequence of symbols, and how the next level divides it."""
    symbols: np.ndarray
    opens: np.ndarray   # whether a symbol is the first of one on the next level
    parent: np.ndarray  # its place on the next level
    start: np.ndarray   # for each place on the next level, its first symbol here
    left: np.ndarray | None  # equal symbols from here to the end of a block; pairs: None

    def shared(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many symbols can be passed at once, where those at both places are equal."""
        step = 1 if self.left is None else np.minimum(self.left[a], self.left[b])
        return np.where(self.symbols[a] == self.symbols[b], step, 0)


class Grammar:
    """A run-length grammar of a sequence that ends with a symbol of its own."""

    def __init__(self, symbols: np.ndarray):
        self.levels: list[Level] = []
        names = int(symbols.max(initial=0)) + 1
        coin = np.random.default_rng(7)
        blocks = True
        while len(symbols) > 1:
            if blocks:
                opens = np.concatenate([[True], symbols[1:] != symbols[:-1]])
            else:
                # Every symbol is a left or a right one; a left one joins the right one after it.
                odd = coin.integers(0, 2**63, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
                right = (symbols.astype(np.uint64) * odd) >> np.uint64(63) == 1
                opens = np.concatenate([[True], right[:-1] | ~right[1:]])
            start = np.flatnonzero(opens)
            size = np.diff(start, append=len(symbols))
            parent = np.cumsum(opens) - 1
            left = (start + size)[parent] - np.arange(len(symbols)) if blocks else None
            self.levels.append(Level(symbols, opens, parent, start, left))
            joined = np.flatnonzero(size > 1)
            above = symbols[start]
            if len(joined):
                second = size[joined] if blocks else symbols[start[joined] + 1]
                _, new = np.unique(above[joined] * np.int64(max(names, len(symbols)) + 1) + second,
                                   return_inverse=True)
                above[joined] = names + new
                names += int(new.max()) + 1
            symbols, blocks = above, not blocks

    def agreement(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many symbols from each place in ``a`` on equal those from its partner in ``b``."""
        x, y = a.copy(), b.copy()
        top = np.zeros(len(a), np.int64)
        climbing = np.arange(len(a))
        for height, level in enumerate(self.levels):
            i, j = x[climbing], y[climbing]
            step = level.shared(i, j)
            equal = step > 0
            step[level.opens[i] & level.opens[j]] = 0
            i, j = i + step, j + step
            x[climbing], y[climbing], top[climbing] = i, j, height
            on = equal & level.opens[i] & level.opens[j]
            climbing = climbing[on]
            if not len(climbing):
                break
            x[climbing], y[climbing] = level.parent[i[on]], level.parent[j[on]]
        for height in range(int(top.max(initial=0)) - 1, -1, -1):
            level = self.levels[height]
            down = np.flatnonzero(top > height)
            i, j = level.start[x[down]], level.start[y[down]]
            step = level.shared(i, j)
            x[down], y[down] = i + step, j + step
        return x - a


def maximal_runs(symbols: np.ndarray, text: np.ndarray, longest: int,
                 least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and smallest period of all runs of at least ``least`` symbols and two periods.

    ``text`` numbers the text that each symbol belongs to, of at most ``longest``
    symbols. Before, between and after the texts stand symbols that occur once.
    """
    places, periods = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for q in range(1, longest // 2 + 1):
        at = np.flatnonzero(symbols[:-q:q] == symbols[q::q]) * q
        if len(at) and max(q, least - q) > 1:
            at = at[(symbols[at + 1] == symbols[at + 1 + q]) | (symbols[at - 1] == symbols[at - 1 + q])]
        if len(at):
            at = at[text[at] == text[at + q]]
            places.append(at)
            periods.append(np.full(len(at), q))
    place, period = np.concatenate(places), np.concatenate(periods)
    if not len(place):
        return place, place, period
    onward, back = Grammar(symbols), Grammar(symbols[::-1])
    last = len(symbols) - 1
    found = []
    for first in range(0, len(place), TOGETHER):
        at, q = place[first:first + TOGETHER], period[first:first + TOGETHER]
        start = at - back.agreement(last - (at - 1), last - (at + q - 1))
        end = at + q + onward.agreement(at, at + q)
        long = end - start >= np.maximum(least, 2 * q)
        found.append(np.stack([start[long], end[long], q[long]]))
    start, end, period = np.concatenate(found, 1)
    order = np.lexsort((period, end, start))
    start, end, period = start[order], end[order], period[order]
    # Multiples of the smallest period give the same stretch again.
    new = np.concatenate([[True], (np.diff(start) != 0) | (np.diff(end) != 0)])[:len(start)]
    start, end, period = start[new], end[new], period[new]
    order = np.lexsort((period, start))
    return start[order], end[order], period[order]


def find_runs(docs: DataFrame, least: int = 12, keep: list[str] | None = None) -> DataFrame:
    """Periodic runs of every whole text, and the text without their repetitions.

    A run has at least ``least`` words and two periods. Returns ``row`` (the kept
    columns), ``runs`` (start, length and smallest period, in words, by start and
    period) and ``collapsed``: the words, joined by single spaces, without those that
    any run holds after its first period. Null, empty and blank texts have no runs and
    collapse to the empty text. Each row is judged alone, so repeated rows and ids do
    no harm.
    """
    def search(column):
        runs, collapsed = [[] for _ in range(len(column))], [b""] * len(column)
        for row, data, ends in text_groups(column):
            start, end, hashed = words(data, 1, ends[:-1])
            first = np.searchsorted(start, ends)
            text = np.repeat(np.arange(len(ends) - 1), np.diff(first))
            codes = np.unique(hashed, return_inverse=True)[1]
            # One symbol that occurs once stands before each text, and one after the last.
            place = np.arange(len(codes)) + text + 1
            symbols = len(codes) + np.arange(len(codes) + len(ends), dtype=np.int64)
            symbols[place] = codes
            owner = np.full(len(symbols), -1)
            owner[place] = text
            at, stop, period = maximal_runs(symbols, owner, int(np.diff(first).max(initial=0)), least)
            whose = owner[at]
            at, stop = at - whose - 1, stop - whose - 1
            edges = np.bincount(at + period, minlength=len(codes) + 1) - np.bincount(
                stop, minlength=len(codes) + 1)
            kept = np.cumsum(edges)[:-1] == 0
            for k, a, b, q in zip(whose.tolist(), (at - first[whose]).tolist(), (stop - at).tolist(),
                                  period.tolist()):
                runs[row + k].append((a, b, q))
            for k in np.flatnonzero(np.diff(first)).tolist():
                own = slice(first[k], first[k + 1])
                collapsed[row + k] = kept_text(data, start[own], end[own], kept[own])
        return runs, collapsed

    return map_texts(docs, search, "runs array<struct<start:long,length:long,period:long>>, "
                                   "collapsed string", keep)


def summarise_runs(docs: DataFrame) -> DataFrame:
    """One row per document: number of runs, the longest one, and digests of the results.

    The longest run is the first of those with most words; without runs its columns
    are null. ``exponent_milli`` is its length in thousandths of its period, rounded
    down. ``runs_sha256`` covers a line ``start,length,period`` for every run.
    """
    # The greatest of these is the longest run, and of equal ones the first.
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("before"), (-r["period"]).alias("shorter"))))
    lines = F.transform("runs", lambda r: F.concat(
        F.concat_ws(",", *[r[c].cast("string") for c in ("start", "length", "period")]), F.lit("\n")))
    found = find_runs(docs, keep=["doc_id"]).select(
        "row.doc_id", F.size("runs").cast("long").alias("n_runs"), longest.alias("longest"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))
    length, period = F.col("longest.length"), -F.col("longest.shorter")
    return found.select(
        "doc_id", "n_runs", (-F.col("longest.before")).alias("start"), length.alias("length"),
        period.alias("period"), F.floor(length * 1000 / period).alias("exponent_milli"),
        "runs_sha256", "collapsed_sha256")
