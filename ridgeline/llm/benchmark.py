"""Benchmark decontamination: find training documents that hold test items.

The test items form a BM25 inverted index whose postings come in blocks, each with
its highest score. Every passage of every document queries it by block-max WAND,
which skips whole blocks that can't reach the threshold, and gets every item above
it. Such an item counts as leaked if the document also holds its question and its
answer, as runs of words.
"""

from __future__ import annotations

import re
import unicodedata
from dataclasses import dataclass
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.llm.frames import map_texts, stored
from ridgeline.llm.hashing import Runs, text_groups, words
from ridgeline.sources.files import read_dataset

K1, B = 1.2, 0.75
LEAKS = "array<struct<item_id:bigint,score:double,question:double,answer:double>>"
#: Items in a block of postings, and blocks for which the bounds are kept as a table.
BLOCK, TABLE_BLOCKS = 4, 64
#: Where an item's question ends and its answer begins: before its last sentence.
SENTENCE = re.compile(rb"(?<=[.?!])\s+(?=\S)")
#: Letters, digits and bytes of other scripts make up words here; the rest parts them.
PLAIN = np.array([ord(chr(b).lower()) if chr(b).isalnum() and b < 128 else b if b >= 128 else 32
                  for b in range(256)], np.uint8)
#: Punctuation, symbols and white space by code point; there are none beyond these.
PARTING = np.array([unicodedata.category(chr(c))[0] in "PSZ" for c in range(0x20000)])


def folded(data: bytes) -> bytes:
    """UTF-8 text without case and with spaces for punctuation, in any script."""
    if data.isascii():
        return data  # PLAIN does the same for ASCII.
    text = data.decode("utf-8", "replace").casefold()
    codes = np.frombuffer(text.encode("utf-32-le"), np.uint32).copy()
    codes[PARTING[np.minimum(codes, len(PARTING) - 1)]] = 32
    return codes.tobytes().decode("utf-32-le").encode()


def item_words(data: bytes) -> np.ndarray:
    """The hash of each word of an item, or of a piece of one."""
    return plain_words(np.frombuffer(folded(data), np.uint8))[1]


def plain_words(data: np.ndarray, cuts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of each word of folded text."""
    return words(PLAIN[data], 1, cuts)[::2]


def runs_of(hashed: np.ndarray, length: int) -> np.ndarray:
    """Distinct hashes of all runs of ``length`` words."""
    start = np.arange(max(len(hashed) - length + 1, 0))
    return np.unique(Runs(hashed).hash(start, start + length))


@dataclass(frozen=True)
class Totals:
    """What the scores depend on besides the item itself, over all items."""

    terms: np.ndarray    # sorted term hashes
    held_by: np.ndarray  # items that hold each term
    items: int
    words: int
    longest: int         # words in the longest item

    @classmethod
    def of(cls, items: list[tuple[object, str]]) -> Totals:
        hashed = [item_words(text.encode("utf-8", "surrogatepass")) for _, text in items]
        terms, held_by = np.unique(np.concatenate([np.zeros(0, np.uint64), *map(np.unique, hashed)]),
                                   return_counts=True)
        sizes = [len(h) for h in hashed]
        return cls(terms, held_by, len(items), sum(sizes), max(sizes, default=0))

    def __add__(self, other: Totals) -> Totals:
        terms, at = np.unique(np.concatenate([self.terms, other.terms]), return_inverse=True)
        held_by = np.zeros(len(terms), np.int64)
        np.add.at(held_by, at, np.concatenate([self.held_by, other.held_by]))
        return Totals(terms, held_by, self.items + other.items, self.words + other.words,
                      max(self.longest, other.longest))


@dataclass(frozen=True)
class ItemIndex:
    """Postings of each term by item, their scores as shares of the item's own score."""

    ids: list
    terms: np.ndarray                    # sorted term hashes
    postings: list[tuple[np.ndarray, np.ndarray, np.ndarray]]  # items, scores, block maxima
    highest: np.ndarray                  # of each term
    parts: list[list[tuple[int, np.ndarray]]]  # length and hashes of the word runs of each
    #                                            item's question and answer
    longest: int                         # words in the longest item of the whole set
    bounds: np.ndarray                   # terms x groups of blocks: the highest scores

    @classmethod
    def build(cls, items: list[tuple[object, str]], run_words: int,
              totals: Totals | None = None) -> ItemIndex:
        """Index ``items``; ``totals`` are those of the whole set if this is a part of it."""
        totals = totals or Totals.of(items)
        bags, parts = [], []
        for _, text in items:
            data = text.encode("utf-8", "surrogatepass")
            bags.append(np.unique(item_words(data), return_counts=True))
            cuts = [m.start() for m in SENTENCE.finditer(data.rstrip())]
            pieces = [data[:cuts[-1]], data[cuts[-1]:]] if cuts else [data]
            hashed = [item_words(p) for p in pieces]
            parts.append([(n := min(run_words, len(h)), runs_of(h, n)) for h in hashed if len(h)])
        sizes = np.array([n.sum() for _, n in bags], float)
        terms = np.unique(np.concatenate([t for t, _ in bags]))
        held_by = totals.held_by[np.searchsorted(totals.terms, terms)]
        idf = np.log1p((totals.items - held_by + 0.5) / (held_by + 0.5))
        found: list[list[tuple[int, float]]] = [[] for _ in terms]
        for item, (own, times) in enumerate(bags):
            at = np.searchsorted(terms, own)
            score = idf[at] * times * (K1 + 1) / (
                times + K1 * (1 - B + B * sizes[item] * totals.items / totals.words))
            for t, s in zip(at, score / score.sum()):
                found[t].append((item, s))
        postings = []
        for rows in found:
            item, score = np.array([i for i, _ in rows]), np.array([s for _, s in rows])
            postings.append((item, score, np.maximum.reduceat(score, np.arange(0, len(item), BLOCK))))
        wide = BLOCK * -(-len(items) // (BLOCK * TABLE_BLOCKS))
        bounds = np.zeros((len(terms), -(-len(items) // wide)), np.float32)
        for t, (item, score, _) in enumerate(postings):
            np.maximum.at(bounds[t], item // wide, score * (1 + 1e-6))
        return cls([key for key, _ in items], terms, postings,
                   np.array([s.max() for _, s, _ in postings]), parts, totals.longest, bounds)

    def search(self, query: np.ndarray, least: float) -> list[tuple[int, float]]:
        """Every item whose score for the query terms reaches ``least``, by block-max WAND."""
        found = []
        lists = [[0, *self.postings[t], self.highest[t]] for t in query]
        while lists:
            lists.sort(key=lambda x: x[1][x[0]])
            bound, pivot = 0.0, None
            for k, x in enumerate(lists):
                bound += x[4]
                if bound >= least:
                    pivot = k
                    break
            if pivot is None:
                return found
            item = lists[pivot][1][lists[pivot][0]]
            while pivot + 1 < len(lists) and lists[pivot + 1][1][lists[pivot + 1][0]] == item:
                pivot += 1
            blocks = [np.searchsorted(x[1], item) // BLOCK for x in lists[:pivot + 1]]
            reach = sum(x[3][b] for x, b in zip(lists, blocks) if b < len(x[3]))
            if reach < least:
                # No item can get there before the first of these blocks ends.
                ends = [x[1][(b + 1) * BLOCK] for x, b in zip(lists, blocks)
                        if (b + 1) * BLOCK < len(x[1])]
                ends += [x[1][x[0]] for x in lists[pivot + 1:pivot + 2]]
                item = max(min(ends), item + 1) if ends else len(self.ids)
            elif lists[0][1][lists[0][0]] == item:
                score = sum(x[2][x[0]] for x in lists[:pivot + 1])
                if score >= least:
                    found.append((int(item), float(score)))
                item += 1
            for x in lists[:pivot + 1]:
                x[0] = max(x[0], int(np.searchsorted(x[1], item)))
            lists = [x for x in lists if x[0] < len(x[1])]
        return found

    def passages(self, hashed: np.ndarray, first: np.ndarray, least: float):
        """Text and distinct index terms of each passage that could reach ``least``.

        ``first`` is where the words of each text begin. Passages are twice as long
        as the longest item and overlap by half, so that each possible place of an
        item lies within one. The bound is that of the best block of items.
        """
        at = np.minimum(np.searchsorted(self.terms, hashed), len(self.terms) - 1)
        word = np.flatnonzero(self.terms[at] == hashed)
        text = np.searchsorted(first, word, "right") - 1
        sizes = np.diff(first, append=len(hashed)) // self.longest + 1
        base = np.cumsum(sizes) - sizes
        step = (word - first[text]) // self.longest
        n = len(self.terms)
        keys = np.unique(np.concatenate([
            (base[text] + step) * n + at[word],
            (base[text] + np.maximum(step - 1, 0)) * n + at[word]]))
        passage, term = keys // n, keys % n
        start = np.flatnonzero(np.diff(passage, prepend=-1))
        stop = np.append(start[1:], len(keys))
        for lo in range(0, len(start), 1024):
            cut = start[lo:lo + 1024]
            bound = np.add.reduceat(self.bounds[term[cut[0]:stop[lo + len(cut) - 1]]],
                                    cut - cut[0]).max(1)
            for k in lo + np.flatnonzero(bound >= least):
                yield (int(np.searchsorted(base, passage[start[k]], "right")) - 1,
                       term[start[k]:stop[k]])


def leaked_items(docs: DataFrame, items: DataFrame, least_score: float = 0.6,
                 least_overlap: float = 0.8, run_words: int = 5, max_items: int = 20_000,
                 keep: list[str] | None = None) -> DataFrame:
    """The test items found in each document: ``row`` (the kept columns) and ``leaks``.

    ``leaks`` is an array of (item_id, score, question, answer): the best BM25
    score of a passage, as a share of what the item's own text gets, and the
    shares of the question's and the answer's word runs that the document holds.
    Both have to reach ``least_overlap``; an item of one sentence is all question.
    Documents without leaks have an empty array, also null and empty ones. Items
    without words are left out. An index holds about ``max_items`` items at most;
    with more, the documents are stored and searched for one part of the items after
    the other. The scores don't depend on the parts.
    """
    items = items.where(F.col("text").isNotNull()).select("item_id", "text")
    search = (least_score, least_overlap, run_words)
    if items.limit(max_items + 1).count() <= max_items:
        texts = _with_words(items)
        return _search(docs, ItemIndex.build(texts, run_words) if texts else None, *search, keep)

    items = stored(items.withColumn("n", F.monotonically_increasing_id()), "test-items")
    count = -(-items.count() // max_items)
    parts = [items.where(F.pmod(F.xxhash64("n"), F.lit(count)) == k) for k in range(count)]
    totals = reduce(add, (Totals.of(_with_words(part)) for part in parts))
    kept = F.struct(*[docs[c] for c in (docs.columns if keep is None else keep)])
    rows = stored(docs.select(F.monotonically_increasing_id().alias("n"), kept.alias("row"), "text"),
                  "searched-texts")
    found = []
    for part in parts:
        if texts := _with_words(part):
            leaks = _search(rows, ItemIndex.build(texts, run_words, totals), *search, ["n"])
            found.append(stored(leaks.where(F.size("leaks") > 0).select("row.n", "leaks"), "leaks"))
    if not found:
        return _search(docs, None, *search, keep)
    merged = reduce(DataFrame.union, found).groupBy("n").agg(
        F.array_sort(F.flatten(F.collect_list("leaks"))).alias("leaks"))
    return rows.select("n", "row").join(merged, "n", "left").select(
        "row", F.coalesce("leaks", F.array().cast(LEAKS)).alias("leaks"))


def _with_words(items: DataFrame) -> list[tuple[object, str]]:
    return sorted((k, t) for k, t in items.select("item_id", "text").collect()
                  if len(item_words(t.encode("utf-8", "surrogatepass"))))


def _search(docs: DataFrame, index: ItemIndex | None, least_score: float, least_overlap: float,
            run_words: int, keep: list[str] | None) -> DataFrame:
    """Search every document for the items of one index."""
    shared = docs.sparkSession.sparkContext.broadcast(index)

    def verified(best: dict[int, float], hashed: np.ndarray) -> list[dict]:
        out, held = [], {}
        for item, score in sorted(best.items()):
            shares = []
            for length, runs in shared.value.parts[item]:
                if length not in held:
                    held[length] = runs_of(hashed, length)
                shares.append(float(np.isin(runs, held[length]).mean()))
            if min(shares) >= least_overlap:
                out.append({"item_id": shared.value.ids[item], "score": score,
                            "question": shares[0],
                            "answer": shares[1] if len(shares) > 1 else None})
        return out

    def leaks(column):
        index, out = shared.value, [[] for _ in range(len(column))]
        if index:
            column = pa.array([t and folded(t) for t in column.cast(pa.large_binary()).to_pylist()],
                              pa.large_binary())
        for row, data, ends in text_groups(column) if index else ():
            start, hashed = plain_words(data, ends[:-1])
            first = np.searchsorted(start, ends)
            best: dict[int, dict[int, float]] = {}
            for text, terms in index.passages(hashed, first[:-1], least_score):
                for item, score in index.search(terms, least_score):
                    found = best.setdefault(text, {})
                    found[item] = max(found.get(item, 0.0), score)
            for text, items_found in best.items():
                out[row + text] = verified(items_found, hashed[first[text]:first[text + 1]])
        return [out]

    return map_texts(docs, leaks, f"leaks {LEAKS}", keep)


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each test item that a document holds: doc_id, item_id, score, question, answer."""
    found = leaked_items(read_dataset(spark, data_dir, "documents"),
                         read_dataset(spark, data_dir, "benchmark"), keep=["doc_id"])
    return found.select("row.doc_id", F.explode("leaks").alias("leak")).select("doc_id", "leak.*")
