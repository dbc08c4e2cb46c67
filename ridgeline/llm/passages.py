"""Removal of passages that repeat across documents, by anchors and window hashes.

Winnowed anchors, short runs of words chosen by content alone, lie in every window
of the wanted length, and equal windows have equal anchors. So only windows that hang
on an anchor shared by several documents can repeat. Each of these is hashed, and
equal hashes give the exact ends of every maximal repeat.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.llm.frames import stored
from ridgeline.llm.hashing import Runs, sliding, text_groups, words
from ridgeline.sources.files import read_dataset

ANCHOR_WORDS = 8


def _texts_of_words(column, hashes: int = 1) -> Iterator[tuple]:
    """Row, bytes, word starts, word ends and word hashes of each text with words."""
    for row, data, ends in text_groups(column):
        start, end, *hashed = words(data, hashes, ends[:-1])
        first = np.searchsorted(start, ends)
        for k in np.flatnonzero(np.diff(first)):
            part = slice(first[k], first[k + 1])
            yield row + int(k), data, start[part], end[part], *[h[part] for h in hashed]


def _anchors_of(hashed: np.ndarray, window: int) -> np.ndarray:
    """The anchor of each window of one text's words: the least hash of a short run in it."""
    size = min(ANCHOR_WORDS, window)
    at = np.arange(max(len(hashed) - size + 1, 0))
    return sliding(Runs(hashed).hash(at, at + size), window - size + 1).view(np.int64)


def _shared_anchors(docs: DataFrame, window: int) -> DataFrame:
    """The anchors of each document that another document has too: doc_id, anchors."""
    def find(batches):
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            rows, values = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
            for row, _, _, _, hashed in _texts_of_words(batch.column(1)):
                values.append(np.unique(_anchors_of(hashed, window)))
                rows.append(np.full(len(values[-1]), row))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(values)), pa.array(ids[np.concatenate(rows)], pa.int64())],
                names=["anchor", "doc_id"])

    found = docs.select("doc_id", "text").mapInArrow(find, "anchor long, doc_id long")
    shared = (found.groupBy("anchor").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
              .where("first < last").select("anchor"))
    return found.join(shared, "anchor").groupBy("doc_id").agg(F.collect_list("anchor").alias("anchors"))


def kept_text(data: np.ndarray, start: np.ndarray, end: np.ndarray, kept: np.ndarray) -> bytes:
    """The kept words' bytes, joined by single spaces."""
    size = end[kept] - start[kept] + 1
    if not len(size):
        return b""
    into = np.cumsum(size)
    out = data[np.minimum(np.repeat(start[kept] - (into - size), size) + np.arange(into[-1]),
                          len(data) - 1)].copy()
    out[into - 1] = 32
    return out[:-1].tobytes()


def remove_repeated_passages(docs: DataFrame, window: int = 50) -> DataFrame:
    """Remove every word covered by a passage that an earlier document holds too.

    A passage is ``window`` consecutive words; earlier means a smaller ``doc_id``,
    which has to be unique. All are judged on the given texts. Returns doc_id,
    n_words, ``removed`` (an array of (start, end) in words) and ``kept_sha256``, the
    digest of the kept words joined by single spaces. Null and empty texts have no
    words. Of equal texts all but the first go, if they hold a passage.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string"))
    # Copies of a whole text are settled by its digest, so that windows are compared
    # between different texts only.
    digests = docs.where("text IS NOT NULL").select("doc_id", F.sha2("text", 256).alias("digest"))
    firsts = digests.groupBy("digest").agg(F.min("doc_id").alias("first"), F.count("*").alias("n"))
    copies = (digests.join(firsts.where("n > 1"), "digest").where("doc_id > first")
              .select("doc_id", F.lit(True).alias("copy")))
    marked = docs.join(copies, "doc_id", "left").join(_shared_anchors(docs, window), "doc_id", "left")

    def stretch(batches):
        """Settle the texts that hold no possible repeat; keep the others for comparison."""
        for batch in batches:
            ids, texts, copy, known = batch.columns
            n = np.zeros(len(ids), np.int64)
            copied = np.zeros(len(ids), bool)
            kept = [b""] * len(ids)
            spans: list[np.ndarray | None] = [None] * len(ids)
            for row, data, start, end, hashed in _texts_of_words(texts):
                n[row] = len(start)
                if copy[row].as_py() and len(start) >= window:
                    copied[row] = True
                    continue
                at = np.flatnonzero(np.isin(_anchors_of(hashed, window),
                                            known[row].values.to_numpy())) \
                    if known[row].is_valid else ()
                if len(at):
                    spans[row] = at[np.flatnonzero(np.diff(at, prepend=-2) != 1)], \
                        at[np.flatnonzero(np.diff(at, append=-2) != 1)] + 1
                kept[row] = kept_text(data, start, end, np.ones(len(start), bool))
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array(n), pa.array(copied),
                 pa.array([hashlib.sha256(x).hexdigest() for x in kept], pa.string()),
                 pa.array([None if s is None else x.decode() for s, x in zip(spans, kept)], pa.string()),
                 pa.array([None if s is None else s[0] for s in spans], pa.list_(pa.int32())),
                 pa.array([None if s is None else s[1] for s in spans], pa.list_(pa.int32()))],
                names=["doc_id", "n_words", "copied", "kept_sha256", "text", "starts", "stops"])

    texts = stored(marked.select("doc_id", "text", "copy", "anchors").mapInArrow(
        stretch, "doc_id long, n_words long, copied boolean, kept_sha256 string, text string, "
                 "starts array<int>, stops array<int>"), "passages")

    def windows(batches):
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for row, _, start, _, one, two in _texts_of_words(batch.column(1), 2):
                at = np.concatenate([np.arange(a, b) for a, b in zip(
                    batch.column(2)[row].as_py(), batch.column(3)[row].as_py())])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(Runs(h, k).hash(at, at + window).view(np.int64))
                     for k, h in enumerate((one, two))]
                    + [pa.array(np.full(len(at), ids[row])), pa.array(at.astype(np.int32))],
                    names=["one", "two", "doc_id", "at"])

    found = (texts.where("starts IS NOT NULL").select("doc_id", "text", "starts", "stops")
             .mapInArrow(windows, "one long, two long, doc_id long, at int"))
    first = (found.groupBy("one", "two").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
             .where("first < last").select("one", "two", "first"))
    repeats = (found.join(first, ["one", "two"]).where("doc_id > first")
               .groupBy("doc_id").agg(F.collect_list("at").alias("at")))

    def cut(batches):
        for batch in batches:
            ids, n, copied, digests, texts, places = batch.columns
            digests = digests.to_pylist()
            removed = [[(0, k)] if c else [] for k, c in zip(n.to_pylist(), copied.to_pylist())]
            for row, data, start, end, _ in _texts_of_words(texts):
                if places[row].is_valid:
                    at = places[row].values.to_numpy()
                    edges = np.bincount(at, minlength=len(start) + 1) \
                        - np.bincount(at + window, minlength=len(start) + 1)
                    gone = np.cumsum(edges)[:-1] > 0
                    digests[row] = hashlib.sha256(kept_text(data, start, end, ~gone)).hexdigest()
                    cuts = np.flatnonzero(np.diff(gone, prepend=False, append=False)).tolist()
                    removed[row] = list(zip(cuts[::2], cuts[1::2]))
            yield pa.RecordBatch.from_arrays(
                [ids, n, pa.array([[{"start": a, "end": b} for a, b in r] for r in removed],
                                  pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                 pa.array(digests, pa.string())], names=["doc_id", "n_words", "removed", "kept_sha256"])

    return (texts.drop("starts", "stops").join(repeats, "doc_id", "left").mapInArrow(
        cut, "doc_id long, n_words long, removed array<struct<start:long,end:long>>, kept_sha256 string"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that lie in passages of 50 words from earlier documents."""
    found = remove_repeated_passages(read_dataset(spark, data_dir, "documents"))
    size = F.aggregate("removed", F.lit(0).cast("long"), lambda n, x: n + x["end"] - x["start"])
    return found.select("doc_id", "n_words", size.alias("n_removed"), "kept_sha256")
