"""Language identification by nearest centroid.

Texts become length-normalised TF-IDF vectors of hashed letter 1-, 2- and 3-grams.
Each language has several centroids, found by spherical k-means over a bounded
sample of its texts. A text takes the language of the centroid nearest by cosine,
and is rejected where even that one is too far away.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.llm.frames import held_out, map_texts
from ridgeline.sources.files import read_dataset

BUCKETS = 1 << 12
CHUNK = 1 << 20
#: Number signs that aren't digits, such as ½ or Ⅷ, are word characters but no letters.
NUMBER_SIGNS = "".join(c for c in map(chr, range(0x110000)) if c.isnumeric() and not c.isalpha())
#: Signs beyond U+FFFF are compared one by one, so only characters in that range are held against them.
_BASIC, _BEYOND = ("".join(c for c in NUMBER_SIGNS if (c > "\uffff") == far) for far in (False, True))
NOT_LETTERS = re.compile(rf"(?:[\W\d_{_BASIC}]|(?=[\U00010000-\U0010ffff])[{_BEYOND}])+")
UNKNOWN = "und"


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]     # the language of each centroid
    centroids: np.ndarray    # centroids x buckets, unit length
    idf: np.ndarray

    def nearest(self, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index of the nearest centroid and the cosine to it, for each row of counts."""
        cosine = weigh(counts, self.idf) @ self.centroids.T
        best = cosine.argmax(1)
        return best, np.clip(cosine[np.arange(len(best)), best], 0, 1)


def weigh(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Unit-length TF-IDF rows; the weight of a term grows with the log of its count."""
    rows = np.log1p(counts) * idf
    return (rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)).astype(np.float32)


def gram_counts(text: str | None) -> np.ndarray:
    """How often each bucket of letter n-grams occurs in the whole text."""
    counts = np.zeros(BUCKETS)
    for at in range(0, len(text or ""), CHUNK):
        letters = NOT_LETTERS.sub(" ", text[at:at + CHUNK].lower()).strip()
        if not letters:
            continue
        c = np.frombuffer(f" {letters} ".encode("utf-32-le", "surrogatepass"), np.uint32)
        pairs = c[:-1] * np.uint32(0x9E3779B1) + c[1:]
        triples = pairs[:-1] * np.uint32(0x85EBCA6B) + c[2:]
        for grams in (c[1:-1] * np.uint32(0xC2B2AE35), pairs * np.uint32(0x27D4EB2F),
                      triples * np.uint32(0x165667B1)):
            counts += np.bincount(grams >> np.uint32(20), minlength=BUCKETS)
    return counts


def _texts(column):
    return (column[i].as_py() for i in range(len(column)))


def document_frequencies(docs: DataFrame) -> tuple[np.ndarray, int]:
    """In how many texts each bucket occurs, over all rows, and the number of rows."""
    def count(batches):
        seen, rows = np.zeros(BUCKETS, np.int64), 0
        for batch in batches:
            for text in batch["text"]:
                seen += gram_counts(text) > 0
                rows += 1
        yield pd.DataFrame({"bucket": np.arange(-1, BUCKETS), "n": [rows, *seen]})

    sums = (docs.select("text").mapInPandas(count, "bucket int, n long")
            .groupBy("bucket").agg(F.sum("n").alias("n")).toPandas())
    out = np.zeros(BUCKETS + 1)
    out[sums["bucket"] + 1] = sums["n"]
    return out[1:], int(out[0])


def cluster(rows: np.ndarray, k: int, rounds: int = 10) -> np.ndarray:
    """Spherical k-means from evenly spread starting rows; at most ``k`` unit centroids."""
    centres = rows[np.linspace(0, len(rows) - 1, min(k, len(rows))).astype(int)]
    for _ in range(rounds):
        of = (rows @ centres.T).argmax(1)
        sums = np.stack([rows[of == j].sum(0) if (of == j).any() else centres[j]
                         for j in range(len(centres))])
        centres = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9)
    return centres


def fit_language_model(docs: DataFrame, centroids: int = 4,
                       sample_per_language: int = 1000) -> LanguageModel | None:
    """Learn from ``text`` and ``lang``; None if no row has both.

    Term statistics cover all rows. Each language's centroids come from a sample
    of about ``sample_per_language`` of its texts, chosen by a hash of the text,
    and are clustered in one task for each language.
    """
    docs = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull()).select("lang", "text")
    seen, n = document_frequencies(docs)
    if not n:
        return None
    idf = np.log((1 + n) / (1 + seen)) + 0.1
    sizes = docs.groupBy("lang").count()
    sample = docs.join(F.broadcast(sizes), "lang").where(
        F.pmod(F.xxhash64("text"), F.lit(1_000_000))
        < F.lit(1_000_000.0 * sample_per_language) / F.col("count"))

    def vectors(column):
        return [[gram_counts(t).astype(np.float32) for t in _texts(column)]]

    def centres(rows: pd.DataFrame) -> pd.DataFrame:
        found = cluster(weigh(np.stack(rows["counts"]), idf), centroids)
        return pd.DataFrame({"lang": rows["lang"].iloc[0], "centre": list(found)})

    found = (map_texts(sample, vectors, "counts array<float>", ["lang"])
             .select("row.lang", "counts").groupBy("lang")
             .applyInPandas(centres, "lang string, centre array<float>").toPandas())
    found = found.sort_values("lang", kind="stable")
    if not len(found):
        return None
    return LanguageModel(list(found["lang"]), np.stack(found["centre"]).astype(np.float32), idf)


def identify_languages(docs: DataFrame, model: LanguageModel | None, least_cosine: float = 0.25,
                       keep: list[str] | None = None) -> DataFrame:
    """Language of every whole text: ``row`` (the kept columns), ``lang_pred``, ``score``, ``rejected``.

    ``score`` is the cosine to the nearest centroid. ``rejected`` marks texts for
    which it is under ``least_cosine``. Null, empty and letterless texts, and all
    texts if there is no model, get ``und``, score 0 and are rejected. Ties go to
    the language first in the alphabet.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(column):
        model, names, scores = shared.value, [], []
        for at in range(0, len(column), 256):
            counts = np.stack([gram_counts(t) for t in _texts(column[at:at + 256])])
            known = counts.any(1)
            if model is None:
                known[:] = False
                best, cosine = np.zeros(len(counts), int), np.zeros(len(counts))
            else:
                best, cosine = model.nearest(counts)
            names += [model.languages[b] if ok else UNKNOWN for b, ok in zip(best, known)]
            scores.append(np.where(known, cosine, 0.0))
        score = np.concatenate(scores).astype(float) if scores else np.zeros(0)
        return [np.array(names, object), score, score < least_cosine]

    return map_texts(docs, predict, "lang_pred string, score double, rejected boolean", keep)


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document from those of three quarters of them.

    Returns doc_id, held_out, lang_pred, score and rejected.
    """
    docs = read_dataset(spark, data_dir, "documents")
    model = fit_language_model(docs.where(~held_out()))
    return identify_languages(docs, model, keep=["doc_id"]).select(
        "row.doc_id", held_out("row.doc_id").alias("held_out"), "lang_pred", "score", "rejected")
