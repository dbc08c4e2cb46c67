"""Text quality scores from a factorisation machine.

A document becomes a sparse vector of hashed words, structure statistics and
metadata (its recorded length). The model adds to each feature's own weight the
interactions of all feature pairs, given by low-rank factors. By the identity
``sum_{i<j} <v_i,v_j> x_i x_j = ((sum_i v_i x_i)^2 - sum_i (v_i x_i)^2) / 2``
a score takes time linear in the number of features.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.llm.frames import bounded_sample, held_out, map_texts
from ridgeline.llm.hashing import text_bytes, words
from ridgeline.sources.files import read_dataset

WORD_BUCKETS = 1 << 14
STATISTICS = 9
LENGTH_CLASSES = 32
FEATURES = WORD_BUCKETS + STATISTICS + LENGTH_CLASSES


@dataclass(frozen=True)
class QualityModel:
    bias: float
    weights: np.ndarray  # one for each feature
    factors: np.ndarray  # features x rank

    def score(self, index: np.ndarray, value: np.ndarray) -> float:
        """The probability of label 1, between 0 and 1."""
        parts = self.factors[index] * value[:, None]
        pairs = (parts.sum(0) ** 2 - (parts ** 2).sum(0)).sum() / 2
        return float(_sigmoid(self.bias + self.weights[index] @ value + pairs))


def _sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def features(data: np.ndarray, n_chars: int | None) -> tuple[np.ndarray, np.ndarray]:
    """Indices and values of one text's features; any text, also an empty one, has some."""
    start, end, hashed = words(data)
    bucket, times = np.unique((hashed % np.uint64(WORD_BUCKETS)).astype(np.int64),
                              return_counts=True)
    weight = 1 + np.log(times) if len(times) else np.zeros(0)
    weight = weight / max(np.sqrt((weight ** 2).sum()), 1)
    seen = np.bincount(data, minlength=256)
    n = max(len(data), 1)
    upper, lower, digits = seen[65:91].sum(), seen[97:123].sum(), seen[48:58].sum()
    beyond = seen[128:].sum()
    marks = seen[33:127].sum() - upper - lower - digits
    statistics = [
        1.0,
        upper / n, digits / n, beyond / n, marks / n,
        seen[10] / max(len(start), 1),
        len(np.unique(hashed)) / max(len(start), 1),
        min((end - start).mean() / 20, 1.0) if len(start) else 0.0,
        float(len(start) == 0),
    ]
    length = 0 if n_chars is None or n_chars < 0 else min(int(n_chars).bit_length() + 1,
                                                          LENGTH_CLASSES - 1)
    index = np.concatenate([bucket, WORD_BUCKETS + np.arange(STATISTICS),
                            [WORD_BUCKETS + STATISTICS + length]])
    return index, np.concatenate([weight, statistics, [0.3]])


def train(index: list[np.ndarray], value: list[np.ndarray], labels: np.ndarray, rank: int = 8,
          epochs: int = 12, rate: float = 0.1, seed: int = 7) -> QualityModel:
    """Fit weights and factors to 0/1 labels by AdaGrad on the logistic loss."""
    rng = np.random.default_rng(seed)
    share = min(max(labels.mean(), 0.01), 0.99) if len(labels) else 0.5
    bias, w = float(np.log(share / (1 - share))), np.zeros(FEATURES)
    v = rng.normal(0, 0.01, (FEATURES, rank))
    w_seen, v_seen = np.full(FEATURES, 1e-6), np.full((FEATURES, rank), 1e-6)
    for _ in range(epochs):
        for rows in np.array_split(rng.permutation(len(labels)), max(1, len(labels) // 128)):
            if not len(rows):
                continue
            lengths = np.array([len(index[r]) for r in rows])
            of = np.repeat(np.arange(len(rows)), lengths)
            first = np.concatenate([[0], np.cumsum(lengths)[:-1]])
            i, x = np.concatenate([index[r] for r in rows]), np.concatenate([value[r] for r in rows])
            parts = v[i] * x[:, None]
            total = np.add.reduceat(parts, first)
            score = (bias + np.add.reduceat(w[i] * x, first)
                     + (total ** 2 - np.add.reduceat(parts ** 2, first)).sum(1) / 2)
            error = (_sigmoid(score) - labels[rows]) / len(rows)
            pull = error[of] * x
            g = np.bincount(i, pull, FEATURES)
            w_seen += g ** 2
            w -= rate * g / np.sqrt(w_seen)
            steps = pull[:, None] * (total[of] - parts)
            for k in range(rank):
                g = np.bincount(i, steps[:, k], FEATURES)
                v_seen[:, k] += g ** 2
                v[:, k] -= rate / 2 * g / np.sqrt(v_seen[:, k])
            bias -= rate * error.sum()
    return QualityModel(bias, w, v)


def fit_quality_model(labelled: DataFrame, sample_rows: int = 10_000) -> QualityModel:
    """Learn from rows of ``doc_id``, ``text``, ``n_chars`` and ``quality`` (0 or 1).

    The fit uses a hashed sample of about ``sample_rows`` rows, whose feature
    vectors (not texts) go to the driver. Rows without a label are left out;
    without any rows every score is one half.
    """
    labelled = labelled.where(F.col("quality").isNotNull())
    chosen = bounded_sample(labelled, labelled.count(), sample_rows, "doc_id")
    rows = _with_length(chosen, _vectors, "index array<int>, value array<float>",
                        ["doc_id", "quality"]).select("row.*", "index", "value").toArrow()
    rows = rows.sort_by("doc_id").combine_chunks()
    index, value = ([x.values.to_numpy() for x in rows[name]] for name in ("index", "value"))
    return train(index, value, rows["quality"].to_numpy().astype(float))


def _with_length(docs: DataFrame, compute, fields: str, keep: list[str] | None) -> DataFrame:
    """``map_texts`` for a function of each text and its recorded length.

    The length travels in front of the text, divided from it by a line feed.
    """
    length = F.coalesce(F.col("n_chars").cast("string"), F.lit(""))
    packed = F.concat(length, F.lit("\n"), F.coalesce(F.col("text"), F.lit("")))
    carried = docs.select(F.struct(*(docs.columns if keep is None else keep)).alias("row"),
                          packed.alias("packed"))
    out = map_texts(carried, compute, fields, ["row"], "packed")
    return out.select("row.row", *[c for c in out.columns if c != "row"])


def _unpacked(column):
    for i in range(len(column)):
        data = text_bytes(column, i)
        cut = int(np.argmax(data[:24] == 10))
        yield data[cut + 1:], int(bytes(data[:cut])) if cut else None


def _vectors(column):
    pairs = [features(*x) for x in _unpacked(column)]
    return [[i.astype(np.int32) for i, _ in pairs], [v.astype(np.float32) for _, v in pairs]]


def score_quality(docs: DataFrame, model: QualityModel,
                  keep: list[str] | None = None) -> DataFrame:
    """Score every whole text: ``row`` (the kept columns) and ``score`` (0 to 1).

    A null text scores as an empty one; a null length is a feature of its own.
    Repeated rows get equal scores, and an empty table gives an empty result.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return _with_length(
        docs, lambda column: [np.array([shared.value.score(*features(*x))
                                        for x in _unpacked(column)], float)],
        "score double", keep)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labels of three quarters of them.

    Returns doc_id, held_out, score and predicted (1 from a score of 0.7).
    """
    docs = read_dataset(spark, data_dir, "documents")
    labels = read_dataset(spark, data_dir, "labels").select("doc_id", "quality")
    model = fit_quality_model(docs.where(~held_out()).join(labels, "doc_id"))
    return score_quality(docs, model, ["doc_id"]).select(
        "row.doc_id", held_out("row.doc_id").alias("held_out"), "score",
        (F.col("score") >= 0.7).cast("int").alias("predicted"))
