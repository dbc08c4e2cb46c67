"""Exact ranks, quantiles, modes and AUC against brute force on hand-made rows."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from ridgeline.operators.describe import describe_long
from ridgeline.operators.evaluation import binary_auc
from ridgeline.operators.ranking import exact_quantiles, mode_of, weighted_ranks


def _interp(values, p):
    xs = sorted(values)
    pos = p * (len(xs) - 1)
    lo = int(np.floor(pos))
    hi = min(lo + 1, len(xs) - 1)
    return xs[lo] + (pos - lo) * (xs[hi] - xs[lo])


def test_median_of_small_set(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (None,)], "v double")
    row = exact_quantiles(df, [], "v", {"median": 0.5}).first()
    assert row.n == 4 and row.median == 2.5


def test_quantiles_match_brute_force_with_hot_group(spark):
    rng = random.Random(3)
    rows = []
    # One group holds a third of the rows; values repeat heavily; some are NULL.
    for _ in range(3000):
        rows.append(("hot", float(rng.choice([1, 2, 2, 3, 5, 8, 13]))))
    for g in ("a", "b", None):
        for _ in range(2000):
            rows.append((g, round(rng.gauss(50, 10), 1)))
    rows += [("a", None), ("single", 4.0)]
    df = spark.createDataFrame(rows, "g string, v double").repartition(7)
    got = {r.g: r for r in exact_quantiles(df, ["g"], "v", {"q1": 0.25, "m": 0.5, "q3": 0.75},
                                           buckets=16).collect()}
    groups = {}
    for g, v in rows:
        if v is not None:
            groups.setdefault(g, []).append(v)
    assert set(got) == set(groups)
    for g, vals in groups.items():
        assert got[g].n == len(vals)
        for name, p in (("q1", 0.25), ("m", 0.5), ("q3", 0.75)):
            assert getattr(got[g], name) == pytest.approx(_interp(vals, p), abs=1e-9)


def test_weighted_ranks_cover_positions(spark):
    df = spark.createDataFrame([("x", 1.0, 2), ("x", 2.0, 3), ("x", 5.0, 1), ("y", 7.0, 4)],
                               "g string, v double, w long")
    out = {(r.g, r.v): (r.rank_before, r.rank_through)
           for r in weighted_ranks(df, ["g"], "v", "w", buckets=4).collect()}
    assert out == {("x", 1.0): (0, 2), ("x", 2.0): (2, 5), ("x", 5.0): (5, 6), ("y", 7.0): (0, 4)}


def test_mode_lowest_wins_ties(spark):
    df = spark.createDataFrame([(1.1,), (1.2,), (2.5,), (2.6,)], "v double")
    trunc = df.select(F.col("v").cast("long").alias("t"))
    assert mode_of(trunc, [], "t").first().mode == 1


def test_describe_long_edge_groups(spark):
    rows = [("one", 3.0), ("const", 2.0), ("const", 2.0), ("empty", None),
            ("mix", 1.1), ("mix", 1.2), ("mix", 2.5), ("mix", 2.6), ("mix", None)]
    df = spark.createDataFrame(rows, "g string, value double")
    got = {r.g: r for r in describe_long(df, ["g"]).collect()}
    assert got["one"].n == 1 and got["one"].stddev is None and got["one"].median == 3.0
    assert got["const"].variance == 0.0 and got["const"].iqr == 0.0
    assert got["empty"].n == 0 and got["empty"].mean is None and got["empty"].mode is None
    assert got["mix"].mode == 1 and got["mix"].mean_int == 1
    assert got["mix"].variance == pytest.approx(np.var([1.1, 1.2, 2.5, 2.6], ddof=1))


def test_auc_matches_pair_count_with_ties(spark):
    rng = random.Random(5)
    rows = [(rng.random() < 0.3, float(rng.randint(0, 20))) for _ in range(500)]
    rows.append((None, 3.0))
    df = spark.createDataFrame(rows, "positive boolean, score double")
    got = binary_auc(df, "positive", "score").first()
    pos = [s for p, s in rows if p is True]
    neg = [s for p, s in rows if p is False]
    wins = sum((a > b) + 0.5 * (a == b) for a in pos for b in neg)
    assert got.positives == len(pos) and got.negatives == len(neg)
    assert got.auc == pytest.approx(wins / (len(pos) * len(neg)), abs=1e-12)


def test_auc_null_without_both_classes(spark):
    df = spark.createDataFrame([(True, 1.0), (True, 2.0)], "positive boolean, score double")
    assert binary_auc(df, "positive", "score").first().auc is None


def test_auc_of_no_rows(spark):
    rows = spark.createDataFrame([], "positive boolean, score double")
    assert tuple(binary_auc(rows, "positive", "score").first()) == (0, 0, None)
