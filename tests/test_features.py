"""Feature preparation and evaluation operators on hand-made rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import  StructType

from ridgeline.operators import describe, evaluation, features, inference


def test_label_codes_alphabetical(spark):
    df = spark.createDataFrame([("b",), ("b",), ("a",), ("c",), (None,)], "y string")
    got = {r.y: r.code for r in features.label_codes(df, "y").collect()}
    assert got == {"a": 0, "b": 1, "c": 2}


def test_label_frequency_index(spark):
    df = spark.createDataFrame([("b",), ("b",), ("a",), ("c",), (None,)], "y string")
    got = {r.y: r.label for r in features.label_frequency_index(df, "y").collect()}
    assert got == {"b": 0.0, "a": 1.0, "c": 2.0}


def test_min_max_constant_and_null(spark):
    df = spark.createDataFrame([(1.0, 5.0), (3.0, 5.0), (None, 5.0)], "x double, c double")
    rows = features.min_max_scale(df, ["x", "c"]).orderBy(F.col("x").asc_nulls_last()).collect()
    assert [r.x_scaled for r in rows] == [0.0, 1.0, None]
    assert [r.c_scaled for r in rows] == [0.5, 0.5, 0.5]


def test_impute_median(spark):
    df = spark.createDataFrame([(1, 1.0), (2, 2.0), (3, 3.0), (4, 10.0), (5, None)],
                               "id int, v double")
    got = {r.id: (r.filled, r.flag)
           for r in features.impute_with_median(df, "v", "filled", "flag").collect()}
    assert got[5] == (2.5, True) and got[4] == (10.0, False)


def test_one_hot_null_gives_zeros(spark):
    df = spark.createDataFrame([("u1", "Canada"), ("u2", "United States"), ("u3", None)],
                               "id string, country string")
    got = {r.id: r.vec for r in features.one_hot(df, "country", "vec").collect()}
    assert got == {"u1": [1, 0], "u2": [0, 1], "u3": [0, 0]}


def test_confusion_counts_keep_zero_cells(spark):
    pairs = spark.createDataFrame([("a", "a"), ("a", "b"), ("b", "b"), (None, "a"), ("z", "a")],
                                  "actual string, predicted string")
    counts = {(r.actual, r.predicted): r.n
              for r in evaluation.confusion_counts(pairs, ["a", "b", "c"]).collect()}
    assert len(counts) == 9 and counts[("a", "a")] == 1 and counts[("c", "c")] == 0
    assert sum(counts.values()) == 3
    grid = evaluation.confusion_grid(evaluation.confusion_counts(pairs, ["a", "b", "c"]),
                                     ["a", "b", "c"], ["col_a", "col_b", "col_c"])
    assert {r.actual: (r.col_a, r.col_b, r.col_c) for r in grid.collect()}["c"] == (0, 0, 0)


def test_group_shares_sum_to_one(spark):
    df = spark.createDataFrame([("x",), ("x",), ("y",), (None,)], "g string")
    rows = describe.group_shares(df, ["g"]).collect()
    assert sum(r.share for r in rows) == pytest.approx(1.0)
    assert {r.g: r.n for r in rows} == {"x": 2, "y": 1, None: 1}


def test_event_probabilities_and_bernoulli(spark):
    df = spark.createDataFrame([(True, True), (True, False), (False, None)], "a boolean, b boolean")
    row = inference.event_probabilities(df, F.col("a"), F.col("b")).first()
    assert row.p_a == pytest.approx(2 / 3) and row.p_a_or_b == pytest.approx(2 / 3)
    rate = spark.createDataFrame([(1 / 3,)], "p double")
    pmf = {r.x: r.probability for r in inference.bernoulli_pmf(rate).collect()}
    assert pmf == pytest.approx({0: 2 / 3, 1: 1 / 3})
    m = inference.bernoulli_moments(rate).first()
    assert m.variance == pytest.approx(2 / 9) and m.skew == pytest.approx(0.707107, abs=1e-6)


def test_regression_errors(spark):
    df = spark.createDataFrame([(1.0, 2.0), (3.0, 3.0), (5.0, 4.0)], "y double, p double")
    row = evaluation.regression_errors(df, "y", "p").first()
    assert row.mse == pytest.approx(2 / 3) and row.mae == pytest.approx(2 / 3)
    assert row.r2 == pytest.approx(1 - 2 / 8)


def test_event_probabilities_known_answers(spark):
    ranks = ["A", "2", "3", "4", "5", "6", "7", "8", "9", "10", "J", "Q", "K"]
    deck = spark.createDataFrame([(r, s) for r in ranks for s in "CDHS"],
                                 "rank string, suit string")
    row = inference.event_probabilities(deck, F.col("rank") == "Q", F.col("rank") == "K").first()
    assert row.p_a_or_b == pytest.approx(2 / 13) and row.p_a_and_b == 0.0
    dice = spark.createDataFrame([(a, b) for a in range(1, 7) for b in range(1, 7)],
                                 "first int, second int")
    row = inference.event_probabilities(dice, F.col("first") == 2, F.col("second") == 6).first()
    assert row.p_a_and_b == pytest.approx(1 / 36)
    assert row.p_a_times_p_b == pytest.approx(1 / 36)
