"""Splits and samples: exact sizes, repeatability and independence from partitioning."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from ridgeline.operators.splits import exact_split, sample_rows, weighted_split


def _sides(df, key="k"):
    return {r[key]: r.split for r in df.select(key, "split").distinct().collect()}


def test_exact_split_eleven_keys(spark):
    df = spark.createDataFrame([(f"key{i}",) for i in range(11)], "k string")
    for parts in (1, 3, 11):
        sides = _sides(exact_split(df.repartition(parts), ["k"], 0.2, 42))
        assert sum(s == "test" for s in sides.values()) == 3


def test_exact_split_is_stable_and_groups_rows(spark):
    rows = [(f"d{i % 97}", i) for i in range(2000)]
    df = spark.createDataFrame(rows, "k string, day int")
    a = exact_split(df.repartition(2), ["k"], 0.2, 7)
    b = exact_split(df.repartition(13), ["k"], 0.2, 7)
    assert _sides(a) == _sides(b)
    per_key = a.groupBy("k").agg(F.countDistinct("split").alias("sides"))
    assert per_key.where("sides > 1").count() == 0
    assert sum(s == "test" for s in _sides(a).values()) == math.ceil(0.2 * 97)
    assert a.count() == 2000


def test_exact_split_other_seed_moves_keys(spark):
    df = spark.createDataFrame([(f"k{i}",) for i in range(200)], "k string")
    assert _sides(exact_split(df, ["k"], 0.2, 1)) != _sides(exact_split(df, ["k"], 0.2, 2))


def test_exact_split_zero_fraction(spark):
    df = spark.createDataFrame([("a",), ("b",)], "k string")
    assert set(_sides(exact_split(df, ["k"], 0.0, 1)).values()) == {"train"}


def test_weighted_split_size_and_stability(spark):
    n = 5000
    df = spark.range(n).withColumnRenamed("id", "k")
    a = weighted_split(df, ["k"], [0.7, 0.3], 11)
    test_count = a.where("split = 'test'").count()
    assert abs(test_count - 0.3 * n) <= 4 * math.sqrt(0.21 * n) + 1
    b = weighted_split(df.repartition(9), ["k"], [0.7, 0.3], 11)
    assert _sides(a) == _sides(b)


def test_sample_rows_repeatable_and_bounded(spark):
    df = spark.createDataFrame([(f"d{i}", float(i)) for i in range(50)], "k string, v double")
    one = [r.k for r in sample_rows(df.repartition(4), ["k"], 5, 3).collect()]
    two = [r.k for r in sample_rows(df.repartition(1), ["k"], 5, 3).collect()]
    assert sorted(one) == sorted(two) and len(set(one)) == 5
    assert sample_rows(df, ["k"], 500, 3).count() == 50
    picks = {sample_rows(df, ["k"], 1, s).first().k for s in range(40)}
    assert len(picks) > 10


def test_exact_split_size_is_exact_ceiling(spark):
    # The split size is the exact ceiling of fraction times the number of keys.
    for n, fraction, want in ((10, 0.7, 7), (35, 0.2, 7), (261, 0.2, 53), (1, 0.2, 1)):
        df = spark.createDataFrame([(f"u{i}",) for i in range(n)], "k string")
        sides = _sides(exact_split(df, ["k"], fraction, 42))
        assert sum(s == "test" for s in sides.values()) == want


def test_weighted_split_without_key(spark):
    df = spark.range(4000).coalesce(2)
    out = weighted_split(df, [], [0.5, 0.5], 3)
    counts = {r.split: r["count"] for r in out.groupBy("split").count().collect()}
    assert set(counts) == {"train", "test"} and abs(counts["test"] - 2000) < 200
    again = weighted_split(df, [], [0.5, 0.5], 3)
    assert _sides(out, "id") == _sides(again, "id")
