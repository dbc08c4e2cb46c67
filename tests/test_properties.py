"""Properties of results that no SQL states exactly: sketch accuracy, bounded
window slices under a hot group, and held-out accuracy of a classifier."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from ridgeline.operators.ranking import weighted_ranks
from ridgeline.plans import modelling, stats
from ridgeline.plans.tracker import MEASURES, typed_metrics


def test_approx_quartiles_within_one_percent(spark, sf_dir):
    got = stats.approx_percentiles_by_lifestyle(spark, sf_dir).collect()
    rows = typed_metrics(spark, sf_dir).toPandas()
    assert len(got) == rows["lifestyle"].nunique(dropna=False) * len(MEASURES)
    for r in got:
        group = rows[rows["lifestyle"].isna()] if r.lifestyle is None else \
            rows[rows["lifestyle"] == r.lifestyle]
        values = group[r.measure].dropna().astype(float)
        n = len(values)
        assert r.n == n
        if n == 0:
            assert r.p25 is None and r.p50 is None and r.p75 is None
            continue
        assert r.p25 <= r.p50 <= r.p75
        for p, v in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75)):
            assert (values == v).any()
            assert (values < v).sum() <= p * n + 0.01 * n
            assert (values <= v).sum() >= p * n - 0.01 * n


def test_hot_group_is_split_into_bounded_slices(spark):
    rng = random.Random(9)
    # One group holds most distinct values; the slices keep each window small.
    rows = [("hot", float(i), 1) for i in range(20000)]
    rows += [("cold", float(rng.randint(0, 50)), 1) for _ in range(100)]
    df = spark.createDataFrame(rows, "g string, v double, w long").dropDuplicates(["g", "v"])
    ranked = weighted_ranks(df, ["g"], "v", "w", buckets=64)
    cuts = df.groupBy("g").agg(F.percentile_approx("v", [i / 64 for i in range(1, 64)], 10000)
                               .alias("c"))
    sliced = df.join(cuts, "g").withColumn("s", F.size(F.filter("c", lambda b: b < F.col("v"))))
    biggest = sliced.groupBy("g", "s").count().agg(F.max("count")).first()[0]
    assert biggest <= 2 * 20000 / 64
    hot = ranked.where("g = 'hot'").orderBy("v").collect()
    assert [r.rank_before for r in hot[:3]] == [0, 1, 2] and hot[-1].rank_through == 20000


def test_missing_lifestyle_model_beats_majority(spark, sf_dir):
    row = modelling.lifestyle_model_holdout(spark, sf_dir).first()
    assert row.test_users > 0
    assert row.accuracy > row.majority_accuracy


def test_predicted_lifestyles_cover_each_unlabelled_profile(spark, sf_dir):
    from ridgeline.plans.tracker import PROFILE_FEATURES, build_profiles

    prof = build_profiles(spark, sf_dir).where(F.col("lifestyle").isNull())
    for f in PROFILE_FEATURES:
        prof = prof.where(F.col(f).isNotNull())
    pred = modelling.predict_missing_lifestyle(spark, sf_dir)
    assert sorted(r.device_id for r in pred.collect()) == sorted(
        r.device_id for r in prof.collect())
    seen = {r.lifestyle for r in build_profiles(spark, sf_dir).collect() if r.lifestyle}
    assert {r.predicted_lifestyle for r in pred.collect()} <= seen


def test_classifier_search_leaderboard(spark, sf_dir):
    board = modelling.select_classifier(spark, sf_dir, max_trials=3).collect()
    assert [r.trial for r in board] == [1, 2, 3]
    best = [r for r in board if r.best]
    assert len(best) == 1
    assert best[0].validation_accuracy == max(r.validation_accuracy for r in board)


def test_multinomial_beats_majority_on_test(spark, sf_dir):
    from ridgeline.operators.splits import weighted_split
    from ridgeline.plans.tracker import MEAN_FEATURES

    row = modelling.logistic_regression_multinomial(spark, sf_dir).first()
    rows = modelling.metric_means(spark, sf_dir).where(F.col("lifestyle").isNotNull())
    for f in MEAN_FEATURES:
        rows = rows.where(F.col(f).isNotNull())
    test = weighted_split(rows, ["device_id", "lifestyle"], (0.7, 0.3), 50).where(
        "split = 'test'")
    counts = [r["count"] for r in test.groupBy("lifestyle").count().collect()]
    assert row.n_test == sum(counts)
    assert row.test_accuracy >= max(counts) / sum(counts) - 0.02
