"""Lifestyle periods, segments, lapses and losses on small rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import itertools

import numpy as np
import pytest
from ridgeline.plans import losses, wearers
from ridgeline.plans.tracker import PROFILE_COLUMNS

PROFILES = ", ".join(f"{c} {'string' if c in ('device_id', 'lifestyle') else 'double'}" for c in PROFILE_COLUMNS)


def test_periods_leave_no_gaps(spark):
    rows = [("a", "2022-01-01", "Athlete"), ("a", "2022-01-05", "Athlete"), ("a", "2022-01-09", None),
            ("a", "2022-01-10", "athlete"), ("a", "2022-02-01", "Athlete"), ("a", "soon", "Sedentary"),
            (None, "2022-01-01", "Sedentary")]
    got = wearers.lifestyle_periods(spark.createDataFrame(rows, "device_id string, dte string, lifestyle string"))
    day = dt.date
    assert sorted(map(tuple, got.collect()), key=str) == sorted([
        ("a", day(2022, 1, 1), day(2022, 1, 9), "Athlete", 2), ("a", day(2022, 1, 10), day(2022, 1, 31), "athlete", 1),
        ("a", day(2022, 2, 1), None, "Athlete", 1), (None, day(2022, 1, 1), None, "Sedentary", 1)], key=str)


def test_segments_are_nearly_the_best_division(spark):
    rng = np.random.default_rng(3)
    points = np.round(rng.normal(size=(9, 5)), 2) + np.repeat(np.arange(3), 3)[:, None]
    rows = [(str(k), *map(float, p), None) for k, p in enumerate(points)]
    got = wearers.segment_profiles(spark.createDataFrame(rows, PROFILES), k=3).toPandas().set_index("device_id")
    scaled = (points - points.mean(0)) / points.std(0, ddof=1)

    def cost(labels):
        labels = np.array(labels)
        return sum(((scaled[labels == s] - scaled[labels == s].mean(0)) ** 2).sum() for s in set(labels))

    best = min(cost(labels) for labels in itertools.product(range(3), repeat=9))
    labels = [got.segment[str(k)] for k in range(9)]
    assert cost(labels) <= 1.05 * best
    assert (got.distance ** 2).sum() == pytest.approx(cost(labels))
    steps = [points[np.array(labels) == s, PROFILE_COLUMNS.index("mean_steps") - 1].mean() for s in (1, 2, 3)]
    assert steps == sorted(steps, reverse=True)


def test_few_different_profiles_are_their_own_segments(spark):
    rows = [("a", 1.0, 1.0, 1.0, 1.0, 5.0, "Athlete"), ("b", 1.0, 1.0, 1.0, 1.0, 9.0, None),
            ("c", 1.0, 1.0, 1.0, 1.0, 5.0, None), ("d", None, 1.0, 1.0, 1.0, 5.0, None)]
    got = wearers.segment_profiles(spark.createDataFrame(rows, PROFILES)).collect()
    assert sorted(map(tuple, got)) == [("a", 2, "Athlete", 0.0), ("b", 1, None, 0.0), ("c", 2, None, 0.0)]
    assert wearers.segment_profiles(spark.createDataFrame([], PROFILES)).collect() == []


def test_lapse_states_use_only_what_was_known(spark):
    def row(device, day, uploaded):
        return device, day, dt.datetime.fromisoformat(f"{uploaded}T12:00:00")

    rows = [row("late", "2022-05-08", "2022-05-09"), row("late", "2022-05-01", "2022-05-01"),
            row("gone", "2022-05-06", "2022-05-07"), row("gone", "2022-05-20", "2022-06-20"),
            row("stays", "2022-05-08", "2022-05-08"), row("stays", "2022-06-05", "2022-06-05"),
            row("stays", "2022-06-05", "2022-06-05"), row("stays", "2022-07-03", "2022-12-01")]
    frame = spark.createDataFrame(rows, "device_id string, dte string, uploaded_at timestamp")
    got = {r.device_id: r for r in wearers.wearer_states(frame, "2022-05-08", "2022-06-05").collect()}
    assert {k: r.train.since_last for k, r in got.items()} == {"late": 7, "gone": 2, "stays": 0}
    assert {k: r.lapsed_then for k, r in got.items()} == {"late": True, "gone": True, "stays": False}
    assert {k: r.lapsed for k, r in got.items()} == {"late": True, "gone": True, "stays": False}
    assert got["stays"].score.days_7 == 1


def test_lapse_predictions_beat_the_lapse_rate(spark, sf_dir):
    got = wearers.predict_lapsing_wearers(spark, sf_dir).toPandas()
    outcome = got.lapsed.astype(float)
    assert got.device_id.is_unique and got.lapse_probability.between(0, 1).all()
    assert got.days_since_last.between(0, wearers.SPAN - 1).all()
    assert ((got.lapse_probability - outcome) ** 2).mean() <= 0.5 * outcome.var(ddof=0)


def test_losses_tell_missing_from_unreadable(spark):
    fields = "resting_heartrate active_heartrate bmi vo2 workout_minutes steps".split()
    at = dt.datetime(2022, 1, 31, 23, 59)
    rows = [("a", at, *["1"] * 5, text) for text in (" 7 ", " NA", "", None, "na", "99999999999")]
    rows += [("b", at, *["1"] * 5, "x"), (None, at, *["1"] * 5, "x")]
    frame = spark.createDataFrame(rows, "device_id string, uploaded_at timestamp, " + ", ".join(f"{c} string" for c in fields))
    got = losses.measure_losses(frame).where("measure = 'steps'").collect()
    assert [tuple(r) for r in got] == [("2022-01", "steps", 8, 1, 3, 4, 0.875, 2, 1)]
