"""Merging uploads in any order, erasing users, and reports on small rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import statistics

import pytest
from pyspark.sql import functions as F

from ridgeline.plans import daily, names, rentals, tracker, users
from ridgeline.session import fresh_name, fresh_path
from ridgeline.sinks import merge
from ridgeline.sinks.tables import SchemaChangeError, register_external, table_location

UPLOADS = "device_id string, dte string, resting_heartrate double, active_heartrate double, bmi double, " \
          "vo2 double, workout_minutes double, lifestyle string, steps int, uploaded_at timestamp"


def upload(device, day, hour, steps, lifestyle=None, bmi=None):
    return device, day, 60.0, None, bmi, None, None, lifestyle, steps, dt.datetime(2022, 1, 5, hour)


def test_batches_in_any_order_and_repeated(spark):
    rows = [upload("a", "2022-01-01", 3, 10, "Athlete"), upload("a", "2022-01-01", 5, None),
            upload("a", "2022-02-01", 1, 7), upload("a", "2022-02-01", 1, 9, None, 20.0), upload("b", "soon", 2, 4),
            upload(daily.DEFAULT_DEVICE, "2022-01-01", 1, 5), upload(daily.DEFAULT_DEVICE, "2022-01-01", 2, 5)]
    want = [("a", "2022-01-01", None, None, None, 5), ("a", "2022-02-01", 9, None, 20.0, 1), ("b", "soon", 4, None, None, 2)]
    for order in [(0, 1, 2, 3, 4, 5, 6), (6, 5, 4, 3, 2, 1, 0), (1, 3, 0, 2, 0, 4, 6, 5, 6, 1)]:
        latest, aside, base = fresh_name("latest"), fresh_name("aside"), fresh_path(spark, "merge-test")
        empty = daily.by_month(spark.createDataFrame([], UPLOADS))
        merge.create_partitioned(daily.latest_rows(empty), latest, f"{base}/a", "month")
        merge.create_partitioned(empty, aside, f"{base}/b", "month")
        for k in range(0, len(order), 3):
            batch = spark.createDataFrame([rows[i] for i in order[k:k + 3]], UPLOADS)
            daily.merge_uploads(batch, latest, aside)
        got = spark.table(latest).select("device_id", "dte", "steps", "lifestyle", "bmi", F.hour("uploaded_at"))
        assert sorted(map(tuple, got.collect())) == want
        assert sorted(r.uploaded_at.hour for r in spark.table(aside).collect()) == [1, 2]


def test_a_merge_leaves_other_months_alone(spark):
    latest, aside, base = fresh_name("latest"), fresh_name("aside"), fresh_path(spark, "merge-test")
    first = daily.by_month(spark.createDataFrame([upload("a", "2022-01-01", 1, 1), upload("a", "2022-02-01", 1, 1)], UPLOADS))
    merge.create_partitioned(first, latest, f"{base}/a", "month")
    merge.create_partitioned(first.limit(0), aside, f"{base}/b", "month")
    files = lambda: {r[0]: r[1] for r in spark.table(latest).select("month", "_metadata.file_path").collect()}
    before = files()
    daily.merge_uploads(spark.createDataFrame([upload("a", "2022-02-02", 1, 3)], UPLOADS), latest, aside)
    after = files()
    assert before["2022-01"] == after["2022-01"] and before["2022-02"] != after["2022-02"]


def test_alerts_look_at_calendar_days(spark):
    start = dt.date(2022, 1, 1)
    beats = [(60 + k % 3, k) for k in range(20)] + [(90, 20), (61, 21), (95, 47), (95, 48)] + [(20, 75)]
    rows = [("a", str(start + dt.timedelta(day)), float(rate)) for rate, day in beats]
    rows += [("b", str(start + dt.timedelta(k)), 60.0) for k in range(20)] + [("b", "2022-01-21", 99.0), ("b", "today", 9.0)]
    got = daily.unusual_days(spark.createDataFrame(rows, "device_id string, dte string, resting_heartrate double"))
    want = []
    for rate, day in beats:
        ref = [r for r, d in beats if day - 28 <= d < day]
        if len(ref) >= 14 and len(set(ref)) > 1:
            deviation = (rate - statistics.mean(ref)) / statistics.stdev(ref)
            if abs(deviation) >= 3:
                want.append((str(start + dt.timedelta(day)), len(ref), round(deviation, 6), "high" if deviation > 0 else "low"))
    assert want and sorted((r.dte, r.n, round(r.deviation, 6), r.direction) for r in got.collect()) == sorted(want)


def erasable_table(spark, rows) -> str:
    name, path = fresh_name("health"), fresh_path(spark, "health")
    spark.createDataFrame(rows, "device_id string, steps int").repartition(3).write.parquet(path)
    register_external(spark, name, path)
    return name


def test_erasure_keeps_all_other_rows(spark):
    rows = [("a", 1), ("a", 1), ("b", 2), ("b", 2), (None, 3), ("c", 4)]
    name = erasable_table(spark, rows)
    ids = spark.createDataFrame([("a",), ("a",), (None,), ("zz",)], "id string")
    assert merge.remove_rows(spark, name, "device_id", ids) == (6, 2, 4)
    assert merge.remove_rows(spark, name, "device_id", ids) == (4, 0, 4)
    left = spark.read.parquet(table_location(spark, name)).collect()
    assert sorted(map(str, map(tuple, left))) == sorted(str(r) for r in rows if r[0] != "a")


@pytest.mark.parametrize("stop_at", ["before", "within"])
def test_erasure_finishes_after_a_stop(spark, monkeypatch, stop_at):
    name = erasable_table(spark, [("a", 1), ("b", 2), ("c", 3)])
    ids = spark.createDataFrame([("a",)], "id string")
    replace = merge._replace_rows

    def stopped(session, table, staged):
        if stop_at == "within":
            session.table(table).limit(0).write.mode("overwrite").parquet(fresh_path(session, "unused"))
            session.createDataFrame([], session.table(table).schema).write.insertInto(table, overwrite=True)
        raise RuntimeError("stopped")

    monkeypatch.setattr(merge, "_replace_rows", stopped)
    with pytest.raises(RuntimeError):
        merge.remove_rows(spark, name, "device_id", ids)
    monkeypatch.setattr(merge, "_replace_rows", replace)
    merge.remove_rows(spark, name, "device_id", ids)
    assert sorted(map(tuple, spark.table(name).collect())) == [("b", 2), ("c", 3)]
    other = spark.createDataFrame([("b",)], "id string")
    assert merge.remove_rows(spark, name, "device_id", other) == (2, 1, 1)


def test_retention_fills_quiet_months(spark):
    people = spark.createDataFrame([("a", "2021-11-30"), ("b", "2021-11-01"), ("b", "2021-11-01"), ("c", "2022-05-01"),
                                    ("d", "2021-02-30"), (daily.DEFAULT_DEVICE, "2021-11-02")], "device_id string, signup_dte string")
    rows = spark.createDataFrame([("a", "2021-11-30"), ("a", "2022-01-05"), ("a", "2022-01-05"), ("b", "2022-01-06"), ("b", "2021-10-31"),
                                  (daily.DEFAULT_DEVICE, "2022-02-01"), ("x", "2022-02-01"), ("a", "2022-13-01")], "device_id string, dte string")
    got = sorted(map(tuple, users.retention(people, rows).collect()))
    assert got == [("2021-11", 0, 2, 1, 0.5), ("2021-11", 1, 2, 0, 0.0), ("2021-11", 2, 2, 2, 1.0), ("2021-11", 3, 2, 0, 0.0)]


def test_drift_of_known_distributions(spark):
    rows = [(k < 40, float(k % 40), float(k), None if k < 40 else 1.0) for k in range(80)]
    table = spark.createDataFrame(rows, "y boolean, same double, apart double, one_sided double")
    got = {r.feature: r for r in users.distribution_drift(table, "y", ["same", "apart", "one_sided"]).collect()}
    assert (got["same"].ks, got["same"].drifted) == (0.0, False)
    assert (got["apart"].ks, got["apart"].drifted) == (1.0, True)
    assert tuple(got["one_sided"])[1:] == (0, 40, None, 1.0, None, None)


def test_names_without_a_year_before_have_no_change(spark):
    rows = [(2010, "Ann", "F", 9), (2010, " ann ", "F", 1), (2010, "Eve", "F", 10), (2010, "Ida", "F", 5),
            (2011, "Ida", "F", 8), (2013, "Ida", "F", 8), (2011, "Ann", "M", 5)]
    got = names.rank_names(spark.createDataFrame(rows, "year int, first_name string, sex string, name_count int"))
    assert sorted((r.year, r.name, r.sex, r.births, r.rank, r.previous_rank, r.rank_change) for r in got.collect()) == sorted([
        (2010, "ANN", "F", 10, 1, None, None), (2010, "EVE", "F", 10, 1, None, None), (2010, "IDA", "F", 5, 3, None, None),
        (2011, "IDA", "F", 8, 1, 3, 2), (2013, "IDA", "F", 8, 1, None, None), (2011, "ANN", "M", 5, 1, None, None)],
        key=lambda r: (r[0], r[1], r[2]))


def test_prices_against_every_pair(spark):
    prices = ["$1,250.00", "$80", " $80.00 ", "$9,999.00", "$0", "free", "$100", "$3", None]
    rows = [(i, "x" if i % 3 else "y", "room", 1 + i % 4, prices[i % len(prices)]) for i in range(60)]
    got = {r.id: r for r in rentals.compare_prices(spark.createDataFrame(
        rows, "id long, neighbourhood string, room_type string, accommodates int, price string")).collect()}
    value = dict(zip(prices, [1250.0, 80.0, 80.0, None, None, None, 100.0, 3.0, None]))
    for i, place, _, guests, text in rows:
        peers = [value[r[4]] for r in rows if r[1] == place and abs(r[3] - guests) <= 1 and value[r[4]]]
        own, median = value[text], statistics.median(peers)
        want = (own, len(peers), median, own and own / median, own and sum(p < own for p in peers) / len(peers))
        assert tuple(got[i])[4:] == pytest.approx(want), i


def test_a_reload_keeps_the_columns_of_a_registered_table(spark, small_dir):
    table = fresh_name("metrics")
    tracker.ingest_daily_metrics(spark, small_dir, "reloads", table)
    path = fresh_path(spark, "widened")
    spark.table(f"reloads.{table}").withColumn("note", F.lit("x")).write.parquet(path)
    register_external(spark, f"reloads.{table}", path)
    with pytest.raises(SchemaChangeError):
        tracker.ingest_daily_metrics(spark, small_dir, "reloads", table, overwrite=True)
    got = tracker.ingest_daily_metrics(spark, small_dir, "reloads", table, overwrite=True, merge_schema=True)
    spark.catalog.setCurrentDatabase("default")
    assert got.columns == [*tracker.TYPED_COLUMNS, "note"] and got.where("note IS NOT NULL").isEmpty()


def test_rows_left_after_a_removal_stay_compressed(spark, tmp_path):
    name = fresh_name("kept")
    merge.create_partitioned(spark.createDataFrame([("a", 1), ("b", 1)], "id string, part int"), name,
                             str(tmp_path / "kept"), "part")
    ids = spark.createDataFrame([("a",)], "id string")
    assert merge.remove_rows(spark, name, "id", ids) == (2, 1, 1)
    files = [p.name for p in (tmp_path / "kept").rglob("part-*")]
    assert files and all(f.endswith(".zstd.parquet") for f in files)
