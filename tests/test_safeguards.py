"""Loads that must not lose rows, exact CSV text, complete test pairs and time limits."""

from __future__ import annotations

import time
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from ridgeline.ml.classify import search_classifiers
from ridgeline.operators import inference
from ridgeline.plans import tracker
from ridgeline.session import fresh_name, fresh_path, work_dir
from ridgeline.sinks.tables import drop_table, register_csv_table, save_at_location, write_csv


def test_second_load_of_a_name_keeps_the_old_rows(spark, small_dir):
    name = fresh_name("users")
    first = tracker.ingest_tracker_users(spark, small_dir, table=name).count()
    with pytest.raises(ValueError, match="already holds rows"):
        tracker.ingest_tracker_users(spark, small_dir, table=name)
    assert spark.table(f"{tracker.DEFAULT_NAMESPACE}.{name}").count() == first
    assert tracker.ingest_tracker_users(spark, small_dir, table=name, overwrite=True).count() == first


def test_csv_table_gives_back_exact_texts(spark):
    # Made-up texts with padding, quotes and separators.
    rows = [(1, "  pad  "), (2, ""), (3, None), (4, 'say "a, b"'), (5, "two\nlines")]
    path = fresh_path(spark, "csv")
    write_csv(spark.createDataFrame(rows, "id int, text string"), path, header=True)
    table = register_csv_table(spark, fresh_name("texts"), path)
    assert sorted(tuple(r) for r in table.collect()) == rows


def test_pairs_include_sides_without_values(spark):
    rows = spark.createDataFrame([("a", 1.0, 2.0), ("a", 2.0, 3.0), ("b", None, 1.0), ("b", None, 5.0)],
                                 "side string, x double, y double")
    sums = inference.side_summaries(rows, ["x", "y"], "side")
    got = {r.measure: r for r in inference.welch_pairs(sums, ["measure"], "side").collect()}
    assert (got["x"].n_1, got["x"].n_2, got["x"].t) == (2, 0, None)
    assert got["y"].n_2 == 2 and got["y"].t is not None


def test_dropping_a_table_leaves_others_cached_and_foreign_files_alone(spark, tmp_path):
    kept = spark.range(5).cache()
    kept.count()
    name = fresh_name("gone")
    save_at_location(spark.range(3), name, fresh_path(spark, "gone"))
    drop_table(spark, name, remove_files=True)
    assert not spark.catalog.tableExists(name) and kept.storageLevel.useMemory
    save_at_location(spark.range(3), name, str(tmp_path / "foreign"))
    with pytest.raises(PermissionError):
        drop_table(spark, name, remove_files=True)
    assert spark.table(name).count() == 3
    kept.unpersist()


def test_only_a_local_session_may_work_in_a_local_folder():
    context = SimpleNamespace(master="spark://host:7077", getCheckpointDir=lambda: None)
    session = SimpleNamespace(conf={}, sparkContext=context)
    with pytest.raises(ValueError, match="share"):
        work_dir(session)


def test_search_stops_at_the_time_limit(spark):
    rows = spark.range(20_000).select((F.col("id") % 3).cast("double").alias("y"),
                                      F.rand(1).alias("a"), F.rand(2).alias("b"))
    began = time.monotonic()
    board, _ = search_classifiers(rows, rows, "y", ["a", "b"], timeout_seconds=1.0)
    assert time.monotonic() - began < 30 and len(board) < 10 and all(r[3] is not None for r in board)
