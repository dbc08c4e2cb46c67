"""Stored-table jobs behave as promised when run again on the same names and paths."""

from __future__ import annotations

import pytest

from helpers import duck
from ridgeline.plans import tracker
from ridgeline.session import fresh_path


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_ingest_users_refuses_then_overwrites(spark, small_dir):
    path = fresh_path(spark, "rerun-users")
    first = tracker.ingest_tracker_users(spark, small_dir, "rerun_ns", "users", path)
    n = first.count()
    with pytest.raises(Exception):
        tracker.ingest_tracker_users(spark, small_dir, "rerun_ns", "users", path)
    assert spark.table("rerun_ns.users").count() == n
    again = tracker.ingest_tracker_users(spark, small_dir, "rerun_ns", "users", path,
                                         overwrite=True)
    assert again.count() == n and spark.catalog.currentDatabase() == "rerun_ns"


def test_ingest_metrics_refuses_and_widens_only_when_asked(spark, small_dir):
    from pyspark.sql import functions as F

    from ridgeline.sinks.tables import SchemaChangeError, write_table

    path = fresh_path(spark, "rerun-metrics")
    raw = tracker.read_raw_metrics(spark, small_dir)
    n = tracker.ingest_metrics_table(spark, raw, "rerun_ns", "metrics", path).count()
    with pytest.raises(Exception):
        tracker.ingest_metrics_table(spark, raw, "rerun_ns", "metrics", path)
    assert spark.read.parquet(path).count() == n
    tagged = tracker.type_metrics(raw).withColumn("source", F.lit("upload"))
    with pytest.raises(SchemaChangeError):
        write_table(tagged, path, "overwrite")
    write_table(tagged, path, "overwrite", merge_schema=True)
    assert spark.read.parquet(path).columns == [*tracker.TYPED_COLUMNS, "source"]


def test_device_profiles_rebuild_is_repeatable(spark, small_dir):
    one = _rows(tracker.create_or_replace_table(spark, small_dir, "ridgeline.rerun_profiles"))
    two = _rows(tracker.create_or_replace_table(spark, small_dir, "ridgeline.rerun_profiles"))
    assert one == two and len(one) > 0
    want = duck(small_dir).execute(tracker.DEVICE_PROFILES_SQL).fetchall()
    assert len(want) == len(one)


def test_user_split_rerun_gives_identical_tables(spark, small_dir):
    first = _rows(tracker.persist_user_split(spark, small_dir, train_table="rerun_train",
                                             test_table="rerun_test"))
    train = _rows(spark.table("rerun_train"))
    second = _rows(tracker.persist_user_split(spark, small_dir, train_table="rerun_train",
                                              test_table="rerun_test"))
    assert first == second and train == _rows(spark.table("rerun_train"))
    assert len(first) == tracker.read_users(spark, small_dir).count()
