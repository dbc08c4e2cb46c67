"""Streaming ingest and running means survive stops and restarts without loss or repeats."""

from __future__ import annotations

from pyspark.sql import functions as F

from helpers import assert_frame_matches_sql
from ridgeline.plans.tracker import (DEVICE_METRIC_MEANS_SQL, TYPED_DAILY_METRICS_SQL,
                                     read_raw_metrics)
from ridgeline.session import fresh_path
from ridgeline.streaming import metrics as stream


def _land(raw, landing, files):
    (raw.repartitionByRange(files, "uploaded_at").write.mode("append").parquet(landing))


def _phases(spark, data_dir):
    raw = read_raw_metrics(spark, data_dir)
    cut = raw.select(F.percentile_approx(F.col("uploaded_at").cast("double"), 0.6)).first()[0]
    early = raw.where(F.col("uploaded_at").cast("double") <= cut)
    late = raw.where(F.col("uploaded_at").cast("double") > cut)
    return raw, early, late


def test_typed_ingest_resumes_without_duplicates(spark, odd_dir):
    raw, early, late = _phases(spark, odd_dir)
    base = fresh_path(spark, "stream-test-ingest")
    landing, table, ckpt = f"{base}/landing", f"{base}/table", f"{base}/ckpt"
    _land(early, landing, 3)
    stream.start_typed_ingest(spark, landing, table, ckpt, raw.schema, 1).awaitTermination()
    first = spark.read.parquet(table).count()
    assert first == early.count()
    _land(late, landing, 2)
    for _ in range(2):
        stream.start_typed_ingest(spark, landing, table, ckpt, raw.schema, 1).awaitTermination()
    assert_frame_matches_sql(spark.read.parquet(table), odd_dir, TYPED_DAILY_METRICS_SQL)


def test_running_means_take_late_rows(spark, odd_dir):
    raw, early, late = _phases(spark, odd_dir)
    base = fresh_path(spark, "stream-test-means")
    landing, out, ckpt = f"{base}/landing", f"{base}/published", f"{base}/ckpt"
    _land(early, landing, 2)
    stream.start_metric_means(spark, landing, out, ckpt, raw.schema, 1).awaitTermination()
    _land(late, landing, 2)
    stream.start_metric_means(spark, landing, out, ckpt, raw.schema, 1).awaitTermination()
    stream.start_metric_means(spark, landing, out, ckpt, raw.schema, 1).awaitTermination()
    assert_frame_matches_sql(stream.current_metric_means(spark, out, "stream_test_means"),
                             odd_dir, DEVICE_METRIC_MEANS_SQL, rel=1e-9)
    assert spark.table("stream_test_means").count() > 0


def test_ingest_stopped_mid_stream_resumes_exactly_once(spark, odd_dir):
    import time

    raw = read_raw_metrics(spark, odd_dir)
    base = fresh_path(spark, "stream-test-midway")
    landing, table, ckpt = f"{base}/landing", f"{base}/table", f"{base}/ckpt"
    _land(raw, landing, 6)
    query = stream.start_typed_ingest(spark, landing, table, ckpt, raw.schema, 1,
                                      available_now=False)
    deadline = time.time() + 120
    while time.time() < deadline and not query.recentProgress:
        time.sleep(0.5)
    query.stop()
    assert query.recentProgress, "the stream made no progress before the stop"
    stream.start_typed_ingest(spark, landing, table, ckpt, raw.schema, 1).awaitTermination()
    assert_frame_matches_sql(spark.read.parquet(table), odd_dir, TYPED_DAILY_METRICS_SQL)
