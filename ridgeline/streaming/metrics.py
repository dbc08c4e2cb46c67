"""Incremental processing of daily-metric uploads with Structured Streaming.

Uploads land as Parquet files in a landing folder. Two jobs read them as a
stream:

* :func:`start_typed_ingest` types each row exactly as the batch load does
  and appends it to a stored table. The file sink and the checkpoint
  together make every landed row appear exactly once, across any number of
  stops and restarts.
* :func:`start_metric_means` keeps running sums and counts per
  (device_id, lifestyle) in the checkpointed state store and, after every
  micro-batch, publishes the groups that changed. Late uploads simply update
  their group; no watermark drops them. Publishing is idempotent: each
  micro-batch replaces its own ``batch_id=<n>`` folder, so a replayed batch
  rewrites the same rows. :func:`current_metric_means` reads the newest
  version of every group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from ridgeline.plans.tracker import MEAN_COLUMNS, MEAN_MEASURES, type_metrics


def landing_stream(spark: SparkSession, landing: str, schema: StructType | None = None,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw metric rows as a stream of the files arriving in ``landing``."""
    schema = schema or spark.read.parquet(landing).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(int(max_files_per_trigger)))
    return reader.parquet(landing)


def start_typed_ingest(spark: SparkSession, landing: str, table_path: str, checkpoint: str,
                       schema: StructType | None = None,
                       max_files_per_trigger: int | None = None,
                       available_now: bool = True) -> StreamingQuery:
    """Type landed rows and append them to the Parquet table at ``table_path``."""
    typed = type_metrics(landing_stream(spark, landing, schema, max_files_per_trigger))
    writer = (typed.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="10 seconds")
    return writer.start(table_path)


def running_sums(typed: DataFrame) -> DataFrame:
    """Sums and non-null counts per (device_id, lifestyle): the mergeable state of a mean."""
    aggs = []
    for name, src in MEAN_MEASURES.items():
        aggs += [F.sum(F.col(src).cast("double")).alias(f"{name}__sum"),
                 F.count(F.col(src)).alias(f"{name}__n")]
    return typed.groupBy("device_id", "lifestyle").agg(*aggs)


def _publisher(output: str):
    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{output}/batch_id={int(batch_id)}")
    return publish


def start_metric_means(spark: SparkSession, landing: str, output: str, checkpoint: str,
                       schema: StructType | None = None,
                       max_files_per_trigger: int | None = None,
                       available_now: bool = True) -> StreamingQuery:
    """Maintain per-(device, lifestyle) sums and counts and publish changed groups."""
    typed = type_metrics(landing_stream(spark, landing, schema, max_files_per_trigger))
    writer = (running_sums(typed).writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint)
              .foreachBatch(_publisher(output)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="10 seconds")
    return writer.start()


def current_metric_means(spark: SparkSession, output: str,
                         view_name: str | None = "device_metric_means_current") -> DataFrame:
    """The newest published version of every group, as average measures.

    The newest version is chosen with ``max_by`` on the batch id, an
    aggregate Spark combines map-side. The result is also registered as a
    session view under ``view_name`` so later queries read it by name.
    """
    published = spark.read.parquet(output)
    value_cols = [c for c in published.columns
                  if c not in ("device_id", "lifestyle", "batch_id")]
    latest = published.groupBy("device_id", "lifestyle").agg(
        F.max_by(F.struct(*value_cols), F.col("batch_id")).alias("_v"))
    means = [F.when(F.col(f"_v.{name}__n") > 0,
                    F.col(f"_v.{name}__sum") / F.col(f"_v.{name}__n")).alias(name)
             for name in MEAN_MEASURES]
    current = latest.select("device_id", "lifestyle", *means).select(*MEAN_COLUMNS)
    if view_name:
        current.createOrReplaceTempView(view_name)
    return current
