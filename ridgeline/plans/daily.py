"""The latest daily measures of each device, merged from uploads in any order, and the
days on which a wearer's resting heart rate leaves its usual range.

Trackers that never got an id of their own all send the factory default. Their days
can't be told apart, so these rows are kept aside.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridgeline.functions.parse import calendar_date
from ridgeline.plans.tracker import (DOUBLE_MEASURES, TYPED_METRICS_SQL, read_raw_metrics, type_metrics)
from ridgeline.session import fresh_path
from ridgeline.sinks.merge import create_partitioned, merge_partitions

DEFAULT_DEVICE = "00000000-0000-0000-0000-000000000000"
VALUE_COLUMNS = [*DOUBLE_MEASURES, "lifestyle", "steps"]
LATEST_COLUMNS = ["device_id", "dte", *VALUE_COLUMNS, "uploaded_at"]
CUTOFF = "2022-01-01 00:00:00+00:00"


def typed_uploads(raw: DataFrame) -> DataFrame:
    """Typed daily rows with the time at which each arrived."""
    return type_metrics(raw.withColumn("lifestyle", F.struct("lifestyle", "uploaded_at"))).select(
        "device_id", "dte", *DOUBLE_MEASURES, "lifestyle.lifestyle", "steps", "lifestyle.uploaded_at")


def is_default_device() -> Column:
    return F.coalesce(F.col("device_id") == DEFAULT_DEVICE, F.lit(False))


def latest_rows(rows: DataFrame) -> DataFrame:
    """One row per device and day: the one uploaded last.

    Where several came at that same moment, each column takes its greatest value among
    them; it is null only if all are null. As this is a maximum, rows can be reduced in
    any number of steps and in any order.

    Few rows share a device and day, so they are dealt out by device as they are: reduced
    before that, each column would carry the time of upload. What follows for each device
    needs no further shuffle.
    """
    # A null is less than any value, and the time of upload counts first.
    last = [F.max(F.struct("uploaded_at", c))[c].alias(c) for c in VALUE_COLUMNS]
    keys = [c for c in rows.columns if c not in (*VALUE_COLUMNS, "uploaded_at")]
    return rows.repartition("device_id").groupBy(*keys).agg(*last, F.max("uploaded_at").alias("uploaded_at"))


def by_month(rows: DataFrame) -> DataFrame:
    """Rows with the month of their day, by which the stored tables are divided."""
    return rows.withColumn("month", F.when(calendar_date("dte").isNotNull(), F.substring("dte", 1, 7))
                           .otherwise("other"))


def merge_uploads(rows: DataFrame, latest: str, aside: str) -> None:
    """Merge typed uploads into the table of latest rows and that of the default device.

    Only the months that the rows belong to are read and written again. Batches can come
    in any order, and more than once.
    """
    merge_partitions(by_month(rows.where(~is_default_device())), latest, "month", latest_rows)
    merge_partitions(by_month(rows.where(is_default_device())), aside, "month", DataFrame.distinct)


def upsert_daily_metrics(spark: SparkSession, data_dir: str, cutoff: str = CUTOFF,
                         table: str = "daily_latest", quarantine: str = "daily_quarantine",
                         path: str | None = None) -> DataFrame:
    """Store the rows uploaded before ``cutoff``, merge the others, and read the table back.

    Returns each device's latest values for each day. The distinct rows of the default
    device are in the table ``quarantine``. Both tables are built anew.
    """
    base = path or fresh_path(spark, "daily-latest")
    rows = typed_uploads(read_raw_metrics(spark, data_dir))
    early = F.coalesce(F.col("uploaded_at") < F.lit(cutoff).cast("timestamp"), F.lit(False))
    first = by_month(rows.where(early))
    create_partitioned(latest_rows(first.where(~is_default_device())), table, f"{base}/latest", "month")
    create_partitioned(first.where(is_default_device()).distinct(), quarantine, f"{base}/quarantine", "month")
    merge_uploads(rows.where(~early), table, quarantine)
    return spark.table(table).select(*LATEST_COLUMNS)


LATEST_ROWS_SQL = TYPED_METRICS_SQL.replace("SELECT device_id, dte,", "SELECT device_id, dte, uploaded_at,", 1) + f""",
timed AS (
  SELECT *, max(uploaded_at) OVER (PARTITION BY device_id, dte) AS last_upload
  FROM typed WHERE device_id IS DISTINCT FROM '{DEFAULT_DEVICE}'),
latest AS (
  SELECT device_id, dte, {", ".join(f"max({c}) AS {c}" for c in VALUE_COLUMNS)},
         CAST(last_upload AS TIMESTAMP) AS uploaded_at
  FROM timed WHERE uploaded_at IS NOT DISTINCT FROM last_upload GROUP BY device_id, dte, last_upload)"""

UPSERT_DAILY_METRICS_SQL = f"WITH {LATEST_ROWS_SQL} SELECT {', '.join(LATEST_COLUMNS)} FROM latest"


# ------------------------------------------------------------- heart-rate alerts

def unusual_days(rows: DataFrame, span: int = 28, least: int = 14, limit: float = 3.0) -> DataFrame:
    """Days whose resting heart rate lies ``limit`` standard deviations off the recent mean.

    Recent are the device's values on the ``span`` calendar days before, of which there
    must be ``least``, not all equal. ``rows`` has one row per device and day.
    """
    day = F.datediff(calendar_date("dte"), F.lit("1970-01-01").cast("date"))
    before = Window.partitionBy("device_id").orderBy("day").rangeBetween(-span, -1)
    value = F.col("resting_heartrate")
    found = (rows.select("device_id", "dte", "resting_heartrate", day.alias("day"))
             .where(value.isNotNull() & F.col("day").isNotNull())
             .select("*", F.count(value).over(before).alias("n"), F.avg(value).over(before).alias("mean"),
                     F.stddev_samp(value).over(before).alias("sd"),
                     (F.min(value).over(before) < F.max(value).over(before)).alias("varied"))
             .where((F.col("n") >= least) & F.col("varied"))
             .withColumn("deviation", (value - F.col("mean")) / F.col("sd"))
             .where(F.abs("deviation") >= limit))
    return found.select("device_id", "dte", "resting_heartrate", "n", "mean", "sd", "deviation",
                        F.when(F.col("deviation") > 0, "high").otherwise("low").alias("direction"))


def resting_heartrate_alerts(spark: SparkSession, data_dir: str, span: int = 28, least: int = 14,
                             limit: float = 3.0) -> DataFrame:
    """Unusual days by each device's latest values."""
    rows = typed_uploads(read_raw_metrics(spark, data_dir)).where(~is_default_device())
    return unusual_days(latest_rows(rows), span, least, limit)


RESTING_HEARTRATE_ALERTS_SQL = f"""WITH {LATEST_ROWS_SQL},
days AS (
  SELECT *, TRY_CAST(dte AS DATE) AS day FROM latest
  WHERE resting_heartrate IS NOT NULL AND regexp_full_match(dte, '\\d{{4}}-\\d{{2}}-\\d{{2}}')
    AND TRY_CAST(dte AS DATE) IS NOT NULL),
compared AS (
  SELECT d.device_id, d.dte, d.resting_heartrate, count(*) AS n, avg(e.resting_heartrate) AS mean,
         stddev_samp(e.resting_heartrate) AS sd
  FROM days d JOIN days e ON d.device_id = e.device_id AND e.day BETWEEN d.day - 28 AND d.day - 1
  GROUP BY ALL HAVING count(*) >= 14 AND min(e.resting_heartrate) < max(e.resting_heartrate))
SELECT *, (resting_heartrate - mean) / sd AS deviation,
       CASE WHEN resting_heartrate > mean THEN 'high' ELSE 'low' END AS direction
FROM compared WHERE abs((resting_heartrate - mean) / sd) >= 3"""
