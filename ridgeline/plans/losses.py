"""What the lenient load of daily measures turns into nulls, month by month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.functions.parse import lenient_double, lenient_int, utc_date
from ridgeline.plans.tracker import DOUBLE_MEASURES, TYPED_METRICS_SQL, read_raw_metrics

MEASURES = [*DOUBLE_MEASURES, "steps"]


def measure_losses(raw: DataFrame) -> DataFrame:
    """For each month of upload and measure, how many fields were read, missing or unreadable.

    A field is missing if it is null, blank or 'NA'. ``n_silent_devices`` never sent a
    readable value in that month. Rows are first counted per device, so a device with very
    many of them costs no more than others after the shuffle.
    """
    def counts(measure: str) -> list:
        value = (lenient_int if measure == "steps" else lenient_double)(measure)
        missing = F.coalesce(F.col(measure).rlike(r"^\s*(NA)?\s*$"), F.lit(True))
        return [F.count(value).alias(f"{measure}_read"), F.count_if(value.isNull() & missing).alias(f"{measure}_missing")]

    month = F.date_format(utc_date("uploaded_at"), "yyyy-MM")
    devices = raw.groupBy(month.alias("upload_month"), "device_id").agg(
        F.count("*").alias("n"), *[c for m in MEASURES for c in counts(m)])
    known = F.col("device_id").isNotNull()
    months = devices.groupBy("upload_month").agg(
        F.sum("n").alias("n_rows"), F.count("device_id").alias("n_devices"),
        F.array(*[F.struct(
            F.lit(m).alias("measure"), F.sum(f"{m}_read").alias("n_read"), F.sum(f"{m}_missing").alias("n_missing"),
            F.count_if(known & (F.col(f"{m}_read") == 0)).alias("n_silent_devices")) for m in MEASURES]).alias("found"))
    return months.select("*", F.inline("found")).select(
        "upload_month", "measure", "n_rows", "n_read", "n_missing",
        (F.col("n_rows") - F.col("n_read") - F.col("n_missing")).alias("n_unreadable"),
        (1 - F.col("n_read") / F.col("n_rows")).alias("lost_share"), "n_devices", "n_silent_devices")


def metrics_loss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Losses over all uploaded rows, repeats included."""
    return measure_losses(read_raw_metrics(spark, data_dir))


def _measure_sql(measure: str) -> str:
    return f"""SELECT strftime(uploaded_at, '%Y-%m') AS upload_month, '{measure}' AS measure, device_id,
  {measure} IS NOT NULL AS was_read,
  raw_{measure} IS NULL OR regexp_full_match(raw_{measure}, '\\s*(NA)?\\s*') AS blank FROM typed"""


METRICS_LOSS_REPORT_SQL = "WITH " + TYPED_METRICS_SQL.replace(
    "SELECT device_id, dte,", f"SELECT device_id, dte, uploaded_at, {', '.join(f'{m} AS raw_{m}' for m in MEASURES)},", 1) + f""",
fields AS ({" UNION ALL ".join(map(_measure_sql, MEASURES))})
SELECT upload_month, measure, count(*) AS n_rows, count(*) FILTER (was_read) AS n_read,
       count(*) FILTER (NOT was_read AND blank) AS n_missing,
       count(*) FILTER (NOT was_read AND NOT blank) AS n_unreadable,
       1 - count(*) FILTER (was_read) / count(*) AS lost_share, count(DISTINCT device_id) AS n_devices,
       count(DISTINCT device_id) - count(DISTINCT device_id) FILTER (was_read) AS n_silent_devices
FROM fields GROUP BY upload_month, measure"""
