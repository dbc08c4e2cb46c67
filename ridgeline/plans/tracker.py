"""Health-tracker tables: typed loads, the users-with-metrics view, per-device
profile and metric-mean tables, and the persisted user split.

Inputs live in a data folder as ``tracker_users.parquet`` (one row per device)
and ``daily_metrics.parquet`` (one row per uploaded daily summary, measures as
CSV text). Every job takes the SparkSession and that folder.

Scale notes. ``daily_metrics`` is the large table, and one device id (the
factory default) can hold a large share of its rows. Per-device results are
therefore aggregated on the metrics side first (partial aggregation absorbs
the hot key) and joined to users afterwards, one row per device on each side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.functions.parse import lenient_double, lenient_int
from ridgeline.operators.splits import exact_split
from ridgeline.session import fresh_path
from ridgeline.sinks.tables import (agree_columns, create_namespace, register_external, save_at_location,
                                    save_managed, write_table)
from ridgeline.sources.files import read_csv_raw, read_dataset

USERS = "tracker_users"
METRICS = "daily_metrics"

# Daily measures, in the order they are reported.
DOUBLE_MEASURES = ["resting_heartrate", "active_heartrate", "bmi", "vo2", "workout_minutes"]
MEASURES = [*DOUBLE_MEASURES, "steps"]
TYPED_COLUMNS = ["device_id", "dte", *DOUBLE_MEASURES, "lifestyle", "steps"]

# Self-reported lifestyle classes.
LIFESTYLES = ["Athlete", "Cardio Enthusiast", "Sedentary", "Weight Trainer"]
SEDENTARY = "Sedentary"

DEFAULT_NAMESPACE = "tracker"


def read_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw users table, one row per device."""
    return read_dataset(spark, data_dir, USERS)


def read_raw_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw daily-metrics table, measures still as CSV text."""
    return read_dataset(spark, data_dir, METRICS)


def type_metrics(raw: DataFrame) -> DataFrame:
    """Typed daily rows: measures parsed leniently, steps truncated to int.

    device_id, dte and lifestyle are copied unchanged; anything that is not
    a decimal number becomes NULL; ``uploaded_at`` is not carried.
    """
    return raw.select(
        "device_id", "dte",
        *[lenient_double(m).alias(m) for m in DOUBLE_MEASURES],
        "lifestyle",
        lenient_int("steps").alias("steps"))


def typed_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed daily rows of the whole metrics table."""
    return type_metrics(read_raw_metrics(spark, data_dir))


# DuckDB form of the typed rows, shared by the expected-result SQL below.
TYPED_METRICS_SQL = r"""
typed AS (
  SELECT device_id, dte,
    CASE WHEN regexp_matches(resting_heartrate, '^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$')
         THEN CAST(regexp_replace(resting_heartrate, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS resting_heartrate,
    CASE WHEN regexp_matches(active_heartrate, '^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$')
         THEN CAST(regexp_replace(active_heartrate, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS active_heartrate,
    CASE WHEN regexp_matches(bmi, '^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$')
         THEN CAST(regexp_replace(bmi, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS bmi,
    CASE WHEN regexp_matches(vo2, '^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$')
         THEN CAST(regexp_replace(vo2, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS vo2,
    CASE WHEN regexp_matches(workout_minutes, '^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$')
         THEN CAST(regexp_replace(workout_minutes, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS workout_minutes,
    lifestyle,
    CASE WHEN regexp_matches(steps, '^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$')
         THEN TRY_CAST(trunc(CAST(regexp_replace(steps, '^\s+|\s+$', '', 'g') AS DOUBLE)) AS INTEGER) END AS steps
  FROM daily_metrics
)"""

TYPED_DAILY_METRICS_SQL = "WITH " + TYPED_METRICS_SQL + """
SELECT device_id, dte, resting_heartrate, active_heartrate, bmi, vo2, workout_minutes, lifestyle, steps
FROM typed"""


# ---------------------------------------------------------------- ingest jobs

def keep_old_rows(spark: SparkSession, name: str, overwrite: bool) -> None:
    """Refuse to rebind a table name that holds rows, unless they are to be replaced."""
    if not overwrite and spark.catalog.tableExists(name) and spark.table(name).take(1):
        raise ValueError(f"table {name} already holds rows; pass overwrite=True to replace them")


def ingest_users_table(spark: SparkSession, users: DataFrame, namespace: str, table: str,
                       path: str, overwrite: bool = False) -> DataFrame:
    """Store users as strings at ``path`` and register ``namespace.table`` on it.

    Without ``overwrite``, a name or path that holds rows already makes the load fail
    before anything is written.
    """
    keep_old_rows(spark, f"{namespace}.{table}", overwrite)
    create_namespace(spark, namespace)
    rows = users.select(*[F.col(c).cast("string").alias(c)
                          for c in ("device_id", "lifestyle", "country", "signup_dte")])
    write_table(rows, path, mode="overwrite" if overwrite else "errorifexists")
    return register_external(spark, f"{namespace}.{table}", path)


def ingest_tracker_users(spark: SparkSession, data_dir: str, namespace: str = DEFAULT_NAMESPACE,
                         table: str = "users", path: str | None = None,
                         overwrite: bool = False) -> DataFrame:
    """Load the raw users into a stored, registered ``users`` table and read it back by name."""
    path = path or fresh_path(spark, "tracker-users")
    return ingest_users_table(spark, read_users(spark, data_dir), namespace, table, path,
                              overwrite)


def ingest_metrics_table(spark: SparkSession, raw: DataFrame, namespace: str, table: str,
                         path: str, overwrite: bool = False,
                         merge_schema: bool = False) -> DataFrame:
    """Type the raw daily rows, store them at ``path`` and register ``namespace.table``.

    ``overwrite`` replaces stored rows; otherwise existing rows make the write
    fail and stay. Columns of the table that the new rows lack make it fail too, wherever
    its files lie, unless ``merge_schema`` lets the write widen the stored columns.
    """
    name = f"{namespace}.{table}"
    keep_old_rows(spark, name, overwrite)
    typed = type_metrics(raw)
    if spark.catalog.tableExists(name):
        typed = agree_columns(typed, spark.table(name).schema, name, merge_schema)
    create_namespace(spark, namespace)
    write_table(typed, path, mode="overwrite" if overwrite else "errorifexists",
                merge_schema=merge_schema)
    return register_external(spark, f"{namespace}.{table}", path)


def ingest_daily_metrics(spark: SparkSession, data_dir: str, namespace: str = DEFAULT_NAMESPACE,
                         table: str = "daily_metrics", path: str | None = None,
                         overwrite: bool = False, merge_schema: bool = False) -> DataFrame:
    """Load the raw metrics text into a typed, stored and registered table; read it back."""
    path = path or fresh_path(spark, "tracker-daily-metrics")
    return ingest_metrics_table(spark, read_raw_metrics(spark, data_dir), namespace, table, path,
                                overwrite, merge_schema)


def reload_tracker_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """The users table, loaded anew in place of an earlier load."""
    return ingest_tracker_users(spark, data_dir, overwrite=True)


def reload_daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily-metrics table, loaded anew in place of an earlier load."""
    return ingest_daily_metrics(spark, data_dir, overwrite=True)


def csv_metric_columns() -> list[str]:
    """Columns of the daily-metrics CSV export, all read as text."""
    return ["device_id", "dte", *DOUBLE_MEASURES, "lifestyle", "steps"]


def ingest_daily_metrics_csv(spark: SparkSession, csv_path: str,
                             namespace: str = DEFAULT_NAMESPACE, table: str = "daily_metrics_csv",
                             path: str | None = None, overwrite: bool = False,
                             merge_schema: bool = False) -> DataFrame:
    """Load a headed daily-metrics CSV export: read as text, type leniently, store, register.

    The CSV reader keeps every field as a string; typing is the same lenient
    parsing as the Parquet ingest, so malformed fields become NULL.
    """
    raw = read_csv_raw(spark, csv_path).select(*csv_metric_columns())
    path = path or fresh_path(spark, "tracker-daily-metrics-csv")
    return ingest_metrics_table(spark, raw, namespace, table, path, overwrite, merge_schema)


# ------------------------------------------------------------ joined view

def users_with_metrics(users: DataFrame, typed: DataFrame) -> DataFrame:
    """Typed daily rows with the owner's self-reported lifestyle (inner join on device_id).

    Spark picks the join strategy from table statistics: users are broadcast
    when they fit the broadcast threshold, and otherwise both sides are
    shuffled, with adaptive execution splitting the hot device's partition.
    """
    u = users.select("device_id", F.col("lifestyle").alias("_user_lifestyle"))
    m = typed.select("device_id", "dte", "resting_heartrate", "active_heartrate", "bmi", "vo2",
                     "steps")
    return m.join(u, "device_id").select(
        "device_id", "dte", "resting_heartrate", "active_heartrate", "bmi", "vo2", "steps",
        F.col("_user_lifestyle").alias("lifestyle"))


def users_with_metrics_view(spark: SparkSession, data_dir: str,
                            view_name: str = "users_with_metrics") -> DataFrame:
    """Register the users-with-metrics rows as a session view and return it."""
    joined = users_with_metrics(read_users(spark, data_dir), typed_metrics(spark, data_dir))
    joined.createOrReplaceTempView(view_name)
    return spark.table(view_name)


USERS_WITH_METRICS_SQL = "WITH " + TYPED_METRICS_SQL + """
SELECT t.device_id, t.dte, t.resting_heartrate, t.active_heartrate, t.bmi, t.vo2, t.steps,
       u.lifestyle
FROM typed t JOIN tracker_users u ON t.device_id = u.device_id"""


# ------------------------------------------------------------ device profiles

PROFILE_MEASURES = {"mean_bmi": "bmi", "mean_active_heartrate": "active_heartrate",
                    "mean_resting_heartrate": "resting_heartrate", "mean_vo2": "vo2",
                    "mean_steps": "steps"}
PROFILE_COLUMNS = ["device_id", *PROFILE_MEASURES, "lifestyle"]
PROFILE_FEATURES = list(PROFILE_MEASURES)


def device_profiles(users: DataFrame, typed: DataFrame) -> DataFrame:
    """One row per device with joined rows: mean measures and the user's lifestyle.

    Equal to grouping the users-with-metrics view by (device_id, lifestyle),
    but the metrics are reduced to one row per device before the join.
    """
    per_device = typed.groupBy("device_id").agg(
        *[F.avg(src).alias(name) for name, src in PROFILE_MEASURES.items()])
    return (per_device.join(users.select("device_id", "lifestyle"), "device_id")
            .select(*PROFILE_COLUMNS))


def build_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Device profiles computed from the data folder (not stored)."""
    return device_profiles(read_users(spark, data_dir), typed_metrics(spark, data_dir))


def build_device_profiles(spark: SparkSession, data_dir: str,
                          table: str = "ridgeline.device_profiles") -> DataFrame:
    """Store the device profiles as a managed table (replacing it) and read it back."""
    return save_managed(build_profiles(spark, data_dir), table)


DEVICE_PROFILES_SQL = "WITH " + TYPED_METRICS_SQL + """
SELECT t.device_id, avg(t.bmi) AS mean_bmi, avg(t.active_heartrate) AS mean_active_heartrate,
       avg(t.resting_heartrate) AS mean_resting_heartrate, avg(t.vo2) AS mean_vo2,
       avg(t.steps) AS mean_steps, u.lifestyle
FROM typed t JOIN tracker_users u ON t.device_id = u.device_id
GROUP BY t.device_id, u.lifestyle"""


def create_or_replace_table(spark: SparkSession, data_dir: str,
                            table: str = "ridgeline.device_profiles_current") -> DataFrame:
    """Rebuild the device profiles under ``table``, whatever table held the name before."""
    return save_managed(build_profiles(spark, data_dir), table)


# ------------------------------------------------------ device metric means

MEAN_MEASURES = {"avg_steps": "steps", "avg_resting_heartrate": "resting_heartrate",
                 "avg_active_heartrate": "active_heartrate", "avg_bmi": "bmi",
                 "avg_vo2": "vo2", "avg_workout_minutes": "workout_minutes"}
MEAN_COLUMNS = ["device_id", "lifestyle", *MEAN_MEASURES]
MEAN_FEATURES = list(MEAN_MEASURES)


def device_metric_means(typed: DataFrame) -> DataFrame:
    """Average measures per (device_id, row lifestyle), NULL lifestyle a value of its own."""
    return typed.groupBy("device_id", "lifestyle").agg(
        *[F.avg(src).alias(name) for name, src in MEAN_MEASURES.items()]).select(*MEAN_COLUMNS)


def metric_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-device, per-lifestyle means computed from the data folder (not stored)."""
    return device_metric_means(typed_metrics(spark, data_dir))


def build_device_metric_means(spark: SparkSession, data_dir: str,
                              table: str = "device_metric_means",
                              path: str | None = None) -> DataFrame:
    """Store the per-device, per-lifestyle means at a path, registered by name."""
    path = path or fresh_path(spark, "device-metric-means")
    return save_at_location(metric_means(spark, data_dir), table, path)


DEVICE_METRIC_MEANS_SQL = "WITH " + TYPED_METRICS_SQL + """
SELECT device_id, lifestyle, avg(steps) AS avg_steps,
       avg(resting_heartrate) AS avg_resting_heartrate,
       avg(active_heartrate) AS avg_active_heartrate, avg(bmi) AS avg_bmi, avg(vo2) AS avg_vo2,
       avg(workout_minutes) AS avg_workout_minutes
FROM typed GROUP BY device_id, lifestyle"""


# ---------------------------------------------------------------- user split

TEST_FRACTION = 0.2
SPLIT_SEED = 42


def user_split(users: DataFrame, seed: int = SPLIT_SEED,
               test_fraction: float = TEST_FRACTION) -> DataFrame:
    """Users labelled 'train' or 'test'; exactly ceil(0.2 n) test users, chosen by device_id hash."""
    rows = users.select("device_id", "lifestyle", "country")
    return exact_split(rows, ["device_id"], test_fraction, seed)


def split_users(spark: SparkSession, data_dir: str, seed: int = SPLIT_SEED) -> DataFrame:
    """Users labelled train/test by the seeded exact split (not stored)."""
    return user_split(read_users(spark, data_dir), seed)


def persist_user_split(spark: SparkSession, data_dir: str, seed: int = SPLIT_SEED,
                       train_table: str = "users_train", test_table: str = "users_test",
                       path: str | None = None) -> DataFrame:
    """Store train and test users as two registered tables; return both, labelled.

    The split is written once and read back, so every later baseline and
    model sees the same users. Reruns replace both tables with identical rows.
    """
    base = path or fresh_path(spark, "user-split")
    labelled = split_users(spark, data_dir, seed)
    write_table(labelled, f"{base}/split", mode="overwrite", partition_by=["split"])
    stored = spark.read.parquet(f"{base}/split")
    train = stored.where(F.col("split") == "train").select("device_id", "lifestyle", "country")
    test = stored.where(F.col("split") == "test").select("device_id", "lifestyle", "country")
    save_at_location(train, train_table, f"{base}/train")
    save_at_location(test, test_table, f"{base}/test")
    return (spark.table(train_table).withColumn("split", F.lit("train"))
            .unionByName(spark.table(test_table).withColumn("split", F.lit("test"))))


def user_split_sql(seed: int = SPLIT_SEED, fraction: float = TEST_FRACTION) -> str:
    """DuckDB form of :func:`user_split`, for checking membership outside Spark."""
    return f"""
split_users AS (
  SELECT device_id, lifestyle, country,
         CASE WHEN row_number() OVER (ORDER BY h, device_id) <= ceil({fraction} * count(*) OVER ())
              THEN 'test' ELSE 'train' END AS split
  FROM (SELECT *, ('0x' || substr(md5('{seed}:' || device_id), 1, 15))::BIGINT AS h
        FROM tracker_users) hashed
)"""


PERSIST_USER_SPLIT_SQL = "WITH " + user_split_sql() + """
SELECT device_id, lifestyle, country, split FROM split_users"""
