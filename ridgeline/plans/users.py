"""Jobs about the users as a whole: who stays after sign-up, whether users without a
lifestyle measure like the others, and the erasure of users who ask for it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.functions.parse import calendar_date, month_number
from ridgeline.operators.ranking import running_totals
from ridgeline.plans.daily import DEFAULT_DEVICE
from ridgeline.plans.tracker import (DEVICE_PROFILES_SQL, PROFILE_FEATURES, build_device_profiles, build_profiles,
                                     ingest_daily_metrics, ingest_tracker_users, read_raw_metrics, read_users)
from ridgeline.sinks.merge import remove_rows


# ------------------------------------------------------------------- retention

def retention(users: DataFrame, metrics: DataFrame) -> DataFrame:
    """Share of each sign-up month's users with measures in every month since.

    ``users`` has device_id and signup_dte, ``metrics`` device_id and dte. A month without
    active users has a row too, up to the last month in ``metrics``. Both tables are
    reduced to one row per device and month before they meet.
    """
    own = F.col("device_id") != DEFAULT_DEVICE
    signed = (users.select("device_id", month_number(calendar_date("signup_dte")).alias("start"))
              .where(own & F.col("start").isNotNull()).distinct())
    dated = metrics.select("device_id", month_number(calendar_date("dte")).alias("month"))
    last = dated.agg(F.max("month").alias("last"))
    active = (dated.where(own & F.col("month").isNotNull()).distinct().join(signed, "device_id")
              .where("month >= start").groupBy("start", (F.col("month") - F.col("start")).alias("months_since"))
              .agg(F.count("*").alias("active_users")))
    grid = (signed.groupBy("start").agg(F.count("*").alias("users")).join(F.broadcast(last), F.col("start") <= F.col("last"))
            .select("start", "users", F.explode(F.sequence(F.lit(0), F.col("last") - F.col("start"))).alias("months_since")))
    count = F.coalesce("active_users", F.lit(0))
    cohort = F.format_string("%04d-%02d", F.floor(F.col("start") / 12), F.col("start") % 12 + 1)
    return grid.join(active, ["start", "months_since"], "left").select(
        cohort.alias("cohort"), "months_since", "users", count.alias("active_users"),
        (count / F.col("users")).alias("share"))


def signup_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retention of the tracker's users by month of sign-up."""
    return retention(read_users(spark, data_dir), read_raw_metrics(spark, data_dir))


_MONTH = "(year({0}) * 12 + month({0}) - 1)"
_DATE = "CASE WHEN regexp_full_match({0}, '\\d{{4}}-\\d{{2}}-\\d{{2}}') THEN TRY_CAST({0} AS DATE) END"
SIGNUP_RETENTION_SQL = f"""
WITH signed AS (SELECT DISTINCT device_id, {_DATE.format('signup_dte')} AS d FROM tracker_users),
cohorts AS (SELECT DISTINCT device_id, strftime(d, '%Y-%m') AS cohort, {_MONTH.format('d')} AS start
            FROM signed WHERE d IS NOT NULL AND device_id <> '{DEFAULT_DEVICE}'),
dated AS (SELECT device_id, {_DATE.format('dte')} AS d FROM daily_metrics),
months AS (SELECT device_id, {_MONTH.format('d')} AS month FROM dated WHERE d IS NOT NULL),
grid AS (SELECT DISTINCT cohort, start, unnest(range((SELECT max(month) FROM months) - start + 1)) AS k FROM cohorts)
SELECT g.cohort, CAST(g.k AS INTEGER) AS months_since, count(DISTINCT c.device_id) AS users,
       count(DISTINCT m.device_id) AS active_users, count(DISTINCT m.device_id) / count(DISTINCT c.device_id) AS share
FROM grid g JOIN cohorts c USING (cohort)
LEFT JOIN months m ON m.device_id = c.device_id AND m.month = g.start + g.k
GROUP BY g.cohort, g.k"""


# ----------------------------------------------------------------------- drift

#: A difference of distributions that two samples of one population exceed in 5 % of cases
#: (Kolmogorov-Smirnov), for samples of one value; it falls with the root of their sizes.
KS_FACTOR = 1.358


def distribution_drift(rows: DataFrame, first: str, columns: list[str]) -> DataFrame:
    """How far the rows marked by the boolean column ``first`` and all others differ.

    One row per column: count and mean of both sides' non-null values, the greatest
    difference between their cumulative shares (``ks``), and whether it is significant.
    Shares come from running totals over distinct values, so no column is sorted in one task.
    """
    values = rows.select(first, F.explode(F.create_map(
        *[x for c in columns for x in (F.lit(c), F.col(c).cast("double"))])).alias("feature", "value"))
    counted = (values.where("value IS NOT NULL").groupBy("feature", "value").agg(
        F.count_if(F.col(first)).alias("a"), F.count_if(~F.col(first)).alias("b")))
    sides = counted.groupBy("feature").agg(
        F.sum("a").alias("n_a"), F.sum("b").alias("n_b"), F.sum(F.col("a") * F.col("value")).alias("sum_a"),
        F.sum(F.col("b") * F.col("value")).alias("sum_b"))
    gap = F.abs(F.try_divide("a_through", "n_a") - F.try_divide("b_through", "n_b"))
    ks = running_totals(counted, ["feature"], "value", ["a", "b"]).join(sides, "feature").groupBy("feature").agg(
        F.max(gap).alias("ks"))
    names = rows.sparkSession.createDataFrame([(c,) for c in columns], "feature string")
    n_a, n_b = (F.coalesce(n, F.lit(0)) for n in ("n_a", "n_b"))
    limit = KS_FACTOR * F.sqrt(F.try_divide(n_a + n_b, n_a.cast("double") * n_b))
    return names.join(sides, "feature", "left").join(ks, "feature", "left").select(
        "feature", n_a.alias("n_first"), n_b.alias("n_others"), F.try_divide("sum_a", "n_a").alias("avg_first"),
        F.try_divide("sum_b", "n_b").alias("avg_others"), "ks", (F.col("ks") > limit).alias("drifted"))


def unlabelled_user_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether users without a lifestyle measure like those with one, by each profile measure."""
    rows = build_profiles(spark, data_dir).select(
        F.col("lifestyle").isNotNull().alias("labelled"), *[F.round(c, 6).alias(c) for c in PROFILE_FEATURES])
    found = distribution_drift(rows, "labelled", PROFILE_FEATURES)
    return found.toDF("feature", "n_labelled", "n_unlabelled", "avg_labelled", "avg_unlabelled", "ks", "drifted")


UNLABELLED_USER_DRIFT_SQL = f"""
WITH profiles AS ({DEVICE_PROFILES_SQL}),
vals AS ({" UNION ALL ".join(
    f"SELECT '{c}' AS feature, round({c}, 6) AS v, lifestyle IS NOT NULL AS y FROM profiles" for c in PROFILE_FEATURES)}),
sides AS (SELECT feature, count(v) FILTER (y) AS a, count(v) FILTER (NOT y) AS b, avg(v) FILTER (y) AS avg_a,
                 avg(v) FILTER (NOT y) AS avg_b FROM vals GROUP BY feature),
shares AS (SELECT feature, count(*) FILTER (y) OVER upto AS a_upto, count(*) FILTER (NOT y) OVER upto AS b_upto
           FROM vals WHERE v IS NOT NULL WINDOW upto AS (PARTITION BY feature ORDER BY v)),
gaps AS (SELECT feature, CASE WHEN any_value(a) > 0 AND any_value(b) > 0
                              THEN max(abs(a_upto / a - b_upto / b)) END AS ks
         FROM shares JOIN sides USING (feature) GROUP BY feature)
SELECT feature, a AS n_labelled, b AS n_unlabelled, avg_a AS avg_labelled, avg_b AS avg_unlabelled, ks,
       ks > {KS_FACTOR} * sqrt((a + b) / (a * b)) AS drifted
FROM sides LEFT JOIN gaps USING (feature)"""


# --------------------------------------------------------------------- erasure

def requested_ids(users: DataFrame) -> DataFrame:
    """The ids to erase unless others are given: Canadian users who signed up in 2022."""
    return users.where((F.col("country") == "Canada") & F.col("signup_dte").startswith("2022")).select("device_id")


def erase_users(spark: SparkSession, data_dir: str, device_ids: DataFrame | None = None,
                namespace: str = "erasure") -> DataFrame:
    """Store the three health tables and remove every row of the given ids from them.

    ``device_ids`` has one column; null, repeated and unknown ids do no harm. Returns each
    table's number of rows before, removed and after, the last counted in the table itself.
    """
    ids = requested_ids(read_users(spark, data_dir)) if device_ids is None else device_ids
    selected = spark.catalog.currentDatabase()
    ingest_tracker_users(spark, data_dir, namespace, "users", overwrite=True)
    ingest_daily_metrics(spark, data_dir, namespace, "daily_metrics", overwrite=True)
    build_device_profiles(spark, data_dir, f"{namespace}.device_profiles")
    spark.catalog.setCurrentDatabase(selected)
    return erase_ids(spark, ids, namespace)


def erase_ids(spark: SparkSession, device_ids: DataFrame, namespace: str = "erasure",
              tables: tuple[str, ...] = ("users", "daily_metrics", "device_profiles")) -> DataFrame:
    """Remove the rows of the given ids from stored tables; a run that stopped can be repeated."""
    counts = [(t, *remove_rows(spark, f"{namespace}.{t}", "device_id", device_ids)) for t in tables]
    return spark.createDataFrame(counts, "table_name string, rows_before long, rows_removed long, rows_after long")


ERASE_USERS_SQL = f"""
WITH ids AS (SELECT device_id FROM tracker_users WHERE country = 'Canada' AND starts_with(signup_dte, '2022')),
profiles AS ({DEVICE_PROFILES_SQL}),
stored AS (SELECT 'users' AS table_name, device_id FROM tracker_users
           UNION ALL SELECT 'daily_metrics', device_id FROM daily_metrics
           UNION ALL SELECT 'device_profiles', device_id FROM profiles)
SELECT table_name, count(*) AS rows_before, count(*) FILTER (gone) AS rows_removed,
       count(*) FILTER (NOT gone) AS rows_after
FROM (SELECT table_name, device_id IS NOT NULL AND device_id IN (SELECT device_id FROM ids WHERE device_id IS NOT NULL) AS gone
      FROM stored) GROUP BY table_name"""
