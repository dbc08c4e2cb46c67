"""Stored-table maintenance on the tracker tables: write modes, replacing or
widening a table's columns, and dropping a table with or without its files.

Each job writes real rows from the data folder to fresh locations under the
shared work folder and returns what a reader of the stored table sees.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.plans.tracker import read_users, typed_metrics
from ridgeline.session import fresh_path, path_has_files
from ridgeline.sinks.tables import drop_table as drop_catalog_table
from ridgeline.sinks.tables import register_external, write_table

USER_COLUMNS = ["device_id", "lifestyle", "country", "signup_dte"]


def write_table_modes(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Write the typed daily rows once refusing existing data, then again replacing it.

    ``errorifexists`` only writes into an empty or missing location;
    ``overwrite`` replaces the contents. The result is the location read back.
    """
    path = path or fresh_path(spark, "daily-metrics-modes")
    typed = typed_metrics(spark, data_dir)
    write_table(typed, path, mode="errorifexists")
    write_table(typed, path, mode="overwrite")
    return spark.read.parquet(path)


def write_overwrite_schema(spark: SparkSession, data_dir: str, table: str = "users_reshaped",
                           path: str | None = None) -> DataFrame:
    """Store all user columns, then replace rows and columns with a three-column projection.

    The catalog entry is re-registered so readers see the new column set.
    """
    path = path or fresh_path(spark, "users-reshaped")
    users = read_users(spark, data_dir)
    write_table(users.select(*USER_COLUMNS), path, mode="overwrite")
    register_external(spark, table, path)
    narrowed = users.select("device_id", "lifestyle", "country")
    write_table(narrowed, path, mode="overwrite", replace_schema=True)
    return register_external(spark, table, path)


def write_merge_schema(spark: SparkSession, data_dir: str, table: str = "users_widened",
                       path: str | None = None) -> DataFrame:
    """Store all user columns, then rewrite with one column added and one omitted, merged.

    The stored table keeps the old columns (the omitted one as NULL) and gains
    the new one after them.
    """
    path = path or fresh_path(spark, "users-widened")
    users = read_users(spark, data_dir)
    write_table(users.select(*USER_COLUMNS), path, mode="overwrite")
    rewritten = users.select("device_id", "lifestyle", "country",
                             F.col("lifestyle").isNotNull().alias("has_lifestyle"))
    write_table(rewritten, path, mode="overwrite", merge_schema=True)
    return register_external(spark, table, path)


def drop_table(spark: SparkSession, data_dir: str, first: str = "users_copy_a",
               second: str = "users_copy_b") -> DataFrame:
    """Store users as two tables at separate paths, drop the first with its files.

    Returns, per table name, whether it is still registered and whether its
    location still holds files.
    """
    users = read_users(spark, data_dir).select(*USER_COLUMNS)
    locations = {}
    for name in (first, second):
        locations[name] = fresh_path(spark, name.replace("_", "-"))
        write_table(users, locations[name], mode="errorifexists")
        register_external(spark, name, locations[name])
    drop_catalog_table(spark, first, remove_files=True)
    drop_catalog_table(spark, "no_such_table_anywhere", remove_files=True)
    rows = [(name, spark.catalog.tableExists(name), path_has_files(spark, locations[name]))
            for name in (first, second)]
    return spark.createDataFrame(rows, "table_name string, exists boolean, files boolean")


# DuckDB SQL stating what readers of the stored tables see.
USERS_SQL = "SELECT device_id, lifestyle, country, signup_dte FROM tracker_users"
NARROWED_USERS_SQL = "SELECT device_id, lifestyle, country FROM tracker_users"
WIDENED_USERS_SQL = """
SELECT device_id, lifestyle, country, CAST(NULL AS VARCHAR) AS signup_dte,
       lifestyle IS NOT NULL AS has_lifestyle
FROM tracker_users"""
DROP_TABLE_SQL = """
SELECT 'users_copy_a' AS table_name, false AS "exists", false AS files
FROM (SELECT count(*) FROM tracker_users) t
UNION ALL
SELECT 'users_copy_b', true, true FROM (SELECT count(*) FROM tracker_users) t"""
