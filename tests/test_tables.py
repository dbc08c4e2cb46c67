"""Table writes, schema rules, catalog definitions and JDBC loads (embedded Derby)."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from ridgeline.session import fresh_name, fresh_path, path_has_files, remove_created_path
from ridgeline.sinks.tables import (SchemaChangeError, drop_table, register_csv_table,
                                    register_external, save_at_location, save_managed, write_csv,
                                    write_table)


def _users(spark):
    return spark.createDataFrame([("d1", "Athlete", "Canada", "2021-01-04"),
                                  ("d2", None, "United States", "2022-02-01")],
                                 "device_id string, lifestyle string, country string, "
                                 "signup_dte string")


def test_errorifexists_keeps_old_rows(spark):
    path = fresh_path(spark, "modes")
    users = _users(spark)
    write_table(users, path, "errorifexists")
    with pytest.raises(Exception):
        write_table(users.limit(1), path, "errorifexists")
    assert spark.read.parquet(path).count() == 2
    write_table(users.where("device_id = 'd1'"), path, "overwrite")
    assert spark.read.parquet(path).count() == 1


def test_changed_schema_needs_permission(spark):
    path = fresh_path(spark, "schema")
    write_table(_users(spark), path, "overwrite")
    narrow = _users(spark).select("device_id", "lifestyle", "country")
    with pytest.raises(SchemaChangeError):
        write_table(narrow, path, "overwrite")
    write_table(narrow, path, "overwrite", replace_schema=True)
    assert spark.read.parquet(path).columns == ["device_id", "lifestyle", "country"]


def test_merge_schema_keeps_old_and_new_columns(spark):
    path = fresh_path(spark, "merge")
    write_table(_users(spark), path, "overwrite")
    wider = _users(spark).select("device_id", "lifestyle", "country",
                                 F.col("lifestyle").isNotNull().alias("has_lifestyle"))
    write_table(wider, path, "overwrite", merge_schema=True)
    back = spark.read.parquet(path)
    assert back.columns == ["device_id", "lifestyle", "country", "signup_dte", "has_lifestyle"]
    assert back.where("signup_dte IS NOT NULL").count() == 0


def test_drop_table_removes_only_its_own_files(spark):
    a, b = fresh_path(spark, "drop-a"), fresh_path(spark, "drop-b")
    for name, path in (("t_drop_a", a), ("t_drop_b", b)):
        write_table(_users(spark), path, "overwrite")
        register_external(spark, name, path)
    drop_table(spark, "t_drop_a", remove_files=True)
    drop_table(spark, "t_never_created", remove_files=True)
    assert not spark.catalog.tableExists("t_drop_a") and not path_has_files(spark, a)
    assert spark.catalog.tableExists("t_drop_b") and spark.table("t_drop_b").count() == 2


def test_refuses_to_remove_foreign_path(spark, tmp_path):
    with pytest.raises(PermissionError):
        remove_created_path(spark, str(tmp_path))


def test_managed_table_replaced_with_new_columns(spark):
    save_managed(_users(spark), "t_managed_replace")
    out = save_managed(_users(spark).select("device_id"), "t_managed_replace")
    assert out.columns == ["device_id"] and out.count() == 2


def test_csv_round_trip_with_quotes_and_nulls(spark):
    # Made-up text with commas, quotes and a line break.
    df = spark.createDataFrame([(1, 'say "hi", then\nleave', None), (2, "", 3.5)],
                               "id int, text string, x double")
    path = fresh_path(spark, "csv")
    write_csv(df, path, header=True)
    back = register_csv_table(spark, "t_csv_round_trip", path)
    got = {r.id: (r.text, r.x) for r in back.collect()}
    assert got[1] == ('say "hi", then\nleave', None)
    assert got[2][1] == 3.5


def _derby(spark, name):
    folder = fresh_path(spark, f"derby-test-{name}")
    return (f"jdbc:derby:{folder}/db;create=true",
            {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver",
             "pushDownPredicate": "false"})


def _trips(spark):
    return spark.createDataFrame(
        [(1, 0.5, h % 24, "x" if h % 3 else None) for h in range(60)] + [(1, 0.5, 5, None)],
        "p int, d double, hour int, name string")


def _check_descending(ordered):
    tagged = ordered.withColumn("pid", F.spark_partition_id()).collect()
    hours_by_writer = {}
    for row in tagged:
        hours_by_writer.setdefault(row.pid, []).append(row.hour)
    writers = sorted(hours_by_writer)
    for pid in writers:
        hours = hours_by_writer[pid]
        assert hours == sorted(hours, reverse=True)
    for a, b in zip(writers, writers[1:]):
        assert min(hours_by_writer[a]) >= max(hours_by_writer[b])


def _files(path, suffix):
    return [p.name.endswith(suffix) for p in Path(path).rglob("part-*")]


def test_stored_tables_are_compressed_by_zstandard(spark, tmp_path):
    write_table(_users(spark), str(tmp_path / "written"))
    save_at_location(_users(spark), fresh_name("saved"), str(tmp_path / "saved"))
    for name in ("written", "saved"):
        files = _files(tmp_path / name, ".zstd.parquet")
        assert files and all(files)


def test_compressed_csv_gives_back_the_rows(spark, tmp_path):
    write_csv(_users(spark), str(tmp_path / "csv"), header=True, compression="gzip")
    files = _files(tmp_path / "csv", ".csv.gz")
    assert files and all(files)
    back = spark.read.csv(str(tmp_path / "csv"), header=True)
    assert sorted(back.collect(), key=str) == sorted(_users(spark).collect(), key=str)
