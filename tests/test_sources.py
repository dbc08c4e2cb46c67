"""CSV readers: raw text, typed with lenient parsing, and inferred types."""

from __future__ import annotations

from pyspark.sql import functions as F

from ridgeline.functions.parse import lenient_double, lenient_int
from ridgeline.session import fresh_path
from ridgeline.sinks.tables import write_csv
from ridgeline.sources.files import (read_catalog_table, read_csv_inferred, read_csv_raw,
                                     read_csv_typed)


def _csv(spark):
    # Made-up measures, including values that are not numbers.
    rows = [("d1", "12", "72.5"), ("d2", "12.5", "x"), ("d3", "", " 80"), ("d4", None, "NA")]
    df = spark.createDataFrame(rows, "device string, steps string, rate string")
    path = fresh_path(spark, "csv-source")
    write_csv(df, path, header=True)
    return path


def test_raw_csv_keeps_text(spark):
    raw = read_csv_raw(spark, _csv(spark))
    assert [f.dataType.simpleString() for f in raw.schema.fields] == ["string"] * 3
    assert raw.count() == 4


def test_typed_csv_is_lenient(spark):
    typed = read_csv_typed(spark, _csv(spark), {"device": F.col("device"),
                                                "steps": lenient_int("steps"),
                                                "rate": lenient_double("rate")})
    got = {r.device: (r.steps, r.rate) for r in typed.collect()}
    assert got == {"d1": (12, 72.5), "d2": (12, None), "d3": (None, 80.0), "d4": (None, None)}


def test_inferred_csv_types(spark):
    path = fresh_path(spark, "csv-inferred")
    df = spark.createDataFrame([(1, 2.5, "a"), (2, None, "b")], "i int, x double, s string")
    write_csv(df, path, header=True)
    back = read_csv_inferred(spark, path)
    assert [f.dataType.simpleString() for f in back.schema.fields] == ["int", "double", "string"]


def test_catalog_table_reader(spark):
    spark.range(3).createOrReplaceTempView("source_test_view")
    assert read_catalog_table(spark, "source_test_view").count() == 3
