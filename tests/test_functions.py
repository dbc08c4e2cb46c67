"""Lenient parsing, seeded hashes and the Student-t tail."""

from __future__ import annotations

import math

import duckdb
import pytest
from pyspark.sql import functions as F

from ridgeline.functions.hashing import seeded_hash
from ridgeline.functions.parse import lenient_double, lenient_int, truncate_to_long
from ridgeline.functions.student_t import regularized_incomplete_beta, two_sided_p
from ridgeline.operators.inference import welch_from_summary


def test_lenient_double_and_int(spark):
    texts = ["12", "12.5", "x", "", None, "NA", " 72.5", "8123.0", "12.7", "-2.7", ".5",
             "1e3", "NaN", "1.5d", "  7  "]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = df.select("t", lenient_double("t").alias("d"), lenient_int("t").alias("i")).collect()
    got = {r.t: (r.d, r.i) for r in rows}
    assert got["12"] == (12.0, 12)
    assert got["12.5"] == (12.5, 12)
    assert got["x"] == (None, None)
    assert got[""] == (None, None)
    assert got[None] == (None, None)
    assert got["NA"] == (None, None)
    assert got[" 72.5"] == (72.5, 72)
    assert got["8123.0"] == (8123.0, 8123)
    assert got["12.7"] == (12.7, 12)
    assert got["-2.7"] == (-2.7, -2)
    assert got[".5"] == (0.5, 0)
    assert got["1e3"] == (1000.0, 1000)
    assert got["NaN"] == (None, None)
    assert got["1.5d"] == (None, None)
    assert got["  7  "] == (7.0, 7)


def test_int_out_of_range_is_null(spark):
    df = spark.createDataFrame([("99999999999",)], "t string")
    assert df.select(lenient_int("t")).first()[0] is None


def test_truncate_toward_zero(spark):
    df = spark.createDataFrame([(2.7,), (-2.7,), (72.9,), (None,)], "v double")
    assert [r[0] for r in df.select(truncate_to_long("v")).collect()] == [2, -2, 72, None]


def test_seeded_hash_matches_md5_prefix(spark):
    keys = ["7", "abc", "00000000-0000-0000-0000-000000000000"]
    df = spark.createDataFrame([(k,) for k in keys], "k string")
    got = {r.k: r.h for r in df.select("k", seeded_hash(42, "k").alias("h")).collect()}
    con = duckdb.connect()
    for k in keys:
        want = con.execute(f"SELECT ('0x' || substr(md5('42:{k}'), 1, 15))::BIGINT").fetchone()[0]
        assert got[k] == want


def test_seeded_hash_depends_on_seed(spark):
    df = spark.createDataFrame([("a",)], "k string")
    a = df.select(seeded_hash(1, "k")).first()[0]
    b = df.select(seeded_hash(2, "k")).first()[0]
    assert a != b and 0 <= a < 16 ** 15


@pytest.mark.parametrize("t,df,want", [(1.0, 1.0, 0.5), (2.0, 2.0, 1 - 2 / math.sqrt(6)),
                                        (0.0, 10.0, 1.0), (-277.902548, 699615.0656, 0.0)])
def test_two_sided_p_closed_forms(t, df, want):
    assert two_sided_p(t, df) == pytest.approx(want, abs=1e-12)


def test_incomplete_beta_symmetry():
    for a, b, x in [(2.0, 3.0, 0.3), (0.5, 0.5, 0.9), (50.0, 0.5, 0.99)]:
        assert regularized_incomplete_beta(a, b, x) == pytest.approx(
            1 - regularized_incomplete_beta(b, a, 1 - x), abs=1e-12)


def test_welch_known_answer(spark):
    summary = spark.createDataFrame(
        [(313535, 11001.597413366928, 9623550.2344004, 388360, 13235.376990421259,
          13171492.338618632)],
        "n_1 long, mean_1 double, var_1 double, n_2 long, mean_2 double, var_2 double")
    row = welch_from_summary(summary).first()
    assert row.t == pytest.approx(-277.902548, abs=1e-6)
    assert row.df == pytest.approx(699615.0656, abs=1e-3)
    assert row.p_value == 0.0
    assert row.reject is True


def test_welch_degenerate_sides_are_null(spark):
    summary = spark.createDataFrame(
        [(1, 5.0, None, 10, 4.0, 2.0), (5, 3.0, 0.0, 5, 3.0, 0.0)],
        "n_1 long, mean_1 double, var_1 double, n_2 long, mean_2 double, var_2 double")
    rows = welch_from_summary(summary).select("t", "df", "p_value", "reject").collect()
    assert all(all(v is None for v in r) for r in rows)


def test_one_sided_and_udf_agree(spark):
    df = spark.createDataFrame([(2.0, 2.0)], "t double, df double")
    from ridgeline.functions.student_t import student_t_p_value
    row = df.select(student_t_p_value(F.col("t"), F.col("df")).alias("two"),
                    student_t_p_value(F.col("t"), F.col("df"), "greater").alias("up")).first()
    assert row.two == pytest.approx(1 - 2 / math.sqrt(6), abs=1e-12)
    assert row.up == pytest.approx(row.two / 2, abs=1e-12)


def test_apply_rows_matches_builtin_expression(spark):
    from pyspark.sql.types import DoubleType

    from ridgeline.functions.rows import apply_rows

    df = spark.createDataFrame([(1.5, "acre"), (2000.0, "sqft"), (None, None)],
                               "lot double, unit string")

    def to_sqft(row):
        if row["lot"] is None:
            return None
        return row["lot"] * (43560.0 if row["unit"] == "acre" else 1.0)

    got = [r[0] for r in df.select(apply_rows(to_sqft, ["lot", "unit"], DoubleType())).collect()]
    assert got[:2] == [65340.0, 2000.0] and got[2] is None


def test_pandas_sql_round_trip(spark):
    from ridgeline.sources.files import pandas_sql

    df = spark.createDataFrame([("a", 1.0), ("a", 3.0), ("b", 5.0)], "g string, v double")
    out = pandas_sql(spark, "SELECT g, avg(v) AS m FROM {t} GROUP BY g", t=df)
    assert {r.g: r.m for r in out.collect()} == {"a": 2.0, "b": 5.0}
