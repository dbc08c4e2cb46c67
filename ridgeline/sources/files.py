"""File and catalog readers."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession

#: Marks nulls in CSV files by a character that no text has, so that an unquoted empty
#: field is null and a quoted one the empty text.
NO_VALUE = "\u0001"


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """A Parquet file or folder; filters and projections reach the scan."""
    return spark.read.parquet(path)


def read_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_csv_raw(spark: SparkSession, path: str, header: bool = True,
                 delimiter: str = ",", multi_line: bool = False) -> DataFrame:
    """A headed CSV with every column as text.

    ``multi_line`` allows quoted fields with line breaks, but makes each file
    a single task; leave it off for line-per-record exports so large files
    split across many tasks.
    """
    return spark.read.csv(path, header=header, sep=delimiter, inferSchema=False,
                          multiLine=multi_line, escape='"', nullValue=NO_VALUE)


def read_csv_typed(spark: SparkSession, path: str, columns: Mapping[str, Column],
                   header: bool = True, multi_line: bool = False) -> DataFrame:
    """A headed CSV reduced to named columns, each given as an expression over the text.

    Pass lenient parsers (see :mod:`ridgeline.functions.parse`) so a bad
    field becomes NULL instead of failing the load.
    """
    raw = read_csv_raw(spark, path, header, multi_line=multi_line)
    return raw.select(*[expr.alias(name) for name, expr in columns.items()])


def read_csv_inferred(spark: SparkSession, path: str, header: bool = True,
                      delimiter: str = ",", multi_line: bool = False) -> DataFrame:
    """A headed CSV with column types inferred from the values (one extra pass)."""
    return spark.read.csv(path, header=header, sep=delimiter, inferSchema=True,
                          multiLine=multi_line, escape='"', nullValue=NO_VALUE)


def read_catalog_table(spark: SparkSession, name: str) -> DataFrame:
    """A table registered in the session catalog."""
    return spark.read.table(name)


def pandas_query(spark: SparkSession, query: str, **frames: DataFrame):
    """The result of an SQL query as a frame of the pandas API on Spark.

    ``frames`` are bound to ``{name}`` placeholders in the query. The work
    stays distributed; only the API surface is pandas-like.
    """
    import pyspark.pandas as ps

    return ps.sql(query, **{name: df.pandas_api() for name, df in frames.items()})


def pandas_sql(spark: SparkSession, query: str, **frames: DataFrame) -> DataFrame:
    """Run SQL through the pandas API on Spark and return a Spark DataFrame."""
    return pandas_query(spark, query, **frames).to_spark()
