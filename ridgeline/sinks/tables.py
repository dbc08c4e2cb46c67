"""Writing tables to paths and defining them in the session catalog.

Parquet is the default format. Its overwrite is not transactional and it
ignores the ``mergeSchema`` write option, so schema checks and widening are
done here, explicitly, before Spark writes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ridgeline.session import fresh_path, is_created, path_has_files, remove_created_path
from ridgeline.sources.files import NO_VALUE

WRITE_MODES = ("overwrite", "errorifexists", "append", "ignore")
#: Tables with more ids than fit a Parquet dictionary hold each id in full. Zstandard
#: halves such text, which Snappy, Spark's default, hardly shortens.
PARQUET_CODEC = "zstd"


class SchemaChangeError(ValueError):
    """Raised when a write would change a stored table's columns without being asked to."""


def create_namespace(spark: SparkSession, namespace: str, select: bool = True) -> None:
    """Create a database if missing and make it the current one."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{namespace}`")
    if select:
        spark.catalog.setCurrentDatabase(namespace)


def stored_schema(spark: SparkSession, path: str, fmt: str = "parquet") -> StructType | None:
    """The schema of the data already at ``path``, or None when nothing is there."""
    if not path_has_files(spark, path):
        return None
    return spark.read.format(fmt).load(path).schema


def codec_options(fmt: str) -> dict[str, str]:
    """Writer options that set the compression of stored tables."""
    return {"compression": PARQUET_CODEC} if fmt == "parquet" else {}


def _same_columns(a: StructType, b: StructType) -> bool:
    return [(f.name, f.dataType) for f in a.fields] == [(f.name, f.dataType) for f in b.fields]


def widen_to(df: DataFrame, old: StructType) -> DataFrame:
    """Columns of ``old`` first (NULL where ``df`` lacks them), then ``df``'s new columns."""
    spark = df.sparkSession
    empty_old = spark.createDataFrame([], old)
    return empty_old.unionByName(df, allowMissingColumns=True)


def agree_columns(df: DataFrame, old: StructType, where: str, merge_schema: bool) -> DataFrame:
    """``df`` as it may replace or join rows with the columns ``old``.

    Other columns are an error, unless ``merge_schema`` keeps the old ones and adds the new.
    """
    if _same_columns(old, df.schema):
        return df
    if merge_schema:
        return widen_to(df, old)
    raise SchemaChangeError(f"columns at {where} differ from the rows written; "
                            "ask for merge_schema or replace_schema")


def write_table(df: DataFrame, path: str, mode: str = "errorifexists", fmt: str = "parquet",
                partition_by: Sequence[str] = (), merge_schema: bool = False,
                replace_schema: bool = False) -> None:
    """Write ``df`` to ``path``.

    * ``errorifexists`` writes only into an empty or missing location;
      otherwise Spark fails and the old files stay.
    * ``overwrite`` replaces the contents. If the stored columns differ from
      ``df``'s, the write fails unless ``replace_schema`` (take ``df``'s
      columns) or ``merge_schema`` (old columns plus new ones) is set.
    * ``append`` adds rows; the same schema rule applies.
    """
    if mode not in WRITE_MODES:
        raise ValueError(f"mode must be one of {WRITE_MODES}")
    spark = df.sparkSession
    out = df
    if mode in ("overwrite", "append"):
        old = stored_schema(spark, path, fmt)
        if old is not None and (merge_schema or not replace_schema or mode == "append"):
            out = agree_columns(df, old, path, merge_schema)
    writer = out.write.mode(mode).format(fmt).options(**codec_options(fmt))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def register_external(spark: SparkSession, name: str, path: str, fmt: str = "parquet",
                      partitioned: bool = False, replace: bool = True,
                      options: dict[str, str] | None = None) -> DataFrame:
    """Bind a catalog name to files at ``path`` and return the table.

    A partitioned table reads as empty until its partitions are recovered,
    so they are recovered here.
    """
    exists = spark.catalog.tableExists(name)
    if exists and replace:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        exists = False
    if not exists:
        spark.catalog.createTable(name, path=path, source=fmt, **codec_options(fmt), **(options or {}))
    else:
        spark.catalog.refreshTable(name)
    if partitioned:
        spark.catalog.recoverPartitions(name)
    return spark.table(name)


def ensure_namespace(spark: SparkSession, namespace: str) -> None:
    """Create a database for managed tables if the catalog does not know it.

    A new database gets a fresh location under the shared work folder, so
    files left by an earlier session whose catalog was not kept can never
    collide with its managed tables.
    """
    if not spark.catalog.databaseExists(namespace):
        location = fresh_path(spark, f"namespace-{namespace}")
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{namespace}` LOCATION '{location}'")


def save_managed(df: DataFrame, name: str, fmt: str = "parquet") -> DataFrame:
    """Store ``df`` as a managed table, replacing any table of that name and its columns.

    A qualified name (``namespace.table``) creates the namespace when missing.
    """
    spark = df.sparkSession
    if "." in name:
        ensure_namespace(spark, name.rsplit(".", 1)[0])
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    df.write.mode("overwrite").format(fmt).options(**codec_options(fmt)).saveAsTable(name)
    return spark.table(name)


def save_at_location(df: DataFrame, name: str, path: str, fmt: str = "parquet") -> DataFrame:
    """Store ``df`` at ``path`` and register it by name, replacing an earlier table of that name."""
    spark = df.sparkSession
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    df.write.mode("overwrite").format(fmt).options(**codec_options(fmt)).option("path", path).saveAsTable(name)
    return spark.table(name)


def table_location(spark: SparkSession, name: str) -> str | None:
    """Where a stored table's files lie; None for a view."""
    first = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where(F.col("col_name") == "Location").first()
    return None if first is None else first["data_type"]


def drop_table(spark: SparkSession, name: str, remove_files: bool = False) -> None:
    """Drop a table if it exists; a missing name is not an error.

    A managed table's files go with it (Spark's rule). For an external table,
    ``remove_files`` also deletes its location, but only a location this run
    created itself; for any other location the call fails and drops nothing.
    """
    if not spark.catalog.tableExists(name):
        return
    location = table_location(spark, name)
    if remove_files and location and path_has_files(spark, location) \
            and not is_created(spark, location):
        raise PermissionError(f"refusing to remove {location!r}: not created by this run")
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    if remove_files and location:
        if path_has_files(spark, location):
            remove_created_path(spark, location)
        spark.catalog.refreshByPath(location)


def write_csv(df: DataFrame, path: str, header: bool = False, mode: str = "overwrite",
              compression: str = "none") -> None:
    """Comma-separated export; NULLs become empty fields, empty texts quoted ones.

    Read with the null marker ``NO_VALUE``, such files give back the exact texts.
    Compressed by ``gzip``, a file is read by one task.
    """
    (df.write.mode(mode)
     .option("compression", compression)
     .option("header", str(header).lower())
     .option("nullValue", "")
     .option("emptyValue", '""')
     .option("escape", '"')
     .option("ignoreLeadingWhiteSpace", "false")
     .option("ignoreTrailingWhiteSpace", "false")
     .csv(path))


def register_csv_table(spark: SparkSession, name: str, path: str, header: bool = True,
                       delimiter: str = ",", infer_schema: bool = True) -> DataFrame:
    """Define a catalog table over CSV files with the usual reader options."""
    options = {"header": str(header).lower(), "delimiter": delimiter,
               "inferSchema": str(infer_schema).lower(), "multiLine": "true", "escape": '"', "nullValue": NO_VALUE}
    return register_external(spark, name, path, fmt="csv", options=options)
