"""Merging new rows into stored tables, and removing rows from them.

Parquet files can't be changed in place, and a table can't be replaced while it is
read. New contents are therefore written to a staging folder first.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.session import fresh_path, is_created, remove_created_path
from ridgeline.sinks.tables import PARQUET_CODEC, table_location

#: Table property that names the staged rows while they replace the table's own.
STAGED = "ridgeline.staged_rows"


def create_partitioned(df: DataFrame, name: str, path: str, partition: str) -> DataFrame:
    """Store ``df`` at ``path``, a folder for each value of a column, in place of table ``name``."""
    spark = df.sparkSession
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    df.write.partitionBy(partition).option("compression", PARQUET_CODEC).option("path", path).saveAsTable(name)
    return spark.table(name)


def merge_partitions(batch: DataFrame, name: str, partition: str,
                     combine: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Put ``combine(stored and new rows)`` in place of the partitions that new rows fall in.

    All other partitions stay untouched and unread. Rows that ``combine`` relates must
    lie in one partition, and it must not matter to it in how many steps rows arrive;
    then batches can come in any order, and more than once.
    """
    spark = batch.sparkSession
    # Names of folders, which Spark keeps on the driver for every table anyway.
    touched = [row[0] for row in batch.select(partition).distinct().collect()]
    stored = spark.table(name)
    rows = combine(stored.where(F.col(partition).isin(touched)).unionByName(batch)).select(stored.columns)
    staged = fresh_path(spark, "merge")
    rows.write.parquet(staged, compression=PARQUET_CODEC)
    (spark.read.schema(rows.schema).parquet(staged).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(partition)
     .parquet(table_location(spark, name), compression=PARQUET_CODEC))
    remove_created_path(spark, staged)
    spark.catalog.recoverPartitions(name)
    spark.catalog.refreshTable(name)
    return spark.table(name)


def _replace_rows(spark: SparkSession, name: str, staged: str) -> None:
    rows = spark.read.schema(spark.table(name).schema).parquet(staged)
    rows.write.insertInto(name, overwrite=True)
    spark.catalog.refreshTable(name)


def remove_rows(spark: SparkSession, name: str, key: str, values: DataFrame) -> tuple[int, int, int]:
    """Remove the rows of an unpartitioned table whose ``key`` is in the one column of ``values``.

    Returns the number of rows before, removed and after, the last counted anew. All
    files of the table are replaced, so none holds a removed row. If the job stops while
    it does that, the next call finds the staged rows by a property of the table and puts
    them back first. Tables without such rows are not rewritten.
    """
    pending = spark.sql(f"SHOW TBLPROPERTIES {name}").where(F.col("key") == STAGED).first()
    staged = pending["value"] if pending else fresh_path(spark, "kept-rows")
    if pending:
        _replace_rows(spark, name, staged)
    unwanted = values.toDF(key).where(F.col(key).isNotNull()).distinct()
    table = spark.table(name)
    before = table.count()
    kept = table.join(unwanted, key, "left_anti").select(table.columns)
    removed = before - kept.count()
    if removed:
        if pending:
            spark.sql(f"ALTER TABLE {name} UNSET TBLPROPERTIES ('{STAGED}')")
        kept.write.mode("overwrite").parquet(staged, compression=PARQUET_CODEC)
        spark.sql(f"ALTER TABLE {name} SET TBLPROPERTIES ('{STAGED}' = '{staged}')")
        _replace_rows(spark, name, staged)
    if removed or pending:
        spark.sql(f"ALTER TABLE {name} UNSET TBLPROPERTIES IF EXISTS ('{STAGED}')")
        if is_created(spark, staged):
            remove_created_path(spark, staged)
        else:
            # Left by an earlier run: emptied, so that it holds no row that is removed later.
            spark.createDataFrame([], table.schema).write.mode("overwrite").parquet(staged)
    return before, removed, spark.table(name).count()
