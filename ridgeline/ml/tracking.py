"""Run tracking and a file-based model registry.

A runs table is a Parquet folder with one row per model fit: its parameters,
metrics, input schema and the path of the saved model. Models are saved
under ``<registry>/<name>/<version>``; versions are never overwritten.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Mapping

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (DoubleType, MapType, StringType, StructField, StructType)

from ridgeline.session import hadoop_fs

RUNS_SCHEMA = StructType([
    StructField("run_id", StringType(), False),
    StructField("params", MapType(StringType(), StringType()), True),
    StructField("metrics", MapType(StringType(), DoubleType()), True),
    StructField("input_schema", StringType(), True),
    StructField("model_path", StringType(), True),
])


def new_run_id() -> str:
    """Unique and increasing in call order within a process."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def schema_text(df: DataFrame, columns: list[str]) -> str:
    """'name type' pairs of the model's input columns, comma separated."""
    types = dict((f.name, f.dataType.simpleString()) for f in df.schema.fields)
    return ", ".join(f"{c} {types[c]}" for c in columns)


def record_run(spark: SparkSession, runs_path: str, params: Mapping[str, object],
               metrics: Mapping[str, float | None], input_schema: str,
               model_path: str | None, run_id: str | None = None) -> str:
    """Append one run row to the runs table at ``runs_path``; returns its id."""
    run_id = run_id or new_run_id()
    row = (run_id, {k: str(v) for k, v in params.items()},
           {k: (None if v is None else float(v)) for k, v in metrics.items()},
           input_schema, model_path)
    spark.createDataFrame([row], RUNS_SCHEMA).write.mode("append").parquet(runs_path)
    return run_id


def read_runs(spark: SparkSession, runs_path: str) -> DataFrame:
    """The runs table in call order."""
    return spark.read.schema(RUNS_SCHEMA).parquet(runs_path).orderBy("run_id")


def model_versions(spark: SparkSession, registry: str, name: str) -> list[int]:
    fs, path = hadoop_fs(spark, f"{registry.rstrip('/')}/{name}")
    if not fs.exists(path):
        return []
    versions = []
    for status in fs.listStatus(path):
        leaf = status.getPath().getName()
        if status.isDirectory() and leaf.isdigit():
            versions.append(int(leaf))
    return sorted(versions)


def save_model_version(model: PipelineModel, registry: str, name: str) -> tuple[int, str]:
    """Save ``model`` as the next version of ``name``; earlier versions stay untouched."""
    spark = SparkSession.getActiveSession()
    version = (max(model_versions(spark, registry, name)) + 1
               if model_versions(spark, registry, name) else 1)
    path = f"{registry.rstrip('/')}/{name}/{version}"
    model.save(path)
    return version, path


def load_model_version(registry: str, name: str, version: int) -> PipelineModel:
    return PipelineModel.load(f"{registry.rstrip('/')}/{name}/{int(version)}")
