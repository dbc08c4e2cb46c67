"""Session helpers: a configured SparkSession and the shared work folder."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def build_session(master: str | None = None, app_name: str = "ridgeline",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a SparkSession with the settings the jobs expect.

    Adaptive execution re-plans joins and shuffle widths at run time, splits
    skewed join partitions and coalesces small ones. The web UI stays off.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        # Remove reliable checkpoint files once nothing refers to them.
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    }
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(extra or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """The shared folder for tables and checkpoints written by the jobs.

    On a cluster this is the folder named by ``spark.checkpoint.dir``, which
    every executor can reach. Only a session with a local master may leave it
    unset; it gets a fresh local folder, which is set as the checkpoint folder.
    """
    configured = spark.conf.get(CHECKPOINT_KEY, None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if not configured:
        master = spark.sparkContext.master
        if not re.match(r"local($|\[)", master):
            raise ValueError(f"set {CHECKPOINT_KEY} to a folder that all executors of {master} share")
        configured = tempfile.mkdtemp(prefix="ridgeline-work-")
        spark.sparkContext.setCheckpointDir(configured)
        spark.conf.set(CHECKPOINT_KEY, configured)
    return configured.rstrip("/")


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused location under the work folder for one run of a job."""
    return record_created(f"{work_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}")


def fresh_name(prefix: str) -> str:
    """A unique catalog identifier for one run of a job."""
    return f"{prefix}_{uuid.uuid4().hex[:10]}"


_CREATED_PATHS: set[str] = set()


def hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def record_created(path: str) -> str:
    """Remember that this run created ``path``, so that it may remove it later."""
    _CREATED_PATHS.add(path)
    return path


def qualified(spark: SparkSession, path: str) -> str:
    """A location with its file system named, so that two spellings of it compare equal."""
    fs, hpath = hadoop_fs(spark, path.rstrip("/"))
    return fs.makeQualified(hpath).toString()


def is_created(spark: SparkSession, path: str) -> bool:
    """Whether this run created the location itself."""
    return qualified(spark, path) in {qualified(spark, p) for p in _CREATED_PATHS}


def path_has_files(spark: SparkSession, path: str) -> bool:
    """Whether a location (any Hadoop file system) still holds at least one file."""
    fs, hpath = hadoop_fs(spark, path)
    if not fs.exists(hpath):
        return False
    return fs.listFiles(hpath, True).hasNext()


def remove_created_path(spark: SparkSession, path: str) -> bool:
    """Delete a folder, but only one that this run created itself.

    Paths that come from arguments, settings or the data are never removed:
    the call raises instead.
    """
    if not is_created(spark, path):
        raise PermissionError(f"refusing to remove {path!r}: not created by this run")
    fs, hpath = hadoop_fs(spark, path)
    removed = bool(fs.delete(hpath, True))
    same = {p for p in _CREATED_PATHS if qualified(spark, p) == qualified(spark, path)}
    _CREATED_PATHS.difference_update(same)
    return removed
