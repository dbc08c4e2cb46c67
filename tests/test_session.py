"""Work-folder and created-path helpers."""

from __future__ import annotations

import pytest

from ridgeline.session import (CHECKPOINT_KEY, fresh_name, fresh_path, path_has_files,
                               record_created, remove_created_path, work_dir)


def test_work_dir_follows_the_checkpoint_setting(spark):
    configured = spark.conf.get(CHECKPOINT_KEY, None) or spark.sparkContext.getCheckpointDir()
    assert work_dir(spark) == configured.rstrip("/")
    path = fresh_path(spark, "session-test")
    assert path.startswith(work_dir(spark)) and path != fresh_path(spark, "session-test")
    assert fresh_name("t") != fresh_name("t")


def test_created_paths_can_be_removed_once(spark):
    path = fresh_path(spark, "session-remove")
    spark.range(3).write.parquet(path)
    assert path_has_files(spark, path)
    assert remove_created_path(spark, path)
    assert not path_has_files(spark, path)
    with pytest.raises(PermissionError):
        remove_created_path(spark, path)


def test_file_uri_and_plain_path_are_the_same_location(spark):
    path = record_created(f"{work_dir(spark)}/session-uri-test")
    spark.range(2).write.parquet(path)
    assert remove_created_path(spark, "file:" + path)
