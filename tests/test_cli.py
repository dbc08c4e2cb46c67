"""The command-line entry point lists and runs jobs."""

from __future__ import annotations

from ridgeline.__main__ import _jobs, main


def test_list_holds_runnable_jobs(capsys):
    jobs = _jobs()
    assert "stats.roc_auc" in jobs and "tracker.build_profiles" in jobs
    assert "housing.run_price_model" not in jobs
    assert main(["list"]) == 0
    assert "stats.roc_auc" in capsys.readouterr().out


def test_run_shows_or_writes(spark, small_dir, tmp_path, capsys):
    assert main(["run", "names.baby_name_years", "--data", small_dir, "--show", "3"]) == 0
    assert "year" in capsys.readouterr().out
    out = str(tmp_path / "years")
    assert main(["run", "names.baby_name_years", "--data", small_dir, "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0
    assert main(["run", "no.such_job", "--data", small_dir]) == 2
