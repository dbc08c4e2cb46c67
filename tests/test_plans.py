"""Physical plans: pushdown, pruning, aggregation before joins, no per-row Python."""

from __future__ import annotations

from ridgeline.plans import daily, names, stats, tracker, wearers


def _plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_year_filter_reaches_the_scan(spark, small_dir):
    plan = _plan(names.baby_names_for_year(spark, small_dir, "2014"))
    assert "PushedFilters: [IsNotNull(year), EqualTo(year,2014)]" in plan


def test_profiles_aggregate_metrics_before_the_join(spark, small_dir):
    plan = tracker.build_profiles(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
    join_at = plan.index("Join Inner")
    assert "Aggregate [device_id" in plan[join_at:]


def test_scans_read_only_needed_columns(spark, small_dir):
    plan = _plan(stats.daily_lifestyle_shares(spark, small_dir))
    assert "ReadSchema: struct<lifestyle:string>" in plan


def test_no_python_in_row_level_stages(spark, small_dir):
    for df in (tracker.build_profiles(spark, small_dir),
               stats.lifestyle_descriptive_stats(spark, small_dir),
               stats.split_by_device(spark, small_dir),
               stats.confusion_matrix(spark, small_dir)):
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_hot_device_is_combined_before_the_shuffle(spark):
    # Made-up rows: one device holds a third of them.
    users = spark.createDataFrame([(f"d{i}", "Athlete") for i in range(30)],
                                  "device_id string, lifestyle string")
    rows = [("d0", "2021-01-01", "60", "120", "22", "40", "30", "Athlete", "9000")] * 600
    rows += [(f"d{i % 30}", "2021-01-02", "61", "121", "23", "41", "31", "Athlete", "8000")
             for i in range(1200)]
    raw = spark.createDataFrame(rows, "device_id string, dte string, resting_heartrate string, "
                                      "active_heartrate string, bmi string, vo2 string, "
                                      "workout_minutes string, lifestyle string, steps string")
    profiles = tracker.device_profiles(users, tracker.type_metrics(raw))
    plan = _plan(profiles)
    assert "partial_avg" in plan
    hot = [r for r in profiles.collect() if r.device_id == "d0"][0]
    assert hot.mean_steps == (600 * 9000 + 40 * 8000) / 640


def _assert_dealt_out_before_reduced(df):
    plan = _plan(df)
    assert plan.count("Exchange hashpartitioning") == 1
    assert "Aggregate" not in plan[plan.index("Exchange hashpartitioning"):]


def test_latest_rows_are_shuffled_as_they_are(spark, small_dir):
    rows = daily.typed_uploads(tracker.read_raw_metrics(spark, small_dir))
    _assert_dealt_out_before_reduced(daily.latest_rows(rows))


def test_lifestyle_history_shuffles_once(spark, small_dir):
    _assert_dealt_out_before_reduced(wearers.lifestyle_history(spark, small_dir))


def test_distinct_rows_are_compared_after_the_shuffle(spark, small_dir):
    _assert_dealt_out_before_reduced(stats.distinct_rows(spark, small_dir))
