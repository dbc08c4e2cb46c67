"""Jobs compared with SQL stating their expected result (DuckDB over the same Parquet tables),
on the sf0.01 tables and on the small tables with nulls, repeats and repeated keys."""

from __future__ import annotations

import pytest

from helpers import assert_frame_matches_sql
from ridgeline.plans import ( names, stats, tables
                             )


def test_year_parameter(spark, small_dir):
    assert names.baby_names_for_year(spark, small_dir, " 2014 ").count() >= 0
    assert names.baby_names_for_year(spark, small_dir, "1800").count() == 0
    with pytest.raises(ValueError):
        names.baby_names_for_year(spark, small_dir, "twenty")


@pytest.mark.parametrize("labels", [("Athlete", "Sedentary"), ("Weight Trainer",)])
def test_confusion_matrix_with_other_labels(spark, sf_dir, labels):
    assert_frame_matches_sql(stats.confusion_matrix(spark, sf_dir, labels), sf_dir,
                             stats.confusion_matrix_sql(labels))


@pytest.mark.parametrize("measure", ["steps", "bmi", "workout_minutes"])
def test_frequency_table_for_other_measures(spark, odd_dir, measure):
    assert_frame_matches_sql(stats.frequency_table(spark, odd_dir, measure), odd_dir,
                             stats.frequency_table_sql(measure))


@pytest.mark.parametrize("measure", ["resting_heartrate", "vo2"])
def test_iqr_for_other_measures(spark, odd_dir, measure):
    assert_frame_matches_sql(stats.iqr_by_group(spark, odd_dir, measure), odd_dir,
                             stats.iqr_by_group_sql(measure), rel=1e-9)


def test_names_for_another_year(spark, sf_dir):
    assert_frame_matches_sql(names.baby_names_for_year(spark, sf_dir, "2019"), sf_dir,
                             names.baby_names_for_year_sql("2019"))
