"""The modelling labs against calculations on the same device profiles with pandas and NumPy."""

from __future__ import annotations

import numpy as np
import pytest

from ridgeline.plans import modelling
from ridgeline.plans.tracker import PROFILE_FEATURES


@pytest.fixture(scope="module")
def profiles(spark, sf_dir):
    return modelling.profiles_with_side(spark, sf_dir).toPandas()


def test_generalization_lab_scores_training_fits_on_both_sides(spark, sf_dir, profiles):
    got = {(r.feature_set, r.split): r for r in modelling.model_generalization_lab(spark, sf_dir).collect()}
    assert len(got) == 2 * len(modelling.GENERALIZATION_SETS)
    for names in modelling.GENERALIZATION_SETS:
        rows = profiles.dropna(subset=["mean_steps", *names])
        sides = {}
        for side in ("train", "test"):
            part = rows[rows.split == side]
            sides[side] = (np.c_[np.ones(len(part)), part[names].to_numpy(float)],
                           part.mean_steps.to_numpy(float))
        fit, *_ = np.linalg.lstsq(*sides["train"], rcond=None)
        for side, (x, y) in sides.items():
            mse = np.mean((y - x @ fit) ** 2)
            r = got[",".join(names), side]
            assert r.n == len(y)
            assert r.mse == pytest.approx(mse, rel=1e-7)
            assert r.r2 == pytest.approx(1 - mse / np.var(y), rel=1e-6, abs=1e-9)


@pytest.mark.parametrize("max_depth", [0, 5])
def test_decision_tree_lab_counts_all_test_users(spark, sf_dir, profiles, max_depth):
    got = modelling.decision_tree_lab(spark, sf_dir, max_depth).toPandas()
    known = profiles.dropna(subset=["lifestyle", *PROFILE_FEATURES])
    test = known[known.split == "test"]
    per_lifestyle = got.groupby("actual").n.sum()
    assert per_lifestyle[per_lifestyle > 0].to_dict() == test.lifestyle.value_counts().to_dict()
    right = got[got.actual == got.predicted].n.sum() / len(test)
    assert got.test_accuracy.to_numpy() == pytest.approx(right)
    if max_depth == 0:  # a tree without a split answers with the most common training label
        top = known[known.split == "train"].lifestyle.value_counts()
        top = min(top[top == top.max()].index)
        assert set(got[got.n > 0].predicted) == {top}
        assert right == pytest.approx((test.lifestyle == top).mean())
