"""Generated cases: exact quantiles and split sizes hold for arbitrary small inputs."""

from __future__ import annotations

import math

import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ridgeline.operators.ranking import exact_quantiles
from ridgeline.operators.splits import exact_split

SETTINGS = settings(max_examples=12, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])

groups = st.lists(
    st.tuples(st.sampled_from(["a", "b", None]),
              st.one_of(st.none(), st.integers(-50, 50).map(lambda v: v / 4))),
    min_size=1, max_size=60)


@SETTINGS
@given(rows=groups, p=st.sampled_from([0.0, 0.1, 0.25, 0.5, 0.9, 1.0]))
def test_exact_quantiles_match_numpy(spark, rows, p):
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: r for r in exact_quantiles(df, ["g"], "v", {"q": p}, buckets=4).collect()}
    want = {}
    for g, v in rows:
        if v is not None:
            want.setdefault(g, []).append(v)
    assert set(got) == set(want)
    for g, vals in want.items():
        assert got[g].n == len(vals)
        assert got[g].q == pytest.approx(float(np.quantile(vals, p)), abs=1e-9)


@SETTINGS
@given(keys=st.sets(st.text(min_size=1, max_size=6), min_size=1, max_size=40),
       fraction=st.sampled_from([0.1, 0.2, 0.25, 0.5, 0.9]), seed=st.integers(0, 99))
def test_exact_split_sizes(spark, keys, fraction, seed):
    df = spark.createDataFrame([(k,) for k in keys], "k string")
    sides = {r.k: r.split for r in exact_split(df, ["k"], fraction, seed).collect()}
    assert set(sides) == set(keys)
    assert sum(s == "test" for s in sides.values()) == math.ceil(
        round(fraction * len(keys), 9))
