"""Reusable DataFrame operators. Each takes and returns DataFrames and runs
entirely as Spark jobs.

* ``describe``   -- per-group counts, shares, frequency tables, exact descriptive
  statistics and sketch quartiles.
* ``ranking``    -- exact weighted ranks and quantiles without a hot task; modes.
* ``inference``  -- event probabilities, Bernoulli moments, Welch tests.
* ``splits``     -- exact-size and weighted splits, seeded samples.
* ``features``   -- label codes, frequency indexes, indicator arrays, scaling,
  imputation, unit factors.
* ``frames``     -- schema conformance, renaming, replication.
* ``evaluation`` -- error metrics, accuracy, confusion counts and grids, AUC.
"""
