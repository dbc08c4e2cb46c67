"""Model fitting on Spark.

* ``linear``   -- least squares from distributed moments for many feature sets
  in one pass; elastic-net regression whose Spark ML parameters are mapped so
  the fit minimises the textbook objective.
* ``classify`` -- penalised logistic regression (Spark ML, and an exact
  distributed Newton fit), Gini trees, and a budgeted classifier search.
* ``tracking`` -- a runs table of parameters and metrics, and a versioned
  model registry on shared storage.
"""
