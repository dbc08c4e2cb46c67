"""ridgeline: tabular data from raw files to evaluated models, on Spark.

The package turns raw tracker, housing, taxi, name and rental tables into
typed, registered tables, statistics, hypothesis tests, repeatable splits,
features, fitted models and their evaluations. Every step is a Spark job over
whole tables; only aggregates and model parameters reach the Spark driver.

Sub-packages:

* ``sources``   -- file, catalog and JDBC readers.
* ``sinks``     -- table writes, schema changes, catalog definitions, JDBC loads.
* ``functions`` -- column expressions: lenient parsing, seeded hashes, Student-t tail.
* ``operators`` -- reusable DataFrame operators: statistics, ranks, splits, features, metrics.
* ``ml``        -- least squares, penalised regression, classifiers, run tracking.
* ``plans``     -- the named jobs over the project's tables.
* ``streaming`` -- incremental ingest and running aggregates with Structured Streaming.
"""

__version__ = "0.1.0"
