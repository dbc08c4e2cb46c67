"""Named jobs over the project's tables. Each job takes the SparkSession and the
folder holding the tables (``<folder>/<table>.parquet``), plus job parameters,
and returns a DataFrame."""
