"""House listings: unit normalisation, scaling, median imputation, a repeatable
split, CSV export, and an elastic-net price model with tracked runs and a
versioned, reloadable model.

Input: ``housing_listings.parquet`` in a data folder (one row per listing).
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType

from ridgeline.functions.rows import apply_rows
from ridgeline.ml import linear, tracking
from ridgeline.operators import evaluation, features, splits
from ridgeline.session import fresh_path
from ridgeline.sinks.tables import write_csv as write_csv_files
from ridgeline.sources.files import NO_VALUE, pandas_query, read_dataset

LISTINGS = "housing_listings"
# Square feet per acre.
ACRE_SQFT = 43_560.0
MODEL_FEATURES = ["beds", "baths", "size", "lot_size"]
TARGET = "price"
SPLIT_WEIGHTS = (0.7, 0.3)
SPLIT_SEED = 42
MODEL_NAME = "house_price"
# Parameter triples (elastic_net_param, reg_param, max_iter) of the default runs.
DEFAULT_RUNS = [(0.0, 0.1, 100), (0.5, 0.1, 100)]


def read_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw house listings."""
    return read_dataset(spark, data_dir, LISTINGS)


def clean_listings(listings: DataFrame, acre_factor: float = ACRE_SQFT) -> DataFrame:
    """Drop missing or non-positive lot sizes; lot sizes in whole square feet."""
    factor = features.unit_factor(F.col("lot_size_units"), {"acre": acre_factor})
    return (listings.where(F.col("lot_size").isNotNull() & (F.col("lot_size") > 0))
            .select("listing_id", "beds", "baths", "size",
                    (F.col("lot_size") * factor).try_cast("int").alias("lot_size"),
                    F.lit("sqft").alias("lot_size_units"), "price"))


def normalize_units(spark: SparkSession, data_dir: str,
                    acre_factor: float = ACRE_SQFT) -> DataFrame:
    """Listings cleaned for modelling, every lot size in whole square feet."""
    return clean_listings(read_listings(spark, data_dir), acre_factor)


NORMALIZE_UNITS_SQL = """
SELECT listing_id, beds, baths, size,
       TRY_CAST(trunc(lot_size * CASE WHEN lot_size_units = 'acre' THEN 43560.0 ELSE 1.0 END) AS INTEGER) AS lot_size,
       'sqft' AS lot_size_units, price
FROM housing_listings WHERE lot_size IS NOT NULL AND lot_size > 0"""


def min_max_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned features rescaled to [0, 1] with bounds over all cleaned listings."""
    scaled = features.min_max_scale(normalize_units(spark, data_dir), MODEL_FEATURES)
    return scaled.select("listing_id", *[f"{c}_scaled" for c in MODEL_FEATURES], "price")


def _scaled_sql(c: str) -> str:
    return (f"CASE WHEN {c} IS NULL THEN NULL WHEN max({c}) OVER () = min({c}) OVER () THEN 0.5 "
            f"ELSE ({c} - min({c}) OVER ()) / (max({c}) OVER () - min({c}) OVER ()) END "
            f"AS {c}_scaled")


MIN_MAX_SCALE_SQL = ("WITH clean AS (" + NORMALIZE_UNITS_SQL + ")\nSELECT listing_id, "
                     + ", ".join(_scaled_sql(c) for c in MODEL_FEATURES) + ", price FROM clean")


def impute_median(spark: SparkSession, data_dir: str, acre_factor: float = ACRE_SQFT) -> DataFrame:
    """Lot sizes in square feet with missing ones filled by the exact median."""
    listings = read_listings(spark, data_dir)
    factor = features.unit_factor(F.col("lot_size_units"), {"acre": acre_factor})
    sqft = listings.select("listing_id", (F.col("lot_size") * factor).alias("lot_sqft"))
    return features.impute_with_median(sqft, "lot_sqft", "lot_size_sqft", "imputed").select(
        "listing_id", "lot_size_sqft", "imputed")


IMPUTE_MEDIAN_SQL = """
WITH s AS (SELECT listing_id,
                  lot_size * CASE WHEN lot_size_units = 'acre' THEN 43560.0 ELSE 1.0 END AS lot_sqft
           FROM housing_listings)
SELECT listing_id, coalesce(lot_sqft, (SELECT quantile_cont(lot_sqft, 0.5) FROM s)) AS lot_size_sqft,
       lot_sqft IS NULL AS imputed
FROM s"""


def split_listings(df: DataFrame, weights: Sequence[float] = SPLIT_WEIGHTS,
                   seed: int = SPLIT_SEED) -> DataFrame:
    """Listings labelled train/test by the seeded weighted split."""
    return splits.weighted_split(df, ["listing_id"], weights, seed)


def split_weighted(spark: SparkSession, data_dir: str, weights: Sequence[float] = SPLIT_WEIGHTS,
                   seed: int = SPLIT_SEED) -> DataFrame:
    """Each listing to train or test independently, about 70/30, by a seeded hash of its id."""
    return split_listings(read_listings(spark, data_dir), weights, seed).select(
        "listing_id", "split")


SPLIT_WEIGHTED_SQL = """
SELECT listing_id,
       CASE WHEN ('0x' || substr(md5('42:' || CAST(listing_id AS VARCHAR)), 1, 15))::BIGINT
                 / 1152921504606846976.0 < 0.7 THEN 'train' ELSE 'test' END AS split
FROM housing_listings"""


def write_csv(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Export listings as headerless CSV (replacing an earlier export) and read them back."""
    listings = read_listings(spark, data_dir)
    path = path or fresh_path(spark, "housing-csv")
    write_csv_files(listings, path, header=False, mode="overwrite")
    return spark.read.schema(listings.schema).csv(path, header=False, escape='"', nullValue=NO_VALUE)


WRITE_CSV_SQL = """
SELECT listing_id, beds, baths, size, size_units, lot_size, lot_size_units, zip_code, price
FROM housing_listings"""


# ------------------------------------------------------------ price model

def model_frame(spark: SparkSession, data_dir: str, seed: int = SPLIT_SEED) -> DataFrame:
    """Cleaned listings with complete features, labelled train/test."""
    clean = normalize_units(spark, data_dir)
    for c in MODEL_FEATURES:
        clean = clean.where(F.col(c).isNotNull())
    return split_listings(clean, SPLIT_WEIGHTS, seed)


def train_price_model(frame: DataFrame, elastic_net_param: float, reg_param: float,
                      max_iter: int):
    train = frame.where(F.col("split") == "train")
    return linear.fit_scaled_elastic_net(train, TARGET, MODEL_FEATURES, elastic_net_param,
                                         reg_param, max_iter)


def evaluate_price_model(model, frame: DataFrame) -> dict:
    test = frame.where(F.col("split") == "test")
    errs = evaluation.regression_errors(model.transform(test), TARGET, "prediction").first()
    sizes = frame.groupBy().agg(F.count_if(F.col("split") == "train").alias("tr"),
                                F.count_if(F.col("split") == "test").alias("te")).first()
    return {"n_train": int(sizes["tr"]), "n_test": int(sizes["te"]), "rmse": errs["rmse"],
            "mae": errs["mae"], "r2": errs["r2"]}


RESULT_SCHEMA = ("elastic_net_param double, reg_param double, max_iter int, n_train bigint, "
                 "n_test bigint, rmse double, mae double, r2 double")


def run_price_model(spark: SparkSession, data_dir: str, elastic_net_param: float,
                    reg_param: float, max_iter: int, runs_path: str, registry: str,
                    frame: DataFrame | None = None) -> dict:
    """Fit on train rows (scaling fitted on train only), score on test, save and record."""
    frame = frame if frame is not None else model_frame(spark, data_dir)
    model = train_price_model(frame, elastic_net_param, reg_param, max_iter)
    result = evaluate_price_model(model, frame)
    _version, model_path = tracking.save_model_version(model, registry, MODEL_NAME)
    params = {"elastic_net_param": elastic_net_param, "reg_param": reg_param,
              "max_iter": max_iter}
    metrics = {k: result[k] for k in ("rmse", "mae", "r2")}
    run_id = tracking.record_run(spark, runs_path, params, metrics,
                                 tracking.schema_text(frame, MODEL_FEATURES), model_path)
    return {**params, **result, "run_id": run_id, "model_path": model_path, "model": model}


def housing_price_model(spark: SparkSession, data_dir: str, elastic_net_param: float = 0.0,
                        reg_param: float = 0.1, max_iter: int = 100,
                        workspace: str | None = None) -> DataFrame:
    """Train and test one elastic-net price model; record the run and save the model."""
    base = workspace or fresh_path(spark, "housing-model")
    frame = model_frame(spark, data_dir).cache()
    try:
        r = run_price_model(spark, data_dir, elastic_net_param, reg_param, max_iter,
                            f"{base}/runs", f"{base}/models", frame)
    finally:
        frame.unpersist()
    row = (float(elastic_net_param), float(reg_param), int(max_iter), r["n_train"], r["n_test"],
           r["rmse"], r["mae"], r["r2"])
    return spark.createDataFrame([row], RESULT_SCHEMA)


def training_runs(spark: SparkSession, data_dir: str,
                  runs: Sequence[tuple[float, float, int]] = tuple(DEFAULT_RUNS),
                  workspace: str | None = None) -> DataFrame:
    """Fit one model per parameter triple and return the runs table, one row per fit."""
    base = workspace or fresh_path(spark, "housing-runs")
    frame = model_frame(spark, data_dir).cache()
    try:
        for alpha, lam, iters in runs:
            run_price_model(spark, data_dir, alpha, lam, iters, f"{base}/runs",
                            f"{base}/models", frame)
    finally:
        frame.unpersist()
    return tracking.read_runs(spark, f"{base}/runs")


def score_saved_model(spark: SparkSession, data_dir: str, workspace: str | None = None,
                      run: tuple[float, float, int] = DEFAULT_RUNS[0]) -> DataFrame:
    """Save the price model as version 1, reload that version, and score listings with it."""
    base = workspace or fresh_path(spark, "housing-registry")
    frame = model_frame(spark, data_dir).cache()
    try:
        model = train_price_model(frame, *run)
    finally:
        frame.unpersist()
    version, _path = tracking.save_model_version(model, f"{base}/models", MODEL_NAME)
    reloaded = tracking.load_model_version(f"{base}/models", MODEL_NAME, version)
    return reloaded.transform(frame).select("listing_id", "prediction")


def score_model_versions(spark: SparkSession, data_dir: str,
                         runs: Sequence[tuple[float, float, int]] = tuple(DEFAULT_RUNS),
                         workspace: str | None = None) -> DataFrame:
    """Save one price model per parameter triple as successive versions, reload
    versions 1 and 2 and score the listings with both, side by side.

    Version 1's predictions equal the first in-memory model's: saving a later
    version leaves earlier ones untouched.
    """
    if len(runs) < 2:
        raise ValueError("two parameter triples are needed for two versions")
    base = workspace or fresh_path(spark, "housing-versions")
    frame = model_frame(spark, data_dir)
    for run in runs[:2]:
        tracking.save_model_version(train_price_model(frame, *run), f"{base}/models", MODEL_NAME)
    first = tracking.load_model_version(f"{base}/models", MODEL_NAME, 1).transform(frame)
    second = tracking.load_model_version(f"{base}/models", MODEL_NAME, 2).transform(frame)
    return first.select("listing_id", F.col("prediction").alias("prediction_v1")).join(
        second.select("listing_id", F.col("prediction").alias("prediction_v2")), "listing_id")


# ------------------------------------------------------- an analyst's own logic

def lot_in_square_feet(row: dict) -> float | None:
    """The lot size of one listing in square feet."""
    if row["lot_size"] is None:
        return None
    return row["lot_size"] * (ACRE_SQFT if row["lot_size_units"] == "acre" else 1.0)


def lot_sizes_by_row(spark: SparkSession, data_dir: str,
                     fn: Callable[[dict], object] = lot_in_square_feet, column: str = "lot_sqft",
                     kind: DataType = DoubleType()) -> DataFrame:
    """All listings with a column more, which a Python function computes from each whole row."""
    listings = read_listings(spark, data_dir)
    return listings.withColumn(column, apply_rows(fn, listings.columns, kind))


LOT_SIZES_SQL = f"""
SELECT *, CASE WHEN lot_size_units = 'acre' THEN lot_size * {ACRE_SQFT} ELSE lot_size END AS lot_sqft
FROM housing_listings"""


def postal_code_prices(spark: SparkSession, data_dir: str, least: int = 5) -> DataFrame:
    """Mean size, price and price per square foot of the postal codes with enough listings.

    An SQL query picks the rows, then the pandas API on Spark goes on with them as with
    a local data frame; the rows stay distributed, and a Spark table comes back.
    """
    homes = pandas_query(spark, "SELECT zip_code, size, price FROM {homes} WHERE size > 0",
                         homes=read_listings(spark, data_dir))
    homes["per_sqft"] = homes["price"] / homes["size"]
    groups = homes.groupby("zip_code")
    found = groups.mean()
    found["listings"] = groups["price"].count()
    return found[found["listings"] >= least].reset_index().to_spark().select(
        "zip_code", F.col("listings").cast("long").alias("listings"), "size", "price", "per_sqft")


POSTAL_CODE_PRICES_SQL = """
SELECT zip_code, count(price) AS listings, avg(size) AS size, avg(price) AS price, avg(price / size) AS per_sqft
FROM housing_listings WHERE size > 0 GROUP BY zip_code HAVING count(price) >= 5"""
