"""Rental listings: export as headed CSV and define a catalog table over the
export with column types inferred from the text; compare prices within a neighbourhood.

Input: ``rental_listings.parquet`` in a data folder.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.functions.parse import lenient_double
from ridgeline.operators.ranking import join_null_safe, weighted_quantiles, weighted_ranks
from ridgeline.session import fresh_path
from ridgeline.sinks.tables import register_csv_table, write_csv
from ridgeline.sources.files import read_dataset

RENTALS = "rental_listings"


def rental_listings_table(spark: SparkSession, data_dir: str, table: str = "rental_listings_csv",
                          path: str | None = None) -> DataFrame:
    """Export listings as headed CSV, register a CSV table with inferred types, read it back.

    Fields holding commas, quotes or line breaks are quoted, and the table
    reads multi-line records, so long descriptions come back whole.
    """
    path = path or fresh_path(spark, "rentals-csv")
    write_csv(read_dataset(spark, data_dir, RENTALS), path, header=True)
    return register_csv_table(spark, table, path, header=True, infer_schema=True)


RENTAL_LISTINGS_TABLE_SQL = """
SELECT id, name, description, host_id, neighbourhood, room_type, accommodates, bedrooms, price,
       minimum_nights, number_of_reviews, review_scores_rating, CAST(last_review AS DATE) AS last_review
FROM rental_listings"""


# ------------------------------------------------------------- price comparison

#: Listings whose owner hasn't set a price yet carry this one.
PLACEHOLDER_PRICE = 9_999.0


def nightly_price(text: Column) -> Column:
    """A price such as '$1,250.00' as a number; NULL if it is none above 0 or the placeholder."""
    price = lenient_double(F.regexp_replace(text, r"[$,\s]", ""))
    return F.when((price > 0) & (price != PLACEHOLDER_PRICE), price)


def compare_prices(listings: DataFrame) -> DataFrame:
    """Each listing's price beside those of its peers.

    Peers are the priced listings of the same neighbourhood and room type for as many
    guests, one more or one less. A listing counts in the three groups around its number
    of guests, so groups are ranked once and no two listings are ever paired.
    """
    group = ["neighbourhood", "room_type", "accommodates"]
    rows = listings.select("id", *group, nightly_price(F.col("price")).alias("nightly_price"))
    counts = rows.where("nightly_price IS NOT NULL").groupBy(*group, "nightly_price").agg(F.count("*").alias("n"))
    around = F.explode(F.array(*[F.col("accommodates") + k for k in (-1, 0, 1)]))
    peers = (counts.select("neighbourhood", "room_type", around.alias("accommodates"), "nightly_price", "n")
             .groupBy(*group, "nightly_price").agg(F.sum("n").alias("n")))
    medians = weighted_quantiles(peers, group, "nightly_price", "n", {"median_price": 0.5}).withColumnRenamed("n", "n_peers")
    cheaper = weighted_ranks(peers, group, "nightly_price", "n").select(*group, "nightly_price", "rank_before")
    compared = join_null_safe(join_null_safe(rows, medians, group, "left"), cheaper, [*group, "nightly_price"], "left")
    return compared.select(
        "id", *group, "nightly_price", F.coalesce("n_peers", F.lit(0)).alias("n_peers"), "median_price",
        (F.col("nightly_price") / F.col("median_price")).alias("price_ratio"),
        (F.col("rank_before") / F.col("n_peers")).alias("cheaper_share"))


def rental_price_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rental's price compared with similar ones in its neighbourhood."""
    return compare_prices(read_dataset(spark, data_dir, RENTALS))


RENTAL_PRICE_COMPARISON_SQL = r"""
WITH parsed AS (
  SELECT id, neighbourhood, room_type, accommodates,
         TRY_CAST(regexp_replace(price, '[$,\s]', '', 'g') AS DOUBLE) AS p FROM rental_listings),
priced AS (SELECT * EXCLUDE p, CASE WHEN p > 0 AND p <> 9999 THEN p END AS nightly_price FROM parsed)
SELECT a.id, a.neighbourhood, a.room_type, a.accommodates, a.nightly_price, count(b.id) AS n_peers,
       quantile_cont(b.nightly_price, 0.5) AS median_price,
       a.nightly_price / quantile_cont(b.nightly_price, 0.5) AS price_ratio,
       CASE WHEN a.nightly_price IS NOT NULL
            THEN count(*) FILTER (b.nightly_price < a.nightly_price) / count(b.id) END AS cheaper_share
FROM priced a LEFT JOIN priced b ON b.nightly_price IS NOT NULL AND a.neighbourhood IS NOT DISTINCT FROM b.neighbourhood
  AND a.room_type IS NOT DISTINCT FROM b.room_type AND abs(a.accommodates - b.accommodates) <= 1
GROUP BY a.id, a.neighbourhood, a.room_type, a.accommodates, a.nightly_price"""
