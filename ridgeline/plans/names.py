"""Baby names: the list of years offered as a report parameter, the rows of
the year chosen at run time, and the rank of every name in every year.

Input: ``baby_names.parquet`` in a data folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridgeline.sources.files import read_dataset

NAMES = "baby_names"
DEFAULT_YEAR = "2014"


def read_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw baby-name counts."""
    return read_dataset(spark, data_dir, NAMES)


def baby_name_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct years as text, ascending: the choices for the year parameter."""
    years = read_names(spark, data_dir).select("year").distinct().orderBy("year")
    return years.select(F.col("year").cast("string").alias("year"))


BABY_NAME_YEARS_SQL = "SELECT DISTINCT CAST(year AS VARCHAR) AS year FROM baby_names ORDER BY 1"


def parse_year(value: str) -> int:
    """A year parameter given as text: spaces trimmed, must be a whole number."""
    text = str(value).strip()
    if not text.lstrip("+-").isdigit():
        raise ValueError(f"year parameter {value!r} is not a number")
    return int(text)


def baby_names_for_year(spark: SparkSession, data_dir: str, year: str = DEFAULT_YEAR) -> DataFrame:
    """Every row of the chosen year, repeats kept.

    The value is bound as a SQL parameter (never spliced into the text) and
    the filter is pushed down to the Parquet scan.
    """
    names = read_names(spark, data_dir)
    return spark.sql("SELECT year, first_name, county, sex, name_count FROM {names} "
                     "WHERE year = :year", args={"year": parse_year(year)}, names=names)


def baby_names_for_year_sql(year: str = DEFAULT_YEAR) -> str:
    return (f"SELECT year, first_name, county, sex, name_count FROM baby_names "
            f"WHERE year = {parse_year(year)}")


BABY_NAMES_FOR_YEAR_SQL = baby_names_for_year_sql()


# -------------------------------------------------------------------- rankings

def rank_names(names: DataFrame) -> DataFrame:
    """Births, share, rank and change of rank of every name, by year and sex.

    Names with equal births share a rank. Ranks come from the number of names for each
    number of births, of which there are few however many names there are.
    """
    name = F.upper(F.regexp_replace("first_name", r"^\s+|\s+$", ""))
    births = names.groupBy("year", "sex", name.alias("name")).agg(F.sum("name_count").alias("births"))
    group = Window.partitionBy("year", "sex")
    more = group.orderBy(F.desc("births")).rowsBetween(Window.unboundedPreceding, -1)
    ranks = births.groupBy("year", "sex", "births").agg(F.count("*").alias("n")).select(
        "year", "sex", "births", (1 + F.coalesce(F.sum("n").over(more), F.lit(0))).cast("int").alias("rank"),
        F.sum(F.col("n") * F.col("births")).over(group).alias("total"))
    earlier = Window.partitionBy("sex", "name").orderBy("year")
    previous = F.when(F.lag("year").over(earlier) == F.col("year") - 1, F.lag("rank").over(earlier))
    return (births.join(ranks, ["year", "sex", "births"]).withColumn("previous_rank", previous)
            .select("year", "sex", "name", "births", (F.col("births") / F.col("total")).alias("share"), "rank",
                    "previous_rank", (F.col("previous_rank") - F.col("rank")).alias("rank_change")))


def baby_name_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranks of all names over all counties, with each name's move since the year before."""
    return rank_names(read_names(spark, data_dir))


BABY_NAME_RANKINGS_SQL = r"""
WITH births AS (
  SELECT year, sex, upper(regexp_replace(first_name, '^\s+|\s+$', '', 'g')) AS name,
         CAST(sum(name_count) AS BIGINT) AS births
  FROM baby_names GROUP BY ALL),
ranked AS (SELECT *, births / sum(births) OVER (PARTITION BY year, sex) AS share,
                  CAST(rank() OVER (PARTITION BY year, sex ORDER BY births DESC) AS INTEGER) AS rank FROM births)
SELECT r.year, r.sex, r.name, r.births, r.share, r.rank, p.rank AS previous_rank, p.rank - r.rank AS rank_change
FROM ranked r LEFT JOIN ranked p ON p.year = r.year - 1 AND p.sex = r.sex AND p.name = r.name"""
