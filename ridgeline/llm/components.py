"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridgeline.llm.frames import discard, stored


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the least node it can reach) of every linked node.

    ``links`` has the columns ``a`` and ``b``; direction, repeats and loops don't
    matter. In turn every node hands its least neighbour to its larger and to its
    smaller neighbours (Kiveris et al., 2014), until the links form stars. The
    number of links never grows, and a hub's neighbours need not meet in one task.
    """
    links = stored(links.where("a != b").select(F.greatest("a", "b").alias("a"),
                                                F.least("a", "b").alias("b")).distinct(), "links")
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = (both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .distinct())
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = (large.join(least, "a").select("b", "m").where("b != m")
                 .union(least.select("a", "m")).toDF("a", "b").distinct())
        new = stored(small, "links")
        # Once a round changes nothing, every node hangs on the least one of its component.
        done = new.count() == links.count() and not new.exceptAll(links).take(1)
        discard(links)
        if done:
            return new.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                new.select("b", "b").distinct())
        links = new
