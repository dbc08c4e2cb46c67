"""Approximate nearest neighbours by NN-descent and greedy graph search.

The graph links every vector with its nearest known others, by inner product. It
starts from comparisons within overlapping cells of bounded size. Then, round by
round, vectors that have a neighbour in common are compared, as a neighbour's
neighbour is likely a neighbour too. A query walks this graph from its own place,
always on to the neighbours of the best vectors seen so far.

Equal vectors are one node of the graph, however many there are.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridgeline.llm.frames import stored
from ridgeline.sources.files import read_dataset

CELL_ROWS, MOST_CELLS, MOST_CELL_ROWS = 1024, 2048, 8192
LISTS = "id long, near array<long>, score array<float>"


@dataclass(frozen=True)
class Graph:
    nodes: DataFrame    # id, vector
    members: DataFrame  # id, vec_id
    links: DataFrame    # id, near, score: best first


def _matrix(column, kind=np.float32) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(kind).reshape(len(column), -1)


def _top(near: np.ndarray, score: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` best of a list of candidates that can name one more than once."""
    near, first = np.unique(near, return_index=True)
    score = score[first]
    best = np.lexsort((near, -score))[:k]
    return near[best], score[best]


def _merged(lists: DataFrame, k: int) -> DataFrame:
    """One list of the ``k`` best for each node, from several (as many as rounds or cells)."""
    def merge(batches):
        for batch in batches:
            out = [_top(n.values.flatten().to_numpy(), s.values.flatten().to_numpy(), k)
                   for n, s in zip(batch.column(1), batch.column(2))]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([n for n, _ in out], pa.list_(pa.int64())),
                 pa.array([s for _, s in out], pa.list_(pa.float32()))], names=["id", "near", "score"])

    together = lists.groupBy("id").agg(F.collect_list(F.struct("near", "score")).alias("x"))
    return together.select("id", "x.near", "x.score").mapInArrow(merge, LISTS)


def _divided(placed: DataFrame) -> DataFrame:
    """Divide cells with too many rows for one task until there are none.

    Some rows of such a cell become centres, and each row goes to the two nearest, so
    close vectors stay together. Parts of a cell are placed in tasks of their own.
    """
    small, level = None, 0
    while True:
        placed, level = stored(placed, "cells"), level + 1
        full = stored(placed.groupBy("cell").agg(F.count("*").alias("n"))
                      .where(F.col("n") > MOST_CELL_ROWS), "full-cells")
        rest = placed.join(full, "cell", "left_anti")
        small = rest if small is None else small.union(rest)
        if full.isEmpty():
            return small
        crowded = placed.join(full, "cell").withColumn(
            "parts", F.ceil(F.col("n") / MOST_CELL_ROWS).cast("int"))
        share = F.least(F.lit(1 / CELL_ROWS), MOST_CELLS / F.col("n"))
        chosen = F.pmod(F.xxhash64("id", "cell", F.lit(level)), F.lit(1 << 40)) < share * (1 << 40)
        centres = crowded.where(chosen).select(
            "cell", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), "id", "vector"
        ).toDF("cell", "part", "id", "vector")
        rows = crowded.select("cell", F.pmod(F.xxhash64("id"), F.col("parts")).cast("int").alias("part"),
                              "id", "vector")
        placed = (rows.groupBy("cell", "part").cogroup(centres.groupBy("cell", "part"))
                  .applyInPandas(_nearest_centres, "cell long, centre long, id long, vector array<float>")
                  .select(F.xxhash64("cell", "centre").alias("cell"), "id", "vector"))


def _nearest_centres(rows: pd.DataFrame, centres: pd.DataFrame) -> pd.DataFrame:
    """Each row with its two nearest centres; with one, if there are fewer than four."""
    if rows.empty or centres.empty:
        return rows.assign(centre=0)[["cell", "centre", "id", "vector"]]
    centres = centres.sort_values("id")
    c = np.stack(centres["vector"]).astype(float)
    # Distances from a point nearby keep their precision where vectors differ little.
    x, c = np.stack(rows["vector"]).astype(float) - c[0], c - c[0]
    each = 2 if len(c) >= 4 else 1
    near = np.argpartition((c * c).sum(1) - 2 * (x @ c.T), each - 1, 1)[:, :each]
    found = rows.loc[rows.index.repeat(each), ["cell", "id", "vector"]]
    return found.assign(centre=centres["id"].to_numpy()[near.ravel()])[["cell", "centre", "id", "vector"]]


def _cells(nodes: DataFrame, cells_each: int, k: int) -> DataFrame:
    """Best neighbours of each node within the cells around its nearest centres."""
    n = nodes.count()
    centres = nodes.orderBy(F.xxhash64("id"), "id").limit(
        max(1, min(n // CELL_ROWS, MOST_CELLS))).toPandas()["vector"]
    if not len(centres):
        return nodes.sparkSession.createDataFrame([], LISTS)
    points = np.stack(centres).astype(np.float32)
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    each = min(cells_each, len(points))

    def place(batches):
        for batch in batches:
            near = np.argpartition(-(_matrix(batch.column(1)) @ points.T), each - 1, 1)[:, :each]
            rows = np.repeat(np.arange(len(batch)), each)
            yield pa.RecordBatch.from_arrays(
                [pa.array(near.ravel().astype(np.int64)), *(c.take(pa.array(rows)) for c in batch.columns)],
                names=["cell", "id", "vector"])

    placed = _divided(nodes.mapInArrow(place, "cell long, id long, vector array<float>"))

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        ids, vectors = rows["id"].to_numpy(), np.stack(rows["vector"]).astype(np.float32)
        take, near, score = min(k, len(ids) - 1), [], []
        for at in range(0, len(ids) if take else 0, 512):
            s = vectors[at:at + 512] @ vectors.T
            s[np.arange(len(s)), at + np.arange(len(s))] = -np.inf
            best = np.argpartition(-s, take - 1, 1)[:, :take]
            near += list(ids[best])
            score += list(np.take_along_axis(s, best, 1))
        return pd.DataFrame({"id": ids[:len(near)], "near": pd.Series(near, dtype=object),
                             "score": pd.Series(score, dtype=object)})

    return placed.groupBy("cell").applyInPandas(compare, LISTS)


def _common_neighbours(nodes: DataFrame, links: DataFrame, k: int, most: int = 32) -> DataFrame:
    """Compare the nodes that share a neighbour; the pairs better than what they have.

    Of the nodes with the same neighbour, the ``most`` nearest to it are compared. The
    others meet through the rest of their neighbours, or not at all: the graph is approximate.
    """
    sent = (links.join(nodes, "id").select(
        "id", "vector", F.element_at("score", -1).alias("least"),
        F.posexplode(F.arrays_zip("near", "score")).alias("rank", "x"))
        .select(F.col("x.near").alias("via"), F.col("x.score").alias("s"), "id", "vector", "least"))
    order = Window.partitionBy("via").orderBy(F.desc("s"), "id")
    meet = (sent.withColumn("place", F.row_number().over(order)).where(F.col("place") <= most)
            .groupBy("via").agg(F.collect_list(F.struct("id", "vector", "least")).alias("x"))
            .where(F.size("x") > 1).select("x.id", "x.vector", "x.least"))

    def compare(batches):
        for batch in batches:
            out = []
            for ids, vectors, least in zip(*batch.columns):
                ids, least = ids.values.to_numpy(), least.values.to_numpy()
                v = _matrix(vectors.values)
                s = v @ v.T
                np.fill_diagonal(s, -np.inf)
                for i in np.flatnonzero((s > least[:, None]).any(1)):
                    better = s[i] > least[i]
                    out.append((ids[i], ids[better], s[i][better]))
            yield pa.RecordBatch.from_arrays(
                [pa.array([x[0] for x in out], pa.int64()),
                 pa.array([x[1] for x in out], pa.list_(pa.int64())),
                 pa.array([x[2] for x in out], pa.list_(pa.float32()))], names=["id", "near", "score"])

    return meet.mapInArrow(compare, LISTS)


def build_graph(rows: DataFrame, k: int = 30, cells_each: int = 8, rounds: int = 1) -> Graph:
    """Index all rows of ``vec_id`` (unique) and ``embedding``.

    Vectors that are null, all zero, or hold null or non-finite components take no
    part. All others need the same number of components.
    """
    v = F.col("embedding")
    valid = (F.size(v) > 0) & ~F.exists(v, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))) \
        & F.exists(v, lambda x: x != 0)
    rows = rows.where(v.isNotNull()).where(valid).select(
        F.col("vec_id").cast("long").alias("vec_id"), v.cast("array<float>").alias("vector"),
        F.xxhash64(v).alias("one"), F.xxhash64(F.lit(1), v).alias("two"))
    found = stored(rows.groupBy("one", "two").agg(
        F.min("vec_id").alias("id"), F.min_by("vector", "vec_id").alias("vector")), "vectors")
    nodes = found.select("id", "vector")
    members = stored(rows.select("vec_id", "one", "two").join(found.select("id", "one", "two"),
                                                             ["one", "two"]).select("id", "vec_id"), "members")
    links = stored(_merged(_cells(nodes, cells_each, k), k), "graph")
    for _ in range(rounds):
        links = stored(_merged(links.union(_common_neighbours(nodes, links, k)), k), "graph")
    return Graph(nodes, members, links)


def search_graph(graph: Graph, wanted: DataFrame, width: int = 40, expand: int = 10,
                 rounds: int = 2) -> DataFrame:
    """The ``width`` best nodes found for each node in ``wanted`` (``id``): id, near, score.

    Each round goes on to the neighbours of the ``expand`` best nodes so far.
    """
    start = graph.nodes.join(wanted, "id")
    best = graph.links.join(wanted, "id", "right").select(
        "id", F.coalesce("near", F.array().cast("array<long>")).alias("near"),
        F.coalesce("score", F.array().cast("array<float>")).alias("score"))
    for _ in range(rounds):
        step = best.select("id", F.explode(F.slice("near", 1, expand)).alias("via"))
        links = graph.links.select(F.col("id").alias("via"), F.col("near").alias("on"))
        reached = (step.join(links, "via").select("id", F.explode("on").alias("to")).distinct()
                   .where("id != to").join(graph.nodes.select(
                       F.col("id").alias("to"), F.col("vector").alias("v")), "to")
                   .groupBy("id").agg(F.collect_list(F.struct("to", "v")).alias("x")))

        def score(batches):
            for batch in batches:
                out = [(_matrix(v.values) @ q.values.to_numpy()).astype(np.float32)
                       for q, v in zip(batch.column(1), batch.column(3))]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), batch.column(2), pa.array(out, pa.list_(pa.float32()))],
                    names=["id", "near", "score"])

        scored = reached.join(start, "id").select("id", "vector", "x.to", "x.v").mapInArrow(score, LISTS)
        best = stored(_merged(best.union(scored), width), "search")
    return best


def nearest(graph: Graph, queries: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` nearest found for each ``vec_id`` in ``queries``: query_id, rank, vec_id, score.

    Nearness is the inner product in double precision; ties go to the smaller
    vec_id. A query isn't its own neighbour, but its copies are.
    """
    asked = graph.members.join(queries.select("vec_id").distinct(), "vec_id")
    found = search_graph(graph, asked.select("id").distinct(), 2 * k)
    near = found.select("id", F.explode("near").alias("to")).union(found.select("id", "id"))
    first = Window.partitionBy("id").orderBy("vec_id")
    # Of equal vectors only the first k, and one more in place of the query, can matter.
    copies = (graph.members.withColumn("n", F.row_number().over(first)).where(F.col("n") <= k + 1)
              .select(F.col("id").alias("to"), "vec_id"))
    a = graph.nodes.select("id", F.col("vector").alias("a"))
    b = graph.nodes.select(F.col("id").alias("to"), F.col("vector").alias("b"))
    product = F.aggregate(F.zip_with("a", "b", lambda x, y: x.cast("double") * y.cast("double")),
                          F.lit(0.0), lambda s, x: s + x)
    scored = near.join(a, "id").join(b, "to").select("id", "to", product.alias("score"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (asked.select("id", F.col("vec_id").alias("query_id")).join(scored, "id").join(copies, "to")
            .where("vec_id != query_id").withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector, among all."""
    rows = read_dataset(spark, data_dir, "embeddings")
    return nearest(build_graph(rows), rows.where(F.col("vec_id") % 20 == 0))
