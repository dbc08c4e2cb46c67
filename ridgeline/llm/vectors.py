"""Near-duplicate vectors by cross-polytope hashing, with every link checked exactly.

A vector is turned by random signs and fast Hadamard transforms. Its hash is the axis it
then lies closest to, so near vectors often share it. Two hashes name a bucket, and the
next best axes name further ones (multiprobe). Vectors that meet in a bucket are compared
by cosine. A pair can meet in several buckets; only the first of these counts it. Tasks
give back numbers of links and one link from each vector to its group, never all pairs.

Equal vectors are compared as one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.llm.components import components
from ridgeline.llm.frames import stored
from ridgeline.sources.files import read_dataset

#: Rows of a bucket that one task compares with as many others. Larger buckets are dealt
#: into parts of about this size, and every two parts meet in a task.
PART_ROWS = 2048
#: Components of vectors turned together, which bounds the working arrays.
TOGETHER = 1 << 20


def hadamard(x: np.ndarray) -> np.ndarray:
    """The fast Walsh-Hadamard transform of each row; their length is a power of two."""
    width = 1
    while width < x.shape[1]:
        pairs = x.reshape(len(x), -1, 2, width)
        x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], 2).reshape(x.shape)
        width *= 2
    return x


def bucket_keys(vectors: np.ndarray, tables: int, probes: int) -> np.ndarray:
    """The buckets of each vector: ``probes`` (or all there are) in each of ``tables`` tables."""
    n, size = vectors.shape
    full = 1 << max(size - 1, 0).bit_length()
    x = np.zeros((n, full))
    x[:, :size] = vectors / np.abs(vectors).max(1, keepdims=True)
    coin = np.random.default_rng(3)
    near = min(3, full)
    out = []
    for table in range(tables):
        codes, losses = [], []
        for _ in range(2):
            turned = x
            for signs in coin.choice([-1.0, 1.0], (3, full)):
                turned = hadamard(turned * signs) / np.sqrt(full)
            far = np.abs(turned)
            best = np.argsort(-far, 1, kind="stable")[:, :near]
            far = np.take_along_axis(far, best, 1)
            codes.append(2 * best + (np.take_along_axis(turned, best, 1) > 0))
            losses.append(far[:, :1] - far)
        both = (codes[0][:, :, None] * 2 * full + codes[1][:, None, :]).reshape(n, -1)
        loss = (losses[0][:, :, None] + losses[1][:, None, :]).reshape(n, -1)
        first = np.argsort(loss, 1, kind="stable")[:, :probes]
        out.append(table * 4 * full * full + np.take_along_axis(both, first, 1))
    return np.concatenate(out, 1)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _runs_of_rows(batches: Iterator[pa.RecordBatch], keys: int) -> Iterator[pa.Table]:
    """The rows of each group, from batches sorted by their first ``keys`` columns."""
    rest: list[pa.RecordBatch] = []
    for batch in batches:
        names = np.stack([c.to_numpy() for c in batch.columns[:keys]], 1)
        cuts = [0, *(np.flatnonzero((names[1:] != names[:-1]).any(1)) + 1).tolist(), len(names)]
        if rest and len(names) and all(a[-1] == b[0] for a, b in zip(rest[-1].columns[:keys], batch.columns)):
            rest.append(batch.slice(0, cuts[1]))
            cuts = cuts[1:]
        for a, b in zip(cuts, cuts[1:]):
            if rest:
                yield pa.Table.from_batches(rest)
            rest = [batch.slice(a, b - a)]
    if rest:
        yield pa.Table.from_batches(rest)


def _groups(links: np.ndarray) -> np.ndarray:
    """The first row that links lead to from each row of a symmetric matrix of links."""
    label = np.arange(len(links))
    while True:
        low = np.minimum(np.where(links, label, len(links)).min(1), label)
        low = low[low]
        if (low == label).all():
            return label
        label = low


def _new_links(bucket: int, parts: np.ndarray, keys: np.ndarray, vectors: np.ndarray,
               least: float) -> tuple[np.ndarray, np.ndarray]:
    """Rows with links that no earlier bucket has counted, and the matrix of these links."""
    units = vectors.astype(np.float64)
    units /= np.abs(units).max(1, keepdims=True)
    units /= np.sqrt((units * units).sum(1, keepdims=True))
    links = units @ units.T >= least
    np.fill_diagonal(links, False)
    if parts.min() != parts.max():
        links &= parts[:, None] != parts
    rows = np.flatnonzero(links.any(1))
    links = links[np.ix_(rows, rows)]
    earlier, place = keys[rows].ravel(), np.repeat(np.arange(len(rows)), keys.shape[1])
    order = np.argsort(earlier, kind="stable")
    order = order[:np.searchsorted(earlier, bucket, sorter=order)]
    earlier, place = earlier[order], place[order]
    cuts = np.flatnonzero(np.diff(earlier, prepend=-1, append=-1)) if len(earlier) else np.zeros(1, int)
    for a, b in zip(cuts[:-1], cuts[1:]):
        if b - a > 1:
            links[np.ix_(place[a:b], place[a:b])] = False
    return rows, links


def linked_vectors(rows: DataFrame, least: float = 0.9, tables: int = 8, probes: int = 3) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` of every row.

    Vectors (``embedding``) are linked if their cosine, in double precision, is at least
    ``least``. ``n_links`` counts the other rows linked with one directly,
    ``component_id`` is the smallest vec_id that links lead to, and ``kept`` says that
    this is the row's own. Vectors that are null, empty or all zero, or hold null or
    non-finite components, link with nothing; nor do vectors of different lengths. Rows
    that repeat a vec_id count singly. A row without a vec_id links with nothing, has no
    component and is kept.

    With the default tables and probes, a pair of 64 components right at a cosine of 0.9
    is missed about twice in 10,000 times, and nearer ones less often. The work on n
    different vectors that all link with each other grows with their pairs, in parts of
    bounded size, as their number of links is exact.
    """
    v = F.col("embedding")
    valid = F.col("vec_id").isNotNull() & (F.size(v) > 0) & F.exists(v, lambda x: x != 0) & ~F.exists(
        v, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = rows.select(F.col("vec_id").cast("long").alias("vec_id"), v.cast("array<double>").alias("embedding"))
    rows = rows.select("vec_id", F.when(valid, v).alias("vector"),
                       F.when(valid, F.xxhash64(v)).alias("one"), F.when(valid, F.xxhash64(F.lit(1), v)).alias("two"))
    kinds = stored(rows.where("vector IS NOT NULL").groupBy("one", "two").agg(
        F.min("vec_id").alias("id"), F.count("*").alias("n"), F.first("vector").alias("vector")), "vectors")

    def place(batches):
        for batch in batches:
            sizes = np.diff(batch.column(2).offsets.to_numpy())
            for size in np.unique(sizes):
                alike = batch.filter(pa.array(sizes == size))
                step = max(TOGETHER // int(size), 1)
                for a in range(0, len(alike), step):
                    part = alike.slice(a, step)
                    keys = bucket_keys(_matrix(part.column(2)), tables, probes)
                    lists = pa.ListArray.from_arrays(
                        pa.array(np.arange(len(part) + 1, dtype=np.int32) * keys.shape[1]), pa.array(keys.ravel()))
                    yield pa.RecordBatch.from_arrays([*part.columns, lists], names=["id", "n", "vector", "keys"])

    hashed = stored(kinds.select("id", "n", "vector").mapInArrow(
        place, "id long, n long, vector array<double>, keys array<long>"), "hashed")
    placed = hashed.select(F.size("vector").alias("size"), F.explode("keys").alias("bucket"), "*")
    crowded = placed.groupBy("size", "bucket").agg(F.ceil(F.count("*") / PART_ROWS).alias("parts"))
    crowded = stored(crowded.where("parts > 1"), "crowded")
    part = F.pmod(F.xxhash64("id", "bucket"), F.coalesce("parts", F.lit(1))).cast("int")
    # Each part meets itself and every other one.
    meetings = F.transform(F.sequence(F.lit(0), (F.coalesce("parts", F.lit(1)) - 1).cast("int")),
                           lambda other: F.struct(F.least(other, "part").alias("low"),
                                                  F.greatest(other, "part").alias("high")))
    group = ["size", "bucket", "low", "high"]
    together = (placed.join(crowded, ["size", "bucket"], "left").withColumn("part", part)
                .withColumn("meeting", F.explode(meetings))
                .select("size", "bucket", "meeting.low", "meeting.high", "part", "id", "n", "vector", "keys")
                .repartition(*group).sortWithinPartitions(*group))

    def compare(batches):
        for rows in _runs_of_rows(batches, 4):
            if len(rows) < 2:
                continue
            rows = rows.combine_chunks().to_batches()[0]
            _, bucket, low, high, parts, ids, n, vectors, keys = rows.columns
            parts = parts.to_numpy()
            if low[0] != high[0] and parts.min() == parts.max():
                continue
            linked, links = _new_links(bucket[0].as_py(), parts, _matrix(keys), _matrix(vectors), least)
            if links.any():
                ids, n = ids.to_numpy()[linked], n.to_numpy()[linked]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids), pa.array(links @ n), pa.array(ids[_groups(links)])], names=["id", "n", "other"])

    found = stored(together.mapInArrow(compare, "id long, n long, other long"), "links")
    groups = components(found.select(F.col("id").alias("a"), F.col("other").alias("b")))
    others = found.groupBy("id").agg(F.sum("n").alias("others"))
    kinds = (kinds.select("one", "two", "id", "n").join(others, "id", "left")
             .join(groups.withColumnRenamed("node", "id"), "id", "left")
             .select("one", "two", (F.col("n") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"),
                     F.coalesce("component", "id").alias("component_id")))
    return (rows.drop("vector").join(kinds, ["one", "two"], "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True))))


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of vectors linked by a cosine of 0.9."""
    return linked_vectors(read_dataset(spark, data_dir, "embeddings"))
