"""How filters act on each other: what each removes in every order of applying them.

Every row has a mask that says which filters it fails. A decision diagram with a level
for each filter counts the rows behind every combination. Exchanging two neighbouring
levels gives the diagram of another order, so a walk through all orders never goes back
to the rows. The path on which every filter is passed shows what each step removes.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from math import factorial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.sources.files import read_dataset

SPACES = r"[\x20\x09-\x0D]+"


def neighbour_swaps(n: int) -> Iterator[int]:
    """Places whose exchange with the next one visits every order of ``n`` things once."""
    if n < 2:
        return
    # The last thing runs through the others, which change by one exchange in between.
    runs = [range(n - 2, -1, -1), range(n - 1)]
    yield from runs[0]
    for k, swap in enumerate(neighbour_swaps(n - 1)):
        yield swap + (k % 2 == 0)
        yield from runs[(k + 1) % 2]


class Diagram:
    """An ordered decision diagram over filters; a node's weight counts the rows behind it.

    A node is (weight, passed, failed); on the last level both lead to weights alone.
    Equal nodes are one.
    """

    def __init__(self, counts: Mapping[int, tuple[int, ...]], filters: int, width: int):
        self._nodes: dict[tuple, tuple] = {}
        self.order = list(range(filters))
        leaves = {w: (w,) for w in [(0,) * width, *counts.values()]}
        nodes = [leaves[counts.get(mask, (0,) * width)] for mask in range(1 << filters)]
        # Bit k of a mask belongs to filter k; the last filter is tested on the last level.
        for level in reversed(range(filters)):
            half = 1 << level
            nodes = [self._node(nodes[m], nodes[m + half]) for m in range(half)]
        self.root = nodes[0]

    def _node(self, passed: tuple, failed: tuple) -> tuple:
        key = id(passed), id(failed)
        if key not in self._nodes:
            weight = tuple(a + b for a, b in zip(passed[0], failed[0]))
            self._nodes[key] = (weight, passed, failed)
        return self._nodes[key]

    def swap(self, level: int) -> None:
        """Exchange the filter of a level with the next one's."""
        done: dict[int, tuple] = {}

        def rebuilt(node: tuple, depth: int) -> tuple:
            if id(node) not in done:
                _, passed, failed = node
                if depth < level:
                    new = self._node(rebuilt(passed, depth + 1), rebuilt(failed, depth + 1))
                else:
                    new = self._node(self._node(passed[1], failed[1]), self._node(passed[2], failed[2]))
                done[id(node)] = new
            return done[id(node)]

        self.root = rebuilt(self.root, 0)
        self.order[level], self.order[level + 1] = self.order[level + 1], self.order[level]

    def steps(self) -> Iterator[tuple[int, tuple, tuple]]:
        """Filter, weight kept and weight removed of each step of the present order."""
        node = self.root
        for which in self.order:
            _, passed, failed = node
            yield which, passed[0], failed[0]
            node = passed


def all_orders(counts: Mapping[int, tuple[int, ...]], names: list[str], lost: list[str]) -> pd.DataFrame:
    """The steps of all orders of the filters; ``counts`` gives rows and ``lost`` by mask."""
    diagram = Diagram(counts, len(names), 1 + len(lost))
    failing, alone, removed_in_all = ([0] * len(names) for _ in range(3))
    rows = []
    for swap in [None, *neighbour_swaps(len(names))]:
        if swap is not None:
            diagram.swap(swap)
        order = "".join(names[k] for k in diagram.order)
        for step, (which, kept, removed) in enumerate(diagram.steps()):
            if step == 0:
                failing[which] = removed[0]
            if step == len(names) - 1:
                alone[which] = removed[0]
            removed_in_all[which] += removed[0]
            rows.append((order, step + 1, which, kept[0], *removed))
    out = pd.DataFrame(rows, columns=["filter_order", "step", "which", "kept", "removed", *lost])
    which = out.pop("which").to_numpy()
    out.insert(4, "redundant", np.array(failing)[which] - out["removed"])
    out.insert(5, "unique_fails", np.array(alone)[which])
    return out.assign(shapley=np.array(removed_in_all)[which])


def audit_filters(rows: DataFrame, part: Column, failures: Mapping[str, Column],
                  lost: Mapping[str, Column]) -> DataFrame:
    """What each filter removes, for every part of the rows, order of filters and step.

    ``failures`` says by the name of a filter (one letter) which rows fail it, ``lost``
    which rows are counted where they are removed; null is no in both. Columns: part,
    filter_order, step, kept, removed, redundant (fail the filter, but went earlier),
    unique_fails (fail no other filter), those of ``lost``, and shapley: what the filter
    removes, summed over all orders. Every part has rows for all orders, zeros included;
    without rows there are no parts. All orders of n filters are n! steps of work for
    each part, whatever its size, so at most eight filters are allowed.
    """
    names, wanted = list(failures), list(lost)
    if not 0 < len(names) <= 8:
        raise ValueError(f"{len(names)} filters have {factorial(len(names))} orders; give one to eight")
    mask = sum((F.when(c, 1 << k).otherwise(0) for k, c in enumerate(failures.values())), F.lit(0))
    counted = (rows.select(part.alias("part"), mask.alias("mask"),
                           *[F.when(c, 1).otherwise(0).alias(name) for name, c in lost.items()])
               .groupBy("part", "mask").agg(F.count("*").alias("n"), *[F.sum(c).alias(c) for c in wanted]))

    def audit(key, masks: pd.DataFrame) -> pd.DataFrame:
        counts = {int(m): tuple(int(x) for x in row)
                  for m, *row in masks[["mask", "n", *wanted]].itertuples(index=False)}
        found = all_orders(counts, names, wanted)
        found.insert(0, "part", key[0])
        return found

    longs = ["kept", "removed", "redundant", "unique_fails", *wanted, "shapley"]
    return counted.groupBy("part").applyInPandas(
        audit, "part string, filter_order string, step int, " + ", ".join(f"{c} long" for c in longs))


def with_later_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with ``copy``: whether a document with a smaller id has the same ``digest``.

    A document without an id comes after all others. Rows that repeat an id and its text
    are no copies of each other.
    """
    first = docs.groupBy("digest").agg(F.min("doc_id").alias("first")).select(
        F.col("digest").alias("same"), "first", F.lit(True).alias("is_first"))
    # Joined by the id as well, a text with very many copies is spread like all others.
    same = (F.col("digest") == F.col("same")) & F.col("doc_id").eqNullSafe(F.col("first"))
    return docs.join(first, same, "left").select(*docs.columns, F.col("is_first").isNull().alias("copy"))


def filter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five text filters over all documents, in every order and for each source.

    A: fewer than 50 words. B: under 65 % different words. C: over 5 % capitals A-Z.
    D: holds one of ``#$%&*|``. E: has the text of a document with a smaller id, in any
    source. Null texts are empty, and null sources the empty one. ``good_lost`` and
    ``toxic_lost`` count the removed documents that ``labels`` marks so.
    """
    text = F.coalesce("text", F.lit(""))
    own = F.filter(F.split(text, SPACES), lambda w: w != "")
    docs = read_dataset(spark, data_dir, "documents").select(
        F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("source", F.lit("")).alias("source"),
        F.unhex(F.sha2(text, 256)).alias("digest"), F.size(own).alias("words"),
        F.size(F.array_distinct(own)).alias("kinds"), F.length(text).alias("chars"),
        F.length(F.regexp_replace(text, "[^A-Z]+", "")).alias("capitals"),
        text.rlike(r"[#$%&*|]").alias("signs"))
    marks = read_dataset(spark, data_dir, "labels").groupBy("doc_id").agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    failures = {"A": F.col("words") < 50, "B": 100 * F.col("kinds") < 65 * F.col("words"),
                "C": 100 * F.col("capitals") > 5 * F.col("chars"), "D": F.col("signs"), "E": F.col("copy")}
    return audit_filters(with_later_copies(docs).join(marks, "doc_id", "left"), F.col("source"), failures,
                         {"good_lost": F.col("good"), "toxic_lost": F.col("toxic")})
