"""Near-duplicate documents by an exact Jaccard join on word n-grams.

If two sets are similar enough, then in any common order of the tokens their
prefixes, extended by a few tokens, share at least ``SHARED`` of them. Rare n-grams
come first in the order and are indexed singly. N-grams that occur in many documents
say little alone, so they are dealt into classes and indexed in combinations of two of
a class: there is one class less than shared tokens, so two of those fall together.
Documents that meet under a key are then compared set by set, unless the n-grams that
no other document has already make them too different. Only the groups of linked
documents are wanted, so the members of a key are held against two of them first, and
against each other only where that leaves them in different groups.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridgeline.llm.components import components
from ridgeline.llm.frames import discard, map_texts, stored
from ridgeline.llm.hashing import Runs, mix, text_groups, words
from ridgeline.sources.files import read_dataset

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
#: An n-gram is frequent if this share of the documents has it. There can't be more of
#: them than the mean number of n-grams in a document divided by the share.
FREQUENT_SHARE = 0.001
#: So many tokens of the extended prefixes are common to similar sets. Documents that
#: share fewer with all others together need no comparison.
SHARED = 4
#: Documents whose prefix is longer index frequent n-grams singly: so many are telling.
PAIRED_PREFIX = 22
COUNTED_TOGETHER = 1 << 21
#: Bytes of short texts hashed together; small blocks keep the working arrays of a task small.
TEXT_BLOCK = 1 << 18
#: Classes of n-grams whose numbers are known to be even or odd for each document.
PARITY_BITS = 256
#: The same for long documents. These may differ in more n-grams than there are classes above.
WIDE_BITS = 4096
#: Sets with more n-grams than this belong to long documents.
LONG_SET = 2 * PARITY_BITS


def parities(own: np.ndarray, classes: int) -> np.ndarray:
    """For each class of n-grams, whether the set has an odd number of it, as packed bits."""
    odd = np.bincount((own % np.uint64(classes)).astype(np.int64), minlength=classes) & 1
    return np.packbits(odd.astype(bool)).view(np.int64)


def ngram_sets(column, ngram: int):
    """Row and sorted distinct n-gram hashes of each text that has words."""
    for row, data, ends in text_groups(column, TEXT_BLOCK):
        start, _, hashed = words(LOWER[data], 1, ends[:-1])
        first = np.searchsorted(start, ends)
        for k in np.flatnonzero(np.diff(first)):
            own = hashed[first[k]:first[k + 1]]
            size = min(ngram, len(own))
            at = np.arange(len(own) - size + 1)
            yield row + int(k), np.unique(Runs(own).hash(at, at + size))


def frequent_ngrams(docs: DataFrame, ngram: int) -> np.ndarray:
    """Hashes of the n-grams in at least ``FREQUENT_SHARE`` of the documents, in order.

    Tasks count n-grams over some millions at a time and report those that reach
    half the share there. One that is missed is treated as rare, which is harmless.
    """
    def report(sets: list[np.ndarray]):
        value, n = np.unique(np.concatenate(sets), return_counts=True)
        many = n >= max(3, FREQUENT_SHARE / 2 * len(sets))
        return pa.RecordBatch.from_arrays([pa.array(value[many].view(np.int64)), pa.array(n[many])],
                                          names=["ngram", "n"])

    def count(batches):
        sets, size = [], 0
        for batch in batches:
            for _, own in ngram_sets(batch.column(0), ngram):
                sets.append(own)
                size += len(own)
                if size >= COUNTED_TOGETHER:
                    yield report(sets)
                    sets, size = [], 0
        if sets:
            yield report(sets)

    least = max(10, FREQUENT_SHARE * docs.count())
    found = (docs.select("text").mapInArrow(count, "ngram long, n long").groupBy("ngram")
             .agg(F.sum("n").alias("n")).where(F.col("n") >= least).select("ngram").toPandas())
    return np.sort(found["ngram"].to_numpy(np.int64).view(np.uint64))


def index_keys(own: np.ndarray, frequent: np.ndarray,
               least: Fraction) -> tuple[np.ndarray, int, int, bool]:
    """The keys under which a set is indexed, and what they tell about it.

    Sets that are similar enough share at least one key, and ``SHARED`` tokens of
    their prefixes (all, if they are smaller). Keys of rare tokens are even numbers,
    all others odd. With them come the number of keys that a similar set must have too
    (frequent tokens count as shared), the number of rare tokens among the keys, and
    whether these are all rare tokens of the set.
    """
    often = np.isin(own, frequent, assume_unique=True)
    overlap = -(-least.numerator * len(own) // least.denominator)
    prefix = len(own) - overlap + SHARED
    rare, common = own[~often], own[often]
    whole = len(rare) <= prefix
    rare = rare[:prefix]
    common = common[:prefix - len(rare)]
    keys = [rare & ~np.uint64(1)]
    # Different sets that are similar enough have at least so many tokens in common.
    shared = SHARED if least == 1 else min(SHARED, -(-least // (1 - least)))
    # Sizes in between are indexed both ways, as similar sets can lie on either side.
    if prefix > PAIRED_PREFIX or shared < 2:
        keys.append(common | np.uint64(1))
    if least * (prefix - SHARED) <= PAIRED_PREFIX - SHARED + 1 and shared >= 2:
        for k in range(shared - 1):
            alike = common[common % np.uint64(shared - 1) == k]
            a, b = np.triu_indices(len(alike), 1)
            keys.append(mix(alike[a] * np.uint64(3) + alike[b]) | np.uint64(1))
    return np.concatenate(keys), max(min(SHARED, overlap) - len(common), 1), len(rare), whole


def linked_documents(docs: DataFrame, ngram: int = 5,
                     least: Fraction = Fraction(4, 5)) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every row.

    Documents are linked if the Jaccard similarity of their sets of ``ngram``-word
    runs, without the case of A-Z, is at least ``least``. ``component_id`` is the
    smallest doc_id that links lead to. A shorter text is one run; null, empty and
    blank texts have none, and stay alone. ``doc_id`` has to be unique.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    shared = docs.sparkSession.sparkContext.broadcast(frequent_ngrams(docs, ngram))

    def summarise(column):
        n = np.zeros(len(column), np.int64)
        one, two, need, rare, whole = (n.copy() for _ in range(5))
        keys = [np.zeros(0, np.int64)] * len(column)
        parity = np.zeros((len(column), PARITY_BITS // 64), np.int64)
        wide = [None] * len(column)
        for row, own in ngram_sets(column, ngram):
            n[row] = len(own)
            parity[row] = parities(own, PARITY_BITS)
            if len(own) > LONG_SET:
                wide[row] = parities(own, WIDE_BITS)
            one[row], two[row] = (int(x) for x in np.array(
                [own.sum(), mix(own ^ np.uint64(0x5851F42D4C957F2D)).sum()]).view(np.int64))
            found, need[row], rare[row], whole[row] = index_keys(own, shared.value, least)
            keys[row] = found.view(np.int64)
        ends = np.concatenate([[0], np.cumsum([len(k) for k in keys])]).astype(np.int32)
        return [n, one, two, need, rare, whole, *parity.T.copy(), pa.array(wide, pa.list_(pa.int64())),
                pa.ListArray.from_arrays(
                    pa.array(ends), pa.array(np.concatenate(keys) if keys else np.zeros(0, np.int64)))]

    narrow = [f"parity_{k}" for k in range(PARITY_BITS // 64)]
    fields = (f"n long, one long, two long, need long, rare long, whole long, "
              f"{', '.join(f'{c} long' for c in narrow)}, wide array<long>, keys array<long>")
    sets = stored(map_texts(docs, summarise, fields, ["doc_id"]).select("row.doc_id", "*").drop("row"),
                  "ngrams")
    # Equal sets are linked without a comparison; their first document stands for them.
    equal = (sets.where("n > 0").groupBy("n", "one", "two")
             .agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last"))
    copies = stored(sets.join(equal, ["n", "one", "two"]).where("doc_id > first")
                    .select(F.col("doc_id").alias("a"), F.col("first").alias("b")), "copies")
    index = (sets.join(copies, sets["doc_id"] == copies["a"], "left_anti")
             .select("doc_id", F.explode("keys").alias("key")))
    # ``alone`` counts rare n-grams of the document that no other one is indexed by.
    size = F.struct("n", "rare", (F.col("rare") - F.size(F.filter("keys", lambda key: key % 2 == 0))).alias("alone"),
                    (F.col("whole") == 1).alias("whole"))
    prefixes = stored(_with_ends(index, "doc_id").where("lo < hi")
                      .groupBy("doc_id").agg(F.collect_list("key").alias("keys"))
                      .join(sets.drop("keys"), "doc_id").where(F.size("keys") >= F.col("need"))
                      .select("doc_id", "need", size.alias("size"), F.array(*narrow).alias("parity"), "keys"), "met")
    links, placed = copies, prefixes.withColumn("component", F.col("doc_id"))
    for choose in (_first_partner, _partners, _all_apart):
        pairs = stored(_close_long_texts(choose(placed, least), sets, least), "pairs")
        links = links.union(stored(_verified(pairs, docs, ngram, least), "links"))
        discard(pairs)
        found = components(links)
        placed = prefixes.join(found.withColumnRenamed("node", "doc_id"), "doc_id", "left").withColumn(
            "component", F.coalesce("component", "doc_id"))
    return (sets.select("doc_id", F.col("n").alias("n_shingles"))
            .join(found.withColumnRenamed("node", "doc_id"), "doc_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")))


def _close(x: str, y: str, least: Fraction) -> Column:
    """Whether sets of these sizes that meet under ``key`` can be similar enough.

    If all rare n-grams of a set are indexed, it has none of those that the other has alone.
    Under the key of a frequent one it need only be held against sets with which it shares
    no rare one, as it meets the others under that.
    """
    def only(one: str, other: str) -> Column:
        apart = F.when(F.col("key") % 2 == 0, F.col(f"{one}.alone")).otherwise(F.col(f"{one}.rare"))
        return F.when(F.col(f"{other}.whole"), apart).otherwise(0)

    only_x, only_y = only(x, y), only(y, x)
    rest = F.col(f"{x}.n") - only_x, F.col(f"{y}.n") - only_y
    return (F.least(*rest) * least.denominator
            >= (F.greatest(*rest) + only_x + only_y) * least.numerator)


def _few_odds(x: Column, y: Column, sizes: Column, least: Fraction, classes: int = PARITY_BITS) -> Column:
    """Whether sets with these parities and sizes in all can be similar enough.

    N-grams are dealt into classes by hash. Where two sets hold an even number of a class
    and an odd one, at least one n-gram of the class is in one of them only.
    """
    odd = sum((F.bit_count(x[k].bitwiseXOR(y[k])) for k in range(classes // 64)), F.lit(0))
    return odd * (least.denominator + least.numerator) <= sizes * (least.denominator - least.numerator)


def _with_ends(rows: DataFrame, member: str | Column) -> DataFrame:
    """Rows with the least and greatest member of their key, which takes one shuffle and no join."""
    same = Window.partitionBy("key")
    return rows.withColumns({"lo": F.min(member).over(same), "hi": F.max(member).over(same)})


def _first_partner(placed: DataFrame, least: Fraction) -> DataFrame:
    """For each document the least of those that it meets under some key."""
    return _close_prefixes(_met(placed, least).groupBy("a").agg(F.min("b").alias("b")), placed, least)


def _partners(placed: DataFrame, least: Fraction) -> DataFrame:
    """For each document at most two of other groups that it meets under some key.

    This settles most of a large group of near duplicates with few comparisons.
    """
    return _close_prefixes(_met(placed, least), placed, least)


def _met(placed: DataFrame, least: Fraction) -> DataFrame:
    """Each document with the first and last member of its keys, where these are of other groups."""
    placed = placed.select("component", "doc_id", "size", F.explode("keys").alias("key"))
    met = _with_ends(placed, F.struct("component", "doc_id", "size")).where("lo.component < hi.component")
    chosen = [F.when((F.col(f"{end}.component") != F.col("component")) & _close(f"{end}.size", "size", least),
                     F.col(f"{end}.doc_id")) for end in ("lo", "hi")]
    return (met.groupBy(F.col("doc_id").alias("a")).agg(
        F.array_compact(F.array_distinct(F.array(F.min(chosen[0]), F.max(chosen[1])))).alias("x"))
        .select("a", F.explode("x").alias("b")))


def _all_apart(placed: DataFrame, least: Fraction) -> DataFrame:
    """All pairs of documents that share enough keys and are still in different groups.

    Every key that two such documents share has members of different groups, so the keys
    under which they meet can be counted. More than one is needed only of rare n-grams, and
    under those a pair passes ``_close`` for each or for none.
    """
    columns = ["component", "doc_id", "need", "size", "parity"]
    placed = placed.select(*columns, F.explode("keys").alias("key"))
    placed = stored(_with_ends(placed, "component").where("lo < hi").drop("lo", "hi"), "apart")
    # Both sides are the same rows, so they are shuffled once.
    x, y = (placed.select("key", F.struct(*columns).alias(side)) for side in "xy")
    few = _few_odds(F.col("x.parity"), F.col("y.parity"), F.col("x.size.n") + F.col("y.size.n"), least)
    return (x.join(y, "key").where((F.col("x.doc_id") < F.col("y.doc_id")) & few
                                   & (F.col("x.component") != F.col("y.component")) & _close("x.size", "y.size", least))
            .groupBy(F.col("x.doc_id").alias("a"), F.col("y.doc_id").alias("b"))
            .agg(F.count("*").alias("shared"), F.first(F.greatest("x.need", "y.need")).alias("need"))
            .where("shared >= need").select("a", "b"))


def _close_prefixes(pairs: DataFrame, prefixes: DataFrame, least: Fraction) -> DataFrame:
    """The pairs whose short prefixes share enough keys and whose parities allow a link."""
    a, b = (prefixes.select(F.col("doc_id").alias(end), F.struct("need", "keys", "parity", "size.n").alias(side))
            for end, side in (("a", "x"), ("b", "y")))
    return pairs.join(a, "a").join(b, "b").where(
        (F.size(F.array_intersect("x.keys", "y.keys")) >= F.col("x.need"))
        & _few_odds(F.col("x.parity"), F.col("y.parity"), F.col("x.n") + F.col("y.n"), least)).select("a", "b")


def _close_long_texts(pairs: DataFrame, sets: DataFrame, least: Fraction) -> DataFrame:
    """The pairs without those of long documents that differ in too many of the finer classes.

    This spares most comparisons of whole sets, which are large for these documents.
    """
    a, b = (sets.where("wide IS NOT NULL").select(F.col("doc_id").alias(end), F.struct("n", "wide").alias(side))
            for end, side in (("a", "x"), ("b", "y")))
    few = _few_odds(F.col("x.wide"), F.col("y.wide"), F.col("x.n") + F.col("y.n"), least, WIDE_BITS)
    return pairs.join(a, "a", "left").join(b, "b", "left").where(F.coalesce(few, F.lit(True))).select("a", "b")


def _with_sets(docs: DataFrame, wanted: DataFrame, ngram: int) -> DataFrame:
    """The rows of ``wanted`` (``doc_id`` and others) with the n-gram set of the document."""
    def sets(column):
        own = [np.zeros(0, np.uint64)] * len(column)
        for row, found in ngram_sets(column, ngram):
            own[row] = found
        ends = np.concatenate([[0], np.cumsum([len(x) for x in own])]).astype(np.int32)
        values = np.concatenate([np.zeros(0, np.uint64), *own]).view(np.int64)
        return [pa.ListArray.from_arrays(pa.array(ends), pa.array(values))]

    return map_texts(docs.join(wanted, "doc_id"), sets, "own array<long>", wanted.columns).select("row.*", "own")


def _verified(pairs: DataFrame, docs: DataFrame, ngram: int, least: Fraction) -> DataFrame:
    """The pairs whose whole sets are similar enough, as (a, b).

    Sets are made from the texts where they are needed. That of ``a`` travels to its
    partner once, and many documents can share a partner.
    """
    one = _with_sets(docs, pairs.withColumnRenamed("a", "doc_id"), ngram).toDF("a", "b", "x")
    two = _with_sets(docs, pairs.select(F.col("b").alias("doc_id")).distinct(), ngram).toDF("b", "y")
    both = F.size(F.array_intersect("x", "y"))
    either = F.size("x") + F.size("y") - both
    return one.join(two, "b").where(both * least.denominator >= either * least.numerator).select("a", "b")


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents linked by a similarity of 0.9 on three-word runs."""
    return linked_documents(read_dataset(spark, data_dir, "documents"), 3, Fraction(9, 10))
