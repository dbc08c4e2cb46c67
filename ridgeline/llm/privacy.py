"""Removal of personal data, and of terms that give it away.

Direct identifiers (email and IP addresses, card and phone numbers) are found by
pattern. The rest follows information theory: over the whole corpus, a term's
pointwise mutual information with an identifier, as a share of the identifier's own
information, says how much of it the term reveals. Terms above one threshold are
removed from texts with that identifier, those above a lower one are replaced by
their kind.

Everything runs as DataFrame expressions. Positions count code points.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.llm.frames import stored
from ridgeline.sources.files import read_dataset

#: Each kind's pattern. The possessive quantifiers and the start conditions change no
#: match; they spare the search from trying every position of a long run anew.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
KINDS = list(PATTERNS)
TERM = r"[\p{L}\p{N}]{3,}+"
#: Lies behind every place in a text.
NO_PLACE = 2**31 - 1


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, computing the value once although ``use`` names it in inner loops."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _larger(a: Column, b: Column) -> Column:
    return F.greatest(a, b)


def _blocks(values: Column, size: Column) -> Column:
    """The array in blocks of ``size``; the last one can be shorter."""
    count = F.ceil(F.size(values) / size).cast("int")
    return F.when(count > 0, F.transform(
        F.sequence(F.lit(0), F.greatest(count, F.lit(1)) - 1),
        lambda b: F.slice(values, (b * size + 1).cast("int"), size))).otherwise(F.array(values))


def _before(values: Column, join: Callable[[Column, Column], Column], start: int = 0) -> Column:
    """For each number of an array, ``start`` and all earlier ones joined (by sum or maximum).

    Every append copies an array, so blocks are joined first and then gone through on
    their own. With the cube root of the length as their size, little is copied.
    """
    def run(block: Column, first: Column) -> Column:
        state = F.struct(first.alias("at"), F.array().cast("array<int>").alias("out"))
        return F.aggregate(block, state, lambda s, x: F.struct(
            join(s["at"], x).alias("at"), F.array_append(s["out"], s["at"]).alias("out")),
            lambda s: s["out"])

    def whole(values: Column) -> Column:
        size = F.greatest(F.ceil(F.cbrt(F.size(values))), F.lit(1)).cast("int")
        return _with(_blocks(values, size), lambda blocks: F.flatten(F.zip_with(
            blocks, run(F.transform(blocks, lambda b: F.aggregate(b, F.lit(start), join)),
                        F.lit(start)), run)))

    return _with(values, whole)


def _matches(text: Column, pattern: str, wanted: Callable[[Column], Column] | None = None) -> Column:
    """Start and text of every (wanted) match: the gaps between matches give the positions."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))

    def place(found: Column) -> Column:
        gaps = F.slice(F.transform(F.split(text, pattern), F.length), F.lit(1), F.size(found))
        steps = F.zip_with(gaps, found, lambda gap, x: gap + F.length(x))
        placed = F.zip_with(_before(steps, lambda a, b: a + b), F.arrays_zip(
            gaps.alias("gap"), found.alias("found")), lambda at, x: F.struct(
            (at + x["gap"]).alias("start"), x["found"].alias("found")))
        return F.when(F.size(found) > 0, placed).otherwise(
            F.array().cast("array<struct<start:int,found:string>>"))

    placed = _with(found, place)
    return F.filter(placed, lambda m: wanted(m["found"])) if wanted else placed


def _digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether the sum of the digits, every second one from the right doubled, ends in 0."""
    doubled = F.transform(F.split(F.reverse(digits), ""), lambda d, i: F.when(
        i % 2 == 1, F.element_at(F.array(*map(F.lit, [0, 2, 4, 6, 8, 1, 3, 5, 7, 9])),
                                 d.cast("int") + 1)).otherwise(d.cast("int")))
    return F.aggregate(doubled, F.lit(0), lambda a, b: a + F.coalesce(b, F.lit(0))) % 10 == 0


def _valid(kind: str, found: Column) -> Column:
    if kind == "ip":
        # More than three digits can still be at most 255 behind leading zeros.
        return F.forall(F.split(found, r"\."),
                        lambda p: F.regexp_replace(p, "^0+(?=.)", "").rlike(
                            "^([0-9]{1,2}|1[0-9][0-9]|2[0-4][0-9]|25[0-5])$"))
    if kind == "card":
        digits = _digits(found)
        return F.length(digits).between(12, 19) & _luhn(digits)
    if kind == "phone":
        return F.length(_digits(found)).between(9, 15)
    return F.lit(True)


def identifiers(text: Column) -> Column:
    """All direct identifiers: an array of (start, end, kind, value), by start, then kind."""
    text = F.coalesce(text, F.lit(""))

    def spans_of(rank: int, kind: str) -> Column:
        found = F.filter(_matches(text, PATTERNS[kind]), lambda m: _valid(kind, m["found"]))
        return F.transform(found, lambda m: F.struct(
            m["start"].alias("start"), F.lit(rank).alias("rank"),
            (m["start"] + F.length(m["found"])).alias("end"), F.lit(kind).alias("kind"),
            m["found"].alias("value")))

    spans = [spans_of(k, kind) for k, kind in enumerate(KINDS)]
    return F.transform(F.array_sort(F.concat(*spans)),
                       lambda s: F.struct(s["start"], s["end"], s["kind"], s["value"]))


def _terms(text: Column) -> Column:
    return F.filter(F.array_distinct(F.split(F.lower(text), r"[^\p{L}\p{N}]++")),
                    lambda t: F.length(t) >= 3)


def _shared(found: DataFrame, support: int) -> tuple[DataFrame, DataFrame]:
    """``entity`` and ``n_entity`` of the identifiers in at least ``support`` different
    texts, and the rows that hold some, with their text and these ``entities``."""
    holders = found.select("copy", "place", F.explode(F.array_distinct(F.transform(
        "identifiers", lambda i: F.lower(i["value"])))).alias("entity"))
    entities = stored(holders.groupBy("entity").agg(F.count_distinct("copy").alias("n_entity"))
                      .where(F.col("n_entity") >= support), "identifiers")
    owners = holders.join(entities, "entity").groupBy("copy", "place").agg(
        F.collect_set("entity").alias("entities"))
    texts = found.where("text is not null").select("copy", "place", "text")
    return entities, stored(texts.join(owners, ["copy", "place"]), "identified-texts")


def revealing_terms(docs: DataFrame, copies: DataFrame, entities: DataFrame, pairs: DataFrame,
                    least: float, support: int) -> DataFrame:
    """``entity``, ``term`` and the share of the entity's information that the term gives.

    With N texts, ``share = log(N n(t,e) / (n(t) n(e))) / log(N / n(e))``, which is 1
    for a term that never occurs without the entity. All four count different texts, so
    copies count once. Pairs in fewer than ``support`` texts are no evidence.
    """
    both = pairs.groupBy("entity", "term").agg(F.count_distinct("copy").alias("both")).where(
        F.col("both") >= support)
    # Each of n equal texts counts as 1/n, so no text has to be moved to its copies.
    repeated = stored(copies.where("copies > 1"), "copied-texts")
    terms = (docs.join(repeated, "copy", "left")
             .select(F.explode(_terms(F.col("text"))).alias("term"),
                     (1 / F.coalesce("copies", F.lit(1))).alias("part"))
             .groupBy("term").agg(F.round(F.sum("part")).alias("n_term")))
    n = F.greatest("n", F.lit(2))
    share = (F.log(n * F.col("both") / (F.col("n_term") * F.col("n_entity")))
             / F.log(F.greatest(n / F.col("n_entity"), F.lit(1.0001))))
    return (both.join(entities, "entity").join(terms, "term")
            .crossJoin(F.broadcast(copies.agg(F.count("*").alias("n"))))
            .select("entity", "term", share.alias("share")).where(F.col("share") >= least))


def find_personal_data(docs: DataFrame, generalise_at: float = 0.7, remove_at: float = 0.9,
                       support: int = 2, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``spans`` of every row: (start, end, kind, value) in order of the text.

    The kinds are email, ip, card, phone, and for revealing terms ``generalise`` or
    ``remove``. Null and empty texts have no spans. An identifier in fewer than
    ``support`` different texts says nothing about the terms beside it.
    """
    # Together, copy and place tell rows apart by key and text; equal rows have equal spans.
    docs = docs.select(F.col(key), F.col(text).alias("text"), F.xxhash64(text).alias("copy"),
                       F.xxhash64(F.lit(1), key, text).alias("place"))
    found = docs.withColumn("identifiers", identifiers(F.col("text")))
    found = stored(found.select(
        key, "copy", "place", "identifiers", F.col("text").isNotNull().alias("known"),
        F.when(F.size("identifiers") > 0, F.col("text")).alias("text")), "direct-identifiers")
    entities, texts = _shared(found, support)
    pairs = texts.select("copy", "place", F.explode("entities").alias("entity"), "text").select(
        "copy", "place", "entity", F.explode(_terms(F.col("text"))).alias("term"))
    copies = found.where("known").groupBy("copy").agg(F.count("*").alias("copies"))
    revealing = stored(revealing_terms(docs.select("copy", "text"), copies, entities, pairs,
                                       generalise_at, support), "revealing-terms")
    shares = pairs.join(revealing, ["entity", "term"]).groupBy("copy", "place", "term").agg(
        F.max("share").alias("share")).groupBy("copy", "place").agg(
        F.map_from_entries(F.collect_list(F.struct("term", "share"))).alias("shares"))
    placed = _matches(F.col("text"), TERM, lambda t: F.map_contains_key("shares", F.lower(t)))
    extra = texts.dropDuplicates(["copy", "place"]).join(shares, ["copy", "place"]).select(
        "copy", "place", F.transform(placed, lambda m: F.struct(
            m["start"].alias("start"), (m["start"] + F.length(m["found"])).alias("end"),
            F.when(F.element_at("shares", F.lower(m["found"])) >= remove_at, "remove")
            .otherwise("generalise").alias("kind"), m["found"].alias("value"))).alias("extra"))
    return found.drop("text").join(extra, ["copy", "place"], "left").select(
        key, F.when(F.col("extra").isNull(), F.col("identifiers"))
        .otherwise(_beside("identifiers", "extra")).alias("spans"))


def _beside(identifiers: str, terms: str) -> Column:
    """All identifiers, and the terms that overlap none of them, by start, then kind."""
    ordered = F.array_sort(F.concat(identifiers, terms),
                           lambda a, b: F.when(a["start"] != b["start"], a["start"] - b["start"])
                           .otherwise(_rank(a["kind"]) - _rank(b["kind"])))

    def free(spans: Column) -> Column:
        ends = F.transform(spans, lambda s: F.when(s["kind"].isin(KINDS), s["end"]).otherwise(0))
        starts = F.transform(F.reverse(spans), lambda s: F.when(
            s["kind"].isin(KINDS), -s["start"]).otherwise(-NO_PLACE))
        placed = F.arrays_zip(spans.alias("span"), _before(ends, _larger).alias("last_end"),
                              F.reverse(_before(starts, _larger, -NO_PLACE)).alias("next_start"))
        kept = F.filter(placed, lambda x: x["span"]["kind"].isin(KINDS) | (
            (x["last_end"] <= x["span"]["start"]) & (-x["next_start"] >= x["span"]["end"])))
        return F.transform(kept, lambda x: x["span"])

    return _with(ordered, free)


def _rank(kind: Column) -> Column:
    return F.array_position(F.array(*map(F.lit, [*KINDS, "generalise", "remove"])), kind).cast("int")


def sanitise(text: Column, spans: Column) -> Column:
    """The text with each span replaced: identifiers by their kind, revealing terms by
    ``[NUMBER]`` or ``[WORD]``, or by nothing. Of overlapping spans the first one names
    the replacement, which covers them all."""
    def mark(x: Column) -> Column:
        return F.when(x["kind"] == "remove", "").when(
            x["kind"] == "generalise", F.when(x["value"].rlike("[0-9]"), "[NUMBER]")
            .otherwise("[WORD]")).otherwise(F.concat(F.lit("["), F.upper(x["kind"]), F.lit("]")))

    def replaced(block: Column) -> Column:
        # Each cut walks from the start of its string, so a block is cut out first.
        first, last = F.element_at(block, 1), F.element_at(block, -1)
        part = F.substring(text, first["at"] + 1, last["start"] - first["at"])
        return _with(part, lambda part: F.array_join(F.transform(block, lambda x: F.concat(
            F.substring(part, x["at"] - first["at"] + 1, x["start"] - x["at"]), x["mark"])), ""))

    def clean(spans: Column) -> Column:
        ends = F.transform(spans, lambda x: x["end"])
        placed = F.zip_with(spans, _before(ends, _larger), lambda x, at: F.struct(
            at.alias("at"), x["start"].alias("start"), mark(x).alias("mark")))
        placed = F.filter(placed, lambda x: x["start"] >= x["at"])
        size = F.ceil(F.sqrt(F.size(spans))).cast("int")
        blocks = _with(placed, lambda x: _blocks(x, size))
        return F.concat(F.array_join(F.transform(blocks, replaced), ""),
                        F.substring(text, F.array_max(ends) + 1, F.length(text)))

    return F.when(F.size(spans) > 0, _with(spans, clean)).otherwise(text)


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of every document: counts by kind, a digest of the direct
    identifiers' places, and the places of all spans as kind:start:end."""
    found = find_personal_data(read_dataset(spark, data_dir, "documents"))
    base = F.filter("spans", lambda s: s["kind"].isin(KINDS))
    kinds = F.transform("spans", lambda s: s["kind"])
    count = [F.size(F.array_remove(kinds, k)) for k in KINDS]
    count = [(F.size(kinds) - n).cast("long").alias(f"n_{k}") for n, k in zip(count, KINDS)]
    return found.select("doc_id", *count, F.sha2(_joined(base), 256).alias("base_sha256"),
                        _joined(F.col("spans")).alias("spans"))
