"""Personal data: spans against a plain search, and texts with very many of them.

All addresses and numbers are made up for the tests.
"""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

import corpus_pipeline
from ridgeline.llm import privacy

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def holds(kind: str, value: str) -> bool:
    digits = [int(d) for d in re.sub("[^0-9]", "", value)]
    if kind == "ip":
        return all(int(part) <= 255 for part in value.split("."))
    if kind == "card":
        doubled = [sum(divmod(2 * d, 10)) if i % 2 else d for i, d in enumerate(reversed(digits))]
        return 12 <= len(digits) <= 19 and sum(doubled) % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def plain_spans(text: str) -> list[tuple[int, int, str]]:
    found = [(m.start(), rank, m.end(), kind) for rank, kind in enumerate(PLAIN)
             for m in re.finditer(PLAIN[kind], text) if holds(kind, m.group())]
    return [(start, end, kind) for start, _, end, kind in sorted(found)]


def plainly_sanitised(text: str, spans: list[tuple[int, int, str]]) -> str:
    out, at = [], 0
    for start, end, kind in spans:
        if start >= at:
            out += [text[at:start], f"[{kind.upper()}]"]
        at = max(at, end)
    return "".join(out) + text[at:]


def test_identifiers_match_a_plain_search(spark):
    rng = random.Random(5)
    parts = ["a.b@c.example", "@", "x@y", ".", "10.0.0.1", "256.1.1.1", "0010.2.3.4", "4111 1111 1111 1111",
             "4111-1111-1111-1112", "+49 30 1234567", "+1(2)3.4-5", "7", "00", " ", " ", "-", "é", "😀", "word", "\n"]
    texts = ["".join(rng.choices(parts, k=rng.choice([1, 3, 10, 60, 400]))) for _ in range(300)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = rows.select("doc_id", "text", privacy.identifiers(F.col("text")).alias("spans"))
    for r in found.select("*", privacy.sanitise(F.col("text"), F.col("spans")).alias("clean")).collect():
        expected = plain_spans(r.text)
        assert [(s.start, s.end, s.kind) for s in r.spans] == expected
        assert r.clean == plainly_sanitised(r.text, expected)


def test_a_long_text_full_of_addresses(spark):
    text = " ".join(f"é user{i}@mail.example" for i in range(20_000))
    found = spark.createDataFrame([(text,)], "text string").select(
        "text", privacy.identifiers(F.col("text")).alias("spans"))
    clean = found.select(F.size("spans"), privacy.sanitise(F.col("text"), F.col("spans"))).first()
    assert tuple(clean) == (20_000, " ".join(["é [EMAIL]"] * 20_000))


def test_terms_inside_identifiers_stay_with_them(spark):
    # zorblax stands alone and inside the address, which it reveals.
    rows = [(i, f"zorblax {i} wrote zorblax@x.example, zorblax said") for i in range(8)]
    rows += [(100 + i, f"note {i} of someone") for i in range(60)]
    found = privacy.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string"))
    spans = [(s.kind, s.value) for s in found.where("doc_id = 3").first().spans if s.value != "wrote" and s.value != "said"]
    assert spans == [("remove", "zorblax"), ("email", "zorblax@x.example"), ("remove", "zorblax")]


def test_sanitised_rows_stay_as_many_as_they_are(spark):
    rows = [(1, "to a@b.example", 14), (1, "to a@b.example", 14), (1, "other", 5), (None, "a@b.example", 11),
            (None, None, None), (2, "", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars long")
    got = [tuple(r) for r in corpus_pipeline.sanitise_texts(spark, docs, "").collect()]
    expected = [(1, "to [EMAIL]", 10), (1, "to [EMAIL]", 10), (1, "other", 5), (None, "[EMAIL]", 7),
                (None, None, None), (2, "", 0)]
    assert sorted(got, key=str) == sorted(expected, key=str)
