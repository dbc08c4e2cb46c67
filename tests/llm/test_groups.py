"""Periodic runs, linked vectors and filter orders against brute force, on made-up rows."""

from __future__ import annotations

import hashlib
import itertools
import os
import random
import re
import timeit

import numpy as np
import pytest
from pyspark.sql import functions as F

from ridgeline.llm import audit, language, pieces, runs, vectors


def runs_of(words: list[str], least: int) -> list[tuple[int, int, int]]:
    """Start, length and smallest period of every run, by looking at every period."""
    found = {}
    for q in range(1, len(words) // 2 + 1):
        a = 0
        for i in range(len(words) - q + 1):
            if i == len(words) - q or words[i] != words[i + q]:
                if i - a + q >= max(least, 2 * q):
                    found.setdefault((a, i - a + q), q)
                a = i + 1
    return sorted(((a, n, q) for (a, n), q in found.items()), key=lambda r: (r[0], r[2]))


@pytest.fixture(scope="module")
def looped() -> list[str | None]:
    rng = random.Random(8)
    texts = []
    for _ in range(120):
        own = [rng.choice("ab é ccc".split()) for _ in range(rng.randint(1, 80))]
        if rng.random() < 0.6:
            p = rng.randint(1, len(own))
            own = [own[i % p] for i in range(len(own))]
        texts.append(rng.choice([" ", "\n", " \t "]).join(own))
    return [*texts, texts[0], None, "", " \n ", "x", "same " * 900, "a b " * 400 + "c " * 12,
            " ".join(map(str, range(900))) * 2]


def test_runs_match_a_search_of_every_period(spark, looped):
    docs = spark.createDataFrame([(i, t, "other") for i, t in enumerate(looped)],
                                 "doc_id long, text string, runs string").repartition(3)
    got = {r.doc_id: r for r in runs.find_runs(docs, 6, ["doc_id"]).select("row.doc_id", "runs", "collapsed").collect()}
    assert len(got) == len(looped)
    for i, text in enumerate(looped):
        own = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        want = runs_of(own, 6)
        assert [tuple(r) for r in got[i].runs] == want, i
        gone = {k for a, n, q in want for k in range(a + q, a + n)}
        assert got[i].collapsed == " ".join(w for k, w in enumerate(own) if k not in gone)


def test_summary_names_the_first_of_the_longest_runs(spark):
    text = "a b " * 6 + "x y " + "c " * 12 + "z"
    docs = spark.createDataFrame([(7, text), (None, None)], "doc_id long, text string")
    got = {r.doc_id: r for r in runs.summarise_runs(docs).collect()}
    assert tuple(got[7])[1:6] == (2, 0, 12, 2, 6000)
    assert got[7].runs_sha256 == hashlib.sha256(b"0,12,2\n14,12,1\n").hexdigest()
    assert got[7].collapsed_sha256 == hashlib.sha256(b"a b x y c z").hexdigest()
    empty = hashlib.sha256(b"").hexdigest()
    assert tuple(got[None])[1:] == (0, None, None, None, None, empty, empty)
    assert runs.summarise_runs(docs.limit(0)).count() == 0


@pytest.mark.parametrize("part_rows", [40, 2048])
def test_linked_vectors(spark, monkeypatch, part_rows):
    monkeypatch.setattr(vectors, "PART_ROWS", part_rows)
    rng = np.random.default_rng(4)
    centres = rng.standard_normal((150, 24))
    near = [c + s * rng.standard_normal(24) for c in centres[:60] for s in (0.05, 0.3, 0.45)]
    crowd = [centres[0] + 0.1 * rng.standard_normal(24) for _ in range(200)]
    rows = [v.astype(np.float32).tolist() for v in [*centres, *near, *crowd, *[centres[1]] * 30, -centres[2]]]
    rows += [(2 * np.array(rows[3])).tolist(), [1.0, 2.0], [2.0, 4.0], [3.0], None, [], [0.0] * 24,
             [float("nan")] * 24, [float("inf")] * 24, [None, 1.0]]
    table = spark.createDataFrame([(i, v, "other") for i, v in enumerate(rows)] + [(None, rows[0], "")],
                                  "vec_id long, embedding array<float>, bucket string").repartition(4)
    got = {r.vec_id: r for r in vectors.linked_vectors(table).collect()}
    assert len(got) == len(rows) + 1 and tuple(got[None]) == (None, 0, None, True)

    group, links = list(range(len(rows))), [0] * len(rows)
    fine = [v is not None and None not in v and bool(np.isfinite(v).all()) and any(v) for v in rows]
    for a, b in itertools.combinations([i for i, ok in enumerate(fine) if ok], 2):
        if len(rows[a]) == len(rows[b]):
            x, y = np.array(rows[a]), np.array(rows[b])
            if x @ y / np.sqrt((x @ x) * (y @ y)) >= 0.9:
                links[a] += 1
                links[b] += 1
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = [new if g == old else g for g in group]
    assert [(got[i].n_links, got[i].component_id, got[i].kept) for i in range(len(rows))] == [
        (n, g, g == i) for i, (n, g) in enumerate(zip(links, group))]


def test_vectors_of_an_empty_table(spark):
    assert vectors.linked_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0


def test_filters_in_every_order(spark):
    rng = random.Random(6)
    rows = [(rng.choice(["x", "y"]), *(rng.choice([True, False, None]) for _ in range(5))) for _ in range(400)]
    rows += [("clean", False, False, False, False, True)]
    table = spark.createDataFrame(rows, "part string, a boolean, b boolean, c boolean, d boolean, good boolean")
    got = audit.audit_filters(table, F.col("part"), {n.upper(): F.col(n) for n in "abcd"},
                              {"good_lost": F.col("good")}).collect()
    want, totals = set(), {}
    for part in ("x", "y", "clean"):
        own = [r for r in rows if r[0] == part]
        for order in itertools.permutations(range(4)):
            left = own
            for step, f in enumerate(order):
                gone = [r for r in left if r[1 + f]]
                left = [r for r in left if not r[1 + f]]
                failing = [r for r in own if r[1 + f]]
                alone = [r for r in failing if not any(r[1 + g] for g in range(4) if g != f)]
                totals[part, f] = totals.get((part, f), 0) + len(gone)
                want.add((part, "".join("ABCD"[k] for k in order), step + 1, len(left), len(gone),
                          len(failing) - len(gone), len(alone), sum(bool(r[5]) for r in gone), f))
    assert {tuple(r) for r in got} == {(*w[:-1], totals[w[0], w[-1]]) for w in want}
    assert len(got) == 3 * 24 * 4


def test_copies_come_after_the_first(spark):
    rows = [(3, "a"), (1, "a"), (1, "a"), (2, "b"), (None, "b"), (None, "c")]
    got = audit.with_later_copies(spark.createDataFrame(rows, "doc_id long, digest string")).collect()
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, [
        (3, "a", True), (1, "a", False), (1, "a", False), (2, "b", False), (None, "b", True), (None, "c", False)]))


def test_text_filters_match_their_definitions(spark, tmp_path):
    rng = random.Random(2)
    texts = [" ".join(rng.choice(["ab", "CD", "é", "x#", f"w{rng.randint(0, 99)}"][:rng.randint(1, 5)])
                      for _ in range(rng.randint(40, 70))) for _ in range(60)]
    texts += [*texts[:20], None, "", " \t", "ÄÖ " * 60, " ".join(f"w{i}" for i in range(70))]
    rows = [(i, t, rng.choice(["web", "book", None, ""]), "other") for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, source string, good string").write.parquet(
        f"{tmp_path}/documents.parquet")
    marks = [(i, rng.choice([0, 1, None]), rng.choice([0, 1])) for i in range(0, len(texts), 2)]
    spark.createDataFrame(marks, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    got = {(r.part, r.step): r for r in audit.filter_audit(spark, str(tmp_path)).where("filter_order = 'ECABD'").collect()}

    quality, toxic = {i: q for i, q, _ in marks}, {i: t for i, _, t in marks}
    left = rows
    fails = {
        "A": lambda i, t, own: len(own) < 50, "B": lambda i, t, own: 100 * len(set(own)) < 65 * len(own),
        "C": lambda i, t, own: 100 * len(re.findall("[A-Z]", t)) > 5 * len(t),
        "D": lambda i, t, own: bool(re.search(r"[#$%&*|]", t)),
        "E": lambda i, t, own: t in [x or "" for x in texts[:i]]}
    for step, name in enumerate("ECABD", 1):
        gone = [r for r in left if fails[name](r[0], r[1] or "", re.findall(r"[^\x20\x09-\x0D]+", r[1] or ""))]
        left = [r for r in left if r not in gone]
        for part in ("web", "book", ""):
            here = [r[0] for r in gone if (r[2] or "") == part]
            row = got[part, step]
            assert (row.kept, row.removed, row.good_lost, row.toxic_lost) == (
                sum((r[2] or "") == part for r in left), len(here),
                sum(quality.get(i) == 1 for i in here), sum(toxic.get(i) == 1 for i in here)), (part, name)


def test_round_trips_by_word_match_decoding_whole_texts():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL_FILE), "rb") as f:
        coder = pieces.PieceCodec(f.read())
    rng = random.Random(1)
    texts = ["".join(rng.choice(["a", "Wort", " ", "  ", "\n", "é", "漢", "🙂", "\u2581", "\x00", "<s>", "<0x41>"])
                     for _ in range(rng.randint(0, 40))) for _ in range(300)]
    ids, ends, _, returns = coder.encode(texts)
    assert returns.tolist() == [a == b for a, b in zip(coder.decode(np.split(ids, ends[:-1])), texts)]
    assert 0 < returns.sum() < len(texts)


def test_pieces_are_the_same_when_rare_words_are_forgotten(monkeypatch):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL_FILE), "rb") as f:
        data = f.read()
    texts = [f"the same words and number{i} word{i % 7} 漢{i}" for i in range(300)] + ["", "\x00"]
    whole = pieces.PieceCodec(data).encode(texts)
    monkeypatch.setattr(pieces, "REMEMBERED", 50)
    monkeypatch.setattr(pieces, "LEARNED_TOGETHER", 8, raising=False)
    coder, found, learned = pieces.PieceCodec(data), [], []
    original = coder.original.encode
    coder.original = type("Counted", (), {"encode": lambda self, words, **options: (
        learned.append(words), original(words, **options))[1]})()
    for k in range(0, len(texts), 10):
        found.append(coder.encode(texts[k:k + 10]))
    assert np.concatenate([ids for ids, *_ in found]).tolist() == whole[0].tolist()
    assert np.concatenate([np.diff(ends, prepend=0) for _, ends, *_ in found]).tolist() == \
        np.diff(whole[1], prepend=0).tolist()
    for k in (2, 3):
        assert np.concatenate([part[k] for part in found]).tolist() == whole[k].tolist()
    assert max(map(len, learned)) <= 8
    assert [w for part in learned for w in part].count(" same") == 1


def test_number_signs_are_no_letters():
    assert not language.gram_counts("½ ² Ⅷ 12 _ ٣").any() and language.gram_counts("一").any()
    every = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    assert language.NOT_LETTERS.sub("", every) == "".join(c for c in every if c.isalpha())


def test_letters_are_found_about_as_fast_as_word_characters():
    text = "some words in Latin, немного кириллицы, 漢字 " * 5000

    def seconds(pattern):
        return min(timeit.repeat(lambda: pattern.sub(" ", text), number=1, repeat=5))

    assert seconds(language.NOT_LETTERS) < 6 * seconds(re.compile(r"[\W\d_]+"))
