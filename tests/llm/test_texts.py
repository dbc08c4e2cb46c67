"""Corpus operators against brute-force versions, on small texts made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import re
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from ridgeline.llm import (benchmark, language, neighbours, passages, pieces, privacy, quality,
                           similarity, urls)
from ridgeline.llm.components import components

SCHEMA = "doc_id long, text string, score double, row string"


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Random prose with copies, near copies, shared passages, loops and odd rows."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdé") for _ in range(rng.randint(1, 6)))
    prose = [" ".join(word() for _ in range(rng.randint(1, 150))) for _ in range(30)]
    common = " ".join(word() for _ in range(70))
    near = [" ".join(w if k != 40 else word() for k, w in enumerate(common.split())) for _ in range(4)]
    joined = [f"{prose[k]} {common}\n{prose[k + 1]}" for k in range(5)]
    return [*prose, common, common, *near, *joined, prose[3], "ab " * 300, "a" * 900,
            None, "", "   \n", "x", "Zwei\tWörter"]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, 0.5, "other") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(4)


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def covered(starts: list[int], length: int, n: int) -> list[bool]:
    out = [False] * n
    for a in starts:
        out[a:a + length] = [True] * length
    return out


def test_repeated_passages(docs, texts):
    got = {r.doc_id: r for r in passages.remove_repeated_passages(docs, 20).collect()}
    seen = set()
    for i, text in enumerate(texts):
        own = words_of(text)
        windows = [tuple(own[k:k + 20]) for k in range(len(own) - 19)]
        gone = covered([k for k, w in enumerate(windows) if w in seen], 20, len(own))
        seen.update(windows)
        kept = " ".join(w for w, g in zip(own, gone) if not g)
        assert (got[i].n_words, got[i].kept_sha256) == (
            len(own), hashlib.sha256(kept.encode()).hexdigest()), i
        assert sum(r.end - r.start for r in got[i].removed) == sum(gone)


def test_only_similar_long_documents_are_compared(spark, monkeypatch):
    """Long texts that share three fifths of their words are told apart without their whole sets."""
    words = [f"w{k}" for k in range(3000)]
    texts = [words, words[:1800] + [f"x{k}" for k in range(1200)], words[:-1] + ["end"]]
    compared = []

    def verified(pairs, *args):
        compared.extend(tuple(sorted(pair)) for pair in pairs.collect())
        return original(pairs, *args)

    original = similarity._verified
    monkeypatch.setattr(similarity, "_verified", verified)
    docs = spark.createDataFrame([(k, " ".join(text)) for k, text in enumerate(texts)], "doc_id long, text string")
    got = {row.doc_id: row.component_id for row in similarity.linked_documents(docs, 3, Fraction(9, 10)).collect()}
    assert got == {0: 0, 1: 1, 2: 0}
    assert set(compared) == {(0, 2)}


@pytest.mark.parametrize("least", [Fraction(9, 10), Fraction(4, 5)])
def test_linked_documents(docs, texts, least):
    low = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    sets = []
    for text in texts:
        own = words_of((text or "").translate(low))
        sets.append({tuple(own[k:k + 3]) for k in range(max(len(own) - 2, 1))} if own else set())
    group = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            if sets[a] and sets[b] and len(sets[a] & sets[b]) >= least * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = [new if g == old else g for g in group]
    got = similarity.linked_documents(docs, 3, least).collect()
    assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in got) == [
        (i, len(s), g) for i, (s, g) in enumerate(zip(sets, group))]


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 90), (90, 90)], "a long, b long")
    got = {r.node: r.component for r in components(links).collect()}
    assert got == {**{i: 0 for i in range(41)}, 90: 90, 100: 90}


def test_direct_identifiers_and_sanitised_text(spark):
    # Made-up addresses and numbers.
    text = "Ünal: a.b@c.example, 10.0.0.255 or 10.0.0.256; card 4111 1111 1111 1111, call +49 30 1234567."
    rows = spark.createDataFrame([(1, text), (2, None), (3, "")], "doc_id long, text string")
    found = privacy.find_personal_data(rows).withColumnRenamed("doc_id", "k")
    got = {r.k: r for r in rows.join(found, F.col("doc_id") == F.col("k")).select(
        "k", "spans", privacy.sanitise(F.col("text"), F.col("spans")).alias("clean")).collect()}
    assert [(s.kind, text[s.start:s.end]) for s in got[1].spans] == [
        ("email", "a.b@c.example"), ("ip", "10.0.0.255"), ("card", "4111 1111 1111 1111"),
        ("phone", "+49 30 1234567")]
    assert got[1].clean == "Ünal: [EMAIL], [IP] or 10.0.0.256; card [CARD], call [PHONE]."
    assert (got[2].spans, got[2].clean, got[3].clean) == ([], None, "")


def test_terms_that_reveal_an_identifier(spark):
    # A made-up nickname that only ever stands beside one made-up address.
    rows = [(i, f"note {i} from zorblax at z@x.example today") for i in range(8)]
    rows += [(100 + i, f"note {i} from someone today") for i in range(60)]
    found = privacy.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string"))
    spans = {r.doc_id: [(s.kind, s.value) for s in r.spans] for r in found.collect()}
    assert spans[0] == [("remove", "zorblax"), ("email", "z@x.example")]
    assert all(not spans[100 + i] for i in range(60))


def test_revealing_terms_count_copies_once_and_look_at_whole_texts(spark):
    # Made-up nickname and address, far apart, in two different notes of many copies each.
    gap = " ".join(["today"] * 60)
    rows = [(i % 90, f"note {i % 2} from zorblax {gap} to z@x.example") for i in range(100)]
    rows += [(100 + i, f"note {i % 2} {i} from someone {gap} to nobody") for i in range(60)]
    found = privacy.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    spans = [[(s.kind, s.value) for s in r.spans] for r in found if r.doc_id < 100]
    assert spans == [[("remove", "zorblax"), ("email", "z@x.example")]] * 100
    assert len(found) == 160 and not any(r.spans for r in found if r.doc_id >= 100)


def test_leaked_items(spark):
    items = [(k, f"what is the {w} of {w}land in spring? it is {w}ville by the sea")
             for k, w in enumerate(["blor", "snee", "quix", "varn", "yompt"])]
    items = [(k, t.replace("? it", "? It")) for k, t in items]
    filler = " ".join(f"word{k}" for k in range(300))
    docs = [(1, f"{filler} {items[2][1].upper()} {filler}"), (2, filler), (3, None), (4, ""),
            (5, "what is the blor of blorland in spring?")]
    got = benchmark.leaked_items(spark.createDataFrame(docs, "doc_id long, text string"),
                                 spark.createDataFrame([*items, (9, None), (10, "")], "item_id long, text string"))
    assert {r.row.doc_id: [x.item_id for x in r.leaks] for r in got.collect()} == {
        1: [2], 2: [], 3: [], 4: [], 5: []}


def test_leaked_items_in_capitals_of_any_script(spark):
    # Made-up items; the documents hold them in capitals and with other punctuation.
    items = [(1, "¿Qué canción cantó la niña en otoño? Cantó «La estación» según la tradición."),
             (2, "Где находится большая синяя башня города? Она стоит у самой реки.")]
    docs = [(k, f"Más texto aquí. {t.upper().replace(' ', ' — ')} Fin.") for k, t in items]
    got = benchmark.leaked_items(spark.createDataFrame(docs, "doc_id long, text string"),
                                 spark.createDataFrame(items, "item_id long, text string"))
    assert {r.row.doc_id: [x.item_id for x in r.leaks] for r in got.collect()} == {1: [1], 2: [2]}


def test_leaked_items_do_not_depend_on_the_parts(spark):
    items = [(k, f"what is the {w} of {w}land in spring {'now ' * k}? It is {w}ville by the sea")
             for k, w in enumerate(["blor", "snee", "quix", "varn", "yompt", "drell", "fosk"])]
    docs = [(1, f"{items[0][1]} {items[6][1]} {items[3][1]}"), (2, items[5][1]), (2, items[5][1]),
            (None, items[4][1]), (4, None), (5, "what is the blor")]
    docs = spark.createDataFrame(docs, "doc_id long, text string")
    items = spark.createDataFrame([*items, (9, None), (10, "")], "item_id long, text string")

    def leaks(**limit):
        return sorted((str(r.row.doc_id), [(x.item_id, round(x.score, 9), x.question, x.answer) for x in r.leaks])
                      for r in benchmark.leaked_items(docs, items, **limit).collect())

    whole = leaks()
    assert [[x[0] for x in found] for _, found in whole] == [[0, 3, 6], [5], [5], [], [], [4]]
    assert leaks(max_items=2) == whole


def test_block_max_search_finds_all_items_above_the_threshold():
    rng = random.Random(1)
    items = [(i, " ".join(f"w{min(int(rng.expovariate(0.1)), 60)}" for _ in range(12))) for i in range(90)]
    index = benchmark.ItemIndex.build(items, 5)
    for _ in range(50):
        query = np.array(sorted(rng.sample(range(len(index.terms)), 12)))
        score = np.zeros(len(items))
        for t in query:
            np.add.at(score, index.postings[t][0], index.postings[t][1])
        assert {i for i, _ in index.search(query, 0.45)} == set(np.flatnonzero(score >= 0.45))


def test_piece_ids_match_and_round_trip(spark, docs, texts):
    from sentencepiece import SentencePieceProcessor
    original = SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL_FILE))
    for r in pieces.encode_texts(docs).collect():
        assert r.ids == original.encode(texts[r.row.doc_id] or "")
        assert r.round_trip and r.parity and r.n_tokens == len(r.ids)


def test_url_rules(spark):
    rules = [("allow", "org/"), ("block", "example.org/es/"), ("block", "com/de/")]
    cases = {"http://A.Example.ORG/es/1?q": ("a.example.org", "/es/1", "example.org/es/", "block"),
             "x://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
             "http://org": ("org", "", None, "allow"), "no url": ("", "", None, "allow"),
             "http://free-bets.com/fr/": ("free-bets.com", "/fr/", None, "block"),
             None: ("", "", None, "allow"), "": ("", "", None, "allow")}
    pages = spark.createDataFrame([(i, u, "h") for i, u in enumerate(cases)], "page_id long, url string, host string")
    got = urls.judge_urls(pages, rules, ["bets"]).orderBy("page_id").collect()
    assert [tuple(r)[1:] for r in got] == list(cases.values())


def test_colliding_digests_are_told_apart():
    stored = urls.DigestArray(np.array([7, 7], np.uint64), np.array([1, 2], np.uint64),
                              np.frombuffer(b"ab", np.uint8))
    assert [stored._string(0), stored._string(1)] == [b"a", b"b"]
    assert not stored.contains(["c"]).any()


def test_models_learn_and_handle_odd_texts(spark, small_dir):
    read = lambda name: spark.read.parquet(f"{small_dir}/{name}.parquet")
    predicted = language.language_predictions(spark, small_dir).join(read("documents"), "doc_id")
    assert predicted.where("held_out").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.9
    scored = quality.quality_scores(spark, small_dir).join(read("labels"), "doc_id").where("held_out")
    assert scored.agg(F.avg((F.col("quality") == F.col("predicted")).cast("int"))).first()[0] > 0.85
    odd = spark.createDataFrame([(1, None, None), (2, "", 0), (3, "12 %", 4)], "doc_id long, text string, n_chars long")
    model = quality.fit_quality_model(odd.withColumn("quality", F.lit(1)).limit(0))
    assert all(0 <= r.score <= 1 for r in quality.score_quality(odd, model).collect())
    assert {r.lang_pred for r in language.identify_languages(odd, None).collect()} == {"und"}


def test_documents_without_any_label_are_kept(spark, tmp_path):
    spark.createDataFrame([(9, 1), (1, None)], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    docs = spark.createDataFrame([(1, "A clean text.", 13), (2, None, None)], "doc_id long, text string, n_chars long")
    assert corpus_pipeline.keep_good_texts(spark, docs, str(tmp_path)).count() == 2


@pytest.mark.parametrize("most", [8192, 64])
def test_nearest_vectors(spark, monkeypatch, most):
    # With the smaller bound, all vectors crowd into four cells that have to be divided.
    if most == 64:
        for name, value in (("CELL_ROWS", 16), ("MOST_CELLS", 4), ("MOST_CELL_ROWS", most)):
            monkeypatch.setattr(neighbours, name, value)
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(400, 8)).astype(np.float32)
    vectors[100:160] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(900, None), (901, [0.0] * 8), (902, [float("nan")] * 8), (903, [None] + [1.0] * 7)]
    rows = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = neighbours.nearest(neighbours.build_graph(rows), rows.where("vec_id % 20 = 0"), 5).collect()
    exact = vectors.astype(float) @ vectors.T.astype(float)
    hits = 0
    for q in range(0, 400, 20):
        order = [i for i in np.lexsort((np.arange(400), -exact[q])) if i != q][:5]
        hits += len({r.vec_id for r in got if r.query_id == q} & set(order))
    assert hits >= 0.9 * 100 and all(r.vec_id < 900 and r.query_id < 900 for r in got)
