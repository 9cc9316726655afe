"""Toxicity and language: exact neighbours, accuracy on texts not learned from, and odd rows.

All texts are made up; the words that stand for abuse are invented.
"""

import random

import numpy as np

from leadlens.llm import language, toxicity


def toxic_texts(count, seed, start=0):
    rng = random.Random(seed)
    words = [f"{a}{b}{c}" for a in "bdfgk" for b in "aeiou" for c in "lmnrst"]
    for i in range(start, start + count):
        bad = i % 5 == 0
        text = [rng.choice(words) for _ in range(40)] + ([rng.choice(["zorblak", "Zorblaken", "vexnip"])] * 2 if bad else [])
        rng.shuffle(text)
        yield i, " ".join(text), int(bad)


def test_nearest_examples_are_exact():
    rng = np.random.default_rng(4)
    examples = toxicity.ToxicExamples([f"t{i}".encode() for i in range(30)], np.ones(30))
    rows = []
    for i in range(500):
        terms = tuple(sorted(rng.choice(30, rng.integers(1, 6), replace=False).tolist()))
        weights = rng.random(len(terms)) + 0.1
        rows.append((i, i % 3 == 0, terms, weights / np.linalg.norm(weights)))
    examples.index(rows)
    dense = np.zeros((500, 30))
    for i, _, terms, weights in rows:
        dense[i, list(terms)] = weights
    for _, _, terms, weights in rows[:60]:
        near, cosine = examples.nearest(terms, weights, 15)
        query = np.zeros(30)
        query[list(terms)] = weights
        assert np.allclose(cosine, np.sort(dense @ query)[::-1][:15])
        assert np.allclose(dense[examples.ids[near]] @ query, cosine)


def test_held_out_texts_are_told_apart(spark, make_docs, odd_rows):
    seen, unseen = list(toxic_texts(400, 1)), list(toxic_texts(100, 2, start=1000))
    docs = make_docs([(i, t) for i, t, _ in seen + unseen] + [(r[0] and r[0] + 5000, r[1]) for r in odd_rows]).withColumnRenamed("n_chars", "score")
    labels = spark.createDataFrame([(i, y) for i, _, y in seen] + [(None, 1), (3, None), (0, 1)], "doc_id long, toxic int")
    found = {r.doc_id: r for r in toxicity.score_toxicity(docs, labels).collect()}
    assert all((found[i].score >= 0.3) == bool(y) for i, _, y in unseen)
    assert all(0 <= r.score <= 1 for r in found.values())
    assert all(e % 5 == 0 for i, _, y in unseen if y for e in found[i].evidence)
    clean = toxicity.drop_toxic(docs, labels)
    assert clean.columns == docs.columns and clean.count() == docs.count() - 100
    assert {r.score for r in toxicity.score_toxicity(docs, labels.limit(0)).collect()} == {0.5}
    assert toxicity.score_toxicity(docs.limit(0), labels).count() == 0


def test_all_words_find_neighbours(spark, make_docs):
    texts = list(toxic_texts(60, 4))
    docs = make_docs([(i + n, t) for n in (0, 1000) for i, t, _ in texts])
    labels = spark.createDataFrame([(i, y) for i, _, y in texts], "doc_id long, toxic int")
    found = {r.doc_id: r.evidence for r in toxicity.score_toxicity(docs, labels).collect()}
    assert all(found[i + 1000][0] == i for i, _, _ in texts)


def test_documents_stay_without_clean_examples(spark, make_docs):
    docs = make_docs([(i, t) for i, t, _ in toxic_texts(20, 3)])
    for labels in ([], [(1000, 1), (1001, 0)], [(0, 1), (5, 1)]):
        kept = toxicity.drop_toxic(docs, spark.createDataFrame(labels, "doc_id long, toxic int"))
        assert sorted(kept.collect()) == sorted(docs.collect())


def test_page_languages(spark, make_docs):
    said = {"en": "the weather this morning was fine and the others thought so", "fr": "le temps de ce matin était beau et les autres pensaient", "de": "das wetter heute morgen war schön und die anderen dachten"}
    docs = make_docs([(i, text, lang) for i, (lang, text) in enumerate(list(said.items()) * 3)] + [(99, None, "en"), (98, "unknown", None)])
    pages = [(i * 3 + k, f"https://www.site.{lang}/{i}", f'<html lang="{lang}"><script>var le = "la";</script><p>{" ".join(text.split()[i:])}</p>')
             for i in range(4) for k, (lang, text) in enumerate(said.items())]
    odd = [(50, "https://other.de/x", None), (51, None, None), (52, "not an address", "<html lang=fr>"), (53, "https://www.site.fr/9", "<p></p>"), (None, None, "<p>das wetter</p>"), (0, pages[0][1], pages[0][2])]
    found = language.identify_languages(spark.createDataFrame(pages + odd, "page_id long, url string, html string"), docs).collect()
    assert len(found) == len(pages) + len(odd)
    by_id = {r.page_id: r for r in found}
    assert all(by_id[i].lang == url.split("/")[2].split(".")[-1] for i, url, _ in pages)
    assert by_id[52].lang == by_id[53].lang == "fr" and by_id[None].lang == "de" and by_id[50].lang == "de"
    assert all(0 < r.probability <= 1 for r in found)
    assert language.identify_languages(spark.createDataFrame([], "page_id long, url string, html string"), docs).count() == 0
    assert language.identify_languages(spark.createDataFrame(pages, "page_id long, url string, html string"), docs.limit(0)).count() == 0
