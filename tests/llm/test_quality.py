"""Quality rules: counts against plain ones, decoding against all paths, and held-out labels. Made-up texts stand for poor ones."""

import itertools
import random
import re
from collections import Counter

import numpy as np

from leadlens.llm import quality

WORD = re.compile("[^\x20\x09-\x0D]+")


def plain_counts(text):
    text = text or ""
    words, seen, again, marked = WORD.findall(text), set(), 0, set()
    windows = [tuple(words[i: i + 5]) for i in range(len(words) - 4)]
    often = Counter(windows)
    for i, window in enumerate(windows):
        marked.update(range(i, i + 5) if often[window] > 1 else ())
    for line in text.split("\n"):
        if WORD.search(line):
            again += line in seen
            seen.add(line)
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), again, len(marked)


def test_counts_are_exact(spark, make_docs, odd_rows, small):
    rng = random.Random(5)
    texts = ["".join(rng.choices("aab é#|\n\t\x0b\x1c ", k=rng.randint(0, 120))) for _ in range(400)] + ["a " * 5, "a " * 6, "\n\n", "x\n\nx\n x"]
    texts += [r.text for r in spark.read.parquet(f"{small}/documents.parquet").collect()]
    assert [quality.describe(t).counts for t in texts] == [plain_counts(t) for t in texts]
    docs = make_docs(odd_rows).withColumnRenamed("n_chars", "kept")
    rows = quality.apply_rules(docs, None).collect()
    assert sorted(tuple(r[c] for c in quality.MEASURES) for r in rows) == sorted(plain_counts(r[1]) for r in odd_rows)
    assert all(r.base_failed == (r.n_words < 10 or 100 * r.n_repeat_words > 20 * r.n_words) and r.kept == (not r.base_failed) for r in rows)
    assert quality.apply_rules(docs.limit(0), None).count() == 0


def test_decoding_finds_the_likeliest_path():
    rng = np.random.default_rng(2)
    for _ in range(50):
        model = quality.LineModel(rng.normal(size=quality.FEATURES), rng.normal(size=(2, 2)) * 2)
        lines = rng.normal(size=(rng.integers(1, 9), quality.FEATURES))
        odds = lines @ model.weights
        best = max(itertools.product((0, 1), repeat=len(lines)),
                   key=lambda p: sum(odds[k] for k, y in enumerate(p) if y) + sum(model.follow[a, b] for a, b in zip(p, p[1:])))
        assert model.boilerplate(lines).tolist() == list(map(bool, best))
    assert model.boilerplate(lines[:0]).tolist() == []


def prose(rng, lines):
    words = [a + b + c for a in "bdfgk" for b in "aeiou" for c in "lmnrst"]
    return [" ".join(rng.choices(words, k=rng.randint(8, 25))).capitalize() + "." for _ in range(lines)]


def menu(rng, lines):
    return [" | ".join(w.split()[0] for w in prose(rng, rng.randint(4, 9))) for _ in range(lines)]


def test_held_out_texts_and_mixed_pages(spark, make_docs):
    rng = random.Random(8)
    texts = [(k, "\n".join((prose if k % 3 else menu)(rng, rng.randint(2, 9)))) for k in range(400)]
    labels = spark.createDataFrame([(k, int(k % 3 > 0)) for k in range(300)] + [(None, 1), (3, None)], "doc_id long, quality int")
    model = quality.learn_lines(make_docs(texts), labels)
    pages = [(1000, "\n".join(menu(rng, 2) + prose(rng, 12))), (1001, "\n".join(menu(rng, 12) + prose(rng, 1)))]
    kept = {r.doc_id: r for r in quality.apply_rules(make_docs(texts + pages), model).collect()}
    assert all(kept[k].kept == (k % 3 > 0) for k in range(300, 400))
    assert kept[1000].kept and 0.5 < kept[1000].content_share < 1
    assert not kept[1001].kept and 0 < kept[1001].content_share < 0.5
    assert quality.learn_lines(make_docs(texts), labels.where("quality = 1")) is None
    assert quality.learn_lines(make_docs(texts), labels.limit(0)) is None
