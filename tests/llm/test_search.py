"""Ranked search against SQL and against a plain scorer, also where most lists are only looked up. All texts are made up."""

import random

import duckdb
import numpy as np
import pytest

from leadlens.llm import search


def by_sql(documents, benchmark):
    db = duckdb.connect()
    db.register("documents", documents)
    db.register("benchmark", benchmark)
    return sorted(db.sql(search.BENCHMARK_SEARCH_SQL).fetchall())


def test_given_tables_rank_as_in_sql(spark, small):
    docs, items = (spark.read.parquet(f"{small}/{name}.parquet") for name in ("documents", "benchmark"))
    found = sorted(map(tuple, search.benchmark_search(spark, small).collect()))
    assert found and found == by_sql(docs.toPandas(), items.toPandas())


def test_odd_rows(spark, make_docs, odd_rows):
    docs = make_docs(odd_rows).withColumnRenamed("source", "score").withColumnRenamed("lang", "item_id")
    items = spark.createDataFrame([("a", "same row"), ("a", "PLAIN text, text!"), ("b", None), ("c", ""), (None, "row"), ("d", "unheard")], "item_id string, text string")
    rows = search.search_documents(docs, items).collect()
    assert sorted((r.rank, r.doc_id) for r in rows if r.item_id == "a") == [(1, 1), (2, 7), (3, 7), (4, 7)]
    assert {r.item_id for r in rows} == {"a", None}
    known = make_docs([r for r in odd_rows[:7] if r[0]])
    named = items.where("item_id is not null")
    assert sorted(map(tuple, search.search_documents(known, named).collect())) == by_sql(known.toPandas(), named.toPandas())
    assert search.search_documents(docs.limit(0), items).count() == 0
    assert search.search_documents(docs, items.limit(0)).count() == 0


@pytest.mark.parametrize("seed", range(4))
def test_skipping_blocks_loses_nothing(seed):
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(60)]
    odds = [1 / (i + 1) for i in range(60)]
    texts = [" ".join(rng.choices(words, odds, k=rng.randint(1, 60))) for _ in range(3000)]
    terms = {w.encode(): k for k, w in enumerate(words)}
    weights = np.array([1 + 40 * k for k in range(60)])
    index = search.Index(np.arange(3000), texts, terms, weights, 3000, 90_000)
    assert any(len(p.first) > 5 for p in index.postings.values())
    for _ in range(20):
        query = rng.sample(range(60), 12)
        full = np.zeros(3000, np.int64)
        for k in query:
            held = np.array([t.split().count(words[k]) for t in texts])
            full += np.where(held > 0, index.scores(k, np.arange(3000), held), 0)
        want = np.lexsort((np.arange(3000), -full))[:10]
        for least in (1, int(full[want[-1]])):
            found, scores = index.search(query, 10, least)
            best = search.Best(np.empty(0, np.int64), np.empty(0, np.int64)).merge(found, scores, 10)
            assert best.doc_ids.tolist() == want.tolist() and best.scores.tolist() == full[want].tolist()
