"""The divergence audit against SQL, and its shares against Python's whole numbers. All texts are made up."""

import random

import duckdb
import numpy as np

from leadlens.llm import divergence


def by_sql(docs):
    db = duckdb.connect()
    db.register("documents", docs.toPandas())
    return sorted(db.sql(divergence.SOURCE_DIVERGENCE_SQL).fetchall())


def test_given_documents_diverge_as_in_sql(spark, small):
    found = sorted(map(tuple, divergence.document_source_divergence(spark, small).collect()))
    assert found and found == by_sql(spark.read.parquet(f"{small}/documents.parquet"))


def test_odd_rows_and_many_shards(spark, make_docs, odd_rows, monkeypatch):
    rng = random.Random(3)
    made = [(100 + k, " ".join(rng.choices(["Äpfel", "und", "Birnen", "x", "Yz", "a1b"], k=9)), "de", rng.choice("pqr")) for k in range(60)]
    docs = make_docs(odd_rows + made).withColumnRenamed("n_chars", "term")
    want = by_sql(docs)
    assert sorted(map(tuple, divergence.source_divergence(docs).collect())) == want
    assert {r[3] for r in want if r[2] == "pair" and r[0] == ""} == set()  # one source only
    assert (("fr", "web") in {r[:2] for r in want}) is False  # neither another source nor common words
    monkeypatch.setattr(divergence, "SHARD_CELLS", 4)
    assert sorted(map(tuple, divergence.source_divergence(docs).collect())) == want
    assert divergence.source_divergence(docs.limit(0)).count() == 0


def test_shares_are_exact_for_huge_counts():
    rng = random.Random(1)
    totals = [rng.randint(1, 9 * 10 ** 15) for _ in range(500)]
    counts = [rng.randint(0, t) for t in totals]
    assert divergence.billionths(np.array(counts), np.array(totals)).tolist() == [10 ** 9 * c // t for c, t in zip(counts, totals)]
    assert divergence.billionths(np.array([7]), 7).tolist() == [10 ** 9]
