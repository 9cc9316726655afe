"""Ranked lexical search: the best documents for each of many queries, by Block-Max MaxScore.

Every task turns its documents into small inverted indexes, one after the other, and searches each for all queries.
A term's postings lie in packed blocks that carry the highest score within. Terms are taken by falling
bound until the terms left could no longer lift a new document into the best ones; from then on only documents
already met are looked up, and only in blocks whose highest score could still matter. The best documents
of all tasks are merged at the end.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leadlens.llm.decontaminate import words_of
from leadlens.sources.tables import read_table

#: Postings in a block.
BLOCK = 128
#: Bytes of query texts that a task holds at once; more queries are searched block by block.
QUERY_BYTES = 16 << 20
COUNTED = "term int, docs long, words long"
FOUND = "query int, doc_id long, score long"


def packed(values: np.ndarray) -> np.ndarray:
    """The same whole numbers in the smallest type that holds them."""
    return values.astype(np.min_scalar_type(int(values.max(initial=0))))


class Postings:
    """Documents that hold a term, in blocks: offsets from a block's first document and numbers of occurrences."""

    def __init__(self, docs: np.ndarray, often: np.ndarray, scores: np.ndarray):
        blocks = -(-len(docs) // BLOCK)
        padded = np.zeros((3, blocks * BLOCK), np.int64)
        padded[:, : len(docs)] = docs, often, scores
        padded[0, len(docs):] = docs[-1]
        at, n, score = padded.reshape(3, blocks, BLOCK)
        self.first, self.last, self.peaks = at[:, 0], at[:, -1], score.max(1)
        self.offsets, self.often = packed(at - self.first[:, None]), packed(n)
        self.bound = int(self.peaks.max())

    def unpack(self, blocks: np.ndarray | slice) -> tuple[np.ndarray, np.ndarray]:
        """Documents of some blocks, and how often each holds the term."""
        docs, often = (self.first[blocks, None] + self.offsets[blocks]).ravel(), self.often[blocks].ravel()
        return docs[often > 0], often[often > 0].astype(np.int64)


class Index:
    """An inverted index of some documents over the terms that queries ask for."""

    def __init__(self, doc_ids: np.ndarray, texts: Iterable[str | None], terms: dict[bytes, int], weights: np.ndarray, docs: int, words: int):
        self.doc_ids, self.weights = doc_ids, weights
        lengths, held, holders = np.zeros(len(doc_ids), np.int64), [], []
        for k, text in enumerate(texts):
            found = words_of(text)
            lengths[k] = len(found)
            numbers = [n for n in map(terms.get, found) if n is not None]
            held.append(np.array(numbers, np.int64))
            holders.append(np.full(len(numbers), k))
        self.norms = 8 * (10 + 90 * lengths * docs // max(words, 1))
        pairs, often = np.unique(np.concatenate([*held, np.empty(0, np.int64)]) * len(doc_ids) + np.concatenate([*holders, np.empty(0, np.int64)]), return_counts=True)
        term, doc = np.divmod(pairs, max(len(doc_ids), 1))
        scores = self.scores(term, doc, often)
        starts = np.flatnonzero(np.diff(term, prepend=-1))
        self.postings = {int(term[a]): Postings(doc[a:b], often[a:b], scores[a:b]) for a, b in zip(starts, [*starts[1:], len(term)])}

    def scores(self, term: np.ndarray | int, docs: np.ndarray, often: np.ndarray) -> np.ndarray:
        """What a term adds to the scores of documents that hold it `often` times."""
        return self.weights[term] * (1_000_000_000 * often // (1000 * often + self.norms[docs]))

    def search(self, query: Iterable[int], count: int, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents (by place) that can be among the `count` best with at least the score `least`, and their scores."""
        lists = sorted(((self.postings[t], t) for t in query if t in self.postings), key=lambda p: (-p[0].bound, p[1]))
        left = np.cumsum([p.bound for p, _ in reversed(lists)], dtype=np.int64)[::-1].tolist() + [0]
        total, k = np.zeros(len(self.doc_ids), np.int64), 0
        while k < len(lists) and left[k] >= least:  # a new document could still be good enough
            docs, often = lists[k][0].unpack(slice(None))
            total[docs] += self.scores(lists[k][1], docs, often)
            k += 1
            if len(total) > count:
                least = max(least, int(np.partition(total, -count)[-count]))
        found = np.flatnonzero(total)
        for (postings, term), rest in zip(lists[k:], left[k + 1:]):
            block = np.minimum(np.searchsorted(postings.last, found), len(postings.last) - 1)
            peak = np.where((postings.first[block] <= found) & (found <= postings.last[block]), postings.peaks[block], 0)
            good = total[found] + peak + rest >= least
            found, wanted = found[good], np.unique(block[good & (peak > 0)])
            docs, often = postings.unpack(wanted)
            total[docs] += self.scores(term, docs, often)
        found = found[total[found] >= max(least, 1)]
        return found, total[found]


class Best(NamedTuple):
    """The best documents of one query so far, best first."""

    doc_ids: np.ndarray
    scores: np.ndarray

    def merge(self, doc_ids: np.ndarray, scores: np.ndarray, count: int) -> Best:
        ids, scores = np.concatenate([self.doc_ids, doc_ids]), np.concatenate([self.scores, scores])
        order = np.lexsort((ids, -scores))[:count]
        return Best(ids[order], scores[order])


def term_counts(terms: Broadcast) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Documents that hold each term; term -1 counts all documents with a word, and their words."""
    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, docs, total = np.zeros(len(terms.value), np.int64), 0, 0
        for frame in frames:
            for text in frame["text"]:
                words = words_of(text)
                docs, total = docs + bool(words), total + len(words)
                held[[terms.value[w] for w in terms.value.keys() & set(words)]] += 1
        some = np.flatnonzero(held)
        yield pd.DataFrame({"term": [-1, *some], "docs": [docs, *held[some]], "words": [total, *np.zeros(len(some), np.int64)]})

    return count


def searcher(shared: Broadcast, count: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """The best documents of a task for each query."""
    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        terms, queries, weights, docs, words = shared.value
        best = [Best(np.empty(0, np.int64), np.empty(0, np.int64))] * len(queries)
        for frame in frames:
            index = Index(frame["doc_id"].to_numpy(), frame["text"], terms, weights, docs, words)
            for q, query in enumerate(queries):
                least = int(best[q].scores[-1]) if len(best[q].scores) == count else 1
                found, scores = index.search(query, count, least)
                best[q] = best[q].merge(index.doc_ids[found], scores, count)
        for q, (ids, scores) in enumerate(best):
            yield pd.DataFrame({"query": q, "doc_id": ids, "score": scores})

    return search


def query_blocks(queries: DataFrame) -> Iterator[list[tuple[object, set[bytes]]]]:
    """Queries and their terms, in blocks of about QUERY_BYTES; rows of one item_id are one query."""
    rows = queries.select("item_id", "text").where("text is not null").distinct()
    blocks = (rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // QUERY_BYTES + 1
    for k in range(blocks):
        found: dict[object, set[bytes]] = {}
        for item_id, text in rows.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == k).collect():
            found.setdefault(item_id, set()).update(words_of(text))
        yield list(found.items())


def search_documents(docs: DataFrame, queries: DataFrame, count: int = 10) -> DataFrame:
    """The `count` best documents of each query: (item_id, rank, doc_id, score), best first from rank 1.

    Terms are runs of letters and digits, without regard to the case of A-Z. Scores follow BM25 (k1 = 0.8, b = 0.9) in
    whole numbers, so that they do not depend on the order of adding; each term of a query counts once. Equal
    scores rank by ascending doc_id. Whole texts are searched. Documents without an id, and texts without terms,
    are never found, though the former count in the statistics; repeated rows are ranked separately. Rows of
    `queries` with equal item_id are one query, also those without one. Other columns are ignored.
    """
    spark, parts = docs.sparkSession, []
    for block in query_blocks(queries):
        terms = {t: k for k, t in enumerate(sorted(set().union(*(words for _, words in block))))}
        counted = docs.select("text").mapInPandas(term_counts(spark.sparkContext.broadcast(terms)), COUNTED)
        held = {t: (n, words) for t, n, words in counted.groupBy("term").agg(F.sum("docs"), F.sum("words")).collect()}  # one row for each term
        total, words = held.pop(-1, (0, 0))
        weights = np.array([math.floor(1000 * math.log((2 * total + 2) / (2 * held.get(k, (0,))[0] + 1))) for k in range(len(terms))], np.int64)
        shared = spark.sparkContext.broadcast((terms, [sorted(terms[w] for w in words_) for _, words_ in block], weights, total, words))
        found = docs.select("doc_id", "text").where("doc_id is not null").mapInPandas(searcher(shared, count), FOUND)
        names = spark.createDataFrame([(k, item_id) for k, (item_id, _) in enumerate(block)], T.StructType().add("query", T.IntegerType()).add(queries.schema["item_id"]))
        best = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
        parts.append(found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= count).join(names, "query"))
    every = parts[0]
    for part in parts[1:]:
        every = every.unionAll(part)
    return every.select("item_id", "rank", "doc_id", "score")


def benchmark_search(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents most like each benchmark item."""
    return search_documents(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


#: The same result in DuckDB SQL.
BENCHMARK_SEARCH_SQL = r"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                      '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+') AS words
    FROM documents),
items AS (
    SELECT DISTINCT item_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                                       '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM benchmark),
sizes AS (SELECT count(*) FILTER (len(words) > 0) AS docs, coalesce(sum(len(words)), 0)::BIGINT AS words FROM texts),
postings AS (SELECT doc_id, len(words) AS length, term, count(*) AS tf FROM (SELECT doc_id, words, unnest(words) AS term FROM texts) GROUP BY ALL),
weights AS (SELECT term, floor(1000 * ln((2 * any_value(docs) + 2) / (2 * count(*) + 1)))::BIGINT AS w FROM postings, sizes GROUP BY term),
scores AS (
    SELECT item_id, doc_id, sum(w * ((1000000000 * tf) // (1000 * tf + 8 * (10 + (90 * length * docs) // sizes.words))))::BIGINT AS score
    FROM items JOIN postings USING (term) JOIN weights USING (term), sizes GROUP BY ALL),
ranked AS (SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INT AS rank, doc_id, score FROM scores WHERE score > 0)
SELECT * FROM ranked WHERE rank <= 10
"""
