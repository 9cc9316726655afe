"""Toxicity by nearest labelled examples under exact TF-IDF cosine over all words.

A text is described by all its words, and besides by telling terms: words and first letters of words that
labelled examples tie to toxic texts. First letters also catch inflected and compound abuse. The telling terms weigh
more than the other words together, so that a few of them count in a long text too. Neighbours are found exactly with a
block-max index: examples of similar vocabulary form a block. Rare terms are looked up in an inverted index over all
blocks; terms that are common in a block are compared only if their largest weights there could still lift one of its examples
among the nearest. The votes of the nearest ones, weighted by distance and calibrated on the examples themselves, give the score; the
examples are the evidence for it.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlens.llm.decontaminate import words_of
from leadlens.sources.tables import read_table

#: Labelled documents to learn from at most.
EXAMPLES = 20_000
#: Length of the telling terms' part of a vector; that of all words has length 1.
TELLING = 8.0
#: Examples that vote, and texts compared with the examples at once.
NEIGHBOURS, BATCH = 15, 64
#: Blocks of examples at most, and the share of a block's examples that hold its common terms at least.
BLOCKS, COMMON = 8, 1 / 8
PREFIXES = (4, 5)
#: An example's place and its weight for a term.
POSTING = np.dtype([("place", np.int32), ("weight", np.float32)])
#: Term counts that are added up together.
COUNTS = 1 << 16


def terms_of(word: bytes) -> set[bytes]:
    """A word and its beginnings (marked by *)."""
    return {word} | {word[:n] + b"*" for n in PREFIXES if len(word) >= n}


def word_hashes(words: Counter[bytes] | set[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


class Block(NamedTuple):
    """Examples of similar vocabulary (a range of places) and their weights for the terms that are common among them."""

    start: int
    end: int
    column: np.ndarray
    weights: np.ndarray
    peaks: np.ndarray


def similar(vectors: np.ndarray, count: int, rounds: int = 5) -> np.ndarray:
    """Group unit vectors (rows) by the nearest of `count` centres that start far apart and move to their means."""
    centres = vectors[:1]
    while len(centres) < count:
        nearest = (vectors @ centres.T).max(1)
        centres = np.vstack([centres, vectors[nearest.argmin()]])
    for _ in range(rounds):
        group = (vectors @ centres.T).argmax(1)
        sums = np.stack([vectors[group == g].sum(0) for g in range(count)])
        centres = sums / np.maximum(np.linalg.norm(sums, axis=1), 1e-12)[:, None]
    return (vectors @ centres.T).argmax(1)


class ToxicExamples:
    """Labelled examples as sparse unit vectors over telling terms and all words, ready for exact neighbour search.

    Terms are numbered: first the telling ones, then the examples' words, given by their sorted hashes. `idf` has the
    weights of both, and `unseen` is the weight of words that no example holds.
    """

    def __init__(self, telling: list[bytes], idf: np.ndarray, words: np.ndarray = np.empty(0, np.uint64), unseen: float = 1.0):
        self.number = {t: i for i, t in enumerate(telling)}
        self.idf, self.words = np.append(idf, unseen), words  # number -1 stands for unseen words
        self.known: dict[bytes, int] = {}  # numbers of words met before, and the telling terms of those that have any
        self.telling: dict[bytes, tuple[int, ...]] = {}
        self.packed: list[tuple[int, int, bytes, bytes]] = []  # examples that the first vote indexes, in its own process

    def counts(self, text: str | None) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Telling terms and how often they occur, then the same for all words (-1: in no example)."""
        words, telling = Counter(words_of(text)), Counter()
        new = [w for w in words if w not in self.known]
        if new:
            if len(self.known) > 200_000:  # only saves work; words are looked up again
                self.known, new = {}, list(words)
            hashes = word_hashes(new)
            at = np.searchsorted(self.words, hashes)
            found = self.words[np.minimum(at, len(self.words) - 1)] == hashes if len(self.words) else np.zeros(len(new), bool)
            self.known.update(zip(new, np.where(found, at + len(self.number), -1).tolist()))
            for word in new:
                if word not in self.telling and (terms := terms_of(word) & self.number.keys()):
                    self.telling[word] = tuple(self.number[t] for t in terms)
        for word in words.keys() & self.telling.keys():
            for term in self.telling[word]:
                telling[term] += words[word]
        return (np.fromiter(telling, np.int64, len(telling)), np.fromiter(telling.values(), float, len(telling)),
                np.fromiter(map(self.known.__getitem__, words), np.int64, len(words)), np.fromiter(words.values(), float, len(words)))

    def vector(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """The text's terms and their TF-IDF weights; of unit length together with the words in no example."""
        telling, often, words, n = self.counts(text)
        if not len(words):
            return words, n
        weights = (1 + np.log(n)) * self.idf[words]
        weights = weights[words >= 0] / np.linalg.norm(weights)
        if len(telling):
            extra = (1 + np.log(often)) * self.idf[telling]
            weights = np.concatenate([TELLING * extra / np.linalg.norm(extra), weights]) / np.hypot(1, TELLING)
        terms = np.concatenate([telling, words[words >= 0]])
        order = np.argsort(terms)
        return terms[order], weights[order]

    def index(self, examples: list[tuple[int, int, np.ndarray, np.ndarray]]) -> None:
        """Build the index of (doc_id, label, terms, weights)."""
        plain, rows = [e for e in examples if not len(e[2])], [e for e in examples if len(e[2])]
        self.rate = (sum(e[1] for e in examples) + 1) / (len(examples) + 2)
        self.plain_score = (sum(e[1] for e in plain) + self.rate) / (len(plain) + 1)
        self.ids, self.labels = np.array([e[0] for e in rows], np.int64), np.array([e[1] for e in rows], float)
        if not rows:
            return
        # Blocks: grouped by the words that most examples hold.
        held = np.zeros(len(self.idf), np.int64)
        for _, _, terms, _ in rows:
            held[np.asarray(terms)] += 1
        axis = np.full(len(held), -1, np.int16)
        frequent = np.argsort(-held, kind="stable")[:256]
        axis[frequent] = np.arange(len(frequent))
        shape = np.zeros((len(rows), len(frequent)), np.float32)
        for k, (_, _, terms, weights) in enumerate(rows):
            on = axis[np.asarray(terms)]
            shape[k, on[on >= 0]] = np.asarray(weights)[on >= 0]
        shape /= np.maximum(np.linalg.norm(shape, axis=1), 1e-12)[:, None]
        group = similar(shape, min(BLOCKS, len(rows)))
        order = np.argsort(group, kind="stable")
        rows, group = [rows[k] for k in order], group[order]
        self.ids, self.labels = self.ids[order], self.labels[order]

        self.blocks: list[Block] = []
        for start, end in zip(edges := np.flatnonzero(np.diff(group, prepend=-1)).tolist(), [*edges[1:], len(rows)]):
            inside = np.zeros(len(held), np.int32)
            for _, _, terms, _ in rows[start:end]:
                inside[np.asarray(terms)] += 1
            common = np.flatnonzero(inside > COMMON * (end - start))
            column = np.full(len(held), -1, np.int16 if len(common) < 1 << 15 else np.int32)
            column[common] = np.arange(len(common))
            held[common] -= inside[common]
            dense = np.zeros((len(common), end - start))
            for k, (_, _, terms, weights) in enumerate(rows[start:end]):
                at = column[np.asarray(terms)]
                dense[at[at >= 0], k] = np.asarray(weights)[at >= 0]
            self.blocks.append(Block(start, end, column, dense, dense.max(1, initial=0)))
        # The other terms: postings by term, filled in example by example.
        self.starts = np.concatenate([[0], np.cumsum(held)])
        postings, free = np.zeros(self.starts[-1], POSTING), self.starts[:-1].copy()
        for block in self.blocks:
            for k in range(block.start, block.end):
                terms = np.asarray(rows[k][2])
                rare = block.column[terms] < 0
                at = free[terms[rare]]
                postings["place"][at], postings["weight"][at] = k, np.asarray(rows[k][3])[rare]
                free[terms[rare]] += 1
        self.postings = postings.view(np.int64)  # plain numbers are joined much faster

    def cosines(self, vectors: list[tuple[np.ndarray, np.ndarray]], count: int) -> np.ndarray:
        """Cosine of each vector with each example; lower for some of those that are not among its `count` nearest."""
        found = np.zeros((len(vectors), len(self.ids)))
        for i, (terms, weights) in enumerate(vectors):
            start, end = self.starts[terms], self.starts[terms + 1]
            some = end > start
            parts = [slice(a, b) for a, b in zip(start[some].tolist(), end[some].tolist())]
            if parts:
                held = np.concatenate([self.postings[p] for p in parts]).view(POSTING)
                found[i] = np.bincount(held["place"], held["weight"] * np.repeat(weights[some], (end - start)[some]), len(self.ids))
        asked = []
        for block in self.blocks:
            query = np.zeros((len(vectors), len(block.peaks)))
            for i, (terms, weights) in enumerate(vectors):
                column = block.column[terms]
                query[i, column[column >= 0]] = weights[column >= 0]
            asked.append(query)
        bounds = np.stack([q @ b.peaks + found[:, b.start: b.end].max(1) for q, b in zip(asked, self.blocks)], 1)
        least = np.zeros(len(vectors))
        for turn in range(2):  # first the most promising block of each vector, then all others that can still matter
            first = np.arange(len(self.blocks)) == bounds.argmax(1)[:, None]
            for k, (query, block) in enumerate(zip(asked, self.blocks)):
                now = np.flatnonzero(~first[:, k] & (bounds[:, k] >= least - 1e-9) if turn else first[:, k])
                if len(now):
                    found[now, block.start: block.end] += query[now] @ block.weights
                    if not turn and block.end - block.start > count:
                        least[now] = np.partition(found[now, block.start: block.end], -count, axis=1)[:, -count]
        return found

    def nearest(self, terms: tuple[int, ...] | np.ndarray, weights: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
        """The `count` examples of largest cosine, exactly; ties go to smaller ids."""
        return largest(self.cosines([(np.asarray(terms), weights)], count)[0], count, self.ids)

    def votes(self, texts: list[str | None], own: list[int] | None = None) -> Iterator[tuple[float, list[int]] | None]:
        """Share of toxic neighbours weighted by nearness, drawn to the overall rate, and their ids.

        Texts without words have none. `own` names an example for each text that has no vote on it.
        """
        if self.packed or not hasattr(self, "ids"):
            self.index([(i, y, np.frombuffer(t, np.int32), np.frombuffer(w, np.float32)) for i, y, t, w in self.packed])
            self.packed = []
        for start in range(0, len(texts), BATCH):
            vectors = [self.vector(t) if t else None for t in texts[start: start + BATCH]]
            known = [v for v in vectors if v and len(v[0])]
            cosines = iter(self.cosines(known, NEIGHBOURS + bool(own)) if len(self.ids) and known else ())
            for i, vector in enumerate(vectors, start):
                if not vector or not len(vector[0]) or not len(self.ids):
                    yield None
                    continue
                near, cosine = largest(next(cosines), NEIGHBOURS + bool(own), self.ids)
                if own:
                    other = self.ids[near] != own[i]
                    near, cosine = near[other][:NEIGHBOURS], cosine[other][:NEIGHBOURS]
                pull = 1 / (0.1 + 1 - np.minimum(cosine, 1))
                yield float((pull @ self.labels[near] + self.rate) / (pull.sum() + 1)), self.ids[near[:3]].tolist()


class Learned(NamedTuple):
    """Examples, the steps that turn votes into scores, and the number of clean examples."""

    examples: Broadcast
    steps: np.ndarray
    clean: int


def largest(scores: np.ndarray, count: int, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places and values of the `count` largest scores above 0; ties go to smaller ids."""
    least = np.partition(scores, -count)[-count] - 1e-9 if len(scores) > count else 0
    at = np.flatnonzero((scores >= least) & (scores > 0))
    at = at[np.lexsort((ids[at], -np.round(scores[at], 12)))[:count]]
    return at, scores[at]


def monotone_fit(votes: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Rising steps (vote, share of label 1) that fit best, by pooling neighbours that fall."""
    pools: list[list[float]] = []
    for vote, label in sorted(zip(votes.tolist(), labels.tolist())):
        pools.append([vote, label, 1.0])
        while len(pools) > 1 and pools[-2][1] / pools[-2][2] >= pools[-1][1] / pools[-1][2]:
            v, y, n = pools.pop()
            pools[-1] = [(pools[-1][0] * pools[-1][2] + v * n) / (pools[-1][2] + n), pools[-1][1] + y, pools[-1][2] + n]
    return np.array([[v, (y + 0.5) / (n + 1)] for v, y, n in pools])


def term_counts(per_text: Callable[[str | None], set[bytes]]) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Counts, for each term, the texts that hold it and the toxic ones among them."""
    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            total, toxic = Counter(), Counter()
            for text, label in zip(frame["text"], frame["toxic"]):
                terms = per_text(text)
                total.update(terms)
                toxic.update(terms if label == 1 else ())
            yield pd.DataFrame({"term": list(total), "n": list(total.values()), "toxic": [toxic[t] for t in total]})

    return count


def learn_examples(docs: DataFrame, labels: DataFrame) -> Learned:
    """Learn from at most EXAMPLES labelled documents; texts that occur repeatedly count once.

    Labels are (doc_id, toxic). The sample is the same on each run. Document frequencies cover all documents.
    """
    spark = docs.sparkSession
    chosen = (labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(EXAMPLES))
    chosen = spark.createDataFrame(chosen.collect(), "doc_id long, toxic int")  # bounded by EXAMPLES
    hashed = docs.join(F.broadcast(chosen), "doc_id").select("doc_id", "toxic", F.xxhash64("text").alias("text_hash"))
    single = hashed.groupBy("text_hash").agg(F.min(F.struct("doc_id", "toxic")).alias("first")).select("first.*").collect()
    chosen = spark.createDataFrame(single, "doc_id long, toxic int")
    texts = docs.join(F.broadcast(chosen), "doc_id").select("doc_id", "toxic", "text")

    rate = F.lit((sum(r.toxic for r in single) + 1) / (len(single) + 2))
    share = F.col("toxic") / F.col("n")
    # Lower end of the 95 % interval of the toxic share.
    least = (share + 1.92 / F.col("n") - 1.96 * F.sqrt(share * (1 - share) / F.col("n") + 0.96 / F.pow("n", F.lit(2)))) / (1 + 3.84 / F.col("n"))
    of_text = term_counts(lambda text: set().union(*map(terms_of, set(words_of(text)))))
    terms = (texts.mapInPandas(of_text, "term binary, n long, toxic long").groupBy("term")
             .agg(F.sum("n").alias("n"), F.sum("toxic").alias("toxic"))
             .where((F.col("n") >= 5) & (least >= F.least(3 * rate, (1 + rate) / 2))).orderBy(F.desc("toxic"), "term"))
    telling = [bytes(r.term) for r in terms.collect()]  # each in 5 examples at least, of which there are EXAMPLES at most

    def distinct_words(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield pd.DataFrame({"word": word_hashes(set().union(*map(words_of, frame["text"]))).view(np.int64)})

    words = np.sort(texts.mapInPandas(distinct_words, "word long").distinct().toArrow()["word"].to_numpy().view(np.uint64))
    size = len(telling) + len(words)
    known = spark.sparkContext.broadcast(ToxicExamples(telling, np.ones(size), words))

    def frequencies(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = np.zeros(size + 1, np.int64)
        for frame in frames:
            held[-1] += len(frame)
            for text in frame["text"]:
                terms, _, words, _ = known.value.counts(text)
                held[terms] += 1
                held[words[words >= 0]] += 1
        yield pd.DataFrame([(at, held[at: at + COUNTS].tobytes()) for at in range(0, size + 1, COUNTS)], columns=["at", "held"])

    def add(parts: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"at": parts["at"][:1], "held": [sum(np.frombuffer(h, np.int64) for h in parts["held"]).tobytes()]})

    found, kind = np.zeros(size + 1), "at int, held binary"
    for at, held in docs.select("text").mapInPandas(frequencies, kind).groupBy("at").applyInPandas(add, kind).collect():
        found[at: at + COUNTS] = np.frombuffer(held, np.int64)
    known.destroy()
    idf = np.log((1 + found[-1]) / (1 + found)) + 1
    # A word in no example counts as one that only its own text holds.
    examples = ToxicExamples(telling, idf[:-1], words, float(np.log((1 + found[-1]) / 2) + 1))
    ready = spark.sparkContext.broadcast(examples)

    def vectors(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = [ready.value.vector(text) for text in frame["text"]]
            yield pd.DataFrame({"doc_id": frame["doc_id"], "toxic": frame["toxic"], "terms": [t.astype(np.int32).tobytes() for t, _ in rows],
                                "weights": [w.astype(np.float32).tobytes() for _, w in rows]})

    sample = texts.mapInPandas(vectors, "doc_id long, toxic int, terms binary, weights binary").dropDuplicates(["doc_id"])
    # One partition at a time: only the packed examples themselves are ever held here as a whole.
    examples.packed = sorted((r.doc_id, r.toxic, bytes(r.terms), bytes(r.weights)) for r in sample.toLocalIterator())
    ready.destroy()
    clean = sum(not toxic for _, toxic, _, _ in examples.packed)
    indexed = spark.sparkContext.broadcast(examples)
    examples.packed = []

    def own_votes(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            votes = indexed.value.votes(frame["text"].tolist(), frame["doc_id"].tolist())
            yield pd.DataFrame([(v[0], y) for v, y in zip(votes, frame["toxic"]) if v], columns=["vote", "toxic"])

    votes = texts.mapInPandas(own_votes, "vote double, toxic int").toArrow()
    steps = monotone_fit(votes["vote"].to_numpy(), votes["toxic"].to_numpy()) if len(votes) else np.array([[0.0, 0.0], [1.0, 1.0]])
    return Learned(indexed, steps, clean)


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Add `score` (0 to 1, how likely the text is toxic) and `evidence` (ids of its nearest examples).

    Whole texts are scored. Null and empty texts get the toxic share of such examples and no evidence.
    Without labels every score is one half. Repeated rows score alike.
    Input columns named like an added one are replaced.
    """
    return add_scores(docs, learn_examples(docs, labels))


def add_scores(docs: DataFrame, learned: Learned) -> DataFrame:
    """Add `score` and `evidence` by examples learned before."""
    examples, steps, _ = learned

    def score(texts: pd.Series) -> pd.DataFrame:
        votes = examples.value.votes(texts.tolist())
        rows = [(float(np.interp(v[0], steps[:, 0], steps[:, 1])), v[1]) if v else (examples.value.plain_score, []) for v in votes]
        return pd.DataFrame(rows, columns=["score", "evidence"])

    made = F.pandas_udf(score, "score double, evidence array<long>")(F.col("text"))
    return docs.drop("score", "evidence").withColumn("__made", made).select("*", "__made.*").drop("__made")


def held_out(doc_id: Column) -> Column:
    """A quarter of all documents, by checksum of the id, whose labels are never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def drop_toxic(docs: DataFrame, labels: DataFrame, least_score: float = 0.3) -> DataFrame:
    """Documents that score below `least_score`, unchanged.

    All are kept when no clean example can be learned from: nothing then tells clean texts from toxic ones.
    """
    learned = learn_examples(docs, labels)
    if not learned.clean:
        return docs
    saved = {c: f"__{c}" for c in ("score", "evidence") if c in docs.columns}
    scored = add_scores(docs.withColumnsRenamed(saved), learned).where(F.col("score") < least_score).drop("score", "evidence")
    return scored.withColumnsRenamed({v: k for k, v in saved.items()}).select(*docs.columns)


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score of every document, learned from three quarters of the labels."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    labels = read_table(spark, root, "labels").select("doc_id", "toxic").where(~held_out(F.col("doc_id")))
    scored = score_toxicity(docs, labels)
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"), "evidence")
