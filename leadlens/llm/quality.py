"""Quality rules: fixed counts for each text, and lines marked as content or boilerplate by a conditional random field.

Every line with a word is described by its shape: length, symbols, capitals, repetition and how it ends. A linear-chain
conditional random field weighs these features and how likely content and boilerplate follow each other; Viterbi
decoding finds the likeliest marks of all lines of a text together. Texts that are mostly boilerplate are rejected.
The field is fitted on labelled documents, lines of good ones being content and those of poor ones boilerplate. Documents
are joined for it, so that it also learns how one follows the other in a page of both.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlens.sources.tables import read_table

#: Stretches of labelled documents that the field is fitted on at most, lines in a stretch, and stretches joined.
STRETCHES, STRETCH_LINES, JOINED = 8000, 64, 3
#: Words that are compared to find repetition.
WINDOW = 5
SPACES, SYMBOLS = b" \t\n\v\f\r", b"#*$%&|<>"
#: Kinds of bytes: 0 white space, 1 lower-case letters and all non-ASCII characters, 2 capitals, 3 digits, 4 symbols, 5 other signs.
KIND = np.array([0 if c in SPACES else 1 if c > 127 or chr(c).islower() else 2 if chr(c).isupper() else 3 if chr(c).isdigit() else 4 if c in SYMBOLS else 5
                 for c in range(256)])
FEATURES = 12
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def repeated_words(words: list[bytes]) -> np.ndarray:
    """Marks the words inside any run of WINDOW words that occurs at least twice."""
    number: dict[bytes, int] = {}
    ids = np.fromiter((number.setdefault(w, len(number)) for w in words), np.int64, len(words))
    marks = np.zeros(len(words) + 1, np.int64)
    if len(words) > max(WINDOW, len(number)):
        # Only runs of words that all occur twice can recur. Runs are numbered word by word.
        single = np.cumsum(np.append(0, np.bincount(ids)[ids] == 1))
        at = np.flatnonzero(single[WINDOW:] == single[:-WINDOW])
        runs = ids[at]
        for k in range(1, WINDOW):
            runs = np.unique(runs * len(number) + ids[at + k], return_inverse=True)[1]
        again = at[np.bincount(runs)[runs] > 1] if len(at) else at
        np.add.at(marks, again, 1)
        np.add.at(marks, again + WINDOW, -1)
    return np.cumsum(marks[:-1]) > 0


class Lines(NamedTuple):
    """Counts of a text in the order of MEASURES, and the features and lengths of its lines that have a word."""

    counts: tuple[int, int, int, int, int]
    features: np.ndarray
    sizes: np.ndarray


def describe(text: str | None) -> Lines:
    raw = (text or "").encode("utf-8", "replace")
    words, lines = raw.split(), raw.split(b"\n")
    repeated = repeated_words(words)
    seen, again, ends, filled = set(), [], [], []
    for k, line in enumerate(lines):
        end = line.rstrip()[-1:]
        if end:
            again.append(line in seen)
            seen.add(line)
            ends.append(end in b".!?:;\"')")
            filled.append(k)
    chars = len(text or "") - len(raw) + len(raw.translate(None, SPACES))
    counts = (len(words), chars, len(raw) - len(raw.translate(None, SYMBOLS)), sum(again), int(repeated.sum()))
    if not words:
        return Lines(counts, np.empty((0, FEATURES)), np.empty(0))

    data = np.frombuffer(raw, np.uint8)
    kind, line_of = KIND[data], np.cumsum(data == 10) - (data == 10)
    kinds = np.bincount(line_of * 6 + kind, minlength=6 * len(lines)).reshape(-1, 6)[filled]
    starts = line_of[np.flatnonzero((kind > 0) & (np.append(0, kind[:-1]) == 0))]
    n_words = np.bincount(starts, minlength=len(lines))[filled]
    sizes = kinds[:, 1:].sum(1)
    letters = np.maximum(kinds[:, 1] + kinds[:, 2], 1)
    features = np.column_stack([
        np.ones(len(filled)), n_words < 4, np.log(n_words) / 4, np.minimum(sizes / n_words / 10, 2), kinds[:, 2] / letters, kinds[:, 3] / sizes,
        np.sqrt(kinds[:, 4] / sizes), np.sqrt(kinds[:, 5] / sizes), kinds[:, 4] + kinds[:, 5] > sizes / 10, ends, again,
        np.bincount(starts, repeated, len(lines))[filled] / n_words])
    return Lines(counts, features, sizes)


class LineModel(NamedTuple):
    """Log-odds of boilerplate by feature, and the scores of content (0) and boilerplate (1) following each other."""

    weights: np.ndarray
    follow: np.ndarray

    def boilerplate(self, features: np.ndarray) -> np.ndarray:
        """The likeliest marks of all lines together, by Viterbi decoding."""
        (cc, cb), (bc, bb) = self.follow.tolist()
        content, boiler, came = 0.0, 0.0, []
        for k, odds in enumerate((features @ self.weights).tolist()):
            if k:
                came.append((content + cc < boiler + bc, content + cb < boiler + bb))
                content, boiler = max(content + cc, boiler + bc), max(content + cb, boiler + bb)
            boiler += odds
        mark, marks = boiler > content, []
        for step in reversed(came):
            marks.append(mark)
            mark = step[mark]
        return np.array([*marks, mark][::-1] if len(features) else [], bool)


def fit_field(stretches: list[np.ndarray], marks: list[np.ndarray], rounds: int = 200, decay: float = 1e-4) -> LineModel:
    """Fit weights and transitions by the likelihood of the marks, all stretches side by side."""
    order = sorted(range(len(stretches)), key=lambda k: -len(stretches[k]))
    lengths = np.array([len(stretches[k]) for k in order])
    held = [int((lengths > t).sum()) for t in range(lengths.max(initial=0))]  # stretches that have line t
    lines = [np.stack([stretches[k][t] for k in order[:n]]) for t, n in enumerate(held)]
    truth = [np.array([marks[k][t] for k in order[:n]], int) for t, n in enumerate(held)]
    total, values = max(int(lengths.sum()), 1), np.zeros(FEATURES + 4)
    mean, square = np.zeros_like(values), np.zeros_like(values)
    for step in range(1, rounds + 1):
        weights, follow = values[:FEATURES], values[FEATURES:].reshape(2, 2)
        odds = [np.stack([np.zeros(len(x)), x @ weights], 1) for x in lines]
        ahead = odds[:1]
        for t in range(1, len(held)):
            ahead.append(np.logaddexp.reduce(ahead[-1][: held[t], :, None] + follow, axis=1) + odds[t])
        slope, behind = -decay * total * values, np.zeros((0, 2))
        for t in reversed(range(len(held))):
            after = np.zeros((held[t], 2))  # score of all that follows line t
            if len(behind):
                pairs = ahead[t][: len(behind), :, None] + follow + behind[:, None, :]
                after[: len(behind)] = np.logaddexp.reduce(follow + behind[:, None, :], axis=2)
                pairs = np.exp(pairs - np.logaddexp.reduce(pairs.reshape(len(behind), 4), axis=1)[:, None, None])
                real = np.bincount(truth[t][: len(behind)] * 2 + truth[t + 1], minlength=4)
                slope[FEATURES:] += real - pairs.sum(0).ravel()
            both = ahead[t] + after
            slope[:FEATURES] += lines[t].T @ (truth[t] - np.exp(both[:, 1] - np.logaddexp.reduce(both, axis=1)))
            behind = after + odds[t]
        slope /= total
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope ** 2
        values = values + 0.1 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    return LineModel(values[:FEATURES], values[FEATURES:].reshape(2, 2))


def learn_lines(docs: DataFrame, labels: DataFrame) -> LineModel | None:
    """Fit the field on at most STRETCHES stretches of labelled documents (doc_id, quality); the sample is the same on each run.

    Without both good and poor examples there is no model.
    """
    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for doc_id, quality, text in zip(frame["doc_id"], frame["quality"], frame["text"]):
                lines = describe(text)
                for at in range(0, len(lines.sizes), STRETCH_LINES):
                    rows.append((doc_id, at, quality, lines.features[at: at + STRETCH_LINES].tobytes()))
            yield pd.DataFrame(rows, columns=["doc_id", "at", "quality", "features"])

    # Every document has a stretch at least, if it has a word: more documents than stretches are never needed.
    chosen = (labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg(F.max("quality").alias("quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(STRETCHES))
    cuts = docs.select("doc_id", "text").join(chosen, "doc_id").select("doc_id", "quality", "text").mapInPandas(
        cut, "doc_id long, at long, quality int, features binary")
    rows = cuts.orderBy(F.xxhash64("doc_id", "at"), "doc_id", "at", "features").limit(STRETCHES).collect()
    if len({r.quality > 0 for r in rows}) < 2:
        return None
    lines = [np.frombuffer(r.features).reshape(-1, FEATURES) for r in rows]
    marks = [np.full(len(x), r.quality == 0) for x, r in zip(lines, rows)]
    groups = [slice(k, k + JOINED) for k in range(0, len(rows), JOINED)]
    return fit_field([np.concatenate(lines[g]) for g in groups], [np.concatenate(marks[g]) for g in groups])


def apply_rules(docs: DataFrame, model: LineModel | None, least_content: float = 0.5) -> DataFrame:
    """Add the counts of MEASURES, `base_failed`, `content_share` and `kept` to documents with a `text`.

    A text fails the base rules if it has under 10 words, or if over a fifth of them lie in runs of 5 words that recur
    in it. It is kept if it passes them and lines marked as content hold at least `least_content` of its
    characters. Without a model all lines are content. Whole texts are judged; null and empty texts have no words, fail and have
    no content. Repeated rows are judged alike. Input columns named like an added one are replaced.
    """
    def judge(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            counts, features, sizes = describe(text)
            content = sizes if model is None else sizes[~model.boilerplate(features)]
            rows.append((*counts, float(content.sum() / max(sizes.sum(), 1))))
        return pd.DataFrame(rows, columns=[*MEASURES, "content_share"])

    made = F.pandas_udf(judge, ", ".join(f"{c} long" for c in MEASURES) + ", content_share double")(F.col("text"))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return (docs.drop(*MEASURES, "content_share", "base_failed", "kept").withColumn("__made", made).select("*", "__made.*").drop("__made")
            .withColumn("base_failed", failed).withColumn("kept", ~failed & (F.col("content_share") >= least_content)))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return apply_rules(docs, learn_lines(docs, read_table(spark, root, "labels"))).select("doc_id", *MEASURES, "base_failed", "kept", "content_share")
