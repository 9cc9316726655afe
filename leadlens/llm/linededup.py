"""Line deduplication across documents with two Bloom filters.

One filter holds the hashes of lines seen in some document, the other those seen again. A first pass over the corpus fills
both; only lines that the second filter suspects of repeating are shuffled, counted exactly and
resolved to the one document that keeps them. Filters have no false negatives, so no repeat is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlens.sources.tables import read_table

SPACE = " \t\n\x0b\x0c\r"
#: Bits of both filters. The size is fixed: with more lines than bits the filters only pass more lines on.
FILTER_BITS = 1 << 25
SEGMENTS = 64


def line_keys(text: str | None, least_chars: int) -> list[tuple[int, bytes]]:
    """Line numbers and keys of the lines long enough to count: white space stripped, A-Z lower-cased."""
    stripped = ((i, line.strip(SPACE)) for i, line in enumerate((text or "").split("\n")))
    return [(i, line.encode("utf-8", "replace").lower()) for i, line in stripped if len(line) >= least_chars]


def places(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The two bits that stand for each hash."""
    return hashes & np.uint64(FILTER_BITS - 1), (hashes >> np.uint64(32)) & np.uint64(FILTER_BITS - 1)


def hashes_of(keys: list[bytes]) -> np.ndarray:
    return np.array([xxhash.xxh3_64_intdigest(k) for k in keys], np.uint64)


def seen_twice(docs: DataFrame, least_chars: int) -> np.ndarray:
    """Bit array of the lines that occur in two documents or more, over all documents.

    Each task marks what it sees once and twice; the parts are then merged segment by segment: a bit is
    twice-seen if a task saw it twice or two tasks saw it at all.
    """
    width = FILTER_BITS // 8 // SEGMENTS

    def fill(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        once, twice = np.zeros(FILTER_BITS, bool), np.zeros(FILTER_BITS, bool)
        for frame in frames:
            for text in frame["text"]:
                hashes = hashes_of(list({k for _, k in line_keys(text, least_chars)}))
                if len(hashes):
                    first, second = places(hashes)
                    bits = np.unique(np.concatenate([first, second]))
                    twice[bits[once[bits]]] = True
                    once[bits] = True
        for s in range(SEGMENTS):
            cut = slice(s * width * 8, (s + 1) * width * 8)
            if once[cut].any():
                yield pd.DataFrame({"segment": [s], "once": [np.packbits(once[cut]).tobytes()], "twice": [np.packbits(twice[cut]).tobytes()]})

    def merge(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: dict[int, list[np.ndarray]] = {}
        for frame in frames:
            for s, once, twice in zip(frame["segment"], frame["once"], frame["twice"]):
                a, b = np.frombuffer(once, np.uint8), np.frombuffer(twice, np.uint8)
                old = held.setdefault(int(s), [np.zeros_like(a), np.zeros_like(b)])
                held[int(s)] = [old[0] | a, old[1] | b | (old[0] & a)]
        for s, (_, twice) in held.items():
            yield pd.DataFrame({"segment": [s], "twice": [twice.tobytes()]})

    parts = docs.select("text").mapInPandas(fill, "segment int, once binary, twice binary")
    merged = parts.repartition(SEGMENTS, "segment").mapInPandas(merge, "segment int, twice binary")
    found = np.zeros(FILTER_BITS // 8, np.uint8)
    for s, twice in merged.toLocalIterator():  # FILTER_BITS / 8 bytes in all
        found[s * width: (s + 1) * width] = np.frombuffer(twice, np.uint8)
    return found


def drop_repeated_lines(docs: DataFrame, least_chars: int = 40, least_docs: int = 5) -> DataFrame:
    """Drop lines found in at least `least_docs` documents everywhere but in the largest doc_id holding them.

    Replaces `text` and adds `n_lines` (before dropping) and `n_dropped`. Lines are compared without the
    white space around them and without regard to the case of A-Z; those under `least_chars` code points
    always stay, as do all lines of documents without an id. A null text has one empty line. Repeated rows of a
    document are one document and lose the same lines. Input columns named like an added one are replaced.
    """
    twice = docs.sparkSession.sparkContext.broadcast(seen_twice(docs, least_chars))

    def suspects(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            ids, found = [], []
            for doc_id, text in zip(frame["doc_id"], frame["text"]):
                keys = list({k for _, k in line_keys(text, least_chars)})
                if keys:
                    again = np.ones(len(keys), bool)
                    for bits in places(hashes_of(keys)):
                        again &= (twice.value[bits >> np.uint64(3)] >> (np.uint8(7) - (bits & np.uint64(7)).astype(np.uint8)) & 1) > 0
                    found += [keys[i] for i in np.flatnonzero(again)]
                    ids += [doc_id] * int(again.sum())
            yield pd.DataFrame({"doc_id": np.array(ids, np.int64), "key": found})

    lines = (docs.select("doc_id", "text").where("doc_id is not null")
             .mapInPandas(suspects, "doc_id long, key binary").distinct())
    repeated = lines.groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.max("doc_id").alias("keeper")).where(F.col("n") >= least_docs)
    losses = (lines.join(repeated, "key").where("doc_id <> keeper")
              .groupBy(F.col("doc_id").alias("__doc")).agg(F.collect_list("key").alias("__lost")))

    def rebuild(texts: pd.Series, lost: pd.Series) -> pd.DataFrame:
        rows = []
        for text, keys in zip(texts, lost):
            lines = (text or "").split("\n")
            gone = set() if keys is None else set(keys)
            out = {i for i, k in line_keys(text, least_chars) if k in gone} if gone else set()
            rows.append(("\n".join(x for i, x in enumerate(lines) if i not in out), len(lines), len(out)))
        return pd.DataFrame(rows, columns=["text", "n_lines", "n_dropped"])

    made = F.pandas_udf(rebuild, "text string, n_lines long, n_dropped long")(F.col("text"), F.col("__lost"))
    return (docs.drop("n_lines", "n_dropped").join(losses, F.col("doc_id") == F.col("__doc"), "left")
            .withColumn("__made", made).withColumn("text", F.col("__made.text"))
            .select("*", "__made.n_lines", "__made.n_dropped").drop("__made", "__doc", "__lost"))


def deduplicated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Line counts and digest of every document once lines shared by 5 or more documents are dropped."""
    docs = drop_repeated_lines(read_table(spark, root, "documents").select("doc_id", "text"))
    return docs.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
