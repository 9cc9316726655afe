"""Benchmark decontamination: documents that contain a run of words of a benchmark item.

A prefix-filtered set join for exact containment. A window of item words lies in a document only if
all its word shingles do, so it is enough to look for the window's rarest shingle, by document frequency
over the whole corpus. Where that shingle occurs, the window's start follows from its offset; windows that
would begin before the text or end after it are ruled out, and the others are compared word for word.
Documents are never shuffled; items are joined in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlens.session import materialize
from leadlens.sources.tables import read_table

#: Letters lower-cased, digits kept, other ASCII is a gap; bytes of other characters belong to words.
WORD_BYTES = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256)).lower()
#: Bytes of item texts that a task holds at once; larger benchmarks are joined block by block.
ITEM_BLOCK_BYTES = 16 << 20
SHINGLE = 5
MIX = np.uint64(0x9E3779B97F4A7C15)
FOUND = "n_words long, n_hit long, hit binary, item_ids array<string>"


def words_of(text: str | None) -> list[bytes]:
    """Lower-cased words of a text: runs of ASCII letters and digits and of all non-ASCII characters."""
    return (text or "").encode("utf-8", "replace").translate(WORD_BYTES).split()


def shingles_of(ids: np.ndarray, size: int) -> np.ndarray:
    """A hash of each run of `size` word numbers."""
    found = np.zeros(max(len(ids) - size + 1, 0), np.uint64)
    for k in range(size):
        found = (found ^ (found >> np.uint64(29)) ^ ids[k: k + len(found)].astype(np.uint64)) * MIX
    return found


class ItemIndex:
    """Windows of a block of items, to be found by their rarest shingle."""

    def __init__(self, items: list[tuple[str | None, str | None]], window_words: int):
        self.numbers: dict[bytes, int] = {}
        windows: dict[tuple[int, ...], set[str]] = {}
        for item_id, text in items:
            ids = [self.numbers.setdefault(w, len(self.numbers) + 1) for w in words_of(text)]
            for at in range(max(len(ids) - window_words, 0) + 1 if ids else 0):
                windows.setdefault(tuple(ids[at: at + window_words]), set()).update(() if item_id is None else (item_id,))
        self.windows, self.items = [np.array(w, np.int64) for w in windows], [sorted(v) for v in windows.values()]
        self.sizes = sorted({min(len(w), SHINGLE) for w in self.windows})
        self.shingles = [shingles_of(w, min(len(w), SHINGLE)) for w in self.windows]
        self.known = np.unique(np.concatenate([*self.shingles, np.empty(0, np.uint64)]))

    def document(self, text: str | None) -> np.ndarray:
        """Word numbers of a document; 0 stands for every word that is in no item."""
        number = self.numbers.get
        return np.array([number(w, 0) for w in words_of(text)], np.int64)

    def matches(self, ids: np.ndarray, among: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Places in a document and their shingles, where these are in the sorted array `among`."""
        for size in self.sizes if len(among) else ():
            # Only runs without a foreign word can match.
            gaps = np.concatenate([[0], np.cumsum(ids == 0)])
            at = np.flatnonzero(gaps[size:] == gaps[:-size]) if len(ids) >= size else np.empty(0, np.int64)
            if len(at):
                found = shingles_of(ids, size)[at]
                hit = among[np.minimum(np.searchsorted(among, found), len(among) - 1)] == found
                yield at[hit], found[hit]

    def order_by_rarity(self, frequency: dict[int, int]) -> None:
        """Choose each window's rarest shingle as the one to look for."""
        self.probes: dict[int, list[tuple[int, int]]] = {}
        for w, shingles in enumerate(self.shingles):
            offset = min(range(len(shingles)), key=lambda k: (frequency.get(int(shingles[k]), 0), k))
            self.probes.setdefault(int(shingles[offset]), []).append((w, offset))
        self.needed = np.array(sorted(self.probes), np.uint64)

    def find(self, text: str | None) -> tuple[int, np.ndarray, set[str]]:
        """Number of words, the words inside any occurring window, and the items these windows belong to."""
        ids = self.document(text)
        hit, items = np.zeros(len(ids) + 1, np.int64), set()
        for places, found in self.matches(ids, self.needed):
            for at, shingle in zip(places.tolist(), found.tolist()):
                for w, offset in self.probes[shingle]:
                    window, start = self.windows[w], at - offset
                    if 0 <= start <= len(ids) - len(window) and (ids[start: start + len(window)] == window).all():
                        hit[start] += 1
                        hit[start + len(window)] -= 1
                        items.update(self.items[w])
        return len(ids), np.cumsum(hit[:-1]) > 0, items


def item_blocks(items: DataFrame) -> Iterator[list[tuple[str | None, str | None]]]:
    """Distinct items (item_id as text, text) in blocks of about ITEM_BLOCK_BYTES."""
    rows = items.select(F.col("item_id").cast("string").alias("item_id"), "text").where("text is not null").distinct()
    total = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = total // ITEM_BLOCK_BYTES + 1
    for k in range(blocks):
        yield [tuple(r) for r in rows.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k).collect()]


def shingle_counts(shared: Broadcast) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Counts the documents that hold each item shingle."""
    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        index = shared.value
        total = np.zeros(len(index.known), np.int64)
        for frame in frames:
            for text in frame["text"]:
                seen = [found for _, found in index.matches(index.document(text), index.known)]
                if seen:
                    total[np.searchsorted(index.known, np.unique(np.concatenate(seen)))] += 1
        yield pd.DataFrame({"shingle": index.known.view(np.int64), "n": total})[total > 0]

    return count


def window_search(shared: Broadcast) -> Callable[[pd.Series, pd.DataFrame], pd.DataFrame]:
    """Finds a block's windows in each text and adds them to what earlier blocks have found."""
    def search(texts: pd.Series, before: pd.DataFrame) -> pd.DataFrame:
        rows = []
        for text, old_hit, old_items in zip(texts, before["hit"], before["item_ids"]):
            n, hit, found = shared.value.find(text)
            if old_hit is not None:
                hit |= np.unpackbits(np.frombuffer(old_hit, np.uint8), count=n).astype(bool)
                found |= set(old_items)
            rows.append((n, int(hit.sum()), np.packbits(hit).tobytes(), sorted(found)))
        return pd.DataFrame(rows, columns=["n_words", "n_hit", "hit", "item_ids"])

    return search


def mark_contamination(docs: DataFrame, items: DataFrame, window_words: int = 10) -> DataFrame:
    """Add `n_words`, `n_hit` (words inside an item's window) and `item_ids` (items with such windows).

    A window is `window_words` consecutive words of an item, or all words of a shorter one. Whole texts are
    searched. Null and empty texts have no words; items without words match nothing; a null item_id
    marks words but is not listed. Repeated rows are judged alike. Input columns named like an added one
    are replaced.
    """
    out = docs.drop("n_words", "n_hit", "item_ids").withColumn("__found", F.lit(None).cast(f"struct<{FOUND.replace(' ', ':').replace(',:', ',')}>"))
    for k, block in enumerate(item_blocks(items)):
        index = ItemIndex(block, window_words)
        # One row at most for each shingle of a block of items, whose size is bounded.
        counted = docs.select("text").mapInPandas(shingle_counts(docs.sparkSession.sparkContext.broadcast(index)), "shingle long, n long")
        index.order_by_rarity({s & (1 << 64) - 1: n for s, n in counted.groupBy("shingle").agg(F.sum("n")).collect()})
        if k:
            out = materialize(out)
        search = F.pandas_udf(window_search(docs.sparkSession.sparkContext.broadcast(index)), FOUND)
        out = out.withColumn("__found", search(F.col("text"), F.col("__found")))
    return out.select("*", "__found.n_words", "__found.n_hit", "__found.item_ids").drop("__found")


def drop_contaminated(docs: DataFrame, items: DataFrame, window_words: int = 10) -> DataFrame:
    """Documents without any window of a benchmark item, unchanged."""
    marked = mark_contamination(docs.withColumns({f"__{c}": F.col(c) for c in ("n_words", "n_hit", "item_ids") if c in docs.columns}), items, window_words)
    clean = marked.where("n_hit = 0").drop("n_words", "n_hit", "item_ids")
    return clean.select(*(F.col(f"__{c}").alias(c) if c in ("n_words", "n_hit", "item_ids") else F.col(f"`{c}`") for c in docs.columns))


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document lies inside 10-word windows of benchmark items, and of which items."""
    marked = mark_contamination(read_table(spark, root, "documents").select("doc_id", "text"), read_table(spark, root, "benchmark"))
    ids = F.array_join("item_ids", ",")
    return marked.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                         F.sha2(ids, 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
