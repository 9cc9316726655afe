"""Helpers the corpus operators share: key-complete batches, local forests and connected components."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlens.session import materialize

#: Texts a task holds decoded at once: Arrow batches are cut at about so many bytes.
BATCH_BYTES = 32 << 20


def whole_keys(frames: Iterable[pd.DataFrame], key: str) -> Iterator[pd.DataFrame]:
    """Regroup frames that are sorted by `key`, so that no key is spread over two of them."""
    held: list[pd.DataFrame] = []
    for frame in frames:
        if frame.empty:
            continue
        keys = frame[key].to_numpy()
        cut = int(np.searchsorted(keys, keys[-1], side="left"))
        if cut == 0 and held and held[-1][key].iat[-1] == keys[-1]:
            held.append(frame)
            continue
        if cut and held and held[-1][key].iat[-1] != keys[0]:
            yield pd.concat(held, ignore_index=True)
            held = []
        if cut:
            yield pd.concat([*held, frame.iloc[:cut]], ignore_index=True)
        elif held:
            yield pd.concat(held, ignore_index=True)
        held = [frame.iloc[cut:]]
    if held:
        yield pd.concat(held, ignore_index=True)


def forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Replace links a-b by links (node, smallest node of its component): fewer than there are nodes."""
    if not len(a):
        return a, b
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    left, right = ends[: len(a)], ends[len(a):]
    root = np.arange(len(nodes))
    while True:
        low = np.minimum(root[left], root[right])
        before = root.copy()
        # Hook the roots of both ends, not only the ends, and shorten the paths.
        for side in (root[left], root[right], left, right):
            np.minimum.at(root, side, low)
        while (root[root] != root).any():
            root = root[root]
        if (root == before).all():
            break
    moved = root != np.arange(len(nodes))
    return nodes[moved], nodes[root[moved]]


class Links:
    """Links found by one task, kept as a forest so that dense groups stay small in memory and output."""

    def __init__(self, limit: int = 1 << 20):
        self.parts: list[tuple[np.ndarray, np.ndarray]] = []
        self.held, self.limit = 0, limit

    def add(self, a: np.ndarray, b: np.ndarray) -> None:
        if len(a):
            self.parts.append((a, b))
            self.held += len(a)
            if self.held > self.limit:
                kept = self.result()
                self.parts, self.held = [kept], len(kept[0])
                self.limit = max(self.limit, 2 * self.held)

    def result(self) -> tuple[np.ndarray, np.ndarray]:
        if not self.parts:
            return np.empty(0, np.int64), np.empty(0, np.int64)
        return forest(np.concatenate([p[0] for p in self.parts]), np.concatenate([p[1] for p in self.parts]))


def components(links: DataFrame) -> DataFrame:
    """Connected components of undirected links (a long, b long).

    Returns (node, component), with the smallest node of the component, for every node that has a
    link to another one. Alternates two steps until nothing changes: every node's larger neighbours
    are tied to its smallest neighbour, then its smaller ones are. Minima are aggregated before the
    shuffle and a hub's links are an ordinary skewed join, so a component may span any share of the
    nodes. Each round is checkpointed: lineage stays short and lost executors cost one round.
    """
    now = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    now, seen = materialize(now), None
    while True:
        both = now.unionAll(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        large = both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        rest = large.join(low, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        now = materialize(low.select("a", F.col("low").alias("b")).unionAll(rest).distinct())
        state = now.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == seen or state[0] == 0:
            return now.select(F.col("a").alias("node"), F.col("b").alias("component"))
        seen = state
