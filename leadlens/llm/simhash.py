"""SimHash near-duplicates: 64-bit fingerprints of word shingles, linked within a Hamming distance.

Fingerprints within `radius` bits are found by the general pigeonhole principle: the 64 bits are cut into
m partitions with thresholds t_i that sum to radius - m + 1, so two near fingerprints differ in at most
t_i bits of some partition i. Correlated bits share a partition, and dynamic programming picks the number
of partitions and their thresholds at the least estimated cost, from bit statistics of all fingerprints.
Each fingerprint is stored under its value in every partition and probes all values within t_i; whatever
meets there is verified on all 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlens.llm.shared import Links, components, whole_keys
from leadlens.session import materialize
from leadlens.sources.tables import read_table

BITS = 64
#: Stored values of one partition beyond which a value's rows are dealt out over several tasks.
HOT_VALUE = 20_000
#: Estimated cost of one stored or probing row, and of verifying one candidate pair, in microseconds.
ROW_COST, PAIR_COST = 2.0, 0.01


def text_fingerprint(text: str | None, shingle_words: int, piece: int = 1 << 16) -> int:
    """SimHash of a whole text: bit b is set when over half of its shingle hashes have bit b set."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    size = min(shingle_words, len(words))
    first, last = starts[: len(words) - size + 1].tolist(), ends[size - 1:].tolist()
    digest, ones = xxhash.xxh64_intdigest, np.zeros(BITS, np.int64)
    for at in range(0, len(first), piece):
        hashes = np.array([digest(joined[s:e], 42) for s, e in zip(first[at:at + piece], last[at:at + piece])], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(first), bitorder="little").view("<u8")[0])


def fingerprint(text: Column, shingle_words: int) -> Column:
    """SimHash fingerprint of a text column, as the signed long with the same 64 bits."""
    def of(texts: pd.Series) -> pd.Series:
        found = np.array([text_fingerprint(t, shingle_words) for t in texts], np.uint64)
        return pd.Series(found.view(np.int64))

    return F.pandas_udf(of, "long")(text)


def bit_moments(prints: DataFrame) -> tuple[int, np.ndarray]:
    """Number of fingerprints, and how often each two bits are set together, over all of them."""
    def moments(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        n, total = 0, np.zeros((BITS, BITS))
        for frame in frames:
            bits = np.unpackbits(frame["fp"].to_numpy(np.int64).view(np.uint8).reshape(-1, 8), axis=1,
                                 bitorder="little").astype(np.float32)
            n, total = n + len(bits), total + bits.T @ bits
        yield pd.DataFrame({"cell": np.arange(-1, BITS * BITS), "n": np.concatenate([[n], total.ravel()])})

    cells = prints.mapInPandas(moments, "cell int, n double").groupBy("cell").agg(F.sum("n").alias("n")).collect()
    found = np.zeros(BITS * BITS + 1)
    for cell, n in cells:
        found[cell + 1] = n
    return int(found[0]), found[1:].reshape(BITS, BITS)


def correlated_groups(n: int, together: np.ndarray, parts: int) -> list[list[int]]:
    """Cut the bits into `parts` groups of near-equal width that keep correlated bits together."""
    share = np.diag(together) / max(n, 1)
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-12))
    related = np.abs(together / max(n, 1) - np.outer(share, share)) / np.outer(spread, spread)
    np.fill_diagonal(related, 0)
    free, groups = list(range(BITS)), []
    for k in range(parts):
        width = len(free) // (parts - k)
        group = [max(free, key=lambda b: (related[b, free].max(), -b))]
        free.remove(group[0])
        while len(group) < width:
            best = max(free, key=lambda b: (related[b, group].sum(), -b))
            group.append(best)
            free.remove(best)
        groups.append(sorted(group))
    return groups


def near_shares(share: np.ndarray, most: int) -> np.ndarray:
    """Estimated share of pairs that differ in at most 0, 1, .. `most` of the bits set with these shares."""
    chance = np.zeros(most + 2)
    chance[0] = 1
    for differ in 2 * share * (1 - share):
        chance[1:] = chance[1:] * (1 - differ) + chance[:-1] * differ
        chance[0] *= 1 - differ
    return np.cumsum(chance[: most + 1])


def allocate(n: int, together: np.ndarray, radius: int) -> list[tuple[list[int], int]]:
    """The partitions, each with its threshold, that cost least for n fingerprints (-1: not needed)."""
    share, best = np.diag(together) / max(n, 1), (np.inf, [])
    for parts in range(2, radius + 2):
        groups, total = correlated_groups(n, together, parts), radius - parts + 1
        # plans: thresholds chosen so far, by their sum.
        plans: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
        for group in groups:
            near, grown = near_shares(share[group], radius), {}
            for used, (cost, chosen) in plans.items():
                for t in range(-1, min(radius, 3) + 1):
                    rows = 0 if t < 0 else 1 + sum(len(list(combinations(group, d))) for d in range(1, t + 1)) + (t > 0)
                    new = cost + n * rows * ROW_COST + (n * n / 2 * near[t] * PAIR_COST if t >= 0 else 0)
                    if new < grown.get(used + t, (np.inf,))[0]:
                        grown[used + t] = (new, [*chosen, t])
            plans = grown
        if total in plans and plans[total][0] < best[0]:
            best = (plans[total][0], list(zip(groups, plans[total][1])))
    return best[1]


def near_links(prints: DataFrame, radius: int) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints `fp` within `radius` bits of each other.

    Every near pair is found and verified; what is returned is a forest with the same components, so a
    dense group of n fingerprints gives about n links and not n * n. Values held by over HOT_VALUE
    fingerprints are dealt out in blocks of stored against blocks of probing rows.
    """
    n, together = bit_moments(prints)
    plan = [(np.uint64(sum(1 << b for b in group)),
             np.array([sum(1 << b for b in c) for d in range(1, t + 1) for c in combinations(group, d)], np.uint64), t)
            for group, t in allocate(n, together, radius) if t >= 0]
    values = F.explode(F.array(*(F.struct(F.lit(i).alias("part"), F.col("fp").bitwiseAND(F.lit(int(mask.view(np.int64)))).alias("value"))
                                 for i, (mask, _, _) in enumerate(plan)))).alias("v")
    limit = max(HOT_VALUE, n // 5_000)  # at most 5,000 values a partition can be above it
    hot = {(r.part, r.value): -(-r["count"] // limit) for r in prints.select(values).select("v.*").groupBy("part", "value").count().where(F.col("count") > limit).collect()}

    def keys(part: int, value: np.ndarray) -> np.ndarray:
        mixed = (value ^ np.uint64(part * 0x9E3779B97F4A7C15 & (1 << 64) - 1)) * np.uint64(0xFF51AFD7ED558CCD)
        return (mixed ^ (mixed >> np.uint64(33))).view(np.int64)

    def signatures(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # side: 0 is stored, 2 probes, 1 does both.
        for frame in frames:
            for at in range(0, len(frame), 4096):
                fp = frame["fp"].to_numpy(np.int64)[at:at + 4096].view(np.uint64)
                for part, (mask, flips, t) in enumerate(plan):
                    own = fp & mask
                    made = [(own, fp, 1 if t == 0 else 0)]
                    if t:
                        made += [(own, fp, 2), ((own[:, None] ^ flips).ravel(), np.repeat(fp, len(flips)), 2)]
                    for value, whole, side in made:
                        key = keys(part, value)
                        for (p, v), blocks in hot.items():
                            if p == part and (at_hot := value == np.uint64(v & (1 << 64) - 1)).any():
                                yield from dealt(key[at_hot], whole[at_hot], side, blocks)
                                key, value, whole = key[~at_hot], value[~at_hot], whole[~at_hot]
                        yield pd.DataFrame({"key": key, "side": np.int8(side), "fp": whole.view(np.int64)})

    def dealt(key: np.ndarray, whole: np.ndarray, side: int, blocks: int) -> Iterator[pd.DataFrame]:
        """Every stored block meets every probing block once."""
        block = (whole * np.uint64(0xC4CEB9FE1A85EC53) >> np.uint64(40)) % np.uint64(blocks)
        for other in range(blocks):
            for role in (0, 2) if side == 1 else (side,):
                cell = block * np.uint64(blocks) + np.uint64(other) if role == 0 else np.uint64(other * blocks) + block
                yield pd.DataFrame({"key": keys(99, key.view(np.uint64) + cell), "side": np.int8(role), "fp": whole.view(np.int64)})

    def verify(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = Links()
        for frame in whole_keys(frames, "key"):
            key, side, fp = frame["key"].to_numpy(), frame["side"].to_numpy(), frame["fp"].to_numpy(np.int64)
            starts = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
            group = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(key))))
            stored = np.bincount(group, weights=side < 2, minlength=len(starts)).astype(np.int64)
            probing = np.flatnonzero((side > 0) & (stored[group] > 0))
            pairs = np.cumsum(stored[group[probing]])
            at = 0
            while at < len(probing):
                # Some four million candidate pairs at once.
                end = max(at + 1, int(np.searchsorted(pairs, (pairs[at - 1] if at else 0) + (1 << 22), side="right")))
                these = probing[at:end]
                count = stored[group[these]]
                left = np.repeat(these, count)
                offset = np.arange(len(left)) - np.repeat(np.cumsum(count) - count, count)
                a, b = fp[left], fp[np.repeat(starts[group[these]], count) + offset]
                near = (a > b) & (np.bitwise_count((a ^ b).view(np.uint64)) <= radius)
                found.add(a[near], b[near])
                at = end
        a, b = found.result()
        yield pd.DataFrame({"a": a, "b": b})

    rows = prints.select("fp").mapInPandas(signatures, "key long, side byte, fp long")
    parts = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(parts, "key").sortWithinPartitions("key", "side").mapInPandas(verify, "a long, b long")


def near_duplicate_groups(prints: DataFrame, radius: int) -> DataFrame:
    """Group the rows (doc_id, fp) by fingerprint links; adds component, the group's smallest
    fingerprint, and component_id, its smallest doc_id.

    Equal fingerprints are one node, so a group of copies costs one row however large it is.
    Null ids are ignored in the minimum; a group with no id at all gets a null component_id.
    """
    classes = materialize(prints.groupBy("fp").agg(F.min("doc_id").alias("first_id")))
    found = components(near_links(classes.select("fp"), radius))
    named = (classes.join(found, classes.fp == found.node, "left")
             .select("fp", "first_id", F.coalesce("component", "fp").alias("component")))
    first = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return prints.join(named.join(first, "component").select("fp", "component", "component_id"), "fp")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 4, radius: int = 4) -> DataFrame:
    """Keep one whole document of each near-duplicate group: the one with the smallest doc_id.

    Columns and kept texts are unchanged. Null and empty texts form one group. Repeated rows count as
    copies. Of a group without any id one row stays.
    """
    marked = docs.withColumn("_fp", fingerprint(F.col("text"), shingle_words))
    prints = materialize(marked.select("doc_id", F.col("_fp").alias("fp")))
    groups = near_duplicate_groups(prints, radius)
    keep = (groups.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).groupBy("component", "component_id")
            .agg(F.min("fp").alias("fp")))
    kept = marked.join(keep, marked["doc_id"].eqNullSafe(keep["component_id"]) & (marked["_fp"] == keep["fp"]), "left_semi")
    return kept.dropDuplicates(["doc_id", "_fp"]).drop("_fp")


def simhash_groups(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document: 4-word shingles, at most 4 differing bits."""
    docs = read_table(spark, root, "documents")
    prints = materialize(docs.select("doc_id", fingerprint(F.col("text"), 4).alias("fp")))
    groups = near_duplicate_groups(prints, 4)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
