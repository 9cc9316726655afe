"""Embedding near-duplicates by exact cosine, compared tile by tile in the order of principal components.

Unit vectors are rotated so that the leading coordinates carry most of their length. For two vectors the
product of the leading parts plus the product of the remaining lengths bounds the cosine from above
(Cauchy-Schwarz), so most pairs are ruled out after a few coordinates; only the others go on.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlens.llm.shared import Links, components
from leadlens.session import materialize
from leadlens.sources.tables import read_table

#: Vectors in a tile; every tile meets every other one once.
TILE = 4096
STEP = 16


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: no null or non-finite component, and not zero."""
    odd = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~odd & F.exists(vector, lambda x: x != 0), F.lit(False))


def unit_rows(vectors: pd.Series) -> np.ndarray:
    rows = np.stack(vectors.to_list()).astype(np.float64)
    rows /= np.abs(rows).max(1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def principal_axes(classes: DataFrame, width: int) -> np.ndarray:
    """Orthogonal axes of all unit vectors, by falling share of their length."""
    def moments(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((width, width))
        for frame in frames:
            if len(frame):
                rows = unit_rows(frame["vector"])
                total += rows.T @ rows
        yield pd.DataFrame({"cell": np.arange(width * width), "v": total.ravel()})

    found = np.zeros(width * width)
    for cell, v in classes.select("vector").mapInPandas(moments, "cell int, v double").groupBy("cell").agg(F.sum("v")).collect():
        found[cell] = v
    return np.linalg.eigh(found.reshape(width, width))[1][:, ::-1]


def suffix_lengths(rows: np.ndarray, start: int) -> np.ndarray:
    return np.linalg.norm(rows[:, start:], axis=1)


def similar_pairs(a: np.ndarray, b: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Places (i, j) of all rows of a and b whose product is at least `least`."""
    lead = min(STEP, a.shape[1])
    # The remaining length is one more coordinate: the product then is the upper bound itself.
    short = [np.column_stack([x[:, :lead], suffix_lengths(x, lead)]).astype(np.float32) for x in (a, b)]
    i, j = np.nonzero(short[0] @ short[1].T >= np.float32(least - 1e-4))
    found_i, found_j = [], []
    for at in range(0, len(i), 1 << 17):
        x, y = i[at: at + (1 << 17)], j[at: at + (1 << 17)]
        total, done = np.zeros(len(x)), 0
        while done < a.shape[1]:
            end = min(done + STEP, a.shape[1])
            total += np.einsum("nd,nd->n", a[x, done:end], b[y, done:end])
            rest = suffix_lengths(a, end)[x] * suffix_lengths(b, end)[y] + 1e-12 if end < a.shape[1] else 0
            open_pairs = total + rest >= least
            x, y, total, done = x[open_pairs], y[open_pairs], total[open_pairs], end
        found_i.append(x)
        found_j.append(y)
    none = np.empty(0, np.int64)
    return np.concatenate([none, *found_i]), np.concatenate([none, *found_j])


def near_duplicate_vectors(vectors: DataFrame, least_cosine: float = 0.95) -> DataFrame:
    """Link rows (vec_id, embedding) whose cosine is at least `least_cosine`.

    Returns vec_id, n_links (other vectors linked directly), component_id (smallest vec_id reachable) and
    kept (vec_id is that smallest one). Equal vectors are compared once, however many there are. Vectors that
    are null or zero, or hold null or non-finite components, link with nothing; the others link with vectors
    of their own length only. Null ids are ignored in the minimum. Tasks return counts and a forest of links, never all pairs.
    """
    rows = vectors.select("vec_id", F.when(usable(F.col("embedding")), F.col("embedding")).alias("vector"))
    rows = rows.withColumn("node", F.when(F.col("vector").isNotNull(), F.xxhash64("vector")))
    widths = [r.width for r in rows.where("node is not null").select(F.size("vector").alias("width")).distinct().collect()]  # one for each model that made vectors
    named = reduce(DataFrame.unionAll, [linked_vectors(rows.where(F.size("vector") == width), width, least_cosine) for width in widths or [0]])
    return (rows.join(named, "node", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.when(F.col("node").isNull(), F.col("vec_id")).otherwise(F.col("component_id")).alias("component_id"))
            .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))


def linked_vectors(rows: DataFrame, width: int, least_cosine: float) -> DataFrame:
    """Links and component of each distinct vector (node) among usable vectors of one length."""
    classes = materialize(rows.where("node is not null").groupBy("node").agg(F.first("vector").alias("vector"), F.count(F.lit(1)).alias("copies"), F.min("vec_id").alias("first_id")))
    tiles = classes.count() // TILE + 1
    axes = principal_axes(classes, width) if width else np.zeros((0, 0))

    def pack(frame: pd.DataFrame) -> pd.DataFrame:
        turned = unit_rows(frame["vector"]) @ axes
        return pd.DataFrame({"tile": [frame["tile"].iat[0]], "nodes": [frame["node"].to_numpy(np.int64).tobytes()],
                             "copies": [frame["copies"].to_numpy(np.int64).tobytes()], "turned": [turned.tobytes()]})

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for pair in frame.itertuples():
                nodes, copies = ([np.frombuffer(x, np.int64) for x in two] for two in ((pair.nodes, pair.nodes2), (pair.copies, pair.copies2)))
                a, b = (np.frombuffer(x).reshape(-1, width) for x in (pair.turned, pair.turned2))
                links, counts = Links(), [np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)]
                for at in range(0, len(a), 1024):
                    i, j = similar_pairs(a[at: at + 1024], b, least_cosine)
                    i += at
                    if pair.tile == pair.tile2:
                        i, j = i[i < j], j[i < j]
                    counts[0] += np.bincount(i, weights=copies[1][j], minlength=len(a)).astype(np.int64)
                    counts[1] += np.bincount(j, weights=copies[0][i], minlength=len(b)).astype(np.int64)
                    links.add(nodes[0][i], nodes[1][j])
                child, root = links.result()
                for side in (0, 1):
                    linked = counts[side] > 0
                    yield pd.DataFrame({"node": nodes[side][linked], "links": counts[side][linked], "root": None}).astype({"root": "Int64"})
                yield pd.DataFrame({"node": child, "links": 0, "root": root}).astype({"root": "Int64"})

    packed = materialize(classes.withColumn("tile", F.pmod(F.xxhash64(F.lit("tile"), "node"), F.lit(tiles)))
                         .groupBy("tile").applyInPandas(pack, "tile long, nodes binary, copies binary, turned binary"))
    # Each tile meets itself and the half of the others that follow it in a circle.
    partners = F.transform(F.sequence(F.lit(0), F.lit(tiles // 2)), lambda k: F.pmod(F.col("tile") + k, F.lit(tiles)))
    pairs = packed.select("*", F.explode(partners).alias("tile2"))
    if tiles % 2 == 0:
        pairs = pairs.where((F.pmod(F.col("tile2") - F.col("tile"), F.lit(tiles)) < tiles // 2) | (F.col("tile") < F.col("tile2")))
    others = packed.select(F.col("tile").alias("tile2"), F.col("nodes").alias("nodes2"), F.col("copies").alias("copies2"), F.col("turned").alias("turned2"))
    found = materialize(pairs.join(others, "tile2").mapInPandas(compare, "node long, links long, root long"))
    groups = components(found.where("root is not null").select(F.col("node").alias("a"), F.col("root").alias("b")))
    counts = found.groupBy("node").agg(F.sum("links").alias("links"))
    named = (classes.select("node", "copies", "first_id").join(counts, "node", "left").join(groups, "node", "left")
             .withColumn("component", F.coalesce("component", "node")))
    first = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return named.join(first, "component").select("node", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id")


def embedding_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate component of every embedding at a cosine of 0.95 or more."""
    return near_duplicate_vectors(read_table(spark, root, "embeddings"))
