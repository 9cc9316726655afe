"""Synthetic minority oversampling with exact nearest neighbours and without comparing all pairs.

Equal feature vectors form one class, however many rows hold them. Classes are dealt to cells around pivots, about
as many cells as a cell has classes. A class is compared with its own cell first; by the triangle inequality, only
those other cells can then hold a nearer one whose distances from their pivot allow it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadlens.models.prep import KEY, rank_in_class
from leadlens.session import materialize

#: Classes whose distances from a cell's members are held at once, and parts that a class's synthetic rows are made in.
BATCH, PARTS = 512, 1024
NEAR = "array<struct<distance:double,src_file:string,line_no:bigint,vector:array<double>>>"


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Euclidean distance of each row of `a` from each of `b`, feature by feature, so that equal ones come out equal."""
    total = np.zeros((len(a), len(b)))
    for x, y in zip(a.T, b.T):
        total += (x[:, None] - y) ** 2
    return np.sqrt(total)


class Cells(NamedTuple):
    """Pivots, and the least and greatest distance of each one's members from it."""

    pivots: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def within(self, vector: np.ndarray, radius: float) -> np.ndarray:
        """Cells that can hold a member at most `radius` away."""
        apart = distances(vector[None], self.pivots)[0]
        slack = 1e-9 * (1 + apart)
        return np.flatnonzero((apart - self.high <= radius + slack) & (self.low - apart <= radius + slack))


def nearest_members(k: int) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    """For each class asked for, the `k` nearest rows among the other classes of a cell; ties go by key."""
    def find(asking: pd.DataFrame, members: pd.DataFrame) -> pd.DataFrame:
        if asking.empty or members.empty:
            return pd.DataFrame(columns=["vector", "near"], dtype=object)
        own, other, found = np.stack(asking["vector"]), np.stack(members["vector"]), []
        for start in range(0, len(own), BATCH):
            for vector, apart in zip(own[start: start + BATCH], distances(own[start: start + BATCH], other)):
                apart[(other == vector).all(1)] = np.inf
                least = np.partition(apart, k - 1)[k - 1] if len(apart) > k else np.inf
                rows = [(float(apart[m]), key["src_file"], key["line_no"], other[m].tolist())
                        for m in np.flatnonzero((apart <= least) & (apart < np.inf)) for key in members["keys"].iat[m]]
                found.append((vector.tolist(), sorted(rows, key=lambda r: r[:3])[:k]))
        return pd.DataFrame(found, columns=["vector", "near"])

    return find


def nearest_classes(classes: DataFrame, k: int) -> DataFrame:
    """The `k` nearest rows outside its class for every distinct vector of (vector, keys): (vector, near), exactly.

    `keys` has the smallest keys of a class, at most k + 1; classes with more than k rows need no others and are not returned.
    """
    size = classes.count()
    cells = int(np.ceil(np.sqrt(size)))  # the square root of the classes: few enough for every task to hold
    pivots = np.array([r.vector for r in classes.orderBy(F.xxhash64("vector"), "vector").limit(cells).select("vector").collect()])

    def place(vectors: pd.Series) -> pd.DataFrame:
        out = []
        for start in range(0, len(vectors), BATCH):
            apart = distances(np.stack(vectors[start: start + BATCH]), pivots)
            out.append(pd.DataFrame({"cell": apart.argmin(1).astype(np.int32), "away": apart.min(1)}))
        return pd.concat(out) if out else pd.DataFrame({"cell": [], "away": []})

    placed = materialize(classes.withColumn("at", F.pandas_udf(place, "cell int, away double")("vector")).select("vector", "keys", "at.*"))
    bounds = {r.cell: (r.low, r.high) for r in placed.groupBy("cell").agg(F.min("away").alias("low"), F.max("away").alias("high")).collect()}
    around = Cells(pivots, *np.array([bounds.get(c, (np.inf, -np.inf)) for c in range(len(pivots))]).T)
    members = placed.select("cell", "vector", "keys").groupBy("cell")

    def search(asking: DataFrame) -> DataFrame:
        return asking.select("cell", "vector").groupBy("cell").cogroup(members).applyInPandas(nearest_members(k), f"vector array<double>, near {NEAR}")

    def others(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for cell, vector, furthest in zip(frame["cell"], frame["vector"], frame["furthest"]):
                if np.isnan(furthest):  # too few in its cell: as many pivots are not further away
                    apart = np.sort(distances(vector[None], around.pivots)[0])
                    furthest = apart[k] if len(apart) > k else np.inf
                rows += [(int(c), vector) for c in around.within(vector, furthest) if c != cell]
            yield pd.DataFrame(rows, columns=["cell", "vector"])

    alone = placed.where(F.size("keys") <= k)
    first = materialize(search(alone))
    furthest = F.when(F.size("near") == k, F.col("near")[k - 1]["distance"]).alias("furthest")
    asking = alone.select("cell", "vector").join(first.select("vector", furthest), "vector").mapInPandas(others, "cell int, vector array<double>")
    both = first.unionAll(search(asking)).groupBy("vector").agg(F.flatten(F.collect_list("near")).alias("near"))
    return both.select("vector", F.slice(F.array_sort("near"), 1, k).alias("near"))


def smote(rows: DataFrame, most_neighbours: int = 5, below: float = 0.3, seed: int = 42) -> DataFrame:
    """Add synthetic rows of label 1 until both labels are equally frequent.

    Takes and returns (src_file, line_no, features array<double>, label); `synthetic` marks the added rows, which have no
    key. Each lies on the segment between a row of label 1 and one of its `most_neighbours` nearest (Euclidean, ties by
    key), at a place that its seeded hash picks. Every such row takes part equally often, give or take one. Nothing is added
    where the share of label 1 is `below` or more, or where it has under two rows. Features hold no nulls.
    """
    given = rows.select(*KEY, F.lit(False).alias("synthetic"), "features", F.col("label").cast("int").alias("label"))
    counts = {r.label: r["count"] for r in given.groupBy("label").count().collect()}
    few, many = counts.get(1, 0), counts.get(0, 0)
    if few < 2 or few >= below * (few + many):
        return given
    k, missing = min(most_neighbours, few - 1), many - few

    # -0.0 and 0.0 are the same vector.
    positive = given.where("label = 1").select(*KEY, "label", F.transform("features", lambda x: x + F.lit(0.0)).alias("vector"))
    ranked = materialize(rank_in_class(positive, "label", seed).select(
        *KEY, "vector", F.expr(f"{missing} div {few}").alias("copies") + (F.col("_rank") <= missing % few).cast("long"), F.pmod("_rank", F.lit(PARTS)).alias("part"))
        .toDF(*KEY, "vector", "copies", "part"))
    first = F.row_number().over(Window.partitionBy("vector").orderBy(*KEY))
    classes = materialize(ranked.select("vector", *KEY).withColumn("place", first).where(F.col("place") <= k + 1)
                          .groupBy("vector").agg(F.sort_array(F.collect_list(F.struct(*KEY))).alias("keys")))
    # A row's neighbours are the others of its class, and then the nearest outside it.
    near = classes.join(nearest_classes(classes, k), "vector", "left").select("vector", F.slice(F.concat(
        F.transform(F.slice("keys", 2, k), lambda _: F.col("vector")), F.coalesce(F.transform("near", lambda n: n["vector"]), F.array())), 1, k).alias("near"))

    wanted = ranked.groupBy("vector", "part").agg(F.sum("copies").alias("copies")).where("copies > 0")
    made = wanted.join(near, "vector").select("vector", "near", "part", F.explode(F.sequence(F.lit(1).cast("long"), "copies")).alias("copy"))
    pick = F.xxhash64(F.lit(seed), "vector", "part", "copy")
    along = F.shiftrightunsigned(F.xxhash64(pick), 11) / F.lit(float(1 << 53))
    made = made.select("vector", F.get("near", F.pmod(pick, F.size("near")).cast("int")).alias("other"), along.alias("along"))
    between = F.zip_with("vector", "other", lambda a, b: a + F.col("along") * (b - a))
    none = [F.lit(None).cast(given.schema[c].dataType).alias(c) for c in KEY]
    return given.unionAll(made.select(*none, F.lit(True), between, F.lit(1)))
