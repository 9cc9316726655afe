"""Positive-unlabeled and unsupervised scores: centroid similarity, isolation forest, PCA, k-means.

All per-row work is column arithmetic over z-score arrays or a vectorized Pandas UDF;
only fitted parameters (a centroid, principal axes, cluster centres, isolation trees
grown on a bounded sample) reach the driver and are broadcast back.
"""

from __future__ import annotations

import math
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from leadlens.functions.text import round_half_even
from leadlens.models.prep import minmax_rescale, quantile, z_array
from leadlens.session import materialize, stored

SEED = 42
# Different rows in a partition of a k-means fit.
ROWS_PER_PARTITION = 50_000


def centroid_similarity(df: DataFrame, features: list[str], positive: str = "confirmed_label") -> DataFrame:
    """Adds z, similarity (0-100 over the table) and similarity_score (one decimal)."""
    scored, _ = z_array(df, features)
    n = len(features)
    cen = scored.agg(*[F.avg(F.when(F.col(positive) == 1, F.col("z")[i])).alias(f"c{i}") for i in range(n)])
    # One row of n centroid values, broadcast to every lead.
    joined = scored.crossJoin(F.broadcast(cen))
    c = [F.col(f"c{i}") for i in range(n)]
    z = [F.col("z")[i] for i in range(n)]
    dot = sum((z[i] * c[i] for i in range(n)), F.lit(0.0))
    zn = F.sqrt(sum((z[i] * z[i] for i in range(n)), F.lit(0.0)))
    cn = F.sqrt(sum((c[i] * c[i] for i in range(n)), F.lit(0.0)))
    dist = F.sqrt(sum(((z[i] - c[i]) * (z[i] - c[i]) for i in range(n)), F.lit(0.0)))
    cos = dot / (F.when(zn == 0, F.lit(1e-10)).otherwise(zn) * (cn + F.lit(1e-10)))
    raw = F.lit(0.6) * cos + F.lit(0.4) / (F.lit(1.0) + dist)
    out = joined.withColumn("_raw", raw).drop(*[f"c{i}" for i in range(n)])
    out = minmax_rescale(out, "_raw", "similarity").drop("_raw")
    return out.withColumn("similarity_score", round_half_even("similarity", 1))


def proxy_negatives(sim: DataFrame, positive: str = "confirmed_label", q: float = 0.2) -> DataFrame:
    """Confirmed rows (label 1) plus unlabeled rows at or below the q-quantile of similarity (label 0)."""
    s9 = materialize(sim.withColumn("_s9", F.rint(F.col("similarity") * 1e9) / 1e9))
    theta = quantile(s9.filter(F.col(positive) == 0).select("_s9"), "_s9", q)
    keep = (F.col(positive) == 1) | (F.col("_s9") <= F.lit(theta))
    return s9.filter(keep).withColumn("label", F.col(positive).cast("int")).withColumn("similarity", F.col("_s9")).drop("_s9")


# ---------------------------------------------------------------- isolation forest
def _c_factor(n: float) -> float:
    """Average path length of an unsuccessful search in a binary tree of n points."""
    if n <= 1:
        return 0.0
    if n == 2:
        return 1.0
    return 2.0 * (math.log(n - 1) + 0.5772156649015329) - 2.0 * (n - 1) / n


def _grow(x: np.ndarray, rng: np.random.Generator, depth: int, limit: int, nodes: list) -> int:
    """Append the nodes of one isolation tree; returns the index of its root."""
    idx = len(nodes)
    nodes.append(None)
    n = len(x)
    if depth >= limit or n <= 1:
        nodes[idx] = (-1, 0.0, -1, -1, depth + _c_factor(n))
        return idx
    spans = x.max(axis=0) - x.min(axis=0)
    movable = np.flatnonzero(spans > 0)
    if movable.size == 0:
        nodes[idx] = (-1, 0.0, -1, -1, depth + _c_factor(n))
        return idx
    f = int(rng.choice(movable))
    lo, hi = x[:, f].min(), x[:, f].max()
    t = float(rng.uniform(lo, hi))
    left = _grow(x[x[:, f] < t], rng, depth + 1, limit, nodes)
    right = _grow(x[x[:, f] >= t], rng, depth + 1, limit, nodes)
    nodes[idx] = (f, t, left, right, 0.0)
    return idx


def fit_isolation_forest(sample: DataFrame, n_trees: int, psi: int, seed: int = SEED) -> dict:
    """Grow one tree per group of the sample (tree, z); returns flat node arrays of all trees.

    Trees grow side by side on the executors. What reaches the driver is the forest: fewer than 2 x psi
    nodes a tree.
    """
    limit = int(math.ceil(math.log2(max(psi, 2))))

    def grow(rows: pd.DataFrame) -> pd.DataFrame:
        tree, nodes = int(rows["tree"].iat[0]), []
        x = np.array([np.asarray(v, dtype=float) for v in rows["z"]])
        _grow(x[np.lexsort(x.T)], np.random.default_rng([seed, tree]), 0, limit, nodes)
        return pd.DataFrame(nodes, columns=["f", "t", "l", "r", "leaf"]).assign(tree=tree, node=range(len(nodes)))

    grown = sample.groupBy("tree").applyInPandas(grow, "tree int, node int, f int, t double, l int, r int, leaf double")
    nodes = grown.toPandas().sort_values(["tree", "node"])
    base = np.arange(len(nodes)) - nodes["node"].to_numpy()
    out = {k: nodes[k].to_numpy() for k in ("f", "t", "leaf")}
    for side in ("l", "r"):
        child = nodes[side].to_numpy()
        out[side] = np.where(child >= 0, child + base, -1)
    return out | {"roots": np.flatnonzero(nodes["node"].to_numpy() == 0), "c": _c_factor(psi), "depth": limit}


def _path_lengths(forest: dict, x: np.ndarray) -> np.ndarray:
    """Mean path length of each row over all trees, traversed level by level in NumPy."""
    total = np.zeros(len(x))
    rows = np.arange(len(x))
    for root in forest["roots"]:
        node = np.full(len(x), root)
        for _ in range(forest["depth"] + 1):
            f = forest["f"][node]
            inner = f >= 0
            if not inner.any():
                break
            go_left = x[rows, np.where(inner, f, 0)] < forest["t"][node]
            nxt = np.where(go_left, forest["l"][node], forest["r"][node])
            node = np.where(inner, nxt, node)
        total += forest["leaf"][node]
    return total / max(len(forest["roots"]), 1)


def isolation_score(df: DataFrame, features: list[str], positive: str = "confirmed_label",
                    n_trees: int = 200, max_samples: int = 256, seed: int = SEED) -> DataFrame:
    """Adds isolation_raw (minus the anomaly score) and isolation_score (0-100 over the table).

    Each tree is grown on min(256, positives) positive rows, those with the smallest seeded hashes for that
    tree. Every positive takes part in the draw of every tree; a cut at about eight times the wanted rows
    is made before rows are repeated per tree, so that each tree's ranking stays small.
    """
    scored, _ = z_array(df, features)
    pos = scored.filter(F.col(positive) == 1).select("src_file", "line_no", "z")
    n_pos = pos.count()
    psi = max(1, min(max_samples, n_pos))
    trees = F.sequence(F.lit(0), F.lit(n_trees - 1))

    def draw(tree):
        return F.shiftrightunsigned(F.xxhash64(F.lit(seed), tree, "src_file", "line_no"), 1) / F.lit(float(2 ** 63))

    share = 8.0 * psi / max(n_pos, 1)
    chosen = trees if share >= 1 else F.filter(trees, lambda tree: draw(tree) < share)
    drawn = pos.select("src_file", "line_no", "z", F.explode(chosen).alias("tree")).withColumn("_u", draw(F.col("tree")))
    w = Window.partitionBy("tree").orderBy("_u", "src_file", "line_no")
    sample = drawn.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= psi).select("tree", "z")
    forest = fit_isolation_forest(sample, n_trees, psi, seed)
    bc = df.sparkSession.sparkContext.broadcast(forest)

    @F.pandas_udf(DoubleType())
    def raw_score(z: pd.Series) -> pd.Series:
        x = np.array([np.asarray(v, dtype=float) for v in z])
        fr = bc.value
        mean_path = _path_lengths(fr, x)
        c = fr["c"] if fr["c"] > 0 else 1.0
        return pd.Series(2.0 ** (-mean_path / c))

    out = scored.withColumn("isolation_raw", -raw_score(F.col("z")))
    return minmax_rescale(out, "isolation_raw", "isolation_score")


# ---------------------------------------------------------------- PCA and k-means
def pca_axes(fit_rows: DataFrame, zcol: str = "z", k: int = 2):
    """Principal axes of the centred arrays of `fit_rows`: (mean vector, axes k x n, explained)."""
    n = len(fit_rows.select(zcol).first()[0])
    means = fit_rows.agg(*[F.avg(F.col(zcol)[i]).alias(f"m{i}") for i in range(n)]).first()
    mu = [float(means[f"m{i}"] or 0.0) for i in range(n)]
    centred = fit_rows.select(array_to_vector(F.array(*[F.col(zcol)[i] - F.lit(mu[i]) for i in range(n)]))
                              .alias("_v"))
    model = PCA(k=k, inputCol="_v", outputCol="_pc").fit(centred)
    axes = np.array(model.pc.toArray().T, copy=True)  # k x n
    for j in range(k):
        if axes[j][int(np.argmax(np.abs(axes[j])))] < 0:
            axes[j] = -axes[j]
    return mu, axes, list(model.explainedVariance.toArray())


def project(df: DataFrame, mu, axes, zcol: str = "z", names=("pc1", "pc2")) -> DataFrame:
    n = len(mu)
    cols = []
    for j, name in enumerate(names):
        expr = sum(((F.col(zcol)[i] - F.lit(mu[i])) * F.lit(float(axes[j][i])) for i in range(n)), F.lit(0.0))
        cols.append(expr.alias(name))
    return df.select("*", *cols)


def kmeans_best(rows: DataFrame, k: int, zcol: str = "z", starts: int = 20, seed: int = SEED):
    """Best of `starts` k-means fits by training cost; returns the model on vector `_v`.

    Equal rows are joined into one that weighs as many, and lie in an order of their own: the model depends on what
    the rows hold, not on how they are stored.
    """
    joined = stored(rows.groupBy(zcol).agg(F.count(F.lit(1)).cast("double").alias("_n")))
    parts = max(1, math.ceil(joined.count() / ROWS_PER_PARTITION))
    placed = joined.repartition(parts, zcol).sortWithinPartitions(zcol)
    data = placed.select(array_to_vector(F.col(zcol)).alias("_v"), "_n").persist()

    def fit(s: int):
        m = KMeans(k=k, seed=seed + s, featuresCol="_v", predictionCol="_cluster", weightCol="_n", maxIter=300, tol=1e-6).fit(data)
        return m.summary.trainingCost, s, m

    try:
        # The starts are independent: their Spark jobs run side by side.
        with ThreadPoolExecutor(max_workers=4) as ex:
            fits = list(ex.map(fit, range(starts)))
    finally:
        data.unpersist()
    return min(fits, key=lambda t: (t[0], t[1]))[2]


def assign_segments(rows: DataFrame, model, zcol: str = "z") -> DataFrame:
    """Cluster of each row, renumbered 0.. by cluster size descending (ties by cluster id)."""
    pred = model.transform(rows.select("*", array_to_vector(F.col(zcol)).alias("_v"))).drop("_v")
    sizes = pred.groupBy("_cluster").count()
    order = Window.orderBy(F.col("count").desc(), F.col("_cluster"))
    # One row per cluster (k rows): the window and the broadcast are bounded by k.
    ranks = sizes.select("_cluster", (F.row_number().over(order) - 1).cast("int").alias("segment"))
    return pred.join(F.broadcast(ranks), "_cluster").drop("_cluster")
