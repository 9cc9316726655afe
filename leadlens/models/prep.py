"""Training-set preparation: seeded stratified splits and folds, imputation, scaling, weights.

Splits and folds come from a seeded hash of the row key, ranked inside each class. The
rank is computed bucket by bucket (hash prefix buckets, per-bucket offsets from a small
aggregate), so no task ever holds a whole class, and the assignment does not depend on
partitioning or row order.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

KEY = ["src_file", "line_no"]
# Hash-prefix buckets of the within-class rank: even a class of billions leaves each window task small.
RANK_BUCKET_BITS = 16


def seeded_hash(seed: int, cols=KEY) -> Column:
    return F.xxhash64(F.lit(seed), *[F.col(c) for c in cols])


def rank_in_class(df: DataFrame, label: str, seed: int, key=KEY) -> DataFrame:
    """Adds `_rank` (1..n within each label value, in seeded hash order) and `_h`."""
    h = seeded_hash(seed, key)
    base = df.withColumn("_h", h).withColumn("_b", F.shiftright(F.col("_h"), 64 - RANK_BUCKET_BITS))
    sizes = base.groupBy(label, "_b").agg(F.count(F.lit(1)).alias("_n"))
    # At most 2**16 short rows per class: the window and the broadcast below are bounded by construction.
    before = Window.partitionBy(label).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(label, "_b", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    joined = base.join(F.broadcast(offsets), [label, "_b"], "inner")
    within = Window.partitionBy(label, "_b").orderBy("_h", *key)
    return joined.withColumn("_rank", F.col("_off") + F.row_number().over(within)).drop("_b", "_off")


def class_counts(df: DataFrame, label: str) -> dict[int, int]:
    """Row count per class (two rows reach the driver)."""
    return {int(r[0]): int(r[1]) for r in df.groupBy(label).count().collect() if r[0] is not None}


def test_quota(counts: dict[int, int], test_frac: float) -> dict[int, int]:
    """Test rows per class: ceil(frac x all) in total, each class within one of frac x its size."""
    total = sum(counts.values())
    want = math.ceil(test_frac * total - 1e-9)
    classes = sorted(counts)
    quota = {c: math.ceil(test_frac * counts[c] - 1e-9) for c in classes[1:]}
    quota[classes[0]] = max(0, want - sum(quota.values()))
    return quota


def stratified_split(df: DataFrame, label: str = "label", seed: int = 42, test_frac: float = 0.2) -> DataFrame:
    """`part` = test for the first quota rows of each class in seeded order, else train."""
    counts = class_counts(df, label)
    if not counts:
        return df.withColumn("part", F.lit("train"))
    quota = test_quota(counts, test_frac)
    ranked = rank_in_class(df, label, seed)
    cut = None
    for c, q in quota.items():
        cut = F.when(F.col(label) == c, F.lit(q)) if cut is None else cut.when(F.col(label) == c, F.lit(q))
    part = F.when(F.col("_rank") <= cut, "test").otherwise("train")
    return ranked.withColumn("part", part).drop("_rank", "_h")


def stratified_folds(df: DataFrame, label: str = "label", seed: int = 42, k: int = 5) -> DataFrame:
    """`fold` = (rank in class - 1) mod k: per class, fold sizes differ by at most one."""
    ranked = rank_in_class(df, label, seed)
    return ranked.withColumn("fold", F.pmod(F.col("_rank") - 1, F.lit(k)).cast("int")).drop("_rank", "_h")


# ---------------------------------------------------------------- statistics
def exact_medians(df: DataFrame, cols: list[str]) -> dict[str, float]:
    """Exact median of each column's non-null values (mean of the middle two; 0 when empty).

    `percentile` keeps one counter per distinct value, so its memory is bounded by a
    column's distinct values, not its rows.
    """
    if not cols:
        return {}
    row = df.agg(*[F.percentile(F.col(c).cast("double"), 0.5).alias(c) for c in cols]).first()
    return {c: (float(row[c]) if row[c] is not None else 0.0) for c in cols}


def order_statistic(df: DataFrame, col: str, rank: int, most: int = 10_000) -> float:
    """Value at 0-based `rank` of a column without nulls, exactly.

    Counts by range find the range that holds the rank, which is narrowed until at most `most` values, or
    one repeated value, are left. No task or driver ever holds the column.
    """
    while True:
        low, high, n = df.agg(F.min(col), F.max(col), F.count(F.lit(1))).first()
        if low == high:
            return float(low)
        if n <= most:
            return float(sorted(r[0] for r in df.select(col).collect())[rank])
        part = F.least(F.floor((F.col(col) - F.lit(low)) / F.lit(high - low) * 1000), F.lit(999))
        for k, count in sorted(df.groupBy(part.alias("part")).count().collect()):
            if rank < count:
                df = df.filter(part == k)
                break
            rank -= count


def quantile(df: DataFrame, col: str, q: float) -> float | None:
    """Exact quantile, interpolated between its two neighbouring values; null for an empty table."""
    place = (df.count() - 1) * q
    if place < 0:
        return None
    low, share = int(place), place - int(place)
    value = order_statistic(df, col, low)
    return value if share == 0 else value + share * (order_statistic(df, col, low + 1) - value)


def mean_std(df: DataFrame, exprs: dict[str, Column]) -> dict[str, tuple[float, float]]:
    """Mean and population deviation of each expression; a zero deviation becomes 1."""
    aggs = []
    for name, e in exprs.items():
        aggs += [F.avg(e).alias(f"m_{name}"), F.stddev_pop(e).alias(f"s_{name}")]
    row = df.agg(*aggs).first()
    out = {}
    for name in exprs:
        m = float(row[f"m_{name}"] or 0.0)
        s = float(row[f"s_{name}"] or 0.0)
        out[name] = (m, s if s > 0 else 1.0)
    return out


def impute_exprs(cols: list[str], medians: dict[str, float] | None) -> dict[str, Column]:
    """Imputed value per column: the median (or 0 without medians)."""
    return {c: F.coalesce(F.col(c).cast("double"), F.lit(medians[c] if medians else 0.0)) for c in cols}


def z_array(df: DataFrame, cols: list[str], stats: dict[str, tuple[float, float]] | None = None,
            medians: dict[str, float] | None = None, out: str = "z") -> tuple[DataFrame, dict]:
    """Append an array of z-scores (imputed by medians, or nulls as 0).

    With `stats` the given statistics are applied; otherwise they are fitted over `df`.
    Returns the frame and the statistics used.
    """
    values = impute_exprs(cols, medians)
    if stats is None:
        stats = mean_std(df, values)
    zs = [((values[c] - F.lit(stats[c][0])) / F.lit(stats[c][1])) for c in cols]
    return df.withColumn(out, F.array(*zs)), stats


def balanced_weights(counts: dict[int, int]) -> dict[int, float]:
    total = sum(counts.values())
    return {c: (total / (2.0 * n) if n else None) for c, n in ((0, counts.get(0, 0)), (1, counts.get(1, 0)))}


def boost_weight(counts: dict[int, int]) -> float:
    return counts.get(0, 0) / max(counts.get(1, 0), 1)


def class_weights(df: DataFrame, label: str = "converted") -> DataFrame:
    """Per class: n, balanced weight all / (2 n), and the boosting positive weight."""
    counts = df.agg(F.count(F.lit(1)).alias("total"), F.count_if(F.col(label) == 1).alias("pos"),
                    F.count_if(F.col(label) == 0).alias("neg"))
    rows = [F.struct(F.lit(c).alias("label"), n.alias("n"),
                     F.when(n > 0, F.col("total") / (2.0 * n)).alias("balanced_weight"),
                     w.alias("boost_weight"))
            for c, n, w in ((0, F.col("neg"), F.lit(1.0)),
                            (1, F.col("pos"), F.col("neg") / F.greatest(F.col("pos"), F.lit(1)).cast("double")))]
    return counts.select(F.inline(F.array(*rows))).select(
        F.col("label").cast("int"), F.col("n").cast("bigint"), F.col("balanced_weight").cast("double"),
        F.col("boost_weight").cast("double"))


def minmax_rescale(df: DataFrame, col: str, out: str) -> DataFrame:
    """100 x (x - min) / (max - min) over the whole table; 0 when constant."""
    bounds = df.agg(F.min(col).alias("_lo"), F.max(col).alias("_hi"))
    joined = df.crossJoin(F.broadcast(bounds))
    span = F.col("_hi") - F.col("_lo")
    return joined.withColumn(out, F.when(span > 0, 100.0 * (F.col(col) - F.col("_lo")) / span)
                             .when(F.col(col).isNotNull(), F.lit(0.0))).drop("_lo", "_hi")
