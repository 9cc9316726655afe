"""Ranking metrics and score distributions, per group, as distributed aggregates.

Curve metrics (ROC-AUC, average precision, ROC and PR curves) need running totals in
descending score order. Rows are first reduced to one row per (group, distinct score);
those are split into score buckets at approximate quantiles, so that scores piled up near one
value spread over many buckets. Per-bucket totals give each bucket's offset (a few hundred rows
per group), and the running sum is taken inside each (group, bucket) window. No window ever holds
a whole group, and nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadlens.functions.rules import ICP_TIERS, icp_tier, lead_tier

# Number of score buckets of the two-level running sum.
CURVE_BUCKETS = 256


def score_points(df: DataFrame, groups: list[str], score: str = "p", label: str = "y",
                 buckets: int = CURVE_BUCKETS) -> DataFrame:
    """Per group and distinct score: pos, neg, tp and fp (counts with score >= it), P and N."""
    pts = df.groupBy(*groups, F.col(score).alias("s")).agg(
        F.sum(F.col(label).cast("long")).alias("pos"),
        F.sum((1 - F.col(label)).cast("long")).alias("neg"))
    edges = F.percentile_approx("s", [i / buckets for i in range(1, buckets)], 4 * buckets)
    rng = pts.groupBy(*groups).agg(edges.alias("edges"), F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    pts = pts.join(rng, groups, "inner") if groups else pts.crossJoin(rng)
    pts = pts.withColumn("b", F.size(F.filter("edges", lambda edge: edge < F.col("s")))).drop("edges")
    per_bucket = pts.groupBy(*groups, "b").agg(F.sum("pos").alias("bpos"), F.sum("neg").alias("bneg"))
    above = Window.partitionBy(*groups).orderBy(F.col("b").desc()).rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.select(*groups, "b",
                                F.coalesce(F.sum("bpos").over(above), F.lit(0)).alias("opos"),
                                F.coalesce(F.sum("bneg").over(above), F.lit(0)).alias("oneg"))
    pts = pts.join(offsets, [*groups, "b"], "inner")
    run = Window.partitionBy(*groups, "b").orderBy(F.col("s").desc()).rowsBetween(Window.unboundedPreceding, 0)
    return pts.select(*groups, "s", "pos", "neg", "P", "N",
                      (F.col("opos") + F.sum("pos").over(run)).alias("tp"),
                      (F.col("oneg") + F.sum("neg").over(run)).alias("fp"))


def roc_auc(df: DataFrame, groups: list[str], score: str = "p", label: str = "y",
            one_class: float = 0.0) -> DataFrame:
    """Per group: positives, negatives and ROC-AUC (ties count one half)."""
    pts = score_points(df, groups, score, label)
    agg = pts.groupBy(*groups).agg(
        F.first("P").alias("positives"), F.first("N").alias("negatives"),
        F.sum(F.col("neg") * (F.col("tp") - F.col("pos") / 2.0)).alias("area"))
    auc = F.when((F.col("positives") == 0) | (F.col("negatives") == 0), F.lit(one_class)) \
        .otherwise(F.col("area") / (F.col("positives") * F.col("negatives")))
    return agg.select(*groups, F.col("positives").cast("bigint"), F.col("negatives").cast("bigint"),
                      auc.cast("double").alias("roc_auc"))


def average_precision(df: DataFrame, groups: list[str], score: str = "p", label: str = "y",
                      one_class_prevalence: bool = False) -> DataFrame:
    """Per group: step-wise average precision (sum of recall gain x precision)."""
    pts = score_points(df, groups, score, label)
    agg = pts.groupBy(*groups).agg(
        F.first("P").alias("P"), F.first("N").alias("N"),
        F.sum(F.when(F.col("P") > 0, F.col("pos") / F.col("P") * F.col("tp") / (F.col("tp") + F.col("fp"))))
        .alias("ap"))
    if one_class_prevalence:
        ap = F.when((F.col("P") == 0) | (F.col("N") == 0), F.col("P") / (F.col("P") + F.col("N"))) \
            .otherwise(F.col("ap"))
    else:
        ap = F.when(F.col("P") == 0, F.lit(0.0)).otherwise(F.col("ap"))
    return agg.select(*groups, ap.cast("double").alias("average_precision"))


def roc_curve(df: DataFrame, groups: list[str], score: str = "p", label: str = "y") -> DataFrame:
    pts = score_points(df, groups, score, label)
    return pts.select(*groups, F.col("s").alias("threshold"), F.col("tp").cast("bigint"),
                      F.col("fp").cast("bigint"),
                      F.when(F.col("P") > 0, F.col("tp") / F.col("P")).alias("tpr"),
                      F.when(F.col("N") > 0, F.col("fp") / F.col("N")).alias("fpr"))


def pr_curve(df: DataFrame, groups: list[str], score: str = "p", label: str = "y") -> DataFrame:
    pts = score_points(df, groups, score, label)
    return pts.select(*groups, F.col("s").alias("threshold"),
                      (F.col("tp") / (F.col("tp") + F.col("fp"))).alias("precision"),
                      F.when(F.col("P") > 0, F.col("tp") / F.col("P")).alias("recall"),
                      (F.col("P") / (F.col("P") + F.col("N"))).alias("prevalence"))


def confusion_f1(df: DataFrame, groups: list[str], score: str = "p", label: str = "y",
                 threshold: float = 0.5) -> DataFrame:
    pred = F.col(score) >= threshold
    y = F.col(label) == 1
    agg = df.groupBy(*groups).agg(
        F.count_if(~pred & ~y).alias("tn"), F.count_if(pred & ~y).alias("fp"),
        F.count_if(~pred & y).alias("fn"), F.count_if(pred & y).alias("tp"))
    denom = 2 * F.col("tp") + F.col("fp") + F.col("fn")
    return agg.select(*groups, *[F.col(c).cast("bigint") for c in ("tn", "fp", "fn", "tp")],
                      F.when(denom > 0, 2.0 * F.col("tp") / denom).otherwise(F.lit(0.0)).alias("f1"))


def brier_score(df: DataFrame, groups: list[str], score: str = "p", label: str = "y") -> DataFrame:
    return df.groupBy(*groups).agg(F.count(F.lit(1)).cast("bigint").alias("n"),
                                   F.avg(F.pow(F.col(score) - F.col(label), 2)).alias("brier"))


# ---------------------------------------------------------------- landed ICP score files
def scored_rows(icp_scores: DataFrame) -> DataFrame:
    """Landed score rows with a score, with y (paying) and p (score / 100)."""
    return icp_scores.filter(F.col("icp_score").isNotNull()).select(
        "*", (F.col("outcome_class") == "paying").cast("int").alias("y"),
        (F.col("icp_score") / 100.0).alias("p"))


def score_tiers(icp_scores: DataFrame) -> DataFrame:
    """Recomputed ICP and lead tiers, and whether the written tier agrees."""
    rows = icp_scores.filter(F.col("icp_score").isNotNull())
    new = icp_tier("icp_score")
    written = F.when(F.col("icp_tier") == "Low Signal", F.lit("Not ICP")).otherwise(F.col("icp_tier"))
    return rows.select("run_id", "company", "job_title", "icp_score", new.alias("icp_tier_new"),
                       lead_tier("icp_score").alias("lead_tier"),
                       F.coalesce(new == written, F.lit(False)).alias("tier_agrees"))


def tier_distribution(icp_scores: DataFrame) -> DataFrame:
    """Zero-filled tier counts per run for all rows and paying rows."""
    rows = scored_rows(icp_scores).withColumn("tier", icp_tier("icp_score"))
    paying = F.col("outcome_class") == "paying"
    agg = rows.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("all_total"), F.count_if(paying).alias("paying_total"),
        *[F.count_if(F.col("tier") == t).alias(f"all_{i}") for i, t in enumerate(ICP_TIERS)],
        *[F.count_if(paying & (F.col("tier") == t)).alias(f"paying_{i}") for i, t in enumerate(ICP_TIERS)])
    structs = []
    for pop in ("all", "paying"):
        for i, t in enumerate(ICP_TIERS):
            n, total = F.col(f"{pop}_{i}"), F.col(f"{pop}_total")
            structs.append(F.struct(F.lit(pop).alias("population"), F.lit(t).alias("tier"),
                                    n.cast("bigint").alias("n"),
                                    F.when(total > 0, 100.0 * n / total).alias("pct")))
    return agg.select("run_id", F.inline(F.array(*structs)))


def sales_focus(icp_scores: DataFrame) -> DataFrame:
    rows = scored_rows(icp_scores)
    s = F.col("icp_score")
    agg = rows.groupBy("run_id").agg(F.count(F.lit(1)).alias("n"), F.count_if(s >= 75).alias("strong"),
                                     F.count_if((s >= 55) & (s < 75)).alias("likely"))
    return agg.select("run_id", F.col("n").cast("bigint"), F.col("strong").cast("bigint"),
                      F.col("likely").cast("bigint"), (F.col("strong") + F.col("likely")).cast("bigint")
                      .alias("focus"), (100.0 * (F.col("strong") + F.col("likely")) / F.col("n")).alias("focus_pct"))


def score_summary(icp_scores: DataFrame) -> DataFrame:
    rows = scored_rows(icp_scores)
    group = F.when(F.col("outcome_class") == "paying", "paying").when(F.col("outcome_class") == "canceled",
                                                                      "churned")
    return rows.withColumn("group", group).filter(F.col("group").isNotNull()).groupBy("run_id", "group").agg(
        F.count(F.lit(1)).cast("bigint").alias("n"), F.avg("icp_score").alias("mean_score"),
        F.min("icp_score").alias("min_score"), F.max("icp_score").alias("max_score"))


def score_histogram(icp_scores: DataFrame, bins: int = 20, low: float = 0.0, high: float = 100.0) -> DataFrame:
    """Fixed-width score bins per run and outcome class, zero-filled; the top edge is in the last bin."""
    rows = scored_rows(icp_scores)
    width = (high - low) / bins
    b = F.least(F.greatest(F.floor((F.col("icp_score") - low) / width), F.lit(0)), F.lit(bins - 1)).cast("int")
    counts = rows.groupBy("run_id", "outcome_class").agg(
        F.count(F.lit(1)).alias("total"),
        *[F.count_if(b == i).alias(f"b{i}") for i in range(bins)])
    structs = [F.struct(F.lit(i).alias("bin"), F.lit(low + width * i).alias("bin_low"),
                        F.col(f"b{i}").cast("bigint").alias("n"),
                        (F.col(f"b{i}") / (F.lit(width) * F.col("total"))).alias("density"))
               for i in range(bins)]
    return counts.select("run_id", "outcome_class", F.inline(F.array(*structs)))


def score_box_stats(icp_scores: DataFrame) -> DataFrame:
    """Quartiles, whiskers and outlier count per run and outcome class."""
    return box_stats(scored_rows(icp_scores), ["run_id", "outcome_class"], "icp_score")


def box_stats(rows: DataFrame, keys: list[str], score: str) -> DataFrame:
    """Quartiles, whiskers and outlier count per group.

    `percentile` is exact and keeps one counter per distinct value; scores carry one
    decimal, so its memory per group is bounded by 1,001 entries.
    """
    q = rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile(score, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias("qs"))
    q = q.select(*keys, "n", F.col("qs")[0].alias("q1"), F.col("qs")[1].alias("median"),
                 F.col("qs")[2].alias("q3"))
    lo = F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))
    hi = F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))
    # The quartile table has one row per group.
    joined = rows.join(q, keys, "inner")
    s = F.col(score)
    # Below the low whisker means below q1 - 1.5 iqr, and likewise at the top.
    w = joined.groupBy(*keys).agg(
        F.first("n").alias("n"), F.first("q1").alias("q1"), F.first("median").alias("median"),
        F.first("q3").alias("q3"),
        F.min(F.when(s >= lo, s)).alias("whisker_low"), F.max(F.when(s <= hi, s)).alias("whisker_high"),
        F.count_if((s < lo) | (s > hi)).alias("n_outliers"))
    return w.select(*keys, F.col("n").cast("bigint"), "q1", "median", "q3", "whisker_low", "whisker_high",
                    F.col("n_outliers").cast("bigint"))


def score_shares(rows: DataFrame, keys: list[str], score: str, bins: int = 24) -> DataFrame:
    """Share of each group's scores (0-100) in equally wide bins, with quartiles and whiskers, without counts."""
    place = F.least(F.floor(F.col(score) * bins / 100), F.lit(bins - 1))
    shares = rows.groupBy(*keys).agg(F.array(*[F.count_if(place == i) / F.count(F.lit(1)) for i in range(bins)]).alias("shares"))
    return shares.join(box_stats(rows, keys, score), keys).select(
        *keys, "shares", "q1", "median", "q3", "whisker_low", "whisker_high")


def outreach_candidates(icp_scores: DataFrame, k: int = 20) -> DataFrame:
    """Top-k unlabeled rows per run by score; a per-group limit Spark applies map-side."""
    rows = scored_rows(icp_scores).filter(~F.col("outcome_class").isin("paying", "canceled"))
    w = Window.partitionBy("run_id").orderBy(F.col("icp_score").desc(), F.col("company").asc_nulls_last(),
                                             F.col("job_title").asc_nulls_last(),
                                             F.col("industry").asc_nulls_last())
    return rows.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k).select(
        "run_id", F.col("rank").cast("int"), "company", "job_title", "industry", "outcome_class", "icp_score")
