"""Churn jobs: paying vs churned accounts, their mix, segments, landscape and win-back list."""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadlens.functions.text import company_key
from leadlens.operators import churn as CH
from leadlens.operators import features as FT
from leadlens.operators import metrics as M
from leadlens.operators.ranking import global_rank
from leadlens.models import learners as L
from leadlens.models import prep as PR
from leadlens.models import unsupervised as U
from leadlens.plans.pipeline import feature_table
from leadlens.session import materialize, stored
from leadlens.sources.sinks import write_stage_table
from leadlens.sources.tables import read_table


def _accounts(spark: SparkSession, root: str) -> DataFrame:
    return CH.churn_accounts(feature_table(spark, root))


def best_row_per_company(spark: SparkSession, root: str) -> DataFrame:
    return CH.best_row_per_company(feature_table(spark, root)).select(
        "company", "src_file", "line_no", "sale_stage_score", "converted", "outcome_class")


def attach_company_scores(spark: SparkSession, root: str) -> DataFrame:
    accounts = CH.best_row_per_company(feature_table(spark, root))
    return CH.attach_company_scores(accounts, read_table(spark, root, "icp_scores")) \
        .select("company", "icp_v3_score", "icp_v3_tier")


def paying_vs_churned(spark: SparkSession, root: str) -> DataFrame:
    return _accounts(spark, root).select("company", "group")


def churn_mix(spark: SparkSession, root: str) -> DataFrame:
    return CH.churn_mix(_accounts(spark, root))


def _scored_accounts(spark: SparkSession, root: str) -> DataFrame:
    return CH.attach_company_scores(_accounts(spark, root), read_table(spark, root, "icp_scores"))


def reengagement_priority(spark: SparkSession, root: str) -> DataFrame:
    return CH.reengagement_priority(_scored_accounts(spark, root))


def _churn_z(accounts: DataFrame):
    """Churned accounts' churn features (nulls as 0), z-scored with churned-only statistics."""
    names = FT.feature_names(accounts, "churn")
    accounts = stored(accounts)
    churned = accounts.filter(F.col("group") == "Churned")
    _, stats = PR.z_array(churned, names)
    z, _ = PR.z_array(accounts, names, stats=stats)
    return z.persist(StorageLevel.MEMORY_AND_DISK)


def _segments(z: DataFrame) -> DataFrame:
    churned = z.filter(F.col("group") == "Churned")
    model = U.kmeans_best(churned, 3)
    return U.assign_segments(churned, model)


def churn_segments(spark: SparkSession, root: str) -> DataFrame:
    return _segments(_churn_z(_accounts(spark, root))).select("company", "segment")


def _landscape(z: DataFrame) -> DataFrame:
    mu, axes, _ = U.pca_axes(z.filter(F.col("group") == "Churned"))
    return U.project(z, mu, axes)


def churn_landscape(spark: SparkSession, root: str) -> DataFrame:
    return _landscape(_churn_z(_accounts(spark, root))).select("company", "group", "pc1", "pc2")


def group_centroids(landscape: DataFrame) -> DataFrame:
    """Mean map position of each group."""
    return landscape.groupBy("group").agg(F.avg("pc1").alias("pc1"), F.avg("pc2").alias("pc2"))


def _top_labels(seg: DataFrame, col: str, k: int) -> DataFrame:
    counts = seg.groupBy("segment", col).count()
    w = Window.partitionBy("segment").orderBy(F.col("count").desc(), F.col(col))
    # One row per (segment, label): at most 3 x 12 rows.
    top = counts.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= k)
    return top.groupBy("segment").agg(F.sort_array(F.collect_list(F.struct("_r", col))).alias("_t")) \
        .select("segment", F.transform("_t", lambda s: s[col]).alias(f"top_{col}"))


def segment_profile(seg: DataFrame) -> DataFrame:
    """Per segment: size statistics, mean score, top industries and seniorities, eight sample names."""
    stats = seg.groupBy("segment").agg(
        F.count(F.lit(1)).cast("bigint").alias("n"), F.percentile("company_size", 0.5).alias("median_size"),
        F.min("company_size").alias("min_size"), F.max("company_size").alias("max_size"),
        F.avg("icp_v3_score").alias("mean_score"))
    w = Window.partitionBy("segment").orderBy(F.col("company").asc_nulls_last())
    # A rank filter: Spark keeps the eight smallest names per partition before the exchange.
    sample = seg.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= 8) \
        .groupBy("segment").agg(F.sort_array(F.collect_list(F.struct("_r", "company"))).alias("_s")) \
        .select("segment", F.transform("_s", lambda s: s["company"]).alias("sample_companies"))
    ind = _top_labels(seg, "industry_label", 4).withColumnRenamed("top_industry_label", "top_industries")
    sen = _top_labels(seg, "seniority", 3).withColumnRenamed("top_seniority", "top_seniorities")
    return stats.join(ind, "segment", "left").join(sen, "segment", "left").join(sample, "segment", "left") \
        .select(F.col("segment").cast("int"), "n", "median_size", "min_size", "max_size", "mean_score",
                "top_industries", "top_seniorities", "sample_companies")


def churn_segment_profile(spark: SparkSession, root: str) -> DataFrame:
    z = _churn_z(_scored_accounts(spark, root))
    return segment_profile(_segments(z))


def _held_out_risk(spark: SparkSession, root: str, folds: int = 5) -> DataFrame:
    """Paying and churned accounts with `y` (churned) and the probability of it by a model that knows no account of the same company.

    Companies are dealt to folds whole; those with a churned account are spread evenly. The probability is null where the
    other folds hold no churned or no paying account to learn from.
    """
    accounts = _accounts(spark, root).withColumn("y", (F.col("group") == "Churned").cast("int"))
    # Names without a letter or digit stand for themselves.
    accounts = materialize(accounts.withColumn("_company", F.coalesce(company_key("company"), F.concat(F.lit("#"), F.col("company")), F.lit("#"))))
    names = FT.feature_names(accounts, "churn")
    companies = accounts.groupBy("_company").agg(F.min(F.struct("src_file", "line_no")).alias("first"), F.max("y").alias("churned"))
    dealt = PR.stratified_folds(companies.select("_company", "first.*", "churned"), "churned", k=folds).select("_company", "fold")
    rows = materialize(accounts.join(dealt, "_company"))
    counts = {(r.fold, r.y): r["count"] for r in rows.groupBy("fold", "y").count().collect()}
    parts = []
    for k in range(folds):
        held = rows.where(F.col("fold") == k)
        if all(any(n for (fold, label), n in counts.items() if fold != k and label == y) for y in (0, 1)):
            model = L.fit_scorer(rows.where(F.col("fold") != k), names, "y", L.learner("lead", "logistic"), impute="zero")
            parts.append(L.positive_probability(model, held, "churn_probability"))
        else:
            parts.append(held.withColumn("churn_probability", F.lit(None).cast("double")))
    wanted = ["company", "industry_label", "size_band", "seniority", "churn_probability", "y"]
    return reduce(DataFrame.unionAll, [p.select(*wanted) for p in parts])


def _ranked_risk(held_out: DataFrame) -> DataFrame:
    ranked = global_rank(held_out.where("y = 0").drop("y"), [("churn_probability", True)], "company", rank_col="risk_rank")
    return ranked.withColumn("risk_rank", F.col("risk_rank").cast("int"))


def churn_risk_scores(spark: SparkSession, root: str) -> DataFrame:
    """Paying accounts ranked by how much they resemble those that canceled."""
    return _ranked_risk(_held_out_risk(spark, root))


def run_churn_risk(spark: SparkSession, root: str, out_dir: str) -> dict[str, str]:
    """Write the ranked accounts, and how well held-out predictions tell churned accounts from paying ones."""
    held_out = materialize(_held_out_risk(spark, root))
    known = held_out.where("churn_probability is not null").select(F.col("churn_probability").alias("p"), "y")
    metrics = M.roc_auc(known, []).crossJoin(M.average_precision(known, []))  # one row each
    return {"risk": write_stage_table(_ranked_risk(held_out), f"{out_dir}/churn_risk"),
            "metrics": write_stage_table(metrics, f"{out_dir}/churn_risk_metrics")}


def churn_report(spark: SparkSession, root: str) -> DataFrame:
    """Paying and churned accounts with labels, best scores, churn segment and map position."""
    z = _churn_z(_scored_accounts(spark, root))
    # Both sides come from the same rows: the right key gets a name of its own, so that only it is dropped.
    seg = _segments(z).select(F.col("company").alias("segment_company"), "segment")
    joined = _landscape(z).join(seg, F.col("company").eqNullSafe(F.col("segment_company")), "left")
    return joined.select("company", "group", "industry_label", "size_band", "seniority", "icp_v3_score",
                         "icp_v3_tier", "segment", "pc1", "pc2")


def run_churn_report(spark: SparkSession, root: str, out_dir: str) -> dict[str, str]:
    """Write the churn report, mix, segment profiles, centroids and re-engagement list."""
    z = _churn_z(_scored_accounts(spark, root))
    seg = _segments(z).persist(StorageLevel.MEMORY_AND_DISK)
    land = _landscape(z)
    out = {
        "churn_mix": write_stage_table(CH.churn_mix(z).coalesce(1), f"{out_dir}/churn_mix"),
        "segment_profiles": write_stage_table(segment_profile(seg).coalesce(1), f"{out_dir}/segment_profiles"),
        "centroids": write_stage_table(group_centroids(land).coalesce(1), f"{out_dir}/centroids"),
        "reengagement": write_stage_table(CH.reengagement_priority(z), f"{out_dir}/reengagement"),
    }
    seg.unpersist()
    z.unpersist()
    return out
