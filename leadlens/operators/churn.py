"""Churn analysis: one account per company, paying vs churned mix, win-back ranking.

Per-company reductions are aggregates with an ordering struct (min_by / max_by), not
windows, so a company that holds a large share of all leads is reduced map-side before
the exchange and never lands on one task whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadlens.functions.rules import churn_size_band
from leadlens.operators.cohorts import by_dimension
from leadlens.operators.features import decode_one_hot
from leadlens.operators.ranking import global_rank

ACCOUNT_COLUMNS = ["src_file", "line_no", "sale_stage_score", "converted", "outcome_class"]


def best_row_per_company(features: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """The lead with the highest stage score per exact company text (nulls one group).

    Ties go to the smallest (src_file, line_no); a null score ranks last.
    """
    cols = list(dict.fromkeys(ACCOUNT_COLUMNS + (extra or [])))
    order = F.struct(F.col("sale_stage_score").isNull().alias("n"),
                     (F.lit(0.0) - F.col("sale_stage_score")).alias("s"),
                     F.col("src_file").alias("f"), F.col("line_no").alias("l"))
    best = features.groupBy("company").agg(F.min_by(F.struct(*cols), order).alias("b"))
    return best.select("company", *[F.col(f"b.{c}").alias(c) for c in cols])


def best_company_scores(icp_scores: DataFrame) -> DataFrame:
    """Per company text (null matches null) the landed row with the highest score.

    Null scores rank last; ties go to the latest run, then the smallest tier text.
    """
    order = F.struct(F.col("icp_score").isNull().alias("n"), (F.lit(0.0) - F.col("icp_score")).alias("s"),
                     (F.lit(0) - F.col("run_id")).alias("r"), F.col("icp_tier").alias("t"))
    best = icp_scores.groupBy("company").agg(F.min_by(F.struct("icp_score", "icp_tier"), order).alias("b"))
    return best.select("company", F.col("b.icp_score").alias("icp_v3_score"),
                       F.col("b.icp_tier").alias("icp_v3_tier"))


def attach_company_scores(accounts: DataFrame, icp_scores: DataFrame) -> DataFrame:
    """Each account with its company's best landed score; null-safe match on the name."""
    scores = best_company_scores(icp_scores)
    joined = accounts.join(scores, accounts["company"].eqNullSafe(scores["company"]), "left")
    return joined.select(accounts["*"], "icp_v3_score", "icp_v3_tier")


def churn_group():
    return F.when(F.col("converted") == 1, "Paying").when(F.col("outcome_class") == "canceled", "Churned")


def paying_vs_churned(accounts: DataFrame) -> DataFrame:
    return accounts.withColumn("group", churn_group()).filter(F.col("group").isNotNull())


def churn_accounts(features: DataFrame) -> DataFrame:
    """Paying and churned accounts with the labels the churn views compare."""
    decoded = decode_one_hot(features)
    extra = ["industry_label", "seniority_decoded", "company_size"] + [c for c in features.columns
                                                                       if c.startswith(("ind_", "sen_", "sz_"))]
    extra += ["seniority_score", "days_since_last_contact"]
    accounts = best_row_per_company(decoded, extra)
    tagged = paying_vs_churned(accounts)
    return tagged.withColumn("size_band", churn_size_band("company_size")) \
        .withColumnRenamed("seniority_decoded", "seniority")


def churn_mix(tagged: DataFrame) -> DataFrame:
    """Share of paying and churned accounts per industry, size band and seniority."""
    dims = {"industry": "industry_label", "size": "size_band", "seniority": "seniority"}
    counts = by_dimension(tagged, dims, F.count_if(F.col("group") == "Paying").alias("paying"),
                          F.count_if(F.col("group") == "Churned").alias("churned"))

    def pct(n: str) -> Column:
        total = F.sum(n).over(Window.partitionBy("dimension"))
        return F.when(total > 0, 100.0 * F.col(n) / total).otherwise(F.lit(0.0))

    # Totals include accounts of unknown size, though that size has no row of its own.
    out = counts.select("dimension", F.col("segment").alias("value"), pct("paying").alias("pct_paying"),
                        pct("churned").alias("pct_churned"))
    out = out.filter(~((F.col("dimension") == "size") & (F.col("value") == "Unknown")))
    out = out.withColumn("gap", F.col("pct_paying") - F.col("pct_churned"))
    return out.withColumn("flagged", (F.col("dimension") == "industry") & (F.abs("gap") >= 3))


def reengagement_priority(scored_accounts: DataFrame) -> DataFrame:
    """Churned accounts with a score, ranked by score (ties by company, nulls last)."""
    churned = scored_accounts.filter((F.col("group") == "Churned") & F.col("icp_v3_score").isNotNull())
    ranked = global_rank(churned, [("icp_v3_score", True)], "company")
    return ranked.select("company", "icp_v3_score", "icp_v3_tier", F.col("rank").cast("int"),
                         (F.col("rank") <= 10).alias("top10"))
