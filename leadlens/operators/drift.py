"""Do new prospects still look like the leads that the models learned from?"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadlens.functions import rules as R
from leadlens.functions.text import clean_columns

DAY_MICROS = 86_400_000_000

#: Compared features and their levels.
DRIFT_FEATURES = {R.PREFIX_SOURCE[p]: R.DOMAINS[p] for p in ("plat", "ind", "reg", "sen", "sz")}


def prospect_levels(prospects: DataFrame) -> DataFrame:
    """Month of submission (in UTC, its first day) and the categories of each prospect, by the rules for leads."""
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.unix_micros("submitted_at") / DAY_MICROS).cast("int"))
    kept = prospects.withColumn("month", F.trunc(day, "month")).withColumn("company_size", F.when(F.col("company_size") >= 1, F.col("company_size")))
    clean = clean_columns(kept, {c: c for c in ("job_title", "industry", "platform", "region")}, keep=["month", "company_size"])
    return clean.select("month", R.platform_class("platform").alias("platform_clean"), R.industry_group("industry").alias("industry_group"),
                        R.region_class("region").alias("region_clean"), R.seniority_label("job_title").alias("seniority_label"),
                        R.size_bucket("company_size").alias("size_bucket"))


def level_counts(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Rows per feature and level, for each combination of `keys`."""
    pairs = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).alias("level")) for f in DRIFT_FEATURES])
    return rows.select(*keys, F.inline(pairs)).groupBy(*keys, "feature", "level").agg(F.count(F.lit(1)).alias("n"))


def prospect_drift(leads: DataFrame, prospects: DataFrame) -> DataFrame:
    """Population stability index of each month's prospects against all leads, by feature, with the part of each level.

    Both tables hold the categorical features; prospects also have `month`. Half a row is added to each level, so
    levels that nobody has stay comparable.
    """
    levels = F.array(*[F.struct(F.lit(f).alias("feature"), F.lit(level).alias("level")) for f, known in DRIFT_FEATURES.items() for level in known])
    cells = prospects.select("month").distinct().select("month", F.inline(levels))
    old = level_counts(leads, []).withColumnRenamed("n", "lead_n")
    table = cells.join(F.broadcast(old), ["feature", "level"], "left").join(level_counts(prospects, ["month"]), ["month", "feature", "level"], "left")
    feature = Window.partitionBy("month", "feature")  # as many rows as the feature has levels

    def share(n: str):
        smoothed = F.coalesce(n, F.lit(0)) + 0.5
        return smoothed / F.sum(smoothed).over(feature)

    shares = table.select("month", "feature", "level", share("lead_n").alias("lead_share"), share("n").alias("prospect_share"))
    part = (F.col("prospect_share") - F.col("lead_share")) * F.log(F.col("prospect_share") / F.col("lead_share"))
    return shares.withColumn("contribution", part).withColumn("psi", F.sum("contribution").over(feature))
