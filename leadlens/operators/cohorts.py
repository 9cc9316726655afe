"""Cohort aggregates: segment rates, lift against the baseline, grids and funnel shares.

Segments of the four dimensions are computed with one grouping-sets aggregate (one scan,
one exchange, partial aggregation map-side), so a segment holding a third of all leads
costs no more than any other. Baselines and totals are window sums over the few segment rows, so the
leads are read once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadlens.functions.rules import DOMAINS, OUTCOME_CLASSES, lift_band

# Cohort dimensions and the feature-table column each one groups by.
DIMENSIONS = {"industry": "industry_group", "size": "size_bucket", "seniority": "seniority_label",
              "region": "region_clean"}
# Minimum segment size for a segment to be displayed, per dimension.
SHOWN_MIN_N = {"industry": 5, "region": 3}


def by_dimension(df: DataFrame, dims: dict[str, str], *aggregates: Column) -> DataFrame:
    """Aggregates per (dimension, segment) for the text columns `dims` names, in one pass over `df`."""
    cols = list(dims.values())
    grouped = df.groupingSets([[c] for c in cols], *cols).agg(*aggregates, F.grouping_id().alias("_gid"))
    last = len(cols) - 1
    # The grouping id has a bit for every column that a row is not grouped by.
    names = [F.when(F.col("_gid").bitwiseAND(1 << (last - i)) == 0, F.lit(dim)) for i, dim in enumerate(dims)]
    return grouped.select(F.coalesce(*names).alias("dimension"), F.coalesce(*cols).alias("segment"), "*").drop("_gid", *cols)


def segment_stats(features: DataFrame, dims: dict[str, str] = DIMENSIONS) -> DataFrame:
    """(dimension, segment, n, conversions, confirmed) for every occurring segment."""
    def total(label: str) -> Column:
        return F.coalesce(F.sum(label), F.lit(0)).cast("bigint")

    return by_dimension(features, dims, F.count(F.lit(1)).alias("n"), total("converted").alias("conversions"),
                        total("confirmed_label").alias("confirmed"))


def baseline_rate(features: DataFrame) -> DataFrame:
    """One row: n, mean converted and mean confirmed label (0 with no positives)."""
    return features.agg(F.count(F.lit(1)).cast("bigint").alias("n"),
                        F.coalesce(F.avg(F.col("converted").cast("double")), F.lit(0.0)).alias("converted_rate"),
                        F.coalesce(F.avg(F.col("confirmed_label").cast("double")), F.lit(0.0))
                        .alias("confirmed_rate"))


def cohort_rates(features: DataFrame) -> DataFrame:
    stats = segment_stats(features)
    w = Window.partitionBy("dimension").orderBy(F.col("rate").desc(), F.col("segment").asc())
    # The window runs over segment rows only (a few dozen), never over leads.
    return stats.select(
        "dimension", "segment", "n", "conversions", (F.col("conversions") / F.col("n")).alias("rate"),
        "confirmed", (F.col("confirmed") / F.col("n")).alias("confirmed_rate"),
    ).withColumn("rank_in_dimension", F.row_number().over(w))


def with_baseline(stats: DataFrame, label: str = "conversions") -> DataFrame:
    """Segment rows with the overall rate: each dimension covers all leads, so one dimension's sums are the table's."""
    dimension = Window.partitionBy("dimension")
    rate = F.try_divide(F.sum(label).over(dimension), F.sum("n").over(dimension))
    return stats.withColumn("baseline", F.coalesce(rate, F.lit(0.0)))


def _lift(rate, baseline):
    return F.when(baseline == 0, F.lit(1.0)).otherwise(F.try_divide(rate, baseline))


def _shown():
    d, n, s = F.col("dimension"), F.col("n"), F.col("segment")
    return (((d == "industry") & (n >= 5)) | ((d == "region") & (n >= 3)) |
            ((d == "size") & (s != "unknown")) | (d == "seniority"))


def cohort_lift_table(features: DataFrame) -> DataFrame:
    """Every segment with rate, lift, band, display flag and top-10 rank."""
    t = with_baseline(segment_stats(features)).select(
        "dimension", "segment", "n", "conversions", (F.col("conversions") / F.col("n")).alias("rate"),
        "baseline")
    t = t.withColumn("lift", _lift(F.col("rate"), F.col("baseline")))
    t = t.withColumn("band", lift_band("lift")).withColumn("shown", _shown())
    candidate = (F.col("n") >= 5) & ~F.col("segment").isin("unknown", "other") & F.col("segment").isNotNull()
    ranked = t.withColumn("_cand", candidate)
    w = Window.partitionBy("_cand").orderBy(F.col("lift").desc(), F.col("dimension"), F.col("segment"))
    ranked = ranked.withColumn("_r", F.row_number().over(w))
    top = F.when(F.col("_cand") & (F.col("_r") <= 10), F.col("_r"))
    return ranked.select("dimension", "segment", "n", "conversions", "rate", "lift", "band", "shown",
                         top.cast("int").alias("top_rank"))


def cohort_lift(features: DataFrame) -> DataFrame:
    return cohort_lift_table(features).filter("shown").select("dimension", "segment", "n", "rate", "lift",
                                                              "band")


def top_segments(features: DataFrame) -> DataFrame:
    return cohort_lift_table(features).filter(F.col("top_rank").isNotNull()).select(
        F.col("top_rank").alias("rank"), "dimension", "segment", "n", "conversions", "rate", "lift")


def cross_cohort(features: DataFrame) -> DataFrame:
    """Seniority x industry and size x industry grids, zero-filled over seen levels.

    All cells come from one aggregate. A grid has at most a few dozen, so it is filled up as one row.
    """
    rows, col = ["seniority_label", "size_bucket"], "industry_group"
    cells = features.groupingSets([[r, col] for r in rows], *rows, col).agg(
        F.count(F.lit(1)).alias("n"), F.sum("converted").alias("conversions"), F.grouping("size_bucket").alias("_by_seniority"))
    cells = cells.select(F.when(F.col("_by_seniority") == 1, "seniority").otherwise("size").alias("grid"),
                         F.struct(F.coalesce(*rows).alias("row"), F.col(col).alias("col")).alias("at"), F.struct("n", "conversions").alias("cell"))
    grids = cells.groupBy("grid").agg(F.collect_set("at.row").alias("rows"), F.collect_set("at.col").alias("cols"),
                                      F.map_from_entries(F.collect_list(F.struct("at", "cell"))).alias("cells"))
    filled = grids.select("grid", "cols", "cells", F.explode("rows").alias("row_value")) \
        .select("grid", "cells", "row_value", F.explode("cols").alias("col_value"))
    cell = F.try_element_at("cells", F.struct(F.col("row_value").alias("row"), F.col("col_value").alias("col")))
    out = filled.select("grid", "row_value", "col_value", F.coalesce(cell["n"], F.lit(0)).cast("bigint").alias("n"),
                        F.coalesce(cell["conversions"], F.lit(0)).cast("bigint").alias("conversions"))
    return out.withColumn("rate_pct", F.when(F.col("n") >= 3, F.lit(100.0) * F.col("conversions") / F.col("n")))


def funnel_breakdown(leads: DataFrame) -> DataFrame:
    """Zero-filled outcome counts and the paying/churned/confirmed/unlabeled groups."""
    confirmed = (F.col("converted") == 1) | (F.col("outcome_class") == "canceled")
    counts = leads.agg(
        F.count(F.lit(1)).alias("total"),
        *[F.count_if(F.col("outcome_class") == k).alias(f"o_{k}") for k in OUTCOME_CLASSES],
        F.count_if(F.col("converted") == 1).alias("g_paying"),
        F.count_if(F.col("outcome_class") == "canceled").alias("g_churned"),
        F.count_if(confirmed).alias("g_confirmed"),
    )
    known = F.col("total") - F.col("o_unknown")
    rows = [F.struct(F.lit("outcome").alias("grouping"), F.lit(k).alias("class"),
                     F.col(f"o_{k}").alias("n"),
                     (F.when((F.lit(k) != "unknown") & (known > 0), F.lit(100.0) * F.col(f"o_{k}") / known))
                     .alias("pct")) for k in OUTCOME_CLASSES]
    unlabeled = F.col("total") - F.col("g_confirmed")
    for name, n in [("paying", F.col("g_paying")), ("churned", F.col("g_churned")),
                    ("confirmed", F.col("g_confirmed")), ("unlabeled", unlabeled)]:
        rows.append(F.struct(F.lit("label").alias("grouping"), F.lit(name).alias("class"), n.alias("n"),
                             F.when(F.col("total") > 0, F.lit(100.0) * n / F.col("total")).alias("pct")))
    return counts.select(F.inline(F.array(*rows))).select(
        "grouping", "class", F.col("n").cast("bigint"), F.col("pct").cast("double"))


def category_distribution(features: DataFrame) -> DataFrame:
    """Leads and their share per value of each categorical."""
    dims = ["platform_clean", "industry_group", "region_clean", "seniority_label", "size_bucket",
            "stage_bucket", "outcome_class"]
    counts = by_dimension(features, {c: c for c in dims}, F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy("dimension"))
    return counts.select("dimension", F.col("segment").alias("value"), F.col("n").cast("bigint"),
                         (F.lit(100.0) * F.col("n") / total).alias("pct"))


def missing_profile(features: DataFrame) -> DataFrame:
    cols = ["company_size", "seniority_score", "days_engaged", "days_since_last_contact", "payment_2024_clean"]
    agg = features.agg(F.count(F.lit(1)).alias("total"),
                       *[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    return agg.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).cast("bigint").alias("n_missing"),
                 F.when(F.col("total") > 0, F.lit(100.0) * F.col(c) / F.col("total")).alias("pct_missing"))
        for c in cols])))


def class_profile(features: DataFrame, names: list[str]) -> DataFrame:
    """Mean of each feature for converted and other leads, and the difference."""
    pay = F.col("converted") == 1
    non = F.col("converted") == 0
    agg = features.agg(*[F.avg(F.when(pay, F.col(c).cast("double"))).alias(f"p_{c}") for c in names],
                       *[F.avg(F.when(non, F.col(c).cast("double"))).alias(f"n_{c}") for c in names])
    out = agg.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(f"p_{c}").alias("paying_avg"),
                 F.col(f"n_{c}").alias("non_paying_avg")) for c in names])))
    out = out.withColumn("diff", F.col("paying_avg") - F.col("non_paying_avg"))
    return out.withColumn("shown", F.coalesce(F.abs("diff") > 0.01, F.lit(False)))


# Indicator prefix of each alias dimension, for the closed level lists.
_ALIAS_PREFIX = {"industry": "ind", "size": "sz", "seniority": "sen", "region": "reg"}


def bounded_aliases(aliases: DataFrame) -> DataFrame:
    """One alias per (dimension, value), restricted to the declared levels (at most 31 rows)."""
    cond = None
    for dim, prefix in _ALIAS_PREFIX.items():
        c = (F.col("dimension") == dim) & F.col("value").isin(*DOMAINS[prefix])
        cond = c if cond is None else (cond | c)
    return aliases.filter(cond).groupBy("dimension", "value").agg(F.min("alias").alias("alias"))


def public_cohorts(features: DataFrame, aliases: DataFrame) -> DataFrame:
    """Rates and lift on the confirmed label, relabelled with public aliases, no counts."""
    stats = with_baseline(segment_stats(features), "confirmed")
    alias_rows = bounded_aliases(aliases)
    t = stats.join(F.broadcast(alias_rows), (stats.dimension == alias_rows.dimension) &
                   (stats.segment == alias_rows.value), "inner") \
        .select(stats.dimension, "alias", "n", (F.col("confirmed") / F.col("n")).alias("rate"), "baseline")
    t = t.withColumn("lift", _lift(F.col("rate"), F.col("baseline")))
    cand = (F.col("n") >= 5) & (F.col("alias") != "Unknown")
    w = Window.partitionBy("_cand").orderBy(F.col("lift").desc(), "dimension", "alias")
    t = t.withColumn("_cand", cand).withColumn("_r", F.row_number().over(w))
    return t.select("dimension", "alias", "rate", "lift",
                    F.when(F.col("_cand") & (F.col("_r") <= 10), F.col("_r")).cast("int").alias("top_rank"))


def anonymize_labels(features: DataFrame, aliases: DataFrame) -> DataFrame:
    """Public alias of each lead's industry, size, seniority and region segment.

    Alias rows are limited to the declared category levels before they are broadcast,
    so the broadcast side never exceeds the size of the closed domains.
    """
    pairs = {"industry": "industry_group", "size": "size_bucket", "seniority": "seniority_label",
             "region": "region_clean"}
    alias_rows = bounded_aliases(aliases)
    out = features
    for dim, col in pairs.items():
        a = alias_rows.filter(F.col("dimension") == dim).select(F.col("value").alias(col),
                                                                F.col("alias").alias(f"{dim}_alias"))
        out = out.join(F.broadcast(a), col, "left")
    return out
