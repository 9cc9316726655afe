"""What customers paid from one year to the next, and how long companies take to become customers."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadlens.functions.rules import size_bucket
from leadlens.functions.text import company_key
from leadlens.operators.features import AS_OF

#: Segments of the retention table and the feature columns that name them.
RETENTION_SEGMENTS = {"industry": "industry_group", "size": "size_bucket", "region": "region_clean"}


def revenue_retention(features: DataFrame) -> DataFrame:
    """2023 revenue that was kept, grown or lost in 2024, in total and by industry, size and region.

    Takes the features of leads without re-pasted lines. An empty payment cell is 0. A company with an amount that cannot be
    read is left out, as is one that paid nothing in either year. It belongs to the most frequent segment of its rows.
    """
    unreadable = [F.col(f"payment_value_{y}").isNotNull() & F.col(f"payment_{y}_clean").isNull() for y in (2023, 2024)]
    paying = features.where("sheet_origin = 'pay_user'").withColumn("company_key", company_key("company")).where("company_key is not null")
    companies = paying.groupBy("company_key").agg(
        *[F.sum(F.coalesce(f"payment_{y}_clean", F.lit(0.0))).alias(name) for y, name in ((2023, "a"), (2024, "b"))],
        F.max(unreadable[0] | unreadable[1]).alias("unreadable"),
        *[F.mode(c, deterministic=True).alias(name) for name, c in RETENTION_SEGMENTS.items()])
    companies = companies.where("not unreadable and (a <> 0 or b <> 0)")
    segments = {"total": F.lit("all")} | {name: F.col(name) for name in RETENTION_SEGMENTS}
    rows = companies.select("a", "b", F.inline(F.array(*[F.struct(F.lit(d).alias("dimension"), s.alias("segment")) for d, s in segments.items()])))
    a, b = F.col("a"), F.col("b")
    both = (a != 0) & (b != 0)

    def total(amount, when=F.lit(True)):
        return F.sum(F.when(when, amount).otherwise(0.0))

    sums = rows.groupBy("dimension", "segment").agg(
        F.count(F.lit(1)).alias("customers"), total(a).alias("revenue_2023"), total(b, a == 0).alias("new"), total(b - a, both & (b > a)).alias("expansion"),
        total(a - b, both & (a > b)).alias("contraction"), total(a, b == 0).alias("lost"), total(b).alias("revenue_2024"))
    return sums.withColumn("net_retention", F.try_divide(F.col("revenue_2024") - F.col("new"), "revenue_2023"))


def time_to_close(features: DataFrame, as_of: _dt.date = AS_OF) -> DataFrame:
    """Share of companies that are still open so many days after first contact, over all and by company size.

    Companies that are open on `as_of` count as at risk until then (a Kaplan-Meier curve). Left out are companies without a
    first contact by then, those that closed before it, and customers whose closing date is unknown.
    """
    inbound, won = F.col("sheet_origin") == "inbound", F.col("sheet_origin") == "pay_user"
    companies = features.withColumn("company_key", company_key("company")).where("company_key is not null").groupBy("company_key").agg(
        F.min(F.when(inbound, F.col("first_date"))).alias("start"), F.min(F.when(won, F.col("first_date"))).alias("close"),
        F.max(F.when(inbound, F.col("company_size"))).alias("company_size"), F.max("confirmed_label").alias("confirmed"))
    known = companies.where((F.col("start") <= F.lit(as_of)) & F.coalesce(F.col("close") >= F.col("start"), F.col("confirmed") == 0))
    timed = known.select(F.datediff(F.coalesce("close", F.lit(as_of)), "start").alias("day"), F.col("close").isNotNull().alias("closed"),
                         F.explode(F.array(F.lit("all"), size_bucket("company_size"))).alias("segment"))
    # At most one row per segment and day from here on.
    days = timed.groupBy("segment", "day").agg(F.count(F.lit(1)).alias("n"), F.count_if("closed").alias("closed"))
    later, so_far = Window.partitionBy("segment").orderBy(F.desc("day")), Window.partitionBy("segment").orderBy("day")
    at_risk = days.withColumn("at_risk", F.sum("n").over(later)).where("closed > 0")
    return at_risk.select("segment", "day", "at_risk", "closed", F.product(1 - F.col("closed") / F.col("at_risk")).over(so_far).alias("open_share"))
