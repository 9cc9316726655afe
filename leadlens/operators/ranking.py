"""Global ranks without a single-partition window.

Rows are range-sorted by the whole ordering, which samples its bounds, so a value that most rows share is split by the
keys after it. The sorted table is stored once; a rank is the row's place in its partition plus the rows in the
partitions before, which are counted in one small aggregate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadlens.session import materialize

#: Bits of a generated row id below its partition number.
PLACE_BITS = 33


def _order(name: str, descending: bool = False) -> Column:
    return F.col(name).desc_nulls_last() if descending else F.col(name).asc_nulls_last()


def global_rank(df: DataFrame, leading: list[tuple[str, bool]], tie_breaks: str | Sequence[str], within: Sequence[str] = (),
                rank_col: str = "rank") -> DataFrame:
    """row_number over the leading keys (name, descending), then `tie_breaks` ascending, nulls last.

    Ranks start anew for each combination of `within`: few columns that are never null.
    """
    ties = [tie_breaks] if isinstance(tie_breaks, str) else tie_breaks
    ordered = df.orderBy(*map(_order, within), *[_order(n, d) for n, d in leading], *map(_order, ties))
    placed = materialize(ordered).withColumn("_at", F.monotonically_increasing_id())
    placed = placed.withColumn("_part", F.shiftright("_at", PLACE_BITS))
    # One row per partition, and one more wherever a group ends inside of one.
    runs = placed.groupBy("_part", *within).agg(F.count(F.lit(1)).alias("_n"), F.min("_at").alias("_first"))
    before = Window.partitionBy(*within).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select("_part", *within, "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    ranked = placed.join(F.broadcast(runs), ["_part", *within])
    return ranked.select(*df.columns, (F.col("_before") + F.col("_at") - F.col("_first") + 1).alias(rank_col))
