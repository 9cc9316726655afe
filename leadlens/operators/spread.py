"""Joins whose hot keys are dealt to several tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Hot keys at most. Every other key holds less than this part of all rows.
HOT_KEYS = 1024
#: Rows of one key that a task joins at most, if the key is hot.
ROWS_PER_TASK = 1_000_000
#: Rows of a hot key that are counted at least; the others follow from their share of all rows.
COUNTED = 10_000


def join_spread(rows: DataFrame, records: DataFrame, key: str, identity: list[str], rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """Left join of `rows` to `records`, which has one row per `key`; null keys match nothing.

    The most frequent keys are found first, by counting one row in so many: this decides only how rows are dealt. Rows of a key with more than `rows_per_task` are dealt to several tasks by a
    hash of `identity`, and the key's one record is repeated for each of them. Rows without a key are spread likewise.
    """
    every = max(1, min(64, rows_per_task // COUNTED))
    counted = rows.where(F.pmod(F.xxhash64(*identity), F.lit(every)) == 0).where(F.col(key).isNotNull())
    counts = counted.groupBy(key).agg((F.count(F.lit(1)) * every).alias("_n"))
    hot = (counts.where(F.col("_n") > rows_per_task).orderBy(F.desc("_n"), key).limit(HOT_KEYS)
           .select(key, F.ceil(F.col("_n") / rows_per_task).cast("int").alias("_pieces")))
    pieces, place = F.coalesce("_pieces", F.lit(1)), F.xxhash64(*identity)
    dealt = rows.join(F.broadcast(hot), key, "left").withColumn("_piece", F.when(F.col(key).isNull(), place).otherwise(F.pmod(place, pieces)))
    repeated = records.join(F.broadcast(hot), key, "left").withColumn("_piece", F.explode(F.sequence(F.lit(0).cast("long"), pieces.cast("long") - 1)))
    return dealt.drop("_pieces").join(repeated.drop("_pieces"), [key, "_piece"], "left").drop("_piece")
