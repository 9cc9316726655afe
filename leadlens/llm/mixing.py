"""Mixing sources to target weights that change over training time.

A source's weight schedule is piecewise linear over training time 0 .. 1. Its integral is the source's
share of all tokens; inverting its cumulative demand turns the tokens a source has given so far into
the time at which the next document is due. Sorting by that time interleaves all sources so that each
moment of training sees the mix its schedules ask for.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadlens.sources.tables import read_table

#: Rows whose running total one task forms; more rows make more buckets, not larger ones.
BUCKET_ROWS = 10_000


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space (null: 0)."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def schedule_area(knots: Column, pieces: int) -> list[Column]:
    """Integral of each piece of a schedule given by its values at equally spaced times."""
    return [(F.get(knots, F.lit(i)) + F.get(knots, F.lit(i + 1))) / (2 * pieces) for i in range(pieces)]


def due_time(share: Column, knots: Column, pieces: int) -> Column:
    """Training time at which the schedule has asked for this share of the source's tokens."""
    areas = schedule_area(knots, pieces)
    want, before, time = share * sum(areas[1:], areas[0]), F.lit(0.0), None
    for i, area in enumerate(areas):
        a, b = F.get(knots, F.lit(i)), F.get(knots, F.lit(i + 1))
        rest = F.greatest(want - before, F.lit(0.0))
        slope = F.sqrt(F.greatest(a * a + 2 * (b - a) * rest * pieces, F.lit(0.0)))
        inside = F.coalesce(F.try_divide(2 * rest, a + slope), F.lit(0.0))
        here = F.lit(i / pieces) + F.least(inside, F.lit(1 / pieces))
        time = here if time is None else F.when(want > before, here).otherwise(time)
        before = before + area
    return time


def source_targets(sizes: DataFrame, schedules: list[list[float]], epochs: float, most_repeats: int) -> DataFrame:
    """Token target of each source (source, source_size): one row a source.

    Sources in code point order, null last, take the schedules in turn. All targets together are `epochs`
    times all sizes, shared by the schedules' integrals. A source stops at `most_repeats` times its own size and
    what it leaves is shared by weight among the others, until none is above. The final level is
    found at once: with sources ordered by cap per weight, it is the first that the next source can hold.
    """
    pieces = len(schedules[0]) - 1
    knots = F.array(*(F.array(*(F.lit(float(v)) for v in s)) for s in schedules))
    everywhere = Window.partitionBy()
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    rows = (sizes.withColumn("knots", F.get(knots, F.pmod(F.row_number().over(by_name) - 1, F.lit(len(schedules)))))
            .withColumn("weight", sum(schedule_area(F.col("knots"), pieces), F.lit(0.0)))
            .withColumn("cap", F.col("source_size") * F.lit(float(most_repeats)))
            .withColumn("budget", F.sum("source_size").over(everywhere) * F.lit(float(epochs))))
    by_cap = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    rows = (rows.withColumn("capped", F.coalesce(F.sum("cap").over(by_cap.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
            .withColumn("open", F.sum("weight").over(by_cap.rowsBetween(0, Window.unboundedFollowing)))
            .withColumn("level", (F.col("budget") - F.col("capped")) / F.col("open")))
    fits = F.when(F.col("level") * F.col("weight") <= F.col("cap"), F.col("level"))
    level = F.first(fits, ignorenulls=True).over(by_cap.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    target = F.least("cap", F.coalesce(level * F.col("weight"), F.col("cap")))
    return rows.select("source", "source_size", "knots", target.alias("target"))


def plan_mix(docs: DataFrame, schedules: list[list[float]], epochs: float, most_repeats: int, seed: int = 1) -> DataFrame:
    """Decide how often, and when, each document is trained on.

    Adds `size` (words), `source_size`, `target` (its source's words in the mix), `taken` (this document's
    words in the mix, repeats counted), `position` (training time of its first copy, null if left out) and
    `copies`, an array of (copy, words, position). A source is passed over in seeded hash order until
    its target is reached, so every document is taken before any is repeated; only the document at the
    target is taken in part. Running totals are formed by hash bucket and offset by the buckets before,
    so a source may hold any share of the rows. Null sources are one source; null and empty texts have
    size 0 and are left out of the mix. Input columns named like an added one are replaced.
    """
    added = ("size", "source_size", "target", "taken", "position", "copies")
    pieces = len(schedules[0]) - 1
    buckets = docs.count() // BUCKET_ROWS + 1
    rows = (docs.drop(*added).withColumn("size", word_count(F.col("text")))
            .withColumn("__turn", F.xxhash64(F.lit(seed), F.col("doc_id"), F.col("text")))
            .withColumn("__bucket", F.pmod("__turn", F.lit(buckets))))
    parts = rows.groupBy("source", "__bucket").agg(F.sum("size").alias("__part"))
    targets = source_targets(parts.groupBy("source").agg(F.sum("__part").alias("source_size")), schedules, epochs, most_repeats)
    earlier = Window.partitionBy("source").orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select("source", "__bucket", F.coalesce(F.sum("__part").over(earlier), F.lit(0)).alias("__before"))
    plan = (offsets.join(targets, offsets["source"].eqNullSafe(targets["source"]))
            .select(offsets["source"].alias("__source"), F.col("__bucket").alias("__b"), "__before", "source_size", "knots", "target"))
    within = (Window.partitionBy("source", "__bucket").orderBy("__turn", "doc_id", "size")
              .rowsBetween(Window.unboundedPreceding, 0))
    start = F.col("__before") + F.col("__sum") - F.col("size")

    def copy(k: Column) -> Column:
        given = k * F.col("source_size") + start
        return F.struct(k.cast("int").alias("copy"),
                        F.greatest(F.least(F.round("target").cast("long") - given, F.col("size")), F.lit(0)).cast("long").alias("words"),
                        due_time(F.coalesce(F.try_divide(given.cast("double"), F.col("target")), F.lit(0.0)), F.col("knots"), pieces).alias("position"))

    copies = F.filter(F.transform(F.sequence(F.lit(0), F.lit(most_repeats - 1)), copy), lambda c: c["words"] > 0)
    return (rows.withColumn("__sum", F.sum("size").over(within))
            .join(plan, F.col("source").eqNullSafe(F.col("__source")) & (F.col("__bucket") == F.col("__b")))
            .withColumn("copies", copies)
            .withColumn("taken", F.aggregate("copies", F.lit(0).cast("long"), lambda total, c: total + c["words"]))
            .withColumn("position", F.get("copies", F.lit(0))["position"])
            .drop("__turn", "__bucket", "__b", "__before", "__source", "__sum", "knots"))


def training_stream(plan: DataFrame) -> DataFrame:
    """One row per planned copy, range-sorted by its training time; the plan's own columns are dropped.

    A copy that the mix takes in part stays whole: there is at most one in each source.
    """
    rows = plan.withColumn("__copy", F.explode("copies")).drop("size", "source_size", "target", "taken", "position", "copies")
    return rows.orderBy("__copy.position", "doc_id").drop("__copy")


#: Weight of a source at the start and the end of training: the first kind fades out, the last one comes in.
CURRICULUM = [[4.0, 2.0], [1.0, 1.0], [1.0, 3.0]]


def mix_documents(spark: SparkSession, root: str) -> DataFrame:
    """Plan of a mix of 1.5 times all documents' words, with no source repeated more than twice."""
    docs = read_table(spark, root, "documents").select("doc_id", "source", "text")
    plan = plan_mix(docs, CURRICULUM, 1.5, 2)
    return plan.select("doc_id", "size", "source_size", "target", "taken", "position").orderBy("position", "doc_id")
