"""Jump consistent hashing: stable keys to shards without a ring table, and gapless slots in each shard."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadlens.sources.tables import read_table

#: Rows numbered together; more rows make more buckets, not larger ones.
SLOT_BUCKET_ROWS = 10_000
#: Hops taken before the rare keys that need more are told apart; about ln(shards) are usual.
USUAL_HOPS = 32


def jump_shard(key: Column, shards: int) -> Column:
    """Shard 0 .. shards - 1 of a key.

    From shard b a key hops to floor((b + 1) / u), with u in (0, 1] drawn from the key and b, as long as
    that shard exists. The hops do not depend on the number of shards, so one more shard only receives
    keys. Null keys are one key.
    """
    def hop(b: Column) -> Column:
        drawn = F.shiftrightunsigned(F.xxhash64(key, b), 33) + F.lit(1)
        return F.floor((b + F.lit(1)) * F.lit(float(1 << 31)) / drawn)

    def after(start: Column, hops: int) -> Column:
        return F.aggregate(F.sequence(F.lit(1), F.lit(hops)), start,
                           lambda b, _: F.when(hop(b) < shards, hop(b)).otherwise(b))

    if shards == 1:
        return F.lit(0)
    found = after(F.lit(0).cast("long"), min(shards - 1, USUAL_HOPS))
    if shards - 1 > USUAL_HOPS:
        found = F.when(hop(found) >= shards, found).otherwise(after(found, shards - 1 - USUAL_HOPS))
    return found.cast("int")


def stored_order(docs: DataFrame) -> tuple[DataFrame, tuple[str, str]]:
    """Add each row's place in the Parquet files that a sorted table was written to, as an order for `assign_shards`."""
    name = F.col("_metadata.file_name")
    part = F.struct(F.regexp_extract(name, r"^part-(\d+)", 1).try_cast("long"), name)
    return docs.withColumns({"__part": part, "__row": F.col("_metadata.row_index")}), ("__part", "__row")


def assign_shards(docs: DataFrame, shards: int, key: str = "doc_id", grown: bool = True, order: tuple[str, str] | None = None) -> DataFrame:
    """Add `shard`, its gapless `slot` from 0 and, if wanted, `grown_shard` for one more shard.

    The key alone decides the shard, so repeated keys stay together and null keys share a shard. Slots
    follow `order`, which names two columns and drops them: the part of the table a row is in and its number in
    that part. Without it they follow a hash of the key. Rows are counted by shard and bucket (a run of
    row numbers, or of hashes), and each bucket numbers its own rows after the ones before it. Input columns
    named like an added one are replaced. An empty table gives an empty table.
    """
    added = {"shard": jump_shard(F.col(key), shards)} | ({"grown_shard": jump_shard(F.col(key), shards + 1)} if grown else {})
    if order:
        part, row = map(F.col, order)
        bucket, turn = F.struct(part, F.floor(row / (SLOT_BUCKET_ROWS * shards))), [row]
    else:
        buckets = docs.count() // (SLOT_BUCKET_ROWS * shards) + 1
        bucket, turn = F.pmod(F.xxhash64(F.lit("slot"), F.col(key)), F.lit(buckets)), [F.xxhash64(F.lit("row"), F.col(key)), F.col(key)]
    rows = docs.drop("slot").withColumns(added).withColumn("__bucket", bucket)
    before = Window.partitionBy("shard").orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (rows.groupBy("shard", "__bucket").agg(F.count(F.lit(1)).alias("__n"))
               .select("shard", "__bucket", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__before")))
    within = Window.partitionBy("shard", "__bucket").orderBy(*turn)
    return (rows.join(offsets, ["shard", "__bucket"])
            .withColumn("slot", F.col("__before") + F.row_number().over(within) - 1)
            .drop("__bucket", "__before", *(order or ())))


def shard_documents(spark: SparkSession, root: str) -> DataFrame:
    """Deal all documents to 8 shards by doc_id, with the size and checksum a loader verifies."""
    docs = read_table(spark, root, "documents")
    rows = docs.select("doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
                       F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"))
    return assign_shards(rows, 8).select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")
