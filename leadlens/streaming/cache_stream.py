"""Keep the company lookup cache current while provider responses land as a stream.

Responses are read with Structured Streaming from the landing folder. Each micro-batch reduces its own
rows to the latest response per company key and provider and adds them to the state, in a folder named by
batch id and written with overwrite: a batch replayed after a stop replaces its own rows, and no batch
rewrites the others'. A snapshot is the prior cache plus the provider cascade over the whole state, so a
late response of a better provider revises its key's record. Snapshots are written as versions of their own.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlens.operators import enrich as E
from leadlens.session import shared_folder
from leadlens.sources.sinks import write_snapshot
from leadlens.sources.tables import read_table

LATEST_COLUMNS = ["company_key", "provider", "priority", "fetched_at", "http_status", "payload"]


def latest_per_provider(rows: DataFrame) -> DataFrame:
    """Per key and provider, the latest status-200 response (ties: smallest payload)."""
    ok = rows.filter(F.col("http_status") == 200)
    order = F.struct((F.lit(0) - F.unix_micros(F.col("fetched_at").cast("timestamp"))).alias("t"), F.col("payload").alias("p"))
    best = ok.groupBy("company_key", "provider").agg(F.min_by(F.struct(*LATEST_COLUMNS), order).alias("r"))
    return best.select(*[F.col(f"r.{c}").alias(c) for c in LATEST_COLUMNS])


def _state(root: str) -> str:
    return f"{root.rstrip('/')}/latest"


def add_batch(root: str, batch: DataFrame, batch_id: int) -> None:
    """Add one micro-batch to the state, in place of an earlier try of the same batch."""
    latest_per_provider(batch.select(*LATEST_COLUMNS)).write.mode("overwrite").parquet(f"{_state(root)}/batch={batch_id}")


def cache_snapshot(spark: SparkSession, root: str, cache: DataFrame, at: dt.datetime | None = None) -> DataFrame:
    """Prior cache plus the cascade over all responses so far (old entries win)."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(_state(root))
    if not path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path):
        return cache.select(*E.CACHE_COLUMNS, "cached_at")
    latest = spark.read.parquet(_state(root)).select(*LATEST_COLUMNS)
    return E.merge_lookup_cache(cache, E.provider_cascade(latest), at or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))


def run_cache_stream(spark: SparkSession, responses_path: str, cache: DataFrame, state_root: str,
                     max_files_per_trigger: int = 1) -> DataFrame:
    """Process every landed response file once (available-now trigger); write and return a cache snapshot.

    `state_root` holds the stream checkpoint, the state and the snapshots; re-running with the same folder
    resumes where the last run stopped.
    """
    schema = spark.read.parquet(responses_path).schema
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger)
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(responses_path)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.getFileStatus(path).isFile():
        # A single landed file: watch its folder for files of that name only.
        reader = reader.option("pathGlobFilter", path.getName())
        responses_path = path.getParent().toString()
    stream = reader.parquet(responses_path)
    query = (stream.writeStream
             .foreachBatch(lambda df, batch_id: add_batch(state_root, df, batch_id))
             .option("checkpointLocation", f"{state_root.rstrip('/')}/checkpoint")
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    return spark.read.parquet(write_snapshot(cache_snapshot(spark, state_root, cache), f"{state_root.rstrip('/')}/snapshots"))


def enrichment_cache_stream(spark: SparkSession, root: str) -> DataFrame:
    """The cache after streaming every landed provider response over the prior snapshot."""
    responses = os.path.join(root, "provider_responses.parquet")
    state = f"{shared_folder(spark)}/cache-stream-{uuid.uuid4().hex}"
    out = run_cache_stream(spark, responses, read_table(spark, root, "lookup_cache"), state)
    return out.select(*E.CACHE_COLUMNS)
