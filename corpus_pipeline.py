"""Prepare a training corpus: filter, deduplicate, decontaminate, mix and shard documents.

STAGES names the steps in order. Each takes (spark, docs, root): the documents that the step before it
kept, and the folder with the other tables. Each but the last returns the columns of documents.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from leadlens.llm import decontaminate, mixing, sharding, simhash, toxicity
from leadlens.session import shared_folder
from leadlens.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that their nearest labelled examples call toxic."""
    return toxicity.drop_toxic(docs, read_table(spark, root, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group whose SimHash fingerprints differ in at most 4 bits."""
    return simhash.drop_near_duplicates(docs, shingle_words=4, radius=4)


def drop_contaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold 10 consecutive words of a benchmark item."""
    return decontaminate.drop_contaminated(docs, read_table(spark, root, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeat or leave out documents until each source has its share, in training order."""
    return mixing.training_stream(mixing.plan_mix(docs, mixing.CURRICULUM, epochs=1.5, most_repeats=2))


def shard(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Deal the documents to 8 shards by doc_id; slots follow the training order in which they were stored."""
    docs, order = sharding.stored_order(docs)
    return sharding.assign_shards(docs, 8, order=order)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents in `root`; each stage is written to the shared folder and read back."""
    folder, docs = f"{shared_folder(spark)}/corpus-{uuid.uuid4().hex}", read_table(spark, root, "documents")
    for k, (name, stage) in enumerate(STAGES):
        out = f"{folder}/{k}-{name}"
        stage(spark, docs, root).write.parquet(out)
        docs = spark.read.parquet(out)
    return docs
