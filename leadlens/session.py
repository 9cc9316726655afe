"""Session helpers: the settings the operators rely on, and lineage cutting."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

RECOMMENDED_CONF = {
    # Runtime re-planning: coalesces small shuffle partitions, splits skewed join
    # partitions (one company can hold a large share of all leads).
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    # Arrow for the few Pandas-backed steps (isolation forest, TreeSHAP).
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}
#: The JVM only ever interprets methods with more bytes of bytecode than this.
LARGEST_COMPILED = 8000


def configure(spark: SparkSession) -> SparkSession:
    """Apply the recommended runtime settings to an existing session."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    return spark


def compile_wide_rows(spark: SparkSession) -> None:
    """Let projections of many derived columns run as compiled code.

    Spark generates one method for a whole stage. For wide rows it grows too large for the JVM to compile, and every row is
    then interpreted. With this limit, Spark runs such stages operator by operator, in small methods. A lower limit is kept.
    """
    limit = "spark.sql.codegen.hugeMethodLimit"
    if int(spark.conf.get(limit)) > LARGEST_COMPILED:
        spark.conf.set(limit, str(LARGEST_COMPILED))


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in spark.checkpoint.dir.

    Where none is named, one in the warehouse is set, which a cluster keeps on shared storage too.
    """
    context = spark.sparkContext
    if not context.getCheckpointDir():
        own = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/checkpoints"
        context.setCheckpointDir(spark.conf.get("spark.checkpoint.dir", own))
    return context.getCheckpointDir()


def shared_folder(spark: SparkSession) -> str:
    """Folder for intermediate files that the driver and all executors can reach."""
    return checkpoint_dir(spark).rstrip("/")


def stored(df: DataFrame) -> DataFrame:
    """Write a table that many later steps read to the shared folder, as Parquet, and read it from there.

    Steps read only the columns they use. Unlike `materialize`, this keeps neither partitions nor the order of rows.
    """
    path = f"{shared_folder(df.sparkSession)}/table-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def materialize(df: DataFrame) -> DataFrame:
    """Cut lineage of a table that many later steps reuse.

    The table is checkpointed in the shared folder, so a lost executor does not force recomputation from the
    raw tables.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
