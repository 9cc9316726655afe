"""Reading the landed Parquet tables of one dataset folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table `name` from folder `root` (one Parquet dataset per table)."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def require_columns(df: DataFrame, expected: list[str] | tuple[str, ...], what: str) -> DataFrame:
    """Fail fast when an export lacks a column its layout needs."""
    missing = [c for c in expected if c not in df.columns]
    if missing:
        raise ValueError(f"{what}: missing expected columns {missing}; has {df.columns}")
    return df
