"""Writers: stage tables, ranked score files and versioned snapshots."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_stage_table(df: DataFrame, path: str, fmt: str = "parquet") -> str:
    """Overwrite a stage table in a fixed column order (CSV gets a header row)."""
    writer = df.write.mode("overwrite")
    if fmt == "csv":
        writer.option("header", True).option("escape", '"').csv(path)
    else:
        writer.parquet(path)
    return path


def write_ranked_scores(df: DataFrame, path: str, score_col: str, key_cols=("src_file", "line_no")) -> str:
    """Write a score table sorted by descending score, ties by key (a global range sort)."""
    ordered = df.orderBy(F.col(score_col).desc_nulls_last(), *[F.col(k).asc() for k in key_cols])
    ordered.write.mode("overwrite").parquet(path)
    return path


def write_snapshot(df: DataFrame, root: str, run_time: _dt.datetime | None = None) -> str:
    """Write `df` as a new version folder under `root`; earlier versions are never touched."""
    stamp = (run_time or _dt.datetime.now(_dt.timezone.utc)).strftime("%Y%m%dT%H%M%S%fZ")
    path = f"{root.rstrip('/')}/version={stamp}"
    df.write.mode("errorifexists").parquet(path)
    return path
