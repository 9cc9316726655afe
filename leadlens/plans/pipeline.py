"""The shared stages every job builds on: flat leads -> enriched leads -> feature table.

Each stage is a lazy DataFrame over the landed tables of one dataset folder, so a job
that needs only the flat leads never scans the provider responses.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from leadlens.operators import consolidate as C
from leadlens.operators import enrich as E
from leadlens.operators import features as FT
from leadlens.session import compile_wide_rows
from leadlens.sources.tables import read_table


def run_time() -> _dt.datetime:
    return _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)


def flat_leads(spark: SparkSession, root: str) -> DataFrame:
    compile_wide_rows(spark)
    return C.consolidate_leads(spark, root)


def lookup_snapshot(spark: SparkSession, root: str, at: _dt.datetime | None = None) -> DataFrame:
    """Prior cache merged with the cascade of landed provider responses."""
    cache = read_table(spark, root, "lookup_cache")
    cascade = E.provider_cascade(read_table(spark, root, "provider_responses"))
    return E.merge_lookup_cache(cache, cascade, at or run_time())


def filled_leads(spark: SparkSession, root: str, at: _dt.datetime | None = None) -> DataFrame:
    """Enriched leads with the enrichment bookkeeping columns (key, source, fields filled)."""
    return E.fill_missing_fields(flat_leads(spark, root), lookup_snapshot(spark, root, at))


def enriched_leads(spark: SparkSession, root: str) -> DataFrame:
    return filled_leads(spark, root).select(*C.LEAD_COLUMN_NAMES)


def feature_table(spark: SparkSession, root: str, with_competitor: bool = False) -> DataFrame:
    competitor = read_table(spark, root, "competitor_flags") if with_competitor else None
    return FT.build_feature_table(enriched_leads(spark, root), competitor)


def unenriched_features(spark: SparkSession, root: str, preset: str = "v2") -> DataFrame:
    """Problem-fit features computed over the flat (not enriched) leads."""
    return FT.problem_fit_features(flat_leads(spark, root), preset)
