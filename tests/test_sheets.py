"""Consolidation and enrichment over the smallest landed dataset."""

from pyspark.sql import functions as F

from leadlens.operators import consolidate as C
from leadlens.plans import ingest


def test_consolidation_keeps_every_kept_line_once(spark, small):
    leads = ingest.consolidate_sheets(spark, small)
    kept = ingest.drop_blank_rows(spark, small)
    assert leads.count() == kept.count()
    assert leads.select("src_file", "line_no").distinct().count() == leads.count()
    assert [f.name for f in leads.schema.fields] == C.LEAD_COLUMN_NAMES


def test_outcome_rules(spark, small):
    leads = ingest.label_outcome(spark, small)
    bad = leads.filter(((F.col("sheet_origin") == "canceled") & (F.col("outcome_class") != "canceled")) |
                       ((F.col("sheet_origin") == "inactive") & (F.col("outcome_class") != "inactive")) |
                       ((F.col("converted") == 1) != (F.col("outcome_class") == "paying")))
    assert bad.count() == 0


def test_ingest_summary_totals(spark, small):
    rows = {(r["dimension"], r["value"]): r for r in ingest.ingest_summary(spark, small).collect()}
    total = rows[("total", "all")]["n"]
    assert sum(r["n"] for (d, _), r in rows.items() if d == "sheet") == total
    assert sum(r["n"] for (d, _), r in rows.items() if d == "outcome") == total
