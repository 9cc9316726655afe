"""Jobs over the sheet exports: scan, clean, consolidate, summarize."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlens.operators import cell_audit
from leadlens.operators import consolidate as C
from leadlens.plans.pipeline import flat_leads
from leadlens.sources import sheets
from leadlens.sources.lead_files import read_lead_files
from leadlens.sources.sinks import write_stage_table


def scan_sheet_exports(spark: SparkSession, root: str) -> DataFrame:
    """Raw non-header lines of the four exports with their origin; blanks and copies kept."""
    return sheets.scan_sheet_exports(spark, root)


def drop_blank_rows(spark: SparkSession, root: str) -> DataFrame:
    """Identity of every sheet line that carries at least one key cell."""
    return C.kept_lines(spark, root)


def clean_cells(spark: SparkSession, root: str) -> DataFrame:
    """All text cells of the inbound export, cleaned."""
    return C.clean_inbound_cells(spark, root)


def consolidate_sheets(spark: SparkSession, root: str) -> DataFrame:
    """The flat lead table of the four exports."""
    return flat_leads(spark, root)


def parse_stage_score(spark: SparkSession, root: str) -> DataFrame:
    return flat_leads(spark, root).select("src_file", "line_no", "sheet_origin", "sale_stage_raw",
                                          "sale_stage_score")


def label_outcome(spark: SparkSession, root: str) -> DataFrame:
    return flat_leads(spark, root).select("src_file", "line_no", "sheet_origin", "sale_stage_score",
                                          "outcome_class", "converted")


def source_flags(spark: SparkSession, root: str) -> DataFrame:
    return flat_leads(spark, root).select("src_file", "line_no", "trial", "nda", "job_title")


def ingest_summary(spark: SparkSession, root: str) -> DataFrame:
    return C.ingest_summary(flat_leads(spark, root))


def run_consolidation(spark: SparkSession, root: str, out_dir: str) -> dict[str, str]:
    """Write the flat lead table and the ingest counts under `out_dir`."""
    leads = flat_leads(spark, root)
    flat = write_stage_table(leads, f"{out_dir}/flat_leads")
    written = spark.read.parquet(flat)
    summary = write_stage_table(C.ingest_summary(written).coalesce(1), f"{out_dir}/ingest_summary")
    return {"flat_leads": flat, "ingest_summary": summary}


def unreadable_cells(spark: SparkSession, root: str) -> DataFrame:
    """How many typed cells of each sheet and field cannot be read, and the text most often found there."""
    return cell_audit.unreadable_cells(flat_leads(spark, root))


def run_cell_audit(spark: SparkSession, root: str, out_dir: str) -> dict[str, str]:
    """Write the counts, and every unreadable cell with its place in the sheets."""
    leads = flat_leads(spark, root)
    cells = cell_audit.typed_cells(leads).where("not readable").select("src_file", "line_no", "field", "text")
    return {"summary": write_stage_table(cell_audit.unreadable_cells(leads), f"{out_dir}/unreadable_summary"),
            "cells": write_stage_table(cells, f"{out_dir}/unreadable_cells")}


def run_lead_files(spark: SparkSession, path: str, out_dir: str) -> dict[str, str]:
    """Store the leads of a folder of CSV files, and their bad records as raw text."""
    files = read_lead_files(spark, path)
    return {"flat_leads": write_stage_table(files.leads, f"{out_dir}/flat_leads"),
            "bad_records": write_stage_table(files.bad_records, f"{out_dir}/bad_records")}


def funnel_breakdown(spark: SparkSession, root: str) -> DataFrame:
    from leadlens.operators.cohorts import funnel_breakdown as fb
    return fb(flat_leads(spark, root))


def competitor_flag(spark: SparkSession, root: str) -> DataFrame:
    """Each lead with its optional competitor flag (null when the list has no row)."""
    from leadlens.sources.tables import read_table
    flags = read_table(spark, root, "competitor_flags").groupBy("src_file", "line_no").agg(
        F.max("competitor_customer").cast("int").alias("competitor_customer"))
    return flat_leads(spark, root).select("src_file", "line_no").join(flags, ["src_file", "line_no"], "left")
