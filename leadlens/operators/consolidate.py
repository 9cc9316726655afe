"""Consolidation: sheet lines -> one flat lead table.

The plan is four narrow scans, a projection per sheet and a bag union: no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlens.functions.text import clean_cell, clean_columns, leading_signed_number
from leadlens.sources.sheets import INBOUND, LAYOUTS, SHEET_ORDER, SheetLayout, read_sheet

# Columns of the flat (and enriched) lead table, in order.
LEAD_COLUMNS = [
    ("src_file", "string"), ("line_no", "bigint"), ("sheet_origin", "string"), ("job_title", "string"),
    ("company", "string"), ("industry", "string"), ("platform", "string"), ("lead_id", "string"),
    ("company_size_numeric", "string"), ("company_size_range", "string"), ("region", "string"),
    ("trial", "int"), ("sale_stage_raw", "string"), ("sale_stage_score", "double"),
    ("first_contact_date", "string"), ("last_contact_date", "string"), ("current_plan", "string"),
    ("payment_value_2024", "string"), ("payment_value_2023", "string"), ("nda", "int"),
    ("plan_cancel_date", "string"), ("active_users", "string"), ("engagement_rate", "string"),
    ("converted", "int"), ("outcome_class", "string"),
]
LEAD_COLUMN_NAMES = [name for name, _ in LEAD_COLUMNS]
TEXT_LEAD_FIELDS = [name for name, kind in LEAD_COLUMNS[3:] if kind == "string"]

# NDA cell texts that mean "signed" (lower-cased, exact).
NDA_SIGNED = ("yes", "true", "1")


def has_key_cell(layout: SheetLayout) -> Column:
    """True when any key cell is non-null and not the empty string (white space counts as set)."""
    cond = None
    for c in layout.key_cells:
        one = F.col(c).isNotNull() & (F.col(c) != "")
        cond = one if cond is None else (cond | one)
    return F.coalesce(cond, F.lit(False))


def drop_blank_rows(raw: DataFrame, layout: SheetLayout) -> DataFrame:
    """Keep lines that carry at least one key cell, tested on raw cells."""
    return raw.filter(has_key_cell(layout))


def stage_score(stage_clean, layout: SheetLayout) -> Column:
    """Leading signed number of the cleaned stage text, else the sheet's default."""
    parsed = leading_signed_number(stage_clean)
    if layout.default_stage is None:
        return parsed
    return F.coalesce(parsed, F.lit(layout.default_stage))


def outcome_class(origin: str, score: Column) -> Column:
    """Outcome class from the sheet and the stage score."""
    general = (F.when(score.isNull(), "unknown").when(score >= 92, "paying").when(score == -1, "canceled")
               .when(score.isin(0, 5), "inactive").otherwise("in_progress"))
    if origin == "canceled":
        return F.lit("canceled")
    if origin == "inactive":
        return F.lit("inactive")
    if origin == "pay_user":
        return F.when(score.isNull() | (score >= 90), "paying").otherwise(general)
    return general


def map_sheet_columns(raw: DataFrame, layout: SheetLayout) -> DataFrame:
    """Project one sheet's kept lines onto the flat lead columns, cells cleaned.

    Narrow projections in sequence: cleaned cells, then flags and the stage score,
    then the outcome. Each derived value is computed once and referenced by name.
    """
    mapping = {name: layout.text_fields[name] for name in TEXT_LEAD_FIELDS if name in layout.text_fields}
    for flag in ("trial_cell", "nda_cell"):
        cell = getattr(layout, flag)
        if cell:
            mapping[f"_{flag}"] = cell
    keep = ["src_file", F.col("line_no").cast("bigint").alias("line_no")]
    cleaned = clean_columns(raw.select("src_file", "line_no", *sorted(set(mapping.values()))), mapping,
                            keep=["src_file", "line_no"]) if mapping else raw.select(*keep)
    exprs: dict[str, Column] = {"src_file": F.col("src_file"), "line_no": F.col("line_no").cast("bigint"),
                                "sheet_origin": F.lit(layout.origin)}
    for name in TEXT_LEAD_FIELDS:
        if name != "outcome_class":
            exprs[name] = F.col(name) if name in mapping else F.lit(None).cast("string")
    exprs["trial"] = F.col("_trial_cell").isNotNull().cast("int") if layout.trial_cell else F.lit(0)
    exprs["nda"] = (F.coalesce(F.lower(F.col("_nda_cell")).isin(*NDA_SIGNED), F.lit(False)).cast("int")
                    if layout.nda_cell else F.lit(0))
    if layout.email_titles:
        exprs["job_title"] = F.expr("CASE WHEN instr(job_title, '@') > 0 THEN CAST(NULL AS STRING) "
                                    "ELSE job_title END")
    exprs["sale_stage_score"] = stage_score(F.col("sale_stage_raw"), layout)
    stage = cleaned.select(*[c.alias(n) for n, c in exprs.items()])
    klass = outcome_class(layout.origin, F.col("sale_stage_score"))
    stage = stage.select("*", klass.alias("outcome_class"))
    stage = stage.select("*", (F.col("outcome_class") == "paying").cast("int").alias("converted"))
    return stage.select(*[F.col(name).cast(kind).alias(name) for name, kind in LEAD_COLUMNS])


def consolidate_leads(spark: SparkSession, root: str) -> DataFrame:
    """The flat lead table: kept lines of the four sheets, cleaned, with stage and outcome.

    Re-pasted duplicate lines stay (a bag union); the key is (src_file, line_no).
    """
    parts = [map_sheet_columns(drop_blank_rows(read_sheet(spark, root, layout), layout), layout)
             for layout in LAYOUTS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def kept_lines(spark: SparkSession, root: str) -> DataFrame:
    """(src_file, line_no, sheet_origin) of every non-blank, non-header line."""
    parts = [drop_blank_rows(read_sheet(spark, root, layout), layout)
             .select("src_file", "line_no", F.lit(layout.origin).alias("sheet_origin"))
             for layout in LAYOUTS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def clean_inbound_cells(spark: SparkSession, root: str) -> DataFrame:
    """Every text cell of the inbound export, cleaned; one row per non-header line."""
    cells = ["job_title", "contact_ref", "company", "industry", "platform", "lead_id", "first_contact",
             "last_contact", "size_numeric", "size_range", "trial", "sale_stage", "owner", "next_step", "notes",
             "region", "nda"]
    df = read_sheet(spark, root, INBOUND)
    out = clean_columns(df, {c: c for c in cells}, keep=["src_file", "line_no"])
    return out.select("src_file", F.col("line_no").cast("bigint").alias("line_no"), *cells)


def sheet_rank(origin="sheet_origin") -> Column:
    """Position of a lead's sheet in the fixed order inbound, pay_user, canceled, inactive."""
    expr = None
    for name, pos in SHEET_ORDER.items():
        expr = F.when(F.col(origin) == name, pos) if expr is None else expr.when(F.col(origin) == name, pos)
    return expr.otherwise(len(SHEET_ORDER))


def ingest_summary(leads: DataFrame) -> DataFrame:
    """Lead counts by sheet, by outcome and in total, with converted count and percent.

    One scan and one exchange via grouping sets; partial aggregation happens map-side.
    """
    g = (leads.groupingSets([["sheet_origin"], ["outcome_class"], []], "sheet_origin", "outcome_class")
         .agg(F.count(F.lit(1)).alias("n"), F.sum("converted").cast("bigint").alias("converted"),
              F.grouping_id().alias("gid")))
    # grouping_id bit order: sheet_origin is the high bit, outcome_class the low bit.
    dimension = F.when(F.col("gid") == 1, "sheet").when(F.col("gid") == 2, "outcome").otherwise("total")
    value = (F.when(F.col("gid") == 1, F.col("sheet_origin")).when(F.col("gid") == 2, F.col("outcome_class"))
             .otherwise(F.lit("all")))
    return g.select(dimension.alias("dimension"), value.alias("value"), F.col("n").cast("bigint").alias("n"),
                    F.coalesce(F.col("converted"), F.lit(0)).cast("bigint").alias("converted"),
                    (F.lit(100.0) * F.col("converted") / F.col("n")).alias("pct_converted"))
