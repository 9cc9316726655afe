"""Sheet exports: the four CRM funnel layouts and how each maps to the flat lead table.

Every export row is one line of a file, identified by (src_file, line_no). All cells are
raw text exactly as typed; header lines are ordinary rows at the top of each file.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlens.sources.tables import read_table, require_columns


@dataclass(frozen=True)
class SheetLayout:
    """One funnel sheet: its table, origin tag, header depth and column mapping."""

    table: str
    origin: str
    header_lines: int
    # Cells that make a line a lead when any is set (tested raw, before cleaning).
    key_cells: tuple[str, ...]
    # Flat-table column -> sheet column, for plain text fields.
    text_fields: dict[str, str] = field(default_factory=dict)
    # Sheet columns holding the trial and NDA flags, when the sheet has them.
    trial_cell: str | None = None
    nda_cell: str | None = None
    # The sheet's titles may hold e-mail addresses instead of job titles.
    email_titles: bool = False
    # Stage score assumed when the stage text carries no number.
    default_stage: float | None = None

    @property
    def columns(self) -> list[str]:
        cells = set(self.text_fields.values()) | set(self.key_cells)
        cells |= {c for c in (self.trial_cell, self.nda_cell) if c}
        return sorted(cells)


INBOUND = SheetLayout(
    table="inbound_sheet", origin="inbound", header_lines=1,
    key_cells=("job_title", "company", "industry", "sale_stage"),
    text_fields={
        "job_title": "job_title", "company": "company", "industry": "industry", "platform": "platform",
        "lead_id": "lead_id", "company_size_numeric": "size_numeric", "company_size_range": "size_range",
        "region": "region", "sale_stage_raw": "sale_stage", "first_contact_date": "first_contact",
        "last_contact_date": "last_contact",
    },
    trial_cell="trial", nda_cell="nda",
)

PAYING = SheetLayout(
    table="paying_sheet", origin="pay_user", header_lines=2,
    key_cells=("job_title", "company", "sale_stage"),
    text_fields={
        "job_title": "job_title", "company": "company", "industry": "industry", "platform": "platform",
        "lead_id": "lead_id", "company_size_numeric": "size_numeric", "company_size_range": "size_range",
        "region": "region", "sale_stage_raw": "sale_stage", "first_contact_date": "customer_since",
        "last_contact_date": "last_contact", "current_plan": "current_plan",
        "payment_value_2024": "payment_2024", "payment_value_2023": "payment_2023",
        "active_users": "active_users", "engagement_rate": "engagement_rate",
    },
    nda_cell="nda",
)

CANCELED = SheetLayout(
    table="canceled_sheet", origin="canceled", header_lines=1,
    key_cells=("job_title", "company", "sale_stage"),
    text_fields={
        "job_title": "job_title", "company": "company", "industry": "industry", "platform": "platform",
        "company_size_range": "size_range", "sale_stage_raw": "sale_stage", "last_contact_date": "last_contact",
        "current_plan": "current_plan", "plan_cancel_date": "plan_cancel_date",
    },
    default_stage=-1.0,
)

INACTIVE = SheetLayout(
    table="inactive_sheet", origin="inactive", header_lines=1,
    key_cells=("job_title", "company", "sale_stage"),
    text_fields={
        "job_title": "job_title", "company": "company", "industry": "industry", "platform": "platform",
        "lead_id": "lead_id", "company_size_numeric": "size_numeric", "sale_stage_raw": "sale_stage",
        "first_contact_date": "first_contact", "last_contact_date": "last_contact",
    },
    email_titles=True,
    default_stage=0.0,
)

LAYOUTS: tuple[SheetLayout, ...] = (INBOUND, PAYING, CANCELED, INACTIVE)

# Sheet order used wherever "the first lead" of a group is meant.
SHEET_ORDER = {layout.origin: i for i, layout in enumerate(LAYOUTS)}


def read_sheet(spark: SparkSession, root: str, layout: SheetLayout) -> DataFrame:
    """Non-header lines of one export, all columns, raw; the expected columns are checked."""
    df = read_table(spark, root, layout.table)
    require_columns(df, ["src_file", "line_no", *layout.columns], layout.table)
    return df.filter(F.col("line_no") > layout.header_lines)


def scan_sheet_exports(spark: SparkSession, root: str) -> DataFrame:
    """Raw lines of all four exports with row identity, header lines skipped.

    Returns the four cells every sheet has, byte for byte, plus the origin tag.
    Blank and duplicate lines stay.
    """
    parts = []
    for layout in LAYOUTS:
        df = read_sheet(spark, root, layout)
        parts.append(df.select(
            "src_file", "line_no", F.lit(layout.origin).alias("sheet_origin"),
            "job_title", "company", "industry", "sale_stage"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
