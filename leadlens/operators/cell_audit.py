"""Typed cells that could not be read as a date, number or stage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlens.functions.rules import plain_headcount
from leadlens.functions.text import leading_signed_number, money, parse_contact_date

#: How each typed field is read.
READERS = {
    "first_contact_date": parse_contact_date, "last_contact_date": parse_contact_date, "plan_cancel_date": parse_contact_date,
    "payment_value_2024": money, "payment_value_2023": money, "company_size_numeric": plain_headcount, "sale_stage_raw": leading_signed_number,
}


def typed_cells(leads: DataFrame) -> DataFrame:
    """Every filled typed cell (src_file, line_no, sheet_origin, field, text) and whether it could be read."""
    cells = F.array(*[F.struct(F.lit(c).alias("field"), F.col(c).alias("text"), read(c).isNotNull().alias("readable")) for c, read in READERS.items()])
    return leads.select("src_file", "line_no", "sheet_origin", F.inline(cells)).where("text is not null")


def unreadable_cells(leads: DataFrame) -> DataFrame:
    """Filled and unreadable cells of each sheet and field, with the most frequent unreadable text."""
    texts = typed_cells(leads).groupBy("sheet_origin", "field", F.when(~F.col("readable"), F.col("text")).alias("text")).agg(F.count(F.lit(1)).alias("n"))
    bad = F.col("text").isNotNull()
    table = texts.groupBy("sheet_origin", "field").agg(
        F.sum("n").alias("filled"), F.coalesce(F.sum(F.when(bad, F.col("n"))), F.lit(0)).alias("unreadable"),
        F.min_by("text", F.when(bad, F.struct(-F.col("n"), F.col("text")))).alias("top_text"))
    return table.select("sheet_origin", "field", "filled", "unreadable", (F.col("unreadable") / F.col("filled")).alias("unreadable_share"), "top_text")
