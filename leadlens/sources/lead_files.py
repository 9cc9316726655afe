"""Lead tables that are handed over as CSV files with a header line."""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlens.operators.consolidate import LEAD_COLUMNS

#: Columns that are usually written as True or False.
WORDS = ("trial", "nda")
#: Quotes inside quoted fields are doubled; such fields may hold line breaks.
FORMAT = {"multiLine": "true", "quote": '"', "escape": '"', "mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_raw"}


class LeadFiles(NamedTuple):
    """Readable leads, and the other records as raw text."""

    leads: DataFrame
    bad_records: DataFrame


def whole_number(text: str) -> Column:
    """A whole number, or True and False in any case as 1 and 0."""
    return F.when(F.lower(text) == "true", 1).when(F.lower(text) == "false", 0).otherwise(F.expr(f"try_cast(`{text}` as int)"))


def read_lead_files(spark: SparkSession, path: str) -> LeadFiles:
    """Read all CSV files of a folder in the types of the lead table.

    Columns are found by name, in the order of the header; all files of a folder share it, and one that does not stops the
    job. An empty field is null. A record with too few or too many fields, or with a value that its column cannot hold,
    goes to `bad_records`. Since fields may hold line breaks, a file is read by one task: hand over many files.
    """
    kinds = dict(LEAD_COLUMNS)
    header = spark.read.options(**FORMAT).option("header", True).csv(path).columns
    missing = [c for c in kinds if c not in header]
    if missing:
        raise ValueError(f"{path}: missing expected columns {missing}; has {header}")
    flags = [c for c in kinds if kinds[c] == "int"]

    def schema(changed: dict[str, str]) -> str:
        types = {c: (kinds | changed).get(c, "string") for c in header}
        return ", ".join(f"`{c}` {kind}" for c, kind in types.items()) + ", _raw string"

    # Flags may be words or digits. The reader keeps a record's raw text only if it cannot parse it, so flags are first
    # read as they are usually written, and the records that this turns away once more as text.
    read = spark.read.options(**FORMAT).option("header", True).option("enforceSchema", False).schema(schema(dict.fromkeys(WORDS, "boolean"))).csv(path)
    # Always true. Spark parses only the columns that a query uses; this uses all that can be unreadable, so that a record is
    # good or bad whatever is selected later.
    typed = [F.col(c).cast("string") for c in header if kinds.get(c, "string") != "string"]
    read = read.where(F.concat_ws("", *typed) >= "")
    again = F.when(F.col("_raw").isNotNull(), F.from_csv("_raw", schema(dict.fromkeys(flags, "string")), FORMAT))
    rows = read.withColumn("_again", again)
    rows = rows.select("*", *[F.col(f"_again.{c}").alias(f"_text_{c}") for c in flags])
    rows = rows.select("*", *[whole_number(f"_text_{c}").alias(f"_flag_{c}") for c in flags])
    unreadable = reduce(Column.__or__, [F.col(f"_text_{c}").isNotNull() & F.col(f"_flag_{c}").isNull() for c in flags])
    rows = rows.withColumn("_bad", F.col("_raw").isNotNull() & (F.col("_again._raw").isNotNull() | unreadable))
    first = F.col("_raw").isNull()
    leads = rows.where(~F.col("_bad")).select(*[
        F.when(first, F.col(c).cast(kind)).otherwise(F.col(f"_flag_{c}") if c in flags else F.col(f"_again.{c}")).alias(c) for c, kind in kinds.items()])
    return LeadFiles(leads, rows.where("_bad").select(F.col("_raw").alias("record")))
