"""Text, number and date column expressions built from Spark built-ins only."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters treated as white space when trimming a cell: ASCII white space, the
# information separators, next-line, and every Unicode space separator (this
# includes the no-break space and the line/paragraph separators).
WHITE_SPACE = ("\t\n\x0b\f\r \x1c\x1d\x1e\x1f\x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
               "\u2028\u2029\u202f\u205f\u3000")

# Cell texts that mean "no value", compared case-insensitively after trimming.
NULL_TOKENS = ("na", "n/a", "-", "--", "none")

# A plain decimal number: optional sign, digits, optional fraction.
PLAIN_NUMBER = r"^[+-]?[0-9]+(\.[0-9]+)?$"


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def sql_of(c) -> str:
    """SQL text of a column name or expression, for building one expression per column."""
    if isinstance(c, str):
        return "`" + c.replace("`", "``") + "`"
    raise TypeError("pass a column name")


def sql_str(text: str) -> str:
    """A raw SQL string literal (backslashes kept as written)."""
    if "'" in text:
        raise ValueError(f"quote in pattern: {text!r}")
    return f"r'{text}'"


def strip_ws_sql(c) -> str:
    # Trimming looks at both ends only; a pattern would be tried at every character of the cell.
    return f"btrim({sql_of(c)}, {sql_str(WHITE_SPACE)})"


def strip_ws(c) -> Column:
    """Remove leading and trailing white space (Unicode aware)."""
    return F.expr(strip_ws_sql(c))


def fold_cell_sql(c) -> str:
    return f"replace(replace({strip_ws_sql(c)}, char(10), ' '), '  ', ' ')"


def null_tokens_sql(x: str) -> str:
    tokens = ", ".join(f"'{t}'" for t in NULL_TOKENS)
    return f"CASE WHEN {x} = '' OR lower({x}) IN ({tokens}) THEN CAST(NULL AS STRING) ELSE {x} END"


def fold_cell(c) -> Column:
    """Trim, turn each newline into a space, then fold each pair of spaces once from the left."""
    return F.expr(fold_cell_sql(c))


def null_tokens(c) -> Column:
    """Null for an empty cell or a null token (any case); the cell otherwise."""
    return F.expr(null_tokens_sql(sql_of(c)))


def clean_cell(c) -> Column:
    """Trim, turn newlines into spaces, fold each pair of spaces once, null the null tokens."""
    return F.expr(null_tokens_sql(f"({fold_cell_sql(c)})"))


def clean_columns(df, mapping: dict[str, str], keep: list[str]):
    """Clean many cells in two projections: fold every cell, then null the null tokens.

    `mapping` is output name -> source column; `keep` are passed through unchanged.
    """
    folded = df.select(*keep, *[fold_cell(src).alias(out) for out, src in mapping.items()])
    return folded.select(*keep, *[null_tokens(out).alias(out) for out in mapping])


def plain_number(c) -> Column:
    """Double value of a plain decimal text, else null (never raises under ANSI mode)."""
    c = col(c)
    return F.when(c.rlike(PLAIN_NUMBER), c.cast("double"))


def first_number(c) -> Column:
    """First run of digits and commas in the text, commas removed, as a double."""
    hit = F.regexp_extract(col(c), r"([0-9][0-9,]*)", 1)
    return F.when(hit != "", F.regexp_replace(hit, ",", "").cast("double"))


def money(c) -> Column:
    """Amount from money text such as '$1,200.50' or '$ 2,006'; anything else is null."""
    return plain_number(F.trim(F.translate(col(c), "$,", "")))


def leading_signed_number(c) -> Column:
    """Leading optional minus, digits and optional fraction of a text, as a double."""
    hit = F.regexp_extract(col(c), r"^(-?[0-9]+(\.[0-9]+)?)", 1)
    return F.when(hit != "", hit.cast("double"))


LEGAL_SUFFIX = r"\b(inc|llc|ltd|corp|co|limited|group|gmbh|plc|ag)\.?$"


def company_key(c) -> Column:
    """Normalized company key: lower-case, one legal suffix dropped, only a-z, digits and space."""
    k = f"trim(regexp_replace(regexp_replace(lower({strip_ws_sql(c)}), {sql_str(LEGAL_SUFFIX)}, ''), '[^a-z0-9 ]', ''))"
    return F.expr(f"nullif({k}, '')")


ISO_DATE = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"
SLASH_DATE = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"


def parse_contact_date(c, day_first_fallback: bool = True) -> Column:
    """Date from the first 10 characters: year-month-day, else month/day/year, else day/month/year."""
    head = F.substring(col(c), 1, 10)
    iso = F.when(head.rlike(ISO_DATE), F.try_to_date(head, "yyyy-M-d"))
    mdy = F.when(head.rlike(SLASH_DATE), F.try_to_date(head, "M/d/yyyy"))
    parts = [iso, mdy]
    if day_first_fallback:
        parts.append(F.when(head.rlike(SLASH_DATE), F.try_to_date(head, "d/M/yyyy")))
    return F.coalesce(*parts)


def round_half_even(c, digits: int = 1) -> Column:
    """Round to `digits` decimals, ties to even on the scaled value (as NumPy does)."""
    scale = float(10 ** digits)
    return F.rint(col(c) * scale) / scale
