"""Enrichment: back-fill industry, headcount and region of leads from company lookups.

Lookups are not made row by row. Provider answers land in a table; they are parsed with
the variant type, reduced to one record per company key by aggregation (skew-safe, with
map-side partial aggregation), merged into a versioned cache, and applied by one
equi-join of leads to the cache on the company key.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadlens.functions.text import company_key, plain_number
from leadlens.operators.consolidate import LEAD_COLUMN_NAMES, sheet_rank
from leadlens.operators.spread import ROWS_PER_TASK, join_spread

ENRICH_FIELDS = ["industry", "company_size_numeric", "region"]
CACHE_COLUMNS = ["company_key", "found", "industry", "company_size_numeric", "region", "source"]


def with_company_key(leads: DataFrame, company: str = "company") -> DataFrame:
    return leads.withColumn("company_key", company_key(company))


def needs_enrichment(prefix: str = "") -> Column:
    return F.col(f"{prefix}industry").isNull() | F.col(f"{prefix}company_size_numeric").isNull() | \
        F.col(f"{prefix}region").isNull()


def first_in_order() -> Column:
    """Ordering struct for 'the first lead': sheet, then file, then line."""
    return F.struct(sheet_rank().alias("r"), F.col("src_file").alias("f"), F.col("line_no").alias("l"))


def enrichment_worklist(leads: DataFrame, cache: DataFrame) -> DataFrame:
    """Company keys of incomplete leads that the cache does not hold yet.

    The per-key reduction is an aggregate (partial aggregation absorbs a company that
    holds a large share of leads); the cache filter is a left anti join.
    """
    keyed = with_company_key(leads).filter(F.col("company_key").isNotNull() & needs_enrichment())
    per_key = keyed.groupBy("company_key").agg(
        F.min_by("company", first_in_order()).alias("company"),
        F.count(F.lit(1)).alias("n_leads"))
    return per_key.join(cache.select("company_key"), "company_key", "left_anti") \
        .select("company_key", "company", F.col("n_leads").cast("bigint"))


# ---------------------------------------------------------------- provider payloads
def _text(v: Column) -> Column:
    """Text of a scalar JSON value: numbers as integer text, strings unchanged, else null."""
    kind = F.schema_of_variant(v)
    as_num = F.try_variant_get(v, "$", "double")
    number_text = F.when(as_num.isNotNull() & ~F.isnan(as_num),
                         F.try_variant_get(v, "$", "decimal(38,6)").cast("decimal(38,0)").cast("string"))
    return (F.when(v.isNull() | F.is_variant_null(v), F.lit(None).cast("string"))
            .when(kind == "STRING", F.try_variant_get(v, "$", "string"))
            .when(kind.rlike("^(BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT|DECIMAL)"),
                  F.coalesce(F.try_variant_get(v, "$", "bigint").cast("string"), number_text))
            .when(kind == "BOOLEAN", F.try_variant_get(v, "$", "string"))
            .otherwise(F.lit(None).cast("string")))


def _get(v: Column, path: str) -> Column:
    return F.try_variant_get(v, path, "variant")


def _is_object(v: Column) -> Column:
    return F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))


def _present_but_bad(v: Column) -> Column:
    """An explicitly null or non-object parent (an absent one is fine)."""
    return v.isNotNull() & (F.is_variant_null(v) | ~_is_object(v))


def extract_provider_fields(responses: DataFrame) -> DataFrame:
    """One row per landed response: answered flag and industry, headcount, region.

    Payloads are parsed once to the variant type; each path is extracted in its own
    projection and referenced by name afterwards, so no parse is repeated per field.
    """
    parsed = responses.select(
        "company_key", "provider", F.col("priority").cast("int").alias("priority"), "fetched_at",
        "http_status", "payload", F.try_parse_json(F.col("payload")).alias("_v"))
    v = F.col("_v")
    paths = {
        "_cat": "$.category", "_met": "$.metrics", "_geo": "$.geo",
        "_p1_ind": "$.category.industry", "_p1_emp": "$.metrics.employees", "_p1_reg": "$.geo.country",
        "_orgs": "$.organizations", "_first": "$.organizations[0]",
        "_p2_ind": "$.organizations[0].industry", "_p2_emp": "$.organizations[0].estimated_num_employees",
        "_p2_reg": "$.organizations[0].country",
    }
    got = parsed.select(
        "*", *[_get(v, path).alias(name) for name, path in paths.items()],
        F.try_variant_get(v, "$.Infobox.content", "array<struct<label:string,value:variant>>").alias("_entries"))
    texts = ["_p1_ind", "_p1_emp", "_p1_reg", "_p2_ind", "_p2_emp", "_p2_reg"]
    entries = F.col("_entries")

    def last_value(label: str) -> Column:
        hits = F.filter(entries, lambda e: e["label"] == label)
        return F.when(F.size(hits) > 0, F.element_at(hits, -1)["value"])

    labelled = got.select(
        "company_key", "provider", "priority", "fetched_at", "http_status", "payload",
        (F.col("http_status") == 200) & F.col("payload").isNotNull() & _is_object(v),
        ~(_present_but_bad(F.col("_cat")) | _present_but_bad(F.col("_met")) | _present_but_bad(F.col("_geo"))),
        F.coalesce(F.schema_of_variant(F.col("_orgs")).startswith("ARRAY"), F.lit(False)) &
        F.col("_first").isNotNull(),
        *[F.col(t) for t in texts],
        *[last_value(lbl).alias(f"_l{i}") for i, lbl in
          enumerate(["Number of employees", "Employees", "Headquarters", "Location"])],
    ).toDF("company_key", "provider", "priority", "fetched_at", "http_status", "payload", "_ok", "_p1_ans",
           "_p2_ans", *texts, "_l0", "_l1", "_l2", "_l3")
    as_text = labelled.select(
        "company_key", "provider", "priority", "fetched_at", "http_status", "payload", "_ok", "_p1_ans",
        "_p2_ans", *[_text(F.col(t)).alias(t) for t in texts + ["_l0", "_l1", "_l2", "_l3"]])
    # Empty label values are skipped when choosing between the two labels of a field.
    p3 = as_text.select("*", F.coalesce(F.nullif("_l0", F.lit("")), F.nullif("_l1", F.lit(""))).alias("_p3_emp"),
                        F.coalesce(F.nullif("_l2", F.lit("")), F.nullif("_l3", F.lit(""))).alias("_p3_reg"))
    p = F.col("priority")
    p3_answered = F.col("_p3_emp").isNotNull() | F.col("_p3_reg").isNotNull()
    answered = F.col("_ok") & (F.when(p == 1, F.col("_p1_ans")).when(p == 2, F.col("_p2_ans"))
                               .when(p == 3, p3_answered).otherwise(F.lit(False)))
    flagged = p3.withColumn("answered", F.coalesce(answered, F.lit(False)))

    def pick(p1: str, p2: str, p3_value: Column) -> Column:
        return F.when(F.col("answered"), F.when(p == 1, F.col(p1)).when(p == 2, F.col(p2)).when(p == 3, p3_value))

    return flagged.select(
        "company_key", "provider", "priority", "fetched_at", "answered",
        pick("_p1_ind", "_p2_ind", F.lit(None).cast("string")).alias("industry"),
        pick("_p1_emp", "_p2_emp", F.col("_p3_emp")).alias("company_size_numeric"),
        pick("_p1_reg", "_p2_reg", F.col("_p3_reg")).alias("region"),
        "http_status", "payload")


def provider_cascade(responses: DataFrame) -> DataFrame:
    """One record per company key: the whole record of the best provider that answered.

    Per key and provider the latest landed response is used (ties: smallest payload);
    the lowest priority number that answered supplies all fields. Keys whose responses
    all failed in transport get no row; keys with answers from none get a miss.
    Both steps are aggregates, so a key with many responses never lands on one task
    unreduced.
    """
    fields = extract_provider_fields(responses.filter(F.col("http_status") == 200))
    record = F.struct("answered", "priority", "provider", "industry", "company_size_numeric", "region")
    latest = fields.groupBy("company_key", "provider").agg(
        F.min_by(record, F.struct((F.lit(0) - F.unix_micros(F.col("fetched_at").cast("timestamp"))).alias("t"),
                                  F.col("payload").alias("p"))).alias("rec"))
    best = latest.groupBy("company_key").agg(
        F.min_by("rec", F.when(F.col("rec.answered"), F.col("rec.priority"))).alias("rec"))
    found = F.col("rec").isNotNull()
    return best.select(
        "company_key", found.alias("found"),
        *[F.col(f"rec.{c}").alias(c) for c in ENRICH_FIELDS],
        F.when(found, F.col("rec.provider")).alias("source"))


def merge_lookup_cache(cache: DataFrame, cascade: DataFrame, run_time: _dt.datetime) -> DataFrame:
    """New cache snapshot: every prior entry unchanged, plus the cascade record of new keys."""
    prior = cache.select(*CACHE_COLUMNS, F.col("cached_at"))
    new = cascade.join(cache.select("company_key"), "company_key", "left_anti") \
        .select(*CACHE_COLUMNS, F.lit(run_time).cast("timestamp").alias("cached_at"))
    return prior.unionByName(new)


def _usable(v: Column) -> Column:
    """A record value that may fill a field: non-null, non-empty and not zero."""
    t = F.trim(v)
    num = plain_number(F.regexp_replace(t, ",", ""))
    return v.isNotNull() & (t != "") & F.coalesce(num != 0, F.lit(True))


def fill_missing_fields(leads: DataFrame, snapshot: DataFrame, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """Leads with empty industry, headcount or region filled from their key's record.

    Returns the lead columns plus `record_source` (for leads that looked one up) and `fields_filled`
    (null when nothing was filled). Every lead is kept exactly once: the snapshot holds one row per key.
    Leads of a company with more than `rows_per_task` incomplete ones are filled by several tasks.
    """
    rec = snapshot.filter(F.col("found")).select(
        "company_key", *[F.col(c).alias(f"rec_{c}") for c in ENRICH_FIELDS], F.col("source").alias("rec_source"))
    # Only incomplete leads with a key look up a record.
    lookup = F.when(needs_enrichment(), F.col("company_key"))
    joined = join_spread(with_company_key(leads).withColumn("lookup_key", lookup), rec.withColumnRenamed("company_key", "lookup_key"),
                         "lookup_key", ["src_file", "line_no"], rows_per_task)
    filled = {c: F.col(c).isNull() & _usable(F.col(f"rec_{c}")) for c in ENRICH_FIELDS}
    out = joined.select(
        *[F.when(filled[c], F.col(f"rec_{c}")).otherwise(F.col(c)).alias(c) if c in ENRICH_FIELDS
          else F.col(c) for c in LEAD_COLUMN_NAMES],
        "company_key",
        F.col("rec_source").alias("record_source"),
        F.nullif(F.concat_ws(", ", *[F.when(filled[c], F.lit(c)) for c in ENRICH_FIELDS]), F.lit(""))
        .alias("fields_filled"))
    return out


def enrichment_log(filled: DataFrame, run_time: _dt.datetime) -> DataFrame:
    """One row per lead where enrichment filled at least one field."""
    return filled.filter(F.col("fields_filled").isNotNull()).select(
        "src_file", "line_no", "company", F.col("record_source").alias("source"), "fields_filled",
        F.lit(run_time).cast("timestamp").alias("logged_at"))


def enrichment_summary(filled: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Enriched leads, cache size, skipped leads and all leads, as one row.

    Skipped: leads without a key, plus complete leads that are the first lead of their
    key. 'First' is found by an aggregate per key and joined back on the full position
    (key, sheet, file, line), so no join key is skewed.
    """
    keyed = filled.withColumn("_rank", sheet_rank())
    firsts = keyed.filter(F.col("company_key").isNotNull()).groupBy("company_key").agg(
        F.min(F.struct(F.col("_rank").alias("_rank"), F.col("src_file").alias("src_file"),
                       F.col("line_no").alias("line_no"))).alias("f")) \
        .select("company_key", "f._rank", "f.src_file", "f.line_no", F.lit(True).alias("_first"))
    marked = keyed.join(firsts, ["company_key", "_rank", "src_file", "line_no"], "left")
    # Completeness before anything was filled: a filled lead did need enrichment.
    complete = ~needs_enrichment() & F.col("fields_filled").isNull()
    lead_stats = marked.agg(
        F.count_if(F.col("fields_filled").isNotNull()).alias("enriched_rows"),
        F.count_if(F.col("company_key").isNull() |
                   (complete & F.coalesce(F.col("_first"), F.lit(False)))).alias("skipped_rows"),
        F.count(F.lit(1)).alias("total_rows"))
    cache_stats = snapshot.agg(F.count(F.lit(1)).alias("cache_entries"))
    return lead_stats.crossJoin(cache_stats).select(
        F.col("enriched_rows").cast("bigint"), F.col("cache_entries").cast("bigint"),
        F.col("skipped_rows").cast("bigint"), F.col("total_rows").cast("bigint"))
