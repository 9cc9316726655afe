"""Lead features: every derived column is a native expression over one lead row.

The whole feature table is one projection over the enriched leads (no shuffle), so it
pipelines inside the scan stage under whole-stage codegen.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadlens.functions import rules as R
from leadlens.functions.text import money, parse_contact_date

# The analysis date contact recency is measured against.
AS_OF = _dt.date(2026, 4, 22)

METADATA = ["sheet_origin", "job_title", "company", "industry", "platform", "region", "converted",
            "outcome_class", "sale_stage_raw"]
NUMERIC = ["seniority_score", "company_size", "days_engaged", "days_since_last_contact", "is_enterprise",
           "is_trial", "has_nda", "sale_stage_score", "payment_2024_clean", "payment_2023_clean"]
CATEGORICALS = list(R.PREFIX_SOURCE.values())


def indicator_columns(prefixes=tuple(R.DOMAINS)) -> list[str]:
    return [f"{p}_{level}" for p in prefixes for level in R.DOMAINS[p]]


def contact_timing(first, last, day_first_fallback: bool = True, as_of: _dt.date = AS_OF) -> dict[str, Column]:
    first_d = parse_contact_date(first, day_first_fallback)
    last_d = parse_contact_date(last, day_first_fallback)
    return {"first_date": first_d, "last_date": last_d, **contact_spans(first_d, last_d, as_of)}


def contact_spans(first_d: Column, last_d: Column, as_of: _dt.date = AS_OF) -> dict[str, Column]:
    """Days between two parsed dates, and since the later one."""
    span = F.datediff(last_d, first_d)
    return {
        "days_engaged": F.when(span < 0, F.lit(0)).otherwise(span).cast("int"),
        "days_since_last_contact": F.datediff(F.lit(as_of), last_d).cast("int"),
    }


def one_hot(prefix: str, category: Column) -> list[Column]:
    """0/1 indicator per declared level of a categorical; never null."""
    return [F.coalesce((category == level).cast("int"), F.lit(0)).alias(f"{prefix}_{level}")
            for level in R.DOMAINS[prefix]]


def confirmed_label(converted="converted", outcome="outcome_class") -> Column:
    """Positive-unlabeled label: converted or canceled leads are confirmed customers."""
    return ((F.col(converted) == 1) | F.coalesce(F.col(outcome) == "canceled", F.lit(False))).cast("int")


def build_feature_table(leads: DataFrame, competitor: DataFrame | None = None) -> DataFrame:
    """Feature table of (enriched) leads: metadata, categoricals, numerics, indicators.

    Keeps the key (src_file, line_no). With `competitor` (src_file, line_no,
    competitor_customer) the optional competitor feature is attached by a left join.
    """
    sen = R.seniority_label("job_title", "base")
    size = R.company_size("company_size_numeric", "company_size_range", "base")
    base = leads.select(
        "src_file", "line_no", *METADATA, "company_size_range", "trial", "nda",
        "payment_value_2024", "payment_value_2023", "sale_stage_score",
        R.platform_class("platform").alias("platform_clean"),
        R.industry_group("industry").alias("industry_group"),
        R.region_class("region").alias("region_clean"),
        sen.alias("seniority_label"),
        size.alias("company_size"),
        parse_contact_date("first_contact_date").alias("first_date"),
        parse_contact_date("last_contact_date").alias("last_date"),
    )
    base = base.select("*", *[c.alias(n) for n, c in contact_spans(F.col("first_date"), F.col("last_date")).items()])
    feat = base.select(
        "*",
        R.size_bucket("company_size").alias("size_bucket"),
        R.stage_bucket("sale_stage_score").alias("stage_bucket"),
        R.seniority_score(F.col("seniority_label")).alias("seniority_score"),
        ((F.coalesce(F.col("company_size"), F.lit(0.0)) >= 500) | (F.coalesce(F.col("nda"), F.lit(0)) == 1))
        .cast("int").alias("is_enterprise"),
        F.coalesce(F.col("trial"), F.lit(0)).cast("int").alias("is_trial"),
        F.coalesce(F.col("nda"), F.lit(0)).cast("int").alias("has_nda"),
        money("payment_value_2024").alias("payment_2024_clean"),
        money("payment_value_2023").alias("payment_2023_clean"),
        confirmed_label().alias("confirmed_label"),
    )
    feat = feat.select(
        "*", *[ind for p, src in R.PREFIX_SOURCE.items() for ind in one_hot(p, F.col(src))])
    if competitor is not None:
        flags = competitor.groupBy("src_file", "line_no").agg(
            F.max("competitor_customer").cast("int").alias("competitor_customer"))
        feat = feat.join(flags, ["src_file", "line_no"], "left")
    return feat


def decode_one_hot(features: DataFrame) -> DataFrame:
    """Readable industry and seniority labels from indicator columns (first set one wins)."""
    ind_labels = [("ind_consulting", "Consulting"), ("ind_education", "Education"), ("ind_finance", "Finance"),
                  ("ind_government", "Government"), ("ind_healthcare", "Healthcare"),
                  ("ind_hospitality", "Hospitality"), ("ind_manufacturing", "Manufacturing"),
                  ("ind_media", "Media"), ("ind_realestate", "Real Estate"), ("ind_retail", "Retail"),
                  ("ind_tech", "Tech / IT"), ("ind_other", "Other")]
    sen_labels = [("sen_c_suite", "C-Suite"), ("sen_vp", "VP"), ("sen_director", "Director"),
                  ("sen_manager", "Manager"), ("sen_ic", "Individual Contributor"), ("sen_unknown", "Unknown")]

    def decode(pairs, default):
        cols = [F.when(F.col(c) == 1, F.lit(label)) for c, label in pairs if c in features.columns]
        return F.coalesce(*cols, F.lit(default))

    return features.select("*", decode(ind_labels, "Other").alias("industry_label"),
                           decode(sen_labels, "Unknown").alias("seniority_decoded"))


def problem_fit_features(leads: DataFrame, preset: str = "v2") -> DataFrame:
    """Persona and firm features of unenriched leads (the v2 or eval rules).

    eval differs in its seniority and function vocabularies and its size ranges. Both read
    dates without the day-first fallback.
    """
    sen = R.seniority_label("job_title", preset)
    func = R.job_function("job_title", preset)
    itype = R.industry_type("industry", preset)
    size = R.company_size("company_size_numeric", "company_size_range", preset)
    timing = contact_timing("first_contact_date", "last_contact_date", day_first_fallback=False)
    df = leads.select("*", sen.alias("seniority_label"), func.alias("job_function"),
                      itype.alias("industry_type"), size.alias("company_size"),
                      timing["days_since_last_contact"].alias("days_since_last_contact"))
    return df.select(
        "*",
        R.seniority_score(F.col("seniority_label")).alias("seniority_score"),
        (F.col("job_function") == "hr_people").cast("int").alias("is_hr_function"),
        (F.col("job_function") == "ops_it").cast("int").alias("is_ops_it_function"),
        (F.col("industry_type") == "knowledge_intensive").cast("int").alias("is_knowledge_industry"),
        (F.col("industry_type") == "tech").cast("int").alias("is_tech_industry"),
        F.coalesce(F.col("company_size").between(100, 1500), F.lit(False)).cast("int").alias("is_silo_size"),
        (F.col("seniority_label").isin("c_suite", "vp", "director") &
         F.col("job_function").isin("hr_people", "ops_it")).cast("int").alias("is_buyer_persona"),
    )


# ---------------------------------------------------------------- feature sets
V1_FEATURES = [
    "plat_slack", "plat_teams", "plat_both",
    "ind_tech", "ind_finance", "ind_consulting", "ind_education", "ind_healthcare", "ind_media",
    "ind_manufacturing", "ind_government", "ind_realestate", "ind_hospitality", "ind_retail",
    "reg_north_america", "reg_europe", "reg_apac", "reg_latam",
    "sen_c_suite", "sen_vp", "sen_director", "sen_manager", "sen_ic", "seniority_score",
    "company_size", "sz_micro", "sz_small", "sz_mid", "sz_large", "sz_enterprise", "sz_mega",
    "is_enterprise", "has_nda",
]
V2_FEATURES = ["is_knowledge_industry", "is_hr_function", "is_ops_it_function", "is_silo_size",
               "is_buyer_persona", "is_tech_industry", "seniority_score", "company_size",
               "days_since_last_contact"]
V3_FEATURES = [
    "sz_mid", "sz_small", "sz_large", "sz_enterprise", "sz_mega", "sz_micro", "company_size",
    "ind_finance", "ind_government", "ind_consulting", "ind_education", "ind_manufacturing", "ind_healthcare",
    "ind_media", "ind_realestate", "ind_tech", "ind_other",
    "sen_c_suite", "sen_director", "sen_vp", "sen_manager", "sen_ic", "seniority_score",
    "days_since_last_contact",
]
CHURN_FEATURES = [c for c in V3_FEATURES if c != "days_since_last_contact"]
LEAD_FEATURES = indicator_columns(("plat", "ind", "reg", "sen", "sz")) + NUMERIC

FEATURE_SETS = {"lead": LEAD_FEATURES, "v1": V1_FEATURES, "v2": V2_FEATURES, "eval": V2_FEATURES,
                "v3": V3_FEATURES, "churn": CHURN_FEATURES}
LABELS = {"lead": "converted", "v1": "converted", "v2": "converted", "eval": "converted",
          "v3": "confirmed_label", "churn": "confirmed_label"}


def feature_names(df: DataFrame, feature_set: str, with_competitor: bool = False) -> list[str]:
    """Columns of a named feature set that exist in `df`, in the set's order."""
    names = list(FEATURE_SETS[feature_set])
    if feature_set == "v1" and with_competitor:
        names.append("competitor_customer")
    return [c for c in names if c in df.columns]


def design_matrix(features: DataFrame, feature_set: str, with_competitor: bool = False) -> DataFrame:
    """(key, features array<double>, label, feature_names) for a named feature set; nulls kept."""
    names = feature_names(features, feature_set, with_competitor)
    return features.select(
        "src_file", "line_no",
        F.array(*[F.col(c).cast("double") for c in names]).alias("features"),
        F.col(LABELS[feature_set]).cast("int").alias("label"),
        F.array(*[F.lit(c) for c in names]).alias("feature_names"))
