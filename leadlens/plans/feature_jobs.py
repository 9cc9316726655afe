"""Per-lead feature queries over the flat, enriched or feature tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlens.functions import rules as R
from leadlens.operators import features as FT
from leadlens.operators.cohorts import anonymize_labels as anonymize
from leadlens.plans.pipeline import enriched_leads, feature_table, flat_leads, unenriched_features
from leadlens.sources.tables import read_table

KEY = ["src_file", "line_no"]


def classify_seniority(spark: SparkSession, root: str) -> DataFrame:
    label = R.seniority_label("job_title", "base")
    return flat_leads(spark, root).select(
        *KEY, "job_title", label.alias("seniority_label"), R.seniority_score(label).alias("seniority_score"),
        R.seniority_label("job_title", "v1").alias("seniority_v1"),
        R.seniority_label("job_title", "v2").alias("seniority_v2"),
        R.seniority_label("job_title", "eval").alias("seniority_eval"))


def normalize_company_size(spark: SparkSession, root: str) -> DataFrame:
    return enriched_leads(spark, root).select(
        *KEY, *[R.company_size("company_size_numeric", "company_size_range", p).alias(n)
                for p, n in (("base", "company_size"), ("v2", "company_size_v2"), ("eval", "company_size_eval"))])


def size_bucket(spark: SparkSession, root: str) -> DataFrame:
    return feature_table(spark, root).select(*KEY, "company_size", "size_bucket")


def churn_size_band(spark: SparkSession, root: str) -> DataFrame:
    return feature_table(spark, root).select(*KEY, "company_size",
                                             R.churn_size_band("company_size").alias("size_band"))


def industry_group(spark: SparkSession, root: str) -> DataFrame:
    return feature_table(spark, root).select(*KEY, "industry", "industry_group")


def normalize_platform(spark: SparkSession, root: str) -> DataFrame:
    return flat_leads(spark, root).select(*KEY, "platform", R.platform_class("platform").alias("platform_clean"))


def normalize_region(spark: SparkSession, root: str) -> DataFrame:
    return feature_table(spark, root).select(*KEY, "region", "region_clean")


def contact_timing(spark: SparkSession, root: str) -> DataFrame:
    t = FT.contact_timing("first_contact_date", "last_contact_date")
    return flat_leads(spark, root).select(*KEY, *[c.alias(n) for n, c in t.items()])


def stage_bucket(spark: SparkSession, root: str) -> DataFrame:
    return flat_leads(spark, root).select(*KEY, "sale_stage_score",
                                          R.stage_bucket("sale_stage_score").alias("stage_bucket"))


def account_flags(spark: SparkSession, root: str) -> DataFrame:
    return feature_table(spark, root).select(*KEY, "is_enterprise", "is_trial", "has_nda")


def parse_payments(spark: SparkSession, root: str) -> DataFrame:
    from leadlens.functions.text import money
    return flat_leads(spark, root).select(*KEY, money("payment_value_2024").alias("payment_2024_clean"),
                                          money("payment_value_2023").alias("payment_2023_clean"))


def one_hot_features(spark: SparkSession, root: str) -> DataFrame:
    return feature_table(spark, root).select(*KEY, *FT.indicator_columns())


def decode_one_hot(spark: SparkSession, root: str) -> DataFrame:
    return FT.decode_one_hot(feature_table(spark, root)).select(
        *KEY, "industry_label", F.col("seniority_decoded").alias("seniority_label"))


def job_function(spark: SparkSession, root: str) -> DataFrame:
    f = R.job_function("job_title", "v2")
    return flat_leads(spark, root).select(
        *KEY, f.alias("job_function"), R.job_function("job_title", "eval").alias("job_function_eval"),
        (f == "hr_people").cast("int").alias("is_hr_function"),
        (f == "ops_it").cast("int").alias("is_ops_it_function"))


def industry_type(spark: SparkSession, root: str) -> DataFrame:
    t = R.industry_type("industry", "v2")
    return flat_leads(spark, root).select(
        *KEY, t.alias("industry_type"), R.industry_type("industry", "eval").alias("industry_type_eval"),
        (t == "knowledge_intensive").cast("int").alias("is_knowledge_industry"),
        (t == "tech").cast("int").alias("is_tech_industry"))


def fit_flags(spark: SparkSession, root: str) -> DataFrame:
    return unenriched_features(spark, root, "v2").select(*KEY, "is_silo_size", "is_buyer_persona")


def confirmed_label(spark: SparkSession, root: str) -> DataFrame:
    return flat_leads(spark, root).select(*KEY, "outcome_class", FT.confirmed_label().alias("confirmed"))


def anonymize_labels(spark: SparkSession, root: str) -> DataFrame:
    out = anonymize(feature_table(spark, root), read_table(spark, root, "segment_aliases"))
    return out.select(*KEY, "industry_alias", "size_alias", "seniority_alias", "region_alias")


def design_matrix(spark: SparkSession, root: str, feature_set: str = "v1") -> DataFrame:
    with_comp = feature_set == "v1"
    return FT.design_matrix(feature_table(spark, root, with_competitor=with_comp), feature_set, with_comp)
