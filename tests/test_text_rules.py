"""Cell cleaning, company keys, dates and rule sets on small hand-built rows."""

import datetime as dt

from pyspark.sql import functions as F

from leadlens.functions import rules as R
from leadlens.functions.text import clean_cell, company_key, money, parse_contact_date


def one_col(spark, values, expr, kind="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {kind}")
    return [r[0] for r in df.select(expr).collect()]


def test_clean_cell_trims_folds_and_nulls_tokens(spark):
    values = ["  Acme ", "a\nb", "a   b", "N/A", " -- ", "none", "", None, "Café\tX"]
    got = one_col(spark, values, clean_cell("v"))
    assert got == ["Acme", "a b", "a  b", None, None, None, None, None, "Café\tX"]


def test_clean_cell_is_stable_on_clean_text(spark):
    values = ["Acme Inc", "a  b"]
    once = one_col(spark, values, clean_cell("v"))
    twice = one_col(spark, once, clean_cell("v"))
    assert twice[0] == once[0]
    assert twice[1] == "a b"


def test_company_key_examples(spark):
    values = ["Acme, Inc.", "Acme Group Ltd", "Banco S.A.", "Inc.", "ACME, INC.", None, "Café Co"]
    got = one_col(spark, values, company_key("v"))
    assert got == ["acme", "acme group", "banco sa", None, "acme", None, "caf"]


def test_money_and_dates(spark):
    assert one_col(spark, ["$1,200.50", "$ 2,006", "TBD", None], money("v")) == [1200.5, 2006.0, None, None]
    dates = one_col(spark, ["03/04/2022", "13/04/2022", "2023-04-19 00:00:00", "TBD", "4/19/2023"],
                    parse_contact_date("v"))
    assert dates == [dt.date(2022, 3, 4), dt.date(2022, 4, 13), dt.date(2023, 4, 19), None, dt.date(2023, 4, 19)]


def test_seniority_quirks_and_case(spark):
    titles = ["Vice President of Sales", "HR Business Partner", "hr business partner", "Senior Engineer", "", None]
    base = one_col(spark, titles, R.seniority_label("v", "base"))
    v2 = one_col(spark, titles, R.seniority_label("v", "v2"))
    assert base[:4] == ["c_suite", "c_suite", "c_suite", "ic"]
    assert base[4:] == ["unknown", "unknown"]
    assert v2[1] == "ic"


def test_industry_and_region_quirks(spark):
    industries = ["Biotech", "Hospitality", "Hotels", "Non-profit", "Nonprofit", None]
    got = one_col(spark, industries, R.industry_group("v"))
    assert got == ["tech", "healthcare", "hospitality", "government", "other", "other"]
    regions = ["Australia", "Austria", "EU", " germany ", None]
    assert one_col(spark, regions, R.region_class("v")) == ["north_america", "north_america", "unknown",
                                                            "europe", "unknown"]


def test_size_rules(spark):
    df = spark.createDataFrame([("1,200", None), ("0", "1-50"), (None, "about 80"), ("1000000", None),
                                (None, "501-1000")], "n string, r string")
    base = [r[0] for r in df.select(R.company_size("n", "r", "base")).collect()]
    v2 = [r[0] for r in df.select(R.company_size("n", "r", "v2")).collect()]
    assert base == [1200.0, 25.0, 80.0, None, 750.0]
    assert v2[4] == 501.0
    buckets = one_col(spark, [None, 50.0, 200.0, 5000.0, 5001.0], R.size_bucket("v"), "double")
    assert buckets == ["unknown", "micro", "small", "enterprise", "mega"]
    bands = one_col(spark, [None, 50.0, 200.0, 5000.0], R.churn_size_band("v"), "double")
    assert bands == ["Unknown", "Small", "Mid", "Mega"]


def test_stage_bucket_and_tiers(spark):
    got = one_col(spark, [None, -1.0, 0.0, 5.0, 6.0, 8.0, 90.0, 92.0], R.stage_bucket("v"), "double")
    assert got == ["unknown", "churned", "dead", "cold", "warm", "hot", "hot", "converted"]
    tiers = one_col(spark, [74.9, 75.0, 55.0, 34.9, None], R.icp_tier("v"), "double")
    assert tiers == ["Likely ICP", "Strong ICP", "Likely ICP", "Not ICP", None]
    assert one_col(spark, [0.25, 0.35], F.rint(F.col("v") * 10) / 10, "double") == [0.2, 0.4]
