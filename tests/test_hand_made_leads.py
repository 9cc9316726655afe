"""Lead, enrichment, cohort and score operators on hand-made rows with worked results."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from leadlens.operators import cell_audit, churn, cohorts, consolidate, customers, drift, enrich, features, metrics
from leadlens.operators.spread import join_spread
from leadlens.plans import model_jobs, pipeline
from leadlens.sources import sheets, sinks

NOW = dt.datetime(2025, 1, 1)


def inbound(spark, *lines):
    """Inbound sheet lines from the cells given; all other cells are null."""
    cells = ["src_file", *sheets.INBOUND.columns]
    rows = [("f.csv", *[line.get(c) for c in cells[1:]], i + 2) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, ", ".join(f"{c} string" for c in cells) + ", line_no long")


def flat(spark, *leads):
    """Flat leads from the fields given, in file order."""
    kinds = dict(consolidate.LEAD_COLUMNS)
    common = {"src_file": "f.csv", "sheet_origin": "inbound", "converted": 0}
    rows = [tuple((common | {"line_no": i} | lead).get(c) for c in kinds) for i, lead in enumerate(leads)]
    return spark.createDataFrame(rows, ", ".join(f"{c} {k}" for c, k in kinds.items()))


def test_sheet_lines_become_leads(spark):
    raw = inbound(spark, {"company": " Acme ", "sale_stage": "6.1 Installed", "trial": "no", "nda": "YES"},
                  {"company": "Beta", "sale_stage": "Stage 5", "trial": "n/a", "nda": "signed"},
                  {"job_title": "", "platform": "Slack"}, {"job_title": " "}, {"sale_stage": "92 Paying"}, {"sale_stage": "-1 Canceled"})
    kept = consolidate.drop_blank_rows(raw, sheets.INBOUND)
    got = {r.line_no: r for r in consolidate.map_sheet_columns(kept, sheets.INBOUND).collect()}
    assert sorted(got) == [2, 3, 5, 6, 7]
    assert (got[2].company, got[2].sale_stage_score, got[2].trial, got[2].nda, got[2].outcome_class) == ("Acme", 6.1, 1, 1, "in_progress")
    assert (got[3].sale_stage_score, got[3].trial, got[3].nda, got[3].outcome_class) == (None, 0, 0, "unknown")
    assert got[5].job_title is None
    assert [(got[k].outcome_class, got[k].converted) for k in (6, 7)] == [("paying", 1), ("canceled", 0)]


def test_wide_lead_rows_run_as_compiled_code(spark, tmp_path):
    for layout in sheets.LAYOUTS:
        cells = ", ".join(f"{c} string" for c in ["src_file", *layout.columns])
        spark.createDataFrame([], f"{cells}, line_no long").write.parquet(f"{tmp_path}/{layout.table}.parquet")
    limit = "spark.sql.codegen.hugeMethodLimit"
    for before, after in (("65535", "8000"), ("5000", "5000")):  # the JVM compiles no method above 8000 bytes
        spark.conf.set(limit, before)
        try:
            assert pipeline.flat_leads(spark, str(tmp_path)).count() == 0
            assert spark.conf.get(limit) == after
        finally:
            spark.conf.unset(limit)


def test_features_of_a_lead(spark):
    table = features.build_feature_table(flat(
        spark, {"job_title": "VP of Operations", "industry": "Biotech", "platform": "Slack and Teams", "region": "Kenya", "company_size_numeric": "1,200",
                "first_contact_date": "13/04/2022", "last_contact_date": "03/04/2022", "payment_value_2024": "$1,200.50", "sale_stage_score": 6.0,
                "outcome_class": "canceled"},
        {"nda": 1, "platform": "both", "outcome_class": "in_progress"}))
    full, bare = table.orderBy("line_no").collect()
    assert (full.seniority_label, full.industry_group, full.platform_clean, full.region_clean) == ("vp", "tech", "both", "other")
    assert (full.company_size, full.size_bucket, full.stage_bucket, full.is_enterprise) == (1200, "enterprise", "warm", 1)
    assert (full.days_engaged, full.days_since_last_contact, full.payment_2024_clean, full.payment_2023_clean) == (0, 1510, 1200.5, None)
    assert (full.confirmed_label, full.ind_tech, full.ind_finance, full.sen_vp, full.sz_enterprise) == (1, 1, 0, 1, 1)
    assert (bare.platform_clean, bare.is_enterprise, bare.has_nda, bare.is_trial, bare.confirmed_label) == ("unknown", 1, 1, 0, 0)
    assert (bare.size_bucket, bare.sz_small, bare.days_engaged) == ("unknown", 0, None)
    labels = features.decode_one_hot(table).orderBy("line_no").select("industry_label", "seniority_decoded").collect()
    assert [tuple(r) for r in labels] == [("Tech / IT", "VP"), ("Other", "Unknown")]
    matrix = features.design_matrix(table, "v1").orderBy("line_no").first()
    values = dict(zip(matrix.feature_names, matrix.features))
    assert len(values) == 33 and values["company_size"] == 1200 and values["plat_both"] == 1 and matrix.label == 0


def test_problem_fit_features(spark):
    leads = flat(spark, {"job_title": "Director of People Operations", "industry": "Insurance", "company_size_numeric": "1500", "last_contact_date": "13/04/2022"},
                 {"job_title": "IT Director", "industry": "Technology", "company_size_numeric": "99"}, {"job_title": "Head of IT", "industry": "Online Media"})
    people, it, head = features.problem_fit_features(leads).orderBy("line_no").collect()
    assert (people.job_function, people.industry_type, people.is_silo_size, people.is_buyer_persona) == ("hr_people", "knowledge_intensive", 1, 1)
    assert people.days_since_last_contact is None  # no day-first dates here
    assert (it.job_function, it.industry_type, it.is_silo_size, it.is_ops_it_function) == ("ops_it", "other", 0, 1)
    assert (head.job_function, head.industry_type, head.is_buyer_persona) == ("other", "social_first", 0)


def test_enrichment_of_incomplete_leads(spark):
    whole = {"industry": "Retail", "company_size_numeric": "10", "region": "Spain"}
    leads = flat(spark, {"company": "Acme, Inc.", "industry": "Media"}, {"company": "ACME"}, {"company": "Inc."}, {"company": "Known"},
                 {"company": "Whole"} | whole, {"company": "Whole"} | whole)
    cache = spark.createDataFrame([("known", True, "Banking", "0", "France", "firmo_api")], ", ".join(
        f"{c} {'boolean' if c == 'found' else 'string'}" for c in enrich.CACHE_COLUMNS))
    assert [tuple(r) for r in enrich.enrichment_worklist(leads, cache).collect()] == [("acme", "Acme, Inc.", 2)]
    filled = enrich.fill_missing_fields(leads, cache)
    known = filled.filter("company = 'Known'").first()
    assert (known.industry, known.company_size_numeric, known.region) == ("Banking", None, "France")  # a headcount of zero fills nothing
    assert [tuple(r) for r in enrich.enrichment_log(filled, NOW).collect()] == [("f.csv", 3, "Known", "firmo_api", "industry, region", NOW)]
    # Skipped: the lead without a key and the first complete lead of its company.
    assert tuple(enrich.enrichment_summary(filled, cache).first()) == (1, 1, 2, 6)


def test_one_company_with_half_of_the_incomplete_leads(spark):
    leads = flat(spark, *[{"company": "Hot Ltd"}] * 200, *[{"company": f"Firm {i % 50}"} for i in range(190)], *[{"company": None}] * 10).repartition(4)
    cache = spark.createDataFrame([(k, True, f"of {k}", "7", "Spain", "firmo_api") for k in ("hot", "firm 1", "firm 2", "nobody")], ", ".join(
        f"{c} {'boolean' if c == 'found' else 'string'}" for c in enrich.CACHE_COLUMNS))
    filled = enrich.fill_missing_fields(leads, cache, rows_per_task=10)
    got = {r.line_no: (r.company, r.industry, r.fields_filled) for r in filled.collect()}
    assert filled.count() == len(got) == 400
    for company, industry, fields in got.values():
        known = {"Hot Ltd": "of hot", "Firm 1": "of firm 1", "Firm 2": "of firm 2"}.get(company)
        assert (industry, fields) == (known, known and "industry, company_size_numeric, region")
    assert got == {r.line_no: (r.company, r.industry, r.fields_filled) for r in enrich.fill_missing_fields(leads, cache).collect()}
    # Dealt to 20 pieces, the hot company's leads meet in no single task.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    spark.conf.set("spark.sql.adaptive.enabled", False)
    try:
        tasks = enrich.fill_missing_fields(leads, cache, rows_per_task=10).where("company = 'Hot Ltd'").groupBy(F.spark_partition_id()).count().collect()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert len(tasks) >= 5 and max(r["count"] for r in tasks) < 100


def test_hot_keys_found_from_a_part_of_the_rows(spark):
    rows = spark.range(60_000).withColumn("key", F.when(F.col("id") % 100 > 0, "hot").otherwise(F.col("id").cast("string")))
    joined = join_spread(rows, spark.createDataFrame([("hot", 1), ("100", 2)], "key string, value int"), "key", ["id"], 20_000)
    assert {r.value: r["count"] for r in joined.groupBy("value").count().collect()} == {1: 59_400, 2: 1, None: 599}


@pytest.mark.parametrize("job", [model_jobs.impute_features, model_jobs.standardize_features, model_jobs.centroid_similarity])
def test_statistics_and_result_share_one_feature_table(spark, monkeypatch, tmp_path, job):
    leads = str(tmp_path / "leads")
    flat(spark, {"job_title": "CEO", "company_size_numeric": "10", "converted": 1}, {"company_size_numeric": "30"}, {}).write.parquet(leads)
    monkeypatch.setattr(model_jobs, "feature_table", lambda *_: features.build_feature_table(spark.read.parquet(leads)))
    result = job(spark, "")
    assert result.count() == 3
    assert not any(file.startswith(f"file://{leads}") for file in result.inputFiles())  # leads are not worked out again


def test_revenue_kept_and_lost(spark):
    def paid(company, old, new, **other):
        return {"sheet_origin": "pay_user", "company": company, "payment_value_2023": old, "payment_value_2024": new} | other

    leads = flat(spark, paid("Grown", "100", "$1,00.50", industry="Banking"), paid("Grown Inc", None, "50", industry="Biotech"),
                 paid("Fewer", "80", "20"), paid("Gone", "30", None), paid("New", None, "7"), paid("Odd", "TBD", "5"), paid("Zero", "0", None),
                 paid(None, "1", "1"), {"company": "Lead", "payment_value_2024": "9"})
    rows = {(r.dimension, r.segment): r for r in customers.revenue_retention(features.build_feature_table(leads)).collect()}
    assert tuple(rows["total", "all"])[2:] == (4, 210.0, 7.0, 50.5, 60.0, 30.0, 177.5, pytest.approx(170.5 / 210))
    assert rows["industry", "finance"].customers == 1  # one row each: the first name wins
    assert ("industry", "tech") not in rows and rows["size", "unknown"].customers == 4
    for r in rows.values():
        assert r.revenue_2023 + r.new + r.expansion - r.contraction - r.lost == pytest.approx(r.revenue_2024)


def test_days_until_companies_close(spark):
    def lead(company, first, origin="inbound", **other):
        return {"company": company, "first_contact_date": first, "sheet_origin": origin, "outcome_class": "in_progress"} | other

    leads = flat(spark, lead("a", "2026-01-01", company_size_numeric="5"), lead("a", "2026-01-11", "pay_user"), lead("b", "2026-01-01"), lead("b", "2026-01-21", "pay_user"),
                 lead("open", "2026-04-07"), lead("later", "2026-05-01"), lead("before", "2026-01-05"), lead("before", "2026-01-01", "pay_user"),
                 lead("lost", "2026-01-01"), lead("lost", None, "canceled", outcome_class="canceled"), lead("no start", None), lead("no start", "2026-01-01", "pay_user"))
    table = features.build_feature_table(leads)
    got = {(r.segment, r.day): (r.at_risk, r.closed, round(r.open_share, 9)) for r in customers.time_to_close(table).collect()}
    assert got == {("all", 10): (3, 1, round(2 / 3, 9)), ("all", 20): (1, 1, 0.0), ("micro", 10): (1, 1, 0.0), ("unknown", 20): (1, 1, 0.0)}
    assert {tuple(r) for r in customers.time_to_close(table.unionAll(table)).collect()} == {tuple(r) for r in customers.time_to_close(table).collect()}


def test_prospects_that_differ_from_leads(spark):
    leads = features.build_feature_table(flat(spark, *[{"platform": "Slack"}] * 3, {"platform": "Teams"}))
    rows = [(1, dt.datetime(2026, 1, 31, 23, 59), None, None, 0, " SLACK ", None), (2, dt.datetime(2026, 2, 1), "CEO", "n/a", 9, "teams", "Spain")]
    prospects = spark.createDataFrame(rows, "prospect_id long, submitted_at timestamp, job_title string, industry string, company_size long, platform string, region string")
    table = drift.prospect_drift(leads, drift.prospect_levels(prospects)).collect()
    assert len(table) == 2 * (4 + 12 + 6 + 6 + 7)
    january = {r.level: r for r in table if (r.month, r.feature) == (dt.date(2026, 1, 1), "platform_clean")}
    assert (january["slack"].lead_share, january["slack"].prospect_share) == (pytest.approx(3.5 / 6), pytest.approx(1.5 / 3))
    assert january["both"].psi == pytest.approx(sum(r.contribution for r in january.values())) and min(r.contribution for r in table) >= 0


def test_cells_that_cannot_be_read(spark):
    leads = flat(spark, {"first_contact_date": "TBD", "company_size_numeric": "0"}, {"first_contact_date": "Q3", "company_size_numeric": "1,200"},
                 {"first_contact_date": "2023-01-01", "sale_stage_raw": "6.1 Installed"}, {"sheet_origin": "pay_user", "payment_value_2024": "$5"})
    got = {(r.sheet_origin, r.field): tuple(r)[2:] for r in cell_audit.unreadable_cells(leads).collect()}
    assert got == {("inbound", "first_contact_date"): (3, 2, pytest.approx(2 / 3), "Q3"), ("inbound", "company_size_numeric"): (2, 1, 0.5, "0"),
                   ("inbound", "sale_stage_raw"): (1, 0, 0.0, None), ("pay_user", "payment_value_2024"): (1, 0, 0.0, None)}


def test_cohorts_of_few_leads(spark):
    table = features.build_feature_table(flat(
        spark, *[{"industry": "Banking", "job_title": "CEO", "converted": int(i == 0), "outcome_class": "paying" if i == 0 else "inactive"} for i in range(3)],
        *[{"industry": "Biotech", "job_title": "CEO", "outcome_class": "canceled"}] * 2, {"industry": "Biotech", "job_title": "VP of Operations"}))
    cells = {(r.row_value, r.col_value): (r.n, r.conversions, r.rate_pct) for r in cohorts.cross_cohort(table).filter("grid = 'seniority'").collect()}
    assert cells == {("c_suite", "finance"): (3, 1, pytest.approx(100 / 3)), ("c_suite", "tech"): (2, 0, None),
                     ("vp", "tech"): (1, 0, None), ("vp", "finance"): (0, 0, None)}
    assert tuple(cohorts.baseline_rate(table).first()) == (6, pytest.approx(1 / 6), 0.5)
    shares = {(r.dimension, r.value): (r.n, r.pct) for r in cohorts.category_distribution(table).collect()}
    assert shares["industry_group", "tech"] == (3, 50.0) and shares["outcome_class", None] == (1, pytest.approx(100 / 6))
    missing = {r.feature: (r.n_missing, r.pct_missing) for r in cohorts.missing_profile(table).collect()}
    assert missing["company_size"] == (6, 100.0) and missing["seniority_score"][0] == 0
    profile = {r.feature: r for r in cohorts.class_profile(table, ["ind_finance", "sz_mid"]).collect()}
    assert (profile["ind_finance"].paying_avg, profile["ind_finance"].non_paying_avg, profile["ind_finance"].shown) == (1.0, 0.4, True)
    assert not profile["sz_mid"].shown
    aliases = spark.createDataFrame([("industry", "tech", "Alpha"), ("industry", "finance", "Beta"), ("industry", "no such level", "Gamma")],
                                    "dimension string, value string, alias string")
    public = {r.alias: (r.rate, r.lift, r.top_rank) for r in cohorts.public_cohorts(table, aliases).collect()}
    assert public == {"Alpha": (pytest.approx(2 / 3), pytest.approx(4 / 3), None), "Beta": (pytest.approx(1 / 3), pytest.approx(2 / 3), None)}
    named = cohorts.anonymize_labels(table, aliases)
    assert {r.industry_alias: r["count"] for r in named.groupBy("industry_alias").count().collect()} == {"Alpha": 3, "Beta": 3}


def test_one_account_per_company(spark):
    rows = [("a", 1, 6.0, 0), ("a", 2, 92.0, 1), ("a", 3, 92.0, 1), ("a", 4, None, 0), (None, 5, None, 0), (None, 6, 0.0, 0)]
    table = spark.createDataFrame(rows, "company string, line_no long, sale_stage_score double, converted int") \
        .withColumns({"src_file": F.lit("f"), "outcome_class": F.lit("inactive")})
    assert {r.company: r.line_no for r in churn.best_row_per_company(table).collect()} == {"a": 2, None: 6}


def test_churn_mix_and_win_back_order(spark):
    rows = [("p", "Paying", "Retail", "Small", 90.0), ("q", "Paying", "Media", "Unknown", 80.0), ("c", "Churned", "Media", "Small", 50.0),
            ("b", "Churned", "Media", "Small", 50.0), ("n", "Churned", "Media", "Small", None)]
    accounts = spark.createDataFrame(rows, "company string, group string, industry_label string, size_band string, icp_v3_score double") \
        .withColumns({"seniority": F.lit("VP"), "icp_v3_tier": F.lit("Weak ICP")})
    mix = {(r.dimension, r.value): (r.pct_paying, r.pct_churned, r.flagged) for r in churn.churn_mix(accounts).collect()}
    assert mix == {("industry", "Retail"): (50, 0, True), ("industry", "Media"): (50, 100, True), ("size", "Small"): (50, 100, False),
                   ("seniority", "VP"): (100, 100, False)}
    assert [(r.rank, r.company) for r in churn.reengagement_priority(accounts).orderBy("rank").collect()] == [(1, "b"), (2, "c")]


def test_landed_scores(spark):
    rows = [(1, c, "paying" if i == 0 else "in_progress", s) for i, (c, s) in enumerate([("a", 100.0), ("b", 74.9), ("c", 75.0), ("d", 10.0), ("e", 76.0), ("f", 78.0), ("g", None)])]
    table = spark.createDataFrame(rows, "run_id long, company string, outcome_class string, icp_score double") \
        .withColumns({"job_title": F.lit("CEO"), "industry": F.lit(None).cast("string"), "icp_tier": F.lit("Strong ICP")})
    tiers = {(r.population, r.tier): r.n for r in metrics.tier_distribution(table).collect()}
    assert tiers["all", "Strong ICP"] == 4 and tiers["all", "Likely ICP"] == 1 and tiers["paying", "Strong ICP"] == 1 and tiers["paying", "Not ICP"] == 0
    bins = {(r.outcome_class, r.bin): r.n for r in metrics.score_histogram(table).filter("n > 0").collect()}
    assert bins == {("paying", 19): 1, ("in_progress", 14): 1, ("in_progress", 15): 3, ("in_progress", 2): 1}
    box = metrics.score_box_stats(table).filter("outcome_class = 'in_progress'").first()
    assert (box.q1, box.median, box.q3, box.whisker_low, box.whisker_high, box.n_outliers) == (74.9, 75.0, 76.0, 74.9, 76.0, 2)
    assert [r.company for r in metrics.outreach_candidates(table, k=3).orderBy("rank").collect()] == ["f", "e", "c"]
    assert metrics.score_tiers(table).filter("tier_agrees").count() == 4


def test_written_tables_read_back(spark, tmp_path):
    table = spark.createDataFrame([("f", 2, 1.5, 'say "x", y'), ("f", 1, 1.5, None), ("f", 3, 9.0, "z")], "src_file string, line_no long, score double, note string")
    ranked = spark.read.parquet(sinks.write_ranked_scores(table, str(tmp_path / "ranked"), "score"))
    assert [r.line_no for r in ranked.coalesce(1).collect()] == [3, 1, 2]
    text = spark.read.option("header", True).option("escape", '"').csv(sinks.write_stage_table(table, str(tmp_path / "text"), "csv"))
    assert {r.note for r in text.collect()} == {'say "x", y', None, "z"}
    path = sinks.write_snapshot(table, str(tmp_path / "versions"), NOW)
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS|already exists"):
        sinks.write_snapshot(table, str(tmp_path / "versions"), NOW)
    assert spark.read.parquet(path).count() == 3
