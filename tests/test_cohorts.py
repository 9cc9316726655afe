"""Cohort aggregates against a brute-force pandas version over the same feature table."""

from leadlens.operators import cohorts as CO
from leadlens.plans.pipeline import feature_table


def test_cohort_rates_and_lift_match_pandas(spark, small):
    feats = feature_table(spark, small).persist()
    pdf = feats.select("industry_group", "size_bucket", "seniority_label", "region_clean", "converted",
                       "confirmed_label").toPandas()
    baseline = pdf["converted"].mean()
    want = {}
    for dim, col in CO.DIMENSIONS.items():
        for seg, g in pdf.groupby(col, dropna=False):
            want[(dim, seg)] = (len(g), int(g["converted"].sum()), int(g["confirmed_label"].sum()))
    got = {(r["dimension"], r["segment"]): (r["n"], r["conversions"], r["confirmed"])
           for r in CO.cohort_rates(feats).collect()}
    assert got == want
    top = CO.top_segments(feats).orderBy("rank").collect()
    cands = [(k, v) for k, v in want.items() if v[0] >= 5 and k[1] not in ("unknown", "other")]
    lifts = sorted(((v[1] / v[0]) / baseline if baseline else 1.0, k) for k, v in cands)
    ordered = sorted(cands, key=lambda kv: (-((kv[1][1] / kv[1][0]) / baseline if baseline else 1.0), kv[0]))
    assert [(r["dimension"], r["segment"]) for r in top] == [k for k, _ in ordered[:10]]
    assert len(lifts) >= len(top)
    feats.unpersist()


def test_funnel_breakdown_zero_fills(spark, small):
    from leadlens.plans import ingest
    rows = ingest.funnel_breakdown(spark, small).collect()
    classes = [r["class"] for r in rows if r["grouping"] == "outcome"]
    assert classes == ["paying", "in_progress", "inactive", "canceled", "unknown"]
    labels = {r["class"]: r["n"] for r in rows if r["grouping"] == "label"}
    assert labels["confirmed"] + labels["unlabeled"] == sum(r["n"] for r in rows if r["grouping"] == "outcome")
