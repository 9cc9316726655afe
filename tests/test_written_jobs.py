"""Jobs that write their tables: everything they name reads back."""

from dataclasses import replace

from pyspark.sql import functions as F

from leadlens.models import learners as L
from leadlens.plans import churn_jobs, ingest, model_jobs


def read_all(spark, written):
    tables = {name: spark.read.parquet(path) for name, path in written.items() if name != "best_model"}
    assert all(t.count() for t in tables.values())
    return tables


def test_ensemble_tables(spark, small, tmp_path):
    out = read_all(spark, model_jobs.run_pu_scores(spark, small, str(tmp_path)))
    scores = out["scores"]
    assert scores.count() == ingest.consolidate_sheets(spark, small).count()
    paying = scores.where("outcome_class = 'paying'").agg(F.count("icp_v3_score"), F.avg("icp_v3_score"), F.min("icp_v3_score"), F.max("icp_v3_score")).first()
    summary = {r.group: r for r in out["summary"].collect()}
    assert set(summary) == {"paying", "churned"}
    assert [round(v, 6) for v in paying] == [round(summary["paying"][c], 6) for c in ("n", "mean_score", "min_score", "max_score")]
    assert out["importance"].count() == 12
    ranked = out["reengagement"].orderBy("rank").collect()
    assert [r["rank"] for r in ranked] == list(range(1, len(ranked) + 1))
    assert [r.icp_v3_score for r in ranked] == sorted((r.icp_v3_score for r in ranked), reverse=True)


def test_scorer_tables(spark, small, tmp_path, monkeypatch):
    # One quick model: this is about the tables. Leaderboards and customer segments have jobs of their own.
    def quick(data, names, version):
        learner = replace(L.learner(version, "logistic"), oversample=False, params={"C": 1.0, "maxIter": 5})
        model = L.fit_scorer(data.where("part = 'train'"), names, "label", learner)
        return {"logistic": model}, spark.createDataFrame([("logistic", True)], "model string, is_best boolean"), "logistic"

    monkeypatch.setattr(model_jobs, "_leaderboard", quick)
    monkeypatch.setattr(model_jobs, "customer_segments", lambda session, root: session.range(2))
    out = read_all(spark, model_jobs.run_scorer(spark, small, str(tmp_path), "v1"))
    assert set(out) == {"leaderboard", "scores", "attributions", "top_features", "outreach_list", "scorecard", "customer_segments"}
    wanted = out["scores"].where("icp_score >= 55 and outcome_class <> 'paying'")
    assert out["outreach_list"].count() == wanted.count() and out["leaderboard"].where("is_best").count() == 1


def test_churn_risk_tables(spark, small, tmp_path):
    out = read_all(spark, churn_jobs.run_churn_risk(spark, small, str(tmp_path)))
    risk = out["risk"].orderBy("risk_rank").collect()
    assert [r.risk_rank for r in risk] == list(range(1, len(risk) + 1)) and len({r.company for r in risk}) == len(risk)
    assert [r.churn_probability for r in risk] == sorted((r.churn_probability for r in risk), reverse=True)
    assert len(risk) == out["metrics"].first().negatives
