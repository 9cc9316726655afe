"""Churn accounts on hand-made rows, and the report's keys."""

from leadlens.operators import churn
from leadlens.plans import churn_jobs


def test_report_names_every_account(spark, small):
    rows = churn_jobs.churn_report(spark, small).collect()
    assert {r.group for r in rows} == {"Paying", "Churned"}
    names = [r.company for r in rows]
    assert len(names) == len(set(names)) and names.count(None) <= 1
    assert all((r.segment is None) == (r.group == "Paying") for r in rows)


def test_paying_and_churned_accounts(spark):
    rows = [("a", 1, "paying"), ("b", 0, "canceled"), ("c", 0, "inactive"), ("d", 1, "canceled"), (None, 0, "canceled")]
    found = churn.paying_vs_churned(spark.createDataFrame(rows, "company string, converted int, outcome_class string"))
    assert {r.company: r.group for r in found.collect()} == {"a": "Paying", "b": "Churned", "d": "Paying", None: "Churned"}


def test_best_score_per_company(spark):
    scores = spark.createDataFrame([(1, "a", 40.0, "Weak ICP"), (1, "a", 80.0, "Strong ICP"), (1, None, 10.0, "Not ICP"), (1, "b", None, None)],
                                   "run_id long, company string, icp_score double, icp_tier string")
    accounts = spark.createDataFrame([("a",), (None,), ("b",), ("z",)], "company string")
    found = {r.company: (r.icp_v3_score, r.icp_v3_tier) for r in churn.attach_company_scores(accounts, scores).collect()}
    assert found == {"a": (80.0, "Strong ICP"), None: (10.0, "Not ICP"), "b": (None, None), "z": (None, None)}


def test_accounts_are_worked_out_once(spark):
    seen = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            seen.add(len(batch))
            yield batch

    rows = [(f"c{i}", "Churned" if i % 2 else "Paying", i % 5, float(i % 7) * 100) for i in range(30)]
    accounts = spark.createDataFrame(rows, "company string, group string, seniority_score int, company_size double")
    assert churn_jobs._churn_z(accounts.mapInPandas(count, accounts.schema)).select("company", "z").distinct().count() == 30
    assert seen.value == 30
