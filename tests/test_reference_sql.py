"""Landed-score queries against their DuckDB statements over the same tables."""

import os

import duckdb
import pytest

from leadlens.plans import score_jobs
from leadlens.plans.reference_sql import REFERENCE_SQL

JOBS = {"sales_focus": score_jobs.sales_focus, "score_summary": score_jobs.score_summary,
        "brier_score": score_jobs.brier_score, "confusion_f1": score_jobs.confusion_f1,
        "roc_auc": score_jobs.roc_auc}


def rows_of(records, columns):
    out = []
    for r in records:
        out.append(tuple(round(v, 9) if isinstance(v, float) else v for v in (r[c] for c in columns)))
    return sorted(out, key=repr)


@pytest.mark.parametrize("name", sorted(JOBS))
def test_matches_duckdb(spark, data_dir, name):
    folder = os.path.join(data_dir, "sf0.01")
    con = duckdb.connect()
    con.execute(f"CREATE VIEW icp_scores AS SELECT * FROM read_parquet('{folder}/icp_scores.parquet')")
    want = con.execute(REFERENCE_SQL[name]).fetchdf()
    got = JOBS[name](spark, folder)
    cols = list(want.columns)
    assert sorted(cols) == sorted(got.columns)
    want_rows = rows_of([dict(zip(cols, t)) for t in want.itertuples(index=False, name=None)], cols)
    got_rows = rows_of([r.asDict() for r in got.collect()], cols)
    assert want_rows == got_rows
