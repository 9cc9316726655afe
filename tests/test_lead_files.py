"""Lead tables handed over as CSV files."""

import pytest

from leadlens.operators.consolidate import LEAD_COLUMN_NAMES
from leadlens.plans.ingest import run_lead_files

COLUMNS = LEAD_COLUMN_NAMES[::-1]


def record(**fields):
    common = {"src_file": "f.csv", "sheet_origin": "inbound", "trial": "False", "nda": "true", "converted": "0"}
    return ",".join((common | fields).get(c, "") for c in COLUMNS)


def test_csv_files_with_bad_records(spark, tmp_path):
    # Made-up records: columns in reverse order, odd texts, and some that are damaged on purpose.
    good = [record(line_no="1", company='"Say ""hi"", Ltd"', job_title="  two  spaces "), record(line_no="2", company='"over\ntwo lines"', sale_stage_score="6.1"),
            record(line_no="3", trial="1", nda="TRUE", company="Zoë")]
    bad = [record(line_no="4").rsplit(",", 1)[0], record(line_no="5") + ",more", record(line_no="six"), record(line_no="7", trial="maybe"),
           record(line_no="8", sale_stage_score="high")]
    folder = tmp_path / "in"
    folder.mkdir()
    for name, part in (("a.csv", [good[0], *bad, good[1]]), ("b.csv", [good[2]])):
        (folder / name).write_text("\n".join([",".join(COLUMNS), *part]) + "\n", encoding="utf-8")
    out = run_lead_files(spark, str(folder), str(tmp_path / "out"))
    leads = {r.line_no: r for r in spark.read.parquet(out["flat_leads"]).collect()}
    assert sorted(leads) == [1, 2, 3]
    assert (leads[1].company, leads[1].job_title, leads[1].trial, leads[1].nda, leads[1].region) == ('Say "hi", Ltd', "  two  spaces ", 0, 1, None)
    assert (leads[2].company, leads[2].sale_stage_score, leads[3].trial, leads[3].nda, leads[3].company) == ("over\ntwo lines", 6.1, 1, 1, "Zoë")
    assert sorted(r.record for r in spark.read.parquet(out["bad_records"]).collect()) == sorted(bad)


def test_missing_column(spark, tmp_path):
    (tmp_path / "a.csv").write_text("src_file,line_no\nf,1\n")
    with pytest.raises(ValueError, match="missing expected columns"):
        run_lead_files(spark, str(tmp_path), str(tmp_path / "out"))
