"""All stages in a row over the smallest tables."""

import corpus_pipeline
from leadlens.llm.decontaminate import mark_contamination
from leadlens.sources.tables import read_table


def test_pipeline_keeps_clean_documents(spark, small):
    out = corpus_pipeline.run(spark, small)
    docs = read_table(spark, small, "documents")
    assert set(docs.columns) < set(out.columns)
    kept = {r.doc_id for r in out.select("doc_id").collect()}
    assert 0.3 * docs.count() < len(kept) < docs.count()
    marked = mark_contamination(docs, read_table(spark, small, "benchmark")).where("n_hit > 0")
    assert not kept & {r.doc_id for r in marked.select("doc_id").collect()}


def test_stages_take_empty_tables(spark, small):
    docs = read_table(spark, small, "documents").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, small).count() == 0
