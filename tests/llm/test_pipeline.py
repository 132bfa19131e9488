"""The corpus pipeline end to end."""

import hashlib

import corpus_pipeline
from stockpulse.llm import jobs


def test_stages_keep_the_columns_and_their_decisions_hold(spark, small_dir):
    docs = jobs.documents(spark, small_dir)
    before = docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, small_dir)
        assert out.columns == docs.columns, name
    rows = corpus_pipeline.run(spark, small_dir).collect()
    assert 0 < len(rows) < 2 * before
    assert all(r.n_tokens == len(r.ids) for r in rows)
    texts = {r.doc_id: hashlib.sha256((r.text or "").encode()).hexdigest() for r in docs.collect()}
    assert all(r.decoded_sha256 == texts[r.doc_id] for r in rows)
