"""The corpus pipeline end to end."""

import corpus_pipeline
from feedconform.llm.staging import documents


def test_stages_keep_columns_and_pack_what_is_left(spark, small_dir):
    docs = documents(spark, small_dir)
    columns, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.staged(stage(spark, docs, small_dir), "test")
        assert docs.columns == columns
        assert 0 < docs.count() == docs.select("doc_id").distinct().count() <= before
        before = docs.count()
    name, pack = corpus_pipeline.STAGES[-1]
    assert pack(spark, docs, small_dir).select("doc_id").distinct().count() == before
