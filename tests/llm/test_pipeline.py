"""The corpus pipeline from documents to token ids."""

from __future__ import annotations

import corpus_pipeline

from .documents import documents, words


def test_stages_hand_on_the_columns_and_drop_copies(spark, scratch):
    text = words(80, 1)
    docs = documents(spark, [text, text, words(90, 2), "too short", None, f"{words(50, 3)} me@example.org"])
    docs.write.parquet(f"{scratch}/documents.parquet")
    ids = {r["doc_id"] for r in corpus_pipeline.run(spark, scratch).collect()}
    assert ids <= {0, 2, 5} and ids
    kept = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, scratch)
        assert kept.columns == docs.columns
