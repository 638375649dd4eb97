"""The corpus pipeline end to end, and its stages on odd rows."""

from __future__ import annotations

import corpus_pipeline
from tidewater.llm import bpe, jobs


def test_the_pipeline_keeps_and_encodes_clean_documents(spark, corpus, tokenizer_json):
    docs = jobs.table(spark, corpus, "documents")
    rows = corpus_pipeline.run(spark, corpus).collect()
    texts = {r.doc_id: r.text for r in docs.collect()}
    encode = bpe.encoder(tokenizer_json).encode
    assert 0.5 * len(texts) < len(rows) < len(texts)
    assert all(bpe.pack(r.ids) == encode(texts[r.doc_id]) for r in rows)


def test_every_stage_takes_odd_rows_and_none(spark, corpus, odd_docs, no_docs):
    for docs in (odd_docs, no_docs):
        for name, function in corpus_pipeline.STAGES:
            kept = function(spark, docs, corpus)
            assert kept.count() <= docs.count()
            assert name == "BPE encoding" or kept.columns == docs.columns
