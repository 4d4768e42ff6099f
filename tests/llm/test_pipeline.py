"""The corpus pipeline on the sample with nulls and repeated rows, and on no documents."""

from __future__ import annotations

import corpus_pipeline
from barcast.llm.staging import stored


def test_stages_keep_their_columns_and_pass_rows_on(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES:
        out = stored(stage(spark, docs, odd_dir))
        added = ["epoch"] if name == "mixing" else []
        assert out.columns == docs.columns + added
        assert 0 < out.count() <= docs.count()
        docs = out


def test_no_documents_give_none(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet").where("doc_id < 0")
    for _, stage in corpus_pipeline.STAGES:
        docs = stored(stage(spark, docs, odd_dir))
        assert docs.count() == 0


def test_a_document_delivered_twice_stays_once(spark, odd_dir):
    rows = [(1, "river stone light garden window"), (1, "river stone light garden window"), (None, None), (None, None)]
    rows += [(2, "paper morning silver table cloud"), (1, "another text that took the same id")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, docs, odd_dir).collect()
    assert sorted(map(tuple, kept), key=str) == sorted(set(rows), key=str)
