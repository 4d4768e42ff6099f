"""From raw documents to a training corpus, in five stages.

Quality rules drop poor texts, one document of each group of near duplicates stays,
documents that contain benchmark passages go, secrets are masked, and the rest is drawn
to target weights. Each stage takes ``(spark, docs, data_dir)`` and returns the documents
that go on, with the columns of ``docs``; the last adds the epoch of each draw. Rows that
are equal in id and text are one document, of which the second stage keeps one row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barcast.llm import jobs, phrase_index, quality_rules, secret_scan, simhash
from barcast.llm.staging import stored

PASSAGE_WORDS = 10


def _key() -> Column:
    """Identifies a row even if its id is null or taken by another text."""
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash"))


def _without(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """``docs`` without the rows whose key is in the only column, ``key``, of ``keys``."""
    return docs.join(keys, _key() == keys["key"], "left_anti")


def _once(docs: DataFrame) -> DataFrame:
    """One row of ``docs`` for each key; only rows whose key is repeated are moved."""
    keys = docs.groupBy(_key().alias("key")).count().where("count > 1").select("key")
    repeated = docs.join(keys, _key() == keys["key"], "left_semi")
    single = repeated.withColumn("_key", _key()).dropDuplicates(["_key"]).drop("_key")
    return _without(docs, keys).unionByName(single)


def keep_good_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    judged = quality_rules.apply_rules(docs.withColumn("key", _key()), labels, keep=("doc_id", "key"))
    return _without(docs, judged.where("not kept").select("key"))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates, in one row."""
    groups = simhash.near_duplicates(docs.select(_key().alias("key"), "text"), shingle=4, max_bits=4, id_col="key")
    return _without(_once(docs), groups.where("id != component_id").select(F.col("id").alias("key")))


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that contain no passage of ten words of a benchmark text.

    Shorter benchmark texts are everyday phrases, and documents that hold them stay.
    """
    items = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    items = items.where(F.regexp_count("text", F.lit(phrase_index.WORD)) >= PASSAGE_WORDS)
    docs_by_key = docs.select(_key().alias("key"), "text")
    found = phrase_index.contamination(docs_by_key, items, PASSAGE_WORDS, id_col="key")
    return _without(docs, found.where("n_hit > 0").select(F.col("id").alias("key")))


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with secrets in their texts masked and ``n_chars``, if there, counted anew."""
    masked = secret_scan.without_secrets(docs, secret_scan.train_model(docs))
    return masked.withColumn("n_chars", F.length("text").cast("bigint")) if "n_chars" in docs.columns else masked


def draw_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents drawn to the target weights of domains, languages and sources."""
    return jobs.weighted_draw(docs)


STAGES = [
    ("quality rules", keep_good_texts),
    ("near duplicates", keep_one_of_near_duplicates),
    ("benchmark texts", drop_benchmark_texts),
    ("secrets", mask_secrets),
    ("mixing", draw_to_weights),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training corpus from ``documents``; each stage is written before the next reads it."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir))
    return docs
