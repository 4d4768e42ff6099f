"""Corpus operators on texts without words, clashing columns and benchmark texts of a word or two."""

from __future__ import annotations

import random

import corpus_pipeline
from pyspark.sql import functions as F

from barcast.llm import quality_rules, rule_ensemble, secret_scan

WORDS = "river stone light garden window paper morning silver table cloud".split()


def prose(rng, n):
    return " ".join(rng.choice(WORDS) + rng.choice(["", "s", "ed", "ing"]) for _ in range(n))


def labelled_documents(spark):
    """Enough labels to prove cutoffs: every tenth document is bad, and holds many symbols."""
    rng = random.Random(2)
    texts = [prose(rng, 60).replace(" ", " # " if k % 10 == 0 else " ") for k in range(2000)]
    docs = [(k, t, "en") for k, t in enumerate(texts)] + [(5000, None, "en"), (5001, "", "en"), (5002, " \n", "en")]
    labels = [(k, int(k % 10 != 0)) for k in range(2000)] + [(5000, 0), (5001, None), (5002, 1)]
    return (
        spark.createDataFrame(docs, "doc_id long, text string, lang string"),
        spark.createDataFrame(labels, "doc_id long, quality int"),
    )


def test_rules_judge_texts_without_words(spark):
    docs, labels = labelled_documents(spark)
    rows = {r["doc_id"]: r for r in quality_rules.apply_rules(docs, labels).collect()}
    assert len(rows) == docs.count()
    assert all(rows[k]["failed_rules"] for k in range(0, 2000, 10))  # the labels do give cutoffs
    for k in (5000, 5001, 5002):
        assert rows[k]["base_failed"] and not rows[k]["kept"] and rows[k]["failed_rules"] == []


def test_score_ignores_columns_named_like_its_own(spark):
    docs, labels = labelled_documents(spark)
    good = labels.select("doc_id", F.col("quality").alias("good"))
    model = rule_ensemble.fit(docs.withColumn("good", F.lit("clash")).withColumn("words", F.lit(0)), good)
    found = rule_ensemble.with_statistics(docs, ("doc_id",)).select("doc_id", model.score().alias("score"))
    scores = {r["doc_id"]: r["score"] for r in found.collect()}
    assert max(scores[k] for k in range(0, 2000, 10)) < min(scores[k] for k in range(1, 2000, 10))


def test_ordinary_names_are_no_secrets(spark):
    rng = random.Random(4)
    docs = spark.createDataFrame([(prose(rng, 200),) for _ in range(50)], "text string")
    model = secret_scan.train_model(docs)
    # Made up for the test, with words that the model was not trained on.
    words = "alpha bridge customer invoice payment shipping tracker vendor quarter budget travel museum".split()
    names = [mark.join(rng.sample(words, 4)) for mark in "/_-" for _ in range(300)]
    names += [n.upper() for n in names[300:400]] + ["=" * 40, "org/wiki/History_of_Germany", "src/main/java/com/example/App"]
    wrong = [n for n in names if secret_scan.secret_spans(f"see {n} there", model)]
    assert len(wrong) <= 0.01 * len(names)
    keys = ["".join(rng.choice(secret_scan.ALPHABET[:62]) for _ in range(rng.randint(16, 40))) for _ in range(500)]
    assert sum(bool(secret_scan.secret_spans(k, model)) for k in keys) >= 0.95 * len(keys)


def test_only_passages_of_ten_words_remove_a_document(spark, tmp_path):
    rng = random.Random(6)
    passage = prose(rng, 12)
    items = [("word", "the"), ("short", "one two three"), ("long", passage)]
    spark.createDataFrame(items, "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    texts = ["the one two three " + prose(rng, 30), f"{prose(rng, 20)} {passage} {prose(rng, 20)}", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    kept = corpus_pipeline.drop_benchmark_texts(spark, docs, str(tmp_path))
    assert sorted(r["doc_id"] for r in kept.collect()) == [0, 2]


def test_masking_leaves_missing_columns_missing(spark):
    docs = spark.createDataFrame([(1, 'token = "9fQ2xLw8ZrT5vKj3"')], "doc_id long, text string")  # made up for the test
    assert corpus_pipeline.mask_secrets(spark, docs, "").columns == ["doc_id", "text"]
