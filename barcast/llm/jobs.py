"""The corpus operators applied to the tables of a data folder.

Every job takes ``(spark, data_dir)``, reads the whole table and returns one row per
document (or chosen document), with texts and spans reduced to counts and digests.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barcast.llm import (
    chat_format,
    language_id,
    mixing,
    personal_data,
    phrase_index,
    quality_rules,
    rule_ensemble,
    secret_scan,
    simhash,
    token_alignment,
    token_counts,
    toxicity,
    turn_repair,
)
from barcast.llm.staging import checkpointed, stored

MIX_WEIGHTS = {"domain": {"long": 2.0, "short": 1.0}, "lang": {"en": 3.0}}
MIX_SHARE = 0.5


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _joined_digest(strings: str | Column) -> Column:
    """SHA-256 of an array of strings, joined by commas."""
    return F.sha2(F.array_join(strings, ",").cast("binary"), 256)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark texts found in documents, to keep test questions out of training data."""
    found = phrase_index.contamination(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
    return found.select(
        F.col("id").alias("doc_id"),
        "n_words",
        "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        _joined_digest("items").alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        F.size("near_items").cast("bigint").alias("n_near_items"),
    )


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality statistics of each document and whether the rules keep it."""
    judged = quality_rules.apply_rules(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))
    return judged.withColumn("failed_rules", F.array_join("failed_rules", ","))


def mixed_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents drawn for a corpus that favours long and English texts, with their epochs."""
    docs = _table(spark, data_dir, "documents")
    return weighted_draw(docs).select("doc_id", "lang", "source", "epoch")


def weighted_draw(docs: DataFrame) -> DataFrame:
    """The draw behind :func:`mixed_corpus`, with all columns of ``docs``."""
    levels = {"domain": mixing.length_class("text"), "lang": F.col("lang"), "source": F.col("source")}
    words = F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+"))
    return mixing.draw(docs, levels, words, MIX_WEIGHTS, MIX_SHARE)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of each document and the group of near duplicates that it belongs to."""
    groups = simhash.near_duplicates(_table(spark, data_dir, "documents"), shingle=4, max_bits=4)
    return groups.select(F.col("id").alias("doc_id"), simhash.as_hex("fingerprint").alias("fingerprint"), "component_id")


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places of secrets in each document, by patterns and by the random-string model."""
    docs = _table(spark, data_dir, "documents")
    found = secret_scan.with_secret_spans(docs.select("doc_id", "text"), secret_scan.train_model(docs))

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("bigint")

    patterns = secret_scan.span_list("secrets", secret_scan.KINDS[:3])
    return found.select(
        "doc_id",
        *[count(kind).alias(f"n_{kind}") for kind in secret_scan.KINDS[:3]],
        F.sha2(patterns.cast("binary"), 256).alias("base_sha256"),
        secret_scan.span_list("secrets").alias("spans"),
    )


def personal_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places of personal data in each document, by patterns and by a field trained on made-up examples."""
    model = personal_data.train(personal_data.made_up_examples())
    found = personal_data.with_personal_spans(_table(spark, data_dir, "documents"), model)
    by_pattern = F.filter("personal", lambda s: s["by_pattern"])

    def count(kind: str) -> Column:
        return F.size(F.filter(by_pattern, lambda s: s["kind"] == kind)).cast("bigint")

    return found.select(
        "doc_id",
        *[count(kind).alias(f"n_{kind}") for kind in personal_data.KINDS],
        F.sha2(personal_data.span_list(by_pattern).cast("binary"), 256).alias("base_sha256"),
        personal_data.span_list(F.col("personal")).alias("spans"),
    )


def _remainder(column: str, parts: int) -> Column:
    """Fold of an id: CRC-32 of its text, modulo ``parts``."""
    return F.pmod(F.crc32(F.col(column).cast("string").cast("binary")), F.lit(parts))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chance of each document to be good text, by rules learned from four fifths of the labels."""
    docs, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    learned = labels.where(_remainder("doc_id", 5) != 0).select("doc_id", F.col("quality").alias("good"))
    score = rule_ensemble.fit(docs, learned).score()
    found = rule_ensemble.with_statistics(docs, ("doc_id",))
    return _scored(found.select("doc_id", score.alias("score")), 0.3)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chance of each document to be toxic, learned from four fifths of documents and labels."""
    docs, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    learned = toxicity.fit(*(t.where(_remainder("doc_id", 5) != 0) for t in (docs, labels)))
    return _scored(toxicity.with_toxicity(docs, learned), 0.5)


def _scored(scores: DataFrame, threshold: float) -> DataFrame:
    held_out = (_remainder("doc_id", 5) == 0).alias("held_out")
    return scores.select("doc_id", held_out, "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of each document, learned from three quarters of the labelled ones."""
    docs = _table(spark, data_dir, "documents")
    held_out = _remainder("doc_id", 4) == 2
    found = language_id.with_language(docs.select("doc_id", "text"), language_id.train(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def token_totals(spark: SparkSession, data_dir: str, model_file: str | None = None) -> DataFrame:
    """Tokens of each document, with the vocabulary ``model_file`` or that of ``TOKENIZER_DIR``."""
    path = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    return token_counts.with_token_counts(docs, token_counts.UnigramVocabulary.load(path)).drop("text")


def aligned_tokenizers(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """How the tokens of two tokenizers line up in each document, and how usual each match is.

    ``folder``, or else ``TOKENIZER_DIR``, holds the vocabulary files.
    """
    folder = folder or os.environ["TOKENIZER_DIR"]
    names = ("byte_bpe_50k.tiktoken", "piece_bpe_32k.model")
    files = token_alignment.TokenizerFiles.read(*[os.path.join(folder, n) for n in names])
    found = token_alignment.aligned_tokens(_table(spark, data_dir, "documents"), files)
    digest = F.when(F.col("n_groups") == 0, "").otherwise(F.sha2(F.col("groups").cast("binary"), 256))
    found = stored(found.withColumn("groups_sha256", digest).drop("groups"))
    counted = token_alignment.with_link_counts(found, checkpointed(token_alignment.link_counts(found)))
    return counted.select(
        F.col("id").alias("doc_id"), "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"
    )


def conversation_digests(turns: DataFrame) -> DataFrame:
    """What is read back from each formatted conversation, to compare with its source.

    ``turns_sha256`` is over role, line feed, text and line feed of each turn, and
    ``loss_sha256`` over the text under the loss mask.
    """
    found = chat_format.format_conversations(turns).withColumn("turns", chat_format.read_turns(F.col("formatted")))
    whole = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    found = found.withColumn("loss", chat_format.loss_text())
    return found.select(
        "conv_id",
        F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(whole.cast("binary"), 256).alias("turns_sha256"),
        F.length("loss").cast("bigint").alias("loss_chars"),
        F.sha2(F.col("loss").cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"),
    )


def repair_digests(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Faults, cheapest repair and repaired text of each row of ``conversations`` (``conv_id``).

    A conversation without ``turns`` has no faults and an empty repair. ``repaired_sha256`` is over
    ``role:text`` of the repaired turns, joined by line feeds.
    """
    plans, repaired = turn_repair.repair(turns)
    line = F.struct("place", F.concat_ws(":", "role", "text").alias("line"))
    texts = repaired.groupBy("conv_id").agg(F.array_sort(F.collect_list(line)).alias("lines"))
    whole = F.array_join(F.transform("lines", lambda x: x["line"]), "\n")
    digests = texts.select(F.struct("conv_id").alias("key"), F.sha2(whole.cast("binary"), 256).alias("sha"))
    plans = plans.withColumn("key", F.struct("conv_id")).drop("conv_id", "edits")
    found = conversations.select("conv_id", F.struct("conv_id").alias("key"))
    found = found.join(plans, "key", "left").join(digests, "key", "left")
    counts = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    return found.select(
        "conv_id",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in counts],
        F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("sha", F.sha2(F.lit("").cast("binary"), 256)).alias("repaired_sha256"),
    )
