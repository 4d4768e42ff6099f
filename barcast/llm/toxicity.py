"""Toxic texts, learned from confirmed toxic examples and unlabelled text.

Only some toxic texts are ever confirmed, and unlabelled text holds others, so it can't
serve as the harmless class. The risk of a classifier is instead estimated from both
samples and the share of toxic texts (the class prior): the harmless part of the risk is
what unlabelled text shows less what toxic text accounts for, and it is kept from turning
negative, which would reward overfitting. The classifier is linear over the presence of
words that toxic examples hold more often than unlabelled text does.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barcast.functions.joins import sized_broadcast
from barcast.llm.staging import checkpointed
from barcast.llm.text_arrays import LETTERS, split_words, text_slices


# Beginnings of words, in bytes, that count beside whole words: they find other forms of a word.
STEMS = (4, 6, 8)


def _words(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Text number and hash of each lower-case word and of each beginning of a longer one."""
    words = split_words(column, LETTERS)
    text, hashes = [words.text_of()], [words.hashes()]
    for size in STEMS:
        longer = words.ends - words.starts > size
        text.append(text[0][longer])
        hashes.append(words.hashes(np.minimum(words.starts + size, words.ends))[longer] ^ np.uint64(size))
    return np.concatenate(text), np.concatenate(hashes).view(np.int64)


def _distinct(text: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted pairs of text number and value, each once."""
    order = np.lexsort((values, text))
    text, values = text[order], values[order]
    new = np.ones(len(text), bool)
    new[1:] = (np.diff(text) != 0) | (values[1:] != values[:-1])
    return text[new], values[new]


def word_sets(docs: DataFrame, keep: str, text_col: str = "text") -> DataFrame:
    """Column ``keep`` and ``words``, the hashes of the distinct words and stems of each text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                text, hashes = _distinct(*_words(part.column("text")))
                offsets = np.searchsorted(text, np.arange(part.num_rows + 1)).astype(np.int32)
                sets = pa.ListArray.from_arrays(pa.array(offsets), pa.array(hashes))
                yield pa.RecordBatch.from_arrays([part.column(keep), sets], [keep, "words"])

    kind = docs.schema[keep].dataType.simpleString()
    return docs.select(keep, F.col(text_col).alias("text")).mapInArrow(run, f"{keep} {kind}, words array<bigint>")


@dataclass
class WordModel:
    """Logistic model over the presence of words, given by their sorted hashes."""

    words: np.ndarray
    weights: np.ndarray
    intercept: float

    def score(self, column: pa.Array) -> np.ndarray:
        """Chance of each text to be toxic, from 0 to 1."""
        text, hashes = _words(column)
        at = np.searchsorted(self.words, hashes)
        known = np.flatnonzero((np.append(self.words, 0)[at] == hashes) & (at < len(self.words)))
        text, at = _distinct(text[known], at[known])
        total = np.bincount(text, self.weights[at], minlength=len(column)) + self.intercept
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


@dataclass
class Presence:
    """Which of ``texts`` texts has which words: pairs of text and word number, each once."""

    text: np.ndarray
    word: np.ndarray
    texts: int

    def totals(self, weights: np.ndarray) -> np.ndarray:
        """Sum of the weights of each text's words, and the last weight, which every text has."""
        return np.bincount(self.text, weights[self.word], minlength=self.texts) + weights[-1]

    def means(self, values: np.ndarray, words: int) -> np.ndarray:
        """Sum of the values of each word's texts, and that of all texts, over the number of texts."""
        sums = np.bincount(self.word, values[self.text], minlength=words)
        return np.append(sums, values.sum()) / self.texts


def fit_non_negative(
    toxic: Presence,
    unlabelled: Presence,
    words: int,
    prior: float,
    steps: int = 1000,
    rate: float = 0.05,
    decay: float = 3e-4,
) -> tuple[np.ndarray, float]:
    """Weights of ``words`` words and intercept that minimise the non-negative risk with logistic loss.

    When the estimated harmless risk is negative, a step goes the other way on that part alone.
    """
    w = np.zeros(words + 1)
    w[-1] = np.log(prior / (1 - prior))
    mean, square = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, steps + 1):
        of_toxic, of_unlabelled = (np.clip(x.totals(w), -30, 30) for x in (toxic, unlabelled))
        p, q = 1 / (1 + np.exp(-of_toxic)), 1 / (1 + np.exp(-of_unlabelled))
        harmless = np.logaddexp(0, of_unlabelled).mean() - prior * np.logaddexp(0, of_toxic).mean()
        of_harmless = unlabelled.means(q, words) - prior * toxic.means(p, words)
        slope = -prior * toxic.means(1 - p, words) + of_harmless if harmless >= 0 else -of_harmless
        slope[:-1] += decay * w[:-1]
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        w -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return w[:-1], float(w[-1])


def fit(docs: DataFrame, labels: DataFrame, max_toxic: int = 4000, max_unlabelled: int = 12_000) -> WordModel:
    """The model learned from ``docs`` and ``labels`` (``doc_id``, ``toxic`` 0 or 1).

    Copies of a text count as one, toxic if most of their labels say so. About ``max_toxic``
    confirmed toxic texts and ``max_unlabelled`` of all texts are used, picked by their hash.
    The other labels only give the class prior. Every word of two or more toxic texts with a
    clear excess there becomes an input. Without a toxic label every text gets the score 0.001.
    """
    place = F.xxhash64("text").alias("place")
    known = labels.where("doc_id is not null and toxic is not null").select("doc_id", "toxic")
    known = docs.select("doc_id", place).join(sized_broadcast(known), "doc_id").groupBy("place")
    known = checkpointed(known.agg((F.avg("toxic") >= 0.5).alias("toxic")))
    n, n_toxic = known.agg(F.count("*"), F.count_if("toxic")).first()
    nothing = WordModel(np.empty(0, np.int64), np.empty(0), float(np.log(0.001 / 0.999)))
    if not n_toxic:
        return nothing
    prior = n_toxic / n
    toxic = known.where("toxic").where(F.pmod("place", F.lit(max(1, round(n_toxic / max_toxic)))) == 0)
    every = max(1, round(docs.select(F.approx_count_distinct(place)).first()[0] / max_unlabelled))
    marked = docs.select("text", place).join(sized_broadcast(toxic), "place", "left")
    marked = marked.withColumns({"t": F.col("toxic").isNotNull(), "u": F.pmod("place", F.lit(every)) == 0})
    sample = marked.where("t or u").dropDuplicates(["place"]).withColumn("samples", F.struct("place", "t", "u"))
    sets = checkpointed(word_sets(sample, "samples"))
    n_toxic, n_all = sets.agg(F.count_if("samples.t"), F.count_if("samples.u")).first()
    if not n_toxic or not n_all:
        return nothing

    pairs = sets.select("samples.*", F.explode("words").alias("word"))
    found = pairs.groupBy("word").agg(F.count_if("t").alias("a"), F.count_if("u").alias("b")).where("a >= 2")
    usual = (F.col("b") + 1) / (n_all + 2)
    excess = (F.col("a") / n_toxic - usual) / F.sqrt(usual * (1 - usual) / n_toxic)
    # Only words that mostly stand in toxic texts, as far as prior and unlabelled texts tell.
    clear = (excess > 5) & (prior * F.col("a") / n_toxic > 0.5 * usual)
    rows = pairs.join(F.broadcast(found.where(clear).select("word")), "word").toArrow()
    if not rows.num_rows:
        return nothing
    words, word = np.unique(rows["word"].to_numpy(), return_inverse=True)

    def presence(sample: str, texts: int) -> Presence:
        own = rows[sample].to_numpy()
        return Presence(np.unique(rows["place"].to_numpy()[own], return_inverse=True)[1], word[own], texts)

    inputs = presence("t", n_toxic), presence("u", n_all)
    # The fewer toxic texts, the less a word's weight can be trusted.
    decay = max(3e-4, 0.05 / n_toxic)
    return WordModel(words, *fit_non_negative(*inputs, len(words), min(prior, 0.999), decay=decay))


def with_toxicity(docs: DataFrame, model: WordModel, keep: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Column ``keep`` of every row of ``docs`` and ``score``; null and empty texts have no words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                scores = pa.array(model.score(part.column("text")))
                yield pa.RecordBatch.from_arrays([part.column(keep), scores], [keep, "score"])

    kind = docs.schema[keep].dataType.simpleString()
    return docs.select(keep, F.col(text_col).alias("text")).mapInArrow(run, f"{keep} {kind}, score double")
