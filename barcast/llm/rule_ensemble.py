"""Text quality from a sparse ensemble of rules.

Shallow trees are grown on statistics of labelled texts, and every path from a root to a
node below becomes a rule: a conjunction of limits on the statistics. A logistic model
with an L1 penalty then keeps the few rules that matter. The result is one Spark column
expression over the statistics, so scoring a corpus runs no model code.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barcast.functions.joins import sized_broadcast
from barcast.llm.staging import checkpointed
from barcast.llm.text_arrays import NOT_SPACE, flat_text, split_words, text_slices

# Shares of the bytes of a text, by ASCII class.
BYTE_CLASSES = {
    "upper": range(0x41, 0x5B),
    "digits": range(0x30, 0x3A),
    "symbols": b"#*$%&|<>@^_~=+\\/{}[]",
    "stops": b".,;:!?",
    "line_feeds": b"\n",
}
STATISTICS = (*BYTE_CLASSES, "words", "word_length", "distinct_words", "repeated_neighbours", "commonest_word")

# A rule is a set of limits: statistic number, whether the value is above the limit, limit.
Rule = frozenset[tuple[int, bool, float]]


def statistics(column: pa.Array) -> np.ndarray:
    """``STATISTICS`` of each text, a row each; all but the number of words are 0 for an empty text."""
    data, offsets = flat_text(column)
    words = split_words(column, NOT_SPACE)
    n, size = np.maximum(words.counts, 1), np.diff(offsets)
    out = np.zeros((len(column), len(STATISTICS)))
    for k, members in enumerate(BYTE_CLASSES.values()):
        table = np.zeros(256, np.uint8)
        table[list(members)] = 1
        out[:, k] = np.add.reduceat(table[data], offsets[:-1], dtype=np.int64) / size if len(data) else 0
    text, hashes = words.text_of(), words.hashes()
    order = np.lexsort((hashes, text))
    new = np.ones(len(order), bool)
    new[1:] = (np.diff(text[order]) != 0) | (hashes[order][1:] != hashes[order][:-1])
    at = np.flatnonzero(new)
    most = np.zeros(len(column), np.int64)
    np.maximum.at(most, text[order][at], np.diff(np.append(at, len(order))))
    again = np.flatnonzero((hashes[1:] == hashes[:-1]) & (text[1:] == text[:-1]))
    lengths = np.bincount(text, words.ends - words.starts, minlength=len(column))
    out[:, len(BYTE_CLASSES) :] = np.column_stack(
        [
            words.counts,
            lengths / n,
            np.bincount(text[order][at], minlength=len(column)) / n,
            np.bincount(text[again], minlength=len(column)) / n,
            most / n,
        ]
    )
    return out


def with_statistics(docs: DataFrame, keep: tuple[str, ...], text_col: str = "text") -> DataFrame:
    """Columns ``keep`` of ``docs`` and the statistics of each text; null is an empty text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                found = [pa.array(c) for c in statistics(part.column("text")).T]
                kept = [part.column(c) for c in keep]
                yield pa.RecordBatch.from_arrays([*kept, *found], [*keep, *STATISTICS])

    picked = docs.select(*keep, F.col(text_col).alias("text"))
    kinds = [f"`{c}` {picked.schema[c].dataType.simpleString()}" for c in keep]
    return picked.mapInArrow(run, ", ".join([*kinds, *[f"{c} double" for c in STATISTICS]]))


def tree_rules(forest: RandomForestClassifier) -> list[Rule]:
    """The distinct rules of all nodes below the roots, in a fixed order."""
    rules: set[Rule] = set()

    def walk(node: object, limits: dict[tuple[int, bool], float]) -> None:
        if limits:
            rules.add(frozenset((i, above, x) for (i, above), x in limits.items()))
        if node.subtreeDepth() > 0:
            split = node.split()
            i, x = split.featureIndex(), split.threshold()
            # A second limit on the same side is the tighter one.
            walk(node.leftChild(), limits | {(i, False): x})
            walk(node.rightChild(), limits | {(i, True): x})

    for tree in forest.trees:
        walk(tree._call_java("rootNode"), {})
    return sorted(rules, key=lambda r: (len(r), sorted(r)))


def rule_column(rule: Rule) -> Column:
    """Whether a row of statistics meets all limits of a rule."""
    met = F.lit(True)
    for i, above, limit in sorted(rule):
        met &= (F.col(STATISTICS[i]) > limit) if above else (F.col(STATISTICS[i]) <= limit)
    return met


@dataclass
class RuleEnsemble:
    """Weighted rules of a logistic model."""

    intercept: float
    rules: list[tuple[Rule, float]]

    def score(self) -> Column:
        """Chance of a good text, from 0 to 1, over columns named as the statistics."""
        total = F.lit(self.intercept)
        for rule, weight in self.rules:
            total += F.when(rule_column(rule), weight).otherwise(0.0)
        return 1 / (1 + F.exp(-total))


def fit(
    docs: DataFrame,
    labels: DataFrame,
    max_labels: int = 20_000,
    trees: int = 20,
    depth: int = 3,
    penalty: float = 0.001,
    seed: int = 1,
) -> RuleEnsemble:
    """The ensemble learned from ``labels`` (``doc_id``, ``good`` 0 or 1) of ``docs``.

    About ``max_labels`` labelled documents are used, picked by the hash of their id, and each
    counts, also one that repeats the text of another. Null labels are ignored. Without both classes the score is the share of good texts, or 0.5
    if there is no label.
    """
    known = labels.where("doc_id is not null and good is not null").select("doc_id", F.col("good").cast("double"))
    share = max(1, round(known.count() / max_labels))
    some = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(share)) == 0)
    rows = docs.select("doc_id", "text").join(sized_broadcast(some), "doc_id")
    rows = checkpointed(with_statistics(rows, ("good",)).repartition(8))
    n, good = rows.agg(F.count("*"), F.sum("good")).first()
    if not n or good in (0, n):
        chance = min(max(good / n, 0.001), 0.999) if n else 0.5
        return RuleEnsemble(float(np.log(chance / (1 - chance))), [])
    forest = RandomForestClassifier(labelCol="good", numTrees=trees, maxDepth=depth, seed=seed, minInstancesPerNode=5)
    rules = tree_rules(forest.fit(rows.select("good", array_to_vector(F.array(*STATISTICS)).alias("features"))))
    if not rules:
        return RuleEnsemble(float(np.log(good / (n - good))), [])
    met = array_to_vector(F.array(*[rule_column(r).cast("double") for r in rules]))
    lasso = LogisticRegression(labelCol="good", elasticNetParam=1.0, regParam=penalty, standardization=False)
    model = lasso.fit(rows.select("good", met.alias("features")))
    weights = model.coefficients.toArray().tolist()
    return RuleEnsemble(model.intercept, [(r, w) for r, w in zip(rules, weights, strict=True) if w])
