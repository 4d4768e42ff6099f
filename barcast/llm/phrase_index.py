"""Positional inverted index over a corpus, and phrase search in it.

The index is split by document: each row is a *segment* that holds the postings of some
thousand documents, so building and searching it needs no shuffle and a very common word
makes no task larger than another. Within a segment, every term has the sorted list of
its word positions. A phrase is found from its rarest term there: the postings of that
term, moved back by its place in the phrase, are the candidate starts, and each further
term, from rare to common, keeps those that its own postings confirm.

Benchmark decontamination searches the index for all windows of the benchmark texts.
Benchmark texts are taken in blocks of bounded size; each block is sent to all segments.

Terms are compared by 64-bit hashes.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from barcast.llm.staging import checkpointed
from barcast.llm.text_arrays import ALPHANUMERIC, split_words, text_slices

WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"  # letters and digits, in either case
SEGMENT_BYTES = 4 << 20  # text in one segment; a longer document has its own
BLOCK_CHARS = 2_000_000  # benchmark text searched for at once
CANDIDATES = 1 << 20  # places checked at once for some windows; a single one has at most a segment's words


def build_index(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Segments of the positional index of all texts, one row each.

    Columns: ``segment``; ``ids`` and ``n_words`` of its documents and ``first``, the position
    of each one's first word; ``terms``, sorted; ``positions``, those of ``terms[k]`` from ``offsets[k]``
    to ``offsets[k + 1]``. A null text has no words.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text", SEGMENT_BYTES):
                words = split_words(part.column("text"), ALPHANUMERIC)
                hashes = words.hashes().view(np.int64)
                positions = np.argsort(hashes, kind="stable")
                terms, offsets = np.unique(hashes[positions], return_index=True)
                whole = {
                    "segment": pa.array([uuid.uuid4().hex]),
                    "ids": _one_list(part.column("id")),
                    "n_words": _one_list(pa.array(words.counts.astype(np.int32))),
                    "first": _one_list(pa.array(words.first.astype(np.int32))),
                    "terms": _one_list(pa.array(terms)),
                    "offsets": _one_list(pa.array(np.append(offsets, len(hashes)).astype(np.int32))),
                    "positions": _one_list(pa.array(positions.astype(np.int32))),
                }
                yield pa.RecordBatch.from_pydict(whole)

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        run,
        f"segment string, ids array<{kind}>, n_words array<int>, first array<int>, terms array<bigint>, "
        "offsets array<int>, positions array<int>",
    )


def _one_list(values: pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)


@dataclass
class Phrases:
    """Different windows of phrase texts: ``terms[w, k]`` for k below ``length[w]``.

    Window w stands in the items ``items[k]`` for k in ``item[first[w]:first[w + 1]]``.
    """

    items: list[str]
    terms: np.ndarray
    length: np.ndarray
    item: np.ndarray
    first: np.ndarray

    @classmethod
    def windows(cls, items: list[str], texts: list[str | None], size: int) -> Phrases:
        """All windows of ``size`` words; a shorter text is one window, an empty one none."""
        words = split_words(pa.array(texts, pa.string()), ALPHANUMERIC)
        hashes = np.append(words.hashes().view(np.int64), np.zeros(size, np.int64))
        n = words.counts
        windows = np.where(n >= size, n - size + 1, np.minimum(n, 1))
        item = np.repeat(np.arange(len(n)), windows)
        start = np.repeat(words.first[:-1] - np.cumsum(windows) + windows, windows) + np.arange(windows.sum())
        length = np.minimum(n, size)[item]
        terms = np.where(np.arange(size) < length[:, None], hashes[start[:, None] + np.arange(size)], 0)
        different, window = np.unique(np.column_stack([length, terms]), axis=0, return_inverse=True)
        held = np.unique(window.ravel() * max(1, len(items)) + item)
        first = np.searchsorted(held, np.arange(len(different) + 1) * len(items))
        return cls(items, different[:, 1:], different[:, 0], held % max(1, len(items)), first)


def _joined_spans(keys: list[np.ndarray], start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, ...]:
    """Spans in which those that overlap or adjoin and have equal ``keys`` are one: keys, start, end."""
    order = np.lexsort((start, *reversed(keys)))
    keys, start, end = [k[order] for k in keys], start[order], end[order]
    new = np.ones(len(start), bool)
    new[1:] = np.any([k[1:] != k[:-1] for k in keys], axis=0)
    reach = np.maximum.accumulate(np.cumsum(new) << 32 | end) & 0xFFFFFFFF
    new[1:] |= start[1:] > reach[:-1]
    at = np.flatnonzero(new)
    return *(k[at] for k in keys), start[at], reach[np.append(at, len(start))[1:] - 1]


@dataclass
class Segment:
    """One segment of the index, ready for searches."""

    first: np.ndarray
    terms: np.ndarray
    offsets: np.ndarray
    positions: np.ndarray

    def __post_init__(self) -> None:
        self.offsets = self.offsets.astype(np.int64)
        self.postings = np.repeat(np.arange(len(self.terms)), np.diff(self.offsets)) << 32 | self.positions

    def has(self, term: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Whether each term has a posting at a position from ``low`` to ``high``."""
        at = np.searchsorted(self.postings, term << 32 | np.maximum(low, 0))
        return (at < len(self.postings)) & (np.append(self.postings, 0)[at] <= (term << 32 | np.maximum(high, 0)))

    def find(self, phrases: Phrases, slack: int) -> tuple[np.ndarray, ...]:
        """Item, document, exactness, start and end of the matches; those that overlap or adjoin are one.

        A match has every word of a window within ``slack`` places of where the phrase,
        laid on an occurrence of its rarest word, would put it; an exact one, at that place.
        """
        used = np.arange(phrases.terms.shape[1]) < phrases.length[:, None]
        term = np.minimum(np.searchsorted(self.terms, phrases.terms), max(0, len(self.terms) - 1))
        known = self.terms[term] == phrases.terms if len(self.terms) else np.zeros_like(used)
        window = np.flatnonzero((known | ~used).all(axis=1))
        if not len(window):
            return (np.empty(0, np.int64),) * 2 + (np.empty(0, bool),) + (np.empty(0, np.int64),) * 2
        term, used = term[window], used[window]
        count = np.where(used, np.diff(self.offsets)[term], np.iinfo(np.int64).max)
        # Windows of frequent words have many candidates: they are checked in parts, each joined at once.
        part = np.cumsum(count.min(axis=1)) // CANDIDATES
        spans = [
            self._spans(phrases, window[k], term[k], used[k], count[k], slack)
            for k in np.split(np.arange(len(window)), np.flatnonzero(np.diff(part)) + 1)
        ]
        window, doc, exact, start, end = (np.concatenate(x) for x in zip(*spans, strict=True))
        n = np.diff(phrases.first)[window]
        row = np.repeat(np.arange(len(window)), n)
        item = phrases.item[np.repeat(phrases.first[window] - np.cumsum(n) + n, n) + np.arange(n.sum())]
        return _joined_spans([item, doc[row], exact[row]], start[row], end[row])

    def _spans(
        self, phrases: Phrases, window: np.ndarray, term: np.ndarray, used: np.ndarray, count: np.ndarray, slack: int
    ) -> tuple[np.ndarray, ...]:
        """Window, document, exactness, start and end of the matches of some windows."""
        place = np.argsort(count, axis=1, kind="stable")  # rarest word first
        rows = np.arange(len(window))
        rarest, n = term[rows, place[:, 0]], count[rows, place[:, 0]]
        row = np.repeat(rows, n)
        posting = np.repeat(self.offsets[rarest] - np.cumsum(n) + n, n) + np.arange(n.sum())
        start = self.positions[posting].astype(np.int64) - place[row, 0]
        exact = np.ones(len(row), bool)
        for k in range(1, place.shape[1]):
            own, at = term[row, place[row, k]], start + place[row, k]
            skip = ~used[row, place[row, k]]
            here = skip | (self.has(own, at, at) & (at >= 0))
            keep = here | self.has(own, at - slack, at + slack) if slack else here
            row, start, exact = row[keep], start[keep], (exact & here)[keep]
        end = start + phrases.length[window[row]]
        # The rarest word tells the document; an exact match lies in it whole, another is cut to it.
        doc = np.searchsorted(self.first, start + place[row, 0], side="right") - 1
        inside = (start >= self.first[doc]) & (end <= self.first[doc + 1])
        return _joined_spans([window[row][inside], doc[inside], exact[inside]], start[inside], end[inside])


def search(index: DataFrame, phrases: Phrases, slack: int = 0) -> DataFrame:
    """Matches of all phrase windows: ``segment``, ``doc`` (its place there), ``item``, ``start``, ``end``, ``exact``.

    Overlapping and adjoining matches of one item in one document are one row; word
    positions count from the start of the segment, ``end`` is exclusive.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                columns = [batch.column(c)[i].values for c in ("first", "terms", "offsets", "positions")]
                segment = Segment(*(c.to_numpy() for c in columns))
                item, doc, exact, start, end = segment.find(phrases, slack)
                yield pa.RecordBatch.from_pydict(
                    {
                        "segment": pa.array([batch.column("segment")[i].as_py()] * len(item), pa.string()),
                        "doc": pa.array(doc.astype(np.int32)),
                        "item": pa.array([phrases.items[k] for k in item], pa.string()),
                        "start": pa.array(start.astype(np.int32)),
                        "end": pa.array(end.astype(np.int32)),
                        "exact": pa.array(exact),
                    }
                )

    return index.select("segment", "first", "terms", "offsets", "positions").mapInArrow(
        run, "segment string, doc int, item string, start int, end int, exact boolean"
    )


def search_all(index: DataFrame, items: DataFrame, size: int, slack: int = 0) -> DataFrame:
    """Matches of the windows of all ``items`` (``item_id``, ``text``), searched in blocks."""
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = chars // BLOCK_CHARS + 1
    named = items.where("item_id is not null and text is not null").select(F.col("item_id").cast("string"), "text")
    found = None
    for k in range(blocks):
        rows = named.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k).collect()
        part = search(index, Phrases.windows([r[0] for r in rows], [r[1] for r in rows], size), slack)
        found = part if found is None else found.unionByName(part)
    return found


def contamination(
    docs: DataFrame, items: DataFrame, size: int = 10, slack: int = 2, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """How much of each document the benchmark ``items`` (``item_id``, ``text``) cover.

    One row per row of ``docs``: ``id``; ``n_words``; ``n_hit``, its words inside an exact
    occurrence of ``size`` consecutive words of an item (an item with fewer words counts
    whole); ``items``, the sorted ids, as strings, of the items that occur; ``near_items``,
    those of which only a proximity match was found, with words up to ``slack`` places off.
    Null and empty texts have no words. Items without an id or text are ignored, and items
    with equal ids count as one.
    """
    index = checkpointed(build_index(docs, id_col, text_col))
    matches = search_all(index, items, size, slack)
    earlier = (
        Window.partitionBy("segment", "doc").orderBy("start", "end", "item").rowsBetween(Window.unboundedPreceding, -1)
    )
    covered = F.coalesce(F.max(F.when(F.col("exact"), F.col("end"))).over(earlier), F.lit(0))
    new_words = F.when(F.col("exact"), F.greatest(F.lit(0), F.col("end") - F.greatest("start", covered))).otherwise(0)
    per_doc = (
        matches.withColumn("new_words", new_words)
        .groupBy("segment", "doc")
        .agg(
            F.sum("new_words").alias("n_hit"),
            F.array_sort(F.collect_set(F.when(F.col("exact"), F.col("item")))).alias("items"),
            F.array_sort(F.collect_set("item")).alias("all_items"),
        )
    )
    rows = index.select("segment", F.posexplode(F.arrays_zip("ids", "n_words")).alias("doc", "of"))
    none = F.array().cast("array<string>")
    return rows.join(per_doc, ["segment", "doc"], "left").select(
        F.col("of.ids").alias("id"),
        F.col("of.n_words").cast("bigint").alias("n_words"),
        F.coalesce("n_hit", F.lit(0)).cast("bigint").alias("n_hit"),
        F.coalesce("items", none).alias("items"),
        F.coalesce(F.array_except("all_items", "items"), none).alias("near_items"),
    )
