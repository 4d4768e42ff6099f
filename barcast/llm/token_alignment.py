"""Alignment of the tokens that two tokenizers make of the same text.

Where a token of both tokenizers ends, the text can be cut, and the tokens between two
neighbouring cuts form a group. Cuts are found by divide and conquer: of a stretch of text,
the common end nearest to its middle is located by bisection, and both halves are searched
in turn; a stretch without a common end inside is a group. All stretches of a level are
worked on together. Borders of words are common ends that are known beforehand, so a text is
first cut there and every different part is aligned once.

Tokens of both sides that overlap are linked. Over the whole corpus, the number of links of
two token ids tells how well one stands for the other, for example to carry embeddings over
to a new vocabulary.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from barcast.functions.joins import sized_broadcast
from barcast.llm.text_arrays import text_slices

# No token of either kind goes beyond a single space between words.
PART_BORDER = re.compile(r"(?<=\S) (?=\S)")
# Words of the byte-level tokenizer, within which its tokens are merged.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
MAX_KNOWN_PARTS = 300_000  # remembered at once by a task
MAX_BROADCAST_PAIRS = 1_000_000  # about 40 MB; more are joined by a shuffle
SLICE_BYTES = 1 << 18  # text aligned at once; its arrays then stay in memory that is used again


def _ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The numbers start, start + 1, ... of each range, one range after another."""
    return np.repeat(starts - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())


def shared_cuts(a: np.ndarray, b: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Sorted places in ``a`` of the ends that ``b`` has too.

    ``a`` and ``b`` are increasing ends of tokens; ``last`` holds the place in ``a`` of the last token of
    each text, whose end is always common.
    """
    low, high = np.append(0, last[:-1] + 1), last
    reach = np.ones(len(last), np.int64)
    cuts = [last]
    while True:
        inside = low < high
        low, high, reach = low[inside], high[inside], reach[inside]
        if not len(low):
            return np.sort(np.concatenate(cuts))
        middle = (low + high) // 2
        start, stop = np.maximum(low, middle - reach + 1), np.minimum(high, middle + reach)
        at = _ranges(start, stop - start)
        shared = b[np.searchsorted(b, a[at])] == a[at]
        # Twice the distance from the middle, odd on its right side.
        away = at - np.repeat(middle, stop - start)
        away = np.where(shared, 2 * np.abs(away) + (away > 0), np.iinfo(np.int64).max)
        nearest = np.minimum.reduceat(away, np.cumsum(stop - start) - stop + start)
        found = nearest < np.iinfo(np.int64).max
        near = nearest[found]
        cut = middle[found] + np.where(near % 2, near // 2, -(near // 2))
        cuts.append(cut)
        more = ~found & ((start > low) | (stop < high))  # look further from the middle
        low, high, reach = (
            np.concatenate(x)
            for x in (
                (low[found], cut + 1, low[more]),
                (cut, high[found], high[more]),
                (np.ones(2 * len(cut), np.int64), 4 * reach[more]),
            )
        )


@dataclass
class TokenizerFiles:
    """Contents of a byte-level BPE rank file and of a SentencePiece model file."""

    ranks: bytes
    pieces: bytes

    @classmethod
    def read(cls, rank_file: str, piece_file: str) -> TokenizerFiles:
        with open(rank_file, "rb") as a, open(piece_file, "rb") as b:
            return cls(a.read(), b.read())


def _piece_bytes(model: sentencepiece.SentencePieceProcessor) -> list[bytes]:
    names = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    return [
        bytes([int(name[3:5], 16)]) if model.is_byte(i) else name.replace("▁", " ").encode()
        for i, name in enumerate(names)
    ]


@dataclass
class PartGroups:
    """What is known of numbered parts of text; the links of part k are ``pairs[first[k]:first[k + 1]]``.

    ``counts`` has a row per part with its tokens of both kinds, groups and links.
    """

    written: list[str] = field(default_factory=list)
    exact: np.ndarray = field(default_factory=lambda: np.empty(0, bool))
    counts: np.ndarray = field(default_factory=lambda: np.empty((0, 4), np.int64))
    first: np.ndarray = field(default_factory=lambda: np.zeros(1, np.int64))
    pairs: np.ndarray = field(default_factory=lambda: np.empty(0, np.int64))


class PartAligner:
    """Aligns every different part of text once and remembers it."""

    def __init__(self, files: TokenizerFiles):
        ranks = {base64.b64decode(t): int(i) for t, i in map(bytes.split, files.ranks.splitlines())}
        self.byte_level = tiktoken.Encoding("byte level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=files.pieces)
        self.spelled = sorted(ranks, key=ranks.__getitem__), _piece_bytes(self.pieces)
        self.sizes = [np.array([len(t) for t in s]) for s in self.spelled]
        self.names = np.array([str(i) for i in range(max(map(len, self.spelled)))], object)
        self.forget()

    def forget(self) -> None:
        self.number: dict[str, int] = {}
        self.known = PartGroups()
        self.used = np.empty(0, np.int64)  # how often each part was met in a text with tokens

    def totals(self) -> dict[str, pa.Array]:
        """Number and links of everything aligned since the last :meth:`forget`, as one row of columns."""
        times = np.repeat(self.used, self.known.counts[:, 3])
        order = np.argsort(self.known.pairs, kind="stable")
        pairs, times = self.known.pairs[order], times[order]
        first = np.flatnonzero(np.diff(pairs, prepend=-1))
        times = np.add.reduceat(times, first) if len(first) else times
        return {"links": self._links(pairs[first], times, np.array([0, len(first)]))}

    def _links(self, pairs: np.ndarray, times: np.ndarray, offsets: np.ndarray) -> pa.Array:
        ids = [pa.array(x, pa.int32()) for x in np.divmod(pairs, len(self.sizes[1]))]
        links = pa.StructArray.from_arrays([*ids, pa.array(times, pa.int64())], ["a", "b", "times"])
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), links)

    def numbers(self, texts: list[str]) -> list[np.ndarray]:
        """Numbers of the parts of each text."""
        parts = [PART_BORDER.split(t) for t in texts]
        new = [p for p in dict.fromkeys(chain.from_iterable(parts)) if p not in self.number]
        if new:
            self.number.update(zip(new, range(len(self.number), len(self.number) + len(new)), strict=True))
            self._add(new)
        return [np.fromiter(map(self.number.__getitem__, p), np.int64, len(p)) for p in parts]

    def _add(self, parts: list[str]) -> None:
        tokens = [self.byte_level.encode_ordinary(f" {p}") for p in parts], self.pieces.encode(parts, num_threads=1)
        whole = [f" {p}".encode() for p in parts]
        exact = np.ones(len(parts), bool)
        for spelled, side in zip(self.spelled, tokens, strict=True):
            found = [b"".join([spelled[i] for i in ids]) for ids in side]
            if found != whole:
                exact &= [f == w for f, w in zip(found, whole, strict=True)]
        written, counts, pairs = [""] * len(parts), np.zeros((len(parts), 4), np.int64), np.empty(0, np.int64)
        if exact.any():
            both = [[ids for ids, e in zip(side, exact, strict=True) if e] for side in tokens]
            groups, counts[exact], pairs = self._groups(*both)
            for k, text in zip(np.flatnonzero(exact), groups, strict=True):
                written[k] = text
        old = self.known
        self.known = PartGroups(
            old.written + written,
            np.append(old.exact, exact),
            np.concatenate([old.counts, counts]),
            np.append(old.first, old.first[-1] + np.cumsum(counts[:, 3])),
            np.append(old.pairs, pairs),
        )

    def _groups(self, tokens_a: list[list[int]], tokens_b: list[list[int]]) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Groups as text, the row of counts and the links of parts that both tokenizers spell."""
        n_a, n_b = (np.fromiter(map(len, t), np.int64, len(t)) for t in (tokens_a, tokens_b))
        a, b = (np.fromiter(chain.from_iterable(t), np.int64) for t in (tokens_a, tokens_b))
        ends_a, ends_b = np.cumsum(self.sizes[0][a]), np.cumsum(self.sizes[1][b])
        last = np.cumsum(n_a) - 1
        cut_a = shared_cuts(ends_a, ends_b, last)
        cut_b = np.searchsorted(ends_b, ends_a[cut_a])
        # Each token of a group in order, those of the second tokenizer behind those of the first.
        group_a, group_b = np.searchsorted(cut_a, np.arange(len(a))), np.searchsorted(cut_b, np.arange(len(b)))
        place_a = np.arange(len(a)) + np.append(0, cut_b + 1)[group_a]
        place_b = np.arange(len(b)) + (cut_a + 1)[group_b]
        written = np.full(2 * (len(a) + len(b)), ",", object)
        for place, ids, cut, stop in ((place_a, a, cut_a, "|"), (place_b, b, cut_b, ";")):
            written[2 * place] = self.names[ids]
            written[2 * place[cut] + 1] = stop
        pieces, edges = written.tolist(), [0, *(2 * np.cumsum(n_a + n_b)).tolist()]
        groups = ["".join(pieces[i : j - 1]) for i, j in pairwise(edges)]
        # Tokens overlap on every stretch between neighbouring ends of either side.
        ends = np.sort(np.concatenate([ends_a, np.delete(ends_b, cut_b)]), kind="stable")
        at_a = np.searchsorted(ends_a, ends)
        pairs = a[at_a] * len(self.sizes[1]) + b[np.searchsorted(ends_b, ends)]
        n_groups = np.diff(np.searchsorted(cut_a, last, side="right"), prepend=0)
        n_links = np.bincount(np.searchsorted(last, at_a), minlength=len(last))
        return groups, np.column_stack([n_a, n_b, n_groups, n_links]), pairs

    def columns(self, texts: list[str | None]) -> dict[str, pa.Array]:
        """The columns of :func:`aligned_tokens` but for the ids of rows."""
        numbers = self.numbers([t or "" for t in texts])
        known = self.known
        usable = np.array([bool(t) and bool(known.exact[n].all()) for t, n in zip(texts, numbers, strict=True)], bool)
        used = [n if u else n[:0] for n, u in zip(numbers, usable, strict=True)]
        groups = [";".join([known.written[k] for k in n.tolist()]) for n in used]
        parts, text = np.concatenate(used), np.repeat(np.arange(len(texts)), [len(n) for n in used])
        counts = np.column_stack([np.bincount(text, c, len(texts)).astype(np.int64) for c in known.counts[parts].T])
        self.used = np.bincount(parts, minlength=len(self.number)) + np.pad(self.used, (0, len(self.number) - len(self.used)))
        n_links = known.counts[parts, 3]
        pairs = known.pairs[_ranges(known.first[parts], n_links)]
        size_a, size_b = map(len, self.sizes)
        pairs = np.sort(np.repeat(text, n_links) * (size_a * size_b) + pairs)
        first = np.flatnonzero(np.diff(pairs, prepend=-1))
        times = np.diff(first, append=len(pairs))
        text_of_pair, pair = np.divmod(pairs[first], size_a * size_b)
        offsets = np.append(0, np.cumsum(np.bincount(text_of_pair, minlength=len(texts))))
        names = ("n_a", "n_b", "n_groups", "n_links")
        return {name: pa.array(column) for name, column in zip(names, counts.T, strict=True)} | {
            "groups": pa.array(groups, pa.string()),
            "links": self._links(pair, times, offsets),
        }


def aligned_tokens(docs: DataFrame, files: TokenizerFiles, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Groups and links of the tokens of each text, behind one space.

    One row per row of ``docs``: ``row``, a number of its own; ``id``; ``n_a`` and ``n_b`` tokens in
    ``n_groups``; ``groups``, as ``a1,a2|b1;a3|b2,b3``; ``n_links``; ``links``, the different pairs of ids and how
    often each occurs. A null or empty text, and one that the tokens don't spell exactly, has no tokens.

    Besides, each task adds rows without a ``row`` that hold the links of many texts together,
    so that counting over the corpus doesn't read those of every text.
    """

    kind = docs.schema[id_col].dataType.simpleString()
    schema = (
        f"row bigint, id {kind}, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups string, "
        "links array<struct<a:int,b:int,times:bigint>>"
    )
    picked = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    names = [c.split()[0] for c in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, row = PartAligner(files), TaskContext.get().partitionId() << 40
        no_text = None
        for batch in batches:
            for part in text_slices(batch, "text", SLICE_BYTES):
                numbers = pa.array(np.arange(row, row + part.num_rows))
                found = {"row": numbers, "id": part.column("id")} | aligner.columns(part.column("text").to_pylist())
                rows = pa.RecordBatch.from_arrays([found[c] for c in names], names)
                yield rows
                row += part.num_rows
                no_text = {c: pa.nulls(1, rows.schema.field(c).type) for c in names}
                if len(aligner.number) > MAX_KNOWN_PARTS:
                    yield pa.RecordBatch.from_pydict(no_text | aligner.totals())
                    aligner.forget()
        if no_text:
            yield pa.RecordBatch.from_pydict(no_text | aligner.totals())

    return picked.mapInArrow(run, schema)


def link_counts(aligned: DataFrame) -> DataFrame:
    """Links of each pair of ids in all texts: ``a``, ``b``, ``count``, and whether no other ``a`` has more with ``b``."""
    pairs = aligned.where("row is null").select(F.explode("links").alias("link")).groupBy("link.a", "link.b")
    counts = pairs.agg(F.sum("link.times").alias("count"))
    return counts.withColumn("best", F.col("count") == F.max("count").over(Window.partitionBy("b")))


def with_link_counts(aligned: DataFrame, counts: DataFrame) -> DataFrame:
    """The texts of ``aligned`` with ``n_best``, their links that are best, and ``count_sum``, the
    corpus-wide count of all their links.

    ``aligned`` has to be stored: its rows are read twice and joined by their numbers.
    """
    texts = aligned.where("row is not null")
    found = texts.select("row", F.explode("links").alias("link")).select("row", "link.*")
    sums = (
        found.join(sized_broadcast(counts, MAX_BROADCAST_PAIRS), ["a", "b"])
        .groupBy("row")
        .agg(
            F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
            F.sum(F.col("times") * F.col("count")).alias("count_sum"),
        )
    )
    return texts.join(sums, "row", "left").na.fill(0, ["n_best", "count_sum"])
