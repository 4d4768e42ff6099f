"""Near-duplicate groups by SimHash fingerprints and a covering code.

A fingerprint has 64 bits. It is cut into three blocks, each read as a word of the
perfect binary Golay code of length 23, whose covering radius is 3: every word lies
within 3 bits of exactly one code word. Code words of two blocks together are an
*anchor*. Two fingerprints that differ in at most ``t`` bits differ in at most 2t/3
bits over some two blocks; a word half-way between them is within the covering radius
of an anchor, so both lie within the radius plus half of that distance. Sending every
fingerprint to all anchors within that reach (about 29 for t = 4) and comparing per
anchor therefore finds every link, while an anchor sees one fingerprint in millions.

Copies of one text share a fingerprint and are reduced to one row before anything is
sent. Within an anchor only the links that hold its groups together are returned, so a
large group of near copies gives a number of links in proportion to its size.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barcast.llm.components import connected_components
from barcast.llm.staging import checkpointed
from barcast.llm.text_arrays import NOT_SPACE, split_words, text_slices

HASH_SEED = 42
BLOCKS = ((0, 22), (22, 21), (43, 21))  # first bit and width
GOLAY_POLYNOMIAL = 0xC75  # x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1
GOLAY_LENGTH, GOLAY_RADIUS, CHECK_BITS = 23, 3, 11
# Anchors with more fingerprints than this are searched group by group, not pair by pair.
SMALL_ANCHOR = 16


def text_fingerprints(column: pa.Array, shingle: int) -> np.ndarray:
    """SimHash of each text: bit b is set where over half of its shingle hashes set it."""
    words = split_words(column, NOT_SPACE)
    n = words.counts
    # Words of a text with one space between them, so that a shingle is one slice.
    sizes = words.ends - words.starts + 1
    ends = np.cumsum(sizes) - 1
    starts = ends - sizes + 1
    inside = np.zeros(len(words.data) + 1, bool)
    inside[1:] = NOT_SPACE[words.data]
    keep = inside[1:] | inside[:-1]
    joined = np.where(inside[1:], words.data, np.uint8(0x20))[keep].tobytes()

    windows = np.where(n >= shingle, n - shingle + 1, np.minimum(n, 1))
    first = np.repeat(words.first[:-1], windows) + _ranks(windows)
    last = np.minimum(first + shingle, np.repeat(words.first[1:], windows)) - 1
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter(
        (digest(joined[a:b], HASH_SEED) for a, b in zip(starts[first].tolist(), ends[last].tolist(), strict=True)),
        np.uint64,
        len(first),
    )
    out = np.zeros(len(n), np.uint64)
    bounds = np.concatenate([[0], np.cumsum(windows)])
    for i in np.flatnonzero(windows):
        own = hashes[bounds[i] : bounds[i + 1]].view(np.uint8).reshape(-1, 8)
        counts = np.zeros(64, np.int64)
        for k in range(0, len(own), 65_536):
            counts += np.unpackbits(own[k : k + 65_536], axis=1).sum(axis=0, dtype=np.int64)
        out[i] = np.packbits(2 * counts > len(own)).view(np.uint64)[0]
    return out


def _ranks(counts: np.ndarray) -> np.ndarray:
    """0, 1, ... within each of consecutive runs of the given lengths."""
    return np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)


def fingerprints(docs: DataFrame, shingle: int = 4, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id`` and ``fingerprint`` (64 bits as bigint) of every text; no word gives zero."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                found = text_fingerprints(part.column("text"), shingle).view(np.int64)
                yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(found)], ["id", "fingerprint"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        run, f"id {kind}, fingerprint bigint"
    )


class GolayCover:
    """Code words near any 23-bit word, found by the word's remainder (syndrome)."""

    def __init__(self, reach: int):
        singles = []
        for bit in range(GOLAY_LENGTH):
            rest = 1 << bit
            for top in range(GOLAY_LENGTH - 1, CHECK_BITS - 1, -1):
                if rest >> top & 1:
                    rest ^= GOLAY_POLYNOMIAL << (top - CHECK_BITS)
            singles.append(rest)
        self.singles = np.array(singles, np.int64)
        # By excess over the covering radius: error patterns sorted by syndrome, with offsets.
        self.patterns = []
        for excess in range(reach + 1):
            weights = range(GOLAY_RADIUS + 1) if excess == 0 else (GOLAY_RADIUS + excess,)
            sets = [c for w in weights for c in combinations(range(GOLAY_LENGTH), w)]
            masks = np.array([sum(1 << b for b in c) for c in sets], np.int64)
            order = np.argsort(s := self.syndrome(masks), kind="stable")
            self.patterns.append((masks[order], np.searchsorted(s[order], np.arange((1 << CHECK_BITS) + 1))))

    def syndrome(self, words: np.ndarray) -> np.ndarray:
        out = np.zeros(len(words), np.int64)
        for bit, single in enumerate(self.singles):
            out ^= (words >> bit & 1) * single
        return out

    def near(self, words: np.ndarray, excess: int) -> tuple[np.ndarray, np.ndarray]:
        """Rows and 12-bit names of the code words at the radius plus ``excess`` (0: within the radius)."""
        masks, offsets = self.patterns[excess]
        s = self.syndrome(words)
        counts = offsets[s + 1] - offsets[s]
        rows = np.repeat(np.arange(len(words)), counts)
        return rows, (words[rows] ^ masks[offsets[s][rows] + _ranks(counts)]) >> CHECK_BITS


def anchors_of(prints: np.ndarray, cover: GolayCover, reach: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows and anchors of all fingerprints; ``reach``: bits beyond the covering radius."""
    rows, keys = [], []
    blocks = [(prints >> np.uint64(at) & np.uint64((1 << width) - 1)).astype(np.int64) for at, width in BLOCKS]
    near = [[cover.near(b, e) for e in range(reach + 1)] for b in blocks]
    for pair, (i, j) in enumerate(combinations(range(len(BLOCKS)), 2)):
        for a in range(reach + 1):
            for b in range(reach + 1 - a):
                (left, left_word), (right, right_word) = near[i][a], near[j][b]
                # Both lists are sorted by row: pair each left entry with the right ones of its row.
                begin = np.searchsorted(right, left)
                counts = np.searchsorted(right, left, side="right") - begin
                k = np.repeat(begin, counts) + _ranks(counts)
                rows.append(np.repeat(left, counts))
                keys.append(pair << 24 | np.repeat(left_word, counts) << 12 | right_word[k])
    return np.concatenate(rows), np.concatenate(keys)


def links_within(keys: np.ndarray, prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links of fingerprints with equal key, enough of them to join all that are linked.

    ``keys`` must be sorted. A run of up to ``SMALL_ANCHOR`` rows is compared pair by pair;
    in a longer one each fingerprint reached takes all of its unreached neighbours.
    """
    bounds = np.concatenate([[0], np.flatnonzero(np.diff(keys)) + 1, [len(keys)]])
    sizes = np.diff(bounds)
    left, right = [], []
    at = np.flatnonzero(np.repeat(sizes <= SMALL_ANCHOR, sizes))
    for lag in range(1, SMALL_ANCHOR):
        at = at[at + lag < len(keys)]
        at = at[keys[at] == keys[at + lag]]
        near = at[np.bitwise_count(prints[at] ^ prints[at + lag]) <= max_bits]
        left.append(prints[near])
        right.append(prints[near + lag])
    for k in np.flatnonzero(sizes > SMALL_ANCHOR):
        rest = np.unique(prints[bounds[k] : bounds[k + 1]])
        reached: list[np.uint64] = []
        while len(rest):
            if not reached:
                reached, rest = [rest[0]], rest[1:]
            this = reached.pop()
            near = np.bitwise_count(rest ^ this) <= max_bits
            if near.any():
                found, rest = rest[near], rest[~near]
                left.append(np.full(len(found), this))
                right.append(found)
                reached.extend(found)
    return np.concatenate(left), np.concatenate(right)


def fingerprint_links(prints: DataFrame, max_bits: int = 4) -> DataFrame:
    """Links ``a``, ``b`` between distinct fingerprints that join all within ``max_bits`` bits."""
    reach = (2 * max_bits // len(BLOCKS) + 1) // 2

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cover = GolayCover(reach)
        for batch in batches:
            for start in range(0, batch.num_rows, 8192):
                own = batch.column("fingerprint").slice(start, 8192).to_numpy(zero_copy_only=False).view(np.uint64)
                rows, keys = anchors_of(own, cover, reach)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys), pa.array(own[rows].view(np.int64))], ["anchor", "fingerprint"]
                )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, prints = np.empty(0, np.int64), np.empty(0, np.uint64)

        def found(n: int) -> pa.RecordBatch:
            a, b = links_within(keys[:n], prints[:n], max_bits)
            return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

        for batch in batches:
            keys = np.concatenate([keys, batch.column("anchor").to_numpy()])
            prints = np.concatenate([prints, batch.column("fingerprint").to_numpy().view(np.uint64)])
            if len(keys) and (whole := int(np.searchsorted(keys, keys[-1]))):  # the last anchor may go on
                yield found(whole)
                keys, prints = keys[whole:], prints[whole:]
        yield found(len(keys))

    sent = prints.select("fingerprint").distinct().mapInArrow(send, "anchor bigint, fingerprint bigint")
    by_anchor = sent.repartition("anchor").sortWithinPartitions("anchor")
    return by_anchor.mapInArrow(compare, "a bigint, b bigint").distinct()


def near_duplicates(
    docs: DataFrame, shingle: int = 4, max_bits: int = 4, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``id``, ``fingerprint`` and ``component_id`` of every row of ``docs``.

    Fingerprints that differ in at most ``max_bits`` bits are linked, and documents that a
    chain of links joins form a group, named by its smallest id. Null and empty texts have
    fingerprint zero and are linked like any other. Repeated rows are returned as often as
    they occur; a null id is returned as such and never names a group that has another id.
    """
    prints = checkpointed(fingerprints(docs, shingle, id_col, text_col))
    classes = prints.groupBy("fingerprint").agg(F.min("id").alias("least"))
    roots = connected_components(fingerprint_links(classes, max_bits)).withColumnRenamed("node", "fingerprint")
    # A fingerprint without a link is its own root.
    rooted = classes.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    names = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    groups = rooted.join(names, "root").select("fingerprint", "component_id")
    return prints.join(groups, "fingerprint").select("id", "fingerprint", "component_id")


def as_hex(fingerprint: str | Column) -> Column:
    """A bigint fingerprint as 16 lower-case hexadecimal digits."""
    return F.lower(F.lpad(F.hex(fingerprint), 16, "0"))
