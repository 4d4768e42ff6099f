"""Arrow text columns as flat byte arrays, for vectorised work inside tasks.

Texts are handled in slices of bounded size, so that the memory of a task follows the
longest single text and not the number of rows that Spark hands over at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 21

# Word bytes of two tokenisations. All bytes of a multi-byte character are 0x80 or more.
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[0x20, *range(0x09, 0x0E)]] = False
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True
LETTERS = ALPHANUMERIC.copy()
LETTERS[0x30:0x3A] = False
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 0x20


def text_slices(batch: pa.RecordBatch, column: str, max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Consecutive rows of ``batch`` whose texts take about ``max_bytes`` together."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(sizes, dtype=np.int64) // max_bytes
    edges = np.flatnonzero(np.diff(part)) + 1
    for start, end in zip([0, *edges.tolist()], [*edges.tolist(), batch.num_rows], strict=True):
        if end > start:
            yield batch.slice(start, end - start)


@dataclass
class Words:
    """Words of several texts: ``data[starts[i]:ends[i]]``; text t has words first[t] to first[t + 1]."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def text_of(self) -> np.ndarray:
        """Text number of each word."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def hashes(self, ends: np.ndarray | None = None) -> np.ndarray:
        """64-bit polynomial hash of each word, or of its bytes up to ``ends``; equal for equal bytes."""
        ends = self.ends if ends is None else ends
        powers, inverses = _powers(len(self.data) + 1)
        running = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum((self.data.astype(np.uint64) + np.uint64(1)) * powers[:-1], out=running[1:])
        h = (running[ends] - running[self.starts]) * inverses[self.starts]
        h ^= h >> np.uint64(32)
        h *= np.uint64(0x9E3779B97F4A7C15)
        return h ^ (h >> np.uint64(29))


_POWERS: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base modulo 2**64 and their inverses, at least ``n`` of each."""
    size = 1 << max(16, (n - 1).bit_length())
    if size not in _POWERS:
        base = 0x5851F42D4C957F2D
        _POWERS.clear()
        _POWERS[size] = (_geometric(base, size), _geometric(pow(base, -1, 1 << 64), size))
    powers, inverses = _POWERS[size]
    return powers[:n], inverses[:n]


def flat_text(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts, a line feed after each, and where each begins; null is empty."""
    filled = pc.fill_null(column.cast(pa.large_string()), "")
    ended = pc.binary_join_element_wise(filled, pa.scalar("", pa.large_string()), pa.scalar("\n", pa.large_string()))
    offsets = np.frombuffer(ended.buffers()[1], np.int64)[ended.offset : ended.offset + len(ended) + 1]
    data = np.frombuffer(ended.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def split_words(column: pa.Array, is_word: np.ndarray) -> Words:
    """Words of each text in ASCII lower case: longest runs of bytes that ``is_word`` marks."""
    data, offsets = flat_text(column)
    data = LOWER[data]
    inside = np.zeros(len(data) + 1, np.int8)
    inside[1:] = is_word[data]
    edges = np.flatnonzero(np.diff(inside))
    starts, ends = edges[::2], edges[1::2]
    return Words(data, starts, ends, np.searchsorted(starts, offsets))


def _geometric(base: int, size: int) -> np.ndarray:
    factors = np.full(size, base, np.uint64)
    factors[0] = 1
    return np.multiply.accumulate(factors)
