"""Language identification by cross-parsing.

For each language, the distinct pieces of a labelled text sample form a suffix automaton.
A text is cut into phrases, each the longest run of characters that occurs somewhere in
the sample. Text in the sample's language has long matches and so few phrases; the
language that spells it most cheaply wins. A phrase is a choice among the places of the
sample and the letters of the alphabet, so it costs more in a larger sample, where phrases
are longer. That makes samples of any size comparable.

Many pieces of text are parsed side by side, a character of each at a time. The steps of an
automaton are stored without gaps, so its memory grows with the sample, not with the alphabet.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

PIECE_CHARS = 256  # parsed as one; a phrase doesn't go beyond a piece
BATCH_CHARS = 1 << 20
WINDOW = 64  # places tried at once for the steps of a state


def suffix_automaton(text: list[int]) -> list[dict[int, int]]:
    """Steps of the automaton of all substrings of ``text``: the next state by symbol, per state.

    State 0 is the empty string.
    """
    steps: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for c in text:
        new = len(steps)
        steps.append({})
        length.append(length[last] + 1)
        link.append(0)
        at = last
        while at >= 0 and c not in steps[at]:
            steps[at][c] = new
            at = link[at]
        if at >= 0:
            to = steps[at][c]
            if length[to] != length[at] + 1:
                # Split: the shorter strings that end in ``to`` now have another set of places.
                steps.append(dict(steps[to]))
                length.append(length[at] + 1)
                link.append(link[to])
                link[to] = split = len(steps) - 1
                while at >= 0 and steps[at].get(c) == to:
                    steps[at][c] = split
                    at = link[at]
                to = split
            link[new] = to
        last = new
    return steps


@dataclass
class ParsingTable:
    """Steps of one language's automaton, each state's laid into the gaps of the others'.

    The step of ``state`` by ``symbol`` is in ``cells[base[state] + symbol]``, if the upper half
    of that cell is ``state``; its lower half is the next state times two. Otherwise a new phrase
    begins, and ``first[symbol]`` is the next state times two, plus 1 if the phrase counts.
    """

    base: np.ndarray
    cells: np.ndarray
    first: np.ndarray

    @classmethod
    def of(cls, steps: list[dict[int, int]], symbols: int) -> ParsingTable:
        """The table for symbols below ``symbols``; symbol 1 belongs to no phrase."""
        first = np.ones(symbols, np.int64)
        first[list(steps[0])] = [to * 2 + 1 for to in steps[0].values()]
        first[1] = 0
        base = np.zeros(len(steps), np.int64)
        taken = np.zeros(2 * symbols + WINDOW, bool)
        at = symbols  # so that no base is negative
        states = sorted(range(1, len(steps)), key=lambda k: -len(steps[k]))
        many = [k for k in states if len(steps[k]) > 1]
        for state in many:
            own = np.sort(np.fromiter(steps[state], np.int64))
            own -= own[0]
            while True:
                if at + WINDOW + symbols > len(taken):
                    taken = np.append(taken, np.zeros(len(taken), bool))
                free = ~taken[at + np.arange(WINDOW)[:, None] + own].any(axis=1)
                if free.any():
                    break
                at += WINDOW
            at += int(free.argmax())
            taken[at + own] = True
            base[state] = at - min(steps[state])
        # States with one step, the most by far, fill the gaps.
        single = [k for k in states if len(steps[k]) == 1]
        taken = np.append(taken, np.zeros(len(single), bool))
        gaps = np.flatnonzero(~taken[symbols:])[: len(single)] + symbols
        base[single] = gaps - np.array([next(iter(steps[k])) for k in single], np.int64)
        cells = np.full(int(base.max()) + symbols, -1, np.int64)
        for state in many + single:
            cells[base[state] + np.fromiter(steps[state], np.int64)] = [state << 32 | to * 2 for to in steps[state].values()]
        return cls(base, cells, first)

    def step(self, state: np.ndarray, symbol: np.ndarray) -> np.ndarray:
        """Next state times two, plus 1 where a phrase begins that counts."""
        cell = self.cells[self.base[state] + symbol]
        return np.where(cell >> 32 == state, cell & 0xFFFFFFFF, self.first[symbol])


@dataclass
class LanguageModel:
    """Parsing tables per language over a common alphabet.

    Symbol 0 is any run of characters that aren't letters, 1 a letter that no sample has; it
    ends a phrase and belongs to none. ``costs[l]`` is the logarithm of the number of choices
    for a phrase.
    """

    languages: list[str]
    alphabet: dict[str, int]
    tables: list[ParsingTable]
    costs: np.ndarray

    @classmethod
    def fit(cls, samples: dict[str, str]) -> LanguageModel:
        """Automata of one labelled text per language; languages without a letter are left out."""
        samples = {k: text for k, v in sorted(samples.items()) if (text := _normal(v))}
        letters = sorted(set("".join(samples.values())) - {" "})
        alphabet = {c: k + 2 for k, c in enumerate(letters)}
        tables = [
            ParsingTable.of(suffix_automaton([alphabet.get(c, 0) for c in text]), len(letters) + 2)
            for text in samples.values()
        ]
        sizes = np.array([len(text) for text in samples.values()])
        return cls(list(samples), alphabet, tables, np.log(sizes + len(letters) + 1))

    def phrases(self, texts: list[str]) -> np.ndarray:
        """Number of phrases of each text (normalised, not empty) in each language."""
        symbols = len(self.alphabet) + 2
        codes = np.ones(0x110000, np.uint8 if symbols < 256 else np.uint32)
        codes[[ord(c) for c in self.alphabet]] = list(self.alphabet.values())
        codes[0x20] = 0
        sizes = np.array([len(t) for t in texts])
        flat = codes[np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)]
        pieces = -(-sizes // PIECE_CHARS)
        text = np.repeat(np.arange(len(texts)), pieces)
        rank = np.arange(len(text)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        start = np.repeat(np.cumsum(sizes) - sizes, pieces) + rank * PIECE_CHARS
        length = np.minimum(PIECE_CHARS, sizes[text] - rank * PIECE_CHARS)
        order = np.argsort(-length, kind="stable")
        text, start, length = text[order], start[order], length[order]
        going = np.searchsorted(-length, -np.arange(1, PIECE_CHARS + 1), side="right")
        out = np.zeros((len(texts), len(self.tables)), np.int64)
        for k, table in enumerate(self.tables):
            state = np.zeros(len(text), np.int64)
            count = np.zeros(len(text), np.int64)
            for i, n in enumerate(going[going > 0]):
                to = table.step(state[:n], flat[start[:n] + i])
                count[:n] += to & 1
                state[:n] = to >> 1
            out[:, k] = np.bincount(text, count, minlength=len(texts))
        return out

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """Language of each text and its share of the likelihood, by the costs of its phrases."""
        names = np.full(len(texts), "und", object)
        scores = np.zeros(len(texts))
        normal = [_normal(t or "") for t in texts]
        known = [i for i, t in enumerate(normal) if t.strip()] if self.languages else []
        for part in _bounded(known, [len(normal[i]) for i in known]):
            costs = self.phrases([normal[i] for i in part]) * self.costs
            names[part] = np.array(self.languages, object)[costs.argmin(axis=1)]
            scores[part] = 1 / np.exp(costs.min(axis=1, keepdims=True) - costs).sum(axis=1)
        return names.tolist(), scores


def _bounded(items: list[int], sizes: list[int]) -> Iterator[list[int]]:
    """``items`` in parts of about ``BATCH_CHARS`` characters."""
    part = np.cumsum(sizes) // BATCH_CHARS if items else np.empty(0)
    for own in np.split(np.array(items, int), np.flatnonzero(np.diff(part)) + 1):
        if len(own):
            yield own.tolist()


class _Spaced(dict):
    """Maps each character that isn't a letter to a space; remembers what it has seen."""

    def __missing__(self, code: int) -> int:
        self[code] = code if chr(code).isalpha() else 0x20
        return self[code]


_SPACED = _Spaced()


def _normal(text: str) -> str:
    """Lower-case letters, with one space for each run of other characters."""
    return " ".join(text.lower().translate(_SPACED).split())


def train(
    docs: DataFrame, text_col: str = "text", lang_col: str = "lang", sample_docs: int = 40, sample_chars: int = 40_000
) -> LanguageModel:
    """A model of every language that ``lang_col`` names and that has a text with letters.

    Each language is learned from ``sample_docs`` of its distinct texts (all if it has no
    more), picked by their hash, and from about ``sample_chars`` characters of these together.
    Null texts and languages are ignored.
    """
    known = docs.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
    known = known.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")).withColumn("place", F.xxhash64("text"))
    sizes = known.groupBy("lang").agg((F.approx_count_distinct("place") / (3 * sample_docs)).alias("share"))
    # About three times as many as needed are ranked, however large the language is.
    some = known.join(F.broadcast(sizes), "lang").where(F.pmod("place", F.greatest(F.lit(1), F.floor("share"))) == 0)
    letters = F.substring(F.regexp_replace("text", r"\P{L}+", " "), 1, sample_chars)
    some = some.select("lang", "place", letters.alias("text")).dropDuplicates(["lang", "place"])
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("place"))
    texts: dict[str, list[str]] = {}
    for row in some.withColumn("rank", rank).where(F.col("rank") <= sample_docs).collect():
        texts.setdefault(row["lang"], []).append(row["text"])
    return LanguageModel.fit({lang: _joined(own, sample_chars) for lang, own in texts.items()})


def _joined(texts: list[str], size: int) -> str:
    """``texts`` together; only the longest are cut, all to one length, to keep about ``size`` characters."""
    parts: list[str] = []
    for text in sorted(texts, key=lambda t: (len(t), t)):
        parts.append(text[: max(1, size // (len(texts) - len(parts)))])
        size -= len(parts[-1])
    return " ".join(parts)


def with_language(
    docs: DataFrame, model: LanguageModel, text_col: str = "text", into: str = "lang_pred", score: str = "score"
) -> DataFrame:
    """``docs`` with the language of each text and a score from 0 to 1.

    Texts that are null or have no letter get ``und`` and 0. Ties go to the first language in
    order of name. Columns with the names of the new ones are replaced.
    """

    @F.pandas_udf("lang string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            names, scores = model.predict(texts.tolist())
            yield pd.DataFrame({"lang": names, "score": scores})

    found = docs.withColumn("_language", predict(F.col(text_col)))
    return found.withColumns({into: F.col("_language.lang"), score: F.col("_language.score")}).drop("_language")
