"""Token counts of a unigram tokenizer, without making the tokens.

A unigram tokenizer cuts text into the pieces of its vocabulary with the largest sum of
scores. An Aho-Corasick automaton lists all pieces that end at each character; from left
to right, only the best sum so far and its number of pieces are carried. Of equal sums the
one whose last piece begins first is kept, and a character that is no piece of its own can
be an unknown one, as the tokenizer does it.

No piece goes beyond the begin of a word, so words are counted on their own, each
different one once.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"
UNKNOWN_PENALTY = 10.0  # below the lowest score of a piece
WORD = re.compile(f"{SPACE}+[^{SPACE}]*|[^{SPACE}]+")
MAX_KNOWN_WORDS = 400_000  # remembered at once by a task


@dataclass
class UnigramVocabulary:
    """Pieces with scores. With ``bytes_for_unknown``, an unknown character is a piece per UTF-8 byte."""

    scores: dict[str, float]
    bytes_for_unknown: bool

    @classmethod
    def load(cls, model_file: str) -> UnigramVocabulary:
        """Pieces and scores of a SentencePiece model file."""
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        ids = range(model.get_piece_size())
        special = (model.is_control, model.is_unknown, model.is_byte, model.is_unused)
        plain = [i for i in ids if not any(kind(i) for kind in special)]
        return cls({model.id_to_piece(i): model.get_score(i) for i in plain}, any(map(model.is_byte, ids)))


class TokenCounter(dict):
    """Number of pieces and best score of each word; a word is worked out when first asked for."""

    def __init__(self, vocabulary: UnigramVocabulary):
        super().__init__()
        self.vocabulary = vocabulary
        self.unknown = min(vocabulary.scores.values(), default=0.0) - UNKNOWN_PENALTY
        self.pieces = ahocorasick.Automaton()
        for piece, score in vocabulary.scores.items():
            self.pieces.add_word(piece, (len(piece), score))
        if len(self.pieces):
            self.pieces.make_automaton()
        inside = any(SPACE in p.lstrip(SPACE) for p in vocabulary.scores)
        self.words = re.compile("(?s).+") if inside or SPACE not in vocabulary.scores else WORD

    def __missing__(self, word: str) -> tuple[int, float]:
        size = len(word)
        ending: list[list[tuple[int, float]]] = [[] for _ in range(size)]
        for end, piece in self.pieces.iter(word) if len(self.pieces) else ():
            ending[end].append(piece)  # the longest comes first
        # Best sum, number of pieces, and whether the last is an unknown one, up to each character.
        totals, counts, unknown = [0.0] * (size + 1), [0] * (size + 1), [False] * (size + 1)
        for end, found in enumerate(ending, 1):
            best, start, length = None, end - 1, 0
            for length, score in found:
                total = totals[end - length] + score
                if best is None or total > best:
                    best, start = total, end - length
            if length == 1 or (best is not None and totals[end - 1] + self.unknown <= best):
                totals[end], counts[end] = best, counts[start] + 1
                continue
            more = len(word[end - 1].encode()) if self.vocabulary.bytes_for_unknown else not unknown[end - 1]
            totals[end], counts[end], unknown[end] = totals[end - 1] + self.unknown, counts[end - 1] + more, True
        if len(self) >= MAX_KNOWN_WORDS:
            self.clear()
        self[word] = counts[size], totals[size]
        return self[word]

    def count(self, text: str) -> tuple[int, float]:
        """Number of tokens of ``text`` and their score; none for an empty text."""
        spaced = f"{SPACE}{text}".replace(" ", SPACE) if text else ""
        tokens, total = 0, 0.0
        for word, times in Counter(self.words.findall(spaced)).items():
            n, score = self[word]
            tokens += times * n
            total += times * score
        return tokens, total


def with_token_counts(docs: DataFrame, vocabulary: UnigramVocabulary, text_col: str = "text") -> DataFrame:
    """``docs`` with ``n_tokens`` and ``token_score`` of each text; a null or empty text has 0 tokens.

    Columns with the names of the new ones are replaced.
    """

    @F.pandas_udf("n bigint, score double")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        counter = TokenCounter(vocabulary)
        for texts in batches:
            yield pd.DataFrame([counter.count(t or "") for t in texts], columns=["n", "score"])

    found = docs.withColumn("_tokens", count(F.col(text_col)))
    return found.withColumns({"n_tokens": F.col("_tokens.n"), "token_score": F.col("_tokens.score")}).drop("_tokens")
