"""Secrets in texts: key patterns, and tokens that read like random strings.

Three patterns find assigned passwords and keys, access key ids and long hexadecimal
numbers. What they miss is judged by two character Markov models, one of random strings
and one of ordinary identifiers: a long token is a secret if its log-likelihood ratio per
character is above a threshold. Both are trained from labelled strings.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "random")
ASSIGN = re.compile(
    r"(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", re.IGNORECASE | re.ASCII
)
ASSIGN_HINT = re.compile(r"pass|secret|token|api", re.IGNORECASE | re.ASCII)
MIN_VALUE = 12
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
MIN_ACCESS = 18
HEX = re.compile(r"[0-9a-f]{16,}")  # longest runs, so the same as all runs of 16 and more
TOKEN = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
MAX_TRAINED = 200  # characters of a string that are used to train
WORD = re.compile(rf"[A-Za-z0-9+/_=-]{{8,{MAX_TRAINED}}}")  # longer strings are cut into pieces

# Words that are usual in names and paths.
CODE_WORDS = """src main java com example org wiki history index user local share lib config test module
package static assets image public http www html report document version data model service request
response client server manager controller factory builder readme license download article category page
product archive blog news search result window system network memory process thread string number value
error message handler event listener default settings template style script python include source""".split()

ALPHABET = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/_=-."
SYMBOL = np.full(128, len(ALPHABET), np.uint8)
SYMBOL[[ord(c) for c in ALPHABET]] = np.arange(len(ALPHABET))


def _symbols(text: str) -> np.ndarray:
    return SYMBOL[np.frombuffer(text.encode("ascii", "replace"), np.uint8)]


@dataclass
class MarkovRatio:
    """Log-likelihood ratio of each pair of characters: random strings over identifiers."""

    ratio: np.ndarray
    threshold: float

    @classmethod
    def fit(cls, secrets: list[str], ordinary: list[str], threshold: float = 0.5, smoothing: float = 0.5) -> MarkovRatio:
        """First-order models of both classes, with ``smoothing`` added to each count."""
        logs = []
        for texts in (secrets, ordinary):
            counts = np.full((len(ALPHABET) + 1,) * 2, smoothing)
            for t in texts:
                s = _symbols(t)
                np.add.at(counts, (s[:-1], s[1:]), 1)
            logs.append(np.log(counts / counts.sum(axis=1, keepdims=True)))
        return cls(logs[0] - logs[1], threshold)

    def score(self, token: str) -> float:
        """Mean ratio per pair of characters; 0 for a single character."""
        s = _symbols(token)
        return float(self.ratio[s[:-1], s[1:]].mean()) if len(s) > 1 else 0.0


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """Start, kind number and end of every match of the patterns, in order."""
    found = []
    if ASSIGN_HINT.search(text):
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= MIN_VALUE]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if m.end() - m.start() >= MIN_ACCESS]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(found)


def secret_spans(text: str, model: MarkovRatio) -> list[tuple[int, int, int]]:
    """Pattern spans, and tokens or parts of tokens outside them that the model takes for random strings."""
    known = pattern_spans(text)
    rest = _blanked(text, known) if known else text
    added = [(m.start(), 3, m.end()) for m in TOKEN.finditer(rest) if model.score(m[0]) > model.threshold]
    return sorted(known + added)


def _blanked(text: str, spans: list[tuple[int, int, int]]) -> str:
    """``text`` with spaces in place of the spans; all other characters keep their places."""
    out, at = [], 0
    for start, _, end in spans:
        out += [text[at:start], " " * (end - max(at, start))]
        at = max(at, end)
    return "".join([*out, text[at:]])


def redact(text: str, spans: list[tuple[int, int, int]], mask: str = "[SECRET]") -> str:
    """``text`` with every span replaced by ``mask``; overlapping spans are replaced once."""
    out, at = [], 0
    for start, _, end in spans:
        if start >= at:
            out += [text[at:start], mask]
        at = max(at, end)
    return "".join([*out, text[at:]])


def random_strings(n: int, seed: int = 0) -> list[str]:
    """Seeded strings of 20 to 63 characters: a third each hexadecimal, alphanumeric and base64."""
    rng = np.random.default_rng(seed)
    alphabets = [list("0123456789abcdef"), list(ALPHABET[:62]), list(ALPHABET[:64])]
    return ["".join(rng.choice(alphabets[i % 3], rng.integers(20, 64))) for i in range(n)]


def ordinary_strings(n: int, seed: int = 0) -> list[str]:
    """Seeded names and paths of words that are usual in code and addresses, and ruled lines."""
    rng = np.random.default_rng(seed)
    found = []
    for k in range(n):
        if k % 10 == 0:
            found.append(str(rng.choice(list("-=_+/"))) * int(rng.integers(16, 80)))
            continue
        words = [str(w) for w in rng.choice(CODE_WORDS, rng.integers(2, 7))]
        if rng.random() < 0.3:
            words.append(str(rng.integers(10_000)))
        mark = str(rng.choice(["/", "/", "_", "_", "-", "=", "+", ""]))
        name = mark.join([words[0], *(w if mark and rng.random() < 0.7 else w.capitalize() for w in words[1:])])
        found.append(name.upper() if rng.random() < 0.25 else name)
    return found


def training_strings(text: str) -> tuple[list[str], list[str]]:
    """Secrets that the patterns find in a text, without the name before them, and its other long strings."""
    spans = pattern_spans(text)
    values = [ASSIGN.fullmatch(text[a:b])[2] if k == 0 else text[a:b] for a, k, b in spans]
    return values, WORD.findall(_blanked(text, spans))


def train_model(docs: DataFrame, text_col: str = "text", max_texts: int = 2000, max_strings: int = 20_000) -> MarkovRatio:
    """The two models, trained from labelled strings of about ``max_texts`` texts of ``docs``.

    Secrets are the strings that the patterns find there and as many seeded random strings as
    there are texts. Ordinary are the other strings of 8 and more characters, cut as tokens
    are, and seeded names and paths. Of both kinds from texts, at most ``max_strings`` are used.
    Distinct texts and strings are picked by their hash, the same ones in every run.

    The threshold is set with a third of the ordinary strings that is held out, and new random
    ones: at most one in a thousand ordinary strings and about 98 % of the random ones are above it.
    """

    @F.pandas_udf("array<struct<secret:boolean,value:string>>")
    def labelled(texts: pd.Series) -> pd.Series:
        found = map(training_strings, texts)
        return pd.Series([[(True, v) for v in a] + [(False, v) for v in b] for a, b in found])

    texts = docs.select(F.col(text_col).alias("text")).where("text is not null").withColumn("place", F.xxhash64("text"))
    share = max(1, texts.select(F.approx_count_distinct("place")).first()[0] // max_texts)
    picked = texts.where(F.pmod("place", F.lit(share)) == 0).dropDuplicates(["place"])
    strings = picked.select(F.explode(labelled("text")).alias("of")).select("of.*").distinct()
    rows = strings.orderBy(F.xxhash64("value"), "secret").limit(max_strings).collect()
    secrets = [v[:MAX_TRAINED] for secret, v in rows if secret] + random_strings(max_texts)
    ordinary = [v for secret, v in rows if not secret] + ordinary_strings(2 * max_texts)
    learned = MarkovRatio.fit(secrets, [v for k, v in enumerate(ordinary) if k % 3])
    names = [learned.score(v) for v in ordinary[::3] if len(v) >= 16]
    keys = [learned.score(v[:20]) for v in random_strings(2000, seed=1)]
    return MarkovRatio.fit(secrets, ordinary, float(max(np.quantile(names, 0.999), np.quantile(keys, 0.02))))


def with_secret_spans(docs: DataFrame, model: MarkovRatio, text_col: str = "text", into: str = "secrets") -> DataFrame:
    """``docs`` with the array ``into`` of all spans of secrets: ``start``, ``kind``, ``end``.

    Spans are in order of start and kind, count characters from 0 and leave out their end.
    Null and empty texts have none. A column named like ``into`` is replaced.
    """

    @F.pandas_udf("array<struct<start:int,kind:string,end:int>>")
    def spans(texts: pd.Series) -> pd.Series:
        return pd.Series([[(a, KINDS[k], b) for a, k, b in secret_spans(t or "", model)] for t in texts])

    return docs.withColumn(into, spans(F.col(text_col)))


def without_secrets(docs: DataFrame, model: MarkovRatio, text_col: str = "text", mask: str = "[SECRET]") -> DataFrame:
    """``docs`` with every secret in its text replaced by ``mask``; null texts stay null."""

    @F.pandas_udf("string")
    def masked(texts: pd.Series) -> pd.Series:
        return pd.Series([None if t is None else redact(t, secret_spans(t, model), mask) for t in texts], dtype=object)

    return docs.withColumn(text_col, masked(F.col(text_col)))


def span_list(spans: str, kinds: tuple[str, ...] = KINDS) -> Column:
    """The spans of the given kinds as text: ``kind:start:end``, joined by commas."""
    named = F.filter(F.col(spans), lambda s: s["kind"].isin(*kinds))
    return F.array_join(F.transform(named, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
