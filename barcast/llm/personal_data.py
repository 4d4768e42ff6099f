"""Personal data in texts: patterns, and a conditional random field for what they miss.

Patterns find email addresses, IP addresses, card numbers and phone numbers in their usual
form. A linear-chain conditional random field then labels every word of a text from its
shape: it also finds numbers that stand next to each other, or lack the sign that a pattern
needs. It is trained from a small labelled table.

A word without a digit, ``@`` or ``+`` is always ordinary and cuts the chain. So the best labels of
a whole text come from its short stretches of other words, which are decoded together.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barcast.llm.text_arrays import NOT_SPACE, flat_text, split_words, text_slices

KINDS = ("email", "ip", "card", "phone")
EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

Span = tuple[int, int, int]  # kind number, start, end


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def passes_luhn(digits: str) -> bool:
    """Check digit of card numbers."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def _is_ip(text: str) -> bool:
    parts = [p.lstrip("0") for p in text.split(".")]
    return IP.fullmatch(text) is not None and all(len(p) <= 3 and int(p or 0) <= 255 for p in parts)


def _is_card(text: str) -> bool:
    digits = _digits(text)
    return 13 <= len(digits) <= 19 and passes_luhn(digits)


# Sign that a text must hold, pattern, and what a match must meet, by kind.
PATTERNS: tuple[tuple[str, re.Pattern[str], Callable[[str], bool]], ...] = (
    ("@", EMAIL, bool),
    (".", IP, _is_ip),
    ("", CARD, _is_card),
    ("+", PHONE, lambda t: 9 <= len(_digits(t)) <= 15),
)


def pattern_spans(text: str) -> list[Span]:
    """All matches of the patterns, by kind and start."""
    return [
        (kind, m.start(), m.end())
        for kind, (sign, pattern, valid) in enumerate(PATTERNS)
        if sign in text
        for m in pattern.finditer(text)
        if valid(m[0])
    ]


# Labels: ordinary, and for each kind the first word and the further words of a span.
N_LABELS = 1 + 2 * len(KINDS)
TELLING = np.zeros(256, bool)  # bytes of words that the field looks at
TELLING[list(b"0123456789@+")] = True
LEFT, RIGHT = "\"'<[{*#$%&|:;,.!?=", "\"'>]}*#$%&|:;,.!?="  # not part of personal data


def word_features(word: str) -> list[str]:
    """What the field knows about a word: its shape, and checks of its digits."""
    core = word.lstrip(LEFT).rstrip(RIGHT)
    digits = _digits(core)
    shape = re.sub("[a-z]+", "x", re.sub("[A-Z]+", "X", re.sub("[^\x00-\x7f]+", "x", core)))
    layout = re.sub("[0-9]+", lambda m: str(len(m[0])) if len(m[0]) < 20 else "n", shape)
    return [
        f"layout {layout[:20]}",
        f"shape {re.sub('[0-9]+', '9', shape)[:12]}",
        f"digits {min(len(digits), 20)}",
        f"starts {shape[:1] if not shape[:1].isdigit() else '9'}",
        f"address {EMAIL.fullmatch(core) is not None}",
        f"ip {_is_ip(core)}",
        f"card {_is_card(core)}",
        f"letters {'x' in shape.lower()}",
    ]


@dataclass
class ShapeField:
    """Weights of features and of neighbouring labels; a text has ordinary words before and after it."""

    weights: dict[str, np.ndarray]
    moves: np.ndarray

    def emissions(self, words: Iterable[str]) -> np.ndarray:
        none = np.zeros(N_LABELS)
        rows = [sum((self.weights.get(f, none) for f in word_features(w)), none) for w in words]
        return np.array(rows).reshape(-1, N_LABELS)

    def decode(self, emissions: np.ndarray, first: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Best labels of several stretches of words, each between ordinary words."""
        order = np.argsort(-sizes, kind="stable")
        first, sizes = first[order], sizes[order]
        labels = np.zeros(len(emissions), np.int64)
        score, came = self.moves[0] + emissions[first], []
        for step in range(1, sizes.max(initial=0)):
            n = np.count_nonzero(sizes > step)
            ways = score[:n, :, None] + self.moves
            came.append(ways.argmax(axis=1))
            score[:n] = ways.max(axis=1) + emissions[first[:n] + step]
        label = (score + self.moves[:, 0]).argmax(axis=1)
        for step in range(sizes.max(initial=0) - 1, -1, -1):
            n = np.count_nonzero(sizes > step)
            labels[first[:n] + step] = label[:n]
            if step:
                label[:n] = came[step - 1][np.arange(n), label[:n]]
        return labels


def _labelled_words(text: str, spans: Iterable[Span]) -> tuple[list[str], list[int]]:
    words, labels, last = [], [], None
    for m in re.finditer(r"[^\x20\x09-\x0D]+", text):
        span = next((s for s in spans if s[1] < m.end() and m.start() < s[2]), None)
        words.append(m[0])
        labels.append(0 if span is None else 1 + 2 * span[0] + (span == last))
        last = span
    return words, labels


def train(rows: list[tuple[str, list[Span]]], penalty: float = 0.01, steps: int = 200, rate: float = 0.1) -> ShapeField:
    """The field with the best penalised likelihood of labelled ``rows``, by gradient steps.

    Rows are short texts with their spans. All are held at once, so the table has to be small.
    """
    lines = [x for x in (_labelled_words(*row) for row in rows) if x[0]]
    telling = dict.fromkeys(w for words, _ in lines for w in words if re.search("[0-9@+]", w))
    numbers = {w: k for k, w in enumerate(telling)}
    features = {f: k for k, f in enumerate(dict.fromkeys(f for w in numbers for f in word_features(w)))}
    has = np.zeros((len(numbers), len(features)))
    for word, k in numbers.items():
        has[k, [features[f] for f in word_features(word)]] = 1
    longest = max((len(words) for words, _ in lines), default=0)
    word, label = (np.full((longest, len(lines)), fill) for fill in (-1, 0))
    for k, (words, labels) in enumerate(lines):
        word[: len(words), k], label[: len(words), k] = [numbers.get(w, -1) for w in words], labels
    inside, one = word >= 0, np.eye(N_LABELS)
    known = one[label]
    before = np.concatenate([one[np.zeros((1, len(lines)), int)], one[label]])
    after = np.concatenate([one[label], one[np.zeros((1, len(lines)), int)]])
    seen_moves = np.einsum("tni,tnj->ij", before, after)
    weights, moves = np.zeros((len(features), N_LABELS)), np.zeros((N_LABELS, N_LABELS))
    means = [np.zeros_like(weights), np.zeros_like(moves)]
    squares = [np.zeros_like(weights), np.zeros_like(moves)]
    for step in range(1, steps + 1 if lines else 1):
        scores = has @ weights
        chance = np.exp(scores - scores.max(axis=1, keepdims=True))[word]
        chance[~inside] = one[0]  # always ordinary, also beyond the end of a line
        go = np.exp(moves)
        forward, backward = np.empty((2, longest + 1, len(lines), N_LABELS))
        forward[0], backward[-1] = one[0], go[:, 0]
        for t in range(longest):
            now = (forward[t] @ go) * chance[t]
            forward[t + 1] = now / now.sum(axis=1, keepdims=True)
        for t in range(longest - 1, -1, -1):
            now = (backward[t + 1] * chance[t]) @ go.T
            backward[t] = now / now.sum(axis=1, keepdims=True)
        # Expected labels and neighbours under the present weights.
        expected = forward[1:] * backward[1:]
        expected /= expected.sum(axis=2, keepdims=True)
        ahead = np.concatenate([chance * backward[1:], one[np.zeros((1, len(lines)), int)]])
        total = np.einsum("tni,ij,tnj->tn", forward, go, ahead, optimize=True)
        expected_moves = go * np.einsum("tni,tnj->ij", forward / total[:, :, None], ahead)
        per_word = np.zeros((len(numbers), N_LABELS))
        np.add.at(per_word, word[inside], (known - expected)[inside])
        slopes = has.T @ per_word - penalty * len(lines) * weights, seen_moves - expected_moves - penalty * len(lines) * moves
        for k, (value, slope) in enumerate(zip((weights, moves), slopes, strict=True)):
            slope = slope / len(lines)
            means[k] = 0.9 * means[k] + 0.1 * slope
            squares[k] = 0.999 * squares[k] + 0.001 * slope**2
            value += rate * means[k] / (1 - 0.9**step) / (np.sqrt(squares[k] / (1 - 0.999**step)) + 1e-8)
    return ShapeField({f: weights[k] for f, k in features.items()}, moves)


# Written forms for the labelled table: # is any digit, d a part of an address, a and b names.
FORMS = {
    "email": ["a.b@b.example.com", "a##@a.example.org", "a@b.example", "a_b@b-a.example.net"],
    "ip": ["d.d.d.d", "d.d.d.d:####"],
    "card": ["################", "#### #### #### ####", "####-####-####-####", "#### ###### #####"],
    "phone": [
        "+# (###) ###-####",
        "+## ### #######",
        "+## ## #### ####",
        "+#-###-###-####",
        "(###) ###-####",
        "###-###-####",
        "001 ### ### ####",
        "0### ### ####",
    ],
    "": [
        *("####-##-##", "##/##/####", "##.##.####", "##:##", "####", "##", "#", "#.#", "#.##", "#,###", "####-####"),
        *("$##.##", "##%", "v#.#.#", "#.#.##", "a##", "a-#", "a/####/b", "######", "########", "################"),
        *("978-#-##-######-#", "(####)", "#x##", "@a", "a@", "+#", "+##%", "a+b", "#######", "##-##", "####a##b####"),
    ],
}
NAMES = ("river", "stone", "mail", "garden", "cloud")


def made_up_examples(rows: int = 1000, seed: int = 0) -> list[tuple[str, list[Span]]]:
    """A labelled table of short texts: seeded, made-up personal data and other numbers among words."""
    rng = np.random.default_rng(seed)

    def written(kind: str) -> str:
        form = rng.choice(FORMS[kind])
        parts = {
            "#": lambda: str(rng.integers(10)),
            "d": lambda: str(rng.integers(256)),
            "a": lambda: str(rng.choice(NAMES)),
            "b": lambda: str(rng.choice(NAMES)),
        }
        letters = "#d" if kind == "ip" else "#ab"
        text = "".join(parts[c]() if c in letters and "example" not in form[i - 7 : i + 7] else c for i, c in enumerate(form))
        if kind == "card" or (not kind and len(_digits(text)) == 16):
            # The last digit decides whether it can be a card number.
            text = next(t for t in (text[:-1] + str(k) for k in range(10)) if passes_luhn(_digits(t)) == bool(kind))
        return text

    table = []
    for _ in range(rows):
        text, spans = "", []
        for _ in range(rng.integers(1, 5)):
            text += " ".join(rng.choice(NAMES, rng.integers(0, 4)))
            text += " " if text and text[-1] != " " else ""
            kind = int(rng.integers(-len(KINDS), len(KINDS)))
            value = written(KINDS[kind] if kind >= 0 else "")
            spans += [(kind, len(text), len(text) + len(value))] if kind >= 0 else []
            text += value + rng.choice(["", "", ".", ",", "%%%"]) + " "
        table.append((text, spans))
    return table


def _could_be(kind: int, text: str) -> bool:
    """The exact check of a span that the field found."""
    if KINDS[kind] == "phone":
        return 9 <= len(_digits(text)) <= 15
    found = PATTERNS[kind][1].search(text)
    return found is not None and PATTERNS[kind][2](found[0])


def field_spans(column: pa.Array, model: ShapeField) -> dict[int, list[Span]]:
    """Spans that the field finds in each text, by the number of the text; offsets count characters."""
    words = replace(split_words(column, NOT_SPACE), data=flat_text(column)[0])
    if not len(words.starts):
        return {}
    telling = np.append(0, np.cumsum(TELLING[words.data]))
    doubtful = np.flatnonzero(telling[words.ends] > telling[words.starts])
    if not len(doubtful):
        return {}
    places = zip(words.starts[doubtful].tolist(), words.ends[doubtful].tolist(), strict=True)
    spelled = [words.data[a:b].tobytes().decode() for a, b in places]
    different = {w: k for k, w in enumerate(dict.fromkeys(spelled))}
    number = np.fromiter(map(different.__getitem__, spelled), np.int64, len(spelled))
    closed = np.array([w[-1] in RIGHT for w in different])[number]
    text = words.text_of()
    new = np.ones(len(doubtful), bool)
    new[1:] = (np.diff(doubtful) > 1) | (np.diff(text[doubtful]) > 0)
    first = np.flatnonzero(new)
    labels = model.decode(model.emissions(different)[number], first, np.diff(np.append(first, len(doubtful))))
    kinds = np.where(labels > 0, (labels - 1) // 2, -1)
    begins = new | (labels % 2 == 1) | (kinds != np.append(-1, kinds[:-1])) | np.append(True, closed[:-1])
    begin_of_text = flat_text(column)[1]
    found: dict[int, list[Span]] = {}
    starts = np.flatnonzero(begins)
    for at, after in zip(starts.tolist(), np.append(starts[1:], len(doubtful)).tolist(), strict=True):
        if kinds[at] < 0:
            continue
        t, a, b = int(text[doubtful[at]]), words.starts[doubtful[at]], words.ends[doubtful[after - 1]]
        value = words.data[a:b].tobytes().decode()
        core = value.lstrip(LEFT).rstrip(RIGHT)
        if _could_be(int(kinds[at]), core):
            before = words.data[begin_of_text[t] : a]
            start = int(np.count_nonzero(before & 0xC0 != 0x80)) + len(value) - len(value.lstrip(LEFT))
            found.setdefault(t, []).append((int(kinds[at]), start, start + len(core)))
    return found


def personal_spans(column: pa.Array, model: ShapeField) -> list[list[tuple[int, int, int, bool]]]:
    """Spans of each text by kind and start, and whether a pattern found them.

    Of the spans of the field, those that touch one of a pattern are left out.
    """
    added = field_spans(column, model)
    out = []
    for t, text in enumerate(column.to_pylist()):
        known = pattern_spans(text or "")
        more = [s for s in added.get(t, ()) if not any(s[1] < b and a < s[2] for _, a, b in known)]
        out.append(sorted([(*s, True) for s in known] + [(*s, False) for s in more]))
    return out


def with_personal_spans(
    docs: DataFrame, model: ShapeField, keep: tuple[str, ...] = ("doc_id",), text_col: str = "text"
) -> DataFrame:
    """Columns ``keep`` of every row and ``personal``, the array of all spans of personal data in its text.

    A span has ``kind``, ``start``, ``end`` (characters from 0, end exclusive) and ``by_pattern``. Spans
    are in order of kind, then start; a null or empty text has none.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("by_pattern", pa.bool_())]))
        for batch in batches:
            for part in text_slices(batch, "personal"):
                spans = personal_spans(part.column("personal"), model)
                named = [[(KINDS[k], a, b, known) for k, a, b, known in row] for row in spans]
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], pa.array(named, kind)], [*keep, "personal"])

    picked = docs.select(*keep, F.col(text_col).alias("personal"))
    kinds = [f"`{c}` {picked.schema[c].dataType.simpleString()}" for c in keep]
    spans = "personal array<struct<kind:string,start:int,end:int,by_pattern:boolean>>"
    return picked.mapInArrow(run, ", ".join([*kinds, spans]))


def span_list(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
