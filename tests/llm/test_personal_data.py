"""Personal data by patterns and by the random field, on numbers made up for the test."""

from __future__ import annotations

import itertools

import numpy as np
import pyarrow as pa
import pytest

from barcast.llm import jobs, personal_data


@pytest.fixture(scope="module")
def model():
    return personal_data.train(personal_data.made_up_examples())


def found(text, model):
    (spans,) = personal_data.personal_spans(pa.array([text], pa.string()), model)
    return [(personal_data.KINDS[k], text[a:b], by_pattern) for k, a, b, by_pattern in spans]


def test_patterns_check_their_matches(model):
    text = "ä x@y.example. 10.0.0.255 10.0.0.256 1.2.3.4.5, 4111-1111 1111 1111 +1 (555) 010-9999"
    assert found(text, model) == [
        ("email", "x@y.example", True),
        ("ip", "10.0.0.255", True),
        ("ip", "1.2.3.4", True),
        ("card", "4111-1111 1111 1111", True),
        ("phone", "+1 (555) 010-9999", True),
    ]


def test_field_finds_what_patterns_miss(model):
    card = "4111111111111111"
    assert found(f"both {card} {card}, too", model) == [("card", card, False)] * 2
    assert found("call (555) 010-4477 today", model) == [("phone", "(555) 010-4477", False)]


def test_ordinary_numbers_are_left_alone(model):
    for text in ("1999-2003, on 2020-01-02 at 12:30", "$30.00 or 25% of 1,000", "978-3-16-148410-0", "a+b @ c", None, " "):
        assert found(text, model) == []


def test_held_out_examples(model):
    rows = personal_data.made_up_examples(400, seed=5)
    spans = personal_data.field_spans(pa.array([t for t, _ in rows]), model)
    true = {(k, *s) for k, (_, row) in enumerate(rows) for s in row}
    got = {(k, *s) for k, row in spans.items() for s in row}
    assert len(true & got) >= 0.95 * len(true) and len(got - true) <= 0.02 * len(true)


def test_decoding_equals_all_paths():
    rng = np.random.default_rng(3)
    n = personal_data.N_LABELS
    field = personal_data.ShapeField({}, rng.normal(size=(n, n)))
    emissions, sizes = rng.normal(size=(10, n)), np.array([3, 1, 2, 4])
    first = np.cumsum(sizes) - sizes
    labels = field.decode(emissions, first, sizes)

    def score(start, path):
        moves = sum(field.moves[a, b] for a, b in itertools.pairwise((0, *path, 0)))
        return moves + sum(emissions[start + k, label] for k, label in enumerate(path))

    for start, size in zip(first, sizes, strict=True):
        best = max(itertools.product(range(n), repeat=int(size)), key=lambda path: score(start, path))
        assert tuple(labels[start : start + size]) == best


def test_report_of_odd_documents(spark, odd_dir, tmp_path):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    docs.selectExpr("*", "1 as personal", "2 as kind").write.parquet(f"{tmp_path}/documents.parquet")
    rows = jobs.personal_report(spark, str(tmp_path)).collect()
    assert len(rows) == docs.count()
    assert all(r["spans"].count("email") >= r["n_email"] for r in rows)
    docs.where("false").write.parquet(f"{tmp_path}/none/documents.parquet")
    assert jobs.personal_report(spark, f"{tmp_path}/none").count() == 0
