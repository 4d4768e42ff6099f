"""Groups and links of two tokenizers, against a plain walk over their tokens."""

from __future__ import annotations

import os
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from barcast.llm import jobs, token_alignment

# Made up for the test: white space, control strings, characters that a tokenizer changes, long runs.
TEXTS = [None, "", " ", "a", "a  b\n\n  c \n d ", "é▁x", "日本語のテキスト " * 3, "\x1c x\x85y", "🎉 <|endoftext|></s>"]
TEXTS += ["ab" * 2000, "word " * 500, "twice the same", "twice the same"]


@pytest.fixture(scope="module")
def files():
    names = ("byte_bpe_50k.tiktoken", "piece_bpe_32k.model")
    return token_alignment.TokenizerFiles.read(*[os.path.join(os.environ["TOKENIZER_DIR"], n) for n in names])


@pytest.fixture(scope="module")
def byte_level():
    """The same vocabulary in another library."""
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    return tokenizer


def plain_alignment(text, known, byte_level):
    """Tokens of the whole text, cut at each common end."""
    ids = byte_level.encode(f" {text}", add_special_tokens=False).ids, known.pieces.encode(text or "")
    spelled = [[table[i] for i in side] for table, side in zip(known.spelled, ids, strict=True)]
    if not text or any(b"".join(s) != f" {text}".encode() for s in spelled):
        return "", Counter()
    ends = [np.cumsum([len(t) for t in s]).tolist() for s in spelled]
    groups, at, links = [], [0, 0], Counter()
    for cut in sorted(set(ends[0]) & set(ends[1])):
        to = [e.index(cut) + 1 for e in ends]
        groups.append("|".join(",".join(map(str, i[a:b])) for i, a, b in zip(ids, at, to, strict=True)))
        for i in range(at[0], to[0]):
            for j in range(at[1], to[1]):
                begins = ends[0][i] - len(spelled[0][i]), ends[1][j] - len(spelled[1][j])
                links[ids[0][i], ids[1][j]] += max(begins) < min(ends[0][i], ends[1][j])
        at = to
    return ";".join(groups), +links


def test_alignment_equals_a_plain_walk(spark, files, byte_level, odd_dir):
    texts = TEXTS + [r[0] for r in spark.read.parquet(f"{odd_dir}/documents.parquet").select("text").limit(60).collect()]
    docs = spark.createDataFrame([(k, t, "clash") for k, t in enumerate(texts)], "doc_id long, text string, links string")
    known = token_alignment.PartAligner(files)
    want = [plain_alignment(t, known, byte_level) for t in texts]
    rows = token_alignment.aligned_tokens(docs, files).where("row is not null").orderBy("id").collect()
    for row, (groups, links) in zip(rows, want, strict=True):
        assert row["groups"] == groups
        assert {(x["a"], x["b"]): x["times"] for x in row["links"]} == links
        assert row["n_links"] == links.total() == max(0, row["n_a"] + row["n_b"] - row["n_groups"])


def test_counts_over_the_corpus(spark, tmp_path):
    texts = ["silver river", "silver", None, "river rivers"]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    rows = jobs.aligned_tokenizers(spark, str(tmp_path)).orderBy("doc_id").collect()
    assert [r["n_best"] for r in rows] == [r["n_links"] for r in rows]  # every id has one partner here
    assert rows[1]["count_sum"] == 2 * rows[1]["n_links"]
    assert tuple(rows[2])[1:] == (0, 0, 0, 0, 0, 0, "")


def test_totals_are_the_sum_of_all_texts(spark, files, odd_dir, monkeypatch):
    monkeypatch.setattr(token_alignment, "MAX_KNOWN_PARTS", 300)
    monkeypatch.setattr(token_alignment, "SLICE_BYTES", 20_000)
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    rows = token_alignment.aligned_tokens(docs, files).select("row", "links").collect()
    sums = Counter(), Counter()
    for row, links in rows:
        for a, b, times in links:
            sums[row is None][a, b] += times
    assert sums[0] == sums[1] and len([r for r in rows if r[0] is None]) > 2


def test_cuts_far_from_the_middle():
    a, b = np.arange(1, 1001), np.array([3, 999, 1000])
    assert token_alignment.shared_cuts(a, b, np.array([999])).tolist() == [2, 998, 999]
    assert token_alignment.shared_cuts(a, np.array([1000]), np.array([999])).tolist() == [999]


def test_no_documents(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    assert jobs.aligned_tokenizers(spark, str(tmp_path)).count() == 0
