"""The corpus jobs as they are called: results by brute force, folds, and a table without documents."""

from __future__ import annotations

import hashlib
import re
import zlib

import numpy as np
import pytest
import xxhash

from barcast.llm import jobs

LOWER = {c: c + 32 for c in range(65, 91)}
PER_DOCUMENT = ("benchmark_overlap", "rule_verdicts", "near_duplicate_groups", "secret_report", "personal_report")
LEARNED = ("quality_scores", "toxicity_scores", "predicted_languages")


def texts(spark, folder, table="documents", key="doc_id"):
    rows = spark.read.parquet(f"{folder}/{table}.parquet").select(key, "text").collect()
    return [(r[0], r[1] or "") for r in rows]


def found(job, spark, folder, *columns):
    return sorted((tuple(r) for r in job(spark, folder).select("doc_id", *columns).collect()), key=repr)


def digest(parts):
    return hashlib.sha256(",".join(parts).encode()).hexdigest()


def test_benchmark_overlap(spark, odd_dir):
    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.translate(LOWER))

    windows: dict[tuple, set] = {}
    for item, text in texts(spark, odd_dir, "benchmark", "item_id"):
        own = words(text)
        for k in range(max(1, len(own) - 9)) if own and item is not None else ():
            windows.setdefault(tuple(own[k : k + 10]), set()).add(str(item))
    want = []
    for doc, text in texts(spark, odd_dir):
        own, hit, items = words(text), set(), set()
        for size in {len(w) for w in windows}:
            for k in range(len(own) - size + 1):
                if held := windows.get(tuple(own[k : k + size])):
                    hit |= set(range(k, k + size))
                    items |= held
        want.append((doc, len(own), len(hit), len(items), digest(sorted(items)), bool(hit)))
    columns = ("n_words", "n_hit", "n_items", "items_sha256", "contaminated")
    assert found(jobs.benchmark_overlap, spark, odd_dir, *columns) == sorted(want, key=repr)


def test_rule_verdicts(spark, odd_dir):
    want = []
    for doc, text in texts(spark, odd_dir):
        own = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        places: dict[tuple, list] = {}
        for k in range(len(own) - 7):
            places.setdefault(tuple(own[k : k + 8]), []).append(k)
        repeated = {i for at in places.values() if len(at) > 1 for k in at for i in range(k, k + 8)}
        failed = len(own) < 20 or 100 * len(repeated) > 30 * len(own)
        symbols = len(re.findall(r"[#*$%&|<>]", text))
        want.append((doc, len(own), sum(map(len, own)), symbols, len(lines) - len(set(lines)), len(repeated), failed))
    columns = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")
    assert found(jobs.rule_verdicts, spark, odd_dir, *columns) == sorted(want, key=repr)


def test_near_duplicate_groups(spark, odd_dir):
    docs, prints = texts(spark, odd_dir), []
    for _, text in docs:
        own = re.findall(r"[^\x20\x09-\x0D]+", text.translate(LOWER))
        shingles = [" ".join(own[k : k + 4]) for k in range(max(1, len(own) - 3))] if own else []
        hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
        prints.append(sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)))
    different = np.array(sorted(set(prints)), np.uint64)
    group = np.arange(len(different))
    near = np.bitwise_count(different[:, None] ^ different) <= 4
    while True:  # every text takes the smallest group that it is linked to
        smaller = np.where(near, group, len(group)).min(axis=1)
        if (smaller == group).all():
            break
        group = smaller
    groups = group[np.searchsorted(different, np.array(prints, np.uint64))]
    first = {g: min(d for (d, _), own in zip(docs, groups, strict=True) if own == g) for g in set(groups)}
    want = [(d, f"{p:016x}", first[g]) for (d, _), p, g in zip(docs, prints, groups, strict=True)]
    assert found(jobs.near_duplicate_groups, spark, odd_dir, "fingerprint", "component_id") == sorted(want, key=repr)


def test_secret_report(spark, odd_dir):
    name = r"(?i:(password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)"
    want = []
    for doc, text in texts(spark, odd_dir):
        spans = [(m.start(), 0, "assign", m.end()) for m in re.finditer(name, text, re.ASCII) if len(m[2]) >= 12]
        spans += [(m.start(), 1, "access", m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
        spans += [(m.start(), 2, "hex", m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]
        counts = [sum(s[1] == k for s in spans) for k in range(3)]
        want.append((doc, *counts, digest(f"{kind}:{a}:{b}" for a, _, kind, b in sorted(spans))))
    columns = ("n_assign", "n_access", "n_hex", "base_sha256")
    assert found(jobs.secret_report, spark, odd_dir, *columns) == sorted(want, key=repr)


@pytest.mark.parametrize("name", LEARNED)
def test_learned_jobs_tell_held_out_documents(spark, odd_dir, name):
    parts, rest = (4, 2) if name == "predicted_languages" else (5, 0)
    result = getattr(jobs, name)(spark, odd_dir).collect()
    assert sorted(r["doc_id"] for r in result) == sorted(d for d, _ in texts(spark, odd_dir))
    for r in result:
        assert r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % parts == rest) and 0 <= r["score"] <= 1
        if name != "predicted_languages":
            assert r["predicted"] == int(r["score"] >= (0.3 if name == "quality_scores" else 0.5))


def test_no_documents_give_no_rows(spark, odd_dir, tmp_path):
    for table in ("documents", "labels", "benchmark"):
        rows = spark.read.parquet(f"{odd_dir}/{table}.parquet")
        rows.where("false" if table == "documents" else "true").write.parquet(f"{tmp_path}/{table}.parquet")
    for name in (*PER_DOCUMENT, *LEARNED, "mixed_corpus", "token_totals"):
        assert getattr(jobs, name)(spark, str(tmp_path)).collect() == [], name
