"""The cheapest repair of a conversation, against an exhaustive search and by hand."""

from __future__ import annotations

import heapq
import itertools

from pyspark.sql import functions as F

from barcast.llm import jobs, turn_repair

FOLLOWS = {"": "u", "s": "u", "u": "a", "a": "u"}


def cheapest_by_price(codes):
    """Uniform-cost search over all edits."""
    heap, done = [(0, "", 0, "")], set()
    while heap:
        cost, audit, i, last = heapq.heappop(heap)
        if (i, last) in done:
            continue
        done.add((i, last))
        if i == len(codes) and last in ("", "a"):
            return cost, audit
        to = FOLLOWS[last]
        heapq.heappush(heap, (cost + 5, audit + "I", i, to))
        if i == len(codes):
            continue
        heapq.heappush(heap, (cost + 2, audit + "D", i + 1, last))
        code = codes[i]
        if code != "-":
            role, cost = code.lower(), cost + 5 * code.isupper()
            heapq.heappush(heap, (cost + 1, audit + "R", i + 1, to))
            if role == to or (role == "s" and not last):
                heapq.heappush(heap, (cost, audit + "K", i + 1, role))


def test_search_finds_the_cheapest_edits():
    for n in range(5):
        for codes in map("".join, itertools.product("suaoUS-", repeat=n)):
            assert turn_repair.cheapest_edits(codes) == cheapest_by_price(codes)
    for codes in ("s" * 60, "uua" * 20, "UaS-o" * 12, "auAU-sau" * 8):
        assert turn_repair.cheapest_edits(codes) == cheapest_by_price(codes)


def test_long_conversations_take_time_in_proportion():
    for codes in ("s" * 20_000, "ua-Uos" * 3_000):
        cost, audit = turn_repair.cheapest_edits(codes)
        assert len(audit.replace("I", "")) == len(codes) and cost > 0


# Made up for the test: turns with typical damage.
TURNS = [
    (1, 0, "system", "Be brief."),
    (1, 1, "user", "Hello?"),
    (1, 1, "user", "Hello?"),
    (1, 4, "assistant", " \n"),
    (1, 5, "tool", "It is three."),
    (2, None, "user", "Cut off in the"),
    (2, None, None, None),
    (None, 7, "assistant", "Lost its question."),
]


def test_repaired_turns(spark):
    turns = spark.createDataFrame(TURNS, "conv_id long, turn int, role string, text string")
    turns = turns.withColumn("edit", F.lit("clash")).withColumn("place", F.lit("clash"))
    plans, repaired = turn_repair.repair(turns)
    found = {r["conv_id"]: r for r in plans.collect()}
    counts = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")
    assert [found[1][c] for c in counts] == [2, 1, 1, 0, 2, 5, "KKDDR"]
    assert [found[2][c] for c in counts] == [0, 1, 0, 1, 1, 4, "DD"]
    assert [found[None][c] for c in counts] == [0, 0, 0, 0, 0, 2, "D"]
    texts = [(r["role"], r["text"]) for r in repaired.orderBy("conv_id", "place").collect()]
    assert texts == [("system", "Be brief."), ("user", "Hello?"), ("assistant", "It is three.")]


def test_conversations_without_turns(spark):
    turns = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    (row,) = jobs.repair_digests(turns, spark.createDataFrame([(5,)], "conv_id long")).collect()
    assert row[:8] == (5, 0, 0, 0, 0, 0, 0, "") and row["repaired_sha256"].startswith("e3b0c442")
