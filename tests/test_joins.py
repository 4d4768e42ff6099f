"""The size-checked broadcast: a side within the limit is broadcast, a larger side is
left to the planner, and the join result is the same either way."""

from __future__ import annotations

from barcast.functions.joins import sized_broadcast


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_small_side_is_broadcast_and_large_side_is_not(spark):
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        big = spark.range(0, 1000).withColumnRenamed("id", "k")
        small = spark.range(0, 50).withColumnRenamed("id", "k")
        hinted = big.join(sized_broadcast(small, max_rows=50), "k")
        plain = big.join(sized_broadcast(small, max_rows=49), "k")
        assert "BroadcastHashJoin" in _plan(hinted)
        assert "BroadcastHashJoin" not in _plan(plain)
        assert sorted(r.k for r in hinted.collect()) == sorted(r.k for r in plain.collect()) == list(range(50))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
