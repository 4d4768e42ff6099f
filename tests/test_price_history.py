"""Corporate actions that can't be used, and the best cut of a history into periods."""

from __future__ import annotations

import itertools

import numpy as np
from pyspark.sql import functions as F

from barcast.operators import adjustment, chains, regimes
from barcast.plans import catalog


def test_actions_without_a_factor_are_set_aside(spark):
    bars = spark.createDataFrame([("X", d, 10.0, 9.0) for d in (2, 3, 5)], "symbol string, d int, close double, adj_close double")
    bars = bars.withColumn("bar_date", F.make_date(F.lit(2018), F.lit(1), "d"))
    rows = [
        (1, " x", "split", 3, 2.0, None),
        (1, " x", "split", 3, 2.0, None),
        (2, "X", "split", 4, 0.0, None),
        (3, "X", "dividend", 5, None, 1.0),
        (4, "X", "dividend", 1, None, 1.0),
        (5, "X", "dividend", 4, None, 99.0),
        (6, "X", "dividend", 4, None, None),
        (7, "X", "spin-off", 4, 1.0, 1.0),
        (8, "Y", "split", 4, 2.0, None),
    ]
    actions = spark.createDataFrame(rows, "action_id long, symbol string, kind string, d int, ratio double, amount double")
    actions = actions.withColumn("ex_date", F.make_date(F.lit(2018), F.lit(1), "d")).drop("d")
    line = adjustment.timeline(bars.drop("d"), actions)
    reasons = {r["action_id"]: r["reason"] for r in adjustment.set_aside(line).collect()}
    wanted = {2: "bad_ratio", 4: "no_earlier_close", 5: "dividend_above_price", 6: "bad_amount", 7: "unknown_kind"}
    assert reasons == wanted
    factors = [round(r["factor"], 12) for r in adjustment.adjusted_history(line).orderBy("bar_date").collect()]
    assert factors == [0.45, 0.9, 1.0]  # the split halves the first close, the dividend takes a tenth of both


def cost(changes, edges):
    parts = [changes[a:b] for a, b in itertools.pairwise(edges)]
    return sum(len(p) * np.log(max(p.var(), 1e-12)) + 3 * np.log(len(changes)) for p in parts)


def test_periods_equal_an_exhaustive_search():
    rng = np.random.default_rng(5)
    for n in (5, 6, 11, 14):
        for _ in range(8):
            changes = rng.normal(size=n) * np.repeat(rng.choice([0.01, 1, 5], 7), 2)[:n]
            inner = range(1, n)
            cuts = [(0, *c, n) for k in range(n // 3) for c in itertools.combinations(inner, k)]
            allowed = [e for e in cuts if len(e) == 2 or min(np.diff(e)) >= 3]
            found = regimes.best_periods(changes, shortest=3)
            edges = [0, *(b for _, b in found)]
            assert np.isclose(cost(changes, edges), min(cost(changes, e) for e in allowed))


def test_a_calm_and_a_wild_period_are_told_apart():
    rng = np.random.default_rng(8)
    changes = np.concatenate([rng.normal(0, 0.01, 300), rng.normal(0, 0.05, 200)])
    edges = [b for _, b in regimes.best_periods(changes)]
    assert edges[-1] == 500 and min(abs(e - 300) for e in edges) <= 5


def test_every_change_lies_in_one_period(spark, odd_dir):
    periods = catalog.volatility_regimes(spark, odd_dir)
    changes = catalog.study(spark, odd_dir).groupBy("symbol").agg((F.count("*") - 1).alias("n")).where("n > 0")
    sums = periods.groupBy("symbol").agg(F.sum("changes").alias("m"), F.max("period").alias("last"), F.count("*").alias("rows"))
    rows = changes.join(sums, "symbol", "full").collect()
    assert rows and all(r["n"] == r["m"] and r["last"] == r["rows"] for r in rows)


def test_long_chains_end_at_their_last_symbol(spark):
    links = spark.createDataFrame([(f"s{k}", f"s{k + 1}", 2.0) for k in range(9)], "symbol string, successor string, factor double")
    ends = {r["symbol"]: (r["successor"], r["factor"]) for r in chains.chain_ends(links).collect()}
    assert ends == {f"s{k}": ("s9", 2.0 ** (9 - k)) for k in range(9)}
