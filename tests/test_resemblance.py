"""Correlated peers and similar periods against SQL that compares every pair, with many blocks too."""

from __future__ import annotations

import os

import numpy as np
import pytest
from conftest import data_root
from oracle import compare, duck_frame

from barcast.operators import resemblance
from barcast.plans import catalog

CASES = [
    (resemblance.correlated_peers, resemblance.CORRELATED_PEERS_SQL),
    (resemblance.similar_periods, resemblance.SIMILAR_PERIODS_SQL),
]


@pytest.mark.parametrize("find,sql", CASES, ids=["correlated_peers", "similar_periods"])
def test_blocks_find_what_all_pairs_give(spark, find, sql):
    data_dir = os.path.join(data_root(), "sf0.01")
    bars = catalog.study(spark, data_dir).persist()
    want = duck_frame(data_dir, sql)
    assert len(want) > 100
    for size in (256, 30):
        problems = compare(find(bars, block_size=size), want, ("symbol", "rank"))
        assert not problems, f"blocks of {size}: " + "\n".join(problems)
    bars.unpersist()


def test_large_blocks_are_compared_in_portions(spark):
    bars = catalog.study(spark, os.path.join(data_root(), "sf0.01")).persist()
    whole = resemblance.correlated_peers(bars).drop("correlation").collect()
    assert len(whole) > 100
    for size in (2048, 12):
        portions = resemblance.correlated_peers(bars, block_size=size, at_once=5)
        assert sorted(portions.drop("correlation").collect()) == sorted(whole)
    bars.unpersist()


def test_constant_and_short_series_have_no_correlation():
    rng = np.random.default_rng(3)
    a = rng.normal(size=(4, 300))
    a[1, :40] = np.nan
    a[2, 100:] = np.nan
    a[3, 40:] = 0.25  # moves only where row 1 has no values
    n, found = resemblance.correlations(a, a, 252)
    assert n[0, 1] == 260 and n[0, 2] == 100
    assert np.isclose(found[0, 1], np.corrcoef(a[0, 40:], a[1, 40:])[0, 1])
    assert np.isnan(found[0, 2]) and np.isnan(found[1, 3]) and not np.isnan(found[0, 3])


def test_nearest_periods_are_those_of_all_distances():
    rng = np.random.default_rng(5)
    changes = rng.normal(size=30_000) * np.repeat(rng.choice([0, 1e-3, 0.02, 0.3], 300), 100)
    changes[20_000:] = changes[:10_000]  # equal distances: the first periods count
    starts = np.arange(len(changes) - 5)
    known = rng.integers(0, 1000, len(starts))
    patterns = np.lib.stride_tricks.sliding_window_view(changes, 6)[rng.integers(0, len(starts), 700)]
    until = np.where(np.arange(700) % 50 == 0, rng.integers(-2, 3, 700), rng.integers(100, 1100, 700))
    query, at, distance = resemblance.nearest_periods(changes, starts, known, patterns, until, 10)
    for i in range(700):
        every = np.sqrt(((np.lib.stride_tricks.sliding_window_view(changes, 6) - patterns[i]) ** 2).sum(axis=1))
        every[known > until[i]] = np.inf
        want = np.argsort(every, kind="stable")[:10]
        want = want[np.isfinite(every[want])]
        assert at[query == i].tolist() == want.tolist()
        assert distance[query == i].tolist() == every[want].tolist()
