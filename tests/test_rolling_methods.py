"""Rolling statistics of one series at a time equal those of window frames, odd values included."""

from __future__ import annotations

from datetime import date, timedelta

import numpy as np

from barcast.operators import features


def test_grouped_statistics_equal_window_frames(spark):
    # Made up for this test: a gap at the start, single gaps, and a value that is no number.
    returns = [None, None] + [((i * 37) % 11 - 5) / 100 for i in range(300)]
    returns[50], returns[290] = None, float("nan")
    rows = [("A", date(2010, 1, 1) + timedelta(days=i), r, float(i % 7)) for i, r in enumerate(returns)]
    series = spark.createDataFrame(rows, "symbol string, bar_date date, log_return double, log_volume double")
    exact, grouped = (features.add_rolling(series, method=m).orderBy("bar_date").collect() for m in ("exact", "grouped"))
    assert len(exact) == len(grouped) == len(rows)
    for want, got in zip(exact, grouped, strict=True):
        assert got[:2] == want[:2] and [x is None for x in got] == [x is None for x in want]
        np.testing.assert_allclose(*(np.array([x for x in r[2:] if x is not None]) for r in (got, want)), rtol=1e-9, atol=1e-12)
