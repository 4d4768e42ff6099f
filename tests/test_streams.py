"""The streaming jobs keep the same tables a batch statement computes over all lines,
on the small sample and on the copy with nulls, repeated rows and keys; a second run
over the same lines changes nothing."""

from __future__ import annotations

import os

import pytest
from conftest import data_root
from oracle import compare, duck_frame

from barcast.operators import bars, persistence
from barcast.streaming import jobs

STREAM_CASES = [
    ("stream_latest_bars", jobs.stream_latest_bars, bars.CLEAN_BARS_QUERY_SQL, ("symbol", "bar_date")),
    ("stream_quarantine", jobs.stream_quarantine, bars.QUARANTINE_SQL, ("snap_id",)),
    ("stream_last_close", jobs.stream_last_close, jobs.STREAM_LAST_CLOSE_SQL, ("symbol",)),
    (
        "stream_persistence_forecast",
        jobs.stream_persistence_forecast,
        persistence.STREAM_PERSISTENCE_FORECAST_SQL,
        ("symbol", "horizon"),
    ),
    ("stream_backward_features", jobs.stream_backward_features, jobs.STREAM_BACKWARD_FEATURES_SQL, ("symbol", "bar_date")),
]


@pytest.mark.parametrize("folder", ("sf0.001", "odd"))
@pytest.mark.parametrize("name,job,sql,key", STREAM_CASES, ids=[c[0] for c in STREAM_CASES])
def test_stream_matches_sql(spark, folder, name, job, sql, key):
    data_dir = os.path.join(data_root(), folder)
    want = duck_frame(data_dir, sql)
    problems = compare(job(spark, data_dir), want, key)
    assert not problems, "\n".join(problems)
    problems = compare(job(spark, data_dir), want, key)
    assert not problems, "rerun: " + "\n".join(problems)
