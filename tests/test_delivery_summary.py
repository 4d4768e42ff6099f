"""Files of any size are summarised by tasks of bounded size."""

from __future__ import annotations

import os

from conftest import data_root
from oracle import compare, duck_frame

from barcast.operators import bars
from barcast.plans import catalog


def test_more_lines_get_more_tasks(spark):
    data_dir = os.path.join(data_root(), "sf0.001")
    lines = catalog.raw_lines(spark, data_dir)
    found = bars.delivery_summary(lines, lines_per_task=100)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "SortAggregate" not in plan
    moved = [line for line in plan.splitlines() if "hashpartitioning(source_file" in line and "snap_id" in line]
    assert len(moved) == 1 and f", {lines.count() // 100 + 1})" in moved[0]
    assert not compare(found, duck_frame(data_dir, bars.DELIVERY_SUMMARY_SQL), ("source_file",))
