"""Size-checked broadcast of the small side of a join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest row count of a side that is broadcast: calendars of a few decades of trading
# days fit many times over; a side above it is left to the planner (shuffle join, or a
# broadcast that adaptive execution chooses from runtime statistics).
BROADCAST_MAX_ROWS = 200_000


def sized_broadcast(small: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``small`` marked for broadcast when it holds at most ``max_rows`` rows.

    The count is one job over a side that is small by construction (a calendar or an
    index feature table); it stops at ``max_rows + 1`` rows, so a side that turns out
    large costs no full count.
    """
    if small.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(small)
    return small
