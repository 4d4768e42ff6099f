"""Per-row error terms of the forecast metrics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def squared_error(label: str | Column, prediction: str | Column) -> Column:
    l = F.col(label) if isinstance(label, str) else label
    p = F.col(prediction) if isinstance(prediction, str) else prediction
    return F.pow(l - p, F.lit(2.0))


def smape_term(prediction: str | Column, label: str | Column) -> Column:
    """|e^p - e^l| / ((|e^p| + |e^l|) / 2): one row's share of the SMAPE sum.

    Both arguments are log values, so the terms compare price ratios. Null when either
    side is null; a zero denominator gives null rather than an error.
    """
    p = F.exp(F.col(prediction) if isinstance(prediction, str) else prediction)
    l = F.exp(F.col(label) if isinstance(label, str) else label)
    return F.try_divide(F.abs(p - l), (F.abs(p) + F.abs(l)) / F.lit(2.0))
