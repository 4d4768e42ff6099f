"""Differences between two versions of the modelling view."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barcast import config
from barcast.functions.joins import sized_broadcast

VALUE_COLS = config.FEATURE_COLS + config.LABEL_COLS + config.LEAD_COLS
TOLERANCE = 1e-9


def _differs(a: Column, b: Column) -> Column:
    """Whether two numbers are apart by more than rounding; an infinite one differs from any finite one."""
    infinite = [F.abs(x) == float("inf") for x in (a, b)]
    apart = F.abs(a - b) > TOLERANCE * F.greatest(F.lit(1.0), F.abs(a), F.abs(b))
    both = F.when(infinite[0] | infinite[1], infinite[0] != infinite[1]).otherwise(apart)
    return F.when(a.isNull() | b.isNull(), a.isNull() != b.isNull()).otherwise(both)


def view_changes(older: DataFrame, newer: DataFrame) -> DataFrame:
    """Rows that only one of two modelling views has, or whose values differ.

    ``change`` is ``added``, ``removed`` or ``changed``; ``changed_columns`` names the
    differing values of a changed row in table order.

    Hashes of the values tell most rows apart. The wide rows are joined only between the first
    and the last day on which those of a symbol differ.
    """
    values = F.concat("features", F.array(*config.LABEL_COLS, *config.LEAD_COLS))
    old, new = (v.select("symbol", "bar_date", values.alias(n)) for v, n in ((older, "old"), (newer, "new")))
    key = ["symbol", "bar_date"]
    hashed = (v.select(*key, F.xxhash64(n).alias(n)) for v, n in ((old, "old"), (new, "new")))
    pairs = next(hashed).join(next(hashed), key, "full")
    days = F.min("bar_date").alias("first"), F.max("bar_date").alias("last")
    ranges = sized_broadcast(pairs.where("old != new").groupBy("symbol").agg(*days))
    old, new = (v.join(ranges, "symbol").where("bar_date BETWEEN first AND last").drop("first", "last") for v in (old, new))
    names = F.array(*[F.lit(c) for c in VALUE_COLS])
    differing = F.zip_with(names, F.zip_with("old", "new", _differs), lambda name, d: F.when(d, name))
    changed = old.join(new, key).select(*key, F.lit("changed").alias("change"), F.array_compact(differing).alias("changed_columns"))
    single = pairs.where("old IS NULL OR new IS NULL").select(
        *key,
        F.when(F.col("old").isNull(), "added").otherwise("removed").alias("change"),
        F.array().cast("array<string>").alias("changed_columns"),
    )
    return single.unionByName(changed.where(F.size("changed_columns") > 0))
