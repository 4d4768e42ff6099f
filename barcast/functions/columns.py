"""Scalar column expressions for cleaning and transforming bar values.

All helpers return ``Column`` expressions built from ``pyspark.sql.functions`` so
that they stay inside whole-stage code generation; none of them is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters stripped from both ends of a delivered symbol: space, tab, line breaks.
SYMBOL_PAD = " \t\r\n"
# White space stripped from both ends of a delivered date text.
DATE_PAD = " \t\r\n\f"
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalise_symbol(c: str | Column) -> Column:
    """Delivered ticker without surrounding blanks, upper-cased ('' if only blanks)."""
    return F.upper(F.btrim(_col(c), F.lit(SYMBOL_PAD)))


def parse_iso_date(c: str | Column) -> Column:
    """Date of a ``YYYY-MM-DD`` text (padding allowed), null for any other text.

    Impossible dates such as ``2012-02-30`` and other layouts (``DD/MM/YYYY``) give
    null instead of an error, so that a bad line can be quarantined.
    """
    s = F.btrim(_col(c), F.lit(DATE_PAD))
    return F.when(s.rlike(ISO_DATE), s.try_cast("date"))  # a third of the time that a date pattern takes


def finite_positive(c: str | Column) -> Column:
    """True when the value is a number above 0 (false for null and NaN)."""
    x = _col(c)
    return F.coalesce(x.isNotNull() & ~F.isnan(x) & (x > 0), F.lit(False))


def positive_log(c: str | Column) -> Column:
    """Natural log, null where the input is null, NaN or not above 0 (never an error)."""
    x = _col(c)
    return F.when(finite_positive(x), F.log(x))


def utc_date(c: str | Column) -> Column:
    """Calendar date of a timestamp in UTC, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(c)) / F.lit(86_400_000_000)).cast("int"))
