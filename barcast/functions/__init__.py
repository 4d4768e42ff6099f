"""Column expressions shared by the operators; all JVM-side built-in functions."""

from barcast.functions.columns import (
    finite_positive,
    normalise_symbol,
    parse_iso_date,
    positive_log,
    utc_date,
)
from barcast.functions.metrics import smape_term, squared_error

__all__ = [
    "finite_positive",
    "normalise_symbol",
    "parse_iso_date",
    "positive_log",
    "smape_term",
    "squared_error",
    "utc_date",
]
