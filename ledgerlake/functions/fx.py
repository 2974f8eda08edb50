"""FX pair helpers: splitting a vendor pair into legs and formatting rates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def usd_pair(pair: Column | str) -> tuple[Column, Column]:
    """(currency_code, cross_currency_code) of a six-letter pair against USD.

    The currency is always USD; the cross is characters 4-6, or 1-3 when those
    are 'USD'.  The rate itself is left as quoted (not inverted).
    """
    p = _c(pair)
    first, second = F.substring(p, 1, 3), F.substring(p, 4, 3)
    return F.lit("USD"), F.when(second == "USD", first).otherwise(second)


def format_rate(value: Column | str, decimals: int = 2) -> Column:
    """Text with ``decimals`` places and ',' thousands separators.

    ``format_number`` rounds half-even on the exact binary value, which is
    what Python's ``'{:,.2f}'`` does (1850.5 gives '1,850.50').
    """
    return F.format_number(_c(value), decimals)
