"""Business dates: weekday arithmetic, month closes and dates in file names.

Brokers name their statement files after the business date they cover.  The
layouts differ per feed, so each rule is a small column expression; a name
that carries no valid date gives null.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Feeds whose files carry the date as ddMMyyyy right after the first '_'
# (the clients' own files, e.g. 'Newtrades_08032024 - 00001008.csv').
CLIENT_FEEDS = ("client_trades", "client_positions")
# Feed whose file names carry the date after '_CashBalance_'.
CASH_BALANCE_FEED = "cash_balances"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def first_date_run(file_name: Column | str, fmt: str = "yyyyMMdd") -> Column:
    """Date of the first run of 8 consecutive digits in the name."""
    return F.try_to_date(F.nullif(F.regexp_extract(_c(file_name), r"([0-9]{8})", 1), F.lit("")), fmt)


def date_after_first_underscore(file_name: Column | str, fmt: str = "ddMMyyyy") -> Column:
    """Date of the 8 digits right after the first '_' in the name."""
    raw = F.regexp_extract(_c(file_name), r"^[^_]*_([0-9]{8})", 1)
    return F.try_to_date(F.nullif(raw, F.lit("")), fmt)


def date_after_token(file_name: Column | str, token: str, fmt: str = "yyyyMMdd") -> Column:
    """Date of the 8 digits right after the first ``token`` in the name."""
    import re

    raw = F.regexp_extract(_c(file_name), re.escape(token) + r"([0-9]{8})", 1)
    return F.try_to_date(F.nullif(raw, F.lit("")), fmt)


def date_before_suffix(file_name: Column | str, suffix: str, fmt: str = "yyyyMMdd") -> Column:
    """Date of the 8 digits right before ``suffix`` (e.g. '.xlsx')."""
    import re

    raw = F.regexp_extract(_c(file_name), r"([0-9]{8})" + re.escape(suffix), 1)
    return F.try_to_date(F.nullif(raw, F.lit("")), fmt)


def statement_date(feed: Column | str, file_name: Column | str) -> Column:
    """Business date of a statement file, by its feed's naming rule.

    Client feeds: ddMMyyyy after the first '_'.  Cash-balance workbooks:
    yyyyMMdd after '_CashBalance_'.  Every other feed: the first 8
    consecutive digits as yyyyMMdd.
    """
    f = _c(feed)
    return (
        F.when(f.isin(*CLIENT_FEEDS), date_after_first_underscore(file_name))
        .when(f == CASH_BALANCE_FEED, date_after_token(file_name, "_CashBalance_"))
        .otherwise(first_date_run(file_name))
    )


def shift_business_days(date: Column | str, n: int) -> Column:
    """Move a date by ``n`` weekdays (Monday to Friday, no holidays).

    A weekend date first rolls to Friday for a backward move and counts as
    Friday for a forward move, as business-day offsets do.  Closed form:
    with ``w`` the weekday (Monday 0) and ``k`` = min(w, 4) + n (n > 0) or
    min(w, 5) + n (n < 0), the result is d + 7*floor(k/5) + (k mod 5) - w.
    """
    if n == 0:
        return _c(date)
    d = _c(date)
    w = F.weekday(d)
    k = (F.least(w, F.lit(4 if n > 0 else 5)) + F.lit(n))
    days = F.lit(7) * F.floor(k / F.lit(5)) + F.pmod(k, F.lit(5)) - w
    return F.date_add(d, days.cast("int"))


def is_month_close(date: Column | str) -> Column:
    """True on the last weekday of a month: the next weekday is in another month."""
    d = _c(date)
    return F.month(d) != F.month(shift_business_days(d, 1))


def month_start(date: Column | str) -> Column:
    return F.trunc(_c(date), "month")


def py_shift_business_days(d: _dt.date, n: int) -> _dt.date:
    """The same weekday arithmetic on a Python date (for run parameters)."""
    step = 1 if n > 0 else -1
    if n < 0 and d.weekday() >= 5:
        d = d - _dt.timedelta(days=d.weekday() - 4)
        n += 1
    elif n > 0 and d.weekday() >= 5:
        d = d - _dt.timedelta(days=d.weekday() - 4)
    while n != 0:
        d = d + _dt.timedelta(days=step)
        if d.weekday() < 5:
            n -= step
    return d


# Date layouts used in file names and statement cells, as datetime patterns.
DATE_LAYOUTS = {
    "iso": "yyyy-MM-dd",
    "compact": "yyyyMMdd",
    "day_first": "ddMMyyyy",
    "day_first_short": "ddMMyy",
    "dashed": "dd-MM-yyyy",
    "month_name": "dd-MMM-yyyy",
    "dotted": "dd.MM.yyyy",
}


def date_token(date: Column | str, layout: str) -> Column:
    """A date formatted in one of ``DATE_LAYOUTS`` (or a datetime pattern)."""
    return F.date_format(_c(date), DATE_LAYOUTS.get(layout, layout))


def parse_date_token(text: Column | str, layout: str) -> Column:
    """Text in one of ``DATE_LAYOUTS`` (or a datetime pattern) to a date; null when it does not parse."""
    return F.try_to_date(_c(text), DATE_LAYOUTS.get(layout, layout))


def previous_day_midnight(date: Column | str) -> Column:
    """The calendar day before ``date``, as a timestamp at midnight."""
    return F.date_sub(_c(date), 1).cast("timestamp_ntz")
