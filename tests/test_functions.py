"""Cell rules: amounts, quantities, business dates, contract decoding, rate formatting."""

from __future__ import annotations

import datetime as dt

import pandas as pd
from pyspark.sql import functions as F

from ledgerlake.functions import (
    format_rate,
    is_month_close,
    null_tokens_to_null,
    parse_amount,
    parse_lots,
    parse_quantity,
    shift_business_days,
    side_sign,
    statement_date,
    usd_pair,
)
from ledgerlake.functions.dates import py_shift_business_days


def test_amounts_quantities_and_lots(spark):
    rows = [("1,234.50",), (None,), ("NA",), ("",), (" -12 ",), ("1e5",), (".5",), ("2,159",)]
    df = spark.createDataFrame(rows, "a string")
    got = df.select(parse_amount("a"), parse_quantity("a"), parse_lots("a")).collect()
    amounts = [r[0] for r in got]
    assert [None if a is None else float(a) for a in amounts] == [1234.5, None, None, None, -12.0, None, 0.5, 2159.0]
    assert [r[1] for r in got] == [None, None, None, None, None, None, None, 2159]
    assert [r[2] for r in got] == [None, None, None, None, -12, None, None, None]


def test_null_tokens_and_sides(spark):
    df = spark.createDataFrame([("007",), ("",), ("NA",), ("n/a",), ("#N/A N/A",), ("x",)], "a string")
    assert [r[0] for r in df.select(null_tokens_to_null("a")).collect()] == ["007", None, None, None, None, "x"]
    sides = spark.createDataFrame([(" b",), ("SELL",), ("Buy",), ("x",), (None,)], "s string")
    assert [r[0] for r in sides.select(side_sign("s")).collect()] == [1, -1, 1, None, None]


def test_business_day_shift_matches_pandas(spark):
    days = [dt.date(2024, 1, 1) + dt.timedelta(days=i) for i in range(60)]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    for n in (-2, -1, 1, 2):
        got = [r[0] for r in df.select(shift_business_days("d", n)).collect()]
        want = [(pd.Timestamp(d) + pd.offsets.BDay(n)).date() for d in days]
        assert got == want
        assert [py_shift_business_days(d, n) for d in days] == want


def test_month_close(spark):
    df = spark.createDataFrame([(dt.date(2021, 2, 26),), (dt.date(2021, 2, 25),), (dt.date(2024, 3, 29),)], "d date")
    assert [r[0] for r in df.select(is_month_close("d")).collect()] == [True, False, True]


def test_statement_dates(spark):
    rows = [
        ("client_trades", "Newtrades_08032024 - 00001008.csv"),
        ("cash_balances", "00001019_CashBalance_20240209.xlsx"),
        ("us_trades", "PFDFST4_20240212.CSV"),
        ("closeouts", "20240102_00001001_PS.CSV"),
        ("us_trades", "PFDFST4_2024021.CSV"),
        ("client_trades", "Newtrades_32132024 - 1.csv"),
    ]
    df = spark.createDataFrame(rows, "feed string, file_name string")
    got = [r[0] for r in df.select(statement_date("feed", "file_name")).collect()]
    assert got == [dt.date(2024, 3, 8), dt.date(2024, 2, 9), dt.date(2024, 2, 12), dt.date(2024, 1, 2), None, None]


def test_rates_are_formatted_like_python(spark):
    values = [108.456, 1.2049, 1850.5, 2.675, 0.125, 1234567.891, 1.005, 0.0]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = [r[0] for r in df.select(format_rate("v")).collect()]
    assert got == [f"{v:,.2f}" for v in values]


def test_usd_pair(spark):
    df = spark.createDataFrame([("USDJPY",), ("EURUSD",), ("XAUUSD",)], "p string")
    ccy, cross = usd_pair("p")
    assert [tuple(r) for r in df.select(ccy, cross).collect()] == [("USD", "JPY"), ("USD", "EUR"), ("USD", "XAU")]
    assert F is not None


def test_date_tokens(spark):
    from ledgerlake.functions.dates import date_token, parse_date_token, previous_day_midnight

    df = spark.createDataFrame([(dt.date(2021, 3, 1),)], "d date")
    got = df.select(*[date_token("d", k) for k in
                      ("iso", "compact", "day_first", "day_first_short", "dashed", "month_name", "dotted")],
                    previous_day_midnight("d")).first()
    assert tuple(got)[:7] == ("2021-03-01", "20210301", "01032021", "010321", "01-03-2021", "01-Mar-2021",
                              "01.03.2021")
    assert got[7] == dt.datetime(2021, 2, 28)
    texts = spark.createDataFrame([("01.03.2021",), ("31.02.2021",)], "t string")
    assert [r[0] for r in texts.select(parse_date_token("t", "dotted")).collect()] == [dt.date(2021, 3, 1), None]


def test_strict_pivot_refuses_repeated_fields(spark):
    import pytest

    from ledgerlake.plans.market import pivot_fields

    quotes = spark.createDataFrame(
        [("T", "PX_LAST", "1", dt.date(2024, 1, 2)), ("T", "PX_LAST", "2", dt.date(2024, 1, 2)),
         ("T", "CRNCY", "USD", dt.date(2024, 1, 2))],
        "ticker string, field string, value string, quote_date date",
    )
    assert pivot_fields(quotes, ("PX_LAST", "CRNCY")).first()["PX_LAST"] == "2"
    with pytest.raises(Exception):
        pivot_fields(quotes, ("PX_LAST", "CRNCY"), strict=True).collect()
    single = quotes.filter("value <> '2'")
    assert pivot_fields(single, ("PX_LAST", "CRNCY"), strict=True).first()["CRNCY"] == "USD"
