"""Fills that no statement confirms in time: against SQL, in any order of arrival and over restarts."""

from __future__ import annotations

import datetime as dt

import pytest

from conftest import assert_matches_sql
from ledgerlake.streaming.confirmations import UNCONFIRMED_FILLS_SQL, unconfirmed_fills

FILLS = "account_number string, contract string, side string, qty long, price double, fill_time timestamp_ntz"
LINES = "feed string, file_name string, account_no string, contract string, buy_sell string, qty string, received_at timestamp_ntz"


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_report_matches_sql(spark, data_dir, folder):
    base = f"{data_dir}/{folder}"
    assert_matches_sql(unconfirmed_fills(spark, base), UNCONFIRMED_FILLS_SQL, base)


def _line(account, received, qty="1,000", side=" buy", feed="us_trades"):
    return feed, "PFDFST4_20240102.CSV", account, "Mar 24 X", side, qty, received


def test_either_side_first_and_restarts(spark, tmp_path):
    base, work = tmp_path / "tables", str(tmp_path / "work")
    at = lambda day, hour, minute=0: dt.datetime(2024, 1, day, hour, minute)
    fill = lambda account, time=at(2, 15), qty=1000: (account, "Mar 24 X", "B", qty, 5.0, time)
    runs = [  # made-up executions and statement lines
        ([fill("a"), fill("a"), fill("b"), fill(None), fill("e", None)], [_line("c", at(3, 9))]),
        ([fill("c"), fill("c", at(2, 16)), fill("d")], [_line("a", at(3, 9, 1)), _line(None, at(3, 8))]),
        ([], [_line("a", at(3, 8)), _line("b", at(5, 8)), _line("d", at(3, 8), feed="client_trades"), _line("d", at(3, 8), side="S")]),
        ([], []),
    ]
    told = []
    for fills, lines in runs:
        for table, rows, schema in (("fills", fills, FILLS), ("trade_lines", lines, LINES)):
            spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(str(base / f"{table}.parquet"))
        told.append(sorted((str(r["account"]), r["status"], r["confirmed_at"]) for r in unconfirmed_fills(spark, str(base), work).collect()))
    nobody, undated = ("None", "unconfirmed", None), ("e", "unconfirmed", None)
    assert told[0] == [nobody, ("a", "unconfirmed", None), ("a", "unconfirmed", None), ("b", "unconfirmed", None), undated]
    assert told[1] == [nobody, ("a", "late", at(3, 9, 1)), ("a", "late", at(3, 9, 1)), ("b", "unconfirmed", None), ("d", "unconfirmed", None), undated]
    assert told[2] == [nobody, ("b", "late", at(5, 8)), ("d", "unconfirmed", None), undated]
    assert told[3] == told[2]


def test_all_confirmed_in_one_go(spark, tmp_path):
    spark.createDataFrame([("a", "Mar 24 X", "B", 1000, 5.0, dt.datetime(2024, 1, 2, 15))], FILLS).write.parquet(str(tmp_path / "fills.parquet"))
    spark.createDataFrame([_line("a", dt.datetime(2024, 1, 2, 20))], LINES).write.parquet(str(tmp_path / "trade_lines.parquet"))
    assert unconfirmed_fills(spark, str(tmp_path)).count() == 0
