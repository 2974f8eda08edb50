"""Delivery alerts: against SQL, and over files that arrive run by run."""

from __future__ import annotations

import datetime as dt

import pytest

from conftest import assert_matches_sql
from ledgerlake.streaming.alerts import DELIVERY_ALERTS_SQL, Deadlines, delivery_alerts

SCHEMA = "feed string, file_name string, line_no long, received_at timestamp_ntz"


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_alerts_match_sql(spark, data_dir, folder):
    base = f"{data_dir}/{folder}"
    assert_matches_sql(delivery_alerts(spark, base), DELIVERY_ALERTS_SQL, base)


def test_weekends_roll_to_monday():
    for day in range(19_000, 19_030):
        date = dt.date(1970, 1, 1) + dt.timedelta(days=day)
        while date.weekday() > 4:
            date += dt.timedelta(days=1)
        assert Deadlines._weekday(day) == (date - dt.date(1970, 1, 1)).days


def test_overdue_before_landing_and_no_repeats_after_restarts(spark, tmp_path):
    base, work, told = tmp_path / "tables", str(tmp_path / "work"), []
    at = lambda day, hour, minute=0: dt.datetime(2024, 1, day, hour, minute)
    runs = [  # made-up arrivals: the first feed delivers, its second file is a day late, the other feeds never deliver
        [("us_trades", "PFDFST4_20240102.CSV", 1, at(3, 9)), ("uk_trades", "other.csv", 1, at(3, 12))],
        [("us_trades", "PFDFST4_20240104.CSV", 1, at(5, 8)), ("us_trades", "PFDFST4_20240102.CSV", 2, at(5, 8, 30))],
        [("us_trades", "PFDFST4_20240103.CSV", 1, at(5, 10))],
        [("us_trades", "PFDFST4_20240103.CSV", 1, at(6, 10))],
    ]
    for table in ("trade_lines", "position_lines", "balance_lines"):
        spark.createDataFrame([], SCHEMA).coalesce(1).write.parquet(str(base / f"{table}.parquet"))
    for rows in runs:
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(str(base / "trade_lines.parquet"))
        events = {(r["business_date"].day, r["event"], r["event_time"]) for r in delivery_alerts(spark, str(base), work).where("feed = 'us_trades'").collect()}
        told.append(events)
    assert told[0] == set()
    assert told[1] == {(3, "overdue", at(4, 9))}
    assert told[2] == told[1] | {(3, "landed", at(5, 10))}
    assert told[3] == told[2]
    rows = delivery_alerts(spark, str(base), work).collect()
    assert len(rows) == len(set(rows)) == 2 + 5 * 3
