"""Jobs without reference SQL, checked against brute-force versions.

The registered streams against their batch rules, the mailed statements
against a direct parse of every message, and the delivery forecast against
exact ranks computed in plain Python.
"""

from __future__ import annotations

import datetime as dt
import math

import pytest

from ledgerlake import streaming
from ledgerlake.functions.dates import py_shift_business_days, statement_date
from ledgerlake.plans import mail, quality
from ledgerlake.sources.tables import read_table
from ledgerlake.streaming.feeds import POSITION_STREAM_COLUMNS
from test_mail import _expected_lines


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _latest_rows_python(rows, append_feed):
    """Every row of the append feed; of the others, the rows of each line's newest delivery."""
    newest = {}
    for r in rows:
        if r.feed != append_feed and r.file_name is not None and r.line_no is not None:
            k = (r.file_name, r.line_no)
            if r.received_at is not None and (k not in newest or r.received_at > newest[k]):
                newest[k] = r.received_at
    return [
        r for r in rows
        if r.feed == append_feed or (r.received_at is not None and newest.get((r.file_name, r.line_no)) == r.received_at)
    ]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_position_stream_equals_batch_rule(spark, data_dir, folder):
    base = f"{data_dir}/{folder}"
    got = streaming.stream_positions_load(spark, base)
    lines = read_table(spark, base, "position_lines").withColumn("rec_date", statement_date("feed", "file_name"))
    kept = _latest_rows_python(lines.collect(), "uk_positions")
    expected = spark.createDataFrame(kept, lines.schema).select(*POSITION_STREAM_COLUMNS)
    assert _same(got.select(*POSITION_STREAM_COLUMNS), expected)


def _mailed_keys(messages, sender, suffix):
    """(rec_date, message_no, attachment, line_no) of the data lines a mailed statement load keeps."""
    lines = _expected_lines([m for m in messages if m.sender and sender in m.sender.lower() and m.received_on])
    winners = {}
    for message_no, _, received_on, part_no, name, _, _ in lines:
        run = received_on - dt.timedelta(days=max(0, received_on.weekday() - 4))
        rec = py_shift_business_days(run, -1)
        if name.endswith(f"{suffix}{rec:%Y%m%d}.csv"):
            key = (run, name)
            winners[key] = min(winners.get(key, (message_no, part_no)), (message_no, part_no))
    out = set()
    for message_no, _, received_on, part_no, name, line_no, _ in lines:
        run = received_on - dt.timedelta(days=max(0, received_on.weekday() - 4))
        if winners.get((run, name)) == (message_no, part_no) and line_no >= 1:
            out.add((py_shift_business_days(run, -1), message_no, name, line_no))
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_mailed_statements_match_direct_parse(spark, data_dir, folder):
    base = f"{data_dir}/{folder}"
    messages = read_table(spark, base, "mail_messages").collect()
    for job, suffix in ((mail.mailed_positions, mail.POSITION_SUFFIX), (mail.mailed_closeouts, mail.CLOSEOUT_SUFFIX)):
        got = job(spark, base).select("rec_date", "message_no", "attachment", "line_no").collect()
        assert got and len(got) == len(set(got))
        assert {tuple(r) for r in got} == _mailed_keys(messages, mail.POSITION_SENDER, suffix)


def test_delivery_forecast_matches_exact_ranks(spark, data_dir):
    base = f"{data_dir}/sf0.01"
    arrivals = {}
    for t in ("trade_lines", "position_lines", "balance_lines"):
        df = read_table(spark, base, t).withColumn("d", statement_date("feed", "file_name"))
        for r in df.select("feed", "file_name", "received_at", "d").collect():
            if r.d is None or r.received_at is None:
                continue
            k = (r.feed, r.file_name)
            if k not in arrivals or r.received_at < arrivals[k][0]:
                arrivals[k] = (r.received_at, r.d)
    per_feed = {}
    for (feed, _), (arrived, d) in arrivals.items():
        lag = (arrived - dt.datetime.combine(d, dt.time())).total_seconds() / 3600
        per_feed.setdefault(feed, []).append((lag, d))

    got = {r.feed: r for r in quality.delivery_time_forecast(spark, base).collect()}
    assert got.keys() == per_feed.keys()
    for feed, items in per_feed.items():
        lags = sorted(lag for lag, _ in items)
        r = got[feed]
        last = max(d for _, d in items)
        assert (r.files, r.last_business_date) == (len(items), last)
        assert r.next_business_date == py_shift_business_days(last, 1)
        for q, value in ((0.5, r.median_lag_hours), (0.95, r.deadline_lag_hours)):
            # With fewer values than the sketch's accuracy the answer is an exact order statistic.
            assert value == pytest.approx(lags[max(0, math.ceil(q * len(lags)) - 1)], abs=1e-9)
        start = dt.datetime.combine(r.next_business_date, dt.time())
        assert abs((r.forecast_arrival - start).total_seconds() / 3600 - r.median_lag_hours) < 1e-3
