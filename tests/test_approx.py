"""Approximate jobs against exact answers computed from the same counted lines."""

from __future__ import annotations

import bisect
import math

from pyspark.sql import functions as F

from ledgerlake.functions.dates import statement_date
from ledgerlake.functions.text import parse_amount
from ledgerlake.plans import trading


def test_price_quantiles_within_rank_error(spark, data_dir):
    base = f"{data_dir}/sf0.01"
    lines = trading._broker_trades(spark, base, ["contract", "price"])
    prices = lines.select(F.trunc("rec_date", "month").alias("month"), "contract",
                          parse_amount("price").alias("p")).filter("p is not null")
    groups = {}
    for r in prices.collect():
        groups.setdefault((r.month, r.contract), []).append(r.p)
    got = trading.approx_price_quantiles(spark, base).collect()
    assert len(got) == len(groups)
    for r in got:
        values = sorted(groups[(r.month, r.contract)])
        n = len(values)
        assert r.lines == n
        for q, v in ((0.05, r.p05), (0.5, r.p50), (0.95, r.p95)):
            lo = bisect.bisect_left(values, v) + 1
            hi = bisect.bisect_right(values, v)
            assert lo <= hi, "quantile must be one of the group's prices"
            target = q * n
            slack = 0.01 * n + 1
            assert lo - slack <= target + 1e-9 or hi + slack >= target - 1e-9
            assert not (hi < target - slack or lo > target + slack)


def test_active_accounts_within_five_percent(spark, data_dir):
    base = f"{data_dir}/sf0.1"
    lines = spark.read.parquet(f"{base}/trade_lines.parquet")
    exact = (
        lines.select("feed", statement_date("feed", "file_name").alias("rec_date"),
                     F.when(F.col("account_no") != "", F.col("account_no")).alias("a"))
        .groupBy("feed", "rec_date").agg(F.countDistinct("a").alias("n"))
    )
    got = trading.approx_daily_active_accounts(spark, base)
    joined = got.join(exact, ["feed", "rec_date"], "full_outer").collect()
    for r in joined:
        assert r.accounts is not None and r.n is not None
        assert abs(r.accounts - r.n) <= math.ceil(0.05 * r.n)


def test_heavy_hitters_bounds(spark, data_dir):
    base = f"{data_dir}/sf0.01"
    fills = spark.read.parquet(f"{base}/fills.parquet").select(
        F.to_date(F.trunc("fill_time", "month")).alias("month"), "account_number")
    exact = {(r.month, r.account_number): r["count"] for r in fills.groupBy("month", "account_number").count().collect()}
    totals = {r.month: r["count"] for r in fills.groupBy("month").count().collect()}
    got = {(r.month, r.account_number): r.fills for r in trading.heavy_hitter_accounts(spark, base).collect()}
    for (m, a), c in exact.items():
        if c >= 0.01 * totals[m]:
            assert (m, a) in got
    for (m, a), c in got.items():
        assert exact[(m, a)] >= 0.009 * totals[m]
        assert abs(c - exact[(m, a)]) <= 0.001 * totals[m]
