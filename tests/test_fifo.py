"""First-in first-out matching against a direct simulation with explicit lot queues."""

from __future__ import annotations

import datetime as dt
from collections import deque
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerlake.plans import trading
from ledgerlake.plans.lines import BROKER_TRADE_FEEDS


def simulate(lines):
    """lines: (account, contract, order key, side, qty, price) in any order."""
    out = {}
    books = {}
    for acct, contract, _, side, qty, price in sorted(lines, key=lambda r: (r[0] or "", r[1] or "", r[2])):
        key = (acct, contract)
        book = books.setdefault(key, {"long": deque(), "short": deque(), "matched": 0, "points": Decimal(0)})
        mine, other = ("long", "short") if side == 1 else ("short", "long")
        left = qty
        while left and book[other]:
            lot = book[other][0]
            take = min(left, lot[0])
            buy, sell = (price, lot[1]) if side == 1 else (lot[1], price)
            book["points"] += (sell - buy) * take
            book["matched"] += take
            lot[0] -= take
            left -= take
            if lot[0] == 0:
                book[other].popleft()
        if left:
            book[mine].append([left, price])
    for key, b in books.items():
        open_qty = sum(q for q, _ in b["long"]) - sum(q for q, _ in b["short"])
        cost = sum(q * p for q, p in b["long"]) + sum(q * p for q, p in b["short"])
        out[key] = (b["matched"], b["points"], open_qty, cost)
    return out


def _check(spark, base, **kwargs):
    from ledgerlake.functions.text import parse_amount, parse_quantity, side_sign

    lines = trading._broker_trades(spark, base, ["account_no", "contract", "buy_sell", "qty", "price"])
    legs = lines.select(
        "account_no", "contract", F.struct("rec_date", "feed", "file_name", "line_no").alias("o"),
        side_sign("buy_sell").alias("s"), parse_quantity("qty").alias("q"), parse_amount("price").alias("p"),
    ).filter("s is not null and q is not null and p is not null").collect()
    expected = simulate([(r[0], r[1], tuple(r[2]), r[3], r[4], r[5]) for r in legs])
    got = {
        (r.account_no, r.contract): (r.matched_qty, r.realised_points, r.open_qty, r.open_cost)
        for r in trading.fifo_realised_pnl(spark, base, **kwargs).collect()
    }
    assert got.keys() == expected.keys()
    for k, (m, pts, oq, cost) in expected.items():
        gm, gp, goq, gc = got[k]
        assert (gm, goq) == (m, oq), k
        assert abs(gp - pts) < Decimal("0.0001") and abs(gc - cost) < Decimal("0.0001"), k


def test_fifo_matches_simulation_on_sample_tables(spark, data_dir):
    _check(spark, f"{data_dir}/sf0.001")
    _check(spark, f"{data_dir}/odd")


def test_fifo_with_tiny_blocks(spark, data_dir):
    """Blocks of two lines: every file's lines span many blocks, as a hot key's would."""
    _check(spark, f"{data_dir}/sf0.001", block_lines=2)
    _check(spark, f"{data_dir}/odd", block_lines=2)


def test_fifo_flips_and_copies(spark, tmp_path):
    """A position that flips side, an exact copy and an unparsable quantity (made-up rows)."""
    t0 = dt.datetime(2024, 1, 3, 20, 0)
    rows = [
        ("20240102_CoreTrades_00000001.csv", 1, "uk_trades", "00000001", "B", "C1", "10", "100.0", t0),
        ("20240102_CoreTrades_00000001.csv", 2, "uk_trades", "00000001", "S", "C1", "15", "110.0", t0),
        ("20240102_CoreTrades_00000001.csv", 2, "uk_trades", "00000001", "S", "C1", "15", "110.0", t0),
        ("20240103_CoreTrades_00000001.csv", 1, "uk_trades", "00000001", "BUY", "C1", "30", "105.5", t0),
        ("20240103_CoreTrades_00000001.csv", 2, "uk_trades", "00000001", "S", "C1", "x", "1.0", t0),
        ("PFDFST4_20240103.CSV", 1, "us_trades", "00000001", " sell", "C1", "2", "1,000.0", t0),
    ]
    schema = ("file_name string, line_no long, feed string, account_no string, buy_sell string, contract string, "
              "qty string, price string, received_at timestamp_ntz")
    df = spark.createDataFrame(rows, schema)
    for c in ("trade_date", "exchange", "short_price", "pnl", "currency", "trade_ref"):
        df = df.withColumn(c, F.lit(None).cast("string"))
    df.write.parquet(str(tmp_path / "trade_lines.parquet"))
    out = {(r.account_no, r.contract): r for r in trading.fifo_realised_pnl(spark, str(tmp_path)).collect()}
    r = out[("00000001", "C1")]
    # Buys 10@100, 30@105.5; sells 15@110 twice (copies), 2@1000: 32 sold, 40 bought.
    assert r.matched_qty == 32
    # 10 closed at +10, then 20 short units covered at +4.5, then 2 sold at 1000 against 105.5.
    assert r.realised_points == Decimal("10") * 10 + Decimal("4.5") * 20 + Decimal("894.5") * 2
    assert r.open_qty == 8
    assert r.open_cost == Decimal("105.5") * 8
    assert set(BROKER_TRADE_FEEDS) >= {"uk_trades", "us_trades"}


def test_fifo_with_huge_prices(spark, data_dir, tmp_path):
    """Made-up prices of eleven digits, with all eight decimals, count exactly."""
    lines = spark.read.parquet(f"{data_dir}/sf0.001/trade_lines.parquet").where("feed = 'us_trades'").limit(1).drop("line_no", "buy_sell", "qty", "price")
    trades = spark.createDataFrame([(1, "B", "1,000", "12,345,678,901.5"), (2, "S", "400", "12345678902.12345678"), (3, "S", "1", "-3.5")], "line_no long, buy_sell string, qty string, price string")
    lines.crossJoin(trades).select(*spark.read.parquet(f"{data_dir}/sf0.001/trade_lines.parquet").columns).write.parquet(str(tmp_path / "trade_lines.parquet"))
    got = trading.fifo_realised_pnl(spark, str(tmp_path)).first()
    price = Decimal("12345678901.5")
    assert (got.matched_qty, got.open_qty, got.open_cost) == (401, 599, 599 * price)
    assert got.realised_points == 400 * (Decimal("12345678902.12345678") - price) + Decimal("-3.5") - price
