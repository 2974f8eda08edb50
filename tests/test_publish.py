"""Publishing: scoped price replacement, month-close runs, report files and archive loads."""

from __future__ import annotations

import datetime as dt
import zipfile

import pytest
from pyspark.sql import functions as F

from ledgerlake.plans import mail, market, publish, workbooks


def test_security_prices_replace_only_in_scope(spark, data_dir, tmp_path):
    base = f"{data_dir}/sf0.001"
    prices = market.security_prices(spark, base)
    day = prices.agg(F.max("date")).first()[0]
    path = str(tmp_path / "prices")
    # Stored day: a future's price (out of scope) and a stale bond price with no new quote.
    other = spark.createDataFrame(
        [(day, "FUTURE-1", 9.0, 0.0, "X", None), (day, "SC-STALE", 1.0, 0.0, "EDF", None)],
        "date date, security_code string, rate double, oldvalue double, cp_code string, spot_rate double",
    )
    other.write.partitionBy("date").parquet(path)
    bonds = spark.createDataFrame([("SC-STALE", "T", "BON", "USD", "d")],
                                  "security_code string, vendor_ticker string, product_code string, currency string, "
                                  "description string")
    # The stale bond is in scope: add it to a copy of the master so the replace removes it.
    master = spark.read.parquet(f"{base}/securities.parquet").unionByName(bonds)
    work = tmp_path / "base"
    for t in ("quotes",):
        spark.read.parquet(f"{base}/{t}.parquet").write.parquet(str(work / f"{t}.parquet"))
    master.write.parquet(str(work / "securities.parquet"))
    n = publish.publish_security_prices(spark, str(work), path, day, str(tmp_path / "stage"))
    stored = spark.read.parquet(path).filter(F.col("date") == day)
    codes = {r.security_code for r in stored.collect()}
    assert "FUTURE-1" in codes and "SC-STALE" not in codes
    assert n == stored.count() - 1
    # A rerun publishes the same rows again, without duplicates.
    publish.publish_security_prices(spark, str(work), path, day, str(tmp_path / "stage"))
    assert spark.read.parquet(path).filter(F.col("date") == day).count() == n + 1


def test_month_close_runs_only_when_scheduled(spark, data_dir, tmp_path):
    base = f"{data_dir}/sf0.001"
    out = str(tmp_path / "m")
    assert publish.publish_month_close_report(spark, base, dt.date(2024, 5, 30), True, out) is None
    assert publish.publish_month_close_report(spark, base, dt.date(2024, 5, 31), False, out) is None
    written = publish.publish_month_close_report(spark, base, dt.date(2024, 5, 31), True, out).collect()
    assert [r.file_name for r in written] == ["month_20240501.xlsx"]


def test_large_trader_files_and_daily_report(spark, data_dir, tmp_path):
    base = f"{data_dir}/sf0.001"
    names = publish.publish_large_trader_files(spark, base, str(tmp_path / "lgtr"))
    assert names and all(n.startswith("LGTR") and n.endswith(".txt") for n in names)
    publish.publish_daily_balance_report(spark, base, dt.date(1999, 1, 1), str(tmp_path / "daily"))
    assert (tmp_path / "daily" / "balances_19990101.xlsx").exists()


def test_client_files_from_archives(spark, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    # Made-up client files inside a TradeFile archive; one belongs to another day.
    with zipfile.ZipFile(landing / "TradeFile_08032024.zip", "w") as z:
        z.writestr("Newtrades_08032024 - C001.csv", "Trade No.,Buy/Sell,Qty\r\n1,B,NA\r\n2,S,3\r\n")
        z.writestr("Newtrades_08032024 - C003.csv", "TradeNo,Qty,Buy-Sell\r\n3,7,S\r\n")  # other order and spelling
        z.writestr("Newtrades_08032024 (PATS) - MAIN.csv", "TradeNo\r\n8\r\n")
        z.writestr("Newtrades_070324 - C002.csv", "Trade No.,Buy/Sell,Qty\r\n9,B,1\r\n")
        z.writestr("Openpositions_08032024 - C001.csv", "Lots\r\n5\r\n")
    rows = publish.load_client_files(spark, str(landing), "Newtrades_", dt.date(2024, 3, 8))
    got = sorted(tuple(r) for r in rows.select("file_name", "TradeNo", "BuySell", "Qty", "client").collect())
    assert got == [("Newtrades_08032024 - C001.csv", "1", "B", None, "C001"),
                   ("Newtrades_08032024 - C001.csv", "2", "S", "3", "C001"),
                   ("Newtrades_08032024 - C003.csv", "3", "S", "7", "C003")]


@pytest.mark.parametrize("write, rows", [
    (publish.publish_fx_rates, market.fx_rates),
    (publish.publish_benchmark_rates, market.benchmark_rates),
    (publish.publish_bond_parameters, market.bond_parameters),
    (publish.publish_mailed_balances, mail.mailed_balances),
    (publish.publish_mailed_positions, mail.mailed_positions),
    (publish.publish_mailed_closeouts, mail.mailed_closeouts),
])
def test_appending_loads_add_their_rows_at_each_run(spark, data_dir, tmp_path, write, rows):
    base, path = f"{data_dir}/sf0.001", str(tmp_path / "table")
    expected = rows(spark, base).count()
    assert expected
    for run in (1, 2):
        write(spark, base, path)
        assert spark.read.parquet(path).count() == run * expected


def test_workbook_loads_replace_dates_and_empty_quarantined_ones(spark, data_dir, tmp_path):
    base, changed = f"{data_dir}/sf0.001", str(tmp_path / "changed")
    sheets = spark.read.parquet(f"{base}/sheet_rows.parquet")
    table, quarantine = str(tmp_path / "trades"), str(tmp_path / "quarantine")
    for _ in range(2):
        publish.publish_purchase_sale(spark, base, table, quarantine)
    assert spark.read.parquet(table).count() == workbooks.purchase_sale(spark, base).count()
    day = spark.read.parquet(table).agg(F.min("rec_date")).first()[0]
    # The day's workbooks arrive again with an empty fourth column, so they are quarantined.
    bad = F.col("file_name").contains(f"{day:%Y%m%d}") & (F.col("sheet_name") == workbooks.PURCHASE_SALE)
    cells = F.when(bad, F.transform("cells", lambda c, i: F.when(i != 3, c))).otherwise(F.col("cells"))
    sheets.withColumn("cells", cells).write.parquet(f"{changed}/sheet_rows.parquet")
    publish.publish_purchase_sale(spark, changed, table, quarantine)
    left = spark.read.parquet(table)
    assert left.filter(F.col("rec_date") == day).count() == 0
    assert left.count() == workbooks.purchase_sale(spark, changed).count() > 0

    for write, rows in ((publish.publish_financial_summary, workbooks.financial_summary),
                        (publish.publish_defined_settlements, workbooks.defined_settlements)):
        path = str(tmp_path / write.__name__)
        for _ in range(2):
            write(spark, base, path)
        assert spark.read.parquet(path).count() == rows(spark, base).count()
