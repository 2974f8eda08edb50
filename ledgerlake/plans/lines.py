"""Counted statement lines: the common input of the analytics jobs.

Most reports start from the lines a date-replace load would publish: per
(file_name, line_no) the rows of the latest delivery, exact copies all
counted, dated by the file's business date.  These helpers build that
frame with the feed filter and column projection pushed into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.functions.dates import first_date_run, statement_date
from ledgerlake.operators.deliveries import latest_delivery
from ledgerlake.sources.tables import BALANCE_LINES, POSITION_LINES, TRADE_LINES, read_table, table_rows

BROKER_TRADE_FEEDS = ("uk_trades", "us_trades", "clearer_trades")
ALL_TRADE_FEEDS = BROKER_TRADE_FEEDS + ("client_trades",)
BROKER_POSITION_FEEDS = ("uk_positions", "us_positions", "clearer_positions", "open_positions")
ALL_POSITION_FEEDS = BROKER_POSITION_FEEDS + ("client_positions",)
BROKER_BALANCE_FEEDS = ("uk_balances", "us_balances", "clearer_balances")
APPEND_FEEDS = ("uk_trades", "uk_positions", "uk_balances", "cash_balances")


def counted_lines(
    spark: SparkSession,
    base: str,
    table: str,
    feeds=None,
    columns=None,
    date_rule: str = "statement",
) -> DataFrame:
    """Latest-delivery lines of ``feeds`` with ``rec_date`` added.

    ``columns``: the cells needed downstream (the scan reads only those and
    the delivery keys).  ``date_rule``: ``statement`` for the per-feed
    naming rule, ``first8`` for the first 8 digits of the name.
    """
    lines = read_table(spark, base, table)
    if feeds is not None:
        lines = lines.filter(F.col("feed").isin(list(feeds)))
    if columns is not None:
        keep = ["feed", "file_name", "line_no", "received_at"] + [c for c in columns if c not in
                                                                 ("feed", "file_name", "line_no", "received_at")]
        lines = lines.select(*keep)
    lines = latest_delivery(lines, rows=table_rows(spark, base, table))
    if date_rule == "first8":
        return lines.withColumn("rec_date", first_date_run("file_name"))
    return lines.withColumn("rec_date", statement_date("feed", "file_name"))


def trade_lines(spark, base, feeds=BROKER_TRADE_FEEDS, columns=None, date_rule="statement"):
    return counted_lines(spark, base, TRADE_LINES, feeds, columns, date_rule)


def position_lines(spark, base, feeds=BROKER_POSITION_FEEDS, columns=None, date_rule="statement"):
    return counted_lines(spark, base, POSITION_LINES, feeds, columns, date_rule)


def balance_lines(spark, base, feeds=BROKER_BALANCE_FEEDS, columns=None, date_rule="statement"):
    return counted_lines(spark, base, BALANCE_LINES, feeds, columns, date_rule)
