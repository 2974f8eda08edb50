"""Broker statement loads: one loader, configured per feed.

Each broker feed lands as statement lines (one row per CSV line, cells still
text) in one of three line tables.  A feed is declared as data: its table,
its write rule (append every delivery, or replace a business date with the
latest delivery of each file), the name of its date column and any cell
rules.  ``load_feed`` turns a feed's lines into the rows of its target
table; ``publish_feed`` writes them with the feed's write rule.

The plans are a scan with the feed filter pushed into Parquet, one grouped
max and one left-semi join for date-replace feeds, and narrow projections;
no Python runs on the executors.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.functions.dates import (
    date_after_first_underscore,
    date_after_token,
    first_date_run,
)
from ledgerlake.functions.text import NULL_TOKENS, null_tokens_to_null, parse_amount
from ledgerlake.operators.deliveries import latest_delivery
from ledgerlake.sources.tables import BALANCE_LINES, POSITION_LINES, TRADE_LINES, read_table, table_rows

TRADE_CELLS = (
    "account_no", "trade_date", "buy_sell", "contract", "exchange",
    "qty", "price", "pnl", "currency", "trade_ref",
)
POSITION_CELLS = (
    "client_code", "exchange", "contract", "del_month", "call_put", "strike",
    "lots", "trade_price", "settlement_price", "unrealised_pl", "currency",
)
BALANCE_CELLS = ("account", "currency", "cash_balance", "margin")

APPEND = "append"
REPLACE = "replace"


@dataclass(frozen=True)
class Feed:
    """How one broker feed is loaded.

    ``table``: the landed line table.  ``mode``: ``append`` keeps every
    delivered row; ``replace`` keeps the latest delivery of each line and
    replaces whole business dates.  ``date_column``: the target's date
    column.  ``date_rule``: how the business date is read from the file
    name.  ``cells``: the text cells copied to the target.  ``null_tokens``:
    turn missing-value tokens into null.  ``amounts``: cells parsed as
    decimals.  ``file_suffix``: the landed file names end with it.
    """

    name: str
    table: str
    mode: str
    date_column: str
    date_rule: str
    cells: tuple
    null_tokens: bool = False
    amounts: tuple = ()
    file_suffix: str | None = None


FEEDS = {
    "uk_trades": Feed("uk_trades", TRADE_LINES, APPEND, "rec_date", "first8", TRADE_CELLS),
    "uk_positions": Feed("uk_positions", POSITION_LINES, APPEND, "rec_date", "first8", POSITION_CELLS),
    "uk_balances": Feed("uk_balances", BALANCE_LINES, APPEND, "inserting_date", "first8", BALANCE_CELLS),
    "us_trades": Feed("us_trades", TRADE_LINES, REPLACE, "rec_date", "first8", TRADE_CELLS),
    "us_positions": Feed("us_positions", POSITION_LINES, REPLACE, "rec_date", "first8", POSITION_CELLS),
    "us_balances": Feed("us_balances", BALANCE_LINES, REPLACE, "inserting_date", "first8", BALANCE_CELLS),
    "clearer_trades": Feed("clearer_trades", TRADE_LINES, REPLACE, "rec_date", "first8", TRADE_CELLS),
    "clearer_positions": Feed("clearer_positions", POSITION_LINES, REPLACE, "rec_date", "first8", POSITION_CELLS),
    "clearer_balances": Feed("clearer_balances", BALANCE_LINES, REPLACE, "inserting_date", "first8", BALANCE_CELLS),
    "client_trades": Feed("client_trades", TRADE_LINES, REPLACE, "rec_date", "client", TRADE_CELLS, null_tokens=True),
    "client_positions": Feed(
        "client_positions", POSITION_LINES, REPLACE, "rec_date", "client", POSITION_CELLS, null_tokens=True
    ),
    "open_positions": Feed(
        "open_positions", POSITION_LINES, REPLACE, "rec_date", "first8", POSITION_CELLS,
        amounts=("trade_price", "settlement_price", "unrealised_pl"), file_suffix="OP.CSV",
    ),
    "cash_balances": Feed("cash_balances", BALANCE_LINES, APPEND, "inserting_date", "cash_balance", BALANCE_CELLS),
}


def business_date(rule: str, file_name: Column | str = "file_name") -> Column:
    """Business date of a file under one of the naming rules."""
    if rule == "first8":
        return first_date_run(file_name)
    if rule == "client":
        return date_after_first_underscore(file_name)
    if rule == "cash_balance":
        return date_after_token(file_name, "_CashBalance_")
    raise ValueError(f"unknown date rule {rule!r}")


def client_from_file_name(file_name: Column | str = "file_name") -> Column:
    """Text after the first ' - ' in the name, without a final '.csv'."""
    fn = F.col(file_name) if isinstance(file_name, str) else file_name
    after = F.regexp_extract(fn, r"(?s)^.*? - (.*)$", 1)
    return F.when(fn.contains(" - "), F.regexp_replace(after, r"\.csv$", ""))


def shape_feed(lines: DataFrame, feed: Feed) -> DataFrame:
    """Project landed lines onto the feed's target columns."""
    cols = [business_date(feed.date_rule).alias(feed.date_column), F.col("file_name"), F.col("line_no")]
    for c in feed.cells:
        if c in feed.amounts:
            cols.append(parse_amount(c).alias(c))
        elif feed.null_tokens:
            cols.append(null_tokens_to_null(c, NULL_TOKENS).alias(c))
        else:
            cols.append(F.col(c))
    cols.append(F.col("received_at"))
    if feed.name == "client_trades" or feed.name == "client_positions":
        cols.append(client_from_file_name().alias("client"))
    if feed.name == "cash_balances":
        cols.append(
            F.when(F.col("sheet_index") == 0, F.lit("FUT")).when(F.col("sheet_index") == 1, F.lit("FX")).alias(
                "future_or_fx"
            )
        )
    return lines.select(*cols)


def load_feed(
    spark: SparkSession, base: str, feed_name: str, dates: list[_dt.date] | None = None
) -> DataFrame:
    """Rows of a feed's target table, for all business dates or ``dates``.

    A run for one business date selects the files whose name carries that
    date; the filter is applied before the latest-delivery join, so a daily
    run reads and shuffles one date only.
    """
    feed = FEEDS[feed_name]
    lines = read_table(spark, base, feed.table).filter(F.col("feed") == feed.name)
    if feed.file_suffix:
        lines = lines.filter(F.col("file_name").endswith(feed.file_suffix))
    if dates is not None:
        lines = lines.filter(business_date(feed.date_rule).isin(list(dates)))
    if feed.mode == REPLACE:
        lines = latest_delivery(lines, rows=0 if dates else table_rows(spark, base, feed.table))
    return shape_feed(lines, feed)


def publish_feed(df: DataFrame, feed_name: str, table_path: str, dates=None) -> None:
    """Write a feed's rows with its write rule (append, or replace dates)."""
    from ledgerlake.sinks.tables import append_rows, replace_dates

    feed = FEEDS[feed_name]
    if feed.mode == APPEND:
        append_rows(df, table_path, partition_by=[feed.date_column])
    else:
        replace_dates(df, table_path, feed.date_column, dates)


def uk_trades(spark: SparkSession, base: str) -> DataFrame:
    """First broker's trade lines, every delivery appended, dated by file name."""
    return load_feed(spark, base, "uk_trades")


def uk_positions(spark: SparkSession, base: str) -> DataFrame:
    """First broker's open-position lines, every delivery appended."""
    return load_feed(spark, base, "uk_positions")


def uk_balances(spark: SparkSession, base: str) -> DataFrame:
    """First broker's cash-balance lines, every delivery appended."""
    return load_feed(spark, base, "uk_balances")


def us_trades(spark: SparkSession, base: str) -> DataFrame:
    """Second broker's trade statement, latest delivery per line, date-replace."""
    return load_feed(spark, base, "us_trades")


def us_positions(spark: SparkSession, base: str) -> DataFrame:
    """Second broker's position statement, latest delivery per line."""
    return load_feed(spark, base, "us_positions")


def us_balances(spark: SparkSession, base: str) -> DataFrame:
    """Second broker's money statement, latest delivery per line."""
    return load_feed(spark, base, "us_balances")


def clearer_trades(spark: SparkSession, base: str) -> DataFrame:
    """Clearer's trade statement, latest delivery per line."""
    return load_feed(spark, base, "clearer_trades")


def clearer_positions(spark: SparkSession, base: str) -> DataFrame:
    """Clearer's position statement, latest delivery per line."""
    return load_feed(spark, base, "clearer_positions")


def clearer_balances(spark: SparkSession, base: str) -> DataFrame:
    """Clearer's money statement, latest delivery per line."""
    return load_feed(spark, base, "clearer_balances")


def client_trades(spark: SparkSession, base: str) -> DataFrame:
    """Clients' own trade files: latest delivery, missing tokens to null, client from the name."""
    return load_feed(spark, base, "client_trades")


def client_positions(spark: SparkSession, base: str) -> DataFrame:
    """Clients' own open-position files: latest delivery, client from the name."""
    return load_feed(spark, base, "client_positions")


def open_positions(spark: SparkSession, base: str) -> DataFrame:
    """Broker open positions ('OP.CSV' files) with prices and P&L parsed."""
    return load_feed(spark, base, "open_positions")


def cash_balances(spark: SparkSession, base: str) -> DataFrame:
    """Two-sheet cash-balance workbooks, every row appended, tagged FUT or FX."""
    return load_feed(spark, base, "cash_balances")


def closeouts(spark: SparkSession, base: str, dates: list[_dt.date] | None = None) -> DataFrame:
    """Close-out statements ('PS.CSV' files) renamed to the settlement table.

    Latest delivery per line; the business date is the first 8 digits of the
    file name, kept as text in ``settlement_date``; prices and realised P&L
    are parsed into decimals.
    """
    lines = (
        read_table(spark, base, TRADE_LINES)
        .filter((F.col("feed") == "closeouts") & F.col("file_name").endswith("PS.CSV"))
    )
    if dates is not None:
        lines = lines.filter(first_date_run("file_name").isin(list(dates)))
    lines = latest_delivery(lines, rows=0 if dates else table_rows(spark, base, TRADE_LINES))
    date_text = F.nullif(F.regexp_extract("file_name", r"([0-9]{8})", 1), F.lit(""))
    return lines.select(
        first_date_run("file_name").alias("rec_date"),
        date_text.alias("settlement_date"),
        "file_name",
        "line_no",
        F.col("account_no").alias("short_client_code"),
        F.lit(None).cast("string").alias("record_no"),
        F.col("exchange").alias("ex_code"),
        F.col("contract").alias("contract_code"),
        F.col("qty").alias("closeout_lot"),
        parse_amount("price").alias("long_price"),
        parse_amount("short_price").alias("short_price"),
        F.col("currency").alias("trade_pl_ccy"),
        parse_amount("pnl").alias("realised_pl"),
    )


_NULL_TOKEN_LIST = ", ".join("'" + t.replace("'", "''") + "'" for t in NULL_TOKENS)


def _feed_load_sql(feed: Feed) -> str:
    """Reference SQL of one feed's load (DuckDB), built from the same feed specification."""
    from ledgerlake.plans import sql_fragments as q

    date = {
        "first8": q.first8_sql(),
        "client": "CAST(try_strptime(regexp_extract(file_name, '^[^_]*_([0-9]{8})', 1), '%d%m%Y') AS DATE)",
        "cash_balance": "CAST(try_strptime(regexp_extract(file_name, '_CashBalance_([0-9]{8})', 1), '%Y%m%d') AS DATE)",
    }[feed.date_rule]
    cells = []
    for c in feed.cells:
        if c in feed.amounts:
            cells.append(f"{q.amount_sql(c)} AS {c}")
        elif feed.null_tokens:
            cells.append(f"CASE WHEN {c} IN ({_NULL_TOKEN_LIST}) THEN NULL ELSE {c} END AS {c}")
        else:
            cells.append(c)
    extra = ""
    if feed.name in ("client_trades", "client_positions"):
        extra = (", CASE WHEN contains(file_name, ' - ') THEN regexp_replace("
                 "regexp_extract(file_name, '^.*? - (.*)$', 1), '\\.csv$', '') END AS client")
    if feed.name == "cash_balances":
        extra = ", CASE sheet_index WHEN 0 THEN 'FUT' WHEN 1 THEN 'FX' END AS future_or_fx"
    src = f"(SELECT * FROM {feed.table} WHERE feed = '{feed.name}')"
    if feed.file_suffix:
        src = f"(SELECT * FROM {src} WHERE ends_with(file_name, '{feed.file_suffix}'))"
    if feed.mode == REPLACE:
        src = q.latest_sql(src, (feed.name,)).replace(f"FROM {src} WHERE feed IN", f"FROM {src} x0 WHERE feed IN")
    return (f"SELECT {date} AS {feed.date_column}, file_name, line_no, {', '.join(cells)}, received_at{extra} "
            f"FROM {src}")


FEED_LOAD_SQL = {name: _feed_load_sql(feed) for name, feed in FEEDS.items()}


def _closeouts_sql() -> str:
    from ledgerlake.plans import sql_fragments as q

    return f"""
SELECT {q.first8_sql()} AS rec_date, nullif(regexp_extract(file_name, '([0-9]{{8}})', 1), '') AS settlement_date,
       file_name, line_no, account_no AS short_client_code, CAST(NULL AS VARCHAR) AS record_no, exchange AS ex_code,
       contract AS contract_code, qty AS closeout_lot, {q.amount_sql('price')} AS long_price,
       {q.amount_sql('short_price')} AS short_price, currency AS trade_pl_ccy, {q.amount_sql('pnl')} AS realised_pl
FROM {q.latest_sql("(SELECT * FROM trade_lines WHERE ends_with(file_name, 'PS.CSV'))", ('closeouts',))}
"""


CLOSEOUTS_SQL = _closeouts_sql()
