"""Loads that start from files as delivered: statement CSVs, fills files, workbooks and client archives.

The landed files are tables with one row per delivery: ``file_no``, ``file_name``, ``received_at`` and the
file's bytes in ``content`` (``statement_files`` also has the ``feed``).  Where a file was delivered again,
its latest delivery counts as a whole; the choice reads no contents.  Text is split into lines and cells by
Spark's own functions, and every file is bound by its own header; Python only opens workbooks and archives.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerlake.functions.dates import CLIENT_FEEDS, date_after_first_underscore, date_after_token, first_date_run
from ledgerlake.functions.text import NULL_TOKENS, null_tokens_to_null
from ledgerlake.plans import workbooks
from ledgerlake.sources.archive import archived_files
from ledgerlake.sources.csv import csv_cells, windows_1252
from ledgerlake.sources.tables import ARCHIVE_FILES, STATEMENT_FILES, WORKBOOK_FILES, read_table
from ledgerlake.sources.workbook import sheet_rows

APPENDED_FEEDS = ("uk_trades", "uk_positions", "uk_balances")
STATEMENT_FEEDS = APPENDED_FEEDS + (
    "us_trades", "us_positions", "us_balances", "clearer_trades", "clearer_positions", "clearer_balances",
    "client_trades", "client_positions", "closeouts", "open_positions",
)
# Feeds whose missing-value texts become null, and feeds whose amounts lose their thousands separators
NULLED_FEEDS = CLIENT_FEEDS + ("clearer_balances", "closeouts", "open_positions")
PLAIN_AMOUNT_FEEDS = ("closeouts", "open_positions")
AMOUNTS = ("price", "short_price", "trade_price", "settlement_price", "pl", "unrealised_pl")

CLIENT_CELLS = (
    "account_no", "trade_date", "buy_sell", "contract", "exchange", "qty", "price", "pl", "currency", "trade_ref",
    "lots", "trade_price", "settlement_price", "unrealised_pl",
)
STATEMENT_CELLS = (
    "account_no", "account_name", "trade_date", "buy_sell", "contract", "exchange", "qty", "price", "short_price",
    "pl", "currency", "trade_ref", "lots", "trade_price", "settlement_price", "unrealised_pl", "cash_balance", "margin",
)
FILLS_CELLS = (
    "account_number", "exchange_number", "omnibus_name", "route_name", "fill_time", "contract", "side", "qty", "price",
)
CASH_CELLS = ("account", "currency", "cash_balance", "margin")
HOUSE_ARCHIVES = ("CLIENT A_C -MAIN", "(PATS) - MAIN")


def latest_files(files: DataFrame) -> DataFrame:
    """The latest delivery of each file name: the greatest ``received_at``, then ``file_no``."""
    newest = files.groupBy("file_name").agg(F.max(F.struct("received_at", "file_no")).alias("newest"))
    return files.join(newest.select("newest.file_no"), "file_no", "left_semi")


def _lines(text: Column) -> Column:
    """The lines that aren't blank."""
    return F.filter(F.split(text, r"\r?\n", -1), lambda line: line != "")


def _key(column: str) -> str:
    return column.replace("_", "")


def header_bound(files: DataFrame, keys, cells) -> DataFrame:
    """``keys``, ``line_no`` (from 1) and ``cells`` of every data line of ``files(text, ...)``.

    A cell is found by its file's header, without case, white space, '.', '&', '/' and '-'; a cell
    without such a header, or beyond the end of its line, is null.
    """
    first = F.regexp_extract("text", r"^[\r\n]*([^\r\n]*)", 1)
    names = F.transform(csv_cells(first), lambda name: F.regexp_replace(F.lower(name), r"(?U)[\s\x{FEFF}.&/-]", ""))
    places = F.array(*[F.array_position(names, _key(c)).cast("int") - 1 for c in cells])
    lines = files.select(*keys, places.alias("_places"), F.posexplode(_lines(F.col("text"))).alias("line_no", "_line"))
    parsed = lines.filter("line_no > 0").withColumn("_cells", csv_cells(F.col("_line")))
    return parsed.select(
        *keys, F.col("line_no").cast("bigint").alias("line_no"),
        *[F.get("_cells", F.get("_places", F.lit(i))).alias(c) for i, c in enumerate(cells)],
    )


def statement_files(spark: SparkSession, base: str, feeds=STATEMENT_FEEDS) -> DataFrame:
    """Every data line of the brokers' and clients' statement files, cells as text, dated by file name.

    The first broker's files (``APPENDED_FEEDS``) count in every delivery.
    """
    files = read_table(spark, base, STATEMENT_FILES).filter(F.col("feed").isin(list(feeds)))
    appended = F.col("feed").isin(list(APPENDED_FEEDS))
    files = files.filter(appended).unionByName(latest_files(files.filter(~appended)))
    text = F.when(F.col("feed") == "clearer_balances", windows_1252("content")).otherwise(F.col("content").cast("string"))
    rows = header_bound(files.withColumn("text", text), ["feed", "file_no", "file_name"], STATEMENT_CELLS)

    def cell(name: str) -> Column:
        value = F.when(F.col("feed").isin(list(NULLED_FEEDS)), null_tokens_to_null(name, NULL_TOKENS)).otherwise(F.col(name))
        if name in AMOUNTS:
            value = F.when(F.col("feed").isin(list(PLAIN_AMOUNT_FEEDS)), F.replace(value, F.lit(","), F.lit(""))).otherwise(value)
        return value.alias(name)

    return rows.select(
        "feed", statement_file_date().alias("rec_date"), "file_no", "file_name", "line_no", *map(cell, STATEMENT_CELLS)
    )


def statement_file_date() -> Column:
    """Business date of a statement file by its feed's naming rule."""
    client = F.col("feed").isin(list(CLIENT_FEEDS))
    return F.when(client, date_after_first_underscore("file_name")).otherwise(first_date_run("file_name"))


def fills_files(spark: SparkSession, base: str) -> DataFrame:
    """All end-of-day fills files as the fills history; a time, quantity or price that isn't one is null."""
    files = latest_files(read_table(spark, base, STATEMENT_FILES).filter(F.col("feed") == "fills"))
    lines = files.select("file_no", "file_name", F.posexplode(_lines(F.col("content").cast("string"))).alias("at", "line"))
    cells = lines.withColumn("cells", csv_cells(F.col("line")))
    text = cells.select(
        "file_no", "file_name", (F.col("at") + 1).cast("bigint").alias("line_no"),
        *[null_tokens_to_null(F.get("cells", F.lit(i)), NULL_TOKENS).alias(c) for i, c in enumerate(FILLS_CELLS)],
    )
    typed = {
        "fill_time": (r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z", "timestamp_ntz"),
        "qty": (r"^[+-]?[0-9]+\z", "bigint"),
        "price": (r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z", "double"),
    }
    return text.withColumns({c: F.when(F.col(c).rlike(form), F.col(c).try_cast(kind)) for c, (form, kind) in typed.items()})


def cash_workbooks(spark: SparkSession, base: str) -> DataFrame:
    """The futures and FX sheets of every delivered cash-balance workbook, each bound by its own header row."""
    files = read_table(spark, base, WORKBOOK_FILES).filter(F.col("file_name").contains("_CashBalance_"))
    rows = sheet_rows(files.select("file_no", "file_name", "content")).filter("sheet_index < 2")
    # A sheet has a million rows at most
    from_top = Window.partitionBy("file_no", "sheet_index").orderBy("row_no")
    names = F.transform(
        F.first("cells").over(from_top),
        lambda name: F.lower(F.replace(F.replace(F.regexp_replace(name, r"^\.+|\.+$", ""), F.lit("-"), F.lit("")), F.lit("(USD)"), F.lit(""))),
    )
    rows = rows.withColumn("names", names).withColumn("place", F.row_number().over(from_top))
    data = rows.filter("place > 1 AND exists(cells, c -> c <> '')")
    cells = [F.get("cells", F.array_position("names", _key(c)).cast("int") - 1) for c in CASH_CELLS]
    return data.select(
        date_after_token("file_name", "_CashBalance_").alias("inserting_date"), "file_no", "file_name",
        F.when(F.col("sheet_index") == 0, "FUT").otherwise("FX").alias("future_or_fx"), (F.col("row_no") + 1).alias("row_no"),
        *[null_tokens_to_null(x, NULL_TOKENS).alias(c) for x, c in zip(cells, CASH_CELLS)],
    )


def daily_statement_rows(spark: SparkSession, base: str) -> DataFrame:
    """The sheets of the latest daily-statement workbooks, as rows like those of ``sheet_rows``."""
    files = read_table(spark, base, WORKBOOK_FILES).filter(F.col("file_name").startswith("Daily Statement"))
    return sheet_rows(latest_files(files).select("file_name", "content"))


def daily_statement_workbooks(spark: SparkSession, base: str) -> DataFrame:
    """Purchase-and-sale trades of the daily-statement workbooks as delivered."""
    return workbooks.purchase_sale_trades(workbooks.sheet(daily_statement_rows(spark, base), workbooks.PURCHASE_SALE))


def client_archives(spark: SparkSession, base: str, password: str = "maple-quartz-17") -> DataFrame:
    """The clients' trade and position files from their password-protected archives, without the house's own."""
    files = read_table(spark, base, ARCHIVE_FILES).filter(F.col("file_name").contains("TradeFile"))
    for phrase in HOUSE_ARCHIVES:
        files = files.filter(~F.col("file_name").contains(phrase))
    members = archived_files(latest_files(files).select("file_no", "file_name", "content"), password, "Newtrades_|Openpositions_")
    feed = F.when(F.col("member").contains("Newtrades_"), "client_trades").otherwise("client_positions")
    keys = ["feed", "file_no", "file_name", "member"]
    rows = header_bound(members.withColumn("feed", feed).withColumnRenamed("content", "text"), keys, CLIENT_CELLS)
    return rows.select(
        "feed", archive_date().alias("rec_date"), "file_no", "file_name", "member",
        F.nullif(F.regexp_extract("member", "^.*? - ([A-Za-z0-9_]+)", 1), F.lit("")).alias("client"), "line_no",
        *[null_tokens_to_null(c, NULL_TOKENS).alias(c) for c in CLIENT_CELLS],
    )


def archive_date() -> Column:
    """The date in an archive's name, with a year of four or two digits."""
    digits = F.regexp_extract("file_name", "TradeFile_([0-9]+)", 1)
    full = F.when(F.length(digits) == 6, F.concat(F.substring(digits, 1, 4), F.lit("20"), F.substring(digits, 5, 2))).otherwise(digits)
    return date_after_token(F.concat(F.lit("TradeFile_"), full), "TradeFile_", "ddMMyyyy")
