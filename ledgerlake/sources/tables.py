"""Stored tables: the landed statement-line tables, lookups and quotes.

Every table is Parquet, one folder or file per table under a base path.  The
readers are lazy, so Catalyst prunes columns and pushes filters (feed, date,
field) down into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Landed statement lines, one row per CSV line as delivered.
TRADE_LINES = "trade_lines"
POSITION_LINES = "position_lines"
BALANCE_LINES = "balance_lines"
SHEET_ROWS = "sheet_rows"
MAIL_MESSAGES = "mail_messages"
FILLS = "fills"
BROKER_ROUTES = "broker_routes"
PRODUCTS = "products"
SECURITIES = "securities"
QUOTES = "quotes"
RATE_BENCHMARKS = "rate_benchmarks"
CLIENT_BALANCES = "client_balances"

# Files as delivered, one row per delivery with the file's bytes.
STATEMENT_FILES = "statement_files"
WORKBOOK_FILES = "workbook_files"
ARCHIVE_FILES = "archive_files"


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read table ``name`` stored under ``base``."""
    return spark.read.parquet(table_path(base, name))


def table_rows(spark: SparkSession, base: str, *names: str) -> int:
    """The number of rows stored in the tables ``names`` together; read from the files' footers."""
    return sum(read_table(spark, base, name).count() for name in names)
