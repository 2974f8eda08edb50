"""Publishing the jobs: write rules, quarantine tables, exports and file-level loads.

The job functions return DataFrames; these functions run a job for a
business date (or all dates) and write its result with the write rule of
its target: append, date replace, whole replace, scoped replace or
insert-only, plus the report files (delimited per date, workbooks per date
or month).  The file-level loaders start from landed statement files
(CSV, password-protected ZIP archives) instead of the landed line tables.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.functions.dates import py_shift_business_days
from ledgerlake.functions.text import NULL_TOKENS, null_tokens_to_null
from ledgerlake.operators.columns import client_from_name
from ledgerlake.operators.filters import filter_products
from ledgerlake.operators.joins import scope_anti_join
from ledgerlake.plans import balances, files, mail, mapping, market, oversight, positions, quality, statements, workbooks
from ledgerlake.sinks.export import arrow_uri, export_delimited, export_workbooks, workbook_bytes, write_file
from ledgerlake.sinks.tables import (
    append_rows,
    bucketed_table,
    insert_missing_keys,
    overwrite_partitions,
    path_exists,
    replace_all,
    replace_dates,
)
from ledgerlake.sources.tables import ARCHIVE_FILES, SECURITIES, STATEMENT_FILES, read_table

# Names of the house's own accounts' files, which lie among the clients'
HOUSE_FILES = files.HOUSE_ARCHIVES


def publish_closeouts(spark: SparkSession, base: str, path: str, day: _dt.date) -> None:
    """Replace one business date of the close-out table ('PS.CSV' files dated ``day``)."""
    replace_dates(statements.closeouts(spark, base, [day]), path, "rec_date", [day])


def publish_purchase_sale(spark: SparkSession, base: str, path: str, quarantine_path: str) -> None:
    """Replace every delivered date of the purchase-and-sale table; record quarantined workbooks.

    A date whose workbooks are all quarantined ends up empty.
    """
    dates = workbooks.sheet_dates(spark, base, workbooks.PURCHASE_SALE)
    replace_dates(workbooks.purchase_sale(spark, base), path, "rec_date", dates)
    replace_all(workbooks.purchase_sale_quarantine(spark, base), quarantine_path)


def publish_financial_summary(spark: SparkSession, base: str, path: str) -> None:
    """Replace every delivered date of the financial-summary table."""
    dates = workbooks.sheet_dates(spark, base, workbooks.FINANCIAL_SUMMARY)
    replace_dates(workbooks.financial_summary(spark, base), path, "rec_date", dates)


def publish_defined_settlements(spark: SparkSession, base: str, path: str) -> None:
    """Replace every delivered date of the settlement table; a date without matched trades ends up empty."""
    dates = workbooks.sheet_dates(spark, base, workbooks.PURCHASE_SALE)
    replace_dates(workbooks.defined_settlements(spark, base), path, "rec_date", dates)


def publish_trade_ledger(spark: SparkSession, base: str, path: str) -> list[_dt.date]:
    """Replace every date of the trade ledger that has statements; returns these dates."""
    return replace_dates(oversight.trade_ledger(spark, base), path, "rec_date")


def publish_statement_files(spark: SparkSession, base: str, root: str, feeds=files.STATEMENT_FEEDS) -> None:
    """Write each feed's delivered statement files to its own table under ``root``, partitioned by date.

    The first broker's feeds are appended; the others replace every delivered date, also one whose files hold no rows.
    """
    for feed in feeds:
        rows = files.statement_files(spark, base, (feed,))
        if feed in files.APPENDED_FEEDS:
            append_rows(rows, f"{root}/{feed}", ["rec_date"])
        else:
            delivered = read_table(spark, base, STATEMENT_FILES).filter(F.col("feed") == feed)
            replace_dates(rows, f"{root}/{feed}", "rec_date", workbooks.dates_of(delivered.select(files.statement_file_date().alias("rec_date"))))


def publish_client_archives(spark: SparkSession, base: str, root: str, password: str) -> None:
    """Replace the archives' dates in the clients' trade and position tables under ``root``."""
    dates = workbooks.dates_of(
        read_table(spark, base, ARCHIVE_FILES).filter(F.col("file_name").contains("TradeFile")).select(files.archive_date().alias("rec_date")))
    rows = files.client_archives(spark, base, password)
    for feed in ("client_trades", "client_positions"):
        replace_dates(rows.filter(F.col("feed") == feed), f"{root}/{feed}", "rec_date", dates)


def publish_fills_files(spark: SparkSession, base: str, path: str) -> None:
    """Replace the fills history with all delivered fills files."""
    replace_all(files.fills_files(spark, base), path)


def publish_cash_workbooks(spark: SparkSession, base: str, path: str) -> None:
    """Append the delivered cash-balance workbooks to the table partitioned by inserting date."""
    append_rows(files.cash_workbooks(spark, base), path, ["inserting_date"])


def publish_daily_workbooks(spark: SparkSession, base: str, path: str, summary_path: str, quarantine_path: str) -> None:
    """Replace the delivered dates of trades and financial summaries from daily-statement workbooks; record misshapen ones."""
    rows = files.daily_statement_rows(spark, base)
    trades, summary = (workbooks.sheet(rows, s) for s in (workbooks.PURCHASE_SALE, workbooks.FINANCIAL_SUMMARY))
    dates = workbooks.dates_of(workbooks.sheet(rows, workbooks.PURCHASE_SALE).unionByName(summary))
    replace_dates(workbooks.purchase_sale_trades(trades), path, "rec_date", dates)
    replace_dates(workbooks.summary_items(summary), summary_path, "rec_date", dates)
    replace_all(workbooks.misshapen_workbooks(trades), quarantine_path)


def publish_fx_rates(spark: SparkSession, base: str, path: str) -> None:
    """Append the exchange rates; a rerun adds them again."""
    append_rows(market.fx_rates(spark, base), path)


def publish_benchmark_rates(spark: SparkSession, base: str, path: str) -> None:
    """Append the currencies' interest rates; a rerun adds them again."""
    append_rows(market.benchmark_rates(spark, base), path)


def publish_bond_parameters(spark: SparkSession, base: str, path: str) -> None:
    """Append the bond parameters; a rerun adds them again."""
    append_rows(market.bond_parameters(spark, base), path)


def publish_mailed_balances(spark: SparkSession, base: str, path: str) -> None:
    """Append the mailed balances to the table partitioned by inserting date."""
    append_rows(mail.mailed_balances(spark, base), path, ["inserting_date"])


def publish_mailed_positions(spark: SparkSession, base: str, path: str) -> None:
    """Append the mailed open positions to the table partitioned by business date."""
    append_rows(mail.mailed_positions(spark, base), path, ["rec_date"])


def publish_mailed_closeouts(spark: SparkSession, base: str, path: str) -> None:
    """Append the mailed close-outs to the table partitioned by business date."""
    append_rows(mail.mailed_closeouts(spark, base), path, ["rec_date"])


def publish_statement_validation(spark: SparkSession, base: str, quarantine_path: str) -> None:
    """Write the failing statement cells to the quarantine table; the loads are not touched."""
    replace_all(quality.statement_validation(spark, base), quarantine_path)


def publish_fills_staging(spark: SparkSession, base: str, path: str, day: _dt.date | None = None) -> None:
    """Replace the whole staging table with one day's fills file."""
    replace_all(mapping.fills_staging(spark, base, day), path)


def publish_mapping_day(spark: SparkSession, base: str, mapping_path: str, day: _dt.date,
                        null_safe: bool = False) -> DataFrame:
    """Insert the new combinations of ``day``'s fills file into the stored mapping (insert-only)."""
    fills = read_table(spark, base, "fills").filter(F.col("file_name") == mapping.fills_file_name(day))
    routes = read_table(spark, base, "broker_routes")
    if path_exists(spark, mapping_path):
        current = spark.read.parquet(mapping_path)
    else:
        current = spark.createDataFrame([], "account_number string, exchange_number string, omnibus_name string, "
                                            "route_name string, broker_code string, first_seen date")
    new = mapping.apply_fills_day(current, fills, routes, null_safe=null_safe)
    append_rows(new, mapping_path)
    return new


def publish_mapping_table(spark: SparkSession, base: str, table: str, path: str, day: _dt.date, buckets: int = 64) -> None:
    """As ``publish_mapping_day``, into a table bucketed by the mapping's keys: only the day's fills are shuffled."""
    fills = read_table(spark, base, "fills").filter(F.col("file_name") == mapping.fills_file_name(day))
    rows = mapping.daily_combinations(fills, read_table(spark, base, "broker_routes"))
    bucketed_table(spark, table, rows.schema, path, mapping.MAPPING_KEYS, buckets)
    insert_missing_keys(rows, table, mapping.MAPPING_KEYS)


def publish_security_prices(spark: SparkSession, base: str, path: str, day: _dt.date, staging_root: str) -> int:
    """Replace ``day``'s bond and equity prices, keeping other products' prices; returns rows published.

    The day's stored rows of out-of-scope securities are kept; in-scope rows
    are replaced by the day's new prices (a security without a new quote
    loses its price for the day).  The day is staged, then swapped in.
    """
    import uuid

    new = market.security_prices(spark, base).filter(F.col("date") == F.lit(day))
    scope = filter_products(read_table(spark, base, SECURITIES), market.PRICED_PRODUCTS)
    if path_exists(spark, path):
        current = spark.read.parquet(path).filter(F.col("date") == F.lit(day))
        kept = scope_anti_join(current, scope, "security_code").select(*new.columns)
        day_rows = kept.withColumn("published", F.lit(False)).unionByName(new.withColumn("published", F.lit(True)))
    else:
        day_rows = new.withColumn("published", F.lit(True))
    stage = f"{staging_root.rstrip('/')}/prices-{uuid.uuid4().hex}"
    day_rows.write.mode("overwrite").parquet(stage)
    staged = spark.read.parquet(stage)
    published, staged = staged.where("published").count(), staged.drop("published")
    if staged.limit(1).count():
        overwrite_partitions(staged, path, ["date"])
    elif path_exists(spark, f"{path.rstrip('/')}/date={day}"):
        staged.drop("date").write.mode("overwrite").parquet(f"{path.rstrip('/')}/date={day}")
    return published


def publish_large_trader_files(spark: SparkSession, base: str, out_dir: str,
                               threshold: int = positions.LARGE_TRADER_THRESHOLD) -> list[str]:
    """One header CSV per date, named LGTR<yyyyMMdd>.txt."""
    return export_delimited(positions.large_trader_report(spark, base, threshold), out_dir, "rec_date")


def publish_reconciliation_workbooks(spark: SparkSession, base: str, out_dir: str) -> DataFrame:
    """One workbook per date of the client-against-broker position reconciliation."""
    report = positions.reconcile_positions(spark, base)
    return export_workbooks(report, out_dir, "rec_date", "reconcile_positions_{}.xlsx")


def publish_daily_balance_report(spark: SparkSession, base: str, day: _dt.date, out_dir: str) -> DataFrame:
    """The balances-by-currency workbook of ``day`` (a header-only workbook when empty)."""
    report = balances.daily_balance_report(spark, base, day)
    written = export_workbooks(report, out_dir, "balance_date", "balances_{}.xlsx")
    if written.limit(1).count() == 0:
        write_file(arrow_uri(spark, out_dir), f"balances_{day:%Y%m%d}.xlsx", workbook_bytes(report.columns, []))
    return written


def publish_month_close_report(spark: SparkSession, base: str, run_date: _dt.date, scheduled: bool,
                               out_dir: str, include_start: bool = False) -> DataFrame | None:
    """On a scheduled run on the month's last weekday, write that month's balances workbook.

    Returns None (and writes nothing) on other days or unscheduled runs.
    """
    if not scheduled or py_shift_business_days(run_date, 1).month == run_date.month or run_date.weekday() >= 5:
        return None
    month = run_date.replace(day=1)
    report = balances.monthly_balance_report(spark, base, include_start).filter(F.col("report_month") == F.lit(month))
    return export_workbooks(report, out_dir, "report_month", "month_{}.xlsx")


def load_client_files(
    spark: SparkSession,
    landing_dir: str,
    mask: str,
    day: _dt.date,
    password: str | None = None,
    null_tokens=NULL_TOKENS,
    excluded=HOUSE_FILES,
) -> DataFrame:
    """The clients' own files of ``day`` from the landed TradeFile archives.

    Members are selected by ``mask`` and either date token (ddMMyyyy or
    ddMMyy), without those whose name holds an ``excluded`` phrase; each file binds by its own header, cleaned of white space,
    '.', '&', '/' and '-'; missing-value tokens become null; the client
    comes from the member name and rec_date is ``day``.
    """
    from ledgerlake.sources.archive import archive_members, member_lines
    from ledgerlake.sources.csv import csv_lines_to_rows

    tokens = (day.strftime("%d%m%Y"), day.strftime("%d%m%y"))
    members = archive_members(spark, landing_dir, password=password)
    members = members.filter(
        F.col("member").contains(mask) & (F.col("member").contains(tokens[0]) | F.col("member").contains(tokens[1]))
    )
    for phrase in excluded:
        members = members.filter(~F.col("member").contains(phrase))
    rows = csv_lines_to_rows(member_lines(members), ["archive", "file_name"], header_rule="dash")
    cells = [c for c in rows.columns if c not in ("archive", "file_name", "line_no")]
    return rows.select(
        F.lit(day).alias("rec_date"), "file_name", "line_no",
        *[null_tokens_to_null(F.col(f"`{c}`"), null_tokens).alias(c) for c in cells],
        client_from_name(F.col("file_name")).alias("client"),
    )


def load_statement_files(spark: SparkSession, paths, feed: str, day: _dt.date) -> DataFrame:
    """A broker feed's landed CSV files for ``day``, read by the feed's file rules.

    us_trades and us_balances clean their headers (white space, '.', '&'
    and '/'); us_balances rows may end in a surplus delimiter; the
    clearer's money statement is Windows-1252; every cell stays text.
    """
    from ledgerlake.sources.csv import csv_encoded, csv_text, csv_trailing_delimiter

    if feed == "clearer_balances":
        df = csv_encoded(spark, paths, null_tokens=())
        df = df.na.fill("")
    elif feed == "us_balances":
        df = csv_trailing_delimiter(spark, paths, header_rule="basic")
    elif feed in ("us_trades", "open_positions"):
        df = csv_text(spark, paths, header_rule="basic")
    else:
        df = csv_text(spark, paths)
    date_column = statements.FEEDS[feed].date_column if feed in statements.FEEDS else "rec_date"
    return df.select(F.lit(day).alias(date_column), "*")
