"""Daily statement workbooks: purchase-and-sale and financial-summary sheets.

Workbook sheets land as rows of cells (``sheet_rows``).  The purchase and
sale sheet mixes titles, blank rows, headers and totals with data rows; the
load keeps the data rows, drops every column that is blank in any data row
of its workbook (per workbook, as the brokers' layouts drift), quarantines
workbooks that are left with an unexpected number of columns and removes
zero-P&L trades.  The trades are then matched to products by the asset
name inside the security description and their contract terms decoded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.functions.contracts import decode_contract
from ledgerlake.functions.dates import date_before_suffix
from ledgerlake.functions.text import parse_amount
from ledgerlake.operators.filters import drop_zero_rows, keep_data_rows
from ledgerlake.operators.joins import contains_matches
from ledgerlake.sources.tables import PRODUCTS, SHEET_ROWS, read_table

PURCHASE_SALE = "Purchase & Sale"
FINANCIAL_SUMMARY = "Financial Summary"
PURCHASE_SALE_COLUMNS = 7


def sheet(rows: DataFrame, name: str) -> DataFrame:
    """The rows of sheet ``name``, dated by their workbook's name."""
    return rows.filter(F.col("sheet_name") == name).withColumn("rec_date", date_before_suffix("file_name", ".xlsx"))


def _sheet(spark, base, name):
    return sheet(read_table(spark, base, SHEET_ROWS), name)


def sheet_dates(spark: SparkSession, base: str, name: str) -> list:
    """The business dates for which a workbook with sheet ``name`` was delivered."""
    return dates_of(_sheet(spark, base, name))


def dates_of(rows: DataFrame) -> list:
    """The distinct business dates of ``rows``."""
    return [r[0] for r in rows.select("rec_date").where("rec_date IS NOT NULL").distinct().collect()]


def purchase_sale_data_rows(rows: DataFrame) -> DataFrame:
    """Data rows of purchase-and-sale sheets (the first cell is all ASCII digits), with their workbook's ``kept_columns``.

    A cell position is kept if no data row of the workbook is blank there.  One
    window over the workbook counts them, so the sheets are read and shuffled once.
    """
    data = keep_data_rows(rows, F.get("cells", 0))
    workbook = Window.partitionBy("file_name")  # a sheet has a million rows at most
    blank = F.expr("filter(sequence(0, size(cells) - 1), i -> cells[i] IS NULL)")
    data = data.withColumn("_width", F.min(F.size("cells")).over(workbook)).withColumn("_blank", F.collect_set(blank).over(workbook))
    kept = F.expr("_width - size(filter(array_distinct(flatten(_blank)), i -> i < _width))")
    return data.withColumn("kept_columns", kept.cast("bigint")).drop("_width", "_blank")


def misshapen_workbooks(rows: DataFrame) -> DataFrame:
    """Workbooks among purchase-and-sale ``rows`` that keep other than 7 columns."""
    counted = purchase_sale_data_rows(rows).groupBy("file_name").agg(F.max("kept_columns").alias("kept_columns"))
    return counted.filter(F.col("kept_columns") != PURCHASE_SALE_COLUMNS)


def purchase_sale_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """Workbooks whose purchase-and-sale sheet keeps other than 7 columns."""
    return misshapen_workbooks(_sheet(spark, base, PURCHASE_SALE))


def purchase_sale(spark: SparkSession, base: str) -> DataFrame:
    """Purchase-and-sale trades of well-formed workbooks, zero-P&L rows removed, dated by file name."""
    return purchase_sale_trades(_sheet(spark, base, PURCHASE_SALE))


def purchase_sale_trades(rows: DataFrame) -> DataFrame:
    """The trades on purchase-and-sale ``rows``."""
    out = purchase_sale_data_rows(rows).filter(F.col("kept_columns") == PURCHASE_SALE_COLUMNS).select(
        "rec_date",
        F.date_format("rec_date", "dd-MM-yyyy").alias("statement_date"),
        "file_name",
        "row_no",
        F.get("cells", 0).alias("ref_no"),
        F.get("cells", 1).alias("trade_date"),
        F.get("cells", 3).alias("security_description"),
        F.get("cells", 4).alias("buy_sell"),
        F.get("cells", 5).alias("qty"),
        F.get("cells", 6).alias("price"),
        parse_amount(F.get("cells", 7)).alias("pnl"),
    )
    return drop_zero_rows(out, "pnl")


_WS = r"[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
_PNL = f"regexp_replace(replace(cells[8], ',', ''), '^{_WS}+|{_WS}+$', '', 'g')"

PURCHASE_SALE_BASE_SQL = f"""
WITH s AS (SELECT *, CAST(try_strptime(regexp_extract(file_name, '([0-9]{{8}})\\.xlsx', 1), '%Y%m%d') AS DATE) AS rec_date
           FROM sheet_rows WHERE sheet_name = '{PURCHASE_SALE}'),
d AS (SELECT * FROM s WHERE coalesce(regexp_full_match(cells[1], '[0-9]+'), false)),
n AS (SELECT file_name, count(*) AS nrows FROM d GROUP BY 1),
p AS (SELECT file_name, pos, count(c) AS filled FROM (SELECT file_name, unnest(cells) AS c,
        unnest(generate_series(0, len(cells) - 1)) AS pos FROM d) GROUP BY 1, 2),
k AS (SELECT n.file_name, count(p.pos) FILTER (WHERE p.filled = n.nrows) AS kept FROM n LEFT JOIN p USING (file_name)
      GROUP BY 1),
ps AS (
  SELECT rec_date, strftime(rec_date, '%d-%m-%Y') AS statement_date, file_name, row_no, cells[1] AS ref_no,
         cells[2] AS trade_date, cells[4] AS security_description, cells[5] AS buy_sell, cells[6] AS qty,
         cells[7] AS price,
         CASE WHEN regexp_full_match({_PNL}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') THEN TRY_CAST({_PNL} AS DECIMAL(28,8)) END AS pnl
  FROM d WHERE file_name IN (SELECT file_name FROM k WHERE kept = {PURCHASE_SALE_COLUMNS})),
psk AS (SELECT * FROM ps WHERE pnl IS NULL OR pnl <> 0)
"""

PURCHASE_SALE_SQL = PURCHASE_SALE_BASE_SQL + "SELECT * FROM psk"

PURCHASE_SALE_QUARANTINE_SQL = (
    PURCHASE_SALE_BASE_SQL + f"SELECT file_name, kept AS kept_columns FROM k WHERE kept <> {PURCHASE_SALE_COLUMNS}"
)


def financial_summary(spark: SparkSession, base: str) -> DataFrame:
    """Numbered item rows of the financial-summary sheets: label, currency and amount as text."""
    return summary_items(_sheet(spark, base, FINANCIAL_SUMMARY))


def summary_items(rows: DataFrame) -> DataFrame:
    """The numbered items on financial-summary ``rows``."""
    items = keep_data_rows(rows, F.get("cells", 1), "prefix")
    return items.select(
        "rec_date", "file_name", "row_no",
        F.get("cells", 1).alias("item_no"),
        F.get("cells", 2).alias("description"),
        F.get("cells", 3).alias("currency"),
        F.get("cells", 4).alias("amount"),
    )


FINANCIAL_SUMMARY_SQL = f"""
SELECT CAST(try_strptime(regexp_extract(file_name, '([0-9]{{8}})\\.xlsx', 1), '%Y%m%d') AS DATE) AS rec_date,
       file_name, row_no, cells[2] AS item_no, cells[3] AS description, cells[4] AS currency, cells[5] AS amount
FROM sheet_rows WHERE sheet_name = '{FINANCIAL_SUMMARY}' AND coalesce(regexp_matches(cells[2], '^[0-9]'), false)
"""


def _matched(spark: SparkSession, base: str) -> DataFrame:
    products = read_table(spark, base, PRODUCTS)
    return contains_matches(
        purchase_sale(spark, base), products, "security_description", "underlying_asset", ["native_code"]
    )


def defined_settlements(spark: SparkSession, base: str) -> DataFrame:
    """Purchase-and-sale trades with product ticker and decoded contract terms.

    One row per (trade, product) whose asset name occurs in the description
    (case-sensitive): unmatched trades drop out and a description naming
    several assets repeats its trade.
    """
    matched = _matched(spark, base).select("*", F.explode("matches").alias("m"))
    terms = decode_contract("security_description")
    return matched.select(
        "rec_date", "file_name", "row_no",
        F.col("statement_date").alias("trade_date"),
        F.col("m.native_code").alias("ticker"),
        terms["market_code"], terms["call_put"], terms["strike_price"], terms["del_month"],
        "pnl",
    )


def product_match_audit(spark: SparkSession, base: str) -> DataFrame:
    """Trades whose description matches no product, or several (and would be repeated)."""
    matched = _matched(spark, base)
    assets = F.array_sort(F.transform("matches", lambda m: m["underlying_asset"]))
    return matched.filter(F.size("matches") != 1).select(
        "file_name", "row_no", "security_description",
        F.size("matches").cast("bigint").alias("matches"),
        F.array_join(assets, "|").alias("assets"),
    )


_NOT_WS = "[^" + _WS[1:]
_MONTHS = "['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec']"

DEFINED_SETTLEMENTS_SQL = PURCHASE_SALE_BASE_SQL + f""",
t AS (SELECT *, lower(regexp_extract(security_description, '^({_NOT_WS}*) ({_NOT_WS}*)', 1)) AS mon,
             regexp_extract(security_description, '^({_NOT_WS}*) ({_NOT_WS}*)', 2) AS yy FROM psk)
SELECT t.rec_date, t.file_name, t.row_no, t.statement_date AS trade_date, p.native_code AS ticker,
       nullif(regexp_extract(security_description, '^{_NOT_WS}+{_WS}{_NOT_WS}+{_WS}({_NOT_WS}+)', 1), '') AS market_code,
       coalesce(nullif(regexp_extract(security_description, '(?s)^.*[0-9]([CP])', 1), ''), 'F') AS call_put,
       coalesce(nullif(regexp_extract(security_description, '([0-9]+)[CP]', 1), ''), '0') AS strike_price,
       CASE WHEN list_position({_MONTHS}, mon) IS NOT NULL AND regexp_full_match(yy, '[0-9]{{2}}')
            THEN '20' || yy || lpad(CAST(list_position({_MONTHS}, mon) AS VARCHAR), 2, '0') END AS del_month,
       t.pnl
FROM t JOIN products p ON strpos(t.security_description, p.underlying_asset) > 0
"""

PRODUCT_MATCH_AUDIT_SQL = PURCHASE_SALE_BASE_SQL + """
SELECT s.file_name, s.row_no, s.security_description, count(p.underlying_asset) AS matches,
       coalesce(array_to_string(list_sort(list(p.underlying_asset) FILTER (WHERE p.underlying_asset IS NOT NULL)), '|'), '') AS assets
FROM psk s LEFT JOIN products p ON strpos(s.security_description, p.underlying_asset) > 0
GROUP BY s.file_name, s.row_no, s.security_description
HAVING count(p.underlying_asset) <> 1
"""
