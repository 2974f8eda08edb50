"""Market data: FX rates, benchmark interest rates, bond parameters and prices.

Vendor quotes land in long form ``(ticker, field, value, quote_date,
received_at)``.  A resent quote replaces the earlier one, so every job first
keeps, per (ticker, field, quote_date), the value with the latest
received_at (ties: the greatest value) - a grouped ``max_by`` that is
partially aggregated before its shuffle.  The jobs then pivot the fields
they need into columns and type them; the dates always come from the
quotes, never from the clock.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.functions.fx import format_rate, usd_pair
from ledgerlake.functions.text import parse_number, percent_to_fraction
from ledgerlake.operators.filters import exclude_benchmark, filter_products
from ledgerlake.operators.joins import attach_quotes
from ledgerlake.operators.reshape import alias_rows
from ledgerlake.sources.tables import QUOTES, RATE_BENCHMARKS, SECURITIES, read_table

# The 17 currency pairs whose closing quotes give the daily exchange rates,
# in the order the rate sheet lists them.
FX_PAIRS = (
    "USDJPY", "USDAUD", "USDSGD", "USDTHB", "USDCHF", "USDCNY", "USDINR", "USDMYR", "USDCNH",
    "EURUSD", "GBPUSD", "CADUSD", "XAUUSD", "XAGUSD", "USDRUB", "USDHKD", "USDSEK",
)
FX_SUFFIX = " Curncy"
# Reference fields attached to bonds and equities.
BOND_FIELDS = ("ACCRUED_BASIS", "DAYS_ACC", "PX_LAST", "TKT_ACCRUED", "INT_ACC")
# Security-master product codes that are priced from vendor quotes.
PRICED_PRODUCTS = ("BON", "EQT")
PRICE_SOURCE = "EDF"
STALE_OR_JUMP = 0.10


def latest_quotes(quotes: DataFrame) -> DataFrame:
    """One row per (ticker, field, quote_date): the latest received value."""
    return quotes.groupBy("ticker", "field", "quote_date").agg(
        F.max_by("value", F.struct("received_at", "value")).alias("value"),
        F.max("received_at").alias("received_at"),
    )


def quote_snapshot(quotes: DataFrame, tickers: DataFrame | None, fields) -> DataFrame:
    """Latest quotes of ``fields`` for the tickers in ``tickers`` (a one-column frame)."""
    sel = quotes.filter(F.col("field").isin(list(fields)))
    if tickers is not None:
        sel = sel.join(tickers.select(F.col(tickers.columns[0]).alias("ticker")).distinct(), "ticker", "left_semi")
    return latest_quotes(sel)


def pivot_fields(quotes: DataFrame, fields, key=("ticker", "quote_date"), strict: bool = False) -> DataFrame:
    """Long quotes to one row per key with one text column per field.

    The input holds at most one row per (key, field) (see ``latest_quotes``);
    the pivot is a grouped aggregation with a fixed column list, so it needs
    no extra pass to discover the fields.  With ``strict``, a field quoted
    twice for one key fails the job instead of keeping the greatest value.
    """
    aggs = [F.max(F.when(F.col("field") == f, F.col("value"))).alias(f) for f in fields]
    if not strict:
        return quotes.groupBy(*key).agg(*aggs)
    counts = [F.count(F.when(F.col("field") == f, 1)).alias(f"_n_{f}") for f in fields]
    wide = quotes.groupBy(*key).agg(*aggs, *counts)
    repeated = F.greatest(*[F.col(f"_n_{f}") for f in fields]) if len(fields) > 1 else F.col(f"_n_{fields[0]}")
    # The check sits in a filter so the optimizer cannot prune it away.
    checked = wide.filter(
        F.when(repeated > 1, F.raise_error(F.lit("a field is quoted twice for one key"))).isNull()
    )
    return checked.drop(*[f"_n_{f}" for f in fields])


def fx_rates(spark: SparkSession, base: str) -> DataFrame:
    """Daily USD exchange rates of the 17 pairs, as text with two decimals.

    Quotes of pairs against USD are relabelled with USD as the currency and
    the other leg as the cross; the rate is kept as quoted (not inverted).
    """
    quotes = read_table(spark, base, QUOTES).filter(
        (F.col("field") == "PX_LAST") & F.col("ticker").isin([p + FX_SUFFIX for p in FX_PAIRS])
    )
    last = latest_quotes(quotes).withColumn("v", parse_number("value")).filter(F.col("v").isNotNull())
    ccy, cross = usd_pair(F.substring("ticker", 1, 6))
    return last.select(
        F.col("quote_date").alias("date"),
        ccy.alias("currency_code"),
        cross.alias("cross_currency_code"),
        format_rate("v").alias("cross_currency_rate"),
    )


_FX_TICKERS = ", ".join(f"'{p}{FX_SUFFIX}'" for p in FX_PAIRS)
_LATEST_QUOTES_SQL = (
    "SELECT ticker, field, quote_date, arg_max(value, (received_at, value)) AS value, "
    "max(received_at) AS received_at FROM quotes {where} GROUP BY 1, 2, 3"
)
_NUM_SQL = (
    "CASE WHEN regexp_full_match(trim(value), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
    "THEN TRY_CAST(trim(value) AS DOUBLE) END"
)

FX_RATES_SQL = f"""
WITH l AS ({_LATEST_QUOTES_SQL.format(where=f"WHERE field = 'PX_LAST' AND ticker IN ({_FX_TICKERS})")}),
v AS (SELECT *, {_NUM_SQL} AS v FROM l)
SELECT quote_date AS date, 'USD' AS currency_code,
       CASE WHEN substr(ticker, 4, 3) = 'USD' THEN substr(ticker, 1, 3) ELSE substr(ticker, 4, 3) END AS cross_currency_code,
       format('{{:,.2f}}', v) AS cross_currency_rate
FROM v WHERE v IS NOT NULL
"""


def benchmark_rates(spark: SparkSession, base: str) -> DataFrame:
    """Daily benchmark rates per currency; the first CNY benchmark is left out, CNY is copied as CNH.

    The excluded ticker is the one on the CNY row with the smallest row_no.
    """
    bench = read_table(spark, base, RATE_BENCHMARKS)
    tickers = exclude_benchmark(bench, "CNY")
    quotes = read_table(spark, base, QUOTES)
    snap = quote_snapshot(quotes, tickers, ("PX_LAST", "CRNCY"))
    wide = pivot_fields(snap, ("PX_LAST", "CRNCY"))
    rows = wide.select(
        F.col("ticker").alias("benchmark_ticker"),
        F.col("CRNCY").alias("currency_code"),
        percent_to_fraction(parse_number("PX_LAST")).alias("interest_rate"),
        F.col("quote_date").alias("valid_to"),
    )
    return alias_rows(rows, "currency_code", {"CNY": "CNH"})


BENCHMARK_RATES_SQL = f"""
WITH ex AS (SELECT arg_min(benchmark_ticker, row_no) AS t FROM rate_benchmarks WHERE currency_code = 'CNY'),
tk AS (SELECT DISTINCT benchmark_ticker AS t FROM rate_benchmarks
       WHERE benchmark_ticker NOT IN (SELECT t FROM ex WHERE t IS NOT NULL)),
l AS ({_LATEST_QUOTES_SQL.format(where="WHERE field IN ('PX_LAST', 'CRNCY') AND ticker IN (SELECT t FROM tk)")}),
w AS (SELECT ticker, quote_date, max(CASE WHEN field = 'PX_LAST' THEN value END) AS value,
             max(CASE WHEN field = 'CRNCY' THEN value END) AS ccy FROM l GROUP BY 1, 2),
r AS (SELECT ticker AS benchmark_ticker, ccy AS currency_code, {_NUM_SQL} / 100.0 AS interest_rate, quote_date AS valid_to FROM w)
SELECT * FROM r
UNION ALL SELECT benchmark_ticker, 'CNH', interest_rate, valid_to FROM r WHERE currency_code = 'CNY'
"""


def _bond_parameters_with_product(spark: SparkSession, base: str) -> DataFrame:
    securities = filter_products(read_table(spark, base, SECURITIES), PRICED_PRODUCTS)
    quotes = read_table(spark, base, QUOTES)
    # The run dates are the calendar of quote dates: one value per business
    # day, so the list is small whatever the data volume.
    run_dates = [r[0] for r in quotes.select("quote_date").distinct().orderBy("quote_date").collect()]
    snap = latest_quotes(quotes.filter(F.col("field").isin(list(BOND_FIELDS))))
    joined = attach_quotes(securities.select("vendor_ticker", "security_code", "product_code"), pivot_fields(snap, BOND_FIELDS), "vendor_ticker", "ts", run_dates)
    return joined.select(
        "vendor_ticker", "security_code", "product_code",
        F.col("ACCRUED_BASIS").alias("accrued_basis"),
        parse_number("DAYS_ACC").alias("days_acc"),
        parse_number("PX_LAST").alias("px_last"),
        parse_number("TKT_ACCRUED").alias("tkt_accrued"),
        percent_to_fraction(parse_number("INT_ACC")).alias("int_acc"),
        "ts",
    )


def bond_parameters(spark: SparkSession, base: str) -> DataFrame:
    """Five vendor reference fields for every bond and equity on every quote date.

    A security without a ticker, quote or field keeps its row with nulls;
    securities sharing a ticker get the same values.
    """
    return _bond_parameters_with_product(spark, base).drop("product_code")


_BOND_PARAMS_BASE_SQL = f"""
WITH d AS (SELECT DISTINCT quote_date AS ts FROM quotes),
s AS (SELECT * FROM securities WHERE product_code IN ('BON', 'EQT')),
l AS ({_LATEST_QUOTES_SQL.format(where="WHERE field IN ('ACCRUED_BASIS','DAYS_ACC','PX_LAST','TKT_ACCRUED','INT_ACC')")}),
n AS (SELECT *, {_NUM_SQL} AS num FROM l),
w AS (SELECT ticker, quote_date,
             max(CASE WHEN field = 'ACCRUED_BASIS' THEN value END) AS accrued_basis,
             max(CASE WHEN field = 'DAYS_ACC' THEN num END) AS days_acc,
             max(CASE WHEN field = 'PX_LAST' THEN num END) AS px_last,
             max(CASE WHEN field = 'TKT_ACCRUED' THEN num END) AS tkt_accrued,
             max(CASE WHEN field = 'INT_ACC' THEN num END) / 100.0 AS int_acc
      FROM n GROUP BY 1, 2),
b AS (SELECT s.vendor_ticker, s.security_code, s.product_code, w.accrued_basis, w.days_acc, w.px_last,
             w.tkt_accrued, w.int_acc, d.ts
      FROM s CROSS JOIN d LEFT JOIN w ON w.ticker = s.vendor_ticker AND w.quote_date = d.ts)
"""

BOND_PARAMETERS_SQL = _BOND_PARAMS_BASE_SQL + """
SELECT vendor_ticker, security_code, accrued_basis, days_acc, px_last, tkt_accrued, int_acc, ts FROM b
"""


def security_prices(spark: SparkSession, base: str) -> DataFrame:
    """The day's closing prices of bonds and equities, for the security price table."""
    params = bond_parameters(spark, base).filter(F.col("px_last").isNotNull())
    return params.select(
        F.col("ts").alias("date"),
        "security_code",
        F.col("px_last").alias("rate"),
        F.lit(0.0).alias("oldvalue"),
        F.lit(PRICE_SOURCE).alias("cp_code"),
        F.lit(None).cast("double").alias("spot_rate"),
    )


SECURITY_PRICES_SQL = _BOND_PARAMS_BASE_SQL + f"""
SELECT ts AS date, security_code, px_last AS rate, 0.0::DOUBLE AS oldvalue, '{PRICE_SOURCE}' AS cp_code,
       NULL::DOUBLE AS spot_rate
FROM b WHERE px_last IS NOT NULL
"""


def quote_coverage(spark: SparkSession, base: str) -> DataFrame:
    """Securities, priced, unpriced and ticker-less counts per (quote date, product)."""
    params = _bond_parameters_with_product(spark, base)
    agg = params.groupBy("ts", "product_code").agg(
        F.count(F.lit(1)).alias("securities"),
        F.count("px_last").alias("priced"),
        F.count(F.when(F.col("vendor_ticker").isNull(), 1)).alias("no_ticker"),
    )
    return agg.select(
        "ts", "product_code", "securities", "priced", (F.col("securities") - F.col("priced")).alias("unpriced"),
        "no_ticker",
    )


QUOTE_COVERAGE_SQL = _BOND_PARAMS_BASE_SQL + """
SELECT ts, product_code, count(*) AS securities, count(px_last) AS priced, count(*) - count(px_last) AS unpriced,
       count(*) FILTER (WHERE vendor_ticker IS NULL) AS no_ticker
FROM b GROUP BY 1, 2
"""


def quote_conflicts(spark: SparkSession, base: str) -> DataFrame:
    """Every (ticker, field, quote_date) quoted more than once, and whether the repeats disagree."""
    quotes = read_table(spark, base, QUOTES)
    agg = quotes.groupBy("ticker", "field", "quote_date").agg(
        F.count(F.lit(1)).alias("copies"),
        F.countDistinct("value").alias("distinct_values"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
    )
    return agg.filter(F.col("copies") >= 2).select(
        "ticker", "field", "quote_date", "copies", "distinct_values",
        (F.col("distinct_values") > 1).alias("conflicting"), "first_received", "last_received",
    )


QUOTE_CONFLICTS_SQL = """
SELECT ticker, field, quote_date, count(*) AS copies, count(DISTINCT value) AS distinct_values,
       count(DISTINCT value) > 1 AS conflicting, min(received_at) AS first_received, max(received_at) AS last_received
FROM quotes GROUP BY 1, 2, 3 HAVING count(*) >= 2
"""


def price_move_checks(spark: SparkSession, base: str, threshold: float = STALE_OR_JUMP) -> DataFrame:
    """Closing prices that did not move ('stale') or moved ``threshold`` or more ('jump').

    Each security price is compared with the ticker's latest earlier priced
    date.  The window is per ticker over its dates, one row per day.
    """
    quotes = read_table(spark, base, QUOTES).filter(
        (F.col("field") == "PX_LAST") & ~F.col("ticker").endswith(" Curncy") & ~F.col("ticker").endswith(" Index")
    )
    px = latest_quotes(quotes).select("ticker", "quote_date", parse_number("value").alias("px")).filter(
        F.col("px").isNotNull()
    )
    w = Window.partitionBy("ticker").orderBy("quote_date")
    prev = px.select(
        "ticker", "quote_date", "px",
        F.lag("quote_date").over(w).alias("prev_date"),
        F.lag("px").over(w).alias("prev_px"),
    ).filter(F.col("prev_date").isNotNull())
    change = F.try_divide(F.col("px"), F.col("prev_px")) - F.lit(1.0)
    flagged = prev.withColumn("change", change).withColumn(
        "flag",
        F.when(F.col("px") == F.col("prev_px"), "stale").when(F.abs(F.col("change")) >= threshold, "jump"),
    )
    return flagged.filter(F.col("flag").isNotNull())


PRICE_MOVE_CHECKS_SQL = f"""
WITH l AS ({_LATEST_QUOTES_SQL.format(where="WHERE field = 'PX_LAST' AND NOT ends_with(ticker, ' Curncy') AND NOT ends_with(ticker, ' Index')")}),
p AS (SELECT ticker, quote_date, {_NUM_SQL} AS px FROM l),
q AS (SELECT ticker, quote_date, px, lag(quote_date) OVER (PARTITION BY ticker ORDER BY quote_date) AS prev_date,
             lag(px) OVER (PARTITION BY ticker ORDER BY quote_date) AS prev_px FROM p WHERE px IS NOT NULL),
f AS (SELECT *, CASE WHEN prev_px = 0 THEN NULL ELSE px / prev_px - 1 END AS change FROM q WHERE prev_date IS NOT NULL)
SELECT ticker, quote_date, px, prev_date, prev_px, change,
       CASE WHEN px = prev_px THEN 'stale' WHEN abs(change) >= {STALE_OR_JUMP} THEN 'jump' END AS flag
FROM f WHERE px = prev_px OR abs(change) >= {STALE_OR_JUMP}
"""
