"""Data-quality jobs over the landed statements.

These jobs watch the deliveries themselves: which files were loaded and how
many rows each load published, which cells fail validation, which files
were sent again with changes, which expected files never arrived, and when
each feed usually lands.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.functions.contracts import decode_contract
from ledgerlake.functions.dates import first_date_run, shift_business_days, statement_date
from ledgerlake.functions.text import strip_ws
from ledgerlake.operators.deliveries import latest_delivery
from ledgerlake.plans import sql_fragments as q
from ledgerlake.plans.lines import APPEND_FEEDS
from ledgerlake.sources.tables import BALANCE_LINES, FILLS, POSITION_LINES, TRADE_LINES, read_table, table_rows

STATEMENT_TABLES = (TRADE_LINES, POSITION_LINES, BALANCE_LINES)


def contract_terms(spark: SparkSession, base: str) -> DataFrame:
    """Every distinct contract description seen in statements and fills, decoded.

    ``lines`` counts the rows carrying the description across the three
    tables.  The per-table counts are partially aggregated before the union
    so that the decode runs once per distinct description.
    """
    parts = [
        read_table(spark, base, t).select("contract").filter(F.col("contract").isNotNull() & (F.col("contract") != ""))
        for t in (TRADE_LINES, POSITION_LINES, FILLS)
    ]
    allc = parts[0].unionByName(parts[1]).unionByName(parts[2])
    counted = allc.groupBy("contract").agg(F.count(F.lit(1)).alias("lines"))
    terms = decode_contract("contract")
    return counted.select(
        "contract", terms["market_code"], terms["call_put"], terms["strike_price"], terms["del_month"], "lines"
    )


def load_summary(spark: SparkSession, base: str) -> DataFrame:
    """Rows published and files loaded per (feed, rec_date), for every statement feed.

    Append feeds publish every delivered row; the others publish the latest
    delivery of each line.
    """
    frames = []
    for t in STATEMENT_TABLES:
        lines = read_table(spark, base, t).select("feed", "file_name", "line_no", "received_at")
        append = lines.filter(F.col("feed").isin(list(APPEND_FEEDS)))
        replace = latest_delivery(lines.filter(~F.col("feed").isin(list(APPEND_FEEDS))), rows=table_rows(spark, base, t))
        frames += [append, replace]
    published = frames[0]
    for f in frames[1:]:
        published = published.unionByName(f)
    dated = published.withColumn("rec_date", statement_date("feed", "file_name"))
    return dated.groupBy("feed", "rec_date").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.array_join(F.array_sort(F.collect_set("file_name")), ", ").alias("files"),
    )


def _published_sql(table: str) -> str:
    append = ", ".join(f"'{f}'" for f in APPEND_FEEDS)
    return (
        f"SELECT feed, file_name FROM {table} WHERE feed IN ({append}) UNION ALL "
        f"SELECT l.feed, l.file_name FROM {table} l JOIN (SELECT file_name, line_no, max(received_at) AS m "
        f"FROM {table} WHERE feed NOT IN ({append}) GROUP BY 1, 2) x ON l.file_name = x.file_name "
        f"AND l.line_no = x.line_no AND l.received_at = x.m WHERE l.feed NOT IN ({append})"
    )


LOAD_SUMMARY_SQL = f"""
WITH p AS ({_published_sql('trade_lines')} UNION ALL {_published_sql('position_lines')}
           UNION ALL {_published_sql('balance_lines')})
SELECT feed, {q.statement_date_sql()} AS rec_date, count(*) AS row_count,
       array_to_string(list_sort(list_distinct(list(file_name))), ', ') AS files
FROM p GROUP BY 1, 2
"""


# Per-feed layout of the trade date cell, as a regular expression for the
# shape and a datetime pattern for the calendar check.
TRADE_DATE_LAYOUTS = {
    "uk_trades": (r"^[0-9]{8}\z", "yyyyMMdd"),
    "us_trades": (r"^[0-9]{2}/[0-9]{2}/[0-9]{4}\z", "MM/dd/yyyy"),
    "clearer_trades": (r"^[0-9]{2}-(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)-[0-9]{4}\z", "dd-MMM-yyyy"),
    "client_trades": (r"^[0-9]{2}/[0-9]{2}/[0-9]{4}\z", "dd/MM/yyyy"),
    "closeouts": (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z", "yyyy-MM-dd"),
}


def _valid_trade_date() -> F.Column:
    feed, cell = F.col("feed"), F.col("trade_date")
    expr = F.lit(False)
    for name, (shape, fmt) in TRADE_DATE_LAYOUTS.items():
        ok = cell.rlike(shape) & F.try_to_date(cell, fmt).isNotNull()
        expr = F.when(feed == name, F.coalesce(ok, F.lit(False))).otherwise(expr)
    return expr


def statement_validation(spark: SparkSession, base: str) -> DataFrame:
    """Trade statement cells that fail validation, one row per line and failed check.

    Checks: account_no is 8 ASCII digits; trade_date is a real date in its
    feed's layout; buy_sell (not close-outs) is B, S, BUY or SELL in any case
    after trimming; qty is ASCII digits and price a decimal number after
    dropping ',' and outer white space; currency is three upper-case ASCII
    letters.  Exact copies of a line report once.
    """
    lines = read_table(spark, base, TRADE_LINES).select(
        "file_name", "line_no", "received_at", "feed", "account_no", "trade_date", "buy_sell", "qty", "price",
        "currency",
    )
    qty = strip_ws(F.regexp_replace("qty", ",", ""))
    price = strip_ws(F.regexp_replace("price", ",", ""))
    side = F.upper(strip_ws("buy_sell"))
    checks = {
        "account_no": F.coalesce(F.col("account_no").rlike(r"^[0-9]{8}\z"), F.lit(False)),
        "trade_date": _valid_trade_date(),
        "buy_sell": (F.col("feed") == "closeouts") | F.coalesce(side.isin("B", "S", "BUY", "SELL"), F.lit(False)),
        "qty": F.coalesce(qty.rlike(r"^[0-9]+\z"), F.lit(False)),
        "price": F.coalesce(price.rlike(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"), F.lit(False)),
        "currency": F.coalesce(F.col("currency").rlike(r"^[A-Z]{3}\z"), F.lit(False)),
    }
    failures = F.filter(
        F.array(*[
            F.when(~ok, F.struct(F.lit(name).alias("failed_check"), F.col(name).alias("value")))
            for name, ok in checks.items()
        ]),
        lambda x: x.isNotNull(),
    )
    failed = lines.select("file_name", "line_no", "received_at", "feed", F.explode(failures).alias("f"))
    return failed.select(
        "file_name", "line_no", "received_at", F.col("f.failed_check").alias("failed_check"), "feed",
        F.col("f.value").alias("value"),
    ).dropDuplicates(["file_name", "line_no", "received_at", "failed_check"])


def redelivered_files(spark: SparkSession, base: str) -> DataFrame:
    """Files delivered more than once, with the number of lines whose content changed.

    Per line: the number of distinct deliveries and whether the content (all
    columns but received_at) differs; then per file.  Contents are compared by
    digest, so the cells themselves aren't shuffled; rows are dealt by line, so
    a hot file is spread over all tasks.
    """
    frames = []
    for t in STATEMENT_TABLES:
        lines = read_table(spark, base, t)
        # As JSON, a null cell differs from an empty one and no cell runs into the next.
        cells = F.to_json(F.struct(*[F.col(c) for c in lines.columns if c not in ("file_name", "line_no", "received_at")]))
        digests = lines.select("file_name", "line_no", "received_at", F.unhex(F.md5(cells)).alias("digest"))
        per_line = digests.repartition("file_name", "line_no").groupBy("file_name", "line_no").agg(
            F.countDistinct("received_at").alias("versions"),
            (F.min("digest") < F.max("digest")).alias("changed"),
            F.min("received_at").alias("first_received"),
            F.max("received_at").alias("last_received"),
        )
        per_file = per_line.groupBy("file_name").agg(
            F.count(F.lit(1)).alias("lines"),
            F.max("versions").alias("versions"),
            F.count_if("changed").alias("changed_lines"),
            F.min("first_received").alias("first_received"),
            F.max("last_received").alias("last_received"),
        )
        frames.append(per_file.filter(F.col("versions") >= 2).select(F.lit(t).alias("source"), "*"))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def _redelivered_sql(table: str, cols: str) -> str:
    return f"""
  SELECT '{table}' AS source, file_name, count(*) AS lines, max(versions) AS versions,
         count(*) FILTER (WHERE contents > 1) AS changed_lines, min(fr) AS first_received, max(lr) AS last_received
  FROM (SELECT file_name, line_no, count(DISTINCT received_at) AS versions,
               count(DISTINCT ({cols})) AS contents, min(received_at) AS fr, max(received_at) AS lr
        FROM {table} GROUP BY 1, 2)
  GROUP BY 1, 2 HAVING max(versions) >= 2"""


_TRADE_COLS = ("file_name, line_no, feed, account_no, trade_date, buy_sell, contract, exchange, qty, price, "
               "short_price, pnl, currency, trade_ref")
_POSITION_COLS = ("file_name, line_no, feed, rec_date, client_code, exchange, contract, del_month, call_put, "
                  "strike, lots, trade_price, settlement_price, unrealised_pl, currency")
_BALANCE_COLS = "file_name, line_no, feed, sheet_index, statement_date, account, currency, cash_balance, margin"

REDELIVERED_FILES_SQL = (
    _redelivered_sql("trade_lines", _TRADE_COLS) + "\nUNION ALL" + _redelivered_sql("position_lines", _POSITION_COLS)
    + "\nUNION ALL" + _redelivered_sql("balance_lines", _BALANCE_COLS)
)

# Daily broker feeds and the file each must deliver for business date <d>
# (yyyyMMdd): feed, landed table, name prefix, name suffix.
EXPECTED_FILES = (
    ("us_trades", TRADE_LINES, "PFDFST4_", ".CSV"),
    ("clearer_trades", TRADE_LINES, "CSVST4F1_", ".csv"),
    ("us_positions", POSITION_LINES, "PFDFPOS_", ".CSV"),
    ("clearer_positions", POSITION_LINES, "CSVPOSF1_", ".csv"),
    ("us_balances", BALANCE_LINES, "PFDFMNY_", ".CSV"),
    ("clearer_balances", BALANCE_LINES, "CSVMNYF1_", ".csv"),
)
DEADLINE_HOUR = 9


def _first_arrivals(spark, base):
    frames = []
    for table in sorted({t for _, t, _, _ in EXPECTED_FILES}):
        feeds = [f for f, t, _, _ in EXPECTED_FILES if t == table]
        lines = read_table(spark, base, table).filter(F.col("feed").isin(feeds))
        frames.append(
            lines.groupBy("feed", "file_name").agg(F.min("received_at").alias("first_received_at"))
        )
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def missing_deliveries(spark: SparkSession, base: str, deadline_hour: int = DEADLINE_HOUR) -> DataFrame:
    """On-time, late or missing status of every expected daily file.

    The calendar spans every weekday from the earliest to the latest date in
    an expected file name, for every feed; arrivals are the first
    received_at of each delivered name.  The deadline is ``deadline_hour``
    o'clock on the calendar day after the business date.
    """
    arrivals = _first_arrivals(spark, base)
    expected = F.create_map(*[x for f, _, p, s in EXPECTED_FILES for x in (F.lit(f), F.array(F.lit(p), F.lit(s)))])
    pattern = expected[F.col("feed")]
    named = arrivals.filter(
        F.col("file_name").startswith(pattern[0]) & F.col("file_name").endswith(pattern[1])
        & (F.length("file_name") == F.length(pattern[0]) + 8 + F.length(pattern[1]))
    ).withColumn("d", first_date_run("file_name"))
    span = named.agg(F.min("d").alias("lo"), F.max("d").alias("hi"))
    days = span.select(F.explode(F.sequence("lo", "hi")).alias("business_date")).filter(
        F.weekday("business_date") < 5
    )
    feeds = F.array(*[F.lit(f) for f, _, _, _ in EXPECTED_FILES])
    cal = days.select("business_date", F.explode(feeds).alias("feed"))
    cal = cal.withColumn(
        "expected_file",
        F.concat(pattern[0], F.date_format("business_date", "yyyyMMdd"), pattern[1]),
    )
    got = arrivals.select(F.col("feed").alias("a_feed"), F.col("file_name").alias("a_file"), "first_received_at")
    joined = cal.join(
        got, (cal.feed == got.a_feed) & (cal.expected_file == got.a_file), "left"
    )
    deadline = F.make_timestamp_ntz(
        F.year(F.date_add("business_date", 1)), F.month(F.date_add("business_date", 1)),
        F.dayofmonth(F.date_add("business_date", 1)), F.lit(deadline_hour), F.lit(0), F.lit(0),
    )
    return joined.select(
        "feed", "business_date", "expected_file", "first_received_at",
        F.when(F.col("first_received_at").isNull(), "missing")
        .when(F.col("first_received_at") <= deadline, "on_time")
        .otherwise("late")
        .alias("status"),
    )


def _missing_sql() -> str:
    arr = " UNION ALL ".join(
        f"SELECT feed, file_name, min(received_at) AS first_received_at FROM {t} WHERE feed = '{f}' GROUP BY 1, 2"
        for f, t, _, _ in EXPECTED_FILES
    )
    pats = " UNION ALL ".join(f"SELECT '{f}' AS feed, '{p}' AS pre, '{s}' AS suf" for f, _, p, s in EXPECTED_FILES)
    return f"""
WITH a AS ({arr}), p AS ({pats}),
n AS (SELECT a.*, {q.first8_sql('a.file_name')} AS d FROM a JOIN p USING (feed)
      WHERE starts_with(a.file_name, p.pre) AND ends_with(a.file_name, p.suf)
        AND length(a.file_name) = length(p.pre) + 8 + length(p.suf)),
days AS (SELECT CAST(unnest(generate_series(min(d), max(d), INTERVAL 1 DAY)) AS DATE) AS business_date FROM n),
cal AS (SELECT p.feed, business_date, p.pre || strftime(business_date, '%Y%m%d') || p.suf AS expected_file
        FROM days, p WHERE isodow(business_date) <= 5)
SELECT cal.feed, cal.business_date, cal.expected_file, a.first_received_at,
       CASE WHEN a.first_received_at IS NULL THEN 'missing'
            WHEN a.first_received_at <= CAST(cal.business_date + 1 AS TIMESTAMP) + INTERVAL {DEADLINE_HOUR} HOUR THEN 'on_time'
            ELSE 'late' END AS status
FROM cal LEFT JOIN a ON a.feed = cal.feed AND a.file_name = cal.expected_file
"""


MISSING_DELIVERIES_SQL = _missing_sql()


def delivery_time_forecast(spark: SparkSession, base: str, deadline_quantile: float = 0.95) -> DataFrame:
    """Usual arrival time of each feed's files and a forecast for its next business date.

    For every delivered file, the lag is the time from the start of its
    business date to its first arrival.  Per feed: the median and the
    ``deadline_quantile`` lag (approximate quantile sketches), the latest
    business date seen, and for the next weekday the forecast arrival
    (median lag) and a deadline (upper-quantile lag).
    """
    frames = []
    for t in STATEMENT_TABLES:
        lines = read_table(spark, base, t).select("feed", "file_name", "received_at")
        frames.append(lines.groupBy("feed", "file_name").agg(F.min("received_at").alias("arrived")))
    files = frames[0]
    for f in frames[1:]:
        files = files.unionByName(f)
    files = files.withColumn("d", statement_date("feed", "file_name")).filter(F.col("d").isNotNull())
    lag_h = (F.unix_micros(F.col("arrived").cast("timestamp")) - F.unix_micros(F.col("d").cast("timestamp"))) / F.lit(
        3.6e9
    )
    files = files.withColumn("lag_hours", lag_h)
    per_feed = files.groupBy("feed").agg(
        F.count(F.lit(1)).alias("files"),
        F.max("d").alias("last_business_date"),
        F.percentile_approx("lag_hours", [0.5, deadline_quantile], 10000).alias("lags"),
    )
    nxt = shift_business_days("last_business_date", 1)
    start = F.col("next_business_date").cast("timestamp_ntz")
    out = per_feed.select(
        "feed", "files", "last_business_date", nxt.alias("next_business_date"),
        F.col("lags")[0].alias("median_lag_hours"), F.col("lags")[1].alias("deadline_lag_hours"),
    )
    return out.select(
        "*",
        (start + F.make_dt_interval(secs=F.col("median_lag_hours") * 3600)).alias("forecast_arrival"),
        (start + F.make_dt_interval(secs=F.col("deadline_lag_hours") * 3600)).alias("deadline"),
    )


_NOT_WS = "[^" + q.WS_CLASS[1:]
_MONTHS = "['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec']"

CONTRACT_TERMS_SQL = f"""
WITH c AS (
  SELECT contract FROM trade_lines UNION ALL SELECT contract FROM position_lines UNION ALL SELECT contract FROM fills),
g AS (SELECT contract, count(*) AS lines FROM c WHERE contract IS NOT NULL AND contract <> '' GROUP BY 1),
t AS (SELECT *, lower(regexp_extract(contract, '^({_NOT_WS}*) ({_NOT_WS}*)', 1)) AS mon,
             regexp_extract(contract, '^({_NOT_WS}*) ({_NOT_WS}*)', 2) AS yy FROM g)
SELECT contract,
       nullif(regexp_extract(contract, '^{_NOT_WS}+{q.WS_CLASS}{_NOT_WS}+{q.WS_CLASS}({_NOT_WS}+)', 1), '') AS market_code,
       coalesce(nullif(regexp_extract(contract, '(?s)^.*[0-9]([CP])', 1), ''), 'F') AS call_put,
       coalesce(nullif(regexp_extract(contract, '([0-9]+)[CP]', 1), ''), '0') AS strike_price,
       CASE WHEN list_position({_MONTHS}, mon) IS NOT NULL AND regexp_full_match(yy, '[0-9]{{2}}')
            THEN '20' || yy || lpad(CAST(list_position({_MONTHS}, mon) AS VARCHAR), 2, '0') END AS del_month,
       lines
FROM t
"""

STATEMENT_VALIDATION_SQL = f"""
WITH l AS (SELECT DISTINCT ON (file_name, line_no, received_at) * FROM trade_lines),
c AS (
  SELECT file_name, line_no, received_at, feed, 'account_no' AS failed_check, account_no AS value,
         coalesce(regexp_full_match(account_no, '[0-9]{{8}}'), false) AS ok FROM l
  UNION ALL
  SELECT file_name, line_no, received_at, feed, 'trade_date', trade_date,
         coalesce(CASE feed
           WHEN 'uk_trades' THEN regexp_full_match(trade_date, '[0-9]{{8}}') AND try_strptime(trade_date, '%Y%m%d') IS NOT NULL
           WHEN 'us_trades' THEN regexp_full_match(trade_date, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}') AND try_strptime(trade_date, '%m/%d/%Y') IS NOT NULL
           WHEN 'clearer_trades' THEN regexp_full_match(trade_date, '[0-9]{{2}}-(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)-[0-9]{{4}}')
                AND try_strptime(trade_date, '%d-%b-%Y') IS NOT NULL
           WHEN 'client_trades' THEN regexp_full_match(trade_date, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}') AND try_strptime(trade_date, '%d/%m/%Y') IS NOT NULL
           WHEN 'closeouts' THEN regexp_full_match(trade_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND try_strptime(trade_date, '%Y-%m-%d') IS NOT NULL
           ELSE false END, false) FROM l
  UNION ALL
  SELECT file_name, line_no, received_at, feed, 'buy_sell', buy_sell,
         feed = 'closeouts' OR coalesce(upper({q.strip_sql('buy_sell')}) IN ('B','S','BUY','SELL'), false) FROM l
  UNION ALL
  SELECT file_name, line_no, received_at, feed, 'qty', qty,
         coalesce(regexp_full_match({q.strip_sql("replace(qty, ',', '')")}, '[0-9]+'), false) FROM l
  UNION ALL
  SELECT file_name, line_no, received_at, feed, 'price', price,
         coalesce(regexp_full_match({q.strip_sql("replace(price, ',', '')")}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)'), false) FROM l
  UNION ALL
  SELECT file_name, line_no, received_at, feed, 'currency', currency,
         coalesce(regexp_full_match(currency, '[A-Z]{{3}}'), false) FROM l)
SELECT file_name, line_no, received_at, failed_check, feed, value FROM c WHERE NOT ok
"""
