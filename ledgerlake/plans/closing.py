"""Reports for closing the books: margin calls, the day's open breaks and the clients' month-end statements."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.functions.text import AMOUNT, parse_amount, strip_ws
from ledgerlake.plans import balances, positions, quality
from ledgerlake.plans import sql_fragments as q
from ledgerlake.plans.lines import BROKER_BALANCE_FEEDS, BROKER_POSITION_FEEDS, balance_lines, position_lines
from ledgerlake.sources.tables import CLIENT_BALANCES, read_table

CASH_FEEDS = BROKER_BALANCE_FEEDS + ("cash_balances",)


def margin_shortfalls(spark: SparkSession, base: str) -> DataFrame:
    """Accounts and currencies whose cash and unrealised profit stay below the brokers' margin, per date.

    Amounts that aren't numbers count as 0.  Positions alone, without a balance, give no row.
    """
    def amount(column: str):
        return F.coalesce(parse_amount(column), F.lit(0).cast(AMOUNT))

    currency, nothing = F.upper(strip_ws("currency")).alias("currency"), F.lit(0).cast(AMOUNT)
    cash = balance_lines(spark, base, CASH_FEEDS, ["account", "currency", "cash_balance", "margin"]).select(
        F.col("rec_date").alias("date"), "account", currency, amount("cash_balance").alias("cash_balance"),
        nothing.alias("unrealised_pl"), amount("margin").alias("margin"), F.lit(True).alias("is_balance"),
    )
    held = position_lines(spark, base, BROKER_POSITION_FEEDS, ["client_code", "currency", "unrealised_pl"]).select(
        F.col("rec_date").alias("date"), F.col("client_code").alias("account"), currency, nothing.alias("cash_balance"),
        amount("unrealised_pl").alias("unrealised_pl"), nothing.alias("margin"), F.lit(False).alias("is_balance"),
    )
    sums = cash.unionByName(held).filter("account <> '' AND currency <> ''").groupBy("date", "account", "currency").agg(
        *[F.sum(c).cast(AMOUNT).alias(c) for c in ("cash_balance", "unrealised_pl", "margin")], F.max("is_balance").alias("is_balance")
    ).filter("is_balance").drop("is_balance")
    shortfall = F.col("margin") - F.col("cash_balance") - F.col("unrealised_pl")
    return sums.withColumn("shortfall", shortfall.cast(AMOUNT)).filter("shortfall > 0")


def _zero_sql(column: str) -> str:
    return f"coalesce({q.amount_sql(column)}, 0)"


MARGIN_SHORTFALLS_SQL = f"""
WITH b AS (SELECT {q.statement_date_sql()} AS date, account, upper({q.strip_sql('currency')}) AS currency,
                  {_zero_sql('cash_balance')} AS c, {_zero_sql('margin')} AS m FROM {q.latest_sql('balance_lines', CASH_FEEDS)}),
p AS (SELECT {q.first8_sql()} AS date, client_code AS account, upper({q.strip_sql('currency')}) AS currency,
             {_zero_sql('unrealised_pl')} AS u FROM {q.latest_sql('position_lines', BROKER_POSITION_FEEDS)}),
s AS (SELECT date, account, currency, CAST(sum(c) AS DECIMAL(28,8)) AS cash_balance, CAST(sum(m) AS DECIMAL(28,8)) AS margin
      FROM b WHERE account <> '' AND currency <> '' GROUP BY ALL),
t AS (SELECT date, account, currency, CAST(sum(u) AS DECIMAL(28,8)) AS u FROM p GROUP BY ALL),
r AS (SELECT s.date, s.account, s.currency, cash_balance, coalesce(u, 0) AS unrealised_pl, margin
      FROM s LEFT JOIN t ON s.date IS NOT DISTINCT FROM t.date AND s.account = t.account AND s.currency = t.currency)
SELECT *, margin - cash_balance - unrealised_pl AS shortfall FROM r WHERE cash_balance + unrealised_pl < margin
"""


def day_close_status(spark: SparkSession, base: str) -> DataFrame:
    """For each business date the number of missing and late files and of open breaks, and whether the books can close.

    Late files don't keep the books open.
    """
    files = quality.missing_deliveries(spark, base)
    kind = F.when(F.col("status") == "missing", "missing_files").when(F.col("status") == "late", "late_files").otherwise("on_time")
    found = files.select("business_date", kind.alias("kind"))
    for frame, date, name in (
        (positions.reconcile_positions(spark, base).filter("status <> 'matched'"), "rec_date", "position_breaks"),
        (balances.reconcile_balances(spark, base).filter("status <> 'matched'"), "balance_date", "balance_breaks"),
        (positions.reconcile_settlement_prices(spark, base).filter("status = 'break'"), "rec_date", "price_breaks"),
        (positions.reconcile_fills_trades(spark, base), "trade_date", "fill_breaks"),
    ):
        found = found.unionByName(frame.select(F.col(date).alias("business_date"), F.lit(name).alias("kind")))
    counts = [F.count_if(F.col("kind") == k).alias(k) for k in DAY_COUNTS]
    is_business_date = F.max(F.col("kind").isin("missing_files", "late_files", "on_time")).alias("is_business_date")
    days = found.groupBy("business_date").agg(*counts, is_business_date).filter("is_business_date").drop("is_business_date")
    return days.withColumn("can_close", F.expr(" + ".join(k for k in DAY_COUNTS if k != "late_files")) == 0)


DAY_COUNTS = ("missing_files", "late_files", "position_breaks", "balance_breaks", "price_breaks", "fill_breaks")

DAY_CLOSE_STATUS_SQL = f"""
WITH m AS ({quality.MISSING_DELIVERIES_SQL}), p AS ({positions.RECONCILE_POSITIONS_SQL}), b AS ({balances.RECONCILE_BALANCES_SQL}),
s AS ({positions.RECONCILE_SETTLEMENT_PRICES_SQL}), f AS ({positions.RECONCILE_FILLS_TRADES_SQL}),
d AS (SELECT business_date, count(*) FILTER (WHERE status = 'missing') AS missing_files,
             count(*) FILTER (WHERE status = 'late') AS late_files FROM m GROUP BY 1),
c AS (SELECT *, (SELECT count(*) FROM p WHERE rec_date = business_date AND status <> 'matched') AS position_breaks,
             (SELECT count(*) FROM b WHERE balance_date = business_date AND status <> 'matched') AS balance_breaks,
             (SELECT count(*) FROM s WHERE rec_date = business_date AND status = 'break') AS price_breaks,
             (SELECT count(*) FROM f WHERE trade_date = business_date) AS fill_breaks FROM d)
SELECT *, missing_files + position_breaks + balance_breaks + price_breaks + fill_breaks = 0 AS can_close FROM c
"""


def monthly_client_statement(spark: SparkSession, base: str) -> DataFrame:
    """Each client's month per currency: opening and closing balance, realised profit, other movements and interest.

    The opening balance is the latest one before the month, however old.
    """
    known = read_table(spark, base, CLIENT_BALANCES).filter("balance IS NOT NULL")
    keys = ["month", "client", "currency"]
    months = known.groupBy(F.trunc("balance_date", "month").alias("month"), "client", "currency").agg(
        F.max_by("balance", "balance_date").cast(AMOUNT).alias("closing_balance"))
    earlier = F.lag("closing_balance").over(Window.partitionBy("client", "currency").orderBy("month"))  # one row a month
    realised = positions.daily_realised_pnl(spark, base).groupBy(
        F.trunc("rec_date", "month").alias("month"), F.col("account_no").alias("client"), "currency").agg(F.sum("realised_pnl").alias("realised"))
    interest = balances.monthly_interest(spark, base).select(*keys, "interest")
    rows = months.withColumn("opening_balance", earlier).join(realised, keys, "left").join(interest, keys, "left")
    rows = rows.withColumn("realised_pnl", F.coalesce("realised", F.lit(0)).cast(AMOUNT))
    other = (F.col("closing_balance") - F.col("opening_balance") - F.col("realised_pnl")).cast(AMOUNT)
    return rows.select(*keys, "opening_balance", "realised_pnl", other.alias("other_movements"), "closing_balance", "interest")


MONTHLY_CLIENT_STATEMENT_SQL = f"""
WITH r AS ({positions.DAILY_REALISED_PNL_SQL}), i AS ({balances.MONTHLY_INTEREST_SQL}),
m AS (SELECT CAST(date_trunc('month', balance_date) AS DATE) AS month, client, currency,
             CAST(arg_max(balance, balance_date) AS DECIMAL(28,8)) AS closing_balance
      FROM client_balances WHERE balance IS NOT NULL GROUP BY ALL),
o AS (SELECT *, lag(closing_balance) OVER (PARTITION BY client, currency ORDER BY month) AS opening_balance,
             coalesce((SELECT sum(realised_pnl) FROM r WHERE date_trunc('month', rec_date) = month AND account_no = client
                       AND r.currency = m.currency), 0) AS realised_pnl FROM m)
SELECT o.month, o.client, o.currency, opening_balance, realised_pnl,
       closing_balance - opening_balance - realised_pnl AS other_movements, closing_balance, i.interest
FROM o LEFT JOIN i ON i.month = o.month AND i.client = o.client AND i.currency = o.currency
"""
