"""Daily profit and loss in dollars, and each account's value at risk."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.functions.text import AMOUNT, parse_amount, parse_lots, strip_ws
from ledgerlake.plans import balances, positions
from ledgerlake.plans import sql_fragments as q
from ledgerlake.plans.lines import ALL_POSITION_FEEDS, BROKER_POSITION_FEEDS, position_lines
from ledgerlake.sources.tables import POSITION_LINES, table_rows


def _in_dollars(rows: DataFrame, rates: DataFrame, amounts: tuple[str, ...]) -> DataFrame:
    """``amounts`` of ``rows(date, currency, ...)`` as dollars at the date's rate, and ``has_rate``; without a rate they are null."""
    for name, per_usd in (("divisor", F.col("per_usd")), ("factor", ~F.col("per_usd"))):
        side = rates.filter(per_usd).select("currency", F.col("day").alias("date"), F.col("rate").alias(name))
        rows = rows.join(side, ["currency", "date"], "left")
    usd = F.col("currency") == "USD"
    dollars = [
        F.when(usd, F.col(a).cast("double")).when(F.col("divisor").isNotNull(), F.try_divide(F.col(a).cast("double"), "divisor"))
        .otherwise(F.col(a).cast("double") * F.col("factor")).alias(a) for a in amounts
    ]
    has_rate = usd | F.coalesce("divisor", "factor").isNotNull()
    return rows.select(*[c for c in rows.columns if c not in (*amounts, "divisor", "factor")], *dollars, has_rate.alias("has_rate"))


def daily_pnl_report(spark: SparkSession, base: str) -> DataFrame:
    """Each account's realised profit and change in unrealised profit per date, in dollars at the date's rate.

    The change is against the previous date with any position or close-out, of whichever account.  A currency
    without a rate adds nothing and is counted in ``unconverted``.
    """
    zero = F.lit(0).cast(AMOUNT)
    held = position_lines(spark, base, BROKER_POSITION_FEEDS, ["client_code", "currency", "unrealised_pl"]).select(
        F.col("rec_date").alias("date"), F.col("client_code").alias("account"), F.upper(strip_ws("currency")).alias("currency"),
        F.coalesce(parse_amount("unrealised_pl"), zero).alias("unrealised"),
    ).groupBy("date", "account", "currency").agg(F.sum("unrealised").alias("unrealised"))
    closed = positions.daily_realised_pnl(spark, base).select(
        F.col("rec_date").alias("date"), F.col("account_no").alias("account"), "currency", F.col("realised_pnl").alias("realised"))
    counts = "date IS NOT NULL AND account <> '' AND currency <> ''"
    held, closed = held.filter(counts), closed.filter(counts)
    dates = held.select("date").union(closed.select("date")).distinct()
    following = dates.select("date", F.lead("date").over(Window.orderBy("date")).alias("next"))  # one row for each date
    # A position counts on its own date and, with the other sign, as the next date's previous one.
    both = F.array(F.struct("date", "unrealised"), F.struct(F.col("next").alias("date"), (-F.col("unrealised")).alias("unrealised")))
    moved = held.join(following, "date").select("account", "currency", F.inline(both)).filter("date IS NOT NULL")
    sums = moved.unionByName(closed, allowMissingColumns=True).groupBy("date", "account", "currency").agg(
        *[F.coalesce(F.sum(c), zero).alias(c) for c in ("realised", "unrealised")])
    rates = balances.usd_rates(spark, base, dates.agg(F.max("date")).scalar())
    totals = _in_dollars(sums, rates, ("realised", "unrealised")).groupBy("date", "account").agg(
        F.coalesce(F.sum("realised"), F.lit(0.0)).alias("realised_usd"), F.coalesce(F.sum("unrealised"), F.lit(0.0)).alias("unrealised_change_usd"),
        F.count_if(~F.col("has_rate")).alias("unconverted"))
    return totals.select("date", "account", "realised_usd", "unrealised_change_usd", (F.col("realised_usd") + F.col("unrealised_change_usd")).alias("total_usd"), "unconverted")


DAILY_PNL_REPORT_SQL = f"""
WITH l AS (SELECT {q.first8_sql()} AS date, client_code AS account, upper({q.strip_sql('currency')}) AS currency,
                  coalesce({q.amount_sql('unrealised_pl')}, 0) AS u FROM {q.latest_sql('position_lines', BROKER_POSITION_FEEDS)}),
u AS (SELECT date, account, currency, sum(u) AS u FROM l WHERE date IS NOT NULL AND account <> '' AND currency <> '' GROUP BY 1, 2, 3),
r AS (SELECT rec_date AS date, account_no AS account, currency, realised_pnl AS r FROM ({positions.DAILY_REALISED_PNL_SQL})
      WHERE rec_date IS NOT NULL AND account_no <> '' AND currency <> ''),
d AS (SELECT date, lag(date) OVER (ORDER BY date) AS previous FROM (SELECT date FROM u UNION SELECT date FROM r)),
k AS (SELECT date, account, currency FROM u UNION SELECT date, account, currency FROM r
      UNION SELECT d.date, account, currency FROM u JOIN d ON d.previous = u.date),
a AS (SELECT k.*, coalesce(r, 0) AS r, coalesce(now.u, 0) - coalesce(before.u, 0) AS u
      FROM k JOIN d USING (date) LEFT JOIN r USING (date, account, currency) LEFT JOIN u now USING (date, account, currency)
      LEFT JOIN u before ON before.date = previous AND before.account = k.account AND before.currency = k.currency),
client_balances AS (SELECT date AS balance_date, 'one' AS client, currency, CAST(1 AS DECIMAL(28,8)) AS balance FROM (SELECT DISTINCT date, currency FROM k)),
x AS ({balances.USD_BALANCES_SQL}),
s AS (SELECT a.date, account, coalesce(sum(CAST(r AS DOUBLE) * usd_balance), 0) AS realised_usd,
             coalesce(sum(CAST(u AS DOUBLE) * usd_balance), 0) AS unrealised_change_usd, count(*) FILTER (WHERE fx_rate IS NULL) AS unconverted
      FROM a JOIN x ON x.balance_date = a.date AND x.currency = a.currency GROUP BY ALL)
SELECT date, account, realised_usd, unrealised_change_usd, realised_usd + unrealised_change_usd AS total_usd, unconverted FROM s
"""


def price_returns(spark: SparkSession, base: str) -> DataFrame:
    """``(date, contract, price, return)``: each contract's median settlement price and its change since its previous one."""
    lines = position_lines(spark, base, ALL_POSITION_FEEDS, ["contract", "settlement_price"])
    prices = lines.select(F.col("rec_date").alias("date"), "contract", parse_amount("settlement_price").cast("double").alias("price")).filter(
        "date IS NOT NULL AND price > 0").groupBy("date", "contract").agg(F.median("price").alias("price"))
    previous = F.lag("price").over(Window.partitionBy("contract").orderBy("date"))  # one row for each date
    return prices.withColumn("return", F.col("price") / previous - 1)


def _worst_losses(tail: int):
    """For a block of accounts and the moves of the contracts they hold: the loss in each account's worst scenario but n / ``tail``."""
    def run(accounts: pa.Table, moves: pa.Table) -> pa.Table:
        contract, value = accounts["held"].combine_chunks().flatten().flatten()
        bounds = np.concatenate(([0], np.cumsum(pc.list_value_length(accounts["held"]).to_numpy())))
        account, value = np.repeat(np.arange(len(accounts)), np.diff(bounds)), value.to_numpy()
        found = pc.fill_null(pc.index_in(contract, value_set=moves["contract"].combine_chunks()), -1).to_numpy()
        sizes = np.append(pc.list_value_length(moves["days"]).to_numpy(), 0)  # the last one is for contracts without a move
        starts = np.cumsum(sizes) - sizes
        day, change = (moves[c].combine_chunks().flatten().to_numpy() for c in ("days", "changes"))
        days, place = np.unique(day, return_inverse=True)
        until = accounts["rec_date"].cast(pa.int32()).to_numpy()
        rank, worst = -(-accounts["scenarios"].to_numpy() // tail), np.zeros(len(accounts))
        step = max(1, (1 << 20) // max(1, len(days)))
        for first in range(0, len(accounts) if len(days) else 0, step):
            last = min(first + step, len(accounts))
            profit = np.zeros((last - first) * len(days))
            for k in range(bounds[first], bounds[last], 4096):
                part = slice(k, min(k + 4096, bounds[last]))
                n = sizes[found[part]]
                at = np.arange(n.sum()) + np.repeat(starts[found[part]] - np.cumsum(n) + n, n)
                of = np.repeat(account[part], n)
                seen = day[at] <= until[of]
                at, gain = at[seen], (np.repeat(value[part], n) * change[at])[seen]
                profit += np.bincount((of[seen] - first) * len(days) + place[at], gain, len(profit))
            # Scenarios that lose nothing rank behind all losses.
            losses = np.sort(np.minimum(profit, 0).reshape(-1, len(days)), axis=1)
            rows = np.flatnonzero(rank[first:last] <= len(days))
            worst[first + rows] = losses[rows, rank[first + rows] - 1]
        return accounts.select(["rec_date", "account", "currency", "scenarios", "exposure"]).append_column("var_95", pa.array(0.0 - worst))

    return run


def account_value_at_risk(spark: SparkSession, base: str, tail: int = 20, block_lines: int = 100_000) -> DataFrame:
    """The loss that an account's positions would exceed on about one day in ``tail``, by the price moves seen so far.

    Each date up to the positions' own on which any contract's price moved is a scenario.  Contracts
    without a price or a move add nothing.

    Accounts are dealt to blocks, one for each ``block_lines`` position lines, and each block gets the moves of the
    contracts held in it.  So positions are multiplied by their scenarios within a task, and the products aren't shuffled.
    """
    lines = position_lines(spark, base, BROKER_POSITION_FEEDS, ["client_code", "contract", "currency", "lots"])
    lots = lines.select("rec_date", F.col("client_code").alias("account"), F.upper(strip_ws("currency")).alias("currency"), "contract", parse_lots("lots").alias("lots"))
    keys = ["rec_date", "account", "currency"]
    blocks = 1 + table_rows(spark, base, POSITION_LINES) // block_lines
    block = F.pmod(F.xxhash64(*keys), F.lit(blocks)).alias("block")
    lots = lots.filter("lots IS NOT NULL AND rec_date IS NOT NULL").groupBy(*keys, "contract").agg(F.sum("lots").alias("lots"))
    returns = price_returns(spark, base)
    prices = returns.select(F.col("date").alias("rec_date"), F.col("contract").alias("priced"), "price")
    held = lots.join(prices, (lots.rec_date == prices.rec_date) & lots.contract.eqNullSafe(prices.priced), "left").select(
        lots.rec_date, "account", "currency", "contract", (F.col("lots") * F.coalesce("price", F.lit(0.0))).alias("value"))

    # Only dates, in order: how many scenarios there are up to each one.
    moves = returns.filter("return IS NOT NULL")
    dates = moves.select("date", F.lit(1).alias("is_scenario")).union(lots.select("rec_date", F.lit(0))).groupBy("date").agg(F.max("is_scenario").alias("is_scenario"))
    scenarios = dates.select(F.col("date").alias("rec_date"), F.sum("is_scenario").over(Window.orderBy("date")).alias("scenarios")).filter("scenarios > 0")

    accounts = held.groupBy(*keys).agg(F.sum(F.abs("value")).alias("exposure"), F.collect_list(F.struct("contract", "value")).alias("held"))
    accounts = accounts.join(scenarios, "rec_date").select(block, *keys, "scenarios", "exposure", "held")
    history = moves.groupBy(F.col("contract").alias("moved")).agg(F.collect_list(F.struct(F.unix_date("date").alias("day"), "return")).alias("history"))
    needed = lots.select(block, "contract").distinct().join(history, F.col("contract").eqNullSafe(F.col("moved"))).select(
        "block", "contract", F.col("history.day").alias("days"), F.col("history.return").alias("changes"))
    schema = "rec_date date, account string, currency string, scenarios long, exposure double, var_95 double"
    return accounts.groupBy("block").cogroup(needed.groupBy("block")).applyInArrow(_worst_losses(tail), schema)


ACCOUNT_VALUE_AT_RISK_SQL = f"""
WITH p AS (SELECT {q.statement_date_sql()} AS date, contract, CAST({q.amount_sql('settlement_price')} AS DOUBLE) AS price
           FROM {q.latest_sql('position_lines', ALL_POSITION_FEEDS)}),
m AS (SELECT date, contract, median(price) AS price FROM p WHERE price > 0 AND date IS NOT NULL GROUP BY ALL),
r AS (SELECT *, price / lag(price) OVER (PARTITION BY contract ORDER BY date) - 1 AS move FROM m),
s AS (SELECT DISTINCT date FROM r WHERE move IS NOT NULL),
h AS (SELECT {q.first8_sql()} AS rec_date, client_code AS account, upper({q.strip_sql('currency')}) AS currency, contract, sum({q.lots_sql('lots')}) AS lots
      FROM {q.latest_sql('position_lines', BROKER_POSITION_FEEDS)} WHERE {q.lots_sql('lots')} IS NOT NULL GROUP BY ALL),
v AS (SELECT h.*, lots * coalesce(price, 0) AS value FROM h LEFT JOIN m ON m.date = h.rec_date AND m.contract IS NOT DISTINCT FROM h.contract),
o AS (SELECT rec_date, account, currency, s.date, sum(value * coalesce(move, 0)) AS profit, sum(abs(value)) AS exposure
      FROM v JOIN s ON s.date <= rec_date LEFT JOIN r ON r.date = s.date AND r.contract IS NOT DISTINCT FROM v.contract GROUP BY ALL),
k AS (SELECT *, row_number() OVER w AS place, count(*) OVER (PARTITION BY rec_date, account, currency) AS scenarios
      FROM o WINDOW w AS (PARTITION BY rec_date, account, currency ORDER BY profit))
SELECT rec_date, account, currency, scenarios, exposure, greatest(-profit, 0.0) AS var_95 FROM k WHERE place = ceil(scenarios / 20)
"""
