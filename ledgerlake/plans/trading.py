"""Trading analytics over the broker trade statements.

All jobs read the counted lines of the three broker trade feeds (latest
delivery per line, business date from the first 8 digits of the file name)
and aggregate them.  Medians and quantiles use Spark's aggregate sketches
with partial aggregation; first-in first-out matching is solved in closed
form with running sums, so no pairing of buys with sells is materialised.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.functions.dates import statement_date
from ledgerlake.functions.text import parse_amount, parse_quantity, side_sign
from ledgerlake.plans import sql_fragments as q
from ledgerlake.plans.lines import BROKER_TRADE_FEEDS, trade_lines
from ledgerlake.sources.tables import FILLS, TRADE_LINES, read_table

TOP_CONTRACTS = 10
OUTLIER_DEVIATION = 0.20
# Most lines of one FIFO window partition (one file, account, contract, side and day) held by a task.
FIFO_BLOCK_LINES = 1_000_000


def _broker_trades(spark, base, columns):
    return trade_lines(spark, base, BROKER_TRADE_FEEDS, columns, date_rule="first8")


def monthly_account_activity(spark: SparkSession, base: str) -> DataFrame:
    """Lines, distinct contracts, gross quantity and feeds per (month, account_no)."""
    lines = _broker_trades(spark, base, ["account_no", "contract", "qty"])
    counted = lines.select(
        F.trunc("rec_date", "month").alias("month"), "account_no", "contract", "feed",
        parse_quantity("qty").alias("qty"),
    ).filter(F.col("qty").isNotNull())
    return counted.groupBy("month", "account_no").agg(
        F.count(F.lit(1)).alias("lines"),
        F.countDistinct("contract").alias("contracts"),
        F.sum("qty").alias("gross_qty"),
        F.countDistinct("feed").alias("feeds"),
    )


_BROKER_LATEST = q.latest_sql("trade_lines", BROKER_TRADE_FEEDS)

MONTHLY_ACCOUNT_ACTIVITY_SQL = f"""
SELECT CAST(date_trunc('month', rec_date) AS DATE) AS month, account_no, count(*) AS lines,
       count(DISTINCT contract) AS contracts, sum(qty) AS gross_qty, count(DISTINCT feed) AS feeds
FROM (SELECT {q.first8_sql()} AS rec_date, account_no, contract, feed, {q.quantity_sql('qty')} AS qty
      FROM {_BROKER_LATEST})
WHERE qty IS NOT NULL GROUP BY 1, 2
"""


def top_contracts_by_volume(spark: SparkSession, base: str, top: int = TOP_CONTRACTS) -> DataFrame:
    """The ``top`` contracts of each month by gross quantity; ties at the edge all kept."""
    lines = _broker_trades(spark, base, ["contract", "qty"])
    vol = (
        lines.select(F.trunc("rec_date", "month").alias("month"), "contract", parse_quantity("qty").alias("qty"))
        .filter(F.col("qty").isNotNull())
        .groupBy("month", "contract")
        .agg(F.sum("qty").alias("gross_qty"))
    )
    ranked = vol.withColumn("volume_rank", F.rank().over(Window.partitionBy("month").orderBy(F.desc("gross_qty"))))
    return ranked.filter(F.col("volume_rank") <= top)


TOP_CONTRACTS_BY_VOLUME_SQL = f"""
SELECT * FROM (
  SELECT month, contract, gross_qty, CAST(rank() OVER (PARTITION BY month ORDER BY gross_qty DESC) AS INTEGER) AS volume_rank
  FROM (SELECT CAST(date_trunc('month', rec_date) AS DATE) AS month, contract, sum(qty) AS gross_qty
        FROM (SELECT {q.first8_sql()} AS rec_date, contract, {q.quantity_sql('qty')} AS qty FROM {_BROKER_LATEST})
        WHERE qty IS NOT NULL GROUP BY 1, 2))
WHERE volume_rank <= {TOP_CONTRACTS}
"""


def trade_price_outliers(spark: SparkSession, base: str, threshold: float = OUTLIER_DEVIATION) -> DataFrame:
    """Trade lines priced ``threshold`` or more away from the day's median of their contract.

    The exact median per (rec_date, contract) is an aggregate whose buffer is
    a value histogram merged after partial aggregation; it is joined back to
    the lines on the group key.
    """
    lines = _broker_trades(spark, base, ["contract", "price"])
    priced = lines.select(
        "file_name", "line_no", "received_at", "rec_date", "contract", parse_amount("price").alias("price")
    ).filter(F.col("price").isNotNull())
    medians = priced.groupBy("rec_date", "contract").agg(
        F.median(F.col("price").cast("double")).alias("median_price")
    ).select(F.col("rec_date").alias("m_date"), F.col("contract").alias("m_contract"), "median_price")
    joined = priced.join(
        medians,
        on=F.col("rec_date").eqNullSafe(F.col("m_date")) & F.col("contract").eqNullSafe(F.col("m_contract")),
    ).select("file_name", "line_no", "received_at", "rec_date", "contract", "price", "median_price")
    dev = F.col("price").cast("double") / F.col("median_price") - F.lit(1.0)
    return joined.filter(F.col("median_price") != 0).withColumn("deviation", dev).filter(
        F.abs(F.col("deviation")) >= threshold
    )


TRADE_PRICE_OUTLIERS_SQL = f"""
WITH p AS (SELECT file_name, line_no, received_at, {q.first8_sql()} AS rec_date, contract, {q.amount_sql('price')} AS price
           FROM {_BROKER_LATEST}),
c AS (SELECT * FROM p WHERE price IS NOT NULL),
m AS (SELECT rec_date, contract, median(CAST(price AS DOUBLE)) AS median_price FROM c GROUP BY 1, 2)
SELECT c.file_name, c.line_no, c.received_at, c.rec_date, c.contract, c.price, m.median_price,
       CAST(c.price AS DOUBLE) / m.median_price - 1 AS deviation
FROM c JOIN m ON c.rec_date IS NOT DISTINCT FROM m.rec_date AND c.contract IS NOT DISTINCT FROM m.contract
WHERE m.median_price <> 0 AND abs(CAST(c.price AS DOUBLE) / m.median_price - 1) >= {OUTLIER_DEVIATION}
"""


def fifo_realised_pnl(spark: SparkSession, base: str, block_lines: int = FIFO_BLOCK_LINES) -> DataFrame:
    """First-in first-out matching of buys and sells per (account_no, contract).

    Under FIFO with netting, the k-th unit bought always closes against the
    k-th unit sold, whatever the interleaving.  So with TB units bought, TS
    sold and M = min(TB, TS) matched, a line whose same-side units before it
    total ``before`` has ``clamp(M - before, 0, qty)`` matched units and the
    rest open.  Realised points are the matched sell notionals minus the
    matched buy notionals; the open remainder's cost is the open units'
    notional.

    ``before`` is a two-level running sum over blocks.  A block is a run of
    at most ``block_lines`` consecutive lines of one file for one (account,
    contract, side, day); blocks follow the matching order (day, feed, file,
    line).  Within a block a window gives the running sum; the sum of the
    earlier blocks comes from a small block-level table (one row per block).
    So however hot an account, contract or day is, no task holds more than
    ``block_lines`` lines of one window partition.  The lines are
    hash-partitioned once on the block struct - struct equality matches null
    fields, like the grouping does - and the window, the block totals and the
    join back all reuse that partitioning, so the lines are read and shuffled
    once.
    """
    lines = _broker_trades(spark, base, ["account_no", "contract", "buy_sell", "qty", "price"])
    legs = lines.select(
        F.struct("account_no", "contract").alias("k"),
        "rec_date", "feed", "file_name", "line_no",
        side_sign("buy_sell").alias("side"),
        parse_quantity("qty").alias("qty"),
        parse_amount("price").alias("price"),
    ).filter(F.col("side").isNotNull() & F.col("qty").isNotNull() & F.col("price").isNotNull())
    block = F.struct(
        "k", "side", "rec_date", "feed", "file_name", F.floor(F.col("line_no") / block_lines).alias("part")
    )
    legs = legs.withColumn("blk", block).repartition("blk")

    w_in_block = Window.partitionBy("blk").orderBy("line_no").rowsBetween(Window.unboundedPreceding, -1)
    legs = legs.withColumn("before_in_block", F.coalesce(F.sum("qty").over(w_in_block), F.lit(0)))

    blocks = legs.groupBy("blk").agg(F.sum("qty").alias("block_qty")).select(
        "blk", F.col("blk.k").alias("k"), F.col("blk.side").alias("side"), "block_qty",
    )
    w_prior = Window.partitionBy("k", "side").orderBy(
        "blk.rec_date", "blk.feed", "blk.file_name", "blk.part"
    ).rowsBetween(Window.unboundedPreceding, -1)
    w_key = Window.partitionBy("k")
    blocks = blocks.select(
        "blk",
        F.coalesce(F.sum("block_qty").over(w_prior), F.lit(0)).alias("before_block"),
        F.sum(F.when(F.col("side") == 1, F.col("block_qty")).otherwise(0)).over(w_key).alias("tb"),
        F.sum(F.when(F.col("side") == -1, F.col("block_qty")).otherwise(0)).over(w_key).alias("ts"),
    )
    legs = legs.join(blocks, "blk").withColumn("before", F.col("before_in_block") + F.col("before_block"))
    matched = F.greatest(F.lit(0), F.least(F.col("qty"), F.least("tb", "ts") - F.col("before")))
    legs = legs.withColumn("matched", matched).withColumn("open", F.col("qty") - F.col("matched"))

    def notional(units: Column) -> Column:
        """Exact sum of price times units: whole and fractional parts apart, as their product wouldn't fit a decimal."""
        whole, units = F.floor("price"), units.cast("decimal(18,0)")
        parts = F.sum(whole * units), F.sum((F.col("price") - whole).cast("decimal(9,8)") * units)
        return (parts[0].cast("decimal(35,8)") + parts[1].cast("decimal(35,8)")).cast("decimal(28,8)")

    out = legs.groupBy("k").agg(
        F.first(F.least("tb", "ts")).alias("matched_qty"),
        notional(-F.col("side") * F.col("matched")).alias("realised_points"),
        F.first(F.col("tb") - F.col("ts")).alias("open_qty"),
        notional(F.col("open")).alias("open_cost"),
    )
    return out.select(
        F.col("k.account_no").alias("account_no"), F.col("k.contract").alias("contract"),
        "matched_qty", "realised_points", "open_qty", "open_cost",
    )


FIFO_REALISED_PNL_SQL = f"""
WITH legs AS (
  SELECT account_no, contract, {q.first8_sql()} AS rec_date, feed, file_name, line_no,
         {q.side_sql('buy_sell')} AS side, {q.quantity_sql('qty')} AS qty, {q.amount_sql('price')} AS price
  FROM {_BROKER_LATEST}),
c AS (SELECT *, coalesce(sum(qty) OVER (PARTITION BY account_no, contract, side
        ORDER BY rec_date, feed, file_name, line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before
      FROM legs WHERE side IS NOT NULL AND qty IS NOT NULL AND price IS NOT NULL),
t AS (SELECT *, sum(CASE WHEN side = 1 THEN qty ELSE 0 END) OVER (PARTITION BY account_no, contract) AS tb,
             sum(CASE WHEN side = -1 THEN qty ELSE 0 END) OVER (PARTITION BY account_no, contract) AS ts FROM c),
m AS (SELECT *, greatest(0, least(qty, least(tb, ts) - before)) AS matched FROM t)
SELECT account_no, contract, CAST(min(least(tb, ts)) AS BIGINT) AS matched_qty,
       CAST(sum(-side * price * matched) AS DECIMAL(28,8)) AS realised_points,
       CAST(min(tb - ts) AS BIGINT) AS open_qty,
       CAST(sum(price * (qty - matched)) AS DECIMAL(28,8)) AS open_cost
FROM m GROUP BY 1, 2
"""


def approx_price_quantiles(spark: SparkSession, base: str, accuracy: int = 10000) -> DataFrame:
    """Approximate 5th, 50th and 95th percentile prices per (month, contract).

    ``percentile_approx`` keeps a mergeable quantile sketch per group, so the
    full history aggregates with bounded memory; with ``accuracy`` 10000 the
    rank error is at most lines / 10000.
    """
    lines = _broker_trades(spark, base, ["contract", "price"])
    priced = lines.select(
        F.trunc("rec_date", "month").alias("month"), "contract", parse_amount("price").alias("price")
    ).filter(F.col("price").isNotNull())
    agg = priced.groupBy("month", "contract").agg(
        F.count(F.lit(1)).alias("lines"),
        F.percentile_approx("price", [0.05, 0.5, 0.95], accuracy).alias("pq"),
    )
    return agg.select(
        "month", "contract", "lines",
        *[F.col("pq")[i].cast("decimal(28,8)").alias(n) for i, n in enumerate(["p05", "p50", "p95"])],
    )


def approx_daily_active_accounts(spark: SparkSession, base: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct non-empty accounts per (feed, rec_date) over every delivered line.

    HyperLogLog++ sketches (``approx_count_distinct``) merge across tasks;
    ``rsd`` 0.01 keeps the relative error well inside 5%.
    """
    lines = read_table(spark, base, TRADE_LINES).select("feed", "file_name", "account_no")
    dated = lines.select(
        "feed", statement_date("feed", "file_name").alias("rec_date"),
        F.when(F.col("account_no") != "", F.col("account_no")).alias("account_no"),
    )
    return dated.groupBy("feed", "rec_date").agg(F.approx_count_distinct("account_no", rsd).alias("accounts"))


def heavy_hitter_accounts(spark: SparkSession, base: str, share: float = 0.01) -> DataFrame:
    """Accounts with at least ``share`` of a month's fills, with their fill counts.

    Counts per (month, account) come from a partially aggregated group-by,
    so a hot account is pre-counted in every task before the shuffle; the
    month totals are a second small aggregate joined back.
    """
    fills = read_table(spark, base, FILLS).select(F.trunc("fill_time", "month").alias("month"), "account_number")
    fills = fills.select(F.to_date("month").alias("month"), "account_number")
    per_account = fills.groupBy("month", "account_number").agg(F.count(F.lit(1)).alias("fills"))
    per_month = fills.groupBy("month").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_account.join(per_month, "month")
        .filter(F.col("fills") >= F.lit(share) * F.col("n"))
        .select("month", "account_number", "fills")
    )


HEAVY_HITTER_ACCOUNTS_SQL = """
WITH f AS (SELECT CAST(date_trunc('month', fill_time) AS DATE) AS month, account_number FROM fills),
a AS (SELECT month, account_number, count(*) AS fills FROM f GROUP BY 1, 2),
n AS (SELECT month, count(*) AS n FROM f GROUP BY 1)
SELECT a.month, a.account_number, a.fills FROM a JOIN n USING (month) WHERE a.fills >= 0.01 * n.n
"""


def nearest_fill(prices: DataFrame, fills: DataFrame, keys, width: int = 100) -> DataFrame:
    """``(keys, price, own_price)``: for each distinct price the nearest one at which the key has a fill, the lower of two.

    Prices are cut into ranges of ``width``, so that even a key with very many of them is shared
    out.  Within a range, prices and fills are sorted together; the last fill of the lower ranges and the first
    of the higher ones are carried over from a small table of ranges.
    """
    points = prices.select(*keys, "price", F.lit(None).cast("decimal(28,8)").alias("fill")).distinct().unionByName(
        fills.select(*keys, "price", F.col("price").alias("fill")).distinct()).withColumn("range", F.floor(F.col("price") / width))
    inside = Window.partitionBy(*keys, "range")
    points = points.withColumn("below", F.last("fill", ignorenulls=True).over(inside.orderBy("price"))).withColumn(
        "above", F.last("fill", ignorenulls=True).over(inside.orderBy(F.desc("price"))))
    by_range = Window.partitionBy(*keys)
    ranges = points.groupBy(*keys, "range").agg(F.min("fill").alias("low"), F.max("fill").alias("high")).select(
        *keys, "range", F.max("high").over(by_range.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)).alias("lower"),
        F.min("low").over(by_range.orderBy(F.desc("range")).rowsBetween(Window.unboundedPreceding, -1)).alias("higher"))
    near = points.where("fill IS NULL").join(ranges, [*keys, "range"]).select(
        *keys, "price", F.coalesce("below", "lower").alias("below"), F.coalesce("above", "higher").alias("above"))
    lower_wins = F.col("price") - F.col("below") <= F.col("above") - F.col("price")
    return near.select(*keys, "price", F.when(lower_wins, F.col("below")).otherwise(F.coalesce("above", "below")).alias("own_price"))


def reconcile_trade_prices(spark: SparkSession, base: str, tolerance: str = "0.01", width: int = 100) -> DataFrame:
    """Each of the clearer's traded prices against the nearest price at which the firm itself recorded a fill.

    Only fills of the same date, account, contract and side count; of two equally near ones the lower
    is taken.  The nearest fill is looked up once for each distinct price (``nearest_fill``), then joined to the
    lines by key and price, which spreads a busy account's lines.  Status is 'matched' (at most ``tolerance`` apart),
    'break' or 'no_fill'.
    """
    keys = ["rec_date", "account", "contract", "side"]
    sign = side_sign("buy_sell")
    lines = trade_lines(spark, base, ("clearer_trades",), ["account_no", "contract", "buy_sell", "price"], date_rule="first8").select(
        "rec_date", "file_name", "line_no", F.col("account_no").alias("account"), "contract",
        F.when(sign == 1, "B").when(sign == -1, "S").alias("side"), parse_amount("price").alias("price"),
    ).filter("side IS NOT NULL AND price IS NOT NULL")
    fills = read_table(spark, base, FILLS).select(
        F.to_date("fill_time").alias("rec_date"), F.col("account_number").alias("account"), "contract", "side",
        F.col("price").try_cast("decimal(28,8)").alias("price"),
    ).dropna()
    near = lines.join(nearest_fill(lines, fills, keys, width), [*keys, "price"], "left")
    out = near.withColumn("difference", (F.col("price") - F.col("own_price")).cast("decimal(28,8)"))
    status = F.when(F.col("own_price").isNull(), "no_fill").when(F.abs("difference") <= F.lit(tolerance).cast("decimal(28,8)"), "matched").otherwise("break")
    return out.select("rec_date", "file_name", "line_no", "account", "contract", "side", "price", "own_price", "difference", status.alias("status"))


RECONCILE_TRADE_PRICES_SQL = f"""
WITH c AS (
  SELECT row_number() OVER () AS id, {q.first8_sql()} AS rec_date, file_name, line_no, account_no AS account, contract,
         CASE {q.side_sql('buy_sell')} WHEN 1 THEN 'B' WHEN -1 THEN 'S' END AS side, {q.amount_sql('price')} AS price
  FROM {q.latest_sql('trade_lines', ('clearer_trades',))}),
f AS (SELECT CAST(fill_time AS DATE) AS rec_date, account_number AS account, contract, side,
             TRY_CAST(price AS DECIMAL(28,8)) AS own_price FROM fills WHERE price IS NOT NULL),
n AS (SELECT c.*, own_price, row_number() OVER (PARTITION BY id ORDER BY abs(price - own_price), own_price) AS place
      FROM c LEFT JOIN f USING (rec_date, account, contract, side) WHERE side IS NOT NULL AND price IS NOT NULL)
SELECT rec_date, file_name, line_no, account, contract, side, price, own_price,
       CAST(price - own_price AS DECIMAL(28,8)) AS difference,
       CASE WHEN own_price IS NULL THEN 'no_fill' WHEN abs(price - own_price) <= 0.01 THEN 'matched' ELSE 'break' END AS status
FROM n WHERE place = 1
"""
