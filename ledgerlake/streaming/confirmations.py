"""Executions that no broker statement confirms in time, matched while both arrive.

Fills and statement lines are one stream, and either may come first.  Each micro-batch stores
its fills and, for each combination of date, account, contract, side and quantity, the earliest
statement line.  The report is then rewritten for the dates that the micro-batch touched, from what is
stored for these dates alone.  No watermark bounds the match, as a statement may be corrected or come weeks late.

A micro-batch that runs again overwrites its own folder and the same dates, so a restart loses and
repeats no row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.functions.dates import statement_date
from ledgerlake.functions.text import parse_quantity, side_sign
from ledgerlake.plans import sql_fragments as q
from ledgerlake.plans.lines import BROKER_TRADE_FEEDS
from ledgerlake.sinks.tables import overwrite_partitions, replace_dates
from ledgerlake.sources.tables import FILLS, TRADE_LINES
from ledgerlake.streaming.common import new_work_dir, run_stream, table_stream

MATCHED_BY = ("trade_date", "account", "contract", "side", "qty")
CONFIRMED_UNTIL_HOUR = 9
_SIDES = "trade_date date, account string, contract string, side string, qty bigint, fill_time timestamp_ntz, price double, confirmed_at timestamp_ntz, is_fill boolean"
REPORT_SCHEMA = "trade_date date, fill_time timestamp_ntz, account string, contract string, side string, qty bigint, price double, confirmed_at timestamp_ntz, status string"


def executed(fills: DataFrame) -> DataFrame:
    """Fills in the layout shared with ``stated``."""
    return fills.select(
        F.to_date("fill_time").alias("trade_date"), F.col("account_number").alias("account"), "contract", "side", "qty",
        F.col("fill_time").cast("timestamp_ntz").alias("fill_time"), "price", F.lit(None).cast("timestamp_ntz").alias("confirmed_at"), F.lit(True).alias("is_fill"))


def stated(lines: DataFrame) -> DataFrame:
    """Trades of the brokers' statements, each with the time it arrived; every delivery of a file counts."""
    side = side_sign("buy_sell")
    return lines.filter(F.col("feed").isin(*BROKER_TRADE_FEEDS)).select(
        statement_date("feed", "file_name").alias("trade_date"), F.col("account_no").alias("account"), "contract",
        F.when(side == 1, "B").when(side == -1, "S").alias("side"), parse_quantity("qty").alias("qty"),
        F.lit(None).cast("timestamp_ntz").alias("fill_time"), F.lit(None).cast("double").alias("price"),
        F.col("received_at").cast("timestamp_ntz").alias("confirmed_at"), F.lit(False).alias("is_fill"))


def not_confirmed_in_time(sides: DataFrame, hour: int = CONFIRMED_UNTIL_HOUR) -> DataFrame:
    """The fills among ``sides`` without an equal trade that arrived by ``hour`` o'clock on the next day; repeated fills stay."""
    first = sides.filter("NOT is_fill").groupBy(*MATCHED_BY).agg(F.min("confirmed_at").alias("confirmed_at"))
    fills = sides.filter("is_fill").drop("confirmed_at", "is_fill").join(first, list(MATCHED_BY), "left")
    in_time = F.col("confirmed_at") <= F.expr(f"CAST(date_add(trade_date, 1) AS TIMESTAMP_NTZ) + INTERVAL {hour} HOURS")
    status = F.when(F.col("confirmed_at").isNull(), "unconfirmed").otherwise("late").alias("status")
    return fills.filter(~F.coalesce(in_time, F.lit(False))).select(
        "trade_date", "fill_time", "account", "contract", "side", "qty", "price", "confirmed_at", status)


def confirmation_writer(work: str):
    def write_batch(batch: DataFrame, epoch_id: int) -> None:
        spark, folder = batch.sparkSession, f"{work}/sides/batch_id={epoch_id}"
        batch.persist()
        try:
            complete = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in MATCHED_BY])
            trades = batch.filter(~F.col("is_fill") & complete).groupBy(*MATCHED_BY).agg(F.min("confirmed_at").alias("confirmed_at"))
            overwrite_partitions(batch.filter("is_fill").unionByName(trades.withColumn("is_fill", F.lit(False)), allowMissingColumns=True), folder, ["trade_date"])
        finally:
            batch.unpersist()
        written = spark.read.schema(_SIDES).parquet(folder)
        touched = [r[0] for r in written.select("trade_date").distinct().collect()]  # one value for each day
        if touched:
            known = spark.read.schema(f"{_SIDES}, batch_id bigint").parquet(f"{work}/sides").filter(F.col("batch_id") <= epoch_id)
            days = [d for d in touched if d is not None]
            wanted = F.col("trade_date").isin(days)
            report = not_confirmed_in_time(known.filter(wanted | F.col("trade_date").isNull() if None in touched else wanted))
            replace_dates(report, f"{work}/report", "trade_date", days)

    return write_batch


def unconfirmed_fills(spark: SparkSession, base: str, work: str | None = None) -> DataFrame:
    """Fills that no statement confirmed by the next morning: ``late`` if one did afterwards, else ``unconfirmed``.

    A later call with the same ``work`` folder goes on where this one stopped.
    """
    work = work or new_work_dir(spark, "unconfirmed_fills")
    both = executed(table_stream(spark, base, FILLS)).unionByName(stated(table_stream(spark, base, TRADE_LINES)))
    run_stream(both.writeStream.foreachBatch(confirmation_writer(work)).option("checkpointLocation", f"{work}/checkpoint"))
    columns = [c.split()[0] for c in REPORT_SCHEMA.split(", ")]
    replace_dates(spark.createDataFrame([], REPORT_SCHEMA), f"{work}/report", "trade_date")  # there may have been no fill yet
    return spark.read.schema(REPORT_SCHEMA).parquet(f"{work}/report").select(*columns)


UNCONFIRMED_FILLS_SQL = f"""
WITH t AS (SELECT {q.statement_date_sql()} AS trade_date, account_no AS account, contract,
                  CASE {q.side_sql('buy_sell')} WHEN 1 THEN 'B' WHEN -1 THEN 'S' END AS side, {q.quantity_sql('qty')} AS qty,
                  min(received_at) AS confirmed_at
           FROM trade_lines WHERE feed IN ('uk_trades', 'us_trades', 'clearer_trades') GROUP BY ALL)
SELECT CAST(fill_time AS DATE) AS trade_date, fill_time, f.account_number AS account, f.contract, f.side, f.qty, price, confirmed_at,
       CASE WHEN confirmed_at IS NULL THEN 'unconfirmed' ELSE 'late' END AS status
FROM fills f LEFT JOIN t ON CAST(fill_time AS DATE) = t.trade_date AND f.account_number = t.account AND f.contract = t.contract
     AND f.side = t.side AND f.qty = t.qty
WHERE confirmed_at IS NULL OR confirmed_at > CAST(CAST(fill_time AS DATE) + 1 AS TIMESTAMP) + INTERVAL {CONFIRMED_UNTIL_HOUR} HOUR
"""
