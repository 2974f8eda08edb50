"""Latest closing quote per ticker and date, upserted from a quote stream.

Quotes may arrive late and resent quotes overwrite earlier ones: per
(ticker, quote_date) the row with the greatest received_at wins (ties: the
greatest value).  Each micro batch is reduced to its winners, merged with
the stored rows of the quote dates it touches, staged in a folder of its
own and then swapped into those date partitions.  Taking the maximum is
idempotent, so a replayed batch gives the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.sinks.tables import overwrite_partitions, path_exists
from ledgerlake.sources.tables import QUOTES
from ledgerlake.streaming.common import new_work_dir, run_stream, table_stream

PRICE_COLUMNS = ("ticker", "quote_date", "value", "received_at")


def latest_per_key(rows: DataFrame) -> DataFrame:
    """One row per (ticker, quote_date): greatest received_at, then greatest value."""
    return rows.groupBy("ticker", "quote_date").agg(
        F.max_by(F.struct("value", "received_at"), F.struct("received_at", "value")).alias("w")
    ).select("ticker", "quote_date", F.col("w.value").alias("value"), F.col("w.received_at").alias("received_at"))


def price_batch_writer(work: str):
    table = f"{work}/prices"

    def write_batch(batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        fresh = latest_per_key(batch.filter(F.col("field") == "PX_LAST").select(*PRICE_COLUMNS))
        dates = fresh.select(F.col("quote_date").alias("_d")).distinct()
        if fresh.isEmpty():
            return
        merged = fresh
        if path_exists(spark, table):
            stored = spark.read.parquet(table).join(dates, F.col("quote_date") == F.col("_d"), "left_semi")
            merged = latest_per_key(stored.select(*PRICE_COLUMNS).unionByName(fresh))
        stage = f"{work}/stage/batch_id={epoch_id}"
        merged.write.mode("overwrite").partitionBy("quote_date").parquet(stage)
        overwrite_partitions(spark.read.parquet(stage).select(*PRICE_COLUMNS), table, ["quote_date"])

    return write_batch


def stream_security_prices(spark: SparkSession, base: str, work: str | None = None) -> DataFrame:
    """Latest PX_LAST quote per (ticker, quote_date), maintained by a stream over landed quotes.

    A later call with the same ``work`` folder goes on where this one stopped.
    """
    work = work or new_work_dir(spark, "stream_security_prices")
    stream = table_stream(spark, base, QUOTES)
    writer = stream.writeStream.foreachBatch(price_batch_writer(work)).option(
        "checkpointLocation", f"{work}/checkpoint"
    )
    run_stream(writer)
    return spark.read.parquet(f"{work}/prices").select(*PRICE_COLUMNS)


STREAM_SECURITY_PRICES_SQL = """
SELECT ticker, quote_date, arg_max(value, (received_at, value)) AS value, max(received_at) AS received_at
FROM quotes WHERE field = 'PX_LAST' GROUP BY 1, 2
"""
