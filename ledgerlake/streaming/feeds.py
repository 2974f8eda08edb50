"""Statement files loaded continuously as they land (replacing polling loops).

A stateful stream operator keeps the latest delivery of each line in the state store.
Its unit is the slice: the lines of one feed and business date, dealt by file and block
of lines, so that a busy date is spread over several tasks.  When any line of a slice
arrives, the operator merges it with the lines it knows and gives the whole slice back;
``foreachBatch`` writes it over the slice's partition of the final table.  A micro-batch
thus reads its own files only, never the history, and a date whose files arrive over
several micro-batches always holds all its files.

Append feeds keep every delivered row: they pass the operator without state, and each
micro-batch has a partition of its own.

The final table is partitioned by feed, business date and slice.  A replayed micro-batch
starts from the same state and overwrites the same partitions, and the checkpoint records
which files were read, so a restart neither loses nor repeats a line.  ``keep_days``
bounds the state: a slice that gets no file for so long is forgotten, and if one
arrives after all, it is merged with the slice's rows in the table.
"""

from __future__ import annotations

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor

from ledgerlake.functions.dates import statement_date
from ledgerlake.operators.deliveries import LINE_KEY, latest_delivery
from ledgerlake.sinks.tables import overwrite_partitions, path_exists
from ledgerlake.sources.tables import POSITION_LINES, TRADE_LINES
from ledgerlake.streaming.common import new_work_dir, run_stateful_stream, table_stream

TRADE_STREAM_COLUMNS = (
    "feed", "rec_date", "file_name", "line_no", "account_no", "trade_date", "buy_sell", "contract", "exchange",
    "qty", "price", "short_price", "pnl", "currency", "trade_ref", "received_at",
)
POSITION_STREAM_COLUMNS = (
    "feed", "rec_date", "file_name", "line_no", "client_code", "exchange", "contract", "del_month", "call_put",
    "strike", "lots", "trade_price", "settlement_price", "unrealised_pl", "currency", "received_at",
)
LINES_PER_BLOCK = 1_000_000
PARTITIONS = ("feed", "rec_date", "slice")


def _packed(rows: pd.DataFrame) -> bytes:
    table, sink = pa.Table.from_pandas(rows, preserve_index=False), pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
        writer.write_table(table)
    return sink.getvalue().to_pybytes()


class LatestLines(StatefulProcessor):
    """Keeps the latest delivery of every line of a slice; exact copies all stay.

    Gives back the whole slice, with ``remembered`` false if it had no state before.
    """

    def __init__(self, append_feeds: tuple[str, ...], keep_days: int | None) -> None:
        self.append_feeds, self.keep_days = append_feeds, keep_days

    def init(self, handle) -> None:
        self.lines = handle.getValueState("lines", "packed binary", self.keep_days and self.keep_days * 86_400_000)

    def handleInputRows(self, key, rows, timerValues):
        if key[0].split("/")[0] in self.append_feeds:
            yield from (part.assign(remembered=True) for part in rows)
            return
        lines, stored = pd.concat(list(rows), ignore_index=True), self.lines.get() if self.lines.exists() else None
        if stored:
            lines = pd.concat((pa.ipc.open_stream(bytes(stored[0])).read_pandas(), lines), ignore_index=True)
        lines = lines[lines["received_at"] == lines.groupby(list(LINE_KEY))["received_at"].transform("max")]
        self.lines.update((_packed(lines),))
        yield lines.assign(remembered=stored is not None)

    def close(self) -> None:
        pass


def latest_lines(stream: DataFrame, append_feeds, slices: int = 1, keep_days: int | None = None) -> DataFrame:
    """The stream's lines with their slice, each slice whole whenever one of its lines arrives."""
    dealt = F.pmod(F.xxhash64("file_name", F.floor(F.col("line_no") / LINES_PER_BLOCK)), F.lit(slices))
    keyed = stream.withColumn("slice", F.concat_ws("/", "feed", F.coalesce(statement_date("feed", "file_name").cast("string"), F.lit("")), dealt))
    schema = keyed.withColumn("remembered", F.lit(True)).schema
    mode = "ProcessingTime" if keep_days else "None"
    return keyed.groupBy("slice").transformWithStateInPandas(LatestLines(tuple(append_feeds), keep_days), schema, "Append", mode)


def statement_batch_writer(work: str, append_feeds):
    """The ``foreachBatch`` function that writes slices over their partitions of the table ``<work>/final``.

    ``loaded_in`` is the micro-batch that wrote a row.  Rows of a slice without state that an
    earlier one wrote are kept, unless delivered anew; those of a first attempt of this one aren't.
    """
    final = f"{work}/final"

    def write_batch(batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        appended = F.col("feed").isin(list(append_feeds))
        number = F.when(appended, F.lit(f"batch-{epoch_id}")).otherwise(F.substring_index("slice", "/", -1))
        rows = batch.withColumn("rec_date", statement_date("feed", "file_name")).withColumn("slice", number).withColumn("loaded_in", F.lit(epoch_id))
        if path_exists(spark, final):
            staged = f"{work}/staged/{epoch_id}"
            rows.write.mode("overwrite").parquet(staged)  # the operator runs once, however often its rows are read below
            rows = spark.read.schema(rows.schema).parquet(staged)
            new = rows.where("NOT remembered").select(*PARTITIONS).distinct().collect()  # bounded by feeds, dates and slices
            dates = {r["rec_date"] for r in new}
            dated = F.col("rec_date").isin([d for d in dates if d]) | (F.col("rec_date").isNull() if None in dates else F.lit(False))
            stored = spark.read.schema(rows.drop("remembered").schema).parquet(final).where(dated & (F.col("loaded_in") < epoch_id))
            keys = spark.createDataFrame(new, rows.select(*PARTITIONS).schema).alias("new")
            stored = stored.alias("old").join(F.broadcast(keys), [F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")) for c in PARTITIONS], "left_semi")
            if new and not stored.isEmpty():
                merged = f"{work}/merged/{epoch_id}"
                stored = latest_delivery(stored.unionByName(rows.where("NOT remembered").drop("remembered")))
                stored.unionByName(rows.where("remembered").drop("remembered")).write.mode("overwrite").parquet(merged)
                rows = spark.read.schema(stored.schema).parquet(merged)
        overwrite_partitions(rows.drop("remembered"), final, PARTITIONS, ["file_name", "line_no"])

    return write_batch


def start_statement_stream(stream: DataFrame, work: str, append_feeds, slices: int = 1, keep_days: int | None = None, available_now: bool = True):
    """Load ``stream`` into ``<work>/final``; with ``available_now`` process what has landed, then stop.

    ``slices`` is the number of tasks that share one feed's busiest date; a stream keeps it for life.
    """
    lines = latest_lines(stream, append_feeds, slices, keep_days)
    writer = lines.writeStream.foreachBatch(statement_batch_writer(work, append_feeds)).option("checkpointLocation", f"{work}/checkpoint")
    return run_stateful_stream(stream.sparkSession, writer, available_now, timers=False)


def stream_statement_lines(
    spark: SparkSession,
    landing_dir: str,
    glob: str,
    work: str,
    append_feeds,
    columns,
    schema,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    **options,
):
    """Start (and with ``available_now`` finish) a statement stream over Parquet files; returns the final table path.

    ``columns`` are those that the table keeps, ``rec_date`` among them; ``options`` go to ``start_statement_stream``.
    """
    reader = spark.readStream.schema(schema).option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    lines = reader.parquet(landing_dir).select(*[c for c in columns if c != "rec_date"])
    start_statement_stream(lines, work, append_feeds, available_now=available_now, **options)
    return f"{work}/final"


def _stream_table(spark: SparkSession, base: str, table: str, append_feeds, columns, work: str) -> DataFrame:
    start_statement_stream(table_stream(spark, base, table), work, append_feeds)
    return spark.read.parquet(f"{work}/final").select(*columns)


def feed_stream_load(spark: SparkSession, base: str, work: str | None = None) -> DataFrame:
    """Trade statement lines streamed as they land into the final trade table.

    uk_trades appends every delivered row; the other feeds keep the latest
    delivery of each line.  The result equals the batch loads of the five
    trade feeds together.
    """
    return _stream_table(spark, base, TRADE_LINES, ("uk_trades",), TRADE_STREAM_COLUMNS,
                         work or new_work_dir(spark, "feed_stream_load"))


def stream_positions_load(spark: SparkSession, base: str, work: str | None = None) -> DataFrame:
    """Open-position statement lines streamed as they land (uk_positions appends)."""
    return _stream_table(
        spark, base, POSITION_LINES, ("uk_positions",), POSITION_STREAM_COLUMNS,
        work or new_work_dir(spark, "stream_positions_load"),
    )
