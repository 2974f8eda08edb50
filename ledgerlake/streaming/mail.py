"""CSV attachments extracted from statement mail as messages arrive.

Each micro batch of messages is decoded and split into attachment lines,
written under ``lines/batch_id=<epoch>`` by overwrite: a replayed batch
rewrites its own folder, so no message is lost or repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.sources.mail import attachment_lines, mail_attachments
from ledgerlake.sources.tables import MAIL_MESSAGES
from ledgerlake.streaming.common import new_work_dir, run_stream, table_stream

LINE_COLUMNS = ("message_no", "sender", "received_on", "part_no", "attachment", "line_no", "line")


def extract_lines(messages: DataFrame) -> DataFrame:
    """Lines of the named '.csv' attachments of ``messages`` (a static frame)."""
    att = mail_attachments(messages).filter(F.col("attachment").contains(".csv"))
    att = att.withColumn(
        "part_no", F.row_number().over(Window.partitionBy("message_no").orderBy("part_seq")).cast("int")
    ).drop("part_seq")
    lines = attachment_lines(att)
    meta = messages.select("message_no", "sender", "received_on")
    return lines.join(meta, "message_no").select(*LINE_COLUMNS)


def mail_batch_writer(work: str):
    def write_batch(batch: DataFrame, epoch_id: int) -> None:
        extract_lines(batch).write.mode("overwrite").parquet(f"{work}/lines/batch_id={epoch_id}")

    return write_batch


def stream_mail_attachments(spark: SparkSession, base: str, work: str | None = None) -> DataFrame:
    """Attachment lines of every message, extracted by a stream over the landed mail."""
    work = work or new_work_dir(spark, "stream_mail_attachments")
    stream = table_stream(spark, base, MAIL_MESSAGES)
    writer = stream.writeStream.foreachBatch(mail_batch_writer(work)).option(
        "checkpointLocation", f"{work}/checkpoint"
    )
    run_stream(writer)
    return spark.read.parquet(f"{work}/lines").select(*LINE_COLUMNS)
