"""Mailed statements: MIME attachments and their lines.

Messages land whole (``raw`` MIME bytes).  Decoding MIME has no Spark
built-in, so one small Python step runs per message on the executors
(``mapInPandas``, Arrow batches): it walks the MIME tree and emits each
named attachment with its decoded text.  Everything after that - filters,
numbering, splitting into lines, CSV parsing - is Spark SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

ATTACHMENT_SCHEMA = T.StructType([
    T.StructField("message_no", T.LongType()),
    T.StructField("part_seq", T.IntegerType()),
    T.StructField("attachment", T.StringType()),
    T.StructField("content", T.StringType()),
])


def _decode_attachments(raw: bytes):
    """(seq, filename, text) of the leaf parts with a Content-Disposition and a filename.

    The payload is decoded by its transfer encoding and read as UTF-8.
    Parts without a filename are skipped, never fatal.
    """
    import email
    import email.policy

    msg = email.message_from_bytes(raw, policy=email.policy.compat32)
    seq = 0
    for part in msg.walk():
        if part.is_multipart() or part.get("Content-Disposition") is None:
            continue
        name = part.get_filename()
        if not name:
            continue
        payload = part.get_payload(decode=True) or b""
        seq += 1
        yield seq, name, payload.decode("utf-8", errors="replace")


def _explode_messages(batches):
    import pandas as pd

    for pdf in batches:
        out = {"message_no": [], "part_seq": [], "attachment": [], "content": []}
        for no, raw in zip(pdf["message_no"], pdf["raw"]):
            for seq, name, text in _decode_attachments(bytes(raw)):
                out["message_no"].append(int(no))
                out["part_seq"].append(seq)
                out["attachment"].append(name)
                out["content"].append(text)
        yield pd.DataFrame(out, columns=list(out))


def mail_attachments(messages: DataFrame) -> DataFrame:
    """One row per named attachment: (message_no, part_seq, attachment, content).

    ``part_seq`` is the attachment's order among the message's named
    attachments.  Only ``message_no`` and ``raw`` cross into Python.
    """
    return messages.select("message_no", "raw").mapInPandas(_explode_messages, ATTACHMENT_SCHEMA)


def attachment_lines(attachments: DataFrame, content: str = "content") -> DataFrame:
    """Split attachment text into lines: ``line_no`` (0 = first line) and ``line``.

    Lines end at LF or CRLF; an empty remainder after the last line end is
    not a line.
    """
    others = [c for c in attachments.columns if c != content]
    with_lines = attachments.withColumn("_lines", F.split(F.col(content), r"\r?\n", -1))
    exploded = with_lines.select(
        *others, F.size("_lines").alias("_n"), F.posexplode("_lines").alias("line_no", "line")
    )
    keep = ~((F.col("line_no") == F.col("_n") - 1) & (F.col("line") == ""))
    return exploded.filter(keep).drop("_n").withColumn("line_no", F.col("line_no").cast("int"))
