"""Members of password-protected ZIP archives, as text lines.

Archives are read with the ``binaryFile`` source, one row per archive, so
archives are spread over tasks; a small Python step per archive
(``mapInPandas`` with ``zipfile``) yields each member's decoded text.  The
lines are then split and parsed in Spark (``sources.csv.csv_lines_to_rows``).
ZipCrypto passwords are supported; AES-encrypted and 7z archives must land
unpacked.
"""

from __future__ import annotations

import io
import zipfile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MEMBER_SCHEMA = T.StructType([
    T.StructField("member", T.StringType()),
    T.StructField("content", T.StringType()),
])


def _members(password: bytes | None, member_pattern: str | None):
    import re

    def run(batches):
        import pandas as pd

        for files in batches:
            for *key, content in files.itertuples(index=False):
                with zipfile.ZipFile(io.BytesIO(bytes(content))) as z:
                    for info in z.infolist():
                        if not info.is_dir() and (not member_pattern or re.search(member_pattern, info.filename)):
                            text = z.read(info, pwd=password).decode("utf-8", errors="replace")
                            yield pd.DataFrame([(*key, info.filename.rsplit("/", 1)[-1], text)], columns=[*files.columns[:-1], "member", "content"])

    return run


def archived_files(files: DataFrame, password: str | None = None, member_pattern: str | None = None) -> DataFrame:
    """``member`` and ``content`` of every file in the archives in the last column of ``files``, after its other columns."""
    schema = T.StructType([*files.schema.fields[:-1], *MEMBER_SCHEMA.fields])
    return files.mapInPandas(_members(password.encode() if password is not None else None, member_pattern), schema)


def archive_members(
    spark: SparkSession, paths, name_contains: str = "TradeFile", password: str | None = None,
    member_pattern: str | None = None,
) -> DataFrame:
    """(archive, member, content) for every member of the archives whose name contains ``name_contains``."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", f"*{name_contains}*").load(paths)
    return archived_files(files.select(F.element_at(F.split("path", "/"), -1).alias("archive"), "content"), password, member_pattern)


def member_lines(members: DataFrame) -> DataFrame:
    """Split members into lines (``line_no`` 0 = header); an empty last remainder is dropped."""
    from ledgerlake.sources.mail import attachment_lines

    return attachment_lines(members.withColumnRenamed("member", "file_name")).withColumn(
        "line", F.regexp_replace("line", "^﻿", "")
    )
