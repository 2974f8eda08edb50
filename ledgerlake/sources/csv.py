"""Readers for landed statement CSV files.

Every reader reads all cells as text unless told otherwise, so account
codes keep their leading zeros.  Quotes follow the CSV convention of
doubled quotes (``escape='"'``; Spark's default escape is a backslash).
Quoted line breaks need ``multi_line=True``, which stops a file from being
split across tasks, so it is an option and not the default.

Several files read in one scan bind their columns by position, so a file
with reordered headers would silently swap values; the readers therefore
group the files by header line and read one scan per layout, binding each
by name.  Headers are cleaned per layout too (``header_rule``), so two
spellings of one header become one column.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.functions.text import NULL_TOKENS, null_tokens_to_null


def _reader(spark: SparkSession, header: bool = True, multi_line: bool = False, encoding: str | None = None):
    r = (
        spark.read.option("header", header)
        .option("quote", '"')
        .option("escape", '"')
        .option("mode", "PERMISSIVE")
        .option("multiLine", multi_line)
    )
    if encoding:
        r = r.option("encoding", encoding)
    return r


def header_layouts(spark: SparkSession, paths, encoding: str = "UTF-8") -> dict[str, list[str]]:
    """The files of each header line, found by one distributed scan; files without a line are left out.

    A file's first line is the first row of the split that begins at its byte 0.  Only the distinct
    headers and the files' paths, which the driver lists anyway, come back.
    """
    lines = spark.read.text(paths).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("begin"),
        F.struct(F.monotonically_increasing_id().alias("place"), F.decode(F.col("value").cast("binary"), encoding).alias("header")).alias("line"))
    first = lines.where("begin = 0").groupBy("file").agg(F.min("line").alias("line"))
    path = F.url_decode(F.replace("file", F.lit("+"), F.lit("%2B")))
    rows = first.groupBy(F.ltrim(F.col("line.header"), F.lit("\ufeff")).alias("header")).agg(F.sort_array(F.collect_list(path)).alias("files")).orderBy("header").collect()
    return {r["header"]: [re.sub(r"([\[\]{}*?\\])", r"\\\1", f) for f in r["files"]] for r in rows}  # names, not patterns


def _text_schema(columns) -> T.StructType:
    return T.StructType([T.StructField(c, T.StringType()) for c in columns])


def _names(header: str, rule: str | None) -> list[str]:
    """The column names of a header line, cleaned by ``rule``; fails if two are equal."""
    from ledgerlake.operators.columns import clean_header

    names = [clean_header(c, rule) if rule else c for c in next(iter(_parse_header(header)))]
    if len(set(names)) != len(names):
        raise ValueError(f"duplicate column names in layout {names}")
    return names


def _by_layout(spark: SparkSession, paths, finish, header_rule: str | None = None, multi_line: bool = False,
               encoding: str | None = None) -> DataFrame:
    """One scan per header layout, each passed through ``finish(df, names)``, as a union by column name."""
    out = None
    for header, group in header_layouts(spark, paths, encoding or "UTF-8").items():
        names = _names(header, header_rule)
        df = _reader(spark, multi_line=multi_line, encoding=encoding).schema(_text_schema(names))
        df = finish(df.option("enforceSchema", True).csv(group), names)
        out = df if out is None else out.unionByName(df, allowMissingColumns=True)
    return spark.createDataFrame([], T.StructType()) if out is None else out


def csv_text(spark: SparkSession, paths, multi_line: bool = False, header_rule: str | None = None) -> DataFrame:
    """Header CSV, every cell text; an empty cell stays '' and 'NA' stays text.

    A column that a file lacks is null in its rows.
    """
    return _by_layout(spark, paths, lambda df, names: df.na.fill(""), header_rule, multi_line)


def csv_nullable(spark: SparkSession, paths, null_tokens=NULL_TOKENS, multi_line: bool = False) -> DataFrame:
    """Header CSV, every cell text; empty cells and missing-value tokens become null."""
    df = csv_text(spark, paths, multi_line)
    return df.select(*[null_tokens_to_null(F.col(f"`{c}`"), null_tokens).alias(c) for c in df.columns])


def csv_headerless(spark: SparkSession, paths, columns, null_tokens=NULL_TOKENS) -> DataFrame:
    """Headerless text file bound to ``columns`` by position (the extension does not matter)."""
    df = _reader(spark, header=False).schema(_text_schema(columns)).csv(paths)
    return df.select(*[null_tokens_to_null(F.col(f"`{c}`"), null_tokens).alias(c) for c in columns])


NUMBERS = {"long": r"^[+-]?[0-9]{1,18}$", "double": r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"}


def csv_inferred(spark: SparkSession, paths, schema: T.StructType | None = None) -> DataFrame:
    """Header CSV with typed numbers; a column like '1,234.5' stays text, missing values are null.

    A column of whole numbers becomes long, one of decimal numbers double.  Columns bind by
    name, also where files order them differently.  ``schema`` names the columns and types
    wanted and saves the pass over the data that finds the types; cells that don't fit are null.
    """
    text = csv_nullable(spark, paths)
    if schema is not None:
        # A cast alone would read '9D' as the number 9.
        number = lambda f, c: F.when(F.trim(c).rlike(NUMBERS["double"]), c) if isinstance(f.dataType, T.FractionalType) else c
        return text.select(*[number(f, F.col(f"`{f.name}`")).try_cast(f.dataType).alias(f.name) for f in schema])
    if not text.columns:
        return text
    fit = text.agg(*[F.bool_and(F.trim(F.col(f"`{c}`")).rlike(rule)).alias(f"{k} {kind}") for k, c in enumerate(text.columns) for kind, rule in NUMBERS.items()]).first()
    found = [next((kind for kind in NUMBERS if fit[f"{k} {kind}"]), "string") for k in range(len(text.columns))]
    return text.select(*[F.col(f"`{c}`").cast(kind).alias(c) for c, kind in zip(text.columns, found)])


# Windows-1252 maps bytes 0x80-0x9F to printable characters where ISO-8859-1
# has control codes; every other byte is the same in both.  The table is
# derived from Python's codec rather than typed out.
_LATIN1_C1 = "".join(chr(b) for b in range(0x80, 0xA0))
_CP1252_C1 = bytes(range(0x80, 0xA0)).decode("cp1252", errors="surrogateescape")
_CP1252_FROM = "".join(a for a, b in zip(_LATIN1_C1, _CP1252_C1) if not ("\udc80" <= b <= "\udcff"))
_CP1252_TO = "".join(b for b in _CP1252_C1 if not ("\udc80" <= b <= "\udcff"))


def windows_1252(content: Column | str) -> Column:
    """Text of Windows-1252 bytes."""
    return F.translate(F.decode(content, "ISO-8859-1"), _CP1252_FROM, _CP1252_TO)


def csv_cells(line: Column) -> Column:
    """The cells of a CSV line without line breaks, as an array of text; lines without quotes are split plainly."""
    found = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(r',("(?:[^"]++|"")*+"|[^,]*)'), F.lit(1))
    plain = F.transform(found, lambda c: F.when(
        c.startswith('"') & c.endswith('"') & (F.length(c) > 1),
        F.replace(F.substring(c, F.lit(2), F.length(c) - 2), F.lit('""'), F.lit('"'))).otherwise(c))
    return F.when(line.contains('"'), plain).otherwise(F.split(line, ",", -1))


def csv_encoded(spark: SparkSession, paths, null_tokens=NULL_TOKENS) -> DataFrame:
    """Windows-1252 header CSV decoded without loss, with the null-token rules.

    Spark does not accept the 'windows-1252' charset name; the file is read
    as ISO-8859-1 (one character per byte) and the 0x80-0x9F range is then
    translated to its Windows-1252 characters.
    """
    table = str.maketrans(_CP1252_FROM, _CP1252_TO)

    def decoded(df: DataFrame, names) -> DataFrame:
        return df.select(*[
            null_tokens_to_null(F.translate(F.col(f"`{c}`"), _CP1252_FROM, _CP1252_TO), null_tokens)
            .alias(c.translate(table)) for c in names
        ])

    return _by_layout(spark, paths, decoded, encoding="ISO-8859-1")


def csv_trailing_delimiter(spark: SparkSession, paths, header_rule: str | None = None) -> DataFrame:
    """Header CSV whose rows may end in a surplus delimiter; columns do not shift.

    In permissive mode a row with one field more than the header keeps the
    header's fields and drops the empty surplus one.
    """
    return csv_text(spark, paths, header_rule=header_rule)


def _parse_header(line: str):
    import csv as _csv

    yield next(_csv.reader([line]))


def csv_many(spark: SparkSession, paths, null_tokens=None, header_rule: str | None = None) -> DataFrame:
    """Many header CSV files as one table, each file bound by its own header.

    Files are grouped by header line (one scan of their text); each layout
    is one scan, optionally header-cleaned, and the layouts are unioned by
    column name (columns missing in a layout are null).  ``file_name`` is
    added from the scan's metadata, URL-decoded.
    """
    from ledgerlake.operators.columns import decoded_file_name

    def named(df: DataFrame, names) -> DataFrame:
        df = df.select(*[F.col(f"`{c}`") for c in names], decoded_file_name().alias("file_name"))
        if null_tokens is None:
            return df.na.fill("", subset=names)
        return df.select(*[null_tokens_to_null(F.col(f"`{c}`"), null_tokens).alias(c) for c in names], "file_name")

    return _by_layout(spark, paths, named, header_rule)


def csv_lines_to_rows(lines: DataFrame, key, line: str = "line", line_no: str = "line_no",
                      header_rule: str | None = None) -> DataFrame:
    """Parse CSV lines held in a table (from archives or mail), line 0 of each file being its header.

    ``key``: the columns identifying a file.  Files are grouped by header
    text; each layout's data lines are parsed with ``from_csv`` into that
    header's columns, and the layouts are unioned by name.  The header
    layouts are few (one per broker format), so their list comes to the
    driver; the lines never do.
    """
    key = list(key)
    headers = lines.filter(F.col(line_no) == 0).select(*key, F.col(line).alias("_header"))
    layouts = [r[0] for r in headers.select("_header").distinct().collect()]
    data = lines.filter(F.col(line_no) >= 1).join(headers, key)
    out = None
    for header in layouts:
        columns = _names(header.lstrip("﻿"), header_rule)
        schema = ", ".join(f"`{c}` STRING" for c in columns)
        parsed = data.filter(F.col("_header") == header).withColumn(
            "_r", F.from_csv(F.col(line), schema, {"quote": '"', "escape": '"'})
        )
        part = parsed.select(*key, line_no, *[F.col("_r").getField(c).alias(c) for c in columns])
        out = part if out is None else out.unionByName(part, allowMissingColumns=True)
    return out
