"""Workbook (.xlsx) sheets as rows of text cells.

An .xlsx file is a ZIP of XML parts.  The files are read with Spark's
``binaryFile`` source (one row per file, so workbooks are spread over
tasks); a small Python step per file (``mapInPandas``) lists the sheets,
resolves shared and inline strings and emits one row per sheet row:
``(file_name, sheet_index, sheet_name, row_no, cells)``.  Skipped cells are
null; numbers stay as their stored text (dates as serial numbers).
"""

from __future__ import annotations

import io
import re
import zipfile
import xml.etree.ElementTree as ET
from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

NS = {
    "m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
    "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
    "pr": "http://schemas.openxmlformats.org/package/2006/relationships",
}
ROW_SCHEMA = T.StructType([
    T.StructField("sheet_index", T.IntegerType()),
    T.StructField("sheet_name", T.StringType()),
    T.StructField("row_no", T.IntegerType()),
    T.StructField("cells", T.ArrayType(T.StringType())),
])


def _column_index(ref: str) -> int:
    letters = re.match(r"[A-Z]+", ref).group(0)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text(el) -> str:
    return "".join(t.text or "" for t in el.iter(f"{{{NS['m']}}}t"))


def _elements(part, tag: str):
    """The elements called ``tag`` of an XML part, one by one as it is unzipped; each is dropped after use."""
    above = []
    for event, element in ET.iterparse(part, events=("start", "end")):
        if event == "start":
            above.append(element)
            continue
        above.pop()
        if element.tag == f"{{{NS['m']}}}{tag}":
            yield element
            above[-1].clear()


def read_workbook(content: bytes):
    """Yield (sheet_index, sheet_name, row_no, cells) for every row of every sheet.

    Sheets are parsed row by row, so a large one needs no more memory than a small one, but for the
    texts that its cells share.
    """
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        shared = []
        if "xl/sharedStrings.xml" in z.namelist():
            with z.open("xl/sharedStrings.xml") as part:
                shared = [_text(si) for si in _elements(part, "si")]
        wb = ET.fromstring(z.read("xl/workbook.xml"))
        rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
        targets = {r.get("Id"): r.get("Target") for r in rels.findall("pr:Relationship", NS)}
        for index, sheet in enumerate(wb.find("m:sheets", NS).findall("m:sheet", NS)):
            target = targets[sheet.get(f"{{{NS['r']}}}id")].lstrip("/")
            with z.open(target if target.startswith("xl/") else f"xl/{target}") as part:
                for pos, row in enumerate(_elements(part, "row")):
                    yield index, sheet.get("name"), int(row.get("r")) - 1 if row.get("r") else pos, _cells(row, shared)


def _cells(row, shared: list[str]) -> list[str | None]:
    cells: dict[int, str | None] = {}
    for i, c in enumerate(row.findall("m:c", NS)):
        col = _column_index(c.get("r")) if c.get("r") else i
        kind = c.get("t")
        v = c.find("m:v", NS)
        if kind == "s" and v is not None:
            cells[col] = shared[int(v.text)]
        elif kind == "inlineStr":
            is_ = c.find("m:is", NS)
            cells[col] = _text(is_) if is_ is not None else None
        else:
            cells[col] = v.text if v is not None else None
    return [cells.get(k) for k in range(max(cells) + 1 if cells else 0)]


ROWS_AT_ONCE = 10_000


def _rows_of_files(batches):
    import pandas as pd

    for files in batches:
        keys = files.columns[:-1]
        for *key, content in files.itertuples(index=False):
            found = read_workbook(bytes(content))
            while part := list(islice(found, ROWS_AT_ONCE)):
                rows = pd.DataFrame(part, columns=["sheet_index", "sheet_name", "row_no", "cells"])
                for k, (name, value) in enumerate(zip(keys, key)):
                    rows.insert(k, name, value)
                yield rows


def sheet_rows(files: DataFrame) -> DataFrame:
    """Every row of every sheet of the workbooks in the last column of ``files``, after its other columns."""
    return files.mapInPandas(_rows_of_files, T.StructType([*files.schema.fields[:-1], *ROW_SCHEMA.fields]))


def workbook_rows(spark: SparkSession, paths, glob: str = "*.xlsx") -> DataFrame:
    """Every row of every sheet of the workbooks under ``paths``."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", glob).load(paths)
    return sheet_rows(files.select(F.element_at(F.split("path", "/"), -1).alias("file_name"), "content"))


def sheet_table(rows: DataFrame, sheet, header: bool = True) -> DataFrame:
    """One sheet (by index or name) as a table; with ``header`` the first row names the columns.

    The header names are read from the sheet's first row (one small row per
    layout on the driver); the other rows bind to them by position.
    """
    cond = F.col("sheet_index") == sheet if isinstance(sheet, int) else F.col("sheet_name") == sheet
    rows = rows.filter(cond)
    if not header:
        return rows
    first = rows.groupBy("file_name").agg(F.min("row_no").alias("_first"))
    heads = rows.join(first, "file_name").filter(F.col("row_no") == F.col("_first"))
    layouts = [list(r[0]) for r in heads.select("cells").distinct().collect()]
    body = rows.join(first, "file_name").filter(F.col("row_no") > F.col("_first"))
    body = body.join(heads.select("file_name", F.col("cells").alias("_head")), "file_name")
    out = None
    for names in layouts:
        part = body.filter(F.col("_head") == F.array(*[F.lit(n) for n in names])).select(
            "file_name", "row_no", *[F.get("cells", i).alias(n) for i, n in enumerate(names) if n is not None]
        )
        out = part if out is None else out.unionByName(part, allowMissingColumns=True)
    return out
