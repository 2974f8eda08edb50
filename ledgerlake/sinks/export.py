"""Report exports: one delimited file per date, one workbook per report group.

``export_delimited`` writes a header CSV per date with Spark's CSV writer
(one file per date folder in a staging area) and gives each file its
report name with a file-system rename that replaces an older report.
``export_workbooks`` builds one .xlsx per group in a Python step per group
(``applyInPandas``); a group with more rows than a sheet can hold goes on
over numbered sheets.  Both have written every file when they return, on
the file system that Spark's own writers use for the same path.
"""

from __future__ import annotations

import io
import re
import uuid
import zipfile
from xml.sax.saxutils import escape

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SHEET_ROW_LIMIT = 1_048_576


def export_delimited(df: DataFrame, out_dir: str, date_column: str, prefix: str = "LGTR",
                     suffix: str = ".txt") -> list[str]:
    """Write one header CSV per date, named ``<prefix><yyyyMMdd><suffix>``; returns the names.

    Each file holds all columns and all rows of its date; rows without a
    date go to no file.  Empty cells stay empty; whitespace is kept as is.
    """
    spark = df.sparkSession
    stage = f"{out_dir.rstrip('/')}/_stage-{uuid.uuid4().hex}"
    (
        df.filter(F.col(date_column).isNotNull()).withColumn("_report", F.date_format(date_column, "yyyyMMdd"))
        .repartition("_report").write.partitionBy("_report")
        .option("header", True).option("escape", '"').option("emptyValue", "").option("maxRecordsPerFile", 0)
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
        .csv(stage)
    )
    hadoop = spark._jvm.org.apache.hadoop.fs
    stage_path = hadoop.Path(stage)
    fs = stage_path.getFileSystem(spark._jsc.hadoopConfiguration())
    files = hadoop.FileContext.getFileContext(fs.getUri(), spark._jsc.hadoopConfiguration())
    replacing = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    replacing[0] = hadoop.Options.Rename.OVERWRITE
    names = []
    for part in fs.globStatus(hadoop.Path(f"{stage}/_report=*/part-*")):
        day = part.getPath().getParent().getName().split("=", 1)[1]
        names.append(f"{prefix}{day}{suffix}")
        target = fs.makeQualified(hadoop.Path(f"{out_dir.rstrip('/')}/{names[-1]}"))
        files.rename(part.getPath(), target, replacing)
    fs.delete(stage_path, True)
    return sorted(names)


def arrow_uri(spark, path: str) -> str:
    """``path`` as a URI for PyArrow, on the file system that Spark resolves it to."""
    p = spark._jvm.org.apache.hadoop.fs.Path(path.rstrip("/"))
    full = p.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(p).toString()
    return re.sub("^s3[an]:", "s3:", re.sub("^file:/+", "file:///", full))


def _column_letter(i: int) -> str:
    s = ""
    i += 1
    while i:
        i, r = divmod(i - 1, 26)
        s = chr(65 + r) + s
    return s


def workbook_bytes(columns, rows, sheet: str = "Sheet1", row_limit: int = SHEET_ROW_LIMIT) -> bytes:
    """An .xlsx with a header row on each sheet; numbers as numbers, everything else as text.

    Rows beyond ``row_limit`` (header included) go on in sheets named ``<sheet> (2)``, ``<sheet> (3)``, ...
    """
    def cell(ref, v):
        if v is None:
            return ""
        if isinstance(v, bool):
            return f'<c r="{ref}" t="b"><v>{int(v)}</v></c>'
        if isinstance(v, (int, float)) and v == v:
            return f'<c r="{ref}"><v>{v!r}</v></c>'
        return f'<c r="{ref}" t="inlineStr"><is><t xml:space="preserve">{escape(str(v))}</t></is></c>'

    def sheet_xml(some):
        lines = []
        for r, values in enumerate([list(columns), *some], start=1):
            cells = "".join(cell(f"{_column_letter(i)}{r}", v) for i, v in enumerate(values))
            lines.append(f'<row r="{r}">{cells}</row>')
        return (
            '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
            '<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"><sheetData>'
            + "".join(lines) + "</sheetData></worksheet>"
        )

    room = row_limit - 1
    numbers = range(1, max(1, -(-len(rows) // room)) + 1)
    names = {n: sheet if n == 1 else f"{sheet} ({n})" for n in numbers}
    parts = {
        "[Content_Types].xml": (
            '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
            '<Types xmlns="http://schemas.openxmlformats.org/package/2006/content-types">'
            '<Default Extension="rels" ContentType="application/vnd.openxmlformats-package.relationships+xml"/>'
            '<Default Extension="xml" ContentType="application/xml"/>'
            '<Override PartName="/xl/workbook.xml" '
            'ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.sheet.main+xml"/>'
            + "".join(
                f'<Override PartName="/xl/worksheets/sheet{n}.xml" '
                'ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.worksheet+xml"/>'
                for n in numbers)
            + "</Types>"
        ),
        "_rels/.rels": (
            '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
            '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
            '<Relationship Id="rId1" '
            'Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/officeDocument" '
            'Target="xl/workbook.xml"/></Relationships>'
        ),
        "xl/workbook.xml": (
            '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
            '<workbook xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main" '
            'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships">'
            "<sheets>"
            + "".join(f'<sheet name="{escape(name)}" sheetId="{n}" r:id="rId{n}"/>' for n, name in names.items())
            + "</sheets></workbook>"
        ),
        "xl/_rels/workbook.xml.rels": (
            '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
            '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
            + "".join(
                f'<Relationship Id="rId{n}" '
                'Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/worksheet" '
                f'Target="worksheets/sheet{n}.xml"/>'
                for n in numbers)
            + "</Relationships>"
        ),
        **{f"xl/worksheets/sheet{n}.xml": sheet_xml(rows[(n - 1) * room : n * room]) for n in numbers},
    }
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as z:
        for name, text in parts.items():
            z.writestr(name, text)
    return buf.getvalue()


def _plain(v):
    """A cell value as a Python number, text or None (numpy, decimal and dates converted)."""
    import decimal

    import pandas as pd

    if v is None or (not isinstance(v, (list, tuple)) and pd.isna(v)):
        return None
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        v = v.item()
    if isinstance(v, decimal.Decimal):
        return float(v)
    if hasattr(v, "isoformat"):
        return v.isoformat()
    return v


def export_workbooks(df: DataFrame, out_dir: str, group_by: str, name_format: str = "{}.xlsx",
                     sheet: str = "Sheet1", row_limit: int = SHEET_ROW_LIMIT) -> DataFrame:
    """Write one workbook per ``group_by`` value; returns (file_name, rows) per written file."""
    columns, out_root = df.columns, arrow_uri(df.sparkSession, out_dir)

    def write_group(pdf):
        import pandas as pd

        key = pdf[group_by].iloc[0]
        label = key.strftime("%Y%m%d") if hasattr(key, "strftime") else str(key)
        name = name_format.format(label)
        rows = [[_plain(v) for v in r] for r in pdf[columns].itertuples(index=False, name=None)]
        write_file(out_root, name, workbook_bytes(columns, rows, sheet, row_limit))
        return pd.DataFrame({"file_name": [name], "rows": [len(rows)]})

    schema = "file_name string, rows long"
    written = df.groupBy(group_by).applyInPandas(write_group, schema).collect()  # one row per file
    return df.sparkSession.createDataFrame(written, schema)


def write_file(folder_uri: str, name: str, data: bytes) -> None:
    """Write ``data`` as the file ``name`` in a folder given as a PyArrow URI."""
    from pyarrow import fs as pafs

    filesystem, root = pafs.FileSystem.from_uri(folder_uri)
    filesystem.create_dir(root, recursive=True)
    with filesystem.open_output_stream(f"{root}/{name}") as f:
        f.write(data)
