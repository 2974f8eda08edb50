"""Loads from files as delivered, against Python's own csv, zipfile and workbook reading of the same files."""

from __future__ import annotations

import csv
import io
import re
import zipfile

import duckdb
import pytest

from conftest import normalised
from ledgerlake.functions.text import NULL_TOKENS
from ledgerlake.plans import files, publish, workbooks
from ledgerlake.sources.csv import csv_cells
from ledgerlake.sources.workbook import read_workbook

FOLDERS = ("sf0.01", "odd")


def delivered(base: str, table: str, where: str, latest: bool = True) -> list[dict]:
    kept = "QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY received_at DESC, file_no DESC) = 1" if latest else ""
    return duckdb.connect().sql(f"SELECT * FROM '{base}/{table}.parquet' WHERE {where} {kept}").to_arrow_table().to_pylist()


def bound(text: str, cells) -> list[list[str | None]]:
    """Data rows of a CSV text, bound by its header."""
    rows = [r for r in csv.reader(text.splitlines()) if r]
    names = [re.sub(r"[\s.&/-]", "", n).lower() for n in rows[0]] if rows else []
    places = [names.index(c.replace("_", "")) if c.replace("_", "") in names else None for c in cells]
    return [[r[p] if p is not None and p < len(r) else None for p in places] for r in rows[1:]]


def nulled(row: list) -> list:
    return [None if c in NULL_TOKENS else c for c in row]


def test_cells_of_a_line(spark):
    lines = ['a,b', ',a,', '"x, y",2,"say ""hi"""', '"",""', 'q"r,s', '""""']
    got = spark.createDataFrame([(x,) for x in lines], "line string").select("line", csv_cells(files.F.col("line")).alias("cells")).collect()
    assert {r["line"]: r["cells"] for r in got} == {x: next(csv.reader([x])) for x in lines}


@pytest.mark.parametrize("folder", FOLDERS)
def test_statement_files(spark, data_dir, folder):
    base, expected = f"{data_dir}/{folder}", []
    for f in delivered(base, "statement_files", "feed LIKE 'uk_%'", latest=False) + delivered(base, "statement_files", "feed <> 'fills' AND feed NOT LIKE 'uk_%'"):
        text = f["content"].decode("cp1252" if f["feed"] == "clearer_balances" else "utf-8")
        for k, row in enumerate(bound(text, files.STATEMENT_CELLS)):
            if f["feed"] in ("client_trades", "client_positions", "clearer_balances", "closeouts", "open_positions"):
                row = nulled(row)
            if f["feed"] in ("closeouts", "open_positions"):
                row = [c.replace(",", "") if c and n in files.AMOUNTS else c for n, c in zip(files.STATEMENT_CELLS, row)]
            expected.append((f["feed"], f["file_no"], k + 1, *row))
    got = files.statement_files(spark, base).select("feed", "file_no", "line_no", *files.STATEMENT_CELLS).collect()
    assert normalised(got) == normalised(expected) and got


@pytest.mark.parametrize("folder", FOLDERS)
def test_fills_files(spark, data_dir, folder):
    base, expected = f"{data_dir}/{folder}", []
    for f in delivered(base, "statement_files", "feed = 'fills'"):
        for k, row in enumerate(r for r in csv.reader(f["content"].decode().splitlines()) if r):
            expected.append((f["file_no"], k + 1, *nulled(row)))
    got = [(r["file_no"], r["line_no"], *[str(c) if c is not None else None for c in r[3:10]], r["qty"], r["price"]) for r in files.fills_files(spark, base).collect()]
    typed = [(*r[:9], int(r[9]) if r[9] else None, float(r[10]) if r[10] else None) for r in expected]
    assert normalised(got) == normalised(typed) and got


@pytest.mark.parametrize("folder", FOLDERS)
def test_cash_workbooks(spark, data_dir, folder):
    base, expected = f"{data_dir}/{folder}", []
    for f in delivered(base, "workbook_files", "contains(file_name, '_CashBalance_')", latest=False):
        heads = {}
        for sheet, _, row_no, cells in read_workbook(f["content"]):
            if sheet not in heads:
                heads[sheet] = [(c or "").strip(".").replace("-", "").replace("(USD)", "").lower() for c in cells]
            elif any(cells):
                found = dict(zip(heads[sheet], cells))
                expected.append((f["file_no"], ("FUT", "FX")[sheet], row_no + 1, *nulled([found.get(c.replace("_", "")) for c in files.CASH_CELLS])))
    got = files.cash_workbooks(spark, base).select("file_no", "future_or_fx", "row_no", *files.CASH_CELLS).collect()
    assert normalised(got) == normalised(expected) and got


@pytest.mark.parametrize("folder", FOLDERS)
def test_daily_statement_workbooks_equal_their_landed_rows(spark, data_dir, folder):
    base = f"{data_dir}/{folder}"
    rows = [(f["file_name"], sheet, row_no, cells) for f in delivered(base, "workbook_files", "starts_with(file_name, 'Daily Statement')")
            for _, sheet, row_no, cells in read_workbook(f["content"])]
    con = duckdb.connect()
    landed = spark.createDataFrame(rows, "file_name string, sheet_name string, row_no int, cells array<string>").toPandas()
    con.register("sheet_rows", landed)
    assert normalised(files.daily_statement_workbooks(spark, base).collect()) == normalised(con.execute(workbooks.PURCHASE_SALE_SQL).fetchall())


@pytest.mark.parametrize("folder", FOLDERS)
def test_client_archives(spark, data_dir, folder):
    base, expected, password = f"{data_dir}/{folder}", [], "maple-quartz-17"
    where = "contains(file_name, 'TradeFile') AND NOT contains(file_name, 'CLIENT A_C -MAIN') AND NOT contains(file_name, '(PATS) - MAIN')"
    for f in delivered(base, "archive_files", where):
        with zipfile.ZipFile(io.BytesIO(f["content"])) as archive:
            for member in archive.namelist():
                if "Newtrades_" in member or "Openpositions_" in member:
                    client = re.search(r" - (\w+)", member)
                    for k, row in enumerate(bound(archive.read(member, password.encode()).decode(), files.CLIENT_CELLS)):
                        expected.append((f["file_no"], member, client and client[1], k + 1, *nulled(row)))
    result = files.client_archives(spark, base, password)
    assert result.filter("rec_date IS NULL").count() == 0
    assert normalised(result.select("file_no", "member", "client", "line_no", *files.CLIENT_CELLS).collect()) == normalised(expected) and expected


def test_published_files(spark, data_dir, tmp_path):
    """Each feed gets its own dated table; a rerun adds to appended feeds only and replaces the others' dates."""
    base = f"{data_dir}/odd"
    for run in (1, 2):
        publish.publish_statement_files(spark, base, f"{tmp_path}/feeds", ("uk_trades", "us_trades"))
        for feed, times in (("uk_trades", run), ("us_trades", 1)):
            assert spark.read.parquet(f"{tmp_path}/feeds/{feed}").count() == times * files.statement_files(spark, base, (feed,)).count() > 0
        publish.publish_client_archives(spark, base, f"{tmp_path}/archives", "maple-quartz-17")
        written = sum(spark.read.parquet(f"{tmp_path}/archives/{f}").count() for f in ("client_trades", "client_positions"))
        assert written == files.client_archives(spark, base).count()
        publish.publish_daily_workbooks(spark, base, *[f"{tmp_path}/{t}" for t in ("trades", "summary", "quarantine")])
        assert spark.read.parquet(f"{tmp_path}/trades").count() == files.daily_statement_workbooks(spark, base).count()
        assert spark.read.parquet(f"{tmp_path}/summary").count() > 0
