"""File readers and exports: CSV layouts, encodings, archives, workbooks, delimited reports."""

from __future__ import annotations

import csv
import datetime as dt
import io
import tracemalloc
import zipfile

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.operators.columns import clean_header, clean_headers, rename_by_position
from ledgerlake.sinks.export import export_delimited, export_workbooks
from ledgerlake.sources.archive import archive_members, member_lines
from ledgerlake.sources.csv import (
    csv_encoded,
    csv_headerless,
    csv_inferred,
    csv_lines_to_rows,
    csv_many,
    csv_nullable,
    csv_text,
    csv_trailing_delimiter,
    header_layouts,
)
from ledgerlake.sources.workbook import read_workbook, sheet_table, workbook_rows


def _write(path, text, encoding="utf-8"):
    path.write_bytes(text.encode(encoding) if isinstance(text, str) else text)
    return str(path)


def test_text_and_nullable_cells(spark, tmp_path):
    p = _write(tmp_path / "a.csv", 'id,x,y\n007,,NA\n"008","a ""q""",N/A\n')
    assert [tuple(r) for r in csv_text(spark, p).collect()] == [("007", "", "NA"), ("008", 'a "q"', "N/A")]
    assert [tuple(r) for r in csv_nullable(spark, p).collect()] == [("007", None, None), ("008", 'a "q"', None)]


def test_trailing_delimiter_and_headerless(spark, tmp_path):
    p = _write(tmp_path / "m.CSV", "a,b\n1,2,\n3,4,\n")
    assert [tuple(r) for r in csv_trailing_delimiter(spark, p).collect()] == [("1", "2"), ("3", "4")]
    q = _write(tmp_path / "fill_20240102_2130_EOD.txt", "00001,7,,R1\n00002,8,NA,R2\n")
    got = csv_headerless(spark, q, ["account", "exchange", "omnibus", "route"]).collect()
    assert [tuple(r) for r in got] == [("00001", "7", None, "R1"), ("00002", "8", None, "R2")]


def test_windows_1252_decoding(spark, tmp_path):
    p = _write(tmp_path / "w.csv", b"name,v\n\x80\xe9,1\n")
    assert [tuple(r) for r in csv_encoded(spark, p).collect()] == [("€é", "1")]


def test_many_files_bind_by_own_header(spark, tmp_path):
    a = _write(tmp_path / "Newtrades_01032021 - C001.csv", "a,b\n1,2\n")
    b = _write(tmp_path / "Newtrades_01032021 - C002.csv", "b,a\n3,4\n")
    got = sorted(tuple(r) for r in csv_many(spark, [a, b]).select("a", "b", "file_name").collect())
    assert got == [("1", "2", "Newtrades_01032021 - C001.csv"), ("4", "3", "Newtrades_01032021 - C002.csv")]


def test_csv_round_trip_of_statement_lines(spark, data_dir, tmp_path):
    """Landed lines written back as the brokers' files read back cell for cell."""
    lines = spark.read.parquet(f"{data_dir}/sf0.001/trade_lines.parquet").filter(F.col("feed") == "us_trades")
    cells = ["account_no", "trade_date", "buy_sell", "contract", "exchange", "qty", "price", "pnl", "currency"]
    latest = lines.groupBy("file_name", "line_no").agg(F.max("received_at").alias("received_at"))
    rows = lines.join(latest, ["file_name", "line_no", "received_at"], "left_semi").dropDuplicates(
        ["file_name", "line_no"]).toPandas()
    paths = []
    for name, group in rows.groupby("file_name"):
        path = tmp_path / name
        with open(path, "w", newline="") as f:
            w = csv.writer(f, lineterminator="\r\n")
            w.writerow(["Account No.", "Trade Date", "Buy/Sell", "Contract", "Exchange", "Qty", "Price", "P&L",
                        "Currency"])
            for _, r in group.sort_values("line_no").iterrows():
                w.writerow([r[c] if r[c] is not None else "" for c in cells])
        paths.append(str(path))
    back = csv_many(spark, paths, header_rule="basic")
    assert back.columns[:9] == ["AccountNo", "TradeDate", "BuySell", "Contract", "Exchange", "Qty", "Price", "PL",
                                "Currency"]
    got = sorted(tuple(r) for r in back.collect())
    want = sorted(
        tuple("" if r[c] is None else r[c] for c in cells) + (r["file_name"],) for _, r in rows.iterrows()
    )
    assert got == want


def test_header_rules():
    assert clean_header("P&L / Amt.", "basic") == "PLAmt"
    assert clean_header("Trade-Price", "dash") == "TradePrice"
    assert clean_header("Cash-Balance (USD)", "usd") == "CashBalance "


def test_clean_headers_refuses_collisions(spark):
    df = spark.createDataFrame([(1, 2)], "`a b` int, `ab` int")
    try:
        clean_headers(df)
        raise AssertionError("collision not refused")
    except ValueError:
        pass
    assert rename_by_position(df, ["x"]).columns == ["x", "ab"]


def test_archive_members_to_rows(spark, tmp_path):
    arc = tmp_path / "20210301_TradeFile.zip"
    with zipfile.ZipFile(arc, "w") as z:
        z.writestr("Newtrades_01032021 - C001.csv", "Qty,Price\r\n1,2.5\r\n")
        z.writestr("Newtrades_01032021 - C002.csv", "Price,Qty,Note\r\n3,4,\"x, y\"\r\n")
    members = archive_members(spark, str(tmp_path))
    rows = csv_lines_to_rows(member_lines(members), ["archive", "file_name"])
    got = sorted(tuple(r) for r in rows.select("file_name", "Qty", "Price", "Note").collect())
    assert got == [("Newtrades_01032021 - C001.csv", "1", "2.5", None),
                   ("Newtrades_01032021 - C002.csv", "4", "3", "x, y")]


def test_workbook_round_trip(spark, tmp_path):
    df = spark.createDataFrame(
        [(dt.date(2024, 1, 2), "C1", "USD", 10.5), (dt.date(2024, 1, 2), "C2", "EUR", None),
         (dt.date(2024, 1, 3), "C1", "A&B <x>", -1.0)],
        "balance_date date, client string, currency string, balance double",
    )
    out = tmp_path / "reports"
    written = {r.file_name: r.rows for r in export_workbooks(df, str(out), "balance_date", "{}.xlsx").collect()}
    assert written == {"20240102.xlsx": 2, "20240103.xlsx": 1}
    rows = workbook_rows(spark, str(out))
    table = sheet_table(rows, 0)
    got = sorted(tuple(r) for r in table.select("file_name", "client", "currency", "balance").collect())
    assert got == [("20240102.xlsx", "C1", "USD", "10.5"), ("20240102.xlsx", "C2", "EUR", None),
                   ("20240103.xlsx", "C1", "A&B <x>", "-1.0")]


def test_delimited_export_per_date(spark, tmp_path):
    df = spark.createDataFrame(
        [(dt.date(2024, 1, 2), "A", "X", 30, 0), (dt.date(2024, 1, 2), "B", "", 0, 26), (dt.date(2024, 1, 3), "A", "X", 25, 1)],
        "rec_date date, account string, contract string, long_lots long, short_lots long",
    )
    names = export_delimited(df, str(tmp_path / "out"), "rec_date")
    assert names == ["LGTR20240102.txt", "LGTR20240103.txt"]
    first = pd.read_csv(tmp_path / "out" / "LGTR20240102.txt", dtype=str, keep_default_na=False)
    assert list(first.columns) == ["rec_date", "account", "contract", "long_lots", "short_lots"]
    assert sorted(first.itertuples(index=False, name=None)) == [("2024-01-02", "A", "X", "30", "0"), ("2024-01-02", "B", "", "0", "26")]
    # A rerun replaces the date's file and leaves nothing else behind.
    export_delimited(df.filter("account = 'B'"), str(tmp_path / "out"), "rec_date")
    again = pd.read_csv(tmp_path / "out" / "LGTR20240102.txt", dtype=str, keep_default_na=False)
    assert list(again["account"]) == ["B"]
    assert sorted(p.name for p in (tmp_path / "out").iterdir() if not p.name.startswith(".")) == names


def test_long_group_goes_on_over_numbered_sheets(spark, tmp_path):
    df = spark.createDataFrame([("d", i) for i in range(5)], "day string, v int").coalesce(1)
    export_workbooks(df, str(tmp_path / "out"), "day", row_limit=3)  # written without an action on the result
    rows = workbook_rows(spark, str(tmp_path / "out")).collect()
    cells = {(r.sheet_name, r.row_no): r.cells[1] for r in rows}
    assert {s for s, _ in cells} == {"Sheet1", "Sheet1 (2)", "Sheet1 (3)"}
    assert sorted(v for v in cells.values() if v != "v") == ["0", "1", "2", "3", "4"]


def test_readers_bind_reordered_and_respelt_headers(spark, tmp_path):
    a, b = tmp_path / "a.csv", tmp_path / "b.csv"
    a.write_text("Trade No.,Qty\n1,10\n")
    b.write_text("Qty,TradeNo\n20,2\n")
    for read in (csv_text, csv_trailing_delimiter):
        rows = read(spark, [str(a), str(b)], header_rule="basic")
        assert sorted(tuple(r) for r in rows.select("TradeNo", "Qty").collect()) == [("1", "10"), ("2", "20")]
    b.write_text("Qty,Trade No.\n20,2\n")
    for read in (csv_nullable, csv_encoded):
        rows = read(spark, [str(a), str(b)])
        assert sorted(tuple(r) for r in rows.select("`Trade No.`", "Qty").collect()) == [("1", "10"), ("2", "20")]


def test_inferred_types_bind_by_name(spark, tmp_path):
    a = _write(tmp_path / "a [1]+b c.csv", 'code,lots,price,total\r\nX1,007,1.5,"1,234.5"\r\nX2,,2,NA\r\n')
    b = _write(tmp_path / "b.csv", "price,code,total,lots\n.5e1,9D,7,-3\n")
    _write(tmp_path / "c.csv", b"")
    got = csv_inferred(spark, str(tmp_path))
    assert dict(got.dtypes) == {"code": "string", "lots": "bigint", "price": "double", "total": "string"}
    found = {(r["code"], r["lots"], r["price"], r["total"]) for r in got.collect()}
    assert found == {("X1", 7, 1.5, "1,234.5"), ("X2", None, 2.0, None), ("9D", -3, 5.0, "7")}
    declared = csv_inferred(spark, [b], T.StructType([T.StructField("lots", T.IntegerType()), T.StructField("code", T.DoubleType())]))
    assert [tuple(r) for r in declared.collect()] == [(-3, None)]
    assert csv_inferred(spark, str(tmp_path / "c.csv")).count() == 0


def test_headers_come_from_one_scan_of_many_split_files(spark, tmp_path):
    for k in range(40):
        names = ["id", "value", "note"][:: 1 if k % 3 else -1]
        cells = {"id": k, "value": k * k, "note": "x" * 50}
        _write(tmp_path / f"{k}.csv", "\n".join([",".join(names), *[",".join(str(cells[n]) for n in names)] * 60]))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1k")  # several splits a file
    try:
        layouts = header_layouts(spark, str(tmp_path))
        assert {h: len(f) for h, f in layouts.items()} == {"id,value,note": 26, "note,value,id": 14}
        rows = csv_text(spark, str(tmp_path)).groupBy("id", "value").count().collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert {(r["id"], r["value"], r["count"]) for r in rows} == {(str(k), str(k * k), 60) for k in range(40)}


def _workbook(rows: int) -> bytes:
    main, rel = "http://schemas.openxmlformats.org/spreadsheetml/2006/main", "http://schemas.openxmlformats.org"
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as z:
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{main}" xmlns:r="{rel}/officeDocument/2006/relationships"><sheets><sheet name="Long" sheetId="1" r:id="r1"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels", f'<Relationships xmlns="{rel}/package/2006/relationships"><Relationship Id="r1" Target="worksheets/sheet1.xml"/></Relationships>')
        with z.open("xl/worksheets/sheet1.xml", "w") as part:
            part.write(f'<worksheet xmlns="{main}"><sheetData>'.encode())
            for k in range(1, rows + 1):
                part.write(f'<row r="{k}"><c r="A{k}"><v>{k}</v></c><c r="C{k}" t="inlineStr"><is><t>cell {k}</t></is></c></row>'.encode())
            part.write(b"</sheetData></worksheet>")
    return out.getvalue()


def test_long_sheets_are_read_in_bounded_memory():
    peaks = []
    for size in (2_000, 60_000):
        content = _workbook(size)
        tracemalloc.start()
        count = sum(1 for k, row in enumerate(read_workbook(content)) if row == (0, "Long", k, [str(k + 1), None, f"cell {k + 1}"]))
        peaks.append(tracemalloc.get_traced_memory()[1])
        tracemalloc.stop()
        assert count == size
    assert peaks[1] < peaks[0] + len(content) + 1_000_000
