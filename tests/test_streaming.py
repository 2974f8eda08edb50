"""Streaming loads: files landing over several micro-batches and a restart give the batch result."""

from __future__ import annotations

import shutil

from pyspark.sql import functions as F

from ledgerlake.functions.dates import statement_date
from ledgerlake.operators.deliveries import latest_delivery
from ledgerlake.sources.tables import read_table
from ledgerlake.streaming.feeds import TRADE_STREAM_COLUMNS, stream_statement_lines


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_trade_stream_restart_equals_batch(spark, data_dir, tmp_path):
    base = f"{data_dir}/sf0.001"
    lines = read_table(spark, base, "trade_lines")
    # Land the lines as files in arrival order: first half, then a restart with the rest.
    days = sorted(r[0] for r in lines.select(F.to_date("received_at")).distinct().collect())
    cut = days[len(days) // 2]
    landing = tmp_path / "landing"
    landing.mkdir()

    def land(df, name):
        df.repartition(3).write.parquet(str(tmp_path / name))
        for i, f in enumerate(sorted((tmp_path / name).glob("*.parquet"))):
            shutil.copy(f, landing / f"{name}-{i}.parquet")

    land(lines.filter(F.to_date("received_at") < F.lit(cut)), "first")
    work = str(tmp_path / "work")
    schema = lines.schema
    stream_statement_lines(spark, str(landing), "*.parquet", work, ("uk_trades",), TRADE_STREAM_COLUMNS,
                           schema, max_files_per_trigger=1)
    # More files land; the restarted stream resumes from its checkpoint with them only.
    land(lines.filter(F.to_date("received_at") >= F.lit(cut)), "rest")
    stream_statement_lines(spark, str(landing), "*.parquet", work, ("uk_trades",), TRADE_STREAM_COLUMNS,
                           schema, max_files_per_trigger=2)
    got = spark.read.parquet(f"{work}/final").select(*TRADE_STREAM_COLUMNS)
    dated = lines.withColumn("rec_date", statement_date("feed", "file_name"))
    expected = dated.filter(F.col("feed") == "uk_trades").unionByName(
        latest_delivery(dated.filter(F.col("feed") != "uk_trades"))
    ).select(*TRADE_STREAM_COLUMNS)
    assert _same(got, expected)
