"""Statement streams that keep lines in state: corrections, sliced dates, forgotten slices and replays."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerlake.functions.dates import statement_date
from ledgerlake.operators.deliveries import latest_delivery
from ledgerlake.streaming.feeds import statement_batch_writer, stream_statement_lines

SCHEMA = "feed string, file_name string, line_no long, qty string, received_at timestamp_ntz"
COLUMNS = ("feed", "rec_date", "file_name", "line_no", "qty", "received_at")
DAY, LATER, LAST = (dt.datetime(2024, 3, k, 18) for k in (4, 6, 9))
FIRST = [  # made-up statement lines
    ("us_trades", "A_20240304.csv", 1, "5", DAY), ("us_trades", "A_20240304.csv", 2, "6", DAY), ("us_trades", "A_20240304.csv", 2, "6", DAY),
    ("us_trades", "B_20240304.csv", 1, "7", DAY), ("uk_trades", "C_20240304.csv", 1, "8", DAY), ("us_trades", "undated.csv", 1, None, DAY),
]
SECOND = [
    ("us_trades", "A_20240304.csv", 1, "50", LATER), ("us_trades", "undated.csv", 1, "1", LATER), ("us_trades", "undated.csv", 2, "2", LATER),
    ("uk_trades", "C_20240304.csv", 1, "80", LATER), ("us_trades", "D_20240305.csv", 1, "9", LATER),
]
THIRD = [("us_trades", "A_20240304.csv", 2, "early", dt.datetime(2024, 3, 1)), ("us_trades", "B_20240304.csv", 1, "70", LAST)]


def expected(spark, rows):
    lines = spark.createDataFrame(rows, SCHEMA).withColumn("rec_date", statement_date("feed", "file_name"))
    kept = lines.where("feed = 'uk_trades'").unionByName(latest_delivery(lines.where("feed <> 'uk_trades'")))
    return sorted(map(str, kept.select(*COLUMNS).collect()))


def stored(spark, work):
    return sorted(map(str, spark.read.parquet(f"{work}/final").select(*COLUMNS).collect()))


@pytest.mark.parametrize("options", [{}, {"slices": 3, "keep_days": 30}])
def test_each_batch_completes_its_dates_from_state(spark, tmp_path, options):
    landing, work, landed = tmp_path / "landing", str(tmp_path / "work"), []
    for rows in (FIRST, SECOND, THIRD):
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(str(landing))
        for file in landing.glob("part-*.parquet"):
            file.rename(landing / f"landed-{len(landed)}.parquet") if not file.name.startswith("landed") else None
        landed += rows
        stream_statement_lines(spark, str(landing), "*.parquet", work, ("uk_trades",), COLUMNS, spark.createDataFrame([], SCHEMA).schema, **options)
        assert stored(spark, work) == expected(spark, landed)
        for file in landing.glob("landed-*.parquet"):  # read once: the next run does without it
            file.write_bytes(b"")


def test_forgotten_slices_are_merged_and_replays_change_nothing(spark, tmp_path):
    work, landed = str(tmp_path / "work"), []
    write = statement_batch_writer(work, ("uk_trades",))
    for epoch, rows in enumerate((FIRST, SECOND, THIRD)):
        landed += rows
        lines = spark.createDataFrame(rows, SCHEMA)
        batch = lines.where("feed = 'uk_trades'").unionByName(latest_delivery(lines.where("feed <> 'uk_trades'")))
        batch = batch.withColumn("slice", F.lit("x/y/0")).withColumn("remembered", F.lit(False))
        for _ in range(2):  # the second time as after a crash
            write(batch, epoch)
            assert stored(spark, work) == expected(spark, landed)
