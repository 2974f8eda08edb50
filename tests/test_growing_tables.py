"""Jobs whose shuffles, broadcasts and sorts must not outgrow their tables."""

from __future__ import annotations

import datetime as dt
import re

from conftest import normalised
from ledgerlake.operators.deliveries import latest_delivery
from ledgerlake.plans import quality, risk


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_value_at_risk_in_blocks(spark, data_dir):
    base = f"{data_dir}/sf0.01"
    blocks = risk.account_value_at_risk(spark, base, block_lines=500)
    assert "Generate" not in _plan(blocks)  # no row for each position and scenario
    assert normalised(map(tuple, blocks.collect())) == normalised(map(tuple, risk.account_value_at_risk(spark, base).collect()))


def test_changed_cells_of_redelivered_lines(spark, tmp_path):
    rows = [("f", 1, 1, "x", None), ("f", 1, 2, None, "x"), ("f", 2, 1, "x", ""), ("f", 2, 2, "x", None), ("f", 3, 1, "x", "y"), ("f", 3, 2, "x", "y"), ("g", 1, 1, "x", "y"), ("g", 1, 1, "x", "y")]
    lines = spark.createDataFrame(rows, "file_name string, line_no int, received_at int, a string, b string")
    for table in quality.STATEMENT_TABLES:
        lines.write.parquet(f"{tmp_path}/{table}.parquet")
    got = quality.redelivered_files(spark, str(tmp_path))
    assert "Expand" not in _plan(got)  # each line is shuffled once
    assert sorted(map(tuple, got.collect())) == sorted((t, "f", 3, 2, 2, 1, 2) for t in quality.STATEMENT_TABLES)


def test_tasks_grow_with_the_rows(spark):
    lines = spark.createDataFrame([("f", 1, 1), ("f", 1, 2), ("f", 2, 1)], "file_name string, line_no int, received_at int")
    got = latest_delivery(lines, rows=10_000_000)
    assert got.rdd.getNumPartitions() == 40
    assert sorted(map(tuple, got.collect())) == [("f", 1, 2), ("f", 2, 1)]
