"""Shared fixtures: one local Spark session and the test-data folders.

``TEST_DATA_DIR`` names the folder that holds the sf0.001, sf0.01 and sf0.1
table sets (and the small ``odd`` set with nulls and repeated keys).
"""

from __future__ import annotations

import decimal
import math
import os

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = (
    "trade_lines", "position_lines", "balance_lines", "sheet_rows", "mail_messages", "fills", "broker_routes",
    "products", "securities", "quotes", "rate_benchmarks", "client_balances",
)


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[4]")
        .appName("ledgerlake-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def duck(base: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    return v


def normalised(rows):
    keyed = [tuple(_norm(x) for x in r) for r in rows]
    return sorted(keyed, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_matches_sql(df, sql: str, base: str):
    """The DataFrame has the SQL's columns and the same multiset of rows."""
    res = duck(base).execute(sql)
    cols = [d[0] for d in res.description]
    expected = normalised(res.fetchall())
    got = normalised([tuple(r) for r in df.collect()])
    assert df.columns == cols
    assert len(got) == len(expected)
    assert got == expected
