"""Results stay exact when one account and contract carry a third of all lines.

The tables are rebuilt with a hot key, and adaptive execution is made to
split skewed partitions at tiny sizes, so the skew-handling paths run.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conftest import TABLES, assert_matches_sql
from ledgerlake.plans import quality, trading

HOT_ACCOUNT = "00000001"
HOT_CONTRACT = "Mar 24 CME Corn"


@pytest.fixture(scope="module")
def skewed_base(spark, data_dir, tmp_path_factory):
    src = f"{data_dir}/sf0.001"
    out = tmp_path_factory.mktemp("skewed")
    for t in TABLES:
        df = spark.read.parquet(f"{src}/{t}.parquet")
        if t == "trade_lines":
            hot = F.abs(F.hash("file_name", "line_no")) % 3 == 0
            df = df.withColumn("account_no", F.when(hot, F.lit(HOT_ACCOUNT)).otherwise(F.col("account_no")))
            df = df.withColumn("contract", F.when(hot, F.lit(HOT_CONTRACT)).otherwise(F.col("contract")))
        if t == "position_lines":
            hot = F.abs(F.hash("file_name", "line_no")) % 3 == 0
            df = df.withColumn("client_code", F.when(hot, F.lit(HOT_ACCOUNT)).otherwise(F.col("client_code")))
        df.write.parquet(str(out / f"{t}.parquet"))
    return str(out)


@pytest.fixture
def forced_skew(spark):
    keys = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    old = {k: spark.conf.get(k, None) for k in keys}
    for k, v in keys.items():
        spark.conf.set(k, v)
    yield
    for k, v in old.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


@pytest.mark.parametrize("fn,sql", [
    (trading.fifo_realised_pnl, trading.FIFO_REALISED_PNL_SQL),
    (trading.trade_price_outliers, trading.TRADE_PRICE_OUTLIERS_SQL),
    (trading.monthly_account_activity, trading.MONTHLY_ACCOUNT_ACTIVITY_SQL),
    (quality.load_summary, quality.LOAD_SUMMARY_SQL),
])
def test_exact_under_skew(spark, skewed_base, forced_skew, fn, sql):
    assert_matches_sql(fn(spark, skewed_base), sql, skewed_base)
