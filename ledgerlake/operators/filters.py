"""Row filters that several loads share: data rows of report sheets, zero rows, priced products, benchmarks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def keep_data_rows(df: DataFrame, cell: Column, mode: str = "all") -> DataFrame:
    """Drop titles and totals: ``all`` keeps cells of ASCII digits only, ``prefix`` cells starting with one."""
    return df.filter(F.coalesce(cell.rlike(r"^[0-9]+\z" if mode == "all" else r"^[0-9]"), F.lit(False)))


def drop_zero_rows(df: DataFrame, column: str) -> DataFrame:
    """Keep rows whose ``column`` is not 0 (null rows stay)."""
    return df.filter(~F.col(column).eqNullSafe(F.lit(0)))


def filter_products(df: DataFrame, codes, column: str = "product_code") -> DataFrame:
    """Keep rows whose product code is one of ``codes`` (exact case)."""
    return df.filter(F.col(column).isin(list(codes)))


def exclude_benchmark(benchmarks: DataFrame, currency: str = "CNY") -> DataFrame:
    """Distinct benchmark tickers without the one on ``currency``'s first row (smallest row_no)."""
    first = benchmarks.filter(F.col("currency_code") == currency).agg(
        F.min_by("benchmark_ticker", "row_no").alias("benchmark_ticker")
    )
    return benchmarks.select("benchmark_ticker").distinct().join(first, "benchmark_ticker", "left_anti")
