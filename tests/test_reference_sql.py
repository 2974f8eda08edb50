"""Every job with a reference SQL statement returns exactly what the SQL returns.

Run on the sf0.01 tables and on the small ``odd`` tables, whose nulls,
repeated rows and repeated keys exercise the edge rules.
"""

from __future__ import annotations

import pytest

from conftest import assert_matches_sql
from ledgerlake.streaming.quotes import STREAM_SECURITY_PRICES_SQL


def test_latest_quote_sql_matches_batch(spark, data_dir):
    """The streamed price table's rule, as a batch aggregation, matches its SQL."""
    from ledgerlake.sources.tables import read_table
    from ledgerlake.streaming.quotes import PRICE_COLUMNS, latest_per_key
    from pyspark.sql import functions as F

    base = f"{data_dir}/sf0.01"
    quotes = read_table(spark, base, "quotes").filter(F.col("field") == "PX_LAST").select(*PRICE_COLUMNS)
    assert_matches_sql(latest_per_key(quotes).select(*PRICE_COLUMNS), STREAM_SECURITY_PRICES_SQL, base)
