"""Streams over tables stored as folders, with a stop and a restart in between; product matching without limits."""

from __future__ import annotations

import shutil
from ledgerlake.streaming.quotes import stream_security_prices


def test_price_stream_resumes_over_a_folder(spark, data_dir, tmp_path):
    quotes = spark.read.parquet(f"{data_dir}/sf0.001/quotes.parquet")
    parts = quotes.where("field <> 'PX_LAST'"), quotes.where("field = 'PX_LAST' AND day(quote_date) < 15"), quotes.where("field = 'PX_LAST' AND day(quote_date) >= 15")
    base, work = tmp_path / "tables", str(tmp_path / "work")
    (base / "quotes.parquet").mkdir(parents=True)
    for number, part in enumerate(parts):
        part.coalesce(1).write.parquet(str(tmp_path / f"part{number}"))
        for file in (tmp_path / f"part{number}").glob("part-*.parquet"):
            shutil.copy(file, base / "quotes.parquet" / f"{number}.parquet")
        if number:
            found = stream_security_prices(spark, str(base), work)
    whole = stream_security_prices(spark, f"{data_dir}/sf0.001")
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, whole.collect()))
