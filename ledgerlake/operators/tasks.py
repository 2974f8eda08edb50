"""How many tasks share a step's rows."""

from __future__ import annotations

from pyspark.sql import DataFrame

ROWS_PER_TASK = 250_000


def dealt(df: DataFrame, rows: int, *keys: str) -> DataFrame:
    """``df``, of about ``rows`` rows, dealt by ``keys`` for a window or grouping over them.

    The number of tasks grows with the rows, so the memory in which each one sorts or groups them doesn't.
    Few rows are left as they are: then Spark deals them itself.
    """
    return df.repartition(rows // ROWS_PER_TASK, *keys) if rows > 8 * ROWS_PER_TASK else df
