"""Statement delivery rules: latest delivery per line and business dating.

Brokers re-send a file under the same name when they correct it.  A
date-replace load keeps, for every (file_name, line_no), only the rows of
the latest delivery; exact copies of such a row all stay.  An append load
keeps every delivered row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.operators.tasks import dealt

LINE_KEY = ("file_name", "line_no")


def latest_delivery(lines: DataFrame, key=LINE_KEY, stamp: str = "received_at", rows: int = 0) -> DataFrame:
    """Rows carrying the greatest ``stamp`` of their ``key``; copies all stay.

    One window over the key: a single read and a single shuffle.  The key holds
    the line number, so no key has many rows.  ``rows``: about how many there are
    (see ``dealt``).
    """
    newest = F.max(stamp).over(Window.partitionBy(*key))
    return dealt(lines, rows, *key).withColumn("_newest", newest).filter(F.col(stamp) == F.col("_newest")).drop("_newest")
