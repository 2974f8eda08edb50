"""ledgerlake: brokerage back-office data jobs on Apache Spark.

The package loads broker statements (trades, positions, balances), maintains
the account-to-broker mapping, prepares market data (FX rates, benchmark
rates, security prices) and produces reconciliation, interest and position
reports.  Every job is a DataFrame plan: functions take DataFrames or table
paths and return DataFrames, and the sinks write them to partitioned tables.

Sub-packages:

- ``functions``: column expressions (amount parsing, business dates,
  contract description decoding, rate formatting).
- ``sources``: readers for landed statement files, workbooks, archives,
  mail and the stored tables.
- ``operators``: reusable DataFrame transforms (latest delivery, header
  cleaning, lookups, anti joins, pivots, load summaries).
- ``sinks``: table writers with append, date-replace, scoped-replace and
  insert-only semantics, plus CSV and workbook exports.
- ``plans``: the end-to-end jobs, one function per job.
- ``streaming``: Structured Streaming versions of the file-driven loads.
"""

__all__ = ["functions", "sources", "operators", "sinks", "plans", "streaming"]
