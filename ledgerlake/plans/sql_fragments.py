"""Shared fragments of the reference SQL that states what the reports return.

The reference SQL runs on DuckDB over the same tables and is used by the
test-suite to check the Spark plans.  The fragments spell out the cell
rules once: Unicode white space, amount parsing and business dates.
"""

# One Unicode white-space character (White_Space property), RE2 syntax.
WS_CLASS = r"[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"


def strip_sql(expr: str) -> str:
    return f"regexp_replace({expr}, '^{WS_CLASS}+|{WS_CLASS}+$', '', 'g')"


def amount_sql(expr: str) -> str:
    s = strip_sql(f"replace({expr}, ',', '')")
    return (
        f"CASE WHEN regexp_full_match({s}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') "
        f"THEN TRY_CAST({s} AS DECIMAL(28,8)) END"
    )


def quantity_sql(expr: str) -> str:
    s = strip_sql(f"replace({expr}, ',', '')")
    return f"CASE WHEN regexp_full_match({s}, '[0-9]+') THEN TRY_CAST({s} AS BIGINT) END"


def lots_sql(expr: str) -> str:
    s = strip_sql(expr)
    return f"CASE WHEN regexp_full_match({s}, '[+-]?[0-9]+') THEN TRY_CAST({s} AS BIGINT) END"


def side_sql(expr: str) -> str:
    s = f"upper({strip_sql(expr)})"
    return f"CASE WHEN {s} IN ('B','BUY') THEN 1 WHEN {s} IN ('S','SELL') THEN -1 END"


def first8_sql(expr: str = "file_name") -> str:
    return f"CAST(try_strptime(regexp_extract({expr}, '([0-9]{{8}})', 1), '%Y%m%d') AS DATE)"


def statement_date_sql(feed: str = "feed", file_name: str = "file_name") -> str:
    return (
        f"CASE WHEN {feed} IN ('client_trades','client_positions') "
        f"THEN CAST(try_strptime(regexp_extract({file_name}, '^[^_]*_([0-9]{{8}})', 1), '%d%m%Y') AS DATE) "
        f"WHEN {feed} = 'cash_balances' "
        f"THEN CAST(try_strptime(regexp_extract({file_name}, '_CashBalance_([0-9]{{8}})', 1), '%Y%m%d') AS DATE) "
        f"ELSE {first8_sql(file_name)} END"
    )


def latest_sql(table: str, feeds: tuple) -> str:
    """Rows of the latest delivery per (file_name, line_no) of ``feeds``."""
    feed_list = ", ".join(f"'{f}'" for f in feeds)
    return (
        f"(SELECT l.* FROM {table} l JOIN (SELECT file_name, line_no, max(received_at) AS m FROM {table} "
        f"WHERE feed IN ({feed_list}) GROUP BY 1, 2) x ON l.file_name = x.file_name AND l.line_no = x.line_no "
        f"AND l.received_at = x.m WHERE l.feed IN ({feed_list}))"
    )
