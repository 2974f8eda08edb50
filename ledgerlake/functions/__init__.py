"""Column expressions shared by the jobs."""
from ledgerlake.functions.dates import (
    date_after_first_underscore,
    date_after_token,
    date_before_suffix,
    first_date_run,
    is_month_close,
    month_start,
    shift_business_days,
    statement_date,
)
from ledgerlake.functions.fx import format_rate, usd_pair
from ledgerlake.functions.text import (
    NULL_TOKENS,
    null_tokens_to_null,
    parse_amount,
    parse_lots,
    parse_number,
    parse_quantity,
    side_sign,
    strip_ws,
)

__all__ = [
    "NULL_TOKENS",
    "date_after_first_underscore",
    "date_after_token",
    "date_before_suffix",
    "first_date_run",
    "format_rate",
    "is_month_close",
    "month_start",
    "null_tokens_to_null",
    "parse_amount",
    "parse_lots",
    "parse_number",
    "parse_quantity",
    "shift_business_days",
    "side_sign",
    "statement_date",
    "strip_ws",
    "usd_pair",
]
