"""Text cell helpers: null tokens, white space and number parsing.

Statement cells arrive as text.  These helpers turn them into typed values
with JVM-side expressions only, so they stay inside whole-stage code
generation.  A value that does not parse becomes null rather than failing
the job (ANSI casts would throw).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cells that a CSV reader with pandas' default missing-value rules reads as
# missing.  Listed in code-point order.
NULL_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# The Unicode White_Space characters (tab to carriage return, space, next
# line, no-break space, ogham space mark, en quad to hair space, line and
# paragraph separators, narrow no-break space, medium mathematical space,
# ideographic space), in code-point order.
WHITE_SPACE = "".join(
    chr(c) for c in (
        0x09, 0x0A, 0x0B, 0x0C, 0x0D, 0x20, 0x85, 0xA0, 0x1680,
        0x2000, 0x2001, 0x2002, 0x2003, 0x2004, 0x2005, 0x2006, 0x2007, 0x2008, 0x2009, 0x200A,
        0x2028, 0x2029, 0x202F, 0x205F, 0x3000,
    )
)

AMOUNT = "decimal(28,8)"

_DECIMAL_RE = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
_DIGITS_RE = r"^[0-9]+\z"
_SIGNED_INT_RE = r"^[+-]?[0-9]+\z"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def null_tokens_to_null(col: Column | str, tokens=NULL_TOKENS) -> Column:
    """Null for a cell equal to one of ``tokens``, else the cell unchanged."""
    c = _c(col)
    return F.when(~c.isin(list(tokens)), c)


def strip_ws(col: Column | str) -> Column:
    """Remove leading and trailing Unicode white space (a character trim, no regex)."""
    return F.btrim(_c(col), F.lit(WHITE_SPACE))


def _no_commas(col: Column | str) -> Column:
    return strip_ws(F.translate(_c(col), ",", ""))


def parse_amount(col: Column | str, dtype: str = AMOUNT) -> Column:
    """Amount text to a decimal: drop every ',', ignore outer white space.

    A signed decimal number gives its value; anything else ('' or 'NA')
    gives null.
    """
    s = _no_commas(col)
    return F.when(s.rlike(_DECIMAL_RE), s.try_cast(dtype))


def parse_quantity(col: Column | str) -> Column:
    """Unsigned quantity: ASCII digits after dropping ',' and outer white space."""
    s = _no_commas(col)
    return F.when(s.rlike(_DIGITS_RE), s.try_cast("bigint"))


def parse_lots(col: Column | str) -> Column:
    """Signed lot count: trimmed text of an optional sign and ASCII digits."""
    s = strip_ws(col)
    return F.when(s.rlike(_SIGNED_INT_RE), s.try_cast("bigint"))


def parse_number(col: Column | str) -> Column:
    """Vendor numeric value to double; '#N/A ...' and other text give null."""
    s = strip_ws(col)
    return F.when(s.rlike(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"), s.try_cast("double"))


def side_sign(col: Column | str) -> Column:
    """+1 for a buy ('B', 'BUY'), -1 for a sell ('S', 'SELL'), else null.

    The cell is trimmed and compared in any case.
    """
    s = F.upper(strip_ws(col))
    return F.when(s.isin("B", "BUY"), F.lit(1)).when(s.isin("S", "SELL"), F.lit(-1))


def percent_to_fraction(col: Column | str) -> Column:
    """A percentage (e.g. 4.25) as a fraction (0.0425)."""
    return _c(col) / F.lit(100.0)
