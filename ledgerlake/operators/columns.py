"""Column operators: header cleaning, renames, stamps and file-name columns.

Statement headers arrive as the brokers type them (spaces, dots, '&', '/',
'-', '(USD)').  Cleaning and renaming only touch the schema, so they cost
nothing at run time; a rule that would make two columns collide fails
instead of silently merging them.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Header cleaning rules.  basic: drop white space, '.', '&' and '/'.  dash:
# also drop '-'.  usd: trim outer dots, drop '-' and '(USD)', keep spaces.
HEADER_RULES = ("basic", "dash", "usd")


def clean_header(name: str, rule: str = "basic") -> str:
    """One header cleaned by ``rule``."""
    if rule == "basic":
        return re.sub(r"[\s.&/]", "", name)
    if rule == "dash":
        return re.sub(r"[\s.&/\-]", "", name.strip("."))
    if rule == "usd":
        return name.strip(".").replace("-", "").replace("(USD)", "")
    raise ValueError(f"unknown header rule {rule!r}")


def clean_headers(df: DataFrame, rule: str = "basic") -> DataFrame:
    """Rename every column by ``rule``; fails if two names collide."""
    names = [clean_header(c, rule) for c in df.columns]
    if len(set(names)) != len(names):
        raise ValueError(f"header cleaning '{rule}' makes duplicate names: {names}")
    return df.toDF(*names)


def rename_by_position(df: DataFrame, target_columns) -> DataFrame:
    """Column i takes the i-th target name; surplus source columns keep theirs."""
    target = list(target_columns)
    names = [target[i] if i < len(target) else c for i, c in enumerate(df.columns)]
    return df.toDF(*names)


def decoded_file_name() -> Column:
    """The source file's name, URL-decoded ('%20' back to spaces; a literal '+' kept)."""
    raw = F.col("_metadata.file_name")
    return F.url_decode(F.regexp_replace(raw, r"\+", "%2B"))


def client_from_name(name: Column) -> Column:
    """Client code: the text after the first ' - ' in the name, without a final '.csv'."""
    after = F.regexp_extract(name, r"(?s)^.*? - (.*)$", 1)
    return F.when(name.contains(" - "), F.regexp_replace(after, r"\.csv$", ""))
