"""Reshaping operators: first per key, tagged unions, aliases."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def first_per_key(df: DataFrame, keys, order) -> DataFrame:
    """The first row of each key by the ascending columns ``order``.

    Ties are broken by the remaining columns, so the result does not depend
    on input order.  It is an aggregation (the minimum of a struct led by the
    order columns), not a window: each task keeps one candidate per key
    before the shuffle, so a key holding most of the rows is combined
    map-side instead of landing whole in one task.
    """
    keys, order = list(keys), list(order)
    rest = [c for c in df.columns if c not in keys and c not in order]
    best = df.groupBy(*keys).agg(F.min(F.struct(*order, *rest)).alias("_first"))
    return best.select(*[F.col(c) if c in keys else F.col("_first").getField(c).alias(c) for c in df.columns])


def union_tagged(frames, tag_column: str, tags) -> DataFrame:
    """Union frames by column name, tagging each with its tag; missing columns are null."""
    out = None
    for df, tag in zip(frames, tags):
        tagged = df.withColumn(tag_column, F.lit(tag))
        out = tagged if out is None else out.unionByName(tagged, allowMissingColumns=True)
    return out


def alias_rows(df: DataFrame, column: str, aliases: dict) -> DataFrame:
    """Copy rows whose ``column`` has an alias (e.g. CNY -> CNH); originals stay. One scan."""
    c = F.col(column)
    expr: Column = F.array(c)
    for value, alias in aliases.items():
        expr = F.when(c == value, F.array(F.lit(value), F.lit(alias))).otherwise(expr)
    return df.withColumn(column, F.explode(expr))
