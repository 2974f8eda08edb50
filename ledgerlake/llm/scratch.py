"""Intermediate tables and connected components, kept in the folder that all executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.streaming.common import checkpoint_root


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A new folder name for one run, under the session's shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, folder: str) -> DataFrame:
    """Write ``df`` as Parquet and read it back: later steps neither repeat its work nor lose it with an executor."""
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def _settled(edges: DataFrame) -> bool:
    """Whether every node of ``edges(u, v)`` leads to one node, which leads nowhere else."""
    ends = edges.select(F.explode(F.array(F.struct(F.col("u").alias("node"), "v"), F.struct(F.col("v").alias("node"), "v"))).alias("e"))
    return ends.groupBy("e.node").agg(F.min("e.v").alias("low"), F.max("e.v").alias("high")).where("low < high").count() == 0


def connected_components(links: DataFrame, folder: str) -> DataFrame:
    """``(node, component)`` for every node in ``links(a, b)``: the smallest node that it reaches.

    Alternates two steps until every node is linked to its component alone: each
    node's larger neighbours link to its smallest neighbour, then its smaller ones
    do.  Every step is a grouped minimum and a join, so a node with many links is
    never gathered in one place, and the number of links never grows.
    """
    edges = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u <> v").distinct()
    edges, step = stored(edges, f"{folder}/0"), 0
    while not _settled(edges):
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        larger = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = larger.groupBy("u").agg(F.min("v").alias("m"))
        smaller = larger.join(least, "u").select(F.explode(F.array(
            F.struct(F.col("v").alias("u"), F.col("m").alias("v")),
            F.struct("u", F.col("m").alias("v")))).alias("e")).select("e.*").where("u <> v").distinct()
        step += 1
        edges = stored(smaller, f"{folder}/{step}")
    nodes = edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return nodes.union(edges.select("v", "v").distinct())
