"""Mix sources to target weights: Sainte-Lague apportionment of equal-token blocks.

1. Each source's target is its weighted share of all words, at most ``repeats``
   times its own; what that cuts off is shared out again by weight.
2. All blocks of ``block`` words go to the sources by highest quotients
   (target divided by 1, 3, 5, ...), then each source's blocks to its shards in
   the same way.
3. A shard's documents stand in an order drawn by ``seed``, one after the other,
   and its quota is read off from the front, starting over at the end.

A null text has no words; documents without words are never taken.  A null source is a
source of its own, after all others.  The number of shards and their length both
grow with the square root of the source, so neither ranking holds many rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.llm.scratch import scratch_dir, stored
from ledgerlake.sources.tables import table_path

WEIGHTS = (5, 2, 1)


def targets(sources: DataFrame, weights: tuple[int, ...] = WEIGHTS, repeats: int = 3) -> DataFrame:
    """``sources(source, source_size)`` with ``target``: weights repeat over the sources in code point order, null last.

    Sources are filled up from the one that its limit stops first.  The level
    reached is the highest of those found with all earlier ones at their limit.
    """
    ordered = Window.orderBy(F.asc_nulls_last("source"))  # one row for each source
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.pmod(F.row_number().over(ordered) - 1, F.lit(len(weights))) + 1).cast("int"))
    limited = sources.withColumn("weight", weight).withColumn("limit", repeats * F.col("source_size"))
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), F.asc_nulls_last("source"))
    every = Window.partitionBy()
    level = (F.sum("source_size").over(every) - F.sum("limit").over(by_limit.rowsBetween(Window.unboundedPreceding, 0)) + F.col("limit")) / F.sum("weight").over(
        by_limit.rowsBetween(0, Window.unboundedFollowing))
    return limited.withColumn("level", level).withColumn(
        "target", F.least(F.col("limit").cast("double"), F.col("weight") * F.max("level").over(every))).select("source", "source_size", "target")


def apportion(parts: DataFrame, group: list[str], key: str, share: str, seats: str) -> DataFrame:
    """``parts`` with ``quota``: each group's ``seats`` dealt to its parts by highest quotients of ``share``.

    With x = share * seats / (sum of shares), a part's quota differs from x by
    less than the number of parts, so only the quotients in between are ranked.
    """
    every = Window.partitionBy(*group)
    per_seat = F.sum(share).over(every)
    half = F.count("*").over(every) / 2

    def won(seats_then: Column) -> Column:
        return F.when((per_seat > 0) & (seats_then > 0), F.floor(F.col(share) * seats_then / per_seat + 0.5)).otherwise(0)

    bounded = parts.withColumn("sure", won(F.col(seats) - half)).withColumn("most", won(F.col(seats) + half))
    bounded = bounded.withColumn("open", F.col(seats) - F.sum("sure").over(every))
    quotients = bounded.where("most > sure").select("*", F.explode(F.sequence(F.col("sure") + 1, F.col("most"))).alias("seat"))
    best = Window.partitionBy(*group).orderBy(F.desc(F.col(share) / (2 * F.col("seat") - 1)), F.asc_nulls_last(key))
    extra = quotients.withColumn("place", F.row_number().over(best)).where("place <= open").groupBy(*group, key).agg(F.count("*").alias("extra"))
    extra = extra.toDF(*[f"of_{c}" for c in [*group, key]], "extra")
    same = [F.col(c).eqNullSafe(F.col(f"of_{c}")) for c in [*group, key]]
    return bounded.join(extra, same, "left").select(*parts.columns, (F.col("sure") + F.coalesce("extra", F.lit(0))).cast("long").alias("quota"))


def mixed(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, repeats: int = 3, block: int = 100, seed: int = 11) -> DataFrame:
    """``(doc_id, size, source_size, target, taken)`` for ``docs(doc_id, text, source)``; ``taken`` counts repeats."""
    size = F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    folder = scratch_dir(docs.sparkSession, "mixing")
    sized = stored(docs.select("doc_id", "source", size.alias("size")), f"{folder}/sizes")
    sources = targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, repeats)
    dealt = sources.withColumn("all", F.lit(0)).withColumn("seats", F.round(F.sum("target").over(Window.partitionBy()) / block))
    dealt = stored(apportion(dealt, ["all"], "source", "target", "seats").drop("all", "seats").withColumnRenamed("quota", "blocks"), f"{folder}/sources")

    draw = F.xxhash64(F.lit(seed), "doc_id")
    placed = sized.alias("d").join(dealt.alias("s"), F.col("d.source").eqNullSafe(F.col("s.source"))).select("d.*", "source_size", "target", "blocks").withColumn(
        "shard", F.pmod(F.xxhash64(F.lit(seed + 1), "doc_id"), F.ceil(F.sqrt(F.col("source_size") / 100_000)) + 1))
    shards = placed.groupBy("source", "shard").agg(F.sum("size").alias("shard_size"), F.first("blocks").alias("blocks"))
    shards = apportion(shards, ["source"], "shard", "shard_size", "blocks")
    words = F.least(F.col("quota") * block, repeats * F.col("shard_size"))
    shards = shards.select(F.col("source").alias("of"), F.col("shard").alias("at"), "shard_size", words.alias("words"))
    before = Window.partitionBy("source", "shard").orderBy(draw, "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    started = placed.withColumn("start", F.coalesce(F.sum("size").over(before), F.lit(0)))
    rounds = F.when(F.col("shard_size") > 0, F.floor(F.col("words") / F.col("shard_size"))).otherwise(0)
    rest = F.col("words") - rounds * F.col("shard_size") - F.col("start")
    taken = rounds * F.col("size") + F.greatest(F.lit(0), F.least(rest, F.col("size")))
    return started.join(shards, F.col("source").eqNullSafe(F.col("of")) & (F.col("shard") == F.col("at"))).select(
        "doc_id", "size", "source_size", "target", taken.cast("long").alias("taken"))


def source_mix(spark: SparkSession, base: str) -> DataFrame:
    """How many words of each document the mix takes."""
    return mixed(spark.read.parquet(table_path(base, "documents")))


def mixed_documents(docs: DataFrame) -> DataFrame:
    """``docs`` with each row as often as the mix takes it, to the nearest whole document.

    Documents without words are kept once; rows that share an id share their count.
    """
    taken = mixed(docs).groupBy(F.col("doc_id").alias("taken_id")).agg(F.sum("size").alias("size"), F.sum("taken").alias("taken"))
    taken = taken.select("taken_id", F.when(F.col("size") > 0, F.round(F.col("taken") / F.col("size"))).otherwise(1).cast("int").alias("copies")).where("copies > 0")
    own = docs.select(F.struct(*docs.columns).alias("document"), "doc_id")
    return own.join(taken, F.col("doc_id").eqNullSafe(F.col("taken_id"))).select("document", F.explode(F.sequence(F.lit(1), "copies"))).select("document.*")
