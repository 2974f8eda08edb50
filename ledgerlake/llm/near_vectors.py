"""Near-duplicate embeddings: a small-world graph for each shard, every vector searched in every shard.

Equal vectors are one class.  Classes are dealt to shards, and each shard builds its
graph.  Each shard's vectors are then searched, block by block, in its own and all
later shards.  For every block some vectors are also compared with the whole shard;
while the search finds less than ``recall`` of their links, its beam is widened.
Links are confirmed by cosine in double precision and leave the task as counts and a
spanning forest, never as all pairs of a group.

Vectors that are null, zero or hold null or non-finite components link with nothing,
nor do vectors of different length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.scratch import connected_components, scratch_dir, stored
from ledgerlake.llm.small_world import SmallWorld
from ledgerlake.sources.tables import table_path

BLOCK = 4096
_SHARD = "dims long, shard long, ids binary, copies binary, vectors binary, widths binary, layers binary"


def unit(vectors: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1, in double precision; scaled by the largest component first, so squares stay finite."""
    vectors = vectors.astype(np.float64)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _build(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
    table = table.sort_by("draw")
    vectors = table["vector"].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(table.num_rows, -1)
    layers = SmallWorld.built(unit(vectors).astype(np.float32)).layers
    row = [key[0].as_py(), key[1].as_py(), table["id"].to_numpy().tobytes(), table["copies"].to_numpy().tobytes(), vectors.astype(np.float64).tobytes(),
           np.array([x.shape for x in layers]).tobytes(), b"".join(x.tobytes() for x in layers)]
    kinds = (pa.int64(), pa.int64(), *[pa.binary()] * 5)
    return pa.Table.from_arrays([pa.array([v], t) for v, t in zip(row, kinds)], names=["dims", "shard", "ids", "copies", "vectors", "widths", "layers"])


def _graph(vectors: np.ndarray, widths: bytes, layers: bytes) -> SmallWorld:
    out, flat = [], np.frombuffer(layers, np.int32)
    for rows, columns in np.frombuffer(widths, np.int64).reshape(-1, 2).tolist():
        out.append(flat[: rows * columns].reshape(rows, columns))
        flat = flat[rows * columns :]
    return SmallWorld(vectors, out)


def forest(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """For each of ``n`` nodes the smallest node that the links between ``a`` and ``b`` join it with."""
    least = np.arange(n)
    while True:
        new = least.copy()
        np.minimum.at(new, a, least[b])
        np.minimum.at(new, b, least[a])
        new = new[new]
        if (new == least).all():
            return least
        least = new


def _search(cosine: float, recall: float, audited: int, width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for r in batch.to_pylist():
                ids, copies, of_ids, of_copies = (np.frombuffer(r[k], np.int64) for k in ("ids", "copies", "of_ids", "of_copies"))
                exact, of_exact = (unit(np.frombuffer(r[k], np.float64).reshape(-1, r["dims"])) for k in ("vectors", "of_vectors"))
                graph = _graph(exact.astype(np.float32), r["widths"], r["layers"])
                first, mine = r["block"] * BLOCK, of_exact
                same, sample, beam = r["shard"] == r["of_shard"], np.arange(0, len(mine), max(1, len(mine) // audited)), width
                truth = mine[sample] @ exact.T >= cosine
                while True:
                    x, y = graph.within(mine.astype(np.float32), cosine - 1e-5, beam)
                    sure = np.concatenate([np.einsum("ad,ad->a", mine[x[k : k + 100_000]], exact[y[k : k + 100_000]]) >= cosine for k in range(0, len(x), 100_000)] or [x > 0])
                    x, y = x[sure], y[sure]
                    found = np.bincount(x, minlength=len(mine))[sample].sum()
                    if found >= recall * truth.sum() or beam >= len(exact):
                        break
                    beam *= 2
                if same:  # each ordered pair is found by its own search
                    x, y = x[x + first != y], y[x + first != y]
                    nodes, counts = ids, np.bincount(x + first, weights=copies[y], minlength=len(ids))
                    least = forest(x + first, y, len(ids))
                else:
                    nodes = np.concatenate((of_ids, ids))
                    counts = np.bincount(x, weights=copies[y], minlength=len(nodes)) + np.bincount(y + len(of_ids), weights=of_copies[x], minlength=len(nodes))
                    least = forest(x, y + len(of_ids), len(nodes))
                linked = np.flatnonzero((counts > 0) | (least != np.arange(len(nodes))))
                yield pa.record_batch([pa.array(nodes[linked]), pa.array(nodes[least[linked]]), pa.array(counts[linked].astype(np.int64))], names=["a", "b", "n"])

    return run


def pairs(graphs: DataFrame, shards: int) -> DataFrame:
    """Each block of a shard's vectors beside the graph of its own and each later shard.

    Tasks read the blocks and graphs that they pair, which are written once: pairs are never shuffled, so
    disk use grows with the vectors and not with their square.
    """
    def block_of(column: str, size: str) -> Column:
        return F.expr(f"substring({column}, CAST(block * {BLOCK} * {size} + 1 AS INT), CAST({BLOCK} * {size} AS INT))").alias(f"of_{column}")

    blocks = graphs.select("*", F.explode(F.expr(f"sequence(0L, (octet_length(ids) DIV 8 - 1) DIV {BLOCK})")).alias("block")).select(
        F.col("dims").alias("of_dims"), F.col("shard").alias("of_shard"), "block", block_of("ids", "8"), block_of("copies", "8"), block_of("vectors", "8 * dims"))
    blocks = blocks.repartitionByRange(max(64, shards), "of_shard", "block")
    there = graphs.repartitionByRange(shards, "shard").hint("shuffle_replicate_nl")
    return blocks.join(there, F.expr("of_dims = dims AND of_shard <= shard"))


def near_vectors(vectors: DataFrame, cosine: float = 0.9, shard_rows: int = 16_000, recall: float = 0.99, audited: int = 64, width: int = 32) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` for ``vectors(vec_id, embedding)``.

    Rows with one id are treated as separate vectors; a null id links, but names no component.
    """
    folder = scratch_dir(vectors.sparkSession, "near-vectors")
    usable = F.expr("coalesce(exists(embedding, x -> x <> 0) AND forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('infinity')), false)")
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.when(usable, F.col("embedding").cast("array<double>")).alias("vector"))
    classes = rows.where("vector IS NOT NULL").groupBy("vector").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"))
    classes = stored(classes.withColumn("id", F.monotonically_increasing_id()), f"{folder}/classes")
    shards = 1 + classes.count() // shard_rows
    dealt = classes.select("id", "copies", "vector", F.xxhash64("id").alias("draw"), F.size("vector").cast("long").alias("dims"))
    dealt = dealt.withColumn("shard", F.pmod("draw", F.lit(shards)))
    graphs = stored(dealt.groupBy("dims", "shard").applyInArrow(_build, _SHARD), f"{folder}/graphs")

    links = stored(pairs(graphs, shards).mapInArrow(_search(cosine, recall, audited, width), "a long, b long, n long"), f"{folder}/links")

    components = connected_components(links, f"{folder}/components")
    linked = links.groupBy(F.col("a").alias("id")).agg(F.sum("n").alias("n"))
    known = classes.join(linked, "id", "left").join(components.withColumnRenamed("node", "id"), "id", "left").select(
        "vector", "vec_id", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component"))
    names = known.groupBy("component").agg(F.min("vec_id").alias("component_id"))
    known = known.join(names, "component").select("vector", "n_links", "component_id")
    return rows.join(known, "vector", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id")
    ).withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))


def near_duplicate_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """Groups of embeddings with a cosine of 0.9 or more."""
    return near_vectors(spark.read.parquet(table_path(base, "embeddings")))
