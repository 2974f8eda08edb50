"""Centroid clustering: exact Lloyd rounds that compare most vectors with their own centroid only.

Vectors are scaled to integers, so sums, centroids and distances are exact.  Each vector
keeps its cluster and a lower bound of its distance to every other centroid.  When
centroids move, the bound has to be loosened.  The full drift would always do, but seen
from a centroid's old place all vectors of a cluster lie in a cone around the cluster's
own centroid; in the plane of this axis and the drift, the distance shrinks by no more
than the drift times the cosine of the smallest angle between drift and cone.  A vector
nearer to its centroid than its bound stays; the others are compared with all centroids.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.llm.scratch import scratch_dir, stored
from ledgerlake.sources.tables import table_path

LARGEST = 1 << 27  # of a scaled component: squared distances of 64 such components fit 64 bits


def loosening(old: np.ndarray, new: np.ndarray, radius: np.ndarray) -> np.ndarray:
    """For each cluster, how much nearer any other centroid can have come to a vector within ``radius`` of ``old``.

    Negative where all others moved away.
    """
    drift, axis = new - old, old[:, None] - old[None]  # axis[i, j]: from centroid j to cluster i
    length, away = np.linalg.norm(drift, axis=1), np.linalg.norm(axis, axis=2)
    with np.errstate(divide="ignore", invalid="ignore"):
        angle = np.arccos(np.clip(np.einsum("ijd,jd->ij", axis, drift) / (away * length), -1, 1))
        cone = np.arcsin(np.minimum(1, radius[:, None] / away))
        nearer = np.where((away > radius[:, None]) & (length > 0), length * np.cos(np.maximum(0, angle - cone)), length)
    np.fill_diagonal(nearer, -np.inf)
    return nearer.max(axis=1)


def nearest(centroids: np.ndarray, loosened: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Assign batches of ``(vec_id, vector, cluster, distance, bound, scanned)`` to ``centroids``, after loosening their bounds."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            vectors = batch["vector"].flatten().to_numpy().reshape(len(batch), -1)
            small = max(np.abs(vectors).max(), np.abs(centroids).max()) < 1 << 22
            kind = np.float64 if small else np.int64  # doubles hold all sums of small components exactly
            vectors, means = vectors.astype(kind), centroids.astype(kind)
            cluster = batch["cluster"].to_numpy().copy()
            own = ((vectors - means[cluster]) ** 2).sum(axis=1)
            bound = batch["bound"].to_numpy() - loosened[cluster]
            unsure = np.flatnonzero(np.sqrt(own) * (1 + 1e-9) + 1e-6 >= bound)
            if len(unsure):
                some = vectors[unsure]
                every = (some**2).sum(axis=1)[:, None] - 2 * (some @ means.T) + (means**2).sum(axis=1)
                row, best = np.arange(len(unsure)), every.argmin(axis=1)  # the first of equals
                cluster[unsure], own[unsure] = best, every[row, best]
                others = every.astype(np.float64)
                others[row, best] = np.inf
                bound[unsure] = np.sqrt(others.min(axis=1))
            scanned = np.zeros(len(batch), dtype=bool)
            scanned[unsure] = True
            yield pa.record_batch([batch["vec_id"], batch["vector"], pa.array(cluster), pa.array(own.astype(np.int64)), pa.array(bound), pa.array(scanned)], schema=batch.schema)

    return run


def assigned(vectors: DataFrame, clusters: int = 40, rounds: int = 5, dims: int = 64, scale: int = 256, seed: int = 2) -> tuple[DataFrame, np.ndarray]:
    """``(vec_id, vector, cluster, distance, bound, scanned)`` for each usable vector, and the final centroids.

    Usable are vectors of ``dims`` components that are all finite and, once scaled, below
    2^27; others, nulls included, are left out.  The ``clusters`` vectors whose ids hash
    lowest with ``seed`` are the first centroids (fewer if there are fewer); repeated rows may give
    equal centroids, of which the first gets the vectors.  Empty clusters keep their centroid.
    ``scanned`` tells which vectors the last round compared with all centroids.
    """
    folder = scratch_dir(vectors.sparkSession, "centroid-clusters")
    usable = F.expr(f"size(embedding) = {dims} AND forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(floor(x * {scale}D)) < {LARGEST})")
    rows = vectors.select("vec_id", "embedding").where(usable).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.expr(f"transform(embedding, x -> cast(floor(x * {scale}D) AS int))").alias("vector"),
        F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance"), F.lit(float("-inf")).alias("bound"), F.lit(True).alias("scanned"))
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    centroids = np.array([r["vector"] for r in rows.select("vector", drawn.alias("drawn")).orderBy("drawn", "vector").limit(clusters).collect()], dtype=np.int64)
    if not len(centroids):
        return rows, centroids.reshape(0, dims)
    loosened = np.zeros(len(centroids))
    for step in range(rounds + 1):
        rows = stored(rows.mapInArrow(nearest(centroids, loosened), rows.schema), f"{folder}/{step}")
        if step < rounds:
            sums = rows.groupBy("cluster").agg(F.count("*").alias("n"), F.max("distance").alias("far"), *[F.sum(F.col("vector")[k]).alias(f"s{k}") for k in range(dims)])
            moved, radius = centroids.copy(), np.zeros(len(centroids))
            for r in sums.collect():  # a row for each centroid at most
                moved[r["cluster"]] = [r[f"s{k}"] // r["n"] for k in range(dims)]
                radius[r["cluster"]] = np.sqrt(r["far"]) * (1 + 1e-9)
            centroids, loosened = moved, loosening(centroids.astype(float), moved.astype(float), radius)
    return rows, centroids


def clustered_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """Every usable embedding's cluster and distance, with the inertia of its cluster and of all."""
    rows, centroids = assigned(spark.read.parquet(table_path(base, "embeddings")))
    texts = spark.createDataFrame([(k, ",".join(map(str, c.tolist()))) for k, c in enumerate(centroids)], "cluster int, components string")
    sums = rows.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    total = F.sum("cluster_inertia").over(Window.partitionBy())  # over a row for each cluster
    known = texts.join(sums, "cluster").select("cluster", "cluster_inertia", total.alias("inertia"), F.sha2("components", 256).alias("centroid_sha256"))
    return rows.join(F.broadcast(known), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")  # a row for each centroid
