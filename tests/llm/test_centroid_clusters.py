"""Clusters against plain Lloyd rounds in whole numbers, with ties, copies and unusable vectors."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest

from ledgerlake.llm.centroid_clusters import assigned, clustered_embeddings, loosening

SCHEMA = "vec_id long, embedding array<double>, cluster string"


def lloyd(rows, clusters, rounds):
    kept = [(i, np.floor(np.array(v) * 256).astype(np.int64)) for i, v in rows]
    first = sorted(kept, key=lambda r: (hashlib.sha256(f"2:{r[0]}".encode()).hexdigest(), r[1].tolist()))[:clusters]
    centroids, vectors = np.array([v for _, v in first]), np.array([v for _, v in kept])
    for step in range(rounds + 1):
        away = ((vectors[:, None] - centroids[None]) ** 2).sum(axis=2)
        best = away.argmin(axis=1)
        if step < rounds:
            centroids = np.array([[sum(c) // len(c) for c in vectors[best == k].T.tolist()] if (best == k).any() else centroids[k] for k in range(len(centroids))])
    return sorted(zip([i for i, _ in kept], best.tolist(), away.min(axis=1).tolist())), centroids


@pytest.mark.parametrize("spread, dims, size", [(0.1, 6, 1), (1.0, 3, 1), (0.05, 4, 100_000)])
def test_clusters_against_lloyd(spark, spread, dims, size):
    draw = np.random.default_rng(4)
    centres = draw.normal(size=(12, dims)) * size
    points = np.repeat(centres, 60, axis=0) + draw.normal(scale=spread * size, size=(720, dims))
    points = np.concatenate((points, points[:20], np.round(points[:50]), np.zeros((5, dims))))
    rows = [*enumerate(points.tolist()), (3, points[3].tolist()), (3, points[4].tolist())]
    odd = [None, [], [1.0] * (dims + 1), [None, *[1.0] * (dims - 1)], [float("nan")] * dims, [float("inf")] * dims, [1e300] * dims]
    table = spark.createDataFrame([(i, v, "x") for i, v in [*rows, *((5000 + k, v) for k, v in enumerate(odd))]], SCHEMA).repartition(4)
    got, centroids = assigned(table, clusters=15, rounds=5, dims=dims)
    truth, means = lloyd(rows, 15, 5)
    assert sorted((r["vec_id"], r["cluster"], r["distance"]) for r in got.collect()) == truth
    assert (centroids == means).all()
    if spread < 0.5:  # separate groups: their vectors need no comparison with other centroids
        assert got.where("scanned").count() < len(rows) / 2


def test_few_or_no_vectors(spark):
    assert assigned(spark.createDataFrame([], SCHEMA))[0].count() == 0
    one, _ = assigned(spark.createDataFrame([(None, [1.0, 2.0], "x")] * 3, SCHEMA), dims=2)
    assert [(r["vec_id"], r["cluster"], r["distance"]) for r in one.collect()] == [(None, 0, 0)] * 3


def test_bounds_are_loosened_enough_and_less_than_by_drift():
    draw, less = np.random.default_rng(9), 0
    for _ in range(300):
        old = draw.normal(size=(5, 3))
        new, radius = old + draw.normal(scale=0.3, size=(5, 3)), np.abs(draw.normal(size=5))
        loosened = loosening(old, new, radius)
        for k in range(5):
            ball = draw.normal(size=(200, 3))
            ball = old[k] + ball / np.linalg.norm(ball, axis=1, keepdims=True) * radius[k] * draw.uniform(size=(200, 1)) ** 0.3
            nearer = [np.linalg.norm(ball - old[j], axis=1) - np.linalg.norm(ball - new[j], axis=1) for j in range(5) if j != k]
            assert np.max(nearer) <= loosened[k] + 1e-9
            less += loosened[k] < max(np.linalg.norm(new[j] - old[j]) for j in range(5) if j != k) - 1e-9
    assert less > 700


def test_inertia_and_digests_of_stored_vectors(spark, tmp_path):
    draw = np.random.default_rng(5)
    rows = [*enumerate(draw.normal(size=(90, 64)).tolist())]
    spark.createDataFrame([(i, v, "x") for i, v in rows], SCHEMA).write.parquet(str(tmp_path / "embeddings.parquet"))
    truth, means = lloyd(rows, 40, 5)
    sums = {k: sum(d for _, c, d in truth if c == k) for k in range(40)}
    digest = [hashlib.sha256(",".join(map(str, m)).encode()).hexdigest() for m in means.tolist()]
    got = sorted(tuple(r) for r in clustered_embeddings(spark, str(tmp_path)).collect())
    assert got == [(i, c, d, sums[c], sum(sums.values()), digest[c]) for i, c, d in truth]
