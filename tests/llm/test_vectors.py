"""Embedding duplicates against brute force: copies, clusters, unusable and scaled vectors."""

from __future__ import annotations

import numpy as np

from ledgerlake.llm.near_vectors import forest, near_vectors, pairs


def test_links_and_components(spark):
    draw = np.random.default_rng(3)
    centres = draw.normal(size=(40, 16))
    points = np.concatenate((centres, np.repeat(centres[:5], 30, axis=0) + draw.normal(scale=0.15, size=(150, 16)), centres[:3] * 2, centres[:4]))
    odd = [None, [], [0.0] * 16, [float("nan"), *[1.0] * 15], [None, *[1.0] * 15], [float("inf"), *[1.0] * 15], [1.0, 2.0]]
    rows = [(k, v) for k, v in enumerate([*points.tolist(), *odd])]
    got = {r["vec_id"]: r for r in near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), shard_rows=60).collect()}
    unit = points / np.linalg.norm(points, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.9
    np.fill_diagonal(linked, False)
    least = forest(*np.nonzero(linked), len(points))
    assert [got[k]["n_links"] for k in range(len(points))] == linked.sum(axis=1).tolist()
    assert [got[k]["component_id"] for k in range(len(points))] == least.tolist()
    assert all(got[k]["n_links"] == 0 and got[k]["kept"] for k in range(len(points), len(rows)))
    assert near_vectors(spark.createDataFrame([], "vec_id long, embedding array<double>")).count() == 0


def test_shared_and_null_ids(spark):
    rows = [(None, [1.0, 0.0]), (4, [1.0, 0.1]), (4, [0.0, 1.0]), (None, [0.0, -1.0]), (7, [0.1, 1.0])]
    got = near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, [(None, 1, 4, True), (4, 1, 4, True), (4, 1, 4, True), (None, 0, None, True), (7, 1, 4, False)]))


def test_pairs_of_shards_are_not_shuffled(spark):
    graphs = spark.range(5).selectExpr("2L AS dims", "id AS shard", *[f"CAST(repeat('x', {n}) AS BINARY) AS {c}" for c, n in (("ids", 8 * 5000), ("copies", 8 * 5000), ("vectors", 16 * 5000), ("widths", 8), ("layers", 8))])
    got = pairs(graphs, 5)
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan[: plan.index("CartesianProduct")]
    sizes = got.selectExpr("of_shard", "shard", "block", "length(of_ids) DIV 8 AS ids", "length(of_vectors) DIV 16 AS vectors").collect()
    assert sorted(map(tuple, sizes)) == [(a, b, k, n, n) for a in range(5) for b in range(a, 5) for k, n in ((0, 4096), (1, 904))]
