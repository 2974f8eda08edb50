"""Reshaping operators against brute-force versions on small made-up rows."""

from __future__ import annotations

import random

import pytest
from ledgerlake.operators.reshape import alias_rows, first_per_key, union_tagged


def test_first_per_key_matches_brute_force(spark):
    # Made-up rows: key "hot" holds most of them, with a tie on the order columns and null fields.
    rows = [("hot", i % 7, 100 - i, f"p{i}") for i in range(300)]
    rows += [("hot", 0, 50, "a"), ("hot", 0, 50, "b"), ("cold", None, 1, "n"), ("cold", 2, None, "m"),
             (None, 1, 1, "null-key"), (None, 1, 0, "null-key-first")]
    df = spark.createDataFrame(rows, "k string, a int, b int, payload string").repartition(5)
    got = {r.k: tuple(r) for r in first_per_key(df, ["k"], ["a", "b"]).collect()}

    def key(r):
        # Ascending with nulls first, then the remaining column as the tie-break.
        return tuple((v is not None, v) for v in (r[1], r[2], r[3]))

    expected = {}
    for r in rows:
        if r[0] not in expected or key(r) < key(expected[r[0]]):
            expected[r[0]] = r
    assert got == expected
    assert first_per_key(df, ["k"], ["a", "b"]).columns == df.columns


def test_alias_rows_and_tagged_union(spark):
    df = spark.createDataFrame([("CNY", 1.0), ("USD", 2.0)], "ccy string, rate double")
    aliased = sorted(tuple(r) for r in alias_rows(df, "ccy", {"CNY": "CNH"}).collect())
    assert aliased == [("CNH", 1.0), ("CNY", 1.0), ("USD", 2.0)]

    fut = spark.createDataFrame([("A", 1)], "acct string, qty int")
    fx = spark.createDataFrame([("A", "EUR")], "acct string, ccy string")
    out = {r.kind: (r.acct, r.qty, r.ccy) for r in union_tagged([fut, fx], "kind", ["FUT", "FX"]).collect()}
    assert out == {"FUT": ("A", 1, None), "FX": ("A", None, "EUR")}
