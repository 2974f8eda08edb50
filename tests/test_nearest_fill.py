"""Nearest fill prices against brute force, in narrow and wide ranges, with one key holding most prices."""

from __future__ import annotations

import random
from decimal import Decimal

import pytest

from ledgerlake.plans.trading import nearest_fill


@pytest.mark.parametrize("width", [1, 7, 1000])
def test_nearest_fill_against_brute_force(spark, width):
    draw = random.Random(width)
    price = lambda: Decimal(draw.randint(-400, 900)) / 8
    lines = [("hot", price()) for _ in range(300)] + [(k, price()) for k in "abc" for _ in range(20)] + [("none", Decimal(1)), (None, Decimal(2))]
    fills = [("hot", price()) for _ in range(40)] + [("a", price()) for _ in range(3)] + [("b", Decimal("-1000.5")), ("c", Decimal("9999")), ("other", Decimal(3))]
    schema = "k string, price decimal(28,8)"
    got = {(r["k"], r["price"]): r["own_price"] for r in nearest_fill(spark.createDataFrame(lines, schema), spark.createDataFrame(fills, schema), ["k"], width).collect()}
    for k, p in lines:
        own = [f for key, f in fills if key == k]
        assert got.get((k, p)) == (min(own, key=lambda f: (abs(p - f), f)) if own else None)
