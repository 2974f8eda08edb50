"""Cuts, forms and restored texts against plain slicing, on small texts made up for the test."""

from __future__ import annotations

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from ledgerlake.llm.fill_in_middle import SkipList, fill_in_middle, restored

DRAW = random.Random(8)
LETTERS = "ab é\n\t漢字🙂é <>PSM"
TEXTS = [None, "", "x", "<P", "a <S> b", "<<P>>", "🙂" * 33, *("".join(DRAW.choices(LETTERS, k=DRAW.randint(1, 300))) for _ in range(150)), "".join(DRAW.choices(LETTERS, k=70_000))]


@pytest.mark.parametrize("unit", ["(?s:.)", r"\S+|\s+", r"(?s:.[̀-ͯ]*)"])
def test_ranks_lead_to_their_offsets(unit):
    for text in filter(None, TEXTS):
        ends = [0, *(m.end() for m in re.finditer(unit, text))]
        units = SkipList(text, unit)
        assert units.units == len(ends) - 1
        for rank in {0, len(ends) - 1, *(DRAW.randrange(len(ends)) for _ in range(20))}:
            assert units.offset(rank) == ends[rank]


def test_a_unit_must_match_everywhere():
    with pytest.raises(ValueError, match="every place"):
        SkipList("a b", r"\S+")


def expected(doc_id, text):
    text = text or ""
    drawn = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(drawn[k : k + 8], 16) for k in range(0, 32, 8)]
    a, b = sorted((h[0] % (len(text) + 1), h[1] % (len(text) + 1)))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return len(text), "plain", None, None, text
    if h[3] % 100 < 20:
        return len(text), "spm", a, b - a, f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}"
    return len(text), "psm", a, b - a, f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}"


def test_cuts_against_slicing(spark):
    rows = [*enumerate(TEXTS), (None, "no id"), (7, TEXTS[7])]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, form string, first long").repartition(3)
    got = fill_in_middle(docs).withColumn("back", restored(F.col("output"), F.col("form")))
    assert set(docs.columns) <= set(got.columns)
    found = [(r["doc_id"], r["n"], r["form"], r["prefix_chars"], r["middle_chars"], r["output"]) for r in got.collect()]
    assert sorted(found, key=str) == sorted(((i, *expected(i, t)) for i, t in rows), key=str)
    assert {f[2] for f in found} == {"plain", "psm", "spm"}
    assert got.where("back <> coalesce(text, '')").count() == 0
    assert fill_in_middle(docs.limit(0)).count() == 0
