"""Code lengths against a plain recursion over counted contexts; predictions on made-up languages and odd rows."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from ledgerlake.llm import language_id
from ledgerlake.llm.language_id import code_lengths, identified, train

DRAW = random.Random(6)
LEXICON = {lang: ["".join(DRAW.choices(letters, k=DRAW.randint(2, 7))) for _ in range(80)] for lang, letters in {"aa": "abcdeilmnort", "bb": "aeiouklprstü", "cc": "дежзиклмно"}.items()}


def prose(lang: str, words: int) -> str:
    return " ".join(DRAW.choices(LEXICON[lang], k=words))


LABELLED = [(prose(lang, DRAW.randint(1, 60)), lang) for lang in LEXICON for _ in range(25)]


def bits(text: str, texts: list[str], least: int = 4) -> float:
    """Escapes from unseen bytes to shorter contexts, one byte at a time."""
    follow = defaultdict(Counter)
    padded = lambda t: bytes(4) + t.encode()
    for t in map(padded, texts):
        for at in range(4, len(t)):
            for k in range(5):
                follow[t[at - k : at]][t[at]] += 1
    total, data = 0.0, padded(text)
    for at in range(4, len(data)):
        for k in range(4, -1, -1):
            seen = follow.get(data[at - k : at], Counter())
            if sum(seen.values()) < (least if k else 1):
                continue
            every = sum(seen.values()) + len(seen)
            if seen[data[at]]:
                total += math.log2(every / seen[data[at]])
                break
            total += math.log2(every / len(seen))
        else:
            total += 8
    return total


@pytest.mark.parametrize("block", [1 << 20, 7])
def test_code_lengths_against_recursion(spark, monkeypatch, block):
    languages, lanes = train(spark.createDataFrame(LABELLED, "text string, lang string"))
    monkeypatch.setattr(language_id, "BLOCK", block)  # texts longer than a block are scored in pieces
    texts = ["", "a", prose("aa", 20), prose("cc", 5), f"{prose('bb', 3)} 漢字 {prose('aa', 3)}", "\0\0\0", None, "zzz"]
    got = code_lengths(pa.array(texts), lanes)
    assert languages == ["aa", "bb", "cc"]
    for row, text in zip(got, texts):
        assert row.tolist() == pytest.approx([bits(text or "", [t for t, lang in LABELLED if lang == x]) for x in languages])


def test_held_out_texts_and_odd_rows(spark):
    labelled = spark.createDataFrame([*LABELLED, (None, "aa"), ("words", None), ("", "dd")], "text string, lang string")
    rows = [(prose(lang, n), lang) for lang in LEXICON for n in (4, 9, 2000)] + [(None, "und"), ("", "und"), ("123 !?\n", "und"), ("٣", "und")]
    docs = spark.createDataFrame([(t, lang, "x") for t, lang in rows], "text string, truth string, score string")
    got = identified(docs, labelled).collect()
    assert [r["lang_pred"] for r in got] == [lang for _, lang in rows]
    assert all(0 <= r["score"] <= 1 for r in got)
    assert identified(docs.limit(0), labelled).count() == 0
    assert {r["lang_pred"] for r in identified(docs, labelled.limit(0)).collect()} == {"und"}


def test_sample_is_bounded_and_shared_equally(spark):
    many = spark.createDataFrame([(prose("aa", 50), "aa") for _ in range(3000)] + LABELLED[25:], "text string, lang string")
    languages, lanes = train(many, sample_bytes=60_000)
    assert languages == ["aa", "bb", "cc"]
    assert code_lengths(pa.array([prose("bb", 40)]), lanes)[0].argmin() == 1
