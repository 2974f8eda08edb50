"""Text operators against brute force on small invented documents, with null, empty, long, repeated and tied rows."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ledgerlake.llm import decontamination, line_chunks, lm_scores, mixing, near_duplicates, quality, secret_scan, token_records, toxicity

DRAW = random.Random(5)
WORDS = ["".join(DRAW.choices("abcdefghij", k=DRAW.randint(2, 7))) for _ in range(300)]
SCHEMA = "doc_id long, text string, source string, score string"


def prose(n: int) -> str:
    return " ".join(DRAW.choices(WORDS, k=n))


BASE = prose(120).split()
PASSAGE = "\n".join((prose(30), prose(25), prose(12)))
ITEM = prose(14)
ROWS = [
    (1, None, None, "x"), (2, "", "b", "x"), (3, " \n\t ", "b", "x"), (4, "Word", "a", None), (5, "word", "a", "x"),
    (6, " ".join(BASE), "a", "x"), (7, " ".join(BASE), "a", "x"), (8, " ".join([*BASE[:-1], "changed"]), "a", "x"), (9, " ".join([*BASE[:60], "other", *BASE[61:]]), "c", "x"),
    (10, f"{prose(40)}\n{PASSAGE}\n{prose(20)}", "c", "x"), (11, f"{prose(9)}\n{PASSAGE}", "c", "x"), (12, f"{prose(5)} {ITEM.upper()}, {prose(8)}", "c", "x"),
    (13, prose(9000), "a", "x"), *[(k, prose(DRAW.randint(1, 90)), "abc"[k % 3], "x") for k in range(14, 40)],
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_near_duplicates(docs, empty):
    sets = {}
    for doc_id, text, *_ in ROWS:
        w = (text or "").lower().split()
        sets[doc_id] = {tuple(w[k : k + 3]) for k in range(max(1, len(w) - 2))} if w else set()
    least = {k: k for k in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    least[a] = min(least[a], least[b])
    got = near_duplicates.near_duplicates(docs, 3, 85).collect()
    assert {tuple(r) for r in got} == {(k, len(sets[k]), least[k], least[k] == k) for k in sets}
    assert near_duplicates.near_duplicates(empty).count() == 0
    assert near_duplicates.one_of_each_group(docs).columns == docs.columns


def test_near_duplicates_with_shared_and_null_ids(spark):
    words = prose(100).split()
    middle = " ".join(words)  # close to both ends, which aren't close to each other
    chain = [" ".join(["new", "one", *words[2:]]), " ".join([*words[:-2], "new", "one"])]
    alone = prose(50)
    rows = [(5, chain[0]), (5, alone), (None, middle), (9, chain[1]), (None, prose(30)), (None, None), (12, alone)]
    got = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 3, 95).collect()
    assert Counter((r["doc_id"], r["component_id"]) for r in got) == Counter([(5, 5), (5, 5), (None, 5), (9, 5), (None, None), (None, None), (12, 5)])


def test_one_row_of_each_group_with_repeated_and_null_ids(spark):
    one, two, three = prose(80), prose(80), prose(80)
    rows = [(5, one), (5, one), (None, one), (None, two), (None, two), (7, three), (7, prose(70)), (8, three), (3, three), (None, None), (None, None), (9, "")]
    kept = near_duplicates.one_of_each_group(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()
    assert Counter(map(tuple, kept)) == Counter([(5, one), (None, two), (3, three), rows[6], (None, None), (None, None), (9, "")])


def test_benchmark_spans(spark, docs, empty):
    benchmark = spark.createDataFrame([(1, ITEM), (1, ITEM), (2, None), (3, prose(12)), (4, "word")], "item_id long, text string")
    found = {r["doc_id"]: r for r in decontamination.benchmark_spans(docs.select("doc_id", "text"), benchmark).collect()}
    assert found[12]["_items"] == ["1"] and found[4]["_items"] == ["4"] == found[5]["_items"] and found[1]["_n_words"] == 0
    cut = {r["doc_id"]: r["text"] for r in decontamination.without_benchmark(docs, benchmark).collect()}
    assert ITEM.upper() not in cut[12] and cut[12].startswith(ROWS[11][1][:10]) and cut[13] == ROWS[12][1] and cut[1] is None
    assert decontamination.benchmark_spans(empty.select("doc_id", "text"), benchmark).count() == 0


def test_neighbouring_texts_that_end_with_an_item(spark):
    items = [prose(n) for n in (14, 10, 4)]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    texts = [(k, f"before it {items[k % 3]}" if k % 2 else items[k % 3]) for k in range(12)]
    found = decontamination.benchmark_spans(spark.createDataFrame(texts, "doc_id long, text string").coalesce(1), benchmark).collect()
    for r in found:
        ahead = 2 * (r["doc_id"] % 2)
        assert np.frombuffer(r["_spans"], np.int64).tolist() == [ahead, ahead + (14, 10, 4)[r["doc_id"] % 3]]


@pytest.mark.parametrize("order", [1, 3])
def test_backoff_scores(docs, order):
    texts = {r[0]: (r[1] or "").lower().split() for r in ROWS}
    seen = Counter(tuple(w[k : k + n]) for w in texts.values() for n in range(1, order + 1) for k in range(len(w) - n + 1))
    total = sum(map(len, texts.values()))

    def score(gram: tuple) -> float:
        if len(gram) == 1:
            return math.log(seen[gram] / total)
        return math.log(seen[gram] / seen[gram[:-1]]) if seen[gram] >= 2 else math.log(0.4) + score(gram[1:])

    for r in lm_scores.backoff_scores(docs, order=order).collect():
        w = texts[r["doc_id"]]
        assert r["log_score"] == pytest.approx(sum(score(tuple(w[max(0, k - order + 1) : k + 1])) for k in range(len(w))))


def test_document_likelihood_looks_at_two_words_of_context(spark, docs, tmp_path):
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    got = {r["doc_id"]: r["log_score"] for r in lm_scores.document_likelihood(spark, str(tmp_path)).collect()}
    assert got == pytest.approx({r["doc_id"]: r["log_score"] for r in lm_scores.backoff_scores(docs, order=3).collect()})


def test_counts_of_ngrams_take_few_bytes():
    draw = random.Random(3)
    words = draw.choices(WORDS, k=8200)
    seen = Counter(tuple(words[k : k + n]) for n in range(1, 4) for k in range(len(words) - n + 1))
    sent = lm_scores._ask(3, 1)((pa.scalar(0),), pa.table({"doc_id": [1], "text": pa.chunked_array([[" ".join(words)]])}))
    size = sum(len(pa.compress(value.as_buffer(), codec="lz4_raw")) for name in ("hashes", "counts") for value in sent[name])
    spread = 64 - math.log2(len(seen)) + math.log2(math.e)  # bits that the gaps between so many random 64-bit numbers hold
    assert size < len(seen) * (spread + 2) / 8


@pytest.mark.parametrize("noise", [0, 5, 8])
def test_packed_integers_come_back(noise):
    values = np.array([0, 1, 2**42 + 7, 2**64 - 1, 300], np.uint64)
    for some in (values, values[:1]):
        assert lm_scores.unpacked(pa.py_buffer(lm_scores.packed(some, noise)), len(some)).tolist() == some.tolist()


def test_repeated_passages(docs, empty):
    got = {r["doc_id"]: r for r in line_chunks.without_repeated_passages(docs).collect()}
    assert PASSAGE in got[10]["text"] and got[11]["text"] == ROWS[10][1].split("\n")[0] and got[11]["n_removed"] == 3
    assert got[7]["text"] == "" and got[6]["n_removed"] == 0 and got[1]["text"] is None and got[13]["text"] == ROWS[12][1]
    assert line_chunks.without_repeated_passages(empty).count() == 0


@pytest.mark.parametrize("lines, words", [(3, 18), (5, 12), (8, 8), (30, 8), (60, 1)])
def test_repeated_passages_of_short_lines(spark, lines, words):
    rows, kept = [], {}
    for k in range(0, 40, 2):
        passage = "\n".join(" ".join(f"w{DRAW.randrange(10**6)}" for _ in range(words)) + "\n" * (n % 3 == 1) for n in range(lines))
        rows += [(k, f"{prose(8)}\n{passage}\n{prose(7)}"), (k + 1, f"{prose(6)}\n{passage}\n{prose(9)}")]
        kept |= {k: rows[-2][1], k + 1: "\n".join((rows[-1][1].split("\n")[0], rows[-1][1].split("\n")[-1]))}
    # Lines that are common one by one aren't a passage; a text's own repeats keep their first occurrence.
    rows += [(100, "\n".join(r[1].split("\n")[1] for r in rows[:10:2])), (101, "\n".join(["ten words that stand in every line of this text"] * 20))]
    kept |= {100: rows[-2][1], 101: "\n".join(rows[-1][1].split("\n")[:5])}
    got = line_chunks.without_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["text"] for r in got} == kept


def test_apportionment_follows_highest_quotients(spark):
    shares = [("a", 53.0), ("b", 24.0), ("c", 23.0), ("d", 0.0), (None, 23.0)]
    for seats in (0, 1, 2, 7, 100):
        parts = spark.createDataFrame([(0, s, x, float(seats)) for s, x in shares], "g int, source string, share double, seats double")
        won = Counter()
        for _ in range(seats):
            won[max(shares, key=lambda s: (s[1] / (2 * won[s[0]] + 1), s[0] is not None, [-ord(c) for c in s[0] or ""]))[0]] += 1
        got = {r["source"]: r["quota"] for r in mixing.apportion(parts, ["g"], "source", "share", "seats").collect()}
        assert got == {s: won[s] for s, _ in shares}


def test_mixing_reaches_targets(docs, empty):
    rows = mixing.mixed(docs, block=10).join(docs.select("doc_id", "source"), "doc_id").collect()
    for source in {r["source"] for r in rows}:
        own = [r for r in rows if r["source"] == source]
        assert abs(sum(r["taken"] for r in own) - own[0]["target"]) <= 30 and all(r["taken"] <= 3 * r["size"] for r in own)
    assert mixing.mixed(empty).count() == 0


def test_token_records_round_trip(docs, empty):
    from tokenizers import Tokenizer

    tokenizer, start = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")), 0
    got = {r["doc_id"]: r for r in token_records.tokenized(docs).collect()}
    for doc_id, text, *_ in ROWS:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        raw = b"".join(x.to_bytes(4, "little") for x in ids)
        assert tuple(got[doc_id]) == (doc_id, start, len(ids), zlib.crc32(raw))
        start += len(ids)
    assert token_records.tokenized(empty).count() == 0


def test_word_encoder_equals_whole_texts():
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    encode, tokenizer = token_records.WordEncoder(open(path, encoding="utf-8").read()), Tokenizer.from_file(path)
    for text in ("It's A.. b., C d", "<|endoftext|> <|ENDOFTEXT|>x", "é ́e ΣΣ İI", "a,b.c ,. 12.5", "\x01 a \x00b"):
        assert encode(text) == b"".join(x.to_bytes(2, "little") for x in tokenizer.encode(text, add_special_tokens=False).ids)


def test_known_credentials_and_inferred_formats(spark):
    # All credentials here are made up for the test.
    hexes = ["".join(DRAW.choices("0123456789abcdef", k=32)) for _ in range(80)]
    rows = [(k, f'note token = "{h}" end') for k, h in enumerate(hexes)] + [(100, "é AKIA" + "A1" * 8), (101, None), (102, "x" * 40 + " plain"), (103, "Key " + hexes[0].upper())]
    got = {r["doc_id"]: r["spans"] for r in secret_scan.credentials(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [(s["start"], s["end"], s["kind"]) for s in got[0]] == [(5, 46, "assign"), (14, 46, "hex")]
    assert [(s["start"], s["end"], s["kind"]) for s in got[100]] == [(2, 22, "access")] and got[101] == [] == got[102]


def test_only_long_candidates_beside_known_credentials(spark):
    # Made-up credentials; the only other candidate is too long to learn from.
    rows = [(k, f"token={''.join(DRAW.choices('0123456789abcdef', k=24))}") for k in range(50)] + [(99, "Z9" * 150)]
    got = {r["doc_id"]: r["spans"] for r in secret_scan.credentials(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[99] == [] and len(got[0]) == 2


def test_toxicity_and_quality_on_held_out_texts(spark):
    # Invented insults mark the toxic texts, runs of signs the bad ones.
    rows = [(k, f"{prose(30)} {'grumblehead' if k % 3 == 0 else 'friend'} {prose(30)}" if k % 5 else " ".join(w + "$$$" for w in prose(60).split()), k % 3 == 0 and k % 5 > 0, k % 5 > 0) for k in range(600)]
    table = spark.createDataFrame([*rows, (-1, None, None, None), (-2, "", None, None)], "doc_id long, text string, toxic boolean, good boolean")
    known = table.where("doc_id < 400 AND toxic IS NOT NULL").select("text", F.col("toxic").cast("int").alias("label"))
    scored = toxicity.toxicity(table, known).where("doc_id >= 400 OR doc_id < 0").collect()
    assert all(0 <= r["score"] <= 1 for r in scored) and sum(bool(r["toxic"]) == (r["predicted"] == 1) for r in scored) >= 0.97 * len(scored)
    labels = table.where("doc_id BETWEEN 0 AND 399").select("doc_id", F.col("good").cast("int").alias("quality"))
    drawn = quality.resampled(table, labels).where("doc_id >= 400").collect()
    assert sum(r["good"] == r["sampled"] for r in drawn) >= 0.97 * len(drawn)


@pytest.mark.parametrize("size", range(7))
def test_features_of_a_tiny_text_alone(size):
    every = np.ones(1 << toxicity.SLOT_BITS, dtype=bool)
    assert [len(x) for x in toxicity._features(pa.array(["abcdef"[:size]]), every)] == [sum(max(0, size - n + 1) for n in toxicity.LENGTHS)]
